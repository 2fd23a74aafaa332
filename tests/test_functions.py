"""Column functions on small rows built here, odd ones included."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

from pyspark.sql import functions as F

from tidewater.functions import trips as tf


def test_wall_clock_ignores_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 on this date does not exist in New York (clocks jump an hour).
        value = dt.datetime(2025, 3, 9, 2, 30)
        got = spark.range(1).select(tf.wall_clock(value).alias("t")).first().t
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == value


def test_months_read_the_wall_clock(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 3, 9, 2, 30),), (dt.datetime(999, 1, 1),)], "t timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [r.m for r in df.select(tf.month_of("t").alias("m")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == ["2025-03", "0999-01"]


def test_hour_floor_keeps_wall_clock_type(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2025, 1, 1, 13, 59, 59),), (dt.datetime(1969, 12, 31, 23, 30),)], "t timestamp_ntz"
    )
    out = df.select(tf.hour_floor("t").alias("h"))
    assert out.dtypes == [("h", "timestamp_ntz")]
    assert [r.h for r in out.collect()] == [dt.datetime(2025, 1, 1, 13), dt.datetime(1969, 12, 31, 23)]


def test_month_bounds_roll_over_the_year(spark):
    df = spark.createDataFrame([("nyc/yellow_tripdata_2025-12/part-00000.parquet",), ("no-month",)], "k string")
    got = df.select(
        tf.month_start(tf.file_month("k")).alias("a"), tf.next_month_start(tf.file_month("k")).alias("b")
    ).collect()
    assert (got[0].a, got[0].b) == (dt.datetime(2025, 12, 1), dt.datetime(2026, 1, 1))
    assert (got[1].a, got[1].b) == (None, None)


def test_every_rule_mask_maps_to_its_sorted_rules(spark):
    names = sorted(tf.RULES)
    masks = spark.range(32).select(F.col("id").cast("int").alias("m"))
    got = {r.m: r.rules for r in masks.select("m", tf.rules_of_mask(F.col("m")).alias("rules")).collect()}
    for m in range(32):
        assert got[m] == [n for i, n in enumerate(names) if m >> i & 1]
    assert len({tuple(v) for v in got.values()}) == 32
    assert sum(1 for k in range(6) for _ in combinations(names, k)) == 32


def test_distance_bins_cover_edges(spark):
    values = [None, float("nan"), -1.0, 0.0, 0.5, 1.0, 1.0000001, 100.0, 100.5]
    df = spark.createDataFrame([(v,) for v in values], "trip_distance double")
    got = [r.b for r in df.select(tf.distance_bin().alias("b")).collect()]
    assert got == ["invalid", "invalid", "invalid", "0", "(0,1]", "(0,1]", "(1,2]", "(30,100]", ">100"]


def test_borough_names_lose_all_outer_white_space(spark):
    from tidewater.functions.trips import collapse_spaces, normalized_borough

    rows = spark.createDataFrame([("\t Staten  Island\n",)], "name string")
    found = rows.select(normalized_borough("name").alias("borough"), collapse_spaces("name").alias("name")).first()
    assert tuple(found) == ("staten  island", "Staten Island")
