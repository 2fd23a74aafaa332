"""Inspection operators against SQL, and sketches against exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tidewater.plans import inspect as ins
from tidewater.plans import sketches as sk

CASES = [
    (ins.describe_schema, ins.DESCRIBE_SCHEMA_SQL),
    (ins.trip_row_count, ins.ROW_COUNT_SQL),
    (ins.profile_dataset, ins.PROFILE_DATASET_SQL),
    (ins.trip_preview, ins.PREVIEW_SQL),
    (ins.sample_round_trip, ins.SAMPLE_ROUND_TRIP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_same(job(spark, odd_dir), duck_odd, sql)


def test_sample_keeps_bigint_with_nulls(spark):
    df = spark.createDataFrame([(1, 2**60 + 1), (2, None)], "k int, big bigint")
    local = ins.collect_sample(df, 10, ["k"])
    assert list(local["big"])[0] == 2**60 + 1
    back = spark.createDataFrame(local.astype(object).where(local.notna(), None), df.schema)
    assert back.exceptAll(df).count() == 0


def test_reconcile_counts_short_target(spark):
    src = spark.range(10)
    got = ins.reconcile(src, src.filter("id > 0")).first()
    assert (got.source_rows, got.table_rows, got.counts_match) == (10, 9, False)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_duration_quantiles_within_rank_error(spark, duck_for_folder, folder):
    spark_dir, con = duck_for_folder(folder)
    got = sk.approx_duration_quantiles(spark, spark_dir).collect()
    for r in got:
        durations = [
            x[0]
            for x in con.sql(
                "SELECT date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) FROM taxi_trips "
                f"WHERE regexp_extract(source_key, '(\\d{{4}}-\\d{{2}})', 1) = '{r.file_month}'"
            ).fetchall()
        ]
        n = len(durations)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in durations
            below = sum(1 for d in durations if d < v)
            at_most = sum(1 for d in durations if d <= v)
            assert below <= (q + 0.01) * n and at_most >= (q - 0.01) * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_od_pairs_within_five_percent(spark, duck_for_folder, folder):
    spark_dir, con = duck_for_folder(folder)
    exact = dict(
        (d, (t, p))
        for d, t, p in con.sql(
            "SELECT CAST(tpep_pickup_datetime AS DATE), count(*), "
            "count(DISTINCT (PULocationID, DOLocationID)) FROM taxi_trips GROUP BY 1"
        ).fetchall()
    )
    got = sk.approx_distinct_od_pairs(spark, spark_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        t, p = exact[r.pickup_date]
        assert r.trips == t
        assert abs(r.od_pairs - p) <= 0.05 * p


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_hitters_meet_bounds(spark, duck_for_folder, folder):
    spark_dir, con = duck_for_folder(folder)
    share = dict(
        con.sql(
            "SELECT PULocationID, count(*) / (SELECT count(*) FROM taxi_trips) FROM taxi_trips GROUP BY 1"
        ).fetchall()
    )
    got = {r.PULocationID: r.share_estimate for r in sk.approx_heavy_hitter_zones(spark, spark_dir).collect()}
    assert {z for z, s in share.items() if s >= 0.05} <= set(got)
    assert all(share[z] >= 0.04 and abs(share[z] - s) <= 0.005 for z, s in got.items())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_column_profile_bounds(spark, duck_for_folder, folder):
    spark_dir, con = duck_for_folder(folder)
    got = {r.column_name: (r.null_count, r.approx_distinct) for r in sk.approx_column_profile(spark, spark_dir).collect()}
    cols = [c[0] for c in con.sql("DESCRIBE taxi_trips").fetchall()]
    assert list(got) == cols
    for c in cols:
        nulls, distinct = con.sql(
            f'SELECT count(*) FILTER (WHERE "{c}" IS NULL), count(DISTINCT "{c}") FROM taxi_trips'
        ).fetchall()[0]
        assert got[c][0] == nulls
        if distinct <= 100:
            assert got[c][1] == distinct, c
        else:
            assert abs(got[c][1] - distinct) <= 0.05 * distinct, c


def test_heavy_hitters_on_skewed_input(spark):
    # One value holds 30% of rows; a value at 4.5% may or may not be reported.
    rows = [(1,)] * 300 + [(2,)] * 45 + [(i,) for i in range(100, 755)]
    df = spark.createDataFrame(rows, "z int")
    got = {r.z: r.share_estimate for r in sk.heavy_hitters(df, "z", 0.05).collect()}
    assert got == {1: 0.3}
    assert df.filter(F.col("z") == 1).count() == 300
