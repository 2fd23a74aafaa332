"""Publishing tables, listing zones and reading footers, on inputs the tests build."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.plans.footers import schema_groups
from tidewater.plans.loads import verify_against
from tidewater.sources import files as fs
from tidewater.sources import tables as tb


def _trips(spark):
    # Made-up trips with nulls, a negative fare, a repeated row and mixed-case names.
    rows = [
        (1, dt.datetime(2025, 1, 1, 8), dt.datetime(2025, 1, 1, 8, 20), 7, 1, 2.5, 12.0, "N"),
        (2, dt.datetime(2025, 1, 2, 9), None, 132, None, None, -5.0, None),
        (2, dt.datetime(2025, 1, 2, 9), None, 132, None, None, -5.0, None),
    ]
    return spark.createDataFrame(
        rows,
        "trip_id bigint, pickup_at timestamp_ntz, dropoff_at timestamp_ntz, ZoneID int, "
        "passengers bigint, distance double, fare double, flag string",
    )


def test_replace_keeps_rows_and_takes_new_schema(spark, warehouse):
    tb.ensure_namespace(spark, "t1")
    trips = _trips(spark)
    published = tb.replace_table(trips, "t1.trips", warehouse)
    assert tb.table_location(spark, "t1.trips").endswith(published.path.split("/")[-1])
    got = tb.read_table(spark, "t1.trips")
    assert got.dtypes == trips.dtypes
    assert got.exceptAll(trips).count() == 0 and trips.exceptAll(got).count() == 0
    nxt = trips.drop("flag").withColumn("tip", F.lit(1.0))
    tb.replace_table(nxt, "t1.trips", warehouse)
    assert tb.read_table(spark, "t1.trips").columns == nxt.columns


def test_failed_write_keeps_previous_version(spark, warehouse):
    tb.ensure_namespace(spark, "t2")
    trips = _trips(spark)
    tb.replace_table(trips, "t2.trips", warehouse)
    failing = trips.withColumn("boom", F.raise_error(F.lit("write failed on purpose")))
    with pytest.raises(Exception):
        tb.replace_table(failing, "t2.trips", warehouse)
    assert tb.read_table(spark, "t2.trips").count() == 3


def test_empty_input_gives_empty_table_with_schema(spark, warehouse):
    tb.ensure_namespace(spark, "t3")
    empty = _trips(spark).limit(0)
    published = tb.replace_table(empty, "t3.trips", warehouse)
    got = tb.read_table(spark, "t3.trips")
    assert published.rows_written == 0 and got.count() == 0 and got.dtypes == empty.dtypes


def test_empty_partitioned_input_keeps_schema(spark, warehouse):
    tb.ensure_namespace(spark, "t6")
    empty = _trips(spark).limit(0)
    tb.replace_table(empty, "t6.trips", warehouse, partition_by=["flag"])
    got = tb.read_table(spark, "t6.trips")
    assert got.count() == 0 and sorted(got.columns) == sorted(empty.columns)


def test_refuses_to_swap_a_real_table(spark, warehouse, tmp_path):
    tb.ensure_namespace(spark, "t4")
    spark.sql(f"CREATE TABLE t4.managed (a int) USING parquet LOCATION '{tmp_path}/managed'")
    with pytest.raises(RuntimeError):
        tb.replace_table(_trips(spark), "t4.managed", warehouse)


def test_reserved_words_are_quoted(spark, warehouse):
    tb.ensure_namespace(spark, "select")
    tb.replace_table(_trips(spark), "select.order", warehouse)
    assert tb.read_table(spark, "select.order").count() == 3


SIMPLE_TYPES = {
    "boolean": st.booleans(),
    "int": st.integers(-(2**31), 2**31 - 1),
    "bigint": st.integers(-(2**63), 2**63 - 1),
    "double": st.floats(allow_nan=True, allow_infinity=True),
    "string": st.text(max_size=12),
    "binary": st.binary(max_size=8),
    "date": st.dates(dt.date(1900, 1, 1), dt.date(2100, 1, 1)),
    "timestamp_ntz": st.datetimes(dt.datetime(1900, 1, 1), dt.datetime(2100, 1, 1)),
    "decimal(18,4)": st.decimals(-(10**13), 10**13, places=4, allow_nan=False, allow_infinity=False),
    "array<int>": st.lists(st.one_of(st.none(), st.integers(-5, 5)), max_size=3),
    "map<string,int>": st.dictionaries(st.text(max_size=3), st.integers(-5, 5), max_size=2),
    "struct<x:int>": st.builds(lambda x: (x,), st.one_of(st.none(), st.integers(-5, 5))),
}


@st.composite
def frames(draw):
    names = draw(st.lists(st.sampled_from(sorted(SIMPLE_TYPES)), min_size=1, max_size=5, unique=True))
    ddl = ", ".join(f"c{i} {t}" for i, t in enumerate(names))
    n = draw(st.integers(0, 6))
    rows = [
        tuple(draw(st.one_of(st.none(), SIMPLE_TYPES[t])) for t in names) for _ in range(n)
    ]
    return ddl, rows


def _canon(v):
    if isinstance(v, float) and v != v:
        return "NaN"
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if isinstance(v, list):
        return tuple(_canon(x) for x in v)
    if isinstance(v, T.Row):
        return tuple(_canon(x) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    return v


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(frames())
def test_round_trip_keeps_types_and_values(spark, tmp_path_factory, frame):
    ddl, rows = frame
    warehouse = str(tmp_path_factory.mktemp("rt"))
    tb.ensure_namespace(spark, "rt")
    df = spark.createDataFrame(rows, ddl)
    tb.replace_table(df, "rt.random", warehouse)
    got = tb.read_table(spark, "rt.random")
    assert got.dtypes == df.dtypes
    assert sorted(map(_canon, got.collect()), key=repr) == sorted(map(_canon, df.collect()), key=repr)


def _tree(root):
    layout = {
        "nyc/2025/a.parquet": 262144,
        "nyc/deep/er/b c.parquet": 10,
        "top.bin": 5,
        "nyc/empty.parquet": 0,
        "nyc/_SUCCESS": 0,
        "nyc/.hidden": 3,
    }
    for key, size in layout.items():
        path = os.path.join(root, key)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(b"x" * size)


def test_list_zone_and_summary(spark, tmp_path):
    raw = str(tmp_path / "raw")
    _tree(raw)
    os.makedirs(tmp_path / "gold")
    got = {r.key: (r.size_bytes, r.size_mb) for r in fs.list_files(spark, raw, "raw").collect()}
    assert got == {
        "nyc/2025/a.parquet": (262144, 0.2),
        "nyc/deep/er/b c.parquet": (10, 0.0),
        "top.bin": (5, 0.0),
    }
    summary = {
        r.zone: (r.n_files, r.total_bytes)
        for r in fs.zone_summary(
            spark, {"raw": raw, "gold": str(tmp_path / "gold"), "missing": str(tmp_path / "nope")}
        ).collect()
    }
    assert summary == {"raw": (3, 262159), "gold": (0, 0), "missing": (0, 0)}
    stamps = [r.last_modified for r in fs.list_zone(spark, raw, "raw").collect()]
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    assert all(abs((now - t).total_seconds()) < 3600 for t in stamps)


def test_wide_zone_is_not_cut_off(spark, tmp_path):
    root = tmp_path / "wide"
    os.makedirs(root)
    for i in range(1001):
        (root / f"f{i:04d}.bin").write_bytes(b"1")
    assert fs.list_zone(spark, str(root), "wide").count() == 1001


def test_read_footers_groups_schemas(spark, tmp_path):
    root = str(tmp_path / "files")
    spark.range(5).selectExpr("id", "cast(id as int) AS small").coalesce(1).write.parquet(root + "/a")
    spark.range(3).selectExpr("id").coalesce(1).write.parquet(root + "/b")
    keys = []
    for sub in ("a", "b"):
        name = [n for n in os.listdir(f"{root}/{sub}") if n.endswith(".parquet")][0]
        keys.append((f"{sub}/{name}",))
    footers = fs.read_footers(spark, spark.createDataFrame(keys, "key string"), root)
    got = {r.key.split("/")[0]: r.num_rows for r in footers.collect()}
    assert got == {"a": 5, "b": 3}
    assert schema_groups(footers).count() == 2


def test_verify_against_reports_missing_and_drifted_tables(spark, warehouse):
    trips = _trips(spark)
    missing = verify_against(spark, "t5.none", trips).first()
    assert (missing.table_exists, missing.schema_match, missing.table_rows) == (False, False, None)
    tb.ensure_namespace(spark, "t5")
    tb.replace_table(trips, "t5.trips", warehouse)
    same = verify_against(spark, "t5.trips", trips).first()
    assert (same.table_exists, same.schema_match, same.table_rows) == (True, True, 3)
    drifted = trips.drop("flag").withColumn("tip", F.lit(1.0))
    tb.replace_table(drifted, "t5.trips", warehouse)
    after = verify_against(spark, "t5.trips", trips).first()
    assert (after.table_exists, after.schema_match, after.table_rows) == (True, False, 3)
