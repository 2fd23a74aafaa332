"""Load jobs that read the lake's tables directly, against their SQL statement."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from tests.test_plans import plan_of
from tidewater.plans import loads
from tidewater.sources import lake
from tidewater.sources.tables import read_table

CASES = [
    (loads.validate_trip_rows, loads.VALIDATE_TRIP_ROWS_SQL),
    (loads.quarantine_invalid_trips, loads.QUARANTINE_INVALID_TRIPS_SQL),
    (loads.partition_trips_by_pickup_month, loads.PARTITION_TRIPS_BY_PICKUP_MONTH_SQL),
    (loads.zone_dimension, loads.ZONE_DIMENSION_SQL),
    (loads.promote_trips, loads.PROMOTE_TRIPS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_same(job(spark, odd_dir), duck_odd, sql)


def test_clean_and_quarantined_rows_make_up_the_input(spark, odd_dir):
    trips = lake.trips(spark, odd_dir)
    held = loads.quarantine_invalid_trips(spark, odd_dir).drop("reasons")
    clean = read_table(spark, "nyc.yellow_tripdata_clean")
    both = clean.unionByName(held)
    assert both.count() == trips.count()
    assert both.exceptAll(trips).count() == 0 and trips.exceptAll(both).count() == 0


def test_pickup_month_partitions_prune(spark, sf_dir):
    loads.partition_trips_by_pickup_month(spark, sf_dir)
    pruned = read_table(spark, "nyc.trips_by_pickup_month").filter("pickup_month = '2025-03'")
    assert "PartitionFilters: [isnotnull(pickup_month" in plan_of(pruned)


def test_quarantine_of_no_rows(spark, sf_dir, warehouse):
    empty = lake.trips(spark, sf_dir).limit(0)
    held = loads.split_valid_rows(empty, "e.clean", "e.held", warehouse)
    assert held.count() == 0 and held.columns[-1] == "reasons"
    assert read_table(spark, "e.clean").count() == 0


def _write_trip_like(path, passenger_counts, rename_fee=False, extra=False):
    import datetime as dt
    import os

    import pyarrow as pa
    import pyarrow.parquet as pq

    from tidewater.functions.trips import TRIP_COLUMNS

    arrow = {
        "int": pa.int32(), "bigint": pa.int64(), "double": pa.float64(),
        "string": pa.string(), "timestamp_ntz": pa.timestamp("us"),
    }
    n = len(passenger_counts)
    cols, names = [], []
    for name, typ in TRIP_COLUMNS:
        if name == "passenger_count":
            cols.append(pa.array(passenger_counts, pa.float64()))
        elif typ == "timestamp_ntz":
            cols.append(pa.array([dt.datetime(2025, 1, 1, 8)] * n, arrow[typ]))
        elif typ == "string":
            cols.append(pa.array(["N"] * n, arrow[typ]))
        else:
            cols.append(pa.array([1] * n, arrow[typ]) if typ != "double" else pa.array([1.5] * n, arrow[typ]))
        names.append("airport_fee" if (rename_fee and name == "Airport_fee") else name)
    if extra:
        cols.append(pa.array([None] * n, pa.string()))
        names.append("surprise")
    os.makedirs(os.path.dirname(path), exist_ok=True)
    pq.write_table(pa.table(cols, names=names), path)


def test_drifted_files_conform_and_refuse_lossy_columns(spark, tmp_path):
    import pytest as _pytest

    root = str(tmp_path / "raw")
    # Made-up monthly files: one clean, one with renamed and extra columns.
    _write_trip_like(f"{root}/m1/part-00000.parquet", [1.0, 2.0, None])
    _write_trip_like(f"{root}/m2/part-00000.parquet", [3.0], rename_fee=True, extra=True)
    keys = spark.createDataFrame([("m1/part-00000.parquet",), ("m2/part-00000.parquet",)], "key string")
    rows, report = loads.conform_files(spark, root, keys, loads.canonical_trip_schema())
    assert rows.dtypes == [(f.name, f.dataType.simpleString()) for f in loads.canonical_trip_schema().fields]
    assert sorted(r.passenger_count for r in rows.collect() if r.passenger_count is not None) == [1, 2, 3]
    assert rows.filter("Airport_fee IS NULL").count() == 0
    kinds = {(r.key, r.deviation) for r in report.collect()}
    assert ("m2/part-00000.parquet", "renamed") in kinds and ("m2/part-00000.parquet", "extra") in kinds
    # A fraction in a column that must become an integer is refused, not truncated.
    _write_trip_like(f"{root}/m3/part-00000.parquet", [1.5])
    bad = spark.createDataFrame([("m3/part-00000.parquet",)], "key string")
    with _pytest.raises(ValueError, match="fraction"):
        loads.conform_files(spark, root, bad, loads.canonical_trip_schema())


def test_replacing_a_month_keeps_the_others(spark, warehouse):
    spark.sql("DROP TABLE IF EXISTS m.by_month")
    jan = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    feb = spark.createDataFrame([(3, "c")], "id int, v string")
    assert loads.replace_partition(jan, "m.by_month", "file_month", "2025-01", warehouse) == 2
    assert loads.replace_partition(feb, "m.by_month", "file_month", "2025-02", warehouse) == 1
    again = spark.createDataFrame([(9, "z")], "id int, v string")
    loads.replace_partition(again, "m.by_month", "file_month", "2025-01", warehouse)
    got = sorted((r.file_month, r.id) for r in read_table(spark, "m.by_month").collect())
    assert got == [("2025-01", 9), ("2025-02", 3)]


def test_month_with_other_columns_is_refused(spark, warehouse):
    spark.sql("DROP TABLE IF EXISTS m.strict")
    jan = spark.createDataFrame([(1, "a")], "id int, v string")
    loads.replace_partition(jan, "m.strict", "file_month", "2025-01", warehouse)
    others = ["id AS ID, v", "id", "id, v, 1 AS extra", "CAST(id AS bigint) AS id, v", "v, id"]
    for columns in others:
        with pytest.raises(ValueError, match="refusing"):
            loads.replace_partition(jan.selectExpr(*columns.split(", ")), "m.strict", "file_month", "2025-01", warehouse)
    assert [tuple(r) for r in read_table(spark, "m.strict").collect()] == [(1, "a", "2025-01")]


def test_footer_check_of_a_missing_table(spark, sf_dir):
    from tidewater.plans.footers import verify_table

    got = verify_table(spark, "nowhere.trips", lake.footers(spark, sf_dir), lake.trips(spark, sf_dir)).collect()
    assert got and all((r.table_exists, r.schema_match, r.table_rows) == (False, False, None) for r in got)


def test_changes_between_versions(spark):
    loaded = spark.createDataFrame([(1, None), (1, None), (1, None), (2, "a"), (3, "b")], "n int, s string")
    republished = spark.createDataFrame([(1, None), (2, "a"), (3, "c"), (3, "c")], "n int, s string")
    changes = loads.row_changes(loaded, republished)
    assert {tuple(r) for r in changes.collect()} == {(1, None, "removed", 2), (3, "b", "removed", 1), (3, "c", "added", 2)}
    assert loads.row_changes(loaded, loaded).isEmpty()
