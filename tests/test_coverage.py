"""Gaps in what was loaded, on small made-up tables and against SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.compare import assert_same
from tidewater.plans import coverage

CASES = [
    (coverage.zone_day_coverage, coverage.ZONE_DAY_COVERAGE_SQL),
    (coverage.table_size_by_snapshot, coverage.TABLE_SIZE_BY_SNAPSHOT_SQL),
    (coverage.unloaded_raw_files, coverage.UNLOADED_RAW_FILES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck_for_folder, folder, job, sql):
    path, duck = duck_for_folder(folder)
    assert_same(job(spark, path), duck, sql)


def test_days_without_trips(spark):
    key = "nyc/yellow_tripdata_2025-02/part-00000.parquet"
    made = [(1, dt.datetime(2025, 2, day, 9), key) for day in range(1, 28)] + [(3, dt.datetime(2025, 3, 1), key)]
    trips = spark.createDataFrame(made, "PULocationID int, tpep_pickup_datetime timestamp_ntz, source_key string")
    zones = spark.createDataFrame([(1,), (2,)], "LocationID int")
    gaps = {(r.PULocationID, r.day.day) for r in coverage.days_without_trips(trips, zones).collect()}
    assert gaps == {(1, 28)} | {(zone, day) for zone in (2, 3) for day in range(1, 29)}


def test_snapshots_and_files(spark):
    now = dt.datetime(2025, 5, 1)
    commits = [(1, "main", 10, 5), (1, "main", 10, 5), (2, "main", 20, 7), (3, "main", 30, 1), (4, "dev", 40, 9), (5, "main", None, None)]
    commits = spark.createDataFrame(
        [(c, None, ref, now, "a", "n.t", "append", s, n, "m") for c, ref, s, n in commits],
        "commit_id bigint, parent_id bigint, ref_name string, committed_at timestamp_ntz, author string, "
        "table_name string, operation string, snapshot_id bigint, records_written bigint, message string",
    )
    read = [(10, "a.parquet"), (10, "a.parquet"), (20, "a.parquet"), (20, "gone.parquet"), (40, "b.parquet")]
    read = spark.createDataFrame(read, "snapshot_id bigint, key string")
    footers = spark.createDataFrame([("raw", "a.parquet", 5), ("gold", "gone.parquet", 2)], "bucket string, key string, num_rows bigint")
    rows = coverage.written_against_footers(commits, read, footers).collect()
    assert {tuple(r)[:1] + tuple(r)[4:] for r in rows} == {(1, 1, 0, 5, True), (2, 2, 1, 5, None), (3, 0, 0, 0, None)}
    assert len(rows) == 3

    keys = ["a.parquet", "b.parquet", "c.parquet", "_tmp/d.parquet", "e.PARQUET"]
    objects = spark.createDataFrame([("raw", k, 3, now) for k in [*keys, "c.parquet"]], "bucket string, key string, size bigint, last_modified timestamp_ntz")
    left = {(r.key, r.on_branch) for r in coverage.never_loaded(objects, read, commits).collect()}
    assert left == {("b.parquet", True), ("c.parquet", False)}
