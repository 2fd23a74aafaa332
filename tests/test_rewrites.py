"""Rewriting jobs: the same rows afterwards, and nothing changed when a check fails."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidewater.functions import trips as tf
from tidewater.plans import loads, rewrites
from tidewater.sources import lake
from tidewater.sources.files import read_footers
from tidewater.sources.tables import ensure_namespace, read_table, replace_table, table_location


def same_rows(a, b) -> bool:
    return a.dtypes == b.dtypes and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def data_files(folder: str) -> list[str]:
    return sorted(os.path.join(d, f) for d, _, files in os.walk(folder) for f in files if f.endswith(".parquet"))


@pytest.fixture()
def landed(spark, tmp_path):
    """Three made-up files; the recorded footers of two of them are wrong in different ways."""
    root = str(tmp_path / "raw zone")
    for name, ids in {"a+b": range(5), "c": range(3), "d": range(4)}.items():
        os.makedirs(root, exist_ok=True)
        frame = spark.createDataFrame([(i, None) for i in ids], "id long, note string")
        frame.toPandas().astype({"note": "string"}).to_parquet(f"{root}/{name}.parquet", index=False)
    keys = spark.createDataFrame([("a+b.parquet",), ("c.parquet",), ("d.parquet",)], "key string")
    footers = read_footers(spark, keys, root)
    recorded = footers.withColumn("num_rows", F.when(F.col("key") == "c.parquet", 99).otherwise(F.col("num_rows"))).withColumn(
        "schema_json", F.when(F.col("key") == "d.parquet", F.replace("schema_json", F.lit('"id"'), F.lit('"ID"'))).otherwise(F.col("schema_json"))
    )
    return root, keys, recorded


def test_only_files_that_pass_are_published(spark, landed, warehouse):
    root, keys, recorded = landed
    audit = rewrites.audit_and_publish(spark, keys, root, recorded, "audit.rows", warehouse)
    assert {tuple(r) for r in audit.collect()} == {
        ("a+b.parquet", 5, True, True, True), ("c.parquet", 3, False, True, False), ("d.parquet", 4, True, False, False),
    }
    assert sorted(r.id for r in read_table(spark, "audit.rows").collect()) == list(range(5))
    staged = read_table(spark, "audit.rows_staging").groupBy("staged_key").count().collect()
    assert {r.staged_key: r["count"] for r in staged}["c.parquet"] == 3


def test_without_a_passing_file_the_table_stays(spark, landed, warehouse):
    root, keys, recorded = landed
    ensure_namespace(spark, "audit")
    replace_table(spark.range(2), "audit.kept", warehouse)
    nothing = recorded.filter("false")
    assert rewrites.audit_and_publish(spark, keys, root, nothing, "audit.kept", warehouse).filter("published").isEmpty()
    assert read_table(spark, "audit.kept").count() == 2
    assert rewrites.audit_and_publish(spark, keys.limit(0), root, nothing, "audit.kept", warehouse).count() == 0


@pytest.fixture()
def trips(spark, odd_dir):
    return lake.trips(spark, odd_dir)


def test_compaction_keeps_every_row(spark, trips, warehouse):
    ensure_namespace(spark, "shape")
    replace_table(trips.repartition(30), "shape.trips", warehouse)
    first = rewrites.compact_table(spark, "shape.trips", tf.file_month(), warehouse).collect()
    assert same_rows(read_table(spark, "shape.trips"), trips)
    assert all(r.files_after == 1 and r.files_before == 30 for r in first)
    assert {r.group: r.table_rows for r in first} == {
        r.m: r["count"] for r in trips.groupBy(tf.file_month().alias("m")).count().collect()
    }
    # Small targets give several files a month, and a second run changes no row.
    again = rewrites.compact_table(spark, "shape.trips", tf.file_month(), warehouse, target_bytes=40_000).collect()
    assert same_rows(read_table(spark, "shape.trips"), trips)
    assert all(r.files_after == 1 for r in again)


def test_clustered_files_can_be_skipped(spark, trips, warehouse):
    ensure_namespace(spark, "shape")
    replace_table(trips, "shape.clustered", warehouse)
    files = rewrites.cluster_table(spark, "shape.clustered", "PULocationID", tf.PICKUP, warehouse).toPandas()
    assert same_rows(read_table(spark, "shape.clustered"), trips)
    assert len(files) >= 64 and files["n_rows"].max() <= 2 * files["n_rows"].mean()
    assert files["n_rows"].sum() == trips.count()
    days = [r[0] for r in trips.select(F.to_date(tf.PICKUP)).distinct().collect()]
    first, last = (files[f"{end}_{tf.PICKUP}"].dt.date for end in ("min", "max"))
    assert sum(((first <= d) & (d <= last)).mean() for d in days) / len(days) <= 0.25
    zones = [r[0] for r in trips.select("PULocationID").distinct().collect()]
    held = [((files["min_PULocationID"] <= z) & (z <= files["max_PULocationID"])).mean() for z in zones]
    assert sum(held) / len(held) <= 0.25


def test_every_file_has_a_task_of_its_own(spark, trips, warehouse):
    """Files of one task are named alike up to the task's number."""
    ensure_namespace(spark, "shape")
    replace_table(trips.repartition(30), "shape.dealt", warehouse)
    for rewrite in (
        lambda: rewrites.compact_table(spark, "shape.dealt", tf.file_month(), warehouse),
        lambda: rewrites.cluster_table(spark, "shape.dealt", "PULocationID", tf.PICKUP, warehouse),
    ):
        rewrite()
        files = [os.path.basename(f) for f in data_files(table_location(spark, "shape.dealt"))]
        assert len({f.split("-")[1] for f in files}) == len(files) > 1


CHANGES = "id int, note string, month string, change string, copies long"


@pytest.fixture()
def monthly(spark, warehouse):
    spark.sql("DROP TABLE IF EXISTS shape.monthly")
    rows = {"2025-01": [(1, None)] * 3 + [(2, "b")], "2025-02": [(3, "c")], "2025-03": [(4, "d")]}
    for month, values in rows.items():
        loads.replace_partition(spark.createDataFrame(values, "id int, note string"), "shape.monthly", "month", month, warehouse)
    return warehouse


def contents(spark):
    return Counter(tuple(r) for r in read_table(spark, "shape.monthly").collect())


def test_changes_touch_only_their_partitions(spark, monthly):
    untouched = [f for f in data_files(monthly) if "month=2025-02" in f]
    changes = [
        (1, None, "2025-01", "removed", 2), (5, None, "2025-01", "added", 2), (2, "b", "2025-01", "added", 1),
        (4, "d", "2025-03", "removed", 1), (6, "f", "2025-04", "added", 1),
    ]
    done = rewrites.apply_row_changes(spark, "shape.monthly", spark.createDataFrame(changes, CHANGES), "month", F.col("month"), monthly)
    assert done == ["2025-01", "2025-03", "2025-04"]
    assert contents(spark) == {
        (1, None, "2025-01"): 1, (2, "b", "2025-01"): 2, (5, None, "2025-01"): 2, (3, "c", "2025-02"): 1, (6, "f", "2025-04"): 1
    }
    assert {f.split("/")[-1] for f in read_table(spark, "shape.monthly").filter("month = '2025-02'").inputFiles()} == {
        f.split("/")[-1] for f in untouched
    }


def test_removing_rows_that_are_not_there_changes_nothing(spark, monthly):
    before = contents(spark)
    changes = spark.createDataFrame([(1, None, "2025-01", "removed", 4), (3, "c", "2025-02", "removed", 1)], CHANGES)
    with pytest.raises(ValueError, match="more often"):
        rewrites.apply_row_changes(spark, "shape.monthly", changes, "month", F.col("month"), monthly)
    assert contents(spark) == before
    assert rewrites.apply_row_changes(spark, "shape.monthly", changes.limit(0), "month", F.col("month"), monthly) == []


def test_changes_are_computed_once(spark, monthly):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def month(value):
        seen.add(1)
        return value

    changes = spark.createDataFrame([(2, "b", "2025-01", "removed", 1), (7, "g", "2025-02", "added", 1)], CHANGES)
    rewrites.apply_row_changes(spark, "shape.monthly", changes, "month", month("month"), monthly)
    assert seen.value == 2


def test_location_of_a_compacted_table_is_its_folder(spark, warehouse):
    ensure_namespace(spark, "shape")
    replace_table(spark.range(3), "shape.small", warehouse)
    rewrites.compact_table(spark, "shape.small", F.col("id") % 2, warehouse)
    assert table_location(spark, "shape.small").startswith(warehouse)
    assert read_table(spark, "shape.small").columns == ["id"]
