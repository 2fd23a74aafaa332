"""Streaming jobs over trip files the test lays out in waves, with restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tidewater.functions import trips as tf
from tidewater.plans.loads import canonical_trip_schema
from tidewater.sources import lake
from tidewater.streaming import trip_streams as ts


def _hourly(df):
    return {
        (r.window_start, r.PULocationID): r.trips
        for r in df.groupBy(tf.hour_floor(tf.PICKUP).alias("window_start"), "PULocationID")
        .agg(F.count(F.lit(1)).alias("trips"))
        .collect()
    }


def test_hourly_counts_survive_restarts(spark, small_dir, tmp_path):
    trips = lake.trips(spark, small_dir)
    keys = sorted(r.source_key for r in trips.select("source_key").distinct().collect())
    raw, changes, ckpt = str(tmp_path / "raw"), str(tmp_path / "changes"), str(tmp_path / "ckpt")
    waves = [keys[:4], keys[4:8], keys[8:]]

    def land(wave, i):
        trips.filter(F.col("source_key").isin(wave)).drop("source_key").coalesce(1).write.parquet(
            f"{raw}/wave{i}"
        )

    def run():
        return ts.hourly_zone_counts_stream(
            spark, raw, canonical_trip_schema(), "s.hourly", changes, ckpt
        )

    land(waves[0], 0)
    run()
    land(waves[1], 1)
    got = run()
    expected = _hourly(trips.filter(F.col("source_key").isin(waves[0] + waves[1])))
    assert {(r.window_start, r.PULocationID): r.trips for r in got.collect()} == expected

    land(waves[2], 2)
    final = run()
    assert {(r.window_start, r.PULocationID): r.trips for r in final.collect()} == _hourly(trips)


def test_stream_reads_files_of_any_age(spark, tmp_path):
    import time

    from tidewater.streaming.trip_streams import trip_stream

    folder, schema = tmp_path / "trips", spark.range(1).schema
    for first, age_days in ((0, 0), (10, 30)):
        spark.range(first, first + 10, numPartitions=1).write.mode("append").parquet(str(folder))
        for file in folder.glob("*.parquet"):
            os.utime(file, (time.time() - 86400 * age_days,) * 2)
        query = (
            trip_stream(spark, str(folder), schema).writeStream.format("parquet")
            .option("checkpointLocation", str(tmp_path / "checkpoint"))
            .trigger(availableNow=True).start(str(tmp_path / "read"))
        )
        query.awaitTermination()
    assert spark.read.schema(schema).parquet(str(tmp_path / "read")).distinct().count() == 20


def _trip_file(spark, path, pickups):
    """A trip file with the given pickup times in zone 7 and nulls elsewhere."""
    columns = [
        F.expr("CAST(p AS timestamp_ntz)").alias(f.name) if f.name == tf.PICKUP
        else F.lit(7 if f.name == "PULocationID" else None).cast(f.dataType).alias(f.name)
        for f in canonical_trip_schema().fields
    ]
    spark.createDataFrame([(p,) for p in pickups], "p string").coalesce(1).select(*columns).write.parquet(str(path))


@pytest.mark.parametrize("files_per_batch", [1, 2, None])
def test_finished_hours_do_not_depend_on_batches(spark, tmp_path, files_per_batch):
    raw = tmp_path / "raw"
    for month in range(1, 6):
        days = [f"2025-{month:02}-{day:02} 10:30:00" for day in (1, 1, 15, 28)]
        # The clock of one cab is a year ahead.
        _trip_file(spark, raw / f"trips_2025-{month:02}", days + ["2026-03-01 00:00:00"] * (month == 2))
        for file in (raw / f"trips_2025-{month:02}").glob("*.parquet"):
            os.utime(file, (1_700_000_000 + month * 100,) * 2)
    got = ts.hourly_zone_counts_with_lateness(
        spark, str(raw), canonical_trip_schema(), "s.finished", str(tmp_path / "table"), str(tmp_path / "ckpt"),
        files_per_batch=files_per_batch,
    )
    finished = {(r.window_start.month, r.window_start.day): r.trips for r in got.collect()}
    assert finished == {(m, d): 2 if d == 1 else 1 for m in range(1, 5) for d in (1, 15, 28) if (m, d) < (4, 26)}
    assert [r.source_key[:13] for r in spark.table("s.finished_misdated").collect()] == ["trips_2025-02"]


def _requests(spark, folder, rows):
    spark.createDataFrame(rows, "url string, key string, at string").select(
        "url", "key", F.expr("CAST(at AS timestamp_ntz)").alias("requested_at"), F.lit("test").alias("requested_by")
    ).coalesce(1).write.mode("append").parquet(str(folder))


def _landing(spark, tmp_path):
    listing = spark.createDataFrame([("raw", "old.bin")], "bucket string, key string")
    found = ts.land_requests_stream(
        spark, str(tmp_path / "requests"), listing, str(tmp_path / "raw"), str(tmp_path / "status"), str(tmp_path / "ckpt")
    )
    return {r.key: (r.status, r.size_bytes) for r in found.collect()}


def test_first_valid_request_decides(spark, tmp_path):
    for name, size in (("a", 10), ("b", 20)):
        (tmp_path / name).write_bytes(b"x" * size)
    a, b = (f"file://{tmp_path / name}" for name in "ab")
    _requests(
        spark,
        tmp_path / "requests",
        [
            (b, "k.bin", "2025-01-01 00:00:02"),
            (a, "k.bin", "2025-01-01 00:00:01"),
            (None, "k.bin", "2025-01-01 00:00:00"),
            (a, "old.bin", "2025-01-01 00:00:00"),
            (a, "_hidden/x.bin", "2025-01-01 00:00:00"),
            (f"{a}-missing", "late.bin", "2025-01-01 00:00:00"),
        ],
    )
    first = {"k.bin": ("landed", 10), "old.bin": ("skipped", None), "late.bin": ("failed", None)}
    assert _landing(spark, tmp_path) == first
    # A later request changes nothing, even with a URL that could be read.
    _requests(spark, tmp_path / "requests", [(b, "late.bin", "2025-01-02 00:00:00"), (b, "new.bin", "2025-01-02 00:00:00")])
    assert _landing(spark, tmp_path) == first | {"new.bin": ("landed", 20)}


def test_files_copied_before_a_stop_are_landed(spark, tmp_path, monkeypatch):
    (tmp_path / "a").write_bytes(b"x" * 10)
    _requests(spark, tmp_path / "requests", [(f"file://{tmp_path / 'a'}", "k.bin", "2025-01-01 00:00:00")])
    copy = ts.copy_requests

    def copy_and_stop(*args):
        copy(*args).collect()
        raise RuntimeError("stopped")

    monkeypatch.setattr(ts, "copy_requests", copy_and_stop)
    with pytest.raises(Exception, match="stopped"):
        _landing(spark, tmp_path)
    assert (tmp_path / "raw" / "k.bin").exists()
    os.utime(tmp_path / "raw" / "k.bin", (0, 0))
    monkeypatch.setattr(ts, "copy_requests", copy)
    assert _landing(spark, tmp_path) == {"k.bin": ("landed", 10)}
