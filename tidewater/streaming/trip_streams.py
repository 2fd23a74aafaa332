"""Streaming jobs over trip files arriving in a folder, and over landing requests.

All jobs use Structured Streaming's file source and keep their progress in a
checkpoint folder, so a stop (or a lost driver) followed by a restart
resumes where it left off: every input file is processed exactly once.
Sinks are exactly-once too:

- append-only results go to Spark's Parquet file sink, whose commit log
  (``_spark_metadata``) lists only the files of committed batches; a view
  over the sink folder publishes them as a table;
- a running aggregate without lateness bound runs in update mode; each
  batch appends the totals it changed to a change log under its batch id
  (skipped when replayed), and a view keeps the latest total per key.

``run_until_idle`` runs a query with ``availableNow``: it processes what is
present, in bounded micro-batches, and stops; calling it again later is a
restart from the checkpoint.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tidewater.functions import trips as tf
from tidewater.functions.keys import key_reason
from tidewater.plans.storage import present_keys
from tidewater.session import scratch_dir
from tidewater.sources.files import is_written, root_path, zone_path
from tidewater.sources.landing import STATUS_SCHEMA, copy_requests
from tidewater.sources.tables import (
    ensure_namespace,
    quote_path,
    quoted_name,
    read_table,
    split_name,
)

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_EPOCH = _dt.datetime(1970, 1, 1)


def use_disk_backed_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (spills to local disk, checkpoints to the
    shared folder) unless the session chose a provider; deduplication state
    grows with the distinct rows seen."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def run_until_idle(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# By default a stream skips files much older than the newest one it has seen. Files are
# loaded here whatever their age.
ANY_AGE = "36500d"


def _file_stream(spark: SparkSession, schema: T.StructType | str, files_per_batch: int | None) -> DataStreamReader:
    reader = spark.readStream.schema(schema).option("maxFileAge", ANY_AGE)
    return reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader


def trip_stream(
    spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int | None = None
) -> DataFrame:
    """Trip files of ``folder`` (searched recursively) as a stream, oldest first.

    A batch takes all files that have arrived, or at most ``files_per_batch``.
    """
    return _file_stream(spark, schema, files_per_batch).option("recursiveFileLookup", "true").parquet(folder)


def key_of_file(root: str) -> Column:
    """The object key of the file a row was read from, relative to ``root``.

    ``_metadata.file_path`` is a URI, so it is percent-decoded ('+' kept).
    """
    prefix = root_path(root) + "/"
    path = F.url_decode(F.regexp_replace(F.col("_metadata.file_path"), r"\+", "%2B"))
    start = F.instr(path, F.lit(prefix)) + F.lit(len(prefix))
    return path.substr(start, F.lit(1 << 30))


def _publish_sink(spark: SparkSession, table: str, folder: str) -> DataFrame:
    ns = ".".join(split_name(table)[:-1])
    ensure_namespace(spark, ns)
    spark.sql(f"CREATE OR REPLACE VIEW {quoted_name(table)} AS SELECT * FROM parquet.{quote_path(folder)}")
    return read_table(spark, table)


# --------------------------------------------------------------------------
# Appending files to a table


def append_trip_files(
    spark: SparkSession,
    raw_root: str,
    schema: T.StructType,
    table: str,
    table_folder: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append every trip file that arrives under ``raw_root`` to ``table``, once.

    Each row carries ``source_key``, the key of its file. Restarts resume
    from ``checkpoint``; rows repeated in a file stay repeated, and no file
    is appended twice.
    """
    rows = trip_stream(spark, raw_root, schema, files_per_batch).withColumn(
        "source_key", key_of_file(raw_root)
    )
    query = (
        rows.writeStream.format("parquet")
        .option("path", table_folder)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    run_until_idle(query)
    return _publish_sink(spark, table, table_folder)


# --------------------------------------------------------------------------
# Deduplicating across batches


def dedupe_trip_stream(
    spark: SparkSession,
    raw_root: str,
    schema: T.StructType,
    table: str,
    table_folder: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append each distinct trip once, whatever file or batch repeats it.

    Two rows are repeats when all trip columns (not the file key) are equal,
    nulls equal. The seen-row state lives in the checkpoint, so repeats are
    caught across restarts; the first occurrence keeps its ``source_key``.
    """
    use_disk_backed_state(spark)
    cols = [f.name for f in schema.fields]
    rows = (
        trip_stream(spark, raw_root, schema, files_per_batch)
        .withColumn("source_key", key_of_file(raw_root))
        .dropDuplicates(cols)
    )
    query = (
        rows.writeStream.format("parquet")
        .option("path", table_folder)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    run_until_idle(query)
    return _publish_sink(spark, table, table_folder)


# --------------------------------------------------------------------------
# Hourly counts


def hourly_zone_counts_stream(
    spark: SparkSession,
    raw_root: str,
    schema: T.StructType,
    table: str,
    changes_folder: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain pickups per zone and clock hour; no row is ever dropped as late.

    Without a lateness bound every window stays open, so the query runs in
    update mode: each batch emits only the (hour, zone) counts it changed,
    with their new totals. Those rows are appended to a change log under
    their batch id, and the table is a view keeping the latest total per
    (hour, zone). A batch's writes are proportional to what it changed, not
    to the history; a replayed batch whose rows are already committed is
    skipped.
    """
    counts = (
        trip_stream(spark, raw_root, schema, files_per_batch)
        .groupBy(F.window(tf.PICKUP, "1 hour").alias("w"), F.col("PULocationID"))
        .agg(F.count(F.lit(1)).alias("trips"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "PULocationID",
            "trips",
        )
    )

    def record(batch: DataFrame, batch_id: int) -> None:
        folder = zone_path(changes_folder, f"batch_id={batch_id}")
        if not is_written(spark, folder):
            batch.write.mode("append").parquet(folder)

    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(record)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_until_idle(query)
    return publish_change_log(spark, table, changes_folder)


def publish_change_log(spark: SparkSession, table: str, changes_folder: str) -> DataFrame:
    """Point ``table`` at the latest total per (hour, zone) in a change log."""
    ensure_namespace(spark, ".".join(split_name(table)[:-1]))
    keys = "window_start, window_end, PULocationID"
    spark.sql(
        f"CREATE OR REPLACE VIEW {quoted_name(table)} AS SELECT {keys}, max_by(trips, batch_id) AS trips "
        f"FROM parquet.{quote_path(changes_folder)} GROUP BY {keys}"
    )
    return read_table(spark, table)


def _as_instant(col: str) -> Column:
    """A wall-clock timestamp_ntz as the UTC instant it names (zone independent)."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", tf.wall_clock(_EPOCH), F.col(col)))


def _as_wall_clock(instant: Column) -> Column:
    return tf.utc_wall_clock(instant)


def hourly_zone_counts_with_lateness(
    spark: SparkSession,
    raw_root: str,
    schema: T.StructType,
    table: str,
    table_folder: str,
    checkpoint: str,
    lateness: str = "32 days",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Hourly pickups per zone, each window final once the stream has moved
    ``lateness`` past its end; rows arriving after that are dropped.

    Finalized windows are appended exactly once (append mode), so state
    holds only the open windows, not the whole history.

    A file spans a month, so the default lateness keeps every row of files that
    arrive in the order of their months, however many a batch takes. A pickup
    outside its file's month is a clock error. It would move the watermark past
    trips still to come, so such rows go to the table ``<table>_misdated`` instead.
    """
    rows = trip_stream(spark, raw_root, schema, files_per_batch).withColumn("source_key", key_of_file(raw_root))
    in_month = F.coalesce(tf.month_of(tf.PICKUP) == tf.file_month("source_key"), F.lit(False))
    counts = (
        rows.filter(in_month)
        .withColumn("_event", _as_instant(tf.PICKUP))
        .withWatermark("_event", lateness)
        .groupBy(F.window("_event", "1 hour").alias("w"), F.col("PULocationID"))
        .agg(F.count(F.lit(1)).alias("trips"))
        .select(
            _as_wall_clock(F.col("w.start")).alias("window_start"),
            _as_wall_clock(F.col("w.end")).alias("window_end"),
            "PULocationID",
            "trips",
        )
    )
    for result, ending in ((rows.filter(~in_month), "_misdated"), (counts, "")):
        query = (
            result.writeStream.format("parquet")
            .option("path", table_folder + ending)
            .option("checkpointLocation", checkpoint + ending)
            .outputMode("append")
            .trigger(availableNow=True)
            .start()
        )
        run_until_idle(query)
        published = _publish_sink(spark, table + ending, table_folder + ending)
    return published


# --------------------------------------------------------------------------
# Landing requests as a stream


def manifest_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    schema = "url string, key string, requested_at timestamp_ntz, requested_by string"
    return _file_stream(spark, schema, files_per_batch).parquet(folder)


def land_requests_stream(
    spark: SparkSession,
    requests_folder: str,
    listing: DataFrame,
    raw_root: str,
    status_folder: str,
    checkpoint: str,
    zone: str = "raw",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Land files as landing requests arrive: ``key, status, size_bytes, error`` per key.

    The first valid request for a key, by time and then URL, decides its outcome; later
    ones are ignored, even with another URL. Keys that ``listing`` shows in the zone are
    ``skipped``; the rest are copied by executors and ``landed`` or ``failed``.

    Each batch first saves which requests it acts on and which of their keys are present,
    and then copies. A stop in between or after the copies changes no status: the restart
    reads what was saved, and reports files that the first attempt copied as landed.
    """
    decided, statuses = zone_path(status_folder, "decided"), zone_path(status_folder, "statuses")
    columns = "url string, key string, present boolean, batch_id bigint"
    valid = manifest_stream(spark, requests_folder, files_per_batch).filter(key_reason().isNull())

    def decide(batch: DataFrame, batch_id: int, folder: str) -> None:
        first = batch.groupBy("key").agg(F.min_by("url", F.struct("requested_at", "url")).alias("url"))
        if batch_id > 0:
            earlier = spark.read.schema(columns).parquet(decided).filter(F.col("batch_id") < batch_id)
            first = first.join(earlier, "key", "left_anti")
        present = present_keys(listing, zone).withColumn("present", F.lit(True))
        first = first.join(present, "key", "left").select("url", "key", F.coalesce("present", F.lit(False)).alias("present"))
        first.write.mode("append").parquet(folder)

    def land(batch: DataFrame, batch_id: int) -> None:
        plan, done = (zone_path(folder, f"batch_id={batch_id}") for folder in (decided, statuses))
        if is_written(spark, done):
            return
        if not is_written(spark, plan):
            decide(batch, batch_id, plan)
        requests = spark.read.parquet(plan).dropDuplicates(["key"])
        skipped = requests.filter("present").select(
            "key",
            F.lit("skipped").alias("status"),
            F.lit(None).cast("bigint").alias("size_bytes"),
            F.lit(None).cast("string").alias("error"),
        )
        # None of these keys was in the zone before, so a file found there now was landed here.
        pending = requests.filter("NOT present").select("url", "key")
        copied = copy_requests(pending, raw_root, 0.0, spark.sparkContext.defaultParallelism)
        skipped.unionByName(copied).write.mode("append").parquet(done)

    query = (
        valid.writeStream.foreachBatch(land)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_until_idle(query)
    # A write that stopped part way and was repeated leaves two rows for some keys.
    latest = F.max(F.struct("status", "size_bytes", "error")).alias("latest")
    return spark.read.schema(STATUS_SCHEMA).parquet(statuses).groupBy("key").agg(latest).select("key", "latest.*")


def scratch_for(spark: SparkSession, label: str) -> dict[str, str]:
    """Folders for one streaming job under the shared checkpoint folder."""
    base = scratch_dir(spark, label)
    return {"checkpoint": f"{base}/checkpoint", "table": f"{base}/table", "status": f"{base}/status"}

