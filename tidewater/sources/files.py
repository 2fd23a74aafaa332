"""Files in storage zones: create a zone, list it, and read Parquet footers.

Zones are root URIs: ``file:`` or a bare path here, ``s3a://``, ``hdfs://``
or ``abfss://`` on a cluster. Listing goes through Spark's ``binaryFile``
source without its ``content`` column, so no file body is read. Footers are
read by the executors, one task per slice of files, with pyarrow; only
metadata pages are fetched.

Functions that run inside tasks are defined inside the function that ships
them, so they travel with the task and need nothing but pyarrow there.
"""

from __future__ import annotations

from collections.abc import Callable

from pyarrow.fs import FileSystem
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.keys import size_mb
from tidewater.functions.trips import utc_wall_clock


def zone_path(root: str, key: str) -> str:
    return f"{root.rstrip('/')}/{key}"


def storage_opener(
    spark: SparkSession, create_buckets: bool = False
) -> Callable[[str], tuple[FileSystem, str]]:
    """A function from a URI or bare path to its pyarrow filesystem and the path there.

    A bare path lies on the storage that Spark takes for it (``fs.defaultFS``). S3 buckets are
    opened with the endpoint, region and keys that the session gives Spark's own reader
    (``spark.hadoop.fs.s3a.*``). The function travels with tasks, which need nothing but
    pyarrow to call it.
    """

    def setting(name: str) -> str | None:
        return spark.conf.get(f"spark.hadoop.fs.s3a.{name}", None)

    given = {
        "endpoint_override": setting("endpoint"),
        "region": setting("endpoint.region"),
        "access_key": setting("access.key"),
        "secret_key": setting("secret.key"),
        "session_token": setting("session.token"),
        "scheme": "http" if setting("connection.ssl.enabled") == "false" else None,
    }
    s3 = {name: value for name, value in given.items() if value}
    if create_buckets:
        s3["allow_bucket_creation"] = True
    default_root = (spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS") or "file:///").rstrip("/")

    def open_storage(uri):
        from pyarrow import fs as pafs

        if "://" not in uri and not uri.startswith("file:") and not default_root.startswith("file:"):
            uri = default_root + uri
        scheme, _, path = uri.rpartition("://")
        if scheme in ("s3", "s3a", "s3n"):
            return (pafs.S3FileSystem(**s3), path) if s3 else pafs.FileSystem.from_uri(f"s3://{path}")
        if scheme:
            return pafs.FileSystem.from_uri(uri)
        return pafs.LocalFileSystem(), uri.removeprefix("file:")

    return open_storage


def ensure_zone(spark: SparkSession, root: str) -> None:
    """Create a zone's root folder, and on S3 its bucket, if missing."""
    filesystem, path = storage_opener(spark, create_buckets=True)(root)
    filesystem.create_dir(path, recursive=True)


def is_written(spark: SparkSession, folder: str) -> bool:
    """Whether a Spark job finished writing ``folder``."""
    filesystem, path = storage_opener(spark)(zone_path(folder, "_SUCCESS"))
    return filesystem.get_file_info(path).is_file


def root_path(root: str) -> str:
    """The part of a root URI after its scheme."""
    return root.rpartition("://")[2].removeprefix("file:").rstrip("/")


def list_zone(spark: SparkSession, root: str, zone: str | None = None) -> DataFrame:
    """Visible files under ``root`` as ``bucket, key, size, last_modified``.

    Spark skips zero-byte files and names starting with '_' or '.', as any
    Parquet reader of the zone would. A missing root lists as empty; any
    other error propagates. Keys come from ``path``, which is not
    percent-encoded, relative to the root; ``last_modified`` is UTC.
    """
    schema = "bucket string, key string, size bigint, last_modified timestamp_ntz"
    try:
        raw = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(root)
            .select("path", "length", "modificationTime")
        )
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return spark.createDataFrame([], schema)
        raise
    prefix = root_path(root) + "/"
    start = F.instr(F.col("path"), F.lit(prefix)) + F.lit(len(prefix))
    return raw.select(
        F.lit(zone or prefix.rstrip("/").rsplit("/", 1)[-1]).alias("bucket"),
        F.col("path").substr(start, F.lit(1 << 30)).alias("key"),
        F.col("length").alias("size"),
        utc_wall_clock("modificationTime").alias("last_modified"),
    )


def list_files(spark: SparkSession, root: str, zone: str | None = None) -> DataFrame:
    """Keys of a zone with sizes in bytes and in MiB (one decimal, ties to even)."""
    return list_zone(spark, root, zone).select(
        "bucket", "key", F.col("size").alias("size_bytes"), size_mb("size").alias("size_mb")
    )


def zone_summary(spark: SparkSession, zones: dict[str, str]) -> DataFrame:
    """Visible files and bytes per named zone root; an empty or missing zone reports zeros."""
    from tidewater.plans.storage import zone_totals

    listings = [list_zone(spark, root, name) for name, root in zones.items()]
    listing = listings[0]
    for more in listings[1:]:
        listing = listing.unionByName(more)
    return zone_totals(spark, listing.withColumn("etag", F.lit(None).cast("string")), list(zones))


FOOTER_COLUMNS = (
    "bucket string, key string, num_rows bigint, num_row_groups int, "
    "created_by string, schema_json string"
)


def read_footers(spark: SparkSession, keys: DataFrame, root: str, zone: str = "raw") -> DataFrame:
    """Footers of the Parquet files named by ``keys.key`` under ``root``, read in parallel.

    One row per file in the shape of a footer table: row and row-group
    counts, the writer, and the schema as JSON with Arrow type names
    (``int32``, ``int64``, ``double``, ``string``, ``timestamp[us]``).
    """
    root_uri = root.rstrip("/")
    open_storage = storage_opener(spark)

    def read_batch(batches):
        import json
        from concurrent.futures import ThreadPoolExecutor

        import pandas as pd
        import pyarrow.parquet as pq

        filesystem, base = open_storage(root_uri)

        def footer(key):
            with filesystem.open_input_file(f"{base}/{key}") as fh:
                meta = pq.ParquetFile(fh).metadata
                schema = meta.schema.to_arrow_schema()
            fields = [
                {"name": f.name, "type": str(f.type), "nullable": f.nullable, "metadata": {}}
                for f in schema
            ]
            return (
                zone,
                key,
                meta.num_rows,
                meta.num_row_groups,
                meta.created_by,
                json.dumps({"type": "struct", "fields": fields}, separators=(",", ":")),
            )

        # Footer reads are small and wait on storage, so several run at once per task.
        with ThreadPoolExecutor(max_workers=8) as pool:
            for pdf in batches:
                out = list(pool.map(footer, pdf["key"]))
                yield pd.DataFrame(
                    out,
                    columns=["bucket", "key", "num_rows", "num_row_groups", "created_by", "schema_json"],
                )

    files = keys.select("key").distinct()
    n = max(1, min(int(spark.conf.get("spark.sql.shuffle.partitions")), 1 << 12))
    return files.repartition(n, "key").mapInPandas(read_batch, FOOTER_COLUMNS)
