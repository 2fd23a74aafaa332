"""Storage zones: listings, landing requests and what is pending.

The inputs are an object listing (``bucket, key, size, last_modified,
etag``; an object-store inventory report, or :func:`tidewater.sources.files.list_zone`
over a real root) and a landing manifest (``url, key, requested_at,
requested_by``). Listings may repeat rows where pages overlap; rows with the
same bucket and key are copies, so they are deduplicated on that pair
before anything is counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions import keys as kf
from tidewater.functions.trips import month_of
from tidewater.sources import lake

RAW_ZONE = "raw"
# Zones reported by zone_summary when no list is given.
DEFAULT_ZONES = ["raw", "bronze", "gold", "iceberg", "logs", "warehouse"]


def distinct_objects(listing: DataFrame) -> DataFrame:
    """One row per (bucket, key); repeated listing rows are copies."""
    return listing.dropDuplicates(["bucket", "key"])


def visible_objects(listing: DataFrame) -> DataFrame:
    """Objects a Parquet reader would see: non-empty and with no hidden segment."""
    return distinct_objects(listing).filter((F.col("size") > 0) & ~kf.is_hidden_key("key"))


def visible_files(listing: DataFrame) -> DataFrame:
    return visible_objects(listing).select(
        "bucket",
        "key",
        F.col("size").alias("size_bytes"),
        kf.size_mb("size").alias("size_mb"),
    )


def list_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return visible_files(lake.objects(spark, data_dir))


_VISIBLE_SQL = """
SELECT DISTINCT bucket, key, size, last_modified, etag FROM raw_objects
WHERE size > 0 AND NOT regexp_matches(key, '(^|/)[._]')
"""

LIST_FILES_SQL = f"""
SELECT bucket, key, size AS size_bytes, round_even(size / 1048576, 1) AS size_mb
FROM ({_VISIBLE_SQL})
"""


def zone_totals(spark: SparkSession, listing: DataFrame, zones: list[str]) -> DataFrame:
    """Visible files and bytes per zone in ``zones``; an empty zone reports zeros."""
    wanted = spark.createDataFrame([(z,) for z in zones], "zone string")
    totals = (
        visible_objects(listing)
        .groupBy(F.col("bucket").alias("zone"))
        .agg(F.count(F.lit(1)).alias("n_files"), F.sum("size").alias("total_bytes"))
    )
    return wanted.join(totals, "zone", "left").select(
        "zone",
        F.coalesce("n_files", F.lit(0)).cast("bigint").alias("n_files"),
        F.coalesce("total_bytes", F.lit(0)).cast("bigint").alias("total_bytes"),
    )


def zone_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_totals(spark, lake.objects(spark, data_dir), DEFAULT_ZONES)


ZONE_SUMMARY_SQL = f"""
SELECT z.zone, CAST(count(v.key) AS BIGINT) AS n_files,
       CAST(coalesce(sum(v.size), 0) AS BIGINT) AS total_bytes
FROM (VALUES ('raw'), ('bronze'), ('gold'), ('iceberg'), ('logs'), ('warehouse')) z(zone)
LEFT JOIN ({_VISIBLE_SQL}) v ON v.bucket = z.zone
GROUP BY z.zone
"""


def small_file_fragmentation(listing: DataFrame, small_bytes: int = kf.MIB) -> DataFrame:
    """Files, small files, bytes and mean size per zone and top-level folder."""
    return (
        visible_objects(listing)
        .groupBy(F.col("bucket"), kf.top_prefix("key").alias("prefix"))
        .agg(
            F.count(F.lit(1)).alias("n_files"),
            F.count_if(F.col("size") < small_bytes).alias("n_small"),
            F.sum("size").alias("total_bytes"),
        )
        .withColumn("avg_bytes", F.col("total_bytes") / F.col("n_files"))
    )


def small_files_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return small_file_fragmentation(lake.objects(spark, data_dir))


SMALL_FILES_REPORT_SQL = f"""
SELECT bucket, split_part(key, '/', 1) AS prefix, count(*) AS n_files,
       count(*) FILTER (WHERE size < 1048576) AS n_small,
       CAST(sum(size) AS BIGINT) AS total_bytes, sum(size) / count(*) AS avg_bytes
FROM ({_VISIBLE_SQL}) GROUP BY 1, 2
"""


def monthly_growth(listing: DataFrame) -> DataFrame:
    """Objects and bytes landed per zone and month, with the zone's running total."""
    monthly = (
        distinct_objects(listing)
        .groupBy(F.col("bucket"), month_of("last_modified").alias("month"))
        .agg(F.count(F.lit(1)).alias("n_objects"), F.sum("size").alias("bytes"))
    )
    w = Window.partitionBy("bucket").orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return monthly.withColumn("cumulative_bytes", F.sum("bytes").over(w).cast("bigint"))


def storage_growth_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_growth(lake.objects(spark, data_dir))


STORAGE_GROWTH_BY_MONTH_SQL = """
WITH m AS (
  SELECT bucket, strftime(last_modified, '%Y-%m') AS month, count(*) AS n_objects,
         CAST(sum(size) AS BIGINT) AS bytes
  FROM (SELECT DISTINCT bucket, key, size, last_modified, etag FROM raw_objects) GROUP BY 1, 2
)
SELECT bucket, month, n_objects, bytes,
       CAST(sum(bytes) OVER (PARTITION BY bucket ORDER BY month) AS BIGINT) AS cumulative_bytes
FROM m
"""


def identical_objects(listing: DataFrame) -> DataFrame:
    """Non-empty objects sharing an etag and size, with every location holding one."""
    return (
        distinct_objects(listing)
        .filter(F.col("size") > 0)
        .groupBy("etag", F.col("size").alias("size_bytes"))
        .agg(
            F.count(F.lit(1)).alias("n_objects"),
            F.sort_array(F.collect_list(F.concat_ws("/", "bucket", "key"))).alias("locations"),
        )
        .filter(F.col("n_objects") >= 2)
    )


def duplicate_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return identical_objects(lake.objects(spark, data_dir))


DUPLICATE_OBJECTS_SQL = """
SELECT etag, size AS size_bytes, count(*) AS n_objects, list_sort(list(bucket || '/' || key)) AS locations
FROM (SELECT DISTINCT bucket, key, size, etag FROM raw_objects WHERE size > 0)
GROUP BY 1, 2 HAVING count(*) >= 2
"""

def buckets(listing: DataFrame) -> DataFrame:
    """The zones a listing covers."""
    return listing.select("bucket").distinct()


def raw_trip_file_profile(listing: DataFrame, trips: DataFrame, zone: str = RAW_ZONE) -> DataFrame:
    """Each trip file of the zone with its size and the rows and columns loaded from it.

    The per-file row counts are one aggregation over the loaded trips; the
    column list is the trip table's own (its ``source_key`` excluded), so no
    file body is read.
    """
    columns = [c for c in trips.columns if c != "source_key"]
    rows = trips.groupBy(F.col("source_key").alias("key")).agg(F.count(F.lit(1)).alias("row_count"))
    return (
        distinct_objects(listing)
        .filter(F.col("bucket") == zone)
        .join(rows, "key")
        .select(
            "key",
            F.col("size").alias("size_bytes"),
            kf.size_mb("size").alias("size_mb"),
            "row_count",
            F.lit(len(columns)).cast("int").alias("n_columns"),
            F.lit(",".join(columns)).alias("column_names"),
        )
    )


def verify_raw_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    import logging

    listing = lake.objects(spark, data_dir)
    names = [r.bucket for r in buckets(listing).orderBy("bucket").collect()]
    logging.getLogger("tidewater.storage").info("buckets: %s", ", ".join(names))
    return raw_trip_file_profile(listing, lake.trips(spark, data_dir))


def _trip_column_list() -> str:
    from tidewater.functions.trips import TRIP_COLUMNS

    return ",".join(n for n, _ in TRIP_COLUMNS)


VERIFY_RAW_ZONE_SQL = f"""
SELECT o.key, o.size AS size_bytes, round_even(o.size / 1048576, 1) AS size_mb, t.n AS row_count,
       CAST(20 AS INTEGER) AS n_columns, '{_trip_column_list()}' AS column_names
FROM (SELECT DISTINCT bucket, key, size FROM raw_objects WHERE bucket = 'raw') o
JOIN (SELECT source_key, count(*) AS n FROM taxi_trips GROUP BY 1) t ON t.source_key = o.key
"""

# --------------------------------------------------------------------------
# Landing requests


def request_reasons(manifest: DataFrame) -> DataFrame:
    """Each distinct (url, key) request with the first reason to reject it, or null.

    A key requested with two or more distinct non-null URLs is a conflict:
    all of its requests are rejected, since copying either URL would be a
    guess. Keys and URLs compare exactly.
    """
    pairs = manifest.select("url", "key").distinct()
    conflicts = (
        pairs.groupBy("key")
        .agg(F.count("url").alias("_n_urls"))
        .filter(F.col("_n_urls") >= 2)
        .select("key", F.lit(True).alias("_conflict"))
    )
    reason = F.coalesce(
        kf.key_reason("url", "key"),
        F.when(F.col("_conflict"), F.lit("conflicting_url")),
    )
    return pairs.join(conflicts, "key", "left").select("url", "key", reason.alias("reason"))


def rejected_requests(manifest: DataFrame) -> DataFrame:
    return request_reasons(manifest).filter(F.col("reason").isNotNull())


def valid_requests(manifest: DataFrame) -> DataFrame:
    """Distinct (url, key) requests that can be copied safely."""
    return request_reasons(manifest).filter(F.col("reason").isNull()).select("url", "key")


def manifest_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return rejected_requests(lake.manifest(spark, data_dir))


_REASON_SQL = """
WITH p AS (SELECT DISTINCT url, key FROM landing_manifest),
c AS (SELECT key FROM p GROUP BY key HAVING count(url) >= 2),
r AS (
  SELECT p.url, p.key, CASE
    WHEN p.url IS NULL THEN 'null_url'
    WHEN p.key = '' THEN 'empty_key'
    WHEN regexp_matches(p.key, '^\\s|\\s$') THEN 'padded_key'
    WHEN starts_with(p.key, '/') THEN 'absolute_key'
    WHEN list_contains(string_split(p.key, '/'), '..') THEN 'parent_segment'
    WHEN regexp_matches(p.key, '(^|/)[._]') THEN 'hidden_key'
    WHEN p.key IN (SELECT key FROM c) THEN 'conflicting_url'
  END AS reason
  FROM p
)
"""

MANIFEST_VALIDATION_SQL = _REASON_SQL + "SELECT url, key, reason FROM r WHERE reason IS NOT NULL"


def present_keys(listing: DataFrame, zone: str = RAW_ZONE) -> DataFrame:
    """Keys listed in a zone at any size, hidden or not."""
    return listing.filter(F.col("bucket") == zone).select("key").distinct()


def pending_requests(manifest: DataFrame, listing: DataFrame, zone: str = RAW_ZONE) -> DataFrame:
    """Valid requests whose key is not yet in the zone; presence is by key alone."""
    return valid_requests(manifest).join(present_keys(listing, zone), "key", "left_anti").select(
        "url", "key"
    )


def pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return pending_requests(lake.manifest(spark, data_dir), lake.objects(spark, data_dir))


PENDING_FILES_SQL = _REASON_SQL + """
SELECT url, key FROM r WHERE reason IS NULL
AND key NOT IN (SELECT key FROM raw_objects WHERE bucket = 'raw')
"""


def requested_vs_landed(manifest: DataFrame, listing: DataFrame, zone: str = RAW_ZONE) -> DataFrame:
    """Requested keys never landed, and landed Parquet files nobody requested."""
    landed = (
        visible_objects(listing)
        .filter((F.col("bucket") == zone) & F.col("key").endswith(".parquet"))
        .select("key", F.lit(True).alias("_landed"))
    )
    requested = valid_requests(manifest).select("key").distinct().withColumn("_req", F.lit(True))
    side = (
        F.when(F.col("_req") & F.col("_landed").isNull(), F.lit("requested_only"))
        .when(F.col("_landed") & F.col("_req").isNull(), F.lit("landed_only"))
    )
    return (
        requested.join(landed, "key", "full_outer")
        .select("key", side.alias("side"))
        .filter(F.col("side").isNotNull())
    )


def listing_manifest_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    return requested_vs_landed(lake.manifest(spark, data_dir), lake.objects(spark, data_dir))


LISTING_MANIFEST_DIFF_SQL = _REASON_SQL + f""",
l AS (SELECT DISTINCT key FROM ({_VISIBLE_SQL}) WHERE bucket = 'raw' AND ends_with(key, '.parquet')),
q AS (SELECT DISTINCT key FROM r WHERE reason IS NULL)
SELECT key, 'requested_only' AS side FROM q WHERE key NOT IN (SELECT key FROM l)
UNION ALL
SELECT key, 'landed_only' AS side FROM l WHERE key NOT IN (SELECT key FROM q)
"""


def request_to_landing(manifest: DataFrame, listing: DataFrame, zone: str = RAW_ZONE) -> DataFrame:
    """Seconds from a key's first valid request to its object's last modification.

    One row per valid requested key that the zone lists. A negative
    latency means the object was already there when it was first requested
    (the request was a no-op). Requests are aggregated per key before the
    join, so a key requested many times costs one row.
    """
    keys = valid_requests(manifest).select("key").distinct()
    first = (
        manifest.join(keys, "key", "left_semi")
        .groupBy("key")
        .agg(F.min("requested_at").alias("first_requested_at"))
    )
    landed = distinct_objects(listing).filter(F.col("bucket") == zone).select(
        "key", F.col("last_modified").alias("landed_at")
    )
    return first.join(landed, "key").select(
        "key",
        "first_requested_at",
        "landed_at",
        F.timestamp_diff("SECOND", F.col("first_requested_at"), F.col("landed_at")).alias("latency_s"),
    )


def landing_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return request_to_landing(lake.manifest(spark, data_dir), lake.objects(spark, data_dir))


LANDING_LATENCY_SQL = _REASON_SQL + """,
f AS (SELECT key, min(requested_at) AS first_requested_at FROM landing_manifest
      WHERE key IN (SELECT key FROM r WHERE reason IS NULL) GROUP BY key),
o AS (SELECT DISTINCT key, last_modified FROM raw_objects WHERE bucket = 'raw')
SELECT f.key, f.first_requested_at, o.last_modified AS landed_at,
       date_diff('second', f.first_requested_at, o.last_modified) AS latency_s
FROM f JOIN o ON o.key = f.key
"""


def arrival_delay(listing: DataFrame, zone: str = RAW_ZONE) -> DataFrame:
    """Per monthly trip file in the zone: when it landed, relative to its month's end.

    ``delay_hours`` is the whole hours from the first instant after the file
    month to the object's last modification; negative when the file landed
    before its month was over.
    """
    from tidewater.functions import footers as ff
    from tidewater.functions import trips as tf

    files = distinct_objects(listing).filter((F.col("bucket") == zone) & ff.is_trip_key("key"))
    month = ff.trip_key_month("key")
    return files.select(
        "key",
        month.alias("file_month"),
        F.col("last_modified").alias("landed_at"),
        F.timestamp_diff("HOUR", tf.next_month_start(month), F.col("last_modified")).alias("delay_hours"),
    )


def late_file_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrival_delay(lake.objects(spark, data_dir))


def _late_file_arrivals_sql() -> str:
    from tidewater.functions.footers import TRIP_KEY_PATTERN

    return f"""
SELECT key, regexp_extract(key, '{TRIP_KEY_PATTERN}', 1) AS file_month, last_modified AS landed_at,
       CAST(trunc((epoch(last_modified) - epoch(CAST(regexp_extract(key, '{TRIP_KEY_PATTERN}', 1)
                   || '-01' AS TIMESTAMP) + INTERVAL 1 MONTH)) / 3600) AS BIGINT) AS delay_hours
FROM (SELECT DISTINCT bucket, key, last_modified FROM raw_objects)
WHERE bucket = 'raw' AND regexp_matches(key, '{TRIP_KEY_PATTERN}')
"""


LATE_FILE_ARRIVALS_SQL = _late_file_arrivals_sql()
