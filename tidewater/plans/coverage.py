"""Gaps in what was loaded: days without trips, unproven snapshots and files never loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import trips as tf
from tidewater.operators import commit_graph as cg
from tidewater.plans.catalog import MAIN
from tidewater.sources import lake


def days_without_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Zone and day of the loaded months for which no trip was picked up.

    Only the list of loaded months, a few per year, reaches the driver.
    """
    months = trips.select(tf.file_month().alias("month")).distinct().filter(r"month RLIKE '^\\d{4}-\\d{2}$'")
    loaded = [r.month for r in months.collect()]
    every_zone = zones.select(F.col("LocationID").alias("PULocationID")).union(trips.select("PULocationID")).distinct()
    first = F.to_date(F.concat("month", F.lit("-01")))
    expected = every_zone.select("PULocationID", F.explode(F.lit(loaded).cast("array<string>")).alias("month")).select(
        "PULocationID", F.explode(F.sequence(first, F.last_day(first))).alias("day")
    )
    seen = trips.select("PULocationID", F.to_date(tf.PICKUP).alias("day")).distinct()
    return expected.join(seen, ["PULocationID", "day"], "left_anti")


def zone_day_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return days_without_trips(lake.trips(spark, data_dir), lake.zones(spark, data_dir))


ZONE_DAY_COVERAGE_SQL = r"""
WITH months AS (
  SELECT DISTINCT CAST(regexp_extract(source_key, '(\d{4}-\d{2})', 1) || '-01' AS DATE) AS first FROM taxi_trips
), days AS (
  SELECT CAST(unnest(generate_series(first, last_day(first), INTERVAL 1 DAY)) AS DATE) AS day FROM months
), zones AS (
  SELECT LocationID AS PULocationID FROM taxi_zones UNION SELECT PULocationID FROM taxi_trips
)
SELECT PULocationID, day FROM zones, days
EXCEPT SELECT PULocationID, CAST(tpep_pickup_datetime AS DATE) FROM taxi_trips
"""


def written_against_footers(
    commits: DataFrame, sources: DataFrame, footers: DataFrame, ref: str = MAIN, zone: str = "raw"
) -> DataFrame:
    """Rows that each snapshot on ``ref`` recorded, against the footers of the files it read.

    ``rows_match`` is null where there is nothing to compare: no recorded rows, no files,
    or a file without a footer.
    """
    counted = footers.filter(F.col("bucket") == zone).dropDuplicates(["key"]).select("key", "num_rows", F.lit(True).alias("found"))
    files = (
        sources.select("snapshot_id", "key").distinct()
        .join(counted, "key", "left")
        .groupBy("snapshot_id")
        .agg(
            F.count(F.lit(1)).alias("n_files"),
            F.count_if(F.isnull("found")).alias("files_without_footer"),
            F.sum("num_rows").alias("footer_rows"),
        )
    )
    written = cg.distinct_commits(commits).filter((F.col("ref_name") == ref) & F.col("snapshot_id").isNotNull())
    comparable = F.col("records_written").isNotNull() & (F.col("n_files") > 0) & (F.col("files_without_footer") == 0)
    return (
        written.join(files, "snapshot_id", "left")
        .select(
            "commit_id", "table_name", "snapshot_id", "records_written",
            *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_files", "files_without_footer", "footer_rows")],
        )
        .withColumn("rows_match", F.when(comparable, F.col("records_written") == F.col("footer_rows")))
    )


def table_size_by_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return written_against_footers(
        lake.commits(spark, data_dir), lake.snapshot_sources(spark, data_dir), lake.footers(spark, data_dir)
    )


TABLE_SIZE_BY_SNAPSHOT_SQL = """
WITH f AS (SELECT key, any_value(num_rows) AS num_rows FROM file_footers WHERE bucket = 'raw' GROUP BY 1),
s AS (
  SELECT snapshot_id, count(*) AS n, count(*) - count(f.key) AS missing, coalesce(sum(num_rows), 0) AS total
  FROM (SELECT DISTINCT * FROM snapshot_sources) LEFT JOIN f USING (key) GROUP BY 1
)
SELECT commit_id, table_name, c.snapshot_id, records_written, coalesce(n, 0) AS n_files,
       coalesce(missing, 0) AS files_without_footer, CAST(coalesce(total, 0) AS BIGINT) AS footer_rows,
       CASE WHEN n > 0 AND missing = 0 THEN records_written = total END AS rows_match
FROM (SELECT DISTINCT * FROM catalog_commits) c LEFT JOIN s ON s.snapshot_id = c.snapshot_id
WHERE ref_name = 'main' AND c.snapshot_id IS NOT NULL
"""


def never_loaded(
    objects: DataFrame, sources: DataFrame, commits: DataFrame, ref: str = MAIN, zone: str = "raw"
) -> DataFrame:
    """Visible, non-empty Parquet files of ``zone`` that no snapshot on ``ref`` was loaded from."""
    landed = objects.filter(
        (F.col("bucket") == zone) & (F.col("size") > 0) & F.col("key").endswith(".parquet") & ~F.col("key").rlike("(^|/)[._]")
    ).dropDuplicates(["key"])
    refs = commits.filter("snapshot_id IS NOT NULL").select("snapshot_id", "ref_name").distinct()
    loads = (
        sources.select("snapshot_id", "key").distinct()
        .join(refs, "snapshot_id")
        .groupBy("key")
        .agg(F.max(F.col("ref_name") == ref).alias("on_ref"))
    )
    return (
        landed.join(loads, "key", "left")
        .filter(~F.coalesce("on_ref", F.lit(False)))
        .select("key", F.col("size").alias("size_bytes"), "last_modified", F.col("on_ref").isNotNull().alias("on_branch"))
    )


def unloaded_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return never_loaded(
        lake.objects(spark, data_dir), lake.snapshot_sources(spark, data_dir), lake.commits(spark, data_dir)
    )


UNLOADED_RAW_FILES_SQL = """
WITH loads AS (
  SELECT s.key, bool_or(c.ref_name = 'main') AS on_main
  FROM snapshot_sources s JOIN catalog_commits c ON c.snapshot_id = s.snapshot_id GROUP BY 1
)
SELECT DISTINCT o.key, size AS size_bytes, last_modified, on_main IS NOT NULL AS on_branch
FROM raw_objects o LEFT JOIN loads l ON l.key = o.key
WHERE bucket = 'raw' AND size > 0 AND o.key LIKE '%.parquet' AND NOT regexp_matches(o.key, '(^|/)[._]')
  AND NOT coalesce(on_main, false)
"""
