"""Load jobs: land trip files, publish them as tables, and prove the load.

Every job keeps the published table intact when any step before the swap
fails: landing failures, unreadable files and mixed schemas all raise
before :func:`tidewater.sources.tables.replace_table` runs, and that swap
itself leaves the previous version readable if its write fails.

Counts that prove a load come from independent sources: the rows written
are counted during the write (``observe``), file rows come from Parquet
footers, and table rows are counted by reading the table back.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions import footers as ff
from tidewater.functions import trips as tf
from tidewater.plans import inspect as ins
from tidewater.plans.footers import schema_deviations
from tidewater.plans.storage import rejected_requests
from tidewater.sources import lake
from tidewater.sources.files import ensure_zone, read_footers, zone_path
from tidewater.sources.landing import land_files, repair_files
from tidewater.sources.tables import (
    default_warehouse,
    ensure_namespace,
    publish_folder,
    quote_ident,
    quoted_name,
    read_table,
    replace_table,
    split_name,
    table_exists,
    version_folder,
)

log = logging.getLogger("tidewater.loads")


def _namespace(name: str) -> str:
    return ".".join(split_name(name)[:-1])


def _one_row(spark: SparkSession, schema: str, values: tuple) -> DataFrame:
    return spark.createDataFrame([values], schema)


def _raise_on_failed(statuses: DataFrame) -> None:
    failed = statuses.filter(F.col("status") == "failed").select("key", "error").limit(20).collect()
    if failed:
        detail = "; ".join(f"{r.key}: {r.error}" for r in failed)
        raise RuntimeError(f"copying failed, tables left unchanged: {detail}")


# --------------------------------------------------------------------------
# One file


def load_trip_month(
    spark: SparkSession,
    url: str,
    key: str,
    raw_root: str,
    table: str,
    warehouse: str,
    listing: DataFrame | None = None,
) -> DataFrame:
    """Land one file if its key is missing, replace ``table`` with it, count both sides.

    Returns one row: ``table_name, source_rows, table_rows, counts_match``.
    Raises, keeping the previous table, when the copy or the read fails.
    """
    manifest = spark.createDataFrame([(url, key)], "url string, key string")
    statuses = land_files(spark, manifest, raw_root, listing)
    _raise_on_failed(statuses)
    if statuses.count() == 0:
        raise ValueError(f"landing request for {key!r} is not valid")
    source = spark.read.parquet(zone_path(raw_root, key))
    ensure_namespace(spark, _namespace(table))
    published = replace_table(source, table, warehouse)
    table_rows = read_table(spark, table).count()
    return _one_row(
        spark,
        "table_name string, source_rows bigint, table_rows bigint, counts_match boolean",
        (table, published.rows_written, table_rows, published.rows_written == table_rows),
    )


def promote_table(
    spark: SparkSession,
    uri: str,
    table: str,
    warehouse: str,
    on_sample: Callable[[pd.DataFrame], None] | None = None,
) -> DataFrame:
    """Publish a bronze file unchanged as ``table`` and return the table read by name.

    Logs the file's schema and a five-row preview and exports ten rows to a
    local pandas frame (handed to ``on_sample``), as the interactive load
    does, before the swap.
    """
    source = spark.read.parquet(uri)
    ensure_namespace(spark, _namespace(table))
    schema = ins.schema_rows(source).collect()
    log.info("schema of %s: %s", uri, ", ".join(f"{r.column_name} {r.data_type}" for r in schema))
    for row in source.limit(5).collect():
        log.info("preview: %s", row)
    sample = ins.collect_sample(source.limit(10), 10)
    if on_sample is not None:
        on_sample(sample)
    replace_table(source, table, warehouse)
    return read_table(spark, table)


def promote_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote the trip file as it is to table gold.taxi_trips and return the table."""
    return promote_table(
        spark, lake.source_path(data_dir, lake.TRIPS), "gold.taxi_trips", default_warehouse(spark)
    )


PROMOTE_TRIPS_SQL = "SELECT * FROM taxi_trips"


def scheduled_trip_load(
    spark: SparkSession,
    url: str,
    key: str,
    raw_root: str,
    table: str,
    warehouse: str,
    listing: DataFrame | None = None,
) -> DataFrame:
    """The orchestrated run: prepare zones, land, load, then verify or fail.

    Returns ``table_name, table_exists, schema_match, source_rows,
    table_rows, counts_match``; raises if any check is false.
    """
    ensure_zone(spark, raw_root)
    ensure_zone(spark, warehouse)
    loaded = load_trip_month(spark, url, key, raw_root, table, warehouse, listing).first()
    report = verify_load(spark, zone_path(raw_root, key), table)
    row = report.first()
    if not (row.table_exists and row.schema_match and row.counts_match):
        raise RuntimeError(f"verification of {table} failed: {row.asDict()}")
    assert row.source_rows == loaded.source_rows
    return report


def verify_against(spark: SparkSession, table: str, expected: DataFrame) -> DataFrame:
    """Does ``table`` exist, with ``expected``'s column names, order and types, and how many rows?

    Nullability is ignored (columns read back from Parquet are nullable).
    Returns one row ``table_name, table_exists, schema_match, table_rows``;
    a missing table gives false, false and null.
    """
    schema = "table_name string, table_exists boolean, schema_match boolean, table_rows bigint"
    if not table_exists(spark, table):
        return _one_row(spark, schema, (table, False, False, None))
    target = read_table(spark, table)
    return _one_row(spark, schema, (table, True, target.dtypes == expected.dtypes, target.count()))


def verify_load(spark: SparkSession, uri: str, table: str) -> DataFrame:
    """Verify ``table`` against the file at ``uri``: existence, schema and row count."""
    source = spark.read.parquet(uri)
    source_rows = source.count()
    check = verify_against(spark, table, source).first()
    schema = (
        "table_name string, table_exists boolean, schema_match boolean, "
        "source_rows bigint, table_rows bigint, counts_match boolean"
    )
    return _one_row(
        spark,
        schema,
        (
            table,
            check.table_exists,
            check.schema_match,
            source_rows,
            check.table_rows,
            check.table_rows is not None and check.table_rows == source_rows,
        ),
    )


# --------------------------------------------------------------------------
# Many files


@dataclass(frozen=True)
class LoadReport:
    """Per-key landing statuses and the one-row summary of a many-file load."""

    statuses: DataFrame
    summary: DataFrame


def require_one_schema(footers: DataFrame) -> None:
    """Raise unless every file has the same column names, order and types.

    Only one example key per distinct schema reaches the driver, never the
    file list.
    """
    groups = (
        footers.groupBy(ff.signature(ff.footer_fields()).alias("columns"))
        .agg(F.count(F.lit(1)).alias("n_files"), F.min("key").alias("example"))
        .limit(5)
        .collect()
    )
    if len(groups) > 1:
        detail = "; ".join(f"{g.n_files} file(s) like {g.example}: {list(g.columns)}" for g in groups)
        raise ValueError(f"files disagree on schema, refusing the load: {detail}")


def load_files(
    spark: SparkSession,
    manifest: DataFrame,
    raw_root: str,
    table: str,
    warehouse: str,
    listing: DataFrame | None = None,
) -> LoadReport:
    """Land every requested file that is missing, check one schema, replace the table once.

    Re-running after a stop copies only what is missing and ends with the
    same table as an uninterrupted run. Refuses an empty manifest, any
    invalid request, any failed copy and mixed schemas before writing, and
    raises when the table then differs from the files in schema or row count.
    """
    if manifest.isEmpty():
        raise ValueError("empty manifest: nothing to load")
    bad = rejected_requests(manifest).limit(5).collect()
    if bad:
        raise ValueError(f"invalid landing requests: {[(r.key, r.reason) for r in bad]}")
    statuses = land_files(spark, manifest, raw_root, listing)
    _raise_on_failed(statuses)
    keys = statuses.select("key")
    footers = read_footers(spark, keys, raw_root).cache()
    require_one_schema(footers)
    paths = [zone_path(raw_root, r.key) for r in keys.orderBy("key").collect()]
    totals = footers.agg(F.count(F.lit(1)).alias("n"), F.sum("num_rows").alias("rows")).first()
    ensure_namespace(spark, _namespace(table))
    source = spark.read.parquet(*paths)
    replace_table(source, table, warehouse)
    check = verify_against(spark, table, source).first()
    footers.unpersist()
    source_rows, table_rows = int(totals.rows or 0), check.table_rows
    if not check.schema_match or table_rows != source_rows:
        raise RuntimeError(
            f"verification of {table} failed: {table_rows} rows of {source_rows} in the files, "
            f"same schema: {check.schema_match}"
        )
    summary = _one_row(
        spark,
        "table_name string, n_files bigint, source_rows bigint, table_rows bigint, counts_match boolean",
        (table, int(totals.n), source_rows, table_rows, source_rows == table_rows),
    )
    return LoadReport(statuses, summary)


def repair_landed_files(spark: SparkSession, manifest: DataFrame, raw_root: str) -> DataFrame:
    """Make cut-off landed Parquet files whole again and read back how many rows each file holds.

    ``key, status, bytes_before, bytes_after, row_count`` for each requested file that the
    raw zone has; see :func:`tidewater.sources.landing.repair_files`. Raises when a file
    could not be repaired; the others are then whole, and running again goes on from there.
    """
    report = repair_files(spark, manifest, raw_root)
    _raise_on_failed(report)
    landed = report.filter(F.col("status") != "missing")
    rows = read_footers(spark, landed.select("key"), raw_root).select("key", F.col("num_rows").alias("row_count"))
    return landed.join(rows, "key").select("key", "status", "bytes_before", "bytes_after", "row_count")


# --------------------------------------------------------------------------
# Month partitions


def _ddl_columns(schema: T.StructType) -> str:
    return ", ".join(f"{quote_ident(f.name)} {f.dataType.simpleString()}" for f in schema.fields)


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def replace_partition(
    df: DataFrame, table: str, column: str, value: str, warehouse: str
) -> int:
    """Replace one partition of ``table`` with ``df``, leaving the others untouched.

    The rows go to a fresh folder; one catalog call then points the
    partition at it (``ADD PARTITION`` or ``SET LOCATION``), so readers see
    either the old or the new month and every other month stays readable
    throughout. Creates the partitioned table on first use. Returns the
    rows written. Raises, changing nothing, when the columns' names, order
    or types differ from the table's.
    """
    spark = df.sparkSession
    qname = quoted_name(table)
    ensure_namespace(spark, _namespace(table))
    base = "/".join([warehouse.rstrip("/"), *split_name(table)])
    if not table_exists(spark, table):
        spark.sql(
            f"CREATE TABLE {qname} ({_ddl_columns(df.schema)}, {quote_ident(column)} string) "
            f"USING parquet PARTITIONED BY ({quote_ident(column)}) LOCATION {_sql_string(base)}"
        )
    expected = read_table(spark, table).drop(column).dtypes
    if df.dtypes != expected:
        differing = sorted(set(df.dtypes) ^ set(expected)) or "their order"
        raise ValueError(f"columns of {column}={value} differ from {table}, refusing the load: {differing}")
    folder = version_folder(warehouse, *split_name(table), f"{column}={value}")
    obs = Observation(f"partition_{uuid.uuid4().hex[:8]}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(folder)
    spec = f"PARTITION ({quote_ident(column)} = {_sql_string(value)})"
    existing = {r[0] for r in spark.sql(f"SHOW PARTITIONS {qname}").collect()}
    if f"{column}={value}" in existing:
        spark.sql(f"ALTER TABLE {qname} {spec} SET LOCATION {_sql_string(folder)}")
    else:
        spark.sql(f"ALTER TABLE {qname} ADD {spec} LOCATION {_sql_string(folder)}")
    spark.catalog.refreshTable(table)
    return int(obs.get["rows"])


def load_month(
    spark: SparkSession, uris: list[str], month: str, table: str, warehouse: str
) -> int:
    """Load all files of one file month as that month's partition of ``table``."""
    return replace_partition(spark.read.parquet(*uris), table, "file_month", month, warehouse)


def rows_per_partition(spark: SparkSession, table: str, column: str) -> DataFrame:
    return read_table(spark, table).groupBy(column).agg(F.count(F.lit(1)).alias("table_rows"))


# --------------------------------------------------------------------------
# Drifted schemas


def canonical_trip_schema() -> T.StructType:
    return T.StructType(
        [T.StructField(n, T.DataType.fromDDL(t), True) for n, t in tf.TRIP_COLUMNS]
    )


_INTEGRAL = {"tinyint", "smallint", "int", "bigint"}
_WIDENING = {("int", "bigint"), ("smallint", "int"), ("smallint", "bigint"), ("tinyint", "smallint"),
             ("tinyint", "int"), ("tinyint", "bigint"), ("float", "double"), ("int", "double")}


def _plan_projection(
    fields: list[tuple[str, str]], canonical: T.StructType
) -> tuple[list, list[str]]:
    """How one file layout maps onto the canonical columns.

    Returns the select expressions and the columns that need an integrality check.
    """
    by_lower: dict[str, list[tuple[str, str]]] = {}
    for name, typ in fields:
        by_lower.setdefault(name.lower(), []).append((name, typ))
    exprs, integral_checks = [], []
    for cf in canonical.fields:
        want = cf.dataType.simpleString()
        matches = by_lower.get(cf.name.lower(), [])
        exact = [m for m in matches if m[0] == cf.name]
        match = exact[0] if exact else (matches[0] if matches else None)
        if match is None:
            exprs.append(F.lit(None).cast(cf.dataType).alias(cf.name))
            continue
        name, have = match
        col = F.col(quote_ident(name))
        if have == want:
            exprs.append(col.alias(cf.name))
        elif have in ("double", "float") and want in _INTEGRAL:
            integral_checks.append(name)
            exprs.append(col.cast(want).alias(cf.name))
        elif (have, want) in _WIDENING:
            exprs.append(col.cast(want).alias(cf.name))
        else:
            raise ValueError(f"column {name} of type {have} cannot become {want} without loss")
    return exprs, integral_checks


def conform_files(
    spark: SparkSession, root: str, keys: DataFrame, canonical: T.StructType
) -> tuple[DataFrame, DataFrame]:
    """Read files of drifting layouts as one frame with the canonical schema.

    Files are grouped by layout (from their footers, read in parallel), so
    there is one scan per distinct layout rather than per file. Columns map
    by name ignoring case; integral doubles become bigint after a check
    that no value has a fraction; missing columns become nulls; extra
    columns are dropped. Returns the rows and the per-file deviations.
    Raises when a column cannot be converted without loss.
    """
    footers = read_footers(spark, keys, root)
    fields_type = "array<struct<name:string,type:string>>"
    layouts = (
        footers.select(
            "key",
            F.transform(ff.footer_fields(), lambda f: F.struct(f["name"].alias("name"), f["type"].alias("type")))
            .cast(fields_type)
            .alias("fields"),
        )
        .groupBy("fields")
        .agg(F.sort_array(F.collect_list("key")).alias("keys"))
        .collect()
    )
    parts = []
    for layout in layouts:
        fields = [(f["name"], ff.SPARK_TYPE_OF.get(f["type"], f["type"])) for f in layout.fields]
        exprs, checks = _plan_projection(fields, canonical)
        frame = spark.read.parquet(*[zone_path(root, k) for k in layout.keys])
        if checks:
            lossy = frame.select(
                *[
                    F.count_if(F.col(quote_ident(c)).isNotNull()
                               & (F.isnan(quote_ident(c)) | (F.col(quote_ident(c)) != F.floor(quote_ident(c)))))
                    .alias(c)
                    for c in checks
                ]
            ).first()
            bad = [c for c in checks if lossy[c]]
            if bad:
                raise ValueError(f"columns {bad} hold fractions in files {list(layout.keys)[:5]}; refusing")
        parts.append(frame.select(*exprs))
    if not parts:
        raise ValueError("no files to conform")
    rows = parts[0]
    for more in parts[1:]:
        rows = rows.unionByName(more)
    return rows, schema_deviations(footers, [(f.name, f.dataType.simpleString()) for f in canonical.fields])


def load_drifted_files(
    spark: SparkSession, root: str, keys: DataFrame, table: str, warehouse: str
) -> DataFrame:
    """Publish drifting monthly files as one table with the canonical trip schema.

    Every deviation of a file from that schema is published too, as ``<table>_deviations``.
    """
    rows, report = conform_files(spark, root, keys, canonical_trip_schema())
    ensure_namespace(spark, _namespace(table))
    replace_table(report, f"{table}_deviations", warehouse)
    replace_table(rows, table, warehouse)
    return read_table(spark, table)


# --------------------------------------------------------------------------
# Publishing the trip table in other shapes


def publish_by_pickup_month(
    trips: DataFrame, table: str, warehouse: str
) -> DataFrame:
    """Publish trips partitioned by pickup month; rows per partition read back.

    Rows are range-partitioned on (pickup month, pickup time) before the
    write: each task holds a contiguous slice, so it writes one or two
    partition folders (no small-file explosion), while a busy month is
    split over as many tasks as its size needs rather than funnelled into
    one. A re-run replaces the table instead of appending.
    """
    spark = trips.sparkSession
    shaped = trips.withColumn("pickup_month", tf.month_of(tf.PICKUP))
    ensure_namespace(spark, _namespace(table))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    replace_table(
        shaped.repartitionByRange(n, "pickup_month", tf.PICKUP),
        table,
        warehouse,
        partition_by=["pickup_month"],
    )
    return read_table(spark, table).groupBy("pickup_month").agg(
        F.count(F.lit(1)).alias("n_rows")
    )


def partition_trips_by_pickup_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_by_pickup_month(
        lake.trips(spark, data_dir), "nyc.trips_by_pickup_month", default_warehouse(spark)
    )


PARTITION_TRIPS_BY_PICKUP_MONTH_SQL = """
SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, count(*) AS n_rows
FROM taxi_trips GROUP BY 1
"""


def split_valid_rows(
    trips: DataFrame, clean_table: str, quarantine_table: str, warehouse: str
) -> DataFrame:
    """Publish rows that pass the validity rules and, separately, those that don't.

    Every row is written once into a folder partitioned by whether it broke a rule, and the
    two tables are views over the two halves. Each half is a scan and a plain write of its own:
    one write of both would sort every task's rows by half, in memory. Quarantined rows carry
    ``reasons``, the sorted rules they break. Returns the quarantine table.
    """
    spark = trips.sparkSession
    cols = trips.columns
    tagged = trips.withColumn("reasons", tf.broken_rules())
    ensure_namespace(spark, _namespace(clean_table))
    ensure_namespace(spark, _namespace(quarantine_table))
    path = version_folder(warehouse, *split_name(quarantine_table + "_all"))
    read = []
    for half, rows in (("clean", F.size("reasons") == 0), ("quarantine", F.size("reasons") > 0)):
        seen = Observation(f"{half}_{uuid.uuid4().hex[:8]}")
        tagged.observe(seen, F.count(F.lit(1)).alias("rows")).filter(rows).write.parquet(f"{path}/held={half}")
        read.append(int(seen.get["rows"]))
    publish_folder(spark, quarantine_table + "_all", path, [*cols, "reasons", "held"])
    base = f"SELECT * FROM {quoted_name(quarantine_table + '_all')}"
    spark.sql(
        f"CREATE OR REPLACE VIEW {quoted_name(clean_table)} AS "
        f"SELECT {', '.join(quote_ident(c) for c in cols)} FROM ({base}) WHERE held = 'clean'"
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {quoted_name(quarantine_table)} AS "
        f"SELECT {', '.join(quote_ident(c) for c in cols)}, reasons FROM ({base}) WHERE held = 'quarantine'"
    )
    clean = read_table(spark, clean_table).count()
    held = read_table(spark, quarantine_table).count()
    if read != [clean + held] * 2:
        raise RuntimeError(
            f"clean ({clean}) and quarantined ({held}) rows do not add up to the rows read, {read}"
        )
    return read_table(spark, quarantine_table)


def quarantine_invalid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_valid_rows(
        lake.trips(spark, data_dir),
        "nyc.yellow_tripdata_clean",
        "nyc.yellow_tripdata_quarantine",
        default_warehouse(spark),
    )


_RULES_SQL = """
list_sort(list_filter([
  CASE WHEN tpep_dropoff_datetime < tpep_pickup_datetime THEN 'dropoff_before_pickup' END,
  CASE WHEN tpep_pickup_datetime < CAST(regexp_extract(source_key, '(\\d{4}-\\d{2})', 1) || '-01' AS TIMESTAMP)
         OR tpep_pickup_datetime >= CAST(regexp_extract(source_key, '(\\d{4}-\\d{2})', 1) || '-01' AS TIMESTAMP)
                                     + INTERVAL 1 MONTH
       THEN 'pickup_outside_file_month' END,
  CASE WHEN total_amount < 0 THEN 'negative_total' END,
  CASE WHEN PULocationID IN (264, 265) OR PULocationID < 1 OR PULocationID > 265
         OR DOLocationID IN (264, 265) OR DOLocationID < 1 OR DOLocationID > 265
       THEN 'unknown_zone' END,
  CASE WHEN passenger_count IS NULL THEN 'missing_passenger_count' END
], lambda r: r IS NOT NULL))
"""

QUARANTINE_INVALID_TRIPS_SQL = f"""
SELECT * FROM (SELECT *, {_RULES_SQL} AS reasons FROM taxi_trips) WHERE len(reasons) > 0
"""


def rule_breaks(trips: DataFrame) -> DataFrame:
    """Rows breaking each validity rule, per file month; a row counts once per rule."""
    # Count per (month, rule set) first; only that small result is expanded into rules.
    return (
        trips.groupBy(tf.file_month().alias("file_month"), tf.rule_mask().alias("_mask"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .select("file_month", "_n", F.explode(tf.rules_of_mask(F.col("_mask"))).alias("rule"))
        .groupBy("file_month", "rule")
        .agg(F.sum("_n").cast("bigint").alias("n_rows"))
    )


def validate_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return rule_breaks(lake.trips(spark, data_dir))


VALIDATE_TRIP_ROWS_SQL = f"""
SELECT regexp_extract(source_key, '(\\d{{4}}-\\d{{2}})', 1) AS file_month, rule, count(*) AS n_rows
FROM (SELECT source_key, unnest({_RULES_SQL}) AS rule FROM taxi_trips) GROUP BY 1, 2
"""


def publish_zone_dimension(zones: DataFrame, table: str, warehouse: str) -> DataFrame:
    """Publish the cleaned zone lookup and return it read by name."""
    from tidewater.plans.trip_reports import clean_zones

    spark = zones.sparkSession
    ensure_namespace(spark, _namespace(table))
    replace_table(clean_zones(zones), table, warehouse)
    return read_table(spark, table)


def zone_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_zone_dimension(lake.zones(spark, data_dir), "gold.zone_dim", default_warehouse(spark))


ZONE_DIMENSION_SQL = """
SELECT LocationID, regexp_replace(trim(Borough), ' {2,}', ' ', 'g') AS borough,
       regexp_replace(trim(Zone), ' {2,}', ' ', 'g') AS zone, service_zone,
       LocationID IN (264, 265) AS is_unknown
FROM taxi_zones
"""


# --------------------------------------------------------------------------
# Comparing versions


def row_changes(loaded: DataFrame, republished: DataFrame) -> DataFrame:
    """Rows to take out of ``loaded`` and to add to it to get exactly ``republished``.

    One row per distinct row whose number of ``copies`` differs, with ``change`` 'removed' or
    'added'. Nulls are equal to nulls. Both versions are read once and meet in one aggregation.
    """
    both = loaded.withColumn("_net", F.lit(-1)).unionByName(republished.withColumn("_net", F.lit(1)))
    net = both.groupBy(*loaded.columns).agg(F.sum("_net").alias("_net")).filter("_net != 0")
    change = F.when(F.col("_net") > 0, "added").otherwise("removed")
    return net.select(*loaded.columns, change.alias("change"), F.abs("_net").alias("copies"))
