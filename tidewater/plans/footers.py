"""Checks over the Parquet footers of landed files.

A footer table holds one row per landed file: ``bucket, key, num_rows,
num_row_groups, created_by, schema_json``. Reading footers is cheap (no
data pages), so these checks can refuse a load before any row is copied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import footers as ff
from tidewater.functions import trips as tf
from tidewater.sources import lake
from tidewater.sources.tables import default_warehouse, ensure_namespace, read_table, replace_table, table_exists


def expand_columns(footers: DataFrame) -> DataFrame:
    """One row per file and recorded column, types exactly as written."""
    exploded = footers.select(
        "bucket", "key", F.posexplode(ff.footer_fields()).alias("_pos", "_f")
    )
    return exploded.select(
        "bucket",
        "key",
        (F.col("_pos") + 1).cast("int").alias("position"),
        F.col("_f.name").alias("column_name"),
        F.col("_f.type").alias("data_type"),
        F.col("_f.nullable").alias("nullable"),
        F.coalesce(F.length("_f.metadata.comment"), F.lit(0)).cast("int").alias("comment_length"),
    )


def column_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return expand_columns(lake.footers(spark, data_dir))


_FIELDS_SQL = """from_json(schema_json, '{"fields":[{"name":"VARCHAR","type":"VARCHAR","nullable":"BOOLEAN","metadata":{"comment":"VARCHAR"}}]}').fields"""

COLUMN_INVENTORY_SQL = f"""
SELECT bucket, key, CAST(position AS INTEGER) AS position, f.name AS column_name,
       f.type AS data_type, f.nullable AS nullable,
       CAST(coalesce(length(f.metadata.comment), 0) AS INTEGER) AS comment_length
FROM (SELECT bucket, key, unnest(fs) AS f, generate_subscripts(fs, 1) AS position
      FROM (SELECT bucket, key, {_FIELDS_SQL} AS fs FROM file_footers))
"""


def schema_groups(footers: DataFrame) -> DataFrame:
    """Files grouped by their ordered 'name:type' signature.

    A many-file load refuses its input when this yields more than one row.
    """
    return (
        footers.select(
            ff.signature(ff.footer_fields()).alias("columns"),
            F.concat_ws("/", "bucket", "key").alias("_loc"),
        )
        .groupBy("columns")
        .agg(
            F.count(F.lit(1)).alias("n_files"),
            F.sort_array(F.collect_list("_loc")).alias("keys"),
        )
    )


def distinct_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    return schema_groups(lake.footers(spark, data_dir))


DISTINCT_FILE_SCHEMAS_SQL = f"""
SELECT [f.name || ':' || f.type FOR f IN fs] AS columns, count(*) AS n_files,
       list_sort(list(bucket || '/' || key)) AS keys
FROM (SELECT bucket, key, {_FIELDS_SQL} AS fs FROM file_footers) GROUP BY 1
"""


def month_to_month_drift(footers: DataFrame) -> DataFrame:
    """Columns added, removed or retyped against the previous month's file of the series."""
    trips = footers.filter(ff.is_trip_key("key")).select(
        "key",
        ff.trip_key_month("key").alias("month"),
        ff.trip_key_series("key").alias("series"),
        ff.footer_fields().alias("fields"),
    )
    prev = trips.select(
        "series",
        tf.month_of(F.add_months(F.to_date(F.concat("month", F.lit("-01"))), 1)).alias("month"),
        F.col("key").alias("prev_key"),
        F.col("fields").alias("prev_fields"),
    )
    cur_names = F.transform("fields", lambda f: f["name"])
    prev_names = F.transform("prev_fields", lambda f: f["name"])
    retyped = F.transform(
        F.filter(
            "fields",
            lambda c: F.exists(
                "prev_fields", lambda p: (p["name"] == c["name"]) & (p["type"] != c["type"])
            ),
        ),
        lambda c: F.concat(
            c["name"],
            F.lit(":"),
            F.filter("prev_fields", lambda p: p["name"] == c["name"])[0]["type"],
            F.lit("->"),
            c["type"],
        ),
    )
    return (
        trips.join(prev, ["series", "month"])
        .select(
            "key",
            "prev_key",
            F.array_sort(F.array_except(cur_names, prev_names)).alias("added"),
            F.array_sort(F.array_except(prev_names, cur_names)).alias("removed"),
            F.array_sort(F.array_distinct(retyped)).alias("retyped"),
        )
        .filter((F.size("added") + F.size("removed") + F.size("retyped")) > 0)
    )


def schema_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return month_to_month_drift(lake.footers(spark, data_dir))


SCHEMA_DRIFT_BY_MONTH_SQL = f"""
WITH f AS (
  SELECT key,
         regexp_extract(key, '{ff.TRIP_KEY_PATTERN}', 1) AS month,
         regexp_extract(key, '{ff.TRIP_KEY_PATTERN}', 2) AS series,
         {_FIELDS_SQL} AS fs
  FROM file_footers WHERE regexp_matches(key, '{ff.TRIP_KEY_PATTERN}')
), p AS (
  SELECT c.key, q.key AS prev_key, [x.name FOR x IN c.fs] AS cn, [x.name FOR x IN q.fs] AS pn,
         c.fs AS cf, q.fs AS pf
  FROM f c JOIN f q ON q.series = c.series
   AND q.month = strftime(CAST(c.month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
), d AS (
  SELECT key, prev_key,
         list_sort(list_distinct(list_filter(cn, lambda n: NOT list_contains(pn, n)))) AS added,
         list_sort(list_distinct(list_filter(pn, lambda n: NOT list_contains(cn, n)))) AS removed,
         list_sort(list_distinct([x.name || ':' || list_filter(pf, lambda y: y.name = x.name)[1].type
                                  || '->' || x.type FOR x IN cf
                                  IF len(list_filter(pf, lambda y: y.name = x.name AND y.type <> x.type)) > 0]))
           AS retyped
  FROM p
)
SELECT key, prev_key, coalesce(added, []) AS added, coalesce(removed, []) AS removed,
       coalesce(retyped, []) AS retyped
FROM d WHERE len(added) + len(removed) + len(retyped) > 0
"""


def footer_vs_loaded(footers: DataFrame, trips: DataFrame, zone: str = "raw") -> DataFrame:
    """Each landed file's footer row count against the rows loaded from it."""
    loaded = trips.groupBy(F.col("source_key").alias("key")).agg(
        F.count(F.lit(1)).alias("table_rows")
    )
    return (
        footers.filter(F.col("bucket") == zone)
        .select("key", F.col("num_rows").alias("source_rows"))
        .join(loaded, "key")
        .withColumn("counts_match", F.col("source_rows") == F.col("table_rows"))
    )


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return footer_vs_loaded(lake.footers(spark, data_dir), lake.trips(spark, data_dir))


RECONCILE_COUNTS_SQL = """
SELECT f.key, f.num_rows AS source_rows, t.n AS table_rows, f.num_rows = t.n AS counts_match
FROM file_footers f JOIN (SELECT source_key, count(*) AS n FROM taxi_trips GROUP BY 1) t
  ON t.source_key = f.key
WHERE f.bucket = 'raw'
"""


def replace_vs_footers(commits: DataFrame, footers: DataFrame, table: str) -> DataFrame:
    """Replaces of ``table`` with the trip files whose row count equals what they wrote."""
    replaces = (
        commits.dropDuplicates(["commit_id"])
        .filter((F.col("table_name") == table) & (F.col("operation") == "replace"))
        .select("commit_id", "records_written")
    )
    files = footers.filter(ff.is_trip_key("key")).select(
        F.col("num_rows").alias("records_written"), "key"
    )
    return (
        replaces.join(files, "records_written", "left")
        .groupBy("commit_id", "records_written")
        .agg(F.array_sort(F.collect_set("key")).alias("matched_keys"))
    )


def replace_count_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    return replace_vs_footers(
        lake.commits(spark, data_dir), lake.footers(spark, data_dir), "nyc.yellow_tripdata"
    )


REPLACE_COUNT_RECONCILE_SQL = f"""
WITH c AS (SELECT DISTINCT commit_id, records_written FROM catalog_commits
           WHERE table_name = 'nyc.yellow_tripdata' AND operation = 'replace'),
f AS (SELECT key, num_rows FROM file_footers WHERE regexp_matches(key, '{ff.TRIP_KEY_PATTERN}'))
SELECT c.commit_id, c.records_written,
       coalesce(list_sort(list(DISTINCT f.key) FILTER (WHERE f.key IS NOT NULL)), []) AS matched_keys
FROM c LEFT JOIN f ON f.num_rows = c.records_written
GROUP BY 1, 2
"""


def verify_against_footers(
    spark: SparkSession, name: str, footers: DataFrame, keys: DataFrame
) -> DataFrame:
    """Does table ``name`` exist, match each file's recorded schema, and how many rows has it?

    ``keys`` holds the ``key`` of every file loaded into the table; one row
    per footer among them. Footer types are mapped to Spark types, names
    compare case-sensitively, nullability is ignored. A missing table gives
    false, false and a null row count.
    """
    chosen = footers.join(keys.select("key").distinct(), "key", "left_semi")
    if not table_exists(spark, name):
        return chosen.select(
            "key",
            F.lit(False).alias("table_exists"),
            F.lit(False).alias("schema_match"),
            F.lit(None).cast("bigint").alias("table_rows"),
        )
    table = read_table(spark, name)
    expected = F.array(*[F.lit(f"{n}:{t}") for n, t in table.dtypes]).cast("array<string>")
    rows = table.select(F.count(F.lit(1))).scalar()
    mapped = ff.signature(ff.footer_fields(), mapped=True)
    return chosen.select(
        "key",
        F.lit(True).alias("table_exists"),
        F.coalesce(mapped == expected, F.lit(False)).alias("schema_match"),
        rows.alias("table_rows"),
    )


def verify_table(spark: SparkSession, name: str, footers: DataFrame, loaded: DataFrame) -> DataFrame:
    """Verify a published trip table against the footers of the files it was loaded from."""
    keys = loaded.select(F.col("source_key").alias("key"))
    return verify_against_footers(spark, name, footers, keys)



def schema_deviations(footers: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """``key, column_name, deviation, expected, found`` wherever a file's schema isn't ``columns``.

    ``columns`` are names with Spark types. A file's column stands for the one with its name,
    ignoring case, and is ``renamed`` or ``retyped``, or both, where it differs; others are
    ``missing`` or ``extra``. Types are named as in footers.
    """

    def deviation(name: Column, kind: str, expected: Column, found: Column) -> Column:
        text = [c.cast("string").alias(a) for c, a in ((name, "column_name"), (F.lit(kind), "deviation"), (expected, "expected"), (found, "found"))]
        return F.struct(*text)

    files = footers.select("key", ff.footer_fields().alias("fields"))
    wanted = F.array(*[F.struct(F.lit(n).alias("name"), F.lit(ff.FOOTER_TYPE_OF.get(t, t)).alias("type")) for n, t in columns])
    met = files.select("key", "fields", F.explode(wanted).alias("want")).select(
        "key", "want", F.explode_outer(F.filter("fields", lambda f: F.lower(f["name"]) == F.lower("want.name"))).alias("have")
    )
    name, want, have = F.col("want.name"), F.col("want.type"), F.col("have.type")
    of_wanted = F.array_compact(
        F.array(
            F.when(F.isnull("have"), deviation(name, "missing", want, F.lit(None))),
            F.when(F.col("have.name") != name, deviation(name, "renamed", name, F.col("have.name"))),
            F.when(have != want, deviation(name, "retyped", want, have)),
        )
    )
    extra = files.select("key", F.explode("fields").alias("have")).filter(
        ~F.lower("have.name").isin([n.lower() for n, _ in columns])
    )
    return (
        met.select("key", F.explode(of_wanted).alias("found"))
        .union(extra.select("key", deviation(F.col("have.name"), "extra", F.lit(None), have)))
        .select("key", "found.*")
    )


def trip_file_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the deviations of all landed trip files from the trip table as a table."""
    columns = [(n, t) for n, t in lake.trips(spark, data_dir).dtypes if n != "source_key"]
    files = lake.footers(spark, data_dir).filter((F.col("bucket") == "raw") & ff.is_trip_key())
    ensure_namespace(spark, "nyc")
    replace_table(schema_deviations(files, columns), "nyc.trip_file_deviations", default_warehouse(spark))
    return read_table(spark, "nyc.trip_file_deviations")


def _trip_file_deviations_sql() -> str:
    columns = ", ".join(f"('{n}', '{ff.FOOTER_TYPE_OF[t]}')" for n, t in tf.TRIP_COLUMNS)
    return f"""
WITH e(name, type) AS (VALUES {columns}),
f AS (
  SELECT key, x.name, x.type FROM (
    SELECT key, unnest({_FIELDS_SQL}) AS x FROM file_footers
    WHERE bucket = 'raw' AND regexp_matches(key, '^nyc/yellow_tripdata_\\d{{4}}-\\d{{2}}/part-\\d{{5}}\\.parquet$'))
),
p AS (
  SELECT k.key, e.name AS want, e.type AS want_type, f.name AS have, f.type AS have_type
  FROM (SELECT DISTINCT key FROM f) k CROSS JOIN e
  LEFT JOIN f ON f.key = k.key AND lower(f.name) = lower(e.name)
)
SELECT key, want AS column_name, 'missing' AS deviation, want_type AS expected, NULL AS found FROM p WHERE have IS NULL
UNION ALL SELECT key, want, 'renamed', want, have FROM p WHERE have <> want
UNION ALL SELECT key, want, 'retyped', want_type, have_type FROM p WHERE have_type <> want_type
UNION ALL SELECT key, name, 'extra', NULL, type FROM f WHERE lower(name) NOT IN (SELECT lower(name) FROM e)
"""


TRIP_FILE_DEVIATIONS_SQL = _trip_file_deviations_sql()
