"""Rewriting published tables: audit before publishing, compaction, corrections.

Each job writes complete new files first, checks them, and only then points the table's name
or partition at them. Until that call readers see the old rows; a failed check raises and
changes nothing.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions import footers as ff
from tidewater.functions import trips as tf
from tidewater.plans.loads import require_one_schema
from tidewater.session import saved
from tidewater.sources.files import read_footers, root_path, storage_opener, zone_path
from tidewater.sources.tables import (
    ensure_namespace,
    publish_folder,
    quote_ident,
    quoted_name,
    read_table,
    replace_table,
    split_name,
    table_location,
    version_folder,
)

MIB = 1 << 20
# A file is written by one task, so this also bounds what a task reads and sorts.
TARGET_FILE_BYTES = 64 * MIB


def _ensure_namespace_of(spark: SparkSession, table: str) -> None:
    ensure_namespace(spark, ".".join(split_name(table)[:-1]))


def fingerprint(rows: DataFrame) -> tuple:
    """Tells apart tables that differ in any row or in a row's number of copies, in any order."""
    each = F.xxhash64(*[F.col(quote_ident(c)) for c in rows.columns])
    found = rows.agg(F.count(F.lit(1)), F.sum(each.cast("decimal(38,0)")), F.bit_xor(F.hash(each, F.lit(1)))).first()
    return (rows.dtypes, *found)


# --------------------------------------------------------------------------
# Write, audit, publish


def audit_and_publish(
    spark: SparkSession, keys: DataFrame, raw_root: str, recorded: DataFrame, table: str, warehouse: str
) -> DataFrame:
    """Stage landed files, audit each against its recorded footer, publish those that pass.

    ``recorded`` holds the expected footers (``key, num_rows, schema_json``). A file passes when
    it has as many rows as recorded and the recorded columns, by name, order and type. Rows of
    all files go to ``<table>_staging`` with the file's key in ``staged_key``; the files that pass
    then replace ``table`` in one step. Rejected rows stay in staging, and without any passing
    file the table stays as it was. Returns ``key, source_rows, rows_match, schema_match, published``.
    """
    schema = "key string, source_rows bigint, rows_match boolean, schema_match boolean, published boolean"
    actual = read_footers(spark, keys, raw_root).checkpoint()
    if actual.isEmpty():
        return spark.createDataFrame([], schema)
    require_one_schema(actual)
    paths = [zone_path(raw_root, r.key) for r in actual.select("key").collect()]
    # File paths are percent-encoded, but for plus signs.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    prefix = root_path(raw_root) + "/"
    key = path.substr(F.instr(path, prefix) + F.lit(len(prefix)), F.lit(1 << 30))
    staging = f"{table}_staging"
    _ensure_namespace_of(spark, table)
    rows = spark.read.parquet(*paths)
    replace_table(rows.select("*", key.alias("staged_key")), staging, warehouse)
    staged = read_table(spark, staging)

    counts = staged.groupBy(F.col("staged_key").alias("key")).agg(F.count(F.lit(1)).alias("staged_rows"))
    columns = ff.signature(ff.footer_fields())
    expected = recorded.select("key", F.col("num_rows").alias("recorded_rows"), columns.alias("recorded_columns"))
    found = actual.select("key", columns.alias("columns")).join(counts, "key", "left").join(expected, "key", "left")
    source_rows = F.coalesce("staged_rows", F.lit(0))
    audit = (
        found.select(
            "key",
            source_rows.alias("source_rows"),
            F.coalesce(F.col("recorded_rows") == source_rows, F.lit(False)).alias("rows_match"),
            F.coalesce(F.col("recorded_columns") == F.col("columns"), F.lit(False)).alias("schema_match"),
        )
        .withColumn("published", F.col("rows_match") & F.col("schema_match"))
        .checkpoint()
    )
    passed = audit.filter("published").select(F.col("key").alias("staged_key"))
    if not passed.isEmpty():
        replace_table(staged.join(passed, "staged_key", "left_semi").select(rows.columns), table, warehouse)
    return audit


# --------------------------------------------------------------------------
# Fewer, larger files


def _files_by(folder: DataFrame, group: Column) -> DataFrame:
    """``group, file, bytes`` for every data file, with its share of bytes by rows of the group."""
    file = F.col("_metadata.file_path")
    counts = folder.groupBy(group.alias("group"), file.alias("file")).agg(
        F.count(F.lit(1)).alias("n"), F.first(F.col("_metadata.file_size")).alias("size")
    )
    totals = counts.groupBy("file").agg(F.sum("n").alias("total"))
    return counts.join(totals, "file").select("group", "file", "n", (F.col("size") * F.col("n") / F.col("total")).alias("bytes"))


def compact_table(
    spark: SparkSession, table: str, group: Column, warehouse: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Rewrite ``table`` into few large files, each holding rows of one ``group``.

    A group gets one file per ``target_bytes`` that it holds now, never more files than before.
    Rows of a large group are dealt by hash, so its files are written by different tasks. The
    new files must hold the same multiset of rows, else the job raises and the table keeps its
    old files. Returns ``group, table_rows, files_before, files_after``.
    """
    old = spark.read.parquet(table_location(spark, table))
    columns = read_table(spark, table).columns
    before = _files_by(old, group).groupBy("group").agg(
        F.count(F.lit(1)).alias("files_before"), F.sum("bytes").alias("bytes")
    )
    plan = before.withColumn(
        "parts", F.greatest(F.lit(1), F.least("files_before", F.floor(F.col("bytes") / target_bytes))).cast("int")
    ).withColumn("first_task", F.sum("parts").over(Window.orderBy("group")) - F.col("parts")).checkpoint()
    row_hash = F.xxhash64(*[F.col(quote_ident(c)) for c in columns], F.monotonically_increasing_id())
    dealt = (
        old.select(*[F.col(quote_ident(c)) for c in columns], group.alias("_group"))
        .join(F.broadcast(plan.select(F.col("group").alias("_group"), "parts", "first_task")), "_group")
        .withColumn("_part", F.pmod(row_hash, F.col("parts")))
    )
    path = version_folder(warehouse, *split_name(table))
    tasks = max(1, plan.agg(F.sum("parts")).first()[0] or 0)
    # One task per file; by hash, some tasks would get several files and others none.
    task = (F.col("first_task") + F.col("_part")).cast("int")
    files = dealt.repartitionById(tasks, task).drop("parts", "first_task").sortWithinPartitions("_group", "_part")
    files.write.partitionBy("_group", "_part").parquet(path)
    new = spark.read.option("basePath", path).schema(files.schema).parquet(path)
    if fingerprint(new.select(columns)) != fingerprint(read_table(spark, table)):
        raise RuntimeError(f"compacted rows differ from {table}, which keeps its old files")
    publish_folder(spark, table, path, columns)
    after = _files_by(new, group).groupBy("group").agg(
        F.sum("n").alias("table_rows"), F.count(F.lit(1)).alias("files_after")
    )
    return plan.join(after, "group").select("group", "table_rows", "files_before", "files_after")


# --------------------------------------------------------------------------
# Files that readers can skip


def cluster_table(
    spark: SparkSession, table: str, first: str, second: str, warehouse: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Rewrite ``table`` so that filters on ``first`` and filters on ``second`` both skip most files.

    ``first`` is an integer and ``second`` a timestamp column. The rows are cut into slices of
    equal size by ``first``, a value that holds more than one slice being cut by ``second``, and
    each slice into files of equal size by ``second``. There are as many slices as files in a
    slice, 8 at least, so either filter needs about one row or one column of that grid. The
    cuts come from two aggregations within a rank error of 0.01%, so rows are shuffled only once.
    Raises, keeping the old files, unless the new ones hold the same rows. Returns ``file_name,
    n_rows`` and the least and greatest ``first`` and ``second`` of each file.
    """
    old = read_table(spark, table)
    columns = old.columns
    folder = spark.read.parquet(table_location(spark, table))
    sizes = folder.select("_metadata.file_path", "_metadata.file_size").distinct()
    size = sizes.agg(F.sum("file_size")).first()[0] or 0
    side = max(8, math.ceil(math.sqrt(size / target_bytes)))
    shares = [k / side for k in range(1, side)]

    moment = F.unix_micros(F.col(second).cast("timestamp"))
    ends = old.agg(F.min(moment).alias("low"), F.max(moment).alias("high")).first()
    low, span = ends.low or 0, (ends.high or 0) - (ends.low or 0) + 1
    place = F.coalesce(F.col(first), F.lit(0)) + F.coalesce((moment - low) / span, F.lit(0.0))
    slices = old.agg(F.percentile_approx(place, shares, 10_000)).first()[0] or []

    def cell(value: Column, cuts: Column) -> Column:
        return F.size(F.filter(cuts, lambda cut: cut < value))

    sliced = old.withColumn("_slice", cell(place, F.array(*map(F.lit, slices)).cast("array<double>")))
    cuts = sliced.groupBy("_slice").agg(F.percentile_approx(moment, shares, 10_000).alias("_cuts"))
    inner = F.when(moment.isNull(), 0).otherwise(cell(moment, F.col("_cuts")))
    dealt = sliced.join(F.broadcast(cuts), "_slice").withColumn("_cell", F.col("_slice") * side + inner).select(*columns, "_cell")
    path = version_folder(warehouse, *split_name(table))
    dealt.repartitionById(side * side, "_cell").sortWithinPartitions("_cell", second).write.partitionBy("_cell").parquet(path)
    new = spark.read.option("basePath", path).schema(dealt.schema).parquet(path)
    if fingerprint(new.select(columns)) != fingerprint(old):
        raise RuntimeError(f"clustered rows differ from {table}, which keeps its old files")
    publish_folder(spark, table, path, columns)
    file_name = F.concat_ws("/", F.concat(F.lit("_cell="), "_cell"), F.col("_metadata.file_name"))
    return new.groupBy(file_name.alias("file_name")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min(second).alias(f"min_{second}"), F.max(second).alias(f"max_{second}"),
        F.min(first).alias(f"min_{first}"), F.max(first).alias(f"max_{first}"),
    )


# --------------------------------------------------------------------------
# Corrections


def apply_row_changes(
    spark: SparkSession, table: str, changes: DataFrame, partition: str, of_row: Column, warehouse: str
) -> list[str]:
    """Take rows out of a partitioned table and put rows in, rewriting only their partitions.

    ``changes`` has the table's columns, ``change`` ('removed' or 'added') and ``copies``, as
    :func:`tidewater.plans.loads.row_changes` gives them; ``of_row`` computes the partition that
    a row belongs to. Nulls equal nulls, and copies of a row beyond those removed stay. Returns
    the partitions rewritten. Raises, changing nothing, when copies are to be removed that the
    table lacks.
    """
    current = read_table(spark, table)
    columns = [c for c in current.columns if c != partition]
    signed = F.when(F.col("change") == "removed", -F.col("copies")).otherwise(F.col("copies"))
    edits = changes.select(*map(quote_ident, columns), of_row.alias(partition), signed.cast("long").alias("_copies"))
    # Read twice below; a comparison of two versions is costly to run again.
    edits = saved(edits, "row-changes")
    concerned = [r[0] for r in edits.select(partition).distinct().collect()]
    if not concerned:
        return []
    kept = current.filter(F.col(partition).isin(concerned)).withColumn("_copies", F.lit(1).cast("long"))
    merged = kept.unionByName(edits).groupBy(*map(quote_ident, [*columns, partition])).agg(F.sum("_copies").alias("_copies"))
    lacking = Observation(f"changes_{uuid.uuid4().hex[:8]}")
    checked = merged.observe(lacking, F.count_if(F.col("_copies") < 0).alias("n"))
    copies = F.explode(F.array_repeat(F.lit(0), F.col("_copies").cast("int"))).alias("_copy")
    path = version_folder(warehouse, *split_name(table), "changes")
    checked.select(*map(quote_ident, [*columns, partition]), copies).drop("_copy").write.partitionBy(partition).parquet(path)
    if lacking.get["n"]:
        raise ValueError(f"{lacking.get['n']} different rows are to be removed more often than {table} holds them")
    open_storage = storage_opener(spark)
    for value in concerned:
        # A partition left without rows has no folder yet.
        filesystem, folder = open_storage(f"{path}/{partition}={value}")
        filesystem.create_dir(folder, recursive=True)
        text = str(value).replace("\\", "\\\\").replace("'", "\\'")
        spec = f"PARTITION ({quote_ident(partition)} = '{text}')"
        spark.sql(f"ALTER TABLE {quoted_name(table)} ADD IF NOT EXISTS {spec}")
        spark.sql(f"ALTER TABLE {quoted_name(table)} {spec} SET LOCATION '{path}/{partition}={text}'")
    spark.catalog.refreshTable(table)
    return sorted(concerned)


def apply_trip_changes(spark: SparkSession, table: str, changes: DataFrame, warehouse: str) -> list[str]:
    """Correct a trip table partitioned by ``file_month``; see ``apply_row_changes``."""
    return apply_row_changes(spark, table, changes, "file_month", tf.file_month(), warehouse)
