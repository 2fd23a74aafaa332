"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.session import saved as saved

# Distributed running totals cut each group into this many ranges.
RANGES = 4096


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


@contextmanager
def arrow_rows(spark: SparkSession, most: int) -> Iterator[None]:
    """Queries run inside hand at most ``most`` rows at once to Python functions on Arrow data."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = int(spark.conf.get(setting))
    spark.conf.set(setting, min(before, most) if before > 0 else most)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def discard(df: DataFrame) -> None:
    """Delete the files behind a frame that ``saved`` returned, once nothing reads it any more."""
    for folder in {file.rsplit("/", 1)[0] for file in df.inputFiles()[:1]}:
        path = df.sparkSession._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).delete(path, True)


def range_of(position: Column) -> Column:
    """The range, 0 to RANGES - 1, of a 64-bit hash; ranges follow the hash's order."""
    return F.shiftright(position, 52) + F.lit(RANGES // 2)


def running_total(
    df: DataFrame, group: list[str], span: str, order: list[str], value: str, out: str
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the earlier rows of the group.

    Rows are ordered by ``span`` and then ``order``. Each span of a group is summed in a
    task of its own and the spans' totals are then added up, so a group holding most of
    the rows is spread over the cluster. ``group`` and ``span`` hold no nulls.
    """
    keys = [*group, span]
    preceding = (Window.unboundedPreceding, -1)
    totals = df.groupBy(*keys).agg(F.sum(value).alias("_total"))
    across = Window.partitionBy(*group).orderBy(span).rowsBetween(*preceding)
    offsets = totals.select(*keys, F.coalesce(F.sum("_total").over(across), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(*preceding)
    return (
        df.withColumn(out, F.coalesce(F.sum(value).over(within), F.lit(0)))
        .join(offsets, keys)
        .withColumn(out, F.col(out) + F.col("_offset"))
        .drop("_offset")
    )
