"""Numbering rows within groups when one group may hold a large share of the rows.

``row_number()`` over ``Window.partitionBy(group)`` sends every row of a
group to one task; with one group holding a third of all rows that task
becomes the whole job. :func:`sequence_within` gives the same numbers while
splitting hot groups across tasks:

1. range-partition on (group, order) so each task holds a contiguous, sorted
   slice, and a hot group spans many tasks;
2. give every row a position that increases within its task;
3. count rows per (group, task) — at most groups + tasks rows — and turn the
   counts into per-task starting offsets with a window over that small table;
4. join the offsets back on (group, task) and add the local position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import ensure_checkpoint_dir, saved


def sequence_within(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    out: str = "seq",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: 1, 2, ... per ``group`` in ``order`` (which should be a total order)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [F.col(g) for g in group] + list(order)
    ensure_checkpoint_dir(spark)
    # Materialized once so that both uses below see the same slices and positions.
    tagged = (
        df.repartitionByRange(n, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("_task", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    per_task = tagged.groupBy(*group, "_task").agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_cnt")
    )
    before = Window.partitionBy(*group).orderBy("_task").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = per_task.withColumn("_before", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    offsets = offsets.select(
        *[F.col(g).alias(f"_g{i}") for i, g in enumerate(group)],
        F.col("_task").alias("_otask"),
        "_first",
        "_before",
    )
    # Null-safe on the group columns: a null group is numbered like any other.
    cond = [tagged[g].eqNullSafe(offsets[f"_g{i}"]) for i, g in enumerate(group)]
    cond.append(tagged["_task"] == offsets["_otask"])
    return (
        tagged.join(offsets, cond)
        .withColumn(out, (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast("int"))
        .drop("_task", "_otask", "_pos", "_first", "_before", *[f"_g{i}" for i in range(len(group))])
    )


def running_sum(df: DataFrame, order: list[Column], value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over all rows before this one in ``order`` (a total order).

    The rows are cut into ranges that are summed in parallel; one total per range is then
    added up. Within a group of adjacent rows, differences of ``out`` are the group's own sums.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = saved(df.repartitionByRange(n, *order).withColumn("_task", F.spark_partition_id()), "sums")
    before = (Window.unboundedPreceding, -1)
    totals = ranged.groupBy("_task").agg(F.sum(value).alias("_total"))
    # One row per range, so a single window over all of them is small.
    starts = totals.select("_task", F.coalesce(F.sum("_total").over(Window.orderBy("_task").rowsBetween(*before)), F.lit(0)).alias("_start"))
    within = F.sum(value).over(Window.partitionBy("_task").orderBy(*order).rowsBetween(*before))
    return (
        ranged.withColumn(out, F.coalesce(within, F.lit(0)))
        .join(F.broadcast(starts), "_task")
        .withColumn(out, F.col(out) + F.col("_start"))
        .drop("_task", "_start")
    )
