"""Joining each row with the latest earlier row of another table, group by group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import ensure_checkpoint_dir


def with_latest(left: DataFrame, right: DataFrame, group: str, left_time: str, right_order: list[str], out: str) -> DataFrame:
    """Add ``out`` to ``left``: the last ``right`` row of the same group at or before the row's time.

    ``right_order`` names the time column of ``right`` and those that break its ties; ``out`` is a
    struct of the right row, or null. Both tables are sorted together and cut into ranges, so a
    group that holds most of the rows is spread over many tasks. Each range then learns from
    one row per earlier range what its groups held last. Rows without a group or time match nothing.
    """
    ensure_checkpoint_dir(left.sparkSession)
    no_row = F.lit(None).cast(right.select(F.struct("*")).schema[0].dataType)
    of_left = left.select(
        F.col(group).alias("_group"), F.col(left_time).alias("_time"), F.lit(1).alias("_side"),
        no_row.alias("_right"), F.struct("*").alias("_left"),
    )
    of_right = right.filter(F.col(group).isNotNull() & F.col(right_order[0]).isNotNull()).select(
        F.col(group).alias("_group"), F.col(right_order[0]).alias("_time"), F.lit(0).alias("_side"),
        F.struct("*").alias("_right"), F.lit(None).cast(of_left.schema["_left"].dataType).alias("_left"),
    )
    order: list[Column] = [F.col("_time"), F.col("_side"), *[F.col("_right")[c] for c in right_order[1:]]]
    n = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    both = of_left.unionByName(of_right).repartitionByRange(n, "_group", *order)
    ranged = both.withColumn("_task", F.spark_partition_id()).checkpoint(eager=True)

    here = Window.partitionBy("_task", "_group").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    latest = ranged.filter("_side = 0").groupBy("_group", "_task").agg(
        F.max_by("_right", F.struct("_time", *[F.col("_right")[c] for c in right_order[1:]])).alias("_held")
    )
    tasks = ranged.select("_group", "_task").distinct().join(latest, ["_group", "_task"], "left")
    earlier = Window.partitionBy("_group").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    carried = tasks.select("_group", "_task", F.last("_held", ignorenulls=True).over(earlier).alias("_carried"))
    found = ranged.withColumn("_here", F.last("_right", ignorenulls=True).over(here)).filter("_side = 1")
    known = F.when(F.col("_time").isNotNull(), F.coalesce("_here", "_carried"))
    return found.join(carried, ["_group", "_task"], "left").select("_left.*", known.alias(out))
