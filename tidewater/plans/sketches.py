"""Approximate answers with stated error bounds and bounded memory.

Every sketch here is a built-in Spark aggregate, so it merges partially per
task: memory per group is fixed by the accuracy asked for, not by the rows.

- quantiles: ``percentile_approx`` (a Greenwald-Khanna summary); accuracy A
  bounds the rank error by n / A and returns values that occur in the data.
- distinct counts: DataSketches HLL sketches (``hll_sketch_agg``), whose
  binary buffer keeps aggregation code-generated; 2^14 to 2^16 buckets give
  0.4-0.8% relative standard error, well inside 5%.
- heavy hitters: ``freqItems`` (the Karp-Shenker-Papadimitriou counter, at
  most 1/support entries per task) proposes candidates that surely include
  every zone above the support; one more pass counts the candidates exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions import trips as tf
from tidewater.sources import lake

QUANTILE_ACCURACY = 10_000
# DataSketches HLL with 2^16 buckets: relative standard error about 0.4%.
DISTINCT_LG_K = 16


def duration_quantiles(trips: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """n and the approximate 50th, 90th and 99th percentile duration per file month."""
    q = F.percentile_approx(tf.duration_seconds(), [0.5, 0.9, 0.99], accuracy)
    return (
        trips.groupBy(tf.file_month().alias("file_month"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "file_month",
            "n",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return duration_quantiles(lake.trips(spark, data_dir))


def od_pairs_per_day(trips: DataFrame, lg_k: int = 14) -> DataFrame:
    """Exact trips and approximate distinct (pickup, dropoff) pairs per pickup date.

    Each pair is hashed to 64 bits and fed to a DataSketches HLL sketch per
    date (2^14 buckets, about 0.8% relative standard error).
    """
    pair = F.xxhash64("PULocationID", "DOLocationID")
    return trips.groupBy(tf.pickup_date().alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.hll_sketch_estimate(F.hll_sketch_agg(pair, lg_k)).alias("od_pairs"),
    )


def approx_distinct_od_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return od_pairs_per_day(lake.trips(spark, data_dir))


def heavy_hitters(df: DataFrame, col: str, share: float = 0.05, slack: float = 0.01) -> DataFrame:
    """Values of ``col`` holding at least ``share`` of the rows, with their exact share.

    ``freqItems`` at support ``share - slack`` returns a superset of those
    values (false positives possible, no false negatives) in at most
    1/support entries per task. The candidates are then counted exactly in
    one more pass and filtered by the true share. The candidate list is a
    one-row frame exploded and broadcast: its size is bounded by 1/support.
    """
    support = max(share - slack, 1e-4)
    total = df.select(F.count(F.lit(1))).scalar()
    candidates = F.broadcast(
        df.select(col)
        .freqItems([col], support)
        .select(F.explode(F.col(f"{col}_freqItems")).alias(col))
        .distinct()
    )
    return (
        df.select(col)
        .join(candidates, col, "left_semi")
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(col, (F.col("_n") / total).alias("share_estimate"))
        .filter(F.col("share_estimate") >= share)
    )


def approx_heavy_hitter_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return heavy_hitters(lake.trips(spark, data_dir), "PULocationID", 0.05)


def _by_value(c: Column, dtype: T.DataType) -> Column:
    """Doubles compare by value: fold -0.0 into 0.0 before hashing."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(c == 0, F.lit(0.0).cast(dtype)).otherwise(c)
    return c


def column_profile(df: DataFrame, lg_k: int = DISTINCT_LG_K, exact_below: int = 100) -> DataFrame:
    """Exact null counts and approximate distinct counts for every column.

    One aggregation computes every null count and a DataSketches HLL
    sketch per column (``hll_sketch_agg``; a compact binary buffer, so the
    aggregation keeps code generation, unlike HyperLogLog++ whose register
    words each become a buffer field). Values are hashed with xxhash64
    first so every type can be sketched; doubles compare by value.

    Columns whose estimate is small (at most twice ``exact_below``) are
    then counted exactly in a second aggregation with ``collect_set``;
    the sets stay bounded because only those low-cardinality columns are
    collected.
    """
    spark = df.sparkSession
    fields = df.schema.fields
    aggs = []
    for i, f in enumerate(fields):
        raw = F.col(f"`{f.name}`")
        v = _by_value(raw, f.dataType)
        aggs.append(F.count_if(raw.isNull()).alias(f"n{i}"))
        sketch = F.hll_sketch_agg(F.when(raw.isNotNull(), F.xxhash64(v)), lg_k)
        aggs.append(F.hll_sketch_estimate(sketch).alias(f"d{i}"))
    first = df.agg(*aggs).first()
    nulls = {f.name: int(first[f"n{i}"]) for i, f in enumerate(fields)}
    approx = {f.name: int(first[f"d{i}"] or 0) for i, f in enumerate(fields)}
    small = [(i, f) for i, f in enumerate(fields) if approx[f.name] <= 2 * exact_below]
    exact: dict[str, int] = {}
    if small:
        counted = df.agg(
            *[
                F.size(F.collect_set(_by_value(F.col(f"`{f.name}`"), f.dataType))).alias(f"e{i}")
                for i, f in small
            ]
        ).first()
        exact = {f.name: int(counted[f"e{i}"]) for i, f in small}
    rows = [(f.name, nulls[f.name], exact.get(f.name, approx[f.name])) for f in fields]
    return spark.createDataFrame(rows, "column_name string, null_count bigint, approx_distinct bigint")


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return column_profile(lake.trips(spark, data_dir))
