"""How far the distributions of trip values move from one file month to the next.

Each trip file is summarized once: for every column the number of values and evenly spaced
quantiles. Months are compared by their files' summaries, so adding a month reads only that
month's files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions import trips as tf
from tidewater.sources import lake
from tidewater.sources.files import is_written
from tidewater.sources.tables import default_warehouse, quote_ident, version_folder

# Quantiles per file and column. A share read from them is off by at most half a step between
# them, plus 1 / ACCURACY for the quantiles themselves, so a distance is off by at most 0.0022.
POINTS, ACCURACY = 500, 10_000
SUMMARY = "source_key string, column_name string, n_values bigint, quantiles array<double>"


def summarize(trips: DataFrame) -> DataFrame:
    """``source_key, column_name, n_values, quantiles`` for each file and column of doubles; nulls are left out."""
    columns = [name for name, kind in trips.dtypes if kind == "double"]
    # One constant rather than an expression for each point.
    middles = F.split(F.lit(",".join(str((k + 0.5) / POINTS) for k in range(POINTS))), ",").cast("array<double>")

    def summary(name: str) -> Column:
        value = F.col(quote_ident(name))
        quantiles = F.percentile_approx(value, middles, ACCURACY)
        return F.struct(F.lit(name).alias("column_name"), F.count(value).alias("n_values"), quantiles.alias("quantiles"))

    files = trips.groupBy("source_key").agg(F.array(*map(summary, columns)).alias("columns"))
    return files.select("source_key", F.explode("columns").alias("c")).select("source_key", "c.*")


def add_new_files(trips: DataFrame, store: str) -> DataFrame:
    """Summarize the files that ``store`` doesn't know yet, and return all summaries in it."""
    spark = trips.sparkSession
    files = trips.select("source_key").distinct()
    if is_written(spark, store):
        files = files.join(spark.read.schema(SUMMARY).parquet(store), "source_key", "left_anti")
    new = [r.source_key for r in files.collect()]
    # Naming the files lets the scan skip all others.
    summarize(trips.filter(F.col("source_key").isin(new))).write.mode("append").parquet(store)
    return spark.read.schema(SUMMARY).parquet(store)


def month_distances(summaries: DataFrame) -> DataFrame:
    """``file_month, column_name, previous_month, n_values, distance`` for each month but the first.

    ``distance`` is the largest difference between the two months' shares of values up to any
    value: 0 for equal distributions, 1 for ones apart, null when a month has no values.
    """
    monthly = summaries.withColumn("file_month", tf.file_month())
    counts = monthly.groupBy("file_month", "column_name").agg(F.sum("n_values").alias("n_values"))
    months = counts.select("file_month").distinct()
    months = months.withColumn("previous_month", F.lag("file_month").over(Window.orderBy("file_month"))).filter("previous_month IS NOT NULL")

    weight = F.col("n_values") / POINTS
    points = monthly.select("file_month", "column_name", weight.alias("weight"), F.explode("quantiles").alias("value"))
    shares = points.join(counts, ["file_month", "column_name"]).withColumn("weight", F.col("weight") / F.col("n_values"))
    of_month = months.join(shares, "file_month").select("file_month", "column_name", "value", "weight")
    before = months.join(shares.withColumnRenamed("file_month", "previous_month"), "previous_month")
    both = of_month.union(before.select("file_month", "column_name", "value", -F.col("weight")))
    # Equal values count together: the window's range ends with the last of them.
    up_to = Window.partitionBy("file_month", "column_name").orderBy("value")
    apart = both.withColumn("apart", F.abs(F.sum("weight").over(up_to))).groupBy("file_month", "column_name").agg(F.max("apart").alias("apart"))

    earlier = counts.select(F.col("file_month").alias("previous_month"), "column_name", F.col("n_values").alias("_earlier"))
    known = months.join(counts, "file_month").join(earlier, ["previous_month", "column_name"]).join(apart, ["file_month", "column_name"], "left")
    distance = F.when((F.col("n_values") > 0) & (F.col("_earlier") > 0), F.least("apart", F.lit(1.0)))
    return known.select("file_month", "column_name", "previous_month", "n_values", distance.alias("distance"))


def trip_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift between all file months, from a new store of summaries in the warehouse."""
    store = version_folder(default_warehouse(spark), "trip_value_summaries")
    return month_distances(add_new_files(lake.trips(spark, data_dir), store))
