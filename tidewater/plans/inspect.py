"""Inspecting a dataset: schema as rows, counts, a profile, previews and samples.

These replace eyeballing ``printSchema()``/``show()`` output with results
that can be stored and compared. Counts are aggregations (partial per task,
then one final row); previews are ordered limits that Spark plans as a
top-k (``TakeOrderedAndProject``), never a full sort.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources import lake


def schema_rows(df: DataFrame) -> DataFrame:
    """One row per column: 1-based position, name as stored, simple type, nullability."""
    rows = [
        (i + 1, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(df.schema.fields)
    ]
    return df.sparkSession.createDataFrame(
        rows, "position int, column_name string, data_type string, nullable boolean"
    )


def describe_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return schema_rows(lake.trips(spark, data_dir))


DESCRIBE_SCHEMA_SQL = """
SELECT CAST(row_number() OVER () AS INTEGER) AS position, column_name,
       CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint'
            WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string'
            WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type) END AS data_type,
       "null" = 'YES' AS nullable
FROM (DESCRIBE taxi_trips)
"""


def row_count(df: DataFrame) -> DataFrame:
    """All rows, repeated and null-bearing ones included."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def trip_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return row_count(lake.trips(spark, data_dir))


ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM taxi_trips"


def profile(df: DataFrame) -> DataFrame:
    """Row count, column count and comma-joined column names, in one pass."""
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.lit(len(df.columns)).cast("int").alias("n_columns"),
        F.lit(",".join(df.columns)).alias("column_names"),
    )


def profile_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile(lake.trips(spark, data_dir))


PROFILE_DATASET_SQL = """
SELECT (SELECT count(*) FROM taxi_trips) AS row_count, CAST(count(*) AS INTEGER) AS n_columns,
       string_agg(column_name, ',') AS column_names
FROM (DESCRIBE taxi_trips)
"""


def _order(df: DataFrame, order_by: list[str | Column] | None) -> list[Column]:
    if order_by is None:
        return [F.col(c).asc_nulls_first() for c in df.columns]
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_by]


def preview(df: DataFrame, n: int = 5, order_by: list[str | Column] | None = None) -> DataFrame:
    """The first ``n`` rows in a repeatable order (all columns ascending, nulls first)."""
    return df.orderBy(*_order(df, order_by)).limit(n)


def trip_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return preview(lake.trips(spark, data_dir), 5)


PREVIEW_SQL = "SELECT * FROM taxi_trips ORDER BY ALL ASC NULLS FIRST LIMIT 5"


def collect_sample(
    df: DataFrame, n: int = 10, order_by: list[str | Column] | None = None
) -> pd.DataFrame:
    """``n`` rows as a local pandas frame, the limit applied on Spark first.

    Columns keep their exact types (Arrow-backed dtypes), so a bigint
    column with nulls is not widened to float.
    """
    return preview(df, n, order_by).toArrow().to_pandas(types_mapper=pd.ArrowDtype)


def sample_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten trips exported to pandas and back, with the original schema."""
    import pyarrow as pa

    trips = lake.trips(spark, data_dir)
    local = collect_sample(trips, 10)
    return spark.createDataFrame(pa.Table.from_pandas(local, preserve_index=False)).select(
        *[F.col(f.name).cast(f.dataType) for f in trips.schema.fields]
    )


SAMPLE_ROUND_TRIP_SQL = "SELECT * FROM taxi_trips ORDER BY ALL ASC NULLS FIRST LIMIT 10"


def reconcile(source: DataFrame, target: DataFrame) -> DataFrame:
    """One row: rows on each side and whether they agree.

    Both counts are scalar subqueries of a one-row frame: no cross join,
    and each side is aggregated where it lives.
    """
    spark = source.sparkSession
    src = source.select(F.count(F.lit(1))).scalar()
    tgt = target.select(F.count(F.lit(1))).scalar()
    return spark.range(1).select(
        src.alias("source_rows"),
        tgt.alias("table_rows"),
        (src == tgt).alias("counts_match"),
    )
