"""Parquet footer schemas, stored as JSON text, as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The recorded file schema: a struct whose fields list name, type, nullability
# and metadata (a field id and a free-text comment).
FOOTER_SCHEMA = (
    "struct<type:string, fields:array<struct<name:string, type:string, nullable:boolean,"
    " metadata:struct<field_id:bigint, comment:string>>>>"
)

# Arrow/Parquet type names as written in footers, and the Spark type each
# reads as.
SPARK_TYPE_OF = {
    "bool": "boolean",
    "int8": "tinyint",
    "int16": "smallint",
    "int32": "int",
    "int64": "bigint",
    "float": "float",
    "double": "double",
    "string": "string",
    "large_string": "string",
    "binary": "binary",
    "date32[day]": "date",
    "timestamp[us]": "timestamp_ntz",
}

FOOTER_TYPE_OF = {spark: footer for footer, spark in reversed(SPARK_TYPE_OF.items())}

# Trip files are named nyc/yellow_tripdata_YYYY-MM/part-NNNNN.parquet.
TRIP_KEY_PATTERN = r"^nyc/yellow_tripdata_(\d{4}-\d{2})/(part-\d{5})\.parquet$"


def footer_fields(col: str | Column = "schema_json") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.from_json(c, FOOTER_SCHEMA).getField("fields")


def spark_type(type_name: Column) -> Column:
    """The Spark simple type string for a footer type; unknown names pass through."""
    pairs = []
    for k, v in SPARK_TYPE_OF.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.coalesce(F.create_map(*pairs)[type_name], type_name)


def signature(fields: Column, mapped: bool = False) -> Column:
    """The fields as an ordered array of 'name:type' strings."""
    if mapped:
        return F.transform(fields, lambda f: F.concat(f["name"], F.lit(":"), spark_type(f["type"])))
    return F.transform(fields, lambda f: F.concat(f["name"], F.lit(":"), f["type"]))


def is_trip_key(key: str | Column = "key") -> Column:
    c = F.col(key) if isinstance(key, str) else key
    return c.rlike(TRIP_KEY_PATTERN)


def trip_key_month(key: str | Column = "key") -> Column:
    c = F.col(key) if isinstance(key, str) else key
    return F.regexp_extract(c, TRIP_KEY_PATTERN, 1)


def trip_key_series(key: str | Column = "key") -> Column:
    c = F.col(key) if isinstance(key, str) else key
    return F.regexp_extract(c, TRIP_KEY_PATTERN, 2)
