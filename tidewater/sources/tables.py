"""Named tables: scan, create namespaces, and replace a table safely.

``replace_table`` is the publishing primitive of every load. On a catalog
that supports atomic replacement (an Iceberg or Delta catalog configured as
``spark.sql.catalog.<name>``) it is ``df.writeTo(name).createOrReplace()``.
On Spark's built-in session catalog that call is unsupported, and
``mode("overwrite").saveAsTable`` drops the old table before the new rows
exist, so a failed write loses both. There the table is published by
*write, then swap*: the rows go to a fresh version folder under the
warehouse, and only after the write has succeeded does one catalog call
(``CREATE OR REPLACE VIEW``) point the name at that folder. A failed write
leaves the previous version readable; superseded folders stay in place for
readers that are still scanning them.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def quote_ident(part: str) -> str:
    """Quote one identifier part for Spark SQL text."""
    return "`" + part.replace("`", "``") + "`"


def quote_path(path: str) -> str:
    """Quote a path for a ``parquet.`path``` relation in SQL text."""
    return "`" + path.replace("`", "``") + "`"


def split_name(name: str) -> list[str]:
    parts = [p for p in name.split(".")]
    if len(parts) < 2 or any(not p.strip() for p in parts):
        raise ValueError(f"table name must be namespace.table, got {name!r}")
    return parts


def quoted_name(name: str) -> str:
    return ".".join(quote_ident(p) for p in split_name(name))


def _v2_catalog(spark: SparkSession, name: str) -> bool:
    """True when the name's first part is a configured V2 catalog."""
    parts = split_name(name)
    if len(parts) < 3:
        return False
    return spark.conf.get(f"spark.sql.catalog.{parts[0]}", None) is not None


def read_parquet(spark: SparkSession, uri: str | list[str]) -> DataFrame:
    """Scan Parquet with the schema taken from the files' footers."""
    if isinstance(uri, (list, tuple)):
        return spark.read.parquet(*uri)
    return spark.read.parquet(uri)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Scan the current contents of a named table."""
    return spark.table(quoted_name(name))


def default_warehouse(spark: SparkSession) -> str:
    """The session's warehouse folder, where published tables keep their data."""
    return spark.conf.get("spark.sql.warehouse.dir")


def ensure_namespace(spark: SparkSession, namespace: str) -> None:
    """Create the namespace if it is missing; an existing one is kept."""
    if not namespace or not namespace.strip():
        raise ValueError("namespace must not be empty")
    ident = ".".join(quote_ident(p) for p in namespace.split("."))
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {ident}")


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


@dataclass(frozen=True)
class Published:
    """What a replace wrote: the table name, its data folder and row count."""

    name: str
    path: str | None
    rows_written: int | None


def version_folder(warehouse: str, *parts: str) -> str:
    """A new, never-used folder for one version of a table's data under the warehouse."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return "/".join([warehouse.rstrip("/"), *parts, f"v-{stamp}-{uuid.uuid4().hex[:8]}"])


def replace_table(
    df: DataFrame,
    name: str,
    warehouse: str,
    partition_by: list[str] | None = None,
) -> Published:
    """Replace the rows and schema of table ``name`` with ``df``.

    Rows pass through unchanged: no cast, rename or deduplication. The rows
    written are counted during the write itself (``observe``), so the input
    is scanned once. An empty input gives an existing, empty table with the
    input's schema. Raises, leaving the old version published, when the
    write fails; raises if a real (non-view) table already holds the name
    on the session catalog.
    """
    spark = df.sparkSession
    obs = Observation(f"replace_{uuid.uuid4().hex[:8]}")
    counted = df.observe(obs, F.count(F.lit(1)).alias("rows"))

    if _v2_catalog(spark, name):
        writer = counted.writeTo(name)
        if partition_by:
            writer = writer.partitionedBy(*[F.col(c) for c in partition_by])
        writer.createOrReplace()
        return Published(name, None, int(obs.get["rows"]))

    qname = quoted_name(name)
    if table_exists(spark, name):
        kind = spark.catalog.getTable(name).tableType
        if kind != "VIEW":
            raise RuntimeError(
                f"{name} is a {kind} table; it cannot be swapped safely, drop it first"
            )
    path = version_folder(warehouse, *split_name(name))
    writer = counted.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    rows = int(obs.get["rows"])
    if rows == 0 and partition_by:
        # A partitioned write of no rows leaves no file to read a schema from;
        # an unpartitioned empty write keeps every column, partition ones included.
        path = version_folder(warehouse, *split_name(name))
        df.write.mode("errorifexists").parquet(path)
    spark.sql(f"CREATE OR REPLACE VIEW {qname} AS SELECT * FROM parquet.{quote_path(path)}")
    return Published(name, path, rows)


def publish_folder(spark: SparkSession, name: str, path: str, columns: list[str]) -> None:
    """Point table ``name`` at the complete Parquet folder ``path``, showing only ``columns``."""
    shown = ", ".join(quote_ident(c) for c in columns)
    spark.sql(f"CREATE OR REPLACE VIEW {quoted_name(name)} AS SELECT {shown} FROM parquet.{quote_path(path)}")


def table_location(spark: SparkSession, name: str) -> str | None:
    """The data folder behind a table published by ``replace_table``."""
    try:
        text = spark.sql(f"SHOW CREATE TABLE {quoted_name(name)}").first()[0]
    except Exception:
        return None
    marker = "parquet.`"
    start = text.find(marker)
    if start < 0:
        return None
    rest = text[start + len(marker):]
    end = rest.find("`")
    while end >= 0 and rest[end:end + 2] == "``":
        end = rest.find("`", end + 2)
    return rest[:end].replace("``", "`") if end >= 0 else None
