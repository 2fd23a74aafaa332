"""Exact deduplication: group by a 128-bit content hash, then compare the bytes.

Texts count as equal when they are identical without their ASCII white space. Of each
group the longest original stays; ties go to the smallest id.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.frames import saved, table

WHITE_SPACE = " \t\n\x0b\x0c\r"


def without_white_space(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    for ch in WHITE_SPACE:
        text = F.replace(text, F.lit(ch), F.lit(""))
    return text


def _choose(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Attach to each row the row that stays of its group, and the group's size.

    The group's best row is found with partial aggregation; a group holding a large share
    of the rows meets its one summary row in a join that Spark can split.
    """
    best = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("group_size"),
        F.min(F.struct((-F.col("n_chars")).alias("len"), F.isnull("id").alias("no_id"), "id", "row")).alias("best"),
    )
    return rows.join(best, keys).select(
        "id",
        F.col("best")["id"].alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("best")["row"]).alias("kept"),
        "hash",
        "sha256",
        "n_chars",
    )


def find_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest: Callable[[Column], Column] = F.md5
) -> DataFrame:
    """One row per document: ``id, keep_id, group_size, kept, hash, sha256, n_chars``.

    Exactly one row of each group is kept, also when rows repeat whole. Null texts are
    empty texts; a null id loses ties. Hashes whose group holds different texts are
    regrouped by the texts themselves.
    """
    text = without_white_space(F.col(text_col))
    hashed = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.char_length(text_col), F.lit(0)).alias("n_chars"),
        text.alias("body"),
    ).withColumn("hash", digest(F.col("body")))
    rows = saved(
        hashed.select(
            "id", "n_chars", "hash", F.sha2("body", 256).alias("sha256"), F.monotonically_increasing_id().alias("row")
        ),
        "hashes",
    )
    # Grouping by the text compares whole texts byte by byte; copies collapse before the shuffle.
    texts = hashed.select("hash", "body").distinct()
    collided = saved(texts.groupBy("hash").count().filter("count > 1").select("hash"), "collisions")
    if collided.isEmpty():
        return _choose(rows, ["hash"])
    alone = rows.join(collided, "hash", "left_anti")
    mixed = hashed.join(collided, "hash", "left_semi").select(
        "id", "n_chars", "hash", "body", F.sha2("body", 256).alias("sha256"), F.monotonically_increasing_id().alias("row")
    )
    return _choose(alone, ["hash"]).unionByName(_choose(saved(mixed, "collided"), ["hash", "body"]))


def _identity(*columns: Column | str) -> Column:
    """One join key for a row; nulls are left out."""
    return F.concat_ws("|", *columns)


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, one of each group, with their columns unchanged.

    Of rows repeated whole, any one stays.
    """
    kept = find_copies(docs, id_col, text_col).filter("kept").select(_identity("hash", "n_chars", "id").alias("who"))
    n_chars = F.coalesce(F.char_length(text_col), F.lit(0))
    rows = docs.select(
        _identity(F.md5(without_white_space(F.col(text_col))), n_chars, id_col).alias("who"), F.struct("*").alias("doc")
    )
    return rows.join(kept, "who", "left_semi").dropDuplicates(["who"]).select("doc.*")


def mark_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy that stays of its group and the SHA-256 of its text."""
    return find_copies(table(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("sha256").alias("text_sha256")
    )
