"""Placing rows on a tree of regions, racks and shards by weighted hash draws.

Each level draws ``-ln(u) / weight`` for every child, with u hashed from the row's key and
the child's name, and descends into the smallest draw. A child wins in proportion to its
weight, and a draw depends on nothing but the key, the name and the weight. So when a
subtree gains weight, rows move only into it, and nothing moves between the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.frames import range_of, running_total, table

# {region: {rack: {shard number: weight}}}
Tree = dict[str, dict[str, dict[int, float]]]

REGIONS, RACKS, SHARDS_PER_RACK = 3, 2, 4


def even_tree(regions: int, racks: int, shards_per_rack: int) -> Tree:
    """Shards 0, 1, ... of weight 1, filled rack by rack."""
    return {
        f"region-{g}": {
            f"rack-{r}": {
                (g * racks + r) * shards_per_rack + s: 1.0 for s in range(shards_per_rack)
            }
            for r in range(racks)
        }
        for g in range(regions)
    }


def with_new_region(tree: Tree, weight: float = 1.0) -> Tree:
    """The tree with one more shard, in a region of its own.

    Only the new region's weight changes, so rows move to the new shard and nowhere else.
    A shard added to an existing rack would also draw rows to its neighbours in that region.
    """
    number = 1 + max(s for racks in tree.values() for shards in racks.values() for s in shards)
    return {**tree, f"region-{len(tree)}": {"rack-0": {number: weight}}}


def _weight(node: dict | float) -> float:
    return sum(map(_weight, node.values())) if isinstance(node, dict) else node


def _winner(key: Column, path: str, children: dict) -> Column:
    """The name of the child with the smallest weighted draw."""
    draws = []
    for name, child in children.items():
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(f"{path}/{name}")), 11)
        uniform = (bits + F.lit(0.5)) / F.lit(float(1 << 53))
        draws.append(F.struct((-F.ln(uniform) / F.lit(_weight(child))).alias("draw"), F.lit(name).alias("name")))
    return F.array_min(F.array(*draws))["name"]


def _by_value(of: Column, choices: dict[str, Column]) -> Column:
    return F.coalesce(*[F.when(of == value, column) for value, column in choices.items()])


def place(docs: DataFrame, key: str, tree: Tree, out: str = "shard") -> DataFrame:
    """Add ``out``, the shard number of each row; an existing column of that name is replaced.

    Equal keys share a shard, null keys too. An empty table stays empty.
    """
    row = docs.select(F.struct("*").alias("row"), F.col(key).alias("key"))
    region = row.withColumn("region", _winner(F.col("key"), "", tree))
    rack = region.withColumn(
        "rack", _by_value(F.col("region"), {g: _winner(F.col("key"), g, racks) for g, racks in tree.items()})
    )
    shards = {f"{g}/{r}": shards for g, racks in tree.items() for r, shards in racks.items()}
    shard = rack.withColumn(
        "shard",
        _by_value(
            F.concat_ws("/", "region", "rack"),
            {path: _winner(F.col("key"), path, children) for path, children in shards.items()},
        ),
    )
    return shard.select(
        *[F.col("row")[c].alias(c) for c in docs.columns if c.lower() != out.lower()], F.col("shard").alias(out)
    )


def number_slots(placed: DataFrame, key: str, shard: str = "shard") -> DataFrame:
    """Add ``slot``: 0, 1, ... within each shard, in the order of the key's hash."""
    hashed = placed.withColumns({"_hash": F.xxhash64(key, F.lit("slot")), "_one": F.lit(1).cast("long")})
    hashed = hashed.withColumn("_range", range_of(F.col("_hash")))
    return running_total(hashed, [shard], "_range", ["_hash", key], "_one", "slot").drop("_hash", "_one", "_range")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its shard of 24, its slot there, and its shard once there are 25.

    Sizes are UTF-8 bytes plus 8. A null text counts as no bytes. Rows that share a doc_id
    share a shard and have slots of their own.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    tree = even_tree(REGIONS, RACKS, SHARDS_PER_RACK)
    placed = place(place(docs, "doc_id", tree), "doc_id", with_new_region(tree), "grown_shard")
    return number_slots(placed, "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )
