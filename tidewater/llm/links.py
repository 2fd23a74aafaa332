"""Comparing the members of unevenly sized groups, and joining linked ones into components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.frames import saved

# A group is compared in tiles of at most about this many rows on either side.
TILE_ROWS = 2000

Columns = dict[str, np.ndarray]


def runs(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[Columns]:
    """Runs of rows with equal keys, also where they span batches."""
    held: Columns = {}
    for batch in batches:
        rows = {c: batch[c].to_numpy() for c in batch}
        if held:
            rows = {c: np.concatenate([held[c], rows[c]]) for c in rows}
        if not len(batch):
            continue
        changes = np.any([rows[k][1:] != rows[k][:-1] for k in keys], axis=0)
        cuts = [0, *(np.flatnonzero(changes) + 1).tolist()]
        for start, end in zip(cuts, cuts[1:], strict=False):
            yield {c: values[start:end] for c, values in rows.items()}
        held = {c: values[cuts[-1] :] for c, values in rows.items()}
    if held:
        yield held


def compare_within(
    left: DataFrame, right: DataFrame, group: str, node: str, compare: Callable[[Columns, Columns], pd.DataFrame | None], schema: str
) -> DataFrame:
    """Call ``compare`` so that each left row of a group meets each right row once.

    Both sides have the same columns. Groups are cut into tiles that tasks compare
    independently, so a large group is neither held in memory nor left to one task.
    """

    def parts(side: DataFrame, name: str) -> DataFrame:
        return side.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / TILE_ROWS).cast("int").alias(name))

    counts = saved(parts(left, "_left").join(parts(right, "_right"), group), "tiles")

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        own_part = F.pmod(F.xxhash64(node, F.lit("tile")), F.col(own)).cast("int")
        each = F.explode(F.sequence(F.lit(0), F.col(other) - 1))
        rows = side.join(counts, group).withColumn(f"{own}_part", own_part).withColumn(f"{other}_part", each)
        return rows.drop("_left", "_right").withColumn("_is_left", F.lit(own == "_left"))

    keys = [group, "_left_part", "_right_part"]
    both = dealt(left, "_left", "_right").unionByName(dealt(right, "_right", "_left"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in runs(batches, keys):
            is_left = rows["_is_left"].astype(bool)
            found = compare({c: v[is_left] for c, v in rows.items()}, {c: v[~is_left] for c, v in rows.items()})
            if found is not None and len(found):
                yield found

    return both.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(run, schema)


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node in ``links`` (``a, b``): the smallest node it reaches.

    Each round ties every node's larger neighbours, and then its smaller ones, to its
    smallest neighbour, which halves long chains. A node with very many links is only ever
    aggregated and joined, never collected.
    """
    pairs = saved(
        links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    state = None
    while True:
        now = pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(
            F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b")
        )
        pairs = saved(smaller.distinct(), "links")
    roots = pairs.select("b").distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("b", "b"))
