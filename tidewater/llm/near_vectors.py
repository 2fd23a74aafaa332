"""Near-duplicate embeddings, found with a forest of random-projection trees.

Each tree splits a label's vectors at the median of a random projection, again and again.
Vectors close to a split go to both sides. Vectors that are nearly parallel have nearly
equal projections, so they share a leaf in most trees; only vectors that share one are
compared, exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.frames import saved, table
from tidewater.llm.links import TILE_ROWS, Columns, compare_within, components

LEAST_COSINE = 0.98
TREES = 6
DIRECTIONS = 64
# A unit vector's projections have a standard deviation of about 1. Two with a cosine of
# 0.98 differ by 0.2 on average; this much on either side of a split goes both ways.
SPILL = 0.1
SEED = 11


# Cells with more vectors than this are split again.
LEAF_ROWS = TILE_ROWS // 2
NONE_YET = np.iinfo(np.int64).max


@lru_cache(16)
def _directions(size: int) -> np.ndarray:
    return np.random.default_rng((SEED, size)).standard_normal((size, DIRECTIONS))


def _unit(vector: np.ndarray) -> np.ndarray | None:
    """The vector scaled to length 1, or None if it has no direction."""
    values = np.asarray(vector, float)
    length = np.linalg.norm(values)
    return values / length if np.isfinite(length) and length > 0 else None


def _project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        units = batch["vector"].map(_unit)
        rows = batch.assign(projections=[None if u is None else (u @ _directions(len(u))).astype("float32") for u in units])
        yield rows[rows["projections"].notna()]


def _leaves(points: DataFrame) -> DataFrame:
    """``node, cell`` for each leaf of each tree that holds the node.

    Cells are split level by level over all their rows, so leaves stay small at any number
    of vectors. A cell that a split would copy for the most part to both sides stays whole.
    """
    trees = points.select("node", "label", "vector", F.explode(F.sequence(F.lit(1), F.lit(TREES))).alias("tree"))
    start = trees.select("node", F.xxhash64("label", F.size("vector"), "tree").alias("cell"))
    projections = points.select("node", "projections")
    leaves, open_cells = [], start
    while True:
        direction = F.pmod(F.col("cell"), F.lit(DIRECTIONS)).cast("int") + 1
        valued = open_cells.join(projections, "node").select("node", "cell", F.element_at("projections", direction).alias("value"))
        cuts = valued.groupBy("cell").agg(
            F.count(F.lit(1)).alias("n"), F.percentile_approx("value", [0.25, 0.5, 0.75], 200).alias("quartiles")
        )
        low, middle, high = (F.col("quartiles")[i] for i in range(3))
        sides = F.array_compact(
            F.array(F.when(F.col("value") <= middle + SPILL, F.lit(0)), F.when(F.col("value") > middle - SPILL, F.lit(1)))
        )
        dealt = saved(
            valued.join(cuts, "cell").select(
                "node", "cell", F.when((F.col("n") > LEAF_ROWS) & (high - low > 2 * SPILL), sides).alias("sides")
            ),
            "cells",
        )
        leaves.append(dealt.filter("sides IS NULL").select("node", "cell"))
        open_cells = dealt.filter("sides IS NOT NULL").select("node", "cell", F.explode("sides").alias("side"))
        if open_cells.isEmpty():
            return reduce(DataFrame.union, leaves)
        open_cells = open_cells.select("node", F.xxhash64("cell", "side").alias("cell"))


def _share_earlier(left: np.ndarray, right: np.ndarray, cell: int) -> np.ndarray:
    """Whether each pair also shares a cell numbered below ``cell``, where it is counted."""
    cells = [[c[c < cell] for c in side] for side in (left, right)]
    known = np.unique(np.concatenate([*cells[0], *cells[1]]))
    marks = [np.zeros((len(side), len(known)), "float32") for side in cells]
    for side, mark in zip(cells, marks, strict=True):
        for row, own in enumerate(side):
            mark[row, np.searchsorted(known, own)] = 1
    return marks[0] @ marks[1].T > 0


def _linker(least_cosine: float) -> Callable[[Columns, Columns], pd.DataFrame | None]:
    def link(left: Columns, right: Columns) -> pd.DataFrame | None:
        units = [np.stack([_unit(v) for v in side["vector"]]) for side in (left, right)]
        linked = (units[0] @ units[1].T >= least_cosine) & (left["node"][:, None] != right["node"])
        rows, columns = np.flatnonzero(linked.any(1)), np.flatnonzero(linked.any(0))
        if not len(rows):
            return None
        linked = linked[np.ix_(rows, columns)]
        new = linked & ~_share_earlier(left["cells"][rows], right["cells"][columns], left["cell"][0])
        # The smallest node that each row reaches within the tile stands for all its links.
        peer, before = left["node"][rows], None
        while before is None or (peer != before).any():
            before = peer
            across = np.where(linked, peer[:, None], NONE_YET).min(0)
            across = np.minimum(across, right["node"][columns])
            peer = np.minimum(peer, np.where(linked, across, NONE_YET).min(1))
        return pd.DataFrame({"node": left["node"][rows], "links": new @ right["copies"][columns], "peer": peer})

    return link


def link_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", least_cosine: float = LEAST_COSINE
) -> DataFrame:
    """``id, n_links, component_id`` for every vector.

    Vectors with equal labels are linked from ``least_cosine`` on. Equal vectors are compared
    as one and counted as many. A vector that is null, zero or not finite throughout, or has
    no label, is linked with nothing and is its own component. Vectors of different sizes
    aren't compared.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    usable = rows.filter("label IS NOT NULL AND size(vector) > 0 AND NOT exists(vector, x -> x IS NULL)")
    distinct = usable.groupBy("label", "vector").agg(F.count(F.lit(1)).alias("copies"), F.min("id").alias("first_id"))
    kinds = dict(distinct.dtypes)
    schema = ", ".join(f"{c} {kinds[c]}" for c in distinct.columns) + ", projections array<float>"
    points = saved(distinct.mapInPandas(_project, schema).withColumn("node", F.monotonically_increasing_id()), "vectors")
    leaves = saved(_leaves(points).distinct(), "leaves")
    cells = leaves.groupBy("node").agg(F.sort_array(F.collect_set("cell")).alias("cells"))
    members = leaves.join(points.select("node", "vector", "copies").join(cells, "node"), "node")
    found = saved(
        compare_within(members, members, "cell", "node", _linker(least_cosine), "node long, links long, peer long"), "near"
    )
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    reached = saved(components(found.select(F.col("node").alias("a"), F.col("peer").alias("b"))), "components")
    smallest = reached.join(points, "node").groupBy("component").agg(F.min("first_id").alias("component_id"))
    judged = (
        points.select("node", "label", "vector", "copies", "first_id")
        .join(links, "node", "left")
        .join(reached.join(smallest, "component").select("node", "component_id"), "node", "left")
        .select(
            "label", "vector",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "first_id").alias("component_id"),
        )
    )
    return rows.join(judged, ["label", "vector"], "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    )


def mark_near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its number of near duplicates and the first vector of its component."""
    return link_vectors(table(spark, data_dir, "embeddings")).select(
        F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept")
    )
