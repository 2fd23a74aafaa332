"""Near-duplicate documents by the Jaccard similarity of their five-word shingles.

A SetSketch summarises each document's shingles: 128 registers hold, on an exponential
scale, the smallest hash of the set. Sketches of similar sets agree in most registers, so
documents that agree in a whole band of four become candidates. The likelihood of the
registers' order then estimates the similarity of each candidate pair, and only pairs that
may be similar enough are compared by their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.frames import saved, table
from tidewater.llm.links import Columns, compare_within, components, runs

SHINGLE_WORDS = 5
LEAST_PERCENT = 75

REGISTERS, PER_BAND = 128, 4
BASE, RATE = 1.02, 20.0
# An estimate from 128 registers has a standard error below 0.04 at a similarity of 0.75.
LEAST_ESTIMATE = 0.6
GRID = np.arange(0.0, 1.0001, 0.02)
# Full sets are compared in blocks that hold about this many shingles on either side.
BLOCK_SHINGLES = 1_000_000

REMEMBERED_WORDS = 500_000
FACTORS = np.random.default_rng(3).integers(0, 1 << 31, (2, REGISTERS), "uint32") * np.uint32(2) + np.uint32(1)


class WordHashes(dict):
    """64-bit hashes of words, each computed once."""

    def __missing__(self, word: bytes) -> int:
        from xxhash import xxh3_64_intdigest

        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = found = xxh3_64_intdigest(word)
        return found


def shingles(text: str, hashes: WordHashes) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles; shorter texts are one shingle as a whole."""
    words = text.encode().lower().split()
    each = np.fromiter(map(hashes.__getitem__, words), "uint64", len(words))
    width = min(SHINGLE_WORDS, len(words))
    if not width:
        return each
    found = np.zeros(len(words) - width + 1, "uint64")
    for i in range(width):
        found = found * np.uint64(0x9E3779B97F4A7C15) + each[i : i + len(found)]
    found = (found ^ (found >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return np.unique(found ^ (found >> np.uint64(32)))


def sketch(found: np.ndarray) -> np.ndarray:
    """The registers of a set that isn't empty. The larger of two sketches' registers make their union's."""
    values = found.astype("uint32")
    least = np.full(REGISTERS, np.iinfo("uint32").max, "uint32")
    for at in range(0, len(values), 4096):
        hashed = np.multiply.outer(FACTORS[0], values[at : at + 4096]) + FACTORS[1][:, None]
        np.minimum(least, hashed.min(1), out=least)
    exponential = -np.log1p(-(least + 0.5) / 2.0**32) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, 65535).astype("uint16")


def estimate(left: np.ndarray, right: np.ndarray, n_left: np.ndarray, n_right: np.ndarray) -> np.ndarray:
    """The most likely similarity of each pair, from registers (a row per pair) and set sizes."""
    u = (n_left / (n_left + n_right))[:, None]
    v = 1 - u
    above, below = (left > right).sum(1)[:, None], (left < right).sum(1)[:, None]
    same = REGISTERS - above - below

    def chance(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.maximum(x, 1e-9) * (BASE - 1) / BASE) / np.log(BASE)

    more, less = chance(u - v * GRID), chance(v - u * GRID)
    likelihood = above * np.log(more) + below * np.log(less) + same * np.log(np.maximum(1 - more - less, 1e-9))
    likelihood[GRID > np.minimum(u / v, v / u) + 0.02] = -np.inf
    return GRID[likelihood.argmax(1)]


def _sketched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    from xxhash import xxh3_128_hexdigest

    hashes = WordHashes()
    for batch in batches:
        sets = [shingles(text, hashes) for text in batch.pop("text")]
        yield batch.assign(
            n_shingles=[len(s) for s in sets],
            shingle_set=[xxh3_128_hexdigest(s.tobytes()) if len(s) else None for s in sets],
            # Four registers are one 64-bit number, which serves as the band's key.
            sketch=[sketch(s).view("int64") if len(s) else None for s in sets],
        )


def _whole_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    hashes = WordHashes()
    for batch in batches:
        yield pd.DataFrame({"node": batch["node"], "found": [shingles(t, hashes).view("int64") for t in batch["text"]]})


def _registers(sketches: np.ndarray) -> np.ndarray:
    return np.stack(sketches).astype("int64").view("uint16")


def _likely(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pairs in batches:
        if len(pairs):
            similar = estimate(_registers(pairs["sketch_a"]), _registers(pairs["sketch_b"]), *pairs[["n_a", "n_b"]].to_numpy(float).T)
            yield pairs.loc[similar >= LEAST_ESTIMATE, ["a", "b"]]


def _across(left: Columns, right: Columns) -> pd.DataFrame | None:
    """Likely pairs of different components, as blocks of nodes with the peers to compare each with.

    A pair that shares several bands is listed in the first of them only.
    """
    from xxhash import xxh3_64_intdigest

    registers = _registers(left["sketch"]), _registers(right["sketch"])
    found = []
    for at in range(0, len(registers[0]), 64):
        part = slice(at, at + 64)
        same = (registers[0][part, None] == registers[1]).mean(2)
        same[left["component"][part, None] == right["component"]] = 0
        same[left["apart"][part, None].astype(bool) & (left["node"][part, None] > right["node"])] = 0
        rows, columns = np.nonzero(same >= LEAST_ESTIMATE * 0.8)
        rows += at
        if len(rows):
            shared = registers[0][rows].view("int64") == registers[1][columns].view("int64")
            first = shared.argmax(1) == left["pos"][0]
            rows, columns = rows[first], columns[first]
        if len(rows):
            sizes = left["n_shingles"][rows].astype(float), right["n_shingles"][columns].astype(float)
            likely = estimate(registers[0][rows], registers[1][columns], *sizes) >= LEAST_ESTIMATE
            found.append((rows[likely], columns[likely]))
    if not found:
        return None
    rows, columns = map(np.concatenate, zip(*found, strict=True))
    of_left, of_right = (np.cumsum(side["n_shingles"]) // BLOCK_SHINGLES for side in (left, right))
    pairs = pd.DataFrame({"x": of_left[rows], "y": of_right[columns], "node": left["node"][rows], "peers": right["node"][columns]})
    blocks = []
    for (x, y), block in pairs.groupby(["x", "y"]):
        tile = [left[k][0] for k in ("band", "_left_part", "_right_part")]
        name = np.uint64(xxh3_64_intdigest(np.array([*tile, x, y], "int64").tobytes())).astype("int64")
        listed = block.groupby("node")["peers"].agg(list).reset_index()
        others = pd.DataFrame({"node": np.setdiff1d(block["peers"], block["node"]), "peers": None})
        blocks.append(pd.concat([listed, others.astype({"peers": object})]).assign(block=name))
    return pd.concat(blocks)[["block", "node", "peers"]] if blocks else None


def _similar(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The links within each block of nodes with their full sets."""
    for block in runs(batches, ["block"]):
        sets = {node: np.asarray(found).view("uint64") for node, found in zip(block["node"], block["found"], strict=True)}
        for node, peers in zip(block["node"], block["peers"], strict=True):
            if peers is None:
                continue
            own, others = sets[node], [sets[peer] for peer in peers]
            sizes = np.array([len(other) for other in others])
            joined = np.concatenate(others)
            at = np.minimum(np.searchsorted(own, joined), len(own) - 1)
            shared = np.add.reduceat((own[at] == joined).astype("int64"), np.cumsum(sizes) - sizes)
            linked = 100 * shared >= LEAST_PERCENT * (len(own) + sizes - shared)
            if linked.any():
                yield pd.DataFrame({"a": node, "b": np.asarray(peers)[linked]})


def _full_sets(ends: DataFrame, nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """``node, found``: the shingles of the distinct nodes in ``ends``."""
    wanted = nodes.select("node", "who").join(ends, "node")
    return saved(texts.join(wanted, "who").select("node", "text").mapInPandas(_whole_sets, "node long, found array<long>"), "sets")


def _confirm_blocks(blocks: DataFrame, nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``a, b`` listed in ``blocks`` whose full shingle sets are similar enough.

    Each set travels once to a block, however many peers it has there.
    """
    sets = _full_sets(blocks.select("node").distinct(), nodes, texts)
    members = blocks.join(sets, "node").repartition("block").sortWithinPartitions("block")
    return saved(members.mapInPandas(_similar, "a long, b long"), "confirmed")


def _confirm(pairs: DataFrame, nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets are similar enough."""
    sets = _full_sets(pairs.select("a").union(pairs.select("b")).distinct().withColumnRenamed("a", "node"), nodes, texts)
    both = pairs.join(sets.select(F.col("node").alias("a"), F.col("found").alias("of_a")), "a").join(
        sets.select(F.col("node").alias("b"), F.col("found").alias("of_b")), "b"
    )
    shared = both.select("a", "b", F.size(F.array_intersect("of_a", "of_b")).alias("n"), (F.size("of_a") + F.size("of_b")).alias("sum"))
    return saved(shared.filter(100 * F.col("n") >= LEAST_PERCENT * (F.col("sum") - F.col("n"))).select("a", "b"), "confirmed")


def _similar_enough_sizes(a: str, b: str) -> Column:
    return 100 * F.least(a, b) >= LEAST_PERCENT * F.greatest(a, b)


def _links(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Links ``a, b`` that join all documents which are similar enough.

    Within a band's bucket every document is first compared with one of them. That joins
    groups of copies in time linear in their size. Then the documents of each bucket that
    are still apart from it are compared with all its others.
    """
    bands = nodes.select("node", F.posexplode("sketch")).select("node", "pos", F.xxhash64("pos", "col").alias("band"))
    buckets = bands.groupBy("band").agg(F.min("node").alias("hub"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    shared = saved(bands.join(buckets.select("band", "hub"), "band"), "buckets")
    tried = shared.filter("node != hub").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct()
    sides = [
        nodes.select(F.col("node").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("sketch").alias(f"sketch_{x}")) for x in "ab"
    ]
    tried = tried.join(sides[0], "a").join(sides[1], "b").filter(_similar_enough_sizes("n_a", "n_b"))
    first = _confirm(saved(tried.mapInPandas(_likely, "a long, b long"), "likely"), nodes, texts)

    reached = saved(components(first), "components")
    of_node = nodes.select("node").join(reached, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
    of_hub = of_node.select(F.col("node").alias("hub"), F.col("component").alias("hub_component"))
    members = shared.join(of_node, "node").join(of_hub, "hub").withColumn("apart", F.col("component") != F.col("hub_component"))
    members = saved(members.join(members.filter("apart").select("band").distinct(), "band", "left_semi"), "members")
    described = members.join(nodes.select("node", "n_shingles", "sketch"), "node").select(
        "band", "pos", "node", "component", "apart", "n_shingles", "sketch"
    )
    late = compare_within(described, described.filter("apart"), "band", "node", _across, "block long, node long, peers array<long>")
    return first.union(_confirm_blocks(saved(late, "likely"), nodes, texts))


def find_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_shingles, component_id, kept, who`` for every document.

    ``component_id`` is the smallest id that links lead to, and exactly one row of each
    component is kept, also when ids repeat. Null texts and texts without words have no
    shingles and are linked with nothing. ``who`` is a hash of the id and text.
    """
    who = F.xxhash64(id_col, text_col).alias("who")
    texts = docs.select(F.col(id_col).alias("id"), who, F.coalesce(text_col, F.lit("")).alias("text"))
    schema = f"id {dict(texts.dtypes)['id']}, who long, n_shingles long, shingle_set string, sketch array<long>"
    rows = saved(texts.mapInPandas(_sketched, schema).withColumn("row", F.monotonically_increasing_id()), "sketches")
    some = rows.filter("n_shingles > 0")
    nodes = saved(some.withColumnRenamed("row", "node").dropDuplicates(["shingle_set"]), "nodes")
    reached = saved(components(_links(nodes, texts.select("who", "text"))), "components")
    groups = nodes.join(reached, "node", "left").select("shingle_set", F.coalesce("component", "node").alias("component"))
    own = F.struct(F.isnull("id").alias("no_id"), "id", "row")
    grouped = rows.drop("sketch").join(groups, "shingle_set", "left")
    best = grouped.filter("component IS NOT NULL").groupBy("component").agg(F.min(own).alias("best"))
    return grouped.join(best, "component", "left").select(
        "id", "n_shingles",
        F.coalesce(F.col("best")["id"], "id").alias("component_id"),
        F.coalesce(F.col("row") == F.col("best")["row"], F.lit(True)).alias("kept"),
        "who",
    )


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each component, with its columns unchanged."""
    kept = find_near_copies(docs, id_col, text_col).filter("kept").select("who")
    rows = docs.select(F.xxhash64(id_col, text_col).alias("who"), F.struct("*").alias("doc"))
    return rows.join(kept, "who", "left_semi").dropDuplicates(["who"]).select("doc.*")


def mark_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the first document of its group of near copies."""
    return find_near_copies(table(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id",
        F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept"),
    )
