"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a row of slots. The points of a golden-ratio sequence, mapped through the sources'
cumulative targets, say which source has each slot, so each stretch of the mix, and not only
the whole, has close to the target shares. A source's slots are numbered in order, and it
fills them with equal blocks of its words: its documents are shuffled onto a line, which
repeats as often as the target takes. A source that no point meets gets one slot, so sources
of any size reach their targets.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.frames import RANGES, range_of, running_total, saved, table

WORD = r"[^ \t-\r]+"
WEIGHTS = (5, 2, 1)
SHARE_OF_ALL = 1.5
MOST_REPEATS = 2
BLOCK_WORDS = 128

# The k-th point, frac(k / phi^2), in whole numbers: k times this, modulo 2^32, is exact everywhere.
GOLDEN_STEP = 1640531527
POINTS = 1 << 32
# Points meet their sources in this many cells.
CELL_BITS = 16


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``source, no_source, source_size, target, low, high`` from documents with ``source, no_source, size``.

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    SHARE_OF_ALL times all words. A target stops at MOST_REPEATS times its source's words,
    and the excess goes to the others by weight: target = min(cap, level * weight). The
    level is found from running sums over the sources in the order in which they fill up.
    ``low`` to ``high`` is the source's part of all targets, on a scale from 0 to POINTS.
    The windows here see one row for each source name, never documents.
    """
    by_name = Window.orderBy("no_source", "source")
    filling = Window.orderBy("fills_at", "no_source", "source")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = (
        sizes.groupBy("source", "no_source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("rank", F.row_number().over(by_name).cast("long"))
        .withColumn("weight", F.element_at(cycle, ((F.col("rank") - 1) % len(weights) + 1).cast("int")))
        .withColumn("cap", (MOST_REPEATS * F.col("source_size")).cast("double"))
        .withColumn("fills_at", F.col("cap") / F.col("weight"))
    )
    # The level if exactly the sources before this one were full; the first that holds is right.
    level = (
        SHARE_OF_ALL * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    ) / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    levels = ranked.withColumn("level", level)
    right = F.min(F.when(F.col("level") <= F.col("fills_at"), F.struct("fills_at", "level"))).over(everything)["level"]
    targets = levels.withColumn("target", F.least("cap", right * F.col("weight")))
    targets = targets.withColumn("reached", F.sum("target").over(by_name.rowsBetween(Window.unboundedPreceding, 0)))
    share = F.col("reached") / F.nullif(F.max("reached").over(everything), F.lit(0.0))
    targets = targets.withColumn("high", F.coalesce(F.floor(share * POINTS), F.lit(0)))
    return targets.select(
        "source", "no_source", "source_size", "target", F.lag("high", 1, 0).over(by_name).alias("low"), "high"
    )


def schedule(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``source, no_source, turn, slot``: who fills each slot of the mix; ``turn`` counts a source's slots from 0."""
    key = ["source", "no_source"]
    words = targets.agg(F.sum("target")).first()[0] or 0
    n_slots = math.ceil(words / block_words)
    points = targets.sparkSession.range(n_slots).select(
        F.col("id").alias("slot"), (F.col("id") % POINTS * GOLDEN_STEP % POINTS).alias("point")
    )
    cells = F.explode(F.sequence(F.shiftright("low", CELL_BITS), F.shiftright(F.col("high") - 1, CELL_BITS)))
    parts = targets.filter("low < high").select(*key, "low", "high", cells.alias("cell"))
    met = (
        points.withColumn("cell", F.shiftright("point", CELL_BITS))
        .join(parts, "cell")
        .filter("low <= point AND point < high")
        .select(*key, "slot")
    )
    place = F.floor(F.col("low") / POINTS * n_slots)
    unmet = targets.join(met.select(*key).distinct(), key, "left_anti").select(*key, place.alias("slot"))
    slots = met.unionByName(unmet).withColumn("_one", F.lit(1))
    slots = slots.withColumn("_range", F.floor(F.col("slot") / max(n_slots, 1) * RANGES))
    return running_total(slots, key, "_range", ["slot"], "_one", "turn").select(*key, "turn", "slot")


def with_slots(spans: DataFrame, slots: DataFrame) -> DataFrame:
    """Cut spans of words, ``begin`` to ``end`` on their source's line, at the slots' borders.

    Adds ``slot``, the slot's place in the mix, and ``first`` and ``last``, the part's words on
    the line. A source's slots differ by one word at most; the longer ones come first.
    """
    key = ["source", "no_source"]
    columns = [c for c in spans.columns if c not in ("target", "end")]
    words = F.greatest(F.round("target").cast("long"), F.lit(1))
    spans = spans.join(slots.groupBy(*key).agg(F.count("*").alias("_slots")), key).withColumn("_words", words)
    spans = spans.withColumn("_slots", F.least("_slots", "_words"))
    spans = spans.withColumn("_length", F.expr("_words div _slots")).withColumn("_longer", F.col("_words") % F.col("_slots"))
    spans = spans.withColumn("end", F.least("end", "_words")).filter("begin < end")

    def turn_at(word: str) -> Column:
        return F.expr(f"if({word} < _longer * (_length + 1), ({word}) div (_length + 1), ({word} - _longer) div _length)")

    def start_of(turn: Column) -> Column:
        return turn * F.col("_length") + F.least(turn, F.col("_longer"))

    turn = F.col("turn")
    parts = spans.withColumn("turn", F.explode(F.sequence(turn_at("begin"), turn_at("end - 1"))))
    parts = parts.select(
        *columns, "turn", F.greatest("begin", start_of(turn)).alias("first"), F.least("end", start_of(turn + 1)).alias("last")
    )
    return parts.join(slots, [*key, "turn"]).drop("turn")


def _keyed(docs: DataFrame, source_col: str) -> tuple[Column, Column]:
    return F.coalesce(F.col(source_col), F.lit("")).alias("source"), F.isnull(source_col).alias("no_source")


def mix(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", block_words: int = BLOCK_WORDS
) -> tuple[DataFrame, DataFrame]:
    """``(documents, pieces)`` of the mix.

    ``documents`` has ``row, id, who, size, source, no_source, source_size, target`` for each
    document; ``who`` is a hash of its id and text. ``pieces`` is the mix itself: in the order of
    ``slot, source, no_source, at``, the words ``start`` to ``start + length`` of document ``row``.
    Null texts and texts without words have size 0 and no pieces. Repeated rows are documents of their own.
    """
    source, no_source = _keyed(docs, source_col)
    sizes = saved(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.col(id_col).alias("id"),
            F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            F.xxhash64(id_col, text_col).alias("who"),
            source,
            no_source,
        ),
        "sizes",
    )
    key = ["source", "no_source"]
    targets = saved(source_targets(sizes), "targets")
    documents = sizes.join(targets, key)
    line = running_total(
        sizes.filter("size > 0").withColumn("_range", range_of(F.col("who"))), key, "_range", ["who", "row"], "size", "place"
    )
    rounds = F.explode(F.sequence(F.lit(0), F.lit(MOST_REPEATS - 1)))
    begin = F.col("place") + F.col("round") * F.col("source_size")
    spans = line.join(targets, key).withColumn("round", rounds).select(
        "row", *key, "target", begin.alias("begin"), (begin + F.col("size")).alias("end")
    )
    pieces = with_slots(spans, saved(schedule(targets, block_words), "slots")).select(
        "slot", *key, F.col("first").alias("at"), "row", (F.col("first") - F.col("begin")).alias("start"),
        (F.col("last") - F.col("first")).alias("length"),
    )
    return documents.drop("low", "high"), pieces


def _with_taken(documents: DataFrame, pieces: DataFrame) -> DataFrame:
    """Add ``taken``, the words that the mix takes, and ``leads``, whether it's the first of its source."""
    taken = pieces.groupBy("row").agg(F.sum("length").alias("taken"), (F.min("at") == 0).alias("leads"))
    documents = documents.join(taken, "row", "left").withColumn("taken", F.coalesce("taken", F.lit(0)).cast("long"))
    return documents.withColumn("leads", F.coalesce("leads", F.lit(False)))


def mixed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The documents of the mix, with their columns unchanged and repeated as often as it takes them.

    Where the target of a source cuts a document, the larger part decides, but the first
    document of each source stays. Documents without words aren't in the mix.
    """
    documents = _with_taken(*mix(docs, id_col, text_col, source_col)).filter("size > 0")
    copies = F.greatest(F.round(F.col("taken") / F.col("size")), F.col("leads").cast("double"))
    times = documents.groupBy("who").agg(F.sum(copies).cast("int").alias("times"))
    rows = docs.select(F.xxhash64(id_col, text_col).alias("who"), F.struct("*").alias("doc")).join(times.filter("times > 0"), "who")
    repeated = rows.dropDuplicates(["who"]).select("doc", F.explode(F.sequence(F.lit(1), "times")))
    return repeated.select("doc.*")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its source's target and the words that the mix takes of it."""
    documents = _with_taken(*mix(table(spark, data_dir, "documents")))
    return documents.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")
