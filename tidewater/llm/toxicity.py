"""Toxic passages, found by the log-odds of their words.

From labelled documents each word gets the log of how much likelier it is in toxic text,
smoothed by its frequency overall (a Dirichlet prior) and lowered by the estimate's
uncertainty. Words that then still point to toxic text raise a running score, all others
lower it a little; the maximal stretches that score above zero are the passages. How high a
score chance alone reaches in a text of a given length follows an extreme-value law. Its
parameters come from clean documents, and a document is judged by how far its passages
exceed that.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.frames import saved, table

# At most about this many labelled documents are learned from, picked by a hash of their id.
MOST_EXAMPLES = 200_000
# The prior weighs this share of the words seen.
PRIOR = 0.05
# Standard deviations by which a word's log-odds are lowered, and what they must then exceed.
CERTAINTY, LEAST_ODDS = 2.0, 0.5
# A word must have this share of all words' documents, so at most 100,000 words can be kept.
LEAST_SHARE = 1e-5
# What a word that isn't toxic takes off a passage's score.
DRIFT = 0.1
TOXIC = 0.7

WORD = re.compile(r"[^\W\d_]+")
# The same words for Spark, by what lies between them.
BETWEEN_WORDS = r"[^\p{L}\p{Nl}\p{No}]+"

Passage = tuple[int, int, float]


def _documents_by_word(examples: DataFrame, among: DataFrame | None = None) -> DataFrame:
    """``word, n``: the documents that hold each word (of ``among``, if given).

    A word together with the one before it only counts for the first document that holds
    both, so copies of a document add nothing.
    """
    words = F.split(F.lower("text"), BETWEEN_WORDS)
    pairs = F.arrays_zip(words.alias("word"), F.concat(F.array(F.lit("")), words).alias("before"))
    seen = examples.select("id", F.explode(pairs).alias("pair")).select("id", "pair.*").filter("word != ''")
    if among is not None:
        seen = seen.join(F.broadcast(among), "word", "left_semi")
    first = seen.groupBy("word", F.hash("before")).agg(F.min("id").alias("id"))
    return first.select("word", "id").distinct().groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_odds(examples: DataFrame) -> dict[str, tuple[float, float]]:
    """Words that mark toxic text, with their log-odds and their share of clean text.

    The examples have ``id``, ``text`` and ``toxic`` (0 or 1). Without both kinds there are no
    such words.
    """
    toxic_docs, clean_docs = examples.filter("toxic = 1"), examples.filter("toxic = 0")
    n_toxic = toxic_docs.count()
    clean = clean_docs.agg(F.count(F.lit(1)).alias("n"), F.sum(F.size(F.split("text", BETWEEN_WORDS))).alias("words")).first()
    if not n_toxic or not clean.n:
        return {}
    prior_docs = PRIOR * (n_toxic + clean.n)

    def odds(in_clean: Column) -> Column:
        prior = PRIOR * (F.col("toxic") + in_clean)

        def side(found: Column, total: int) -> Column:
            return F.ln((found + prior) / (total + prior_docs - found - prior))

        spread = F.sqrt(1 / (F.col("toxic") + prior) + 1 / (in_clean + prior))
        return side(F.col("toxic"), n_toxic) - side(in_clean, clean.n) - CERTAINTY * spread

    toxic = saved(_documents_by_word(toxic_docs).withColumnRenamed("n", "toxic"), "toxic-words")
    total = toxic.agg(F.sum("toxic")).first()[0] or 0
    # Words that would mark toxic text if no clean document held them.
    possible = saved(toxic.filter((F.col("toxic") >= LEAST_SHARE * total) & (odds(F.lit(0)) > LEAST_ODDS)), "possible-words")
    counts = possible.join(_documents_by_word(clean_docs, possible.select("word")), "word", "left").fillna(0, ["n"])
    share = (F.col("n") + PRIOR * (F.col("toxic") + F.col("n"))) / F.greatest(F.lit(clean.words), F.lit(1))
    kept = counts.select("word", odds(F.col("n")).alias("odds"), share.alias("share")).filter(F.col("odds") > LEAST_ODDS)
    return {r.word: (r.odds, r.share) for r in kept.collect()}


def best_passages(hits: list[tuple[int, float]], drift: float = DRIFT) -> list[Passage]:
    """Every maximal passage ``(first, last, score)`` from the positions and scores of toxic words.

    Passages don't overlap, none can gain by growing or shrinking, and together they hold
    every word in ``hits``. One pass over the hits; words in between cost ``drift`` each.
    """
    # Each candidate: first and last position, total score before and after it, and the
    # latest earlier candidate with a lower score before it.
    found: list[tuple[int, int, float, float, int]] = []
    total, last = 0.0, -1
    for position, score in hits:
        before = total - drift * (position - last - 1)
        total, last = before + score, position
        first = position
        while True:
            lower = len(found) - 1
            while lower >= 0 and found[lower][2] >= before:
                lower = found[lower][4]
            if lower < 0 or found[lower][3] >= total:
                found.append((first, position, before, total, lower))
                break
            first, before = found[lower][0], found[lower][2]
            del found[lower:]
    return [(first, last, after - before) for first, last, before, after, _ in found]


def _lowered(text: str) -> str:
    """The text in lower case, every character in its place."""
    lowered = text.lower()
    return lowered if len(lowered) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


def _finder(odds: dict[str, float]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts, passages = [], []
            for text in batch.pop("text"):
                lowered = _lowered(text)
                words = WORD.findall(lowered)
                hits = [(i, odds[word]) for i, word in enumerate(words) if word in odds]
                places = [m.span() for m in WORD.finditer(lowered)] if hits else []
                counts.append(len(words))
                passages.append([(places[a][0], places[b][1], score) for a, b, score in best_passages(hits)])
            yield batch.assign(n_words=counts, passages=passages)

    return find


@dataclass(frozen=True)
class ChanceLaw:
    """The extreme-value law of passages in clean text.

    Among n words, chance yields ``rate * n * exp(-decay * s)`` passages of score s or more.
    """

    decay: float
    rate: float

    def surprise(self) -> Column:
        """How far a document's significant passages exceed chance, from ``n_words`` and ``passages``."""
        expected = F.ln(F.lit(self.rate) * F.greatest("n_words", F.lit(1)))
        above = F.transform("passages", lambda p: self.decay * p["score"] - expected)
        return F.aggregate(above, F.lit(0.0), lambda total, each: total + F.greatest(each, F.lit(0.0)))


def decay(odds: dict[str, tuple[float, float]]) -> float:
    """The decay at which a word of clean text multiplies exp(decay * score) by 1 on average."""

    def excess(rate: float) -> float:
        marked = sum(share * math.expm1(rate * score) for score, share in odds.values())
        others = 1 - sum(share for _, share in odds.values())
        return marked + others * math.expm1(-rate * DRIFT)

    low, high = 0.0, 100.0 / max((score for score, _ in odds.values()), default=100.0)
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if excess(middle) < 0 else (low, middle)
    return high


def chance_law(clean: DataFrame, decay: float) -> ChanceLaw:
    """The law with this decay that fits clean documents' ``n_words`` and ``passages`` best."""
    best = F.coalesce(F.array_max(F.transform("passages", lambda p: p["score"])), F.lit(0.0))
    found = clean.filter("n_words > 0").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("n_words") * F.exp(-decay * best)).alias("total")
    ).first()
    return ChanceLaw(decay, found.n / found.total if found.n else 1.0)


@dataclass(frozen=True)
class ToxicityModel:
    law: ChanceLaw
    bias: float
    weight: float

    def score(self) -> Column:
        """The probability of a toxic document, from what ``find_passages`` returns."""
        return 1 / (1 + F.exp(-(self.bias + self.weight * F.log1p(self.law.surprise()))))


def find_passages(docs: DataFrame, odds: dict[str, float], keep: list[Column], text_col: str = "text") -> DataFrame:
    """The ``keep`` columns, ``n_words``, and ``passages`` of ``start, end, score`` in characters.

    Null and empty texts have no words and no passages.
    """
    rows = docs.select(*keep, F.coalesce(text_col, F.lit("")).alias("text"))
    schema = ", ".join(f"`{name}` {kind}" for name, kind in rows.dtypes[:-1])
    return rows.mapInPandas(_finder(odds), f"{schema}, n_words long, passages array<struct<start long, end long, score double>>")


def learn(examples: DataFrame) -> tuple[dict[str, float], ToxicityModel]:
    """The words' log-odds, and the model that scores what they find, from ``id, text, toxic``.

    Without examples of both kinds every text scores the share of toxic ones (0.5 without any).
    """
    counted = examples.agg(F.count("toxic").alias("n"), F.sum("toxic").alias("toxic")).first()
    words = word_odds(examples) if counted.n else {}
    odds = {word: score for word, (score, _) in words.items()}
    share = min(max((counted.toxic or 0) / counted.n, 1e-3), 1 - 1e-3) if counted.n else 0.5
    constant = ToxicityModel(ChanceLaw(1.0, 1.0), math.log(share / (1 - share)), 0.0)
    if not odds:
        return odds, constant
    found = saved(find_passages(examples, odds, [F.col("toxic").cast("double").alias("label")]), "passages")
    law = chance_law(found.filter("label = 0"), decay(words))
    surprise = array_to_vector(F.array(F.log1p(law.surprise())))
    fitted = LogisticRegression(maxIter=50, regParam=1e-4).fit(found.select("label", surprise.alias("features")))
    return odds, ToxicityModel(law, float(fitted.intercept), float(fitted.coefficients[0]))


def labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``id, text, toxic`` of labelled documents, leaving out those held out.

    The labels are few enough (see MOST_EXAMPLES) to travel to the texts.
    """
    known = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = known.filter(~held_out(F.col("doc_id")))
    share = MOST_EXAMPLES / max(known.count(), 1)
    picked = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(picked), "doc_id").select(F.col("doc_id").alias("id"), "text", "toxic")


def held_out(id_col: Column) -> Column:
    """A third of the documents, told by the CRC-32 of the id, is kept from learning."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of being toxic; from TOXIC on it is predicted to be labelled 1."""
    docs = table(spark, data_dir, "documents")
    odds, model = learn(labelled(docs, table(spark, data_dir, "labels")))
    doc_id = F.col("doc_id")
    found = find_passages(docs, odds, [doc_id, held_out(doc_id).alias("held_out")])
    scored = found.select("doc_id", "held_out", model.score().alias("score"), "passages")
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"), "passages")
