"""Scoring texts with a hashed maximum-entropy model.

A word's class is a hash of its ending, and its group a hash of the whole word within the
class. The next word's class has a softmax over features of the two words before: the group
of the last one, the class of each (the one further back is a skip feature) and both classes
together. Its group has a softmax over its class and those of the words before. The word
itself then has its smoothed share of the group. One pass over the corpus gathers all that
training needs: word counts, and how often each class and group follows each context. Every
gradient update runs over these statistics in parallel.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.frames import saved, table

CLASSES = 64
MEMBERS = 16  # groups of a class
GROUPS = CLASSES * MEMBERS
ENDING_BYTES = 2
UPDATES = 12
STRONGEST_UPDATE = 2.0
# Partitions of the contexts; each sends the driver one gradient of fixed size.
PARTS = 2
# Occurrences that a feature needs before it moves a class's weight much.
DAMPING = 5
# Words whose counts every task holds while scoring; the rest are joined.
COMMON_WORDS = 200_000
# New words that a task holds before it hands over what it has counted.
HELD_WORDS = 500_000
# Stands for the end of a text. No word is empty.
END = b""


def word_class(word: bytes) -> int:
    """Class 0 is the end of a text."""
    return 1 + crc32((word.rstrip(b".,;:!?") or word)[-ENDING_BYTES:]) % (CLASSES - 1) if word else 0


def word_group(word: bytes) -> int:
    """The groups of class c are c * MEMBERS and those after it."""
    return word_class(word) * MEMBERS + (crc32(word) >> 16) % MEMBERS if word else 0


class Vocabulary(dict):
    """Numbers words in the order in which they appear, from the end mark's 0."""

    def __init__(self, words: list[bytes]):
        super().__init__()
        self.groups: list[int] = []
        for word in (END, *words):
            self[word]

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        self.groups.append(word_group(word))
        return number

    def read(self, text: str) -> tuple[list[bytes], np.ndarray]:
        words = text.encode().lower().split()
        words.append(END)
        return words, np.fromiter(map(self.__getitem__, words), "int64", len(words))


def class_features(context: np.ndarray) -> np.ndarray:
    """The features that tell a token's class, one row for each kind."""
    further, last = context // GROUPS, context % GROUPS
    pair = further * CLASSES + last // MEMBERS
    return np.stack([last, GROUPS + further, GROUPS + CLASSES + last // MEMBERS, GROUPS + 2 * CLASSES + pair])


def member_features(context: np.ndarray) -> np.ndarray:
    """The features that tell a token's group within its class, one row for each kind."""
    further, last, own = context // CLASSES**2, context // CLASSES % CLASSES, context % CLASSES
    pairs = CLASSES + own * CLASSES
    return np.stack([own, pairs + last, pairs + CLASSES**2 + further])


@dataclass(frozen=True)
class Softmax:
    """Chances of ``answers`` after each of ``contexts``, from weights of features."""

    contexts: int
    answers: int
    features: int
    feature_rows: Callable[[np.ndarray], np.ndarray]

    def chances(self, weights: np.ndarray, context: np.ndarray) -> np.ndarray:
        logits = sum(weights[feature] for feature in self.feature_rows(context))
        chances = np.exp(logits - logits.max(1, keepdims=True))
        return chances / chances.sum(1, keepdims=True)


SOFTMAXES = (
    Softmax(CLASSES * GROUPS, CLASSES, GROUPS + 2 * CLASSES + CLASSES**2, class_features),
    Softmax(CLASSES**3, MEMBERS, CLASSES + 2 * CLASSES**2, member_features),
)


def cells(groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For both softmaxes, each token's context times the answers, plus its answer.

    A text starts after an end.
    """
    before = np.concatenate([[0, 0], groups])
    classes = before // MEMBERS
    further, last, own = classes[:-2], classes[1:-1], classes[2:]
    return (further * GROUPS + before[1:-1]) * CLASSES + own, ((further * CLASSES + last) * CLASSES + own) * MEMBERS + groups % MEMBERS


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows of ``word, group, n``, and rows of ``softmax, cell, n``."""
    seen = [np.zeros(s.contexts * s.answers, "int32") for s in SOFTMAXES]
    vocabulary, counts = Vocabulary([]), np.zeros(0, "int64")

    def counted() -> pd.DataFrame:
        return pd.DataFrame({"word": list(vocabulary), "group": vocabulary.groups, "softmax": None, "cell": None, "n": counts})

    for batch in batches:
        for at in range(0, len(batch), 256):
            read = [vocabulary.read(text)[1] for text in batch["text"].iloc[at : at + 256]]
            counts = np.pad(counts, (0, len(vocabulary) - len(counts))) + np.bincount(np.concatenate(read), minlength=len(vocabulary))
            groups = np.array(vocabulary.groups)
            for numbers in read:
                for total, found in zip(seen, cells(groups[numbers]), strict=True):
                    np.add.at(total, found, 1)
            if len(vocabulary) > HELD_WORDS:
                yield counted()
                vocabulary, counts = Vocabulary([]), np.zeros(0, "int64")
    if len(counts):
        yield counted()
    for softmax, total in enumerate(seen):
        cell = np.flatnonzero(total)
        yield pd.DataFrame({"word": None, "group": None, "softmax": softmax, "cell": cell, "n": total[cell]})


def _summed(softmax: Softmax, rows: DataFrame, weights: np.ndarray | None) -> np.ndarray:
    """How often each answer follows each feature: as seen in ``context, answer, n``, or as expected by ``weights``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(softmax.features * softmax.answers)
        for batch in batches:
            context, counts = batch["context"].to_numpy(), batch["n"].to_numpy().astype(float)[:, None]
            if weights is None:
                answers = batch["answer"].to_numpy()[:, None]
            else:
                answers = np.arange(softmax.answers)
                counts = softmax.chances(weights, context) * counts
            for feature in softmax.feature_rows(context):
                places = feature[:, None] * softmax.answers + answers
                total += np.bincount(places.ravel(), counts.ravel(), len(total))
        yield pd.DataFrame({"total": [total.astype("float32").tobytes()]})

    parts = rows.mapInPandas(run, "total binary").toLocalIterator()
    return sum(np.frombuffer(part["total"], "float32").reshape(softmax.features, softmax.answers) for part in parts)


def train(softmax: Softmax, following: DataFrame) -> np.ndarray:
    """Weights (features by answers) from ``context, answer, n``.

    The number of contexts is bounded, however large the corpus. Each update adds up the
    partitions' gradients and scales them by what the model expected.
    """
    seen = _summed(softmax, following.coalesce(PARTS), None)
    contexts = saved(following.groupBy("context").agg(F.sum("n").alias("n")).repartition(PARTS, "context"), "contexts")
    weights = np.zeros((softmax.features, softmax.answers), "float32")
    kinds = len(softmax.feature_rows(np.zeros(1, "int64")))
    for _ in range(UPDATES):
        expected = _summed(softmax, contexts, weights)
        weights += np.clip((seen - expected) / (expected + DAMPING), -0.9, STRONGEST_UPDATE) / kinds
    return weights


@dataclass(frozen=True)
class Model:
    counts: DataFrame  # word, group, n of every training word
    tokens: int
    words: int
    common: dict[bytes, int]
    chances: list[np.ndarray]  # for each softmax, log10 of an answer after a context, by cell
    group_sizes: np.ndarray  # tokens and distinct words of a group, and one for new words


def fit(texts: DataFrame) -> Model:
    """Learn from a column ``text`` without nulls. Without any text every word is new."""
    kinds = "word binary, group int, softmax int, cell int, n long"
    raw = saved(texts.select("text").mapInPandas(_count, kinds), "counted")
    counts = saved(raw.filter("word IS NOT NULL").groupBy("word", "group").agg(F.sum("n").alias("n")), "counts")
    sizes = np.ones(GROUPS)
    tokens = words = 0
    for row in counts.groupBy("group").agg(F.sum("n").alias("n"), F.count("n").alias("words")).collect():
        sizes[row["group"]] += row["n"] + row["words"]
        tokens, words = tokens + row["n"], words + row["words"]
    following = saved(raw.filter("word IS NULL").groupBy("softmax", "cell").agg(F.sum("n").alias("n")), "following")
    chances = []
    for number, softmax in enumerate(SOFTMAXES):
        context, answer = F.floor(F.col("cell") / softmax.answers), F.col("cell") % softmax.answers
        weights = train(softmax, following.filter(F.col("softmax") == number).select(context.alias("context"), answer.alias("answer"), "n"))
        found = np.log10(softmax.chances(weights, np.arange(softmax.contexts)))
        chances.append(found.astype("float32").ravel())
    return Model(counts, tokens, words, _common(counts), chances, sizes)


def _common(counts: DataFrame) -> dict[bytes, int]:
    """The most frequent words with their counts, at most COMMON_WORDS of them."""
    level = F.floor(F.log2("n") * 8)
    least, total = None, 0
    for row in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):
        total += row["count"]
        if total > COMMON_WORDS:
            break
        least = row["level"]
    if least is None:
        return {}
    found = counts.filter((level >= least) & (F.octet_length("word") > 0)).select("word", "n").toPandas()
    return dict(zip(map(bytes, found["word"]), found["n"].tolist(), strict=True))


def _scorer(model: Model, ends: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    words, counts = list(model.common), [ends, *model.common.values()]
    chances, sizes = model.chances, np.log10(model.group_sizes)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        logs, known = np.log10(np.array(counts) + 1.0), np.array(counts) > 0
        vocabulary = Vocabulary(words)
        for batch in batches:
            rows = []
            for text in batch.pop("text"):
                tokens, numbers = vocabulary.read(text)
                groups = np.fromiter(map(vocabulary.groups.__getitem__, numbers.tolist()), "int64", len(numbers))
                common = numbers[numbers < len(logs)]
                rare = [tokens[i] for i in np.flatnonzero(numbers >= len(logs))]
                by_group = sum(c[cell].sum(dtype=float) for c, cell in zip(chances, cells(groups), strict=True)) - sizes[groups].sum()
                rows.append((len(tokens), int(known[common].sum()), float(logs[common].sum()), float(by_group), rare))
                if len(vocabulary) > len(logs) + HELD_WORDS:
                    vocabulary = Vocabulary(words)
            names = ["n_tokens", "n_common", "common_logs", "by_group", "rare"]
            yield pd.concat([batch.reset_index(drop=True), pd.DataFrame(rows, columns=names)], axis=1)

    return run


def score(texts: DataFrame, model: Model) -> DataFrame:
    """``id, n_tokens, n_known, base_score, score`` for rows of ``id, text``.

    Scores are log10 probabilities of the whole text and its end: ``base_score`` by word
    counts alone, ``score`` by the model. An empty text is its end alone.
    """
    ends = model.counts.filter(F.octet_length("word") == 0).agg(F.sum("n")).first()[0] or 0
    kinds = "n_tokens long, n_common long, common_logs double, by_group double, rare array<binary>"
    read = texts.mapInPandas(_scorer(model, ends), f"id {dict(texts.dtypes)['id']}, {kinds}")
    read = saved(read.withColumn("row", F.monotonically_increasing_id()), "scored")
    rare = read.select("row", F.explode("rare").alias("word")).join(model.counts.select("word", "n"), "word")
    rare = rare.groupBy("row").agg(F.count("n").alias("n_rare"), F.sum(F.log10(F.col("n") + F.lit(1.0))).alias("rare_logs"))
    logs = F.col("common_logs") + F.coalesce("rare_logs", F.lit(0.0))
    return read.drop("rare").join(rare, "row", "left").select(
        "id", "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        (logs - F.col("n_tokens") * float(np.log10(model.tokens + model.words + 1))).alias("base_score"),
        (logs + F.col("by_group")).alias("score"),
    )


def held_out(id_col: Column) -> Column:
    """A seventh of the documents, told by the CRC-32 of the id, is kept from learning."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % 7 == 2, F.lit(False))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10 probability by word counts and by the model."""
    texts = table(spark, data_dir, "documents").select(F.col("doc_id").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    model = fit(texts.filter(~held_out(F.col("id"))))
    return score(texts, model).select(
        F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )
