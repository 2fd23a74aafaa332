"""Spelling variants: words one letter apart, found with an index of variable-length grams.

Short grams that many words share say little, so a dictionary of frequent grams tells
where to read on: the gram at a place in a word is the shortest one that isn't frequent. One
wrong letter only touches the grams that cover it. The most grams that any one letter of a
word touches therefore bounds how many it can lose, and two words one letter apart share at
least one gram among the bound's number plus one of rarest grams. Only those are indexed, by
gram, place and word length, and words that meet there are compared letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.frames import arrow_rows, saved

LEAST_LETTERS = 7
LEAST_COUNT = 2
# A form is this many times as frequent as its variant.
FORM_TIMES = 10
# A gram is frequent when more than this share of the words holds it.
FREQUENT = 1e-4
LONGEST_GRAM = 4
# Words under one index key are compared in tiles of about this many.
TILE_WORDS = 2000
# The letters of about this many pairs are compared at once.
PAIRS = 100_000
# Counters are handed on when they hold this many entries.
HELD = 100_000
# Texts handed to a task's Python code at once.
TEXTS = 1000

# Long enough runs of ASCII and Latin-1 letters, as bytes of Latin-1; other characters become "?".
RUN = re.compile(rb"[a-z\xc0-\xff]{%d,}" % LEAST_LETTERS)
END = b"$"


def _count_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    found: Counter[bytes] = Counter()

    def counted() -> pd.DataFrame:
        return pd.DataFrame({"word": [w.decode("latin-1") for w in found], "n": list(found.values())})

    for batch in batches:
        for text in batch["text"]:
            found.update(RUN.findall(text.encode("latin-1", "replace").lower()))
            if len(found) > HELD:
                yield counted()
                found.clear()
    if found:
        yield counted()


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word, n`` for runs of letters of LEAST_LETTERS or more that occur LEAST_COUNT times or more.

    Only A to Z are lower-cased. Null texts have no words.
    """
    texts = docs.select(F.col(text_col).alias("text")).filter("text IS NOT NULL")
    counts = texts.mapInPandas(_count_runs, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= LEAST_COUNT)


def _count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found: Counter[bytes] = Counter()
        for word in batch["word"]:
            letters = word.encode("latin-1") + END
            found.update({letters[i : i + n] for n in range(2, LONGEST_GRAM + 1) for i in range(len(letters) - n + 1)})
        if found:
            yield pd.DataFrame({"gram": list(found), "n": list(found.values())})


def frequent_grams(words: DataFrame) -> dict[bytes, int]:
    """Grams that more than the share FREQUENT of the words holds.

    With words of w letters on average there can't be more than 3 * w / FREQUENT of them.
    """
    least = max(1.0, FREQUENT * words.count())
    grams = words.select("word").mapInPandas(_count_grams, "gram binary, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    return {bytes(r.gram): r.n for r in grams.filter(F.col("n") > least).collect()}


def indexed_grams(word: bytes, frequent: dict[bytes, int]) -> list[tuple[bytes, int]]:
    """The word's rarest grams with their places, enough of them to share one with any near word."""
    letters = word + END
    grams, covers = [], [0] * len(letters)
    for place in range(len(word)):
        end = place + 2
        while end - place < LONGEST_GRAM and end < len(letters) and letters[place:end] in frequent:
            end += 1
        gram = letters[place:end]
        grams.append((frequent.get(gram, 0), gram, place))
        for i in range(place, end):
            covers[i] += 1
    grams.sort()
    # One letter touches at most max(covers) grams. Equal grams stay together, as their order
    # may differ between words.
    last = grams[max(covers)][:2] if max(covers) < len(grams) else grams[-1][:2]
    return [(gram, place) for n, gram, place in grams if (n, gram) <= last]


def _indexer(frequent: dict[bytes, int]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Rows ``key, longer, word, n``: under its own length, and as the longer word of a pair."""

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys, longer, rows = [], [], []
            for row, text in enumerate(batch["word"]):
                word = text.encode("latin-1")
                size, own, shifted = len(word) << 48, set(), set()
                for gram, place in indexed_grams(word, frequent):
                    code = int.from_bytes(gram, "big")
                    own.add(size ^ place << 32 ^ code)
                    # Without one of its letters, a gram stands where it was or one place earlier.
                    shifted.add(size - (1 << 48) ^ place << 32 ^ code)
                    if place:
                        shifted.add(size - (1 << 48) ^ place - 1 << 32 ^ code)
                keys += [*own, *shifted]
                longer += [False] * len(own) + [True] * len(shifted)
                rows += [row] * (len(own) + len(shifted))
            found = batch.iloc[rows]
            yield pd.DataFrame(
                {
                    # Very long words wrap around; a shared key only means a comparison.
                    "key": np.array([key & (1 << 63) - 1 for key in keys], np.int64),
                    "longer": np.array(longer, bool),
                    "word": found["word"].to_numpy(),
                    "n": found["n"].to_numpy(),
                }
            )

    return index


def one_letter_apart(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Whether words in the same row differ by one letter replaced, or added on the right.

    Both are arrays of fixed-width byte strings of equal width.
    """
    width = left.dtype.itemsize
    a, b = (np.ascontiguousarray(side).view(np.uint8).reshape(-1, width) for side in (left, right))
    differ = a != b
    replaced = (differ.sum(1) == 1) & (np.char.str_len(left) == np.char.str_len(right))
    # The first place where they differ, and the last place where they differ after a shift.
    first = np.where(differ.any(1), differ.argmax(1), width)
    moved = np.pad(a[:, :-1] != b[:, 1:], ((0, 0), (1, 0)))
    last = np.where(moved.any(1), width - 1 - moved[:, ::-1].argmax(1), 0)
    added = (np.char.str_len(left) + 1 == np.char.str_len(right)) & (last <= first)
    return replaced | added


def _ends(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first and the last three letters of each word, as numbers."""
    codes = words.view(np.uint8).reshape(len(words), -1).astype(np.int32)
    rows = np.arange(len(words))
    heads = codes[:, 0] << 16 | codes[:, 1] << 8 | codes[:, 2]
    tails = codes[rows, counts - 3] << 16 | codes[rows, counts - 2] << 8 | codes[rows, counts - 1]
    return heads, tails


def _compare(rows: pd.DataFrame) -> pd.DataFrame:
    """Near words among rows with equal keys; rows are sorted by key and tile."""
    words = np.array([w.encode("latin-1") for w in rows["word"]], "S")
    keys, tiles, longer = (rows[c].to_numpy() for c in ("key", "tile", "longer"))
    sizes = np.char.str_len(words)
    heads, tails = _ends(words, sizes)
    # How many rows with the same key follow each row.
    starts = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]) | (tiles[1:] != tiles[:-1])]))
    ends = np.append(starts[1:], len(rows))
    following = np.repeat(ends, ends - starts) - np.arange(len(rows)) - 1
    lefts, rights, waiting, pairs = [], [], [], 0
    at, step = np.flatnonzero(following), 1
    while len(at):
        # Each row meets the one ``step`` further on, as long as that has the same key.
        to = at + step
        # One letter leaves the first or the last three letters as they are.
        close = ((heads[at] == heads[to]) | (tails[at] == tails[to])) & ~(longer[at] & longer[to])
        waiting.append((at[close], to[close]))
        pairs += len(waiting[-1][0])
        step += 1
        at = at[following[at] >= step]
        if pairs >= PAIRS or not len(at):
            left, right = map(np.concatenate, zip(*waiting, strict=True))
            swap = sizes[left] > sizes[right]
            left, right = np.where(swap, right, left), np.where(swap, left, right)
            near = one_letter_apart(words[left], words[right])
            lefts.append(left[near])
            rights.append(right[near])
            waiting, pairs = [], 0
    left, right = np.concatenate([*lefts, at]), np.concatenate([*rights, at])
    here, there = np.concatenate([left, right]), np.concatenate([right, left])
    texts, counts = rows["word"].to_numpy(), rows["n"].to_numpy()
    return pd.DataFrame({"word": texts[here], "near": texts[there], "near_n": counts[there]})


def _near_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held = None
    for batch in batches:
        rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
        if not len(rows):
            continue
        # The last key may go on in the next batch.
        last = rows.iloc[-1]
        open_rows = ((rows["key"] == last["key"]) & (rows["tile"] == last["tile"])).to_numpy()
        held = rows[open_rows]
        if not open_rows.all():
            yield _compare(rows[~open_rows])
    if held is not None and len(held):
        yield _compare(held)


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n`` for all words one letter apart, both ways; words are distinct.

    Words under a frequent key are dealt into tiles, each pair of tiles being compared by a
    task of its own, so no key is left to one task.
    """
    index = saved(words.mapInPandas(_indexer(frequent_grams(words)), "key long, longer boolean, word string, n long"), "grams")
    large = index.groupBy("key").count().filter(F.col("count") > TILE_WORDS)
    parts = F.ceil(F.coalesce("count", F.lit(1)) / TILE_WORDS).cast("int")
    own = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    dealt = (
        index.join(large, "key", "left")
        .withColumn("parts", parts)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("key", (F.least(own, "other") * F.col("parts") + F.greatest(own, "other")).alias("tile"), "longer", "word", "n")
    )
    sorted_rows = dealt.repartition("key", "tile").sortWithinPartitions("key", "tile")
    return sorted_rows.mapInPandas(_near_words, "word string, near string, near_n long").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for words with a form: the last one when forms are followed.

    Each form is FORM_TIMES as frequent as the word before, so a few steps reach the end.
    """
    step = forms.select(F.col("word").alias("root"), F.col("form").alias("next"))
    found = forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved"))
    while not found.filter("moved").isEmpty():
        followed = found.join(step, "root", "left")
        found = saved(followed.select("word", F.coalesce("next", "root").alias("root"), F.isnotnull("next").alias("moved")), "roots")
    return found.select("word", "root")


def group_spellings(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each word of ``count_words``.

    ``form`` is the most frequent near word (the first one of equals), if it is FORM_TIMES as
    frequent as the word; ``root`` is where following forms ends, the word itself without one.
    Documents without words give no rows.
    """
    with arrow_rows(docs.sparkSession, TEXTS):
        words = saved(count_words(docs, text_col), "words")
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    )
    known = words.join(best, "word", "left")
    frequent = -F.col("best.rank") >= FORM_TIMES * F.col("n")
    judged = saved(
        known.select(
            "word", F.when(frequent, F.col("best.near")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(frequent, -F.col("best.rank")).alias("form_n"),
        ),
        "forms",
    )
    roots = _roots(judged.filter("form IS NOT NULL").select("word", "form"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
