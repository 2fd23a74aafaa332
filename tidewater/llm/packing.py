"""Packing tokenized documents into fixed-length training sequences.

Best-fit decreasing: the longest pieces go first, each into the open sequence that it
leaves the least room in. A segment tree over the room left (0 to the sequence length)
finds that sequence in logarithmic time. Tokenizing and packing happen in one pass over
each partition. What is in sequences that this leaves part empty, a few for each partition,
is then packed once more across partitions; no other token ids are shuffled.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.frames import arrow_rows, saved, table

SEQUENCE_LENGTH = 4096
END_OF_DOCUMENT = 1
VOCABULARY = "word_bpe_49k.json"

# Pieces are packed together up to this many tokens (64 MB of ids), which bounds a task's
# memory. Each window may leave one sequence part empty, of 4096 that it fills.
WINDOW_TOKENS = 1 << 24
# Words whose ids a Python worker remembers; those that come later are encoded for each batch of texts.
REMEMBERED_WORDS = 800_000
# Longer ones aren't remembered; in scripts without spaces a whole line is one word.
REMEMBERED_BYTES = 64
# Sequences filled less than this are packed again.
FULL = 0.995
WORDS_AT_ONCE = 200
TEXTS_AT_ONCE = 256
ID_BYTES = 4

SCHEMA = "id long, piece int, start long, length long, ids binary, sequence_id long, offset long, is_open boolean"


class RoomTree:
    """Open sequences by the room left in them."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.open: dict[int, list[int]] = defaultdict(list)

    def _add(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += change
            node >>= 1

    def put(self, room: int, sequence: int) -> None:
        self.open[room].append(sequence)
        self._add(room, 1)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove and return ``(room, sequence)`` with the least room of at least ``length``."""
        node = length + self.leaves
        while not self.count[node]:
            # Up to the next subtree on the right.
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._add(room, -1)
        return room, self.open[room].pop()


def best_fit(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """``(sequence, offset)`` for each length, numbering sequences from 0."""
    tree, placed, n = RoomTree(capacity), [(0, 0)] * len(lengths), 0
    for i in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        room, sequence = tree.take_tightest(lengths[i]) or (capacity, n)
        n += sequence == n
        placed[i] = sequence, capacity - room
        if room > lengths[i]:
            tree.put(room - lengths[i], sequence)
    return placed


class WordIds(dict):
    """Little-endian 32-bit token ids of words, and of texts made of them.

    The vocabulary's tokens never span white space and ignore case, so a text's ids are its
    lower-case words' ids in a row, and a word met before needn't be encoded again. Only special
    tokens heed case; a text with one of them, however written, is encoded as a whole.
    """

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.new: list[bytes] = []
        self.special = [str(t.content).lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]

    def __missing__(self, word: bytes) -> bytearray:
        """An empty array for a new word, filled by the next call of ``_encode``."""
        self.new.append(word)
        self[word] = ids = bytearray()
        return ids

    def _encode(self, words: list[bytes]) -> None:
        """The words are encoded as one text, which is faster, and told apart by position."""
        texts = [word.decode() for word in words]
        starts = np.cumsum([0] + [len(text) + 1 for text in texts])
        encoding = self.tokenizer.encode(" ".join(texts), add_special_tokens=False)
        cuts = (np.searchsorted([first for first, _ in encoding.offsets], starts) * ID_BYTES).tolist()
        ids = np.asarray(encoding.ids, "<u4").tobytes()
        for word, start, end in zip(words, cuts, cuts[1:], strict=False):
            self[word] += ids[start:end]

    def _whole(self, text: bytes) -> bytes:
        return np.asarray(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids, "<u4").tobytes()

    def texts(self, texts: list[bytes]) -> Iterator[bytes]:
        lowered = [text.lower() for text in texts]
        whole = {i: self._whole(texts[i]) for i, text in enumerate(lowered) if any(mark in text for mark in self.special)}
        found = [[whole[i]] if i in whole else list(map(self.__getitem__, text.split())) for i, text in enumerate(lowered)]
        for at in range(0, len(self.new), WORDS_AT_ONCE):
            self._encode(self.new[at : at + WORDS_AT_ONCE])
        yield from map(b"".join, found)
        full = len(self) > REMEMBERED_WORDS
        for word in self.new:
            if full or len(word) > REMEMBERED_BYTES:
                del self[word]
            else:
                self[word] = bytes(self[word])  # takes half the memory of an array
        self.new = []


@lru_cache(1)
def _word_ids(vocabulary: str) -> WordIds:
    """Kept by a Python worker from task to task."""
    return WordIds(vocabulary)


def _pieces(batches: Iterable[pa.RecordBatch], word_ids: WordIds, length: int) -> Iterator[tuple]:
    end, width = END_OF_DOCUMENT.to_bytes(ID_BYTES, "little"), length * ID_BYTES
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            part = batch.slice(at, TEXTS_AT_ONCE)
            texts = [text or b"" for text in part.column(1).cast(pa.binary()).to_pylist()]
            for key, ids in zip(part.column(0).to_pylist(), word_ids.texts(texts), strict=True):
                ids += end
                for piece, start in enumerate(range(0, len(ids), width)):
                    yield key, piece, start // ID_BYTES, ids[start : start + width]


def _windows(pieces: Iterable[tuple], tokens: int) -> Iterator[list[tuple]]:
    window, held = [], 0
    for piece in pieces:
        window.append(piece)
        held += len(piece[3]) // ID_BYTES
        if held >= tokens:
            yield window
            window, held = [], 0
    if window:
        yield window


def _place(pieces: Iterable[tuple], length: int, first: int) -> Iterator[pa.RecordBatch]:
    """Pack the pieces window by window into sequences numbered from ``first``."""
    for window in _windows(pieces, WINDOW_TOKENS):
        lengths = [len(ids) // ID_BYTES for *_, ids in window]
        placed = best_fit(lengths, length)
        filled = np.bincount([s for s, _ in placed], lengths)
        for at in range(0, len(window), 1024):
            keys, pieces, starts, ids = zip(*window[at : at + 1024], strict=True)
            sequences, offsets = zip(*placed[at : at + 1024], strict=True)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(keys, pa.int64()),
                    pa.array(pieces, pa.int32()),
                    pa.array(starts, pa.int64()),
                    pa.array(lengths[at : at + 1024], pa.int64()),
                    pa.array(ids, pa.binary()),
                    pa.array([first + s for s in sequences], pa.int64()),
                    pa.array(offsets, pa.int64()),
                    pa.array(filled[list(sequences)] < FULL * length),
                ],
                names=["id", "piece", "start", "length", "ids", "sequence_id", "offset", "is_open"],
            )
        first += len(filled)
        # Else these ids stay in memory while the next window is gathered.
        del window, keys, pieces, starts, ids


def _packer(vocabulary: str, length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(batches, _word_ids(vocabulary), length)
        return _place(pieces, length, TaskContext.get().partitionId() << 40)

    return pack_partition


def _repacker(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def repack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The worker may have tokenized before; its words would take more memory than the pieces do.
        _word_ids.cache_clear()
        pieces = (piece for batch in batches for piece in zip(*(batch.column(i).to_pylist() for i in (0, 1, 2, 4)), strict=True))
        # These numbers lie above all of the first pass.
        return _place(pieces, length, (1 << 62) + (TaskContext.get().partitionId() << 40))

    return repack


def pack(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    vocabulary: str | None = None,
    length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """One row per piece: ``id, piece, start, length, ids, sequence_id, offset``.

    ``ids`` holds the piece's tokens as little-endian unsigned 32-bit numbers; a sequence is
    its pieces in the order of ``offset``. A document is its tokens and an end mark; only
    documents longer than a sequence are cut. Null and empty texts are an end mark alone.
    ``vocabulary`` is a tokenizers file that every executor can open, by default
    word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    # By default a task holds 10,000 whole texts at once, in Python and outside Spark's heap.
    with arrow_rows(docs.sparkSession, TEXTS_AT_ONCE):
        packed = saved(rows.mapInArrow(_packer(vocabulary, length), SCHEMA), "packed")
    part_filled = packed.filter("is_open")
    tasks = -(-(part_filled.agg(F.sum("length")).first()[0] or 0) // WINDOW_TOKENS)
    if tasks:
        dealt = part_filled.repartition(tasks, "sequence_id").sortWithinPartitions("sequence_id", "offset")
        packed = packed.filter("NOT is_open").union(dealt.mapInArrow(_repacker(length), SCHEMA))
    return packed.drop("is_open")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    return pack(table(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"), "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )
