"""The jobs over a folder of tables: every column on odd rows, and empty tables."""

from __future__ import annotations

import hashlib
import re
from zlib import crc32

import pytest

from tidewater.llm import (
    centroids, exact_dedup, html_text, language_model, mixing, near_dedup, near_vectors, packing, personal_data, quality, sharding, toxicity,
)

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars int",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
}
JOBS = [
    centroids.cluster_embeddings, exact_dedup.mark_copies, html_text.extract_pages, language_model.score_documents,
    mixing.mix_documents, near_dedup.mark_near_copies, near_vectors.mark_near_vectors, packing.pack_documents,
    personal_data.mark_personal_data, quality.score_documents, sharding.shard_documents, toxicity.score_toxicity,
]


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.mark.parametrize("job", JOBS, ids=[j.__module__.rsplit(".", 1)[-1] for j in JOBS])
def test_empty_tables_give_no_rows(spark, empty, job):
    assert job(spark, empty).collect() == []


# Addresses and numbers are made up; the card number is a well-known test number.
TEXTS = [
    None, "", "plain words", "plain  words\n", "write to ann.lee@mail.example.org or 10.0.0.255, not 10.0.0.256",
    "card 4111 1111 1111 1111, phone +44 20 7946 0000, card 4111 1111 1111 1112",
]


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("small")
    rows = [(i, text, "en", f"s{i % 2}", 0) for i, text in enumerate(TEXTS)]
    spark.createDataFrame(rows, TABLES["documents"]).write.parquet(str(folder / "documents.parquet"))
    return str(folder)


def test_every_column_of_the_shards(spark, small):
    rows = sharding.shard_documents(spark, small).collect()
    data = {i: (text or "").encode() for i, text in enumerate(TEXTS)}
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {i: (len(b) + 8, crc32(b)) for i, b in data.items()}
    assert all(0 <= r.shard < 24 and r.grown_shard in (r.shard, 24) and r.law == "key" for r in rows)


def test_every_column_of_the_copies(spark, small):
    rows = {r.doc_id: r for r in exact_dedup.mark_copies(spark, small).collect()}
    assert [(rows[i].keep_id, rows[i].group_size, rows[i].kept) for i in range(4)] == [
        (0, 2, True), (0, 2, False), (3, 2, False), (3, 2, True)
    ]
    for i, text in enumerate(TEXTS):
        assert rows[i].text_sha256 == hashlib.sha256(re.sub(r"[\x20\x09-\x0D]", "", text or "").encode()).hexdigest()


def test_every_column_of_the_personal_data(spark, small):
    rows = {r.doc_id: r for r in personal_data.mark_personal_data(spark, small).collect()}
    found = {i: [] for i in range(len(TEXTS))}
    for i, kind, part in [
        (4, "email", "ann.lee@mail.example.org"), (4, "ip", "10.0.0.255"),
        (5, "card", "4111 1111 1111 1111"), (5, "phone", "+44 20 7946 0000"),
    ]:
        start = TEXTS[i].index(part)
        found[i].append(f"{kind}:{start}:{start + len(part)}")
    for i, spans in found.items():
        assert rows[i].spans == ",".join(spans)
        assert rows[i].base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        counts = [rows[i][f"n_{kind}"] for kind in ("email", "ip", "card", "phone")]
        assert counts == [sum(s.startswith(kind) for s in spans) for kind in ("email", "ip", "card", "phone")]


def test_every_column_of_the_pieces(spark, small):
    rows = {r.doc_id: r for r in packing.pack_documents(spark, small).collect()}
    mark = packing.END_OF_DOCUMENT.to_bytes(4, "little")
    assert [(rows[i].piece, rows[i].start, rows[i].length, rows[i].ids_crc32) for i in (0, 1)] == [(0, 0, 1, crc32(mark))] * 2
    assert len({r.sequence_id for r in rows.values()}) == 1
    places = sorted((r.offset, r.length) for r in rows.values())
    assert all(a + n == b for (a, n), (b, _) in zip(places, places[1:])) and places[0][0] == 0
