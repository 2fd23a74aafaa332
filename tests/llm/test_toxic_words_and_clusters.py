"""Toxic passages, spelling variants and vector clusters against brute force, on made-up rows."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
import tracemalloc
from collections import Counter
from zlib import crc32

import numpy as np
import pandas as pd
import pytest

from tidewater.llm import centroids, spellings, toxicity

DOCS = "doc_id long, text string, word string, n string, toxic string"


def frame(spark, texts):
    """Documents with columns named like those that the operators add."""
    return spark.createDataFrame([(i, t, "x", "x", "x") for i, t in enumerate(texts)], DOCS)


# Toxic passages


def test_passages_are_the_maximal_stretches():
    """Split by the definition: a best stretch, then the same to its left and to its right."""

    def best(scores, start, end):
        stretches = [(round(sum(scores[a:b]), 9), a - b, a, b) for a in range(start, end) for b in range(a + 1, end + 1)]
        total, _, a, b = max(stretches, default=(0, 0, 0, 0))
        return best(scores, start, a) + [(a, b - 1, total)] + best(scores, b, end) if total > 0 else []

    rng = random.Random(2)
    for _ in range(200):
        scores = [rng.choice([-1.0, -1.0, -1.0, 2.5, 0.7, 4.1]) for _ in range(rng.randint(0, 25))]
        found = toxicity.best_passages([(i, s) for i, s in enumerate(scores) if s > 0], drift=1.0)
        assert [(a, b, round(s, 9)) for a, b, s in found] == best(scores, 0, len(scores))


@pytest.fixture(scope="module")
def insults():
    """Invented words stand for insults; every fifth text holds some of them."""
    rng = random.Random(3)
    plain = ["".join(rng.choice("aeioulnrst") for _ in range(6)) for _ in range(300)]
    texts, labels = [], []
    for i in range(400):
        words = rng.choices(plain, k=rng.randint(20, 80))
        if i % 5 == 0:
            words[10:13] = rng.choices(["zorgh", "blixxe", "quvvat"], k=3)
        texts.append(" ".join(words))
        labels.append(int(i % 5 == 0))
    return texts, labels


def test_toxic_documents_and_their_passages_are_found(spark, insults):
    texts, labels = insults
    examples = spark.createDataFrame([(i, t, y) for i, (t, y) in enumerate(zip(texts, labels))][:300], "id long, text string, toxic int")
    odds, model = toxicity.learn(examples)
    assert set(odds) == {"zorgh", "blixxe", "quvvat"}
    odd = [None, "", " .,", "ZORGH İ zorgh!", "harmless " * 30_000]
    docs = frame(spark, texts[300:] + odd)
    from pyspark.sql import functions as F

    rows = toxicity.find_passages(docs, odds, [F.col("doc_id")]).select("*", model.score().alias("score")).collect()
    got = {r.doc_id: r for r in rows}
    assert len(got) == 105
    for i, label in enumerate(labels[300:]):
        assert (got[i].score >= toxicity.TOXIC) == (label == 1)
    assert [got[i].n_words for i in (100, 101, 102)] == [0, 0, 0]
    assert [(p.start, p.end) for p in got[103].passages] == [(0, 13)]
    assert got[104].score < 0.5
    passage = got[0].passages[0]
    assert texts[300][passage.start : passage.end].split() == texts[300].split()[10:13]


def test_copies_of_a_document_make_no_word_toxic(spark):
    rng = random.Random(4)
    plain = ["".join(rng.choice("aeioulnrst") for _ in range(6)) for _ in range(200)]
    rows = [(i, " ".join(rng.choices(plain, k=40)), 0) for i in range(200)]
    rows += [(200 + i, "seldom heard phrase about rivers " + " ".join(rng.choices(plain, k=30)), 1) for i in range(1)] * 30
    copies = [(200 + i, text, toxic) for i, (_, text, toxic) in enumerate(rows[200:])]
    odds, _ = toxicity.learn(spark.createDataFrame(rows[:200] + copies, "id long, text string, toxic int"))
    assert odds == {}


def test_without_both_labels_scores_are_the_share(spark, tmp_path):
    frame(spark, ["a b", None]).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    rows = toxicity.score_toxicity(spark, str(tmp_path)).collect()
    assert [(r.score, r.predicted) for r in sorted(rows)] == [(0.5, 0), (0.5, 0)]
    assert {r.doc_id: r.held_out for r in rows} == {i: crc32(str(i).encode()) % 3 == 1 for i in range(2)}


# Spelling variants


def check_spellings(rows, texts):
    runs = (w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = Counter("".join(c.lower() if c.isascii() else c for c in w) for w in runs)
    n = {w: k for w, k in counts.items() if len(w) >= 7 and k >= 2}

    def one_apart(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        short, long = sorted((a, b), key=len)
        return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))

    near = {a: [b for b in n if one_apart(a, b)] for a in n}
    best = {a: min(near[a], key=lambda b: (-n[b], b), default=None) for a in n}
    form = {a: b if b and n[b] >= 10 * n[a] else None for a, b in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    assert {tuple(r) for r in rows} == {(a, form[a], root(a), n[a], len(near[a]), n.get(form[a])) for a in n}
    return sum(map(len, near.values())), sum(f is not None for f in form.values())


def test_spellings_match_full_comparison(spark, monkeypatch):
    rng = random.Random(5)
    bases = ["".join(rng.choice(["an", "na", "é", "tion", "o", "ß"]) for _ in range(5)) for _ in range(25)]
    words = []
    for base in filter(lambda b: len(b) > 7, bases):
        for _ in range(12):
            i = rng.randrange(len(base))
            words += [base[:i] + rng.choice(["", "x", base[i] * 2]) + base[i + 1 :]] * rng.choice([2, 2, 40])
        words += [base] * 500
    rng.shuffle(words)
    long = "ab" * 600
    texts = [" ".join(words[i : i + 50]) for i in range(0, len(words), 50)]
    texts += [None, "", "12 34", f"{long} {long}, {long[:-1]} {long[:-1]}", "WALKING Walking wa1king walkin÷ ÉCOLESÀ écolesà ÉCOLESÀ"]
    links, forms = check_spellings(spellings.group_spellings(frame(spark, texts)).collect(), texts)
    assert links > 300 and forms > 50
    # Frequent keys are compared in tiles.
    monkeypatch.setattr(spellings, "TILE_WORDS", 3)
    check_spellings(spellings.group_spellings(frame(spark, texts)).collect(), texts)


def test_comparing_many_similar_words_takes_little_memory():
    """Words that all begin alike, so that letters are compared for each of two million pairs."""
    words = ["same" + "".join(w) for w in itertools.islice(itertools.product("abcdefghijklm", repeat=4), 2000)]
    rows = pd.DataFrame({"key": 1, "tile": 0, "longer": False, "word": words, "n": 2})
    tracemalloc.start()
    found = spellings._compare(rows)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    near = [(a, b) for a, b in itertools.permutations(words[:200], 2) if sum(x != y for x, y in zip(a, b)) == 1]
    early = set(words[:200])
    assert sorted(near) == sorted((a, b) for a, b in zip(found["word"], found["near"]) if {a, b} <= early)
    assert near and most < 50e6


def test_no_words_give_no_rows(spark):
    assert spellings.group_spellings(frame(spark, [None, "short words"])).count() == 0
    assert spellings.group_spellings(frame(spark, [])).count() == 0


# Clusters


def brute_force(points, ids, clusters=8, rounds=10):
    order = sorted(range(len(ids)), key=lambda k: hashlib.sha256(f"3:{ids[k]}".encode()).hexdigest())
    centres = points[order[:clusters]].copy()
    for _ in range(rounds):
        nearest = ((points[:, None] - centres) ** 2).sum(2).argmin(1)
        for c in set(nearest):
            centres[c] = points[nearest == c].sum(0) // (nearest == c).sum()
    apart = ((points[:, None] - centres) ** 2).sum(2)
    return apart.argmin(1), apart.min(1), centres


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_clusters_match_plain_rounds(spark, spread):
    """Few values per component, so that distances often tie; some vectors can't be used."""
    rng = np.random.default_rng(6)
    centres = rng.integers(-2, 3, (12, 4))
    vectors = (centres[rng.integers(0, 12, 600)] + np.round(rng.normal(0, spread, (600, 4)))).tolist()
    unusable = [None, [], [1.0] * 3, [1.0, None, 1.0, 1.0], [float("nan")] * 4, [float("inf")] * 4, [1e30] * 4]
    rows = [(i, v, "x", "x") for i, v in enumerate(vectors + unusable)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster string, point string")
    found, centroids_found = centroids.cluster_vectors(table, size=4)
    cluster, distance, expected = brute_force((np.array(vectors) * 1024).astype(np.int64), list(range(600)))
    assert sorted(map(tuple, found.collect())) == [(i, cluster[i], distance[i]) for i in range(600)]
    assert centroids_found.tolist() == expected.tolist()


def test_few_and_no_vectors(spark, tmp_path):
    schema = "vec_id long, embedding array<float>, label int"
    spark.createDataFrame([(7, [0.5] * 64, 1), (8, None, 1)], schema).write.parquet(str(tmp_path / "one" / "embeddings.parquet"))
    spark.createDataFrame([], schema).write.parquet(str(tmp_path / "none" / "embeddings.parquet"))
    (row,) = centroids.cluster_embeddings(spark, str(tmp_path / "one")).collect()
    digest = hashlib.sha256(",".join(["512"] * 64).encode()).hexdigest()
    assert tuple(row) == (7, 0, 0, 0, 0, digest)
    assert centroids.cluster_embeddings(spark, str(tmp_path / "none")).count() == 0
