"""The corpus operators against brute force, on small made-up texts with odd rows among them."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from tidewater.llm import (
    exact_dedup, html_text, language_model, mixing, near_dedup, near_vectors, packing, personal_data, quality, sharding,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Columns that the operators also use as names of their own.
CLASHING = SCHEMA + ", shard string, who string, size string, row string, doc string"


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 7))) for _ in range(n))


def frame(spark, texts, schema=SCHEMA):
    extra = ("x",) * (schema.count(",") - 4)
    rows = [(i, t, None, None if i % 7 == 3 else f"s{i % 4}", None, *extra) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def texts():
    """Prose, copies, near copies, and empty, null and very long texts."""
    rng = random.Random(1)
    prose = [words(rng, rng.randint(20, 300)) for _ in range(60)]
    near = [" ".join(w if i % 60 != k else "changed" for i, w in enumerate(p.split())) for k, p in enumerate(prose[:10])]
    copies = [p.replace(" ", "\n  ") for p in prose[:8]] + [prose[0].upper()]
    return [*prose, *near, *copies, None, "", " \t", "one", "One", words(rng, 20_000), "é" * 5000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return frame(spark, texts).cache()


def test_new_shard_only_receives(spark, docs):
    tree = sharding.even_tree(2, 2, 3)
    placed = sharding.place(sharding.place(docs, "doc_id", tree), "doc_id", sharding.with_new_region(tree), "grown")
    rows = sharding.number_slots(placed, "doc_id").collect()
    assert all(r.grown in (r.shard, 12) for r in rows)
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    shares = Counter(r.shard for r in sharding.place(spark.range(24_000), "id", tree).collect())
    assert len(shares) == 12 and all(abs(n - 2000) < 250 for n in shares.values())


def check_copies(rows, texts):
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault(re.sub(r"[ \t-\r]", "", text or ""), []).append(i)
    keep = {i: min(g, key=lambda j: (-len(texts[j] or ""), j)) for g in groups.values() for i in g}
    sizes = {i: len(g) for g in groups.values() for i in g}
    assert {r.id: (r.keep_id, r.group_size, r.kept) for r in rows} == {i: (k, sizes[i], i == k) for i, k in keep.items()}
    body = {i: b for b, g in groups.items() for i in g}
    assert all(r.sha256 == hashlib.sha256(body[r.id].encode()).hexdigest() for r in rows)


def test_exact_copies(docs, texts):
    check_copies(exact_dedup.find_copies(docs).collect(), texts)


def test_hash_collisions_are_told_apart_by_the_text(docs, texts):
    from pyspark.sql import functions as F

    check_copies(exact_dedup.find_copies(docs, digest=lambda text: F.substring(F.md5(text), 1, 1)).collect(), texts)


def test_repeated_rows_leave_one(spark):
    twice = frame(spark, ["same words here", None]).union(frame(spark, ["same words here", None]))
    assert exact_dedup.drop_copies(twice).count() == 2
    assert near_dedup.find_near_copies(twice).filter("kept").count() == 3  # texts without words stay apart


def test_near_copies_match_full_comparison(docs, texts):
    def shingles(text):
        found = (text or "").encode().lower().split()
        width = min(5, len(found))
        return {tuple(found[i : i + width]) for i in range(len(found) - width + 1)} if found else set()

    sets = [shingles(t) for t in texts]
    component = list(range(len(texts)))
    for _ in texts:
        for a, b in combinations(range(len(texts)), 2):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0:
                component[a] = component[b] = min(component[a], component[b])
        if all(component[component[i]] == component[i] for i in component):
            break
    rows = near_dedup.find_near_copies(docs).collect()
    assert {r.id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(sets[i]), component[i]) for i in range(len(texts))}
    assert sum(c != i for i, c in enumerate(component)) > 15


def test_variants_around_the_threshold_match_full_comparison(spark):
    """Most pairs of these made-up variants lie just below or above the least similarity."""
    rng = np.random.default_rng(5)
    words = np.array([f"w{i}" for i in range(120)])
    made = []
    for i in range(240):
        changed = rng.random(120) < rng.choice([0.01, 0.03, 0.05])
        made.append((i, " ".join(np.where(changed, [f"x{i}-{k}" for k in range(120)], words))))
    sets = [{tuple(t.split()[k : k + 5]) for k in range(116)} for _, t in made]
    smallest = list(range(len(made)))
    for _ in made:
        before = list(smallest)
        for a in range(len(made)):
            for b in range(a):
                shared = len(sets[a] & sets[b]) if smallest[a] != smallest[b] else 0
                if shared and 100 * shared >= 75 * (len(sets[a]) + len(sets[b]) - shared):
                    smallest[a] = smallest[b] = min(smallest[a], smallest[b])
        if smallest == before:
            break
    found = near_dedup.find_near_copies(spark.createDataFrame(made, "doc_id long, text string"))
    components = {r.id: r.component_id for r in found.collect()}
    assert 1 < len(set(smallest)) < len(made)
    assert components == dict(enumerate(smallest))


def test_packing_holds_the_ids_of_one_window(monkeypatch):
    held, most = 0, 0

    class Ids(bytes):
        def __init__(self, *_):
            nonlocal held, most
            held += 1
            most = max(most, held)

        def __del__(self):
            nonlocal held
            held -= 1

    monkeypatch.setattr(packing, "WINDOW_TOKENS", 100)
    pieces = ((i, 0, 0, Ids(4)) for i in range(1000))
    assert sum(batch.num_rows for batch in packing._place(pieces, 10, 0)) == 1000
    assert most <= 102


def test_packing_gets_few_texts_at_once(spark, monkeypatch):
    def count_rows(*_):
        def count(batches):
            for batch in batches:
                values = {"id": 0, "piece": 0, "start": 0, "length": batch.num_rows, "ids": b"", "sequence_id": 0, "offset": 0, "is_open": False}
                yield pa.RecordBatch.from_pylist([values]).cast(schema)

        kinds = {"piece": pa.int32(), "ids": pa.binary(), "is_open": pa.bool_()}
        schema = pa.schema([(c.split()[0], kinds.get(c.split()[0], pa.int64())) for c in packing.SCHEMA.split(", ")])
        return count

    monkeypatch.setattr(packing, "_packer", count_rows)
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    docs = spark.range(0, 3000, 1, 1).selectExpr("id AS doc_id", "'a' AS text")
    rows = [r.length for r in packing.pack(docs, vocabulary="none").collect()]
    assert sum(rows) == 3000 and max(rows) <= packing.TEXTS_AT_ONCE
    assert spark.conf.get(setting) == before


def test_words_are_dropped_before_packing_again(spark, texts):
    def kept(batches):
        packing._word_ids(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
        list(packing._repacker(100)(batches))
        yield pa.RecordBatch.from_pydict({"n": [packing._word_ids.cache_info().currsize]})

    rows = spark.createDataFrame([], packing.SCHEMA).repartition(1)
    assert [r.n for r in rows.mapInArrow(kept, "n long").collect()] == [0]


def test_best_fit_takes_the_tightest_sequence():
    rng = random.Random(2)
    lengths = [rng.randint(1, 100) for _ in range(400)]
    rooms = []
    for length in sorted(lengths, reverse=True):
        fitting = [i for i, room in enumerate(rooms) if room >= length]
        best = min(fitting, key=rooms.__getitem__) if fitting else len(rooms)
        rooms[best:] = [(rooms[best] if fitting else 100) - length, *rooms[best + 1 :]]
    placed = packing.best_fit(lengths, 100)
    assert max(s for s, _ in placed) + 1 == len(rooms)
    spans = {}
    for (sequence, offset), length in zip(placed, lengths, strict=True):
        spans.setdefault(sequence, []).append((offset, length))
    for held in spans.values():
        assert [o for o, _ in sorted(held)] == [sum(n for _, n in sorted(held)[:i]) for i in range(len(held))]
        assert sum(n for _, n in held) <= 100


def test_packed_tokens_round_trip(docs, texts):
    import os

    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    found = {}
    for row in sorted(packing.pack(docs).collect(), key=lambda r: (r.id, r.piece)):
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert row.start == len(found.setdefault(row.id, [])) and row.length == len(ids) <= 4096
        found[row.id] += ids
    for i, text in enumerate(texts):
        assert found[i] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(3)
    docs = frame(spark, [words(rng, rng.randint(1, 400)) for _ in range(500)] + [None, ""])
    documents, pieces = mixing.mix(docs, block_words=16)
    taken = {r["row"]: r["n"] for r in pieces.groupBy("row").agg({"length": "sum"}).toDF("row", "n").collect()}
    rows = documents.collect()
    targets = {(r.source, r.no_source): r.target for r in rows}
    assert math.isclose(sum(targets.values()), 1.5 * sum(r["size"] for r in rows))
    for source, target in targets.items():
        own = [r for r in rows if (r.source, r.no_source) == source]
        assert target <= 2 * sum(r["size"] for r in own) + 1e-6
        assert abs(sum(taken.get(r["row"], 0) for r in own) - target) <= max(64, 0.01 * target)
    assert all(taken.get(r["row"], 0) <= 2 * r["size"] for r in rows)


def test_every_stretch_of_the_schedule_has_the_target_shares(spark):
    sizes = spark.createDataFrame(
        [("a", False, 60000), ("b", False, 30000), ("c", False, 20000), ("d", False, 3), ("", True, 9000)],
        "source string, no_source boolean, size long",
    )
    targets = mixing.source_targets(sizes)
    share = {(r.source, r.no_source): r.target for r in targets.collect()}
    slots = sorted(mixing.schedule(targets, 16).collect(), key=lambda r: r.slot)
    turns = Counter()
    for n, slot in enumerate(slots, 1):
        key = (slot.source, slot.no_source)
        assert slot.turn == turns[key]
        turns[key] += 1
        assert all(abs(turns[k] - n * t / sum(share.values())) < 5 for k, t in share.items())
    assert turns.keys() == share.keys()


def test_small_sources_reach_their_targets_and_are_spread(spark):
    rng = random.Random(8)
    sizes = {"large": 9000, "other": 7000} | {f"tiny{i}": 40 for i in range(6)} | {"small": 130}
    rows = [(i, words(rng, n // 10), s) for s, n in sizes.items() for i in range(10)]
    docs = spark.createDataFrame([(i, t, s) for i, (_, t, s) in enumerate(rows)], "doc_id long, text string, source string")
    documents, pieces = mixing.mix(docs)
    targets = {r.source: r.target for r in documents.collect()}
    found = sorted(pieces.collect(), key=lambda r: (r.slot, r.source, r.at))
    taken = Counter()
    for piece in found:
        taken[piece.source] += piece.length
    assert all(abs(taken[s] - target) <= 1 for s, target in targets.items())
    half = sum(p.length for p in found[: len(found) // 2] if p.source == "large")
    total = sum(p.length for p in found[: len(found) // 2])
    assert abs(half / total - targets["large"] / sum(targets.values())) < 0.03
    assert {r.source for r in mixing.mixed(docs).collect()} == set(sizes)


def test_rules_tell_shouting_from_prose(spark):
    rng = random.Random(4)
    texts = [words(rng, 60) if i % 3 else (words(rng, 60).upper() + "!!") for i in range(300)]
    docs = frame(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, int(i % 3 > 0), None) for i in range(200)] + [(5, None, 0)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in quality.keep_good(docs, labels).collect()}
    assert {i for i in range(200, 300) if i in kept} == {i for i in range(200, 300) if i % 3}
    for few in (0, 5):  # nothing learned, nothing dropped
        assert quality.keep_good(docs, labels.limit(few)).count() == docs.count()


def test_personal_data_by_form_matches_plain_patterns():
    rng = random.Random(5)
    # Made-up fragments that collide with the patterns.
    parts = ["1", "25", "4", "a", "@", ".", "-", " ", "+", "(", "é", "4111111111111111", "19.2.3.4"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(14)))
        want = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
            want += [("ip", *m.span())] if all(int(part) <= 255 for part in m[0].split(".")) else []
        found = personal_data.known_spans(text)
        assert sorted(want) == sorted(s for s in found if s[0] in ("email", "ip"))


def test_contexts_reveal_identifiers_without_a_known_form(spark):
    # Made-up numbers: the last one has no known form but follows the same words.
    seeds = [f"please dial number +1 (555) 010-{i:04d} today" for i in range(12)]
    docs = frame(spark, [*seeds, "please dial number 5550-1234-77 today", "page 12345678 of it", None])
    rows = {r.id: r for r in personal_data.find_personal_data(docs).collect()}
    assert [(s.kind, s.start, s.end) for s in rows[12].found] == [("identifier", 19, 31)]
    assert not rows[13].found and not rows[14].known


def test_assigned_secrets_are_found_and_teach_their_context(spark):
    # Made-up secrets. The last two texts hold such a word without assigning it to anything.
    secret = "9c8b45435718dcc700c1"
    docs = [f'so the token = "{secret}{i:02d}" of' for i in range(9)] + [f"API_KEY:{secret}", f"bakery {secret}", f"a commit {secret} b"]
    rows = {r.id: r for r in personal_data.find_personal_data(frame(spark, docs)).collect()}
    assert all([(s.kind, s.start, s.end) for s in rows[i].found] == [("secret", 16, 38)] for i in range(9))
    assert [(s.kind, s.start) for s in rows[9].found] == [("secret", 8)]
    assert not rows[10].found and not rows[11].found and not rows[0].known


def test_main_text_of_a_page():
    page = """<head><title>T</title><script>var t="</p>";</script><body class=sidebar><nav><a>Home</a></nav>
    <div class="ad banner">Buy</div><article><h1>A &amp; B</h1><p>First  long
    paragraph of the <b>article</b>.<p>No.<div id=comments>Nice!</div></article><footer>(c)</footer>"""
    assert html_text.main_text(page) == "A & B\nFirst long paragraph of the article.\nNo."
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<nav>x</nav>") == ""


def test_short_paragraphs_stay_without_an_article_element():
    blocks = ["x" * n for n in (30, 80, 120, 900, 1100, 1000, 150, 90, 60)]
    body = "".join(f"<p>{b}</p>" for b in blocks)
    for page in (f"<body><nav>Home</nav><div>{body}</div><div><p>Imprint</p></div></body>", f"<div>{body}"):
        assert html_text.main_text(page).split("\n") == blocks


def test_anchors_and_ordinary_names_within_an_article_stay():
    page = """<article><h2 id="search">Search</h2><section id="related-work"><p id="share">Others</p></section>
    <div class="notice">Mind the gap</div><pre>x = 1 <span class="hljs-comment"># one</span></pre>
    <div class="share-buttons">Post it</div><section class="comments">Nice!</section><div id="ad">Buy</div></article>"""
    assert html_text.main_text(page).split("\n") == ["Search", "Others", "Mind the gap", "x = 1 # one"]
    assert html_text.main_text('<div><h2 id="menu">Menu</h2><p>Soup</p></div>') == "Menu\nSoup"


def test_language_model(spark, texts):
    texts = [t or "" for t in texts]
    frame_ = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    model = language_model.fit(frame_.filter("id % 3 > 0"))
    tokens = [[*t.encode().lower().split(), b""] for t in texts]
    counts = Counter(w for i, t in enumerate(tokens) if i % 3 for w in t)
    size = sum(counts.values()) + len(counts) + 1
    for row in language_model.score(frame_, model).collect():
        want = sum(math.log10((counts[w] + 1) / size) for w in tokens[row.id])
        assert math.isclose(row.base_score, want, rel_tol=1e-9)
        assert row.n_known == sum(counts[w] > 0 for w in tokens[row.id]) and row.score < 0
    # After any context, the answers' chances add up to 1.
    for softmax, chances in zip(language_model.SOFTMAXES, model.chances, strict=True):
        assert np.allclose((10.0**chances).reshape(softmax.contexts, softmax.answers).sum(1), 1, atol=1e-5)


def test_language_model_tells_words_by_the_words_before(spark):
    # Made-up texts: each animal has a sound of its own, and all sounds end alike and are equally frequent.
    pairs = [("cat", "purring"), ("dog", "barking"), ("cow", "mooing"), ("owl", "hooting")]
    sounds = {language_model.word_group(sound.encode()) for _, sound in pairs}
    assert len(sounds) > 1 and len({language_model.word_class(s.encode()) for _, s in pairs}) == 1
    model = language_model.fit(spark.createDataFrame([(f"{a} {s}",) for a, s in pairs * 50], "text string"))
    rows = [(i * 4 + j, f"{a} {s}") for i, (a, _) in enumerate(pairs) for j, (_, s) in enumerate(pairs)]
    found = {r.id: r.score for r in language_model.score(spark.createDataFrame(rows, "id long, text string"), model).collect()}
    right = [found[i * 5] for i in range(4)]
    group = [language_model.word_group(s.encode()) for _, s in pairs]
    wrong = [found[i * 4 + j] for i in range(4) for j in range(4) if group[i] != group[j]]
    assert min(right) > max(wrong)


def test_class_weights_get_at_least_twelve_updates(spark, monkeypatch):
    summed, updates = language_model._summed, []

    def counted(softmax, rows, weights):
        updates.extend([] if weights is None else [softmax.answers])
        return summed(softmax, rows, weights)

    monkeypatch.setattr(language_model, "_summed", counted)
    language_model.fit(spark.createDataFrame([("one two three",)], "text string"))
    assert all(updates.count(softmax.answers) >= 12 for softmax in language_model.SOFTMAXES)


def test_near_vectors_match_brute_force(spark):
    rng = np.random.default_rng(6)
    base = rng.standard_normal((150, 16))
    vectors = np.concatenate([base, base[:60] + 0.05 * rng.standard_normal((60, 16)), base[:10]])
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)]
    rows += [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, base[0].tolist(), None), (904, [1.0, None], 0), (905, [], 0)]
    found = {r.id: r for r in near_vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    labels = np.arange(len(vectors)) % 2
    linked = (unit @ unit.T >= 0.98) & (labels[:, None] == labels) & ~np.eye(len(vectors), dtype=bool)
    assert [found[i].n_links for i in range(len(vectors))] == linked.sum(1).tolist()
    assert all(found[i].n_links == 0 and found[i].component_id == i for i in range(900, 906))


def test_pipeline_keeps_columns_and_takes_empty_tables(spark, texts, tmp_path):
    labels = spark.createDataFrame([(i, int(i % 5 > 0), 0) for i in range(40)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    stages = dict(corpus_pipeline.STAGES)
    for docs in (frame(spark, texts, CLASHING), frame(spark, [], CLASHING)):
        for name in ("quality", "exact_dedup", "near_dedup", "mixing"):
            result = stages[name](spark, docs, str(tmp_path))
            assert result.columns == docs.columns
            result.count()
        assert stages["packing"](spark, docs, str(tmp_path)).count() >= docs.count()


PARAGRAPHS = "".join(f"<p>Paragraph {i} tells a good deal about rivers, tides and the people living by them.</p>" for i in range(4))
STORY = [f"Paragraph {i} tells a good deal about rivers, tides and the people living by them." for i in range(4)]
COMMENT = "<p>A reader writes at some length that they disagree with all of the above.</p>"


@pytest.mark.parametrize(
    "page",
    [
        f'<article>{PARAGRAPHS}<section id="comments">{COMMENT}</section></article>',
        f'<div>{PARAGRAPHS}</div><section id="comments">{COMMENT}</section>',
        f'<article>{PARAGRAPHS}</article><section id="comments">{COMMENT}</section>',
        f'<article>{PARAGRAPHS}<div class="comment">{COMMENT}</div></article>',
        f'<article>{PARAGRAPHS}<ol class="comment-list"><li>{COMMENT}</li></ol></article>',
        f'<main><div class="cookie-banner">We use cookies.</div><article>{PARAGRAPHS}</article></main>',
        f'<main><div class="menu">Home News</div><article>{PARAGRAPHS}</article><p>More stories</p></main>',
        f'<main><header>The Daily Tide</header><article>{PARAGRAPHS}</article></main>',
        f'<main>{PARAGRAPHS}<section id="comments">{COMMENT}</section></main>',
        f'<main><article>{PARAGRAPHS}<article class="comment">{COMMENT}</article></article></main>',
        f'<nav>Home</nav><div id="content">{PARAGRAPHS}</div><aside>Other news</aside>',
    ],
)
def test_layouts_with_noise_around_the_article(page):
    assert html_text.main_text(f"<html><body>{page}</body></html>").split("\n") == STORY


def test_ordinary_sections_and_code_comments_stay():
    page = f'<article>{PARAGRAPHS}<section id="related-work"><p>Others</p></section><pre>x <span class="comment"># one</span></pre></article>'
    assert html_text.main_text(page).split("\n") == [*STORY, "Others", "x # one"]


def test_many_partitions_need_few_more_sequences(spark):
    rng = random.Random(8)
    docs = frame(spark, [words(rng, rng.choice([5, 40, 300, 900])) for _ in range(1500)])
    rows = packing.pack(docs.repartition(60)).select("sequence_id", "length", "offset").collect()
    ends = {}
    for r in sorted(rows):
        ends.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in ends.values():
        places.sort()
        assert all(a + n == b for (a, n), (b, _) in zip([(0, 0), *places], places))
        assert sum(n for _, n in places) <= packing.SEQUENCE_LENGTH
    together = 1 + max(s for s, _ in packing.best_fit([r.length for r in rows], packing.SEQUENCE_LENGTH))
    assert together <= len(ends) <= 1.01 * together + 1


def test_special_tokens_are_told_by_case(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    texts = ["end <|ENDOFTEXT|> of", "end <|endoftext|> of", "END of", "<|StartOfText|>x<|startoftext|>"]
    for row in packing.pack(frame(spark, texts)).collect():
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert ids == [*tokenizer.encode(texts[row.id], add_special_tokens=False).ids, packing.END_OF_DOCUMENT]
