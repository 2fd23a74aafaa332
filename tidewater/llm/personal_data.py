"""Finding personal data: patterns of form, and contexts learned from what they match.

E-mail and IP addresses, card and phone numbers are found by their form, and secrets by the
name that they are assigned to. They seed a graph of identifiers and the words around them. A context whose identifiers are nearly all known
is trusted, an identifier in trusted contexts becomes known in turn, and after a few rounds
the trusted contexts point out identifiers that no form describes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.frames import saved, table

# In the order in which spans with one start are listed.
KINDS = ("email", "ip", "card", "phone", "secret", "identifier")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NUMBERS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3,}+")
NUMBER = re.compile(r"[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9]){11,}")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
# Words of 8 characters or more with a digit near their start.
IDENTIFIER = re.compile(r"(?<![0-9A-Za-z_-])(?=[A-Za-z_-]{0,16}[0-9])[0-9A-Za-z_-]{8,}")
LEAST_DIGITS = 4
# What stands before an identifier that is assigned to the name of a secret.
SECRET_NAME = re.compile(r"(?:(?<![^\W_])(?:(?:api|access|secret)[ _-]?)?key|passwd|password|secret|token)[\"']? ?[:=] ?[\"']?\Z", re.IGNORECASE)
LAST_WORD = re.compile(r"\w+\W*\Z")
CONTEXT_CHARS = 60

ROUNDS = 3
TRUSTED = 0.8

Span = tuple[str, int, int]


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    for host in HOST.finditer(text):
        start = host.start()
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < host.start():
            end = host.end()
            yield start, end


def _ips(text: str) -> Iterator[tuple[int, int]]:
    for found in NUMBERS.finditer(text):
        parts = list(NUMBER.finditer(text, *found.span()))
        for i in range(0, len(parts) - 3, 4):
            if all(int(part[0].lstrip("0")[:4] or 0) <= 255 for part in parts[i : i + 4]):
                yield parts[i].start(), parts[i + 3].end()


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(DIGIT.findall(text))


def known_spans(text: str) -> list[Span]:
    """Spans found by their form, in code points, ordered by start and then kind."""
    spans = [("email", *span) for span in _emails(text)] if "@" in text else []
    if DIGIT.search(text):
        spans += [("ip", *span) for span in _ips(text)]
        for found in CARD.finditer(text):
            digits = _digits(found[0])
            if len(digits) <= 19 and passes_luhn(digits):
                spans.append(("card", *found.span()))
        if "+" in text:
            spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def _other_spans(text: str, known: list[Span]) -> list[Span]:
    """Words that look like identifiers and overlap no known span; assigned secrets are told apart."""
    if not DIGIT.search(text):
        return []
    taken = sorted((start, end) for _, start, end in known)
    found, i = [], 0
    for match in IDENTIFIER.finditer(text):
        while i < len(taken) and taken[i][1] <= match.start():
            i += 1
        free = i == len(taken) or taken[i][0] >= match.end()
        if free and len(_digits(match[0])) >= LEAST_DIGITS:
            named = SECRET_NAME.search(text, max(0, match.start() - CONTEXT_CHARS), match.start())
            found.append(("secret" if named else "identifier", *match.span()))
    return found


def _contexts(text: str, start: int, end: int) -> list[str]:
    """The two words before a span, the words on both sides of it, and the last word if marks follow it."""
    near = text[max(0, start - CONTEXT_CHARS) : start].lower()
    before, last = near.split()[-2:], LAST_WORD.search(near)
    after = text[end : end + CONTEXT_CHARS].lower().split()[:1]
    contexts = [f"{before[0]} {before[1]} _"] if len(before) == 2 else []
    contexts += [f"{before[-1]} _ {after[0]}"] if before and after else []
    return contexts + ([" ".join([*last[0].split(), "_"])] if last and len(last[0].split()) > 1 else [])


def _read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        known, places = [], []
        for text in batch.pop("text"):
            spans = known_spans(text)
            known.append(spans)
            places.append(
                [
                    # Only a hash of the identifier leaves the task.
                    (kind, start, end, blake2b(text[start:end].encode(), digest_size=8).hexdigest(), _contexts(text, start, end))
                    for kind, start, end in spans + _other_spans(text, spans)
                ]
            )
        yield batch.assign(known=known, places=places)


SPAN = "kind string, start long, end long"


def trusted_contexts(places: DataFrame) -> DataFrame:
    """Contexts whose identifiers are nearly all known, from ``identifier, context, seed``.

    A context scores the sum of its identifiers' scores over one more than their number, so
    it takes several to be trusted. An identifier that isn't a seed scores its contexts' mean.
    """
    edges = saved(places.groupBy("identifier", "context").agg(F.max("seed").alias("seed")), "contexts")
    known = edges.withColumn("known", F.col("seed").cast("double"))
    for _ in range(ROUNDS):
        scores = known.groupBy("context").agg((F.sum("known") / (F.count(F.lit(1)) + 1)).alias("score"))
        means = edges.join(scores, "context").groupBy("identifier").agg(F.avg("score").alias("mean"))
        known = saved(
            edges.join(means, "identifier").withColumn("known", F.when(F.col("seed"), 1.0).otherwise(F.col("mean"))).drop("mean"),
            "known",
        )
    scores = known.groupBy("context").agg((F.sum("known") / (F.count(F.lit(1)) + 1)).alias("score"))
    return scores.filter(F.col("score") >= TRUSTED).select("context")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, known, found`` for each document: spans by form, and secrets and identifiers that names and contexts add.

    Spans are ``kind, start, end`` in code points, the end exclusive, ordered by start. Null
    and empty texts have none. Repeated rows are documents of their own.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    read = texts.mapInPandas(
        _read,
        f"id {dict(texts.dtypes)['id']}, known array<struct<{SPAN}>>, "
        f"places array<struct<{SPAN}, identifier string, contexts array<string>>>",
    )
    read = saved(read.withColumn("row", F.monotonically_increasing_id()), "spans")
    places = read.select("row", F.explode("places").alias("place")).select("row", "place.*")
    places = places.withColumn("seed", F.col("kind") != "identifier").withColumn("context", F.explode("contexts"))
    added = places.filter(F.col("kind") == "identifier").join(trusted_contexts(places), "context", "left_semi")
    added = added.groupBy("row").agg(F.collect_set(F.struct("start", "end", "kind")).alias("added"))
    secrets = F.transform(F.filter("places", lambda p: p["kind"] == "secret"), lambda p: F.struct(p["start"], p["end"], p["kind"]))
    found = F.array_sort(F.concat(secrets, F.coalesce("added", F.array())))
    found = F.transform(found, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return read.join(added, "row", "left").select("id", "known", found.alias("found"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mark_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its spans of personal data and their number by kind."""
    spans = find_personal_data(table(spark, data_dir, "documents"))
    order = F.array(*map(F.lit, KINDS))
    merged = F.array_sort(
        F.transform(
            F.concat("known", "found"),
            lambda s: F.struct(
                s["start"].alias("start"), F.array_position(order, s["kind"]).alias("order"), s["kind"].alias("kind"), s["end"].alias("end")
            ),
        )
    )
    kinds = F.transform("known", lambda s: s["kind"])
    counts = [
        (F.size("known") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS[:4]
    ]
    return spans.select(
        F.col("id").alias("doc_id"), *counts, F.sha2(_listed(F.col("known")), 256).alias("base_sha256"), _listed(merged).alias("spans")
    )
