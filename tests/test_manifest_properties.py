"""Landing-request validation against a plain Python version on random manifests."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidewater.plans import storage as stg

SEGMENTS = st.sampled_from(["nyc", "raw", "_tmp", ".hidden", "..", "a b", "ñ", "x_y", "2025-01", ""])
KEYS = st.one_of(
    st.lists(SEGMENTS, min_size=1, max_size=4).map("/".join),
    st.sampled_from(["", " padded", "padded ", "/abs/key", "ok/file.parquet"]),
)
URLS = st.one_of(st.none(), st.sampled_from(["http://h/1", "http://h/2", "HTTP://H/1", "file:///x"]))


def reason_of(url, key, conflicted):
    segments = key.split("/")
    if url is None:
        return "null_url"
    if key == "":
        return "empty_key"
    if key != key.strip():
        return "padded_key"
    if key.startswith("/"):
        return "absolute_key"
    if ".." in segments:
        return "parent_segment"
    if any(s.startswith((".", "_")) for s in segments):
        return "hidden_key"
    if key in conflicted:
        return "conflicting_url"
    return None


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(URLS, KEYS), min_size=1, max_size=25))
def test_reasons_match_plain_python(spark, rows):
    pairs = set(rows)
    urls_per_key = {}
    for url, key in pairs:
        if url is not None:
            urls_per_key.setdefault(key, set()).add(url)
    conflicted = {k for k, u in urls_per_key.items() if len(u) >= 2}
    expected = {(u, k): reason_of(u, k, conflicted) for u, k in pairs}
    manifest = spark.createDataFrame(rows, "url string, key string")
    got = {(r.url, r.key): r.reason for r in stg.request_reasons(manifest).collect()}
    assert got == expected
