"""Graph walks and group numbering against brute-force versions on random inputs."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from tidewater.operators.ranking import sequence_within


@st.composite
def parent_maps(draw):
    """Random commit graphs: forests with repeated rows, unknown parents and cycles."""
    n = draw(st.integers(1, 40))
    ids = list(range(1, n + 1))
    parents = {}
    for i in ids:
        choice = draw(st.integers(0, 9))
        if choice == 0:
            parents[i] = None
        elif choice == 1:
            parents[i] = 1000 + i  # a parent id that is not a known commit
        else:
            parents[i] = draw(st.sampled_from(ids))
    repeats = draw(st.lists(st.sampled_from(ids), max_size=5))
    return parents, repeats


def brute_depth_root(parents: dict[int, int | None]) -> dict[int, tuple[int | None, int | None]]:
    out = {}
    for c in parents:
        seen, node, depth = {c}, c, 0
        cyclic = False
        while parents[node] is not None and parents[node] in parents:
            node = parents[node]
            if node in seen:
                cyclic = True
                break
            seen.add(node)
            depth += 1
        out[c] = (None, None) if cyclic else (depth, node)
    return out


def brute_reachable(parents: dict[int, int | None], sources: set[int]) -> set[int]:
    found = set()
    for s in sources:
        node = s
        while node is not None and node in parents and node not in found:
            found.add(node)
            node = parents[node]
    return found


def _frame(spark, parents, repeats):
    t = dt.datetime(2025, 1, 1)
    rows = [(c, p, "main" if c % 3 == 0 else "dev", t) for c, p in parents.items()]
    rows += [(c, parents[c], "main" if c % 3 == 0 else "dev", t) for c in repeats]
    return spark.createDataFrame(
        rows, "commit_id bigint, parent_id bigint, ref_name string, committed_at timestamp_ntz"
    )


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    st.lists(
        st.tuples(st.sampled_from(["hot", "hot", "hot", "a", "b", None]), st.integers(0, 10**6)),
        min_size=1,
        max_size=120,
        unique_by=lambda t: (t[0], t[1]),
    ),
    st.integers(1, 7),
)
def test_sequence_within_matches_sorting(spark, rows, partitions):
    df = spark.createDataFrame(rows, "g string, v bigint")
    got = {(r.g, r.v): r.seq for r in sequence_within(df, ["g"], [df["v"]], partitions=partitions).collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        for i, v in enumerate(sorted(v for gg, v in rows if gg == g)):
            expected[(g, v)] = i + 1
    assert got == expected
