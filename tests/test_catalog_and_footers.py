"""Commit-log and footer jobs against their SQL statement, plus graph edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from tidewater.operators.ranking import sequence_within
from tidewater.plans import footers as fo


def _commits(spark, rows):
    t = dt.datetime(2025, 1, 1)
    full = [
        (cid, parent, ref, t + dt.timedelta(minutes=i), "a", table, op, cid * 10, 1, "m")
        for i, (cid, parent, ref, table, op) in enumerate(rows)
    ]
    return spark.createDataFrame(
        full,
        "commit_id bigint, parent_id bigint, ref_name string, committed_at timestamp_ntz, "
        "author string, table_name string, operation string, snapshot_id bigint, "
        "records_written bigint, message string",
    )


def test_sequence_within_splits_hot_group(spark):
    # One hot group with most rows, plus small groups and a null group.
    rows = [("hot", i) for i in range(500)] + [("a", i) for i in range(7)] + [(None, i) for i in range(3)]
    df = spark.createDataFrame(rows, "g string, v int")
    out = sequence_within(df, ["g"], [df["v"]], partitions=6)
    got = {(r.g, r.v): r.seq for r in out.collect()}
    assert len(got) == 510
    assert all(got[("hot", i)] == i + 1 for i in range(500))
    assert all(got[("a", i)] == i + 1 for i in range(7))
    assert all(got[(None, i)] == i + 1 for i in range(3))


def test_schema_deviations(spark):
    fields = [("A", "int64"), ("c", "string"), ("extra", "double")]
    listed = ", ".join(f'{{"name": "{n}", "type": "{t}"}}' for n, t in fields)
    footers = spark.createDataFrame([("f", f'{{"type": "struct", "fields": [{listed}]}}')], "key string, schema_json string")
    found = fo.schema_deviations(footers, [("a", "int"), ("b", "timestamp_ntz"), ("c", "string")])
    assert {tuple(r) for r in found.collect()} == {
        ("f", "a", "renamed", "a", "A"),
        ("f", "a", "retyped", "int32", "int64"),
        ("f", "b", "missing", "timestamp[us]", None),
        ("f", "extra", "extra", None, "double"),
    }
