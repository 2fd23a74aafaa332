"""Tree numbers, running sums and as-of joins against plain loops on random inputs."""

from __future__ import annotations

import datetime as dt
import random

import duckdb
import pytest
from pyspark.sql import functions as F
from tidewater.operators.asof import with_latest
from tidewater.operators.ranking import running_sum

START = dt.datetime(2025, 1, 1)
COMMITS = (
    "commit_id long, parent_id long, ref_name string, committed_at timestamp_ntz, table_name string, "
    "operation string, snapshot_id long, records_written long"
)


def test_running_sum(spark):
    rng = random.Random(1)
    values = [(rng.randint(0, 20), i, rng.randint(-5, 5)) for i in range(500)]
    rows = running_sum(spark.createDataFrame(values, "a int, b int, v int"), [F.col("a"), F.col("b")], "v", "before").collect()
    total, expected = 0, {}
    for a, b, v in sorted(values):
        expected[b] = total
        total += v
    assert {r.b: r.before for r in rows} == expected


def test_latest_row_of_a_group_at_a_time(spark):
    rng = random.Random(2)
    groups = ["hot"] * 20 + ["a", "b", None]
    left = [(i, rng.choice(groups), rng.choice([None, *range(40)])) for i in range(300)]
    right = [(i, rng.choice(groups + ["c"]), rng.choice([None, *range(5, 35)])) for i in range(200)]
    found = with_latest(
        spark.createDataFrame(left, "id int, g string, t int"), spark.createDataFrame(right, "id int, g string, at int"),
        "g", "t", ["at", "id"], "seen",
    ).collect()
    assert len(found) == 300
    for row in found:
        matches = [(at, i) for i, g, at in right if None not in (g, at, row.t) and g == row.g and at <= row.t]
        assert (row.seen and (row.seen["at"], row.seen.id)) == max(matches, default=None)


def test_running_sums_start_with_a_new_size_estimate(spark):
    rows = spark.range(3)
    for _ in range(5):
        rows = rows.join(rows.select("id"), "id")
    summed = running_sum(rows, [F.col("id")], "id", "before")
    assert summed._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 1 << 60
    assert sorted(r.before for r in summed.collect()) == [0, 0, 1]
