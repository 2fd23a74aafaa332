"""Distances between months against exact ones; zone shares against a dense solution."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewater.functions import trips as tf
from tidewater.plans import drift, flows
from tidewater.sources import lake


@pytest.fixture(scope="module")
def trips(spark, odd_dir):
    return lake.trips(spark, odd_dir)


def test_distances_are_close_to_exact_ones(spark, trips, tmp_path):
    store = str(tmp_path / "summaries")
    # December is added later; its run summarizes nothing else.
    drift.add_new_files(trips.filter(tf.file_month() < "2025-12"), store)
    older = {r.source_key for r in spark.read.parquet(store).collect()}
    files = set(spark.read.parquet(store).inputFiles())
    summaries = drift.add_new_files(trips, store)
    added = [f for f in summaries.inputFiles() if f not in files]
    assert older.isdisjoint(r.source_key for r in spark.read.parquet(*added).collect())

    table = trips.withColumn("month", tf.file_month()).toPandas()
    columns = [c for c, t in trips.dtypes if t == "double"]
    months = sorted(table["month"].unique())
    found = {(r.file_month, r.column_name): r for r in drift.month_distances(summaries).collect()}
    assert len(found) == len(columns) * (len(months) - 1)
    for before, month in zip(months, months[1:]):
        for column in columns:
            a, b = (np.sort(table.loc[table["month"] == m, column].dropna()) for m in (before, month))
            row = found[month, column]
            assert (row.previous_month, row.n_values) == (before, len(b))
            if not len(a) or not len(b):
                assert row.distance is None
                continue
            at = np.concatenate([a, b])
            exact = np.abs(np.searchsorted(a, at, "right") / len(a) - np.searchsorted(b, at, "right") / len(b)).max()
            assert abs(row.distance - exact) <= 0.005


def test_zone_shares_solve_the_equations(spark, trips):
    # A zone that no trip leaves, and one that none reaches.
    ends = trips.select("PULocationID", "DOLocationID")
    both = ends.union(spark.createDataFrame([(161, 900), (901, 161)], ends.schema))
    found = {r.LocationID: r.centrality for r in flows.zone_centrality(both).collect()}
    zones = sorted(found)
    counts = np.zeros((len(zones), len(zones)))
    for a, b, n in both.groupBy("PULocationID", "DOLocationID").count().collect():
        counts[zones.index(a), zones.index(b)] = n
    leaving = counts.sum(1, keepdims=True)
    moves = np.where(leaving > 0, 0.85 * counts / np.maximum(leaving, 1) + 0.15 / len(zones), 1 / len(zones))
    system = np.vstack([moves.T - np.eye(len(zones)), np.ones(len(zones))])
    expected = np.linalg.lstsq(system, np.r_[np.zeros(len(zones)), 1], rcond=None)[0]
    assert np.allclose([found[z] for z in zones], expected, rtol=1e-6, atol=0)
    assert flows.zone_centrality(both.filter(F.lit(False))).count() == 0
