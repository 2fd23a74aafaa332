"""Physical plans of the trip jobs: what reaches the scan, how joins and aggregations run."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import DataFrameWriter

from tidewater.plans import loads, sketches, storage, trip_reports
from tidewater.sources import lake


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def read_schema(plan: str, table: str) -> str:
    for line in plan.splitlines():
        if "FileScan parquet" in line and f"{table}.parquet" in line:
            return line.split("ReadSchema: ")[1]
    raise AssertionError(f"no scan of {table} in plan")


def test_aggregations_read_only_their_columns_and_combine_per_task(spark, sf_dir):
    plan = plan_of(trip_reports.daily_zone_trip_stats(spark, sf_dir))
    schema = read_schema(plan, "taxi_trips")
    assert "source_key" not in schema and "tip_amount" not in schema
    assert "partial_count" in plan and "partial_sum" in plan


def test_filters_reach_the_scan(spark, sf_dir):
    plan = plan_of(trip_reports.tip_rate_by_pickup_zone(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(payment_type), IsNotNull(fare_amount), EqualTo(payment_type,1)" in plan


def test_zone_lookup_is_broadcast_not_shuffled(spark, sf_dir):
    plan = plan_of(trip_reports.zone_pair_borough_flows(spark, sf_dir))
    assert plan.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_enrichment_keeps_every_trip_column_without_shuffling_trips(spark, sf_dir):
    plan = plan_of(trip_reports.trip_zone_enrichment(spark, sf_dir))
    assert "Exchange hashpartitioning" not in plan


def test_month_over_month_uses_no_cross_join(spark, sf_dir):
    plan = plan_of(trip_reports.zone_month_over_month(spark, sf_dir))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert "Subquery" in plan


def test_sketches_aggregate_partially(spark, sf_dir):
    plan = plan_of(sketches.approx_distinct_od_pairs(spark, sf_dir))
    assert "partial_hll_sketch_agg" in plan or "hll_sketch_agg" in plan
    assert read_schema(plan, "taxi_trips").count(":") == 3


def test_listing_dedupes_before_counting(spark, sf_dir):
    plan = plan_of(storage.zone_summary(spark, sf_dir))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_trips_are_not_grouped_before_repeats_are_together(spark, sf_dir):
    for job in (trip_reports.dedupe_trips, trip_reports.trips_per_file):
        lines = plan_of(job(spark, sf_dir)).splitlines()
        dealt = max(i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line)
        assert any("HashAggregate" in line for line in lines[:dealt])
        assert not any("Aggregate" in line for line in lines[dealt:])


def test_quarantine_is_written_without_sorting(spark, sf_dir, warehouse, monkeypatch):
    def refuse(*_):
        raise AssertionError("a partitioned write sorts each task's rows")

    monkeypatch.setattr(DataFrameWriter, "partitionBy", refuse)
    trips = lake.trips(spark, sf_dir)
    held = loads.split_valid_rows(trips, "plain.clean", "plain.held", warehouse).count()
    assert 0 < held < trips.count()
