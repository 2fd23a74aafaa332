"""Models judged on rows they were not fitted on."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidewater.plans import models
from tidewater.sources import lake


def test_fare_model_generalizes_and_flags_absurd_fares(spark, sf_dir):
    trips = lake.trips(spark, sf_dir)
    train, held = trips.randomSplit([0.8, 0.2], seed=7)
    fitted = models.fit_fare_model(train)
    scored = models.score_fares(held, fitted)
    ordinary = models._with_basic_features(scored).filter(
        "RatecodeID = 1 AND fare_amount > 0 AND fare_amount < 1000 AND trip_distance > 0 AND trip_distance < 200"
        " AND duration_min BETWEEN 1 AND 240"
    )
    stats = ordinary.agg(
        F.avg(F.abs("fare_residual")).alias("mae"),
        F.avg("fare_amount").alias("mean_fare"),
        F.avg(F.col("is_outlier").cast("double")).alias("flag_rate"),
    ).first()
    assert stats.mae < 0.1 * stats.mean_fare
    assert stats.flag_rate < 0.05
    # No rate code with enough trips is flagged as a whole, flat airport fares included.
    codes = scored.filter("fare_amount > 0").groupBy("RatecodeID").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.col("is_outlier").cast("double")).alias("flagged")
    )
    common = {r.RatecodeID: r.flagged for r in codes.filter("n >= 50").collect()}
    assert {1, 2} <= common.keys() and max(common.values()) < 0.15, common
    # Made-up trips: a 1-mile, 10-minute ride billed $400, and an ordinary one.
    odd = spark.createDataFrame(
        [
            (dt.datetime(2025, 3, 3, 10), dt.datetime(2025, 3, 3, 10, 10), 1.0, 1, 161, 236, 400.0),
            (dt.datetime(2025, 3, 3, 10), dt.datetime(2025, 3, 3, 10, 10), 1.0, 1, 161, 236, None),
        ],
        "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, trip_distance double, "
        "RatecodeID bigint, PULocationID int, DOLocationID int, fare_amount double",
    )
    flags = [r.is_outlier for r in models.score_fares(odd, fitted).collect()]
    assert flags == [True, False]


def test_absurd_trips_hardly_move_the_meter(spark):
    # Made-up trips: $3 a mile and $1 a minute, and one in ten with an absurd distance or fare.
    start = dt.datetime(2025, 3, 3)
    rows = []
    for i in range(2000):
        miles, minutes = 1.0 + i % 17, 5 + i % 23
        fare = 3.0 * miles + minutes
        if i % 20 == 0:
            miles = 50_000.0
        elif i % 20 == 10:
            fare = 9_000.0
        at = start + dt.timedelta(minutes=37 * i)
        rows.append((at, at + dt.timedelta(minutes=minutes), miles, 1, 1 + i % 3, 1 + i % 4, fare))
    trips = spark.createDataFrame(
        rows,
        "tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, trip_distance double, "
        "RatecodeID bigint, PULocationID int, DOLocationID int, fare_amount double",
    )
    scored = models.flag_fare_outliers(trips)
    absurd = F.col("trip_distance").eqNullSafe(50_000.0) | (F.col("fare_amount") == 9_000.0)
    assert scored.filter(absurd & ~F.col("is_outlier")).count() == 0
    assert scored.filter(~absurd).agg(F.max(F.abs("fare_residual"))).first()[0] < 0.5


def test_every_trip_keeps_its_row(spark, sf_dir):
    trips = lake.trips(spark, sf_dir)
    out = models.fare_outlier_model(spark, sf_dir)
    assert out.count() == trips.count()
    assert out.drop("expected_fare", "fare_residual", "outlier_score", "is_outlier").exceptAll(trips).count() == 0


def test_forecast_beats_flat_baseline_on_held_out_week(spark, sf_dir):
    row = models.backtest_forecast(lake.trips(spark, sf_dir)).first()
    assert row.profile_mae <= row.flat_mae


def test_forecast_covers_the_next_week(spark, sf_dir):
    out = models.zone_demand_forecast(spark, sf_dir)
    span = out.agg(F.min("forecast_hour"), F.max("forecast_hour")).first()
    assert span[0] == dt.datetime(2026, 1, 1)
    assert span[1] == dt.datetime(2026, 1, 7, 23)
    per_zone = out.groupBy("PULocationID").count().select(F.min("count"), F.max("count")).first()
    assert per_zone[0] == per_zone[1] == 168


def test_no_ordinary_trips_flags_nothing(spark, sf_dir):
    voids = lake.trips(spark, sf_dir).filter("fare_amount < 0")
    out = models.flag_fare_outliers(voids)
    assert out.count() == voids.count()
    assert out.filter("is_outlier OR expected_fare IS NOT NULL").count() == 0


def test_forecast_knows_zones_without_recent_trips(spark):
    key = "nyc/yellow_tripdata_2025-{:02}/part-00000.parquet"
    made = [(dt.datetime(2025, month, 5, 8), zone, key.format(month)) for month, zone in [(1, 7), (6, 8)]]
    trips = spark.createDataFrame(made, "tpep_pickup_datetime timestamp_ntz, PULocationID int, source_key string")
    sums = {r[0]: r[1] for r in models.hourly_demand_forecast(trips).groupBy("PULocationID").sum("expected_pickups").collect()}
    assert 0 < sums[7] < sums[8] < 1


def test_forecast_needs_trips(spark, sf_dir):
    import pytest

    with pytest.raises(ValueError):
        models.hourly_demand_forecast(lake.trips(spark, sf_dir).limit(0))
