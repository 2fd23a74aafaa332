"""Models over loaded trips: expected fares with outlier flags, and a demand forecast.

Both train in a few distributed passes:

- the fare model is a linear regression on all trips with a positive fare,
  solved by the normal equations (``solver="normal"``), i.e. one aggregation
  of X'X a fit. Trips far off the last fit weigh less in the next, so absurd
  distances and fares hardly count, without limits that rule trips out.
  Zones enter through per-zone rates learned by a group-by (no 265-wide
  one-hot vectors); each rate code then charges a multiple of that fare or
  a flat one, learned from medians over all its trips;
- the forecast is a seasonal profile: mean pickups per zone and hour of
  week over all loaded weeks, recent ones weighing more, hours without
  trips counting as zero.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, replace

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import trips as tf
from tidewater.operators.joins import bounded_broadcast
from tidewater.session import ensure_checkpoint_dir
from tidewater.sources import lake

FARE_FEATURES = ["trip_distance", "duration_min", "pu_rate", "do_rate", "hour_sin", "hour_cos", "weekend"]


# Fits of the meter after the first, each weighing trips by their distance from the last.
REFITS = 4


def _charged(trips: DataFrame) -> DataFrame:
    """Trips to learn from: a positive fare, and a distance and a duration of any size."""
    known = [F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")) for c in ("fare_amount", "trip_distance", "duration_min")]
    return trips.filter(known[0] & known[1] & known[2] & (F.col("fare_amount") > 0))


def _with_basic_features(trips: DataFrame) -> DataFrame:
    hour = F.hour(tf.PICKUP).cast("double")
    angle = hour * F.lit(2.0 * 3.141592653589793 / 24.0)
    return trips.withColumns(
        {
            "duration_min": tf.duration_seconds() / F.lit(60.0),
            "hour_sin": F.sin(angle),
            "hour_cos": F.cos(angle),
            "weekend": F.dayofweek(tf.PICKUP).isin(1, 7).cast("double"),
        }
    )


@dataclass(frozen=True)
class FareModel:
    """A meter learned from all charged trips, and how each rate code charges."""

    meter: LinearRegressionModel
    pickup_rates: DataFrame
    dropoff_rates: DataFrame
    overall_rate: float
    rate_codes: DataFrame

    def with_rates(self, trips: DataFrame) -> DataFrame:
        """``trips`` plus the fares per mile of their zones, or of all trips where a zone has none."""
        featured = trips.join(
            bounded_broadcast(self.pickup_rates.withColumnRenamed("_zone", "PULocationID")), "PULocationID", "left"
        ).join(bounded_broadcast(self.dropoff_rates.withColumnRenamed("_zone", "DOLocationID")), "DOLocationID", "left")
        overall = F.lit(self.overall_rate)
        return featured.withColumns({c: F.coalesce(c, overall) for c in ("pu_rate", "do_rate")})

    def metered(self, trips: DataFrame) -> DataFrame:
        """``trips`` with basic features, plus ``metered``: the fare by the meter."""
        assembler = VectorAssembler(inputCols=FARE_FEATURES, outputCol="features", handleInvalid="keep")
        scored = self.meter.transform(assembler.transform(self.with_rates(trips)))
        return scored.withColumnRenamed("prediction", "metered").drop("features")


def _zone_totals(train: DataFrame, col: str) -> DataFrame:
    """Fares and miles by zone; computed once, since every later pass joins their ratio."""
    return train.groupBy(F.col(col).alias("_zone")).agg(
        F.sum(F.col("fare_amount") * F.col("size_weight")).alias("fares"), F.sum(F.col("trip_distance") * F.col("size_weight")).alias("miles")
    ).checkpoint()


def _with_size_weights(trips: DataFrame) -> DataFrame:
    """``trips`` plus ``size_weight``: near 1 for usual sizes, and so small for absurd ones that they can't sway a sum."""
    sizes = ["fare_amount", "trip_distance", "duration_min"]
    middles = trips.agg(*[F.percentile_approx(F.abs(c), 0.5, 10_000).alias(c) for c in sizes]).first()
    excess = sum((F.pow(F.col(c) / F.lit(10.0 * (middles[c] or 1.0)), 2) for c in sizes), F.lit(1.0))
    return trips.withColumn("size_weight", 1 / excess)


def _fit_meter(featured: DataFrame) -> LinearRegressionModel:
    """Reweighted least squares: after each fit, a trip weighs less the further its fare is from it."""
    assembler = VectorAssembler(inputCols=FARE_FEATURES, outputCol="features", handleInvalid="skip")
    rows = assembler.transform(featured).select("features", "fare_amount", "size_weight").checkpoint()
    line = LinearRegression(featuresCol="features", labelCol="fare_amount", weightCol="weight", solver="normal", regParam=0.0)
    meter = line.fit(rows.withColumn("weight", F.col("size_weight")))
    for _ in range(REFITS):
        off = F.abs(F.col("fare_amount") - F.col("prediction"))
        fitted = meter.transform(rows)
        middle = fitted.agg(F.percentile_approx(off, 0.5, 10_000)).first()[0]
        # Not below a cent, so that fares that fit exactly don't outweigh all others.
        near = 1 / (1 + F.pow(off / F.lit(max(3 * 1.4826 * middle, 0.01)), 2))
        meter = line.fit(fitted.withColumn("weight", F.col("size_weight") * near).drop("prediction"))
    return meter


def _rate_code() -> Column:
    return F.coalesce("RatecodeID", F.lit(-1)).alias("_code")


def _rate_codes(metered: DataFrame) -> DataFrame:
    """``_code, flat, multiple, spread``: how each rate code charges, from the medians of its trips.

    A code charges either a flat fare or a multiple of the metered one, whichever is closer
    to its trips; ``flat`` is null in the second case. ``spread`` is the median distance
    from it. Voids and trips without a metered fare say nothing about either.
    """
    fares = metered.filter("fare_amount > 0 AND metered > 0 AND NOT isnan(metered)").select(_rate_code(), "fare_amount", "metered")

    def median(value: Column) -> Column:
        return F.percentile_approx(value, 0.5, 10_000)

    fare, by_meter = F.col("fare_amount"), F.col("metered")
    middles = fares.groupBy("_code").agg(median(fare).alias("flat"), median(fare / by_meter).alias("multiple")).checkpoint()
    spreads = fares.join(bounded_broadcast(middles), "_code").groupBy("_code").agg(
        F.first("flat").alias("flat"),
        F.first("multiple").alias("multiple"),
        median(F.abs(fare - F.col("flat"))).alias("off_flat"),
        median(F.abs(fare - F.col("multiple") * by_meter)).alias("off_meter"),
    )
    return spreads.select(
        "_code",
        F.when(F.col("off_flat") < F.col("off_meter"), F.col("flat")).alias("flat"),
        "multiple",
        F.least("off_flat", "off_meter").alias("spread"),
    ).checkpoint()


def fit_fare_model(trips: DataFrame) -> FareModel:
    """Learn the meter from all trips with a positive fare, then how each rate code charges."""
    ensure_checkpoint_dir(trips.sparkSession)
    base = _with_basic_features(trips)
    train = _with_size_weights(_charged(base))
    pickups, dropoffs = _zone_totals(train, "PULocationID"), _zone_totals(train, "DOLocationID")
    overall = pickups.agg(F.when(F.sum("miles") > 0, F.sum("fares") / F.sum("miles"))).first()[0] or 0.0
    rate = F.when(F.col("miles") > 0, F.col("fares") / F.col("miles"))
    pu, do = pickups.select("_zone", rate.alias("pu_rate")), dropoffs.select("_zone", rate.alias("do_rate"))
    fitted = FareModel(None, pu, do, overall, None)
    fitted = replace(fitted, meter=_fit_meter(fitted.with_rates(train)))
    return replace(fitted, rate_codes=_rate_codes(fitted.metered(base)))


def flag_fare_outliers(trips: DataFrame, threshold: float = 8.0) -> DataFrame:
    """Every trip with its expected fare, residual, score and an outlier flag.

    The score is the absolute residual over its tolerance: ``threshold``
    robust standard deviations of the rate code's residuals (1.4826 x their
    median absolute value), but never less than $2 plus a quarter of the
    expected fare, so rounding in near-exact fares is not flagged. A trip is
    flagged when its score exceeds 1. Trips the model cannot describe
    (missing distance or times) keep null expectations and are not flagged.
    """
    if _charged(_with_basic_features(trips)).isEmpty():
        # Nothing to learn from: every trip keeps a null expectation.
        return trips.select(
            *trips.columns,
            F.lit(None).cast("double").alias("expected_fare"),
            F.lit(None).cast("double").alias("fare_residual"),
            F.lit(None).cast("double").alias("outlier_score"),
            F.lit(False).alias("is_outlier"),
        )
    return score_fares(trips, fit_fare_model(trips), threshold)


def score_fares(trips: DataFrame, fitted: FareModel, threshold: float = 8.0) -> DataFrame:
    """Expected fare, residual, score and flag for ``trips`` under a fitted fare model.

    A rate code that the model has not seen is charged by the meter.
    """
    cols = trips.columns
    scored = fitted.metered(_with_basic_features(trips)).withColumn("_code", _rate_code())
    scored = scored.join(bounded_broadcast(fitted.rate_codes), "_code", "left")
    charged = F.coalesce("flat", F.coalesce("multiple", F.lit(1.0)) * F.col("metered"))
    expected = F.when(F.col("trip_distance").isNotNull() & F.col("duration_min").isNotNull(), charged)
    tolerance = F.greatest(
        F.lit(threshold * 1.4826) * F.coalesce("spread", F.lit(0.0)), F.lit(2.0) + F.lit(0.25) * F.abs(F.col("expected_fare"))
    )
    return (
        scored.withColumn("expected_fare", expected)
        .withColumn("fare_residual", F.col("fare_amount") - F.col("expected_fare"))
        .withColumn("outlier_score", F.abs(F.col("fare_residual")) / tolerance)
        .withColumn("is_outlier", F.coalesce(F.col("outlier_score") > 1, F.lit(False)))
        .select(*cols, "expected_fare", "fare_residual", "outlier_score", "is_outlier")
    )


def fare_outlier_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return flag_fare_outliers(lake.trips(spark, data_dir))


# --------------------------------------------------------------------------
# Demand forecast

# A week this many weeks back weighs half as much as the latest.
HALF_LIFE_WEEKS = 4.0


def _hour_of_week(ts) -> F.Column:
    """0..167, Monday 00:00 = 0."""
    return ((F.dayofweek(ts) + F.lit(5)) % F.lit(7)) * F.lit(24) + F.hour(ts)


def _month_start(month: str) -> _dt.datetime:
    return _dt.datetime.strptime(month, "%Y-%m")


def loaded_span(trips: DataFrame) -> tuple[_dt.datetime, _dt.datetime]:
    """The start of the first file month and the end of the last; a forecast week starts there."""
    months = trips.select(F.nullif(tf.file_month(), F.lit("")).alias("month")).agg(F.min("month"), F.max("month")).first()
    if not months[0]:
        raise ValueError("no trips with a file month to forecast from")
    return _month_start(months[0]), (_month_start(months[1]) + _dt.timedelta(days=32)).replace(day=1)


def hourly_demand_forecast(trips: DataFrame, anchor: _dt.datetime | None = None) -> DataFrame:
    """Expected pickups per zone for each hour of the week starting at ``anchor``.

    Learns from every pickup before the anchor; a week's weight halves every
    HALF_LIFE_WEEKS. A zone's forecast for an hour is its mean weekly pickups
    times the share of all pickups that fall in that hour of the week: the
    weekly shape is pooled over zones, so sparse zones borrow it instead of
    echoing their own noise. Both parts are group-bys; the 168-hour shape is
    a bounded broadcast. Every zone with a pickup before the anchor is included.
    """
    first, end = loaded_span(trips)
    anchor = anchor or end
    weeks = max(1, -(-(anchor - first).days // 7))
    all_weights = sum(0.5 ** (week / HALF_LIFE_WEEKS) for week in range(weeks))
    age = F.timestamp_diff("WEEK", F.col(tf.PICKUP), tf.wall_clock(anchor))
    history = trips.filter(F.col(tf.PICKUP) < tf.wall_clock(anchor)).select(
        "PULocationID", _hour_of_week(F.col(tf.PICKUP)).alias("how"), F.pow(F.lit(0.5), age / HALF_LIFE_WEEKS).alias("weight")
    )
    total = history.select(F.sum("weight")).scalar()
    shape = F.broadcast(history.groupBy("how").agg((F.sum("weight") / total).alias("share")))
    weekly = history.groupBy("PULocationID").agg((F.sum("weight") / F.lit(all_weights)).alias("per_week"))
    anchor_how = (anchor.weekday() * 24) + anchor.hour
    slots = weekly.select("PULocationID", "per_week", F.explode(F.sequence(F.lit(0), F.lit(167))).alias("how"))
    offset = (F.col("how") - F.lit(anchor_how) + F.lit(168)) % F.lit(168)
    return slots.join(shape, "how", "left").select(
        "PULocationID",
        F.timestamp_add("HOUR", offset, tf.wall_clock(anchor)).alias("forecast_hour"),
        (F.col("per_week") * F.coalesce(F.col("share"), F.lit(0.0))).alias("expected_pickups"),
    )


def backtest_forecast(trips: DataFrame) -> DataFrame:
    """Forecast the last whole week before the anchor from the weeks before it.

    One row: mean absolute error of the profile forecast and of a flat
    baseline (each zone's mean hourly pickups), over every zone and hour of
    the held-out week, hours without trips counting as zero.
    """
    _, anchor = loaded_span(trips)
    held_start = anchor - _dt.timedelta(weeks=1)
    forecast = hourly_demand_forecast(trips, held_start)
    actual = (
        trips.filter(
            (F.col(tf.PICKUP) >= tf.wall_clock(held_start))
            & (F.col(tf.PICKUP) < tf.wall_clock(anchor))
        )
        .groupBy("PULocationID", tf.hour_floor(tf.PICKUP).alias("forecast_hour"))
        .agg(F.count(F.lit(1)).cast("double").alias("actual"))
    )
    flat = forecast.groupBy("PULocationID").agg((F.sum("expected_pickups") / F.lit(168.0)).alias("flat"))
    joined = forecast.join(actual, ["PULocationID", "forecast_hour"], "full_outer").join(
        flat, "PULocationID", "left"
    )
    e = F.coalesce("expected_pickups", F.lit(0.0))
    a = F.coalesce("actual", F.lit(0.0))
    f = F.coalesce("flat", F.lit(0.0))
    # Zone-hours with neither forecast nor trips count as exact zeros for both.
    zones = joined.select("PULocationID").distinct().count()
    slots = float(zones * 168)
    return joined.agg(
        (F.sum(F.abs(e - a)) / F.lit(slots)).alias("profile_mae"),
        (F.sum(F.abs(f - a)) / F.lit(slots)).alias("flat_mae"),
    )


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_demand_forecast(lake.trips(spark, data_dir))
