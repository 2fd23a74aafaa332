"""Reports over loaded trip records.

Each report is a function of DataFrames (``trips``, and ``zones`` where it
needs names) plus a job of ``(spark, data_dir)`` that reads the source
tables. Aggregations run partial-then-final, so a hot pickup zone (one zone
holds about a tenth of all trips) costs one partial row per task, not one
task holding the zone's rows. Windows only ever run over already-aggregated
rows whose count is bounded by zones x days or zones x months.

``*_SQL`` constants state each exact result in SQL over the same tables
(views named after the tables); the tests compare the Spark job with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions import trips as tf
from tidewater.operators.joins import bounded_broadcast
from tidewater.sources import lake

# --------------------------------------------------------------------------
# Daily and hourly activity


def zone_day_stats(trips: DataFrame) -> DataFrame:
    """Trips, passengers, fares and distances per pickup date and pickup zone."""
    return trips.groupBy(
        tf.pickup_date().alias("pickup_date"), F.col("PULocationID")
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.coalesce(F.sum("passenger_count"), F.lit(0)).cast("bigint").alias("passengers"),
        F.sum("fare_amount").alias("fare_sum"),
        F.sum("total_amount").alias("total_sum"),
        F.avg("trip_distance").alias("avg_distance"),
    )


def daily_zone_trip_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_day_stats(lake.trips(spark, data_dir))


DAILY_ZONE_TRIP_STATS_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, PULocationID,
       count(*) AS trips,
       CAST(coalesce(sum(passenger_count), 0) AS BIGINT) AS passengers,
       sum(fare_amount) AS fare_sum, sum(total_amount) AS total_sum,
       avg(trip_distance) AS avg_distance
FROM taxi_trips GROUP BY 1, 2
"""


def _zone_names(zones: DataFrame, prefix: str, id_col: str) -> DataFrame:
    return zones.select(
        F.col("LocationID").alias(id_col),
        F.col("Borough").alias(f"{prefix}_borough"),
        F.col("Zone").alias(f"{prefix}_zone"),
    )


def borough_hour_demand(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips by normalized pickup borough and hour of day; null borough is a group."""
    dim = bounded_broadcast(
        zones.select(
            F.col("LocationID").alias("PULocationID"),
            tf.normalized_borough("Borough").alias("borough"),
        )
    )
    return (
        trips.select("PULocationID", F.hour(tf.PICKUP).alias("hour"))
        .join(dim, "PULocationID", "left")
        .groupBy("borough", "hour")
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def hourly_pickups_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    return borough_hour_demand(lake.trips(spark, data_dir), lake.zones(spark, data_dir))


HOURLY_PICKUPS_BY_BOROUGH_SQL = """
SELECT lower(trim(z.Borough)) AS borough, CAST(hour(t.tpep_pickup_datetime) AS INTEGER) AS hour,
       count(*) AS trips
FROM taxi_trips t LEFT JOIN taxi_zones z ON z.LocationID = t.PULocationID
GROUP BY 1, 2
"""


def payment_month_revenue(trips: DataFrame) -> DataFrame:
    return trips.groupBy(
        tf.month_of(tf.PICKUP).alias("pickup_month"), F.col("payment_type")
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("total_sum"),
        F.sum("tip_amount").alias("tip_sum"),
    )


def revenue_by_payment_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_month_revenue(lake.trips(spark, data_dir))


REVENUE_BY_PAYMENT_MONTH_SQL = """
SELECT strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, payment_type,
       count(*) AS trips, sum(total_amount) AS total_sum, sum(tip_amount) AS tip_sum
FROM taxi_trips GROUP BY 1, 2
"""

# --------------------------------------------------------------------------
# Zone pairs and rankings


def top_pairs_per_month(trips: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest (pickup, dropoff) zone pairs of each file month.

    Pairs are counted first (partial aggregation); the ranking window then
    sees at most zones^2 rows per month, a bound that does not grow with
    the number of trips.
    """
    pairs = trips.groupBy(
        tf.file_month().alias("file_month"), F.col("PULocationID"), F.col("DOLocationID")
    ).agg(F.count(F.lit(1)).alias("trips"))
    w = Window.partitionBy("file_month").orderBy(
        F.col("trips").desc(), F.col("PULocationID").asc(), F.col("DOLocationID").asc()
    )
    return (
        pairs.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("file_month", "rank", "PULocationID", "DOLocationID", "trips")
    )


def top_od_pairs_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_pairs_per_month(lake.trips(spark, data_dir))


TOP_OD_PAIRS_MONTHLY_SQL = """
SELECT file_month, CAST(rank AS INTEGER) AS rank, PULocationID, DOLocationID, trips FROM (
  SELECT file_month, PULocationID, DOLocationID, trips,
         row_number() OVER (PARTITION BY file_month
                            ORDER BY trips DESC, PULocationID, DOLocationID) AS rank
  FROM (SELECT regexp_extract(source_key, '(\\d{4}-\\d{2})', 1) AS file_month,
               PULocationID, DOLocationID, count(*) AS trips
        FROM taxi_trips GROUP BY 1, 2, 3)
) WHERE rank <= 10
"""


def zone_month_counts(trips: DataFrame) -> DataFrame:
    return trips.groupBy(tf.file_month().alias("file_month"), F.col("PULocationID")).agg(
        F.count(F.lit(1)).alias("trips")
    )


def zone_rank_in_month(trips: DataFrame) -> DataFrame:
    """Dense rank of pickup zones by trips within each file month."""
    w = Window.partitionBy("file_month").orderBy(F.col("trips").desc())
    return zone_month_counts(trips).withColumn("rank", F.dense_rank().over(w)).select(
        "file_month", "PULocationID", "trips", "rank"
    )


def zone_rank_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_rank_in_month(lake.trips(spark, data_dir))


ZONE_RANK_BY_MONTH_SQL = """
SELECT file_month, PULocationID, trips,
       CAST(dense_rank() OVER (PARTITION BY file_month ORDER BY trips DESC) AS INTEGER) AS rank
FROM (SELECT regexp_extract(source_key, '(\\d{4}-\\d{2})', 1) AS file_month, PULocationID,
             count(*) AS trips FROM taxi_trips GROUP BY 1, 2)
"""


def _month_index(month: F.Column) -> F.Column:
    return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int")


def zone_month_change(trips: DataFrame) -> DataFrame:
    """Trips per zone and file month against the calendar month before.

    The previous month is found with a one-month range frame over the
    zone's monthly counts, so a gap month gives 0 rather than an older
    month's count. The earliest file month of the whole table has no
    previous month, so its prev_trips and change are null; that month is a
    scalar subquery, not a cross join.
    """
    counts = zone_month_counts(trips).withColumn("_m", _month_index(F.col("file_month")))
    w = Window.partitionBy("PULocationID").orderBy("_m").rangeBetween(-1, -1)
    first_month = counts.select(F.min("file_month")).scalar()
    prev = F.when(
        F.col("file_month") == first_month, F.lit(None).cast("bigint")
    ).otherwise(F.coalesce(F.sum("trips").over(w), F.lit(0)).cast("bigint"))
    return (
        counts.withColumn("prev_trips", prev)
        .withColumn("change", F.col("trips") - F.col("prev_trips"))
        .select("PULocationID", "file_month", "trips", "prev_trips", "change")
    )


def zone_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_month_change(lake.trips(spark, data_dir))


ZONE_MONTH_OVER_MONTH_SQL = """
WITH c AS (
  SELECT PULocationID, regexp_extract(source_key, '(\\d{4}-\\d{2})', 1) AS file_month,
         count(*) AS trips
  FROM taxi_trips GROUP BY 1, 2
), p AS (
  SELECT c.*, CASE WHEN c.file_month = (SELECT min(file_month) FROM c) THEN NULL
              ELSE coalesce((SELECT q.trips FROM c q WHERE q.PULocationID = c.PULocationID
                             AND q.file_month = strftime(CAST(c.file_month || '-01' AS DATE)
                                                         - INTERVAL 1 MONTH, '%Y-%m')), 0)
              END AS prev_trips
  FROM c
)
SELECT PULocationID, file_month, trips, CAST(prev_trips AS BIGINT) AS prev_trips,
       CAST(trips - prev_trips AS BIGINT) AS change FROM p
"""


def rolling_week_zone_trips(trips: DataFrame) -> DataFrame:
    """Per zone and pickup date: that day's trips and the trailing seven-day sum."""
    daily = trips.groupBy(F.col("PULocationID"), tf.pickup_date().alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips")
    )
    w = (
        Window.partitionBy("PULocationID")
        .orderBy(F.unix_date(F.col("pickup_date")))
        .rangeBetween(-6, 0)
    )
    return daily.withColumn("trips_7d", F.sum("trips").over(w).cast("bigint"))


def rolling_7day_zone_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling_week_zone_trips(lake.trips(spark, data_dir))


ROLLING_7DAY_ZONE_TRIPS_SQL = """
WITH d AS (SELECT PULocationID, CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trips
           FROM taxi_trips GROUP BY 1, 2)
SELECT a.PULocationID, a.pickup_date, a.trips,
       CAST((SELECT sum(b.trips) FROM d b WHERE b.PULocationID = a.PULocationID
             AND b.pickup_date BETWEEN a.pickup_date - INTERVAL 6 DAY AND a.pickup_date) AS BIGINT)
         AS trips_7d
FROM d a
"""


def borough_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips between normalized pickup and dropoff boroughs per file month."""
    dim = zones.select(F.col("LocationID"), tf.normalized_borough("Borough").alias("b"))
    dim = bounded_broadcast(dim)
    pu = dim.select(F.col("LocationID").alias("PULocationID"), F.col("b").alias("from_borough"))
    do = dim.select(F.col("LocationID").alias("DOLocationID"), F.col("b").alias("to_borough"))
    return (
        trips.select(tf.file_month().alias("file_month"), "PULocationID", "DOLocationID")
        .join(pu, "PULocationID", "left")
        .join(do, "DOLocationID", "left")
        .groupBy("file_month", "from_borough", "to_borough")
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def zone_pair_borough_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return borough_flows(lake.trips(spark, data_dir), lake.zones(spark, data_dir))


ZONE_PAIR_BOROUGH_FLOWS_SQL = """
SELECT regexp_extract(t.source_key, '(\\d{4}-\\d{2})', 1) AS file_month,
       lower(trim(p.Borough)) AS from_borough, lower(trim(d.Borough)) AS to_borough,
       count(*) AS trips
FROM taxi_trips t
LEFT JOIN taxi_zones p ON p.LocationID = t.PULocationID
LEFT JOIN taxi_zones d ON d.LocationID = t.DOLocationID
GROUP BY 1, 2, 3
"""

# --------------------------------------------------------------------------
# Monthly summaries


def airport_month_summary(trips: DataFrame) -> DataFrame:
    return (
        trips.filter(tf.is_airport_trip())
        .groupBy(tf.file_month().alias("file_month"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.avg("fare_amount").alias("avg_fare"),
            F.avg(tf.duration_seconds()).alias("avg_duration_s"),
        )
    )


def airport_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return airport_month_summary(lake.trips(spark, data_dir))


AIRPORT_TRIP_SUMMARY_SQL = """
SELECT regexp_extract(source_key, '(\\d{4}-\\d{2})', 1) AS file_month, count(*) AS trips,
       avg(fare_amount) AS avg_fare,
       avg(date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime)) AS avg_duration_s
FROM taxi_trips WHERE Airport_fee > 0 OR RatecodeID = 2 GROUP BY 1
"""


def card_tip_rate(trips: DataFrame) -> DataFrame:
    return (
        trips.filter((F.col("payment_type") == 1) & (F.col("fare_amount") > 0))
        .groupBy("PULocationID")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.sum("tip_amount").alias("tip_sum"),
            F.sum("fare_amount").alias("fare_sum"),
        )
        .withColumn("tip_rate", F.col("tip_sum") / F.col("fare_sum"))
    )


def tip_rate_by_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return card_tip_rate(lake.trips(spark, data_dir))


TIP_RATE_BY_PICKUP_ZONE_SQL = """
SELECT PULocationID, count(*) AS trips, sum(tip_amount) AS tip_sum, sum(fare_amount) AS fare_sum,
       sum(tip_amount) / sum(fare_amount) AS tip_rate
FROM taxi_trips WHERE payment_type = 1 AND fare_amount > 0 GROUP BY 1
"""


def duration_stats(trips: DataFrame) -> DataFrame:
    d = tf.duration_seconds()
    return trips.groupBy(tf.file_month().alias("file_month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.min(d).alias("min_duration_s"),
        F.max(d).alias("max_duration_s"),
        F.avg(d).alias("avg_duration_s"),
        F.count_if(d < 0).alias("n_negative"),
    )


def trip_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return duration_stats(lake.trips(spark, data_dir))


TRIP_DURATION_STATS_SQL = """
WITH t AS (SELECT regexp_extract(source_key, '(\\d{4}-\\d{2})', 1) AS file_month,
                  date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime) AS d
           FROM taxi_trips)
SELECT file_month, count(*) AS trips, CAST(min(d) AS BIGINT) AS min_duration_s,
       CAST(max(d) AS BIGINT) AS max_duration_s, avg(d) AS avg_duration_s,
       count(*) FILTER (WHERE d < 0) AS n_negative
FROM t GROUP BY 1
"""


def vendor_month(trips: DataFrame) -> DataFrame:
    return trips.groupBy(F.col("VendorID"), tf.file_month().alias("file_month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("total_sum"),
        F.count_if(F.col("store_and_fwd_flag") == "Y").alias("store_forward"),
    )


def vendor_month_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return vendor_month(lake.trips(spark, data_dir))


VENDOR_MONTH_SUMMARY_SQL = """
SELECT VendorID, regexp_extract(source_key, '(\\d{4}-\\d{2})', 1) AS file_month, count(*) AS trips,
       sum(total_amount) AS total_sum,
       count(*) FILTER (WHERE store_and_fwd_flag = 'Y') AS store_forward
FROM taxi_trips GROUP BY 1, 2
"""


def congestion_fee_by_day(trips: DataFrame) -> DataFrame:
    return (
        trips.filter(F.col("cbd_congestion_fee") != 0)
        .groupBy(tf.pickup_date().alias("pickup_date"))
        .agg(
            F.count(F.lit(1)).alias("charged_trips"),
            F.sum("cbd_congestion_fee").alias("fee_sum"),
        )
    )


def congestion_fee_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return congestion_fee_by_day(lake.trips(spark, data_dir))


CONGESTION_FEE_DAILY_SQL = """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS charged_trips,
       sum(cbd_congestion_fee) AS fee_sum
FROM taxi_trips WHERE cbd_congestion_fee <> 0 GROUP BY 1
"""


def month_kpis(trips: DataFrame) -> DataFrame:
    n = F.count(F.lit(1))
    return trips.groupBy(tf.file_month().alias("file_month")).agg(
        n.alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.avg("fare_amount").alias("avg_fare"),
        F.avg("trip_distance").alias("avg_distance"),
        (F.count_if(F.col("payment_type") == 1) / n).alias("card_share"),
        (F.count_if(F.col("passenger_count").isNull()) / n).alias("null_block_share"),
    )


def monthly_kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return month_kpis(lake.trips(spark, data_dir))


MONTHLY_KPI_REPORT_SQL = """
SELECT regexp_extract(source_key, '(\\d{4}-\\d{2})', 1) AS file_month, count(*) AS trips,
       sum(total_amount) AS revenue, avg(fare_amount) AS avg_fare,
       avg(trip_distance) AS avg_distance,
       (count(*) FILTER (WHERE payment_type = 1)) / count(*) AS card_share,
       (count(*) FILTER (WHERE passenger_count IS NULL)) / count(*) AS null_block_share
FROM taxi_trips GROUP BY 1
"""


def distance_histogram(trips: DataFrame) -> DataFrame:
    return trips.groupBy(
        tf.file_month().alias("file_month"), tf.distance_bin().alias("bin")
    ).agg(F.count(F.lit(1)).alias("trips"))


def trip_distance_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return distance_histogram(lake.trips(spark, data_dir))


TRIP_DISTANCE_HISTOGRAM_SQL = """
SELECT regexp_extract(source_key, '(\\d{4}-\\d{2})', 1) AS file_month,
       CASE WHEN trip_distance IS NULL OR isnan(trip_distance) OR trip_distance < 0 THEN 'invalid'
            WHEN trip_distance = 0 THEN '0'
            WHEN trip_distance <= 1 THEN '(0,1]'
            WHEN trip_distance <= 2 THEN '(1,2]'
            WHEN trip_distance <= 5 THEN '(2,5]'
            WHEN trip_distance <= 10 THEN '(5,10]'
            WHEN trip_distance <= 30 THEN '(10,30]'
            WHEN trip_distance <= 100 THEN '(30,100]'
            ELSE '>100' END AS bin,
       count(*) AS trips
FROM taxi_trips GROUP BY 1, 2
"""


def late_rows(trips: DataFrame) -> DataFrame:
    """Rows filed under one month with a pickup in another, per month pair."""
    fm = tf.file_month()
    start = tf.month_start(fm)
    early_days = F.greatest(F.timestamp_diff("DAY", F.col(tf.PICKUP), start), F.lit(0))
    return (
        trips.select(
            fm.alias("file_month"),
            tf.month_of(tf.PICKUP).alias("pickup_month"),
            early_days.alias("days_early"),
        )
        .filter(F.col("file_month") != F.col("pickup_month"))
        .groupBy("file_month", "pickup_month")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.max("days_early").cast("bigint").alias("max_days_early"),
        )
    )


def late_trip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_rows(lake.trips(spark, data_dir))


LATE_TRIP_ROWS_SQL = """
WITH t AS (
  SELECT regexp_extract(source_key, '(\\d{4}-\\d{2})', 1) AS file_month,
         strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, tpep_pickup_datetime AS p
  FROM taxi_trips
)
SELECT file_month, pickup_month, count(*) AS n_rows,
       CAST(max(greatest(floor((epoch(CAST(file_month || '-01' AS TIMESTAMP)) - epoch(p)) / 86400), 0))
            AS BIGINT) AS max_days_early
FROM t WHERE file_month <> pickup_month GROUP BY 1, 2
"""


def amount_mismatch(trips: DataFrame) -> DataFrame:
    diff = F.col("total_amount") - tf.charges_sum()
    return (
        trips.select(tf.file_month().alias("file_month"), diff.alias("diff"))
        .filter(F.abs(F.col("diff")) > 0.005)
        .groupBy("file_month")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("diff").alias("sum_diff"))
    )


def total_amount_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return amount_mismatch(lake.trips(spark, data_dir))


TOTAL_AMOUNT_MISMATCH_SQL = """
WITH t AS (
  SELECT regexp_extract(source_key, '(\\d{4}-\\d{2})', 1) AS file_month,
         total_amount - (coalesce(fare_amount, 0) + coalesce(extra, 0) + coalesce(mta_tax, 0)
           + coalesce(tip_amount, 0) + coalesce(tolls_amount, 0)
           + coalesce(improvement_surcharge, 0) + coalesce(congestion_surcharge, 0)
           + coalesce(Airport_fee, 0) + coalesce(cbd_congestion_fee, 0)) AS diff
  FROM taxi_trips
)
SELECT file_month, count(*) AS n_rows, sum(diff) AS sum_diff FROM t
WHERE abs(diff) > 0.005 GROUP BY 1
"""

# --------------------------------------------------------------------------
# Per-file profiles


def _repeats_together(trips: DataFrame) -> DataFrame:
    """The trips dealt by all columns, so that exact repeats are in one task.

    Nearly all rows differ. Grouped before they are dealt, they would fill the memory of the
    tasks that read them, and hardly become fewer.
    """
    return trips.repartition(*trips.columns)


def file_profile(trips: DataFrame) -> DataFrame:
    """Rows, distinct rows and pickup range per source file.

    Exact repeats are found by one aggregation over all columns (hash
    partitioned on the whole row, so a hot file spreads over all tasks);
    the per-file totals are then summed from those groups.
    """
    cols = trips.columns
    per_row = _repeats_together(trips).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.groupBy("source_key").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.min(tf.PICKUP).alias("min_pickup"),
        F.max(tf.PICKUP).alias("max_pickup"),
    )


def trips_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return file_profile(lake.trips(spark, data_dir))


TRIPS_PER_FILE_SQL = """
SELECT source_key, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows,
       min(tpep_pickup_datetime) AS min_pickup, max(tpep_pickup_datetime) AS max_pickup
FROM (SELECT *, count(*) AS n FROM taxi_trips GROUP BY ALL) GROUP BY source_key
"""


def null_profile(trips: DataFrame, key: str = "source_key") -> DataFrame:
    """Null count per file and column, from one aggregation and an unpivot."""
    cols = [c for c in trips.columns if c != key]
    aggs = [F.count(F.lit(1)).alias("row_count")] + [
        F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(cols)
    ]
    wide = trips.groupBy(key).agg(*aggs)
    pairs = ", ".join(
        f"'{c.replace(chr(39), chr(39) * 2)}', `_null_{i}`" for i, c in enumerate(cols)
    )
    return wide.selectExpr(
        f"`{key}`", f"stack({len(cols)}, {pairs}) AS (column_name, null_count)", "row_count"
    ).select(key, "column_name", "null_count", "row_count")


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_profile(lake.trips(spark, data_dir))


def _null_profile_sql() -> str:
    parts = [
        f"SELECT source_key, '{c}' AS column_name, count(*) FILTER (WHERE \"{c}\" IS NULL) "
        f"AS null_count, count(*) AS row_count FROM taxi_trips GROUP BY 1"
        for c, _ in tf.TRIP_COLUMNS
    ]
    return "\nUNION ALL\n".join(parts)


COLUMN_NULL_PROFILE_SQL = _null_profile_sql()


def distinct_trips(trips: DataFrame) -> DataFrame:
    """Exact repeats removed; every column compared, nulls equal to nulls."""
    return _repeats_together(trips).distinct()


def dedupe_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_trips(lake.trips(spark, data_dir))


DEDUPE_TRIPS_SQL = "SELECT DISTINCT * FROM taxi_trips"

# --------------------------------------------------------------------------
# Zones


def enrich_with_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Every trip with its pickup and dropoff borough and zone names, unchanged."""
    dim = bounded_broadcast(zones.select("LocationID", "Borough", "Zone"))
    pu = _zone_names(dim, "pu", "PULocationID")
    do = _zone_names(dim, "do", "DOLocationID")
    cols = trips.columns
    return (
        trips.join(pu, "PULocationID", "left")
        .join(do, "DOLocationID", "left")
        .select(*cols, "pu_borough", "pu_zone", "do_borough", "do_zone")
    )


def trip_zone_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_with_zones(lake.trips(spark, data_dir), lake.zones(spark, data_dir))


TRIP_ZONE_ENRICHMENT_SQL = """
SELECT t.*, p.Borough AS pu_borough, p.Zone AS pu_zone, d.Borough AS do_borough, d.Zone AS do_zone
FROM taxi_trips t
LEFT JOIN taxi_zones p ON p.LocationID = t.PULocationID
LEFT JOIN taxi_zones d ON d.LocationID = t.DOLocationID
"""


def clean_zones(zones: DataFrame) -> DataFrame:
    return zones.select(
        F.col("LocationID"),
        tf.collapse_spaces("Borough").alias("borough"),
        tf.collapse_spaces("Zone").alias("zone"),
        F.col("service_zone"),
        F.col("LocationID").isin(*tf.UNKNOWN_ZONES).alias("is_unknown"),
    )


# --------------------------------------------------------------------------
# Trips under way


def most_trips_at_once(trips: DataFrame) -> DataFrame:
    """Per clock hour, the largest number of trips in progress at any one moment.

    A trip lasts from its pickup to just before its dropoff. Pickups count 1 and dropoffs -1,
    summed per moment first. The running total over all time is taken over one row per clock
    hour, and then within each hour, so no task sees more than an hour's distinct moments.
    """
    both = [F.struct(F.col(at).alias("at"), F.lit(n).alias("n")) for at, n in ((tf.PICKUP, 1), (tf.DROPOFF, -1))]
    change = F.explode(F.array(*both))
    moments = trips.filter(F.col(tf.DROPOFF) > F.col(tf.PICKUP)).select(change.alias("change")).groupBy("change.at").agg(
        F.sum("change.n").alias("n")
    )
    moments = moments.withColumn("hour", tf.hour_floor("at"))
    in_order = Window.orderBy("hour")
    hours = (
        moments.groupBy("hour")
        .agg(F.sum("n").alias("net"), F.min("at").alias("first"))
        .withColumn("after", F.sum("net").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("before", F.col("after") - F.col("net"))
        .withColumn("next", F.lead("hour").over(in_order))
    )
    within = Window.partitionBy("hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    running = moments.withColumn("running", F.sum("n").over(within)).groupBy("hour").agg(F.max("running").alias("highest"))
    # Trips from the hour before count unless they end at the very start of this one.
    carried = F.when(F.col("first") > F.col("hour"), F.col("before")).otherwise(0)
    busy = hours.join(running, "hour").select("hour", F.greatest(F.col("before") + F.col("highest"), carried).alias("peak_trips"))
    one = F.expr("INTERVAL 1 HOUR")
    quiet = hours.filter((F.col("after") > 0) & (F.col("next") > F.col("hour") + one)).select(
        F.explode(F.sequence(F.col("hour") + one, F.col("next") - one, one)).alias("hour"), F.col("after").alias("peak_trips")
    )
    return busy.filter("peak_trips > 0").union(quiet)


def peak_trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    return most_trips_at_once(lake.trips(spark, data_dir))


# The number is largest just after a pickup or at the start of an hour.
PEAK_TRIPS_IN_PROGRESS_SQL = """
WITH t AS (
  SELECT tpep_pickup_datetime AS b, tpep_dropoff_datetime AS e FROM taxi_trips
  WHERE tpep_dropoff_datetime > tpep_pickup_datetime
), m AS (
  SELECT b AS moment FROM t
  UNION SELECT unnest(generate_series(date_trunc('hour', b) + INTERVAL 1 HOUR, e - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) FROM t
), n AS (SELECT moment, count(*) AS n FROM m JOIN t ON b <= moment AND moment < e GROUP BY 1)
SELECT date_trunc('hour', moment) AS hour, max(n) AS peak_trips FROM n GROUP BY 1
"""
