"""Column expressions over trip records.

All are built-in Spark expressions, so they stay inside whole-stage codegen
and need no Python at run time.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

# The 20 columns of a monthly trip file, in file order, with their Spark types.
TRIP_COLUMNS: list[tuple[str, str]] = [
    ("VendorID", "int"),
    ("tpep_pickup_datetime", "timestamp_ntz"),
    ("tpep_dropoff_datetime", "timestamp_ntz"),
    ("passenger_count", "bigint"),
    ("trip_distance", "double"),
    ("RatecodeID", "bigint"),
    ("store_and_fwd_flag", "string"),
    ("PULocationID", "int"),
    ("DOLocationID", "int"),
    ("payment_type", "bigint"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("improvement_surcharge", "double"),
    ("total_amount", "double"),
    ("congestion_surcharge", "double"),
    ("Airport_fee", "double"),
    ("cbd_congestion_fee", "double"),
]

# The charges that make up total_amount.
CHARGE_COLUMNS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "Airport_fee",
    "cbd_congestion_fee",
]

# Zone ids 264 and 265 stand for an unknown location; valid ids are 1-265.
UNKNOWN_ZONES = (264, 265)
MIN_ZONE, MAX_ZONE = 1, 265


def file_month(key: str | Column = "source_key") -> Column:
    """The 'YYYY-MM' a trip file was filed under, taken from its object key."""
    col = F.col(key) if isinstance(key, str) else key
    return F.regexp_extract(col, r"(\d{4}-\d{2})", 1)


def month_of(ts: str | Column) -> Column:
    """A wall-clock timestamp (or date) as 'YYYY-MM'.

    Built from year() and month(), which read the wall clock as stored;
    ``date_format`` would pass through the session time zone.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.format_string("%04d-%02d", F.year(col), F.month(col))


def pickup_date() -> Column:
    return F.to_date(F.col(PICKUP))


def duration_seconds() -> Column:
    """Dropoff minus pickup in whole seconds; negative when misordered."""
    return F.timestamp_diff("SECOND", F.col(PICKUP), F.col(DROPOFF))


def wall_clock(value: _dt.datetime) -> Column:
    """A timestamp_ntz literal for a naive datetime, independent of any time zone.

    Built from text: a datetime literal would be read in the Python
    process's zone and shifted into the session's when cast.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def utc_wall_clock(instant: str | Column) -> Column:
    """An instant (timestamp) as its UTC wall-clock time (timestamp_ntz), whatever the session zone."""
    col = F.col(instant) if isinstance(instant, str) else instant
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(col), epoch)


def hour_floor(ts: str | Column) -> Column:
    """A timestamp_ntz truncated to its hour, staying timestamp_ntz."""
    col = F.col(ts) if isinstance(ts, str) else ts
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", epoch, col)
    # pmod rounds down on both sides of 1970, where a plain difference would truncate.
    floored = micros - F.pmod(micros, F.lit(3_600_000_000))
    return F.timestamp_add("MICROSECOND", floored, epoch)


WHITE_SPACE = " \t\n\r\x0b\x0c"


def normalized_borough(col: str | Column) -> Column:
    """Borough for grouping: trimmed and lower-cased, so padding and case don't split groups."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c, F.lit(WHITE_SPACE)))


def collapse_spaces(col: str | Column) -> Column:
    """Trim outer white space and collapse inner runs of spaces to one."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(F.trim(c, F.lit(WHITE_SPACE)), " {2,}", " ")


def is_unknown_zone(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.isin(*UNKNOWN_ZONES) | (c < MIN_ZONE) | (c > MAX_ZONE)


def is_airport_trip() -> Column:
    """Airport fee charged or airport rate code; nulls do not qualify."""
    return F.coalesce(
        (F.col("Airport_fee") > 0) | (F.col("RatecodeID") == 2), F.lit(False)
    )


def charges_sum() -> Column:
    """Sum of the charge columns, nulls counted as zero."""
    total = F.lit(0.0)
    for c in CHARGE_COLUMNS:
        total = total + F.coalesce(F.col(c), F.lit(0.0))
    return total


def _year_month(month: Column) -> tuple[Column, Column]:
    return (
        F.substring(month, 1, 4).try_cast("int"),
        F.substring(month, 6, 2).try_cast("int"),
    )


def month_start(month: Column) -> Column:
    """First instant of a 'YYYY-MM' month as timestamp_ntz (null if not a month).

    Built from integers rather than by parsing text, which is cheaper per
    row and cannot fail on an odd key.
    """
    y, m = _year_month(month)
    return F.make_timestamp_ntz(y, m, F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def next_month_start(month: Column) -> Column:
    """First instant of the month after a 'YYYY-MM' month."""
    y, m = _year_month(month)
    return F.make_timestamp_ntz(
        y + (m == 12).cast("int"), m % 12 + 1, F.lit(1), F.lit(0), F.lit(0), F.lit(0)
    )


# Row validity rules of a trip load, in report order. A null never breaks a
# rule other than missing_passenger_count.
RULES = [
    "dropoff_before_pickup",
    "pickup_outside_file_month",
    "negative_total",
    "unknown_zone",
    "missing_passenger_count",
]


def rule_checks() -> dict[str, Column]:
    """Each rule as a non-null boolean column."""
    fm = file_month()
    start = month_start(fm)
    end = next_month_start(fm)
    pickup = F.col(PICKUP)
    checks = {
        "dropoff_before_pickup": F.col(DROPOFF) < pickup,
        "pickup_outside_file_month": (pickup < start) | (pickup >= end),
        "negative_total": F.col("total_amount") < 0,
        "unknown_zone": is_unknown_zone("PULocationID") | is_unknown_zone("DOLocationID"),
        "missing_passenger_count": F.col("passenger_count").isNull(),
    }
    return {name: F.coalesce(expr, F.lit(False)) for name, expr in checks.items()}


def rule_mask() -> Column:
    """The rules a row breaks as bits: bit i set for the i-th rule in sorted order."""
    checks = rule_checks()
    mask = F.lit(0)
    for i, name in enumerate(sorted(checks)):
        mask = mask + F.when(checks[name], F.lit(1 << i)).otherwise(F.lit(0))
    return mask


def rules_of_mask(mask: Column) -> Column:
    """The sorted rule names a mask stands for, looked up in a constant table of all 32 sets."""
    names = sorted(RULES)
    sets = [
        F.array(*[F.lit(n) for i, n in enumerate(names) if m >> i & 1]).cast("array<string>")
        for m in range(1 << len(names))
    ]
    return F.element_at(F.array(*sets), mask + 1)


def broken_rules() -> Column:
    """Sorted array of the rules a row breaks (empty when it breaks none).

    One integer per row and a lookup in a constant array: no per-row
    sorting, set building or lambda.
    """
    return rules_of_mask(rule_mask())


# Distance bins in miles; the right bound is included.
DISTANCE_BINS = [
    (0.0, 1.0, "(0,1]"),
    (1.0, 2.0, "(1,2]"),
    (2.0, 5.0, "(2,5]"),
    (5.0, 10.0, "(5,10]"),
    (10.0, 30.0, "(10,30]"),
    (30.0, 100.0, "(30,100]"),
]


def distance_bin(col: str = "trip_distance") -> Column:
    d = F.col(col)
    expr = F.when(d.isNull() | (d < 0) | F.isnan(d), F.lit("invalid")).when(d == 0, F.lit("0"))
    for low, high, label in DISTANCE_BINS:
        expr = expr.when((d > low) & (d <= high), F.lit(label))
    return expr.otherwise(F.lit(">100"))
