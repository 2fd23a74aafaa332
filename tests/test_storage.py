"""Storage listings and landing requests against their SQL statement."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tidewater.functions import keys as kf
from tidewater.plans import storage as st

CASES = [
    (st.list_files, st.LIST_FILES_SQL),
    (st.zone_summary, st.ZONE_SUMMARY_SQL),
    (st.small_files_report, st.SMALL_FILES_REPORT_SQL),
    (st.storage_growth_by_month, st.STORAGE_GROWTH_BY_MONTH_SQL),
    (st.duplicate_objects, st.DUPLICATE_OBJECTS_SQL),
    (st.manifest_validation, st.MANIFEST_VALIDATION_SQL),
    (st.pending_files, st.PENDING_FILES_SQL),
    (st.listing_manifest_diff, st.LISTING_MANIFEST_DIFF_SQL),
    (st.verify_raw_zone, st.VERIFY_RAW_ZONE_SQL),
    (st.landing_latency, st.LANDING_LATENCY_SQL),
    (st.late_file_arrivals, st.LATE_FILE_ARRIVALS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_dir, duck, job, sql):
    assert_same(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, duck_odd, job, sql):
    assert_same(job(spark, odd_dir), duck_odd, sql)


def test_size_mb_rounds_ties_to_even(spark):
    df = spark.createDataFrame([(262144,), (1048576,), (786432,), (0,)], "size bigint")
    got = [r[0] for r in df.select(kf.size_mb("size")).collect()]
    assert got == [0.2, 1.0, 0.8, 0.0]


def test_hidden_segments(spark):
    rows = [("a/b.parquet", False), ("a/_SUCCESS", True), (".keep", True), ("x/.tmp/y", True),
            ("a_b/c.d", False), ("nyc/", False)]
    df = spark.createDataFrame(rows, "key string, hidden boolean")
    got = df.select(kf.is_hidden_key("key").alias("h"), "hidden").collect()
    assert all(r.h == r.hidden for r in got)


def test_request_reasons_order(spark):
    # Made-up landing requests, one per rule, plus a valid one.
    rows = [
        (None, "nyc/a.parquet"),
        ("http://h/x", ""),
        ("http://h/x", " nyc/p.parquet"),
        ("http://h/x", "/abs.parquet"),
        ("http://h/x", "nyc/../up.parquet"),
        ("http://h/x", "nyc/_tmp/h.parquet"),
        ("http://h/1", "nyc/dup.parquet"),
        ("http://h/2", "nyc/dup.parquet"),
        ("http://h/ok", "nyc/ok.parquet"),
        ("http://h/ok", "nyc/ok.parquet"),
    ]
    m = spark.createDataFrame(rows, "url string, key string")
    got = {(r.url, r.key): r.reason for r in st.request_reasons(m).collect()}
    assert len(got) == 9
    assert got[(None, "nyc/a.parquet")] == "null_url"
    assert got[("http://h/x", "")] == "empty_key"
    assert got[("http://h/x", " nyc/p.parquet")] == "padded_key"
    assert got[("http://h/x", "/abs.parquet")] == "absolute_key"
    assert got[("http://h/x", "nyc/../up.parquet")] == "parent_segment"
    assert got[("http://h/x", "nyc/_tmp/h.parquet")] == "hidden_key"
    assert got[("http://h/1", "nyc/dup.parquet")] == "conflicting_url"
    assert got[("http://h/ok", "nyc/ok.parquet")] is None


def test_zone_summary_reports_empty_zone(spark):
    listing = spark.createDataFrame(
        [("raw", "a.parquet", 10), ("raw", "a.parquet", 10), ("raw", "_SUCCESS", 0)],
        "bucket string, key string, size bigint",
    )
    got = {r.zone: (r.n_files, r.total_bytes) for r in st.zone_totals(spark, listing, ["raw", "gold"]).collect()}
    assert got == {"raw": (1, 10), "gold": (0, 0)}
    assert listing.filter(F.col("size") == 0).count() == 1
