"""Landing copies: status per key, whole files only, nothing left half-written."""

from __future__ import annotations

import io
import os
import urllib.error

from tidewater.sources.files import ensure_zone, storage_opener
from tidewater.sources.landing import land_files, repair_files


class _CutStream(io.RawIOBase):
    """Serves some bytes, then fails as a dropped connection would."""

    def __init__(self):
        self.sent = False

    def readable(self):
        return True

    def read(self, n=-1):
        if not self.sent:
            self.sent = True
            return b"PAR1" + b"\0" * 100
        raise ConnectionResetError("connection reset by peer")


class _Response(io.BytesIO):
    """A made-up HTTP response that announces a length and may hang up before it."""

    def __init__(self, body: bytes, announced: int):
        super().__init__(body)
        self.headers = {"Content-Length": str(announced)}


def whole_response(url: str):
    return _Response(b"a" * 100, 100)


def response_cut_short(url: str):
    return _Response(b"a" * 5, 100)


def fake_opener(url: str):
    # Made-up sources for the test: a good body, an HTTP error, a cut stream,
    # and a server that fails once (HTTP 503) before serving.
    if url.endswith("/ok"):
        return io.BytesIO(b"y" * 3000)
    if url.endswith("/missing"):
        raise urllib.error.HTTPError(url, 404, "Not Found", {}, None)
    if "/flaky/" in url:
        marker = url.rsplit("/flaky/", 1)[1]
        if not os.path.exists(marker):
            open(marker, "w").close()
            raise urllib.error.HTTPError(url, 503, "Service Unavailable", {}, None)
        return io.BytesIO(b"z" * 10)
    return _CutStream()


def test_http_errors_and_short_reads_fail_cleanly(spark, tmp_path):
    manifest = spark.createDataFrame(
        [
            ("https://files.example/ok", "nyc/ok.parquet"),
            ("https://files.example/missing", "nyc/missing.parquet"),
            ("https://files.example/cut", "nyc/cut.parquet"),
        ],
        "url string, key string",
    )
    root = str(tmp_path / "raw")
    listing = spark.createDataFrame([], "bucket string, key string, size bigint")
    got = {
        r.key: (r.status, r.size_bytes, r.error)
        for r in land_files(spark, manifest, root, listing, opener=fake_opener).collect()
    }
    assert got["nyc/ok.parquet"] == ("landed", 3000, None)
    assert got["nyc/missing.parquet"][0] == "failed" and "404" in got["nyc/missing.parquet"][2]
    assert got["nyc/cut.parquet"][0] == "failed" and "reset" in got["nyc/cut.parquet"][2]
    assert sorted(os.listdir(tmp_path / "raw" / "nyc")) == ["ok.parquet"]


def test_listed_keys_are_skipped_by_key_alone(spark, tmp_path):
    manifest = spark.createDataFrame(
        [("https://files.example/new-url", "nyc/old.parquet")], "url string, key string"
    )
    listing = spark.createDataFrame(
        [("raw", "nyc/old.parquet", 10)], "bucket string, key string, size bigint"
    )
    got = land_files(spark, manifest, str(tmp_path / "raw"), listing, opener=fake_opener).collect()
    assert [(r.key, r.status) for r in got] == [("nyc/old.parquet", "skipped")]
    assert not os.path.exists(tmp_path / "raw" / "nyc" / "old.parquet")


def test_transient_errors_are_retried(spark, tmp_path):
    marker = str(tmp_path / "served-once")
    manifest = spark.createDataFrame(
        [(f"https://files.example/flaky/{marker}", "nyc/flaky.parquet")], "url string, key string"
    )
    listing = spark.createDataFrame([], "bucket string, key string, size bigint")
    got = land_files(spark, manifest, str(tmp_path / "raw"), listing, opener=fake_opener).collect()
    assert [(r.key, r.status, r.size_bytes) for r in got] == [("nyc/flaky.parquet", "landed", 10)]
    assert sorted(os.listdir(tmp_path / "raw" / "nyc")) == ["flaky.parquet"]


def test_session_storage_settings_reach_the_tasks(spark):
    # The endpoint is made up and never contacted.
    spark.conf.set("spark.hadoop.fs.s3a.endpoint", "http://storage.example:9000")
    spark.conf.set("spark.hadoop.fs.s3a.endpoint.region", "test-region")
    try:
        open_storage = storage_opener(spark)
    finally:
        spark.conf.unset("spark.hadoop.fs.s3a.endpoint")
        spark.conf.unset("spark.hadoop.fs.s3a.endpoint.region")

    def region(batches):
        for batch in batches:
            filesystem, path = open_storage("s3a://raw/nyc")
            yield batch.assign(region=filesystem.region, path=path)[["region", "path"]]

    got = spark.range(1).mapInPandas(region, "region string, path string").first()
    assert tuple(got) == ("test-region", "raw/nyc")


def test_short_downloads_fail_and_land_later(spark, tmp_path):
    manifest = spark.createDataFrame([("https://files.example/a", "nyc/a.parquet")], "url string, key string")
    root, folder = str(tmp_path / "raw"), tmp_path / "raw" / "nyc"
    first = land_files(spark, manifest, root, opener=response_cut_short, retries=0).first()
    assert first.status == "failed" and "5 of 100 bytes" in first.error
    assert os.listdir(folder) == []
    second = land_files(spark, manifest, root, opener=whole_response).first()
    assert (second.status, second.size_bytes) == ("landed", 100)


def test_short_landed_files_are_fetched_again(spark, tmp_path):
    keys = ["short", "whole", "absent", "unreachable"]
    (tmp_path / "source").mkdir()
    (tmp_path / "raw").mkdir()
    for key in keys[:3]:
        (tmp_path / "source" / key).write_bytes(b"0123456789")
    (tmp_path / "raw" / "short").write_bytes(b"01234")
    (tmp_path / "raw" / "whole").write_bytes(b"0123456789")
    (tmp_path / "raw" / "unreachable").write_bytes(b"01")
    manifest = spark.createDataFrame([(f"file://{tmp_path}/source/{k}", k) for k in keys], "url string, key string")

    def statuses():
        rows = repair_files(spark, manifest, str(tmp_path / "raw")).collect()
        return {r.key: (r.status, r.bytes_before, r.bytes_after) for r in rows}

    others = {"whole": ("kept", 10, 10), "absent": ("missing", None, None), "unreachable": ("failed", 2, 2)}
    assert statuses() == {"short": ("repaired", 5, 10), **others}
    assert (tmp_path / "raw" / "short").read_bytes() == b"0123456789"
    assert statuses() == {"short": ("kept", 10, 10), **others}


def test_failed_repair_keeps_the_landed_file(spark, tmp_path):
    (tmp_path / "a").write_bytes(b"abc")
    manifest = spark.createDataFrame([("https://files.example/a", "a")], "url string, key string")
    got = repair_files(spark, manifest, str(tmp_path), opener=response_cut_short, retries=0).first()
    assert (got.status, got.bytes_before, got.bytes_after) == ("failed", 3, 3)
    assert os.listdir(tmp_path) == ["a"] and (tmp_path / "a").read_bytes() == b"abc"


def test_zones_may_create_their_bucket(spark, tmp_path):
    # No store is contacted; the settings are made up.
    spark.conf.set("spark.hadoop.fs.s3a.endpoint.region", "test-region")
    try:
        plain = storage_opener(spark)("s3a://raw/nyc")[0]
        creating = storage_opener(spark, create_buckets=True)("s3a://raw/nyc")[0]
    finally:
        spark.conf.unset("spark.hadoop.fs.s3a.endpoint.region")
    assert creating.region == "test-region" and creating != plain
    ensure_zone(spark, str(tmp_path / "new" / "zone"))
    assert (tmp_path / "new" / "zone").is_dir()
