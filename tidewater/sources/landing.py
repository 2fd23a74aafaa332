"""Landing: copy requested files into the raw zone, in parallel, at most once.

The plan is DataFrame work up to the copy itself:

1. keep the valid requests (see :mod:`tidewater.plans.storage`; invalid
   ones are rejected before any byte moves);
2. requests whose key the zone already lists are ``skipped``; presence is
   decided by key alone, as an anti/semi join against the listing;
3. the rest are spread over tasks by key and copied by ``mapInPandas``,
   each task streaming its files in chunks;
4. the status rows are written once, and the returned frame reads them, so
   evaluating it again never copies again.

A copy streams into a hidden temporary name beside the final key
(``_landing-<id>-<name>``; hidden from every Parquet reader) and is renamed
only when complete (as long as its source announced), so a stopped, failed or
cut-off copy never leaves a partial file under the final key. If a task is retried after its rename, the key is
found with a modification time after the run started and is reported as
landed, not copied twice.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.plans.storage import RAW_ZONE, present_keys, valid_requests
from tidewater.session import scratch_dir
from tidewater.sources.files import list_zone, storage_opener

STATUS_SCHEMA = "key string, status string, size_bytes bigint, error string"
CHUNK_BYTES = 8 << 20


def _file_copier(
    open_storage: Callable, root_uri: str, timeout_s: float, opener: Callable[[str], BinaryIO] | None
) -> Callable[[str, str], int]:
    """A function that copies a URL to a key, whole or not at all, and returns its bytes; it runs in tasks."""

    def open_source(url):
        import urllib.parse
        import urllib.request

        scheme = urllib.parse.urlsplit(url).scheme.lower()
        if scheme in ("http", "https"):
            return urllib.request.urlopen(url, timeout=timeout_s)
        if scheme == "file":
            path = urllib.parse.unquote(urllib.parse.urlsplit(url).path)
            return open(path, "rb")
        filesystem, path = open_storage(url)
        return filesystem.open_input_stream(path)

    def copy(url, key):
        import os
        import uuid

        dest_fs, base = open_storage(root_uri)
        final = f"{base}/{key}"
        parent, name = os.path.split(final)
        tmp = f"{parent}/_landing-{uuid.uuid4().hex}-{name}"
        made_tmp = False
        try:
            dest_fs.create_dir(parent, recursive=True)
            size = 0
            with (opener or open_source)(url) as src:
                headers = getattr(src, "headers", None)
                announced = headers.get("Content-Length") if headers is not None else None
                made_tmp = True
                with dest_fs.open_output_stream(tmp) as dst:
                    while chunk := src.read(CHUNK_BYTES):
                        dst.write(chunk)
                        size += len(chunk)
            # A server that hangs up early ends the stream without an error.
            if announced is not None and size != int(announced):
                raise ConnectionError(f"got {size} of {announced} bytes")
            dest_fs.move(tmp, final)
            return size
        except BaseException:
            if made_tmp:
                try:
                    dest_fs.delete_file(tmp)
                except Exception:
                    pass
            raise

    return copy


def _with_retries(copy: Callable[[str, str], int], retries: int, backoff_s: float) -> Callable[[str, str], int]:
    """``copy``, trying again after transient failures with doubling waits; it runs in tasks."""

    def patient(url, key):
        import time
        import urllib.error

        def transient(error):
            if isinstance(error, urllib.error.HTTPError):
                return error.code >= 500 or error.code == 429
            return isinstance(error, (ConnectionError, TimeoutError, urllib.error.URLError))

        for attempt in range(retries + 1):
            try:
                return copy(url, key)
            except Exception as e:
                if attempt == retries or not transient(e):
                    raise
                time.sleep(backoff_s * (2 ** attempt))

    return patient


def copy_requests(
    pending: DataFrame,
    root: str,
    run_started: float,
    partitions: int,
    timeout_s: float = 300.0,
    opener: Callable[[str], BinaryIO] | None = None,
    copies_per_task: int = 4,
    retries: int = 2,
    backoff_s: float = 1.0,
) -> DataFrame:
    """Copy each ``(url, key)`` of ``pending`` to ``root/key``; one status row per key.

    ``opener`` (url -> readable binary stream) replaces the built-in one for
    sources that need their own client or credentials; it is shipped with
    the tasks, so it must be picklable. Transient failures (connection
    errors, downloads that end early, HTTP 5xx and 429) are retried
    ``retries`` times with doubling waits; each attempt writes a fresh
    temporary file.
    """
    root_uri = root.rstrip("/")
    open_storage = storage_opener(pending.sparkSession)
    copy = _with_retries(_file_copier(open_storage, root_uri, timeout_s, opener), retries, backoff_s)

    def copy_batch(batches):
        from concurrent.futures import ThreadPoolExecutor

        import pandas as pd
        from pyarrow import fs as pafs

        dest_fs, base = open_storage(root_uri)

        def copy_one(url, key):
            info = dest_fs.get_file_info(f"{base}/{key}")
            if info.type == pafs.FileType.File:
                mtime = info.mtime.timestamp() if info.mtime is not None else 0.0
                if mtime >= run_started:
                    return (key, "landed", info.size, None)
                return (key, "skipped", None, None)
            try:
                return (key, "landed", copy(url, key), None)
            except Exception as e:  # one file's failure is its status, not the job's
                return (key, "failed", None, f"{type(e).__name__}: {e}")

        # Copies wait on the network and storage, so a few run at once per task.
        with ThreadPoolExecutor(max_workers=max(1, copies_per_task)) as pool:
            for pdf in batches:
                out = list(pool.map(copy_one, pdf["url"], pdf["key"]))
                yield pd.DataFrame(out, columns=["key", "status", "size_bytes", "error"])

    return pending.repartition(partitions, "key").mapInPandas(copy_batch, STATUS_SCHEMA)


def land_files(
    spark: SparkSession,
    manifest: DataFrame,
    root: str,
    listing: DataFrame | None = None,
    zone: str = RAW_ZONE,
    status_dir: str | None = None,
    partitions: int | None = None,
    opener: Callable[[str], BinaryIO] | None = None,
    retries: int = 2,
) -> DataFrame:
    """Copy the valid requests of ``manifest`` into ``root``; ``key, status, size_bytes, error``.

    ``listing`` is the zone's current object listing (an inventory report or
    :func:`tidewater.sources.files.list_zone`); by default the zone is listed.
    Status is ``skipped`` for keys already present, ``landed`` for copied
    keys, ``failed`` (with the error) for sources that could not be read.
    """
    run_started = time.time() - 1.0
    if listing is None:
        listing = list_zone(spark, root, zone)
    valid = valid_requests(manifest)
    present = present_keys(listing, zone)
    skipped = valid.join(present, "key", "left_semi").select(
        "key",
        F.lit("skipped").alias("status"),
        F.lit(None).cast("bigint").alias("size_bytes"),
        F.lit(None).cast("string").alias("error"),
    )
    pending = valid.join(present, "key", "left_anti")
    out = status_dir or scratch_dir(spark, "landing-status")
    if pending.isEmpty():
        # Nothing to copy (a re-run): no copy tasks, no Python workers.
        statuses = skipped
    else:
        n = partitions or spark.sparkContext.defaultParallelism
        statuses = skipped.unionByName(copy_requests(pending, root, run_started, n, opener=opener, retries=retries))
    statuses.write.mode("errorifexists").parquet(f"{out}/status")
    return spark.read.parquet(f"{out}/status")


REPAIR_SCHEMA = "key string, status string, bytes_before bigint, bytes_after bigint, error string"


def repair_files(
    spark: SparkSession,
    manifest: DataFrame,
    root: str,
    opener: Callable[[str], BinaryIO] | None = None,
    timeout_s: float = 300.0,
    retries: int = 2,
    backoff_s: float = 1.0,
) -> DataFrame:
    """Fetch again the landed files of ``manifest`` that have fewer bytes than their source.

    Later loads skip a key that exists, so a file that an interrupted download cut short
    would stay for good. One row per valid request: ``repaired`` files were short and now are
    whole, ``kept`` ones weren't short, ``missing`` ones never landed, and ``failed`` ones (with
    the error) could not be compared or copied and stay as they were. The whole copy takes
    the short one's place in one rename. A source that doesn't tell its size counts as whole.
    """
    root_uri = root.rstrip("/")
    open_storage = storage_opener(spark)
    copy = _with_retries(_file_copier(open_storage, root_uri, timeout_s, opener), retries, backoff_s)

    def source_size(url):
        import os
        import urllib.parse
        import urllib.request

        parts = urllib.parse.urlsplit(url)
        if opener is None and parts.scheme.lower() == "file":
            return os.path.getsize(urllib.parse.unquote(parts.path))
        if opener is None and parts.scheme.lower() not in ("http", "https"):
            filesystem, path = open_storage(url)
            return filesystem.get_file_info(path).size
        head = urllib.request.Request(url, method="HEAD")
        with opener(url) if opener else urllib.request.urlopen(head, timeout=timeout_s) as src:
            return int(src.headers.get("Content-Length") or 0)

    def repair_batch(batches):
        from concurrent.futures import ThreadPoolExecutor

        import pandas as pd

        filesystem, base = open_storage(root_uri)

        def repair(url, key):
            before = None
            try:
                info = filesystem.get_file_info(f"{base}/{key}")
                if not info.is_file:
                    return (key, "missing", None, None, None)
                before = info.size
                if before >= (source_size(url) or 0):
                    return (key, "kept", before, before, None)
                return (key, "repaired", before, copy(url, key), None)
            except Exception as e:  # one file's failure is its status, not the job's
                return (key, "failed", before, before, f"{type(e).__name__}: {e}")

        with ThreadPoolExecutor(max_workers=4) as pool:
            for pdf in batches:
                yield pd.DataFrame(
                    list(pool.map(repair, pdf["url"], pdf["key"])),
                    columns=["key", "status", "bytes_before", "bytes_after", "error"],
                ).astype({"bytes_before": "Int64", "bytes_after": "Int64"})

    requests = valid_requests(manifest).repartition(spark.sparkContext.defaultParallelism, "key")
    # Written once, so that reading the result again repairs nothing again.
    out = f"{scratch_dir(spark, 'repair-status')}/status"
    requests.mapInPandas(repair_batch, REPAIR_SCHEMA).write.parquet(out)
    return spark.read.parquet(out)
