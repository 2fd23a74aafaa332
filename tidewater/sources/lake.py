"""Readers for the lake's source tables, stored as ``<data_dir>/<name>.parquet``.

Each reader is a plain Parquet scan, so filters and column selections made
downstream reach the scan (``PushedFilters`` / ``ReadSchema``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRIPS = "taxi_trips"
ZONES = "taxi_zones"
OBJECTS = "raw_objects"
MANIFEST = "landing_manifest"
FOOTERS = "file_footers"
COMMITS = "catalog_commits"
SNAPSHOT_SOURCES = "snapshot_sources"


def source_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(source_path(data_dir, name))


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, TRIPS)


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, ZONES)


def objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, OBJECTS)


def manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, MANIFEST)


def footers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, FOOTERS)


def commits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, COMMITS)


def snapshot_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, SNAPSHOT_SOURCES)
