"""Readers for the Parquet copies of the raw inputs, one file or folder per table.

``folder`` is any Hadoop-compatible URI holding ``<table>.parquet``. Nothing is
read here; each function returns a lazy DataFrame, so Catalyst prunes columns
and pushes filters into the scans of whatever query uses it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.sources.staging import staged_events, staged_songs


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def log_events(spark: SparkSession, folder: str) -> DataFrame:
    """Typed activity-log records with their delivering ``source_file``."""
    return read_table(spark, folder, "log_events")


def song_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Typed catalog records with their ``source_file``; repeated files are copies."""
    return read_table(spark, folder, "song_catalog")


def log_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "log_lines")


def song_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "song_files")


def log_json_paths(spark: SparkSession, folder: str) -> list[str]:
    """The log's field list: JSON paths in position order (a fixed, 18-row table)."""
    rows = read_table(spark, folder, "log_json_paths").orderBy("position").collect()
    return [r["json_path"] for r in rows]


def staged_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """``(staging_events, staging_songs)`` derived from the typed records in ``folder``."""
    return staged_events(log_events(spark, folder)), staged_songs(song_catalog(spark, folder))
