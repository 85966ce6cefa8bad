"""Conversion of typed activity-log and catalog records into the staging schemas.

Records that have already been parsed (such as the Parquet copies of the log
and catalog) carry JSON-native types: integers for ``itemInSession`` and
``ts``, a float for ``registration``. Staging stores them as the warehouse
declares them: text, ``decimal(18,0)`` and a zone-less UTC timestamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.time import epoch_ms_to_timestamp
from playmart.schemas import DEC18


def events_to_staging(log: DataFrame) -> DataFrame:
    """Typed log records (``log_events`` layout) → ``staging_events`` columns and types."""
    return log.select(
        F.col("artist").cast("string"),
        F.col("auth").cast("string"),
        F.col("firstName").cast("string"),
        F.col("gender").cast("string"),
        F.col("itemInSession").cast("bigint").cast("string").alias("itemInSession"),
        F.col("lastName").cast("string"),
        F.col("length").cast("double"),
        F.col("level").cast("string"),
        F.col("location").cast("string"),
        F.col("method").cast("string"),
        F.col("page").cast("string"),
        F.col("registration").cast(DEC18).alias("registration"),
        F.col("sessionId").cast(DEC18).alias("sessionId"),
        F.col("song").cast("string"),
        F.col("status").cast(DEC18).alias("status"),
        epoch_ms_to_timestamp("ts").alias("ts"),
        F.col("userAgent").cast("string"),
        F.col("userId").cast("string"),
    )


def catalog_records(catalog: DataFrame) -> DataFrame:
    """One row per catalog file: copies delivered under one ``source_file`` count once.

    ``dropDuplicates`` runs as a hash aggregate with a map-side partial step, so
    the copies of one file are merged before the shuffle even when a single
    file is repeated very often.
    """
    if "source_file" in catalog.columns:
        return catalog.dropDuplicates(["source_file"])
    return catalog


def songs_to_staging(catalog: DataFrame) -> DataFrame:
    """Typed catalog records → ``staging_songs`` columns and types."""
    return catalog.select(
        F.col("artist_id").cast("string"),
        F.col("artist_latitude").cast("double"),
        F.col("artist_location").cast("string"),
        F.col("artist_longitude").cast("double"),
        F.col("artist_name").cast("string"),
        F.col("duration").cast("double"),
        F.col("num_songs").cast(DEC18).alias("num_songs"),
        F.col("song_id").cast("string"),
        F.col("title").cast("string"),
        F.col("year").cast(DEC18).alias("year"),
    )


def staged_events(log: DataFrame) -> DataFrame:
    return events_to_staging(log)


def staged_songs(catalog: DataFrame) -> DataFrame:
    return songs_to_staging(catalog_records(catalog))

