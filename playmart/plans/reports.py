"""Analyst reports and checks over the star schema.

Each report aggregates before it joins wherever the semantics allow: the fact
is reduced to one row per join key with a map-side partial aggregate, so the
join and the shuffle behind it see one row per key instead of every play, and a
hot artist or timestamp costs no more than a cold one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.time import weekday_text
from playmart.operators.quality import null_counts, repeated_keys
from playmart.plans import star
from playmart.schemas import REQUIRED_BEFORE_WRITE, STAR_TABLES


def plays_by_artist(songplays: DataFrame, artists: DataFrame) -> DataFrame:
    """Plays per (artist id, name) over the fact joined to every artists row of its id.

    An artist with k attribute rows of one name has its plays counted k times, as
    the join does. Ordered by count, descending, then name and id for stability.
    """
    per_id = songplays.groupBy("artist_id").agg(F.count(F.lit(1)).alias("n"))
    joined = per_id.join(artists.select("artist_id", "name"), "artist_id")
    return (joined.groupBy("artist_id", "name")
            .agg(F.sum("n").cast("bigint").alias("songplay_count"))
            .orderBy(F.desc("songplay_count"), F.asc("name"), F.asc("artist_id"))
            .select(F.col("name").alias("artist_name"), "songplay_count"))


def plays_by_level(songplays: DataFrame) -> DataFrame:
    """Fact rows per the play's own subscription level (null forms its own row)."""
    return songplays.groupBy("level").agg(F.count(F.lit(1)).cast("bigint").alias("songplay_count"))


def plays_on_weekday(songplays: DataFrame, time: DataFrame, weekday: int = 6) -> DataFrame:
    """Fact rows joined to every time row of equal start_time on weekday ``weekday``.

    The weekday column is text, so the literal is converted, not the column.
    ``time`` holds one row per event, so first count its rows per timestamp
    (partial aggregate, then a shuffle of one row per distinct timestamp) and
    repeat each matching play that many times: the same multiset of rows as the
    plain join, without shuffling the event-sized dimension. Plays of other days,
    which can't meet such a row, are left out before the join.
    """
    wanted = F.lit(str(int(weekday)))
    per_ts = (time.where(F.col("weekday") == wanted)
              .groupBy("start_time").agg(F.count(F.lit(1)).alias("_k")))
    cols = songplays.columns
    return (songplays.where(weekday_text("start_time") == wanted).join(per_ts, "start_time")
            .select(*cols, F.explode(F.array_repeat(F.lit(0), F.col("_k").cast("int"))))
            .select(*cols))


def songplays_in_range(songplays: DataFrame, lo, hi) -> DataFrame:
    """Fact rows with ``lo <= start_time < hi`` (half-open); pushed into the scan."""
    lo_c = F.lit(lo).cast("timestamp_ntz")
    hi_c = F.lit(hi).cast("timestamp_ntz")
    return songplays.where((F.col("start_time") >= lo_c) & (F.col("start_time") < hi_c))


def users_on_level(users: DataFrame, level: str) -> DataFrame:
    """Users rows whose level equals ``level`` exactly (null never matches)."""
    return users.where(F.col("level") == F.lit(level))


def songs_with_artists(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Every (songs row, artists row) pair of equal artist_id.

    Both tables are bucketed on artist_id with equal bucket counts, so when they
    are read from the warehouse this join runs without an exchange.
    """
    return songs.join(artists, "artist_id").select(
        "song_id", "title", "year", "duration", "artist_id", "name", "location",
        "latitude", "longitude")


def primary_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Declared key values held by two or more rows, for each star table."""
    parts = [repeated_keys(tables[spec.name], spec.key, spec.name) for spec in STAR_TABLES]
    return reduce(DataFrame.unionByName, parts)


def required_column_nulls(events: DataFrame, staged_songs: DataFrame) -> DataFrame:
    """Per declared NOT NULL column, the rows the builds would refuse; 0 where none."""
    unchecked = {
        "songplays": star.songplay_rows(events, staged_songs),
        "users": star.user_rows(events),
        "songs": staged_songs.select("artist_id"),
        "artists": star.artist_rows(staged_songs),
        "time": star.time_rows(events),
    }
    parts = [null_counts(unchecked[t], t, list(cols)) for t, cols in REQUIRED_BEFORE_WRITE]
    return reduce(DataFrame.unionByName, parts)


_LINKS = (("song", "song_id", "songs", "song_id"),
          ("artist", "artist_id", "artists", "artist_id"),
          ("user", "user_id", "users", "user_id"),
          ("time", "start_time", "time", "start_time"))


def star_referential_check(tables: dict[str, DataFrame]) -> DataFrame:
    """Per fact→dimension link: fact rows with no dimension row, and with several.

    Dimension keys are first counted (one row per key), then the fact, reduced
    to (key, rows), is left-joined to those counts, so no fact row is multiplied.
    """
    fact = tables["songplays"]
    parts = []
    for link, fk, dim, pk in _LINKS:
        dim_counts = tables[dim].groupBy(F.col(pk).alias("_key")).agg(
            F.count(F.lit(1)).alias("_dim_rows"))
        fact_counts = fact.groupBy(F.col(fk).alias("_key")).agg(
            F.count(F.lit(1)).alias("_fact_rows"))
        joined = fact_counts.join(dim_counts, "_key", "left")
        parts.append(joined.agg(
            F.coalesce(F.sum(F.when(F.col("_dim_rows").isNull(), F.col("_fact_rows"))),
                       F.lit(0)).cast("bigint").alias("missing"),
            F.coalesce(F.sum(F.when(F.col("_dim_rows") >= 2, F.col("_fact_rows"))),
                       F.lit(0)).cast("bigint").alias("multiplied"),
        ).select(F.lit(link).alias("link"), "missing", "multiplied"))
    return reduce(DataFrame.unionByName, parts)
