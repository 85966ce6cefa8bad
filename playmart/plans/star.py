"""Star-schema builders: staging DataFrames → the fact and four dimensions.

Every builder is a pure ``DataFrame → DataFrame`` plan; writing is left to
:mod:`playmart.warehouse`. The semantics are those of the warehouse's SQL:

* ``songplays`` pairs every play (page ``NextSong``) with every catalog row of
  exactly equal title and artist name, so unmatched plays vanish and a play that
  matches two catalog rows gives two rows;
* ``users`` and ``artists`` are ``DISTINCT`` over the whole attribute row, so an
  id seen with two attribute combinations has two rows;
* ``songs`` keeps one row per catalog record, and ``time`` one row per event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.time import calendar_parts
from playmart.operators.keys import with_dense_ids
from playmart.operators.quality import require_not_null
from playmart.schemas import ARTISTS, SONGPLAYS, SONGS, TIME, USERS

PLAY_PAGE = "NextSong"

PAIR_COLUMNS = ["start_time", "user_id", "level", "song_id", "artist_id", "session_id",
                "location", "user_agent"]


def plays(events: DataFrame) -> DataFrame:
    """Play events. The equality predicate also drops null pages; it reaches the scan."""
    return events.where(F.col("page") == PLAY_PAGE)


def matched_pairs(events: DataFrame, songs: DataFrame) -> DataFrame:
    """(play, catalog row) pairs with equal title and artist name, all columns of both.

    Equality is exact (case, blanks and Unicode as stored) and null never matches.
    The join is left to Catalyst and AQE: the catalog side is broadcast when its
    measured size is under the broadcast threshold, and otherwise both sides
    shuffle on the composite key, with AQE splitting partitions of hot songs.
    """
    p = plays(events)
    return p.join(songs, (p["song"] == songs["title"]) & (p["artist"] == songs["artist_name"]),
                  "inner")


def pair_rows(pairs: DataFrame) -> DataFrame:
    """Project matched pairs onto the fact's columns (without the surrogate id)."""
    return pairs.select(
        F.col("ts").alias("start_time"),
        F.col("userId").alias("user_id"),
        F.col("level"),
        F.col("song_id"),
        F.col("artist_id"),
        F.col("sessionId").cast("string").alias("session_id"),
        F.col("location"),
        F.col("userAgent").alias("user_agent"),
    )


def songplay_rows(events: DataFrame, songs: DataFrame) -> DataFrame:
    """The fact's rows without ids: enough for every report that does not show the id."""
    return pair_rows(matched_pairs(events, songs))


def songplays(events: DataFrame, songs: DataFrame, first_id: int = 0) -> DataFrame:
    """The ``songplays`` fact, required columns checked, ids ``first_id`` .. ``first_id+n-1``.

    The null check runs before ids are assigned: a play with no timestamp must
    fail the build rather than vanish.
    """
    rows = require_not_null(songplay_rows(events, songs), SONGPLAYS.required, "songplays")
    return with_dense_ids(rows, "songplay_id", start=first_id).select(*SONGPLAYS.columns)


def user_rows(events: DataFrame) -> DataFrame:
    """Distinct (user id, first name, last name, gender, level) over all events (unchecked)."""
    return events.select(
        F.col("userId").alias("user_id"), F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"), "gender", "level",
    ).distinct()


def users(events: DataFrame) -> DataFrame:
    """The ``users`` dimension: the distinct rows; a null user id fails."""
    return require_not_null(user_rows(events), USERS.required, "users")


def songs(staged_songs: DataFrame) -> DataFrame:
    """One row per catalog record; the release year as decimal text ('0' when unknown)."""
    rows = staged_songs.select(
        "song_id", "title", "artist_id",
        F.col("year").cast("decimal(18,0)").cast("string").alias("year"),
        F.col("duration").cast("double"),
    )
    return require_not_null(rows, SONGS.required, "songs")


def artist_rows(staged_songs: DataFrame) -> DataFrame:
    """Distinct artist attribute rows of the catalog, ``artist_`` prefixes dropped (unchecked)."""
    return staged_songs.select(
        "artist_id", F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    ).distinct()


def artists(staged_songs: DataFrame) -> DataFrame:
    """The ``artists`` dimension: the distinct rows; a null artist id fails."""
    return require_not_null(artist_rows(staged_songs), ARTISTS.required, "artists")


def time_rows(events: DataFrame) -> DataFrame:
    """One row per event: its timestamp and six UTC calendar parts (unchecked)."""
    return events.select(F.col("ts").alias("start_time"), *calendar_parts(F.col("ts")))


def time(events: DataFrame) -> DataFrame:
    """The ``time`` dimension: one row per event, repeats kept; a null ts fails."""
    return require_not_null(time_rows(events), TIME.required, "time")


def play_time(events: DataFrame, songs: DataFrame) -> DataFrame:
    """Time dimension over the distinct start times of the fact, one row each."""
    starts = songplay_rows(events, songs).select("start_time").distinct()
    rows = starts.select("start_time", *calendar_parts(F.col("start_time")))
    return require_not_null(rows, TIME.required, "time")
