"""Table definitions of the music warehouse: two staging tables and a star schema.

Each :class:`TableSpec` carries the Spark schema plus the layout and constraint
metadata the writers use: the declared key, the columns that must not be null,
the bucketing column (tables that are joined on ``artist_id`` are co-located on
it) and the sort column that lets Parquet min/max statistics skip data.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

DEC18 = T.DecimalType(18, 0)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: str | None = None
    required: tuple[str, ...] = ()
    bucket_by: str | None = None
    sort_by: str | None = None
    kind: str = "star"
    extra: dict = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


# Columns of the activity log, in the order the log's 18 JSON paths fill them.
EVENT_COLUMNS = [
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length",
    "level", "location", "method", "page", "registration", "sessionId", "song",
    "status", "ts", "userAgent", "userId",
]

STAGING_EVENTS = TableSpec(
    "staging_events",
    _schema(
        ("artist", T.StringType()), ("auth", T.StringType()), ("firstName", T.StringType()),
        ("gender", T.StringType()), ("itemInSession", T.StringType()),
        ("lastName", T.StringType()), ("length", T.DoubleType()), ("level", T.StringType()),
        ("location", T.StringType()), ("method", T.StringType()), ("page", T.StringType()),
        ("registration", DEC18), ("sessionId", DEC18), ("song", T.StringType()),
        ("status", DEC18), ("ts", T.TimestampNTZType()), ("userAgent", T.StringType()),
        ("userId", T.StringType()),
    ),
    kind="staging",
)

# Catalog keys, in the staging table's column order.
SONG_COLUMNS = [
    "artist_id", "artist_latitude", "artist_location", "artist_longitude", "artist_name",
    "duration", "num_songs", "song_id", "title", "year",
]

STAGING_SONGS = TableSpec(
    "staging_songs",
    _schema(
        ("artist_id", T.StringType()), ("artist_latitude", T.DoubleType()),
        ("artist_location", T.StringType()), ("artist_longitude", T.DoubleType()),
        ("artist_name", T.StringType()), ("duration", T.DoubleType()),
        ("num_songs", DEC18), ("song_id", T.StringType()), ("title", T.StringType()),
        ("year", DEC18),
    ),
    kind="staging",
)

SONGPLAYS = TableSpec(
    "songplays",
    _schema(
        ("songplay_id", T.LongType()), ("start_time", T.TimestampNTZType()),
        ("user_id", T.StringType()), ("level", T.StringType()), ("song_id", T.StringType()),
        ("artist_id", T.StringType()), ("session_id", T.StringType()),
        ("location", T.StringType()), ("user_agent", T.StringType()),
    ),
    key="songplay_id",
    required=("songplay_id", "start_time", "user_id", "song_id", "artist_id", "session_id"),
    bucket_by="artist_id",
    sort_by="start_time",
)

USERS = TableSpec(
    "users",
    _schema(
        ("user_id", T.StringType()), ("first_name", T.StringType()),
        ("last_name", T.StringType()), ("gender", T.StringType()), ("level", T.StringType()),
    ),
    key="user_id",
    required=("user_id",),
    sort_by="level",
)

SONGS = TableSpec(
    "songs",
    _schema(
        ("song_id", T.StringType()), ("title", T.StringType()), ("artist_id", T.StringType()),
        ("year", T.StringType()), ("duration", T.DoubleType()),
    ),
    key="song_id",
    required=("artist_id",),
    bucket_by="artist_id",
)

ARTISTS = TableSpec(
    "artists",
    _schema(
        ("artist_id", T.StringType()), ("name", T.StringType()), ("location", T.StringType()),
        ("latitude", T.DoubleType()), ("longitude", T.DoubleType()),
    ),
    key="artist_id",
    required=("artist_id",),
    bucket_by="artist_id",
)

TIME = TableSpec(
    "time",
    _schema(
        ("start_time", T.TimestampNTZType()), ("hour", T.IntegerType()),
        ("day", T.IntegerType()), ("week", T.IntegerType()), ("month", T.IntegerType()),
        ("year", T.IntegerType()), ("weekday", T.StringType()),
    ),
    key="start_time",
    required=("start_time", "hour", "day", "week", "month", "year", "weekday"),
    sort_by="weekday",
)

LOG_LINES_QUARANTINE = TableSpec(
    "log_lines_quarantine",
    _schema(("source_file", T.StringType()), ("line_no", T.LongType()), ("line", T.StringType())),
    kind="quarantine",
)

SONG_FILES_QUARANTINE = TableSpec(
    "song_files_quarantine",
    _schema(("path", T.StringType()), ("body", T.StringType())),
    kind="quarantine",
)

LOADED_SONG_FILES = TableSpec(
    "loaded_song_files",
    _schema(("source_file", T.StringType()), ("table_name", T.StringType())),
    kind="manifest",
)

STAGING_TABLES = (STAGING_EVENTS, STAGING_SONGS)
STAR_TABLES = (SONGPLAYS, USERS, SONGS, ARTISTS, TIME)
ALL_TABLES = STAGING_TABLES + STAR_TABLES
TABLES = {t.name: t for t in ALL_TABLES + (LOG_LINES_QUARANTINE, SONG_FILES_QUARANTINE,
                                         LOADED_SONG_FILES)}

# Order in which the post-load check reports the star tables.
ROW_COUNT_ORDER = ("songplays", "users", "artists", "songs", "time")

# Columns the declared NOT NULL constraints cover, as the load checks them
# (the surrogate id is generated, so it is not counted before the write).
REQUIRED_BEFORE_WRITE = (
    ("songplays", ("start_time", "user_id", "song_id", "artist_id", "session_id")),
    ("users", ("user_id",)),
    ("songs", ("artist_id",)),
    ("artists", ("artist_id",)),
    ("time", ("start_time", "hour", "day", "week", "month", "year", "weekday")),
)
