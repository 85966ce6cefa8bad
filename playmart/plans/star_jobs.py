"""Star builds and reports run over a folder of typed source records.

Every function here takes ``(spark, source_dir)``: ``source_dir`` holds the
Parquet copies of the activity log (``log_events``) and the song catalog
(``song_catalog``). They are converted to the staging schemas and run through
the same builders the load jobs use. Builds that the warehouse stores with a
physical layout write their table into a warehouse of their own below the
session's shared checkpoint folder and return the table as read back, so the
layout (buckets, sort order, not-null checks) is exercised on every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.plans import reports, star
from playmart.sources.tables import staged_inputs
from playmart.warehouse import Warehouse, load_star as _load_star, table_row_counts as _counts

DEFAULT_RANGE = ("2018-11-15 00:00:00", "2018-12-01 00:00:00")


def _built(spark: SparkSession, source_dir: str, name: str, df: DataFrame) -> DataFrame:
    wh = Warehouse.scratch(spark, name)
    wh.write(name, df)
    return wh.table(name)


def build_songplays(spark: SparkSession, source_dir: str) -> DataFrame:
    events, songs = staged_inputs(spark, source_dir)
    return _built(spark, source_dir, "songplays", star.songplays(events, songs))


def build_users(spark: SparkSession, source_dir: str) -> DataFrame:
    events, _ = staged_inputs(spark, source_dir)
    return _built(spark, source_dir, "users", star.users(events))


def build_songs(spark: SparkSession, source_dir: str) -> DataFrame:
    _, songs = staged_inputs(spark, source_dir)
    return _built(spark, source_dir, "songs", star.songs(songs))


def build_artists(spark: SparkSession, source_dir: str) -> DataFrame:
    _, songs = staged_inputs(spark, source_dir)
    return _built(spark, source_dir, "artists", star.artists(songs))


def build_time(spark: SparkSession, source_dir: str) -> DataFrame:
    events, _ = staged_inputs(spark, source_dir)
    return _built(spark, source_dir, "time", star.time(events))


def build_play_time_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    events, songs = staged_inputs(spark, source_dir)
    return _built(spark, source_dir, "time", star.play_time(events, songs))


def load_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the typed records, then build all five star tables; their row counts."""
    from playmart.schemas import STAGING_EVENTS, STAGING_SONGS
    events, songs = staged_inputs(spark, source_dir)
    wh = Warehouse.scratch(spark, "star")
    wh.write(STAGING_EVENTS, events)
    wh.write(STAGING_SONGS, songs)
    return _load_star(wh)


def _star_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    events, songs = staged_inputs(spark, source_dir)
    return {
        "songplays": star.songplays(events, songs),
        "users": star.users(events),
        "songs": star.songs(songs),
        "artists": star.artists(songs),
        "time": star.time(events),
    }


def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the five star tables, built into a warehouse and counted there."""
    from playmart.schemas import STAGING_EVENTS, STAGING_SONGS
    events, songs = staged_inputs(spark, source_dir)
    wh = Warehouse.scratch(spark, "counts")
    wh.write(STAGING_EVENTS, events)
    wh.write(STAGING_SONGS, songs)
    _load_star(wh)
    return _counts(wh)


def plays_by_artist(spark: SparkSession, source_dir: str) -> DataFrame:
    events, songs = staged_inputs(spark, source_dir)
    return reports.plays_by_artist(star.songplay_rows(events, songs), star.artists(songs))


def plays_by_level(spark: SparkSession, source_dir: str) -> DataFrame:
    events, songs = staged_inputs(spark, source_dir)
    return reports.plays_by_level(star.songplay_rows(events, songs))


def plays_on_weekday(spark: SparkSession, source_dir: str, weekday: int = 6) -> DataFrame:
    events, songs = staged_inputs(spark, source_dir)
    return reports.plays_on_weekday(star.songplays(events, songs), star.time(events), weekday)


def songplays_in_time_range(spark: SparkSession, source_dir: str, lo=DEFAULT_RANGE[0],
                            hi=DEFAULT_RANGE[1]) -> DataFrame:
    """Fact rows in ``[lo, hi)``, read from the fact as stored (sorted by start_time)."""
    fact = build_songplays(spark, source_dir)
    return reports.songplays_in_range(fact, lo, hi)


def users_with_level(spark: SparkSession, source_dir: str, level: str = "paid") -> DataFrame:
    users = build_users(spark, source_dir)
    return reports.users_on_level(users, level)


def songs_with_artists(spark: SparkSession, source_dir: str) -> DataFrame:
    """Songs joined to artists, both read back as tables bucketed on artist_id."""
    _, songs = staged_inputs(spark, source_dir)
    wh = Warehouse.scratch(spark, "songs-artists")
    wh.write("songs", star.songs(songs))
    wh.write("artists", star.artists(songs))
    return reports.songs_with_artists(wh.table("songs"), wh.table("artists"))


def primary_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.primary_key_report(_star_tables(spark, source_dir))


def required_column_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    events, songs = staged_inputs(spark, source_dir)
    return reports.required_column_nulls(events, songs)


def star_referential_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.star_referential_check(_star_tables(spark, source_dir))


# -- Reference SQL (DuckDB dialect) over the typed source tables --------------
# Views: log_events, song_catalog. Used by the tests to state what each query
# returns; queries that output generated surrogate ids have none, since which
# row gets which id is left open.

STAGED_CTES_SQL = """
WITH ev AS (
  SELECT artist, auth, firstName, gender, CAST(itemInSession AS VARCHAR) AS itemInSession,
         lastName, length, level, location, method, page,
         CAST(registration AS DECIMAL(18,0)) AS registration,
         CAST(sessionId AS DECIMAL(18,0)) AS sessionId, song,
         CAST(status AS DECIMAL(18,0)) AS status, epoch_ms(ts) AS ts, userAgent, userId
  FROM log_events),
ss AS (
  SELECT DISTINCT artist_id, artist_latitude, artist_location, artist_longitude, artist_name,
         duration, num_songs, song_id, title, year, source_file
  FROM song_catalog),
sp AS (
  SELECT e.ts AS start_time, e.userId AS user_id, e.level, s.song_id, s.artist_id,
         CAST(e.sessionId AS VARCHAR) AS session_id, e.location, e.userAgent AS user_agent,
         s.year AS song_year, s.artist_latitude, s.artist_longitude
  FROM ev e JOIN ss s ON e.song = s.title AND e.artist = s.artist_name
  WHERE e.page = 'NextSong'),
users AS (
  SELECT DISTINCT userId AS user_id, firstName AS first_name, lastName AS last_name,
         gender, level FROM ev),
songs AS (
  SELECT song_id, title, artist_id, CAST(year AS VARCHAR) AS year, duration FROM ss),
artists AS (
  SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
         artist_latitude AS latitude, artist_longitude AS longitude FROM ss),
time AS (
  SELECT ts AS start_time, CAST(hour(ts) AS INTEGER) AS hour, CAST(day(ts) AS INTEGER) AS day,
         CAST(week(ts) AS INTEGER) AS week, CAST(month(ts) AS INTEGER) AS month,
         CAST(year(ts) AS INTEGER) AS year, CAST(dayofweek(ts) AS VARCHAR) AS weekday
  FROM ev)
"""

BUILD_USERS_SQL = STAGED_CTES_SQL + "SELECT * FROM users"
BUILD_SONGS_SQL = STAGED_CTES_SQL + "SELECT * FROM songs"
BUILD_ARTISTS_SQL = STAGED_CTES_SQL + "SELECT * FROM artists"
BUILD_TIME_SQL = STAGED_CTES_SQL + "SELECT * FROM time"
BUILD_PLAY_TIME_DIMENSION_SQL = STAGED_CTES_SQL + """
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour,
       CAST(day(start_time) AS INTEGER) AS day, CAST(week(start_time) AS INTEGER) AS week,
       CAST(month(start_time) AS INTEGER) AS month, CAST(year(start_time) AS INTEGER) AS year,
       CAST(dayofweek(start_time) AS VARCHAR) AS weekday
FROM (SELECT DISTINCT start_time FROM sp)"""

PLAYS_BY_ARTIST_SQL = STAGED_CTES_SQL + """
SELECT a.name AS artist_name, COUNT(*) AS songplay_count
FROM sp JOIN artists a ON sp.artist_id = a.artist_id
GROUP BY a.artist_id, a.name ORDER BY songplay_count DESC"""

PLAYS_BY_LEVEL_SQL = STAGED_CTES_SQL + """
SELECT level, COUNT(*) AS songplay_count FROM sp GROUP BY level"""

TABLE_ROW_COUNTS_SQL = STAGED_CTES_SQL + """
SELECT 'songplays' AS table_name, COUNT(*) AS row_count FROM sp
UNION ALL SELECT 'users', COUNT(*) FROM users
UNION ALL SELECT 'artists', COUNT(*) FROM artists
UNION ALL SELECT 'songs', COUNT(*) FROM songs
UNION ALL SELECT 'time', COUNT(*) FROM time"""

PRIMARY_KEY_REPORT_SQL = STAGED_CTES_SQL + """
SELECT 'users' AS table_name, user_id AS key_value, COUNT(*) AS row_count
FROM users GROUP BY user_id HAVING COUNT(*) > 1
UNION ALL SELECT 'songs', song_id, COUNT(*) FROM songs GROUP BY song_id HAVING COUNT(*) > 1
UNION ALL SELECT 'artists', artist_id, COUNT(*) FROM artists GROUP BY artist_id HAVING COUNT(*) > 1
UNION ALL SELECT 'time', strftime(start_time, '%Y-%m-%d %H:%M:%S.%g'), COUNT(*)
FROM time GROUP BY start_time HAVING COUNT(*) > 1"""

REQUIRED_COLUMN_NULLS_SQL = STAGED_CTES_SQL + """
SELECT 'songplays' AS table_name, 'start_time' AS column_name,
       COUNT(*) FILTER (WHERE start_time IS NULL) AS null_count FROM sp
UNION ALL SELECT 'songplays', 'user_id', COUNT(*) FILTER (WHERE user_id IS NULL) FROM sp
UNION ALL SELECT 'songplays', 'song_id', COUNT(*) FILTER (WHERE song_id IS NULL) FROM sp
UNION ALL SELECT 'songplays', 'artist_id', COUNT(*) FILTER (WHERE artist_id IS NULL) FROM sp
UNION ALL SELECT 'songplays', 'session_id', COUNT(*) FILTER (WHERE session_id IS NULL) FROM sp
UNION ALL SELECT 'users', 'user_id', COUNT(*) FILTER (WHERE userId IS NULL)
          FROM (SELECT DISTINCT userId, firstName, lastName, gender, level FROM ev)
UNION ALL SELECT 'songs', 'artist_id', COUNT(*) FILTER (WHERE artist_id IS NULL) FROM ss
UNION ALL SELECT 'artists', 'artist_id', COUNT(*) FILTER (WHERE artist_id IS NULL)
          FROM (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM ss)
UNION ALL SELECT 'time', 'start_time', COUNT(*) FILTER (WHERE start_time IS NULL) FROM time
UNION ALL SELECT 'time', 'hour', COUNT(*) FILTER (WHERE hour IS NULL) FROM time
UNION ALL SELECT 'time', 'day', COUNT(*) FILTER (WHERE day IS NULL) FROM time
UNION ALL SELECT 'time', 'week', COUNT(*) FILTER (WHERE week IS NULL) FROM time
UNION ALL SELECT 'time', 'month', COUNT(*) FILTER (WHERE month IS NULL) FROM time
UNION ALL SELECT 'time', 'year', COUNT(*) FILTER (WHERE year IS NULL) FROM time
UNION ALL SELECT 'time', 'weekday', COUNT(*) FILTER (WHERE weekday IS NULL) FROM time"""

STAR_REFERENTIAL_CHECK_SQL = STAGED_CTES_SQL + """,
dk AS (
  SELECT 'song' AS link, song_id AS k, COUNT(*) AS n FROM songs GROUP BY song_id
  UNION ALL SELECT 'artist', artist_id, COUNT(*) FROM artists GROUP BY artist_id
  UNION ALL SELECT 'user', user_id, COUNT(*) FROM users GROUP BY user_id
  UNION ALL SELECT 'time', CAST(start_time AS VARCHAR), COUNT(*) FROM time GROUP BY start_time),
fk AS (
  SELECT 'song' AS link, song_id AS k FROM sp
  UNION ALL SELECT 'artist', artist_id FROM sp
  UNION ALL SELECT 'user', user_id FROM sp
  UNION ALL SELECT 'time', CAST(start_time AS VARCHAR) FROM sp)
SELECT fk.link, COUNT(*) FILTER (WHERE dk.n IS NULL) AS missing,
       COUNT(*) FILTER (WHERE dk.n >= 2) AS multiplied
FROM fk LEFT JOIN dk ON fk.link = dk.link AND fk.k = dk.k GROUP BY fk.link"""

USERS_WITH_LEVEL_SQL = STAGED_CTES_SQL + "SELECT * FROM users WHERE level = 'paid'"

SONGS_WITH_ARTISTS_SQL = STAGED_CTES_SQL + """
SELECT s.song_id, s.title, s.year, s.duration, s.artist_id, a.name, a.location, a.latitude,
       a.longitude
FROM songs s JOIN artists a ON s.artist_id = a.artist_id"""

LOAD_STAR_SQL = STAGED_CTES_SQL + """
SELECT 'songplays' AS table_name, COUNT(*) AS row_count FROM sp
UNION ALL SELECT 'users', COUNT(*) FROM users
UNION ALL SELECT 'songs', COUNT(*) FROM songs
UNION ALL SELECT 'artists', COUNT(*) FROM artists
UNION ALL SELECT 'time', COUNT(*) FROM time"""
