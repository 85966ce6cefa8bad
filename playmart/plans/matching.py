"""Reports on the play-to-catalog match and on catalog consistency.

Inputs are the typed log and the typed catalog (``log_events`` and
``song_catalog`` layouts). The fact's rows are the (play, catalog row) pairs
of :func:`playmart.plans.star.matched_pairs`; reports that only need counts per
key reduce the plays to one row per (key, ...) group before joining, so the
join shuffles distinct keys, not plays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.text import loose_text
from playmart.functions.time import file_date, iso_week_start, weekday_number
from playmart.plans import star
from playmart.plans.star_jobs import STAGED_CTES_SQL
from playmart.sources.staging import catalog_records, staged_events, staged_songs


def _n():
    return F.count(F.lit(1))


def _pairs(log: DataFrame, catalog: DataFrame) -> DataFrame:
    return star.matched_pairs(staged_events(log), staged_songs(catalog))


def _fact(log: DataFrame, catalog: DataFrame) -> DataFrame:
    return star.songplay_rows(staged_events(log), staged_songs(catalog))


# -- catalog consistency ------------------------------------------------------

def artist_profile_conflicts(catalog: DataFrame) -> DataFrame:
    """Artist ids whose records disagree on name, location or coordinates."""
    profile = F.struct("artist_name", "artist_location", "artist_latitude", "artist_longitude")
    return (catalog.groupBy("artist_id")
            .agg(F.countDistinct(profile).alias("variants"),
                 F.countDistinct("artist_name").alias("names"),
                 F.countDistinct("artist_location").alias("locations"),
                 F.countDistinct("song_id").alias("songs"))
            .where(F.col("variants") >= 2))


def song_id_conflicts(catalog: DataFrame) -> DataFrame:
    """Song ids delivered in two or more files, and how far the copies agree."""
    version = F.struct("title", "artist_id", "artist_name", "duration", "year")
    return (catalog.groupBy("song_id")
            .agg(F.countDistinct("source_file").alias("files"),
                 F.countDistinct(version).alias("variants"),
                 F.min("duration").alias("min_duration"),
                 F.max("duration").alias("max_duration"),
                 F.countDistinct("year").alias("years"))
            .where(F.col("files") >= 2))


# -- match quality --------------------------------------------------------------

def catalog_match_rate_daily(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per delivery day: plays, and how many the exact join keeps, loses or multiplies."""
    songs = catalog_records(catalog)
    per_key = (songs.where(F.col("title").isNotNull() & F.col("artist_name").isNotNull())
               .groupBy("title", "artist_name").agg(_n().alias("m")))
    plays = (log.where(F.col("page") == "NextSong")
             .groupBy(file_date("source_file").alias("file_date"), "song", "artist")
             .agg(_n().alias("n")))
    joined = plays.join(per_key, (plays["song"] == per_key["title"])
                        & (plays["artist"] == per_key["artist_name"]), "left")
    m = F.coalesce(F.col("m"), F.lit(0))
    return (joined.groupBy("file_date")
            .agg(F.sum("n").alias("plays"),
                 F.sum(F.when(m >= 1, F.col("n")).otherwise(0)).alias("matched"),
                 F.sum(F.when(m == 0, F.col("n")).otherwise(0)).alias("unmatched"),
                 F.sum(F.when(m >= 2, F.col("n")).otherwise(0)).alias("multi_matched"),
                 F.sum(F.col("n") * m).alias("songplays_rows"))
            .select("file_date", *[F.col(c).cast("bigint") for c in
                                   ("plays", "matched", "unmatched", "multi_matched",
                                    "songplays_rows")],
                    (F.col("matched") / F.col("plays")).alias("match_rate")))


def unmatched_plays(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Unmatched (song, artist) texts with play and listener counts and a loose-match hint."""
    per_text = (log.where(F.col("page") == "NextSong").groupBy("song", "artist")
                .agg(_n().alias("plays"), F.countDistinct("userId").alias("listeners")))
    exact = catalog.select("title", "artist_name").distinct()
    unmatched = per_text.join(exact, (per_text["song"] == exact["title"])
                              & (per_text["artist"] == exact["artist_name"]), "left_anti")
    loose = (catalog.select(loose_text("title").alias("lt"), loose_text("artist_name").alias("la"))
             .where(F.col("lt").isNotNull() & F.col("la").isNotNull()).distinct())
    hinted = unmatched.join(loose, (loose_text(unmatched["song"]) == loose["lt"])
                            & (loose_text(unmatched["artist"]) == loose["la"]), "left")
    return hinted.select("song", "artist", "plays", "listeners",
                         F.col("lt").isNotNull().alias("near_match"))


def normalized_song_match(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Plays matched to catalog rows on trimmed, lower-cased title and artist name."""
    # The join moves each text once, as it is compared; a hash tells whether it was written alike too.
    plays = staged_events(log).where(F.col("page") == "NextSong").select(
        F.col("ts").alias("start_time"), F.col("userId").alias("user_id"), "level",
        F.col("sessionId").cast("string").alias("session_id"), "location", F.col("userAgent").alias("user_agent"),
        loose_text("song").alias("_song"), loose_text("artist").alias("_artist"), F.xxhash64("song", "artist").alias("_played"))
    songs = staged_songs(catalog).select(
        "song_id", "artist_id", loose_text("title").alias("_song"), loose_text("artist_name").alias("_artist"),
        F.xxhash64("title", "artist_name").alias("_listed"))
    return plays.join(songs, ["_song", "_artist"]).select(
        "start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent",
        (F.col("_played") == F.col("_listed")).alias("exact"))


# -- breakdowns of the fact ---------------------------------------------------------

def plays_by_release_decade(log: DataFrame, catalog: DataFrame) -> DataFrame:
    pairs = _pairs(log, catalog)
    year = F.col("year").cast("bigint")
    decade = F.when(year == 0, F.lit("unknown")).otherwise(
        F.concat((F.floor(year / 10) * 10).cast("bigint").cast("string"), F.lit("s")))
    return (pairs.groupBy(decade.alias("decade"))
            .agg(_n().alias("plays"), F.countDistinct("song_id").alias("songs"),
                 F.countDistinct("userId").alias("listeners")))


def plays_by_artist_geo_cell(log: DataFrame, catalog: DataFrame) -> DataFrame:
    pairs = _pairs(log, catalog).where(
        F.col("artist_latitude").isNotNull() & F.col("artist_longitude").isNotNull())
    return (pairs.groupBy(F.floor("artist_latitude").cast("int").alias("cell_lat"),
                          F.floor("artist_longitude").cast("int").alias("cell_lon"))
            .agg(_n().alias("plays"), F.countDistinct("artist_id").alias("artists"),
                 F.countDistinct("userId").alias("listeners")))


def plays_by_weekday_hour(log: DataFrame, catalog: DataFrame) -> DataFrame:
    fact = _fact(log, catalog)
    return (fact.groupBy(weekday_number("start_time").cast("int").alias("weekday"),
                         F.hour("start_time").cast("int").alias("hour"))
            .agg(_n().alias("plays"), F.countDistinct("user_id").alias("listeners")))


def _top_ranked(counts: DataFrame, part: str, order: str, k: int) -> DataFrame:
    """Rows whose rank (1 + rows with a higher count in the partition) is at most k.

    Runs over per-key counts, so each window partition holds one row per
    distinct key of its group, not one per play.
    """
    w = Window.partitionBy(part).orderBy(F.desc(order))
    return counts.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= k)


def top_songs_per_day(log: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    fact = _fact(log, catalog)
    counts = fact.groupBy(F.to_date("start_time").alias("day"), "song_id").agg(_n().alias("plays"))
    return _top_ranked(counts, "day", "plays", k)


def top_artists_per_location(log: DataFrame, catalog: DataFrame, k: int = 5) -> DataFrame:
    fact = _fact(log, catalog).where(F.col("location").isNotNull())
    counts = fact.groupBy("location", "artist_id").agg(_n().alias("plays"))
    return _top_ranked(counts, "location", "plays", k)


def artist_weekly_trend(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Weekly plays per artist against the week before (a self-join on week - 7 days)."""
    fact = _fact(log, catalog)
    weekly = (fact.groupBy("artist_id", iso_week_start(F.to_date("start_time")).alias("week_start"))
              .agg(_n().alias("plays")))
    prev = weekly.select("artist_id", F.date_add("week_start", 7).alias("week_start"),
                         F.col("plays").alias("prev_plays"))
    out = weekly.join(prev, ["artist_id", "week_start"], "left")
    pp = F.coalesce(F.col("prev_plays"), F.lit(0)).cast("bigint")
    return out.select("artist_id", "week_start", "plays", pp.alias("prev_plays"),
                      F.when(pp == 0, F.lit(None).cast("double"))
                      .otherwise((F.col("plays") - pp) / pp).alias("change"))


# -- Reference SQL (DuckDB dialect) over the views log_events and song_catalog -----

_LOOSE = "lower(regexp_replace({}, '^\\s+|\\s+$', '', 'g'))"

ARTIST_PROFILE_CONFLICTS_SQL = """
SELECT artist_id,
       COUNT(DISTINCT (artist_name, artist_location, artist_latitude, artist_longitude))
         AS variants,
       COUNT(DISTINCT artist_name) AS names, COUNT(DISTINCT artist_location) AS locations,
       COUNT(DISTINCT song_id) AS songs
FROM song_catalog GROUP BY artist_id HAVING variants >= 2"""

SONG_ID_CONFLICTS_SQL = """
SELECT song_id, COUNT(DISTINCT source_file) AS files,
       COUNT(DISTINCT (title, artist_id, artist_name, duration, year)) AS variants,
       MIN(duration) AS min_duration, MAX(duration) AS max_duration,
       COUNT(DISTINCT year) AS years
FROM song_catalog GROUP BY song_id HAVING files >= 2"""

CATALOG_MATCH_RATE_DAILY_SQL = """
WITH ss AS (SELECT DISTINCT * FROM song_catalog),
k AS (SELECT title, artist_name, COUNT(*) AS m FROM ss
      WHERE title IS NOT NULL AND artist_name IS NOT NULL GROUP BY 1, 2),
p AS (SELECT CAST(regexp_extract(source_file, '(\\d{4}-\\d{2}-\\d{2})', 1) AS DATE) AS fd,
             song, artist FROM log_events WHERE page = 'NextSong'),
j AS (SELECT fd, COALESCE(k.m, 0) AS m FROM p
      LEFT JOIN k ON p.song = k.title AND p.artist = k.artist_name)
SELECT fd AS file_date, COUNT(*) AS plays, COUNT(*) FILTER (WHERE m >= 1) AS matched,
       COUNT(*) FILTER (WHERE m = 0) AS unmatched,
       COUNT(*) FILTER (WHERE m >= 2) AS multi_matched,
       CAST(SUM(m) AS BIGINT) AS songplays_rows,
       COUNT(*) FILTER (WHERE m >= 1) / COUNT(*) AS match_rate
FROM j GROUP BY fd"""

UNMATCHED_PLAYS_SQL = f"""
WITH p AS (SELECT song, artist, COUNT(*) AS plays, COUNT(DISTINCT userId) AS listeners
           FROM log_events WHERE page = 'NextSong' GROUP BY song, artist),
u AS (SELECT * FROM p WHERE NOT EXISTS (
        SELECT 1 FROM song_catalog c WHERE c.title = p.song AND c.artist_name = p.artist)),
l AS (SELECT DISTINCT {_LOOSE.format('title')} AS lt, {_LOOSE.format('artist_name')} AS la
      FROM song_catalog)
SELECT song, artist, plays, listeners,
       EXISTS (SELECT 1 FROM l WHERE l.lt = {_LOOSE.format('u.song')}
               AND l.la = {_LOOSE.format('u.artist')}) AS near_match
FROM u"""

NORMALIZED_SONG_MATCH_SQL = STAGED_CTES_SQL + f"""
SELECT e.ts AS start_time, e.userId AS user_id, e.level, s.song_id, s.artist_id,
       CAST(e.sessionId AS VARCHAR) AS session_id, e.location, e.userAgent AS user_agent,
       COALESCE(e.song = s.title AND e.artist = s.artist_name, false) AS exact
FROM ev e JOIN ss s ON {_LOOSE.format('e.song')} = {_LOOSE.format('s.title')}
 AND {_LOOSE.format('e.artist')} = {_LOOSE.format('s.artist_name')}
WHERE e.page = 'NextSong'"""

PLAYS_BY_RELEASE_DECADE_SQL = STAGED_CTES_SQL + """
SELECT CASE WHEN song_year = 0 THEN 'unknown'
            ELSE CAST(song_year // 10 * 10 AS VARCHAR) || 's' END AS decade,
       COUNT(*) AS plays, COUNT(DISTINCT song_id) AS songs,
       COUNT(DISTINCT user_id) AS listeners
FROM sp GROUP BY 1"""

PLAYS_BY_ARTIST_GEO_CELL_SQL = STAGED_CTES_SQL + """
SELECT CAST(floor(artist_latitude) AS INTEGER) AS cell_lat,
       CAST(floor(artist_longitude) AS INTEGER) AS cell_lon,
       COUNT(*) AS plays, COUNT(DISTINCT artist_id) AS artists,
       COUNT(DISTINCT user_id) AS listeners
FROM sp WHERE artist_latitude IS NOT NULL AND artist_longitude IS NOT NULL GROUP BY 1, 2"""

PLAYS_BY_WEEKDAY_HOUR_SQL = STAGED_CTES_SQL + """
SELECT CAST(dayofweek(start_time) AS INTEGER) AS weekday,
       CAST(hour(start_time) AS INTEGER) AS hour, COUNT(*) AS plays,
       COUNT(DISTINCT user_id) AS listeners
FROM sp GROUP BY 1, 2"""

TOP_SONGS_PER_DAY_SQL = STAGED_CTES_SQL + """,
c AS (SELECT CAST(start_time AS DATE) AS day, song_id, COUNT(*) AS plays FROM sp GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY day ORDER BY plays DESC) AS INTEGER) AS rank
      FROM c)
SELECT day, song_id, plays, rank FROM r WHERE rank <= 10"""

TOP_ARTISTS_PER_LOCATION_SQL = STAGED_CTES_SQL + """,
c AS (SELECT location, artist_id, COUNT(*) AS plays FROM sp WHERE location IS NOT NULL
      GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY location ORDER BY plays DESC) AS INTEGER)
             AS rank FROM c)
SELECT location, artist_id, plays, rank FROM r WHERE rank <= 5"""

ARTIST_WEEKLY_TREND_SQL = STAGED_CTES_SQL + """,
w AS (SELECT artist_id, CAST(date_trunc('week', CAST(start_time AS DATE)) AS DATE) AS week_start,
             COUNT(*) AS plays FROM sp GROUP BY 1, 2)
SELECT a.artist_id, a.week_start, a.plays, COALESCE(b.plays, 0) AS prev_plays,
       CASE WHEN COALESCE(b.plays, 0) = 0 THEN NULL
            ELSE (a.plays - b.plays) / b.plays END AS change
FROM w a LEFT JOIN w b ON a.artist_id = b.artist_id AND b.week_start = a.week_start - 7"""
