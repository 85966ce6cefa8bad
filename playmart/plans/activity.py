"""Activity reports over the raw activity log (no catalog needed).

Input is the typed log (``log_events`` layout: ``ts`` in epoch milliseconds,
``source_file`` naming the daily file that delivered the record). Days are UTC
calendar days of ``ts``. All grouping runs as hash aggregates with a map-side
partial step, so a hot user or a hot day is reduced before the shuffle; exact
distinct counts expand into (group, value) pairs that are also de-duplicated
map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.functions.text import is_blank, platform_of, states_of
from playmart.functions.time import MS_PER_DAY, epoch_ms_to_timestamp, file_date, utc_day

def _play():
    return F.col("page") == "NextSong"


def _known():
    return F.col("userId") != ""


def _count(cond=None):
    return F.count(F.lit(1)) if cond is None else F.count(F.when(cond, 1))


def _ratio(num, den):
    return F.when(den == 0, F.lit(None).cast("double")).otherwise(num / den)


# -- daily volume ---------------------------------------------------------

def daily_plays_and_listeners(log: DataFrame) -> DataFrame:
    return (log.where(_play()).groupBy(utc_day("ts").alias("day"))
            .agg(_count().alias("plays"),
                 F.countDistinct("userId").alias("listeners"),
                 F.countDistinct("sessionId").alias("sessions"),
                 (F.sum("length") / 3600.0).alias("hours")))


def page_counts_daily(log: DataFrame) -> DataFrame:
    return (log.groupBy(utc_day("ts").alias("day"), "page")
            .agg(_count().alias("events"), F.countDistinct("userId").alias("users")))


def paid_share_daily(log: DataFrame) -> DataFrame:
    paid = F.col("level") == "paid"
    return (log.where(_play()).groupBy(utc_day("ts").alias("day"))
            .agg(_count().alias("plays"), _count(paid).alias("paid_plays"),
                 F.countDistinct(F.when(paid, F.col("userId"))).alias("paid_listeners"))
            .select("day", "plays", "paid_plays",
                    (F.col("paid_plays") / F.col("plays")).alias("paid_share"),
                    "paid_listeners"))


def error_rate_daily(log: DataFrame) -> DataFrame:
    err = (F.col("page") == "Error") | (F.col("status") == 404)
    return (log.groupBy(utc_day("ts").alias("day"))
            .agg(_count().alias("requests"), _count(err).alias("errors"),
                 F.countDistinct(F.when(err, F.col("userId"))).alias("error_users"))
            .select("day", "requests", "errors",
                    (F.col("errors") / F.col("requests")).alias("error_rate"), "error_users"))


# -- breakdowns -------------------------------------------------------------

def plays_by_gender_level(log: DataFrame) -> DataFrame:
    return (log.where(_play() & _known()).groupBy("gender", "level")
            .agg(_count().alias("plays"), F.countDistinct("userId").alias("listeners")))


def plays_by_platform(log: DataFrame) -> DataFrame:
    return (log.where(_play() & F.col("userAgent").isNotNull())
            .groupBy(platform_of("userAgent").alias("platform"))
            .agg(_count().alias("plays"), F.countDistinct("userId").alias("listeners")))


def plays_by_state(log: DataFrame) -> DataFrame:
    """A play counts once for each distinct state of its listener's metro area."""
    plays = log.where(_play() & F.col("location").contains(", "))
    return (plays.select("userId", F.explode(states_of("location")).alias("state"))
            .groupBy("state")
            .agg(_count().alias("plays"), F.countDistinct("userId").alias("listeners")))


def user_listening_summary(log: DataFrame) -> DataFrame:
    ts = epoch_ms_to_timestamp("ts")
    return (log.where(_play() & _known()).groupBy(F.col("userId").alias("user_id"))
            .agg(_count().alias("plays"),
                 F.countDistinct("sessionId").alias("sessions"),
                 F.countDistinct("song", "artist").alias("distinct_songs"),
                 F.countDistinct("artist").alias("distinct_artists"),
                 F.countDistinct(utc_day("ts")).alias("active_days"),
                 F.min(ts).alias("first_play"), F.max(ts).alias("last_play"),
                 (F.sum("length") / 3600.0).alias("hours")))


def advert_exposure_free_users(log: DataFrame) -> DataFrame:
    free = F.col("level") == "free"
    return (log.where(_known())
            .groupBy(F.col("userId").alias("user_id"), utc_day("ts").alias("day"))
            .agg(_count(free).alias("_free_records"),
                 _count(F.col("page") == "Roll Advert").alias("adverts"),
                 _count(_play() & free).alias("free_plays"))
            .where(F.col("_free_records") > 0)
            .select("user_id", "day", "adverts", "free_plays",
                    _ratio(F.col("adverts"), F.col("free_plays")).alias("adverts_per_play")))


# -- feed quality ---------------------------------------------------------------

def late_arrivals_report(log: DataFrame) -> DataFrame:
    fd = file_date("source_file")
    ed = utc_day("ts")
    late = ed < fd
    return (log.groupBy("source_file")
            .agg(F.first(fd).alias("file_date"), _count().alias("records"),
                 _count(late).alias("late_records"),
                 F.max(F.when(late, F.datediff(fd, ed))).cast("int").alias("max_days_late"),
                 _count(ed > fd).alias("early_records")))


def log_column_profile(log: DataFrame) -> DataFrame:
    """Nulls, blanks and distinct values of every column, in one pass over the log.

    Each row is unpivoted into (column, value-as-text) pairs; de-duplicating the
    pairs map-side and then per column gives exact distinct counts for all
    columns with one shuffle.
    """
    dtypes = dict(log.dtypes)
    names = log.columns
    entries = F.array(*[
        F.struct(F.lit(i).alias("i"), F.col(f"`{c}`").cast("string").alias("v"),
                 (is_blank(F.col(f"`{c}`")) if dtypes[c] == "string"
                  else F.lit(False)).alias("b"))
        for i, c in enumerate(names)])
    cells = log.select(F.explode(entries).alias("e")).select("e.i", "e.v", "e.b")
    per_value = cells.groupBy("i", "v").agg(_count().alias("n"),
                                             F.max("b").alias("b"))
    per_col = per_value.groupBy("i").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.coalesce(F.sum(F.when(F.col("b") & F.col("v").isNotNull(), F.col("n"))),
                   F.lit(0)).alias("blanks"),
        F.count(F.col("v")).alias("distinct_values"))
    meta = log.sparkSession.createDataFrame(
        [(i, c, dtypes[c] == "string") for i, c in enumerate(names)],
        "i int, column_name string, is_text boolean")
    return (meta.join(per_col, "i", "left")
            .select("column_name",
                    F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
                    F.coalesce(F.col("nulls"), F.lit(0)).cast("bigint").alias("nulls"),
                    F.when(F.col("is_text"), F.coalesce(F.col("blanks"), F.lit(0)))
                    .cast("bigint").alias("blanks"),
                    F.coalesce(F.col("distinct_values"), F.lit(0)).cast("bigint")
                    .alias("distinct_values")))


# -- engagement over time -----------------------------------------------------

def daily_active_users(log: DataFrame) -> DataFrame:
    """DAU, 7-day and 28-day active listeners for every day of the log's span.

    Works on distinct (user, day) pairs: each pair is projected onto the 28 days
    whose window it falls in, so no per-user ordering or global window is needed.
    """
    user_days = log.where(_play() & _known()).select("userId", utc_day("ts").alias("d")).distinct()
    spread = user_days.select("userId", "d", F.explode(F.sequence(F.lit(0), F.lit(27))).alias("k"))
    per_target = (spread.groupBy(F.date_add("d", F.col("k")).alias("day"), "userId")
                  .agg(F.min("k").alias("k")))
    counts = per_target.groupBy("day").agg(
        _count(F.col("k") == 0).alias("dau"), _count(F.col("k") <= 6).alias("wau"),
        _count().alias("mau"))
    span = user_days.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    return (days.join(counts, "day", "left")
            .select("day",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("dau", "wau", "mau")])
            .withColumn("stickiness", _ratio(F.col("dau"), F.col("mau"))))


def new_registrations_daily(log: DataFrame) -> DataFrame:
    """Sign-ups per registration day and those who played within seven days.

    Plays are first reduced to (user, day, first ts, last ts): a user played in
    [registered, registered + 7 days) exactly when some day's last play is at
    or after registration and its first play is before the end of the week.
    """
    rows = log.where(_known() & F.col("registration").isNotNull())
    reg = rows.groupBy("userId").agg(F.min("registration").alias("reg"))
    play_days = (rows.where(_play())
                 .groupBy("userId", utc_day("ts").alias("d"))
                 .agg(F.min("ts").alias("t0"), F.max("ts").alias("t1")))
    week = 7 * MS_PER_DAY
    listened = (reg.join(play_days, "userId")
                .where((F.col("t1") >= F.col("reg")) & (F.col("t0") < F.col("reg") + week))
                .select("userId").distinct().withColumn("_listened", F.lit(1)))
    return (reg.join(listened, "userId", "left")
            .groupBy(utc_day(F.col("reg")).alias("day"))
            .agg(_count().alias("new_users"),
                 _count(F.col("_listened").isNotNull()).alias("listened_7d")))


def weekly_retention_cohorts(log: DataFrame) -> DataFrame:
    from playmart.functions.time import iso_week_start
    user_weeks = (log.where(_play() & _known())
                  .select("userId", iso_week_start(utc_day("ts")).alias("week")).distinct())
    # One row per active week of a user, so this window is bounded by weeks per user.
    with_cohort = user_weeks.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("userId")))
    sizes = (with_cohort.where(F.col("week") == F.col("cohort_week"))
             .groupBy("cohort_week").agg(_count().alias("cohort_size")))
    active = (with_cohort.groupBy(
        "cohort_week",
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"))
        .agg(_count().alias("active_users")))
    return (active.join(sizes, "cohort_week")
            .select("cohort_week", "week_offset", "cohort_size", "active_users",
                    (F.col("active_users") / F.col("cohort_size")).alias("retention")))


def listening_streaks(log: DataFrame) -> DataFrame:
    """Longest run of consecutive play days per user (gaps and islands).

    Runs over distinct (user, day) pairs, so each user's window holds at most
    one row per calendar day.
    """
    days = (log.where(_play() & _known())
            .select(F.col("userId").alias("user_id"), utc_day("ts").alias("d")).distinct())
    w = Window.partitionBy("user_id").orderBy("d")
    islands = days.withColumn("_g", F.date_sub("d", F.row_number().over(w).cast("int")))
    runs = islands.groupBy("user_id", "_g").agg(
        F.min("d").alias("start"), _count().alias("len"))
    return (runs.groupBy("user_id").agg(
        F.max(F.struct(F.col("len"), F.negative(F.unix_date("start")).alias("neg"),
                       F.col("start"))).alias("best"),
        F.sum("len").alias("active_days"))
        .select("user_id", F.col("best.len").cast("int").alias("longest_streak"),
                F.col("best.start").alias("streak_start"),
                F.col("active_days").cast("int").alias("active_days")))


# -- subscription lifecycle -----------------------------------------------------

def churned_users(log: DataFrame) -> DataFrame:
    """Users with a cancellation confirmation, with tenure and plays before it.

    The per-user churn record (one row per churned user) is joined to those
    users' plays; AQE broadcasts it when small and otherwise splits the hot
    users' partitions of the play side.
    """
    rows = log.where(_known())
    churn = (rows.where(F.col("page") == "Cancellation Confirmation")
             .groupBy("userId")
             .agg(F.min(F.struct("ts", "level", "registration")).alias("c"))
             .select("userId", F.col("c.ts").alias("cts"), F.col("c.level").alias("level_at_churn"),
                     F.col("c.registration").alias("reg")))
    plays = rows.where(_play()).select("userId", F.col("ts").alias("pts"))
    before = (plays.join(churn.select("userId", "cts"), "userId")
              .where(F.col("pts") < F.col("cts"))
              .groupBy("userId").agg(_count().alias("plays_before"),
                                     F.max("pts").alias("last_pts")))
    return (churn.join(before, "userId", "left")
            .select(F.col("userId").alias("user_id"),
                    epoch_ms_to_timestamp("cts").alias("churned_at"),
                    "level_at_churn",
                    ((F.col("cts") - F.col("reg")) / MS_PER_DAY).cast("double").alias("tenure_days"),
                    F.coalesce(F.col("plays_before"), F.lit(0)).cast("bigint").alias("plays_before"),
                    epoch_ms_to_timestamp("last_pts").alias("last_play")))


def free_to_paid_conversions(log: DataFrame) -> DataFrame:
    rows = log.where(_known()).select("userId", "ts", "level", "page")
    first_free = (rows.where(F.col("level") == "free").groupBy("userId")
                  .agg(F.min("ts").alias("ff")))
    upgraded = (rows.where(F.col("level") == "paid").select("userId", "ts")
                .join(first_free, "userId")
                .where(F.col("ts") > F.col("ff"))
                .groupBy("userId", "ff").agg(F.min("ts").alias("up")))
    free_plays = (rows.where(_play() & (F.col("level") == "free")).select("userId", "ts")
                  .join(upgraded.select("userId", "up"), "userId")
                  .where(F.col("ts") < F.col("up"))
                  .groupBy("userId").agg(_count().alias("free_plays")))
    return (upgraded.join(free_plays, "userId", "left")
            .select(F.col("userId").alias("user_id"),
                    epoch_ms_to_timestamp("ff").alias("first_free"),
                    epoch_ms_to_timestamp("up").alias("upgraded_at"),
                    ((F.col("up") - F.col("ff")) / MS_PER_DAY).cast("double").alias("days_free"),
                    F.coalesce(F.col("free_plays"), F.lit(0)).cast("bigint").alias("free_plays")))


def upgrade_funnel(log: DataFrame) -> DataFrame:
    """Free sessions per day, those that viewed the upgrade page, and those that
    submitted the upgrade at or after their first view; one pass per session."""
    per_session = (log.where(_known()).groupBy("sessionId", "userId")
                   .agg(F.min("ts").alias("t0"),
                        F.max((F.col("level") == "free").cast("int")).alias("free"),
                        F.min(F.when(F.col("page") == "Upgrade", F.col("ts"))).alias("up"),
                        F.max(F.when(F.col("page") == "Submit Upgrade", F.col("ts"))).alias("sub")))
    viewed = F.col("up").isNotNull()
    submitted = viewed & (F.col("sub") >= F.col("up"))
    return (per_session.where(F.col("free") == 1)
            .groupBy(utc_day("t0").alias("day"))
            .agg(_count().alias("free_sessions"), _count(viewed).alias("viewed"),
                 _count(submitted).alias("submitted"))
            .withColumn("conversion", _ratio(F.col("submitted"), F.col("viewed"))))


# -- approximate reports ------------------------------------------------------------

def approx_distinct_listeners_daily(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct listeners per day; one fixed-size sketch per day."""
    return (log.where(_play()).groupBy(utc_day("ts").alias("day"))
            .agg(F.approx_count_distinct("userId", rsd).cast("bigint").alias("listeners_estimate")))


def approx_listeners_per_artist(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    return (log.where(_play() & F.col("artist").isNotNull() & _known()).groupBy("artist")
            .agg(F.approx_count_distinct("userId", rsd).cast("bigint").alias("listeners_estimate"),
                 _count().alias("plays")))


def approx_top_songs(log: DataFrame, k: int = 20) -> DataFrame:
    """The k most played (song, artist) pairs.

    Counts are exact (a partial-then-final hash aggregate, memory bounded by the
    number of distinct songs per task, spilling beyond it), and the top k are
    taken with a bounded per-partition heap (``orderBy`` + ``limit``).
    """
    return (log.where(_play() & F.col("song").isNotNull() & F.col("artist").isNotNull())
            .groupBy("song", "artist").agg(_count().cast("double").alias("plays_estimate"))
            .orderBy(F.desc("plays_estimate"), "song", "artist").limit(k))


def approx_play_length_quantiles(log: DataFrame, accuracy: int = 20000) -> DataFrame:
    q = F.percentile_approx("length", [0.5, 0.9, 0.99], accuracy)
    return (log.where(_play() & F.col("length").isNotNull()).groupBy("level")
            .agg(_count().alias("plays"), q.alias("q"))
            .select("level", "plays", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def sample_plays(log: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each play kept independently with probability ``fraction`` (Bernoulli sample).

    ``log`` is read from Parquet files. A record's file and place in it, hashed with
    ``seed``, decide, so the same files and seed give the same rows however they are split.
    """
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index", F.lit(seed))
    return log.where(_play() & (F.pmod(place, F.lit(1 << 30)) < fraction * (1 << 30)))


# -- Reference SQL (DuckDB dialect) over the view log_events ---------------------

_DAY = "CAST(epoch_ms(ts) AS DATE)"

DAILY_PLAYS_AND_LISTENERS_SQL = f"""
SELECT {_DAY} AS day, COUNT(*) AS plays, COUNT(DISTINCT userId) AS listeners,
       COUNT(DISTINCT sessionId) AS sessions, SUM(length) / 3600.0 AS hours
FROM log_events WHERE page = 'NextSong' GROUP BY 1"""

PAGE_COUNTS_DAILY_SQL = f"""
SELECT {_DAY} AS day, page, COUNT(*) AS events, COUNT(DISTINCT userId) AS users
FROM log_events GROUP BY 1, 2"""

PAID_SHARE_DAILY_SQL = f"""
SELECT day, plays, paid_plays, paid_plays / plays AS paid_share, paid_listeners FROM (
  SELECT {_DAY} AS day, COUNT(*) AS plays,
         COUNT(*) FILTER (WHERE level = 'paid') AS paid_plays,
         COUNT(DISTINCT userId) FILTER (WHERE level = 'paid') AS paid_listeners
  FROM log_events WHERE page = 'NextSong' GROUP BY 1)"""

ERROR_RATE_DAILY_SQL = f"""
SELECT day, requests, errors, errors / requests AS error_rate, error_users FROM (
  SELECT {_DAY} AS day, COUNT(*) AS requests,
         COUNT(*) FILTER (WHERE page = 'Error' OR status = 404) AS errors,
         COUNT(DISTINCT userId) FILTER (WHERE page = 'Error' OR status = 404) AS error_users
  FROM log_events GROUP BY 1)"""

PLAYS_BY_GENDER_LEVEL_SQL = """
SELECT gender, level, COUNT(*) AS plays, COUNT(DISTINCT userId) AS listeners
FROM log_events WHERE page = 'NextSong' AND userId <> '' GROUP BY 1, 2"""

PLAYS_BY_PLATFORM_SQL = """
SELECT CASE WHEN contains(userAgent, 'iPhone') THEN 'iPhone'
            WHEN contains(userAgent, 'iPad') THEN 'iPad'
            WHEN contains(userAgent, 'Macintosh') THEN 'Mac'
            WHEN contains(userAgent, 'Windows') THEN 'Windows'
            WHEN contains(userAgent, 'Linux') THEN 'Linux' ELSE 'Other' END AS platform,
       COUNT(*) AS plays, COUNT(DISTINCT userId) AS listeners
FROM log_events WHERE page = 'NextSong' AND userAgent IS NOT NULL GROUP BY 1"""

PLAYS_BY_STATE_SQL = """
SELECT state, COUNT(*) AS plays, COUNT(DISTINCT userId) AS listeners FROM (
  SELECT userId, unnest(list_distinct(string_split(
           regexp_extract(location, '^.*, (.*)$', 1), '-'))) AS state
  FROM log_events WHERE page = 'NextSong' AND contains(location, ', '))
GROUP BY state"""

USER_LISTENING_SUMMARY_SQL = f"""
SELECT userId AS user_id, COUNT(*) AS plays, COUNT(DISTINCT sessionId) AS sessions,
       COUNT(DISTINCT [song, artist]) FILTER (WHERE song IS NOT NULL AND artist IS NOT NULL)
         AS distinct_songs,
       COUNT(DISTINCT artist) AS distinct_artists, COUNT(DISTINCT {_DAY}) AS active_days,
       MIN(epoch_ms(ts)) AS first_play, MAX(epoch_ms(ts)) AS last_play,
       SUM(length) / 3600.0 AS hours
FROM log_events WHERE page = 'NextSong' AND userId <> '' GROUP BY userId"""

ADVERT_EXPOSURE_FREE_USERS_SQL = f"""
SELECT user_id, day, adverts, free_plays,
       CASE WHEN free_plays = 0 THEN NULL ELSE adverts / free_plays END AS adverts_per_play
FROM (
  SELECT userId AS user_id, {_DAY} AS day,
         COUNT(*) FILTER (WHERE page = 'Roll Advert') AS adverts,
         COUNT(*) FILTER (WHERE page = 'NextSong' AND level = 'free') AS free_plays,
         COUNT(*) FILTER (WHERE level = 'free') AS free_records
  FROM log_events WHERE userId <> '' GROUP BY 1, 2)
WHERE free_records > 0"""

LATE_ARRIVALS_REPORT_SQL = f"""
WITH r AS (
  SELECT source_file,
         CAST(regexp_extract(source_file, '(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1) AS DATE) AS fd,
         {_DAY} AS ed FROM log_events)
SELECT source_file, MIN(fd) AS file_date, COUNT(*) AS records,
       COUNT(*) FILTER (WHERE ed < fd) AS late_records,
       CAST(MAX(fd - ed) FILTER (WHERE ed < fd) AS INTEGER) AS max_days_late,
       COUNT(*) FILTER (WHERE ed > fd) AS early_records
FROM r GROUP BY source_file"""

LOG_COLUMNS = ["artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length",
               "level", "location", "method", "page", "registration", "sessionId", "song",
               "status", "ts", "userAgent", "userId", "source_file"]
_NUMERIC_LOG_COLUMNS = {"itemInSession", "length", "registration", "sessionId", "status", "ts"}

LOG_COLUMN_PROFILE_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT(*) AS rows, COUNT(*) - COUNT({c}) AS nulls, "
    + ("CAST(NULL AS BIGINT)" if c in _NUMERIC_LOG_COLUMNS
       else f"COUNT(*) FILTER (WHERE regexp_matches({c}, '^\\s*$'))")
    + f" AS blanks, COUNT(DISTINCT {c}) AS distinct_values FROM log_events"
    for c in LOG_COLUMNS)

DAILY_ACTIVE_USERS_SQL = f"""
WITH ud AS (SELECT DISTINCT userId, {_DAY} AS d FROM log_events
            WHERE page = 'NextSong' AND userId <> ''),
days AS (SELECT CAST(unnest(generate_series(MIN(d), MAX(d), INTERVAL 1 DAY)) AS DATE) AS day
         FROM ud),
c AS (
  SELECT day, COUNT(DISTINCT userId) FILTER (WHERE d = day) AS dau,
         COUNT(DISTINCT userId) FILTER (WHERE d > day - 7) AS wau,
         COUNT(DISTINCT userId) AS mau
  FROM days LEFT JOIN ud ON ud.d BETWEEN days.day - 27 AND days.day GROUP BY day)
SELECT day, dau, wau, mau, CASE WHEN mau = 0 THEN NULL ELSE dau / mau END AS stickiness FROM c"""

NEW_REGISTRATIONS_DAILY_SQL = """
WITH r AS (SELECT * FROM log_events WHERE userId <> '' AND registration IS NOT NULL),
reg AS (SELECT userId, MIN(registration) AS reg FROM r GROUP BY userId),
l AS (SELECT DISTINCT reg.userId FROM reg JOIN r ON r.userId = reg.userId
      AND r.page = 'NextSong' AND r.ts >= reg.reg AND r.ts < reg.reg + 604800000)
SELECT CAST(epoch_ms(CAST(reg AS BIGINT)) AS DATE) AS day, COUNT(*) AS new_users,
       COUNT(l.userId) AS listened_7d
FROM reg LEFT JOIN l ON reg.userId = l.userId GROUP BY 1"""

WEEKLY_RETENTION_COHORTS_SQL = f"""
WITH uw AS (SELECT DISTINCT userId, CAST(date_trunc('week', {_DAY}) AS DATE) AS wk
            FROM log_events WHERE page = 'NextSong' AND userId <> ''),
c AS (SELECT userId, MIN(wk) AS cw FROM uw GROUP BY userId),
s AS (SELECT cw, COUNT(*) AS n FROM c GROUP BY cw)
SELECT c.cw AS cohort_week, CAST((uw.wk - c.cw) // 7 AS INTEGER) AS week_offset,
       s.n AS cohort_size, COUNT(*) AS active_users, COUNT(*) / s.n AS retention
FROM uw JOIN c ON uw.userId = c.userId JOIN s ON s.cw = c.cw
GROUP BY c.cw, uw.wk, s.n"""

LISTENING_STREAKS_SQL = f"""
WITH d AS (SELECT DISTINCT userId, {_DAY} AS d FROM log_events
           WHERE page = 'NextSong' AND userId <> ''),
g AS (SELECT userId, d,
             d - CAST(row_number() OVER (PARTITION BY userId ORDER BY d) AS INTEGER) AS grp
      FROM d),
runs AS (SELECT userId, grp, MIN(d) AS st, COUNT(*) AS len FROM g GROUP BY userId, grp),
ranked AS (SELECT *, row_number() OVER (PARTITION BY userId ORDER BY len DESC, st) AS rn
           FROM runs),
tot AS (SELECT userId, SUM(len) AS total FROM runs GROUP BY userId)
SELECT ranked.userId AS user_id, CAST(len AS INTEGER) AS longest_streak, st AS streak_start,
       CAST(total AS INTEGER) AS active_days
FROM ranked JOIN tot ON ranked.userId = tot.userId WHERE rn = 1"""

CHURNED_USERS_SQL = """
WITH r AS (SELECT * FROM log_events WHERE userId <> ''),
c AS (SELECT userId, ts, level, registration,
             row_number() OVER (PARTITION BY userId ORDER BY ts, level, registration) AS rn
      FROM r WHERE page = 'Cancellation Confirmation'),
p AS (SELECT c.userId, COUNT(r.ts) AS n, MAX(r.ts) AS last_ts
      FROM c LEFT JOIN r ON r.userId = c.userId AND r.page = 'NextSong' AND r.ts < c.ts
      WHERE c.rn = 1 GROUP BY c.userId)
SELECT c.userId AS user_id, epoch_ms(c.ts) AS churned_at, c.level AS level_at_churn,
       (c.ts - c.registration) / 86400000.0 AS tenure_days, p.n AS plays_before,
       epoch_ms(p.last_ts) AS last_play
FROM c JOIN p ON c.userId = p.userId WHERE c.rn = 1"""

FREE_TO_PAID_CONVERSIONS_SQL = """
WITH r AS (SELECT * FROM log_events WHERE userId <> ''),
ff AS (SELECT userId, MIN(ts) AS ff FROM r WHERE level = 'free' GROUP BY userId),
up AS (SELECT r.userId, ff.ff, MIN(r.ts) AS up FROM r JOIN ff ON r.userId = ff.userId
       WHERE r.level = 'paid' AND r.ts > ff.ff GROUP BY r.userId, ff.ff),
fp AS (SELECT up.userId, COUNT(r.ts) AS n FROM up LEFT JOIN r ON r.userId = up.userId
       AND r.page = 'NextSong' AND r.level = 'free' AND r.ts < up.up GROUP BY up.userId)
SELECT up.userId AS user_id, epoch_ms(up.ff) AS first_free, epoch_ms(up.up) AS upgraded_at,
       (up.up - up.ff) / 86400000.0 AS days_free, fp.n AS free_plays
FROM up JOIN fp ON up.userId = fp.userId"""

UPGRADE_FUNNEL_SQL = """
WITH s AS (
  SELECT sessionId, userId, MIN(ts) AS t0,
         MAX(CASE WHEN level = 'free' THEN 1 ELSE 0 END) AS free,
         MIN(ts) FILTER (WHERE page = 'Upgrade') AS up,
         MAX(ts) FILTER (WHERE page = 'Submit Upgrade') AS sub
  FROM log_events WHERE userId <> '' GROUP BY 1, 2)
SELECT CAST(epoch_ms(t0) AS DATE) AS day, COUNT(*) AS free_sessions, COUNT(up) AS viewed,
       COUNT(*) FILTER (WHERE sub >= up) AS submitted,
       CASE WHEN COUNT(up) = 0 THEN NULL
            ELSE COUNT(*) FILTER (WHERE sub >= up) / COUNT(up) END AS conversion
FROM s WHERE free = 1 GROUP BY 1"""
