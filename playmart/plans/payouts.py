"""The basis of payouts to artists: every paying listener's month counts the same."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.time import epoch_ms_to_timestamp
from playmart.plans.star import PLAY_PAGE
from playmart.schemas import EVENT_COLUMNS


def artist_payout_shares_monthly(log: DataFrame) -> DataFrame:
    """Per month and artist: plays and listeners on the paid level, and the artist's share.

    Each listener's month is worth 1, divided among the artists they played by plays (``listener_share`` sums
    them up). ``payout_share`` is its part of the month. Repeated records count once. Plays are counted per
    listener and artist first, so neither a busy listener nor a popular artist meets in one task.
    """
    plays = (log.where((F.col("page") == PLAY_PAGE) & (F.col("level") == "paid") & (F.col("userId") != "") & F.col("artist").isNotNull())
             .select(*EVENT_COLUMNS).distinct())
    month = F.trunc(epoch_ms_to_timestamp("ts"), "month").alias("month")
    each = plays.groupBy(month, "userId", "artist").agg(F.count(F.lit(1)).alias("plays"))
    listeners = each.groupBy("month", "userId").agg(F.sum("plays").alias("all_plays"))
    artists = each.join(listeners, ["month", "userId"]).groupBy("month", "artist").agg(
        F.sum("plays").alias("plays"), F.count(F.lit(1)).alias("listeners"),
        F.sum(F.col("plays") / F.col("all_plays")).alias("listener_share"))
    months = listeners.groupBy("month").agg(F.count(F.lit(1)).alias("paying"))  # a listener's parts sum to 1
    return artists.join(months, "month").select(
        "month", "artist", "plays", "listeners", "listener_share", (F.col("listener_share") / F.col("paying")).alias("payout_share"))


# Reference SQL (DuckDB dialect) over the view log_events.
ARTIST_PAYOUT_SHARES_MONTHLY_SQL = f"""
WITH p AS (SELECT DISTINCT {", ".join(EVENT_COLUMNS)} FROM log_events
           WHERE page = 'NextSong' AND level = 'paid' AND userId <> '' AND artist IS NOT NULL),
u AS (SELECT CAST(date_trunc('month', epoch_ms(ts)) AS DATE) AS month, userId, artist, COUNT(*) AS n FROM p GROUP BY ALL),
s AS (SELECT *, n / SUM(n) OVER (PARTITION BY month, userId) AS part FROM u),
a AS (SELECT month, artist, CAST(SUM(n) AS BIGINT) AS plays, COUNT(*) AS listeners, SUM(part) AS listener_share FROM s GROUP BY ALL)
SELECT *, listener_share / SUM(listener_share) OVER (PARTITION BY month) AS payout_share FROM a"""
