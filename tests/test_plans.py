"""Physical plans: filters reach the scan, co-located joins skip the exchange, and
no report evaluates Python."""

import re

from playmart.plans import activity, reports, star
from playmart.sources.tables import log_events, staged_inputs
from playmart.warehouse import Warehouse


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_page_filter_is_pushed_into_the_scan(spark, small_dir):
    events, songs = staged_inputs(spark, small_dir)
    plan = plan_of(star.songplay_rows(events, songs))
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)" in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = plan_of(activity.plays_by_gender_level(log_events(spark, small_dir)))
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "location" not in read_schema and "userAgent" not in read_schema


def test_bucketed_tables_join_without_exchange(spark, small_dir, tmp_path):
    _, songs = staged_inputs(spark, small_dir)
    wh = Warehouse(spark, str(tmp_path / "wh"), database="plans_bucketed")
    wh.write("songs", star.songs(songs))
    wh.write("artists", star.artists(songs))
    joined = reports.songs_with_artists(wh.table("songs"), wh.table("artists"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(joined)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "SortMergeJoin" in plan or "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan


def test_reports_stay_in_the_jvm(spark, small_dir):
    log = log_events(spark, small_dir)
    events, songs = staged_inputs(spark, small_dir)
    for df in (activity.daily_active_users(log), activity.user_listening_summary(log),
               reports.plays_by_artist(star.songplay_rows(events, songs), star.artists(songs))):
        plan = plan_of(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_time_range_filter_reaches_the_stored_fact(spark, small_dir, tmp_path):
    events, songs = staged_inputs(spark, small_dir)
    wh = Warehouse(spark, str(tmp_path / "wh"), database="plans_range")
    wh.write("songplays", star.songplays(events, songs))
    ranged = reports.songplays_in_range(wh.table("songplays"), "2018-11-15 00:00:00",
                                        "2018-12-01 00:00:00")
    plan = plan_of(ranged)
    assert "GreaterThanOrEqual(start_time" in plan and "LessThan(start_time" in plan


def joined(df):
    """The first input of the outermost join."""
    node = df._jdf.queryExecution().optimizedPlan()
    while node.nodeName() != "Join":
        node = node.children().head()
    return node.children().head()


def test_loose_match_moves_each_text_once(spark, small_dir):
    from playmart import jobs
    moved = joined(jobs.normalized_song_match(spark, small_dir)).output().mkString(" ")
    assert "_song#" in moved and not re.search(r"\b(song|artist)#", moved)


def test_plays_of_other_weekdays_stay_out_of_the_join(spark, small_dir):
    from playmart.plans import star_jobs
    assert "dayofweek(" in joined(star_jobs.plays_on_weekday(spark, small_dir)).toString()
