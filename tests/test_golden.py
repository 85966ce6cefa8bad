"""End-to-end load of a tiny hand-made fixture: JSON files in nested folders → star → reports.

The songs and events below are made up for this test. Each pins down one rule:
exact, case-sensitive matching; a play matching two catalog rows; null keys;
the page filter; whole-row DISTINCT for users and artists; one time row per
event; UTC calendar parts at day and year edges.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from playmart.plans import reports
from playmart.warehouse import Warehouse, run_etl, table_row_counts

SONGS = [
    {"song_id": "SO1", "title": "Alpha", "artist_id": "AR1", "artist_name": "Ada",
     "artist_location": "Oslo", "artist_latitude": 59.9, "artist_longitude": 10.7,
     "duration": 200.5, "year": 2001, "num_songs": 1},
    {"song_id": "SO2", "title": "Beta", "artist_id": "AR1", "artist_name": "Ada",
     "artist_location": "Oslo", "artist_latitude": 59.9, "artist_longitude": 10.7,
     "duration": 180.0, "year": 0, "num_songs": 1},
    {"song_id": "SO3", "title": "Gamma", "artist_id": "AR2", "artist_name": "Bo",
     "artist_location": "", "artist_latitude": None, "artist_longitude": None,
     "duration": 99.25, "year": 1999, "num_songs": 1},
    {"song_id": "SO4", "title": "Gamma", "artist_id": "AR2", "artist_name": "Bo",
     "artist_location": "", "artist_latitude": None, "artist_longitude": None,
     "duration": 101.0, "year": 2005, "num_songs": 1},
    {"song_id": "SO5", "title": "Delta", "artist_id": "AR1", "artist_name": "Ada",
     "artist_location": "Bergen", "artist_latitude": 60.4, "artist_longitude": 5.3,
     "duration": 240.0, "year": 2010, "num_songs": 1},
    {"song_id": "SO6", "title": "Alpha", "artist_id": "AR3", "artist_name": "Cy",
     "artist_location": "Lima", "artist_latitude": -12.0, "artist_longitude": -77.0,
     "duration": 150.0, "year": 1987, "num_songs": 1},
    {"song_id": "SO6", "title": "Alpha", "artist_id": "AR3", "artist_name": "Cy",
     "artist_location": "Lima", "artist_latitude": -12.0, "artist_longitude": -77.0,
     "duration": 150.0, "year": 1987, "num_songs": 1},
]

EVENT_LINES = [
    '{"ts":1541807999999,"page":"NextSong","song":"Alpha","artist":"Ada","userId":"1",'
    '"firstName":"Kim","lastName":"Roe","gender":"F","level":"free","sessionId":10,'
    '"auth":"Logged In","itemInSession":0,"length":200.5,"location":"Town","method":"PUT",'
    '"registration":1540000000000.0,"status":200,"userAgent":"UA/1"}',
    '{"ts":1541808000000,"page":"NextSong","song":"Beta","artist":"Ada","userId":"1",'
    '"firstName":"Kim","lastName":"Roe","gender":"F","level":"paid","sessionId":10,'
    '"length":5.0}',
    '{"ts":1541808000000,"page":"Home","userId":"","level":"free","sessionId":11}',
    '{"ts":1541851200000,"page":"NextSong","song":"Gamma","artist":"Bo","userId":2,'
    '"firstName":"Lee","lastName":"Poe","gender":"M","level":"free","sessionId":12}',
    '{"ts":1541894400000,"page":"NextSong","song":"alpha","artist":"Ada","userId":"2",'
    '"firstName":"Lee","lastName":"Poe","gender":"M","level":"free","sessionId":13}',
    '{"ts":1541894401000,"page":"Error","song":"Alpha","artist":"Ada","userId":"2",'
    '"firstName":"Lee","lastName":"Poe","gender":"M","level":"free","sessionId":13}',
    '{"ts":1541894402000,"page":"NextSong","song":null,"artist":null,"userId":"3",'
    '"firstName":"Max","lastName":"Doe","gender":"F","level":"paid","sessionId":14}',
    '{"ts":1546214400000,"page":"NextSong","song":"Delta","artist":"Ada","userId":"3",'
    '"firstName":"Max","lastName":"Doe","gender":"F","level":"paid","sessionId":15}',
]

JSON_PATHS = [f"$['{k}']" for k in (
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length", "level",
    "location", "method", "page", "registration", "sessionId", "song", "status", "ts",
    "userAgent", "userId")]


def write_fixture(root):
    for i, song in enumerate(SONGS):
        d = root / "song_data" / "A" / "B" / str(i % 3)
        d.mkdir(parents=True, exist_ok=True)
        (d / f"TR{i}.json").write_text(json.dumps(song))
    d = root / "log_data" / "2018" / "11"
    d.mkdir(parents=True)
    (d / "2018-11-10-events.json").write_text("\n".join(EVENT_LINES[:7]) + "\n")
    d = root / "log_data" / "2018" / "12"
    d.mkdir(parents=True)
    (d / "2018-12-31-events.json").write_text(EVENT_LINES[7] + "\n")
    return str(root / "log_data"), str(root / "song_data")


@pytest.fixture()
def loaded(spark, tmp_path):
    logs, songs = write_fixture(tmp_path / "src")
    wh = Warehouse(spark, str(tmp_path / "wh"), database=f"golden_{tmp_path.name[-6:]}")
    wh.reset()
    counts = run_etl(wh, logs, JSON_PATHS, songs)
    return wh, logs, songs, counts


def counts_of(df):
    return {r["table_name"]: r["row_count"] for r in df.collect()}


def test_row_counts(loaded):
    wh, _, _, counts = loaded
    assert counts_of(counts) == {"staging_events": 8, "staging_songs": 7, "songplays": 5,
                                 "users": 5, "artists": 4, "songs": 7, "time": 8}
    order = [r["table_name"] for r in table_row_counts(wh).collect()]
    assert order == ["songplays", "users", "artists", "songs", "time"]


def test_songplays_rows(loaded):
    wh = loaded[0]
    rows = wh.table("songplays").collect()
    assert sorted(r["songplay_id"] for r in rows) == [0, 1, 2, 3, 4]
    got = sorted((r["start_time"], r["user_id"], r["level"], r["song_id"], r["artist_id"],
                  r["session_id"]) for r in rows)
    t = dt.datetime
    assert got == [
        (t(2018, 11, 9, 23, 59, 59, 999000), "1", "free", "SO1", "AR1", "10"),
        (t(2018, 11, 10, 0, 0), "1", "paid", "SO2", "AR1", "10"),
        (t(2018, 11, 10, 12, 0), "2", "free", "SO3", "AR2", "12"),
        (t(2018, 11, 10, 12, 0), "2", "free", "SO4", "AR2", "12"),
        (t(2018, 12, 31, 0, 0), "3", "paid", "SO5", "AR1", "15"),
    ]


def test_time_parts(loaded):
    wh = loaded[0]
    parts = {r["start_time"]: (r["hour"], r["day"], r["week"], r["month"], r["year"], r["weekday"])
             for r in wh.table("time").collect()}
    t = dt.datetime
    assert parts[t(2018, 11, 9, 23, 59, 59, 999000)] == (23, 9, 45, 11, 2018, "5")
    assert parts[t(2018, 11, 10)] == (0, 10, 45, 11, 2018, "6")
    assert parts[t(2018, 11, 11)] == (0, 11, 45, 11, 2018, "0")
    assert parts[t(2018, 12, 31)] == (0, 31, 1, 12, 2018, "1")


def test_reports(loaded):
    wh = loaded[0]
    by_artist = [tuple(r) for r in reports.plays_by_artist(wh.table("songplays"),
                                                           wh.table("artists")).collect()]
    assert by_artist == [("Ada", 6), ("Bo", 2)]
    by_level = {r["level"]: r["songplay_count"]
                for r in reports.plays_by_level(wh.table("songplays")).collect()}
    assert by_level == {"free": 3, "paid": 2}
    sat = reports.plays_on_weekday(wh.table("songplays"), wh.table("time"), 6)
    t = dt.datetime
    assert sorted((r["start_time"], r["song_id"]) for r in sat.collect()) == [
        (t(2018, 11, 10), "SO2"), (t(2018, 11, 10), "SO2"),
        (t(2018, 11, 10, 12), "SO3"), (t(2018, 11, 10, 12), "SO4")]
    keys = {(r["table_name"], r["key_value"]) for r in reports.primary_key_report(
        {n: wh.table(n) for n in ("songplays", "users", "songs", "artists", "time")}).collect()}
    assert keys == {("users", "1"), ("artists", "AR1"), ("songs", "SO6"),
                    ("time", "2018-11-10 00:00:00.000")}


def test_rerun_modes(loaded):
    wh, logs, songs, _ = loaded
    again = counts_of(run_etl(wh, logs, JSON_PATHS, songs))
    assert again["songplays"] == 5 and again["time"] == 8
    wh.reset()
    run_etl(wh, logs, JSON_PATHS, songs, mode="append")
    twice = counts_of(run_etl(wh, logs, JSON_PATHS, songs, mode="append"))
    assert twice == {"staging_events": 16, "staging_songs": 14, "songplays": 25, "users": 10,
                     "artists": 8, "songs": 21, "time": 24}
    ids = [r[0] for r in wh.table("songplays").select("songplay_id").collect()]
    assert sorted(ids) == list(range(25))


def test_same_results_in_other_session_zone(spark, tmp_path):
    logs, songs = write_fixture(tmp_path / "src")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        wh = Warehouse(spark, str(tmp_path / "wh"), database="golden_la")
        wh.reset()
        run_etl(wh, logs, JSON_PATHS, songs)
        starts = sorted(r[0] for r in wh.table("songplays").select("start_time").collect())
        sat = reports.plays_on_weekday(wh.table("songplays"), wh.table("time"), 6).count()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert starts[0] == dt.datetime(2018, 11, 9, 23, 59, 59, 999000)
    assert sat == 4


def test_reset_empties_tables(loaded):
    wh = loaded[0]
    wh.reset()
    assert all(r["row_count"] == 0 for r in table_row_counts(wh).collect())
    assert wh.table("songplays").where(F.lit(True)).count() == 0
