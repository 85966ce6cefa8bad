"""Loads and builds that must fail, and inputs that must load with nulls.

All rows here are made up for the test.
"""

import gzip
import json

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from playmart.plans import star

FAILS = (PySparkException, Py4JJavaError)


def write_lines(path, lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(lines) + "\n")
    return str(path.parent.parent)


def song_dir(tmp_path, docs):
    for i, d in enumerate(docs):
        p = tmp_path / "songs" / "A" / "B" / "C" / f"TR{i}.json"
        p.parent.mkdir(parents=True, exist_ok=True)
        p.write_text(d if isinstance(d, str) else json.dumps(d))
    return str(tmp_path / "songs")


def test_empty_inputs_give_empty_tables(spark):
    from playmart.schemas import STAGING_EVENTS, STAGING_SONGS
    events = spark.createDataFrame([], STAGING_EVENTS.schema)
    songs = spark.createDataFrame([], STAGING_SONGS.schema)
    assert star.songplays(events, songs).count() == 0
    assert star.users(events).count() == 0
    assert star.time(events).count() == 0
    assert star.songs(songs).count() == 0
    assert star.artists(songs).count() == 0


def _event_line(**values):
    """A made-up log line with all keys, null unless given."""
    import json
    from playmart.schemas import STAGING_EVENTS
    return json.dumps({c: values.get(c) for c in STAGING_EVENTS.columns})


def test_numbers_out_of_range_are_set_aside_and_whole_ones_stay_whole(spark):
    from playmart.schemas import STAGING_EVENTS
    from playmart.sources import raw_json
    paths = [f"$['{c}']" for c in STAGING_EVENTS.columns]
    start = '{"itemInSession": 3e0, "status": '
    lines = spark.createDataFrame([("f", 1, start + "200}"), ("f", 2, start + "10000000000000000000000}"), ("f", 3, start + "3.0}")],
                                  "source_file string, line_no long, line string")
    found = raw_json.classify_log_lines(lines, paths)
    staged = raw_json.staged_from_lines(found, paths).collect()
    bad = raw_json.quarantined_lines(found).collect()
    assert sorted(r.line_no for r in [*staged, *bad]) == [1, 2, 3]
    assert 2 in [r.line_no for r in bad]
    assert all(str(r.asDict()[c]) == "3" for r in staged for c in staged[0].asDict() if c.lower() == "iteminsession")
