"""Properties of the operators, checked on generated inputs (made up for the test)."""

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from playmart.operators.keys import with_dense_ids
from playmart.operators.sequence import fill_from_earlier, with_previous
from playmart.plans import activity, reports, star
from playmart.sources.tables import log_events, staged_inputs


@settings(max_examples=6, deadline=None)
@given(n=st.integers(min_value=0, max_value=300), parts=st.integers(min_value=1, max_value=9),
       start=st.integers(min_value=0, max_value=10**6))
def test_dense_ids_are_consecutive_under_any_partitioning(spark, n, parts, start):
    df = spark.range(n).repartition(parts)
    ids = [r[0] for r in with_dense_ids(df, "sid", start=start).select("sid").collect()]
    assert sorted(ids) == list(range(start, start + n))


def _random_sequence(spark, seed):
    rnd = random.Random(seed)
    rows = [(rnd.choice("abcd"), rnd.randint(0, 50_000), rnd.choice([None, "x", "y"]), i)
            for i in range(2000)]
    return (spark.createDataFrame(rows, "k string, t long, v string, rid long")
            .withColumn("b", (F.col("t") / 3_000).cast("long")))


@settings(max_examples=3, deadline=None)
@given(seed=st.integers(min_value=0, max_value=1000))
def test_two_level_lookbacks_equal_single_window(spark, seed):
    df = _random_sequence(spark, seed)
    w = Window.partitionBy("k").orderBy("t", "rid")
    want = df.select("rid", F.lag("v").over(w).alias("pv"),
                     F.last("v", True).over(w.rowsBetween(Window.unboundedPreceding, -1))
                     .alias("fv"))
    prev = with_previous(df, ["k"], ["t", "rid"], "b", ["v"]).select("rid", "prev_v")
    fill = fill_from_earlier(df, ["k"], ["t", "rid"], "b", F.col("v"), "fill_v")
    got = prev.join(fill.select("rid", "fill_v"), "rid").join(want, "rid")
    bad = got.where(~F.col("prev_v").eqNullSafe(F.col("pv"))
                    | ~F.col("fill_v").eqNullSafe(F.col("fv")))
    assert bad.count() == 0


def test_star_invariants_on_source_tables(spark, small_dir):
    events, songs = staged_inputs(spark, small_dir)
    fact = star.songplay_rows(events, songs)
    assert star.time(events).count() == events.count()
    assert star.songs(songs).count() == songs.count()
    by_level = reports.plays_by_level(fact).agg(F.sum("songplay_count")).first()[0]
    assert by_level == fact.count()


def test_daily_listeners_never_exceed_plays(spark, small_dir):
    daily = activity.daily_plays_and_listeners(log_events(spark, small_dir))
    assert daily.where(F.col("listeners") > F.col("plays")).count() == 0


def test_approximate_counts_within_bounds(spark, small_dir):
    log = log_events(spark, small_dir)
    plays = log.where(F.col("page") == "NextSong")
    exact = plays.groupBy(F.to_date(F.timestamp_millis("ts")).alias("day")).agg(
        F.countDistinct("userId").alias("n"))
    est = activity.approx_distinct_listeners_daily(log)
    joined = exact.join(est, "day")
    for r in joined.collect():
        n, e = r["n"], r["listeners_estimate"]
        assert abs(e - n) <= (2 if n < 67 else 0.03 * n)


def test_sample_is_reproducible_and_a_subset(spark, small_dir):
    log = log_events(spark, small_dir)
    a = activity.sample_plays(log, 0.3, seed=7)
    b = activity.sample_plays(log, 0.3, seed=7)
    assert Counter(map(tuple, a.collect())) == Counter(map(tuple, b.collect()))
    assert a.subtract(log.where(F.col("page") == "NextSong")).count() == 0


def test_pagerank_equals_power_iteration(spark):
    import numpy as np
    from playmart.operators.graph import pagerank
    # A small made-up weighted graph; vertex 4 has no out-edges.
    edges = [(0, 1, 2.0), (1, 2, 1.0), (2, 0, 1.0), (2, 3, 3.0), (3, 0, 1.0), (1, 4, 1.0)]
    n, d = 5, 0.85
    m = np.zeros((n, n))
    for s, t, w in edges:
        m[t, s] += w
    out = m.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(200):
        dangling = r[out == 0].sum()
        flow = m[:, out > 0] @ (r[out > 0] / out[out > 0])
        r = (1 - d) / n + d * dangling / n + d * flow
    got = pagerank(spark.createDataFrame([(i,) for i in range(n)], "v long"),
                   spark.createDataFrame(edges, "src long, dst long, w double"),
                   damping=d, tolerance=1e-11)
    ranks = {row["v"]: row["rank"] for row in got.collect()}
    assert max(abs(ranks[i] - r[i]) for i in range(n)) < 1e-8
    assert abs(sum(ranks.values()) - 1.0) < 1e-9


def test_connected_components_label_with_least_member(spark):
    from playmart.operators.graph import connected_components
    vertices = spark.createDataFrame([(v,) for v in "abcdefg"], "v string")
    edges = spark.createDataFrame([("d", "c"), ("c", "b"), ("f", "e"), ("b", "d")], "a string, b string")
    got = {r["v"]: r["component"] for r in connected_components(vertices, edges).collect()}
    assert got == {"a": "a", "b": "b", "c": "b", "d": "b", "e": "e", "f": "e", "g": "g"}
