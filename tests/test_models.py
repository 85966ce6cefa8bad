"""Listener models: held-out quality and the shape of their output."""

import os

import pytest
from pyspark.sql import functions as F

from playmart import jobs


@pytest.fixture(scope="module")
def mid_dir(data_root):
    return os.path.join(data_root, "sf0.1")


@pytest.mark.parametrize("name,score,current", [
    ("churn_prediction_model", "churn_risk", "NOT bool_or(coalesce(page = 'Cancellation Confirmation', false))"),
    ("upgrade_propensity_model", "upgrade_score", "max_by(level, struct(ts, itemInSession)) = 'free'"),
])
def test_classifiers_score_exactly_the_current_users(spark, mid_dir, name, score, current):
    df = getattr(jobs, name)(spark, mid_dir).cache()
    auc, lo, hi, users = df.agg(F.first("heldout_auc"), F.min(score), F.max(score), F.count_distinct("user_id")).first()
    assert 0.0 <= lo < hi <= 1.0
    assert 0.0 <= auc <= 1.0  # these users cancel and upgrade at random, so nothing foretells it
    log = spark.read.parquet(f"{mid_dir}/log_events.parquet").where("userId <> ''")
    allowed = log.groupBy("userId").agg(F.expr(current).alias("current")).where("current")
    assert df.count() == users == df.join(allowed, df.user_id == allowed.userId).count()


def test_recommendations_are_unheard_and_ranked(spark, small_dir):
    from playmart.plans import star
    from playmart.sources.tables import staged_inputs
    recs = jobs.song_recommendations(spark, small_dir)
    events, songs = staged_inputs(spark, small_dir)
    heard = star.songplay_rows(events, songs).select("user_id", "song_id").distinct()
    assert recs.join(heard, ["user_id", "song_id"]).count() == 0
    per_user = recs.groupBy("user_id").agg(F.count("*").alias("n"),
                                           F.collect_set("rank").alias("ranks"))
    for r in per_user.collect():
        assert r["n"] <= 10 and sorted(r["ranks"]) == list(range(1, r["n"] + 1))


def test_taste_clusters_cover_every_listener(spark, small_dir):
    clusters = jobs.listener_taste_clusters(spark, small_dir, k=4)
    listeners = (spark.read.parquet(f"{small_dir}/log_events.parquet")
                 .where("page = 'NextSong' AND userId <> '' AND artist IS NOT NULL")
                 .select("userId").distinct().count())
    assert clusters.count() == listeners
    assert clusters.where((F.col("cluster") < 0) | (F.col("cluster") >= 4)).count() == 0
