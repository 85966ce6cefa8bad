"""Artists with similar listeners, compared with a search over all pairs."""

import os
from collections import defaultdict

import numpy as np

from playmart import jobs


def exact(log):
    heard = defaultdict(set)
    for r in log.where("page = 'NextSong' AND userId <> '' AND artist IS NOT NULL").select("artist", "userId").distinct().collect():
        heard[r.artist].add(r.userId)
    heard = {a: users for a, users in heard.items() if len(users) >= 5}
    return {a: {b: (len(x & y), len(x & y) / len(x | y)) for b, y in heard.items() if b != a and x & y}
            for a, x in heard.items()}


def check(rows, wanted):
    found = defaultdict(dict)
    for r in rows:
        assert (r.shared, r.similarity) == wanted[r.artist][r.similar_artist]
        found[r.artist][r.similar_artist] = r
    quality = []
    for artist, others in wanted.items():
        mine = found[artist].values()
        assert len(mine) <= 10
        assert all(r["rank"] == 1 + sum(o.similarity > r.similarity for o in mine) for r in mine)
        if others:
            best = sorted((s for _, s in others.values()), reverse=True)[:10]
            quality.append(sum(r.similarity for r in mine) / sum(best))
    return np.mean(quality)


def test_most_of_the_nearest_artists_are_listed(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    wanted = exact(spark.read.parquet(f"{folder}/log_events.parquet"))
    assert check(jobs.similar_artists_by_listeners(spark, folder).collect(), wanted) >= 0.95
