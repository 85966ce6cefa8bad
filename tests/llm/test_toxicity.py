"""Toxicity scores on labels held out, and on odd texts. All insults here are made up for the test."""

import random
import zlib

from playmart.llm import toxicity

SCHEMA = "doc_id bigint, text string, score string, toxic string, label int"


def invented(n, seed=1):
    """Texts of random syllables; a fifth holds insults, some with a sign or a letter more, or of unknown ending."""
    r = random.Random(seed)
    syllables = ["an", "ter", "lo", "mi", "sche", "tion", "ou", "ba", "re", "ing"]

    def word():
        return "".join(r.choices(syllables, k=r.randint(1, 4)))

    def insult():
        w = r.choice(["grobbelknut", "zwackelfitz", "pumpfdux" + word()])
        at = r.randint(3, len(w) - 2)
        return r.choice([w, w, w.upper(), w[:at] + r.choice("-.*xq") + w[at:], " ".join(w)])

    docs, labels = [], []
    for i in range(n):
        words = [word() + r.choice(["", "", ".", ","]) for _ in range(r.randint(5, 200))]
        toxic = r.random() < 0.2
        for _ in range(r.randint(1, 4) if toxic else 0):
            words.insert(r.randrange(len(words) + 1), insult())
        docs.append((i, " ".join(words), "x", "y", 1))
        labels.append((i, int(toxic)))
    return docs, labels


def test_held_out_texts_are_told_apart(spark):
    docs, labels = invented(900)
    truth = dict(labels)
    odd = [(2000, None, "", "", 1), (2001, "", "", "", 1), (2002, "1 2 ... \n", "", "", 1), (2003, "an ter " * 50_000, "", "", 1),
           (2004, "an " * 60_000 + "grobbelknut", "", "", 1), (2004, "an " * 60_000 + "grobbelknut", "", "", 1)]
    known = [*labels, (3, None), (None, 1), (5000, 1), *labels[:40]]
    rows = toxicity.scored_documents(spark.createDataFrame(docs + odd, SCHEMA).repartition(3),
                                     spark.createDataFrame(known, "doc_id bigint, toxic int")).collect()
    assert len(rows) == len(docs) + len(odd)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1
               and r.predicted == int(r.score >= 0.5) for r in rows)
    held = [(r.predicted, truth[r.doc_id]) for r in rows if r.held_out and r.doc_id in truth]
    assert sum(p == t for p, t in held) >= 0.97 * len(held) and sum(t for _, t in held) > 20
    found = {r.doc_id: r.predicted for r in rows if r.doc_id >= 2000}
    assert found == {2000: 0, 2001: 0, 2002: 0, 2003: 0, 2004: 1}


def test_labels_held_out_are_never_learned_from(spark):
    docs, labels = invented(300, seed=2)
    docs = spark.createDataFrame(docs, SCHEMA)
    turned = [(i, 1 - t if zlib.crc32(str(i).encode()) % 5 == 0 else t) for i, t in labels]
    scores = [toxicity.scored_documents(docs, spark.createDataFrame(x, "doc_id bigint, toxic int")).orderBy("doc_id").collect()
              for x in (labels, turned)]
    assert scores[0] == scores[1]


def test_without_labels_or_texts(spark):
    docs, labels = invented(5)
    none = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert len({r.score for r in toxicity.scored_documents(spark.createDataFrame(docs, SCHEMA), none).collect()}) == 1
    assert toxicity.scored_documents(spark.createDataFrame([], SCHEMA), spark.createDataFrame(labels, "doc_id bigint, toxic int")).count() == 0
