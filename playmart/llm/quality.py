"""Reject documents of low quality: fixed rules, and outliers among their own kind.

Each document gets a few statistics of its text. Fixed rules reject very short and very
repetitive texts. The others are compared with the documents of the same language and
source: a minimum-covariance-determinant estimate (the centre and covariance of the
three quarters of documents that lie closest together) describes what is usual there,
and documents at a great Mahalanobis distance from it are rejected. The estimate
ignores the outliers it is meant to find, so even a source with much junk is judged by its good part.

Everything is a DataFrame expression. The text is read once; all later steps work on
one short row per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.repeats import SLOTS, for_every_slot
from playmart.session import checkpoint_dir
from playmart.sources.tables import read_table

_SPACE = " \t\n\x0b\x0c\r"
WINDOW = 5

# Transformed statistics, and the spread below which a difference doesn't matter.
LEAST_SPREAD = {"word_length": 0.06, "symbols": 0.15, "dup_lines": 0.10, "repeats": 0.10}
# Squared distance beyond which a document is rejected. Of four-dimensional normal
# data, fewer than one in a million lies that far out.
FARTHEST = 36.0
LEAST_DOCUMENTS = 50    # smaller groups are judged by all documents of their language, or of the corpus
KEPT_SHARE = 0.75
# The covariance of the closest 75% of normal data in four dimensions times this is that of all.
CONSISTENCY = 1.49
STEPS = 4


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows (given by hash, in order) that occur twice or more."""

    def covered(ordered: Column) -> Column:
        def same(e: Column, at: Column) -> Column:
            return F.coalesce(F.get(ordered, at)["h"] == e["h"], F.lit(False))

        twice = F.filter(ordered, lambda e, i: same(e, i - 1) | same(e, i + 1))
        places = F.sort_array(F.transform(twice, lambda e: e["i"]))
        start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n"))
        return F.aggregate(places, start, lambda a, p: F.struct(
            p.alias("last"), (a["n"] + F.least(p - a["last"], F.lit(WINDOW))).alias("n")), lambda a: a["n"])

    numbered = F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
        let(F.sort_array(numbered), covered))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``lang``, ``source`` and counts of words, their characters,
    symbols, repeated lines and repeated words (all 0 for a null or empty text)."""
    text = F.coalesce("text", F.lit(""))
    inner = F.btrim(text, F.lit(_SPACE))
    words = F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, "[ \\t-\\r]+"))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(_SPACE)) != "")

    def windows(w: Column) -> Column:
        def zipped(h: Column) -> Column:
            shifted = [F.slice(h, i + 1, F.size(h)) for i in range(1, WINDOW)]
            return F.transform(F.slice(F.arrays_zip(h, *shifted), F.lit(1), F.size(h) - (WINDOW - 1)), lambda x: F.xxhash64(x))

        return F.when(F.size(w) < WINDOW, F.array().cast("array<bigint>")).otherwise(
            let(F.transform(w, lambda x: F.xxhash64(x)), zipped))

    of_words = let(words, lambda w: F.struct(
        F.size(w).alias("n_words"), F.char_length(F.array_join(w, "")).alias("word_chars"),
        let(windows(w), _repeated_words).alias("n_repeat_words")))
    out = docs.select(
        "doc_id", "lang", "source", of_words.alias("w"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines"),
        F.greatest(let(lines, F.size), F.lit(1)).alias("n_lines"))
    whole = ("word_chars", "n_repeat_words")
    return out.select("doc_id", "lang", "source", F.col("w.n_words").cast("bigint").alias("n_words"),
                      *[F.col(f"w.{c}").cast("bigint").alias(c) for c in whole],
                      *[F.col(c).cast("bigint").alias(c) for c in ("n_symbols", "n_dup_lines", "n_lines")])


def _vector() -> list[Column]:
    """Logarithms of ratios; 50 words of five characters are added, so short texts aren't odd by chance."""
    n = F.col("n_words") + 50
    return [F.log((F.col("word_chars") + 250) / n).alias("word_length"),
            F.log1p(10 * F.col("n_symbols") / n).alias("symbols"),
            F.log1p(F.col("n_dup_lines") / F.col("n_lines")).alias("dup_lines"),
            F.log1p(F.col("n_repeat_words") / n).alias("repeats")]


def _inverse(matrix: Column, n: int) -> Column:
    """Inverse of a symmetric positive matrix, given as an array of its rows, by sweeping each row."""

    def sweep(m: Column, k: int) -> Column:
        pivot = m[k * n + k]

        def cell(t: Column) -> Column:
            row, column = F.floor(t / n).cast("int"), t % n
            edge = (row == k) | (column == k)
            return (F.when((row == k) & (column == k), -1 / pivot).when(edge, F.get(m, t) / pivot)
                    .otherwise(F.get(m, t) - F.get(m, row * n + k) * F.get(m, k * n + column) / pivot))

        return F.transform(F.sequence(F.lit(0), F.lit(n * n - 1)), cell)

    def step(m: Column, k: int) -> Column:
        return F.transform(m, lambda x: -x) if k == n else let(sweep(m, k), lambda x: step(x, k + 1))

    return step(matrix, 0)


def _distance(n: int) -> Column:
    """Squared Mahalanobis distance of ``v`` from ``centre``, with ``weight`` the inverse covariance."""
    gap = [F.col("v")[i] - F.col("centre")[i] for i in range(n)]
    return sum((gap[i] * gap[j] * F.col("weight")[i * n + j] for i in range(n) for j in range(n)), F.lit(0.0))


def _estimates(rows: DataFrame, floors: list[float], factor: float) -> DataFrame:
    """``cell``, ``centre`` and ``weight`` of the rows of each cell."""
    n = len(floors)
    means = [F.avg(F.col("v")[i]) for i in range(n)]
    spread = [F.covar_pop(F.col("v")[i], F.col("v")[j]) * factor + (floors[i] ** 2 if i == j else 0.0)
              for i in range(n) for j in range(n)]
    return rows.groupBy("cell").agg(F.array(*means).alias("centre"), F.array(*spread).alias("matrix")).select(
        "cell", "centre", _inverse(F.col("matrix"), n).alias("weight"))


def _medians(rows: DataFrame, floors: list[float]) -> DataFrame:
    """First guess of each cell: its medians, with the least spreads as if independent."""
    n = len(floors)
    centre = F.array(*[F.percentile_approx(F.col("v")[i], 0.5) for i in range(n)])
    weight = F.array(*[F.lit(floors[i] ** -2 if i == j else 0.0) for i in range(n) for j in range(n)])
    return rows.groupBy("cell").agg(centre.alias("centre")).withColumn("weight", weight)


def outlier_distances(stats: DataFrame) -> DataFrame:
    """Add ``distance``, null only if there are fewer than ``LEAST_DOCUMENTS`` documents in all.

    Documents are compared with those of their language and source; where these are few, with
    all of their language, and where these are few too, with all there are. A group's
    rows are dealt to slots, so that one which holds most documents is spread over tasks.
    """
    floors = list(LEAST_SPREAD.values())
    names = [c for c in stats.columns]
    # The numbers keep a null source or language apart from a group of the next level.
    levels = {"by_source": F.xxhash64(F.lit(1), "lang", F.lit(2), "source"), "by_lang": F.xxhash64(F.lit(3), "lang")}
    everything = F.xxhash64(F.lit(4))
    rows = stats.withColumn("v", F.array(*_vector())).withColumns(levels).withColumn(
        "slot", F.pmod(F.monotonically_increasing_id(), F.lit(SLOTS)).cast("int"))
    for level in levels:
        large = rows.groupBy(level).count().where(F.col("count") >= LEAST_DOCUMENTS).select(level, F.lit(True).alias(f"large_{level}"))
        rows = rows.join(for_every_slot(large), [level, "slot"], "left")
    rows = rows.withColumn("cell", F.coalesce(*[F.when(F.col(f"large_{level}"), F.col(level)) for level in levels], everything)).checkpoint()
    # A document takes part in the estimate of each group it belongs to, if anything is judged by that.
    judged = for_every_slot(rows.select("cell").distinct())
    members = rows.select("slot", "v", F.explode(F.array(*levels, everything)).alias("cell")).join(
        judged, ["cell", "slot"], "left_semi").checkpoint()
    guess = _medians(members, floors).checkpoint()
    for _ in range(STEPS):
        near = members.join(for_every_slot(guess), ["cell", "slot"]).select("cell", "slot", "v", _distance(len(floors)).alias("distance"))
        limit = near.groupBy("cell").agg(F.percentile_approx("distance", KEPT_SHARE).alias("limit"))
        guess = _estimates(near.join(for_every_slot(limit), ["cell", "slot"]).where("distance <= limit"), floors, CONSISTENCY).checkpoint()
    enough = members.groupBy("cell").count().where(F.col("count") >= LEAST_DOCUMENTS).select("cell")
    return (rows.join(for_every_slot(guess.join(enough, "cell")), ["cell", "slot"], "left")
            .select(*names, _distance(len(floors)).alias("distance")))


def judged_documents(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, its statistics, ``base_failed``, ``distance`` and ``kept``.

    Null languages and sources form groups of their own; equal rows are judged alike;
    an empty table gives an empty result. Fewer than ``LEAST_DOCUMENTS`` documents in all are
    judged by the fixed rules alone.
    """
    checkpoint_dir(docs.sparkSession)
    stats = text_statistics(docs).checkpoint()
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return outlier_distances(stats).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), "distance",
        (~failed & (F.coalesce("distance", F.lit(0.0)) <= FARTHEST)).alias("kept"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document and whether it is good enough to train on."""
    return judged_documents(read_table(spark, folder, "documents"))


def good_documents(docs: DataFrame) -> DataFrame:
    """``docs`` without the rejected ones. A row without an id can't be named and stays."""
    rejected = judged_documents(docs).where("not kept").select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
