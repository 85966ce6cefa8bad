"""Mix sources to target shares, as an order of equal blocks of words.

1. Each source gets a target number of words: its weight's share of the whole mix,
   but at most ``max_passes`` times what it has; what it can't fill goes to the others.
2. The mix is a row of slots of equal length. Slot ``s`` is given to the source in
   whose share of [0, 1) the s-th van der Corput point falls, so every stretch of the
   mix holds the sources close to their shares.
3. A source's documents, in an order shuffled by hash, form one stream of words that
   starts over when it ends. Its n-th slot takes the n-th block of that stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.llm.running import running_total
from playmart.operators.sequence import fill_from_earlier
from playmart.session import checkpoint_dir
from playmart.sources.tables import read_table

WORD = "[^ \\t-\\r]+"
SLOTS = 20_000
MAX_BLOCK = 1024


def cycling_weights(sources: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, 1, 2, ... for the sources in code point order, null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return sources.withColumn("weight", ((F.row_number().over(order) - 1) % 3 + 1).cast("double"))


def source_targets(sizes: DataFrame, weigh=cycling_weights, max_passes: int = 3) -> DataFrame:
    """One row per source: ``src`` (a number), ``source``, ``source_size``, ``weight``, ``target``.

    ``sizes`` has ``source`` and ``size``. A source is held at ``max_passes`` times its
    size when its share at the common price per weight would exceed that; the price
    that hands out all words is found by running sums over the sources, sorted by the
    price at which each is full.
    """
    totals = weigh(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    full = F.col("source_size") * F.lit(float(max_passes))
    by_price = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    ranked = totals.withColumn("full_at", full / F.col("weight")).select(
        "*", F.row_number().over(by_price).alias("src"),
        F.sum(full).over(by_price.rowsBetween(Window.unboundedPreceding, -1)).alias("held"),
        F.sum("weight").over(by_price.rowsBetween(Window.currentRow, Window.unboundedFollowing)).alias("open"),
        F.sum("source_size").over(everything).alias("all"))
    price = (F.col("all") - F.coalesce("held", F.lit(0.0))) / F.col("open")
    enough = F.when(F.col("full_at") >= price, price)
    return (ranked.withColumn("price", F.max(enough).over(everything))
            .select("src", "source", "source_size", "weight",
                    F.least(full, F.coalesce("price", F.lit(0.0)) * F.col("weight")).alias("target")))


def van_der_corput(n: Column) -> Column:
    """The n-th point of the base-2 van der Corput sequence, in [0, 1)."""
    digits = F.reverse(F.lpad(F.bin(n), 52, "0"))
    return F.conv(digits, 2, 10).cast("double") / F.lit(float(1 << 52))


def slot_sources(spark: SparkSession, targets: DataFrame, slots: int) -> DataFrame:
    """``slot``, ``src`` and ``turn``: which source fills each slot, and how many it filled before."""
    by_src = Window.orderBy("src")
    share = F.col("target") / F.sum("target").over(Window.partitionBy())
    starts = (targets.where("target > 0")
              .select("src", share.alias("share"))
              .select(F.lit(None).cast("bigint").alias("slot"),
                      (F.sum("share").over(by_src) - F.col("share")).alias("point"), "src"))
    points = spark.range(slots).select(F.col("id").alias("slot"), van_der_corput(F.col("id")).alias("point"),
                                       F.lit(None).cast("int").alias("src"))
    # The least start is 0 up to rounding; a border belongs to the source that starts there.
    line = starts.withColumn("point", F.when(F.col("point") < 1e-12, -1.0).otherwise(F.col("point"))).unionByName(points)
    line = line.withColumn("slice", F.floor(F.greatest("point", F.lit(0.0)) * 1024))
    order = ["point", F.col("slot").asc_nulls_first()]
    held = _last_source(line, order)
    held = held.withColumn("one", F.lit(1)).withColumn("stretch", F.floor(F.col("slot") * 1024 / max(slots, 1)))
    return running_total(held, "src", "stretch", ["slot"], "one", "turn").select("slot", "src", "turn")


def _last_source(line: DataFrame, order) -> DataFrame:
    """Give each slot the source whose share started last before its point."""
    key = line.withColumn("is_slot", F.col("slot").isNotNull().cast("int")).withColumn(
        "tie", F.coalesce("slot", F.lit(-1)))
    filled = fill_from_earlier(key, [], ["point", "is_slot", "tie"], "slice", F.col("src"), "owner")
    return filled.where("is_slot = 1").select("slot", F.col("owner").alias("src"))


def sized_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, ``size`` in words and the hash that shuffles the documents."""
    return docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                       .cast("bigint").alias("size"), F.xxhash64("doc_id", "text").alias("shuffle"))


def mix(docs: DataFrame, weigh=cycling_weights, max_passes: int = 3) -> tuple[DataFrame, DataFrame]:
    """The mix of ``docs`` (``doc_id``, ``text``, ``source``).

    Returns ``(placed, pieces)``. ``placed`` has one row per document: ``doc_id``,
    ``source``, ``size``, ``src``, ``source_size``, ``target`` and ``start``, its place
    in the source's stream. ``pieces`` lists what each slot takes: ``slot``, ``src``,
    ``start`` (which names the document), ``from_word`` and ``n_words``.

    Sources may be null; a null or empty text has no words and is never taken; equal
    rows count one by one; an empty table gives empty results. Blocks hold a
    ``SLOTS``-th of all words, at most ``MAX_BLOCK``, so small mixes stay close to
    their targets too.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    sized = sized_documents(docs).checkpoint()
    targets = source_targets(sized, weigh, max_passes).checkpoint()
    words = sized.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    block = max(1, min(MAX_BLOCK, words // SLOTS))
    known = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).select(
        "doc_id", sized["source"], "size", "shuffle", "src", "source_size", "target",
        F.shiftright("shuffle", 54).alias("slice"))
    # Equal rows are told apart by their place in the stream alone.
    placed = running_total(known, "src", "slice", ["shuffle", "doc_id"], "size", "start").drop("shuffle", "slice").checkpoint()
    slots = slot_sources(spark, targets, words // block)

    passes = F.explode(F.sequence(F.lit(0), F.lit(max_passes - 1))).alias("pass")
    spans = (placed.where("size > 0").select("src", "start", "size", "source_size", passes)
             .withColumn("from", F.col("pass") * F.col("source_size") + F.col("start"))
             .withColumn("to", F.col("from") + F.col("size")))
    cut = spans.withColumn("turn", F.explode(F.sequence(F.floor(F.col("from") / block), F.floor((F.col("to") - 1) / block))))
    begin = F.greatest("from", F.col("turn") * block)
    pieces = cut.join(slots, ["src", "turn"]).select(
        "slot", "src", "start", (begin - F.col("from")).alias("from_word"),
        (F.least("to", (F.col("turn") + 1) * block) - begin).alias("n_words"))
    return placed, pieces


def taken_words(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (repeats counted)."""
    placed, pieces = mix(docs)
    taken = pieces.groupBy("src", "start").agg(F.sum("n_words").alias("taken"))
    used = F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(0)
    return placed.join(taken, ["src", "start"], "left").select(
        "doc_id", "size", "source_size", "target", used.cast("bigint").alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` as the mix holds them: each row as often as its words are taken, to the nearest whole."""
    use = taken_words(docs.select("doc_id", "text", "source")).where("size > 0").groupBy("doc_id").agg(
        F.round(F.sum("taken") / F.sum("size")).cast("int").alias("_times")).where("_times > 0")
    columns = [F.col(f"d.`{c}`") for c in docs.columns]
    return (docs.alias("d").join(use.alias("u"), F.col("d.doc_id").eqNullSafe(F.col("u.doc_id")))
            .select(*columns, F.explode(F.sequence(F.lit(1), F.col("u._times"))).alias("_copy")).drop("_copy"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, next to its source's target."""
    return taken_words(read_table(spark, folder, "documents"))
