"""Find personal data: by fixed patterns, and by what stands before what they find.

Fixed patterns find mail addresses, IP addresses, card and phone numbers. These seeds show
which words announce personal data. A word is trusted if most of the numbers and addresses
that follow it anywhere in the corpus are known, and several different ones; whatever else
follows a trusted word becomes known too, which can make further words trusted. Rounds end
when nothing new is found. All of it is DataFrame operations; after the first pass over
the texts only the candidates, one short row each, are looked at again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.spans import SPAN, apart, count_of, listing, matches
from playmart.session import checkpoint_dir
from playmart.sources.tables import read_table

KINDS = ["email", "ip", "card", "phone"]
_LOCAL = "[A-Za-z0-9._%+-]"
EMAIL = rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# What may be personal data if the word before it says so: long numbers and disguised addresses.
# Numbers in groups with single spaces count as one, unless the first group is long enough by itself.
_GROUPS = r"[0-9](?:\x20?[0-9(]|[).-]){5,30}(?<=[0-9])"
CANDIDATE = rf"(?<![0-9A-Za-z.+-])(?:[0-9][0-9().-]{{5,30}}[0-9](?![0-9A-Za-z@])|{_GROUPS}|[A-Za-z0-9._-]{{1,64}}(?:@|\(at\)|\[at\])[A-Za-z0-9.-]{{2,64}})(?![0-9A-Za-z@])"
LEAST_VALUES = 5      # different known values that a trusted word must stand before
LEAST_SHARE = 0.8     # and their share of all candidates after it


def _digits(span: Column) -> Column:
    return F.regexp_replace(span["value"], "[^0-9]", "")


def base_spans(text: Column) -> Column:
    """Spans of the fixed patterns; matches that fail a kind's test are dropped."""
    ip = F.filter(matches(text, IP, 1), lambda s: s["value"].rlike(rf"^{_PART}\.{_PART}\.{_PART}\.{_PART}$"))
    card = F.filter(matches(text, CARD, 2), lambda s: F.char_length(_digits(s)).between(16, 19) & F.call_function("luhn_check", _digits(s)))
    phone = F.filter(matches(text, PHONE, 3), lambda s: F.char_length(_digits(s)).between(8, 15))
    return F.concat(matches(text, EMAIL, 0), ip, card, phone).cast(SPAN)


def trusted_words(candidates: DataFrame) -> DataFrame:
    """``word`` and ``kind`` of the words whose followers are personal data.

    ``candidates``: ``word``, ``value`` and ``kind`` (null unless a fixed pattern found it).
    """
    pairs = candidates.groupBy("word", "value").agg(F.max("kind").alias("seed"), F.count(F.lit(1)).alias("n")).checkpoint()
    known = pairs.where("seed is not null").groupBy("value").agg(F.max("seed").alias("kind")).checkpoint()
    before = -1
    while (now := known.count()) > before:
        before = now
        scored = pairs.join(known, "value", "left").groupBy("word").agg(
            F.count("kind").alias("values"), F.sum(F.when(F.col("kind").isNotNull(), F.col("n"))).alias("hits"),
            F.sum("n").alias("all"), F.max("kind").alias("kind"))
        words = scored.where((F.col("values") >= LEAST_VALUES) & (F.col("hits") >= LEAST_SHARE * F.col("all"))).select("word", "kind").checkpoint()
        known = known.unionByName(pairs.join(words, "word").select("value", "kind")).groupBy("value").agg(
            F.max("kind").alias("kind")).checkpoint()
    return words


def personal_spans(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``base`` (spans of fixed patterns) and ``added`` (candidates after
    trusted words). A null or empty text has none; equal rows give equal results."""
    checkpoint_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", base_spans(text).alias("base"), matches(text, CANDIDATE, -1).alias("maybe")).checkpoint()
    rows = rows.withColumn("row", F.monotonically_increasing_id())  # fixed, as the rows are stored
    each = rows.select("row", F.explode(F.concat("base", apart(F.col("maybe"), F.col("base")))).alias("s")).select(
        "row", "s", F.regexp_replace(F.lower("s.before"), r"[^\p{L}]", "").alias("word"), F.col("s.value").alias("value"),
        F.when(F.col("s.kind") >= 0, F.col("s.kind")).alias("kind"))
    each = each.where("word <> ''").checkpoint()
    found = each.where("kind is null").drop("kind").join(trusted_words(each), "word").groupBy("row").agg(F.collect_list(F.struct(
        F.col("kind"), F.col("s.start").alias("start"), F.col("s.end").alias("end"), "value", F.col("s.before").alias("before"))).alias("added"))
    return rows.join(found, "row", "left").select(
        "doc_id", "base", F.coalesce(F.col("added").cast(SPAN), F.array().cast(SPAN)).alias("added"))


def found_personal_data(docs: DataFrame) -> DataFrame:
    by = ("kind", "start")
    return personal_spans(docs).select(
        "doc_id", *[count_of(F.col("base"), i).alias(f"n_{k}") for i, k in enumerate(KINDS)],
        F.sha2(listing(F.col("base"), KINDS, by), 256).alias("base_sha256"),
        listing(F.concat("base", "added"), KINDS, by).alias("spans"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document, by kind and place."""
    return found_personal_data(read_table(spark, folder, "documents"))
