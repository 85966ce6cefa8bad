"""Find passwords, keys and tokens in texts.

Fixed patterns find assignments, access keys and long hexadecimal strings. Other long
strings count as secrets if they look random: a window slides over them, and the Shannon
entropy of its characters is kept up to date from the counts of the one character that
enters and the one that leaves. What is required depends on the characters used. Strings
on the allow-list, such as UUIDs, and paths are left out. Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.spans import SPAN, apart, count_of, listing, matches
from playmart.sources.tables import read_table

KINDS = ["assign", "access", "hex", "random"]
ASSIGN = r"""(?i:(?:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)"""
ACCESS = "AKIA[A-Z0-9]{16,}"
HEX = "[0-9a-f]{24,}"
CANDIDATE = "(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
# Strings that look random but are public by nature.
UUID = "^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"
ALLOWED = [
    UUID,
    "^[0-9_=/+-]+$",  # numbers, dates, rulers
]
# Where small letters, capitals and digits take turns, other than after a word's first letter.
TURN = "[a-z](?=[A-Z0-9])|[A-Z](?=[0-9])|[0-9](?=[A-Za-z])"
LETTERS_A_TURN = 8    # that names in a path have at least, besides one turn each
WINDOW = 20
# Bits per character that a window must reach: of 4 for hexadecimal strings, of 6 for others.
LEAST_BITS_HEX, LEAST_BITS = 3.0, 3.8


def _weight(n: Column) -> Column:
    return F.when(n > 0, n * F.log2(F.greatest(n, F.lit(1)))).otherwise(0.0)


def is_random(value: Column, least: Column) -> Column:
    """Whether the entropy of any ``WINDOW`` characters in a row reaches ``least`` bits per character.

    The window moves along by one character at a time; only the counts of the one that enters and of the one
    that leaves are looked up. Once a window has passed, the rest is skipped.
    """
    bits = F.lit(WINDOW).cast("double")

    def count(window: Column, c: Column) -> Column:
        return F.size(F.filter(window, lambda x: x == c))

    def step(a: Column, new: Column) -> Column:
        full = F.size(a["window"]) == WINDOW
        old = F.when(full, F.get(a["window"], F.lit(0))).otherwise("")
        gained, lost = count(a["window"], new), count(a["window"], old)
        total = a["total"] + F.when(new == old, 0.0).otherwise(
            _weight(gained + 1) - _weight(gained) + F.when(full, _weight(lost - 1) - _weight(lost)).otherwise(0.0))
        window = F.concat(F.when(full, F.slice(a["window"], 2, WINDOW - 1)).otherwise(a["window"]), F.array(new))
        moved = F.struct(window.alias("window"), total.alias("total"), F.lit(False).alias("passed"))
        passed = F.struct(a["window"].alias("window"), a["total"].alias("total"), F.lit(True).alias("passed"))
        reached = (F.size(a["window"]) == WINDOW) & (F.log2(bits) - a["total"] / bits >= a["least"])
        return F.when(a["passed"], a).otherwise(F.when(reached, _with(passed, a)).otherwise(_with(moved, a)))

    def _with(state: Column, a: Column) -> Column:
        return state.withField("least", a["least"])

    start = F.struct(F.array().cast("array<string>").alias("window"), F.lit(0.0).alias("total"), F.lit(False).alias("passed"), least.alias("least"))
    return F.aggregate(F.split(value, ""), start, step, lambda a: a["passed"] | (
        (F.size(a["window"]) == WINDOW) & (F.log2(bits) - a["total"] / bits >= a["least"])))


def _path(value: Column) -> Column:
    """Whether all parts between slashes, of which there are two or more, look like names, numbers or UUIDs.

    Random base64 strings have slashes too, but change between letters and digits at every second character.
    """
    parts = F.split(value, "/")
    return (F.size(parts) > 2) & F.forall(parts, lambda p: p.rlike(UUID) | (
        F.regexp_count(p, F.lit(TURN)) <= 1 + F.char_length(p) / LETTERS_A_TURN))


def _random(span: Column) -> Column:
    value = span["value"]
    mixed = value.rlike("[0-9]") & value.rlike("[A-Za-z]")
    allowed = _path(value)
    for pattern in ALLOWED:
        allowed = allowed | value.rlike(pattern)
    least = F.when(value.rlike("^[0-9a-fA-F]+$"), LEAST_BITS_HEX).otherwise(LEAST_BITS)
    return mixed & ~allowed & is_random(value, least)


def secret_spans(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``base`` (spans of fixed patterns) and ``added`` (random strings
    apart from those). A null or empty text has none; equal rows give equal results."""
    text = F.coalesce("text", F.lit(""))
    assign = F.filter(matches(text, ASSIGN, 0), lambda s: F.char_length(F.regexp_extract(s["value"], ASSIGN, 1)) >= 6)
    base = docs.select("doc_id", F.concat(assign, matches(text, ACCESS, 1), matches(text, HEX, 2)).cast(SPAN).alias("base"),
                       matches(text, CANDIDATE, 3).alias("long"))
    return base.select("doc_id", "base", F.filter(apart(F.col("long"), F.col("base")), _random).alias("added"))


def found_secrets(docs: DataFrame) -> DataFrame:
    by = ("start", "kind")
    return secret_spans(docs).select(
        "doc_id", *[count_of(F.col("base"), i).alias(f"n_{k}") for i, k in enumerate(KINDS[:3])],
        F.sha2(listing(F.col("base"), KINDS, by), 256).alias("base_sha256"),
        listing(F.concat("base", "added"), KINDS, by).alias("spans"))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document, by kind and place."""
    return found_secrets(read_table(spark, folder, "documents"))
