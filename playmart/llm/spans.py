"""Where patterns match in texts, as DataFrame expressions.

A span is a struct of ``kind`` (its number), ``start``, ``end`` (code points, end exclusive),
``value`` and ``before`` (the last word before it). Patterns must not match an empty string.
They use possessive groups and start only where a run of their characters starts, so long
texts neither overflow Java's stack nor take quadratic time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "array<struct<kind:int,start:int,end:int,value:string,before:string>>"


CHUNK = 64
_BREAKS = "\t\n\x0b\x0c\r\u00a0"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once, even where lambdas refer to it."""
    return F.transform(F.array(value), use)[0]


def scan(items: Column, zero: Column, step: Callable[[Column, Column], tuple[Column, Column]], kind: str) -> Column:
    """Go through an array with a running state: ``step(state, item)`` gives the next state and a result.

    Returns the array of results, of SQL type ``kind``. As arrays can't grow in place, results are gathered in
    chunks and the chunks put together at the end; this keeps the time nearly linear.
    """
    none = F.array().cast(kind)

    def within(a: Column, item: Column) -> Column:
        state, result = step(a["state"], item)
        return F.struct(state.alias("state"), F.concat(a["out"], F.array(result)).cast(kind).alias("out"))

    def across(a: Column, chunk: Column) -> Column:
        return bind(F.aggregate(chunk, F.struct(a["state"].alias("state"), none.alias("out")), within), lambda r: F.struct(
            r["state"].alias("state"), F.concat(a["out"], F.array(r["out"])).cast(f"array<{kind}>").alias("out")))

    def whole(x: Column) -> Column:
        chunks = F.transform(F.sequence(F.lit(0), F.floor((F.size(x) - 1) / CHUNK).cast("int")), lambda i: F.slice(x, i * CHUNK + 1, F.lit(CHUNK)))
        start = F.struct(zero.alias("state"), F.array().cast(f"array<{kind}>").alias("out"))
        return F.when(F.size(x) > 0, F.flatten(F.aggregate(chunks, start, across, lambda a: a["out"]))).otherwise(none)

    return bind(items, whole)


def matches(text: Column, pattern: str, kind: int) -> Column:
    """All leftmost, non-overlapping matches of ``pattern`` in ``text``, in order."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("value"))

    def step(at: Column, p: Column) -> tuple[Column, Column]:
        begin = at + F.char_length(p["gap"])
        end = begin + F.char_length(p["value"])
        before = F.substring_index(F.rtrim(F.translate(p["gap"], _BREAKS, " " * len(_BREAKS))), " ", -1)
        return end, F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), p["value"].alias("value"), before.alias("before"))

    spans = scan(F.filter(pairs, lambda p: p["value"].isNotNull()), F.lit(0), step, SPAN)
    return F.when(F.regexp_like(text, F.lit(pattern)), spans).otherwise(F.array().cast(SPAN))


def apart(spans: Column, others: Column) -> Column:
    """Those of ``spans`` that overlap none of ``others``, by start.

    Both are gone through together, forwards for the furthest end of the others before each span, and
    backwards for the nearest start after it.
    """
    one = SPAN.removeprefix("array<").removesuffix(">")
    kind = f"array<struct<start:int,own:int,span:{one},free:boolean>>"

    def marked(x: Column, own: int) -> Column:
        return F.transform(x, lambda s: F.struct(s["start"].alias("start"), F.lit(own).alias("own"), s.alias("span"), F.lit(True).alias("free")))

    def step(bound: Callable, clear: Callable) -> Callable:
        def go(edge: Column, x: Column) -> tuple[Column, Column]:
            free = x["free"] & clear(edge, x["span"])
            return F.when(x["own"] == 0, bound(edge, x["span"])).otherwise(edge), F.struct(x["start"].alias("start"), x["own"].alias("own"), x["span"].alias("span"), free.alias("free"))
        return go

    both = F.sort_array(F.concat(marked(spans, 1), marked(others, 0)).cast(kind))
    there = scan(both, F.lit(0), step(lambda edge, s: F.greatest(edge, s["end"]), lambda edge, s: edge <= s["start"]), kind)
    back = scan(F.reverse(there), F.lit(2 ** 31 - 1), step(lambda edge, s: F.least(edge, s["start"]), lambda edge, s: edge >= s["end"]), kind)
    kept = F.transform(F.filter(F.reverse(back), lambda x: (x["own"] == 1) & x["free"]), lambda x: x["span"])
    return F.when((F.size(spans) > 0) & (F.size(others) > 0), kept).otherwise(spans)


def listing(spans: Column, kinds: list[str], by: tuple[str, ...]) -> Column:
    """``kind:start:end`` of all spans, sorted by the fields ``by`` and joined by commas."""
    names = F.array(*[F.lit(k) for k in kinds])
    ordered = F.sort_array(F.transform(spans, lambda s: F.struct(*[s[b].alias(b) for b in by], s["end"].alias("end"))))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(
        ":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_of(spans: Column, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")
