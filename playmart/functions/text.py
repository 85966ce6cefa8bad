"""Text expressions used by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def loose_text(c: str | Column) -> Column:
    """Leading and trailing white space removed, then lower-cased (Unicode)."""
    return F.lower(F.regexp_replace(_c(c), r"(?U)^\s+|\s+$", ""))


def is_blank(c: str | Column) -> Column:
    """True when the text is empty after trimming white space."""
    return F.regexp_replace(_c(c), r"(?U)^\s+|\s+$", "") == F.lit("")


# Device platform read from a browser string: the first rule whose substring
# occurs (case-sensitive) names the platform; anything else is 'Other'.
PLATFORM_RULES = (
    ("iPhone", "iPhone"),
    ("iPad", "iPad"),
    ("Macintosh", "Mac"),
    ("Windows", "Windows"),
    ("Linux", "Linux"),
)


def platform_of(user_agent: str | Column) -> Column:
    ua = _c(user_agent)
    out = F.lit("Other")
    for needle, name in reversed(PLATFORM_RULES):
        out = F.when(ua.contains(needle), F.lit(name)).otherwise(out)
    return out


def states_of(location: str | Column) -> Column:
    """Distinct states of a 'Town[-Town], ST[-ST]' location: the text after the last
    ', ' split on '-'. Null when the location has no ', '."""
    loc = _c(location)
    tail = F.substring_index(loc, ", ", -1)
    return F.when(loc.contains(", "), F.array_distinct(F.split(tail, "-")))
