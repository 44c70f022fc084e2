"""Column expressions shared by the mart jobs: id validity, ordered rule
lists, UTC day arithmetic and integer-literal detection.

All helpers return ``Column`` objects built from ``pyspark.sql.functions`` so
that they stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values that mean "missing" in id and attribute columns.
MISSING_MARKERS = ("", "unknown")

MICROS_PER_DAY = 86_400_000_000


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_id(c: str | Column) -> Column:
    """True for a real id: not null, not '' and not 'unknown' (exact)."""
    c = col_of(c)
    return c.isNotNull() & ~c.isin(*MISSING_MARKERS)


def first_match(cases: Sequence[tuple[Column, Any]], default: Any) -> Column:
    """An ordered rule list: the value of the first true condition, else default."""
    if not cases:
        return F.lit(default)
    expr = F.when(cases[0][0], F.lit(cases[0][1]))
    for cond, value in cases[1:]:
        expr = expr.when(cond, F.lit(value))
    return expr.otherwise(F.lit(default))


def lookup(c: Column, mapping: dict[str, str], default: Any) -> Column:
    """Map exact values through a dict; anything else (or null) gives default."""
    return first_match([(c == k, v) for k, v in mapping.items()], default)


def is_integer_literal(c: str | Column) -> Column:
    """True when the whole string is an optional sign then ASCII digits."""
    return col_of(c).rlike(r"^[+-]?[0-9]+\z")


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar day of a timestamp, independent of the session zone."""
    micros = F.unix_micros(col_of(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_midnight(day: dt.date) -> dt.datetime:
    """00:00 UTC of a day, as an aware datetime usable in a pushed-down filter."""
    return dt.datetime.combine(day, dt.time(0), tzinfo=dt.timezone.utc)


def day_range(lo: dt.date, hi: dt.date) -> list[dt.date]:
    """Every day from lo to hi, inclusive."""
    return [lo + dt.timedelta(days=i) for i in range((hi - lo).days + 1)]


def between_days(c: str | Column, lo: dt.date, hi: dt.date) -> Column:
    """A date filter written so that Parquet min/max statistics can prune it."""
    c = col_of(c)
    return (c >= F.lit(lo)) & (c <= F.lit(hi))


def sorted_distinct(c: str | Column) -> Column:
    """Ascending distinct non-null values of a column within a group."""
    return F.sort_array(F.collect_set(col_of(c)))


def sorted_distinct_elements(c: str | Column) -> Column:
    """Ascending distinct non-null elements of an array column within a group."""
    return F.sort_array(
        F.array_distinct(F.flatten(F.collect_set(F.array_compact(col_of(c)))))
    )


def empty_string_array() -> Column:
    return F.array().cast("array<string>")


def names_in(c: str | Column, names: Iterable[str]) -> Column:
    return col_of(c).isin(*list(names))
