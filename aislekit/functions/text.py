"""Text column helpers: Unicode-aware trimming and shortening."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aislekit.functions.rules import col_of

# Leading or trailing Unicode white space (spaces, tabs, CR/LF, no-break
# spaces, ideographic space ...). Spark's trim() only removes ASCII spaces.
_EDGE_SPACE = r"(?U)^\s+|\s+\z"


def ustrip(c: str | Column) -> Column:
    """Remove all leading and trailing Unicode white space."""
    return F.regexp_replace(col_of(c), _EDGE_SPACE, "")


def shorten(c: str | Column, width: int, suffix: str = "...") -> Column:
    """The text if at most ``width`` characters, else its first ``width``
    characters followed by ``suffix``."""
    c = col_of(c)
    return F.when(F.length(c) > width, F.concat(F.substring(c, 1, width), F.lit(suffix))).otherwise(c)


def lower(c: str | Column) -> Column:
    """Full Unicode lower case (Cyrillic included)."""
    return F.lower(col_of(c))
