"""Join helpers.

``join_small`` broadcasts a side only after proving its size: it counts at
most ``max_rows + 1`` rows of that side (a bounded action) and broadcasts
when the count is within the bound. Beyond the bound it leaves the join to
the planner (sort-merge, or a broadcast that adaptive execution picks at
run time from the measured shuffle size).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 1_000_000  # rows of a side that may be broadcast


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> bool:
    return df.limit(max_rows + 1).count() <= max_rows


def small_side(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when proven small (checked once, reusable
    in several joins), else ``df`` unchanged."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: str | Sequence[str] | Column,
    how: str = "inner",
    max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` when it is proven small."""
    if fits_broadcast(small, max_rows):
        small = F.broadcast(small)
    return big.join(small, on, how)


DAY_PARTS = 8  # tasks that share the rows of a heavy user
BY_USER = ("user_id", "day_part")


def shuffled_by_user(df: DataFrame) -> DataFrame:
    """``df`` laid out by ``BY_USER``, for several steps by user: each user's rows
    lie together, dealt by ``event_date`` over ``DAY_PARTS`` parts.

    The number of partitions is given so that adaptive execution doesn't merge
    them by their size: every step sorts a whole partition, and all of them at
    once have to fit in a task's memory."""
    part = F.pmod(F.coalesce(F.unix_date("event_date"), F.lit(0)), F.lit(DAY_PARTS))
    return df.withColumn("day_part", part).repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *BY_USER)


def for_all_day_parts(users: DataFrame) -> DataFrame:
    """Rows about users, once for each part that their rows may lie in."""
    return users.withColumn("day_part", F.explode(F.sequence(F.lit(0), F.lit(DAY_PARTS - 1))))
