"""Two versions of a table compared by key, day by day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType


def _unordered(df: DataFrame, column: str) -> Column:
    return F.sort_array(column) if isinstance(df.schema[column].dataType, ArrayType) else F.col(column)


def compare_versions(old: DataFrame, new: DataFrame, keys: Sequence[str], day: str = "event_date") -> DataFrame:
    """``day, measure, n`` for every day of either version and every measure.

    ``old_rows`` and ``new_rows`` count rows; ``only_old``, ``only_new`` and
    ``repeated`` count keys in one version alone, and keys in both with several
    rows in one. Every other column has a measure of its name: keys with one
    row in each version whose values differ there. Nulls are equal to each
    other only, in keys too; arrays may have their elements in any order.

    Both versions are stacked and grouped by key, which treats nulls as equal
    and needs one shuffle of each.
    """
    values = [c for c in old.columns if c not in keys]
    row = lambda df: F.struct(*[_unordered(df, c).alias(c) for c in values])
    side = lambda df, is_old: df.select(*keys, F.lit(is_old).alias("is_old"), row(df).alias("row"))
    one = lambda is_old, name: F.first(F.when(F.col("is_old") == is_old, F.col("row")), ignorenulls=True).alias(name)
    pairs = side(old, True).unionByName(side(new, False)).groupBy(*keys).agg(
        F.count_if("is_old").alias("n_old"), F.count_if(~F.col("is_old")).alias("n_new"), one(True, "a"), one(False, "b")
    )
    both = (F.col("n_old") > 0) & (F.col("n_new") > 0)
    single = (F.col("n_old") == 1) & (F.col("n_new") == 1)
    measures = {
        "old_rows": F.sum("n_old"),
        "new_rows": F.sum("n_new"),
        "only_old": F.count_if(F.col("n_new") == 0),
        "only_new": F.count_if(F.col("n_old") == 0),
        "repeated": F.count_if(both & ~single),
        **{c: F.count_if(single & ~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))) for c in values},
    }
    totals = pairs.groupBy(day).agg(*[n.alias(f"n_{i}") for i, n in enumerate(measures.values())])
    listed = F.array(*[F.struct(F.lit(name).alias("measure"), F.col(f"n_{i}").alias("n")) for i, name in enumerate(measures)])
    return totals.select(day, F.explode(listed).alias("m")).select(day, "m.measure", "m.n")
