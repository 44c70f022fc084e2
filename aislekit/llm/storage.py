"""Tables kept between steps in the cluster's shared folder, and filters by id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislekit.operators.joins import join_small
from aislekit.session import new_run_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back: later steps start
    from those files, also after an executor is lost."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` is not in ``ids``; rows without an id stay."""
    return join_small(docs, ids.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows at most, chosen by a hash of ``key``: for fitting
    a classifier on a table of any size."""
    total = df.select(key).count()
    if total <= rows:
        return df
    return df.where(F.xxhash64(F.lit("sample"), key) < (rows << 64) // total - (1 << 63))  # evenly over all 64-bit numbers
