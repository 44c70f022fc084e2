"""Batch inference against a language model, with retries.

Rows cross to Python once, in Arrow batches (``mapInPandas``). A client is
built once per task from a caller-supplied factory, so a real HTTP client
keeps its connection pool for the whole partition; concurrency against the
model server is bounded by the number of partitions. Each row is asked up
to ``max_attempts`` times until ``accept(reply)`` holds; the result records
the final reply, how many attempts it took, and why it failed otherwise.

Because Spark may run a task twice, the replies should be persisted right
after this step and everything downstream should read the persisted copy.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from typing import Optional, Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislekit.functions.replies import parse_reply, reply_is_usable
from aislekit.session import ship_package
from aislekit.sources.sinks import table_exists


class ModelClient(Protocol):
    def complete(self, batch: pd.DataFrame, attempt: int) -> Sequence[Optional[str]]:
        """One reply (or None on a failed call) per row of ``batch``; the batch
        holds the prompt column and any pass-through columns."""


def _classify(reply: Optional[str], accepted: bool, failure: Optional[str]) -> Optional[str]:
    if accepted:
        return None
    if failure:
        return failure
    if reply is None or reply.strip() == "":
        return "empty"
    return "unparsable"


def infer_with_retry(
    df: DataFrame,
    client_factory: Callable[[], ModelClient],
    prompt_col: str = "prompt",
    keep: Sequence[str] = ("review_id",),
    pass_columns: Sequence[str] = (),
    max_attempts: int = 3,
    accept: Callable[[Optional[str]], bool] = reply_is_usable,
    retry_delay_s: float = 1.0,
) -> DataFrame:
    """Add ``reply``, ``attempts`` and ``error`` (null on success) per row.
    Without a usable reply, the last one that had text stays, with its error."""
    keep = list(keep)
    ship_package(df.sparkSession)
    inputs = df.select(*keep, prompt_col, *pass_columns)
    out_fields = [inputs.schema[c] for c in keep]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in out_fields)
    schema += ", reply string, attempts int, error string"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        for batch in batches:
            n = len(batch)
            replies: list[Optional[str]] = [None] * n
            attempts = [0] * n
            failures: list[Optional[str]] = [None] * n
            done = [False] * n
            for attempt in range(1, max_attempts + 1):
                todo = [i for i in range(n) if not done[i]]
                if not todo:
                    break
                if attempt > 1 and retry_delay_s > 0:
                    time.sleep(retry_delay_s)
                part = batch.iloc[todo].reset_index(drop=True)
                try:
                    got = list(client.complete(part, attempt))
                    error = None
                except Exception as exc:  # a failed call counts as an attempt
                    got, error = [None] * len(todo), f"call_failed: {type(exc).__name__}"
                for i, reply in zip(todo, got):
                    attempts[i] = attempt
                    done[i] = bool(accept(reply))
                    if done[i] or (reply or "").strip() or not (replies[i] or "").strip():
                        replies[i] = reply
                        failures[i] = error
            out = batch[keep].copy()
            out["reply"] = replies
            out["attempts"] = pd.array(attempts, dtype="int32")
            out["error"] = [_classify(r, d, f) for r, d, f in zip(replies, done, failures)]
            yield out

    return inputs.mapInPandas(run, schema)


LOG_SCHEMA = "review_id {id}, text_key long, attempt int, reply string, error string"


class AttemptLog:
    """Every call to a model with its reply, kept in a folder.

    A task's calls are in the log as soon as the task ends, not only when the
    whole job does. A run that was stopped is continued by starting it again:
    only reviews whose task hadn't ended are asked again. Replies count for a
    review while its id and text stay the same.
    """

    def __init__(self, path: str, id_type: str = "bigint") -> None:
        self.path = path
        self.schema = LOG_SCHEMA.format(id=id_type)

    def read(self, spark) -> DataFrame:
        """One row per review, text and attempt."""
        if not table_exists(spark, self.path):
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(self.path).dropDuplicates(["review_id", "text_key", "attempt"])

    def append(self, calls: DataFrame) -> None:
        # With this commit algorithm a finished task's file is in place at once and stays if the job fails.
        calls.write.mode("append").option("mapreduce.fileoutputcommitter.algorithm.version", "2").parquet(self.path)


def ask_with_log(
    prompts: DataFrame,
    client_factory: Callable[[], ModelClient],
    log: AttemptLog,
    pass_columns: Sequence[str] = (),
    max_attempts: int = 3,
    task_rows: int = 500,
) -> None:
    """Ask the model about every row of ``prompts`` (``review_id, text_key,
    prompt``) until a reply is usable, ``max_attempts`` times at most, and log
    each call. Calls that are in the log already are not made again. A task
    asks about ``task_rows`` reviews, which bounds what a lost one repeats."""
    spark = prompts.sparkSession
    ship_package(spark)
    key = ["review_id", "text_key"]
    prompts = prompts.select(*key, "prompt", *pass_columns).dropDuplicates(key)

    for attempt in range(1, max_attempts + 1):

        def ask(batches: Iterator[pd.DataFrame], attempt=attempt) -> Iterator[pd.DataFrame]:
            client = client_factory()
            for batch in batches:
                try:
                    replies, error = list(client.complete(batch, attempt)), None
                except Exception as exc:  # a failed call counts as an attempt
                    replies, error = [None] * len(batch), f"{type(exc).__name__}: {exc}"
                yield batch[key].assign(attempt=attempt, reply=pd.Series(replies, dtype=object), error=error)

        calls = log.read(spark)
        settled = calls.where((F.col("attempt") == attempt) | parse_reply("reply")["ok"]).select(*key)
        still_open = prompts.join(settled, key, "left_anti")
        n = still_open.count()
        if n:
            log.append(still_open.repartition(-(-n // task_rows)).mapInPandas(ask, log.schema))
