"""Helpers that fit a step to the size of its data: what to broadcast, and over how many tasks to deal rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest estimated size of a side that is shipped whole to every task.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
#: Rows that one task is given to sort or to group.
ROWS_PER_TASK = 400_000


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of ``df``'s optimised plan, without running a job.

    For file sources the estimate starts from the files' size scaled to the
    selected columns, and aggregates do not shrink it, so for a dimension
    derived from a table it is an upper bound.
    """
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_if_small(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast when its estimated size is at most ``max_bytes``.

    Above the limit the frame is returned unmarked and Spark plans a
    shuffled join; AQE can still broadcast it if its real size turns out to
    be small.
    """
    return F.broadcast(df) if estimated_bytes(df) <= max_bytes else df


def deal(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Deal ``df`` by ``keys`` to so many tasks that each gets about ``ROWS_PER_TASK`` of its ``rows``.

    Spark sizes the tasks after a shuffle by compressed bytes.  Rows of repeated names
    and times take many times that in memory, so tasks would grow with the table.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK))
    return df.repartition(tasks, *keys)


def deal_in_order(df: DataFrame, *keys: str) -> DataFrame:
    """Deal ``df`` in order of ``keys`` to tasks that each get about ``ROWS_PER_TASK`` rows.

    Unlike ``deal`` it also splits rows that share the first keys, and a task gets few of
    their values, which keeps written files large.  A larger ``df`` is read twice more, to
    count it and to find the bounds, so it should be stored or checkpointed.
    """
    rows = df.count()
    if rows <= ROWS_PER_TASK:
        return df.hint("rebalance", *keys)
    return df.repartitionByRange(max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_PER_TASK)), *keys)


def total_occurrences(df: DataFrame, text: Column, character: str) -> int:
    """How often ``character`` occurs in a text column: a cheap bound of the elements in JSON lists."""
    return df.agg(F.sum(F.length(text) - F.length(F.replace(text, F.lit(character))))).first()[0] or 0
