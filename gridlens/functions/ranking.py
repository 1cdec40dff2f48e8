"""Exact order statistics that do not put a whole group into one task.

``exact_rank`` numbers the rows of every group by a total order.  A global
range sort spreads even a single huge group over many tasks; each task then
counts its rows per group, and a small table of those counts gives every
task the number of rows of the same group in earlier tasks.  The rank is
that offset plus the row's position in its task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.session import ensure_checkpoint_dir


def exact_rank(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str],
               rank_col: str = "row_rank", size_col: str = "group_size") -> DataFrame:
    """Add the 0-based rank of each row in its group and the group's size.

    ``order_cols`` must make the order total within a group, so that the
    sort, and with it every rank, is the same on every attempt.
    """
    ensure_checkpoint_dir(df.sparkSession)
    keys = [*group_cols, *order_cols]
    tagged = (
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_task", F.spark_partition_id())
        .withColumn("_row_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    per_task = tagged.groupBy("_task", *group_cols).agg(
        F.count(F.lit(1)).alias("_task_rows"), F.min("_row_id").alias("_first_row_id")
    )
    earlier = Window.partitionBy(*group_cols).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group_cols)
    offsets = per_task.select(
        "_task", *group_cols, "_first_row_id",
        F.coalesce(F.sum("_task_rows").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_task_rows").over(whole).alias(size_col),
    )
    return (
        tagged.join(offsets, on=["_task", *group_cols])
        .withColumn(rank_col, F.col("_offset") + F.col("_row_id") - F.col("_first_row_id"))
        .drop("_task", "_row_id", "_first_row_id", "_offset")
    )


def ntile_of_rank(rank: Column, size: Column, buckets: int) -> Column:
    """``ntile(buckets)`` from a 0-based rank and the group size.

    With ``q = n div b`` and ``r = n mod b`` the first ``r`` buckets hold
    ``q + 1`` rows and the others ``q``.
    """
    q = F.floor(size / buckets)
    r = size - q * buckets
    return F.when(rank < r * (q + 1), F.floor(rank / (q + 1)) + 1).otherwise(
        F.floor((rank - r) / q) + 1
    ).cast("int")


def continuous_percentile_aggs(value: Column, rank: Column, size: Column,
                               probabilities: dict[str, float]) -> list[Column]:
    """Aggregates giving linearly interpolated percentiles from ranked rows.

    For probability ``p`` over ``n`` values the position is ``p * (n - 1)``;
    the result interpolates between the values at its floor and ceiling.
    Each aggregate is a conditional ``max``, so the group is never gathered.
    """
    out = []
    for name, p in probabilities.items():
        pos = F.lit(p) * (size - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        x_lo = F.max(F.when(rank == lo, value))
        x_hi = F.max(F.when(rank == hi, value))
        frac = F.max(pos - lo)
        out.append((x_lo + frac * (x_hi - x_lo)).alias(name))
    return out
