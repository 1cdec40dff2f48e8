"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Return ``node, component`` for every node of ``edges`` (``a, b``).

    ``component`` is the smallest node reachable.  Each round hangs every
    node's larger neighbours, then its smaller ones, on the smallest node it
    sees, which at least halves long chains; rounds end when no edge moves.
    Minima are taken by aggregation and the join back is open to Spark's skew
    handling, so a node with very many edges is no bottleneck.  Every round is
    cut off by a reliable checkpoint.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    current = _ordered(edges.select("a", "b")).checkpoint()
    before = None
    for _ in range(max_rounds):
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("low"))
        smallest = smallest.select("a", F.least("a", "low").alias("low"))
        large = _ordered(both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        # here every edge runs from a larger node (b) to a smaller one (a)
        least = large.groupBy("b").agg(F.min("a").alias("low"))
        joined = large.join(least, "b")
        small = _ordered(joined.select(F.col("a"), F.col("low").alias("b")).union(least.select(F.col("b").alias("a"), F.col("low").alias("b"))))
        current = small.checkpoint()
        after = tuple(current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if after == before:
            break
        before = after
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    hung = current.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("component"))
    roots = current.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    return hung.union(roots.join(hung, "node", "left_anti"))


def _ordered(edges: DataFrame) -> DataFrame:
    """Edges between different nodes, smaller node first, without repeats."""
    return edges.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
