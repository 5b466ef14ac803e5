"""Join helpers.

Dimensions such as price lists, shelf-life rules and markets are small and fixed in size, so
joining them by broadcast avoids shuffling the large side. The size is checked rather than
assumed: if a dimension grows beyond the bound it is joined with an ordinary shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of dimension rows broadcast to every task.
DEFAULT_BROADCAST_ROWS = 200_000


def bounded_broadcast(dim: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``dim`` for broadcast if it has at most ``max_rows`` rows, else leave it unhinted.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap for a large input.
    """
    n = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if n <= max_rows else dim


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Round-robin a batch input that arrives in fewer partitions than there are task slots.

    Decoding text is CPU-heavy per row; a small, unsplittable file would otherwise be decoded by
    one task. Large inputs already arrive in enough partitions and are returned unchanged, so no
    shuffle is added at scale.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(slots) if df.rdd.getNumPartitions() < slots else df
