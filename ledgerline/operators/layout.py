"""Table layout: broadcast sides of a counted size, and partitions sized for the work."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a narrow (key-only or few-column) table that may be broadcast.
BROADCAST_ROW_LIMIT = 1_000_000


def broadcast_if_small(df: DataFrame, n_rows: int, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when ``n_rows`` (a counted size) is within ``limit``.

    Beyond the limit the join stays a shuffle join, which adaptive execution
    may still turn into a broadcast once it sees real sizes.
    """
    return F.broadcast(df) if n_rows <= limit else df


def joined_by_shuffle(df: DataFrame) -> DataFrame:
    """Mark ``df`` as too large to broadcast, whatever size Spark expects.

    Spark guesses the size of a table from its compressed files.  Budget lines
    repeat their labels, so in memory they can take a hundred times as much.
    """
    return df.hint("merge")


def core_count(spark) -> int:
    """Task slots of the cluster (the shuffle partition setting when unknown)."""
    try:
        return int(spark.sparkContext.defaultParallelism)
    except Exception:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))


def partition_count(df: DataFrame) -> int | None:
    """Partitions of ``df``'s physical plan, or None where the session cannot tell."""
    try:
        return df.rdd.getNumPartitions()
    except Exception:
        return None


def spread_partitions(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when it has fewer partitions.

    Iterative learners pass over the same table many times; a table read from
    one small file would otherwise keep every pass in one task.  Tables that
    already have enough partitions are left alone (no shuffle).
    """
    cores = core_count(df.sparkSession)
    current = partition_count(df)
    if current is not None and current < cores:
        return df.repartition(cores)
    return df
