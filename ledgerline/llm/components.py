"""Connected components of a distributed list of links."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TASK_ROWS = 50_000


def saved(df: DataFrame) -> tuple[DataFrame, int]:
    """``df`` checkpointed, in as many partitions as its rows are worth, and their number.

    Tables that an iteration works on are often far smaller than its input, and
    then the number of tasks is what costs time.
    """
    done = df.checkpoint()
    rows = done.count()
    return done.coalesce(max(1, math.ceil(rows / TASK_ROWS))), rows


def _merge_links(batches):
    """``node`` and ``component`` (the smallest node) as far as the links of one task tell."""
    parts = [(b.column("a").to_numpy(), b.column("b").to_numpy()) for b in batches]
    if not parts:
        return
    nodes, at = np.unique(np.concatenate([*(a for a, _ in parts), *(b for _, b in parts)]), return_inverse=True)
    a, b = at[: len(at) // 2], at[len(at) // 2 :]
    top = np.arange(len(nodes))
    while True:
        low = np.minimum(top[a], top[b])
        joined = top.copy()
        np.minimum.at(joined, top[a], low)
        np.minimum.at(joined, top[b], low)
        joined = joined[joined]
        if (joined == top).all():
            break
        top = joined
    yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[top])], names=["node", "component"])


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links``.

    ``links`` has the columns ``a`` and ``b``.  Each task merges its own share
    of the links first, which is all there is to do if one task has them all.
    Then, in each pass, a node takes the smallest component among its
    neighbours and then that component's own, so a chain shortens by more than
    half and a star takes one pass.  Passes end when nothing changes.  The
    checkpoint folder must be set.
    """
    links, n_links = saved(links.select("a", "b"))
    merged = links.mapInArrow(_merge_links, "node long, component long")
    if n_links <= TASK_ROWS:
        return merged
    both = merged.union(merged.select("component", "node")).toDF("a", "b").distinct()
    both, _ = saved(both)
    found = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
    found, _ = saved(found.withColumn("component", F.least("node", "component")))
    while True:
        of = found.select(F.col("node").alias("b"), F.col("component").alias("near"))
        nearest = both.join(of, "b").groupBy(F.col("a").alias("node")).agg(F.min("near").alias("near"))
        stepped = found.join(nearest, "node").select(
            "node", F.col("component").alias("was"), F.least("component", "near").alias("component")
        )
        above = found.select(F.col("node").alias("component"), F.col("component").alias("top"))
        jumped = stepped.join(above, "component").select("node", "was", F.least("component", "top").alias("component"))
        jumped, _ = saved(jumped)
        found = jumped.drop("was")
        if jumped.filter("component != was").isEmpty():
            return found
