"""Calibrate predicted probabilities: which share of lines really carries the class?

For each prediction run and class this is the best fit that never falls as the
probability grows (isotonic regression).  Neighbouring probabilities whose shares
fall are pooled.  Pooling parts of the sorted probabilities first and the pooled
blocks afterwards gives the same fit, so Spark sorts and pools all parts at once
and only the few blocks left of a class meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline import schema
from ledgerline.functions.labels import load_catalog
from ledgerline.operators.labels import CLEAN_LINE_CLASSES_SQL, with_classes
from ledgerline.operators.layout import joined_by_shuffle
from ledgerline.operators.metrics import gathered_probabilities

GROUP = ["run_id", "class_name"]


def pooled(n_lines: Iterable[int], n_true: Iterable[int]) -> tuple[np.ndarray, np.ndarray]:
    """For each place, the first place of its block and the block's share of true lines."""
    blocks: list[tuple[int, int, int]] = []
    size = 0
    for lines, true in zip(n_lines, n_true):
        lines, true, first = int(lines), int(true), size
        # Whole numbers are compared, so equal shares always pool.
        while blocks and blocks[-1][2] * lines >= true * blocks[-1][1]:
            first, more_lines, more_true = blocks.pop()
            lines, true = lines + more_lines, true + more_true
        blocks.append((first, lines, true))
        size += 1
    firsts = np.array([b[0] for b in blocks], dtype=np.int64)
    lengths = np.diff(np.append(firsts, size))
    return np.repeat(firsts, lengths), np.repeat([true / lines for _, lines, true in blocks], lengths)


def _pool_parts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Name each row's block, within one batch of sorted rows, by the block's lowest probability."""
    for frame in frames:
        parts = [part for _, part in frame.groupby(GROUP, sort=False)]
        blocks = [part["probability"].to_numpy()[pooled(part["n_lines"], part["n_true"])[0]] for part in parts]
        if parts:
            yield pd.concat(parts).assign(block=np.concatenate(blocks))


def _pool_blocks(frame: pd.DataFrame) -> pd.DataFrame:
    frame = frame.sort_values("block")
    return frame[[*GROUP, "block"]].assign(calibrated=pooled(frame["n_lines"], frame["n_true"])[1])


def isotonic_shares(points: DataFrame) -> DataFrame:
    """``points`` (run_id, class_name, probability, n_lines, n_true) with ``calibrated``."""
    order = [*GROUP, "probability"]
    parts = points.select(*order, "n_lines", "n_true").repartitionByRange(*order).sortWithinPartitions(*order)
    kinds = "run_id long, class_name string, probability double, n_lines long, n_true long, block double"
    # Where a part ends depends on how the rows fall into batches, so the parts are fixed first.
    named = parts.mapInPandas(_pool_parts, kinds).checkpoint()
    blocks = named.groupBy(*GROUP, "block").agg(F.sum("n_lines").alias("n_lines"), F.sum("n_true").alias("n_true"))
    fitted = blocks.groupBy(*GROUP).applyInPandas(_pool_blocks, "run_id long, class_name string, block double, calibrated double")
    return joined_by_shuffle(named).join(fitted, [*GROUP, "block"]).drop("block")


def class_points(predictions: DataFrame, lines: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """(run_id, class_name, probability, n_lines, n_true): the lines given each probability, and the true ones."""
    catalog = load_catalog(catalog_df)
    names = [name for name, _, _ in catalog.classes()]
    scored = gathered_probabilities(predictions.filter(F.col("class_name").isin(names)), ("run_id",))
    known = scored.join(joined_by_shuffle(with_classes(lines, catalog)), schema.KEY).select(
        "run_id", "classes", F.explode("p").alias("class_name", "given")
    )
    # Adding zero turns -0 into 0.
    return known.groupBy("run_id", "class_name", (F.col("given") + F.lit(0.0)).alias("probability")).agg(
        F.count("*").alias("n_lines"), F.count_if(F.array_contains("classes", F.col("class_name"))).alias("n_true")
    )


def probability_calibration(predictions: DataFrame, lines: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """(run_id, class_name, probability, n_lines, n_true, calibrated) per distinct probability.

    Counts the scored lines that ``lines`` holds and the classes of the catalog;
    null and NaN probabilities are left out, repeated rows count once.
    """
    return isotonic_shares(class_points(predictions, lines, catalog_df))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): the fit at a place is the largest, over all beginnings
# up to it, of the smallest share, over all ends from it on.

PROBABILITY_CALIBRATION_SQL = CLEAN_LINE_CLASSES_SQL + """,
points AS (
    SELECT p.run_id, p.class_name, p.probability + 0.0 AS probability, count(*) AS n, count(t.line_id) AS k
    FROM (SELECT DISTINCT * FROM predictions) p
    JOIN label_catalog c ON c.class_name = p.class_name
    JOIN budget_lines b ON b.line_id = p.line_id
    LEFT JOIN line_classes t ON t.line_id = p.line_id AND t.class_name = p.class_name
    WHERE p.probability IS NOT NULL AND NOT isnan(p.probability)
    GROUP BY ALL
),
placed AS (
    SELECT *, row_number() OVER w AS i, sum(n) OVER w AS up_n, sum(k) OVER w AS up_k
    FROM points WINDOW w AS (PARTITION BY run_id, class_name ORDER BY probability)
),
shares AS (
    SELECT a.run_id, a.class_name, a.i AS a, b.i AS b,
           min((b.up_k - a.up_k + a.k) / (b.up_n - a.up_n + a.n)) OVER (
               PARTITION BY a.run_id, a.class_name, a.i ORDER BY b.i DESC
           ) AS smallest
    FROM placed a JOIN placed b ON a.run_id = b.run_id AND a.class_name = b.class_name AND a.i <= b.i
),
fitted AS (SELECT run_id, class_name, b AS i, max(smallest) AS calibrated FROM shares GROUP BY ALL)
SELECT run_id, class_name, probability, n AS n_lines, k AS n_true, calibrated
FROM placed JOIN fitted USING (run_id, class_name, i)
"""
