"""Pair saved features with separately saved labels, by key and without a shuffle.

Both tables are written in the same number of buckets by key, so a pairing reads
matching buckets side by side.  A training set can be paired again and again,
with other labels or other features, at the cost of one scan.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline import schema
from ledgerline.operators.features import FEATURE_UNION_SQL
from ledgerline.operators.labels import ONE_HOT_LABELS_SQL, one_hot_labels
from ledgerline.operators.stages import feature_pipeline
from ledgerline.session import scratch_path

ROWS_PER_BUCKET = 1_000_000


def save_by_key(rows: DataFrame, n_buckets: int, key: str = schema.KEY, path: str | None = None) -> DataFrame:
    """Write ``rows`` in buckets by ``key`` to a new folder, and return the saved table.

    The table's name lives in the session's catalog; ``path`` keeps its files.
    """
    spark = rows.sparkSession
    name = f"by_key_{uuid.uuid4().hex}"
    # Each bucket comes from one task and so is one file.
    dealt = rows.repartition(n_buckets, key)
    writer = dealt.write.option("path", path or scratch_path(spark, name)).bucketBy(n_buckets, key).sortBy(key)
    writer.saveAsTable(name)
    return spark.table(name)


def align_features_labels(features: DataFrame, labels: DataFrame, key: str = schema.KEY) -> DataFrame:
    """Pair a feature table with a separate label table by ``key``.

    Both sides must hold the same keys, each once and none null; anything else
    is an error.  Tables from ``save_by_key`` are checked and paired without a
    shuffle.
    """
    counts = [
        side.groupBy(key).agg(F.count("*").alias(name)).hint("merge") for side, name in ((features, "x"), (labels, "y"))
    ]
    wrong = counts[0].join(counts[1], key, "full").filter(
        F.col(key).isNull() | (F.coalesce("x", F.lit(0)) != 1) | (F.coalesce("y", F.lit(0)) != 1)
    )
    found = wrong.select(F.col(key).cast("string"), "x", "y").first()
    if found:
        raise ValueError(f"key {found[0]} stands {found[1] or 0} times in the features and {found[2] or 0} times in the labels")
    return features.hint("merge").join(labels.hint("merge"), key)


def save_features(lines: DataFrame, n_buckets: int, pipeline_path: str | None = None) -> DataFrame:
    """Save one row per line: its key, and its feature ``positions`` and ``values`` in order.

    The pipeline that makes them is fitted on the same lines and saved, too, so
    new lines can get the same features.
    """
    path = pipeline_path or scratch_path(lines.sparkSession, "feature-pipeline")
    feature_pipeline().fit(lines).save(path)
    return save_by_key(PipelineModel.load(path).transform(lines), n_buckets)


def training_set(lines: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Each line's saved features with its separately saved classes."""
    n_buckets = -(-lines.count() // ROWS_PER_BUCKET) or 1
    features = save_features(lines, n_buckets)
    return align_features_labels(features, save_by_key(one_hot_labels(lines, catalog_df), n_buckets))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

TRAINING_SET_SQL = f"""
SELECT line_id, list(position ORDER BY position) AS positions, list(value ORDER BY position) AS values, any_value(classes) AS classes
FROM ({FEATURE_UNION_SQL}) JOIN ({ONE_HOT_LABELS_SQL}) USING (line_id)
GROUP BY line_id
"""
