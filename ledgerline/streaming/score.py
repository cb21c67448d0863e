"""Continuous scoring of arriving holdout lines with a stored logistic model.

Lines arrive as a stream; the coefficient table is static.  Each micro-batch
is scored with the relational scorer (``operators.scoring``) and appended to
the probability table under its own ``batch_id`` partition; nothing is
rewritten.  The table has one row per line, with the probabilities of all
classes.  A micro-batch replayed after a failure appends rows equal to the ones
already there; reading the table keeps one row per line and then lists its classes.
The query checkpoint records consumed files, so a restart neither skips nor
repeats lines.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline import schema
from ledgerline.operators.scoring import sentinel_scores, sigmoid

HOLDOUT_SCHEMA = ", ".join(
    f"{c} {'bigint' if c in (schema.KEY, schema.DISTRICT) else 'double' if c in schema.NUMERIC_COLUMNS else 'string'}"
    for c in schema.HOLDOUT_LINE_COLUMNS
)


def score_batch(batch: DataFrame, batch_id: int, weights: DataFrame, table_path: str) -> None:
    """Score one micro-batch of lines and write it as partition ``batch_id``."""
    scored, names = sentinel_scores(batch, weights)
    (
        scored.select(schema.KEY, F.lit(names).alias("class_names"), F.transform("scores", sigmoid).alias("probabilities"))
        .withColumn("batch_id", F.lit(int(batch_id)))
        .write.mode("append")
        .partitionBy("batch_id")
        .parquet(table_path)
    )


def start_holdout_scoring(
    lines: DataFrame,
    weights: DataFrame,
    table_path: str,
    checkpoint_path: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start scoring the streaming DataFrame ``lines`` with (class_name, feature, weight) rows."""
    writer = lines.writeStream.foreachBatch(
        lambda df, epoch: score_batch(df, epoch, weights, table_path)
    ).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def run_holdout_scoring(
    spark: SparkSession,
    source_glob: str,
    class_weights: DataFrame,
    work_dir: str,
    model_id: int = 12,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score every line file under ``source_glob``; return (line_id, class_name, probability).

    A second call with the same ``work_dir`` resumes with the new files only.
    """
    weights = (
        class_weights.where(F.col("model_id") == F.lit(int(model_id)))
        .select("class_name", "feature", "weight")
        .cache()
    )
    reader = spark.readStream.schema(HOLDOUT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    table_path = os.path.join(work_dir, "probabilities")
    query = start_holdout_scoring(
        reader.parquet(source_glob), weights, table_path, os.path.join(work_dir, "checkpoint")
    )
    query.awaitTermination()
    if query.exception():
        raise RuntimeError(str(query.exception()))
    return read_probabilities(spark, table_path)


def read_probabilities(spark: SparkSession, table_path: str) -> DataFrame:
    """(line_id, class_name, probability), one row per line and class."""
    return (
        spark.read.parquet(table_path)
        .groupBy(schema.KEY)
        .agg(F.first(F.arrays_zip("class_names", "probabilities")).alias("found"))
        .select(schema.KEY, F.inline("found").alias("class_name", "probability"))
    )
