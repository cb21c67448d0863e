"""Continuous ingest of district uploads with Structured Streaming.

Uploads are read as a stream; each micro-batch is parsed with the same
rules as the batch ingest (``sources.uploads``) and upserted into the
training table, merge-on-read:

* every micro-batch appends the winning valid record per line key of that
  batch to the table's version log (Parquet, one ``batch_id`` partition per
  micro-batch), and its rejected records to the quarantine; nothing is ever
  rewritten or deleted;
* reading the table reduces the log with the winner rule - latest
  received_at, then upload_id, then record number - in one partially
  aggregated ``max_by`` per key.  The rule is a maximum, so it does not care
  in which order batches arrived: a late file loses to a newer version
  already stored, and a micro-batch replayed after a failure only appends
  rows equal to ones already there.

The query's checkpoint records which source files were consumed, so a
stopped query restarts where it left off without losing or repeating files.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline import schema
from ledgerline.sources.uploads import HOLDOUT_COLUMNS, TRAIN_COLUMNS, checked_records, latest_valid

UPLOAD_SCHEMA = (
    "upload_id bigint, district_id bigint, kind string, file_name string, "
    "exported_at timestamp, received_at timestamp, body string"
)


def read_ingested(spark: SparkSession, table_path: str, kind: str = "train") -> DataFrame:
    """The current table: the winning version of every line key in the log."""
    columns = TRAIN_COLUMNS if kind == "train" else HOLDOUT_COLUMNS
    log = spark.read.parquet(os.path.join(table_path, "versions")).withColumn(
        "reason", F.lit(None).cast("string")
    )
    merged = latest_valid(log, columns)
    return merged.select(schema.KEY, *columns, schema.DISTRICT, "upload_id", "received_at")


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """(upload_id, record_no, reason) of rejected records, once each."""
    return spark.read.parquet(quarantine_path).select("upload_id", "record_no", "reason").distinct()


def append_batch(
    batch: DataFrame,
    batch_id: int,
    table_path: str,
    quarantine_path: str,
    kind: str = "train",
) -> None:
    """Append one micro-batch's winners to the version log and its rejects to the quarantine."""
    columns = TRAIN_COLUMNS if kind == "train" else HOLDOUT_COLUMNS
    checked = checked_records(batch.where(F.col("kind") == F.lit(kind)), columns).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        tag = F.lit(int(batch_id)).alias("batch_id")
        (
            checked.where(F.col("reason").isNotNull())
            .select("upload_id", "record_no", "reason", tag)
            .write.mode("append")
            .partitionBy("batch_id")
            .parquet(quarantine_path)
        )
        # Winners within the batch; record_no keeps ties inside one file decided.
        valid = checked.where(F.col("reason").isNull())
        out_cols = [*columns, schema.DISTRICT, "upload_id", "received_at", "record_no"]
        winners = valid.groupBy(schema.KEY).agg(
            F.max_by(F.struct(*out_cols), F.struct("received_at", "upload_id", "record_no")).alias("w")
        )
        (
            winners.select(schema.KEY, *[F.col(f"w.{c}").alias(c) for c in out_cols], tag)
            .write.mode("append")
            .partitionBy("batch_id")
            .parquet(os.path.join(table_path, "versions"))
        )
    finally:
        checked.unpersist()


def start_upload_ingest(
    uploads: DataFrame,
    table_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    kind: str = "train",
    available_now: bool = True,
) -> StreamingQuery:
    """Start the streaming ingest of ``uploads`` (a streaming DataFrame).

    With ``available_now`` the query consumes everything present and stops;
    otherwise it keeps polling for new files.
    """
    writer = uploads.writeStream.foreachBatch(
        lambda df, epoch: append_batch(df, epoch, table_path, quarantine_path, kind)
    ).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def upload_stream(spark: SparkSession, source_glob: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream upload rows from Parquet files matching ``source_glob``."""
    reader = spark.readStream.schema(UPLOAD_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_glob)


def run_upload_ingest(
    spark: SparkSession,
    source_glob: str,
    work_dir: str,
    kind: str = "train",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Consume every upload file available under ``source_glob`` and return the table.

    ``work_dir`` holds the table, the quarantine and the query checkpoint; a
    second call with the same ``work_dir`` resumes and only reads new files.
    """
    table_path = os.path.join(work_dir, "table")
    query = start_upload_ingest(
        upload_stream(spark, source_glob, files_per_batch),
        table_path,
        os.path.join(work_dir, "quarantine"),
        os.path.join(work_dir, "checkpoint"),
        kind,
    )
    query.awaitTermination()
    if query.exception():
        raise RuntimeError(str(query.exception()))
    return read_ingested(spark, table_path, kind)
