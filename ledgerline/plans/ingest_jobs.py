"""Ingest jobs: district CSV uploads into typed tables and a quarantine."""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import labelled_files, restatements, scoring
from ledgerline.session import scratch_path
from ledgerline.sources import tables, uploads
from ledgerline.streaming.ingest import run_upload_ingest
from ledgerline.streaming.score import run_holdout_scoring


def _ingest(spark: SparkSession, data_dir: str, kind: str, output_dir: str | None) -> DataFrame:
    """Parse, keep the latest valid record per key, write table and quarantine.

    The job recomputes from every upload into a folder of its own, so a run
    that stopped part-way is simply run again into a fresh folder: nothing is
    lost or counted twice, and no earlier output is touched.
    """
    out = output_dir or scratch_path(spark, f"ingest-{kind}")
    raw = tables.budget_uploads(spark, data_dir, spread=True).where(F.col("kind") == F.lit(kind))
    # Parse each body once; the quarantine and the table both read the result.
    checked = uploads.checked_records(raw, uploads.kind_columns(kind)).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        checked.where(F.col("reason").isNotNull()).select("upload_id", "record_no", "reason").write.parquet(
            os.path.join(out, "quarantine")
        )
        uploads.ingest_checked(checked, kind).write.parquet(os.path.join(out, "table"))
    finally:
        checked.unpersist()
    return spark.read.parquet(os.path.join(out, "table"))


def ingest_training_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Typed, labelled training lines from every train upload (latest valid version)."""
    return _ingest(spark, data_dir, "train", output_dir)


def ingest_holdout_uploads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Typed unlabelled lines from every holdout upload (latest valid version)."""
    return _ingest(spark, data_dir, "holdout", output_dir)


def upload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected CSV record of every upload, with the reason."""
    return uploads.quarantine(tables.budget_uploads(spark, data_dir, spread=True))


def stream_ingest_uploads(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train uploads consumed as a stream and upserted into the training table."""
    source = os.path.join(data_dir.rstrip("/"), "budget_uploads*.parquet")
    return run_upload_ingest(spark, source, work_dir or scratch_path(spark, "stream-ingest"), "train")


def stream_score_holdout(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, model_id: int = 12
) -> DataFrame:
    """Holdout lines scored as a stream with stored model ``model_id``."""
    source = os.path.join(data_dir.rstrip("/"), "holdout_lines*.parquet")
    return run_holdout_scoring(
        spark,
        source,
        tables.class_weights(spark, data_dir),
        work_dir or scratch_path(spark, "stream-score"),
        model_id,
    )


def upload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per upload: records, rejects, days from export to arrival, and resent copies."""
    return uploads.upload_audit(tables.budget_uploads(spark, data_dir, spread=True))


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cell of every uploaded CSV file, with number columns found per file."""
    return uploads.file_cells(tables.budget_uploads(spark, data_dir, spread=True))


def budget_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of a budget line's amount from one upload to the next."""
    return uploads.budget_revisions(tables.budget_uploads(spark, data_dir, spread=True))


def spending_as_reported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dollars per district and label value as known at the end of every month."""
    return restatements.spending_as_reported(
        tables.budget_uploads(spark, data_dir, spread=True), tables.label_catalog(spark, data_dir)
    )


def label_uploads(spark: SparkSession, data_dir: str, model_id: int = 12, output_path: str | None = None) -> DataFrame:
    """Every record of the uploaded holdout files with nine labels from a stored model.

    Writes each file, with the labels added, to ``output_path``.
    """
    return labelled_files.label_files(
        tables.budget_uploads(spark, data_dir, spread=True).filter("kind = 'holdout'"),
        tables.label_catalog(spark, data_dir),
        scoring.model_weights(tables.class_weights(spark, data_dir), model_id),
        output_path or scratch_path(spark, "labelled-uploads"),
    )
