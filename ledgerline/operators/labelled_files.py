"""Label uploaded files and give them back as files with the labels filled in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline import schema
from ledgerline.operators.spending import assign_labels
from ledgerline.sources.uploads import HOLDOUT_COLUMNS, checked_records, files_with_columns


def label_records(uploads: DataFrame, catalog_df: DataFrame, weights: DataFrame) -> DataFrame:
    """(upload_id, record_no, line_id, the nine labels) for every record of ``uploads``.

    Each label is the group's likeliest value under ``weights``.  A rejected record
    keeps its row, without line and labels.
    """
    checked = checked_records(uploads, HOLDOUT_COLUMNS)
    record = F.struct("upload_id", "record_no").alias("record")
    valid = checked.filter("reason is null").select(record, schema.KEY, *HOLDOUT_COLUMNS)
    labelled = assign_labels(valid, catalog_df, weights).select("record.*", schema.KEY, *schema.LABEL_COLUMNS)
    rejected = checked.filter("reason is not null").select("upload_id", "record_no")
    return labelled.unionByName(rejected, allowMissingColumns=True)


def label_files(uploads: DataFrame, catalog_df: DataFrame, weights: DataFrame, path: str) -> DataFrame:
    """``label_records``, written as a table to ``path``/records and as files to ``path``/files.

    The files hold all fields of the uploaded ones, records in the same order and the
    nine labels as further columns: one file in each folder upload_id=...
    """
    label_records(uploads, catalog_df, weights).write.parquet(f"{path}/records")
    records = uploads.sparkSession.read.parquet(f"{path}/records")
    files_with_columns(uploads, records, schema.LABEL_COLUMNS).write.partitionBy("upload_id").text(f"{path}/files")
    return records
