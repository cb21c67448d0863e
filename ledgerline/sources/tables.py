"""Reading the Parquet tables that the jobs work on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators.layout import spread_partitions


def read_table(spark: SparkSession, data_dir: str, name: str, spread: bool = False) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``.

    Parquet scans prune columns and push filters down, so callers select and
    filter after reading and Catalyst moves the work into the scan.  Jobs with
    heavy text work or many passes set ``spread``: a table whose files give fewer
    splits than there are cores is then dealt over the cores first.
    """
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return spread_partitions(df) if spread else df


def budget_lines(spark: SparkSession, data_dir: str, spread: bool = False) -> DataFrame:
    return read_table(spark, data_dir, "budget_lines", spread)


def holdout_lines(spark: SparkSession, data_dir: str, spread: bool = False) -> DataFrame:
    return read_table(spark, data_dir, "holdout_lines", spread)


def label_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "label_catalog")


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "predictions")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "class_weights")


def budget_uploads(spark: SparkSession, data_dir: str, spread: bool = False) -> DataFrame:
    return read_table(spark, data_dir, "budget_uploads", spread)
