"""Label jobs over the budget-line tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import labels
from ledgerline.sources import tables


def label_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered class list of the training lines."""
    return labels.label_classes(
        tables.budget_lines(spark, data_dir, spread=True), tables.label_catalog(spark, data_dir)
    )


def one_hot_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training line's class set."""
    return labels.one_hot_labels(
        tables.budget_lines(spark, data_dir, spread=True), tables.label_catalog(spark, data_dir)
    )


def class_support(spark: SparkSession, data_dir: str, min_count: int = 5) -> DataFrame:
    """Lines per catalog class and whether the class meets ``min_count``."""
    return labels.class_support(
        tables.budget_lines(spark, data_dir, spread=True), tables.label_catalog(spark, data_dir), min_count
    )


def label_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw label values that are missing or misspelled, with their clean value."""
    return labels.label_quality_report(
        tables.budget_lines(spark, data_dir, spread=True), tables.label_catalog(spark, data_dir)
    )


def filter_by_class(
    spark: SparkSession, data_dir: str, class_name: str = "function_Pupil Transport"
) -> DataFrame:
    """Keys of the training lines that carry ``class_name``."""
    return labels.filter_by_class(
        tables.budget_lines(spark, data_dir), tables.label_catalog(spark, data_dir), class_name
    )
