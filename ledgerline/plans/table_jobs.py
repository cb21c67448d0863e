"""Profiling, lookup, feature, scoring and metric jobs over the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import (
    calibration,
    columns,
    drift,
    explain,
    features,
    keys,
    metrics,
    profile,
    quality,
    scoring,
    spending,
)
from ledgerline.session import scratch_path
from ledgerline.sources import tables


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of the growing tables."""
    return profile.table_shape(
        {
            name: tables.read_table(spark, data_dir, name)
            for name in ("budget_lines", "holdout_lines", "budget_uploads", "predictions")
        }
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and non-missing count of every training-table column."""
    return profile.column_profile(tables.budget_lines(spark, data_dir))


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five training lines with the smallest keys."""
    return profile.head_rows(tables.budget_lines(spark, data_dir))


def membership_flag(spark: SparkSession, data_dir: str, run_id: int = 4101) -> DataFrame:
    """Whether each training line was scored by prediction run ``run_id``."""
    return keys.membership_flag(
        tables.budget_lines(spark, data_dir), tables.predictions(spark, data_dir), run_id
    )


def lookup_by_key(spark: SparkSession, data_dir: str, run_id: int = 4101) -> DataFrame:
    """The full training lines scored by prediction run ``run_id``."""
    return keys.lookup_by_key(
        tables.budget_lines(spark, data_dir), tables.predictions(spark, data_dir), run_id
    )


def prediction_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored lines that lack a usable probability for some catalog class."""
    return metrics.prediction_coverage_check(
        tables.predictions(spark, data_dir), tables.label_catalog(spark, data_dir)
    )


def subset_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact-match accuracy of each prediction run."""
    return metrics.subset_accuracy(
        tables.predictions(spark, data_dir),
        tables.budget_lines(spark, data_dir),
        tables.label_catalog(spark, data_dir),
    )


def class_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 of every class in each prediction run."""
    return metrics.class_precision_recall(
        tables.predictions(spark, data_dir),
        tables.budget_lines(spark, data_dir),
        tables.label_catalog(spark, data_dir),
    )


def csv_sink(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Every run's wide probability table, written as CSV and read back in long form."""
    path = output_path or scratch_path(spark, "probabilities-csv")
    return scoring.wide_csv_round_trip(tables.predictions(spark, data_dir), path)


def grouped_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multi-group log loss of each prediction run."""
    return metrics.prediction_log_loss(
        tables.predictions(spark, data_dir),
        tables.budget_lines(spark, data_dir),
        tables.label_catalog(spark, data_dir),
    )


def label_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which value each prediction run gives to lines of each true value."""
    return metrics.label_confusion(
        tables.predictions(spark, data_dir),
        tables.budget_lines(spark, data_dir),
        tables.label_catalog(spark, data_dir),
    )


def predict_probabilities(spark: SparkSession, data_dir: str, model_id: int = 12) -> DataFrame:
    """Holdout probabilities from stored model ``model_id``."""
    return scoring.predict_probabilities(
        tables.holdout_lines(spark, data_dir, spread=True), tables.class_weights(spark, data_dir), model_id
    )


def predict_labels(spark: SparkSession, data_dir: str, model_id: int = 12) -> DataFrame:
    """Holdout 0/1 class predictions from stored model ``model_id``."""
    return scoring.predict_labels(
        tables.holdout_lines(spark, data_dir, spread=True), tables.class_weights(spark, data_dir), model_id
    )


def district_spending_report(
    spark: SparkSession, data_dir: str, model_id: int = 12, output_path: str | None = None
) -> DataFrame:
    """Dollars per district and label value over all lines, with missing labels filled by a stored model.

    Writes the holdout lines with their nine labels to ``output_path``.
    """
    catalog = tables.label_catalog(spark, data_dir)
    weights = scoring.model_weights(tables.class_weights(spark, data_dir), model_id)
    path = output_path or scratch_path(spark, "labelled-holdout")
    spending.assign_labels(tables.holdout_lines(spark, data_dir, spread=True), catalog, weights).write.parquet(path)
    known = spending.assign_labels(tables.budget_lines(spark, data_dir, spread=True), catalog, weights)
    return spending.district_spending(known.unionByName(spark.read.parquet(path)))


def fill_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training numbers with missing values replaced by the sentinel."""
    return features.fill_numeric(tables.budget_lines(spark, data_dir))


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training numbers with missing values replaced by their means."""
    return features.impute_mean(tables.budget_lines(spark, data_dir))


def feature_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse feature rows of every training line."""
    return features.feature_union(tables.budget_lines(spark, data_dir, spread=True))


def align_features_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training set: every line's saved features with its separately saved classes."""
    return columns.training_set(tables.budget_lines(spark, data_dir, spread=True), tables.label_catalog(spark, data_dir))


def fit_apply_features(
    spark: SparkSession, data_dir: str, state_path: str | None = None
) -> DataFrame:
    """Feature state fitted on training lines, saved, reloaded and applied to holdout lines."""
    return features.fit_apply_features(
        tables.budget_lines(spark, data_dir, spread=True),
        tables.holdout_lines(spark, data_dir, spread=True),
        state_path or scratch_path(spark, "feature-state"),
    )


def label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies of a line's content that disagree on a clean label, per label group."""
    return quality.label_conflicts(
        tables.budget_lines(spark, data_dir, spread=True), tables.label_catalog(spark, data_dir)
    )


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout tokens and lines known to the training vocabulary, per token rule."""
    return quality.vocabulary_coverage(
        tables.budget_lines(spark, data_dir, spread=True), tables.holdout_lines(spark, data_dir, spread=True)
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each column of the holdout lines has moved from the training lines."""
    return drift.feature_drift(
        tables.budget_lines(spark, data_dir, spread=True), tables.holdout_lines(spark, data_dir, spread=True)
    )


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which share of lines carries each class, for every probability that a run gave."""
    return calibration.probability_calibration(
        tables.predictions(spark, data_dir), tables.budget_lines(spark, data_dir), tables.label_catalog(spark, data_dir)
    )


def explain_labels(spark: SparkSession, data_dir: str, model_id: int = 12, k: int = 3) -> DataFrame:
    """The features that made stored model ``model_id`` choose each holdout line's labels."""
    weights = scoring.model_weights(tables.class_weights(spark, data_dir), model_id)
    return explain.explain_labels(
        tables.holdout_lines(spark, data_dir, spread=True), tables.label_catalog(spark, data_dir), weights, k
    )
