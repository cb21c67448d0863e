"""Sampling and splitting jobs over the training lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import sampling
from ledgerline.session import scratch_path
from ledgerline.sources import tables


def _inputs(spark: SparkSession, data_dir: str):
    return tables.budget_lines(spark, data_dir, spread=True), tables.label_catalog(spark, data_dir)


def class_quota_sample(
    spark: SparkSession, data_dir: str, min_count: int = 5, seed: int = 0
) -> DataFrame:
    """``min_count`` lines per class, drawn independently per class."""
    return sampling.class_quota_sample(*_inputs(spark, data_dir), min_count, seed)


def exact_sample(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = 0) -> DataFrame:
    """Exactly ``n`` training lines, uniformly without replacement."""
    return sampling.exact_sample(tables.budget_lines(spark, data_dir, spread=True), n, seed)


def multilabel_sample(
    spark: SparkSession, data_dir: str, size: float = 1000, min_count: int = 5, seed: int = 0
) -> DataFrame:
    """Keys of an exact-size sample covering every class ``min_count`` times."""
    return sampling.multilabel_sample(*_inputs(spark, data_dir), size, min_count, seed)


def multilabel_sample_rows(
    spark: SparkSession,
    data_dir: str,
    size: float = 40000,
    min_count: int = 25,
    seed: int = 43,
) -> DataFrame:
    """The downsampling job: whole training lines of a label-aware sample."""
    return sampling.multilabel_sample_rows(*_inputs(spark, data_dir), size, min_count, seed)


def multilabel_split(
    spark: SparkSession, data_dir: str, size: float = 0.2, min_count: int = 5, seed: int = 123
) -> DataFrame:
    """Write the train and test sides, and return each line's side.

    The test side is a label-aware sample.  Both go to a new folder below the
    session's checkpoint folder.
    """
    split = sampling.multilabel_split(*_inputs(spark, data_dir), size, min_count, seed)
    folder = scratch_path(spark, "label-aware-split")
    sampling.write_split(split, f"{folder}/train", f"{folder}/test")
    return split


def split_class_counts(
    spark: SparkSession, data_dir: str, size: float = 0.2, min_count: int = 5, seed: int = 123
) -> DataFrame:
    """Lines of each class on the test and train sides of the label-aware split."""
    return sampling.split_class_counts(*_inputs(spark, data_dir), size, min_count, seed)


def random_split(
    spark: SparkSession, data_dir: str, test_share: float = 0.25, seed: int = 22
) -> DataFrame:
    """Label-blind split with exactly ceil(test_share * N) test lines."""
    return sampling.random_split(tables.budget_lines(spark, data_dir, spread=True), test_share, seed)
