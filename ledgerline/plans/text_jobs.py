"""Text jobs over the training lines: documents, tokens and vocabularies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import vocabulary
from ledgerline.sources import tables


def combine_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training line's combined document string."""
    return vocabulary.combine_text(tables.budget_lines(spark, data_dir, spread=True))


def tokenize_alphanumeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alphanumeric tokens of each training line, in order, with repeats."""
    return vocabulary.tokenize(tables.budget_lines(spark, data_dir, spread=True), "alphanumeric")


def tokenize_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitespace tokens of each training line, in order, with repeats."""
    return vocabulary.tokenize(tables.budget_lines(spark, data_dir, spread=True), "whitespace")


def tokenize_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word tokens of each training line, in order, with repeats."""
    return vocabulary.tokenize(tables.budget_lines(spark, data_dir, spread=True), "words")


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The uncapped word vocabulary of all training text, sorted and numbered."""
    return vocabulary.fit_vocabulary(tables.budget_lines(spark, data_dir, spread=True))


def vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct and total token counts under each token rule."""
    return vocabulary.vocabulary_size(tables.budget_lines(spark, data_dir, spread=True))


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based estimate of the distinct token count under each rule."""
    return vocabulary.approx_vocabulary_size(tables.budget_lines(spark, data_dir, spread=True))


def position_extra_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alphanumeric vocabulary of the position_extra column."""
    return vocabulary.position_extra_vocabulary(tables.budget_lines(spark, data_dir, spread=True))


def vocabulary_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """First 15 terms, in sorted order, of the position_extra vocabulary."""
    return vocabulary.vocabulary_head(tables.budget_lines(spark, data_dir, spread=True))


def bag_of_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts of every training line against the fitted vocabulary."""
    lines = tables.budget_lines(spark, data_dir, spread=True)
    vocab = vocabulary.fit_vocabulary(lines)
    return vocabulary.bag_of_words(lines, vocab)
