"""Feature operators: number fills, fitted means and the sparse feature union.

Feature state (the two means and the vocabulary) is fitted on training lines
only and applied unchanged to any other lines.  It is saved as plain tables
next to a model, so scoring new lines needs no refit.

The union is written as sparse (line_id, position, value) rows: position 0
is fte, 1 is total, and 2 + term_id a known term's count.
"""

from __future__ import annotations

import json
import math
import os
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline import schema
from ledgerline.functions.numeric import fill_sentinel, fill_value, missing_as_null
from ledgerline.functions.text import combined_text, tokens
from ledgerline.operators import vocabulary as vocab_ops
from ledgerline.operators.layout import BROADCAST_ROW_LIMIT


def fill_numeric(
    lines: DataFrame,
    columns: Sequence[str] = schema.NUMERIC_COLUMNS,
    sentinel: float = schema.SENTINEL,
    key: str = schema.KEY,
) -> DataFrame:
    """(key, numbers): null or NaN becomes ``sentinel``; other values are kept."""
    return lines.select(key, *[fill_sentinel(F.col(c), sentinel).alias(c) for c in columns])


def fit_means(lines: DataFrame, columns: Sequence[str] = schema.NUMERIC_COLUMNS) -> dict[str, float | None]:
    """Mean of each column over values that are neither null nor NaN.

    It doesn't depend on the order in which values are added up.
    """
    values = [missing_as_null(F.col(c)) for c in columns]
    row = lines.agg(F.lit(0), *[f(v) for v in values for f in (F.count, F.avg, lambda v: F.max(F.abs(v)))]).first()
    means, counts, sums = {}, {}, [F.lit(0)]
    for i, c in enumerate(columns):
        n, means[c], most = row[1 + 3 * i : 4 + 3 * i]
        counts[c] = n
        # Multiples of so large a step add up exactly, and what they leave of a value is tiny.
        exponent = math.frexp(most)[1] + n.bit_length() - 52 if n and math.isfinite(most) else 0
        step = 2.0 ** max(exponent, -1000)
        whole = F.rint(values[i] / step) * step
        sums += [F.sum(whole), F.sum(values[i] - whole)]
    row = lines.agg(*sums).first()
    for i, c in enumerate(columns):
        if means[c] is not None and math.isfinite(means[c]):
            means[c] = (row[1 + 2 * i] + row[2 + 2 * i]) / counts[c]
    return means


def apply_means(
    lines: DataFrame,
    means: dict[str, float | None],
    key: str = schema.KEY,
) -> DataFrame:
    """(key, numbers) with missing values replaced by the given means."""
    return lines.select(key, *[fill_value(F.col(c), m).alias(c) for c, m in means.items()])


def impute_mean(lines: DataFrame, columns: Sequence[str] = schema.NUMERIC_COLUMNS) -> DataFrame:
    """Fill missing numbers with their column mean over all of ``lines``."""
    return apply_means(lines, fit_means(lines, columns))


_TERMS = "struct<terms: array<int>, counts: array<double>>"


def _counted(words: pa.Array, known: pa.Array) -> pa.Array:
    """Per list of ``words``: the places of its ``known`` ones in ascending order, and how often each occurs."""
    code = pc.index_in(words.flatten(), value_set=known)
    found = code.is_valid().to_numpy(zero_copy_only=False)
    owner = np.repeat(np.arange(len(words)), words.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    size = max(1, len(known))
    entries, counts = np.unique(owner[found] * size + code.drop_null().to_numpy(), return_counts=True)
    offsets = pa.array(np.searchsorted(entries, np.arange(len(words) + 1) * size).astype(np.int32))
    terms = pa.ListArray.from_arrays(offsets, pa.array((entries % size).astype(np.int32)))
    return pa.StructArray.from_arrays([terms, pa.ListArray.from_arrays(offsets, pa.array(counts.astype(float)))], names=["terms", "counts"])


@dataclass
class FeatureState:
    """Fitted feature state: numeric means and the numbered vocabulary."""

    means: dict[str, float | None]
    vocabulary: DataFrame
    vocabulary_size: int
    text_columns: tuple[str, ...] = schema.TEXT_COLUMNS
    rule: str = "words"

    @property
    def numeric_columns(self) -> tuple[str, ...]:
        return tuple(self.means)

    def save(self, path: str) -> None:
        """Write the means (JSON) and the vocabulary (Parquet) under ``path``."""
        spark = self.vocabulary.sparkSession
        meta = {
            "means": self.means,
            "vocabulary_size": self.vocabulary_size,
            "text_columns": list(self.text_columns),
            "rule": self.rule,
        }
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.text(os.path.join(path, "meta"))
        self.vocabulary.write.parquet(os.path.join(path, "vocabulary"))

    @staticmethod
    def load(spark: SparkSession, path: str) -> FeatureState:
        meta = json.loads(spark.read.text(os.path.join(path, "meta")).first()[0])
        vocab = spark.read.parquet(os.path.join(path, "vocabulary"))
        return FeatureState(
            meta["means"],
            vocab,
            meta["vocabulary_size"],
            tuple(meta["text_columns"]),
            meta["rule"],
        )

    def numeric(self, lines: DataFrame, key: str = schema.KEY) -> DataFrame:
        """(key, numbers) with the fitted means filled in."""
        return apply_means(lines, self.means, key)

    def term_counts(self, lines: DataFrame, key: str = schema.KEY) -> DataFrame:
        """(key, term, term_id, n) for the known terms of each line."""
        return vocab_ops.bag_of_words(
            lines, self.vocabulary, self.vocabulary_size, self.rule, self.text_columns, key
        )

    def terms_of_line(self) -> Column | None:
        """A column with the ids of a line's known terms, ascending, and their ``counts``.

        Every line is counted where it stands, without a shuffle.  None if the
        vocabulary is too large to send to every task.
        """
        if self.vocabulary_size > BROADCAST_ROW_LIMIT:
            return None
        rows = self.vocabulary.select("term", "term_id").toArrow().sort_by("term_id")
        known = self.vocabulary.sparkSession.sparkContext.broadcast(rows["term"].cast(pa.string()).combine_chunks())

        @F.arrow_udf(_TERMS)
        def count(words: pa.Array) -> pa.Array:
            return _counted(words, known.value)

        return count(tokens(combined_text(self.text_columns), self.rule))

    def sparse_rows(self, lines: DataFrame, key: str = schema.KEY) -> DataFrame:
        """(key, position, value): numbers first, then known term counts."""
        numbers = self.numeric(lines, key).select(
            key,
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(i).alias("position"), F.col(c).alias("value"))
                        for i, c in enumerate(self.numeric_columns)
                    ]
                )
            ).alias("f"),
        ).select(key, F.col("f.position").cast("int").alias("position"), F.col("f.value").cast("double").alias("value"))
        offset = len(self.numeric_columns)
        words = self.term_counts(lines, key).select(
            key,
            (F.col("term_id") + F.lit(offset)).cast("int").alias("position"),
            F.col("n").cast("double").alias("value"),
        )
        return numbers.unionByName(words)


def fit_features(
    lines: DataFrame,
    numeric_columns: Sequence[str] = schema.NUMERIC_COLUMNS,
    text_columns: Sequence[str] = schema.TEXT_COLUMNS,
    rule: str = "words",
) -> FeatureState:
    """Fit means and vocabulary on ``lines`` (training lines only)."""
    means = fit_means(lines, numeric_columns)
    vocab = vocab_ops.fit_vocabulary(lines, rule, text_columns)
    return FeatureState(means, vocab, vocab.count(), tuple(text_columns), rule)


def feature_union(lines: DataFrame) -> DataFrame:
    """Sparse feature rows of every line, with state fitted on the same lines."""
    return fit_features(lines).sparse_rows(lines)


def fit_apply_features(train: DataFrame, new_lines: DataFrame, state_path: str) -> DataFrame:
    """Fit on ``train``, save the state to ``state_path``, reload it, apply to ``new_lines``."""
    fit_features(train).save(state_path)
    state = FeatureState.load(train.sparkSession, state_path)
    return state.sparse_rows(new_lines)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the feature operators above.

FILL_NUMERIC_SQL = """
SELECT line_id,
       coalesce(CASE WHEN isnan(fte) THEN NULL ELSE fte END, -1000.0) AS fte,
       coalesce(CASE WHEN isnan(total) THEN NULL ELSE total END, -1000.0) AS total
FROM budget_lines
"""

IMPUTE_MEAN_SQL = """
WITH clean AS (
    SELECT line_id,
           CASE WHEN isnan(fte) THEN NULL ELSE fte END AS fte,
           CASE WHEN isnan(total) THEN NULL ELSE total END AS total
    FROM budget_lines
)
SELECT line_id,
       coalesce(fte, (SELECT avg(fte) FROM clean)) AS fte,
       coalesce(total, (SELECT avg(total) FROM clean)) AS total
FROM clean
"""


def _exact_mean_sql(column: str) -> str:
    """Mean of ``column`` from its sum in whole multiples of 2^-64, which is exact."""
    return f"CAST(sum(CAST({column} * 18446744073709551616.0::DOUBLE AS HUGEINT)) AS DOUBLE) / 18446744073709551616.0::DOUBLE / count({column})"


def _sparse_rows_sql(fit_table: str, apply_table: str) -> str:
    return f"""
WITH fit_clean AS (
    SELECT CASE WHEN isnan(fte) THEN NULL ELSE fte END AS fte,
           CASE WHEN isnan(total) THEN NULL ELSE total END AS total
    FROM {fit_table}
),
vocab AS (
    SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_id
    FROM (
        SELECT DISTINCT unnest(regexp_extract_all(lower({vocab_ops.COMBINED_TEXT_SQL_EXPR}),
                                                  {vocab_ops.WORDS_PATTERN_SQL}, 1)) AS term
        FROM {fit_table}
    )
),
toks AS (
    SELECT line_id,
           unnest(regexp_extract_all(lower({vocab_ops.COMBINED_TEXT_SQL_EXPR}),
                                     {vocab_ops.WORDS_PATTERN_SQL}, 1)) AS term
    FROM {apply_table}
)
SELECT line_id, 0 AS position,
       coalesce(CASE WHEN isnan(fte) THEN NULL ELSE fte END, (SELECT {_exact_mean_sql("fte")} FROM fit_clean)) AS value
FROM {apply_table}
UNION ALL
SELECT line_id, 1,
       coalesce(CASE WHEN isnan(total) THEN NULL ELSE total END, (SELECT {_exact_mean_sql("total")} FROM fit_clean))
FROM {apply_table}
UNION ALL
SELECT t.line_id, CAST(2 + v.term_id AS INTEGER), CAST(count(*) AS DOUBLE)
FROM toks t JOIN vocab v ON v.term = t.term
GROUP BY t.line_id, v.term_id
"""


FEATURE_UNION_SQL = _sparse_rows_sql("budget_lines", "budget_lines")
FIT_APPLY_FEATURES_SQL = _sparse_rows_sql("budget_lines", "holdout_lines")
