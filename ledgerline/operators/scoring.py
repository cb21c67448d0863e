"""Scoring from a stored coefficient table.

A per-class logistic model is a table of (class_name, feature, weight): the
intercept, one weight per number and one per word term.  Every line gets one
array of scores, one for each class, in a single scan:

* the per-class intercept and number weights (one small row per class,
  bounded by the label catalog) become literals of one array expression;
* term weights, if their counted table is small, are sent to the tasks as one
  list of class weights per term, and each line adds up the lists of its words;
* a larger table is joined to the counted terms of each line by a shuffle,
  where adaptive execution splits the partition of a hot term.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline import schema
from ledgerline.functions.labels import CATALOG_LIMIT
from ledgerline.functions.numeric import fill_sentinel
from ledgerline.functions.text import combined_text, tokens
from ledgerline.operators import vocabulary as vocab_ops
from ledgerline.operators.layout import BROADCAST_ROW_LIMIT
from ledgerline.sources.csv_files import csv_sink

INTERCEPT = "(intercept)"
BLOCK_WORDS = 20_000  # words whose weights are added up at once


def normalise_coefficients(
    weights: DataFrame, numeric_columns: Sequence[str] = schema.NUMERIC_COLUMNS
) -> DataFrame:
    """(class_name, feature, weight, kind) with kind intercept, numeric or term.

    A feature named like a number column is that number's weight, so a text
    token with the same spelling has no weight of its own.
    """
    kind = (
        F.when(F.col("feature") == F.lit(INTERCEPT), F.lit("intercept"))
        .when(F.col("feature").isin(list(numeric_columns)), F.lit("numeric"))
        .otherwise(F.lit("term"))
    )
    if "kind" in weights.columns:
        kind = F.col("kind")
    return weights.select("class_name", "feature", "weight", kind.alias("kind")).dropDuplicates(
        ["class_name", "feature", "kind"]
    )


def base_weights(coefficients: DataFrame, numeric_columns: Sequence[str]) -> list[tuple]:
    """(class_name, intercept, w_1..w_d) per class, read to the driver (size-checked)."""
    pivoted = (
        coefficients.groupBy("class_name")
        .agg(
            F.max(F.when(F.col("kind") == "intercept", F.col("weight"))).alias("w0"),
            *[
                F.max(
                    F.when((F.col("kind") == "numeric") & (F.col("feature") == c), F.col("weight"))
                ).alias(f"w_{c}")
                for c in numeric_columns
            ],
        )
        .limit(CATALOG_LIMIT + 1)
        .collect()
    )
    if len(pivoted) > CATALOG_LIMIT:
        raise ValueError(f"more than {CATALOG_LIMIT} classes in the coefficient table")
    return sorted(
        (r["class_name"], r["w0"] or 0.0, *[r[f"w_{c}"] or 0.0 for c in numeric_columns])
        for r in pivoted
    )


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


class TermWeights:
    """Class weights per term as flat arrays, for adding up the words of many lines at once."""

    def __init__(self, weights: pa.Table, class_names: Sequence[str]):
        weights = weights.combine_chunks().sort_by("feature")
        terms = weights.column("feature").combine_chunks().dictionary_encode()
        self.terms = terms.dictionary
        # Sorted by term, so the terms' numbers ascend.
        self.first = np.searchsorted(terms.indices.to_numpy(), np.arange(len(self.terms) + 1))
        place = pc.index_in(weights.column("class_name"), value_set=pa.array(class_names, pa.string()))
        self.place, self.weight = place.to_numpy(), weights.column("weight").to_numpy()
        self.n_classes = len(class_names)

    def sums(self, words: pa.Array) -> np.ndarray:
        """(lines, classes): the weights of each line's words, as often as they occur."""
        code = pc.fill_null(pc.index_in(words.flatten(), value_set=self.terms), -1).to_numpy()
        bounds = np.concatenate(([0], np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False))))
        out = np.zeros((len(words), self.n_classes))
        begin = 0
        while begin < len(words):
            end = max(begin + 1, int(np.searchsorted(bounds, bounds[begin] + BLOCK_WORDS, side="right")) - 1)
            own = code[bounds[begin] : bounds[end]]
            line = np.repeat(np.arange(end - begin), np.diff(bounds[begin : end + 1]))[own >= 0]
            own = own[own >= 0]
            times = self.first[own + 1] - self.first[own]
            entry = np.repeat(self.first[own] - np.cumsum(times) + times, times) + np.arange(times.sum())
            cell = np.repeat(line, times) * self.n_classes + self.place[entry]
            out[begin:end] = np.bincount(cell, self.weight[entry], (end - begin) * self.n_classes).reshape(end - begin, -1)
            begin = end
        return out


def line_scores(
    lines: DataFrame,
    numbers: Sequence[Column],
    terms: Column | None,
    coefficients: DataFrame,
    numeric_columns: Sequence[str] = schema.NUMERIC_COLUMNS,
    keep: Sequence[str] = (schema.KEY,),
) -> tuple[DataFrame, list[str]]:
    """``keep`` columns and ``scores``, one per class before the logistic function; and the classes.

    ``numbers`` are the filled values of ``numeric_columns`` (a null adds
    nothing), ``terms`` is each line's array of words, with repeats, or None.
    The first column of ``keep`` is the lines' key.
    """
    spark = lines.sparkSession
    classes = base_weights(coefficients, numeric_columns)
    names = [c[0] for c in classes]
    values = [F.coalesce(n, F.lit(0.0)) for n in numbers]
    base = F.array(*(sum((F.lit(float(w)) * v for w, v in zip(ws, values)), F.lit(float(w0))) for _, w0, *ws in classes))
    by_term = coefficients.where(F.col("kind") == "term").select("feature", "class_name", F.col("weight").cast("double"))
    n_weights = by_term.count() if terms is not None else 0
    if not n_weights:
        return lines.select(*keep, base.cast("array<double>").alias("scores")), names
    if n_weights > BROADCAST_ROW_LIMIT:
        return _joined_scores(lines.select(*keep, base.alias("base"), terms.alias("terms")), by_term, names, keep), names
    shared = spark.sparkContext.broadcast(TermWeights(by_term.toArrow(), names))

    def add(batches):
        for batch in batches:
            base = batch.column("base").flatten().to_numpy().reshape(batch.num_rows, -1)
            scores = base + shared.value.sums(batch.column("terms"))
            bounds = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * scores.shape[1])
            columns = [batch.column(c) for c in keep] + [pa.ListArray.from_arrays(bounds, pa.array(scores.ravel()))]
            yield pa.RecordBatch.from_arrays(columns, names=[*keep, "scores"])

    kinds = T.StructType([*(lines.schema[c] for c in keep), T.StructField("scores", T.ArrayType(T.DoubleType()))])
    return lines.select(*keep, base.alias("base"), terms.alias("terms")).mapInArrow(add, kinds), names


def _joined_scores(lines: DataFrame, by_term: DataFrame, names: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """``line_scores`` for a weight table that is too large to send to every task."""
    key = keep[0]
    counted = lines.select(key, F.explode("terms").alias("feature")).groupBy(key, "feature").agg(F.count("*").alias("n"))
    parts = counted.join(by_term, "feature").groupBy(key, "class_name").agg(F.sum(F.col("n") * F.col("weight")).alias("z"))
    found = parts.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("class_name", "z"))).alias("found"))
    added = F.zip_with("base", F.lit(list(names)), lambda z, c: z + F.coalesce(F.try_element_at("found", c), F.lit(0.0)))
    joined = lines.drop("terms").join(found, key, "left")
    return joined.select(*keep, F.when(F.col("found").isNull(), F.col("base")).otherwise(added).alias("scores"))


def score_rows(scored: DataFrame, names: Sequence[str], key: str = schema.KEY) -> DataFrame:
    """(key, class_name, probability) for every line and class of ``line_scores``."""
    pairs = F.arrays_zip(F.lit(list(names)).alias("class_name"), F.col("scores").alias("z"))
    return scored.select(key, F.inline(pairs).alias("class_name", "z")).select(
        key, "class_name", sigmoid(F.col("z")).alias("probability")
    )


def sentinel_scores(
    lines: DataFrame, weights: DataFrame, keep: Sequence[str] = (schema.KEY,)
) -> tuple[DataFrame, list[str]]:
    """``line_scores`` with missing numbers as the sentinel and word-rule terms."""
    numbers = [fill_sentinel(F.col(c)) for c in schema.NUMERIC_COLUMNS]
    return line_scores(lines, numbers, tokens(combined_text()), normalise_coefficients(weights), keep=keep)


def score_with_sentinel(lines: DataFrame, weights: DataFrame) -> DataFrame:
    """(line_id, class_name, probability) of a stored model; see ``sentinel_scores``."""
    return score_rows(*sentinel_scores(lines, weights))


def model_weights(class_weights: DataFrame, model_id: int) -> DataFrame:
    """(class_name, feature, weight) of one stored model."""
    return class_weights.where(F.col("model_id") == F.lit(int(model_id))).select("class_name", "feature", "weight")


def predict_probabilities(lines: DataFrame, class_weights: DataFrame, model_id: int = 12) -> DataFrame:
    """Probability per line and class of stored model ``model_id``."""
    return score_with_sentinel(lines, model_weights(class_weights, model_id))


def predict_labels(lines: DataFrame, class_weights: DataFrame, model_id: int = 12) -> DataFrame:
    """0/1 prediction per line and class: 1 when the probability exceeds 0.5."""
    probs = predict_probabilities(lines, class_weights, model_id)
    return probs.select(
        schema.KEY, "class_name", (F.col("probability") > 0.5).cast("int").alias("predicted")
    )


def wide_csv_round_trip(predictions: DataFrame, path: str) -> DataFrame:
    """Write one column per class as CSV to ``path``; return the file's rows in long form.

    One row per (run_id, line_id) and class of ``predictions``; a probability
    that is null or has no row comes back as null, NaN as NaN.
    """
    names = sorted(r["class_name"] for r in predictions.select("class_name").distinct().collect())
    wide = predictions.groupBy("run_id", schema.KEY).pivot("class_name", names).agg(F.first("probability"))
    csv_sink(wide, path)
    cells = [f"p{i}" for i in range(len(names))]
    spark = predictions.sparkSession
    # Names come from the file's first row; columns go by position, so names that differ in case only stay apart.
    read = spark.read.options(header=True, escape='"').csv(path).toDF("run_id", schema.KEY, *cells)
    heads = spark.read.options(header=False, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    names = list(heads.csv(path).first())[2:]
    return read.select(
        F.col("run_id").cast("long"), F.col(schema.KEY).cast("long"), F.posexplode(F.array(*cells)).alias("i", "p")
    ).select("run_id", schema.KEY, F.get(F.lit(names), F.col("i")).alias("class_name"), F.col("p").cast("double").alias("probability"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for scoring from class_weights with model 12.

PREDICT_PROBABILITIES_SQL = f"""
WITH w AS (
    SELECT DISTINCT class_name, feature, weight FROM class_weights WHERE model_id = 12
),
base AS (
    SELECT class_name,
           coalesce(max(weight) FILTER (WHERE feature = '(intercept)'), 0) AS w0,
           coalesce(max(weight) FILTER (WHERE feature = 'fte'), 0) AS w_fte,
           coalesce(max(weight) FILTER (WHERE feature = 'total'), 0) AS w_total
    FROM w GROUP BY class_name
),
h AS (
    SELECT line_id,
           coalesce(CASE WHEN isnan(fte) THEN NULL ELSE fte END, -1000.0) AS fte,
           coalesce(CASE WHEN isnan(total) THEN NULL ELSE total END, -1000.0) AS total,
           regexp_extract_all(lower({vocab_ops.COMBINED_TEXT_SQL_EXPR}),
                              {vocab_ops.WORDS_PATTERN_SQL}, 1) AS toks
    FROM holdout_lines
),
tc AS (SELECT line_id, unnest(toks) AS term FROM h),
contrib AS (
    SELECT tc.line_id, w.class_name, sum(w.weight) AS s
    FROM tc JOIN w ON w.feature = tc.term
    WHERE w.feature NOT IN ('(intercept)', 'fte', 'total')
    GROUP BY tc.line_id, w.class_name
)
SELECT h.line_id, b.class_name,
       1.0 / (1.0 + exp(-(b.w0 + b.w_fte * h.fte + b.w_total * h.total + coalesce(c.s, 0))))
           AS probability
FROM h CROSS JOIN base b
LEFT JOIN contrib c ON c.line_id = h.line_id AND c.class_name = b.class_name
"""

PREDICT_LABELS_SQL = f"""
SELECT line_id, class_name, CAST(probability > 0.5 AS INTEGER) AS predicted
FROM ({PREDICT_PROBABILITIES_SQL})
"""
