"""Quality classifier: a factorisation machine over words and text structure.

A text's inputs are its hashed words, weighted by how often they occur, and the
bins into which its structure statistics fall (length, share of symbols,
repetition and so on).  The machine gives each input a weight and a short
vector; a pair of inputs adds the product of their vectors.  The sum over all
pairs is half of (square of the sum - sum of the squares), so a text is scored
in time linear in its words.

The model is fitted on a bounded sample of labelled texts; scoring is one pass
over the documents without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.columns import with_text_column
from ledgerline.llm.words import ALPHANUMERIC, NOT_SPACE, find_words, hash_spans, lower_ascii, text_blocks

WORD_BUCKETS = 1 << 14
STATISTICS = (
    "n_words", "word_length", "symbols", "capitals", "digits", "non_ascii", "distinct_words", "repeated_next",
    "symbol_ends", "line_words", "sentence_words", "distinct_lines",
)
BINS = 10
FACTORS = 8
TRAINING_ROWS = 10_000
ACCEPT_SCORE = 0.7


@dataclass
class QualityModel:
    """Weights of all inputs: word buckets first, then ``BINS`` per statistic."""

    edges: np.ndarray  # (statistics, BINS - 1)
    bias: float
    weights: np.ndarray
    factors: np.ndarray  # (inputs, FACTORS)


def _share(flags: np.ndarray, bounds: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Of each text's items, the share that ``flags`` marks."""
    sums = np.concatenate(([0], np.cumsum(flags)))
    return (sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(sizes, 1)


def text_inputs(data: np.ndarray, bounds: np.ndarray):
    """Word buckets with their values, and the structure statistics, of each text.

    Returns (first, buckets, values, statistics): text i has the entries
    ``first[i]`` to ``first[i + 1] - 1``.
    """
    n = len(bounds) - 1
    low = lower_ascii(data)
    starts, ends, first = find_words(low, bounds, ALPHANUMERIC)
    text = np.repeat(np.arange(n), np.diff(first))
    words = hash_spans(low, starts, ends)
    keys, counts = np.unique(text * WORD_BUCKETS + (words % np.uint64(WORD_BUCKETS)).astype(np.int64), return_counts=True)
    owner = keys // WORD_BUCKETS
    values = np.log1p(counts)
    norms = np.sqrt(np.bincount(owner, values**2, minlength=n))
    values = values / norms[owner]

    tokens, token_ends, token_first = find_words(data, bounds, NOT_SPACE)
    token_hash = hash_spans(data, tokens, token_ends)
    token_text = np.repeat(np.arange(n), np.diff(token_first))
    n_tokens, n_bytes = np.diff(token_first), np.diff(bounds)
    again = np.zeros(len(tokens), dtype=bool)
    again[1:] = (token_hash[1:] == token_hash[:-1]) & (token_text[1:] == token_text[:-1])
    in_line = np.ones(256, dtype=bool)
    in_line[10] = False
    lines, line_ends, line_first = find_words(data, bounds, in_line)
    line_text = np.repeat(np.arange(n), np.diff(line_first))
    line_hash = hash_spans(data, lines, line_ends) ^ line_text.astype(np.uint64)
    distinct_lines = np.bincount(line_text[np.unique(line_hash, return_index=True)[1]], minlength=n)
    last = data[token_ends - 1] if len(tokens) else np.zeros(0, np.uint8)
    stops = np.isin(last, np.frombuffer(b".!?", np.uint8))
    odd_end = ~ALPHANUMERIC[last] & ~np.isin(last, np.frombuffer(b".,;:!?)\"'", np.uint8))
    symbol = ~ALPHANUMERIC[data] & NOT_SPACE[data]
    statistics = np.stack(
        [
            n_tokens.astype(float),
            n_bytes / np.maximum(n_tokens, 1),
            _share(symbol, bounds, n_bytes),
            _share((data >= 65) & (data <= 90), bounds, n_bytes),
            _share((data >= 48) & (data <= 57), bounds, n_bytes),
            _share(data >= 128, bounds, n_bytes),
            np.bincount(owner, minlength=n) / np.sqrt(np.maximum(np.diff(first), 1)),
            _share(again, token_first, n_tokens),
            _share(odd_end, token_first, n_tokens),
            n_tokens / np.maximum(np.diff(line_first), 1),
            n_tokens / (1 + _share(stops, token_first, n_tokens) * n_tokens),
            distinct_lines / np.maximum(np.diff(line_first), 1),
        ],
        axis=1,
    )
    return np.searchsorted(owner, np.arange(n + 1)), keys % WORD_BUCKETS, values, statistics


def _with_bins(first, buckets, values, statistics, edges):
    """Entries of each text with its statistics' bins appended, as (first, inputs, values)."""
    n, m = statistics.shape
    bins = np.stack([np.searchsorted(edges[j], statistics[:, j], side="right") for j in range(m)], axis=1)
    own = WORD_BUCKETS + np.arange(m) * BINS + bins
    inputs = np.insert(buckets, np.repeat(first[1:], m), own.ravel())
    weights = np.insert(values, np.repeat(first[1:], m), 1.0)
    return first + np.arange(n + 1) * m, inputs, weights


def _margins(model: QualityModel, first, inputs, values):
    """Each text's score before the logistic function, and its sums of vectors."""
    vectors = model.factors[inputs] * values[:, None]
    sums = np.add.reduceat(vectors, first[:-1])
    pairs = 0.5 * ((sums**2).sum(1) - np.add.reduceat((vectors**2).sum(1), first[:-1]))
    return model.bias + np.add.reduceat(model.weights[inputs] * values, first[:-1]) + pairs, sums


def _logistic(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margins, -30, 30)))


def _sample_inputs(sample: DataFrame) -> DataFrame:
    """``doc_id`` and ``quality`` of every row, with what ``text_inputs`` finds in its ``text``."""

    def describe(batches):
        for batch in batches:
            for begin, end, data, bounds in text_blocks(batch.column("text")):
                first, buckets, values, statistics = text_inputs(data, bounds)
                offsets, steps = pa.array(first.astype(np.int32)), np.arange(end - begin + 1, dtype=np.int32)
                columns = [
                    *(batch.column(c).slice(begin, end - begin) for c in ("doc_id", "quality")),
                    pa.ListArray.from_arrays(offsets, pa.array(buckets.astype(np.int32))),
                    pa.ListArray.from_arrays(offsets, pa.array(values.astype(np.float32))),
                    pa.ListArray.from_arrays(pa.array(steps * statistics.shape[1]), pa.array(statistics.ravel())),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "quality", "buckets", "amounts", "statistics"])

    kind = sample.schema["doc_id"].dataType.simpleString()
    return sample.select("doc_id", F.col("quality").cast("int").alias("quality"), "text").mapInArrow(
        describe, f"doc_id {kind}, quality int, buckets array<int>, amounts array<float>, statistics array<double>"
    )


def fit_machine(sample: pa.Table, epochs: int = 12, rate: float = 0.05, penalty: float = 2e-5) -> QualityModel:
    """Fit a model to the inputs and 0/1 labels of a bounded list of texts.

    Weights follow AdaGrad steps on the logistic loss over small batches in a
    fixed random order, so equal input gives an equal model.  Without texts
    the model scores everything 0.5.
    """
    n_inputs = WORD_BUCKETS + len(STATISTICS) * BINS
    rng = np.random.default_rng(7)
    model = QualityModel(
        np.zeros((len(STATISTICS), BINS - 1)),
        0.0,
        np.zeros(n_inputs, np.float32),
        rng.normal(0, 0.01, (n_inputs, FACTORS)).astype(np.float32),
    )
    if not len(sample):
        model.factors[:] = 0
        return model
    labels = sample.column("quality").to_numpy().astype(np.float32)
    buckets, amounts, statistics = (sample.column(c).combine_chunks() for c in ("buckets", "amounts", "statistics"))
    first = np.concatenate(([0], np.cumsum(pc.list_value_length(buckets).to_numpy())))
    statistics = statistics.flatten().to_numpy().reshape(len(labels), -1)
    model.edges = np.quantile(statistics, np.arange(1, BINS) / BINS, axis=0).T.copy()
    first, inputs, values = _with_bins(
        first, buckets.flatten().to_numpy(), amounts.flatten().to_numpy(), statistics, model.edges
    )
    rows = [(inputs[a:b], values[a:b]) for a, b in zip(first[:-1], first[1:])]
    squares = [np.full(n_inputs, 1e-3, np.float32), np.full((n_inputs, FACTORS), 1e-3, np.float32)]
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for batch in np.array_split(order, max(1, len(rows) // 100)):
            inputs = np.concatenate([rows[i][0] for i in batch])
            values = np.concatenate([rows[i][1] for i in batch])
            sizes = np.array([len(rows[i][0]) for i in batch])
            first = np.concatenate(([0], np.cumsum(sizes)))
            margins, sums = _margins(model, first, inputs, values)
            error = ((_logistic(margins) - labels[batch]) / len(batch)).astype(np.float32)
            scaled = np.repeat(error, sizes) * values
            used, slot = np.unique(inputs, return_inverse=True)
            step = np.bincount(slot, scaled) + penalty * model.weights[used]
            squares[0][used] += step**2
            model.weights[used] -= rate * step / np.sqrt(squares[0][used])
            model.bias -= rate * float(error.sum())
            each = scaled[:, None] * (np.repeat(sums, sizes, axis=0) - model.factors[inputs] * values[:, None])
            step = np.stack([np.bincount(slot, each[:, f]) for f in range(FACTORS)], axis=1)
            step += penalty * model.factors[used]
            squares[1][used] += step**2
            model.factors[used] -= rate * step / np.sqrt(squares[1][used])
    return model


def train_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit on at most ``max_rows`` labelled documents, chosen by a hash of their id.

    ``labels`` holds ``doc_id`` and ``quality`` (0 or 1); rows with any other
    label, or without an id, are ignored.  Only the texts of ``docs`` are inputs.
    """
    chosen = (
        labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    # The broadcast side has at most max_rows rows; a repeated doc_id adds none.
    sample = (
        docs.select("doc_id", F.col("text").cast("string").alias("text"))
        .join(F.broadcast(chosen), "doc_id")
        .groupBy("doc_id", "quality")
        .agg(F.min("text").alias("text"))
    )
    # Texts stay on the executors; what comes back has at most WORD_BUCKETS numbers for each.
    return fit_machine(_sample_inputs(sample).orderBy("doc_id").toArrow())


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with the column ``quality_score`` (0 to 1) added.

    One row per row of ``docs``, all columns kept; a column that is already
    called ``quality_score`` is replaced.  A null or empty text scores as a
    text without words.
    """

    def scores(data, bounds):
        return _logistic(_margins(model, *_with_bins(*text_inputs(data, bounds), model.edges))[0]).astype(np.float64)

    return with_text_column(docs, "quality_score", T.DoubleType(), scores)


def _held_out(column: str):
    return F.crc32(F.col(column).cast("string").cast("binary")) % 4 == 2


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, from a model that never saw the held-out quarter."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = train_quality_model(docs, labels.filter(~_held_out("doc_id")))
    # The score needs the text; the result doesn't carry it.
    return score_quality(docs, model).select(
        "doc_id",
        _held_out("doc_id").alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= ACCEPT_SCORE).cast("int").alias("predicted"),
    )
