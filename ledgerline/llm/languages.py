"""Language identification: multinomial naive Bayes over hashed character n-grams.

A text's inputs are its runs of one to three characters, in lower case and with
everything between words as one space, hashed into buckets.  The corpus is
counted in one pass: tasks add up their own texts, and only counts per language
and bucket are shuffled.  The table of log probabilities is broadcast, and
each text is scored from the buckets that it holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.columns import with_text_column
from ledgerline.llm.words import hash_runs, hash_spans, lower_latin, text_blocks
from ledgerline.session import checkpoint_root

BUCKETS = 1 << 16
SIZES = (1, 2, 3)  # characters
SMOOTHING = 0.1  # added to every count
MAX_LANGUAGES = 1000  # 0.3 MB of the broadcast table each
LANGUAGES_IN_TASK = 100  # counted at once, 0.5 MB each
UNKNOWN = "und"

LANGUAGE = T.StructType([T.StructField("name", T.StringType()), T.StructField("score", T.DoubleType())])

# Letters; every byte of a non-ASCII character counts as one.
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


@dataclass
class LanguageModel:
    names: list[str]
    priors: np.ndarray  # log share of the documents
    weights: np.ndarray  # log probability of each bucket (rows) in each language


def gram_counts(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The buckets that each text's n-grams fall into, and how often."""
    letter = _LETTER[data]
    # One space stays behind each word of a text.
    behind = np.concatenate(([False], letter))
    behind[bounds] = False
    keep = letter | behind[:-1]
    line = np.where(letter, lower_latin(data), 0x20).astype(np.uint8)[keep]
    bounds = np.concatenate(([0], np.cumsum(keep)))[bounds]
    # The bytes 80 to BF go on with a character.
    starts = np.flatnonzero((line & 0xC0) != 0x80)
    chars, first = hash_spans(line, starts, np.append(starts[1:], len(line))), np.searchsorted(starts, bounds)
    grams = []
    for size in SIZES:
        hashes, at = hash_runs(chars, first, size)
        grams.append(((hashes % np.uint64(BUCKETS)).astype(np.int64), np.searchsorted(at, first)))
    for text in range(len(bounds) - 1):
        own = np.concatenate([buckets[cuts[text] : cuts[text + 1]] for buckets, cuts in grams])
        counts = np.bincount(own, minlength=1)
        used = np.flatnonzero(counts)
        yield used, counts[used]


def count_grams(docs: DataFrame) -> DataFrame:
    """``language``, ``bucket`` and ``n``: how often the texts of each language hold each bucket.

    ``docs`` has ``lang`` and ``text``.  The bucket after the last one counts documents.
    """

    def rows(totals):
        for language, counts in totals.items():
            used = np.flatnonzero(counts)
            columns = [pa.array([language] * len(used), pa.string()), pa.array(used, pa.int64()), pa.array(counts[used])]
            yield pa.RecordBatch.from_arrays(columns, names=["language", "bucket", "n"])

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            languages = batch.column("lang").to_pylist()
            for begin, end, data, bounds in text_blocks(batch.column("text")):
                for language, (used, times) in zip(languages[begin:end], gram_counts(data, bounds)):
                    if language not in totals:
                        if len(totals) == LANGUAGES_IN_TASK:
                            yield from rows(totals)
                            totals = {}
                        totals[language] = np.zeros(BUCKETS + 1, dtype=np.int64)
                    totals[language][used] += times
                    totals[language][BUCKETS] += 1
        yield from rows(totals)

    known = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    texts = known.select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))
    counts = texts.mapInArrow(count, "language string, bucket long, n long")
    return counts.groupBy("language", "bucket").agg(F.sum("n").alias("n"))


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Learn from all rows of ``docs`` that have a ``text`` and a ``lang``.

    The names are the values of ``lang`` as they are.  Without any such row the
    model has no language and knows nothing.
    """
    checkpoint_root(docs.sparkSession)
    counts = count_grams(docs).checkpoint()
    languages = sorted(map(tuple, counts.filter(F.col("bucket") == BUCKETS).select("language", "n").limit(MAX_LANGUAGES + 1).collect()))
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang holds more than {MAX_LANGUAGES} values; is it a column of languages?")
    names = [name for name, _ in languages]
    weights = np.full((BUCKETS, len(names)), SMOOTHING, dtype=np.float64)
    # One language at a time keeps what is fetched at once small.
    for at, name in enumerate(names):
        own = counts.filter((F.col("language") == name) & (F.col("bucket") < BUCKETS)).select("bucket", "n").toArrow()
        weights[own.column("bucket").to_numpy(), at] += own.column("n").to_numpy()
    weights = np.log(weights / weights.sum(axis=0)).astype(np.float32)
    documents = np.array([n for _, n in languages], dtype=np.float64)
    return LanguageModel(names, np.log(documents / documents.sum()), weights)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with the column ``language``: the likeliest name and its probability.

    One row per row of ``docs``, all other columns kept; a column that is already
    called ``language`` is replaced.  A null text, one without a letter, and any
    text if the model has no language gets ``und`` and the score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(data, bounds):
        known = shared.value
        if not known.names:
            return [None] * (len(bounds) - 1)
        found = []
        for used, times in gram_counts(data, bounds):
            chances = known.priors + times @ known.weights[used]
            best = int(np.argmax(chances))
            found.append({"name": known.names[best], "score": float(1 / np.exp(chances - chances[best]).sum())})
        return found

    scored = with_text_column(docs, "language", LANGUAGE, identify)
    nothing = F.struct(F.lit(UNKNOWN).alias("name"), F.lit(0.0).alias("score"))
    known = F.col("text").cast("string").rlike(r"\p{L}") & F.col("language").isNotNull()
    return scored.withColumn("language", F.when(known, F.col("language")).otherwise(nothing))


def _held_out(column: str) -> Column:
    return F.crc32(F.col(column).cast("string").cast("binary")) % 4 == 2


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, from a model that never saw the held-out quarter."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = train_language_model(docs.filter(~_held_out("doc_id")))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id",
        _held_out("doc_id").alias("held_out"),
        F.col("language.name").alias("lang_pred"),
        F.col("language.score").alias("score"),
    )
