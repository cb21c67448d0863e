"""Substring dedup: remove passages that stood in the corpus before.

A span is a run of consecutive sentences, at least two and as many as it takes
to reach ``MIN_WORDS`` words.  Where a span ends depends on its own words only,
so copies of a passage hold equal spans.  Every span's hash is grouped over the
whole corpus; the first place stays, and the sentences under every other place
are cut out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.words import (
    ALPHANUMERIC,
    BASE,
    INVERSE,
    find_words,
    hash_spans,
    lower_latin,
    mix,
    powers_of,
    text_blocks,
)

MIN_SENTENCES = 2
MIN_WORDS = 20
LONG_WORDS = 16  # words without a mark after which some words break a sentence by themselves
BREAKING = 8  # one word in so many does
BREAK_AFTER = 64  # words after which any word does
FREQUENT = 1_000  # a span with more than one in so many of all repeated places is frequent

_STOPS = np.zeros(256, dtype=bool)
_STOPS[list(b".!?,;:")] = True
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def sentence_spans(data: np.ndarray, bounds: np.ndarray):
    """The spans of every text of a block: (text, hash, first byte, end byte).

    A sentence ends where a line break, or a punctuation mark and white space, follow a word.
    Commas count too: with short pieces, a span fits into any passage that is
    much longer than ``MIN_WORDS``, wherever its copies were cut off.  Where no mark
    comes for long, a sentence also ends before certain words, which copies share.
    """
    low = lower_latin(data)
    starts, ends, text_first = find_words(low, bounds, ALPHANUMERIC)
    n = len(starts)
    if not n:
        return (np.zeros(0, np.int64),) * 4
    def between(flags):
        """How many marked bytes stand between each word and the next."""
        sums = np.concatenate(([0], np.cumsum(flags)))
        return sums[starts[1:]] - sums[ends[:-1]]

    stop = (between(_STOPS[data]) > 0) & (between(_SPACE[data]) > 0) | (between(data == 10) > 0)
    begins = np.diff(text_first) > 0
    new = np.concatenate(([True], stop))
    new[text_first[:-1][begins]] = True
    words, number = hash_spans(low, starts, ends), np.arange(n)
    since = number - np.maximum.accumulate(np.where(new, number, 0))
    new |= (since >= LONG_WORDS) & ((words % np.uint64(BREAKING) == 0) | (since % BREAK_AFTER == 0))
    first = np.flatnonzero(new)
    after = np.append(first[1:], n)
    text = np.searchsorted(bounds, starts[first], side="right") - 1
    # The span's last sentence: the one that brings both minimums.
    number = np.arange(len(first))
    last = np.maximum(np.searchsorted(after, first + MIN_WORDS), number + MIN_SENTENCES - 1)
    whole = last < len(first)
    last = np.minimum(last, len(first) - 1)
    whole &= text[last] == text
    at, last = np.flatnonzero(whole), last[whole]
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(words * powers_of(BASE, n), out=sums[1:])
    hashes = mix((sums[after[last]] - sums[first[at]]) * powers_of(INVERSE, n)[first[at]])
    from_byte = starts[first[at]]
    next_start = np.append(starts, len(data))[after[last]]
    to_byte = np.minimum(next_start, bounds[text[at] + 1])
    return text[at], hashes.view(np.int64), from_byte - bounds[text[at]], to_byte - bounds[text[at]]


def all_spans(docs: DataFrame) -> DataFrame:
    """One row per span of every document with an id: its hash, document and bytes."""

    def scan(batches):
        for batch in batches:
            for begin, end, data, bounds in text_blocks(batch.column("text")):
                text, hashes, start, stop = sentence_spans(data, bounds)
                ids = [batch.column(c).slice(begin, end - begin).take(pa.array(text)) for c in ("doc_id", "version")]
                columns = [pa.array(hashes), *ids, pa.array(start), pa.array(stop)]
                yield pa.RecordBatch.from_arrays(columns, names=["span", "doc_id", "version", "start", "end"])

    rows = docs.filter("doc_id is not null").select("doc_id", F.xxhash64("text").alias("version"), "text")
    return rows.mapInArrow(scan, "span long, doc_id long, version long, start long, end long")


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` without passages that an earlier place of the corpus holds.

    One row per row of ``docs`` with the same columns; ``text`` is cut and
    ``n_removed`` (characters) is added.  Places are in the order of ``doc_id``
    and position, also within one document.  Rows alike in ``doc_id`` and text
    count as one document and are cut alike.  Rows without ``doc_id``, and
    null, empty or single-sentence texts, stay as they are.
    """
    docs = docs.drop("n_removed")
    spans = all_spans(docs)
    place = F.struct("doc_id", "version", "start")
    own = "removed"
    while any(c.lower().startswith(own) for c in docs.columns):
        own += "_"
    # A passage that very many documents share is counted before the shuffle.
    repeated = (
        spans.groupBy("span")
        .agg(F.min(place).alias("origin"), F.count("*").alias("n"))
        .filter("n > 1")
        .checkpoint()
    )
    # Fewer than ``FREQUENT`` spans can each have so large a share of the places.  Every task knows their
    # origins, so their places are dealt by document and don't meet in one task.
    n_places = repeated.agg(F.sum("n")).first()[0] or 0
    frequent = repeated.filter(F.col("n") * FREQUENT > n_places).select("span", F.col("origin").alias("known"))
    dealt = F.when(F.col("known").isNull(), F.col("span")).otherwise(F.xxhash64("doc_id", "start"))
    placed = spans.join(F.broadcast(frequent), "span", "left").withColumn("span", dealt)
    removed = (
        placed.join(repeated.select("span", "origin"), "span", "left")
        .withColumn("origin", F.coalesce("known", "origin"))
        .filter(place != F.col("origin"))
        .groupBy("doc_id", "version")
        .agg(F.collect_set(F.struct("start", "end")).alias(own))
        .withColumnsRenamed({"doc_id": f"{own}_id", "version": f"{own}_version"})
    )
    names = docs.columns
    same = (docs["doc_id"] == removed[f"{own}_id"]) & (F.xxhash64(docs["text"]) == removed[f"{own}_version"])
    joined = docs.join(removed, same, "left").select(*(docs[c] for c in names), own)

    def cut(batches):
        for batch in batches:
            texts = batch.column("text").to_pylist()
            counts = [0] * len(texts)
            for i, spots in enumerate(batch.column(own).to_pylist()):
                if spots:
                    data = np.frombuffer(texts[i].encode(), np.uint8)
                    keep = np.ones(len(data), dtype=bool)
                    for spot in spots:
                        keep[spot["start"] : spot["end"]] = False
                    left = data[keep].tobytes().decode()
                    counts[i], texts[i] = len(texts[i]) - len(left), left
            columns = {n: batch.column(n) for n in names}
            columns |= {"text": pa.array(texts, pa.string()), "n_removed": pa.array(counts, pa.int64())}
            yield pa.RecordBatch.from_pydict(columns)

    return joined.mapInArrow(cut, T.StructType([*docs.schema.fields, T.StructField("n_removed", T.LongType())]))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages that stood in the corpus before."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(docs)
