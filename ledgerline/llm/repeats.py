"""Periodic run detection: find stretches of text in which the same words go round and round.

A run is a stretch of consecutive words with a smallest period q (words q apart
are equal) that holds at least ``MIN_REPEATS`` periods and ``MIN_WORDS`` words
and can't be made longer.  Stuck generators, boilerplate loops and broken page
extraction leave such runs.

Short periods are found by comparing a text with itself at each short lag.  For
longer ones, each scale of periods hashes word sequences as long as its longest
period.  Inside a run, equal sequences stand exactly one period apart, and the
windows of a text pick equal places in every period as their smallest hash.  So
two picked places in a row with equal hashes give a run's period, and the run is
extended from there.  All texts of a block are searched together, as one line
of words in which a value of its own separates them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from ledgerline.llm.columns import with_text_column
from ledgerline.llm.words import BASE, INVERSE, NOT_SPACE, find_words, hash_spans, mix, powers_of

MIN_WORDS = 24
MIN_REPEATS = 3
SHORT_PERIODS = 16  # found by direct comparison at each lag

RUNS = T.ArrayType(T.StructType([T.StructField(n, T.LongType()) for n in ("start", "length", "period")]))
REPEATS = T.StructType([T.StructField("runs", RUNS), T.StructField("text", T.StringType())])


def _least_length(period):
    return np.maximum(MIN_WORDS, MIN_REPEATS * period)


def _short_runs(line: np.ndarray, period: int) -> np.ndarray:
    """(start, end, period) of the runs that one lag shows."""
    same = np.concatenate(([False], line[period:] == line[:-period], [False]))
    edges = np.flatnonzero(same[1:] != same[:-1])
    start, end = edges[::2], edges[1::2] + period
    runs = np.stack([start, end, np.full(len(start), period)], axis=1)
    return runs[end - start >= _least_length(period)]


def window_minima(values: np.ndarray, size: int) -> np.ndarray:
    """Places that hold the smallest value of some window of ``size`` values, in order."""
    n = len(values)
    bits = np.uint64(n.bit_length())
    # The place in the low bits makes the first of equal values the smallest.
    low, width = (values >> bits << bits) | np.arange(n, dtype=np.uint64), 1
    while 2 * width <= size:
        low, width = np.minimum(low[:-width], low[width:]), 2 * width
    low = np.minimum(low[: n - size + 1], low[size - width :])
    picked = np.zeros(n, dtype=bool)
    picked[(low & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)] = True
    return np.flatnonzero(picked)


def _extend(sums: np.ndarray, at: np.ndarray, period: np.ndarray) -> np.ndarray:
    """The longest stretches around ``at`` whose words equal those a period later.

    ``sums`` are running sums of the words times the powers of ``BASE``, so equal
    sequences have equal differences once their distance is made up for.
    """
    last = len(sums) - 1 - period
    shift = powers_of(BASE, int(period.max()) + 1)[period]
    begin, end = at.copy(), at.copy()
    for step in 1 << np.arange(len(sums).bit_length())[::-1]:
        to = np.minimum(end + step, last)
        same = (end + step <= last) & ((sums[to] - sums[end]) * shift == sums[to + period] - sums[end + period])
        end = np.where(same, to, end)
        to = np.maximum(begin - step, 0)
        same = (begin >= step) & ((sums[begin] - sums[to]) * shift == sums[begin + period] - sums[to + period])
        begin = np.where(same, to, begin)
    return np.stack([begin, end + period, period], axis=1)


def _long_runs(sums: np.ndarray, low: int, high: int) -> np.ndarray:
    """(start, end, period) of all runs with a period from ``low`` to ``high``, and maybe some multiples."""
    n = len(sums) - high
    # Any run of this scale holds two windows of this size one period apart.
    size = MIN_REPEATS * low - low - high + 1
    if n < size:
        return np.zeros((0, 3), np.int64)
    grams = mix((sums[high:] - sums[:n]) * powers_of(INVERSE, n))
    at = window_minima(grams, size)
    order = np.argsort(grams[at], kind="stable")
    at, found = at[order], grams[at[order]]
    apart = at[1:] - at[:-1]
    likely = (found[1:] == found[:-1]) & (apart >= low) & (apart <= high)
    if not likely.any():
        return np.zeros((0, 3), np.int64)
    runs = _extend(sums, at[:-1][likely], apart[likely])
    return runs[runs[:, 1] - runs[:, 0] >= _least_length(runs[:, 2])]


def periodic_runs(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Rows (text, start, length, period) of all runs, in this order.

    Text i has the words ``first[i]`` to ``first[i + 1] - 1``; starts count from
    the text's first word.
    """
    sizes = np.diff(first)
    # Long texts come first, so those that can hold a scale's periods are one piece.
    order = np.argsort(-sizes, kind="stable")
    bounds = np.concatenate(([0], np.cumsum(sizes[order] + 1)))
    line = mix(np.arange(bounds[-1], dtype=np.uint64) + np.uint64(BASE))
    inside = np.ones(len(line), dtype=bool)
    inside[bounds[1:] - 1] = False
    line[inside] = words[np.arange(len(words)) + np.repeat(first[order] - bounds[:-1] + np.arange(len(order)), sizes[order])]
    found = []
    for period in range(1, SHORT_PERIODS + 1):
        end = bounds[np.count_nonzero(sizes >= _least_length(period))]
        if end > period:
            found.append(_short_runs(line[:end], period))
    sums = np.zeros(len(line) + 1, dtype=np.uint64)
    np.cumsum(line * powers_of(BASE, len(line)), out=sums[1:])
    low = SHORT_PERIODS + 1
    while end := bounds[np.count_nonzero(sizes >= _least_length(low))]:
        high = low * 3 // 2
        found.append(_long_runs(sums[: end + 1], low, high))
        low = high + 1
    runs = np.concatenate(found or [np.zeros((0, 3), np.int64)])
    # A multiple of a run's period covers the same stretch; the smallest counts.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.concatenate(([True], (runs[1:, :2] != runs[:-1, :2]).any(axis=1)))[: len(runs)]]
    place = np.searchsorted(bounds, runs[:, 0], side="right") - 1
    rows = np.stack([order[place], runs[:, 0] - bounds[place], runs[:, 1] - runs[:, 0], runs[:, 2]], axis=1)
    return rows[np.lexsort((rows[:, 3], rows[:, 1], rows[:, 0]))]


def _kept_text(data, bounds, starts, ends, first, runs) -> pa.Array:
    """Every text's words, joined by one space, without those that a run repeats."""
    n = len(starts)
    change = np.zeros(n + 1, dtype=np.int64)
    begin = first[runs[:, 0]] + runs[:, 1]
    np.add.at(change, begin + runs[:, 3], 1)
    np.add.at(change, begin + runs[:, 2], -1)
    kept = np.flatnonzero(np.cumsum(change)[:n] == 0)
    text = np.searchsorted(first, kept, side="right") - 1
    # A kept word takes the byte behind it along as its space, unless it is its text's last.
    followed = np.concatenate((text[1:] == text[:-1], [False]))[: len(kept)]
    out = data.copy()
    out[ends[kept[followed]]] = 0x20
    change = np.zeros(len(data) + 1, dtype=np.int8)
    change[starts[kept]] += 1
    np.add.at(change, ends[kept] + followed, -1)
    keep = np.cumsum(change[:-1], dtype=np.int8) > 0
    offsets = np.concatenate(([0], np.cumsum(keep)))[bounds].astype(np.int32)
    return pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(offsets), pa.py_buffer(out[keep]))


def with_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with the column ``repeats``: the runs of each text, and the text without them.

    ``repeats.runs`` lists start, length and period in words, by start and then
    period; runs may overlap.  ``repeats.text`` has the words that are left when
    each run keeps its first period only, with one space between them.  One row
    per row of ``docs``, all other columns kept; a column that is already called
    ``repeats`` is replaced.  Null, empty and blank texts have no runs and an
    empty text left.
    """
    kind = to_arrow_type(REPEATS)

    def repeats(data, bounds):
        starts, ends, first = find_words(data, bounds, NOT_SPACE)
        runs = periodic_runs(hash_spans(data, starts, ends), first)
        entries = pa.StructArray.from_arrays([pa.array(c) for c in runs.T[1:]], names=["start", "length", "period"])
        offsets = np.searchsorted(runs[:, 0], np.arange(len(bounds))).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(offsets), entries)
        left = _kept_text(data, bounds, starts, ends, first, runs)
        return pa.StructArray.from_arrays([lists, left], names=["runs", "text"]).cast(kind)

    return with_text_column(docs, "repeats", REPEATS, repeats)


def _strongest(runs: Column) -> Column:
    """The run with the most periods; of equal ones the first."""

    def stronger(best, run):
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)

    return F.aggregate(runs, F.lit(None).cast(RUNS.elementType), stronger)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: the number of runs, the strongest one, and hashes of all runs and of the text left.

    Returns one row per row of ``docs`` with ``doc_id``; see ``with_repeats`` for
    odd texts.  Without a run the strongest one's columns are null.
    """
    found = with_repeats(docs.select("doc_id", "text")).select(
        "doc_id", "repeats", _strongest(F.col("repeats.runs")).alias("top")
    )
    line = F.transform("repeats.runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("repeats.runs").cast("long").alias("n_runs"),
        "top.*",
        F.floor(F.col("top.length") * 1000 / F.col("top.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(line, ""), 256).alias("runs_sha256"),
        F.sha2("repeats.text", 256).alias("collapsed_sha256"),
    )
