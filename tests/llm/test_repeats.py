"""Periodic runs against a search of every period at every place."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import repeats


def plain_runs(words):
    """All maximal stretches with their smallest period, by comparing the words at each lag."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i < len(words) - period and words[i] == words[i + period]
            if same and start is None:
                start = i
            elif not same and start is not None:
                if i + period - start >= max(24, 3 * period):
                    found.setdefault((start, i + period), period)
                start = None
    return sorted((start, end - start, period) for (start, end), period in found.items())


def repetitive(rng):
    """Words of a small or large alphabet with pieces that go round, some changed or nested."""
    words = []
    for _ in range(rng.integers(1, 6)):
        piece = [f"w{x}" for x in rng.integers(0, rng.choice([2, 3, 500]), rng.integers(1, 90))]
        if rng.random() < 0.3:
            piece = piece[:9] * 3 + piece
        words += piece * rng.integers(1, 6) + piece[: rng.integers(0, len(piece) + 1)]
        if rng.random() < 0.3:
            words[rng.integers(0, len(words))] = "other"
    return words


def test_runs_equal_brute_force():
    rng = np.random.default_rng(4)
    texts = [repetitive(rng) for _ in range(250)] + [[], ["a"], ["a"] * 23, ["a"] * 24, ["a"] * 3000]
    ids: dict = {}
    words = np.array([ids.setdefault(w, len(ids)) for t in texts for w in t], dtype=np.uint64)
    rows = repeats.periodic_runs(repeats.mix(words + np.uint64(1)), np.cumsum([0, *map(len, texts)]))
    found = [[] for _ in texts]
    for text, *run in rows.tolist():
        found[text].append(tuple(run))
    assert found == [plain_runs(t) for t in texts]
    assert sum(map(len, found)) > 200


def test_run_digests(spark):
    rng = np.random.default_rng(5)
    texts = [None, "", " \t\n", "one", " a\n" * 30 + "é", *("\t ".join(repetitive(rng)) for _ in range(30))]
    rows = [(i, t, "own") for i, t in enumerate([*texts, texts[4]])] + [(None, texts[4], None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, repeats string")
    found = {r.doc_id: r for r in repeats.run_digests(table).collect()}
    assert len(found) == len(rows) and found[None][1:] == found[4][1:]
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = plain_runs(words)
        again = {w for start, length, period in runs for w in range(start + period, start + length)}
        left = " ".join(w for at, w in enumerate(words) if at not in again)
        top = min(runs, key=lambda r: (-r[1] / r[2], r)) if runs else (None,) * 3
        milli = top[1] * 1000 // top[2] if runs else None
        listed = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (listed, left)]
        assert tuple(found[i]) == (i, len(runs), *top, milli, *digests)


@pytest.mark.parametrize("n", [0, 3])
def test_columns_stay(spark, n):
    table = spark.createDataFrame([("a " * 30, 7)], "text string, runs int").limit(n)
    found = repeats.with_repeats(table)
    assert found.columns == ["text", "runs", "repeats"]
    assert [(r.runs, r.repeats.text) for r in found.collect()] == [(7, "a")][:n]


def test_a_very_long_text(spark):
    table = spark.range(1).select(F.lit(1).alias("doc_id"), F.expr("repeat(array_join(sequence(1, 100000), ' ') || ' ', 5)").alias("text"))
    row = repeats.run_digests(table).first()
    assert (row.n_runs, row.start, row.length, row.period) == (1, 0, 500_000, 100_000)
