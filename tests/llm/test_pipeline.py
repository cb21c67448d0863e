"""Every stage of the corpus pipeline on repeated rows, missing values and an empty table."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [f"w{i}x" for i in range(400)]


def prose(seed, n=120):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n)) + "."


ITEM = prose(99, 40)
# Invented texts: copies under one id, under several and under none, odd ones, and a benchmark item.
TEXTS = [
    (1, prose(1)), (1, prose(1)), (2, prose(1)), (None, prose(1)), (None, prose(2)), (None, prose(2)),
    (3, prose(3)), (3, prose(4)), (4, None), (5, ""), (5, ""), (None, None), (6, prose(5) + " " + ITEM), (7, "one"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, None, "s" if i else None, len(t or "")) for i, t in TEXTS]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(1, 8)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def left(spark, folder, name, empty=False):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = dict(corpus_pipeline.STAGES)[name](spark, docs.limit(0) if empty else docs, folder)
    assert out.columns == docs.columns
    return sorted(((r.doc_id, r.text) for r in out.collect()), key=repr)


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_empty_table(spark, folder, name):
    assert left(spark, folder, name, empty=True) == []


def test_good_documents_all_stay(spark, folder):
    assert left(spark, folder, "quality") == sorted(TEXTS, key=repr)


def test_one_row_of_each_group_stays(spark, folder):
    expected = [(1, prose(1)), (None, prose(2)), (3, prose(3)), (3, prose(4)), *TEXTS[8:]]
    assert left(spark, folder, "near_copies") == sorted(expected, key=repr)


def test_only_the_leak_goes(spark, folder):
    assert left(spark, folder, "benchmark_leaks") == sorted((r for r in TEXTS if r[0] != 6), key=repr)


def test_texts_without_personal_data_stay(spark, folder):
    assert left(spark, folder, "personal_data") == sorted(TEXTS, key=repr)


def test_the_mix_repeats_whole_documents(spark, folder):
    mixed = left(spark, folder, "mix")
    assert mixed == left(spark, folder, "mix") and set(mixed) <= set(TEXTS)


def test_all_stages_in_a_row(spark, folder):
    found = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in found.collect()} <= {1, 3, 4, 5, 7, None}
