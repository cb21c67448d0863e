"""Language identification: counts against plain Python, accuracy on held-out texts, odd rows."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import languages

SCHEMA = "doc_id long, text string, lang string, language int"


def test_gram_counts_equal_plain_slices():
    texts = ["Ab  é1É", "", "x", "..", "été Ab"]
    data = [t.encode() for t in texts]
    bounds = np.cumsum([0, *map(len, data)])
    found = list(languages.gram_counts(np.frombuffer(b"".join(data), np.uint8), bounds))
    for (_, times), clean in zip(found, ["ab é é", "", "x", "", "été ab"]):
        plain = Counter(clean[i : i + n] for n in (1, 2, 3) for i in range(len(clean) - n + 1))
        assert sorted(times) == sorted(plain.values())
    assert set(found[2][0]) <= set(range(languages.BUCKETS))


def test_held_out_texts_are_identified(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    model = languages.train_language_model(docs.filter("doc_id % 4 != 0"))
    found = languages.identify_languages(docs.filter("doc_id % 4 = 0"), model)
    assert found.agg(F.avg((F.col("language.name") == F.col("lang")).cast("int"))).first()[0] > 0.97


def test_odd_rows(spark):
    rows = [(1, "the cat and the dog", "en", 0), (1, "the cat and the dog", "en", 0), (2, "le chat et le chien", "fr", 0)]
    odd = [(None, None, "en", 0), (3, "", "fr", 0), (4, "12 !", None, 0), (5, "“”", None, 0), (6, "the dog", None, None), (7, "le " * 200_000, None, 0)]
    table = spark.createDataFrame(rows + odd, SCHEMA)
    found = languages.identify_languages(table, languages.train_language_model(table)).collect()
    assert [r.language.name for r in found] == ["en", "en", "fr", "und", "und", "und", "und", "en", "fr"]
    assert all(0 <= r.language.score <= 1 for r in found) and found[3].language.score == 0
    nothing = languages.train_language_model(table.limit(0))
    assert {r.language.name for r in languages.identify_languages(table, nothing).collect()} == {"und"}
    assert languages.identify_languages(table.limit(0), nothing).count() == 0


def test_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(languages, "MAX_LANGUAGES", 3)
    monkeypatch.setattr(languages, "LANGUAGES_IN_TASK", 2)
    table = spark.range(4).select(F.lit("a").alias("text"), F.col("id").cast("string").alias("lang"))
    assert languages.train_language_model(table.filter("lang < 3")).names == ["0", "1", "2"]
    with pytest.raises(ValueError):
        languages.train_language_model(table)
