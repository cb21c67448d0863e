"""Hand-written cases: odd letters, oversized records, unknown runs, one checkpoint folder."""

from __future__ import annotations

import pytest

from ledgerline.functions.text import TOKEN_RULES, tokens
from ledgerline.session import checkpoint_root
from ledgerline.sources import uploads
from pyspark.sql import functions as F


@pytest.mark.parametrize("rule", TOKEN_RULES)
def test_letters_are_lowered_one_by_one(spark, rule):
    rows = spark.createDataFrame([("ΟΔΟΣ İSTANBUL ",)], "t string")
    found = rows.select(tokens(F.col("t"), rule)).first()[0]
    assert not {"οδος", "stanbul"} & set(found)


@pytest.mark.parametrize("record", ['"' + '""' * 20_000 + '"', "," * 20_000])
def test_huge_records_are_parsed(spark, record):
    # Made-up records of the size that a broken export can have.
    rows = spark.createDataFrame([(record,)], "r string")
    found = rows.select(F.regexp_extract("r", uploads.RECORD_PATTERN, 0)).first()[0]
    assert found == record


def test_checkpoint_folder_is_set_once(spark):
    checkpoint_root(spark)
    folder = spark.sparkContext.getCheckpointDir()
    assert {checkpoint_root(spark) for _ in range(200)} == {checkpoint_root(spark)}
    assert spark.sparkContext.getCheckpointDir() == folder
