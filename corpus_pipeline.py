"""Turn raw documents into a training corpus, stage by stage.

Each stage takes (spark, docs, data_dir) and returns the documents that go on,
with the columns of ``documents``.  ``run`` writes every stage's result as
Parquet and reads it again, so a stage that fails can be repeated on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.contamination import find_benchmark_items
from ledgerline.llm.mixing import mix_sources
from ledgerline.llm.near_copies import near_copy_groups
from ledgerline.llm.pseudonyms import pseudonymise, session_key
from ledgerline.llm.quality import score_quality, train_quality_model
from ledgerline.operators.layout import broadcast_if_small
from ledgerline.session import scratch_path

REJECT_BELOW = 0.5  # a document goes if it is likelier bad than good


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = train_quality_model(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_quality(docs, model).filter(F.col("quality_score") >= REJECT_BELOW).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near copies, keep one row: that with the smallest id.

    Rows that repeat an id and text count as copies too, with or without an id.
    Null, empty and blank texts all stay.
    """
    groups = near_copy_groups(docs).select("doc_id", "version", "n_shingles", "is_first").checkpoint()

    def of(rows: DataFrame) -> tuple[DataFrame, int]:
        listed = rows.select(F.col("doc_id").alias("listed_id"), F.col("version").alias("listed_version")).checkpoint()
        return listed, listed.count()

    def matched(rows: DataFrame, listed: DataFrame, n: int, how: str) -> DataFrame:
        same = rows["doc_id"].eqNullSafe(F.col("listed_id")) & (F.xxhash64(rows["text"]) == F.col("listed_version"))
        return rows.join(broadcast_if_small(listed, n), same, how)

    others, n_others = of(groups.filter("not is_first").distinct())
    repeats = groups.filter("is_first and n_shingles > 0").groupBy("doc_id", "version").count().filter("count > 1")
    repeated, n_repeated = of(repeats)
    kept = matched(docs, others, n_others, "left_anti")
    if not n_repeated:
        return kept
    once = matched(kept, repeated, n_repeated, "left_semi").dropDuplicates(["doc_id", "text"])
    return matched(kept, repeated, n_repeated, "left_anti").unionByName(once)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    found = find_benchmark_items(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.filter(F.size("benchmark_items") == 0).select(docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal numbers, dates and mail addresses by linked pseudonyms."""
    return pseudonymise(docs, session_key(spark))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their weights."""
    return mix_sources(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near_copies", keep_one_of_each_group),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", hide_personal_data),
    ("mix", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training corpus made from all documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
