"""License scan: find license names and notices in whole texts by diagonal voting.

Every template is cut into runs of k words.  A run of a text that also occurs
in a template votes for the diagonal (text position minus template position) on
which the template would lie.  Votes come from a Spark join of the texts' run
hashes with the templates'; they are counted per diagonal, neighbouring
diagonals are merged (so a word added or left out does not split a notice), and
each span is kept if its votes cover enough of the template.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.llm.words import ALPHANUMERIC, find_words, hash_runs, hash_spans, lower_ascii, text_blocks
from ledgerline.session import checkpoint_root


@dataclass(frozen=True)
class LicenseTemplate:
    """Words that stand for a license; ``share`` of its ``k``-word runs must be found."""

    label: str
    text: str
    k: int = 2
    share: float = 1.0


# Names by which texts mention a license; every word must be there, in order.
NAMES = (
    LicenseTemplate("gpl", "gnu general public license"),
    LicenseTemplate("apache", "apache license"),
    LicenseTemplate("cc-by", "cc by"),
    LicenseTemplate("mit", "mit license"),
)
# Sentences of the licenses' own notices; four in ten of their runs are enough.
NOTICES = (
    LicenseTemplate(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and "
        "associated documentation files to deal in the software without restriction",
        k=4,
        share=0.4,
    ),
    LicenseTemplate(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted provided "
        "that the following conditions are met",
        k=4,
        share=0.4,
    ),
    LicenseTemplate(
        "gpl",
        "this program is free software you can redistribute it and or modify it under the terms of the gnu "
        "general public license as published by the free software foundation",
        k=4,
        share=0.4,
    ),
    LicenseTemplate(
        "apache",
        "you may not use this file except in compliance with the license you may obtain a copy of the license at",
        k=4,
        share=0.4,
    ),
    LicenseTemplate(
        "cc-by",
        "this work is licensed under a creative commons attribution international license",
        k=4,
        share=0.4,
    ),
    LicenseTemplate(
        "mpl",
        "this source code form is subject to the terms of the mozilla public license",
        k=4,
        share=0.4,
    ),
)
TEMPLATES = NAMES + NOTICES
MAX_DRIFT = 3  # words by which a copy may shift against its template


def _template_runs(templates) -> list[tuple[int, int, int]]:
    """(hash, template number, word position) of every run of every template."""
    rows = []
    for number, template in enumerate(templates):
        words, first = _hashed_words(np.frombuffer(template.text.encode(), np.uint8), None)
        runs, at = hash_runs(words, first, template.k)
        rows += [(int(h), number, int(p)) for h, p in zip(runs.view(np.int64), at)]
    return rows


def _hashed_words(data: np.ndarray, bounds: np.ndarray | None):
    bounds = np.array([0, len(data)]) if bounds is None else bounds
    low = lower_ascii(data)
    starts, ends, first = find_words(low, bounds, ALPHANUMERIC)
    return hash_spans(low, starts, ends), first


def matching_runs(docs: DataFrame, templates) -> DataFrame:
    """One row per row of ``docs``: its word count and its runs that some template has."""
    wanted = np.unique(np.array([h for h, _, _ in _template_runs(templates)], np.int64).view(np.uint64))
    sizes = sorted({t.k for t in templates})
    kind = pa.list_(pa.struct([("run", pa.int64()), ("at", pa.int64())]))

    def scan(batches):
        likely = np.zeros(1 << 16, dtype=bool)
        likely[(wanted & np.uint64(0xFFFF)).astype(np.int64)] = True
        for batch in batches:
            for begin, end, data, bounds in text_blocks(batch.column("text")):
                words, first = _hashed_words(data, bounds)
                hits: list[list] = [[] for _ in range(end - begin)]
                for k in sizes:
                    runs, at = hash_runs(words, first, k)
                    maybe = np.flatnonzero(likely[(runs & np.uint64(0xFFFF)).astype(np.int64)])
                    maybe = maybe[np.isin(runs[maybe], wanted)]
                    text = np.searchsorted(first, at[maybe], side="right") - 1
                    for i, run, p in zip(text.tolist(), runs[maybe].view(np.int64).tolist(), at[maybe].tolist()):
                        hits[i].append({"run": run, "at": p - int(first[i])})
                ids = batch.column("doc_id").slice(begin, end - begin)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(np.diff(first)), pa.array(hits, kind)], names=["doc_id", "n_words", "hits"]
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id long, n_words long, hits array<struct<run: long, at: long>>"
    )


def find_licenses(docs: DataFrame, templates: tuple[LicenseTemplate, ...] = TEMPLATES) -> DataFrame:
    """License mentions in each text of ``docs``.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words`` and ``spans``,
    an array of (template, label, start, end, share) with word positions from 0,
    end exclusive, and the share of the template's runs that were found.  A null
    or empty text has no words and no spans; a null or repeated ``doc_id`` is
    returned as it is.  Other columns are ignored.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    # The row number stands for the document, whose id may be null or repeated;
    # the checkpoint fixes it.
    scanned = matching_runs(docs, templates).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    # A fixed table of a few hundred rows.
    runs = F.broadcast(spark.createDataFrame(_template_runs(templates), "run long, template int, template_at int"))
    n_runs = F.array(*(F.lit(len(t.text.split()) - t.k + 1) for t in templates))
    sizes = F.array(*(F.lit(t.k) for t in templates))
    lengths = F.array(*(F.lit(len(t.text.split())) for t in templates))
    shares = F.array(*(F.lit(float(t.share)) for t in templates))
    labels = F.array(*(F.lit(t.label) for t in templates))

    def of(values):
        return F.get(values, F.col("template"))

    votes = (
        scanned.filter(F.size("hits") > 0)
        .select("row", F.inline("hits"))
        .join(runs, "run")
        .select("row", "template", "at", "template_at", (F.col("at") - F.col("template_at")).alias("diagonal"))
    )
    diagonals = votes.groupBy("row", "template", "diagonal").agg(
        F.count("*").alias("votes"), F.min("at").alias("start"), F.max("at").alias("last")
    )
    # Names must match whole, so each diagonal stands alone; notices may drift.
    whole = of(shares) >= 1.0
    by_place = Window.partitionBy("row", "template").orderBy("diagonal")
    far = whole | (F.col("diagonal") - F.lag("diagonal").over(by_place) > MAX_DRIFT)
    merged = (
        diagonals.withColumn("place", F.sum(F.coalesce(far, F.lit(True)).cast("int")).over(by_place))
        .groupBy("row", "template", "place")
        .agg(F.sum("votes").alias("votes"), F.min("start").alias("start"), F.max("last").alias("last"))
        .withColumn("share", F.least(F.lit(1.0), F.col("votes") / of(n_runs)))
    )
    long_enough = F.col("last") + of(sizes) - F.col("start") >= of(lengths) * of(shares)
    kept = merged.filter((F.col("share") >= of(shares)) & long_enough)
    spans = kept.groupBy("row").agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    "start",
                    (F.col("last") + of(sizes)).alias("end"),
                    "template",
                    of(labels).alias("label"),
                    "share",
                )
            )
        ).alias("spans")
    )
    none = F.array().cast(spans.schema["spans"].dataType)
    return scanned.join(spans, "row", "left").select("doc_id", "n_words", F.coalesce("spans", none).alias("spans"))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses per document: where license names stand, and all labels found.

    ``score`` is the largest share of any one template that the text holds.
    """
    found = find_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
    named = F.filter("spans", lambda s: s["template"] < len(NAMES))

    def labels(spans):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    starts = F.transform(named, lambda s: s["start"])
    return found.select(
        "doc_id",
        "n_words",
        F.size(named).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(named).alias("base_labels"),
        labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["share"])), F.lit(0.0)).alias("score"),
    )
