"""Reports that help to judge labels, models and files."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import io
import os

import pytest
from pyspark.sql import functions as F

from conftest import DATA_ROOT, SF_SMALL, assert_same_rows, duck
from ledgerline import schema
from ledgerline.functions.labels import clean_labels, load_catalog
from ledgerline.operators import calibration, drift, explain, labelled_files, labels, restatements, scoring, spending
from ledgerline.plans import table_jobs
from ledgerline.sources import tables, uploads

ODD = os.path.join(DATA_ROOT, "odd")


@pytest.mark.parametrize("folder", [SF_SMALL, ODD])
def test_reports_equal_sql(spark, folder):
    assert_same_rows(table_jobs.feature_drift(spark, folder), duck(folder, drift.FEATURE_DRIFT_SQL))
    assert_same_rows(table_jobs.probability_calibration(spark, folder), duck(folder, calibration.PROBABILITY_CALIBRATION_SQL))
    assert_same_rows(table_jobs.explain_labels(spark, folder), duck(folder, explain.EXPLAIN_LABELS_SQL))


def test_drift_is_the_same_both_ways_and_null_without_values(spark):
    columns = ", ".join(f"{c} string" for c in schema.TEXT_COLUMNS) + ", fte double, total double"
    empty = (None,) * len(schema.TEXT_COLUMNS)
    one = spark.createDataFrame([("Bus driver", *empty[1:], 1.0, None), ("bus", *empty[1:], float("nan"), None)], columns)
    two = spark.createDataFrame([("BUS  stop!", *empty[1:], 2.0, 5.0)], columns)
    there = {r["column_name"]: r for r in drift.feature_drift(one, two).collect()}
    back = {r["column_name"]: r for r in drift.feature_drift(two, one).collect()}
    assert {c: r["drift"] for c, r in there.items()} == {c: r["drift"] for c, r in back.items()}
    first = schema.TEXT_COLUMNS[0]
    assert there[first]["drift"] == pytest.approx(0.5)
    assert there["fte"]["drift"] == 1.0 and there["fte"]["missing_train"] == 0.5
    assert there["total"]["drift"] is None and there["total"]["missing_train"] == 1.0


def test_explaining_labels_moves_lines_once(spark, capsys):
    """Ranking in a window would sort a row for every feature and label of a line."""
    table_jobs.explain_labels(spark, SF_SMALL).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning(line_id#") == 1 and "Window" not in plan


def test_calibration_of_many_parts_equals_one(spark):
    """Pooling in small batches, and then their blocks, is the same as pooling everything at once."""
    counts = [(1 + i % 4, (i * 7919 % 13 < 3 + i / 40) * (1 + i % 4)) for i in range(300)]
    points = spark.createDataFrame(
        [(1, "a", i / 300, n, int(k)) for i, (n, k) in enumerate(counts)],
        "run_id long, class_name string, probability double, n_lines long, n_true long",
    )
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        found = calibration.isotonic_shares(points).orderBy("probability").toPandas()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert found["calibrated"].tolist() == pytest.approx(calibration.pooled(*zip(*counts))[1].tolist())
    assert found["calibrated"].is_monotonic_increasing
    assert (found["n_lines"] * found["calibrated"]).sum() == pytest.approx(found["n_true"].sum())


def test_each_month_shows_what_was_known_then(spark):
    """Every month equals an ingest of only the files received before the next one began."""
    files = tables.budget_uploads(spark, SF_SMALL).filter("kind = 'train'").cache()
    catalog = tables.label_catalog(spark, SF_SMALL)
    report = restatements.spending_as_reported(files, catalog).cache()
    months = [r["month"] for r in report.select("month").distinct().orderBy("month").collect()]
    assert len(months) > 3
    for month in (months[0], months[len(months) // 2], months[-1]):
        following = (month.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        limit = int(dt.datetime(following.year, following.month, 1, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
        known = clean_labels(uploads.ingest(files.filter(F.unix_micros("received_at") < limit), "train"), load_catalog(catalog))
        known = known.withColumn("predicted", F.array().cast("array<string>"))
        expected = spending.district_spending(known).drop("n_predicted")
        assert_same_rows(report.filter(F.col("month") == month).drop("month"), expected.toPandas())


# A made-up file: quoted fields, one record with a bad number and one that is too short.
FILE = '﻿,Total,Text_1\r\n7,12.5,"Bus, ""yellow"""\r\n\r\n8,$3,x\r\n9\r\n'


def test_labelled_files_keep_every_field(spark, scratch_dir):
    at = dt.datetime(2026, 1, 5)
    files = spark.createDataFrame(
        [(5, 1, "holdout", "a.csv", at, at, FILE), (6, 1, "holdout", "b.csv", at, at, ",total\n")],
        "upload_id long, district_id long, kind string, file_name string, exported_at timestamp, received_at timestamp, body string",
    )
    catalog = tables.label_catalog(spark, SF_SMALL)
    weights = scoring.model_weights(tables.class_weights(spark, SF_SMALL), 12)
    records = {r["record_no"]: r for r in labelled_files.label_files(files, catalog, weights, f"{scratch_dir}/out").collect()}
    assert sorted(records) == [1, 2, 3]
    assert records[1]["line_id"] == 7 and all(records[1][g] for g in schema.LABEL_COLUMNS)
    assert records[2]["line_id"] is None and not any(records[2][g] for g in schema.LABEL_COLUMNS)

    def read(upload):
        (path,) = glob.glob(f"{scratch_dir}/out/files/upload_id={upload}/part-*")
        with open(path, newline="") as f:
            return list(csv.reader(io.StringIO(f.read())))

    labels = [records[1][g] for g in schema.LABEL_COLUMNS]
    assert read(5) == [
        ["", "Total", "Text_1", *schema.LABEL_COLUMNS],
        ["7", "12.5", 'Bus, "yellow"', *labels],
        ["8", "$3", "x", *[""] * 9],
        ["9", "", "", *[""] * 9],
    ]
    assert read(6) == [["", "total", *schema.LABEL_COLUMNS]]
