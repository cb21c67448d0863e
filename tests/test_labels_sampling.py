"""Label encoding and exact-size sampling, checked against DuckDB and by hand."""

from __future__ import annotations

import os
import warnings

import pytest

from conftest import SF_MID, assert_same_rows, duck
from ledgerline.operators import labels as L
from ledgerline.sources import tables as T


@pytest.fixture(scope="module")
def mid(spark):
    return T.budget_lines(spark, SF_MID), T.label_catalog(spark, SF_MID)


def test_class_support_matches_sql(mid):
    lines, catalog = mid
    assert_same_rows(L.class_support(lines, catalog), duck(SF_MID, L.CLASS_SUPPORT_SQL))


def test_label_classes_matches_sql(mid):
    lines, catalog = mid
    assert_same_rows(L.label_classes(lines, catalog), duck(SF_MID, L.LABEL_CLASSES_SQL))


def test_one_hot_matches_sql(mid):
    lines, catalog = mid
    assert_same_rows(L.one_hot_labels(lines, catalog), duck(SF_MID, L.ONE_HOT_LABELS_SQL))


def test_filter_by_class_matches_sql(mid):
    lines, catalog = mid
    assert_same_rows(L.filter_by_class(lines, catalog), duck(SF_MID, L.FILTER_BY_CLASS_SQL))


def test_label_quality_matches_sql(mid):
    lines, catalog = mid
    assert_same_rows(
        L.label_quality_report(lines, catalog), duck(SF_MID, L.LABEL_QUALITY_REPORT_SQL)
    )


# The tiny table below is made up for the tests.
TINY = [
    (1, 1.0, 100.0, "Bus Driver", "route 7", "transport", "k12"),
    (2, None, 300.0, "Math Teacher", None, "teach", "k12"),
    (3, 0.5, None, None, "reading aide", "teach", "pre"),
    (4, float("nan"), -40.0, None, None, None, "pre"),
]
TINY_SCHEMA = "line_id long, fte double, total double, title string, note string, role string, stage string"


@pytest.fixture
def tiny(spark):
    lines = spark.createDataFrame(TINY, TINY_SCHEMA)
    catalog = spark.createDataFrame(
        [
            (1, "role", "teach", "role_teach"),
            (2, "role", "transport", "role_transport"),
            (3, "stage", "k12", "stage_k12"),
            (4, "stage", "pre", "stage_pre"),
        ],
        "class_id int, label_group string, label_value string, class_name string",
    )
    return lines, catalog


def _labelled(tiny):
    from ledgerline.functions.labels import load_catalog

    lines, catalog = tiny
    return L.with_classes(lines, load_catalog(catalog), groups=("role", "stage"))


def test_tiny_indicators(tiny):
    got = {r["line_id"]: r["classes"] for r in _labelled(tiny).collect()}
    assert got == {
        1: ["role_transport", "stage_k12"],
        2: ["role_teach", "stage_k12"],
        3: ["role_teach", "stage_pre"],
        4: ["stage_pre"],
    }
