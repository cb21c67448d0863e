"""Profiles, lookups, features, scoring and metrics, checked against DuckDB."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from conftest import SF_MID, SF_SMALL, assert_same_rows, duck
from ledgerline import schema
from ledgerline.operators import features, profile, quality, scoring
from ledgerline.plans import table_jobs
from ledgerline.sources import tables as T
from ledgerline.sources import uploads


@pytest.fixture(scope="module")
def t(spark):
    return {
        name: T.read_table(spark, SF_MID, name)
        for name in ("budget_lines", "holdout_lines", "predictions", "label_catalog", "class_weights")
    }


def test_profiles(spark, t):
    assert_same_rows(table_jobs.table_shape(spark, SF_MID), duck(SF_MID, profile.TABLE_SHAPE_SQL))
    assert_same_rows(profile.column_profile(t["budget_lines"]), duck(SF_MID, profile.COLUMN_PROFILE_SQL))
    assert_same_rows(profile.head_rows(t["budget_lines"]), duck(SF_MID, profile.HEAD_ROWS_SQL))


def test_numeric_fills(t):
    assert_same_rows(features.fill_numeric(t["budget_lines"]), duck(SF_MID, features.FILL_NUMERIC_SQL))
    assert_same_rows(features.impute_mean(t["budget_lines"]), duck(SF_MID, features.IMPUTE_MEAN_SQL))


def test_feature_union_and_apply(t, scratch_dir):
    assert_same_rows(features.feature_union(t["budget_lines"]), duck(SF_MID, features.FEATURE_UNION_SQL))
    applied = features.fit_apply_features(t["budget_lines"], t["holdout_lines"], scratch_dir + "/state")
    assert_same_rows(applied, duck(SF_MID, features.FIT_APPLY_FEATURES_SQL))


def test_fitted_state_ignores_new_lines(t):
    """Changing the lines a state is applied to never changes the state."""
    a = features.fit_features(t["budget_lines"])
    b = features.fit_features(t["budget_lines"])
    b.sparse_rows(t["holdout_lines"]).count()
    assert a.means == b.means and a.vocabulary_size == b.vocabulary_size


def test_scoring_matches_sql(t):
    assert_same_rows(
        scoring.predict_probabilities(t["holdout_lines"], t["class_weights"]),
        duck(SF_MID, scoring.PREDICT_PROBABILITIES_SQL),
        rel=1e-9,
    )
    assert_same_rows(
        scoring.predict_labels(t["holdout_lines"], t["class_weights"]),
        duck(SF_MID, scoring.PREDICT_LABELS_SQL),
    )


# A made-up awkward CSV file for the test: markers, doubled quotes, a quoted
# comma and a quoted line break, and a blank key header.
AWKWARD_CSV = ',a,n\n7,NA,1.5\n8,"x ""q"", y",\n9,"l1\nl2",N/A\n'


def test_csv_scan_and_sink_round_trip(spark, scratch_dir):
    from ledgerline.sources.csv_files import csv_scan, csv_scan_keyed, csv_sink

    path = scratch_dir + "/awkward.csv"
    with open(path, "w") as fh:
        fh.write(AWKWARD_CSV)
    df = csv_scan_keyed(spark, path, key="row_id", multi_line=True)
    assert dict(df.dtypes) == {"row_id": "bigint", "a": "string", "n": "double"}
    got = sorted(tuple(r) for r in df.collect())
    assert got == [(7, None, 1.5), (8, 'x "q", y', None), (9, "l1\nl2", None)]
    csv_sink(df, scratch_dir + "/out")
    back = csv_scan(spark, scratch_dir + "/out", multi_line=True)
    assert sorted(tuple(r) for r in back.collect()) == got


def test_csv_keeps_codes_and_padding_as_text(spark, scratch_dir):
    from ledgerline.sources.csv_files import csv_scan, csv_sink

    rows = [("12D", " b ", "-1.50", "+7"), ("7F", "\tc", None, "8")]
    csv_sink(spark.createDataFrame(rows, "code string, padded string, amount string, n string"), scratch_dir + "/codes")
    back = csv_scan(spark, scratch_dir + "/codes")
    assert dict(back.dtypes) == {"code": "string", "padded": "string", "amount": "double", "n": "bigint"}
    assert sorted(tuple(r) for r in back.collect()) == [("12D", " b ", -1.5, 7), ("7F", "\tc", None, 8)]


def test_alignment_rejects_unmatched_keys(spark):
    from ledgerline.operators.columns import align_features_labels

    x = spark.createDataFrame([(1, 0.5), (2, 1.5)], "line_id long, fte double")
    y = spark.createDataFrame([(1, "a"), (2, "b")], "line_id long, label string")
    assert align_features_labels(x, y).count() == 2
    with pytest.raises(ValueError):
        align_features_labels(x, y.where("line_id = 1"))
    with pytest.raises(ValueError):
        align_features_labels(x.union(x), y)
    nothing = spark.createDataFrame([(None, 0.5)], "line_id long, fte double")
    with pytest.raises(ValueError):
        align_features_labels(x.union(nothing), y.union(nothing.selectExpr("line_id", "'a'")))


def test_saved_training_set_is_paired_without_a_shuffle(spark, capsys, monkeypatch):
    from ledgerline.operators import columns

    monkeypatch.setattr(columns, "ROWS_PER_BUCKET", 4000)
    paired = table_jobs.align_features_labels(spark, SF_MID)
    paired.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "out of 4" in plan and "Exchange" not in plan
    assert_same_rows(paired, duck(SF_MID, columns.TRAINING_SET_SQL))


def test_district_spending(spark, scratch_dir):
    from ledgerline.operators.spending import DISTRICT_SPENDING_SQL

    found = table_jobs.district_spending_report(spark, SF_MID, output_path=scratch_dir + "/labelled")
    assert_same_rows(found, duck(SF_MID, DISTRICT_SPENDING_SQL))
    labelled = spark.read.parquet(scratch_dir + "/labelled")
    assert labelled.dropna(subset=schema.LABEL_COLUMNS).count() == T.holdout_lines(spark, SF_MID).count()


def test_weights_too_many_to_broadcast_score_alike(t, monkeypatch):
    lines = t["holdout_lines"].orderBy("line_id").limit(200)
    expected = scoring.predict_probabilities(lines, t["class_weights"]).toPandas()
    monkeypatch.setattr(scoring, "BROADCAST_ROW_LIMIT", 10)
    assert_same_rows(scoring.predict_probabilities(lines, t["class_weights"]), expected)


def test_groups_without_copies_have_zero_conflicts(t):
    from ledgerline.operators.quality import label_conflicts

    found = label_conflicts(t["budget_lines"].limit(1), t["label_catalog"]).collect()
    assert sorted(r.label_group for r in found) == sorted(schema.LABEL_COLUMNS)
    assert {tuple(r)[1:] for r in found} == {(0, 0, 0)}


def test_saved_feature_pipeline_matches_feature_rows(t, scratch_dir):
    from pyspark.ml import PipelineModel

    from ledgerline.operators.stages import TableFunction, feature_pipeline

    train = t["budget_lines"]
    holdout = t["holdout_lines"].orderBy("line_id").limit(300)
    feature_pipeline().fit(train).write().overwrite().save(scratch_dir + "/pipe")
    packed = PipelineModel.load(scratch_dir + "/pipe").transform(holdout)
    rows = packed.select("line_id", F.inline(F.arrays_zip("positions", "values"))).toDF("line_id", "position", "value")
    assert_same_rows(rows, features.fit_apply_features(train, holdout, scratch_dir + "/state").toPandas())
    stage = TableFunction(lambda df: df.select("line_id"))
    assert stage.transform(holdout).columns == ["line_id"]
    with pytest.raises(ValueError):
        stage.save(scratch_dir + "/unnamed")


def test_means_do_not_depend_on_the_order_of_lines(spark):
    values = [1e9 / 7, 0.1, -3.7, 1e-3, float("nan"), None, 1 / 3] * 50
    exact = math.fsum(v for v in values if v is not None and v == v) / 250
    for parts in (1, 3, 7):
        lines = spark.createDataFrame([(v, None) for v in sorted(values, key=lambda v: hash((v, parts)))], "fte double, total double")
        assert features.fit_means(lines.repartition(parts)) == {"fte": exact, "total": None}


def test_words_are_counted_without_a_shuffle(spark, capsys, monkeypatch):
    from ledgerline.operators.stages import FeatureRowsModel

    texts = [(1, "b a, B"), (2, None), (3, "unknown"), (4, "a word unknown")]
    lines = spark.createDataFrame([(i, t and t.replace("a", "aa").replace("b", "bb").replace("B", "BB")) for i, t in texts], "line_id long, text_1 string")
    lines = lines.selectExpr("*", "double(line_id) AS fte", "double(NULL) AS total")
    vocabulary = spark.createDataFrame([("aa", 0), ("bb", 1), ("word", 2)], "term string, term_id int")
    state = features.FeatureState({"fte": 1.0, "total": 5.0}, vocabulary, 3, ("text_1",))
    packed = FeatureRowsModel(state).transform(lines)
    packed.explain()
    assert "Exchange" not in capsys.readouterr().out
    found = {r["line_id"]: (r["positions"], r["values"]) for r in packed.collect()}
    assert found[1] == ([0, 1, 2, 3], [1.0, 5.0, 1.0, 2.0])
    assert found[2] == ([0, 1], [2.0, 5.0]) and found[3] == ([0, 1], [3.0, 5.0])
    monkeypatch.setattr(features, "BROADCAST_ROW_LIMIT", 2)
    assert {r["line_id"]: (r["positions"], r["values"]) for r in FeatureRowsModel(state).transform(lines).collect()} == found


def test_quality_reports_match_sql(spark):
    from ledgerline.operators import quality

    assert_same_rows(table_jobs.label_conflicts(spark, SF_MID), duck(SF_MID, quality.LABEL_CONFLICTS_SQL))
    assert_same_rows(
        table_jobs.vocabulary_coverage(spark, SF_MID), duck(SF_MID, quality.VOCABULARY_COVERAGE_SQL)
    )


def test_csv_round_trip_keeps_nan_and_missing_apart(spark, scratch_dir):
    rows = [(1, 1, 'a, "b" ', 0.1), (1, 2, 'a, "b" ', float("nan")), (1, 2, "é", None), (1, 1, "é", 1e-17)]
    predictions = spark.createDataFrame(rows, "run_id long, line_id long, class_name string, probability double")
    got = scoring.wide_csv_round_trip(predictions, scratch_dir + "/wide").collect()
    assert {tuple(map(str, r)) for r in got} == {tuple(map(str, r)) for r in rows}


def _uploads(spark, *bodies):
    """Made-up uploads, each received a day after the one before."""
    rows = [(i, 7, "train", "f.csv", b, i * 86400) for i, b in enumerate(bodies, 1)]
    df = spark.createDataFrame(rows, "upload_id long, district_id long, kind string, file_name string, body string, s long")
    return df.withColumn("received_at", F.timestamp_seconds("s")).withColumn("exported_at", F.timestamp_seconds("s"))


def test_file_cells_by_hand(spark):
    df = _uploads(spark, '\ufeff,Total,code\r\n1,"2.50",12D\r\n\r\n2,NA,7,surplus\r\n3')
    got = {tuple(r)[1:] for r in uploads.file_cells(df).collect()}
    assert got == {
        (1, 1, "", None, 1.0), (1, 2, "Total", None, 2.5), (1, 3, "code", "12D", None),
        (2, 1, "", None, 2.0), (2, 2, "Total", None, None), (2, 3, "code", "7", None),
        (3, 1, "", None, 3.0), (3, 2, "Total", None, None), (3, 3, "code", None, None),
    }


def test_budget_revisions_by_hand(spark):
    first = ",total,fte\n1,5,\n2,,\n3,1,"
    df = _uploads(spark, first, ",total,fte\n1,5.00,\n1,6,\n2,,\n3,x,", first)
    got = {(r["line_id"], r["upload_id"], r["old_total"], r["new_total"]) for r in uploads.budget_revisions(df).collect()}
    assert got == {(1, 2, 5.0, 6.0), (1, 3, 6.0, 5.0)}


def test_light_reads_are_not_dealt_anew(spark):
    from ledgerline.plans import label_jobs

    plan = label_jobs.filter_by_class(spark, SF_SMALL)._jdf.queryExecution().toString()
    assert "RoundRobin" not in plan
