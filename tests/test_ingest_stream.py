"""CSV upload ingest, quarantine and streaming, checked against a plain-Python reading."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

import plain_csv_reading as R
from conftest import DATA_ROOT, SF_MID
from ledgerline.operators import scoring
from ledgerline.sources import tables as T
from ledgerline.sources import uploads as U
from ledgerline.streaming import ingest as S
from ledgerline.streaming.score import run_holdout_scoring

ODD = os.path.join(DATA_ROOT, "odd")


def _same_lines(got_rows, expected):
    got = {r["line_id"]: r.asDict() for r in got_rows}
    assert set(got) == set(expected)
    for key, exp in expected.items():
        for col, value in exp.items():
            g = got[key][col]
            if isinstance(value, float):
                assert math.isclose(g, value, rel_tol=1e-12), (key, col, g, value)
            else:
                assert g == value, (key, col, g, value)


@pytest.mark.parametrize("data_dir", [SF_MID, ODD])
def test_ingest_matches_plain_python(spark, data_dir):
    up = T.budget_uploads(spark, data_dir)
    rows = [r.asDict() for r in up.collect()]
    assert sorted(tuple(r) for r in U.quarantine(up).collect()) == R.quarantine(rows)
    for kind in ("train", "holdout"):
        _same_lines(U.ingest(up, kind).collect(), R.ingest(rows, kind))


# Made-up upload bodies for the test: an awkward file with markers, doubled
# quotes, a quoted line break, CRLF, a byte-order mark, a blank line and
# rejected records.
AWKWARD = (
    "\ufeff,Object_Description,FTE,TOTAL\r\n"
    "7,NA,1.5,10\r\n"
    '8,"x ""q"", y",,"1,234.50"\r\n'
    "\r\n"
    '9,"l1\r\nl2",N/A,3\r\n'
    "L-10,a,1,2\r\n"
    "11,too,many,fields,here\r\n"
    "12,b,$12.00,4\r\n"
    '13,b,"1.5\n",4'
)


def test_awkward_upload(spark):
    up = spark.createDataFrame(
        [(1, 5, "holdout", "f.csv", None, None, AWKWARD)],
        "upload_id long, district_id long, kind string, file_name string, "
        "exported_at timestamp, received_at timestamp, body string",
    )
    checked = {
        r["record_no"]: r.asDict()
        for r in U.checked_records(up, ("object_description", "fte", "total")).collect()
    }
    assert [checked[i]["reason"] for i in range(1, 8)] == [
        None, "bad_number", None, "bad_key", "field_count", "bad_number", "bad_number"
    ]
    assert checked[1]["object_description"] is None and checked[1]["fte"] == 1.5
    assert checked[2]["object_description"] == 'x "q", y'
    assert checked[3]["object_description"] == "l1\r\nl2" and checked[3]["fte"] is None


def test_stream_ingest_survives_restart_and_late_files(spark):
    """Files arrive in several batches, out of received order, with a restart."""
    batch = U.ingest(T.budget_uploads(spark, SF_MID), "train")
    land = tempfile.mkdtemp(prefix="landing-")
    work = tempfile.mkdtemp(prefix="ingest-")
    up = T.budget_uploads(spark, SF_MID).withColumn("_g", F.pmod(F.col("upload_id"), F.lit(5)))
    # Later groups hold files received earlier, so arrival order is not received order.
    for g in (4, 3, 2, 1, 0):
        up.where(F.col("_g") == g).drop("_g").coalesce(1).write.parquet(f"{land}/part{g}.parquet")
        if g == 2:
            S.run_upload_ingest(spark, f"{land}/part*.parquet", work, "train", files_per_batch=1)
    streamed = S.run_upload_ingest(spark, f"{land}/part*.parquet", work, "train", files_per_batch=1)
    # A micro-batch replayed after a failure appends the same rows again.
    S.append_batch(up.where(F.col("_g") == 3).drop("_g"), 99, os.path.join(work, "table"),
                   os.path.join(work, "quarantine"))
    streamed = S.read_ingested(spark, os.path.join(work, "table"))
    cols = batch.columns
    assert batch.select(cols).exceptAll(streamed.select(cols)).count() == 0
    assert streamed.select(cols).exceptAll(batch.select(cols)).count() == 0
    quarantined = S.read_quarantine(spark, os.path.join(work, "quarantine"))
    expected_q = U.quarantine(T.budget_uploads(spark, SF_MID).where("kind = 'train'"))
    assert quarantined.exceptAll(expected_q).count() == 0 and expected_q.exceptAll(quarantined).count() == 0


def test_stream_scoring_equals_batch_scoring(spark):
    land = tempfile.mkdtemp(prefix="holdout-")
    work = tempfile.mkdtemp(prefix="score-")
    lines = T.holdout_lines(spark, SF_MID)
    weights = T.class_weights(spark, SF_MID)
    for g in range(3):
        lines.where(F.pmod(F.col("line_id"), F.lit(3)) == g).coalesce(1).write.parquet(f"{land}/p{g}.parquet")
        if g == 1:
            run_holdout_scoring(spark, f"{land}/p*.parquet", weights, work, files_per_batch=1)
    streamed = run_holdout_scoring(spark, f"{land}/p*.parquet", weights, work, files_per_batch=1)
    expected = scoring.predict_probabilities(lines, weights)
    assert streamed.count() == expected.count()
    # The table holds a line's probabilities side by side.
    assert spark.read.parquet(f"{work}/probabilities").count() == lines.count()
    # Sums may run in another order per micro-batch, so compare with a tolerance.
    joined = streamed.alias("s").join(expected.alias("e"), ["line_id", "class_name"])
    assert joined.count() == expected.count()
    worst = joined.select(F.max(F.abs(F.col("s.probability") - F.col("e.probability")))).first()[0]
    assert worst <= 1e-12


@pytest.mark.parametrize("data_dir", [SF_MID, ODD])
def test_upload_audit_matches_plain_python(spark, data_dir):
    up = T.budget_uploads(spark, data_dir)
    rows = sorted((r.asDict() for r in up.collect()), key=lambda r: (r["received_at"], r["upload_id"]))
    got = {r["upload_id"]: r.asDict() for r in U.upload_audit(up).collect()}
    assert len(got) == len(rows)
    seen = {}
    for r in rows:
        header, records = R.records(r["body"])
        rejected = sum(1 for u, *_rest in R.checked([r], ()) if _rest[3] is not None)
        g = got[r["upload_id"]]
        assert g["n_records"] == len(records) and g["n_rejected"] == rejected
        late = (r["received_at"] - r["exported_at"]).total_seconds() / 86400
        assert math.isclose(g["lateness_days"], late, rel_tol=1e-9, abs_tol=1e-9)
        assert g["resend_of"] == seen.get(r["body"])
        seen.setdefault(r["body"], r["upload_id"])


def test_ingest_job_writes_table_and_quarantine(spark, scratch_dir):
    from ledgerline.plans import ingest_jobs

    out = scratch_dir + "/ingest"
    table = ingest_jobs.ingest_training_uploads(spark, SF_MID, output_dir=out)
    up = T.budget_uploads(spark, SF_MID)
    expected = U.ingest(up, "train")
    assert table.exceptAll(expected).count() == 0 and expected.exceptAll(table).count() == 0
    quarantined = spark.read.parquet(out + "/quarantine")
    expected_q = U.quarantine(up.where("kind = 'train'"))
    assert quarantined.exceptAll(expected_q).count() == 0 and expected_q.exceptAll(quarantined).count() == 0
    with pytest.raises(Exception):
        ingest_jobs.ingest_training_uploads(spark, SF_MID, output_dir=out)
