"""A plain-Python reading of upload bodies, used only to check the Spark parser.

It follows the same rules with the standard ``csv`` module, one file at a
time on the test machine.
"""

from __future__ import annotations

import csv
import io
import re

from ledgerline import schema
from ledgerline.sources.uploads import HOLDOUT_COLUMNS, MISSING_MARKERS, TRAIN_COLUMNS


def records(body: str):
    text = body[1:] if body.startswith("\ufeff") else body
    rows = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
    return rows[0], rows[1:]


def value(row, header, name):
    try:
        i = header.index(name)
    except ValueError:
        return None
    v = row[i] if i < len(row) else None
    return None if v is None or v in MISSING_MARKERS else v


def checked(uploads, columns):
    """Yield (upload_id, district_id, received_at, record_no, reason, key, values)."""
    for up in uploads:
        raw_header, rows = records(up["body"])
        header = [h.strip().lower() for h in raw_header]
        for no, row in enumerate(rows, start=1):
            key = value(row, header, "")
            fte, total = value(row, header, "fte"), value(row, header, "total")
            if len(row) != len(header):
                reason = "field_count"
            elif key is None or not re.fullmatch(r"[+-]?[0-9]+", key) or not -(2**63) <= int(key) < 2**63:
                reason = "bad_key"
            elif any(v is not None and not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", v) for v in (fte, total)):
                reason = "bad_number"
            else:
                reason = None
            vals = {}
            if reason is None:
                for c in columns:
                    v = value(row, header, c)
                    vals[c] = float(v) if (c in schema.NUMERIC_COLUMNS and v is not None) else v
            yield up["upload_id"], up["district_id"], up["received_at"], no, reason, (
                int(key) if reason is None else None
            ), vals


def quarantine(uploads):
    return sorted(
        (u, no, reason)
        for u, _, _, no, reason, _, _ in checked(uploads, TRAIN_COLUMNS)
        if reason is not None
    )


def ingest(uploads, kind):
    columns = TRAIN_COLUMNS if kind == "train" else HOLDOUT_COLUMNS
    best = {}
    for u, district, received, no, reason, key, vals in checked(
        [x for x in uploads if x["kind"] == kind], columns
    ):
        if reason is not None:
            continue
        rank = (received, u, no)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, {schema.KEY: key, **vals, schema.DISTRICT: district,
                                "upload_id": u, "received_at": received})
    return {k: v[1] for k, v in best.items()}
