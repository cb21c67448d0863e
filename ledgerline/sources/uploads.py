"""Parsing district CSV uploads into typed budget lines, on the JVM.

An upload row holds a whole CSV file in ``body``.  Parsing is two regular
expression passes with Spark's ``regexp_extract_all`` - the body into
records, each record into fields - so no Python runs per row and each file
is parsed by the task that reads it:

* a leading byte-order mark is dropped; records end at LF or CRLF outside
  quotes; blank lines are skipped; quoted fields use doubled quotes and may
  hold commas and line breaks;
* the header's empty first field names the line key; other names match the
  target columns ignoring case, in any order;
* the fields '', NA, N/A, n/a, nan, NaN, NULL, #N/A and None are missing;
  any other text is kept exactly;
* a record is rejected when its field count differs from the header's
  (``field_count``), its key is missing or not an integer (``bad_key``), or a
  present fte or total is not a plain decimal (``bad_number``), in that order.

Of the valid records for one line key, the one from the upload received
last wins, ties going to the larger upload_id and then to the later record
in the file.  The winner is picked with ``max_by`` on that ordering: one
partially aggregated pass, with no sort of whole partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline import schema
from ledgerline.sources.csv_files import DEFAULT_MISSING_MARKERS

# One CSV field: quoted (doubled quotes inside), unquoted (no comma or line
# break, not starting with a quote), or empty.  Possessive quantifiers keep no
# way back, so a record with thousands of quotes or commas needs no deep stack.
FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^,"\r\n][^,\r\n]*+|)'
# One record: fields separated by commas, up to a line break outside quotes.
RECORD_PATTERN = FIELD_PATTERN + r"(?:," + FIELD_PATTERN + r")*+"
# A field with its leading comma; the record gets a comma prepended so that
# every match is non-empty.
COMMA_FIELD_PATTERN = r"," + "(" + FIELD_PATTERN + ")"

# Field values that mean "missing".
MISSING_MARKERS = ("", "NA", "N/A", "n/a", "nan", "NaN", "NULL", "#N/A", "None")

# ``\z`` is the very end; ``$`` would also match before a final line break.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

TRAIN_COLUMNS: tuple[str, ...] = tuple(c for c in schema.BUDGET_LINE_COLUMNS if c not in (schema.KEY, schema.DISTRICT))
HOLDOUT_COLUMNS: tuple[str, ...] = tuple(c for c in TRAIN_COLUMNS if c not in schema.LABEL_COLUMNS)


def _fields(record: Column) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(COMMA_FIELD_PATTERN), F.lit(1))


def _records(body: Column) -> Column:
    text = F.regexp_replace(body, F.lit("^\ufeff"), F.lit(""))
    return F.filter(F.regexp_extract_all(text, F.lit(RECORD_PATTERN), F.lit(0)), lambda r: r != F.lit(""))


def _unquote(value: Column) -> Column:
    inner = F.substring(value, F.lit(2), F.length(value) - F.lit(2))
    return F.when(value.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(value)


def _missing_as_null(value: Column) -> Column:
    return F.when(value.isin(list(MISSING_MARKERS)), F.lit(None).cast("string")).otherwise(value)


def upload_records(uploads: DataFrame, columns: Sequence[str] = TRAIN_COLUMNS) -> DataFrame:
    """One row per CSV record of every upload, with its raw fields and header layout.

    Columns: upload metadata, ``record_no`` (1-based among the file's
    records), ``fields`` (raw, still quoted), ``n_header`` and ``pos_<col>``,
    the 1-based field position of each target column (0 when absent) and of
    the key (``pos__key``).
    """
    records = _records(F.col("body"))
    with_records = uploads.select(
        "upload_id", "district_id", "kind", "file_name", "exported_at", "received_at",
        records.alias("_records"),
    ).where(F.size("_records") > 1)
    header = F.transform(_fields(F.col("_records")[0]), lambda h: F.lower(F.trim(_unquote(h))))
    laid_out = with_records.select(
        "*",
        F.size(header).alias("n_header"),
        F.array_position(header, F.lit("")).cast("int").alias("pos__key"),
        *[F.array_position(header, F.lit(c)).cast("int").alias(f"pos_{c}") for c in columns],
    )
    meta = [c for c in laid_out.columns if c != "_records"]
    exploded = laid_out.select(
        *meta,
        F.posexplode(F.slice(F.col("_records"), 2, F.size("_records") - 1)).alias("_pos", "_record"),
    )
    return exploded.select(
        *meta,
        (F.col("_pos") + 1).cast("int").alias("record_no"),
        _fields(F.col("_record")).alias("fields"),
    )


def _value(position: str) -> Column:
    return F.when(F.col(position) > 0, F.try_element_at(F.col("values"), F.col(position)))


def checked_records(uploads: DataFrame, columns: Sequence[str] = TRAIN_COLUMNS) -> DataFrame:
    """Records with typed values and a ``reason`` (null when the record is valid)."""
    # Decode every field once (unquote, then missing markers to null); the
    # columns below only index into the decoded array.
    recs = upload_records(uploads, columns).withColumn(
        "values", F.transform("fields", lambda f: _missing_as_null(_unquote(f)))
    )
    key = _value("pos__key")
    fte = _value("pos_fte") if "fte" in columns else F.lit(None).cast("string")
    total = _value("pos_total") if "total" in columns else F.lit(None).cast("string")

    def bad_number(v: Column) -> Column:
        return v.isNotNull() & ~v.rlike(DECIMAL_PATTERN)

    reason = (
        F.when(F.size("fields") != F.col("n_header"), F.lit("field_count"))
        .when(key.isNull() | ~key.rlike(INTEGER_PATTERN) | key.try_cast("bigint").isNull(), F.lit("bad_key"))
        .when(bad_number(fte) | bad_number(total), F.lit("bad_number"))
    )
    values = []
    for c in columns:
        v = _value(f"pos_{c}")
        values.append((v.try_cast("double") if c in schema.NUMERIC_COLUMNS else v).alias(c))
    return recs.select(
        "upload_id",
        "district_id",
        "kind",
        "received_at",
        "record_no",
        reason.alias("reason"),
        key.try_cast("bigint").alias(schema.KEY),
        *values,
    )


def quarantine(uploads: DataFrame) -> DataFrame:
    """(upload_id, record_no, reason) for every rejected record of every upload."""
    return checked_records(uploads, TRAIN_COLUMNS).where(F.col("reason").isNotNull()).select(
        "upload_id", "record_no", "reason"
    )


def latest_valid(checked: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per line key: the valid record that wins by (received_at, upload_id, record_no)."""
    out_cols = [*columns, schema.DISTRICT, "upload_id", "received_at"]
    valid = checked.where(F.col("reason").isNull())
    winner = valid.groupBy(schema.KEY).agg(
        F.max_by(
            F.struct(*[F.col(c) for c in out_cols]),
            F.struct("received_at", "upload_id", "record_no"),
        ).alias("w")
    )
    return winner.select(schema.KEY, *[F.col(f"w.{c}").alias(c) for c in out_cols])


def kind_columns(kind: str) -> tuple[str, ...]:
    """Target columns of uploads of ``kind``: labels only in 'train' files."""
    return TRAIN_COLUMNS if kind == "train" else HOLDOUT_COLUMNS


def ingest_checked(checked: DataFrame, kind: str) -> DataFrame:
    """Typed lines from already checked records: the latest valid version per key."""
    columns = kind_columns(kind)
    table = latest_valid(checked, columns)
    return table.select(schema.KEY, *columns, schema.DISTRICT, "upload_id", "received_at")


def ingest(uploads: DataFrame, kind: str) -> DataFrame:
    """Typed lines of uploads of ``kind`` ('train' or 'holdout'), latest valid version per key."""
    chosen = uploads.where(F.col("kind") == F.lit(kind))
    return ingest_checked(checked_records(chosen, kind_columns(kind)), kind)


def upload_audit(uploads: DataFrame) -> DataFrame:
    """One row per upload: record and reject counts, lateness, and what it resends.

    ``resend_of`` is the earliest-received upload (smallest upload_id on ties)
    with an identical body received before this one, or null.  Bodies are
    compared by a 64-bit hash first and by content within a hash group, so a
    group of copies costs one partially aggregated pass, never pairs.
    """
    meta = uploads.select(
        "upload_id", "district_id", "kind", "exported_at", "received_at",
        F.xxhash64("body").alias("_h"), F.md5("body").alias("_md5"),
    )
    counts = (
        checked_records(uploads, TRAIN_COLUMNS)
        .groupBy("upload_id")
        .agg(
            F.count(F.lit(1)).cast("long").alias("n_records"),
            F.count_if(F.col("reason").isNotNull()).cast("long").alias("n_rejected"),
        )
    )
    first = meta.groupBy("_h", "_md5").agg(
        F.min_by(F.struct("upload_id", "received_at"), F.struct("received_at", "upload_id")).alias("_first")
    )
    audited = (
        meta.join(first, ["_h", "_md5"])
        .join(counts, "upload_id", "left")
        .select(
            "upload_id",
            "district_id",
            "kind",
            F.coalesce("n_records", F.lit(0)).cast("long").alias("n_records"),
            F.coalesce("n_rejected", F.lit(0)).cast("long").alias("n_rejected"),
            (
                (F.unix_micros("received_at") - F.unix_micros("exported_at")).cast("double") / F.lit(86_400e6)
            ).alias("lateness_days"),
            F.when(F.col("_first.upload_id") != F.col("upload_id"), F.col("_first.upload_id")).alias(
                "resend_of"
            ),
        )
    )
    return audited


def file_cells(uploads: DataFrame) -> DataFrame:
    """Every cell of every file, under its column's name as written.

    A column is a number column of its file if all its present values are plain
    decimal numbers; its cells have a ``number_value``, others a ``text_value``.
    Cells that a short record lacks are missing, surplus ones are left out.
    ``record_no`` and ``position`` count from 1, without the header.
    """

    def value(field: Column) -> Column:
        text = _unquote(field)
        return F.when(~text.isin(list(DEFAULT_MISSING_MARKERS)), text)

    rows = uploads.select("upload_id", _records(F.col("body")).alias("r")).where(F.size("r") > 1)
    rows = rows.select(
        "upload_id",
        F.transform(_fields(F.col("r")[0]), _unquote).alias("header"),
        F.transform(F.slice("r", 2, F.size("r") - 1), lambda r: F.transform(_fields(r), value)).alias("values"),
    )

    def is_number(name: Column, i: Column) -> Column:
        cells = F.filter(F.transform("values", lambda v: F.get(v, i)), lambda v: v.isNotNull())
        return (F.size(cells) > 0) & F.forall(cells, lambda v: v.rlike(DECIMAL_PATTERN))

    typed = rows.withColumn("numeric", F.transform("header", is_number))
    records = typed.select("upload_id", "header", "numeric", F.posexplode("values").alias("r", "v"))
    cells = records.select("upload_id", "r", "v", "numeric", F.posexplode("header").alias("i", "column_name"))
    text, numeric = F.get("v", F.col("i")), F.get("numeric", F.col("i"))
    return cells.select(
        "upload_id",
        (F.col("r") + 1).alias("record_no"),
        (F.col("i") + 1).alias("position"),
        "column_name",
        F.when(~numeric, text).alias("text_value"),
        F.when(numeric, text.try_cast("double")).alias("number_value"),
    )


def files_with_columns(uploads: DataFrame, records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(upload_id, body): every file with ``columns`` of ``records`` added after its own.

    ``records`` holds (upload_id, record_no) and text columns; a missing value
    becomes an empty field.  All fields stay as they were sent, but blank lines
    and the byte-order mark go.  Short records are filled up with empty fields
    first, so that the added ones stand under their names.
    """

    def written(value: Column) -> Column:
        quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.coalesce(F.when(value.rlike('[",\\r\\n]'), quoted).otherwise(value), F.lit(""))

    tail = F.concat_ws(",", *(written(F.col(c)) for c in columns))
    tails = records.groupBy("upload_id").agg(
        F.map_from_entries(F.collect_list(F.struct("record_no", tail.alias("tail")))).alias("tails")
    )
    files = uploads.select("upload_id", _records(F.col("body")).alias("r")).join(tails, "upload_id", "left")
    head = F.get("r", F.lit(0))

    def row(record: Column, i: Column) -> Column:
        lacking = F.repeat(F.lit(","), F.greatest(F.size(_fields(head)) - F.size(_fields(record)), F.lit(0)))
        return F.concat_ws(",", F.concat(record, lacking), F.when(i == 0, ",".join(columns)).otherwise(F.try_element_at("tails", i)))

    return files.filter(F.size("r") > 0).select("upload_id", F.array_join(F.transform("r", row), "\n").alias("body"))


def budget_revisions(uploads: DataFrame) -> DataFrame:
    """Every change of a line's total from one upload to the next that holds the line.

    Of a line's valid records in one upload the last counts.  Uploads follow each
    other by (received_at, upload_id); training and holdout files are kept apart.
    """
    valid = checked_records(uploads, schema.NUMERIC_COLUMNS).where(F.col("reason").isNull())
    version = ["kind", schema.KEY, "received_at", "upload_id"]
    versions = valid.groupBy(*version).agg(F.max_by(F.struct("total"), "record_no").alias("new"))
    order = Window.partitionBy("kind", schema.KEY).orderBy("received_at", "upload_id")
    follows = versions.withColumn("old", F.lag("new").over(order)).where(F.col("old").isNotNull())
    return follows.where(~F.col("old.total").eqNullSafe(F.col("new.total"))).select(
        schema.KEY, "kind", "upload_id", "received_at", F.col("old.total").alias("old_total"), F.col("new.total").alias("new_total")
    )
