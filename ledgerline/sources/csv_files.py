"""CSV files in and out.

``csv_scan`` reads CSV files with a header the way the analysts' tools do:
every field is read as text (doubled quotes, quoted commas and, optionally,
quoted line breaks), the common missing-value markers become null, and
column types are inferred with one aggregation that tries each column as a
whole number and as a decimal.  ``multi_line`` is optional because it stops
Spark from splitting a file between tasks.  ``csv_sink`` writes a table as a
folder of CSV parts with a header.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Text that means "missing" in CSV files by default.
DEFAULT_MISSING_MARKERS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _clean_name(name: str) -> str:
    return name.lstrip("\ufeff")


def csv_scan(
    spark: SparkSession,
    path: str | Sequence[str],
    missing_markers: Sequence[str] = DEFAULT_MISSING_MARKERS,
    multi_line: bool = False,
    infer_types: bool = True,
) -> DataFrame:
    """Read CSV files with a header; markers become null; number columns typed.

    Set ``multi_line`` for files whose quoted fields hold line breaks; each such
    file is read by one task.
    """
    raw = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("inferSchema", False)
        .csv(path)
    )
    raw = raw.toDF(*[_clean_name(c) for c in raw.columns])
    markers = list(missing_markers)
    text = raw.select(
        *[F.when(F.col(f"`{c}`").isin(markers), F.lit(None).cast("string")).otherwise(F.col(f"`{c}`")).alias(c)
          for c in raw.columns]
    )
    if not infer_types:
        return text
    return text.select(*[F.col(f"`{c}`").cast(t).alias(c) if t != "string" else F.col(f"`{c}`")
                         for c, t in infer_column_types(text).items()])


def infer_column_types(text: DataFrame) -> dict[str, str]:
    """'bigint', 'double' or 'string' per column, from one aggregation pass.

    A column is a number when every present value is a plain decimal number, so
    codes such as ``12D`` stay text; a column with no present values stays text.
    """
    aggs = []
    for i, c in enumerate(text.columns):
        col = F.col(f"`{c}`")
        aggs += [
            F.count(col).alias(f"n{i}"),
            F.count_if(col.isNotNull() & (~col.rlike(WHOLE_NUMBER) | col.try_cast("bigint").isNull())).alias(f"l{i}"),
            F.count_if(~col.rlike(DECIMAL_NUMBER)).alias(f"d{i}"),
        ]
    row = text.agg(*aggs).first()
    out = {}
    for i, c in enumerate(text.columns):
        if row[f"n{i}"] == 0:
            out[c] = "string"
        elif row[f"l{i}"] == 0:
            out[c] = "bigint"
        elif row[f"d{i}"] == 0:
            out[c] = "double"
        else:
            out[c] = "string"
    return out


def csv_scan_keyed(
    spark: SparkSession,
    path: str | Sequence[str],
    key: str = "line_id",
    **options,
) -> DataFrame:
    """Read CSV files whose first column is the row key, not a feature."""
    df = csv_scan(spark, path, **options)
    first = df.columns[0]
    return df.withColumnRenamed(first, key)


def csv_sink(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as CSV parts with a header; white space around texts is kept.

    Quotes are doubled inside quoted fields.
    """
    df.write.mode(mode).options(
        header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    ).csv(path)
