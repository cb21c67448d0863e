"""Table profiles: shapes, per-column types and counts, and a preview."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from ledgerline import schema


def table_shape(named_tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, n_rows, n_columns) for each named table."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"),
            F.col("n_rows").cast("long"),
            F.lit(len(df.columns)).cast("int").alias("n_columns"),
        )
        for name, df in named_tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_profile(table: DataFrame) -> DataFrame:
    """(column_name, position, data_type, non_missing) for every column.

    One aggregation pass counts, per column, the values that are neither null
    nor NaN; empty strings count as present.
    """
    fields = table.schema.fields

    def present(f):
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (DoubleType, FloatType)):
            return F.count_if(c.isNotNull() & ~F.isnan(c))
        return F.count(c)

    counts = table.agg(*[present(f).alias(f"c{i}") for i, f in enumerate(fields)])
    rows = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(i + 1).alias("position"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"c{i}").cast("long").alias("non_missing"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return counts.select(F.explode(rows).alias("r")).select(
        "r.column_name", F.col("r.position").cast("int").alias("position"), "r.data_type", "r.non_missing"
    )


def head_rows(table: DataFrame, n: int = 5, key: str = schema.KEY) -> DataFrame:
    """The ``n`` rows with the smallest key, all columns unchanged (a top-n)."""
    return table.orderBy(key).limit(n)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the profiles above.

TABLE_SHAPE_SQL = """
SELECT 'budget_lines' AS table_name, CAST(count(*) AS BIGINT) AS n_rows,
       CAST((SELECT count(*) FROM (DESCRIBE budget_lines)) AS INTEGER) AS n_columns
FROM budget_lines
UNION ALL
SELECT 'holdout_lines', CAST(count(*) AS BIGINT),
       CAST((SELECT count(*) FROM (DESCRIBE holdout_lines)) AS INTEGER)
FROM holdout_lines
UNION ALL
SELECT 'budget_uploads', CAST(count(*) AS BIGINT),
       CAST((SELECT count(*) FROM (DESCRIBE budget_uploads)) AS INTEGER)
FROM budget_uploads
UNION ALL
SELECT 'predictions', CAST(count(*) AS BIGINT),
       CAST((SELECT count(*) FROM (DESCRIBE predictions)) AS INTEGER)
FROM predictions
"""

HEAD_ROWS_SQL = """
SELECT * FROM budget_lines ORDER BY line_id LIMIT 5
"""


def _column_profile_sql() -> str:
    parts = []
    for i, name in enumerate(schema.BUDGET_LINE_COLUMNS):
        if name in schema.NUMERIC_COLUMNS:
            kind, cnt = "double", f"count(*) FILTER (WHERE {name} IS NOT NULL AND NOT isnan({name}))"
        elif name in (schema.KEY, schema.DISTRICT):
            kind, cnt = "bigint", f'count("{name}")'
        else:
            kind, cnt = "string", f'count("{name}")'
        parts.append(
            f"SELECT '{name}' AS column_name, {i + 1} AS position, '{kind}' AS data_type, "
            f"CAST({cnt} AS BIGINT) AS non_missing FROM budget_lines"
        )
    return "\nUNION ALL\n".join(parts)


COLUMN_PROFILE_SQL = _column_profile_sql()
