"""Compare every feature column's distribution between two tables of budget lines.

A model keeps its worth only while new lines look like those it was fitted on.
Numbers are compared by the largest distance between their cumulative shares,
texts by how far the shares of their words differ; both lie between 0 and 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline import schema
from ledgerline.functions.numeric import missing_as_null
from ledgerline.functions.text import tokens


def present_values(
    lines: DataFrame,
    numeric_columns: Sequence[str] = schema.NUMERIC_COLUMNS,
    text_columns: Sequence[str] = schema.TEXT_COLUMNS,
) -> dict[str, tuple[float | None, int]]:
    """Per column: the share of lines without a number, or without a word, and all values present.

    Of text columns every word is a value.  One row comes to Spark's driver.
    """
    sizes = {c: missing_as_null(F.col(c)).isNotNull().cast("int") for c in numeric_columns}
    sizes |= {c: F.size(tokens(F.col(c))) for c in text_columns}
    counted = lines.select(*(size.alias(c) for c, size in sizes.items()))
    cells = [
        F.struct(F.try_divide(F.count_if(F.col(c) == 0), F.count("*")).alias("missing"), F.coalesce(F.sum(c), F.lit(0)).alias("n")).alias(c)
        for c in sizes
    ]
    return {c: tuple(cell) for c, cell in counted.agg(*cells).first().asDict().items()}


def _counted(cells: DataFrame, others: DataFrame, value: str) -> DataFrame:
    """(column_name, value, a, b): how often each value stands in ``cells`` and in ``others``."""
    both = cells.withColumns({"a": F.lit(1), "b": F.lit(0)}).unionByName(others.withColumns({"a": F.lit(0), "b": F.lit(1)}))
    return both.groupBy("column_name", value).agg(F.sum("a").alias("a"), F.sum("b").alias("b"))


def number_drift(lines: DataFrame, others: DataFrame, columns: Sequence[str] = schema.NUMERIC_COLUMNS) -> DataFrame:
    """(column_name, drift): the largest distance between the two cumulative shares of each column.

    The values are sorted into ranges; each range adds up its own values and starts
    from the sum of the ranges before it, so no task sorts a whole column.
    """

    def cells(table):
        pairs = [F.struct(F.lit(c).alias("column_name"), missing_as_null(F.col(c)).alias("value")) for c in columns]
        return table.select(F.inline(F.array(*pairs))).filter("value is not null")

    ranges = _counted(cells(lines), cells(others), "value").repartitionByRange("column_name", "value")
    ranges = ranges.withColumn("range", F.spark_partition_id()).checkpoint()
    column = Window.partitionBy("column_name")
    before = column.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranges.groupBy("column_name", "range").agg(F.sum("a").alias("sum_a"), F.sum("b").alias("sum_b"))
    starts = sums.select(
        "column_name",
        "range",
        *(F.coalesce(F.sum(f"sum_{t}").over(before), F.lit(0)).alias(f"before_{t}") for t in "ab"),
        *(F.sum(f"sum_{t}").over(column).alias(f"all_{t}") for t in "ab"),
    )
    upward = Window.partitionBy("column_name", "range").orderBy("value")

    def share(t):
        return F.try_divide(F.col(f"before_{t}") + F.sum(t).over(upward), F.col(f"all_{t}"))

    # One row per range and column, so the starts are always small.
    apart = ranges.join(F.broadcast(starts), ["column_name", "range"]).select("column_name", F.abs(share("a") - share("b")).alias("apart"))
    return apart.groupBy("column_name").agg(F.max("apart").alias("drift"))


def word_drift(
    lines: DataFrame, others: DataFrame, n_words: dict[str, tuple[int, int]], columns: Sequence[str] = schema.TEXT_COLUMNS
) -> DataFrame:
    """(column_name, drift): half the sum of the differences between the two shares of each word.

    ``n_words`` holds the number of words of each column, in both tables.
    """

    def cells(table, which):
        pairs = [
            F.struct(F.lit(c).alias("column_name"), F.lit(float(n_words[c][which])).alias("of"), tokens(F.col(c)).alias("words"))
            for c in columns
        ]
        return table.select(F.inline(F.array(*pairs))).select("column_name", "of", F.explode("words").alias("word"))

    both = cells(lines, 0).withColumn("sign", F.lit(1)).unionByName(cells(others, 1).withColumn("sign", F.lit(-1)))
    # Whole numbers are counted first, so the shares don't depend on the order of the rows.
    counts = both.groupBy("column_name", "word", "sign", "of").count()
    apart = counts.groupBy("column_name", "word").agg(F.abs(F.sum(F.col("sign") * F.col("count") / F.col("of"))).alias("apart"))
    return apart.groupBy("column_name").agg((F.sum("apart") / 2).alias("drift"))


def feature_drift(train: DataFrame, holdout: DataFrame) -> DataFrame:
    """(column_name, missing_train, missing_holdout, drift) for every number and text column.

    ``drift`` is null where a table has no value at all.
    """
    old, new = present_values(train), present_values(holdout)
    rows = [(c, old[c][0], new[c][0], bool(old[c][1] and new[c][1])) for c in old]
    columns = train.sparkSession.createDataFrame(
        rows, "column_name string, missing_train double, missing_holdout double, comparable boolean"
    )
    words = word_drift(train, holdout, {c: (old[c][1], new[c][1]) for c in old})
    drift = number_drift(train, holdout).unionByName(words)
    return columns.join(drift, "column_name", "left").select(
        "column_name", "missing_train", "missing_holdout", F.when(F.col("comparable"), F.col("drift")).alias("drift")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).


def _words_sql(table: str, column: str) -> str:
    return rf"(SELECT unnest(regexp_extract_all(lower({column}), '([\p{{L}}\p{{N}}_]{{2,}})', 1)) AS v FROM {table})"


def _numbers_sql(table: str, column: str) -> str:
    return f"(SELECT {column} AS v FROM {table} WHERE {column} IS NOT NULL AND NOT isnan({column}))"


def _text_row_sql(column: str) -> str:
    def missing(table):
        has_word = rf"regexp_matches(lower(coalesce({column}, '')), '[\p{{L}}\p{{N}}_]{{2,}}')"
        return f"(SELECT avg(CASE WHEN {has_word} THEN 0.0 ELSE 1.0 END) FROM {table})"

    shares = [f"(SELECT v, count(*) / sum(count(*)) OVER () AS s FROM {_words_sql(t, column)} GROUP BY v)" for t in ("budget_lines", "holdout_lines")]
    return f"""
SELECT '{column}' AS column_name, {missing("budget_lines")} AS missing_train, {missing("holdout_lines")} AS missing_holdout,
       CASE WHEN count(a.s) > 0 AND count(b.s) > 0 THEN sum(abs(coalesce(a.s, 0) - coalesce(b.s, 0))) / 2 END AS drift
FROM {shares[0]} a FULL JOIN {shares[1]} b ON a.v = b.v"""


def _number_row_sql(column: str) -> str:
    def missing(table):
        return f"(SELECT avg(CASE WHEN {column} IS NULL OR isnan({column}) THEN 1.0 ELSE 0.0 END) FROM {table})"

    train, holdout = _numbers_sql("budget_lines", column), _numbers_sql("holdout_lines", column)
    return f"""
SELECT '{column}' AS column_name, {missing("budget_lines")} AS missing_train, {missing("holdout_lines")} AS missing_holdout,
       max(abs(a / (SELECT count(*) FROM {train}) - b / (SELECT count(*) FROM {holdout}))) AS drift
FROM (
    SELECT sum(a) OVER (ORDER BY v) AS a, sum(b) OVER (ORDER BY v) AS b
    FROM (SELECT v, 1 AS a, 0 AS b FROM {train} UNION ALL SELECT v, 0, 1 FROM {holdout})
)"""


FEATURE_DRIFT_SQL = "\nUNION ALL\n".join([*map(_number_row_sql, schema.NUMERIC_COLUMNS), *map(_text_row_sql, schema.TEXT_COLUMNS)])
