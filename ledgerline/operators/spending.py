"""Give every line all nine labels, and add up dollars per district and label value."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline import schema
from ledgerline.functions.labels import CATALOG_LIMIT, clean_label
from ledgerline.functions.numeric import missing_as_null
from ledgerline.operators.labels import CLEAN_LINE_CLASSES_SQL
from ledgerline.operators.scoring import sentinel_scores
from ledgerline.operators.vocabulary import COMBINED_TEXT_SQL_EXPR, WORDS_PATTERN_SQL


@dataclass(frozen=True)
class GroupValue:
    """One allowed value of a label group, with the class that scores it."""

    class_id: int
    class_name: str
    value: str


def group_values(catalog_df: DataFrame) -> dict[str, list[GroupValue]]:
    """The catalog's values by label group, in ``class_id`` order (size-checked)."""
    columns = ("class_id", "class_name", "label_value", "label_group")
    rows = catalog_df.select(*columns).distinct().limit(CATALOG_LIMIT + 1).collect()
    if len(rows) > CATALOG_LIMIT:
        raise ValueError(f"label catalog holds more than {CATALOG_LIMIT} values")
    values: dict[str, list[GroupValue]] = {g: [] for g in schema.LABEL_COLUMNS}
    for *value, group in sorted(map(tuple, rows)):
        values[group].append(GroupValue(*value))
    return values


def _likeliest(values: list[GroupValue], names: list[str]) -> Column:
    """The value whose class has the highest of ``scores``; ties go to the smaller ``class_id``."""
    place = {name: i for i, name in enumerate(names)}
    scored = [
        F.struct(
            (F.get("scores", F.lit(place[v.class_name])) if v.class_name in place else F.lit(0.0)).alias("score"),
            F.lit(-v.class_id).alias("order"),
            F.lit(v.value).alias("value"),
        )
        for v in values
    ]
    return F.array_max(F.array(*scored))["value"] if scored else F.lit(None).cast("string")


def assign_labels(lines: DataFrame, catalog_df: DataFrame, weights: DataFrame) -> DataFrame:
    """``lines`` with all nine labels in catalog spelling, and ``predicted``, the groups a model filled.

    A line keeps each own label that the catalog allows.  Any other, also one
    whose column ``lines`` lacks, becomes the group's value with the highest score
    under ``weights`` (class_name, feature, weight); a class without weights
    scores 0.  Lines with nine allowed labels are never scored.
    """
    values = group_values(catalog_df)
    own = {
        g: clean_label(F.col(g), [v.value for v in vs]) if g in lines.columns else F.lit(None).cast("string")
        for g, vs in values.items()
    }
    cleaned = lines.withColumns(own)
    missing = F.filter(F.array(*(F.when(F.col(g).isNull(), g) for g in values)), lambda g: g.isNotNull())
    complete = cleaned.filter(F.size(missing) == 0).withColumn("predicted", missing)
    scored, names = sentinel_scores(cleaned.filter(F.size(missing) > 0), weights, keep=cleaned.columns)
    filled = scored.withColumn("predicted", missing).withColumns(
        {g: F.coalesce(F.col(g), _likeliest(vs, names)) for g, vs in values.items()}
    )
    filled = filled.drop("scores")
    return complete.unionByName(filled) if set(values) & set(lines.columns) else filled


def district_spending(labelled: DataFrame) -> DataFrame:
    """Lines and dollars per district, label group and value, from ``assign_labels``.

    A missing amount counts as 0.
    """
    amount = F.coalesce(missing_as_null(F.col("total")), F.lit(0.0)).alias("amount")
    cells = [
        F.struct(F.lit(g).alias("label_group"), F.col(g).alias("label_value"), F.array_contains("predicted", g).alias("predicted"))
        for g in schema.LABEL_COLUMNS
    ]
    return (
        labelled.select(schema.DISTRICT, amount, F.inline(F.array(*cells)))
        .groupBy(schema.DISTRICT, "label_group", "label_value")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if("predicted").alias("n_predicted"),
            F.round(F.sum("amount"), 2).alias("amount"),
        )
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), with model 12.

_LINE_COLUMNS = ", ".join((schema.KEY, schema.DISTRICT, *schema.NUMERIC_COLUMNS, *schema.TEXT_COLUMNS))

DISTRICT_SPENDING_SQL = CLEAN_LINE_CLASSES_SQL + f""",
w AS (SELECT DISTINCT class_name, feature, weight FROM class_weights WHERE model_id = 12),
every_line AS (SELECT {_LINE_COLUMNS} FROM budget_lines UNION ALL SELECT {_LINE_COLUMNS} FROM holdout_lines),
h AS (
    SELECT line_id, district_id,
           coalesce(CASE WHEN isnan(total) THEN NULL ELSE total END, 0) AS amount,
           coalesce(CASE WHEN isnan(fte) THEN NULL ELSE fte END, -1000.0) AS fte,
           coalesce(CASE WHEN isnan(total) THEN NULL ELSE total END, -1000.0) AS total,
           regexp_extract_all(lower({COMBINED_TEXT_SQL_EXPR}), {WORDS_PATTERN_SQL}, 1) AS toks
    FROM every_line
),
own AS (
    SELECT line_id, label_group, label_value FROM line_classes
),
open_groups AS (
    SELECT h.line_id, g.label_group
    FROM h CROSS JOIN (SELECT DISTINCT label_group FROM label_catalog) g
    ANTI JOIN own ON own.line_id = h.line_id AND own.label_group = g.label_group
),
numbers AS (
    SELECT class_name, sum(weight) FILTER (WHERE feature = '(intercept)') AS w0,
           sum(weight) FILTER (WHERE feature = 'fte') AS w_fte, sum(weight) FILTER (WHERE feature = 'total') AS w_total
    FROM w GROUP BY class_name
),
words AS (
    SELECT t.line_id, w.class_name, sum(w.weight) AS s
    FROM (SELECT line_id, unnest(toks) AS term FROM h WHERE line_id IN (SELECT line_id FROM open_groups)) t
    JOIN w ON w.feature = t.term AND w.feature NOT IN ('(intercept)', 'fte', 'total')
    GROUP BY t.line_id, w.class_name
),
ranked AS (
    SELECT o.line_id, o.label_group, c.label_value,
           row_number() OVER (
               PARTITION BY o.line_id, o.label_group
               ORDER BY coalesce(n.w0, 0) + coalesce(n.w_fte, 0) * h.fte + coalesce(n.w_total, 0) * h.total
                        + coalesce(s.s, 0) DESC, c.class_id
           ) AS place
    FROM open_groups o JOIN h USING (line_id) JOIN label_catalog c USING (label_group)
    LEFT JOIN numbers n ON n.class_name = c.class_name
    LEFT JOIN words s ON s.line_id = o.line_id AND s.class_name = c.class_name
),
valued AS (
    SELECT *, 0 AS predicted FROM own
    UNION ALL SELECT line_id, label_group, label_value, 1 FROM ranked WHERE place = 1
)
SELECT district_id, label_group, label_value, count(*) AS n_lines,
       CAST(sum(predicted) AS BIGINT) AS n_predicted, round(sum(amount), 2) AS amount
FROM valued JOIN h USING (line_id)
GROUP BY ALL
"""
