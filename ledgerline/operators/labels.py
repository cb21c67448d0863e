"""Label operators: the class list, indicator rows, supports and label quality.

A class is a (label group, catalog value) pair named ``group_value``.  The
class list holds the classes that at least one training line carries, groups
in label order and values in code-point order; every model stores it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline import schema
from ledgerline.functions.labels import Catalog, class_array, clean_label, fold, load_catalog


def with_classes(
    lines: DataFrame,
    catalog: Catalog,
    groups: Sequence[str] = schema.LABEL_COLUMNS,
    key: str = schema.KEY,
) -> DataFrame:
    """(key, classes): the sorted class names each line carries."""
    return lines.select(key, class_array(catalog, groups).alias("classes"))


def class_counts(labelled: DataFrame) -> DataFrame:
    """(class_name, n_lines) for every class carried at least once.

    ``labelled`` has a ``classes`` array column.  The count is partially
    aggregated on each partition before the shuffle, so a class that a third
    of all lines carry costs no more than a rare one.
    """
    return (
        labelled.select(F.explode("classes").alias("class_name"))
        .groupBy("class_name")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )


def fit_class_list(
    lines: DataFrame,
    catalog: Catalog,
    groups: Sequence[str] = schema.LABEL_COLUMNS,
    key: str = schema.KEY,
) -> list[tuple[str, str, str, int]]:
    """Ordered classes present in ``lines`` with their supports.

    Returns (class_name, group, value, n_lines) in class-list order.  The
    result is bounded by the catalog size, so it is safe on the driver.
    """
    counts = {
        r["class_name"]: r["n_lines"]
        for r in class_counts(with_classes(lines, catalog, groups, key)).collect()
    }
    return [
        (name, g, v, counts[name]) for name, g, v in catalog.classes(groups) if name in counts
    ]


def label_classes(lines: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Ordered class list: class_name, label_group, label_value, position (1-based)."""
    catalog = load_catalog(catalog_df)
    counts = class_counts(with_classes(lines, catalog))
    group_order = F.create_map(
        *[x for i, g in enumerate(schema.LABEL_COLUMNS) for x in (F.lit(g), F.lit(i))]
    )
    present = (
        catalog_df.select("class_name", "label_group", "label_value")
        .join(counts.select("class_name"), "class_name", "left_semi")
        .withColumn("_g", F.try_element_at(group_order, F.col("label_group")))
    )
    # The window runs over the aggregated class list, which is bounded by the
    # catalog size, never over line-level rows.
    w = Window.orderBy("_g", "label_value")
    return present.select(
        "class_name",
        "label_group",
        "label_value",
        F.row_number().over(w).cast("int").alias("position"),
    )


def one_hot_labels(lines: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """(line_id, classes): each line's class set, the sparse form of the 0/1 matrix."""
    return with_classes(lines, load_catalog(catalog_df))


def class_support(lines: DataFrame, catalog_df: DataFrame, min_count: int = 5) -> DataFrame:
    """Positive lines per catalog class (0 when none) and whether it meets ``min_count``."""
    counts = class_counts(with_classes(lines, load_catalog(catalog_df)))
    return (
        catalog_df.select("class_name")
        .join(counts, "class_name", "left")
        .select(
            "class_name",
            F.coalesce(F.col("n_lines"), F.lit(0)).cast("long").alias("n_lines"),
        )
        .withColumn("enough", F.col("n_lines") >= F.lit(int(min_count)))
    )


def label_quality_report(
    lines: DataFrame, catalog_df: DataFrame, groups: Sequence[str] = schema.LABEL_COLUMNS
) -> DataFrame:
    """Raw label values that are null or not spelled exactly as the catalog allows.

    One row per (label_group, raw_value) with the catalog value it cleans to
    (null if none) and its number of lines.  Values are compared before the
    shuffle and counted with a partial aggregation, so hot values are cheap.
    """
    catalog = load_catalog(catalog_df)
    long = lines.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(g).alias("label_group"), F.col(g).alias("raw_value"))
                    for g in groups
                ]
            )
        ).alias("l")
    ).select("l.label_group", "l.raw_value")
    exact = F.lit(False)
    cleaned = F.lit(None).cast("string")
    for g in groups:
        allowed = list(catalog.values.get(g, ()))
        in_group = F.col("label_group") == F.lit(g)
        if allowed:
            exact = F.when(in_group, F.col("raw_value").isin(allowed)).otherwise(exact)
        cleaned = F.when(in_group, clean_label(F.col("raw_value"), allowed)).otherwise(cleaned)
    return (
        long.where(F.col("raw_value").isNull() | ~exact)
        .groupBy("label_group", "raw_value")
        .agg(F.count(F.lit(1)).alias("n_lines"))
        .select("label_group", "raw_value", cleaned.alias("clean_value"), "n_lines")
    )


def filter_by_class(
    lines: DataFrame, catalog_df: DataFrame, class_name: str = "function_Pupil Transport"
) -> DataFrame:
    """Keys of the lines whose clean label gives ``class_name``."""
    catalog = load_catalog(catalog_df)
    match = [(g, v) for name, g, v in catalog.classes(list(catalog.values)) if name == class_name]
    if not match:
        raise ValueError(f"class {class_name!r} is not in the label catalog")
    group, value = match[0]
    return lines.select(schema.KEY, group).where(
        clean_label(F.col(group), catalog.values[group]) == F.lit(value)
    ).select(schema.KEY)


__all__ = [
    "class_counts",
    "class_support",
    "filter_by_class",
    "fit_class_list",
    "fold",
    "label_classes",
    "label_quality_report",
    "one_hot_labels",
    "with_classes",
]


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names) that
# states what the operators above return; the tests compare against it.

# Long (line_id, class_name, label_group, label_value) rows of clean labels.
CLEAN_LINE_CLASSES_SQL = r"""
WITH label_rows AS (
    SELECT line_id, label_group, raw_value
    FROM (
        UNPIVOT (
            SELECT line_id, "function", "use", sharing, reporting, student_type,
                   position_type, object_type, pre_k, operating_status
            FROM budget_lines
        )
        ON "function", "use", sharing, reporting, student_type, position_type,
           object_type, pre_k, operating_status
        INTO NAME label_group VALUE raw_value
    )
),
line_classes AS (
    SELECT r.line_id, k.class_name, k.label_group, k.label_value
    FROM label_rows r
    JOIN label_catalog k
      ON k.label_group = r.label_group
     AND lower(k.label_value) = lower(regexp_replace(
             r.raw_value,
             '^[\t-\r\x1c-\x20\x85\p{Z}]+|[\t-\r\x1c-\x20\x85\p{Z}]+$', '', 'g'))
)
"""

CLASS_SUPPORT_SQL = CLEAN_LINE_CLASSES_SQL + """
SELECT k.class_name,
       CAST(count(c.line_id) AS BIGINT) AS n_lines,
       count(c.line_id) >= 5 AS enough
FROM label_catalog k
LEFT JOIN line_classes c ON c.class_name = k.class_name
GROUP BY k.class_name
"""

LABEL_CLASSES_SQL = CLEAN_LINE_CLASSES_SQL + """
, present AS (
    SELECT DISTINCT class_name, label_group, label_value FROM line_classes
)
SELECT class_name, label_group, label_value,
       CAST(row_number() OVER (
           ORDER BY list_position(['function', 'use', 'sharing', 'reporting',
                                   'student_type', 'position_type', 'object_type',
                                   'pre_k', 'operating_status'], label_group),
                    label_value) AS INTEGER) AS position
FROM present
"""

ONE_HOT_LABELS_SQL = CLEAN_LINE_CLASSES_SQL + """
SELECT b.line_id,
       coalesce(list_sort(list(c.class_name) FILTER (WHERE c.class_name IS NOT NULL)),
                []::VARCHAR[]) AS classes
FROM budget_lines b
LEFT JOIN line_classes c ON c.line_id = b.line_id
GROUP BY b.line_id
"""

FILTER_BY_CLASS_SQL = CLEAN_LINE_CLASSES_SQL + """
SELECT line_id FROM line_classes WHERE class_name = 'function_Pupil Transport'
"""

LABEL_QUALITY_REPORT_SQL = r"""
WITH label_rows AS (
    SELECT 'function' AS label_group, "function" AS raw_value FROM budget_lines
    UNION ALL SELECT 'use' AS label_group, "use" AS raw_value FROM budget_lines
    UNION ALL SELECT 'sharing' AS label_group, "sharing" AS raw_value FROM budget_lines
    UNION ALL SELECT 'reporting' AS label_group, "reporting" AS raw_value FROM budget_lines
    UNION ALL SELECT 'student_type' AS label_group, "student_type" AS raw_value FROM budget_lines
    UNION ALL SELECT 'position_type' AS label_group, "position_type" AS raw_value FROM budget_lines
    UNION ALL SELECT 'object_type' AS label_group, "object_type" AS raw_value FROM budget_lines
    UNION ALL SELECT 'pre_k' AS label_group, "pre_k" AS raw_value FROM budget_lines
    UNION ALL SELECT 'operating_status' AS label_group, "operating_status" AS raw_value FROM budget_lines
),
counted AS (
    SELECT label_group, raw_value, CAST(count(*) AS BIGINT) AS n_lines
    FROM label_rows
    GROUP BY label_group, raw_value
)
SELECT c.label_group, c.raw_value, k2.label_value AS clean_value, c.n_lines
FROM counted c
LEFT JOIN label_catalog k2
  ON k2.label_group = c.label_group
 AND lower(k2.label_value) = lower(regexp_replace(
         c.raw_value, '^[\t-\r\x1c-\x20\x85\p{Z}]+|[\t-\r\x1c-\x20\x85\p{Z}]+$', '', 'g'))
WHERE c.raw_value IS NULL
   OR NOT EXISTS (
        SELECT 1 FROM label_catalog k
        WHERE k.label_group = c.label_group AND k.label_value = c.raw_value)
"""
