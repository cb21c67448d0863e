"""Data-quality reports over the budget lines.

* ``label_conflicts``: lines that repeat another line's text and numbers
  exactly (a copy under a new key) but disagree on a clean label.  Lines are
  grouped by their full content - no pairs are formed - and each group keeps
  only the set of clean values per label group, bounded by the catalog.
* ``vocabulary_coverage``: how much of the holdout text the training
  vocabulary knows, per token rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline import schema
from ledgerline.functions.labels import clean_labels, load_catalog
from ledgerline.functions.numeric import missing_as_null
from ledgerline.functions.text import TOKEN_RULES, combined_text, tokens
from ledgerline.operators import vocabulary as vocab_ops
from ledgerline.operators.labels import CLEAN_LINE_CLASSES_SQL
from ledgerline.operators.layout import broadcast_if_small
from ledgerline.session import checkpoint_root

MISSING = "(missing)"


def label_conflicts(
    lines: DataFrame,
    catalog_df: DataFrame,
    groups: Sequence[str] = schema.LABEL_COLUMNS,
    text_columns: Sequence[str] = schema.TEXT_COLUMNS,
) -> DataFrame:
    """Per label group: content groups with copies, those whose copies disagree, and their lines."""
    catalog = load_catalog(catalog_df)
    content = [*text_columns, *schema.NUMERIC_COLUMNS]
    cleaned = clean_labels(
        lines.select(
            *text_columns,
            *[missing_as_null(F.col(c)).alias(c) for c in schema.NUMERIC_COLUMNS],
            *groups,
        ),
        catalog,
        groups,
    )
    per_content = (
        cleaned.groupBy(*content)
        .agg(
            F.count(F.lit(1)).alias("n"),
            *[F.size(F.collect_set(F.coalesce(F.col(g), F.lit(MISSING)))).alias(g) for g in groups],
        )
        .where(F.col("n") > 1)
    )
    def counts(group):
        differ = F.col(group) > 1
        return F.struct(
            F.lit(group).alias("label_group"),
            F.count(F.lit(1)).alias("n_copy_groups"),
            F.count_if(differ).alias("n_conflict_groups"),
            F.coalesce(F.sum(F.when(differ, F.col("n"))), F.lit(0)).cast("long").alias("n_conflict_lines"),
        )

    # One row of sums, so every group has its row even if no line has a copy.
    return per_content.agg(F.array(*map(counts, groups)).alias("found")).select(F.inline("found"))


def vocabulary_coverage(
    train: DataFrame, new_lines: DataFrame, text_columns: Sequence[str] = schema.TEXT_COLUMNS
) -> DataFrame:
    """Per token rule: tokens of ``new_lines`` known to the vocabulary of ``train``.

    All rules work on the same pass over each table.
    """
    text = combined_text(text_columns)
    by_rule = F.array(*(F.struct(F.lit(rule).alias("tokenizer"), tokens(text, rule).alias("terms")) for rule in TOKEN_RULES))

    def terms(lines: DataFrame, *keep: str) -> DataFrame:
        return lines.select(*keep, F.inline(by_rule)).select(*keep, "tokenizer", F.explode("terms").alias("term"))

    checkpoint_root(train.sparkSession)
    known = terms(train).distinct().withColumn("known", F.lit(True)).checkpoint()
    # A line's repeats are counted before the join, so that a word of all lines moves once a line.
    counted = terms(new_lines, schema.KEY).groupBy(schema.KEY, "tokenizer", "term").agg(F.count("*").alias("n"))
    per_line = (
        counted.join(broadcast_if_small(known, known.count()), ["tokenizer", "term"], "left")
        .groupBy(schema.KEY, "tokenizer")
        .agg(F.sum("n").alias("t"), F.coalesce(F.sum(F.when(F.col("known"), F.col("n"))), F.lit(0)).alias("k"))
    )
    found = per_line.groupBy("tokenizer").agg(
        F.sum("t").alias("n_tokens"), F.sum("k").alias("n_known"), F.count_if(F.col("k") > 0).alias("n_lines_known")
    )
    every = new_lines.agg(F.count("*").alias("n_lines")).select(F.explode(F.lit(list(TOKEN_RULES))).alias("tokenizer"), "n_lines")
    filled = every.join(found, "tokenizer", "left").fillna(0, ["n_tokens", "n_known", "n_lines_known"])
    return filled.select("tokenizer", "n_tokens", "n_known", "n_lines", "n_lines_known")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the reports above.

LABEL_CONFLICTS_SQL = CLEAN_LINE_CLASSES_SQL + """
, labels_wide AS (
    SELECT b.*,
""" + ",\n".join(
    f"           (SELECT c.label_value FROM line_classes c WHERE c.line_id = b.line_id "
    f"AND c.label_group = '{g}') AS clean_{g}"
    for g in schema.LABEL_COLUMNS
) + """
    FROM budget_lines b
),
per_content AS (
    SELECT count(*) AS n,
""" + ",\n".join(
    f"           count(DISTINCT coalesce(clean_{g}, '(missing)')) AS k_{g}" for g in schema.LABEL_COLUMNS
) + """
    FROM labels_wide
    GROUP BY """ + ", ".join(
    [*schema.TEXT_COLUMNS, *[f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" for c in schema.NUMERIC_COLUMNS]]
) + """
    HAVING count(*) > 1
)
""" + "\nUNION ALL\n".join(
    f"SELECT '{g}' AS label_group, CAST(count(*) AS BIGINT) AS n_copy_groups, "
    f"CAST(count(*) FILTER (WHERE k_{g} > 1) AS BIGINT) AS n_conflict_groups, "
    f"CAST(coalesce(sum(n) FILTER (WHERE k_{g} > 1), 0) AS BIGINT) AS n_conflict_lines FROM per_content"
    for g in schema.LABEL_COLUMNS
)


def _coverage_sql(rule: str, pattern: str) -> str:
    text = vocab_ops.COMBINED_TEXT_SQL_EXPR
    return f"""
SELECT '{rule}' AS tokenizer,
       CAST(count(*) AS BIGINT) AS n_tokens,
       CAST(count(*) FILTER (WHERE v.term IS NOT NULL) AS BIGINT) AS n_known,
       CAST((SELECT count(*) FROM holdout_lines) AS BIGINT) AS n_lines,
       CAST(count(DISTINCT t.line_id) FILTER (WHERE v.term IS NOT NULL) AS BIGINT) AS n_lines_known
FROM (SELECT line_id, unnest(regexp_extract_all(lower({text}), {pattern}, 1)) AS term
      FROM holdout_lines) t
LEFT JOIN (SELECT DISTINCT unnest(regexp_extract_all(lower({text}), {pattern}, 1)) AS term
           FROM budget_lines) v ON v.term = t.term
"""


VOCABULARY_COVERAGE_SQL = "\nUNION ALL\n".join(
    [
        _coverage_sql("alphanumeric", vocab_ops.ALPHANUMERIC_PATTERN_SQL),
        _coverage_sql("whitespace", vocab_ops.WHITESPACE_PATTERN_SQL),
        _coverage_sql("words", vocab_ops.WORDS_PATTERN_SQL),
    ]
)
