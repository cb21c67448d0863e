"""Text operators: combined documents, tokens, vocabularies and word counts.

The vocabulary is uncapped: every distinct token, numbered by its rank in
code-point order.  Numbering never funnels terms through one task: terms are
range-partitioned and sorted within partitions, the partitioned table is
checkpointed so its layout is fixed, and each term's id is its partition's
offset (from per-partition counts, one small row per partition) plus its
position inside the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline import schema
from ledgerline.functions.text import TOKEN_RULES, combined_text, tokens
from ledgerline.operators.layout import BROADCAST_ROW_LIMIT
from ledgerline.session import checkpoint_root


def combine_text(
    lines: DataFrame, text_columns: Sequence[str] = schema.TEXT_COLUMNS, key: str = schema.KEY
) -> DataFrame:
    """(key, text): the text columns joined by single spaces, null as empty."""
    return lines.select(key, combined_text(text_columns).alias("text"))


def tokenize(
    lines: DataFrame,
    rule: str = "words",
    text_columns: Sequence[str] = schema.TEXT_COLUMNS,
    key: str = schema.KEY,
) -> DataFrame:
    """(key, tokens): tokens of each line's combined text, in order, with repeats."""
    return lines.select(key, tokens(combined_text(text_columns), rule).alias("tokens"))


def distinct_terms(
    lines: DataFrame, rule: str = "words", text_columns: Sequence[str] = schema.TEXT_COLUMNS
) -> DataFrame:
    """(term): every distinct token; duplicates are dropped before the shuffle."""
    return (
        lines.select(F.explode(tokens(combined_text(text_columns), rule)).alias("term"))
        .distinct()
    )


def number_sorted(terms: DataFrame, column: str = "term", id_column: str = "term_id") -> DataFrame:
    """(column, id_column): 0-based rank of each distinct value in code-point order.

    Spark compares strings by their UTF-8 bytes, which is code-point order.
    """
    spark = terms.sparkSession
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        terms.repartitionByRange(n_parts, column)
        .sortWithinPartitions(column)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
    )
    checkpoint_root(spark)
    ranged = ranged.checkpoint(eager=True)
    sizes = sorted(
        (r["_part"], r["count"]) for r in ranged.groupBy("_part").count().collect()
    )
    offsets, running = [], 0
    for part, size in sizes:
        offsets.extend([F.lit(part), F.lit(running)])
        running += size
    if not offsets:
        return ranged.select(column, F.lit(0).cast("int").alias(id_column)).limit(0)
    start = F.try_element_at(F.create_map(*offsets), F.col("_part"))
    # The low 33 bits of the monotonically increasing id count rows within
    # a partition, in the sorted order.
    position = F.col("_seq").bitwiseAND(F.lit((1 << 33) - 1))
    return ranged.select(column, (start + position).cast("int").alias(id_column))


def fit_vocabulary(
    lines: DataFrame, rule: str = "words", text_columns: Sequence[str] = schema.TEXT_COLUMNS
) -> DataFrame:
    """(term, term_id): the uncapped vocabulary, numbered in code-point order."""
    return number_sorted(distinct_terms(lines, rule, text_columns))


def position_extra_vocabulary(lines: DataFrame) -> DataFrame:
    """Alphanumeric vocabulary of the position_extra column alone."""
    return fit_vocabulary(lines, "alphanumeric", ("position_extra",))


def vocabulary_head(lines: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` smallest position_extra alphanumeric terms and their ids.

    A top-n in sort order: each partition keeps its ``n`` smallest terms, so
    only ``n`` rows per partition are merged.
    """
    head = distinct_terms(lines, "alphanumeric", ("position_extra",)).orderBy("term").limit(n)
    # The window runs over at most ``n`` rows.
    return head.select(
        "term", (F.row_number().over(Window.orderBy("term")) - 1).cast("int").alias("term_id")
    )


def vocabulary_size(
    lines: DataFrame, text_columns: Sequence[str] = schema.TEXT_COLUMNS
) -> DataFrame:
    """Per token rule: n_terms (distinct tokens) and n_tokens (all, with repeats)."""
    text = combined_text(text_columns)

    def tag(rule: str):
        return lambda t: F.struct(F.lit(rule).alias("rule"), t.alias("token"))

    tagged = F.concat(*[F.transform(tokens(text, rule), tag(rule)) for rule in TOKEN_RULES])
    return (
        lines.select(F.explode(tagged).alias("t"))
        .groupBy(F.col("t.rule").alias("tokenizer"))
        .agg(
            F.count_distinct("t.token").alias("n_terms"),
            F.count(F.lit(1)).alias("n_tokens"),
        )
        .select("tokenizer", F.col("n_terms").cast("long"), F.col("n_tokens").cast("long"))
    )


def approx_vocabulary_size(
    lines: DataFrame, text_columns: Sequence[str] = schema.TEXT_COLUMNS, rsd: float = 0.01
) -> DataFrame:
    """Per token rule: n_terms_est, a HyperLogLog++ estimate of distinct tokens.

    Each partition builds a small sketch and only sketches are merged, so the
    cost does not grow with the vocabulary.
    """
    text = combined_text(text_columns)
    return lines.select(
        *[tokens(text, rule).alias(rule) for rule in TOKEN_RULES]
    ).select(
        F.explode(
            F.array(*[F.struct(F.lit(r).alias("tokenizer"), F.col(r).alias("toks")) for r in TOKEN_RULES])
        ).alias("t")
    ).select("t.tokenizer", F.explode("t.toks").alias("token")).groupBy("tokenizer").agg(
        F.approx_count_distinct("token", rsd).cast("double").alias("n_terms_est")
    )


def term_counts(
    lines: DataFrame,
    rule: str = "words",
    text_columns: Sequence[str] = schema.TEXT_COLUMNS,
    key: str = schema.KEY,
) -> DataFrame:
    """(key, term, n): how often each token occurs in each line.

    A line's tokens sit in one partition, so the map-side partial aggregation
    already yields the final counts and the shuffle moves only distinct
    (line, term) rows.
    """
    return (
        lines.select(key, F.explode(tokens(combined_text(text_columns), rule)).alias("term"))
        .groupBy(key, "term")
        .agg(F.count(F.lit(1)).cast("int").alias("n"))
    )


def numbered_terms(
    counts: DataFrame, vocabulary: DataFrame, n_terms: int, broadcast_terms: int = BROADCAST_ROW_LIMIT
) -> DataFrame:
    """The rows of ``counts`` whose ``term`` is in ``vocabulary``, with its ``term_id``.

    A vocabulary of at most ``broadcast_terms`` terms goes to every task.  A larger
    one is split: the frequent terms, each of which stands in more than
    1/``broadcast_terms`` of all rows, are fewer than that and still go to every
    task; only the rows of rarer terms are shuffled, and no term fills a task.
    """
    vocabulary = vocabulary.select("term", "term_id")
    if n_terms <= broadcast_terms:
        return counts.join(F.broadcast(vocabulary), "term")
    per_term = counts.groupBy("term").agg(F.count("*").alias("n_rows")).checkpoint()
    n_rows = per_term.agg(F.sum("n_rows")).first()[0] or 0
    frequent = per_term.filter(F.col("n_rows") * broadcast_terms > n_rows).select("term").join(vocabulary, "term", "left")
    # Unknown frequent terms are listed too, so that their rows aren't shuffled either.
    rare = counts.join(F.broadcast(frequent.select("term")), "term", "left_anti").join(vocabulary, "term")
    return counts.join(F.broadcast(frequent.filter("term_id is not null")), "term").unionByName(rare)


def bag_of_words(
    lines: DataFrame,
    vocabulary: DataFrame,
    vocabulary_size_hint: int | None = None,
    rule: str = "words",
    text_columns: Sequence[str] = schema.TEXT_COLUMNS,
    key: str = schema.KEY,
) -> DataFrame:
    """(key, term, term_id, n) for every known term of every line.

    Terms outside ``vocabulary`` are ignored; lines without known terms give
    no rows.  See ``numbered_terms`` for vocabularies of any size.
    """
    if vocabulary_size_hint is None:
        vocabulary_size_hint = vocabulary.count()
    counts = term_counts(lines, rule, text_columns, key)
    return numbered_terms(counts, vocabulary, vocabulary_size_hint).select(key, "term", "term_id", "n")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the text operators above.

COMBINED_TEXT_SQL_EXPR = """concat_ws(' ',
    coalesce(object_description, ''), coalesce(text_2, ''),
    coalesce(subfund_description, ''), coalesce(job_title_description, ''),
    coalesce(text_3, ''), coalesce(text_4, ''), coalesce(sub_object_description, ''),
    coalesce(location_description, ''), coalesce(function_description, ''),
    coalesce(facility_or_department, ''), coalesce(position_extra, ''),
    coalesce(program_description, ''), coalesce(fund_description, ''),
    coalesce(text_1, ''))"""

ALPHANUMERIC_PATTERN_SQL = r"'([a-z0-9]+)[\t-\r\x1c-\x20\x85\p{Z}]'"
WHITESPACE_PATTERN_SQL = r"'([^\t-\r\x1c-\x20\x85\p{Z}]+)[\t-\r\x1c-\x20\x85\p{Z}]'"
WORDS_PATTERN_SQL = r"'([\p{L}\p{N}_]{2,})'"

COMBINE_TEXT_SQL = f"""
SELECT line_id, {COMBINED_TEXT_SQL_EXPR} AS text FROM budget_lines
"""

TOKENIZE_ALPHANUMERIC_SQL = f"""
SELECT line_id,
       regexp_extract_all(lower({COMBINED_TEXT_SQL_EXPR}), {ALPHANUMERIC_PATTERN_SQL}, 1) AS tokens
FROM budget_lines
"""

TOKENIZE_WHITESPACE_SQL = f"""
SELECT line_id,
       regexp_extract_all(lower({COMBINED_TEXT_SQL_EXPR}), {WHITESPACE_PATTERN_SQL}, 1) AS tokens
FROM budget_lines
"""

TOKENIZE_WORDS_SQL = f"""
SELECT line_id,
       regexp_extract_all(lower({COMBINED_TEXT_SQL_EXPR}), {WORDS_PATTERN_SQL}, 1) AS tokens
FROM budget_lines
"""

FIT_VOCABULARY_SQL = f"""
SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_id
FROM (
    SELECT DISTINCT unnest(regexp_extract_all(lower({COMBINED_TEXT_SQL_EXPR}),
                                              {WORDS_PATTERN_SQL}, 1)) AS term
    FROM budget_lines
)
"""

POSITION_EXTRA_VOCABULARY_SQL = f"""
SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS term_id
FROM (
    SELECT DISTINCT unnest(regexp_extract_all(lower(coalesce(position_extra, '')),
                                              {ALPHANUMERIC_PATTERN_SQL}, 1)) AS term
    FROM budget_lines
)
"""

VOCABULARY_HEAD_SQL = f"""
SELECT term, term_id FROM ({POSITION_EXTRA_VOCABULARY_SQL}) WHERE term_id < 15
"""

VOCABULARY_SIZE_SQL = f"""
WITH toks AS (
    SELECT 'alphanumeric' AS tokenizer,
           unnest(regexp_extract_all(lower({COMBINED_TEXT_SQL_EXPR}), {ALPHANUMERIC_PATTERN_SQL}, 1)) AS token
    FROM budget_lines
    UNION ALL
    SELECT 'whitespace',
           unnest(regexp_extract_all(lower({COMBINED_TEXT_SQL_EXPR}), {WHITESPACE_PATTERN_SQL}, 1))
    FROM budget_lines
    UNION ALL
    SELECT 'words',
           unnest(regexp_extract_all(lower({COMBINED_TEXT_SQL_EXPR}), {WORDS_PATTERN_SQL}, 1))
    FROM budget_lines
)
SELECT tokenizer, CAST(count(DISTINCT token) AS BIGINT) AS n_terms,
       CAST(count(*) AS BIGINT) AS n_tokens
FROM toks GROUP BY tokenizer
"""

BAG_OF_WORDS_SQL = f"""
WITH vocab AS ({FIT_VOCABULARY_SQL}),
toks AS (
    SELECT line_id,
           unnest(regexp_extract_all(lower({COMBINED_TEXT_SQL_EXPR}), {WORDS_PATTERN_SQL}, 1)) AS term
    FROM budget_lines
)
SELECT t.line_id, t.term, v.term_id, CAST(count(*) AS INTEGER) AS n
FROM toks t JOIN vocab v ON v.term = t.term
GROUP BY t.line_id, t.term, v.term_id
"""
