"""Say which words and numbers made a model choose a label over the next best one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline import schema
from ledgerline.functions.numeric import fill_sentinel
from ledgerline.functions.text import combined_text, tokens
from ledgerline.operators.layout import broadcast_if_small
from ledgerline.operators.scoring import normalise_coefficients, sentinel_scores
from ledgerline.operators.spending import group_values
from ledgerline.operators.vocabulary import COMBINED_TEXT_SQL_EXPR, WORDS_PATTERN_SQL

SAME = 9  # decimals in which contributions must differ to be ranked apart


def best_two(lines: DataFrame, catalog_df: DataFrame, weights: DataFrame, keep: Sequence[str] = (schema.KEY,)) -> DataFrame:
    """``keep`` columns and ``picks``: per label group the two values with the highest scores.

    Ties go to the smaller ``class_id``; a class without weights scores 0.
    """
    scored, names = sentinel_scores(lines, weights, keep)
    place = {name: i for i, name in enumerate(names)}

    def pick(group, values):
        ranked = F.sort_array(
            F.array(
                *(
                    F.struct(
                        (F.get("scores", F.lit(place[v.class_name])) if v.class_name in place else F.lit(0.0)).alias("score"),
                        F.lit(-v.class_id).alias("order"),
                        F.lit(v.value).alias("value"),
                        F.lit(v.class_name).alias("class_name"),
                    )
                    for v in values
                )
            ),
            asc=False,
        )
        return F.struct(F.lit(group).alias("label_group"), F.get(ranked, F.lit(0)).alias("best"), F.get(ranked, F.lit(1)).alias("next"))

    picks = [pick(group, values) for group, values in group_values(catalog_df).items() if values]
    return scored.select(*keep, F.array(*picks).alias("picks"))


def explain_labels(lines: DataFrame, catalog_df: DataFrame, weights: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` features that speak most for each line's labels.

    A feature contributes its part of the label's score less its part of the next
    best value's.  Only contributions above 0 are listed; equal ones are ranked by
    the feature's name.
    """
    coefficients = normalise_coefficients(weights).filter("kind != 'intercept'")
    by_feature = coefficients.groupBy("feature").agg(
        F.map_from_entries(F.collect_list(F.struct("class_name", F.col("weight").cast("double")))).alias("of")
    )
    numbers = F.array(*(F.struct(F.lit(c).alias("feature"), fill_sentinel(F.col(c)).alias("n")) for c in schema.NUMERIC_COLUMNS))
    # A word spelled like a number column has no weight.
    words = F.filter(tokens(combined_text()), lambda t: ~t.isin(list(schema.NUMERIC_COLUMNS)))
    read = lines.withColumns({"own_numbers": numbers, "own_words": words})
    # Lines are placed once, with their picks, before they are spread out into features.
    placed = best_two(read, catalog_df, weights, (schema.KEY, "own_numbers", "own_words")).repartition(schema.KEY)

    def counted(word):
        times = F.size(F.filter("own_words", lambda other: other == word)).cast("double")
        return F.struct(word.alias("feature"), times.alias("n"))

    features = F.concat("own_numbers", F.transform(F.array_distinct("own_words"), counted))
    each = placed.select(schema.KEY, "picks", F.posexplode(features).alias("place", "f")).select(schema.KEY, "picks", "place", "f.*")
    weighed = each.join(broadcast_if_small(by_feature, coefficients.count()), "feature", "left")

    def contribution(pick):
        def share(value):
            return F.col("n") * F.coalesce(F.try_element_at("of", value["class_name"]), F.lit(0.0))

        return share(pick["best"]) - share(pick["next"])

    # The picks travel with a line's first feature only.
    parts = weighed.select(
        schema.KEY, F.when(F.col("place") == 0, F.col("picks")).alias("picks"), "feature", F.transform("picks", contribution).alias("parts")
    )
    by_line = parts.groupBy(schema.KEY).agg(
        F.first("picks", ignorenulls=True).alias("picks"), F.collect_list(F.struct("feature", "parts")).alias("found")
    )

    def best(pick, i):
        sized = F.transform("found", lambda f: F.struct(-F.round(F.get(f["parts"], i), SAME), f["feature"], F.get(f["parts"], i).alias("contribution")))
        ranked = F.slice(F.sort_array(F.filter(sized, lambda f: f["contribution"] > 0)), 1, k)
        return F.transform(
            ranked,
            lambda f, place: F.struct(
                pick["label_group"].alias("label_group"),
                (place + 1).alias("rank"),
                pick["best"]["value"].alias("label_value"),
                pick["next"]["value"].alias("next_value"),
                f["feature"].alias("feature"),
                f["contribution"].alias("contribution"),
            ),
        )

    return by_line.select(schema.KEY, F.inline(F.flatten(F.transform("picks", best))))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB), with model 12 and three features a label.

EXPLAIN_LABELS_SQL = f"""
WITH w AS (SELECT DISTINCT class_name, feature, weight FROM class_weights WHERE model_id = 12),
h AS (
    SELECT line_id,
           coalesce(CASE WHEN isnan(fte) THEN NULL ELSE fte END, -1000.0) AS fte,
           coalesce(CASE WHEN isnan(total) THEN NULL ELSE total END, -1000.0) AS total,
           regexp_extract_all(lower({COMBINED_TEXT_SQL_EXPR}), {WORDS_PATTERN_SQL}, 1) AS toks
    FROM holdout_lines
),
features AS (
    SELECT line_id, feature, CAST(count(*) AS DOUBLE) AS n
    FROM (SELECT line_id, unnest(toks) AS feature FROM h) WHERE feature NOT IN ('fte', 'total') GROUP BY ALL
    UNION ALL SELECT line_id, 'fte', fte FROM h
    UNION ALL SELECT line_id, 'total', total FROM h
),
parts AS (
    SELECT f.line_id, w.class_name, f.feature, f.n * w.weight AS part FROM features f JOIN w ON w.feature = f.feature
),
sums AS (SELECT line_id, class_name, sum(part) AS s FROM parts GROUP BY ALL),
ranked AS (
    SELECT h.line_id, c.label_group, c.label_value, c.class_name,
           row_number() OVER (
               PARTITION BY h.line_id, c.label_group ORDER BY coalesce(i.weight, 0) + coalesce(s.s, 0) DESC, c.class_id
           ) AS place
    FROM h CROSS JOIN label_catalog c
    LEFT JOIN w i ON i.class_name = c.class_name AND i.feature = '(intercept)'
    LEFT JOIN sums s ON s.line_id = h.line_id AND s.class_name = c.class_name
),
signed AS (
    SELECT r.line_id, r.label_group, p.feature, sum(CASE WHEN r.place = 1 THEN p.part ELSE -p.part END) AS contribution
    FROM ranked r JOIN parts p ON p.line_id = r.line_id AND p.class_name = r.class_name
    WHERE r.place <= 2 GROUP BY ALL
),
listed AS (
    SELECT *, CAST(row_number() OVER (
        PARTITION BY line_id, label_group ORDER BY round(contribution, 9) DESC, feature
    ) AS INTEGER) AS rank
    FROM signed WHERE contribution > 0
)
SELECT l.line_id, l.label_group, l.rank, a.label_value, b.label_value AS next_value, l.feature, l.contribution
FROM listed l
JOIN ranked a ON a.line_id = l.line_id AND a.label_group = l.label_group AND a.place = 1
JOIN ranked b ON b.line_id = l.line_id AND b.label_group = l.label_group AND b.place = 2
WHERE l.rank <= 3
"""
