"""Combined text, token rules and vocabularies, checked against DuckDB and by hand."""

from __future__ import annotations

import pytest

from conftest import SF_MID, assert_same_rows, duck
from ledgerline.operators import vocabulary as V
from ledgerline.sources import tables as T


@pytest.fixture(scope="module")
def lines(spark):
    return T.budget_lines(spark, SF_MID)


@pytest.mark.parametrize(
    "rule,sql",
    [
        ("alphanumeric", V.TOKENIZE_ALPHANUMERIC_SQL),
        ("whitespace", V.TOKENIZE_WHITESPACE_SQL),
        ("words", V.TOKENIZE_WORDS_SQL),
    ],
)
def test_tokenize_matches_sql(lines, rule, sql):
    assert_same_rows(V.tokenize(lines, rule), duck(SF_MID, sql))


def test_combine_text_matches_sql(lines):
    assert_same_rows(V.combine_text(lines), duck(SF_MID, V.COMBINE_TEXT_SQL))


def test_vocabularies_match_sql(lines):
    vocab = V.fit_vocabulary(lines)
    assert_same_rows(vocab, duck(SF_MID, V.FIT_VOCABULARY_SQL))
    assert_same_rows(V.bag_of_words(lines, vocab), duck(SF_MID, V.BAG_OF_WORDS_SQL))
    assert_same_rows(V.vocabulary_size(lines), duck(SF_MID, V.VOCABULARY_SIZE_SQL))
    assert_same_rows(
        V.position_extra_vocabulary(lines), duck(SF_MID, V.POSITION_EXTRA_VOCABULARY_SQL)
    )
    assert_same_rows(V.vocabulary_head(lines), duck(SF_MID, V.VOCABULARY_HEAD_SQL))


def test_approx_size_within_five_percent(lines):
    exact = {r["tokenizer"]: r["n_terms"] for r in V.vocabulary_size(lines).collect()}
    approx = {r["tokenizer"]: r["n_terms_est"] for r in V.approx_vocabulary_size(lines).collect()}
    assert exact.keys() == approx.keys()
    for rule, n in exact.items():
        assert abs(approx[rule] - n) <= 0.05 * n


# The strings below are made up for the tests.
EDGE_CASES = [
    ("Bus Driver", ["bus"], ["bus"], ["bus", "driver"]),
    ("Bus Driver ", ["bus", "driver"], ["bus", "driver"], ["bus", "driver"]),
    ("K-12 math, grade 5 aide", ["12", "grade", "5"], ["k-12", "math,", "grade", "5"],
     ["12", "math", "grade", "aide"]),
    ("Café über x_1 ", ["ber", "1"], ["café", "über", "x_1"], ["café", "über", "x_1"]),
    ("solo", [], [], ["solo"]),
    ("", [], [], []),
    ("tab\tsep nbsp em ", ["tab", "sep", "nbsp", "em"], ["tab", "sep", "nbsp", "em"],
     ["tab", "sep", "nbsp", "em"]),
]


def test_token_rules_on_edge_cases(spark):
    df = spark.createDataFrame([(i, s) for i, (s, *_rest) in enumerate(EDGE_CASES)],
                               "line_id long, note string")
    got = {
        rule: {r["line_id"]: r["tokens"] for r in V.tokenize(df, rule, ("note",)).collect()}
        for rule in ("alphanumeric", "whitespace", "words")
    }
    for i, (_, alnum, ws, words) in enumerate(EDGE_CASES):
        assert got["alphanumeric"][i] == alnum
        assert got["whitespace"][i] == ws
        assert got["words"][i] == words


def test_missing_text_keeps_its_separator(spark):
    df = spark.createDataFrame([(1, "Math Teacher", None), (2, None, "reading aide"), (3, None, None)],
                               "line_id long, a string, b string")
    got = {r["line_id"]: r["text"] for r in V.combine_text(df, ("a", "b")).collect()}
    assert got == {1: "Math Teacher ", 2: " reading aide", 3: " "}


def test_large_vocabulary_is_joined_like_a_small_one(spark):
    """One known and one unknown word stand on every line; only rare words may be shuffled."""
    counts = spark.createDataFrame(
        [(i, t, 1) for i in range(200) for t in ("school", "unknown", f"word{i % 50}", f"other{i}")],
        "line_id long, term string, n int",
    )
    vocabulary = spark.createDataFrame([("school", 0), *((f"word{i}", i + 1) for i in range(50))], "term string, term_id int")
    small = V.numbered_terms(counts, vocabulary, 51).select("line_id", "term", "term_id", "n")
    large = V.numbered_terms(counts, vocabulary, 51, broadcast_terms=5).select("line_id", "term", "term_id", "n")
    assert large.count() == 400
    assert sorted(large.collect()) == sorted(small.collect())
