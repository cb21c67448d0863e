"""Corpus operators on small rows, odd ones included, against brute force or known answers."""

from __future__ import annotations

import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import chat, components, contamination, licenses, mixing, near_copies, passages, pseudonyms, quality, secrets

DOCS = "doc_id long, text string, source string, spans string"
WORDS = [f"w{i}x" for i in range(400)]


def docs(spark, texts):
    """Rows with a column whose name operators use themselves; ids from 0."""
    return spark.createDataFrame([(i, t, None, "own") for i, t in enumerate(texts)], DOCS)


def prose(seed, n=120):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n)) + "."


ODD = [None, "", " \t\n", "one", "a b"]


def test_secrets_equal_a_plain_search(spark):
    # Made-up credentials.
    key = "AKIA" + "ABCDEFGH12345678"
    texts = [*ODD, f"é password = 'abcdefgh1' {key} " + "0a" * 20, "token: short", "PASSWD:AKIA"]
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in secrets.find_secrets(docs(spark, texts)).collect()}
    for i, text in enumerate(texts):
        plain = [
            (m.start(), o, r.kind, m.end())
            for o, r in enumerate(secrets.ALL_RULES)
            for m in r.compiled().finditer(text or "")
            if len(m[r.group]) >= r.min_length
        ]
        assert found[i] == [(kind, start, end) for start, _, kind, end in sorted(plain)]
    assert len(found[5]) == 3


def test_licenses(spark):
    notice = licenses.NOTICES[1].text.replace("source and", "source code and")
    texts = [*ODD, "Under the MIT License, or the mit-license.", notice, "license of mit"]
    found = {r.doc_id: [(s.label, s.start) for s in r.spans] for r in licenses.find_licenses(docs(spark, texts)).collect()}
    assert found == {**{i: [] for i in range(5)}, 5: [("mit", 2), ("mit", 6)], 6: [("bsd", 0)], 7: []}


def test_quality_learns_and_scores_odd_texts(spark):
    texts = [" ".join(np.random.default_rng(i).choice(WORDS, 40)) + (" $$$" * 20 if i % 2 else ".") for i in range(300)]
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(200)] + [(None, 1), (900, None)], "doc_id long, quality int")
    model = quality.train_quality_model(docs(spark, texts), labels)
    scores = [r.quality_score for r in quality.score_quality(docs(spark, texts[200:] + ODD), model).orderBy("doc_id").collect()]
    assert np.mean([(s > 0.5) == (i % 2 == 0) for i, s in enumerate(scores[:100])]) > 0.95
    assert all(0 <= s <= 1 for s in scores)
    nothing = quality.train_quality_model(docs(spark, texts), labels.limit(0))
    assert quality.score_quality(docs(spark, ["a"]), nothing).first().quality_score == 0.5


def test_mix_targets_and_copies(spark):
    sizes = spark.createDataFrame([("a", 1000), ("b", 10), ("c", 500), (None, 0)], "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert found["b"] == 30 and found[None] == 0
    assert sum(found.values()) == pytest.approx(1510)
    assert found["c"] == pytest.approx(3 * found["a"])
    rows = docs(spark, [*ODD, *map(prose, range(20))])
    plan = mixing.plan_mix(rows)
    assert mixing.mix_sources(rows).count() == plan.agg(F.sum("copies")).first()[0]
    assert mixing.mix_sources(rows.limit(0)).count() == 0
    # Documents of 1 to 60 words: each source comes within a small document of its target.
    many = spark.range(400).selectExpr("id AS doc_id", "repeat('a ', int(1 + id % 60)) AS text", "if(id < 50, null, string(id % 3)) AS source")
    plan = mixing.plan_mix(many).groupBy("doc.source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"))
    assert all(abs(r.taken - r.target) < 20 for r in plan.collect())


def test_chats_keep_only_the_longest_log(spark):
    # Invented turns.
    turns = [("user", "hi"), ("assistant", "<|end|>"), ("user", None)]
    rows = [(c, i, *t) for c, n in ((1, 2), (2, 3), (3, 3), (4, 1)) for i, t in enumerate(turns[:n])]
    rows += [(5, None, None, "x"), (None, 0, "user", "hi"), (2, 0, "user", "hi")]
    log = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {r.conv_id: r for r in chat.format_chats(log).collect()}
    assert sorted(found) == [2, 5]
    assert found[2].n_turns == 3 and found[2].text.count("<|end|>") == 3


def test_pseudonyms_keep_format_and_links(spark):
    # Invented numbers and addresses.
    texts = [*ODD, "4111 1111 1111 1111", "4111111111111111", "2024-02-30 2024-02-29", "300.1.1.1 10.0.0.1", "x.y@z.example"]
    found = [r.text for r in pseudonyms.pseudonymise(docs(spark, texts), "k").orderBy("doc_id").collect()]
    assert found[:5] == ODD
    assert re.fullmatch(r"\d{4}( \d{4}){3}", found[5]) and found[5].replace(" ", "") == found[6] != texts[6]
    assert re.fullmatch(r"2024-02-30 \d{4}-\d\d-\d\d", found[7]) and found[7] != texts[7]
    assert found[8].startswith("300.1.1.1 ") and found[8] != texts[8] and "x.y" not in found[9]
    numbers = spark.range(100).select(F.lpad(F.col("id").cast("string"), 2, "0").alias("d"))
    assert numbers.select(pseudonyms._permute_digits(F.col("d"), "k")).distinct().count() == 100
    numbers = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("d"))
    moved = numbers.select("d", pseudonyms._permute_number(F.col("d"), "k").alias("p"))
    assert moved.select("p").distinct().count() == 1000
    assert moved.filter(F.expr("length(p) = 3 and luhn_check(p) = luhn_check(d)")).count() == 1000


def test_benchmark_items_are_found_despite_an_edit(spark):
    item = prose(1, 50)
    edited = item.split()
    edited[40] = "other"
    texts = [*ODD, prose(2) + item.upper() + prose(3), prose(4) + " " + " ".join(edited), prose(5)]
    items = spark.createDataFrame([(9, item), (10, None), (11, "too short")], "item_id long, text string")
    found = {r.doc_id: [m.item_id for m in r.benchmark_items] for r in contamination.find_benchmark_items(docs(spark, texts), items).collect()}
    assert found == {**{i: [] for i in range(5)}, 5: [9], 6: [9], 7: []}


def test_all_fingerprints_within_the_radius_are_found():
    rng = np.random.default_rng(4)
    stored = rng.integers(0, 1 << 63, 300, dtype=np.uint64)
    stored[:20] = stored[20:40]  # repeated fingerprints
    asked = np.repeat(stored, 8)
    for i in range(len(asked)):
        for bit in rng.choice(64, i % 8, replace=False):
            asked[i] ^= np.uint64(1) << np.uint64(bit)
    apart = np.bitwise_count(asked[:, None] ^ stored[None])
    expected = sorted((i, j, apart[i, j]) for i, j in zip(*np.nonzero(apart <= contamination.RADIUS)))
    assert len(expected) >= 1200
    assert sorted(zip(*contamination.HammingIndex(stored).near(asked))) == expected
    assert all(len(x) == 0 for x in contamination.HammingIndex(stored).near(asked[:0]))


def test_item_sized_windows_find_whole_items():
    for n in (5, 6, 23, 59, 255, 700):
        words = [f"{w}{i}" for i, w in enumerate(np.random.default_rng(n).choice(WORDS, n))]
        index = contamination.ItemIndex([(7, " ".join(words))])
        assert all(n >= size >= min(n, 255) * 0.75 for size in index.whole)
        index.windows = {}  # leaves the item-sized windows alone to find it
        data = " ".join([*prose(1, 30).split(), *words, *prose(2, 30).split()]).encode()
        found = index.matches(np.frombuffer(data, np.uint8), np.array([0, len(data)]))[0]
        assert [(m["item_id"], m["first_word"], m["n_words"]) for m in found] == [(7, 30, n)]


def test_benchmark_copies_edited_or_clipped_anywhere_equal_brute_force():
    rng = np.random.default_rng(8)

    def shingles(words):
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    wrong, similar = [], 0
    for n in (15, 24, 38, 59, 150, 300):
        item = [f"{w}{i}" for i, w in enumerate(rng.choice(WORDS, n))]  # no shingle twice
        index = contamination.ItemIndex([(7, " ".join(item))])
        for _ in range(60):
            copy = item[rng.integers(0, 3) : n - rng.integers(0, 3)]
            for at in rng.integers(0, len(copy), rng.integers(0, 2 + n // 20)):
                copy[at : at + rng.integers(0, 2)] = ["edit"] * rng.integers(0, 2)
            text = [*prose(1, 30)[:-1].split(), *copy, *prose(2, 30)[:-1].split()]
            own = shingles(item)
            parts = (shingles(text[a:b]) for a in range(26, 36) for b in range(len(text) - 36, len(text) - 25))
            expected = any(len(own & x) >= 0.8 * len(own | x) for x in parts)
            data = " ".join(text).encode()
            found = index.matches(np.frombuffer(data, np.uint8), np.array([0, len(data)]))[0]
            similar += expected
            if bool(found) != expected:
                wrong.append((n, expected, found))
    assert not wrong and similar > 100


def test_second_places_of_a_passage_are_cut(spark):
    passage = " ".join(prose(i, 9) for i in range(60, 66))
    texts = [*ODD, f"{prose(1)} {passage} {prose(2)}", f"{prose(3)} {passage} {prose(4)}", prose(5)]
    found = {r.doc_id: r for r in passages.remove_repeated_passages(docs(spark, texts)).collect()}
    assert [found[i].text for i in (0, 1, 2, 3, 4, 5, 7)] == [*texts[:6], texts[7]]
    assert passage[:60] not in found[6].text and prose(3)[:-9] in found[6].text and prose(4)[-50:] in found[6].text


def test_frequent_passages_are_cut_like_rare_ones(spark, monkeypatch):
    passage = " ".join(prose(i, 9) for i in range(60, 66))
    other = " ".join(prose(i, 9) for i in range(70, 76))
    texts = [f"{prose(i)} {passage} {prose(i + 100)}" for i in range(20)] + [f"{other} {prose(i)}" for i in (200, 201)]
    results = []
    for frequent in (1, 4, 1_000):  # none, some and all of the repeated spans
        monkeypatch.setattr(passages, "FREQUENT", frequent)
        results.append(sorted((r.doc_id, r.text) for r in passages.remove_repeated_passages(docs(spark, texts)).collect()))
    assert results[0] == results[1] == results[2]
    assert sum(passage[:60] in text for _, text in results[0]) == 1


def test_passages_without_marks_are_cut(spark):
    plain = prose(1, 200)[:-1]
    texts = [plain, plain, f"{prose(2, 90)[:-1]} {plain} {prose(3, 50)[:-1]}", "a " * 200, "a " * 200]
    table = docs(spark, texts).withColumnRenamed("spans", "removed")
    found = {r.doc_id: r for r in passages.remove_repeated_passages(table).collect()}
    left = [len(found[i].text.split()) for i in range(5)]
    assert found[0].text == plain and left[1] < 80 and 140 <= left[2] < 240 and left[4] < 80
    assert all(found[i].removed == "own" for i in range(5))


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80)])
def test_near_copies_equal_brute_force(spark, words, percent):
    rng = np.random.default_rng(3)
    texts = [*ODD, "A  b"]
    for base in range(6):
        for _ in range(12):
            copy = prose(base, 30 + 40 * base).split()
            for at in rng.integers(0, len(copy), rng.integers(0, 5)):
                copy[at] = "edit"
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = near_copies.near_copy_groups(docs(spark, texts), near_copies.Similarity(words, percent)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


@pytest.mark.parametrize("task_rows", [2, 1000])
def test_components_of_chains_stars_and_loops(spark, monkeypatch, task_rows):
    monkeypatch.setattr(components, "TASK_ROWS", task_rows)
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    links = [(i, i + 1) for i in range(9)] + [(20, i) for i in range(21, 26)] + [(31, 30), (30, 31), (40, 40)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long").repartition(4)).collect()
    assert {r.node: r.component for r in found} == {i: i // 10 * 10 if i >= 10 else 0 for i in (*range(10), *range(20, 26), 30, 31, 40)}


def test_long_runs_of_token_characters_are_searched_once():
    """The start of a web token over and over: made up, and slow if searched from every place."""
    (rule,) = (r for r in secrets.ALL_RULES if r.kind == "web_token")
    began = time.perf_counter()
    assert not list(rule.compiled().finditer("eyJ" * 200_000))
    assert time.perf_counter() - began < 2
    token = ".".join(["eyJ" + "a" * 10] * 3)
    assert [m.group() for m in rule.compiled().finditer(f"x {token} y")] == [token]
