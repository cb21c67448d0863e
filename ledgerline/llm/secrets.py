"""Secret scan: find credentials in whole texts through a trigram index.

Each rule's regular expression is turned into a Boolean query over the
three-letter sequences that any match must contain.  Every block of texts gets
an inverted index of just those trigrams; a rule's query intersects and unites
postings, and only the texts that remain are searched with the expression.  A
rule without mandatory trigrams searches every text.  Nothing is shuffled, so
a hot source or a very long text costs no more than its own bytes.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from re import _constants as op
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.words import lower_ascii, text_blocks


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``min_length`` characters."""

    kind: str
    pattern: str
    min_length: int = 0
    group: int = 0
    ignore_case: bool = False

    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.ignore_case else 0))


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=8,
        group=2,
        ignore_case=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# Published formats of credentials that carry a fixed prefix or frame.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("cloud", r"AIza[A-Za-z0-9_-]{35}"),
    # Looking back keeps a long run of token characters from being searched again from each place in it.
    SecretRule("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
ALL_RULES = BASE_RULES + FORMAT_RULES

# A trigram query is None (any text may match) or a list of alternatives, each a
# set of trigrams that must all occur.
Query = list[frozenset[str]] | None


def _both(a: Query, b: Query) -> Query:
    if a is None or b is None:
        return b if a is None else a
    return list({x | y for x in a for y in b})


def _literals(item) -> list[str] | None:
    """The few strings that one parsed element can match, or None if there are many."""
    kind, value = item
    if kind is op.LITERAL:
        return [chr(value).lower()]
    if kind is op.IN and len(value) <= 5 and all(k is op.LITERAL for k, _ in value):
        return sorted({chr(v).lower() for _, v in value})
    if kind is op.MAX_REPEAT and value[1] == 1:
        inner = _sequence(value[2])
        return None if inner is None else ["", *inner] if value[0] == 0 else inner
    if kind is op.SUBPATTERN:
        return _sequence(value[3])
    if kind is op.BRANCH:
        parts = [_sequence(x) for x in value[1]]
        return None if None in parts else [s for part in parts for s in part]
    return None


def _sequence(items) -> list[str] | None:
    strings = [""]
    for item in items:
        found = _literals(item)
        if found is None or len(strings) * len(found) > 100:
            return None
        strings = [s + f for s in strings for f in found]
    return strings


def _trigrams(strings: list[str]) -> Query:
    sets = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings}
    return None if frozenset() in sets else sorted(sets, key=sorted)


def trigram_query(pattern: str) -> Query:
    """The trigrams, in lower case, that every match of ``pattern`` must contain."""
    query, known = None, [""]
    for item in parser.parse(pattern):
        found = _literals(item)
        if found is None or len(known) * len(found) > 100:
            query, known = _both(query, _trigrams(known)), [""]
        else:
            known = [k + f for k in known for f in found]
    return _both(query, _trigrams(known))


def _code(trigram: str) -> int:
    a, b, c = trigram.encode("ascii")
    return a << 16 | b << 8 | c


class TrigramIndex:
    """Postings of the trigrams that some rule asks for, over one block of texts."""

    def __init__(self, queries: list[Query]):
        wanted = sorted({_code(t) for q in queries for part in q or () for t in part})
        self._slot = np.zeros(1 << 24, dtype=np.uint8 if len(wanted) < 256 else np.uint32)
        self._slot[wanted] = np.arange(1, len(wanted) + 1)
        self._number = {code: i + 1 for i, code in enumerate(wanted)}

    def postings(self, data: np.ndarray, bounds: np.ndarray) -> dict[int, set[int]]:
        if len(data) < 3:
            return {}
        low = lower_ascii(data).astype(np.uint32)
        slots = self._slot[low[:-2] << 16 | low[1:-1] << 8 | low[2:]]
        at = np.flatnonzero(slots)
        text = np.searchsorted(bounds, at, side="right") - 1
        found = np.unique(np.stack([slots[at].astype(np.int64), text]), axis=1)
        out: dict[int, set[int]] = {}
        for slot, i in found.T.tolist():
            out.setdefault(slot, set()).add(i)
        return out

    def candidates(self, query: Query, postings: dict[int, set[int]], n_texts: int) -> set[int]:
        if query is None:
            return set(range(n_texts))
        hits = [[postings.get(self._number[_code(t)], set()) for t in part] for part in query]
        return set().union(*(set.intersection(*part) for part in hits))


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = ALL_RULES) -> DataFrame:
    """Every secret in each text of ``docs``.

    Returns one row per row of ``docs``: ``doc_id`` and ``spans``, an array of
    (kind, start, end) in code points, end exclusive, sorted by start and then
    by the rules' order.  Matches of one rule do not overlap; those of several
    rules may.  A null or empty text has no spans; a null or repeated
    ``doc_id`` is returned as it is.  Other columns are ignored.
    """
    queries = [trigram_query(r.pattern) for r in rules]
    kinds = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches):
        index = TrigramIndex(queries)
        patterns = [r.compiled() for r in rules]
        for batch in batches:
            for first, end, data, bounds in text_blocks(batch.column("text")):
                postings = index.postings(data, bounds)
                found: list[list] = [[] for _ in range(end - first)]
                texts: dict[int, str] = {}
                for order, (rule, pattern, query) in enumerate(zip(rules, patterns, queries)):
                    for i in index.candidates(query, postings, end - first):
                        if i not in texts:
                            texts[i] = data[bounds[i] : bounds[i + 1]].tobytes().decode("utf-8", "replace")
                        for m in pattern.finditer(texts[i]):
                            if m.end(rule.group) - m.start(rule.group) >= rule.min_length:
                                found[i].append((m.start(), order, m.end()))
                rows = [[{"kind": rules[o].kind, "start": s, "end": e} for s, o, e in sorted(x)] for x in found]
                ids = batch.column("doc_id").slice(first, end - first)
                yield pa.RecordBatch.from_arrays([ids, pa.array(rows, kinds)], names=["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scan, "doc_id long, spans array<struct<kind: string, start: long, end: long>>"
    )


def _joined(spans):
    parts = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
    return F.array_join(parts, ",")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets per document: counts of the three common kinds, and all spans.

    ``base_sha256`` is a fingerprint of the common kinds' spans, so that two
    scans can be compared without showing where the secrets are.
    """
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
    kinds = [r.kind for r in BASE_RULES]

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(kinds))
    return found.select(
        "doc_id", *map(count, kinds), F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans")
    )
