"""Near-copy join: link texts whose word shingles have a high Jaccard similarity.

The block join loses no pair.  Two sets that are similar enough differ in at most d
shingles, where d follows from their sizes.  A set's shingles are dealt over
more than d blocks and each block is XOR-hashed, so a differing shingle changes
one block only and some block must stay equal.  Texts of the same size band
that share a block are candidates.

Each text also has a parity sketch: every shingle flips one of its bits.  The
Hamming distance of two sketches never exceeds the number of differing
shingles, which rules most false candidates out before the sets themselves are
compared.

Most texts of a corpus resemble no other, and they leave early: similar sets
share one of a few min-hash values except with a chance of about 1e-12, so only
texts that share one are kept for the join.

Groups of copies are never expanded into pairs.  Equal sets are one node from
the start.  In each round a few leaders per block are compared with its other
members; a block is done once all its members are linked or have been leaders.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.llm.components import connected_components, saved
from ledgerline.llm.words import BASE, NOT_SPACE, lower_ascii, mix, shingle_sets, text_blocks
from ledgerline.operators.layout import broadcast_if_small
from ledgerline.session import checkpoint_root

SKETCH_WORDS = 16  # of 64 bits
BAND_GROWTH = 1.2
SCHEMES = 12  # ways to deal shingles over blocks before single shingles are used
LEADER_GROWTH = 32
MISSED = 1e-12  # chance that the min-hash test loses a pair that is just similar enough
SKETCH_ROWS = 100_000  # sketches that may be broadcast, about 16 MB


@dataclass(frozen=True)
class Similarity:
    """Shingles of ``words`` words; sets link at ``percent`` % shared shingles or more."""

    words: int = 5
    percent: int = 80


def _band_edges() -> np.ndarray:
    edges = [1]
    while edges[-1] < 1 << 40:
        edges.append(max(edges[-1] + 1, int(edges[-1] * BAND_GROWTH)))
    return np.array(edges)


_BANDS = _band_edges()


def block_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which two sets share at least one if they are similar enough.

    A pair is looked for in the band of its smaller set, so a set has keys in
    its own band and in those of its smallest possible partners.

    A block of very few shingles says little, so it gives no key.  There are
    some spare blocks to make up for that.  If too many blocks are left out,
    the shingles are dealt in another way as well; equal blocks are left out
    of both sets alike, so a similar pair meets in the first way in which
    either set has enough keys.
    """
    n = len(shingles)
    if not n:
        return shingles
    least = -(-n * percent // 100)
    keys = []
    for band in range(np.searchsorted(_BANDS, least, "right") - 1, np.searchsorted(_BANDS, n, "right")):
        differing = (int(_BANDS[band + 1]) - 1) * (100 - percent) // percent
        spare = (differing + 1) // 16
        blocks = differing + 1 + spare
        enough = 1 if blocks == 1 else 3 if percent >= 88 else 1
        for scheme in range(SCHEMES):
            seed = np.uint64((band * SCHEMES + scheme + 1) * 0x9E3779B97F4A7C15 % 2**64)
            values = mix(shingles ^ seed)
            at = (values % np.uint64(blocks)).astype(np.int64)
            parity = np.zeros(blocks, dtype=np.uint64)
            np.bitwise_xor.at(parity, at, mix(values))
            firm = np.bincount(at, minlength=blocks) >= enough
            keys.append(mix(parity[firm] + seed * (np.flatnonzero(firm) + 1).astype(np.uint64)))
            if blocks - firm.sum() <= spare:
                break
        else:
            keys.append(mix(shingles + np.uint64(band)))
    return np.concatenate(keys)


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """``SKETCH_WORDS`` numbers; each shingle flips one bit of one of them."""
    sketch = np.zeros(SKETCH_WORDS, dtype=np.uint64)
    spread = mix(shingles)
    bit = np.uint64(1) << (spread & np.uint64(63))
    np.bitwise_xor.at(sketch, ((spread >> np.uint64(6)) % np.uint64(SKETCH_WORDS)).astype(np.int64), bit)
    return sketch


def meeting_values(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Min-hash values, one of which two sets share if they are similar enough.

    Each value combines the smallest shingles of two or three random orders.
    """
    orders = 3 if percent >= 88 else 2
    values = math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** orders)) if percent < 100 else 1
    factors = np.random.default_rng(percent).integers(0, 1 << 63, (values * orders, 1), dtype=np.uint64) * np.uint64(2)
    smallest = np.full(values * orders, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 4096):
        np.minimum(smallest, (shingles[at : at + 4096] * (factors + np.uint64(1))).min(axis=1), out=smallest)
    joined = np.arange(values, dtype=np.uint64)
    for order in mix(smallest).reshape(values, orders).T:
        joined = mix(joined * np.uint64(BASE) + order)
    return joined


def _set_hash(shingles: np.ndarray) -> int:
    """One 64-bit number for the whole set; it stands for all texts with this set."""
    total = np.array([mix(shingles).sum(dtype=np.uint64) ^ np.uint64(len(shingles))])
    return int(mix(total).view(np.int64)[0])


def _scan(docs: DataFrame, similarity: Similarity, columns: str, row) -> DataFrame:
    """``row(set)`` of every text, after the other columns of ``docs``."""
    names = [c.split()[0] for c in columns.split(", ")]
    others = [c for c in docs.columns if c != "text"]
    kinds = [pa.list_(pa.int64()) if "array" in c else pa.int64() for c in columns.split(", ")]

    def scan(batches):
        for batch in batches:
            for begin, end, data, bounds in text_blocks(batch.column("text")):
                rows = [row(s) for s in shingle_sets(lower_ascii(data), bounds, NOT_SPACE, similarity.words)]
                own = [batch.column(c).slice(begin, end - begin) for c in others]
                new = [pa.array(list(v), k) for v, k in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays([*own, *new], names=[*others, *names])

    return docs.mapInArrow(scan, ", ".join([*(f"{c} long" for c in others), columns]))


def _similar(a, b, percent: int):
    shared = F.size(F.array_intersect(a, b))
    return shared * 100 >= (F.size(a) + F.size(b) - shared) * percent


def _may_be_similar(percent: int):
    """Whether sizes and parity sketches of two sets allow them to be similar enough."""
    words = [F.bit_count(F.get("sketch_a", F.lit(i)).bitwiseXOR(F.get("sketch_b", F.lit(i)))) for i in range(SKETCH_WORDS)]
    distance = sum(words[1:], words[0])
    return (F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent) & (
        distance * (100 + percent) <= (F.col("n_a") + F.col("n_b")) * (100 - percent)
    )


def _describe(sets: DataFrame, percent: int) -> DataFrame:
    """``node``, size ``n``, parity sketch and block keys of every set."""

    def describe(batches):
        for batch in batches:
            found = [v.values.to_numpy().view(np.uint64) for v in batch.column("shingles")]
            columns = [
                batch.column("node"),
                pa.array([len(v) for v in found], pa.int64()),
                pa.array([parity_sketch(v).view(np.int64) for v in found], pa.list_(pa.int64())),
                pa.array([block_keys(v, percent).view(np.int64) for v in found], pa.list_(pa.int64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["node", "n", "sketch", "keys"])

    return sets.mapInArrow(describe, "node long, n long, sketch array<long>, keys array<long>")


def _sharing(keyed: DataFrame) -> DataFrame:
    """The rows of ``keyed`` (key, node) whose key another node has as well."""
    shared = keyed.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).filter("low != high")
    return keyed.join(shared.select("key"), "key")


def _verify(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough."""
    first = sets.withColumnsRenamed({"node": "a", "shingles": "shingles_a"}).join(pairs, "a")
    second = sets.withColumnsRenamed({"node": "b", "shingles": "shingles_b"}).join(pairs, "b")
    both = first.join(second, ["a", "b"])
    return both.filter(_similar(F.col("shingles_a"), F.col("shingles_b"), percent)).select("a", "b")


def _link_members(members: DataFrame, sketches: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Components of all nodes that similar pairs link; ``members`` has (key, node)."""
    components = members.sparkSession.createDataFrame([], "node long, component long")
    leaders_per_key = 1
    while True:
        sizes = components.groupBy("component").agg(F.count("*").alias("size"))
        known, n_known = saved(components.join(sizes, "component"))
        components = known.select("node", "component")
        labelled = members.join(broadcast_if_small(known, n_known), "node", "left").select(
            "key", "node", F.coalesce("component", "node").alias("component"), F.coalesce("size", F.lit(1)).alias("size")
        )
        undone = labelled.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
        open_, n_open = saved(labelled.join(undone.filter("low != high").select("key"), "key"))
        if not n_open:
            return components
        # Small components lead: a node without links is done after one round.
        order = Window.partitionBy("key").orderBy("size", "node")
        leaders = open_.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= leaders_per_key)
        leaders, _ = saved(leaders.drop("place"))
        # The sketches are compared within the join, so it returns likely pairs only.
        led = leaders.join(sketches, "node").select(
            F.col("key").alias("led_key"),
            F.col("node").alias("leader"),
            F.col("component").alias("leads"),
            F.col("n").alias("n_a"),
            F.col("sketch").alias("sketch_a"),
        )
        others = open_.join(sketches, "node").withColumnsRenamed({"n": "n_b", "sketch": "sketch_b"})
        meet = (F.col("key") == F.col("led_key")) & (F.col("component") != F.col("leads")) & _may_be_similar(percent)
        pairs = others.join(led, meet).select(
            F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")
        )
        pairs, n_pairs = saved(pairs.distinct())
        if n_pairs:
            # What is linked so far goes on as links to the components' smallest nodes.
            so_far = components.select(F.col("component").alias("a"), F.col("node").alias("b"))
            components = connected_components(so_far.union(_verify(broadcast_if_small(pairs, n_pairs), sets, percent)))
        members = open_.select("key", "node").join(leaders.select("key", "node"), ["key", "node"], "left_anti")
        leaders_per_key *= LEADER_GROWTH


def near_copy_groups(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """The group of near copies that each document belongs to.

    Words stand between white space, A-Z in lower case.  Returns one row per row
    of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    ``doc_id`` that links lead to, its own included.  Null, empty and blank
    texts have no shingles and no links.  Texts under one repeated ``doc_id``
    each have their own links.  A row without ``doc_id`` may link others; its
    ``component_id`` is null if no document of its group has an id.

    ``version`` is a hash of the text, which tells rows of one ``doc_id`` apart.
    ``is_first`` marks the group's row with the smallest id (and then version), and
    rows that repeat it; a text without words is always its own first.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    texts = texts.withColumn("version", F.xxhash64("text"))

    def row(shingles):
        return len(shingles), _set_hash(shingles), meeting_values(shingles, similarity.percent).view(np.int64)

    scanned = _scan(texts, similarity, "n long, node long, meets array<long>", row).checkpoint()
    meeting = _sharing(scanned.filter("n > 0").select("node", F.explode("meets").alias("key")))
    likely, n_likely = saved(meeting.select("node").distinct())
    sets = (
        _scan(texts.select("text"), similarity, "node long, shingles array<long>", lambda s: (_set_hash(s), s.view(np.int64)))
        .join(broadcast_if_small(likely, n_likely), "node")
        .dropDuplicates(["node"])
        .checkpoint()
    )
    described = _describe(sets, similarity.percent).checkpoint()
    members, _ = saved(_sharing(described.select("node", F.explode("keys").alias("key"))).distinct())
    sketches = broadcast_if_small(described.select("node", "n", "sketch"), n_likely, SKETCH_ROWS)
    components = _link_members(members, sketches, sets, similarity.percent)
    grouped = scanned.select("doc_id", "version", F.col("n").alias("n_shingles"), "node").join(components, "node", "left")
    grouped = grouped.withColumn("component", F.coalesce("component", "node"))
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "version")
    first = grouped.filter("n_shingles > 0").groupBy("component").agg(F.min(place).alias("first"))
    return grouped.join(first, "component", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("component_id"),
        "version",
        ((F.col("n_shingles") == 0) | place.eqNullSafe(F.col("first"))).alias("is_first"),
    )


def near_copy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine in ten of their three-word shingles."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_copy_groups(docs, Similarity(words=3, percent=90)).select("doc_id", "n_shingles", "component_id")
