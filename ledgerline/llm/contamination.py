"""Benchmark decontamination: find benchmark items in whole texts by SimHash.

Windows about as long as an item are slid over every text, and each one whose
fingerprint differs from the item's in ``RADIUS`` bits at most is a candidate;
an index by blocks of bits finds all of these.

An edit can change more bits than that.  But a copy that is similar enough still
holds a run of the item's words unchanged, and the similarity says how long that
run is at least (``sure_run``).  So every item also gives the fingerprints of all
its windows of that size, and equal ones miss no copy, wherever it was edited or
cut off.  All candidates are verified by the exact similarity of word shingles,
weighted by how often each occurs.

Documents are never shuffled: the items, in blocks of a fixed number, travel
to the texts.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.columns import with_text_column
from ledgerline.llm.words import ALPHANUMERIC, find_words, hash_runs, hash_spans, lower_latin

SHINGLE = 5
SIMILARITY = 0.8
ITEM_BLOCK = 20_000  # items that are sent to the texts at once
WINDOWS = (5, 7, 10, 14, 20)  # words; sums of a window must fit into a byte
LOOKUP_BITS = 22
LONGEST_WINDOW = 255  # for the same reason
RADIUS = 3  # bits in which fingerprints of item-sized windows may differ
BLOCK_BITS = 64 // (RADIUS + 1)

MATCHES = T.ArrayType(
    T.StructType(
        [
            T.StructField("item_id", T.LongType()),
            T.StructField("first_word", T.LongType()),
            T.StructField("n_words", T.LongType()),
            T.StructField("similarity", T.DoubleType()),
        ]
    )
)
# Each bit of a byte, moved to a byte of its own.
_SPREAD = sum(((np.arange(256, dtype=np.uint64) >> np.uint64(j)) & np.uint64(1)) << np.uint64(8 * j) for j in range(8))
_EACH_BYTE = np.uint64(0x0101010101010101)


def _words(data: np.ndarray, bounds: np.ndarray):
    low = lower_latin(data)
    starts, ends, first = find_words(low, bounds, ALPHANUMERIC)
    return hash_spans(low, starts, ends), first


def bit_sums(words: np.ndarray) -> np.ndarray:
    """Running counts of each hash bit: 8 rows, each with 8 counts side by side in a number."""
    sums = np.zeros((8, len(words) + 1), dtype=np.uint64)
    for k in range(8):
        np.cumsum(_SPREAD[(words >> np.uint64(8 * k)) & np.uint64(255)], out=sums[k, 1:])
    return sums


def fingerprints(sums: np.ndarray, size: int) -> np.ndarray:
    """SimHash of each window of ``size`` words: the bits that most of its words have.

    Differences of running sums are exact even where those have overflowed,
    because a window's own counts fit into their bytes.
    """
    out = np.zeros(max(0, sums.shape[1] - size), dtype=np.uint64)
    to_top = _EACH_BYTE * np.uint64(127 - size // 2)
    for k in range(8):
        top = (sums[k, size:] - sums[k, : len(out)] + to_top) >> np.uint64(7)
        out |= (top & _EACH_BYTE) << np.uint64(k)
    return out


def shingle_similarity(a: Counter, b: Counter) -> float:
    """Shared shingles over all shingles, each as often as it occurs."""
    shared = sum((a & b).values())
    return shared / (sum(a.values()) + sum(b.values()) - shared)


def _runs(words: np.ndarray) -> np.ndarray:
    return hash_runs(words, np.array([0, len(words)]), SHINGLE)[0]


def sure_run(n_words: int) -> int:
    """Words in a row that every similar copy of an item of ``n_words`` leaves unchanged.

    A copy lacks at most a fifth of the shingles.  To break a run in two takes
    all shingles across the break, one less than a shingle has words.
    """
    shingles = n_words - SHINGLE + 1
    most = int(shingles * (1 - Fraction(str(SIMILARITY))))
    return SHINGLE - 1 + min(-(-(shingles - lost) // (lost // (SHINGLE - 1) + 1)) for lost in range(most + 1))


def best_passage(item: np.ndarray, text: np.ndarray, middle: float) -> tuple[int, int]:
    """First and end shingle of the part of ``text`` that is most like ``item``.

    Both are shingle hashes.  A part is similar enough exactly if its shared
    shingles, less ``SIMILARITY`` for each other one, reach ``SIMILARITY`` times
    the item's, so the part with the largest such sum decides.  Of shingles that
    the text repeats more often than the item, those nearest to ``middle`` count.
    """
    place = np.arange(len(text))
    order = np.lexsort((np.abs(place - middle), text))
    ordered, known = text[order], np.sort(item)
    earlier = place - np.searchsorted(ordered, ordered)
    times = np.searchsorted(known, ordered, side="right") - np.searchsorted(known, ordered)
    worth = np.empty(len(text))
    worth[order] = np.where(earlier < times, 1.0, -SIMILARITY)
    sums = np.concatenate(([0.0], np.cumsum(worth)))
    end = int(np.argmax(sums - np.minimum.accumulate(sums)))
    return int(np.argmin(sums[: end + 1])), end


def item_window(n_words: int) -> int:
    """Size of the windows for an item: its own length, or up to a quarter less.

    Items of similar length share a size, so that few sizes are slid over the texts.
    """
    size = SHINGLE
    while (larger := size + size // 4 + 1) <= min(n_words, LONGEST_WINDOW):
        size = larger
    return size


def _bit_block(prints: np.ndarray, number: int) -> np.ndarray:
    return ((prints >> np.uint64(BLOCK_BITS * number)) & np.uint64((1 << BLOCK_BITS) - 1)).astype(np.int64)


class HammingIndex:
    """Finds every stored fingerprint within ``RADIUS`` bits of a given one.

    Fingerprints have one block of bits more than bits may differ, so those
    within the radius agree in a whole block.
    """

    def __init__(self, prints: np.ndarray):
        self.prints, self.blocks = prints, []
        for number in range(RADIUS + 1):
            value = _bit_block(prints, number)
            times = np.bincount(value, minlength=1 << BLOCK_BITS)
            self.blocks.append((np.argsort(value, kind="stable"), times.astype(np.int32), np.cumsum(times) - times))

    def near(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each pair within the radius once: place in ``prints``, stored entry, differing bits."""
        found = []
        for number, (order, stored, begins) in enumerate(self.blocks):
            value = _bit_block(prints, number)
            at = np.flatnonzero(stored[value])
            times = stored[value[at]]
            entry = order[np.repeat(begins[value[at]] - np.cumsum(times) + times, times) + np.arange(times.sum())]
            at = np.repeat(at, times)
            differing = prints[at] ^ self.prints[entry]
            bits = np.bitwise_count(differing)
            new = np.flatnonzero(bits <= RADIUS)
            for earlier in range(number):  # a pair that agrees there has been found already
                new = new[_bit_block(differing[new], earlier) != 0]
            found.append((at[new], entry[new], bits[new]))
        return tuple(map(np.concatenate, zip(*found)))


def _nearest_of_each_run(text: np.ndarray, start: np.ndarray, item: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Of windows that match an item at one place after the other, the nearest one's index."""
    order = np.lexsort((start, item, text))
    text, start, item, bits = text[order], start[order], item[order], bits[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (np.diff(text) != 0) | (np.diff(item) != 0) | (np.diff(start) > 1)
    run = np.cumsum(new)
    best = np.lexsort((bits, run))
    return order[best[np.flatnonzero(new)]]


class ItemIndex:
    """Fingerprints of a bounded number of items, by window size."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items, found, whole = [], defaultdict(list), defaultdict(list)
        for item_id, text in items:
            data = np.frombuffer((text or "").encode(), np.uint8)
            words, _ = _words(data, np.array([0, len(data)]))
            if len(words) < SHINGLE:
                continue
            sums, long = bit_sums(words), item_window(len(words))
            for offset in {0, len(words) - long}:
                whole[long].append((fingerprints(sums[:, offset:], long)[0], len(self.items), offset))
            size = max(w for w in WINDOWS if w <= sure_run(len(words)))
            prints = fingerprints(sums, size)
            found[size].append((prints, np.full(len(prints), len(self.items)), np.arange(len(prints))))
            self.items.append((item_id, len(words), _runs(words)))
        self.windows = {}
        for size, entries in found.items():
            prints, item, offset = map(np.concatenate, zip(*entries))
            order = np.argsort(prints, kind="stable")
            likely = np.zeros(1 << LOOKUP_BITS, dtype=bool)
            likely[prints & np.uint64(len(likely) - 1)] = True
            self.windows[size] = likely, prints[order], item[order], offset[order]
        self.whole = {}
        for size, entries in whole.items():
            prints, item, offset = zip(*entries)
            self.whole[size] = HammingIndex(np.array(prints, np.uint64)), np.array(item), np.array(offset)

    def candidates(self, words: np.ndarray, first: np.ndarray) -> set[tuple[int, int, int]]:
        """(text, first word, item) for every window whose fingerprint is near enough to an item's."""
        found = set()
        sums = bit_sums(words)
        for size, (index, item, offset) in self.whole.items():
            at, entry, bits = index.near(fingerprints(sums, size))
            text = np.searchsorted(first, at, side="right") - 1
            inside = at + size <= first[text + 1]
            text, start, item, bits = text[inside], (at - offset[entry])[inside], item[entry][inside], bits[inside]
            best = _nearest_of_each_run(text, start, item, bits)
            found.update(zip(text[best].tolist(), start[best].tolist(), item[best].tolist()))
        for size, (likely, known, item, offset) in self.windows.items():
            prints = fingerprints(sums, size)
            at = np.flatnonzero(likely[prints & np.uint64(len(likely) - 1)])
            begin = np.searchsorted(known, prints[at])
            times = np.searchsorted(known, prints[at], side="right") - begin
            text = np.searchsorted(first, at, side="right") - 1
            times[at + size > first[text + 1]] = 0
            entry = np.repeat(begin - np.cumsum(times) + times, times) + np.arange(times.sum())
            starts = np.repeat(at, times) - offset[entry]
            found.update(zip(np.repeat(text, times).tolist(), starts.tolist(), item[entry].tolist()))
        return found

    def matches(self, data: np.ndarray, bounds: np.ndarray) -> list[list[dict]]:
        """The items that each text holds, with the best place of each."""
        words, first = _words(data, bounds)
        best: list[dict] = [{} for _ in range(len(bounds) - 1)]
        for text, start, item in sorted(self.candidates(words, first)):
            item_id, size, shingles = self.items[item]
            # Words that were put in or left out move the ends of a copy by a quarter of its length at most.
            begin, end = max(start - size // 4 - 1, first[text]), min(start + size + size // 4 + 1, first[text + 1])
            runs = _runs(words[begin:end])
            one, last = best_passage(shingles, runs, start - begin + (size - SHINGLE) / 2)
            similarity = shingle_similarity(Counter(shingles.tolist()), Counter(runs[one:last].tolist()))
            if similarity >= SIMILARITY and similarity > best[text].get(item, {"similarity": 0})["similarity"]:
                place = {"item_id": item_id, "first_word": int(begin + one - first[text]), "n_words": last - one + SHINGLE - 1}
                best[text][item] = place | {"similarity": similarity}
        return [[x[item] for item in sorted(x)] for x in best]


def find_benchmark_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` with the column ``benchmark_items``: the items that each text holds.

    One row per row of ``docs``, all columns kept.  An entry has ``item_id``,
    the place in words, and the similarity (0.8 or more on five-word shingles).
    Case, punctuation and white space don't matter.  Null and empty texts hold
    nothing; items with fewer than five words have no shingle and are never
    found; items with equal texts are all reported.
    """
    items = items.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    n_blocks = -(-items.count() // ITEM_BLOCK) or 1
    out = docs.withColumn("benchmark_items", F.array().cast(MATCHES))
    more = "more_benchmark_items"
    while more in docs.columns:
        more += "_"
    for block in range(n_blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).collect()
        index = ItemIndex(sorted(map(tuple, rows), key=repr))
        out = with_text_column(out, more, MATCHES, index.matches)
        out = out.withColumn("benchmark_items", F.concat("benchmark_items", more))
    return out.drop(more)


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that stands in a document, with its place there."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_benchmark_items(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.select("doc_id", F.inline("benchmark_items"))
