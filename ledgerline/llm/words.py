"""Words and word runs of whole Arrow text columns, as NumPy arrays.

Texts are handled as UTF-8 bytes.  Every function works on all texts of a
block at once; ``text_blocks`` bounds a block by its bytes, so memory does not
depend on how long the texts of a batch are (one very long text is a block of
its own).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 500_000  # arrays made from a block take up to 30 times as much

BASE = 0x9E3779B97F4A7C15 | 3  # odd, so it has an inverse modulo 2**64
INVERSE = pow(BASE, -1, 2**64)
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

# Bytes that end a word when words are whatever stands between white space.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
# Letters and digits; every byte of a non-ASCII character counts as a letter.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_powers: dict[int, np.ndarray] = {}


def powers_of(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0..n-1 modulo 2**64, kept between calls."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, BLOCK_BYTES + 1), base, dtype=np.uint64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        if n <= BLOCK_BYTES + 1:
            _powers[base] = known
    return known[:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits (the splitmix64 finaliser)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into blocks of whole texts.

    Yields (first row, end row, bytes, bounds): text i of the block is
    ``bytes[bounds[i]:bounds[i + 1]]``.  A null text counts as empty.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    n = len(texts)
    if not n:
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + n + 1]
    content = texts.buffers()[2]
    data = np.frombuffer(content, dtype=np.uint8) if content is not None and content.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        end = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        end = min(n, max(end, first + 1))
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lower-case A-Z and leave every other byte alone."""
    return _LOWER[data]


def lower_latin(data: np.ndarray) -> np.ndarray:
    """Lower-case A-Z and the accented letters of Western European languages.

    In UTF-8 those are two bytes, C3 80 to C3 9E in capitals (C3 97 is the
    multiplication sign) and 32 more in small letters.
    """
    low = _LOWER[data]
    second = np.flatnonzero(data[:-1] == 0xC3) + 1
    capital = second[(data[second] <= 0x9E) & (data[second] != 0x97)]
    low[capital] += 32
    return low


def find_words(data: np.ndarray, bounds: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and the first word of each text.

    ``first`` has one entry more than there are texts: text i holds the words
    ``first[i]`` to ``first[i + 1] - 1``.
    """
    inside = in_word[data]
    padded = np.concatenate(([False], inside, [False]))
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[bounds] = True
    starts = np.flatnonzero(inside & (~padded[:-2] | cut[:-1]))
    ends = np.flatnonzero(inside & (~padded[2:] | cut[1:])) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``data[start:end]`` for each span; equal bytes hash alike."""
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers_of(BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers_of(INVERSE, len(data) + 1)[starts])


def hash_runs(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``size`` consecutive words that lies within one text.

    Returns the hashes and, for each run, the number of its first word.
    """
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    runs = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        runs = runs * np.uint64(BASE) + words[k : k + n]
    left = np.repeat(first[1:], np.diff(first))[:n] - np.arange(n)
    at = np.flatnonzero(left >= size)
    return mix(runs[at]), at


def shingle_sets(data: np.ndarray, bounds: np.ndarray, in_word: np.ndarray, size: int) -> list[np.ndarray]:
    """Each text's sorted set of distinct word shingles, as 64-bit hashes.

    A text with fewer than ``size`` words has its whole word sequence as its
    one shingle; a text without words has an empty set.
    """
    starts, ends, first = find_words(data, bounds, in_word)
    words = hash_spans(data, starts, ends)
    runs, at = hash_runs(words, first, size)
    cuts = np.searchsorted(at, first)
    sets = []
    for i in range(len(bounds) - 1):
        if cuts[i + 1] > cuts[i]:
            sets.append(np.unique(runs[cuts[i] : cuts[i + 1]]))
        else:
            whole = words[first[i] : first[i + 1]]
            few = hash_runs(whole, np.array([0, len(whole)]), len(whole))[0] if len(whole) else whole
            sets.append(few ^ np.uint64(len(whole)))
    return sets
