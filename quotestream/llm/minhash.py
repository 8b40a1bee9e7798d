"""Word shingles and HyperMinHash sketches of texts.

A sketch holds one register per bucket.  A register keeps the smallest hash that fell
into the bucket in compressed form: its number of leading zeros and the first mantissa
bits after the leading one.  Two texts agree in a register with a probability equal to
the Jaccard similarity of their shingle sets, plus a small chance of collision.
"""

from __future__ import annotations

import numpy as np

from quotestream.llm.hashing import hash_words, mix, sorted_distinct

#: Registers of a sketch, and mantissa bits kept in each.
BUCKETS = 256
MANTISSA_BITS = 10
#: Times the whole set is dealt over the buckets before the buckets that are still
#: empty take the minimum of the whole set under a hash of their own.
DEALS = 4

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_BUCKET_STARTS = np.arange(BUCKETS, dtype=np.uint64) << np.uint64(56)
_LOW = np.uint64((1 << 56) - 1)
_SEEDS = mix(np.arange(1, DEALS + BUCKETS + 1, dtype=np.uint64) * _FACTOR)


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's shingles of ``size`` words.

    A-Z are lower-cased and words end at ASCII white space.  A text with fewer words is
    one shingle as a whole; a text without words (or null) has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = hash_words(words)
    width = min(size, len(words))
    shingles = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        shingles = shingles * _FACTOR + hashes[i:len(words) - width + 1 + i]
    return sorted_distinct(mix(shingles))


def registers(shingles: np.ndarray) -> np.ndarray:
    """The ``BUCKETS`` compressed registers of a non-empty shingle set, as uint16.

    Small sets leave buckets empty.  Dealing the set again under another hash, and at
    last giving each empty bucket the whole set, fills them in a way that depends on the
    sets alone, so agreement stays as likely as the similarity for sets of any size.
    """
    smallest = np.empty(BUCKETS, np.uint64)
    empty = np.ones(BUCKETS, bool)
    for seed in _SEEDS[:DEALS]:
        dealt = np.sort(mix(shingles ^ seed))
        first = np.searchsorted(dealt, _BUCKET_STARTS)
        filled = np.append(first[1:], len(dealt)) > first
        take = filled & empty
        smallest[take] = dealt[first[take]] & _LOW
        empty &= ~filled
        if not empty.any():
            break
    left = np.flatnonzero(empty)
    step = 1 + 2**20 // len(shingles)
    for start in range(0, len(left), step):
        some = left[start:start + step]
        smallest[some] = mix(shingles ^ _SEEDS[DEALS + some, None]).min(axis=1) >> np.uint64(8)
    # A double's exponent is the position of the leading one, its fraction what follows.
    bits = smallest.astype(np.float64).view(np.uint64) >> np.uint64(52 - MANTISSA_BITS)
    return (bits & np.uint64(0xFFFF)).astype(np.uint16)


def estimate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Jaccard estimates for rows of registers, corrected for registers that agree by
    chance: two different minima share exponent and mantissa in about 1 of
    ``3 * 2**MANTISSA_BITS / 2`` cases."""
    agree = (left == right).mean(axis=-1)
    chance = 2 / (3 * 2**MANTISSA_BITS)
    return np.clip((agree - chance) / (1 - chance), 0, 1)
