"""Words of many texts as numbers: 64-bit hashes in one array."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

#: Odd multipliers: a sum of products of word hashes names a sequence of words.
BASE = 0x9E3779B97F4A7C15
#: Which bytes part words: ASCII white space.
SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
#: Masks that keep the first 0 to 8 bytes of a little-endian number.
FIRST = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(hashes of all words, number of words of each text). Words of up to 16 bytes
    are read as two numbers, all at once; longer ones are hashed one by one."""
    joined = b" ".join([b"", *texts, b" " * 16])
    gap = SPACE[np.frombuffer(joined, np.uint8)]
    edges = np.flatnonzero(gap[1:] != gap[:-1]) + 1
    start, end = edges[::2], edges[1::2]
    size = end - start
    eight = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))  # the 8 bytes from each place on
    low, high = eight[start] & FIRST[np.minimum(size, 8)], eight[start + 8] & FIRST[np.clip(size - 8, 0, 8)]
    hashes = mix(mix(low + size.astype(np.uint64) * np.uint64(BASE)) + high)
    for i in np.flatnonzero(size > 16).tolist():
        hashes[i] = xxh3_64_intdigest(joined[start[i]:end[i]])
    ends = np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)
    return hashes, np.diff(np.searchsorted(start, ends), prepend=0)


def sequences(hashes: np.ndarray, n: int) -> np.ndarray:
    """One number for the n words from each place on."""
    total = np.zeros(max(len(hashes) - n + 1, 0), np.uint64)
    for k, factor in enumerate(powers(BASE, n)):
        total += hashes[k:k + len(total)] * factor
    return mix(total)
