"""Sets of word shingles, as sorted arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from lapsewatch.llm.textblocks import hasher, mix, utf8, word_bounds

#: Words in a shingle.
WIDTH = 5

#: An odd factor for each place in a shingle, so that word order counts.
_PLACES = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every text, sorted, and where each text's set begins.

    Words are what stands between ASCII white space, with A-Z read as a-z.  A
    text of fewer than ``width`` words has one shingle, its whole sequence; a
    text without words has none.
    """
    data, offsets = utf8(texts)
    starts, ends, first = word_bounds(data, offsets)
    words = hasher(data)(starts, ends)
    full = np.zeros(len(words), np.uint64)
    if len(words) >= width:
        part = full[:len(words) - width + 1]
        for k in range(width):
            part += words[k:len(words) - width + 1 + k] * _PLACES[k]
    full = mix(full + np.uint64(width))
    sets, sizes = [], np.zeros(len(offsets), np.int64)
    for i in range(len(offsets) - 1):
        a, b = first[i], first[i + 1]
        if b - a >= width:
            found = np.sort(full[a:b - width + 1])
            keep = np.empty(len(found), bool)
            keep[0] = True
            np.not_equal(found[1:], found[:-1], out=keep[1:])
            found = found[keep]
        elif b > a:
            found = mix((words[a:b] * _PLACES[:b - a]).sum(keepdims=True) + np.uint64(b - a))
        else:
            continue
        sets.append(found)
        sizes[i + 1] = len(found)
    return np.concatenate(sets) if sets else np.zeros(0, np.uint64), np.cumsum(sizes)


_FACTORS = mix(np.arange(1000, 2000, dtype=np.uint64)) | np.uint64(1)
_SHIFTS = mix(np.arange(5000, 6000, dtype=np.uint64))


def signatures(values: np.ndarray, first: np.ndarray, places: int) -> np.ndarray:
    """The minimum of each set under ``places`` hash functions: one row of uint32 for each set.

    Empty sets get a row of zeros; the caller leaves them out.
    """
    out = np.zeros((len(first) - 1, places), np.uint32)
    some = np.flatnonzero(first[1:] > first[:-1])
    if len(some):
        for k in range(places):
            least = np.minimum.reduceat(values * _FACTORS[k] ^ _SHIFTS[k], first[some])
            out[some, k] = mix(least) >> np.uint64(32)
    return out
