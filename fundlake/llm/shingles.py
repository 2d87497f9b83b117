"""Word shingles of whole texts as 64-bit hashes, computed for many texts at once.

Words are maximal runs of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return, with A-Z lower-cased. Everything works on the
UTF-8 bytes of an Arrow string column, so no Python object is made per word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at a time; bounds the working memory beside the text itself.
CHUNK_BYTES = 1 << 20
#: Bits of a shingle hash; the bits above them are free for a frequency level.
HASH_BITS = 58

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32
_LOWER = np.where(_SPACE, 0, _LOWER + 1).astype(np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column, end to end, and the offsets of its
    rows in them. A null text counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or offsets[0] == offsets[-1]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(32))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One hash per word, in text order, and the offsets of each text's words."""
    space = _SPACE[data]
    first = ~space
    first[1:] &= space[:-1]
    begins = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[begins] = ~space[begins]
    starts = np.flatnonzero(first)
    bounds = np.searchsorted(starts, offsets)
    hashes = np.empty(len(starts), dtype=np.uint64)
    powers = np.ones(64, dtype=np.uint64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(starts, starts[at] + CHUNK_BYTES)))
        low, high = starts[at], starts[to] if to < len(starts) else len(data)
        own = starts[at:to] - low
        lengths = np.diff(own, append=high - low)
        place = np.arange(high - low) - np.repeat(own, lengths)
        if (longest := int(lengths.max())) > len(powers):
            powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(longest - 1, _BASE)]), dtype=np.uint64)
        elif powers[1] == 1:
            powers = np.cumprod(np.concatenate([[np.uint64(1)], np.full(63, _BASE)]), dtype=np.uint64)
        hashes[at:to] = np.add.reduceat(_LOWER[data[low:high]] * powers[place], own)
        at = to
    return mix(hashes), bounds


def shingle_hashes(column: pa.Array | pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `width` words, repeats included, and the offsets of
    each text's hashes. A text with fewer words, but at least one, has a single
    shingle: its whole word sequence. A text without words has none."""
    words, bounds = word_hashes(*text_bytes(column))
    counts = np.diff(bounds)
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    ends = np.concatenate([[0], np.cumsum(sizes)])
    at = np.arange(ends[-1]) + np.repeat(bounds[:-1] - ends[:-1], sizes)
    length = np.repeat(np.minimum(counts, width), sizes)
    total = length.astype(np.uint64)
    for k in range(width):
        inside = length > k
        total = np.where(inside, (total + words[np.where(inside, at + k, 0)]) * _BASE, total)
    return mix(total) >> np.uint64(64 - HASH_BITS), ends
