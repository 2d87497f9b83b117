"""Fingerprints of texts from their least expected passages.

Every window of WINDOW bytes has an entropy. How often each entropy level occurs in
the corpus gives its rarity. Where one window stays the rarest among its neighbours
for long enough, it becomes a feature. Features go into a chain of Bloom filters,
a new one whenever the last is full, and two chains are compared by how many bits
they share beyond chance.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlake.llm.batches import slices, with_columns
from fundlake.llm.shingles import mix, text_bytes

#: Bytes of a window, which is also the number of neighbours it is ranked among.
WINDOW = 32
#: How many of the neighbourhoods a window has to lead to become a feature.
LEADS = 8
#: Text bytes ranked at a time; the ranking needs about a hundred times as much memory.
RANKED_BYTES = 1 << 19
#: Bytes on both sides that can decide whether a window becomes a feature.
AROUND = 4 * WINDOW
#: Entropy levels; windows below LEAST_LEVEL are mostly one repeated character.
LEVELS, LEAST_LEVEL = 256, 64
#: Bits of a filter, features in it and bits that each feature sets.
FILTER_BITS, FILTER_FEATURES, FEATURE_BITS = 2048, 160, 5

# n * log(n) in whole thousandths: sums of them give a window's entropy exactly.
_NLOGN = np.round([1000 * n * np.log(n) if n else 0 for n in range(WINDOW + 1)]).astype(np.int64)
_GAIN = np.diff(_NLOGN)


def entropy_levels(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The entropy level of the window that begins at each byte; -1 where it would
    run past its text or holds next to nothing."""
    levels = np.full(len(data), -1, dtype=np.int16)
    if len(data) < WINDOW:
        return levels
    before, after = np.zeros(len(data), dtype=np.uint8), np.zeros(len(data), dtype=np.uint8)
    for distance in range(1, WINDOW):
        same = data[distance:] == data[:-distance]
        before[distance:] += same
        after[:-distance] += same
    sums = np.empty(len(data) - WINDOW + 1, dtype=np.int64)
    sums[0] = _GAIN[before[:WINDOW]].sum()
    sums[1:] = sums[0] + np.cumsum(_GAIN[before[WINDOW:]] - _GAIN[after[: len(sums) - 1]])
    levels[: len(sums)] = (LEVELS - 1) - sums * (LEVELS - 1) // _NLOGN[WINDOW]
    levels[levels < LEAST_LEVEL] = -1
    ends = np.repeat(offsets[1:], np.diff(offsets))
    levels[np.arange(len(data)) + WINDOW > ends] = -1
    return levels


def _pieces(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray, int]]:
    """The texts in pieces of RANKED_BYTES with what lies around: the places in the piece
    that are its own, its bytes, the texts' offsets in it, and where it begins."""
    for at in range(0, len(data), RANKED_BYTES):
        low, high = max(at - AROUND, 0), min(at + RANKED_BYTES + AROUND, len(data))
        yield slice(at - low, min(at + RANKED_BYTES, len(data)) - low), data[low:high], np.clip(offsets, low, high) - low, low


def level_counts(docs: DataFrame, text: str = "text") -> list[int]:
    """How often each entropy level occurs in all texts: one total per level."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LEVELS + 1, dtype=np.int64)
        for part in slices(batches, text, RANKED_BYTES):
            for own, data, offsets, _ in _pieces(*text_bytes(part[text])):
                total += np.bincount(entropy_levels(data, offsets)[own] + 1, minlength=LEVELS + 1)
        yield pa.RecordBatch.from_arrays([pa.array(range(LEVELS)), pa.array(total[1:])], names=["level", "n"])

    found = dict(docs.select(text).mapInArrow(count, "level long, n long").groupBy("level").agg(F.sum("n")).collect())
    return [found.get(k, 0) for k in range(LEVELS)]


def _leading_windows(data: np.ndarray, offsets: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Places of the windows that lead at least LEADS of the runs of WINDOW
    neighbouring windows, the leftmost of equally rare ones."""
    # An empty block at each end, so that the first and last text have as many runs as others.
    blocks = -(-len(data) // WINDOW) + 2
    place = np.arange(blocks * WINDOW, dtype=np.int64)
    rank = np.full(len(place), LEVELS, dtype=np.int64)
    rank[WINDOW : WINDOW + len(data)] = ranks[entropy_levels(data, offsets)]
    both = (rank << 40 | place).reshape(blocks, WINDOW)
    from_left = np.minimum.accumulate(both, axis=1).ravel()
    from_right = np.minimum.accumulate(both[:, ::-1], axis=1)[:, ::-1].ravel()
    # The lead of a run is the smaller of what its two blocks contribute to it.
    lead = np.minimum(from_right[: -WINDOW + 1], from_left[WINDOW - 1 :])
    starts = np.flatnonzero(np.diff(lead, prepend=-1))
    won = np.diff(starts, append=len(lead))
    lead = lead[starts]
    return (lead[(won >= LEADS) & (lead >> 40 < LEVELS)] & ((1 << 40) - 1)) - WINDOW


def _features(data: np.ndarray, offsets: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the features in text order, and the text that each belongs to."""
    found, owners = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int64)]
    for own, part, part_offsets, low in _pieces(data, offsets):
        places = _leading_windows(part, part_offsets, ranks)
        places = places[(places >= own.start) & (places < own.stop)]
        hashes = np.zeros(len(places), dtype=np.uint64)
        for words in part[places[:, None] + np.arange(WINDOW)].view("<u8").reshape(-1, WINDOW // 8).T:
            hashes = mix(hashes ^ words) + words
        found.append(hashes)
        owners.append(np.searchsorted(offsets, places + low, side="right") - 1)
    return np.concatenate(found), np.concatenate(owners)


def digests(column: pa.Array, ranks: np.ndarray) -> list[bytes]:
    """The chained filters of each text, end to end; empty for an empty text. A text
    without a feature of its own counts as one feature as a whole."""
    data, offsets = text_bytes(column)
    hashes, owners = _features(data, offsets, ranks)
    bounds = np.searchsorted(owners, np.arange(len(column) + 1))
    out = []
    for k in range(len(column)):
        own = hashes[bounds[k] : bounds[k + 1]]
        if not len(own):
            whole = data[offsets[k] : offsets[k + 1]].tobytes()
            if not whole:
                out.append(b"")
                continue
            own = np.frombuffer(hashlib.blake2b(whole, digest_size=8).digest(), dtype="<u8")
        _, first = np.unique(own, return_index=True)
        own = own[np.sort(first)]
        number = np.arange(len(own)) // FILTER_FEATURES
        bits = np.zeros((number[-1] + 1, FILTER_BITS), dtype=np.uint8)
        for turn in range(FEATURE_BITS):
            bits[number, (own >> np.uint64(11 * turn)) % np.uint64(FILTER_BITS)] = 1
        out.append(np.packbits(bits, axis=1).tobytes())
    return out


def add_fingerprints(docs: DataFrame, counts: list[int], names: dict[str, str], keep: list[str] | None = None) -> DataFrame:
    """Adds the fingerprints of whole texts as base 64; `names` gives the new column for
    each text column. `counts` comes from level_counts; fingerprints made with the same
    counts can be compared. A null text counts as empty and has an empty fingerprint."""
    ranks = np.append(np.argsort(np.argsort(counts, kind="stable"), kind="stable"), LEVELS)
    encode = lambda column: pa.array([base64.b64encode(d).decode() for d in digests(column, ranks)], type=pa.string())
    compute = lambda part: [encode(part[text]) for text in names]
    return with_columns(docs, next(iter(names)), [T.StructField(n, T.StringType()) for n in names.values()], compute, keep, RANKED_BYTES)


def likeness(one: str | None, other: str | None) -> float:
    """From 0 to 1: for each filter of the shorter chain, the shared bits beyond
    chance with the best match of the other chain, weighted by set bits. Two empty
    fingerprints are alike; an empty one is unlike any other."""
    if not one or not other:
        return float((one or "") == (other or ""))
    a, b = sorted((np.frombuffer(base64.b64decode(x), dtype=np.uint8).reshape(-1, FILTER_BITS // 8) for x in (one, other)), key=len)
    in_b = np.bitwise_count(b).sum(axis=1, dtype=np.int64)
    total = weight = 0.0
    for part in a:
        in_a = int(np.bitwise_count(part).sum(dtype=np.int64))
        chance = in_a * in_b / FILTER_BITS
        shared = np.bitwise_count(part & b).sum(axis=1, dtype=np.int64)
        best = ((shared - chance) / np.maximum(np.minimum(in_a, in_b) - chance, 1e-9)).max()
        total, weight = total + in_a * min(max(best, 0.0), 1.0), weight + in_a
    return total / weight


def add_likeness(rows: DataFrame, one: str, other: str, name: str) -> DataFrame:
    """Adds the likeness of two fingerprint columns as the column `name`."""
    compute = lambda part: [pa.array(list(map(likeness, part[one].to_pylist(), part[other].to_pylist())), type=pa.float64())]
    return with_columns(rows, one, [T.StructField(name, T.DoubleType())], compute)
