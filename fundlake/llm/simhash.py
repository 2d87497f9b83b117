"""Near duplicates by 64-bit fingerprints of word shingles, through an index of their bytes.

A fingerprint has a bit set where most shingle hashes have it, so texts that share most
shingles differ in few bits. If two fingerprints differ in at most d bits, at most d of
their eight bytes differ and at least 8 - d are equal.

1. Each distinct fingerprint enters an inverted index by the values of some of its bytes
   and their positions. One byte alone would list a 256th of all fingerprints, so an entry
   takes three; a few sets of positions are enough for two fingerprints with four equal
   bytes to meet.
2. In each list the equal bytes of every pair are tallied. Pairs that reach the
   guaranteed minimum are verified on all bits.
3. A list gives one link per fingerprint and not all pairs. Lists too long for one task
   are cut into parts, and every two parts meet in a task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate, chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from fundlake.llm.batches import with_columns
from fundlake.llm.components import connected_components
from fundlake.llm.tables import documents, join_class, staged

#: Text bytes that are cut into words at a time.
PIECE_BYTES = 1 << 20
#: Fingerprints that are compared with one another at a time.
LIST_ROWS = 2048

_SPACE = re.compile(rb"[ \t-\r]")
_SEED = 42


def shingle_hashes(text: bytes, width: int) -> Iterator[list[int]]:
    """The XXH64 of every run of `width` words, lower-cased and joined by spaces, in
    lists of bounded size. A text with fewer words has one run, all its words; one
    without words has none."""
    at, words, some = 0, [], False
    while at < len(text):
        cut = _SPACE.search(text, at + PIECE_BYTES)
        to = cut.start() if cut else len(text)
        words += text[at:to].lower().split()
        at = to
        if len(words) >= width:
            joined = b" ".join(words)
            starts = [0, *accumulate(len(w) + 1 for w in words)]
            yield [xxh64_intdigest(joined[a : b - 1], _SEED) for a, b in zip(starts, starts[width:])]
            words, some = words[len(words) - width + 1 :], True
    if words and not some:
        yield [xxh64_intdigest(b" ".join(words), _SEED)]


def fingerprint(text: bytes, width: int = 4) -> int:
    """The bits that are set in more than half of the shingle hashes; 0 without words."""
    ones, total = np.zeros(64, dtype=np.int64), 0
    for hashes in shingle_hashes(text, width):
        bits = np.unpackbits(np.array(hashes, dtype="<u8").view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int.from_bytes(np.packbits(2 * ones > total, bitorder="little").tobytes(), "little")


def add_fingerprint(docs: DataFrame, width: int = 4, keep: list[str] | None = None) -> DataFrame:
    """Adds `fingerprint`, the 64 bits as a long, to the columns of `docs` or those in `keep`."""

    def compute(part: pa.RecordBatch) -> list[pa.Array]:
        found = [fingerprint(t or b"", width) for t in part["text"].cast(pa.binary()).to_pylist()]
        return [pa.array(np.array(found, dtype=np.uint64).astype(np.int64))]

    return with_columns(docs, "text", [T.StructField("fingerprint", T.LongType())], compute, keep)


#: Positions 0 to 7 in three groups, and the groups whose triples enter the index.
_GROUP = (0, 0, 0, 1, 1, 1, 2, 2)
_TRIPLES = {(0, 0, 0), (1, 1, 1), (0, 0, 1), (1, 1, 2), (0, 2, 2)}


def index_positions(matches: int) -> list[tuple[int, ...]]:
    """Sets of byte positions such that any `matches` of the eight positions hold one of
    them: for four or more matches 20 triples, else all sets of that size."""
    if matches < 4:
        return list(combinations(range(8), matches))
    return [t for t in combinations(range(8), 3) if tuple(_GROUP[p] for p in t) in _TRIPLES]


class ByteTally:
    """Tells which pairs of fingerprints share at least `matches` bytes at equal
    positions. A pair that meets in several lists of the index counts only in the first."""

    def __init__(self, bits: int):
        self.bits, matches = bits, 8 - bits
        self.positions = index_positions(matches)
        self.first_list = np.full(256, -1, dtype=np.int8)
        for shared in range(256):
            own = {p for p in range(8) if shared >> p & 1}
            if len(own) >= matches:
                self.first_list[shared] = next(k for k, p in enumerate(self.positions) if own.issuperset(p))

    def spanning(self, values: np.ndarray, at: int, cut: int | None = None) -> np.ndarray:
        """Links between the fingerprints that differ in few enough bits and count in list
        `at`: two rows, each linked value with the first in order that it reaches. With
        `cut`, only values before it are compared with those from there on."""
        ours, others = (values, values) if cut is None else (values[:cut], values[cut:])
        one, two = (v.view(np.uint8).reshape(-1, 8) for v in map(np.ascontiguousarray, (ours, others)))
        shared = np.zeros((len(ours), len(others)), dtype=np.uint8)
        for p in range(8):
            shared |= (one[:, p, None] == two[None, :, p]).view(np.uint8) << np.uint8(p)
        i, j = np.nonzero(self.first_list[shared] == at)
        near = np.bitwise_count((ours[i] ^ others[j]).view(np.uint64)) <= self.bits
        i, j = i[near], j[near] + (cut or 0)
        root = np.arange(len(values))
        while True:
            least = root.copy()
            np.minimum.at(least, i, root[j])
            np.minimum.at(least, j, root[i])
            least = least[least]
            if (least == root).all():
                own = np.flatnonzero(root != np.arange(len(root)))
                return np.stack([values[own], values[root[own]]])
            root = least


def near_fingerprints(prints: DataFrame, bits: int = 4) -> DataFrame:
    """Links (a, b) between the distinct fingerprints of the one column of `prints`, such
    that all that differ in at most `bits` bits are connected, and no others."""
    tally = ByteTally(bits)
    value = F.col(prints.columns[0])
    masks = [sum(0xFF << 8 * p for p in positions) for positions in tally.positions]
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    entry = F.explode(F.array(*(F.struct(F.lit(k).alias("list"), value.bitwiseAND(F.lit(signed(m))).alias("bytes")) for k, m in enumerate(masks))))
    entries = prints.select(entry.alias("entry"), value.alias("fingerprint")).select("entry.*", "fingerprint")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows arrive list by list. Short lists are compared; the rows of a list that
        grows too long are passed on as they are."""
        held, passing = np.zeros((3, 0), dtype=np.int64), None
        for batch in chain(batches, [None]):
            new = [batch[c].to_numpy().astype(np.int64) for c in ("list", "bytes", "fingerprint")] if batch else np.zeros((3, 0), dtype=np.int64)
            rows = np.concatenate([held, new], axis=1)
            if not rows.shape[1]:
                continue
            starts = np.flatnonzero(np.any(rows[:2, 1:] != rows[:2, :-1], axis=0)) + 1
            starts = np.concatenate([[0], starts])
            sizes = np.diff(starts, append=rows.shape[1])
            long = sizes > LIST_ROWS
            long[0] |= tuple(rows[:2, 0]) == passing
            passing = tuple(rows[:2, -1]) if long[-1] else None
            short = ~long & (sizes > 1)
            held = rows[:, :0]
            if batch and not long[-1]:  # the last list may go on
                short[-1], held = False, rows[:, starts[-1] :]
            links = [np.zeros((2, 0), dtype=np.int64)]
            for begin, size in zip(starts[short], sizes[short]):
                links.append(tally.spanning(rows[2, begin : begin + size], int(rows[0, begin])))
            a, b = np.concatenate(links, axis=1)
            at, key, value = rows[:, np.repeat(long, sizes)]
            columns = [np.concatenate(c) for c in ([a, value], [b, key], [np.full(len(a), -1), at])]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["a", "b", "list"])

    ordered = entries.repartition("list", "bytes").sortWithinPartitions("list", "bytes")
    found = staged(ordered.mapInArrow(read, "a long, b long, list long"), "lists")
    return found.where("list < 0").select("a", "b").union(_long_lists(found.where("list >= 0"), tally))


def _long_lists(rows: DataFrame, tally: ByteTally) -> DataFrame:
    """The links of long lists, given as rows (a: fingerprint, b: bytes, list)."""
    parts = rows.groupBy("list", "b").agg(F.ceil(F.count("*") / LIST_ROWS).cast("int").alias("parts"))
    rows = rows.join(parts, ["list", "b"]).withColumn("part", F.pmod(F.xxhash64("a"), "parts").cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    rows = rows.select("list", "b", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "a")

    def compare(key: tuple, block: pa.Table) -> pa.Table:
        at, _, low, high = (k.as_py() for k in key)
        part = block["part"].to_numpy()
        values = block["a"].to_numpy()[np.argsort(part, kind="stable")]
        a, b = tally.spanning(values, at, None if low == high else int((part == low).sum()))
        return pa.table({"a": a, "b": b})

    return rows.groupBy("list", "b", "low", "high").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 5, bits: int = 3) -> DataFrame:
    """Per row of `docs` (doc_id, text): its fingerprint as 16 hex digits and its
    component, the smallest doc_id that it reaches over links, itself included.
    Documents link when their fingerprints differ in at most `bits` bits.

    Null texts count as empty; texts without words have the fingerprint zero and link like
    any other. Repeated rows are copies. A row without doc_id has the component of the
    documents it links to, null if there are none."""
    rows = staged(add_fingerprint(docs.select(F.col("doc_id").cast("long"), "text"), width, keep=["doc_id"]), "fingerprints")
    classes = staged(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")), "classes")
    reached = connected_components(near_fingerprints(classes.select("fingerprint"), bits)).withColumnRenamed("node", "fingerprint")
    linked = classes.join(reached, "fingerprint")
    smallest = linked.groupBy("component").agg(F.min("first").alias("smallest"))
    linked = linked.join(smallest, "component").select("fingerprint", "smallest")
    classes = classes.join(linked, "fingerprint", "left").select("fingerprint", "copies", F.coalesce("smallest", "first").alias("component_id"))
    found = join_class(rows, staged(classes, "components"), "fingerprint")
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def fingerprint_components(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose fingerprints of four-word shingles differ in at most four bits, by component."""
    return near_duplicates(documents(spark, folder), width=4, bits=4)
