"""Documents whose word shingles overlap almost fully, by a grouped prefix join.

Shingles are put in one order for all documents, rare ones first. If two sets are
as similar as asked, the first few shingles of each (its prefix) have one in common.

1. A sketch counts all shingles of the corpus; it sets the order.
2. Each document is reduced to the size, digest and prefix of its shingle set.
   Equal sets are one class; classes with equal prefix and size are one group.
3. Groups that share a prefix shingle become candidates. Pairs whose prefixes already
   differ too much are dropped; the rest form clusters. Where many groups share a shingle
   (a licence text, say), they are only tied together, one row each; such clusters are
   then sieved by prefixes, which parts texts that have little else in common.
4. Only clusters get their texts back, each text once. Every pair is compared once, in
   blocks of bounded size, and links join into components.

The order only decides how many candidates there are, never which links are found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlake.llm.batches import slices
from fundlake.llm.components import connected_components
from fundlake.llm.shingles import HASH_BITS, mix, shingle_hashes
from fundlake.llm.tables import documents, join_class, rows_among, staged

#: Counters of the frequency sketch: one for so many text bytes, within these bounds.
CELL_BYTES, LEAST_CELLS, MOST_CELLS = 1 << 10, 1 << 22, 1 << 24
#: Groups that share a shingle are paired up to this number, beyond it all are tied to the first.
PAIRED_GROUPS = 32
#: Documents and shingles that are compared at a time.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 1000, 2_000_000


def _frequency_levels(docs: DataFrame, width: int) -> np.ndarray:
    """For each cell of the sketch, how far it lies above the mean, in thirds of
    powers of two: a byte per cell, summed over all documents."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    counters = min(max(1 << (size // CELL_BYTES).bit_length(), LEAST_CELLS), MOST_CELLS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(counters, dtype=np.uint32)
        for part in slices(batches, "text"):
            hashes, _ = shingle_hashes(part["text"], width)
            np.add.at(cells, hashes & np.uint64(counters - 1), np.uint32(1))
        cells = np.minimum(cells, 255).astype(np.uint8)  # more in one task counts as very frequent
        for k, piece in enumerate(np.split(cells, 64)):
            yield pa.RecordBatch.from_arrays([pa.array([k]), pa.array([piece.tobytes()])], names=["piece", "cells"])

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(counters // 64, dtype=np.float64)
        for batch in batches:
            for piece in batch["cells"]:
                total += np.frombuffer(piece.as_buffer(), dtype=np.uint8)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()]), pa.array([total.astype(np.float32).tobytes()])], names=["piece", "cells"])

    schema = "piece long, cells binary"
    rows = docs.select("text").mapInArrow(count, schema).groupBy("piece").applyInArrow(add, schema).collect()
    cells = np.zeros((64, counters // 64), dtype=np.float32)
    for row in rows:
        cells[row["piece"]] = np.frombuffer(row["cells"], dtype=np.float32)
    level = np.log2(np.maximum(cells.ravel() / max(cells.mean(), 1.0), 1.0))
    return np.minimum(np.ceil(3 * level), 31).astype(np.uint8)


def prefix_length(size: int, percent: int) -> int:
    """How many of a set's shingles must be looked at: a set at least `percent`
    per cent similar has one of them among its own first shingles."""
    return size - -(-size * percent // 100) + 1 if size else 0


def _profiles(docs: DataFrame, width: int, percent: int, levels: np.ndarray) -> DataFrame:
    """Per row: size, digest (two sums over mixed hashes) and prefix of its set."""
    shared = docs.sparkSession.sparkContext.broadcast(levels)
    schema = T.StructType([
        T.StructField("doc_id", T.LongType()),
        T.StructField("n_shingles", T.LongType()),
        T.StructField("digest", T.BinaryType()),
        T.StructField("prefix", T.ArrayType(T.LongType())),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        level = shared.value
        for part in slices(batches, "text"):
            hashes, bounds = shingle_hashes(part["text"], width)
            ordered = level[(hashes & np.uint64(len(level) - 1)).astype(np.int64)].astype(np.uint64) << np.uint64(HASH_BITS) | hashes
            sizes, digests, prefixes = [], [], []
            for begin, end in zip(bounds[:-1], bounds[1:]):
                own = np.unique(ordered[begin:end])
                mixed = mix(own)
                sizes.append(len(own))
                digests.append(np.array([mixed.sum(), mix(mixed).sum()], dtype=np.uint64).tobytes() if len(own) else None)
                prefixes.append(own[: prefix_length(len(own), percent)].astype(np.int64))
            columns = [part["doc_id"].cast(pa.int64()), pa.array(sizes, type=pa.int64()), pa.array(digests, type=pa.binary()), pa.array(prefixes, type=pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def _candidates(groups: DataFrame, percent: int) -> DataFrame:
    """Rows (a, b, many): groups that share a prefix shingle. Where more than
    PAIRED_GROUPS share one, each is tied to the first (many: true) while the rows
    stream by; no shingle's rows are ever held together."""

    def tie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, crowded = None, [], False
        for batch in batches:
            out: list[tuple[int, int, bool]] = []
            for shingle, group, size in zip(*(batch[c].to_pylist() for c in ("shingle", "group", "size"))):
                if shingle != current:
                    current, held, crowded = shingle, [], False
                if crowded:
                    out.append((held[0][0], group, True))
                    continue
                held.append((group, size))
                if len(held) > PAIRED_GROUPS:
                    crowded = True
                    out += [(held[0][0], g, True) for g, _ in held[1:]]
                else:
                    out += [(min(g, group), max(g, group), False) for g, s in held[:-1] if 100 * min(s, size) >= percent * max(s, size)]
            columns = [pa.array(c, type=t) for c, t in zip(zip(*out) if out else ([], [], []), (pa.int64(), pa.int64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays(columns, names=["a", "b", "many"])

    rows = groups.select(F.explode("prefix").alias("shingle"), "group", "size")
    rows = rows.repartition("shingle").sortWithinPartitions("shingle", "group")
    return rows.mapInArrow(tie, "a long, b long, many boolean").distinct()


def _plausible(pairs: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs that can still be similar enough. Up to the lower of the two prefix ends
    both sets are known in full; if they differ there in more shingles than two similar
    sets may differ in altogether, the pair is out."""
    of = lambda side: groups.select(F.col("group").alias(side), F.struct("prefix", "size").alias(f"of_{side}"))
    pairs = pairs.join(of("a"), "a").join(of("b"), "b")
    one, other = F.col("of_a.prefix"), F.col("of_b.prefix")
    end = F.least(F.element_at(one, -1), F.element_at(other, -1))
    known = F.size(F.filter(one, lambda x: x < end)) + F.size(F.filter(other, lambda x: x < end))
    apart = known - 2 * F.size(F.filter(one, lambda x: F.array_contains(other, x)))
    sizes = F.col("of_a.size") + F.col("of_b.size")
    return pairs.where(apart * (100 + percent) <= sizes * (100 - percent)).select("a", "b")


def _dealt(rows: DataFrame, key: str) -> DataFrame:
    """The rows (cluster, key, size, ...) with what each is compared with (block, side,
    across). A cluster is cut into parts of bounded size and every two parts meet in a
    block. In a block with `across`, only rows of different sides are compared, so no
    pair is compared twice."""
    extent = rows.groupBy("cluster").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_DOCUMENTS), F.ceil(F.sum("size") / BLOCK_SHINGLES)).cast("int").alias("parts")
    )
    others = [c for c in rows.columns if c not in ("cluster", "size")]
    rows = rows.join(extent, "cluster").withColumn("part", F.pmod(F.xxhash64(key), F.col("parts")).cast("int"))
    rows = rows.select("*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    low, high = F.least("part", "other"), F.greatest("part", "other")
    return rows.select(F.xxhash64("cluster", low, high).alias("block"), (F.col("part") > F.col("other")).alias("side"), (low != high).alias("across"), *others)


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements every two sets share, as a matrix."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, place, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.cumsum(uses > 1) - 1
    shared = uses[place] > 1
    owner, place = owner[shared], column[place[shared]]
    order = np.argsort(place, kind="stable")
    owner, place = owner[order], place[order]
    both = np.zeros((len(sets), len(sets)), dtype=np.float32)
    columns = int(place[-1]) + 1 if len(place) else 0
    step = min(4096, columns)
    for first in range(0, columns, max(step, 1)):
        low, high = np.searchsorted(place, [first, first + step])
        has = np.zeros((len(sets), step), dtype=np.float32)
        has[owner[low:high], place[low:high] - first] = 1
        both += has @ has.T
    return both.astype(np.int64)


def _may_link(prefixes: list[np.ndarray], sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which two sets of these sizes can be similar enough, as a matrix of truths. Up to
    the lower end of two prefixes both sets are known; beyond it, they share at most
    what the smaller rest holds. Tells texts apart that share up to about a quarter."""
    lasts = np.array([p[-1] for p in prefixes])
    known = np.array([np.minimum(np.searchsorted(p, lasts), len(p) - 1) for p in prefixes])
    holds = np.array([np.searchsorted(p, lasts, side="right") > np.searchsorted(p, lasts) for p in prefixes])
    end_shared = np.where(lasts[:, None] <= lasts[None, :], holds.T, holds)
    rest = sizes[:, None] - known
    most = _common(prefixes) - end_shared + np.minimum(rest, rest.T)
    return most * (100 + percent) >= percent * (sizes[:, None] + sizes[None, :])


def _reached(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each row of a matrix of links, the smallest id that it reaches."""
    roots = ids.copy()
    while True:
        near = np.minimum(roots, np.where(linked, roots[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (near == roots).all():
            return roots
        roots = near


def _sieved(ties: DataFrame, pairs: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Edges in place of `ties`. A tie only says that a cluster may hold similar sets, so
    all prefixes of a cluster with ties are compared in blocks, and every group is linked to
    the first one that it reaches over plausible pairs."""
    clusters = connected_components(ties.union(pairs)).select(F.col("node").alias("group"), F.col("component").alias("cluster"))
    tied = clusters.join(ties.select(F.col("a").alias("group")).distinct(), "group").select("cluster").distinct()
    rows = clusters.join(tied, "cluster", "left_semi").join(groups.select("group", F.col("size").alias("n"), "prefix"), "group")
    dealt = _dealt(rows.withColumn("size", F.size("prefix")), "group").select("block", "side", "across", "group", "n", "prefix")

    def sieve(block: pa.Table) -> pa.Table:
        ids, side = block["group"].to_numpy(), block["side"].to_numpy()
        linked = _may_link([np.asarray(p.values) for p in block["prefix"]], block["n"].to_numpy(), percent)
        if block["across"][0].as_py():
            linked &= side[:, None] != side[None, :]
        roots = _reached(linked, ids)
        return pa.table({"a": roots[roots != ids], "b": ids[roots != ids]})

    return staged(dealt.groupBy("block").applyInArrow(sieve, "a long, b long"), "sieved")


def _blocks(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Rows (block, side, across, class_id, copies): which texts are compared."""
    full = members.groupBy("group").agg(F.count("*").alias("n")).where("n > 1")
    edges = edges.union(full.select(F.col("group").alias("a"), F.col("group").alias("b")))
    clusters = connected_components(edges).select(F.col("node").alias("group"), F.col("component").alias("cluster"))
    return _dealt(staged(members.join(clusters, "group").select("cluster", "class_id", "copies", "size"), "clusters"), "class_id")


def _linked(sides: np.ndarray, across: bool, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which documents of a block are similar enough, as a matrix of truths."""
    sizes = np.array([len(s) for s in sets])
    both = _common(sets)
    linked = 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)
    if across:
        linked &= sides[:, None] != sides[None, :]
    np.fill_diagonal(linked, False)
    return linked


def _verified(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Rows (class_id, root, links): for each document of a block, the smallest one
    that it reaches inside the block and the number of documents it links to,
    copies counted."""

    def compare(rows: list[tuple]) -> list[tuple[int, int, int]]:
        ids, sides, copies = (np.array([r[k] for r in rows]) for k in range(3))
        linked = _linked(sides, rows[0][3], [r[4] for r in rows], percent)
        return [r for r in zip(ids.tolist(), _reached(linked, ids).tolist(), (linked @ copies).tolist()) if r[2]]

    def packed(found: list[tuple[int, int, int]]) -> pa.RecordBatch:
        columns = [pa.array(c, type=pa.int64()) for c in (zip(*found) if found else ([], [], []))]
        return pa.RecordBatch.from_arrays(columns, names=["class_id", "root", "links"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, rows = None, []
        for part in slices(batches, "text"):
            found = []
            hashes, bounds = shingle_hashes(part["text"], width)
            fields = (part[c].to_pylist() for c in ("block", "class_id", "side", "copies", "across"))
            for begin, end, block, *row in zip(bounds[:-1], bounds[1:], *fields):
                if block != current:
                    found += compare(rows) if len(rows) > 1 else []
                    current, rows = block, []
                if not rows or rows[-1][0] != row[0]:  # else the table repeats this row
                    rows.append((*row, np.unique(hashes[begin:end])))
            yield packed(found)
        yield packed(compare(rows) if len(rows) > 1 else [])

    rows = texts.repartition("block").sortWithinPartitions("block", "class_id")
    return rows.mapInArrow(run, "class_id long, root long, links long")


def near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Per row of `docs` (doc_id, text): the size of its set of `width`-word
    shingles, its component (the smallest doc_id it reaches over links, itself
    included) and its number of links. Two documents link when their sets overlap by
    at least `percent` per cent of their union.

    A document with fewer words has one shingle, its whole word sequence. Documents
    without words, null texts included, link with nothing. Rows without doc_id get
    no component. A row that repeats another one is a copy like any other. Different texts
    must not share a doc_id; `numbered` gives such rows a key of their own."""
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    profiles = staged(_profiles(docs, width, percent, _frequency_levels(docs, width)), "profiles")
    classes = profiles.where("digest is not null and doc_id is not null").groupBy("digest").agg(
        F.min("doc_id").alias("class_id"), F.count("*").alias("copies"), F.first("n_shingles").alias("size"), F.first("prefix").alias("prefix")
    )
    classes = staged(classes, "classes")
    key = [F.xxhash64("prefix").alias("key"), F.col("size")]
    groups = classes.groupBy(*key).agg(F.min("class_id").alias("group"), F.first("prefix").alias("prefix"))
    groups = staged(groups, "groups")
    members = staged(
        classes.select("class_id", "copies", *key).join(groups.select("key", "size", "group"), ["key", "size"]).drop("key"), "members"
    )
    candidates = staged(_candidates(groups, percent), "candidates")
    edges = staged(_plausible(candidates.where("not many"), groups, percent), "pairs")
    ties = candidates.where("many").select("a", "b")
    if not ties.isEmpty():
        edges = edges.union(_sieved(ties, edges, groups, percent))
    blocks = staged(_blocks(members, edges), "blocks")
    some = rows_among(docs, "doc_id", blocks.select("class_id"))
    texts = some.join(blocks, some["doc_id"] == blocks["class_id"]).drop("doc_id")
    links = staged(_verified(texts, width, percent), "links")
    roots = connected_components(links.select(F.col("class_id").alias("a"), F.col("root").alias("b")))
    found = classes.select("digest", "class_id", "copies").join(roots, F.col("class_id") == F.col("node"), "left")
    found = found.join(links.groupBy("class_id").agg(F.sum("links").alias("links")), "class_id", "left").drop("node")
    result = join_class(profiles.drop("prefix"), staged(found, "found"), "digest")
    return result.select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "class_id", "doc_id").alias("component_id"),
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
    )


def near_copy_components(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share nine tenths of their three-word shingles, by component."""
    return near_copies(documents(spark, folder), width=3, percent=90)
