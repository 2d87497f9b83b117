"""Hard negatives of anchor vectors: rows of another label that score nearly as high as
the rows of the anchor's own label.

Scores are exact inner products of whole numbers, so results do not depend on the order
of summation. The anchors are cut into blocks of near ones, and each block is joined by
its smallest spanning tree. Let a child anchor lie at distance d from its parent: for a
row of norm n, the child's score differs from the parent's by at most d * n. So
the scores at the root bound those at its children, theirs bound the next ones, and only
rows whose bounds reach into the window that an anchor asks for are scored again.

First each anchor's best rows of its own label are found. Their scores set the windows of
the second search, which leaves out whole blocks of anchors where the root's score shows
that no window can be reached.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlake.llm.tables import staged

#: Anchors of a block, and how many blocks there are at most; beyond that blocks grow.
BLOCK_ANCHORS, MOST_BLOCKS = 512, 2048
#: Rows that meet a block of anchors in one task, and scores held at a time.
BLOCK_ROWS, HELD_SCORES = 32_768, 1 << 21


def whole_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """vec_id, label and the vector with each component x as floor(scale * x). Rows with a
    null among these, or whose vector holds a null or non-finite number or has an unusual
    length, are left out. Of rows with one vec_id, only the first by label and vector counts."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = rows.where("vec_id is not null and label is not null and embedding is not null").where(finite)
    rows = rows.select("vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"))
    lengths = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    rows = rows.where(F.size("vector") == (lengths[0]["n"] if lengths else 0))
    if not rows.groupBy("vec_id").count().where("count > 1").isEmpty():
        rows = rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
    return staged(rows, "vectors")


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as rows; in whole numbers where doubles could not hold their products."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy().reshape(len(column), -1) if len(column) else np.zeros((0, 0))
    large = values.size and float(np.abs(values).max()) ** 2 * values.shape[1] >= 2**52
    return values.astype(np.int64) if large else values


def spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The vectors in an order in which parents come first, beginning with the most
    central one; for each place in it the parent's place and the distance to it."""
    vectors = vectors.astype(float)
    order, parent, edge = (np.zeros(len(vectors), dtype=t) for t in (np.int64, np.int64, float))
    nearest, near_place = np.full(len(vectors), np.inf), np.zeros(len(vectors), dtype=np.int64)
    at = int(((vectors - vectors.mean(axis=0)) ** 2).sum(axis=1).argmin())
    nearest[at] = 0
    for place in range(len(vectors)):
        order[place], parent[place], edge[place] = at, near_place[at], nearest[at]
        away = np.sqrt(((vectors - vectors[at]) ** 2).sum(axis=1))
        closer = away < nearest
        nearest[closer], near_place[closer] = away[closer], place
        nearest[at] = -np.inf
        at = int(np.where(np.isneginf(nearest), np.inf, nearest).argmin())
    return order, parent, edge


def anchor_trees(anchors: DataFrame) -> DataFrame:
    """The anchors with their block, their place, parent and edge in its tree, and
    their distance from its root (far)."""
    count = anchors.count()
    most = max(BLOCK_ANCHORS, -(-count // MOST_BLOCKS))
    drawn = anchors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(max(1, -(-count // most))).select("vector").toArrow()
    middles = matrix(drawn["vector"]).astype(float)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                nearest = ((middles**2).sum(axis=1) - 2 * matrix(batch["vector"]) @ middles.T).argmin(axis=1)
                yield batch.append_column("middle", pa.array(nearest))

    near = staged(anchors.mapInArrow(assign, T.StructType([*anchors.schema, T.StructField("middle", T.LongType())])), "anchors")
    parts = near.groupBy("middle").agg(F.ceil(F.count("*") / most).alias("parts"))
    near = near.join(F.broadcast(parts), "middle").withColumn("block", F.xxhash64("middle", F.pmod(F.xxhash64("vec_id"), "parts")))

    def join(block: pa.Table) -> pa.Table:
        vectors = matrix(block["vector"])
        order, parent, edge = spanning_tree(vectors)
        far = np.sqrt(((vectors[order] - vectors[order[0]]).astype(float) ** 2).sum(axis=1))
        tree = block.select(["block", "vec_id", "label", "vector"]).take(pa.array(order))
        for name, column in (("place", np.arange(len(order))), ("parent", parent), ("edge", edge), ("far", far)):
            tree = tree.append_column(name, pa.array(column))
        return tree

    own = near.select("block", "vec_id", "label", "vector")
    added = [T.StructField(n, T.LongType()) for n in ("place", "parent")] + [T.StructField(n, T.DoubleType()) for n in ("edge", "far")]
    return staged(own.groupBy("block").applyInArrow(join, T.StructType([*own.schema, *added])), "trees")


def tree_scores(
    anchors: np.ndarray, parent: np.ndarray, edge: np.ndarray, vectors: np.ndarray, wanted: Callable[[int, np.ndarray, np.ndarray], np.ndarray]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each anchor (its place, places of vectors, their exact scores). `wanted` gets
    the least and greatest possible score of every vector and picks those to score."""
    norms = np.sqrt((vectors.astype(float) ** 2).sum(axis=1))
    low, high = np.empty((2, len(anchors), len(vectors)))
    for k, anchor in enumerate(anchors):
        if k:
            slack = edge[k] * norms * (1 + 1e-9) + 1  # one more for rounding
            low[k], high[k] = low[parent[k]] - slack, high[parent[k]] + slack
            places = wanted(k, low[k], high[k])
            scores = vectors[places] @ anchor if 2 * len(places) < len(vectors) else (vectors @ anchor)[places]
            low[k, places] = high[k, places] = scores
        else:
            scores = vectors @ anchor
            low[k] = high[k] = scores
            places = wanted(k, low[k], high[k])
            scores = scores[places]
        yield k, places, scores.astype(np.int64)


def first_rows(ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the `count` highest scores, of equal ones the smallest ids."""
    if len(scores) > count:
        some = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
        return some[np.lexsort((ids[some], -scores[some]))[:count]]
    return np.lexsort((ids, -scores))


def _search(trees: DataFrame, rows: DataFrame, parts: int, find: Callable[[pa.Table, pa.Table, np.ndarray, np.ndarray], list[tuple]], columns: str) -> DataFrame:
    """Calls `find` for every block of anchors with the rows that are dealt to it, in bounded
    portions; returns the rows that it lists."""
    names = [c.split()[0] for c in columns.split(", ")]
    part = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias("part")
    anchors = trees.select("*", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))

    def meet(tree: pa.Table, dealt: pa.Table) -> pa.Table:
        found = []
        if len(tree) and len(dealt):
            tree = tree.sort_by("place")
            vectors, own = matrix(dealt["vector"]), matrix(tree["vector"])
            step = max(64, HELD_SCORES // len(tree))
            for at in range(0, len(dealt), step):
                found += find(tree, dealt.slice(at, step), own, vectors[at : at + step])
        return pa.table([pa.array(c, type=pa.int64()) for c in (zip(*found) if found else [[]] * len(names))], names=names)

    dealt = rows.select(*(F.col(c).alias(c) for c in rows.columns), part)  # columns of its own, also where the block comes from the trees
    return anchors.groupBy("block", "part").cogroup(dealt.groupBy("block", "part")).applyInArrow(meet, columns)


def best_positives(trees: DataFrame, rows: DataFrame, parts: int, count: int) -> DataFrame:
    """Each anchor's `count` highest rows of its own label, without itself."""

    def find(tree: pa.Table, dealt: pa.Table, anchors: np.ndarray, vectors: np.ndarray) -> list[tuple]:
        ids, labels = dealt["vec_id"].to_numpy(), dealt["label"].to_numpy()
        own_ids, own_labels = tree["vec_id"].to_numpy(), tree["label"].to_numpy()

        def wanted(k: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            same = np.flatnonzero((labels == own_labels[k]) & (ids != own_ids[k]))
            if len(same) <= count:
                return same
            return same[high[same] >= np.partition(low[same], -count)[-count]]

        found = []
        for k, places, scores in tree_scores(anchors, tree["parent"].to_numpy(), tree["edge"].to_numpy(), vectors, wanted):
            best = first_rows(ids[places], scores, count)
            found += zip([int(own_ids[k])] * len(best), ids[places[best]].tolist(), scores[best].tolist())
        return found

    dealt = rows.join(trees.select("label", "block").distinct(), "label")
    found = _search(trees, dealt, parts, find, "anchor_id long, positive_id long, positive_score long")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    return found.withColumn("at", F.row_number().over(order)).where(F.col("at") <= count).drop("at")


def _within_reach(trees: DataFrame, rows: DataFrame) -> DataFrame:
    """The rows once for each block of anchors some of whose windows they may reach."""
    roots = trees.groupBy("block").agg(
        F.min_by("vector", "place").alias("vector"), F.max("far").alias("far"), F.min(F.array_min("windows.low")).alias("low"), F.max(F.array_max("windows.high")).alias("high")
    ).where("low is not null").toArrow()  # at most a few thousand blocks
    blocks, far, low, high = (roots[c].to_numpy() for c in ("block", "far", "low", "high"))
    centres = matrix(roots["vector"]).astype(float)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch) or not len(blocks):
                continue
            vectors = matrix(batch["vector"]).astype(float)
            slack = np.sqrt((vectors**2).sum(axis=1))[:, None] * far * (1 + 1e-9) + 1
            scores = vectors @ centres.T
            reached = (scores + slack >= low) & (scores - slack <= high)
            for k in np.flatnonzero(reached.any(axis=0)):
                some = batch.filter(pa.array(reached[:, k]))
                yield some.append_column("block", pa.array(np.full(len(some), blocks[k])))

    return rows.mapInArrow(deal, T.StructType([*rows.schema, T.StructField("block", T.LongType())]))


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95), scale: int = 256
) -> DataFrame:
    """For each anchor and each of its `positives` best rows of the same label, the first
    `negatives` rows of other labels whose score lies within `window`, in per cent of the
    positive's score: (anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score). Higher scores come first, of equal ones the smaller vec_id.

    `vectors` has vec_id, embedding and label; `anchors` is some of its rows. See
    `whole_vectors` for the rows that take no part. Scores have to stay below 2^56. An
    anchor with fewer rows than asked for gets all there are."""
    rows = whole_vectors(vectors, scale)
    chosen = rows.join(anchors.select("vec_id").distinct(), "vec_id", "left_semi")
    trees, parts = anchor_trees(chosen), max(1, -(-rows.count() // BLOCK_ROWS))
    best = staged(best_positives(trees, rows, parts, positives), "positives")
    low, high = F.expr(f"(positive_score * {window[0]} + 99) div 100"), F.expr(f"positive_score * {window[1]} div 100")
    limits = F.struct("positive_id", "positive_score", low.alias("low"), high.alias("high"))
    windows = best.where("positive_score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(limits).alias("windows"))
    trees = staged(trees.join(windows, "vec_id", "left"), "windows")

    def find(tree: pa.Table, dealt: pa.Table, own: np.ndarray, values: np.ndarray) -> list[tuple]:
        ids, labels = dealt["vec_id"].to_numpy(), dealt["label"].to_numpy()
        own_ids, own_labels, asked = tree["vec_id"].to_numpy(), tree["label"].to_numpy(), tree["windows"].to_pylist()

        def wanted(k: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
            if not asked[k]:
                return np.zeros(0, dtype=np.int64)
            reach = (high >= min(w["low"] for w in asked[k])) & (low <= max(w["high"] for w in asked[k]))
            return np.flatnonzero(reach & (labels != own_labels[k]))

        found = []
        for k, places, scores in tree_scores(own, tree["parent"].to_numpy(), tree["edge"].to_numpy(), values, wanted):
            for w in asked[k] or []:
                inside = np.flatnonzero((scores >= w["low"]) & (scores <= w["high"]))
                best = inside[first_rows(ids[places[inside]], scores[inside], negatives)]
                found += ((int(own_ids[k]), w["positive_id"], w["positive_score"], n, s) for n, s in zip(ids[places[best]].tolist(), scores[best].tolist()))
        return found

    columns = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    found = _search(trees, _within_reach(trees, rows), parts, find, columns)
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    found = found.withColumn("rank", rank).where(F.col("rank") <= negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
