"""Nearest vectors by inner product through learned partitions.

A bounded sample gives a graph of near neighbours, which is cut into parts of equal
size with few broken edges. A small classifier learns which part a vector belongs to,
and every vector is filed under its most probable part. A second one learns how the
nearest neighbours of a vector spread over the parts; a query is compared exactly with
the vectors of the parts that together are expected to hold nearly all of them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlake.llm.tables import staged

#: Vectors that the partitions are learnt from, at most, and how many make a partition.
SAMPLE_ROWS, ROWS_PER_PART = 8192, 512
#: A query looks into parts until they are expected to hold this share of its neighbours.
CERTAINTY = 0.995
#: Candidates and queries that are compared at a time.
BLOCK_CANDIDATES, BLOCK_QUERIES = 8192, 2048


def near_rows(vectors: np.ndarray, count: int) -> np.ndarray:
    """The places of the `count` nearest other vectors of each, in no order."""
    near = np.empty((len(vectors), count), dtype=np.int64)
    for at in range(0, len(vectors), 1024):
        scores = vectors[at : at + 1024] @ vectors.T
        scores[np.arange(len(scores)), at + np.arange(len(scores))] = -np.inf
        near[at : at + 1024] = np.argpartition(-scores, count, axis=1)[:, :count]
    return near


def cut_graph(vectors: np.ndarray, parts: int, neighbours: int = 10, rounds: int = 20) -> np.ndarray:
    """A part for each vector: halves along the main directions to begin with, then
    label propagation over the neighbour graph; the vectors that gain most go first
    and no part takes more than its equal share (and one in fifty more)."""
    near = near_rows(vectors, neighbours)
    label = np.zeros(len(vectors), dtype=np.int64)
    pieces = [np.arange(len(vectors))]
    while len(pieces) < parts:
        piece = pieces.pop(int(np.argmax([len(p) for p in pieces])))
        centred = vectors[piece] - vectors[piece].mean(axis=0)
        order = piece[np.argsort(centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1], kind="stable")]
        pieces += [order[: len(order) // 2], order[len(order) // 2 :]]
    for k, piece in enumerate(pieces):
        label[piece] = k
    most = int(np.ceil(len(vectors) / parts * 1.02))
    for _ in range(rounds):
        votes = np.zeros((len(vectors), parts))
        np.add.at(votes, (np.repeat(np.arange(len(vectors)), neighbours), label[near].ravel()), 1)
        np.add.at(votes, (near.ravel(), np.repeat(label, neighbours)), 1)
        wanted = votes.argmax(axis=1)
        gain = votes[np.arange(len(votes)), wanted] - votes[np.arange(len(votes)), label]
        sizes, moved = np.bincount(label, minlength=parts), 0
        for k in np.argsort(-gain, kind="stable")[: int((gain > 0).sum())]:
            if sizes[wanted[k]] < most:
                sizes[wanted[k]] += 1
                sizes[label[k]] -= 1
                label[k], moved = wanted[k], moved + 1
        if not moved:
            break
    return label


class Router:
    """Two softmax classifiers: from vectors to their own part, and to the shares of
    their `k` nearest neighbours that are filed under each part."""

    def __init__(self, vectors: np.ndarray, label: np.ndarray, parts: int, k: int = 20):
        self.scale = 1 / max(float(np.sqrt((vectors**2).sum(axis=1)).mean()), 1e-12)
        self.own = self.around = np.zeros((vectors.shape[1] + 1, parts))
        if parts > 1:
            self.own = self._fit(vectors, np.eye(parts)[label])
            filed = self.home(vectors)[near_rows(vectors, min(k, len(vectors) - 1))]
            self.around = self._fit(vectors, np.stack([(filed == p).mean(axis=1) for p in range(parts)], axis=1))

    def _fit(self, vectors: np.ndarray, shares: np.ndarray, steps: int = 300) -> np.ndarray:
        x = self._inputs(vectors)
        weights = np.zeros((x.shape[1], shares.shape[1]))
        speed = np.zeros_like(weights)
        for _ in range(steps):
            speed = 0.9 * speed + x.T @ (shares - self._softmax(x @ weights)) / len(x) - 1e-5 * weights
            weights += 3.0 * speed
        return weights

    def _inputs(self, vectors: np.ndarray) -> np.ndarray:
        return np.hstack([vectors * self.scale, np.ones((len(vectors), 1))])

    @staticmethod
    def _softmax(raw: np.ndarray) -> np.ndarray:
        raw = np.exp(raw - raw.max(axis=1, keepdims=True))
        return raw / raw.sum(axis=1, keepdims=True)

    def home(self, vectors: np.ndarray) -> np.ndarray:
        return (self._inputs(vectors) @ self.own).argmax(axis=1)

    def routes(self, vectors: np.ndarray, certainty: float, filed: np.ndarray, least: int) -> list[list[int]]:
        """Parts in order of their expected share of the neighbours, until these reach
        `certainty` and the parts hold at least `least` of the `filed` vectors."""
        share = self._softmax(self._inputs(vectors) @ self.around)
        order = np.argsort(-share, axis=1, kind="stable")
        shares = np.cumsum(np.take_along_axis(share, order, axis=1), axis=1)
        enough = (shares >= certainty) & (np.cumsum(filed[order], axis=1) >= least)
        return [o[: int((~e).sum()) + 1].tolist() for o, e in zip(order, enough)]


def fit_router(vectors: DataFrame, k: int) -> Router:
    """Learn from at most SAMPLE_ROWS vectors, chosen by a hash of their id."""
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toPandas()
    if not len(sample):
        return Router(np.ones((1, 1)), np.zeros(1, dtype=np.int64), 1)
    found = np.stack(sample["vector"]).astype(float)
    parts = max(1, len(found) // ROWS_PER_PART)
    return Router(found, cut_graph(found, parts) if parts > 1 else np.zeros(len(found), dtype=np.int64), parts, k)


def best_of(query: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[int, int, float]]:
    """The k best vectors of every query but itself: (query id, id, score). A fast
    product finds who can be among them; their scores are then summed in one fixed
    order, so that equal vectors tie exactly and the smaller id goes first."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], np.ascontiguousarray(vectors[order])
    # Of equal vectors only the first k + 1 can matter.
    _, same = np.unique(vectors, axis=0, return_inverse=True)
    by_value = np.argsort(same.ravel(), kind="stable")
    firsts = np.searchsorted(same.ravel()[by_value], same.ravel()[by_value])
    keep = np.sort(by_value[np.arange(len(ids)) - firsts <= k])
    ids, vectors = ids[keep], vectors[keep]
    out = []
    for at in range(0, len(query), 256):
        some = query[at : at + 256]
        scores = some @ vectors.T
        least = np.partition(scores, max(len(ids) - k - 1, 0), axis=1)[:, max(len(ids) - k - 1, 0)]
        for row, query_id, score, limit in zip(some, query_ids[at : at + 256], scores, least):
            can = np.flatnonzero(score >= limit - 1e-9 * (1 + abs(limit)))
            can = can[ids[can] != query_id]
            exact = (vectors[can] * row).sum(axis=1)
            best = np.lexsort((ids[can], -exact))[:k]
            out += zip([int(query_id)] * len(best), ids[can][best].tolist(), exact[best].tolist())
    return out


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The k nearest found for each query, as rows (query_id, rank, vec_id, score);
    all candidates if there are fewer. Both tables have the columns vec_id and
    embedding. Vectors that are null, zero, or hold null or non-finite numbers take no
    part, nor do those whose length differs from the most common one. A query is never
    its own neighbour."""
    values = F.transform("embedding", lambda x: x.cast("double"))
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) | ~F.exists("vector", lambda x: x != 0)
    usable = lambda rows: rows.select("vec_id", values.alias("vector")).where(F.col("vector").isNotNull() & F.col("vec_id").isNotNull()).where(~bad)
    vectors, queries = usable(vectors), usable(queries)
    length = vectors.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    same = F.size("vector") == (length[0]["n"] if length else 0)
    vectors, queries = vectors.where(same), queries.where(same)
    router = fit_router(vectors, k)

    def file(batches):
        for rows in batches:
            if len(rows):
                yield rows.assign(part=router.home(np.stack(rows["vector"])))

    def route(batches):
        for rows in batches:
            if len(rows):
                yield rows.assign(part=router.routes(np.stack(rows["vector"]), CERTAINTY, sizes, k + 1)).explode("part").astype({"part": "int64"})

    schema = "vec_id long, vector array<double>, part long"
    count = lambda rows: {p: n for p, n in rows.groupBy("part").count().collect()}
    blocks = lambda counts, most: {p: -(-n // most) for p, n in counts.items()}
    filed = staged(vectors.mapInPandas(file, schema), "filed")
    in_parts = count(filed)
    sizes = np.array([in_parts.get(p, 0) for p in range(router.own.shape[1])])
    routed = staged(queries.mapInPandas(route, schema), "routed")
    of_vectors, of_queries = blocks(in_parts, BLOCK_CANDIDATES), blocks(count(routed), BLOCK_QUERIES)

    def dealt(rows: DataFrame, own: dict, other: dict, names: tuple[str, str], asks: bool) -> DataFrame:
        """Every row goes to one block of its own kind and meets all of the other."""
        table = lambda counts: F.coalesce(F.create_map(*(F.lit(int(x)) for pair in counts.items() for x in pair))[F.col("part")], F.lit(0)) if counts else F.lit(0)
        mine = F.pmod(F.xxhash64("vec_id"), F.greatest(table(own), F.lit(1))).cast("int")
        all_others = F.explode(F.filter(F.sequence(F.lit(0), F.greatest(table(other) - 1, F.lit(0))), lambda _: table(other) > 0))
        return rows.select("part", mine.alias(names[0]), all_others.alias(names[1]), "vec_id", "vector", F.lit(asks).alias("asks"))

    rows = dealt(filed, of_vectors, of_queries, ("v", "q"), False).unionByName(dealt(routed, of_queries, of_vectors, ("q", "v"), True))

    def search(block: pd.DataFrame) -> pd.DataFrame:
        asks = block["asks"].to_numpy()
        found = []
        if asks.any() and not asks.all():
            values, ids = np.stack(block["vector"]), block["vec_id"].to_numpy()
            found = best_of(values[asks], ids[asks], values[~asks], ids[~asks], k)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    found = rows.groupBy("part", "v", "q").applyInPandas(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest rows of every twentieth embedding, for judging the index."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest(rows, rows.where("vec_id % 20 = 0"))
