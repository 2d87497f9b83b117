"""Hard negatives against a search over all pairs, on vectors that the tests make up."""

from __future__ import annotations

import math

import numpy as np
import pytest

from fundlake.llm import hard_negatives as H


def plain(rows: dict[int, tuple[int, list[int]]], anchors: list[int], positives: int, negatives: int) -> set[tuple]:
    found = set()
    for a in anchors:
        label, vector = rows[a]
        scores = sorted((-sum(x * y for x, y in zip(vector, v)), i, own == label) for i, (own, v) in rows.items() if i != a)
        for score, p, _ in [s for s in scores if s[2]][:positives]:
            inside = [(n, i) for n, i, same in scores if not same and 50 * -score <= 100 * -n <= 95 * -score]
            found |= {(a, p, k + 1, i, -score, -n) for k, (n, i) in enumerate(inside[:negatives])}
    return found


def grouped(rng: np.random.Generator, count: int) -> np.ndarray:
    return rng.normal(size=(12, 6))[rng.integers(0, 12, count)] + rng.normal(scale=0.1, size=(count, 6))


@pytest.mark.parametrize("block, rows_a_task, held", [(512, 32768, 1 << 21), (7, 60, 700)])
def test_equals_search_over_all_pairs(spark, monkeypatch, block, rows_a_task, held):
    monkeypatch.setattr(H, "BLOCK_ANCHORS", block)
    monkeypatch.setattr(H, "BLOCK_ROWS", rows_a_task)
    monkeypatch.setattr(H, "HELD_SCORES", held)
    values = np.concatenate([grouped(np.random.default_rng(5), 300), np.ones((40, 6)), np.zeros((3, 6))])  # ties and zero vectors
    rows = [(k, v.tolist(), k % 4, "clash") for k, v in enumerate(values)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, part string").repartition(3)
    found = H.hard_negatives(table, table.where("vec_id % 5 = 0")).collect()
    whole = {k: (k % 4, [math.floor(256 * x) for x in v]) for k, v in enumerate(values.tolist())}
    assert len(found) == len({tuple(r) for r in found})
    assert {(r["anchor_id"], r["positive_id"], r["rank"], r["negative_id"], r["positive_score"], r["negative_score"]) for r in found} == plain(whole, list(range(0, len(values), 5)), 5, 3)


def test_odd_rows(spark):
    good = [(k, [1.0 + k / 100, 0.5], k % 2) for k in range(8)]
    odd = [(3, [1.03, 0.5], 1), (20, None, 1), (21, [1.0, None], 1), (22, [1.0, float("nan")], 0), (23, [float("inf"), 1.0], 0), (24, [1.0, 1.0], None), (None, [1.0, 1.0], 1), (25, [1.0], 1), (26, [], 1)]
    table = spark.createDataFrame(good + odd, "vec_id long, embedding array<double>, label int")
    found = H.hard_negatives(table, table, window=(50, 100))
    whole = H.hard_negatives(spark.createDataFrame(good, table.schema), table.where("vec_id < 8"), window=(50, 100))
    assert found.count() and sorted(map(tuple, found.collect())) == sorted(map(tuple, whole.collect()))
    assert H.hard_negatives(table.where("false"), table).count() == 0
    assert H.hard_negatives(table, table.where("false")).count() == 0


def test_large_numbers_stay_exact(spark):
    values = [[3.0e4 + k, 7.0e4 - k] for k in range(12)]
    table = spark.createDataFrame([(k, v, k % 2) for k, v in enumerate(values)], "vec_id long, embedding array<double>, label int")
    found = H.hard_negatives(table, table.where("vec_id < 4"), window=(50, 95), scale=1 << 10).count()
    assert found == len(plain({k: (k % 2, [math.floor(x * 1024) for x in v]) for k, v in enumerate(values)}, [0, 1, 2, 3], 5, 3))


def test_bounds_spare_most_rows_of_grouped_vectors():
    values = np.floor(256 * grouped(np.random.default_rng(7), 3000))
    anchors = values[:200]
    order, parent, edge = H.spanning_tree(anchors)
    scored = 0

    def wanted(k, low, high):
        scores = values @ anchors[order[k]]
        assert (low <= scores).all() and (scores <= high).all()
        near = np.flatnonzero(high >= np.partition(low, -5)[-5])
        nonlocal scored
        scored += len(near)
        return near

    for k, places, scores in H.tree_scores(anchors[order], parent, edge, values, wanted):
        assert (scores == values[places] @ anchors[order[k]]).all()
    assert scored < 0.4 * len(anchors) * len(values)
