"""Reply trees against hand-made paths, and nearest vectors against brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from fundlake.llm import chat_format, nearest

SCHEMA = "tree long, node long, parent long, role string, text string, score double, back string"


def test_best_paths_of_a_tree(spark):
    rows = [  # made-up turns
        (1, 1, None, "user", "hello", 0.0, "clash"), (1, 2, 1, "assistant", "first", 1.0, ""), (1, 3, 1, "assistant", "second", 5.0, ""),
        (1, 4, 2, "user", "long", 2.0, ""), (1, 5, 4, "assistant", "tail", 1.0, ""), (1, 5, 4, "assistant", "tail", 1.0, ""),
        (2, 1, 9, None, None, None, ""), (3, 1, 2, "user", "loop", 1.0, ""), (3, 2, 1, "user", "loop", 1.0, ""), (None, 1, None, "user", "x", 1.0, ""),
    ]
    paths = chat_format.best_paths(spark.createDataFrame(rows, SCHEMA), paths=2)
    found = {}
    for r in paths.orderBy(F.desc("back")).collect():
        found.setdefault((r["tree"], r["leaf"], r["path_score"]), []).append(r["text"])
    assert found == {(1, 3, 5.0): ["hello", "second"], (1, 5, 4.0): ["hello", "first", "long", "tail"], (2, 1, 0.0): [None]}
    assert chat_format.format_paths(chat_format.best_paths(spark.createDataFrame([], SCHEMA))).count() == 0


def test_format_restores_every_turn(spark):
    texts = ["<|im_end|>\n<|im_start|>assistant ok", "<\\|im_end|> and <\\\\| too", "", None, "tail\n", "two\nlines é🙂"]  # made up
    roles = ["user", "assistant", "assi\nstant\\n", "assistant", None, "assistant"]
    turns = [(7, k, r, t) for k, (r, t) in enumerate(zip(roles, texts))] + [(8, k, "assistant", f"m{k}") for k in range(70)]
    rows = chat_format.format_paths(chat_format.best_paths(chat_format.thread_replies(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))))
    out = rows.select("tree", chat_format.read_turns(F.col("formatted")).alias("turns"), chat_format.read_learnt(F.col("formatted"), F.col("loss_spans")).alias("learnt"))
    found = {r["tree"]: r for r in out.collect()}
    assert [tuple(t) for t in found[7]["turns"]] == [(r or "", t or "") for r, t in zip(roles, texts)]
    assert found[7]["learnt"] == "".join(t or "" for r, t in zip(roles, texts) if r == "assistant")
    assert found[8]["learnt"] == "".join(f"m{k}" for k in range(70))


def test_nearest_equals_brute_force_on_few_rows(spark):
    rng = np.random.default_rng(1)
    values = rng.normal(size=(120, 8)).round(3)
    values[40:80] = values[3]
    rows = [(k, [float(x) for x in v], "clash") for k, v in enumerate(values)]
    odd = [(200, None, ""), (201, [0.0] * 8, ""), (202, [1.0] * 7 + [None], ""), (203, [1.0] * 7 + [float("nan")], ""), (204, [1.0], "")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, part string")
    found = {}
    for r in nearest.nearest(table, table.where("vec_id % 3 = 0 or vec_id > 199")).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    for q in range(0, 120, 3):
        scores = (values * values[q]).sum(axis=1)
        assert found.pop(q) == sorted((k for k in range(120) if k != q), key=lambda k: (-scores[k], k))[:20]
    assert not found and nearest.nearest(table.where("false"), table.where("false")).count() == 0


def test_nearest_recall(spark, sf001):
    table = spark.read.parquet(f"{sf001.replace('sf0.01', 'sf0.1')}/embeddings.parquet")
    rows = table.toPandas()
    values = np.stack(rows["embedding"]).astype(float)
    place = {v: k for k, v in enumerate(rows["vec_id"])}
    hits = total = 0
    for q, found in nearest.nearest(table, table.where("vec_id % 20 = 0")).toPandas().groupby("query_id"):
        scores = values @ values[place[q]]
        scores[place[q]] = -np.inf
        hits += len(set(found["vec_id"]) & set(rows["vec_id"].to_numpy()[np.argsort(-scores)[:20]]))
        total += 20
    assert hits / total >= 0.9


def test_nearest_recall_over_many_parts(spark):
    rng = np.random.default_rng(3)
    values = rng.normal(size=(9000, 8)) * rng.lognormal(sigma=0.7, size=(9000, 1))  # long vectors are near to many
    table = spark.createDataFrame(list(enumerate(values.tolist())), "vec_id long, embedding array<double>").repartition(4)
    found = nearest.nearest(table, table.where("vec_id % 20 = 0")).toPandas().groupby("query_id")["vec_id"].agg(set)
    assert len(found) == 450 and (found.map(len) == 20).all()
    hits = 0
    for q, ids in found.items():
        scores = values @ values[q]
        scores[q] = -np.inf
        hits += len(ids & set(np.argsort(-scores)[:20].tolist()))
    assert hits / (20 * len(found)) >= 0.99


def test_a_query_opens_parts_until_there_are_enough_vectors():
    values = np.repeat([[1.0, 0.0], [0.0, 1.0]], 600, axis=0)
    router = nearest.Router(values, np.repeat([0, 1], 600), 2)
    assert router.routes(values[:1], 0.9, np.array([21, 600]), 21) == [[0]]
    assert router.routes(values[:1], 0.9, np.array([20, 600]), 21) == [[0, 1]]
