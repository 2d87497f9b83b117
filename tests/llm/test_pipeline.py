"""Stages of the text pipeline on tables whose ids repeat or are missing."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string"


def texts_of(rows):
    return Counter((r["doc_id"], r["text"]) for r in rows.collect())


def test_mix_decides_every_row_on_its_own(spark):
    rows = [(7, "same words here", "s")] * 3 + [(8, f"text {k} here", "s") for k in range(3)] + [(None, f"no id {k}", "s") for k in range(6)]
    taken = texts_of(corpus_pipeline.mix(spark, spark.createDataFrame(rows, SCHEMA).repartition(3), ""))
    given = Counter((i, t) for i, t, _ in rows)
    assert taken.keys() == given.keys() and all(given[k] <= n <= 2 * given[k] for k, n in taken.items())
    assert taken.total() == 1.5 * len(rows)


def test_one_copy_stays_where_ids_repeat(spark):
    first, other, third = (" ".join(f"{w}{k}" for k in range(30)) for w in "abc")
    rows = [(1, first), (1, first), (2, first), (2, other), (3, third), (3, third), (4, other), (None, "no id"), (None, "none either")]
    docs = spark.createDataFrame([(*r, "s") for r in rows], SCHEMA).repartition(3)
    kept = texts_of(corpus_pipeline.keep_one_copy(spark, docs, ""))
    assert kept == Counter([(1, first), (2, other), (3, third), (None, "no id"), (None, "none either")])


def test_one_copy_stays_of_rows_without_id(spark):
    text, other = (" ".join(f"{w}{k}" for k in range(30)) for w in "ab")
    rows = [(None, text), (5, text), (None, text), (None, other), (None, other), (None, None), (None, None), (6, "")]
    docs = spark.createDataFrame([(*r, "s") for r in rows], SCHEMA).repartition(3)
    kept = texts_of(corpus_pipeline.keep_one_copy(spark, docs, ""))
    assert kept == Counter([(5, text), (None, other), (None, None), (None, None), (6, "")])


def test_whole_run_leaves_ids_of_known_documents(spark, sf0001):
    tokens = corpus_pipeline.run(spark, sf0001).collect()
    known = {r["doc_id"] for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id").collect()}
    assert tokens and {r["doc_id"] for r in tokens} <= known
    assert all(len(r["token_ids"]) == 4 * r["n_tokens"] for r in tokens)


def test_stages_take_empty_tables_and_other_columns(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(40)
    docs = docs.withColumn("score", docs["lang"]).withColumn("copies", docs["lang"]).withColumn("component_id", docs["lang"])
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, sf0001)
        assert found.count() > 0, name
        assert name == "token ids" or found.columns == docs.columns and found.where("score = lang and copies = lang").count() == found.count()
        assert stage(spark, docs.where("false"), sf0001).count() == 0, name
