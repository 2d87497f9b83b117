"""From raw documents to token ids: filter, remove copies, redact, mix, encode.

Each stage takes (spark, docs, folder of tables) and returns the documents it keeps;
the last returns token ids. `run` writes every stage's result before the next reads it.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.llm.byte_bpe import encode_texts, read_vocabulary
from fundlake.llm.mixing import mix_sources
from fundlake.llm.near_copies import near_copies
from fundlake.llm.quality import THRESHOLD, add_score, add_statistics, fit_on_labels
from fundlake.llm.secret_scan import find_secrets, redact
from fundlake.llm.tables import documents, numbered, scratch, staged
from fundlake.session import new_work_dir
from fundlake.sinks.store import remove_own_path


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
#: Columns that stages work with; any others travel as they are.
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def returns_documents(stage: Stage) -> Stage:
    """Put columns that the table has besides COLUMNS aside while the stage runs, whatever
    their names, and give the result the columns of the documents again."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        others = [c for c in docs.columns if c not in COLUMNS]
        known = [c for c in docs.columns if c in COLUMNS]
        rows = docs.select(*known, F.struct(*others).alias("other_columns")) if others else docs
        return stage(spark, rows, folder).select(*(F.col("other_columns")[c].alias(c) if c in others else c for c in docs.columns))

    return run_stage


@returns_documents
def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects. It learns from the labelled
    documents of `docs`. Null and empty texts are scored like any other."""
    rows = staged(add_statistics(docs), "statistics")
    model = fit_on_labels(rows, spark.read.parquet(f"{folder}/labels.parquet"))
    return add_score(rows, model).where(F.col("score") >= THRESHOLD).select(*docs.columns)


@returns_documents
def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, the one with the smallest doc_id, of every group of near
    copies, also where rows share a doc_id or have none. Texts without words are copies
    of nothing and all stay."""
    rows = numbered(docs)
    found = near_copies(rows.select(F.col("row_number").alias("doc_id"), "text")).select(F.col("doc_id").alias("row_number"), "component_id")
    found = staged(found.join(rows.select("row_number", "doc_id"), "row_number"), "components")
    named_first = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_number")
    first = found.groupBy("component_id").agg(F.min(named_first)["row_number"].alias("row_number"))
    extra = found.join(first, "row_number", "left_anti").select("row_number")
    return rows.join(extra, "row_number", "left_anti").select(*docs.columns)


@returns_documents
def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets inside texts; every document stays. A null text stays null."""
    clean = redact(find_secrets(docs))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


@returns_documents
def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents as often as their source's target asks for: not at all, once or
    twice; a document taken twice is two rows. Every row is decided on its own, also
    without doc_id or with one that others have; chance follows id and text."""
    rows = numbered(docs)
    taken = mix_sources(rows.withColumn("doc_id", F.xxhash64("doc_id", "text")), keep=["row_number"])
    taken = taken.where("copies > 0").select("row_number", "copies")
    repeated = rows.join(taken, "row_number").select(*docs.columns, F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    return repeated.select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, packed as little-endian 32-bit integers; none for a
    null or empty text."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    tokens = encode_texts(docs, read_vocabulary(file), keep=["doc_id", "source"])
    return tokens.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("quality classifier", keep_good),
    ("near copies", keep_one_copy),
    ("secrets", redact_secrets),
    ("mixing", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids after all stages. What a stage leaves behind is deleted once the next
    one has been written."""
    docs, before = documents(spark, folder), None
    for name, stage in STAGES:
        path = new_work_dir(spark, name.replace(" ", "-"))
        with scratch(spark):
            stage(spark, docs, folder).write.parquet(path)
        if before:
            remove_own_path(spark, before)
        docs, before = spark.read.parquet(path), path
    return docs
