"""Score documents for quality from statistics of their text.

Random Fourier features turn the statistics into a vector whose inner products
approximate a Gaussian kernel. Ridge regression on it needs only sums over the
labelled rows, which every partition adds up on its own; isotonic regression then
maps raw scores to the share of good documents at that score.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlake.llm.batches import with_columns
from fundlake.llm.tables import documents, staged

#: Random features, their kernel width, the ridge penalty and the score bins of the calibration.
FEATURES, KERNEL_WIDTH, PENALTY, SCORE_BINS = 300, 3.0, 1.0, 400
#: Scores from here on count as good.
THRESHOLD = 0.3

# Byte classes: 0 lower case, 1 upper case, 2 digit, 3 white space, 4 common punctuation, 5 other symbol, 6 beyond ASCII.
_CLASS = np.full(256, 5, dtype=np.uint8)
_CLASS[128:] = 6
for _chars, _kind in ((b"abcdefghijklmnopqrstuvwxyz", 0), (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", 1), (b"0123456789", 2), (b" \t\n\r\v\f", 3), (b".,;:'\"?-()", 4)):
    _CLASS[list(_chars)] = _kind


def text_statistics(text: str) -> list[float]:
    """Fourteen figures on a whole text: its length, what kinds of characters and
    words it is made of, and how much of it repeats."""
    data = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
    words, lines = text.split(), text.split("\n")
    n, size = max(len(words), 1), max(len(data), 1)
    kinds = np.bincount(_CLASS[data], minlength=7) / size
    distinct = len(set(words))
    return [
        float(np.log1p(len(words))),
        min(len(text) / n, 50.0),
        kinds[1] / max(kinds[0] + kinds[1], 1e-9),
        kinds[2],
        kinds[3],
        kinds[4],
        kinds[5],
        kinds[6],
        text.count("!") / n,
        text.count("|") / n,
        distinct / n,
        float(np.log1p(distinct) / np.log1p(n)),
        sum(map(eq, words, words[1:])) / n,
        len(set(lines)) / len(lines),
    ]


WIDTH = len(text_statistics(""))


def random_features(scaled: np.ndarray) -> np.ndarray:
    """A constant and FEATURES cosines with fixed random directions and phases."""
    rng = np.random.default_rng(11)
    directions = rng.normal(size=(WIDTH, FEATURES)) / KERNEL_WIDTH
    waves = np.cos(scaled @ directions + rng.uniform(0, 2 * np.pi, FEATURES)) * np.sqrt(2 / FEATURES)
    return np.hstack([np.ones((len(scaled), 1)), waves])


class QualityModel:
    """A fitted scorer; small, of fixed size, and free of any session."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray):
        self.mean, self.spread = mean, spread
        self.weights = np.zeros(FEATURES + 1)
        self.raw, self.share = np.array([0.0, 1.0]), np.array([0.5, 0.5])

    def features(self, column: pa.Array) -> np.ndarray:
        values = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, WIDTH)
        return random_features(np.clip((values - self.mean) / self.spread, -6, 6))

    def score(self, column: pa.Array) -> np.ndarray:
        return np.interp(self.features(column) @ self.weights, self.raw, self.share)


def isotonic(x: np.ndarray, share: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pool neighbours that violate the order; each pool becomes one point at its
    mean x, so that scores between two pools still differ."""
    pools: list[list[float]] = []
    for point in zip(x, share, weight):
        pools.append([float(v) for v in point])
        while len(pools) > 1 and pools[-2][1] >= pools[-1][1]:
            b, a = pools.pop(), pools.pop()
            w = a[2] + b[2]
            pools.append([(a[0] * a[2] + b[0] * b[2]) / w, (a[1] * a[2] + b[1] * b[2]) / w, w])
    return np.array([p[0] for p in pools]), np.array([p[1] for p in pools])


def add_statistics(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Adds the column text_statistics; a null text counts as empty."""

    def compute(part: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([text_statistics(t or "") for t in part[text].to_pylist()], type=pa.list_(pa.float64()))]

    return with_columns(docs, text, [T.StructField("text_statistics", T.ArrayType(T.DoubleType()))], compute, keep)


def fit(examples: DataFrame) -> QualityModel:
    """Fit on all rows of `examples` (text_statistics, label 0 or 1; null labels are
    left out). The driver gets sums whose size depends on the number of features
    only. Without examples every document scores 0.5."""
    examples = examples.where("label is not null").select("text_statistics", F.col("label").cast("double").alias("label"))
    figures = [f(F.col("text_statistics")[k]) for k in range(WIDTH) for f in (F.avg, F.stddev_pop)]
    first = examples.agg(*(c.alias(f"c{i}") for i, c in enumerate(figures))).first()
    if first[0] is None:
        return QualityModel(np.zeros(WIDTH), np.ones(WIDTH))
    model = QualityModel(np.array(first[::2]), np.maximum(np.array(first[1::2]), 1e-6))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            z = model.features(batch["text_statistics"])
            total += z.T @ np.column_stack([z, batch["label"].to_numpy()])
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), pa.array([r.tobytes() for r in total])], names=["row", "sums"])

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(np.frombuffer(s.as_buffer()) for batch in batches for s in batch["sums"])
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()]), pa.array([total.tobytes()])], names=["row", "sums"])

    schema = "row long, sums binary"
    rows = examples.mapInArrow(sums, schema).groupBy("row").applyInArrow(add, schema).collect()
    total = np.stack([np.frombuffer(r["sums"]) for r in sorted(rows, key=lambda r: r["row"])])
    model.weights = np.linalg.solve(total[:, :-1] + PENALTY * np.eye(FEATURES + 1), total[:, -1])

    def raw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = model.features(batch["text_statistics"]) @ model.weights
            yield pa.RecordBatch.from_arrays([pa.array(values), batch["label"]], names=["raw", "label"])

    grid = F.floor(F.least(F.greatest("raw", F.lit(-0.5)), F.lit(1.5)) * SCORE_BINS)
    bins = examples.mapInArrow(raw, "raw double, label double").groupBy(grid.alias("bin"))
    found = np.array(sorted(map(tuple, bins.agg(F.avg("raw"), F.avg("label"), F.count("*")).collect())), dtype=float)
    model.raw, model.share = isotonic(*found[:, 1:].T)
    return model


def add_score(docs: DataFrame, model: QualityModel, keep: list[str] | None = None) -> DataFrame:
    """Adds `score`, the expected share of good documents among those that look like
    this one, from the column text_statistics."""
    compute = lambda part: [pa.array(model.score(part["text_statistics"]))]
    return with_columns(docs, "text_statistics", [T.StructField("score", T.DoubleType())], compute, keep)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all documents whose labels are never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_on_labels(statistics: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from the labelled documents that are not held out."""
    labels = labels.select("doc_id", F.col("quality").alias("label")).where(~held_out(F.col("doc_id")))
    return fit(statistics.select("doc_id", "text_statistics").join(labels, "doc_id"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: whether its label was held out, its score and the decision."""
    statistics = staged(add_statistics(documents(spark, folder).select("doc_id", "text"), keep=["doc_id"]), "statistics")
    model = fit_on_labels(statistics, spark.read.parquet(f"{folder}/labels.parquet"))
    return add_score(statistics, model, keep=["doc_id"]).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
