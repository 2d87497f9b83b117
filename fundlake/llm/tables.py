"""Documents tables and intermediate results in the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.session import new_work_dir
from fundlake.sinks.store import remove_own_path


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


_made: list[list[str]] = []


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Delete what `staged` writes inside this block when it ends."""
    _made.append([])
    try:
        yield
    finally:
        for path in _made.pop():
            remove_own_path(spark, path)


def staged(rows: DataFrame, purpose: str) -> DataFrame:
    """The same rows, written once to the shared folder and read from there, so
    that later steps neither compute them again nor depend on any executor."""
    path = new_work_dir(rows.sparkSession, purpose)
    if _made:
        _made[-1].append(path)
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def numbered(rows: DataFrame) -> DataFrame:
    """The rows with a `row_number` that no two share: their doc_id, or where ids repeat
    or are missing, a number. Rows with numbers are stored, so that these stay the same
    however often they are read."""
    odd = rows.groupBy("doc_id").count().where("count > 1 or doc_id is null")
    if odd.isEmpty():
        return rows.withColumn("row_number", F.col("doc_id"))
    return staged(rows.withColumn("row_number", F.monotonically_increasing_id()), "numbered")


#: Bits of the filter in rows_among; 2 MB, whatever the tables hold.
FILTER_BITS = 1 << 24


def rows_among(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """The rows whose `key` may be in the one column of `wanted`: all that are, and
    some that only share a bit with one. A join that follows then shuffles few rows
    instead of a whole table of texts."""
    place = lambda column: F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))
    at = wanted.select(place(wanted.columns[0]).alias("at"))
    words = at.groupBy(F.shiftright("at", 5).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(at % 32 as int))")))
    bits = np.zeros(FILTER_BITS // 32, dtype=np.uint32)
    found = words.toPandas().to_numpy(dtype=np.int64)
    bits[found[:, 0]] = found[:, 1].astype(np.uint32)
    shared = rows.sparkSession.sparkContext.broadcast(bits)

    names = rows.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch["at"].to_numpy()
            hit = shared.value[at >> 5] >> (at & 31).astype(np.uint32) & 1
            yield batch.filter(pa.array(hit.astype(bool))).select(names)

    return rows.withColumn("at", place(key)).mapInArrow(run, rows.schema)


#: Classes with more rows than this are sent to all tasks; a table has few of them.
HOT_ROWS = 100_000


def join_class(rows: DataFrame, classes: DataFrame, key: str) -> DataFrame:
    """The rows with the columns of their class, found by `key`; rows without one stay.
    `classes` has one row per key and the number of rows that have it in `copies`. The
    rows of large classes are joined where they are, so that no task gets all of one."""
    large = F.col("copies") > HOT_ROWS
    hot, others = F.broadcast(classes.where(large)), classes.where(~large)
    return rows.join(hot, key).unionByName(rows.join(hot.select(key), key, "left_anti").join(others, key, "left"))
