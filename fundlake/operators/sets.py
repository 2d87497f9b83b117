"""Set operations over batches."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def union_batches(*dfs: DataFrame) -> DataFrame:
    """Union all of batches aligned by column name; a column missing from a
    batch is filled with NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
