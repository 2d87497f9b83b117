"""Version selection: the latest (or first) delivery of each key.

Both use a grouped ``max_by``/``min_by``: one for each remaining column where all
have a fixed width, which Spark aggregates by hash, else one over a struct of them,
for which it sorts. The aggregate runs a partial step before the shuffle, so a hot key
(one fund carrying a large share of deliveries) is collapsed on the map side
and only one row per key and map task crosses the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FIXED_WIDTH = (T.IntegralType, T.FractionalType, T.BooleanType, T.DateType, T.TimestampType)


def _pick(df: DataFrame, keys: Sequence[str], order: str, fn) -> DataFrame:
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    if all(isinstance(df.schema[c].dataType, FIXED_WIDTH) for c in rest):
        # All columns see the rows in one order, so they pick the same row even on ties.
        return df.groupBy(*keys).agg(*[fn(F.col(c), F.col(order)).alias(c) for c in rest])
    picked = df.groupBy(*keys).agg(fn(F.struct(*rest), F.col(order)).alias("__row"))
    return picked.select(*keys, *[F.col("__row")[c].alias(c) for c in rest])


def keep_latest(df: DataFrame, keys: Sequence[str], order: str = "ingest_seq") -> DataFrame:
    """One row per key: the one with the greatest ``order`` value."""
    return _pick(df, keys, order, F.max_by)


def keep_first(df: DataFrame, keys: Sequence[str], order: str = "ingest_seq") -> DataFrame:
    """One row per key: the one with the smallest ``order`` value."""
    return _pick(df, keys, order, F.min_by)
