"""Jobs over the paged bars of the turnover server (``turnover_bars``).

The server returns pages of 800 bars counted back from the latest bar, so
neighbouring pages overlap; the first delivery of a bar wins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlake.functions.columns import symbol_from_code
from fundlake.operators.calendar import month_bounds
from fundlake.operators.dedup import keep_first
from fundlake.sources.tables import read_table


def turnover_history(bars: DataFrame) -> DataFrame:
    """(date, symbol, amount): page overlap removed, first delivery kept."""
    df = bars.select(
        F.try_to_date(F.substring("datetime", 1, 10), "yyyy-MM-dd").alias("date"),
        symbol_from_code(F.col("code")).alias("symbol"),
        "amount",
        "ingest_seq",
    ).where(F.col("date").isNotNull())
    return keep_first(df, ["date", "symbol"], "ingest_seq").select("date", "symbol", "amount")


def load_turnover_history(spark: SparkSession, root: str) -> DataFrame:
    """Daily traded value per fund from the turnover server bars."""
    return turnover_history(read_table(spark, root, "turnover_bars"))


def latest_bars(history: DataFrame, n: int) -> DataFrame:
    """Per symbol its ``n`` latest rows, rank 1 the latest.

    ``row_number() <= n`` lets Spark insert a partial per-group limit before
    the shuffle, so a fund with a long history ships at most ``n`` rows per
    map task."""
    w = Window.partitionBy("symbol").orderBy(F.col("date").desc())
    return history.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def recent_bars(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """Latest ``n`` turnover bars per fund."""
    return latest_bars(load_turnover_history(spark, root), n).select("symbol", "rank", "date", "amount")


def turnover_on(history: DataFrame, day: dt.date, window: int = 5) -> DataFrame:
    """(symbol, amount) of ``day`` as the daily run reads it: only from each
    fund's ``window`` latest bars."""
    recent = latest_bars(history, window)
    return recent.where(F.col("date") == F.lit(day)).select("symbol", "amount")


def turnover_for_date(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    """Traded value per fund for one date, from each fund's five latest bars."""
    if day is None:
        from fundlake.plans.daily import default_run_date
        day = default_run_date(spark, root)
    return turnover_on(load_turnover_history(spark, root), day)


def affected_months(spark: SparkSession, root: str) -> DataFrame:
    """Months the turnover patch has to visit, with half-open date ranges."""
    return month_bounds(load_turnover_history(spark, root))
