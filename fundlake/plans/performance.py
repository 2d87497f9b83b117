"""Fund returns with splits and distributions counted in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlake.functions.columns import pct_change
from fundlake.plans.backfill import adjust_factor_rebuild, etf_daily_rebuild


def adjust(bars: DataFrame, factors: DataFrame) -> DataFrame:
    """Prices times the forward factor, and the close times the backward factor, whose
    change from the fund's row before is the day's return."""
    joined = bars.join(factors, ["date", "symbol"]).where("fore_adjust != 0 and back_adjust != 0")
    back = joined.withColumn("back_close", F.col("close") * F.col("back_adjust"))
    before = F.lag("back_close").over(Window.partitionBy("symbol").orderBy("date"))
    return back.select(
        "date", "symbol", *[(F.col(c) * F.col("fore_adjust")).alias(c) for c in ("open", "high", "low", "close")],
        "back_close", "volume", pct_change(F.col("back_close"), before).alias("pct_chg"))


def adjusted_bars(spark: SparkSession, root: str) -> DataFrame:
    """Daily fund bars without the false jumps of splits and distributions."""
    return adjust(etf_daily_rebuild(spark, root), adjust_factor_rebuild(spark, root))


def performance(adjusted: DataFrame) -> DataFrame:
    """Per fund: total return, daily volatility and worst drawdown, in percent."""
    highest = F.max("back_close").over(
        Window.partitionBy("symbol").orderBy("date").rowsBetween(Window.unboundedPreceding, 0))
    rows = adjusted.withColumn("drawdown", (1 - F.col("back_close") / highest) * 100)
    total = (F.max_by("back_close", "date") / F.min_by("back_close", "date") - 1) * 100
    return rows.groupBy("symbol").agg(
        F.count("*").alias("days"), F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        total.alias("total_return"), F.stddev_samp("pct_chg").alias("volatility"), F.max("drawdown").alias("max_drawdown"))


def fund_performance(spark: SparkSession, root: str) -> DataFrame:
    """How every fund did over its stored history."""
    return performance(adjusted_bars(spark, root))
