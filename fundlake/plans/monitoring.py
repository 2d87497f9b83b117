"""Watching the stored tables: lasting premiums, stale values, gaps, disagreements.

Windows run per fund over at most one row per trading day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlake.functions.columns import bare_code, trade_date
from fundlake.operators.calendar import numbered_open_days, on_trading_days
from fundlake.plans import daily as D
from fundlake.plans.backfill import etf_daily_rebuild
from fundlake.sources.tables import read_table


def streaks(rates: DataFrame, calendar: DataFrame, threshold: float, least_days: int) -> DataFrame:
    """Longest runs of consecutive open days on which a fund's premium (or discount)
    lies beyond ``threshold``, if they last ``least_days`` or more."""
    side = F.when(F.col("premium_rate") > threshold, "premium").when(F.col("premium_rate") < -threshold, "discount")
    days = rates.withColumn("side", side).where(F.col("side").isNotNull()).join(
        F.broadcast(numbered_open_days(calendar)), "date")
    run = F.col("number") - F.row_number().over(Window.partitionBy("symbol", "side").orderBy("date"))
    peak = F.max_by(F.struct("premium_rate", "date"), F.struct(F.abs("premium_rate"), -F.col("number")))
    return (
        days.withColumn("run", run).groupBy("symbol", "side", "run")
        .agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count("*").alias("days"), peak.alias("peak"))
        .where(F.col("days") >= least_days)
        .select("symbol", "side", "start_date", "end_date", "days",
                F.col("peak.premium_rate").alias("peak_rate"), F.col("peak.date").alias("peak_date"))
    )


def premium_streaks(spark: SparkSession, root: str, threshold: float = 0.2, least_days: int = 3) -> DataFrame:
    """Funds that trade away from their net asset value for several days in a row."""
    return streaks(D.premium_rate(spark, root), read_table(spark, root, "trade_calendar"), threshold, least_days)


def stale_navs(navs: DataFrame, calendar: DataFrame, day: dt.date | None, most_days: int) -> DataFrame:
    """Funds whose last value on or before ``day`` is more than ``most_days`` open days old."""
    last = navs.where(F.col("date") <= F.lit(day).cast("date")).groupBy("symbol").agg(F.max("date").alias("last_nav_date"))
    numbered = numbered_open_days(calendar).where(F.col("date") <= F.lit(day).cast("date"))
    newest = numbered.agg(F.max("number")).first()[0]
    age = (F.lit(newest) - F.col("number")).cast("long")
    return (last.join(F.broadcast(numbered), F.col("last_nav_date") == F.col("date"))
            .select("symbol", "last_nav_date", age.alias("stale_days")).where(F.col("stale_days") > most_days))


def nav_staleness(spark: SparkSession, root: str, most_days: int = 1, day: dt.date | None = None) -> DataFrame:
    """Funds whose net asset value has stopped arriving, by default as of the latest
    open day with a quote."""
    calendar = read_table(spark, root, "trade_calendar")
    if day is None:
        quoted = read_table(spark, root, "quote_bars").select(trade_date(F.col("date")).alias("date"))
        day = on_trading_days(quoted, calendar).agg(F.max("date")).first()[0]
    return stale_navs(D.all_nav(spark, root), calendar, day, most_days)


def gaps(bars: DataFrame, quotes: DataFrame, calendar: DataFrame) -> DataFrame:
    """Runs of open days without a stored bar between a fund's first and last one, with
    the number of those days for which something was delivered."""
    numbered = numbered_open_days(calendar)
    stored = bars.select(F.substring_index("symbol", ".", 1).alias("code"), "date", F.lit(True).alias("stored"))
    delivered = quotes.select(
        bare_code(F.col("symbol")).alias("code"), trade_date(F.col("date")).alias("date"), F.lit(False).alias("stored"))
    days = (stored.unionByName(delivered).groupBy("code", "date").agg(F.max("stored").alias("stored"))
            .join(F.broadcast(numbered), "date"))
    # Each stored day closes the stretch that began after the stored day before it.
    at = F.when(F.col("stored"), F.col("number"))
    before = F.last(at, ignorenulls=True).over(
        Window.partitionBy("code").orderBy("number").rowsBetween(Window.unboundedPreceding, -1))
    stretches = days.withColumn("before", before).where(F.col("before").isNotNull()).groupBy("code", "before").agg(
        F.max(at).alias("after"), F.count_if(~F.col("stored")).alias("delivered_days"))

    def day(name: str, column: str) -> DataFrame:
        return F.broadcast(numbered.select(F.col("date").alias(name), F.col("number").alias(column)))

    missing = stretches.where(F.col("after") - F.col("before") > 1).select(
        "code", (F.col("before") + 1).alias("first"), (F.col("after") - 1).alias("last"), "delivered_days")
    return missing.join(day("gap_start", "first"), "first").join(day("gap_end", "last"), "last").select(
        "code", "gap_start", "gap_end", (F.col("last") - F.col("first") + 1).cast("long").alias("missing_days"), "delivered_days")


def bar_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Trading days missing from the stored bars: never delivered, or all rejected."""
    return gaps(D.all_fund_bars(spark, root), read_table(spark, root, "quote_bars"), read_table(spark, root, "trade_calendar"))


def disagreements(daily: DataFrame, history: DataFrame) -> DataFrame:
    """Fund-days that only one side has, or whose prices or volume differ."""
    values = ["open", "high", "low", "close", "volume"]

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("date", "symbol", F.struct(*values).alias(name))

    both = side(daily, "daily").join(side(history, "history"), ["date", "symbol"], "full")
    status = (F.when(F.col("history").isNull(), "daily_only").when(F.col("daily").isNull(), "history_only")
              .when(~F.col("daily").eqNullSafe(F.col("history")), "differs"))
    return both.withColumn("status", status).where(F.col("status").isNotNull()).select(
        "date", "symbol", "status", F.col("daily.close").alias("daily_close"), F.col("history.close").alias("history_close"),
        F.col("daily.volume").alias("daily_volume"), F.col("history.volume").alias("history_volume"))


def bar_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Where the bars of the daily runs and those of the history rebuild disagree."""
    return disagreements(D.all_fund_bars(spark, root), etf_daily_rebuild(spark, root))
