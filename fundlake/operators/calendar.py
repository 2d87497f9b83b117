"""Trading-calendar operators.

The calendar has one row per calendar day, so it grows by 365 rows a year
whatever the data volume; the lookups derived from it are broadcast into
the fact plans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlake.functions.columns import month_key
from fundlake.schemas import RULES


def _open_day_window(lo: int, hi: int):
    return Window.orderBy(F.unix_date("date")).rangeBetween(lo, hi)


def previous_trading_day(calendar: DataFrame, window: int = RULES.previous_day_window) -> DataFrame:
    """(date, prev_date): the latest open day in [date - window, date - 1], else NULL."""
    open_date = F.when(F.col("is_open"), F.col("date"))
    return calendar.select(
        "date", F.max(open_date).over(_open_day_window(-window, -1)).alias("prev_date")
    )


def latest_trading_day(calendar: DataFrame, window: int = RULES.latest_day_window) -> DataFrame:
    """(date, trade_date): the latest open day in [date - window, date], else the date itself."""
    open_date = F.when(F.col("is_open"), F.col("date"))
    return calendar.select(
        "date",
        F.coalesce(F.max(open_date).over(_open_day_window(-window, 0)), F.col("date")).alias("trade_date"),
    )


def open_days(calendar: DataFrame) -> DataFrame:
    """Dates that are open for trading."""
    return calendar.where(F.col("is_open")).select("date")


def numbered_open_days(calendar: DataFrame) -> DataFrame:
    """(date, number): open days counted from 1, so that neighbours differ by one."""
    return open_days(calendar).withColumn("number", F.row_number().over(Window.orderBy("date")))


def is_open_day(calendar: DataFrame, day: dt.date) -> bool:
    """Whether one day is open for trading (a one-row lookup)."""
    return calendar.where((F.col("date") == F.lit(day)) & F.col("is_open")).limit(1).count() > 0


def on_trading_days(df: DataFrame, calendar: DataFrame, date_col: str = "date") -> DataFrame:
    """Keep rows whose date is an open trading day (broadcast semi join)."""
    days = F.broadcast(open_days(calendar).withColumnRenamed("date", "__open"))
    return df.join(days, F.col(date_col) == F.col("__open"), "left_semi")


def year_chunks(codes: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Split [start, end] into calendar years, per code: (code, chunk_start, chunk_end)."""
    s, e = F.lit(start), F.lit(end)
    years = F.explode(F.sequence(F.year(s), F.year(e))).alias("__y")
    return codes.select("code", years).select(
        "code",
        F.greatest(s, F.make_date(F.col("__y"), F.lit(1), F.lit(1))).alias("chunk_start"),
        F.least(e, F.make_date(F.col("__y"), F.lit(12), F.lit(31))).alias("chunk_end"),
    )


def month_bounds(dates: DataFrame, date_col: str = "date") -> DataFrame:
    """Distinct months of a date column with their half-open ranges."""
    start = F.trunc(F.col(date_col), "month")
    return (
        dates.where(F.col(date_col).isNotNull())
        .select(month_key(F.col(date_col)).alias("month"), start.alias("month_start"))
        .distinct()
        .select("month", "month_start", F.add_months("month_start", 1).alias("next_month_start"))
    )
