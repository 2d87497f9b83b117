"""Adjustment factors: daily ratios from adjusted closes, and the vendor's
text factor feed with its restatements."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.functions.columns import (
    SIX_DIGITS, day_texts, rnd, symbol_from_code, text_after_dot, trade_date, valid_code_text,
)
from fundlake.operators import calendar as cal
from fundlake.operators.dedup import keep_latest
from fundlake.operators.market import factor_ratio, pivot_closes
from fundlake.sources import payloads as P
from fundlake.sources.tables import read_table

# A factor text is a number only when it is an optional sign, digits, an
# optional fraction and an optional exponent.
FACTOR_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def daily_factor_rows(closes: DataFrame, calendar: DataFrame, day: dt.date) -> DataFrame:
    """Factors of every fund for one open day: a missing adjusted close gives
    1.0; a missing or zero raw close gives no row; only six-digit codes."""
    todays = cal.on_trading_days(closes.where(F.col("date") == F.lit(day)), calendar)
    wide = pivot_closes(todays).where(
        F.col("raw").isNotNull() & (F.col("raw") != 0) & valid_code_text(F.col("code")))
    return wide.select(
        "date", symbol_from_code(F.col("code")).alias("symbol"),
        F.coalesce(factor_ratio(F.col("qfq"), F.col("raw")), F.lit(1.0)).alias("fore_adjust"),
        F.coalesce(factor_ratio(F.col("hfq"), F.col("raw")), F.lit(1.0)).alias("back_adjust"),
    )


def closes_of_day(payloads: DataFrame, day: dt.date) -> DataFrame:
    """Latest closes from the responses whose body names the day; others are not parsed."""
    named = F.lit(False)
    for text in day_texts(day):
        named = named | F.col("body").contains(text)
    return P.decode_adjusted_closes_from(payloads.where(named))


def daily_adjust_factors(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    """Forward and backward factors of every fund for one date."""
    from fundlake.plans.daily import default_run_date
    day = day or default_run_date(spark, root)
    closes = closes_of_day(read_table(spark, root, "vendor_payloads"), day)
    return daily_factor_rows(closes, read_table(spark, root, "trade_calendar"), day)


def factor_number(c) -> F.Column:
    return F.when(F.coalesce(c.rlike(FACTOR_NUMBER), F.lit(False)), c.try_cast("double"))


def accepted_factor_quotes(quotes: DataFrame) -> DataFrame:
    """Deliveries with a parsable date and a six-digit code, factors typed and
    rounded to 6 places (non-numbers NULL)."""
    code = text_after_dot(F.col("symbol"))
    return quotes.select(
        "ingest_seq",
        trade_date(F.col("date")).alias("date"),
        symbol_from_code(code).alias("symbol"),
        code.alias("code"),
        rnd(factor_number(F.col("foreAdjustFactor")), 6).alias("fore_adjust"),
        rnd(factor_number(F.col("backAdjustFactor")), 6).alias("back_adjust"),
    ).where(F.col("date").isNotNull() & F.coalesce(F.col("code").rlike(SIX_DIGITS), F.lit(False)))


def standardize_vendor_factors(spark: SparkSession, root: str) -> DataFrame:
    """Typed factors from the vendor's text feed, latest delivery per (date, symbol)."""
    accepted = accepted_factor_quotes(read_table(spark, root, "factor_quotes")).drop("code")
    return keep_latest(accepted, ["date", "symbol"]).select("date", "symbol", "fore_adjust", "back_adjust")


def factor_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Factor dates whose forward factor a later delivery restated."""
    accepted = accepted_factor_quotes(read_table(spark, root, "factor_quotes")).where(
        F.col("fore_adjust").isNotNull())
    agg = accepted.groupBy("date", "symbol").agg(
        F.min_by("fore_adjust", "ingest_seq").alias("first_fore"),
        F.max_by("fore_adjust", "ingest_seq").alias("last_fore"),
        F.count(F.lit(1)).alias("deliveries"),
        F.min("fore_adjust").alias("lo"),
        F.max("fore_adjust").alias("hi"),
    )
    return agg.where(F.col("lo") != F.col("hi")).select(
        "date", "symbol", "first_fore", "last_fore", "deliveries")
