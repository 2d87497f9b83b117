"""Daily refresh pipelines for fund bars, NAV, index bars and premium.

Each pipeline is written once over *all* open trading days and narrowed to
one day by a filter, so a one-day run, a whole-span rebuild and the final
state of the streaming ingest share the same plan. The calendar-derived
lookups are broadcast (they grow with calendar days, not with data); the
fact joins are equi-joins on (date, symbol) that Spark shuffles or
broadcasts as AQE sees fit.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.functions.columns import (
    bare_code, fund_symbol, may_be_day, nan_to_null, pct_change, rnd, st_flag, strip_spaces,
    text_after_dot, trade_date,
)
from fundlake.operators import calendar as cal
from fundlake.operators.dedup import keep_latest
from fundlake.operators.market import (
    limit_prices, premium_rate as premium_of, standardize_etf_bars, standardize_index_bars, standardize_nav,
)
from fundlake.operators.quality import bar_checks, first_failed_rule, quarantine_records
from fundlake.plans.reference import configured_indices
from fundlake.plans.turnover import turnover_history
from fundlake.schemas import BAR_RULES
from fundlake.sources.tables import read_table

BAR_VALUES = ("open", "high", "low", "close", "volume", "amount", "preclose", "pct_chg", "is_st")
INDEX_RULES = ("C1", "C2", "C3", "C4", "C7")


def _trading_days(calendar: DataFrame) -> DataFrame:
    """(date, prev_date) for open days only; one row per calendar day at most."""
    prev = cal.previous_trading_day(calendar)
    return prev.join(cal.open_days(calendar), "date", "left_semi")


def _day_filter(col, day: dt.date | None, prev: dt.date | None = None):
    if day is None:
        return F.lit(True)
    days = [F.lit(day)] + ([F.lit(prev)] if prev is not None else [])
    return col.isin(*days)


def previous_open_day(calendar: DataFrame, day: dt.date) -> dt.date | None:
    """The previous trading day of one date (a one-row lookup)."""
    row = cal.previous_trading_day(calendar).where(F.col("date") == F.lit(day)).first()
    return row["prev_date"] if row else None


# ---------------------------------------------------------------- fund bars

def parse_deliveries(quotes: DataFrame) -> DataFrame:
    """Deliveries with their parsed trade date and normalized symbol; the
    delivered symbol and date texts are kept for the quarantine. Deliveries without
    a usable symbol stay, so that a rule can reject them."""
    return quotes.select(
        "ingest_seq",
        F.col("date"),
        F.col("symbol"),
        trade_date(F.col("date")).alias("trade_date"),
        fund_symbol(F.col("symbol")).alias("key_symbol"),
        *[F.col(c).alias(c) for c in BAR_VALUES if c not in ("date", "symbol")],
    ).where(F.col("trade_date").isNotNull())


# Deliveries are spread over this many salts in the previous-close join.
PREV_CLOSE_SALTS = 8


def judged_deliveries(quotes: DataFrame, calendar: DataFrame, day: dt.date | None = None,
                      salts: int = PREV_CLOSE_SALTS, only: DataFrame | None = None) -> DataFrame:
    """Deliveries of open days with filled previous close and change, each
    tagged with the first rule (C1..C7, V1) it fails.

    A missing previous close is taken from the latest delivery of the same
    fund on the previous trading day. That lookup has one row per fund-day,
    while one fund-day may carry a large share of all deliveries; the join
    is therefore salted: each delivery gets a salt from a hash of its
    ``ingest_seq`` (stable when a task is retried) and the lookup row is
    replicated once per salt, so a hot fund-day is split over ``salts``
    tasks. With ``only``, those deliveries alone are judged, and ``quotes``
    serves the lookup."""
    prev_day = previous_open_day(calendar, day) if day is not None else None
    if day is not None:  # lets the scan skip other days
        quotes = quotes.where(may_be_day("date", *[d for d in (day, prev_day) if d]))
    parsed = parse_deliveries(quotes)
    parsed = parsed.where(_day_filter(F.col("trade_date"), day, prev_day))

    last_close = keep_latest(
        parsed.where(F.col("key_symbol").isNotNull()).select("trade_date", "key_symbol", "ingest_seq", "close"),
        ["trade_date", "key_symbol"],
    ).select(
        F.col("trade_date").alias("prev_date"),
        "key_symbol",
        nan_to_null(F.col("close")).alias("prev_close"),
        F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("salt"),
    )
    days = F.broadcast(_trading_days(calendar).withColumnRenamed("date", "trade_date"))
    judged = parsed if only is None else parse_deliveries(only)
    current = (judged.where(_day_filter(F.col("trade_date"), day)).join(days, "trade_date", "inner")
               .withColumn("salt", F.pmod(F.xxhash64("ingest_seq"), F.lit(salts)).cast("int")))
    current = current.join(last_close, ["prev_date", "key_symbol", "salt"], "left").drop("salt")

    pre = F.coalesce(nan_to_null(F.col("preclose")), F.col("prev_close"))
    filled = current.withColumn("preclose", pre).withColumn(
        "pct_chg", F.coalesce(nan_to_null(F.col("pct_chg")), pct_change(F.col("close"), F.col("preclose"))))
    code = bare_code(F.col("symbol"))
    up, down = limit_prices(rnd(F.col("preclose"), 4), code, st_flag(F.col("is_st")))
    filled = filled.withColumn("code", code).withColumn("limit_up", up).withColumn("limit_down", down)
    return filled.withColumn("rule", first_failed_rule(BAR_RULES + ("V1",), bar_checks()))


def attach_turnover(bars: DataFrame, history: DataFrame) -> DataFrame:
    """Overwrite ``amount`` from the turnover feed.

    A fund with a turnover bar for the day takes its amount; a fund without
    one gets 0.0 when other funds have one that day; when nobody has one the
    delivered amount stays. The per-day presence flag is a broadcast of at
    most one row per calendar day."""
    t = history.select("date", "symbol", F.col("amount").alias("t_amount"), F.lit(True).alias("t_hit"))
    t_days = F.broadcast(history.select("date").distinct().withColumn("t_day", F.lit(True)))
    joined = bars.join(t, ["date", "symbol"], "left").join(t_days, "date", "left")
    amount = (
        F.when(F.col("t_hit"), F.coalesce(nan_to_null(F.col("t_amount")), F.lit(0.0)))
        .when(F.col("t_day"), F.lit(0.0))
        .otherwise(F.col("amount"))
    )
    return joined.withColumn("amount", amount).drop("t_amount", "t_hit", "t_day")


def fund_bars(quotes: DataFrame, calendar: DataFrame, turnover: DataFrame,
              day: dt.date | None = None) -> DataFrame:
    """Stored daily fund bars for one open day, or for every open day."""
    return bars_from_judged(judged_deliveries(quotes, calendar, day), turnover)


def bars_from_judged(judged: DataFrame, turnover: DataFrame) -> DataFrame:
    """Stored fund bars from judged deliveries: the latest survivor per
    fund-day, standardized, with turnover attached."""
    survivors = judged.where(F.col("rule").isNull()).select(
        F.col("trade_date").alias("date"), F.col("key_symbol").alias("symbol"), "ingest_seq",
        *[c for c in BAR_VALUES if c != "is_st"], st_flag(F.col("is_st")).alias("is_st")
    ).where(F.col("symbol").isNotNull())
    latest = keep_latest(survivors, ["date", "symbol"], "ingest_seq")
    standard = standardize_etf_bars(latest)
    return attach_turnover(standard, turnover_history(turnover)).select(*standard.columns)


def rejected_deliveries(quotes: DataFrame, calendar: DataFrame, day: dt.date | None = None,
                        only: DataFrame | None = None) -> DataFrame:
    """Quarantine records of the deliveries a daily run drops, or of those in ``only``."""
    return quarantine_records(judged_deliveries(quotes, calendar, day, only=only))


def default_run_date(spark: SparkSession, root: str) -> dt.date:
    """The trading day a run works on when none is given: the latest open day
    on or before the latest delivered trade date."""
    texts = read_table(spark, root, "quote_bars").select("date").distinct()  # few, so few are parsed
    latest = texts.agg(F.max(trade_date(F.col("date")))).first()[0]
    calendar = read_table(spark, root, "trade_calendar")
    row = cal.latest_trading_day(calendar).where(F.col("date") == F.lit(latest)).first()
    return row["trade_date"] if row else latest


def daily_etf_bars(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    """Fund-bar refresh rows for one date (default: the latest trading day)."""
    day = day or default_run_date(spark, root)
    return fund_bars(read_table(spark, root, "quote_bars"), read_table(spark, root, "trade_calendar"),
                     read_table(spark, root, "turnover_bars"), day)


def all_fund_bars(spark: SparkSession, root: str) -> DataFrame:
    """Fund-bar refresh rows of every open day: the final state of the stream."""
    return fund_bars(read_table(spark, root, "quote_bars"), read_table(spark, root, "trade_calendar"),
                     read_table(spark, root, "turnover_bars"))


# ---------------------------------------------------------------- NAV

def sound_navs(nav: DataFrame, *keep: str) -> DataFrame:
    """Dated NAV deliveries that pass C3 (positive NAV) and C4 (six-digit code),
    with the further columns in ``keep``."""
    parsed = nav.select(
        "ingest_seq", "symbol",
        trade_date(F.col("date")).alias("date"),
        fund_symbol(F.col("symbol")).alias("key_symbol"),
        "nav", "acc_nav", *keep,
    ).where(F.col("date").isNotNull())
    judged = parsed.withColumn("rule", first_failed_rule(("C3", "C4"), bar_checks(nav=True)))
    return judged.where(F.col("rule").isNull()).select(
        "date", F.col("key_symbol").alias("symbol"), "ingest_seq", "nav", "acc_nav", *keep)


def versioned_nav_rows(nav: DataFrame, calendar: DataFrame, day: dt.date | None = None) -> DataFrame:
    """Stored NAV rows with the number of the delivery each comes from: sound deliveries
    of open days, latest per fund and day, rounded to 6 places."""
    survivors = cal.on_trading_days(sound_navs(nav).where(_day_filter(F.col("date"), day)), calendar)
    return standardize_nav(keep_latest(survivors, ["date", "symbol"]), "ingest_seq")


def nav_rows(nav: DataFrame, calendar: DataFrame, day: dt.date | None = None) -> DataFrame:
    """Stored NAV rows of one open day, or of every one."""
    return versioned_nav_rows(nav, calendar, day).drop("ingest_seq")


def daily_nav(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    """NAV refresh rows for one date (default: the latest trading day)."""
    day = day or default_run_date(spark, root)
    return nav_rows(read_table(spark, root, "nav_quotes"), read_table(spark, root, "trade_calendar"), day)


def all_nav(spark: SparkSession, root: str) -> DataFrame:
    """NAV refresh rows of every open day: the final state of the NAV stream."""
    return nav_rows(read_table(spark, root, "nav_quotes"), read_table(spark, root, "trade_calendar"))


# ---------------------------------------------------------------- index bars

def index_rows(bars: DataFrame, tracked: DataFrame, calendar: DataFrame,
               day: dt.date | None = None) -> DataFrame:
    """Stored index bars of the configured indices: deliveries of open days
    passing C1, C2, C3, C4 (on the delivered symbol) and C7, latest per
    index and day, prices rounded to 4 places."""
    trimmed = strip_spaces(F.col("symbol"))
    parsed = bars.select(
        "*",
        trade_date(F.col("date")).alias("trade_date"),
        text_after_dot(trimmed).alias("code"),
    ).where(F.col("trade_date").isNotNull() & _day_filter(F.col("trade_date"), day))
    parsed = parsed.join(F.broadcast(configured_indices(tracked)), "code", "left_semi")
    parsed = cal.on_trading_days(parsed, calendar, "trade_date")
    judged = parsed.withColumn("rule", first_failed_rule(INDEX_RULES, bar_checks()))
    survivors = judged.where(F.col("rule").isNull()).select(
        F.col("trade_date").alias("date"), "code", "ingest_seq",
        "open", "high", "low", "close", "volume", "amount")
    return standardize_index_bars(keep_latest(survivors, ["date", "code"]))


def daily_index_bars(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    """Index refresh rows for one date (default: the latest trading day)."""
    day = day or default_run_date(spark, root)
    return index_rows(read_table(spark, root, "index_bars"), read_table(spark, root, "tracked_indices"),
                      read_table(spark, root, "trade_calendar"), day)


def all_index_bars(spark: SparkSession, root: str) -> DataFrame:
    """Index refresh rows of every open day: the final state of the index stream."""
    return index_rows(read_table(spark, root, "index_bars"), read_table(spark, root, "tracked_indices"),
                      read_table(spark, root, "trade_calendar"))


# ---------------------------------------------------------------- premium

def premium_rate(spark: SparkSession, root: str) -> DataFrame:
    """Premium or discount of each fund's close to its NAV, per day, over the
    final stored bar and NAV rows."""
    return premium_of(all_fund_bars(spark, root), all_nav(spark, root))


def daily_premium(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    """Premium rows of one date from that date's stored bar and NAV rows."""
    day = day or default_run_date(spark, root)
    return premium_of(daily_etf_bars(spark, root, day), daily_nav(spark, root, day))
