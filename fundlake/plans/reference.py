"""Reference data: security master, category taxonomy, fund universe,
trading calendar lookups and tracked indices.

These tables grow with the number of funds or calendar days, never with
delivery volume, so they are the sides that get broadcast into fact plans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.functions.columns import (
    bare_code, iso_date, strip_whitespace, symbol_from_code, text_after_dot,
)
from fundlake.operators import calendar as cal
from fundlake.schemas import RULES
from fundlake.sources.tables import read_table


# ---------------------------------------------------------------- master

def security_master(master: DataFrame) -> DataFrame:
    """Typed master rows: symbol, name ('' when missing) and listing dates."""
    code = text_after_dot(F.col("code"))
    return master.select(
        symbol_from_code(code).alias("symbol"),
        F.coalesce(F.col("name"), F.lit("")).alias("name"),
        iso_date(F.col("list_date")).alias("list_date"),
        iso_date(F.col("delist_date")).alias("delist_date"),
    )


def load_security_master(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of the security master."""
    return security_master(read_table(spark, root, "fund_master"))


def universe_filter(exchange, code) -> F.Column:
    """The fund universe: 51 codes in Shanghai, 15 and 16 codes in Shenzhen."""
    cond = F.lit(False)
    for ex, prefix in RULES.universe:
        cond = cond | ((exchange == F.lit(ex)) & code.startswith(prefix))
    return F.coalesce(cond, F.lit(False))


def universe(master: DataFrame) -> DataFrame:
    """(code, symbol) of the funds the daily and history jobs work on."""
    exchange = F.substring_index(F.col("code"), ".", 1)
    code = text_after_dot(F.col("code"))
    return (
        master.where(F.col("code").contains(".") & universe_filter(exchange, code))
        .select(code.alias("code"), symbol_from_code(code).alias("symbol"))
        .distinct()
    )


def filter_universe(spark: SparkSession, root: str) -> DataFrame:
    """The fund universe taken from the security master."""
    return universe(read_table(spark, root, "fund_master"))


def year_chunks(spark: SparkSession, root: str, start: dt.date = dt.date(2016, 1, 1),
                end: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """History request ranges: each universe fund's [start, end] split into calendar years."""
    return cal.year_chunks(filter_universe(spark, root).select("code"), start, end)


# ---------------------------------------------------------------- taxonomy

def classification(taxonomy: DataFrame) -> DataFrame:
    """One classification per fund symbol from the nested taxonomy.

    Entries are ordered by (category position, list position); a code listed
    again later replaces the earlier one. Null entries, blank codes and
    categories without a mapping are skipped."""
    entries = taxonomy.select(
        "position", "etf_type", F.posexplode("mapping").alias("item_pos", "item"))
    valid = entries.where(
        F.col("item").isNotNull() & F.col("item.code").isNotNull() & (F.col("item.code") != ""))
    flat = valid.select(
        F.col("item.code").alias("symbol"),
        F.struct(
            F.col("position"), F.col("item_pos"), F.col("etf_type"),
            F.coalesce(F.col("item.tracking_index"), F.lit("")).alias("tracking_index"),
        ).alias("entry"),
    )
    last = flat.groupBy("symbol").agg(F.max("entry").alias("entry"))
    return last.select("symbol", "entry.etf_type", "entry.tracking_index")


def flatten_classification(spark: SparkSession, root: str) -> DataFrame:
    """The category taxonomy flattened to one classification per symbol."""
    return classification(read_table(spark, root, "fund_taxonomy"))


def fund_metadata(master: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """The fund dimension: universe funds of the master with their category.

    The taxonomy is joined by a left lookup; it holds one row per classified
    fund, so AQE broadcasts it when its measured size is small and falls back
    to a sort-merge join otherwise. Funds missing from it are unclassified."""
    typed = security_master(master)
    code = bare_code(F.col("symbol"))
    exchange = F.lower(F.substring_index(F.col("symbol"), ".", -1))
    funds = typed.where(universe_filter(exchange, code))
    classes = classification(taxonomy)
    joined = funds.join(classes, "symbol", "left")
    return joined.select(
        "symbol",
        "name",
        F.coalesce(F.col("etf_type"), F.lit(RULES.unclassified)).alias("etf_type"),
        F.coalesce(F.col("tracking_index"), F.lit("")).alias("tracking_index"),
        "list_date",
        "delist_date",
    )


def metadata_rows(spark: SparkSession, root: str) -> DataFrame:
    """The rebuilt fund dimension (without writing it)."""
    return fund_metadata(read_table(spark, root, "fund_master"), read_table(spark, root, "fund_taxonomy"))


# ---------------------------------------------------------------- calendar

def previous_trading_day(spark: SparkSession, root: str) -> DataFrame:
    """For every calendar day, the open day before it within ten days."""
    return cal.previous_trading_day(read_table(spark, root, "trade_calendar"))


def latest_trading_day(spark: SparkSession, root: str) -> DataFrame:
    """For every calendar day, the trading day a manual run on that day works on."""
    return cal.latest_trading_day(read_table(spark, root, "trade_calendar"))


# ---------------------------------------------------------------- indices

def configured_indices(tracked: DataFrame) -> DataFrame:
    """Distinct index codes (text after the dot) of the tracked-index settings."""
    return tracked.select(text_after_dot(strip_whitespace(F.col("index_id"))).alias("code")).distinct()
