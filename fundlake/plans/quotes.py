"""Jobs over the streamed quote deliveries (``quote_bars``).

A fund-day can be delivered many times (intraday snapshots, the closing
print, late corrections, exact repeats); the delivery with the greatest
``ingest_seq`` is the current version of that day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.functions.columns import (
    bare_code, fund_symbol, rnd, st_flag, trade_date, valid_code_text, vendor_code,
)
from fundlake.operators.dedup import keep_latest
from fundlake.operators.market import lag_returns as add_lag_returns
from fundlake.operators.market import limit_prices, standardize_etf_bars as to_etf_daily
from fundlake.operators.quality import (
    first_failed_rule, bar_checks, quarantine_records, rule_counts, volume_warnings,
)
from fundlake.schemas import BAR_RULES
from fundlake.sources.tables import read_table

QUOTE_VALUE_COLUMNS = ("open", "high", "low", "close", "volume", "amount", "preclose", "pct_chg", "is_st")
# Rule order for single deliveries: the quality rules, then an unparsable date, then the band.
DELIVERY_RULES = BAR_RULES + ("BAD_DATE", "V1")


def current_versions(quotes: DataFrame, values=QUOTE_VALUE_COLUMNS) -> DataFrame:
    """Latest delivery per (parsed date, normalized symbol), values as delivered.

    Only the requested value columns are carried: the version is picked with
    a struct aggregate, through which Spark cannot prune unused fields, so
    narrowing here is what keeps the scan to the columns a caller needs."""
    parsed = quotes.select(
        trade_date(F.col("date")).alias("date"),
        fund_symbol(F.col("symbol")).alias("symbol"),
        "ingest_seq",
        *values,
    ).where(F.col("date").isNotNull() & F.col("symbol").isNotNull())
    return keep_latest(parsed, ["date", "symbol"], "ingest_seq")


def current_quote_bars(spark: SparkSession, root: str) -> DataFrame:
    """Current version of every fund's daily bar."""
    return current_versions(read_table(spark, root, "quote_bars"))


def tag_deliveries(quotes: DataFrame, rules=DELIVERY_RULES) -> DataFrame:
    """Every delivery with the first rule it fails, judged on its delivered
    values; the band check uses limits from the delivered previous close."""
    code = bare_code(F.col("symbol"))
    up, down = limit_prices(rnd(F.col("preclose"), 4), code, st_flag(F.col("is_st")))
    df = quotes.select(
        "*",
        code.alias("code"),
        trade_date(F.col("date")).alias("trade_date"),
        up.alias("limit_up"),
        down.alias("limit_down"),
    )
    return df.withColumn("rule", first_failed_rule(rules, bar_checks()))


def tag_bar_rules(spark: SparkSession, root: str) -> DataFrame:
    """First failed quality rule of every quote delivery (NULL when none)."""
    return tag_deliveries(read_table(spark, root, "quote_bars")).select("ingest_seq", "rule")


def clean_summary(spark: SparkSession, root: str) -> DataFrame:
    """Input, pass and drop counts over all deliveries, one count per rule
    C1..C7 (first failure only), plus the two volume warnings."""
    tagged = tag_deliveries(read_table(spark, root, "quote_bars"), BAR_RULES)
    passed = F.col("rule").isNull()
    return tagged.agg(
        F.count(F.lit(1)).alias("input_count"),
        F.count_if(passed).cast("long").alias("pass_count"),
        F.count_if(~passed).cast("long").alias("drop_count"),
        *rule_counts(tagged, BAR_RULES),
        *volume_warnings(passed),
    )


def validation_summary(spark: SparkSession, root: str) -> DataFrame:
    """Price-band check over deliveries that passed C1..C7 and have a valid date."""
    tagged = tag_deliveries(read_table(spark, root, "quote_bars"))
    checked = tagged.where(F.col("rule").isNull() | (F.col("rule") == "V1"))
    v1 = F.count_if(F.col("rule") == "V1").cast("long")
    return checked.agg(F.count(F.lit(1)).alias("input_count"), v1.alias("v1_count")).select(
        "input_count",
        (F.col("input_count") - F.col("v1_count")).alias("pass_count"),
        F.col("v1_count").alias("drop_count"),
        "v1_count",
    )


def quarantine_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every rejected delivery with its rule and the raw values that rule examined."""
    return quarantine_records(tag_deliveries(read_table(spark, root, "quote_bars")))


def standardize_etf_bars(spark: SparkSession, root: str) -> DataFrame:
    """Current quote versions as rows of the stored daily fund-bar table (no rule applied)."""
    return to_etf_daily(current_quote_bars(spark, root))


def price_limits(spark: SparkSession, root: str) -> DataFrame:
    """Daily price limits of each current bar from its rounded previous close and board."""
    cur = current_versions(read_table(spark, root, "quote_bars"), ("preclose", "is_st"))
    pre = rnd(F.col("preclose"), 4)
    is_st = st_flag(F.col("is_st"))
    up, down = limit_prices(pre, bare_code(F.col("symbol")), is_st)
    return cur.select("date", "symbol", pre.alias("preclose"), is_st.alias("is_st"),
                      up.alias("limit_up"), down.alias("limit_down"))


def lag_returns(spark: SparkSession, root: str) -> DataFrame:
    """Previous close and percent change from the preceding current bar of each fund."""
    cur = current_versions(read_table(spark, root, "quote_bars"), ("close",)).select("date", "symbol", "close")
    return add_lag_returns(cur).select("date", "symbol", "close", "preclose", "pct_chg")


def normalize_symbols(spark: SparkSession, root: str) -> DataFrame:
    """Every raw symbol text in the bar and NAV feeds with its standard forms."""
    raw = (
        read_table(spark, root, "quote_bars").select("symbol")
        .union(read_table(spark, root, "nav_quotes").select("symbol"))
        .where(F.col("symbol").isNotNull())
        .distinct()
    )
    code = bare_code(F.col("symbol"))
    return raw.select(
        F.col("symbol").alias("raw_symbol"),
        fund_symbol(F.col("symbol")).alias("symbol"),
        code.alias("code"),
        vendor_code(code).alias("vendor_code"),
        valid_code_text(F.col("symbol")).alias("valid"),
    )


def parse_trade_dates(spark: SparkSession, root: str) -> DataFrame:
    """Every raw date text in the three feeds with the trade date it denotes."""
    raw = (
        read_table(spark, root, "quote_bars").select("date")
        .union(read_table(spark, root, "nav_quotes").select("date"))
        .union(read_table(spark, root, "index_bars").select("date"))
        .where(F.col("date").isNotNull())
        .distinct()
    )
    return raw.select(F.col("date").alias("raw_date"), trade_date(F.col("date")).alias("trade_date"))


def st_flags(spark: SparkSession, root: str) -> DataFrame:
    """Every raw special-treatment flag text (NULL included) with its boolean."""
    raw = read_table(spark, root, "quote_bars").select("is_st").distinct()
    return raw.select(F.col("is_st").alias("raw_flag"), st_flag(F.col("is_st")).alias("is_st_flag"))

