"""Analytics over the stored daily tables."""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlake.functions.columns import fund_symbol, pct_change, rnd
from fundlake.operators.market import premium_percent
from fundlake.plans import daily as D
from fundlake.plans.quotes import tag_deliveries
from fundlake.plans.reference import metadata_rows
from fundlake.sources.tables import read_table


def index_symbol_of_tracking(tracking: F.Column) -> F.Column:
    """``sh.000300`` / ``sz.399006`` (taxonomy spelling) to ``000300.SH`` /
    ``399006.SZ`` (index table spelling)."""
    exchange = F.upper(F.substring_index(tracking, ".", 1))
    code = F.substring_index(tracking, ".", -1)
    return F.when(tracking.contains("."), F.concat(code, F.lit("."), exchange))


def index_returns(index_bars: DataFrame) -> DataFrame:
    """(date, index_symbol, index_return): percent change from the previous
    stored bar of the same index. A window partition holds one index's
    history, bounded by the calendar span."""
    w = Window.partitionBy("symbol").orderBy("date")
    return index_bars.select(
        "date", F.col("symbol").alias("index_symbol"),
        pct_change(F.col("close"), F.lag("close").over(w)).alias("index_return"))


def tracking_difference_of(bars: DataFrame, index_bars: DataFrame, metadata: DataFrame) -> DataFrame:
    """Fund return minus tracked-index return, per fund and trading day."""
    funds = metadata.select("symbol", "tracking_index",
                            index_symbol_of_tracking(F.col("tracking_index")).alias("index_symbol")).where(
        F.col("index_symbol").isNotNull())
    fund_ret = bars.select("date", "symbol", F.col("pct_chg").alias("fund_return")).where(
        F.col("fund_return").isNotNull())
    joined = (fund_ret.join(funds, "symbol", "inner")
              .join(index_returns(index_bars), ["date", "index_symbol"], "inner")
              .where(F.col("index_return").isNotNull()))
    return joined.select("date", "symbol", "tracking_index", "fund_return", "index_return",
                         rnd(F.col("fund_return") - F.col("index_return"), 4).alias("difference"))


def tracking_difference(spark: SparkSession, root: str) -> DataFrame:
    """Per fund and trading day, its daily return minus the daily return of
    the index its taxonomy entry tracks, over the stored fund and index bars."""
    return tracking_difference_of(D.all_fund_bars(spark, root), D.all_index_bars(spark, root),
                                  metadata_rows(spark, root))


def _follow_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From when on which NAV is the best known for a fund-day. A fund's NAVs (no `last`)
    and quoted days arrive in the order in which they landed and began. Only the newest
    NAV per date and the days still being quoted are remembered, so memory follows
    the calendar and not the number of deliveries."""
    fund = None
    for batch in batches:
        found = []
        for symbol, at, last, date, seq, nav in zip(*(c.to_pylist() for c in batch.columns)):
            if symbol != fund:
                fund, dates, newest, quoted, ends = symbol, [], {}, [], {}
            if last is not None:
                before = bisect_right(dates, date)
                if before:
                    found.append((date, symbol, dates[before - 1], *newest[dates[before - 1]], at))
                insort(quoted, date)
                ends[date] = last
            elif date not in newest or newest[date][0] <= seq:
                if date not in newest:
                    insort(dates, date)
                newest[date] = (seq, nav)
                # It is the best one for the days from its own date up to the next date with a NAV.
                after = bisect_right(dates, date)
                low = bisect_left(quoted, date)
                high = bisect_left(quoted, dates[after]) if after < len(dates) else len(quoted)
                quoted[low:high] = still = [d for d in quoted[low:high] if ends[d] >= at]
                found += [(d, symbol, date, seq, nav, at) for d in still]
        columns = zip(*found) if found else [()] * 6
        types = (pa.date32(), pa.string(), pa.date32(), pa.int64(), pa.float64(), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, type=t) for c, t in zip(columns, types)],
            names=["date", "symbol", "nav_date", "nav_seq", "nav", "since"])


def premiums_as_seen(quotes: DataFrame, navs: DataFrame) -> DataFrame:
    """Premium of every quote (ingest_seq, date, symbol, close, landed_at) to the
    latest-dated NAV (date, symbol, ingest_seq, nav, landed_at) that had landed by then.

    Quotes are many, fund-days few: quotes are first reduced to the span of each
    fund-day. One pass over a fund's NAVs and spans in time order finds the NAVs that a
    fund-day saw, and every quote picks among these."""
    at = F.unix_micros("landed_at")
    spans = quotes.groupBy("symbol", "date").agg(F.min(at).alias("at"), F.max(at).alias("last")).select(
        "symbol", "at", "last", "date", F.lit(None).cast("long").alias("seq"), F.lit(None).cast("double").alias("nav"))
    landed = navs.select("symbol", at.alias("at"), F.lit(None).cast("long").alias("last"), "date", F.col("ingest_seq").alias("seq"), "nav")
    events = spans.union(landed).where("symbol is not null and date is not null and at is not null")
    # NAVs come before a day that begins at the same moment: its first quote knows them.
    events = events.repartition("symbol").sortWithinPartitions("symbol", "at", F.col("last").isNotNull(), "seq", "nav")
    known = events.mapInArrow(_follow_values, "date date, symbol string, nav_date date, nav_seq long, nav double, since long")
    known = known.groupBy("date", "symbol").agg(F.collect_list(F.struct("nav_date", "nav_seq", "nav", "since")).alias("versions"))
    seen = quotes.join(known, ["date", "symbol"]).withColumn(
        "seen", F.array_max(F.filter("versions", lambda v: v["since"] <= at)))
    return seen.select(
        "ingest_seq", "date", "symbol", "close", F.col("seen.nav_date").alias("nav_date"), F.col("seen.nav").alias("nav"),
        premium_percent(F.col("close"), F.col("seen.nav")).alias("premium_rate"),
    ).where(F.col("premium_rate").isNotNull())


def live_premium(spark: SparkSession, root: str) -> DataFrame:
    """Premium of every sound quote delivery to the newest NAV known when it landed."""
    quotes = tag_deliveries(read_table(spark, root, "quote_bars")).where(F.col("rule").isNull()).select(
        "ingest_seq", F.col("trade_date").alias("date"), fund_symbol(F.col("symbol")).alias("symbol"), "close", "landed_at")
    return premiums_as_seen(quotes, D.sound_navs(read_table(spark, root, "nav_quotes"), "landed_at"))
