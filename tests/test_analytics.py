"""Tracking difference on hand-made bars."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from fundlake.functions.columns import fund_symbol
from fundlake.plans.analytics import live_premium, premiums_as_seen, tracking_difference_of
from fundlake.plans.daily import sound_navs
from fundlake.plans.quotes import tag_deliveries
from fundlake.sources.tables import read_table

D = dt.date


def test_tracking_difference(spark):
    bars = spark.createDataFrame(
        [(D(2024, 1, 2), "510300.SH", 1.5), (D(2024, 1, 3), "510300.SH", -0.5), (D(2024, 1, 3), "159915.SZ", 2.0),
         (D(2024, 1, 3), "510500.SH", None)],
        "date date, symbol string, pct_chg double")
    index = spark.createDataFrame(
        [(D(2024, 1, 2), "000300.SH", 100.0), (D(2024, 1, 3), "000300.SH", 101.0),
         (D(2024, 1, 2), "399006.SZ", 50.0), (D(2024, 1, 3), "399006.SZ", 49.0)],
        "date date, symbol string, close double")
    meta = spark.createDataFrame(
        [("510300.SH", "sh.000300"), ("159915.SZ", "sz.399006"), ("510500.SH", "sh.000300"), ("588000.SH", "")],
        "symbol string, tracking_index string")
    got = sorted((r["date"], r["symbol"], r["index_return"], r["difference"])
                 for r in tracking_difference_of(bars, index, meta).collect())
    # The first index bar has no previous close, so 2024-01-02 has no index return.
    assert got == [(D(2024, 1, 3), "159915.SZ", -2.0, 4.0), (D(2024, 1, 3), "510300.SH", 1.0, -1.5)]


def test_live_premium_uses_only_what_had_landed(spark):
    at = lambda day, hour: dt.datetime(2024, 3, day, hour)
    d = lambda day: dt.date(2024, 3, day)
    navs = [(d(1), "A", 1, 1.0, at(1, 20)), (d(4), "A", 2, 2.0, at(4, 20)), (d(4), "A", 4, 4.0, at(5, 12)),
            (d(1), "A", 5, 8.0, at(5, 13)), (d(5), "A", 6, 5.0, at(5, 20)), (d(1), "B", 3, 0.01, at(1, 20))]
    quotes = [(1, d(4), "A", 1.2, at(4, 10)),    # only the first value has landed
              (2, d(5), "A", 2.0, at(5, 10)), (3, d(5), "A", 2.0, at(5, 14)),  # the second, then its revision
              (4, d(4), "A", 2.0, at(6, 9)),     # a late correction never sees a later day's value
              (5, d(1), "A", 2.0, at(1, 10)),    # nothing known yet
              (6, d(4), "B", 2.0, at(4, 10))]    # beyond the bound
    found = premiums_as_seen(
        spark.createDataFrame(quotes, "ingest_seq long, date date, symbol string, close double, landed_at timestamp"),
        spark.createDataFrame(navs, "date date, symbol string, ingest_seq long, nav double, landed_at timestamp"))
    assert [(r["ingest_seq"], r["nav_date"], r["nav"], r["premium_rate"]) for r in found.orderBy("ingest_seq").collect()] == [
        (1, d(1), 1.0, 20.0), (2, d(4), 2.0, 0.0), (3, d(4), 4.0, -50.0), (4, d(4), 4.0, -50.0)]


def test_live_premium_where_values_and_quotes_land_in_any_order(spark):
    chance = random.Random(5)
    start = dt.datetime(2024, 3, 1)
    moment = lambda: start + dt.timedelta(hours=chance.randrange(300))
    day = lambda: D(2024, 3, chance.randrange(1, 13))
    navs = [(day(), chance.choice("AB"), k, 1 + k / 1000, moment()) for k in range(60)]
    quotes = [(k, day(), chance.choice("ABC"), 1.0, moment()) for k in range(400)] + [(400, D(2024, 3, 9), "A", 1.0, None), (401, None, "A", 1.0, start)]
    found = premiums_as_seen(
        spark.createDataFrame(quotes, "ingest_seq long, date date, symbol string, close double, landed_at timestamp"),
        spark.createDataFrame(navs + [(D(2024, 3, 1), "A", 99, 1.0, None)], "date date, symbol string, ingest_seq long, nav double, landed_at timestamp"))
    expected = set()
    for seq, date, symbol, _, landed in quotes[:400]:
        known = [n for n in navs if n[1] == symbol and n[0] <= date and n[4] <= landed]
        if known:
            best = max(known, key=lambda n: (n[0], n[2]))
            expected.add((seq, best[0], best[3]))
    assert len(expected) > 100
    assert {(r["ingest_seq"], r["nav_date"], r["nav"]) for r in found.collect()} == expected


def test_live_premium_equals_a_search_of_all_values(spark, sf0001):
    found = live_premium(spark, sf0001).select("ingest_seq", "nav_date", "nav").toPandas()
    quotes = tag_deliveries(read_table(spark, sf0001, "quote_bars")).where("rule is null").select(
        "ingest_seq", "trade_date", fund_symbol(F.col("symbol")).alias("symbol"), "landed_at", "close")
    quotes = quotes.where("ingest_seq % 7 = 0").toPandas()
    navs = {k: v for k, v in sound_navs(read_table(spark, sf0001, "nav_quotes"), "landed_at").toPandas().groupby("symbol")}
    expected = set()
    for q in quotes.itertuples():
        rows = navs.get(q.symbol)
        rows = rows[(rows.date <= q.trade_date) & (rows.landed_at <= q.landed_at)] if rows is not None else []
        if len(rows):
            best = rows.sort_values(["date", "ingest_seq"]).iloc[-1]
            if abs(round((q.close / best.nav - 1) * 100, 4)) <= 50:
                expected.add((q.ingest_seq, best.date, best.nav))
    assert expected and expected == {tuple(r) for r in found[found.ingest_seq % 7 == 0].itertuples(index=False)}
