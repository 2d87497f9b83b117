"""Calendar lookups, lagged returns, factors and turnover patching."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fundlake.operators import calendar as cal
from fundlake.operators.market import lag_returns
from fundlake.plans.backfill import adjust_factor_rows, patch_turnover
from fundlake.plans.factors import daily_factor_rows

D = dt.date


def test_lagged_returns(spark):
    df = spark.createDataFrame([(D(2024, 1, 2), "a", 1.1), (D(2024, 1, 3), "a", 1.21)],
                               "date date, symbol string, close double")
    got = [(r["preclose"], r["pct_chg"]) for r in lag_returns(df).orderBy("date").collect()]
    assert got == [(None, None), (1.1, 10.0)]


def test_previous_and_latest_trading_day(spark):
    days = [(D(2024, 2, 2) + dt.timedelta(days=i), i == 0 or i >= 15) for i in range(17)]
    calendar = spark.createDataFrame(days, "date date, is_open boolean")
    prev = {r[0]: r[1] for r in cal.previous_trading_day(calendar).collect()}
    latest = {r[0]: r[1] for r in cal.latest_trading_day(calendar).collect()}
    assert prev[D(2024, 2, 3)] == D(2024, 2, 2)
    assert prev[D(2024, 2, 12)] == D(2024, 2, 2)
    assert prev[D(2024, 2, 13)] is None            # more than ten days back
    assert prev[D(2024, 2, 2)] is None
    assert latest[D(2024, 2, 11)] == D(2024, 2, 2)
    assert latest[D(2024, 2, 12)] == D(2024, 2, 12)  # nothing open in range: the day itself
    assert latest[D(2024, 2, 17)] == D(2024, 2, 17)


def test_year_chunks(spark):
    codes = spark.createDataFrame([("510300",)], "code string")
    rows = cal.year_chunks(codes, D(2016, 3, 1), D(2018, 2, 1)).orderBy("chunk_start").collect()
    assert [(r[1], r[2]) for r in rows] == [(D(2016, 3, 1), D(2016, 12, 31)), (D(2017, 1, 1), D(2017, 12, 31)),
                                            (D(2018, 1, 1), D(2018, 2, 1))]


def _closes(spark, rows):
    return spark.createDataFrame(rows, "date date, code string, adjust string, close double")


def test_history_factors_need_all_three(spark):
    closes = _closes(spark, [(D(2024, 1, 2), "510300", "", 3.0), (D(2024, 1, 2), "510300", "qfq", 2.0),
                             (D(2024, 1, 3), "510300", "", 0.0), (D(2024, 1, 3), "510300", "qfq", 2.0),
                             (D(2024, 1, 3), "510300", "hfq", 2.0)])
    assert adjust_factor_rows(closes).count() == 0


def test_daily_factors_default_to_one(spark):
    closes = _closes(spark, [(D(2024, 1, 2), "510300", "", 3.0), (D(2024, 1, 2), "510300", "qfq", 2.0),
                             (D(2024, 1, 2), "159915", "qfq", 2.0), (D(2024, 1, 2), "5103", "", 1.0)])
    calendar = spark.createDataFrame([(D(2024, 1, 2), True)], "date date, is_open boolean")
    rows = daily_factor_rows(closes, calendar, D(2024, 1, 2)).collect()
    assert [(r["symbol"], r["fore_adjust"], r["back_adjust"]) for r in rows] == [("510300.SH", 0.666667, 1.0)]


def test_turnover_patch_cases(spark):
    stored = spark.createDataFrame(
        [(D(2024, 1, 2), "a", 0.0), (D(2024, 1, 2), "b", 7.0), (D(2024, 1, 2), "c", 0.0),
         (D(2024, 1, 2), "d", None)], "date date, symbol string, amount double")
    turnover = spark.createDataFrame(
        [(D(2024, 1, 2), "a", 5.0), (D(2024, 1, 2), "b", 5.0), (D(2024, 1, 2), "c", 0.0),
         (D(2024, 1, 2), "d", 5.0), (D(2024, 1, 2), "e", 9.0)], "date date, symbol string, amount double")
    changed = {r["symbol"]: r["amount"] for r in patch_turnover(stored, turnover).collect()}
    assert changed == {"a": 5.0}
    assert F is not None
