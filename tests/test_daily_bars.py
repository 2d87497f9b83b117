"""Previous close and turnover of daily bars, on hand-made deliveries."""

from __future__ import annotations

import datetime as dt

import pytest

from fundlake.plans.daily import attach_turnover, judged_deliveries

DAY = dt.date
DELIVERIES = ("ingest_seq long, date string, symbol string, open double, high double, low double, close double, "
              "volume double, amount double, preclose double, pct_chg double, is_st string")


def delivery(seq: int, date: str, close: float, preclose: float | None = None, symbol: str = "sh.510300", change: float | None = None):
    return (seq, date, symbol, close, close, close, close, 100.0, 100.0 * close, preclose, change, "0")


@pytest.fixture
def calendar(spark):
    # Friday, a closed weekend, Monday, Tuesday.
    days = [(DAY(2024, 3, 1), True), (DAY(2024, 3, 2), False), (DAY(2024, 3, 3), False), (DAY(2024, 3, 4), True), (DAY(2024, 3, 5), True)]
    return spark.createDataFrame(days, "date date, is_open boolean")


def test_previous_close_comes_from_the_latest_delivery_of_the_previous_trading_day(spark, calendar):
    rows = [delivery(1, "2024-03-01", 2.0), delivery(2, "2024-03-01", 2.5),  # the second one counts
            delivery(3, "2024-03-04", 2.55), delivery(4, "2024-03-04", 2.55, preclose=2.6),
            delivery(5, "2024-03-04", 2.55, preclose=float("nan")),
            delivery(6, "2024-03-04", 3.0, symbol="sz.159915"),  # no delivery the day before
            delivery(7, "2024-03-02", 9.0)]  # a closed day
    found = judged_deliveries(spark.createDataFrame(rows, DELIVERIES), calendar)
    got = {r["ingest_seq"]: (r["preclose"], r["pct_chg"] and round(r["pct_chg"], 2)) for r in found.collect()}
    assert got == {1: (None, None), 2: (None, None), 3: (2.5, 2.0), 4: (2.6, -1.92), 5: (2.5, 2.0), 6: (None, None)}


def test_previous_close_of_a_fund_day_with_most_deliveries(spark, calendar):
    rows = [delivery(0, "2024-03-04", 2.5)] + [delivery(k, "2024-03-05", 2.5 + k % 5 / 100) for k in range(1, 2001)]
    rows += [delivery(k, "2024-03-05", 1.0, symbol="sz.159915") for k in range(2001, 2101)]
    found = judged_deliveries(spark.createDataFrame(rows, DELIVERIES), calendar, DAY(2024, 3, 5))
    assert {r["preclose"]: r["count"] for r in found.groupBy("preclose").count().collect()} == {2.5: 2000, None: 100}


def test_turnover_replaces_the_delivered_amount(spark):
    bars = spark.createDataFrame(
        [(DAY(2024, 3, 4), "A", 1.0), (DAY(2024, 3, 4), "B", 2.0), (DAY(2024, 3, 4), "C", 3.0), (DAY(2024, 3, 5), "A", 4.0)],
        "date date, symbol string, amount double")
    turnover = spark.createDataFrame(
        [(DAY(2024, 3, 4), "A", 10.0), (DAY(2024, 3, 4), "C", float("nan"))], "date date, symbol string, amount double")
    got = {(r["date"].day, r["symbol"]): r["amount"] for r in attach_turnover(bars, turnover).collect()}
    # B has none on a day when others have; on the 5th nobody has any.
    assert got == {(4, "A"): 10.0, (4, "B"): 0.0, (4, "C"): 0.0, (5, "A"): 4.0}
