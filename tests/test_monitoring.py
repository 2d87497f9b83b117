"""Monitoring and performance on small hand-made rows."""

from __future__ import annotations

import datetime as dt

from conftest import rows_of
from fundlake.plans import monitoring as M
from fundlake.plans import performance as P

FRI, MON, TUE, WED, THU = (dt.date(2024, 3, d) for d in (1, 4, 5, 6, 7))


def calendar(spark):
    days = [(dt.date(2024, 3, d), d not in (2, 3)) for d in range(1, 8)]
    return spark.createDataFrame(days, "date date, is_open boolean")


def test_streak_spans_a_weekend_and_ends_within_the_threshold(spark):
    rates = [("A", FRI, 0.5), ("A", MON, 0.9), ("A", TUE, 0.9), ("A", WED, 0.2), ("A", THU, 0.3),
             ("B", FRI, -0.5), ("B", MON, 0.5), ("B", WED, -1.0), ("B", THU, -2.0)]
    found = M.streaks(spark.createDataFrame(rates, "symbol string, date date, premium_rate double"), calendar(spark), 0.2, 2)
    assert rows_of(found) == [("A", "premium", FRI, TUE, 3, 0.9, MON), ("B", "discount", WED, THU, 2, -2.0, THU)]


def test_stale_value_is_counted_in_open_days(spark):
    navs = spark.createDataFrame([("A", FRI), ("B", MON), ("B", THU), ("C", TUE)], "symbol string, date date")
    assert rows_of(M.stale_navs(navs, calendar(spark), WED, 1)) == [("A", FRI, 3), ("B", MON, 2)]


def test_gap_tells_rejected_from_undelivered_days(spark):
    bars = spark.createDataFrame([("510300.SH", FRI), ("510300.SH", WED), ("510300.SH", THU), ("159915.SZ", FRI)],
                                 "symbol string, date date")
    quotes = spark.createDataFrame([("510300", "2024-03-04"), ("sh.510300", "20240304"), ("510300", "2024-03-06"),
                                    ("159915", "2024-03-05"), ("510300", "N/A"), (None, "2024-03-05")], "symbol string, date string")
    assert rows_of(M.gaps(bars, quotes, calendar(spark))) == [("510300", MON, TUE, 2, 1)]


def test_disagreements_name_the_side(spark):
    schema = "date date, symbol string, open double, high double, low double, close double, volume bigint"
    bar = lambda day, close, volume=5: (day, "A", 1.0, 2.0, 1.0, close, volume)
    daily = spark.createDataFrame([bar(FRI, 1.5), bar(MON, 1.5), bar(TUE, 1.5)], schema)
    history = spark.createDataFrame([bar(FRI, 1.5), bar(MON, 1.6), bar(WED, 1.7)], schema)
    assert rows_of(M.disagreements(daily, history)) == sorted([
        (MON, "A", "differs", 1.5, 1.6, 5, 5), (TUE, "A", "daily_only", 1.5, None, 5, None),
        (WED, "A", "history_only", None, 1.7, None, 5)], key=repr)


def test_split_is_no_loss(spark):
    bars = spark.createDataFrame([(FRI, "A", 4.0, 7), (MON, "A", 2.0, 7), (TUE, "A", 1.0, 7), (WED, "A", 3.0, 7)],
                                 "date date, symbol string, close double, volume bigint")
    bars = bars.selectExpr("*", "close as open", "close as high", "close as low")
    factors = spark.createDataFrame([(FRI, "A", 0.5, 1.0), (MON, "A", 1.0, 2.0), (TUE, "A", 1.0, 2.0), (WED, "A", 0.0, 2.0)],
                                    "date date, symbol string, fore_adjust double, back_adjust double")
    adjusted = P.adjust(bars, factors)
    assert [tuple(r) for r in adjusted.orderBy("date").select("date", "close", "back_close", "pct_chg").collect()] == [
        (FRI, 2.0, 4.0, None), (MON, 2.0, 4.0, 0.0), (TUE, 1.0, 2.0, -50.0)]
    row = P.performance(adjusted).first()
    assert (row["days"], row["total_return"], row["max_drawdown"]) == (3, -50.0, 50.0)
