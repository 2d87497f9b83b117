"""A one-day run equals the all-days plan narrowed to that day."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import rows_of
from fundlake.plans import daily as D
from fundlake.sources.tables import read_table


def test_one_day_equals_all_days(spark, sf0001):
    quotes, cal = read_table(spark, sf0001, "quote_bars"), read_table(spark, sf0001, "trade_calendar")
    turnover = read_table(spark, sf0001, "turnover_bars")
    everything = D.fund_bars(quotes, cal, turnover)
    days = [r[0] for r in everything.select("date").distinct().orderBy("date").collect()]
    for day in (days[0], days[len(days) // 2], days[-1]):
        one = D.fund_bars(quotes, cal, turnover, day)
        assert rows_of(one) == rows_of(everything.where(F.col("date") == F.lit(day)))
        nav_one = D.nav_rows(read_table(spark, sf0001, "nav_quotes"), cal, day)
        nav_all = D.nav_rows(read_table(spark, sf0001, "nav_quotes"), cal).where(F.col("date") == F.lit(day))
        assert rows_of(nav_one) == rows_of(nav_all)
