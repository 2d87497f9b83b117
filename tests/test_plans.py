"""Physical plans: built-in expressions only, no cross joins, pruning at the scan."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from fundlake.plans import backfill, daily, quotes
from fundlake.sinks.store import TableStore
from fundlake.sources import payloads

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("build", [
    lambda s, r: daily.premium_rate(s, r),
    lambda s, r: daily.all_fund_bars(s, r),
    lambda s, r: quotes.clean_summary(s, r),
    lambda s, r: quotes.quarantine_rows(s, r),
    lambda s, r: payloads.retry_set(s, r),
    lambda s, r: payloads.extract_nav_rows(s, r),
    lambda s, r: backfill.etf_daily_rebuild(s, r),
])
def test_no_python_and_no_cross_join(spark, sf0001, build):
    plan = plan_of(build(spark, sf0001))
    for word in FORBIDDEN:
        assert word not in plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = plan_of(quotes.lag_returns(spark, sf0001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "quote_bars" in line]
    assert scan and all("landed_at" not in line and "volume" not in line for line in scan)


def test_store_date_range_prunes_months(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="plan-"))
    rows = spark.createDataFrame([(dt.date(2024, 1, 5), "a.SH", 1.0, 1.0), (dt.date(2024, 2, 5), "a.SH", 1.1, 1.1)],
                                 "date date, symbol string, nav double, acc_nav double")
    store.upsert(rows, "etf_nav")
    df = store.read("etf_nav", dt.date(2024, 2, 1), dt.date(2024, 3, 1))
    plan = plan_of(df)
    assert "month" in plan.split("PartitionFilters")[1].split("]")[0]
    assert [r[0] for r in df.select("date").collect()] == [dt.date(2024, 2, 5)]
