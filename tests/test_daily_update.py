"""Daily update, exports, spool replay and the quarantine law."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from conftest import rows_of
from fundlake.plans import daily as D
from fundlake.plans import jobs as J
from fundlake.plans import quotes as Q
from fundlake.sinks import export as X
from fundlake.sinks.spool import Spool
from fundlake.sinks.store import TableStore


def fresh(spark) -> TableStore:
    return TableStore(spark, tempfile.mkdtemp(prefix="daily-"))


def test_daily_update_runs_every_pipeline(spark, sf0001):
    day = D.default_run_date(spark, sf0001)
    store = fresh(spark)
    out = f"{store.root}/_export"
    results = {r["pipeline_name"]: r for r in J.run_daily_update(spark, sf0001, store, day, out).collect()}
    assert set(results) == {"etf_daily", "index_daily", "adjust_factor", "etf_nav", "etf_premium",
                            "metadata_refresh", "export"}
    assert all(r["success"] for r in results.values()), results
    assert results["etf_daily"]["record_count"] == D.daily_etf_bars(spark, sf0001, day).count()
    assert rows_of(store.read("etf_daily")) == rows_of(D.daily_etf_bars(spark, sf0001, day))
    assert rows_of(store.read("etf_premium")) == rows_of(D.daily_premium(spark, sf0001, day))
    manifest = json.loads(Path(out, "manifest.json").read_text())
    assert set(manifest["tables"]) >= {"etf_daily", "etf_nav", "etf_metadata"}
    assert store.runs().count() == len(results)


def test_one_failing_pipeline_does_not_stop_the_others(spark, sf0001):
    broken = Path(tempfile.mkdtemp(prefix="broken-"))
    for f in Path(sf0001).glob("*.parquet"):
        if f.name != "index_bars.parquet":
            os.symlink(f, broken / f.name)
    day = D.default_run_date(spark, sf0001)
    store = fresh(spark)
    results = {r["pipeline_name"]: r for r in J.run_daily_update(spark, str(broken), store, day).collect()}
    assert results["index_daily"]["success"] is False and results["index_daily"]["error_message"]
    assert results["etf_daily"]["success"] and results["etf_nav"]["success"]


def test_closed_day_is_a_quiet_success(spark, sf0001):
    store = fresh(spark)
    results = {r["pipeline_name"]: r for r in J.run_daily_update(spark, sf0001, store, dt.date(2024, 2, 10)).collect()}
    assert results["etf_daily"]["success"] and results["etf_daily"]["record_count"] == 0


def test_export_one_file_per_symbol(spark):
    store = fresh(spark)
    rows = spark.createDataFrame(
        [(dt.date(2024, 1, 3), "510300.SH", 1.0, 1.0), (dt.date(2024, 1, 2), "510300.SH", 1.0, 1.0),
         (dt.date(2024, 1, 2), "159915.SZ", 2.0, 2.0)], "date date, symbol string, nav double, acc_nav double")
    store.upsert(rows, "etf_nav")
    out = tempfile.mkdtemp(prefix="export-")
    counts, reports = X.export_by_symbol(spark, store, out, tables=("etf_nav", "etf_daily"))
    got = {(r[0], r[1]): r[2] for r in counts.collect()}
    assert got == {("etf_nav", "510300_SH"): 2, ("etf_nav", "159915_SZ"): 1}
    files = sorted(p.name for p in Path(out, "etf_nav").glob("*.parquet"))
    assert files == ["159915_SZ.parquet", "510300_SH.parquet"]
    dates = pq.read_table(Path(out, "etf_nav", "510300_SH.parquet")).column("date").to_pylist()
    assert dates == sorted(dates)
    status = {r["table_name"]: r["success"] for r in reports}
    assert status == {"etf_nav": True, "etf_daily": False}  # a missing table is a failure, not zero rows


def test_spool_replays_once_in_order(spark):
    store = fresh(spark)
    spool = Spool(store)
    first = spark.createDataFrame([(dt.date(2024, 1, 2), "510300.SH", 1.0, 1.0)],
                                  "date date, symbol string, nav double, acc_nav double")
    later = spark.createDataFrame([(dt.date(2024, 1, 2), "510300.SH", 2.0, 2.0)],
                                  "date date, symbol string, nav double, acc_nav double")
    spool.save("etf_nav", first)
    spool.save("etf_nav", later)
    report = spool.replay("etf_nav").collect()
    assert [r["status"] for r in report] == ["replayed", "replayed"]
    assert [r["nav"] for r in store.read("etf_nav").collect()] == [2.0]
    assert spool.replay("etf_nav").count() == 0


def test_quarantine_counts_match_the_summary(spark, sf001):
    per_rule = {r[0]: r[1] for r in Q.quarantine_rows(spark, sf001).groupBy("rule").count().collect()}
    summary = Q.clean_summary(spark, sf001).first()
    for rule in ("C1", "C2", "C3", "C4", "C5", "C6", "C7"):
        assert per_rule.get(rule, 0) == summary[rule.lower()]
    assert summary["pass_count"] + summary["drop_count"] == summary["input_count"]
    raw = Q.quarantine_rows(spark, sf001).where(F.col("rule") == "C2").first()["raw_values"]
    assert set(json.loads(raw)) == {"high", "low"}
