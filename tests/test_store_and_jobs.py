"""Upserts, resumable backfill, streaming restart and the turnover patch."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from conftest import rows_of
from fundlake.operators.market import standardize_etf_bars
from fundlake.plans import backfill as B
from fundlake.plans.quotes import current_versions
from fundlake.sinks.store import TableStore
from fundlake.sources.tables import read_table

DAY = dt.date


def fresh(spark) -> TableStore:
    return TableStore(spark, tempfile.mkdtemp(prefix="store-", dir=spark.sparkContext.getCheckpointDir()
                                              .replace("file:", "")))


def bars(spark, rows):
    df = spark.createDataFrame(rows, "date date, symbol string, close double")
    return df.select("date", "symbol", F.col("close").alias("open"), F.col("close").alias("high"),
                     F.col("close").alias("low"), "close", F.lit(1).cast("long").alias("volume"),
                     F.lit(0.0).alias("amount"), F.lit(None).cast("double").alias("preclose"),
                     F.lit(None).cast("double").alias("pct_chg"), F.lit(False).alias("is_st"),
                     F.lit(None).cast("double").alias("limit_up"), F.lit(None).cast("double").alias("limit_down"))


def files_of(store, table):
    root = Path(store.path(table).replace("file:", ""))
    return {str(p.relative_to(root)): p.stat().st_mtime_ns for p in root.rglob("*.parquet")}


def test_upsert_replaces_keys_and_is_idempotent(spark):
    store = fresh(spark)
    first = bars(spark, [(DAY(2024, 1, 2), "510300.SH", 1.0), (DAY(2024, 2, 2), "510300.SH", 2.0),
                         (DAY(2024, 3, 4), "159915.SZ", 3.0)])
    assert store.upsert(first, "etf_daily") == 3
    march = {k: v for k, v in files_of(store, "etf_daily").items() if k.startswith("month=2024-03")}
    batch = bars(spark, [(DAY(2024, 1, 2), "510300.SH", 1.5), (DAY(2024, 1, 3), "510300.SH", 1.6)])
    assert store.upsert(batch, "etf_daily") == 2
    once = rows_of(store.read("etf_daily").select("date", "symbol", "close"))
    store.upsert(batch, "etf_daily")
    assert rows_of(store.read("etf_daily").select("date", "symbol", "close")) == once
    assert once == sorted([(DAY(2024, 1, 2), "510300.SH", 1.5), (DAY(2024, 1, 3), "510300.SH", 1.6),
                           (DAY(2024, 2, 2), "510300.SH", 2.0), (DAY(2024, 3, 4), "159915.SZ", 3.0)], key=repr)
    after = {k: v for k, v in files_of(store, "etf_daily").items() if k.startswith("month=2024-03")}
    assert after == march  # untouched month kept its files
    assert store.upsert(bars(spark, []), "etf_daily") == 0
    assert rows_of(store.read("etf_daily").select("date", "symbol", "close")) == once


def test_month_range_read(spark):
    store = fresh(spark)
    store.upsert(bars(spark, [(DAY(2024, 1, 31), "a.SH", 1.0), (DAY(2024, 2, 1), "a.SH", 2.0)]), "etf_daily")
    got = store.read("etf_daily", DAY(2024, 2, 1), DAY(2024, 3, 1)).select("date").collect()
    assert [r[0] for r in got] == [DAY(2024, 2, 1)]


def test_backfill_resumes(spark, sf0001):
    payloads = read_table(spark, sf0001, "vendor_payloads")
    full = fresh(spark)
    B.backfill_etf_daily_job(spark, payloads, full)
    expected = rows_of(full.read("etf_daily"))
    assert expected

    interrupted = fresh(spark)
    codes = [r[0] for r in payloads.select("code").distinct().orderBy("code").collect()]
    first_half = payloads.where(F.col("code").isin(*codes[: len(codes) // 2]))
    B.backfill_etf_daily_job(spark, first_half, interrupted)
    resumed = B.backfill_etf_daily_job(spark, payloads, interrupted)
    assert resumed.skip_count >= 1
    assert rows_of(interrupted.read("etf_daily")) == expected


def test_turnover_patch_is_idempotent(spark, sf0001):
    store = fresh(spark)
    B.backfill_etf_daily_job(spark, read_table(spark, sf0001, "vendor_payloads"), store)
    tv = read_table(spark, sf0001, "turnover_bars")
    first = B.turnover_backfill_job(spark, tv, store)
    once = rows_of(store.read("etf_daily"))
    second = B.turnover_backfill_job(spark, tv, store)
    assert second.record_count == 0 and first.record_count >= 0
    assert rows_of(store.read("etf_daily")) == once


def test_upsert_of_newer_versions_equals_all_versions(spark, sf0001):
    quotes = read_table(spark, sf0001, "quote_bars")
    cut = quotes.select(F.percentile_approx("landed_at", 0.5)).first()[0]
    store = fresh(spark)
    store.upsert(standardize_etf_bars(current_versions(quotes.where(F.col("landed_at") < cut))), "etf_daily")
    store.upsert(standardize_etf_bars(current_versions(quotes.where(F.col("landed_at") >= cut))), "etf_daily")
    assert rows_of(store.read("etf_daily")) == rows_of(standardize_etf_bars(current_versions(quotes)))


def test_turnover_patch_reports_changes(spark, sf0001):
    from pyspark.sql import types as T
    store = fresh(spark)
    B.backfill_etf_daily_job(spark, read_table(spark, sf0001, "vendor_payloads"), store)
    result = B.turnover_backfill_job(spark, read_table(spark, sf0001, "turnover_bars"), store)
    schema = T.StructType([T.StructField("changed_rows", T.LongType()), T.StructField("zero_count", T.LongType()),
                           T.StructField("total_count", T.LongType()), T.StructField("reported_at", T.TimestampType())])
    row = store.report("turnover_patch", schema).first()
    assert row["changed_rows"] == result.record_count
    assert row["zero_count"] == B.zero_turnover(store.read("etf_daily")).first()["zero_count"]


def test_failed_year_keeps_a_fund_unfinished(spark, sf0001):
    payloads = read_table(spark, sf0001, "vendor_payloads")
    code = payloads.where("dataset = 'etf_bars'").agg({"code": "min"}).first()[0]
    failed = (F.col("code") == code) & (F.year("start_date") == 2023) & (F.col("adjust") == "qfq")
    broken = payloads.withColumn("status", F.when(failed, 500).otherwise(F.col("status")).cast(payloads.schema["status"].dataType))
    whole = {r[0] for r in B.complete_bar_codes(payloads, ("", "qfq", "hfq")).collect()}
    assert code in whole
    assert {r[0] for r in B.complete_bar_codes(broken, ("", "qfq", "hfq")).collect()} == whole - {code}
    assert code in {r[0] for r in B.complete_bar_codes(broken, ("",)).collect()}
