"""The store keeps its promises when partitions empty, settings change or files repeat."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from fundlake.plans.backfill import fetch_turnover_job, staged_turnover
from fundlake.schemas import STORED_SCHEMAS
from fundlake.session import new_work_dir
from fundlake.sinks import export
from fundlake.sinks.store import TableStore, remove_own_path
from fundlake.sources.payloads import bar_entry


def nav_rows(spark, rows):
    return spark.createDataFrame(rows, "date date, symbol string, nav double, acc_nav double").select(
        *(F.col(f.name).cast(f.dataType) if f.name in ("date", "symbol", "nav", "acc_nav") else F.lit(None).cast(f.dataType).alias(f.name)
          for f in STORED_SCHEMAS["etf_nav"].fields))


def test_replaced_key_without_a_new_row_disappears(spark):
    store = TableStore(spark, new_work_dir(spark, "safety"))
    day = dt.date(2024, 3, 4)
    store.upsert(nav_rows(spark, [(day, "510000.SH", 1.0, 1.0)]), "etf_nav")
    keys = spark.createDataFrame([(day, "510000.SH")], "date date, symbol string")
    store.upsert(nav_rows(spark, []), "etf_nav", replace_keys=keys)
    assert store.read("etf_nav").count() == 0


def test_reopening_with_another_bucket_count_keeps_keys_unique(spark):
    root = new_work_dir(spark, "safety")
    rows = nav_rows(spark, [(dt.date(2024, 3, 4), f"51000{k}.SH", 1.0, 1.0) for k in range(5)])
    TableStore(spark, root, buckets=4).upsert(rows, "etf_nav")
    again = TableStore(spark, root, buckets=16)
    again.upsert(rows.withColumn("nav", F.lit(2.0)), "etf_nav")
    assert [r["nav"] for r in again.read("etf_nav").collect()] == [2.0] * 5


def test_second_export_to_a_folder_replaces_files(spark):
    out = new_work_dir(spark, "safety")
    for value, days in ((1.0, 1), (2.0, 2)):
        rows = nav_rows(spark, [(dt.date(2024, 3, 4 + d), "510000.SH", value, 1.0) for d in range(days)])
        counts = export.export_table(spark, rows, "etf_nav", out).collect()
        assert [(r["file_key"], r["record_count"]) for r in counts] == [("510000_SH", days)]


def test_export_writes_whole_files_of_many_funds_and_nothing_else(spark, monkeypatch):
    monkeypatch.setattr(export, "FILES_PER_TASK", 2)
    days = [dt.date(2024, 3, 4 + d) for d in (2, 0, 1)]
    out, symbols = new_work_dir(spark, "safety"), [*(f"51000{k}.SH" for k in range(7)), "51+000:SH"]
    counts = export.export_table(spark, nav_rows(spark, [(d, s, 1.0, 1.0) for d in days for s in symbols]), "etf_nav", out)
    keys = sorted(s.replace(".", "_").replace(":", "_") for s in symbols)
    assert sorted((r["file_key"], r["record_count"]) for r in counts.collect()) == [(k, 3) for k in keys]
    folder = out.removeprefix("file:") + "/etf_nav"
    assert sorted(os.listdir(folder)) == [f"{k}.parquet" for k in keys]
    assert [r["date"] for r in spark.read.parquet(f"{folder}/510003_SH.parquet").collect()] == sorted(days)


def test_export_on_a_disk_needs_no_hadoop_call_for_each_file(spark, monkeypatch):
    monkeypatch.setattr(export, "_part_files", None)
    out, day = new_work_dir(spark, "safety"), dt.date(2024, 3, 4)
    rows = nav_rows(spark, [(day, f"51000{k}.SH", 2.0, 1.0) for k in range(3)])
    counts = export.export_table(spark, rows, "etf_nav", out).collect()
    assert sorted((r["file_key"], r["record_count"]) for r in counts) == [(f"51000{k}_SH", 1) for k in range(3)]
    assert [r["nav"] for r in spark.read.parquet(f"{out}/etf_nav").collect()] == [2.0] * 3


def test_text_beside_the_vendor_code_does_not_lose_the_bars(spark):
    bodies = ['{"data": {"note": "x", "sh510000": {"day": [["2024-03-04", "1", "2"]]}}}', '{"data": {"sh510000": {"day": [["a"]]}}', '{"data": []}']
    rows = spark.createDataFrame([(b,) for b in bodies], "body string").select(bar_entry(F.col("body"), F.lit("sh510000"))["day"].alias("day"))
    assert [r["day"] for r in rows.collect()] == [[["2024-03-04", "1", "2"]], None, None]


def test_write_that_fails_halfway_loses_no_stored_row(spark, monkeypatch):
    store = TableStore(spark, new_work_dir(spark, "safety"), buckets=1)
    day = dt.date(2024, 3, 4)
    store.upsert(nav_rows(spark, [(day, "510000.SH", 1.0, 1.0), (day, "510001.SH", 1.0, 1.0)]), "etf_nav")

    def cut_off(rows, table):
        remove_own_path(spark, f"{store.path(table)}/month=2024-03")
        raise OSError("disk full")

    with monkeypatch.context() as broken:
        broken.setattr(store, "_write_partitions", cut_off)
        with pytest.raises(OSError):
            store.upsert(nav_rows(spark, [(day, "510001.SH", 2.0, 1.0)]), "etf_nav")
    assert store.read("etf_nav").count() == 0
    for _ in range(2):
        store.upsert(nav_rows(spark, [(day, "510002.SH", 3.0, 1.0)]), "etf_nav")
        assert sorted((r["symbol"], r["nav"]) for r in store.read("etf_nav").collect()) == [
            ("510000.SH", 1.0), ("510001.SH", 2.0), ("510002.SH", 3.0)]


def test_fetched_funds_are_staged_once_and_then_finished(spark):
    store = TableStore(spark, new_work_dir(spark, "fetch"))
    bars = spark.createDataFrame(
        [(1, "510000", "2024-03-04 15:00", 5.0), (2, "510000", "2024-03-05 15:00", 0.0), (3, "510000", "2024-03-05 15:00", 9.0),
         (4, "510001", "2024-03-04 15:00", 7.0)], "ingest_seq long, code string, datetime string, amount double")
    funds = spark.createDataFrame([("510000",), ("510001",), ("159000",)], "code string")
    store.mark_done("turnover_fetch", spark.createDataFrame([(" 510001\r",)], "unit string"))
    first = fetch_turnover_job(spark, bars, funds, store)
    assert sorted(tuple(r) for r in first.collect()) == [
        ("159000", "empty", 0, None, None), ("510000", "ok", 2, dt.date(2024, 3, 4), dt.date(2024, 3, 5))]
    assert fetch_turnover_job(spark, bars, funds, store).count() == 0
    assert spark.read.parquet(f"{store.root}/_turnover_history").count() == 2


def test_staged_turnover_has_few_files_and_the_latest_rows_of_a_fund(spark):
    store, schema = TableStore(spark, new_work_dir(spark, "fetch")), "ingest_seq long, code string, datetime string, amount double"
    bars = spark.createDataFrame([(k, f"5100{k}", "2024-03-04 15:00", 5.0) for k in range(10, 60)], schema).coalesce(1)
    fetch_turnover_job(spark, bars, bars.select("code"), store)
    assert len(glob.glob(f"{store.root.removeprefix('file:')}/_turnover_history/**/*.parquet", recursive=True)) < 50

    again = TableStore(spark, new_work_dir(spark, "fetch"))
    old = spark.createDataFrame([(dt.date(2024, 3, 1), s, 1.0, s[:6]) for s in ("510010.SH", "159000.SZ")], "date date, symbol string, amount double, code string")
    old.write.partitionBy("code").parquet(f"{again.root}/_turnover_history")  # as earlier versions staged it
    for amount in (2.0, 3.0):  # the marks are missing, as after a stop
        again.stage(old.where("code = '510010'").withColumn("amount", F.lit(amount)), f"{again.root}/_turnover_history/staged={amount:.0f}")
    assert sorted((r["code"], r["amount"]) for r in staged_turnover(again).collect()) == [("159000", 1.0), ("510010", 3.0)]
