"""Jobs that stop halfway, run twice or meet an outage end with the same tables. All rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import rows_of
from fundlake.plans import recovery, responses
from fundlake.plans.daily import nav_rows
from fundlake.schemas import NAV_QUOTES, TRADE_CALENDAR, VENDOR_PAYLOADS
from fundlake.session import new_work_dir
from fundlake.sinks import export
from fundlake.sinks.spool import Spool
from fundlake.sinks.store import TableStore
from fundlake.sources import payloads as P

DAYS = [dt.date(2024, 7, d) for d in range(1, 13) if dt.date(2024, 7, d).weekday() < 5]


def navs(rows):
    return [(seq, dt.datetime.combine(landed, dt.time(20)), date, symbol, nav, nav) for seq, landed, date, symbol, nav in rows]


@pytest.fixture(scope="module")
def calendar(spark):
    return spark.createDataFrame([(d, True) for d in DAYS], TRADE_CALENDAR)


@pytest.fixture(scope="module")
def deliveries(spark):
    """Two funds; corrections land days late, and one delivery has no usable NAV."""
    rows = [(10 * k + f, day, day.isoformat(), f"51000{f}", 1.0 + k) for k, day in enumerate(DAYS) for f in range(2)]
    rows += [(1000, DAYS[4], DAYS[0].isoformat(), "510000.SH", 7.0), (5, DAYS[6], DAYS[4].isoformat(), "510000", 0.5), (1001, DAYS[7], DAYS[2].isoformat(), "510001", 0.0)]
    return spark.createDataFrame(navs(rows), NAV_QUOTES)


@pytest.mark.parametrize("first, last", [(DAYS[2], DAYS[4]), (DAYS[0], DAYS[1]), (DAYS[6], DAYS[-1] + dt.timedelta(days=9))])
def test_outage_leaves_the_same_table(spark, deliveries, calendar, first, last):
    store = TableStore(spark, new_work_dir(spark, "outage"))
    results = recovery.nav_runs_with_outage(spark, deliveries, calendar, store, first, last)
    failed = sum(first <= day <= last for day in DAYS)
    assert [r.success for r in results] == [True] + [False] * failed + [True]
    assert rows_of(store.read("etf_nav")) == rows_of(nav_rows(deliveries, calendar))
    assert Spool(store).replay("etf_nav").count() == 0


def test_replay_stops_at_the_first_failure(spark, deliveries, calendar, monkeypatch):
    store = TableStore(spark, new_work_dir(spark, "outage"))
    recovery.nav_runs_with_outage(spark, deliveries.where("ingest_seq < 60"), calendar, recovery.UnreachableStore(spark, store.root), DAYS[0], DAYS[-1])
    waiting = Spool(store).pending("etf_nav")
    upsert, calls = store.upsert, []

    def second_fails(batch, table, **more):
        calls.append(table)
        if len(calls) == 2:
            raise ConnectionError("gone again")
        return upsert(batch, table, **more)

    monkeypatch.setattr(store, "upsert", second_fails)
    statuses = [r["status"] for r in Spool(store).replay("etf_nav").collect()]
    assert statuses == ["replayed", "kept: ConnectionError"] and Spool(store).pending("etf_nav") == waiting[1:]


def test_older_rows_never_replace_newer_ones(spark):
    store, day = TableStore(spark, new_work_dir(spark, "versions")), dt.date(2024, 7, 1)
    batch = lambda *rows: spark.createDataFrame([(day, *r) for r in rows], "date date, symbol string, nav double, acc_nav double, ingest_seq long")
    store.upsert(batch(("a", 1.0, 1.0, 5), ("b", 1.0, 1.0, 5)), "etf_nav")
    assert store.upsert(batch(("a", 2.0, 2.0, 4), ("b", 2.0, 2.0, 6), ("c", 2.0, 2.0, 1)), "etf_nav") == 3
    assert rows_of(store.read("etf_nav").select("symbol", "nav")) == [("a", 1.0), ("b", 2.0), ("c", 2.0)]
    store.upsert(batch(("a", 3.0, 3.0, 0)).drop("ingest_seq"), "etf_nav")  # a batch without versions always counts
    assert rows_of(store.read("etf_nav").select("symbol", "nav"))[0] == ("a", 3.0)


def test_emptied_partition_stays_empty_after_a_failed_write(spark, monkeypatch):
    store, days = TableStore(spark, new_work_dir(spark, "versions"), buckets=1), [dt.date(2024, 7, 1), dt.date(2024, 8, 1)]
    rows = spark.createDataFrame([(d, "a", 1.0, 1.0) for d in days], "date date, symbol string, nav double, acc_nav double")
    store.upsert(rows, "etf_nav")

    def fail(*_):
        raise OSError("disk full")

    with monkeypatch.context() as broken:
        broken.setattr(store, "_replace_partitions", fail)
        with pytest.raises(OSError):
            store.upsert(rows.where("month(date) = 8"), "etf_nav", replace_keys=rows.select("date", "symbol"))
    store.upsert(rows.where("false"), "etf_nav")
    assert [r["date"] for r in store.read("etf_nav").collect()] == days[1:]


def test_stopped_export_is_resumed(spark, monkeypatch):
    rows = spark.createDataFrame([(dt.date(2024, 7, 1), f"51000{k}.SH", 1.0, 1.0) for k in range(6)], "date date, symbol string, nav double, acc_nav double")
    out, move, moved = new_work_dir(spark, "export"), export._mover, []

    def stops(*args):
        real = move(*args)

        def one(source, name):
            if len(moved) == 3:
                raise OSError("stopped")
            moved.append(name)
            real(source, name)
        return one

    monkeypatch.setattr(export, "MOVES", 1)
    with monkeypatch.context() as broken:
        broken.setattr(export, "_mover", stops)
        with pytest.raises(OSError):
            export.export_table(spark, rows, "etf_nav", out, name="night")
    counts = export.export_table(spark, rows.where("false"), "etf_nav", out, name="night")  # nothing is written again
    assert rows_of(counts.select("file_key", "record_count")) == [(f"51000{k}_SH", 1) for k in range(6)]


def test_responses_are_read_once(spark):
    store, day = TableStore(spark, new_work_dir(spark, "responses")), dt.date(2024, 1, 1)
    body = '{"data": {"sh510000": {"day": [["2024-01-02", "1", "1", "1", "1", "5"]]}}}'
    rows = [(k, dt.datetime(2024, 1, 3), "etf_bars", "510000", adjust, day, dt.date(2024, 12, 31), 1, 200, text)
            for k, adjust, text in [(1, "", body), (2, "qfq", "busy"), (7, "hfq", '{"data": {"sh510000": {"day": []}}}'), (9, "qfq", body), (4, "", "late")]]
    table = spark.createDataFrame(rows, VENDOR_PAYLOADS)
    for wanted in ("ingest_seq in (1, 2, 7)", "true", "true"):
        retry = {(r["adjust"], r["outcome"]) for r in responses.requests_to_retry(store, table.where(wanted)).collect()}
        whole = P.request_outcomes(table.where(wanted)).where("outcome != 'ok'")
        assert retry == {(r["adjust"], r["outcome"]) for r in whole.collect()}
    assert responses.known_responses(store, table).count() == 5
    assert len(responses._finished_folders(store)) == 2
