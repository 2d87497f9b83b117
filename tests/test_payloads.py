"""Decoders: rendered responses decode back to their rows; malformed ones give none.

All response bodies here are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json

from fundlake.schemas import VENDOR_PAYLOADS
from fundlake.sources import payloads as P

D = dt.date


def payload(seq, dataset, code, body, adjust="", start=D(2024, 1, 1), end=D(2024, 12, 31), page=1, status=200):
    return (seq, None, dataset, code, adjust, start, end, page, status, body)


def bars_body(key, bars, list_key="day"):
    # Vendor layout: [date, open, close, high, low, volume] as text.
    return json.dumps({"data": {key: {list_key: [[d, f"{o:.3f}", f"{c:.3f}", f"{h:.3f}", f"{lo:.3f}", f"{v:.3f}"]
                                                 for d, o, h, lo, c, v in bars]}}})


BARS = [("2024-01-02", 3.5, 3.55, 3.48, 3.52, 1200.9), ("2024-01-03", 3.52, 3.6, 3.5, 3.58, 800.0)]


def test_bars_round_trip(spark):
    df = spark.createDataFrame([payload(1, "etf_bars", "510300", bars_body("sh510300", BARS))], VENDOR_PAYLOADS)
    rows = P.decode_etf_bars_from(df).orderBy("date").collect()
    got = [(r["date"].isoformat(), r["open"], r["high"], r["low"], r["close"], r["volume"], r["amount"])
           for r in rows]
    assert got == [(d, o, h, lo, c, int(v), 0.0) for d, o, h, lo, c, v in BARS]


def test_malformed_bodies_give_no_rows(spark):
    bad = ['{"data": []}', '{"data": {"sh510300": "x"}}', '{"data": {"sh510300": {"day": []}}}',
           "rate limited", '{"data": {"sh510300": {"day": [["2024-01-02", "3.5", "3.52"]]}}}',
           '{"data": {"sh510300": {"day": [["2024-01-02", "3.5", "nan", "3.55", "3.48", "1"]]}}}',
           '{"data": {"sz510300": {"day": [["2024-01-02", "3.5", "3.52", "3.55", "3.48", "1"]]}}}']
    df = spark.createDataFrame([payload(i, "etf_bars", "510300", b) for i, b in enumerate(bad)], VENDOR_PAYLOADS)
    assert P.decode_etf_bars_from(df).count() == 0
    outcomes = {r["ingest_seq"]: r["outcome"] for r in P.payload_outcomes(df).collect()}
    assert outcomes[2] == "empty"
    assert {v for k, v in outcomes.items() if k != 2} == {"failed"}


def test_one_day_request_keeps_first_bar(spark):
    body = bars_body("sz159915", BARS)
    df = spark.createDataFrame([payload(1, "etf_bars", "159915", body, start=D(2024, 1, 2), end=D(2024, 1, 2))],
                               VENDOR_PAYLOADS)
    rows = P.decode_etf_bars_from(df).collect()
    assert [r["date"] for r in rows] == [D(2024, 1, 2)]


def test_adjusted_closes_fall_back_to_day(spark):
    rows = [
        payload(1, "etf_bars", "510300", bars_body("sh510300", BARS, "qfqday"), adjust="qfq"),
        payload(2, "etf_bars", "510300", bars_body("sh510300", BARS), adjust="hfq"),
        payload(3, "etf_bars", "510300", bars_body("sh510300", BARS), adjust=""),
    ]
    df = spark.createDataFrame(rows, VENDOR_PAYLOADS)
    got = {(r["adjust"], r["date"].isoformat()): r["close"] for r in P.decode_adjusted_closes_from(df).collect()}
    assert got == {(a, d): c for a in ("", "qfq", "hfq") for d, _, _, _, c, _ in BARS}


def test_index_bars(spark):
    df = spark.createDataFrame([payload(1, "index_bars", "sh.000300", bars_body("sh000300", BARS))],
                               VENDOR_PAYLOADS)
    rows = P.decode_index_bars_from(df).collect()
    assert {r["code"] for r in rows} == {"000300"} and len(rows) == 2


def test_nav_page(spark):
    body = ("<tr><td>2024-01-02</td><td class='n'>3.5100</td><td class='n'>1.4200</td></tr>"
            "<tr><td>2024-01-03</td><td class='n'>3.5200</td><td class='n'></td></tr>"
            "<tr><td>2024-01-04</td><td class='n'>--</td><td class='n'>1.1</td></tr>"
            "<tr><td>2024-01-05</td><td class='n'>1..2345</td><td class='n'>1.1</td></tr>"
            "pages:3")
    df = spark.createDataFrame([payload(1, "nav", "510300", body, adjust=None)], VENDOR_PAYLOADS)
    rows = P.extract_nav_rows_from(df).orderBy("date").collect()
    assert [(r["date"], r["nav"], r["acc_nav"]) for r in rows] == [(D(2024, 1, 2), 3.51, 1.42),
                                                                    (D(2024, 1, 5), None, 1.1)]
    plan = P.nav_page_plan_from(df).orderBy("page").collect()
    assert [r["page"] for r in plan] == [1, 2, 3]


def test_retry_set_outcomes(spark):
    rows = [
        payload(1, "etf_bars", "510300", "busy", status=500),
        payload(2, "etf_bars", "510300", bars_body("sh510300", BARS)),
        payload(3, "etf_bars", "510301", '{"data": {"sh510301": {"day": []}}}'),
        payload(4, "nav", "510300", "<html>oops</html>", adjust=None),
    ]
    df = spark.createDataFrame(rows, VENDOR_PAYLOADS)
    got = {(r["code"], r["dataset"]): r["outcome"] for r in P.request_outcomes(df).collect()}
    assert got == {("510300", "etf_bars"): "ok", ("510301", "etf_bars"): "empty", ("510300", "nav"): "failed"}
