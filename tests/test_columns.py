"""Column functions on small hand-made rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fundlake.functions import columns as C


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("r")).first()[0]


def test_fund_symbols(spark):
    cases = {"510300": "510300.SH", "159915": "159915.SZ", "000300": "000300.SZ", "110000": "110000.SH",
             " 510300 ": "510300.SH", "sh.510300": "sh.510300", "510300.sh": "510300.sh", "51030": "51030.SH"}
    for raw, want in cases.items():
        assert one(spark, C.fund_symbol(F.col("v")), raw) == want


def test_index_symbols(spark):
    assert one(spark, C.index_symbol(F.col("v")), "000300") == "000300.SH"
    assert one(spark, C.index_symbol(F.col("v")), "399006") == "399006.SZ"


def test_bare_and_vendor_codes(spark):
    assert one(spark, C.bare_code(F.col("v")), "sh.510300") == "510300"
    assert one(spark, C.bare_code(F.col("v")), "510300.SH") == "510300"
    assert one(spark, C.bare_code(F.col("v")), "159915") == "159915"
    assert one(spark, C.vendor_code(F.col("v")), "510300") == "sh510300"
    assert one(spark, C.vendor_code(F.col("v")), "159915") == "sz159915"


def test_code_validity(spark):
    for raw in ("510300", "510300.XX", "510300.SH"):
        assert one(spark, C.valid_code_text(F.col("v")), raw) is True
    for raw in ("sh.510300", "51030", " 510300", "510300\n", None, "５１０３００"):
        assert one(spark, C.valid_code_text(F.col("v")), raw) is False


def test_st_flags(spark):
    for raw in (" yes ", "1", "Y", "TRUE", "true"):
        assert one(spark, C.st_flag(F.col("v")), raw) is True
    for raw in ("1.0", "", None, "0", "N", "false"):
        assert one(spark, C.st_flag(F.col("v")), raw) is False


def test_trade_dates(spark):
    want = dt.date(2024, 1, 2)
    for raw in ("20240102", "2024-01-02", "2024-01-02 15:00:00", "2024-01-02 15:00"):
        assert one(spark, C.trade_date(F.col("v")), raw) == want
    for raw in ("", "N/A", "2024-02-30", "2024/01/02", None, "20240230"):
        assert one(spark, C.trade_date(F.col("v")), raw) is None


def test_iso_dates(spark):
    assert one(spark, C.iso_date(F.col("v")), "2014-09-25") == dt.date(2014, 9, 25)
    for raw in ("", "0000-00-00", "2014/09/25", "2014-02-30"):
        assert one(spark, C.iso_date(F.col("v")), raw) is None


def test_half_even_rounding(spark):
    # 0.575 * 1.1 = 0.6325 in decimal, slightly below in binary: half-even on
    # the scaled double gives 0.632 (plain half-up rounding gives 0.633).
    assert one(spark, C.rnd(F.col("v") * F.lit(1.1), 3), 0.575, "v double") == 0.632
    assert one(spark, C.rnd(F.col("v"), 4), float("nan"), "v double") is None
    assert one(spark, C.rnd(F.col("v"), 0), 2.5, "v double") == 2.0


def test_pct_change(spark):
    df = spark.createDataFrame([(1.21, 1.1), (1.0, 0.0), (1.0, None), (float("nan"), 1.0)], "c double, p double")
    got = [r[0] for r in df.select(C.pct_change(F.col("c"), F.col("p"))).collect()]
    assert got == [10.0, None, None, None]


def test_plain_numbers(spark):
    for raw, want in (("3.500", 3.5), ("-1e3", -1000.0), ("nan", None), ("1d", None), ("1..2345", None),
                      ("", None), ("--", None)):
        assert one(spark, C.text_to_double(F.col("v")), raw) == want
    assert one(spark, C.whole_volume(F.col("v")), "1200.900") == 1200


def test_text_bars_and_headers(spark):
    from fundlake.sources.text_bars import load_text_bars
    from pyspark.sql import types as T
    names = ["日期", "symbol", "开盘", "最高", "最低", "收盘", "成交量", "成交额", "preclose", "pctChg", "isST"]
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    df = spark.createDataFrame([("2024-01-02", "510300", "3.5", "3.6", "3.4", "3.55", "1200.9", "0", "3.5",
                                 "1.43", "1")], schema)
    row = load_text_bars(df).first()
    assert (row["open"], row["close"], row["volume"], row["pct_chg"], row["is_st"]) == (3.5, 3.55, 1200, 1.43, "1")


def test_create_tables_leaves_existing(spark):
    import tempfile
    from fundlake.sinks.store import TableStore
    store = TableStore(spark, tempfile.mkdtemp(prefix="create-"))
    assert sorted(store.create_tables()) == sorted(
        ["etf_daily", "etf_nav", "index_daily", "adjust_factor", "etf_metadata", "etf_premium"])
    assert store.create_tables() == []
    assert store.read("etf_daily").count() == 0
