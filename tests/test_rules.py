"""Quality rules, precedence and warnings on hand-made deliveries."""

from __future__ import annotations

from pyspark.sql import functions as F

from fundlake.operators.market import limit_prices, premium_rate
from fundlake.operators.quality import bar_checks, first_failed_rule, volume_warnings
from fundlake.plans.quotes import DELIVERY_RULES, tag_deliveries
from fundlake.schemas import QUOTE_BARS

BASE = dict(ingest_seq=1, landed_at=None, date="2024-01-02", symbol="510300", open=1.0, high=1.0, low=1.0,
            close=1.0, volume=100, amount=0.0, preclose=None, pct_chg=None, is_st="")


def tag(spark, **changes):
    row = {**BASE, **changes}
    df = spark.createDataFrame([tuple(row[f.name] for f in QUOTE_BARS.fields)], QUOTE_BARS)
    return tag_deliveries(df).first()["rule"]


def test_equal_prices_pass(spark):
    assert tag(spark) is None


def test_first_rule_wins(spark):
    assert tag(spark, low=0.0, volume=-1) == "C1"


def test_nan_counts_as_missing(spark):
    assert tag(spark, close=float("nan")) == "C1"
    assert tag(spark, pct_chg=float("nan")) is None


def test_quantities(spark):
    assert tag(spark, volume=None) is None
    assert tag(spark, amount=None) is None
    assert tag(spark, volume=-1) == "C3"
    assert tag(spark, amount=-0.5) == "C3"


def test_symbol_format(spark):
    assert tag(spark, symbol="510300.XX") is None
    for bad in ("sh.510300", "51030", None, " 510300"):
        assert tag(spark, symbol=bad) == "C4"


def test_move_limits(spark):
    assert tag(spark, pct_chg=10.5) is None
    assert tag(spark, pct_chg=10.51) == "C5"
    assert tag(spark, symbol="159915", pct_chg=-20.5) is None
    assert tag(spark, symbol="159915", pct_chg=-20.51) == "C5"


def test_return_consistency(spark):
    assert tag(spark, preclose=1.0, pct_chg=1.0) is None
    assert tag(spark, preclose=1.0, pct_chg=1.01) == "C6"


def test_ohlc_range(spark):
    assert tag(spark, open=1.2, high=1.1, low=0.9, close=1.0) == "C7"
    assert tag(spark, high=0.99, low=1.0, open=1.0, close=1.0) == "C2"


def test_bad_date_then_band(spark):
    assert tag(spark, date="2024-02-30") == "BAD_DATE"
    assert tag(spark, preclose=1.0, close=1.105, open=1.105, high=1.105, low=1.105, pct_chg=10.5) is None
    assert tag(spark, preclose=1.0, close=1.12, open=1.12, high=1.12, low=1.12, pct_chg=None) == "V1"
    assert tag(spark, preclose=None, close=1.12, open=1.12, high=1.12, low=1.12) is None


def test_limits(spark):
    df = spark.createDataFrame(
        [(1.0, "510300", False), (1.0, "510300", True), (1.0, "159915", True), (0.575, "510300", False),
         (None, "510300", False)], "p double, code string, st boolean")
    up, down = limit_prices(F.col("p"), F.col("code"), F.col("st"))
    got = [(r[0], r[1]) for r in df.select(up, down).collect()]
    assert got == [(1.1, 0.9), (1.05, 0.95), (1.2, 0.8), (0.632, 0.518), (None, None)]


def test_w1_gate(spark):
    df = spark.createDataFrame([(100, 0.0), (200, 0.0)], "volume bigint, amount double")
    assert df.agg(*volume_warnings(F.lit(True))).first()[0] == 0
    df = spark.createDataFrame([(100, 0.0), (0, 5.0), (10, None)], "volume bigint, amount double")
    w1, w2 = df.agg(*volume_warnings(F.lit(True))).first()
    assert (w1, w2) == (2, 1)


def test_premium_bounds(spark):
    bars = spark.createDataFrame([("s1", 1.02), ("s2", 1.5), ("s3", 1.501), ("s4", 1.0), ("s5", None)],
                                 "symbol string, close double").withColumn("date", F.lit("2024-01-02"))
    nav = spark.createDataFrame([("s1", 1.0), ("s2", 1.0), ("s3", 1.0), ("s4", 0.0), ("s5", 1.0)],
                                "symbol string, nav double").withColumn("date", F.lit("2024-01-02"))
    got = {r["symbol"]: r["premium_rate"] for r in premium_rate(bars, nav).collect()}
    assert got == {"s1": 2.0, "s2": 50.0}


def test_rule_order_constant():
    assert DELIVERY_RULES == ("C1", "C2", "C3", "C4", "C5", "C6", "C7", "BAD_DATE", "V1")
    assert set(bar_checks()) >= set(DELIVERY_RULES)
    assert first_failed_rule((), {}) is not None
