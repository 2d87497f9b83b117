"""Market derivations: price limits, standardized rows, lagged returns,
premium to NAV and adjustment factors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.functions.columns import (
    bare_code, finite_or_null, index_symbol, nan_to_null, pct_change, rnd, st_flag, wide_band,
)
from fundlake.schemas import RULES


def limit_prices(preclose: Column, code: Column, is_st: Column) -> tuple[Column, Column]:
    """(limit_up, limit_down) = rnd(preclose * multiplier, 3).

    Wide boards (codes 15, 58) take 1.20/0.80 even when ST; otherwise ST
    takes 1.05/0.95 and the rest 1.10/0.90. NULL preclose gives NULL limits.
    """
    wide = wide_band(code)
    st = F.coalesce(is_st, F.lit(False))
    up = (F.when(wide, F.lit(RULES.wide_band[0])).when(st, F.lit(RULES.st_band[0]))
          .otherwise(F.lit(RULES.normal_band[0])))
    down = (F.when(wide, F.lit(RULES.wide_band[1])).when(st, F.lit(RULES.st_band[1]))
            .otherwise(F.lit(RULES.normal_band[1])))
    pre = nan_to_null(preclose)
    return rnd(pre * up, 3), rnd(pre * down, 3)


def standardize_etf_bars(df: DataFrame, date_col: str = "date", amount: Column | None = None) -> DataFrame:
    """Rows of the stored daily fund-bar table.

    Prices, previous close and change are rounded to 4 places (NaN to NULL),
    a missing volume is 0, the amount is kept unrounded, the ST text becomes
    a boolean and the limits come from the rounded previous close.
    """
    pre = rnd(F.col("preclose"), 4)
    is_st = st_flag(F.col("is_st")) if dict(df.dtypes).get("is_st") == "string" else F.coalesce(
        F.col("is_st"), F.lit(False))
    up, down = limit_prices(pre, bare_code(F.col("symbol")), is_st)
    return df.select(
        F.col(date_col).alias("date"),
        "symbol",
        rnd(F.col("open"), 4).alias("open"),
        rnd(F.col("high"), 4).alias("high"),
        rnd(F.col("low"), 4).alias("low"),
        rnd(F.col("close"), 4).alias("close"),
        F.coalesce(F.col("volume"), F.lit(0)).cast("long").alias("volume"),
        (amount if amount is not None else nan_to_null(F.col("amount"))).cast("double").alias("amount"),
        pre.alias("preclose"),
        rnd(F.col("pct_chg"), 4).alias("pct_chg"),
        is_st.alias("is_st"),
        up.alias("limit_up"),
        down.alias("limit_down"),
    )


def lag_returns(bars: DataFrame, key: str = "symbol", date_col: str = "date") -> DataFrame:
    """Add ``preclose`` (previous row's close per key, in date order) and
    ``pct_chg`` computed from it.

    After version selection a fund has at most one row per trading day, so a
    window partition holds one fund's history: bounded by the calendar span,
    not by delivery volume.
    """
    w = Window.partitionBy(key).orderBy(date_col)
    prev = F.lag("close").over(w)
    return bars.withColumn("preclose", prev).withColumn(
        "pct_chg", pct_change(F.col("close"), F.col("preclose")))


def premium_percent(close: Column, nav: Column) -> Column:
    """``rnd((close / nav - 1) * 100, 4)``; NULL when not finite or beyond the sanity bound."""
    rate = finite_or_null(rnd((F.try_divide(close, nav) - F.lit(1.0)) * F.lit(100.0), 4))
    return F.when(F.abs(rate) <= F.lit(RULES.max_abs_premium), rate)


def premium_rate(bars: DataFrame, nav: DataFrame) -> DataFrame:
    """Premium or discount of close to NAV, in percent.

    Inner join on (date, symbol); needs a close and a positive NAV;
    see :func:`premium_percent`. Days without a rate are left out.
    """
    b = bars.select("date", "symbol", nan_to_null(F.col("close")).alias("close"))
    n = nav.select("date", "symbol", nan_to_null(F.col("nav")).alias("nav"))
    joined = b.join(n, ["date", "symbol"], "inner").where(
        F.col("close").isNotNull() & (F.col("nav") > 0))
    rate = premium_percent(F.col("close"), F.col("nav"))
    return joined.select("date", "symbol", "close", "nav", rate.alias("premium_rate")).where(
        F.col("premium_rate").isNotNull())


def factor_ratio(adjusted: Column, raw: Column) -> Column:
    """rnd(adjusted / raw, 6), NULL when not finite."""
    return finite_or_null(rnd(F.try_divide(adjusted, raw), 6))


def pivot_closes(closes: DataFrame) -> DataFrame:
    """(code, date, raw, qfq, hfq) from (date, code, adjust, close) rows.

    A conditional aggregate instead of ``pivot`` so no extra pass is needed to
    discover the pivot values; the three adjustments are fixed."""
    def pick(kind):
        return F.max(F.when(F.col("adjust") == F.lit(kind), F.col("close"))).alias(
            {"": "raw", "qfq": "qfq", "hfq": "hfq"}[kind])
    return closes.groupBy("code", "date").agg(pick(""), pick("qfq"), pick("hfq"))


def standardize_index_bars(df: DataFrame, code_col: str = "code", amount: Column | None = None) -> DataFrame:
    """Rows of the stored index table: symbol from the code (399 codes in
    Shenzhen), prices rounded to 4 places, volume kept as it is (NULL stays)."""
    return df.select(
        "date", index_symbol(F.col(code_col)).alias("symbol"),
        *[rnd(F.col(c), 4).alias(c) for c in ("open", "high", "low", "close")],
        "volume", (amount if amount is not None else F.col("amount")).alias("amount"),
    )


def standardize_nav(df: DataFrame, *keep: str) -> DataFrame:
    """Rows of the stored NAV table: both values rounded to 6 places, NaN to NULL; with
    the further columns in ``keep``."""
    return df.select("date", "symbol", rnd(F.col("nav"), 6).alias("nav"), rnd(F.col("acc_nav"), 6).alias("acc_nav"), *keep)
