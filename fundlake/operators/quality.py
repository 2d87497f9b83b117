"""Ordered data-quality rules, their counts and the quarantine.

All rules are fused into one ``CASE`` expression that names the first rule
a row fails, so the whole rule chain is a single projection inside one
code-generated stage. NaN counts as missing, and a comparison with a missing
value never fails a row.

Rules (in order):
  C1 a price (open, high, low, close) is missing or not positive
  C2 high below low
  C3 negative volume or amount, or a NAV that is missing or not positive
  C4 the symbol text before its first dot is not six ASCII digits
  C5 absolute daily change above the board's plausible maximum
  C6 reported change disagrees with close and previous close
  C7 open or close outside [low, high]
  BAD_DATE the date text does not parse
  V1 close outside the daily price band (after standardizing)
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.functions.columns import nan_to_null, valid_code_text, wide_band
from fundlake.schemas import RULES


def _f(name: str) -> Column:
    return nan_to_null(F.col(name))


def _fails(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def rule_positive_prices() -> Column:
    bad = F.lit(False)
    for c in ("open", "high", "low", "close"):
        bad = bad | _f(c).isNull() | (_f(c) <= 0)
    return _fails(bad)


def rule_high_low() -> Column:
    return _fails(_f("high") < _f("low"))


def rule_quantities(has_volume=True, has_amount=True, has_nav=False) -> Column:
    bad = F.lit(False)
    if has_volume:
        bad = bad | _fails(F.col("volume") < 0)
    if has_amount:
        bad = bad | _fails(_f("amount") < 0)
    if has_nav:
        bad = bad | _f("nav").isNull() | _fails(_f("nav") <= 0)
    return _fails(bad)


def rule_symbol_format(symbol: str = "symbol") -> Column:
    return ~valid_code_text(F.col(symbol))


def rule_move_limit(code: str = "code") -> Column:
    limit = F.when(wide_band(F.col(code)), F.lit(RULES.wide_move_limit)).otherwise(
        F.lit(RULES.normal_move_limit))
    return _fails(F.abs(_f("pct_chg")) > limit)


def rule_return_consistency() -> Column:
    pre, close, pct = _f("preclose"), _f("close"), _f("pct_chg")
    implied = (close - pre) / pre * F.lit(100.0)
    return _fails((pre > 0) & (F.abs(pct - implied) > F.lit(RULES.return_tolerance)))


def rule_ohlc_range() -> Column:
    o, h, lo, c = _f("open"), _f("high"), _f("low"), _f("close")
    return _fails(o < lo) | _fails(o > h) | _fails(c < lo) | _fails(c > h)


def rule_price_band() -> Column:
    c, up, down = _f("close"), F.col("limit_up"), F.col("limit_down")
    tol = F.lit(RULES.band_tolerance)
    return _fails(up.isNotNull() & down.isNotNull() & ((c > up + tol) | (c < down - tol)))


def first_failed_rule(rules: Sequence[str], checks: dict[str, Column]) -> Column:
    """Name of the first rule in ``rules`` whose check is true, else NULL."""
    expr = None
    for name in rules:
        cond = checks[name]
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr if expr is not None else F.lit(None).cast("string")


def bar_checks(symbol: str = "symbol", code: str = "code", nav: bool = False) -> dict[str, Column]:
    """Checks keyed by rule name, over the standard column names."""
    checks = {
        "C1": rule_positive_prices(),
        "C2": rule_high_low(),
        "C3": rule_quantities(False, False, True) if nav else rule_quantities(),
        "C4": rule_symbol_format(symbol),
        "C5": rule_move_limit(code),
        "C6": rule_return_consistency(),
        "C7": rule_ohlc_range(),
        "V1": rule_price_band(),
    }
    checks["BAD_DATE"] = F.col("trade_date").isNull()
    return checks


def rule_counts(tagged: DataFrame, rules: Sequence[str], rule_col: str = "rule") -> list[Column]:
    """``count_if(rule = X)`` for every rule, as aggregate columns named in lower case."""
    return [F.count_if(F.col(rule_col) == F.lit(r)).cast("long").alias(r.lower()) for r in rules]


def volume_warnings(passed: Column) -> list[Column]:
    """W1 and W2 over the rows where ``passed`` holds.

    W2 counts zero volumes. W1 counts zero volume with a positive amount, or a
    positive volume with a zero amount, but reports 0 when every passing
    amount is exactly 0 (turnover not yet attached); a NULL amount is not 0.
    """
    vol, amt = F.col("volume"), nan_to_null(F.col("amount"))
    mismatch = ((vol == 0) & (amt > 0)) | ((vol > 0) & (amt == 0))
    all_zero = F.bool_and(F.when(passed, F.coalesce(amt == 0, F.lit(False))))
    w1 = F.when(F.coalesce(all_zero, F.lit(False)), F.lit(0)).otherwise(
        F.count_if(passed & F.coalesce(mismatch, F.lit(False))))
    w2 = F.count_if(passed & F.coalesce(vol == 0, F.lit(False)))
    return [w1.cast("long").alias("w1"), w2.cast("long").alias("w2")]


# Columns each rule examines, recorded with a quarantined row.
QUARANTINE_VALUES = {
    "C1": ("open", "high", "low", "close"),
    "C2": ("high", "low"),
    "C3": ("volume", "amount"),
    "C4": ("symbol",),
    "C5": ("close", "preclose", "pct_chg"),
    "C6": ("close", "preclose", "pct_chg"),
    "C7": ("open", "high", "low", "close"),
    "BAD_DATE": ("date",),
    "V1": ("close", "limit_up", "limit_down"),
}


def raw_values_json(rule_col: str = "rule", available: Sequence[str] | None = None) -> Column:
    """JSON object of the values the charged rule examined (NULLs written out)."""
    opts = {"ignoreNullFields": "false"}
    expr = None
    for rule, cols in QUARANTINE_VALUES.items():
        if available is not None and not all(c in available for c in cols):
            continue
        js = F.to_json(F.struct(*[F.col(c) for c in cols]), opts)
        cond = F.col(rule_col) == F.lit(rule)
        expr = F.when(cond, js) if expr is None else expr.when(cond, js)
    return expr


def quarantine_records(tagged: DataFrame, rule_col: str = "rule") -> DataFrame:
    """(ingest_seq, rule, symbol, date, raw_values) for every rejected row.

    ``symbol`` and ``date`` are the delivered texts, ``N/A`` when missing."""
    return tagged.where(F.col(rule_col).isNotNull()).select(
        "ingest_seq",
        F.col(rule_col).alias("rule"),
        F.coalesce(F.col("symbol").cast("string"), F.lit("N/A")).alias("symbol"),
        F.coalesce(F.col("date").cast("string"), F.lit("N/A")).alias("date"),
        raw_values_json(rule_col, tagged.columns).alias("raw_values"),
    )
