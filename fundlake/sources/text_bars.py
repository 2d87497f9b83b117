"""All-text bar feeds and vendor column headers.

Some feeds deliver every value as text, and some use the vendor's own
column headers; both are turned into the standard typed columns here so the
quality rules and standardization can run on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.functions.columns import text_to_double

# Vendor column headers and the standard column each one maps to.
VENDOR_HEADERS = {
    "日期": "date",
    "开盘": "open",
    "最高": "high",
    "最低": "low",
    "收盘": "close",
    "成交量": "volume",
    "成交额": "amount",
    "前收盘": "preclose",
    "涨跌幅": "pct_chg",
    "是否ST": "is_st",
    "单位净值": "nav",
    "累计净值": "acc_nav",
    "前复权因子": "fore_adjust",
    "后复权因子": "back_adjust",
    "foreAdjustFactor": "fore_adjust",
    "backAdjustFactor": "back_adjust",
    "pctChg": "pct_chg",
    "isST": "is_st",
}


def canonical_columns(df: DataFrame) -> DataFrame:
    """Rename the vendor headers that are present to the standard names."""
    present = {k: v for k, v in VENDOR_HEADERS.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def load_text_bars(df: DataFrame, kind: str = "etf") -> DataFrame:
    """Typed bars from an all-text feed.

    Numbers that are not plain decimals become NULL; volume is truncated to
    a whole count. The fund form keeps its own previous close, change, ST
    flag and amount; the index form has no previous close or flag."""
    df = canonical_columns(df)
    numbers = ["open", "high", "low", "close", "amount"] + (["preclose", "pct_chg"] if kind == "etf" else [])
    cols = [F.col("date").cast("string").alias("date"), F.col("symbol").cast("string").alias("symbol")]
    cols += [text_to_double(F.col(c)).alias(c) if c in df.columns else F.lit(None).cast("double").alias(c)
             for c in numbers]
    cols.append(text_to_double(F.col("volume")).try_cast("long").alias("volume"))
    if kind == "etf":
        cols.append((F.col("is_st").cast("string") if "is_st" in df.columns
                     else F.lit(None).cast("string")).alias("is_st"))
    return df.select(*cols)
