"""Table schemas and market rule constants.

Input tables are always read with an explicit schema: codes such as
``000300`` must stay text, and a fixed schema is what lets the same code run
as a batch job and as a streaming job.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class MarketRules:
    """Exchange conventions and quality thresholds."""

    # Bare codes with these prefixes trade in Shenzhen (.SZ); all others in Shanghai (.SH).
    shenzhen_prefixes: tuple = ("15", "16", "0", "3")
    # Boards with a 20% daily price band (growth boards), even for ST funds.
    wide_band_prefixes: tuple = ("15", "58")
    # Daily price-limit multipliers (up, down): wide board, special treatment, normal.
    wide_band: tuple = (1.20, 0.80)
    st_band: tuple = (1.05, 0.95)
    normal_band: tuple = (1.10, 0.90)
    # Rule C5: largest plausible absolute daily change in percent (band plus 0.5 tolerance).
    wide_move_limit: float = 20.5
    normal_move_limit: float = 10.5
    # Rule C6: largest allowed gap between the reported and recomputed change, in percent points.
    return_tolerance: float = 1.0
    # Rule V1: tolerance around the price limits, in yuan.
    band_tolerance: float = 0.01
    # Premium sanity bound: absolute premium above this (after rounding) is dropped.
    max_abs_premium: float = 50.0
    # Texts that mean "special treatment" once trimmed and upper-cased.
    st_true_texts: tuple = ("1", "TRUE", "Y", "YES")
    # Security-master universe: (exchange prefix, code prefix) pairs of listed funds.
    universe: tuple = (("sh", "51"), ("sz", "15"), ("sz", "16"))
    # A previous trading day is searched this many calendar days back.
    previous_day_window: int = 10
    # A manual run on day d works on the latest open day in [d - 9, d].
    latest_day_window: int = 9
    # NAV pages hold this many rows.
    # Default label of funds missing from the taxonomy ("unclassified").
    unclassified: str = "未分类"


RULES = MarketRules()

# Ordered quality rules for fund bars; a row is charged to the first it fails.
BAR_RULES = ("C1", "C2", "C3", "C4", "C5", "C6", "C7")


_TYPES = {
    "STRING": T.StringType(), "BIGINT": T.LongType(), "INT": T.IntegerType(),
    "DOUBLE": T.DoubleType(), "DATE": T.DateType(), "TIMESTAMP": T.TimestampType(),
    "BOOLEAN": T.BooleanType(),
}


def _schema(ddl: str) -> T.StructType:
    """Flat ``name TYPE, ...`` text to a StructType (no session needed)."""
    fields = []
    for part in ddl.split(","):
        name, kind = part.split()
        fields.append(T.StructField(name, _TYPES[kind], True))
    return T.StructType(fields)


# ------------------------------------------------------------ landing tables
QUOTE_BARS = _schema(
    "ingest_seq BIGINT, landed_at TIMESTAMP, date STRING, symbol STRING, open DOUBLE, "
    "high DOUBLE, low DOUBLE, close DOUBLE, volume BIGINT, amount DOUBLE, preclose DOUBLE, "
    "pct_chg DOUBLE, is_st STRING"
)
VENDOR_PAYLOADS = _schema(
    "ingest_seq BIGINT, landed_at TIMESTAMP, dataset STRING, code STRING, adjust STRING, "
    "start_date DATE, end_date DATE, page INT, status INT, body STRING"
)
NAV_QUOTES = _schema(
    "ingest_seq BIGINT, landed_at TIMESTAMP, date STRING, symbol STRING, nav DOUBLE, acc_nav DOUBLE"
)
TURNOVER_BARS = _schema(
    "ingest_seq BIGINT, fetched_at TIMESTAMP, code STRING, datetime STRING, open DOUBLE, "
    "close DOUBLE, high DOUBLE, low DOUBLE, vol DOUBLE, amount DOUBLE, start_pos INT"
)
FUND_MASTER = _schema("code STRING, name STRING, list_date STRING, delist_date STRING")
FUND_TAXONOMY = _schema("position INT, etf_type STRING, description STRING").add(
    "mapping",
    T.ArrayType(_schema("code STRING, name STRING, tracking_index STRING")),
)
TRADE_CALENDAR = _schema("date DATE, is_open BOOLEAN")
INDEX_BARS = _schema(
    "ingest_seq BIGINT, landed_at TIMESTAMP, date STRING, symbol STRING, open DOUBLE, "
    "high DOUBLE, low DOUBLE, close DOUBLE, volume BIGINT, amount DOUBLE"
)
TRACKED_INDICES = _schema("index_id STRING, position INT")
BACKFILL_PROGRESS = _schema("job STRING, unit STRING, marked_at TIMESTAMP")
FACTOR_QUOTES = _schema(
    "ingest_seq BIGINT, landed_at TIMESTAMP, date STRING, symbol STRING, "
    "foreAdjustFactor STRING, backAdjustFactor STRING"
)
RUN_LOG = _schema(
    "run_id BIGINT, run_date DATE, started_at TIMESTAMP, pipeline_name STRING, table_name STRING, "
    "success BOOLEAN, record_count BIGINT, skip_count BIGINT, drop_count BIGINT, "
    "error_message STRING, elapsed_seconds DOUBLE"
)

INPUT_SCHEMAS = {
    "quote_bars": QUOTE_BARS,
    "vendor_payloads": VENDOR_PAYLOADS,
    "nav_quotes": NAV_QUOTES,
    "turnover_bars": TURNOVER_BARS,
    "fund_master": FUND_MASTER,
    "fund_taxonomy": FUND_TAXONOMY,
    "trade_calendar": TRADE_CALENDAR,
    "index_bars": INDEX_BARS,
    "tracked_indices": TRACKED_INDICES,
    "backfill_progress": BACKFILL_PROGRESS,
    "factor_quotes": FACTOR_QUOTES,
    "run_log": RUN_LOG,
}

# ------------------------------------------------------------ stored tables
ETF_DAILY = _schema(
    "date DATE, symbol STRING, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume BIGINT, "
    "amount DOUBLE, preclose DOUBLE, pct_chg DOUBLE, is_st BOOLEAN, limit_up DOUBLE, limit_down DOUBLE"
)
ETF_NAV = _schema("date DATE, symbol STRING, nav DOUBLE, acc_nav DOUBLE")
INDEX_DAILY = _schema(
    "date DATE, symbol STRING, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume BIGINT, "
    "amount DOUBLE"
)
ADJUST_FACTOR = _schema("date DATE, symbol STRING, fore_adjust DOUBLE, back_adjust DOUBLE")
ETF_METADATA = _schema(
    "symbol STRING, name STRING, etf_type STRING, tracking_index STRING, list_date DATE, "
    "delist_date DATE"
)
ETF_PREMIUM = _schema("date DATE, symbol STRING, close DOUBLE, nav DOUBLE, premium_rate DOUBLE")

STORED_SCHEMAS = {
    "etf_daily": ETF_DAILY,
    "etf_nav": ETF_NAV,
    "index_daily": INDEX_DAILY,
    "adjust_factor": ADJUST_FACTOR,
    "etf_metadata": ETF_METADATA,
    "etf_premium": ETF_PREMIUM,
}
FACT_TABLES = ("etf_daily", "index_daily", "adjust_factor", "etf_nav", "etf_premium")

PROGRESS = _schema("job STRING, unit STRING, marked_at TIMESTAMP")
RUN_RESULTS = _schema(
    "run_id BIGINT, run_date DATE, started_at TIMESTAMP, pipeline_name STRING, table_name STRING, "
    "success BOOLEAN, record_count BIGINT, skip_count BIGINT, drop_count BIGINT, "
    "error_message STRING, elapsed_seconds DOUBLE"
)
QUARANTINE = _schema(
    "ingest_seq BIGINT, rule STRING, symbol STRING, date STRING, raw_values STRING"
)
