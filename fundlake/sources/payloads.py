"""Decoders for landed vendor responses (``vendor_payloads``).

Each response is one row with its request parameters and a long ``body``.
``read_responses`` reads every body once, into its bar list or its NAV table
rows; the decoders, page plans and request outcomes all start from there. JSON
is parsed with ``from_json`` against fixed schemas and HTML tables are cut with
``split``, all JVM-side with no Python in the task. A response of the wrong shape
yields no rows; its request then appears in the retry set.

Bar elements are ``[date, open, close, high, low, volume]`` as text: close
comes before high.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlake.functions.columns import (
    is_plain_number, iso_date, text_after_dot, text_to_double, trade_date,
    vendor_code, whole_volume,
)
from fundlake.operators.dedup import keep_latest
from fundlake.sources.tables import read_table

_BAR_LIST = T.ArrayType(T.ArrayType(T.StringType()))
_ENTRY = T.StructType([T.StructField(k, _BAR_LIST) for k in ("day", "qfqday", "hfqday")])

PAGES = r"pages:([0-9]+)"

OK, EMPTY, FAILED = "ok", "empty", "failed"

REQUEST_KEYS = ("dataset", "code", "adjust", "start_date", "end_date", "page")


def bar_entry(body: Column, key: Column) -> Column:
    """The ``data.<key>`` object of a bar response, NULL for any other shape. Only
    that object has to have the expected form, whatever lies beside it; a body that
    is not JSON as a whole gives nothing."""
    return F.from_json(F.from_json(body, "data map<string,string>")["data"][key], _ENTRY)


def read_responses(payloads: DataFrame) -> DataFrame:
    """What the body of each response holds: ``bars``, the list for the requested
    adjustment, ``nav_rows`` and ``pages`` of a NAV page; NULL where there is none and
    for a status other than 200. Rows that were read before are returned as they are."""
    if "body" not in payloads.columns:
        return payloads
    dataset, body = F.col("dataset"), F.when(F.col("status") == 200, F.col("body"))
    key = F.when(dataset == "index_bars", F.regexp_replace("code", r"\.", "")).otherwise(vendor_code(F.col("code")))
    read = payloads.select(
        *REQUEST_KEYS, "ingest_seq", "status",
        F.when(dataset.isin("etf_bars", "index_bars"), bar_entry(body, key)).alias("entry"),
        F.when(dataset == "nav", nav_table_rows(body)).alias("nav_rows"),
        F.when(dataset == "nav", page_count(body)).alias("pages"))
    adjust = F.when(dataset == "etf_bars", F.col("adjust"))
    return read.select(*REQUEST_KEYS, "ingest_seq", "status", adjusted_list(F.col("entry"), adjust).alias("bars"), "nav_rows", "pages")


def adjusted_list(entry: Column, adjust: Column) -> Column:
    """The bar list for a requested adjustment: ``day`` for none, ``qfqday``
    or ``hfqday`` otherwise, falling back to ``day`` when absent or empty."""
    def pick(name):
        own = entry[name]
        return F.coalesce(F.when(F.size(own) > 0, own), entry["day"], own)
    return (F.when(adjust == "qfq", pick("qfqday"))
            .when(adjust == "hfq", pick("hfqday"))
            .otherwise(entry["day"]))


def _full_bar_ok(e: Column) -> Column:
    values_ok = F.lit(True)
    for i in range(1, 6):
        values_ok = values_ok & is_plain_number(e[i])
    return (F.size(e) >= 6) & values_ok & trade_date(e[0]).isNotNull()


def _close_ok(e: Column) -> Column:
    return (F.size(e) >= 3) & is_plain_number(e[2]) & trade_date(e[0]).isNotNull()


def _one_day(bars: Column) -> Column:
    """A one-day request keeps only its first bar."""
    return F.when(F.col("start_date") == F.col("end_date"), F.slice(bars, 1, 1)).otherwise(bars)


def decode_outcome(bars: Column, element_ok) -> tuple[Column, Column]:
    """(usable bar list or NULL, outcome) for a parsed bar list."""
    valid = bars.isNotNull() & F.coalesce(F.forall(bars, element_ok), F.lit(False))
    usable = F.when(valid, _one_day(bars))
    outcome = (F.when(valid & (F.size(bars) > 0), F.lit(OK))
               .when(bars.isNotNull() & (F.size(bars) == 0), F.lit(EMPTY))
               .otherwise(F.lit(FAILED)))
    return usable, outcome


def _bar_rows(df: DataFrame) -> DataFrame:
    e = F.col("bar")
    return df.select(
        "ingest_seq", "code",
        trade_date(e[0]).alias("date"),
        text_to_double(e[1]).alias("open"),
        text_to_double(e[3]).alias("high"),
        text_to_double(e[4]).alias("low"),
        text_to_double(e[2]).alias("close"),
        whole_volume(e[5]).alias("volume"),
        F.lit(0.0).alias("amount"),
    )


def decode_etf_bars_from(payloads: DataFrame) -> DataFrame:
    """One row per bar of every well-formed unadjusted fund-bar response."""
    src = read_responses(payloads).where((F.col("dataset") == "etf_bars") & (F.col("adjust") == "") & (F.col("status") == 200))
    usable, _ = decode_outcome(F.col("bars"), _full_bar_ok)
    return _bar_rows(src.select("ingest_seq", "code", F.explode(usable).alias("bar")))


def decode_etf_bars(spark: SparkSession, root: str) -> DataFrame:
    """Landed fund-bar responses decoded into one row per bar."""
    return decode_etf_bars_from(read_table(spark, root, "vendor_payloads"))


def decode_index_bars_from(payloads: DataFrame) -> DataFrame:
    """One row per bar of every well-formed index-bar response."""
    src = read_responses(payloads).where((F.col("dataset") == "index_bars") & (F.col("status") == 200))
    usable, _ = decode_outcome(F.col("bars"), _full_bar_ok)
    rows = src.select("ingest_seq", text_after_dot(F.col("code")).alias("code"),
                      F.explode(usable).alias("bar"))
    return _bar_rows(rows)


def decode_index_bars(spark: SparkSession, root: str) -> DataFrame:
    """Landed index-bar responses decoded into one row per bar."""
    return decode_index_bars_from(read_table(spark, root, "vendor_payloads"))


def adjusted_close_rows(payloads: DataFrame) -> DataFrame:
    """(ingest_seq, date, code, adjust, close) per bar of every well-formed
    raw, forward- or backward-adjusted close history."""
    src = read_responses(payloads).where((F.col("dataset") == "etf_bars") & (F.col("status") == 200))
    usable, _ = decode_outcome(F.col("bars"), _close_ok)
    rows = src.select("ingest_seq", "code", "adjust", F.explode(usable).alias("bar"))
    return rows.select("ingest_seq", trade_date(F.col("bar")[0]).alias("date"), "code", "adjust",
                       text_to_double(F.col("bar")[2]).alias("close"))


def decode_adjusted_closes_from(payloads: DataFrame) -> DataFrame:
    """Latest close per (code, adjustment, date) from close histories."""
    return latest_closes(adjusted_close_rows(payloads))


def latest_closes(rows: DataFrame) -> DataFrame:
    return keep_latest(rows, ["code", "adjust", "date"]).select("date", "code", "adjust", "close")


def decode_adjusted_closes(spark: SparkSession, root: str) -> DataFrame:
    """Raw, forward- and backward-adjusted closes from landed responses."""
    return decode_adjusted_closes_from(read_table(spark, root, "vendor_payloads"))


# ---------------------------------------------------------------- NAV pages

def nav_table_rows(body: Column) -> Column:
    """Array of (date, nav, acc_nav) structs read from a NAV page: the page is cut
    into table rows and each row into cells. A row counts when its first cell is a
    date and the next two hold a number's characters; a malformed number is NULL."""
    pieces = F.split(body, "<tr>")
    cells = F.transform(F.slice(pieces, 2, F.greatest(F.size(pieces), F.lit(0))), lambda r: F.transform(
        F.slice(F.split(r, "</td>", 4), 1, 3), lambda c: F.split(F.ltrim(c), ">", 2)))
    read = F.transform(F.filter(cells, lambda r: F.size(r) == 3), lambda r: F.struct(
        F.when((r[0][0] == "<td") & (F.length(r[0][1]) == 10), iso_date(r[0][1])).alias("date"),
        r[1][1].alias("nav"), r[2][1].alias("acc_nav")))
    filled = lambda text: (text != "") & (F.translate(text, "0123456789.", "") == "")
    kept = F.filter(read, lambda r: r["date"].isNotNull() & filled(r["nav"]) & filled(r["acc_nav"]))
    return F.transform(kept, lambda r: F.struct(
        r["date"].alias("date"), text_to_double(r["nav"]).alias("nav"), text_to_double(r["acc_nav"]).alias("acc_nav")))


def extract_nav_rows_from(payloads: DataFrame) -> DataFrame:
    """One row per NAV table row per status-200 NAV response."""
    src = read_responses(payloads).where((F.col("dataset") == "nav") & (F.col("status") == 200))
    rows = src.select("ingest_seq", "code", F.inline("nav_rows"))
    return rows.select("ingest_seq", "code", "date", "nav", "acc_nav")


def extract_nav_rows(spark: SparkSession, root: str) -> DataFrame:
    """NAV rows extracted from landed HTML pages."""
    return extract_nav_rows_from(read_table(spark, root, "vendor_payloads"))


def page_count(body: Column) -> Column:
    """Page count reported by a NAV page (``pages:N``), 1 when absent."""
    found = F.regexp_extract(body, PAGES, 1)
    return F.when(found != "", found.try_cast("int")).otherwise(F.lit(1))


def nav_page_plan_from(payloads: DataFrame) -> DataFrame:
    """Every NAV page each request range needs, from its latest first page."""
    first = read_responses(payloads).where((F.col("dataset") == "nav") & (F.col("page") == 1) & (F.col("status") == 200))
    latest = keep_latest(first.select("code", "start_date", "end_date", "ingest_seq", "pages"),
                         ["code", "start_date", "end_date"])
    n = F.col("pages")
    pages = F.when(n >= 1, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))
    return latest.select("code", "start_date", "end_date", F.explode(pages).alias("page"))


def nav_page_plan(spark: SparkSession, root: str) -> DataFrame:
    """NAV pages every request range needs."""
    return nav_page_plan_from(read_table(spark, root, "vendor_payloads"))


# ---------------------------------------------------------------- outcomes

def payload_outcomes(payloads: DataFrame) -> DataFrame:
    """Outcome of every response: ``ok`` when its decoder yields a row,
    ``empty`` for a well-formed empty bar list, else ``failed``."""
    ds, adjust = F.col("dataset"), F.col("adjust")
    _, bars_out = decode_outcome(F.col("bars"), _full_bar_ok)
    _, closes_out = decode_outcome(F.col("bars"), _close_ok)
    outcome = (
        F.when(F.col("status") != 200, F.lit(FAILED))
        .when(((ds == "etf_bars") & (adjust == "")) | (ds == "index_bars"), bars_out)
        .when((ds == "etf_bars") & adjust.isin("qfq", "hfq"), closes_out)
        .when((ds == "nav") & (F.size("nav_rows") > 0), F.lit(OK))
        .otherwise(F.lit(FAILED))
    )
    return read_responses(payloads).select(*REQUEST_KEYS, "ingest_seq", outcome.alias("outcome"))


def request_outcomes(payloads: DataFrame) -> DataFrame:
    """One row per distinct request: its outcome over all its responses and
    the lowest ``ingest_seq`` among them."""
    per = payload_outcomes(payloads)
    agg = per.groupBy(*REQUEST_KEYS).agg(
        F.max(F.col("outcome") == OK).alias("any_ok"),
        F.max(F.col("outcome") == EMPTY).alias("any_empty"),
        F.min("ingest_seq").alias("first_seq"),
    )
    outcome = (F.when(F.col("any_ok"), F.lit(OK)).when(F.col("any_empty"), F.lit(EMPTY))
               .otherwise(F.lit(FAILED)))
    return agg.select(*REQUEST_KEYS, outcome.alias("outcome"), "first_seq")


def retry_set(spark: SparkSession, root: str) -> DataFrame:
    """Requests that produced no rows, to be fetched once more."""
    req = request_outcomes(read_table(spark, root, "vendor_payloads"))
    return req.where(F.col("outcome") != OK).select(*REQUEST_KEYS, "outcome")


def fetch_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Numbers of requests that succeeded, came back empty or failed, per dataset."""
    req = request_outcomes(read_table(spark, root, "vendor_payloads"))
    return req.groupBy("dataset", "outcome").agg(F.count(F.lit(1)).alias("request_count"))


def failure_sample(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The first ``n`` failed requests by their first response, for the run report."""
    req = request_outcomes(read_table(spark, root, "vendor_payloads"))
    return req.where(F.col("outcome") != OK).orderBy("first_seq").limit(n)

