"""History backfill jobs: rebuild the stored tables from landed responses.

Each job starts from the responses that the store has read (every body is parsed
once) and judges all pending funds in one pass, so per-fund windows see complete
histories. With ``batches``, funds are then stored bucket by bucket, and a job that
is stopped has less to repeat. A fund is marked finished in the progress log only
after its batch is written; a restarted job skips finished funds.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.functions.columns import symbol_from_code
from fundlake.operators.dedup import keep_latest
from fundlake.operators.market import factor_ratio, lag_returns, pivot_closes, premium_rate
from fundlake.operators.market import standardize_etf_bars, standardize_index_bars, standardize_nav
from fundlake.operators.quality import bar_checks, first_failed_rule, rule_counts
from fundlake.plans.reference import fund_metadata
from fundlake.plans.responses import known_responses
from fundlake.plans.turnover import turnover_history
from fundlake.schemas import BAR_RULES
from fundlake.sinks.store import TableStore, hadoop_path, remove_own_path, symbol_bucket
from fundlake.sources import payloads as P
from fundlake.sources.tables import read_table

INDEX_RULES = ("C1", "C2", "C3", "C4", "C7")


@dataclass
class JobResult:
    """Outcome of one job, as recorded in the run results."""

    pipeline_name: str
    table_name: str
    success: bool
    record_count: int = 0
    skip_count: int = 0
    drop_count: int = 0
    error_message: str | None = None
    elapsed_seconds: float = 0.0


def _stage(spark: SparkSession, df: DataFrame, store: TableStore, name: str) -> tuple[DataFrame, str]:
    folder = f"{store.root}/_staging/{name}-{uuid.uuid4().hex}"
    df.write.mode("overwrite").parquet(folder)
    return spark.read.schema(df.schema).parquet(folder), folder


def _pending(units: DataFrame, store: TableStore, job: str, col: str = "code") -> DataFrame:
    done = store.finished_units(job).withColumnRenamed("unit", col)
    return units.join(done, col, "left_anti")


def complete_bar_codes(payloads: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Funds whose bar history landed completely: every range of days asked for has, for
    each kind of closes (``""`` raw, ``qfq``, ``hfq``), a response that did not fail."""
    asked = _history(payloads).where((F.col("dataset") == "etf_bars") & F.coalesce("adjust", F.lit("")).isin(*kinds))
    kind = F.when(F.col("outcome") != P.FAILED, F.coalesce("adjust", F.lit("")))
    ranges = P.request_outcomes(asked).groupBy("code", "start_date", "end_date").agg(
        F.count_distinct(kind).alias("landed"))
    return ranges.groupBy("code").agg(F.min("landed").alias("landed")).where(
        F.col("landed") == len(kinds)).select("code")


# ---------------------------------------------------------------- fund bars

def tagged_history(decoded: DataFrame) -> DataFrame:
    """Decoded history bars, each with the first rule that it fails.

    Latest bar per (code, date); previous close is the previous row's close
    in date order across years, computed before any rule, so a rejected bar
    still feeds the next one. C1..C7 apply; no price-band check."""
    lagged = lag_returns(keep_latest(decoded, ["code", "date"]), key="code")
    return lagged.withColumn("symbol", F.col("code")).withColumn("rule", first_failed_rule(BAR_RULES, bar_checks()))


def surviving_bars(tagged: DataFrame) -> DataFrame:
    """Stored rows of the bars that fail no rule."""
    return standardize_etf_bars(tagged.where(F.col("rule").isNull()).select(
        "date", symbol_from_code(F.col("code")).alias("symbol"),
        "open", "high", "low", "close", "volume", F.lit(0.0).alias("amount"),
        "preclose", "pct_chg", F.lit(False).alias("is_st")))


def etf_daily_rows(decoded: DataFrame) -> DataFrame:
    """Stored rows from decoded history bars."""
    return surviving_bars(tagged_history(decoded))


def _history(payloads: DataFrame) -> DataFrame:
    return payloads.where(F.col("start_date") < F.col("end_date"))


def history_bar_rows(payloads: DataFrame) -> DataFrame:
    """Decoded bars of multi-day (history) requests."""
    return P.decode_etf_bars_from(_history(payloads))


def backfill_etf_daily_job(spark: SparkSession, payloads: DataFrame, store: TableStore, batches: int = 1) -> JobResult:
    """Rebuild ``etf_daily`` for every fund that is not finished yet."""
    t0 = time.time()
    responses = known_responses(store, payloads)
    decoded, complete = history_bar_rows(responses), complete_bar_codes(responses, ("",))
    landed = decoded.select("code").distinct()
    todo = _pending(landed, store, "etf_daily")
    bucket = symbol_bucket(symbol_from_code(F.col("code")), store.buckets)
    tagged, folder = _stage(spark, tagged_history(decoded.join(todo, "code", "left_semi")).withColumn("bucket", bucket), store, "etf_daily_tagged")
    written = 0
    try:
        per_fund = tagged.groupBy("code").agg(
            F.count(F.lit(1)).alias("input_count"),
            F.count_if(F.col("rule").isNull()).cast("long").alias("pass_count"),
            *rule_counts(tagged, BAR_RULES)).withColumn("run_id", F.lit(uuid.uuid4().hex))
        counts, cfolder = _stage(spark, per_fund, store, "etf_daily_counts")
        funds, dropped = counts.agg(F.count("*"), F.sum(F.col("input_count") - F.col("pass_count"))).first()
        skipped = landed.count() - funds
        for b in range(batches):
            batch = tagged.where(F.col("bucket") % batches == b)
            written += store.upsert(surviving_bars(batch), "etf_daily")
            store.mark_done("etf_daily", batch.select("code").distinct().join(complete, "code", "left_semi"), "code")
        store.append_report("etf_daily_rules", counts)
        remove_own_path(spark, cfolder)
    finally:
        remove_own_path(spark, folder)
    return JobResult("backfill_etf_daily", "etf_daily", True, written, skipped, int(dropped or 0),
                     elapsed_seconds=time.time() - t0)


def etf_daily_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """Stored fund bars rebuilt from history responses (no write)."""
    return etf_daily_rows(history_bar_rows(read_table(spark, root, "vendor_payloads")))


# ---------------------------------------------------------------- index bars

def index_daily_rows(decoded: DataFrame) -> DataFrame:
    """Stored index bars from decoded index history: latest per (code, date),
    C1, C2, C3, C4, C7, prices rounded to 4 places, amount 0.0."""
    latest = keep_latest(decoded, ["code", "date"]).withColumn("symbol", F.col("code"))
    tagged = latest.withColumn("rule", first_failed_rule(INDEX_RULES, bar_checks()))
    return standardize_index_bars(tagged.where(F.col("rule").isNull()), amount=F.lit(0.0))


def index_daily_rebuild(spark: SparkSession, root: str) -> DataFrame:
    return index_daily_rows(P.decode_index_bars_from(read_table(spark, root, "vendor_payloads")))


def backfill_index_daily_job(spark: SparkSession, payloads: DataFrame, store: TableStore) -> JobResult:
    t0 = time.time()
    n = store.upsert(index_daily_rows(P.decode_index_bars_from(known_responses(store, payloads))), "index_daily")
    return JobResult("backfill_index_daily", "index_daily", True, n, elapsed_seconds=time.time() - t0)


# ---------------------------------------------------------------- factors

def adjust_factor_rows(closes: DataFrame) -> DataFrame:
    """Factors for dates that have raw, forward and backward closes:
    rnd(qfq / raw, 6) and rnd(hfq / raw, 6); a zero raw close gives no row."""
    wide = pivot_closes(closes)
    fore, back = factor_ratio(F.col("qfq"), F.col("raw")), factor_ratio(F.col("hfq"), F.col("raw"))
    complete = (F.col("raw").isNotNull() & (F.col("raw") != 0) & F.col("qfq").isNotNull()
                & F.col("hfq").isNotNull())
    return wide.where(complete).select(
        "date", symbol_from_code(F.col("code")).alias("symbol"),
        fore.alias("fore_adjust"), back.alias("back_adjust"),
    ).where(F.col("fore_adjust").isNotNull() & F.col("back_adjust").isNotNull())


def adjust_factor_rebuild(spark: SparkSession, root: str) -> DataFrame:
    return adjust_factor_rows(P.decode_adjusted_closes_from(read_table(spark, root, "vendor_payloads")))


def backfill_adjust_factor_job(spark: SparkSession, payloads: DataFrame, store: TableStore, batches: int = 1) -> JobResult:
    """Rebuild ``adjust_factor`` for every fund that is not finished yet."""
    t0 = time.time()
    responses = known_responses(store, payloads)
    closes, complete = P.adjusted_close_rows(responses), complete_bar_codes(responses, ("", "qfq", "hfq"))
    todo = _pending(closes.select("code").distinct(), store, "adjust_factor")
    latest = P.latest_closes(closes.join(todo, "code", "left_semi"))
    bucket = symbol_bucket(symbol_from_code(F.col("code")), store.buckets)
    staged, folder = _stage(spark, latest.withColumn("bucket", bucket), store, "adjust_closes")
    written = 0
    try:
        for b in range(batches):
            batch = staged.where(F.col("bucket") % batches == b)
            written += store.upsert(adjust_factor_rows(batch), "adjust_factor")
            store.mark_done("adjust_factor", batch.select("code").distinct().join(complete, "code", "left_semi"), "code")
    finally:
        remove_own_path(spark, folder)
    return JobResult("backfill_adjust_factor", "adjust_factor", True, written,
                     elapsed_seconds=time.time() - t0)


# ---------------------------------------------------------------- NAV

def etf_nav_rows(nav_rows: DataFrame) -> DataFrame:
    """Stored NAV from extracted page rows: latest per (code, date), C3
    (positive NAV), rounded to 6 places."""
    latest = keep_latest(nav_rows, ["code", "date"])
    return standardize_nav(latest.where(F.col("nav").isNotNull() & (F.col("nav") > 0)).withColumn(
        "symbol", symbol_from_code(F.col("code"))))


def etf_nav_rebuild(spark: SparkSession, root: str) -> DataFrame:
    return etf_nav_rows(P.extract_nav_rows_from(read_table(spark, root, "vendor_payloads")))


def nav_complete_codes(payloads: DataFrame) -> DataFrame:
    """Funds whose NAV history landed completely: every requested range has
    a first page, and every page that first page announces has a response
    that yielded rows."""
    nav = payloads.where(F.col("dataset") == "nav")
    ranges = nav.select("code", "start_date", "end_date").distinct()
    plan = P.nav_page_plan_from(payloads)
    landed = (P.payload_outcomes(nav).where(F.col("outcome") == P.OK)
              .select("code", "start_date", "end_date", "page").distinct())
    missing_pages = plan.join(landed, ["code", "start_date", "end_date", "page"], "left_anti")
    unplanned = ranges.join(plan.select("code", "start_date", "end_date").distinct(),
                            ["code", "start_date", "end_date"], "left_anti")
    incomplete = missing_pages.select("code").union(unplanned.select("code"))
    return ranges.select("code").distinct().join(incomplete, "code", "left_anti")


def backfill_etf_nav_job(spark: SparkSession, payloads: DataFrame, store: TableStore) -> JobResult:
    t0 = time.time()
    payloads = known_responses(store, payloads)
    rows = P.extract_nav_rows_from(payloads)
    todo = _pending(rows.select("code").distinct(), store, "etf_nav")
    n = store.upsert(etf_nav_rows(rows.join(todo, "code", "left_semi")), "etf_nav")
    store.mark_done("etf_nav", nav_complete_codes(payloads).join(todo, "code", "left_semi"), "code")
    return JobResult("backfill_etf_nav", "etf_nav", True, n, elapsed_seconds=time.time() - t0)


# ---------------------------------------------------------------- premium

def backfill_etf_premium_job(spark: SparkSession, store: TableStore) -> JobResult:
    """Premium over the whole stored bar and NAV tables."""
    t0 = time.time()
    rows = premium_rate(store.read("etf_daily"), store.read("etf_nav"))
    n = store.upsert(rows, "etf_premium")
    return JobResult("backfill_etf_premium", "etf_premium", True, n, elapsed_seconds=time.time() - t0)


def etf_premium_rebuild(spark: SparkSession, root: str) -> DataFrame:
    return premium_rate(etf_daily_rebuild(spark, root), etf_nav_rebuild(spark, root))


# ---------------------------------------------------------------- date range

def rebuild_range(spark: SparkSession, payloads: DataFrame, store: TableStore,
                  start: dt.date, end: dt.date) -> dict[str, DataFrame]:
    """Rebuild the five dated tables from ``start`` to ``end``, both included, as if
    nothing had landed for other days; stored rows of other days stay. Returns the
    rebuilt rows by table, read from a folder of the store that keeps them."""
    def within(rows: DataFrame) -> DataFrame:
        return rows.where(F.col("date").between(F.lit(start), F.lit(end)))

    plans = {
        "etf_daily": lambda done: etf_daily_rows(within(history_bar_rows(payloads))),
        "index_daily": lambda done: index_daily_rows(within(P.decode_index_bars_from(payloads))),
        "adjust_factor": lambda done: adjust_factor_rows(within(P.decode_adjusted_closes_from(payloads))),
        "etf_nav": lambda done: etf_nav_rows(within(P.extract_nav_rows_from(payloads))),
        "etf_premium": lambda done: premium_rate(done["etf_daily"], done["etf_nav"]),
    }
    payloads = known_responses(store, payloads)
    run, rebuilt = uuid.uuid4().hex, {}
    for table, plan in plans.items():
        rebuilt[table] = store.stage(plan(rebuilt), f"{store.root}/_range/{run}/{table}")
        store.upsert(rebuilt[table], table)
    return rebuilt


# ---------------------------------------------------------------- metadata

def metadata_refresh_job(spark: SparkSession, master: DataFrame, taxonomy: DataFrame,
                         store: TableStore) -> JobResult:
    """Rebuild the fund dimension and upsert it by symbol; an empty universe fails."""
    t0 = time.time()
    rows = fund_metadata(master, taxonomy)
    n = store.upsert(rows, "etf_metadata", keys=("symbol",))
    if n == 0:
        return JobResult("metadata_refresh", "etf_metadata", False,
                         error_message="security master yielded no fund", elapsed_seconds=time.time() - t0)
    return JobResult("metadata_refresh", "etf_metadata", True, n, elapsed_seconds=time.time() - t0)


# ---------------------------------------------------------------- turnover

def patch_turnover(stored: DataFrame, turnover: DataFrame) -> DataFrame:
    """Stored rows whose amount is exactly 0.0 and whose turnover is positive,
    with the turnover as their amount (the changed rows only)."""
    t = turnover.select("date", "symbol", F.col("amount").alias("t_amount"))
    return (stored.where(F.col("amount") == 0.0).join(t, ["date", "symbol"], "inner")
            .where(F.col("t_amount") > 0).withColumn("amount", F.col("t_amount")).drop("t_amount"))


def fetch_turnover_job(spark: SparkSession, bars: DataFrame, funds: DataFrame, store: TableStore) -> DataFrame:
    """Stage the turnover history of every fund in ``funds`` (code) that the progress
    log does not call finished, then mark these funds finished. Returns a row for each:
    whether it had any history, its number of rows and the days they span.

    Each run stages its funds in a folder of its own. Of a fund that was staged before, as
    by a run that stopped before the marks, only the latest rows are read."""
    run = f"{store.root}/_turnover_fetch/{uuid.uuid4().hex}"
    todo = store.stage(_pending(funds.select("code").distinct(), store, "turnover_fetch"), f"{run}/todo")
    history = turnover_history(bars).withColumn("code", F.substring_index("symbol", ".", 1))
    history.join(todo, "code", "left_semi").write.parquet(f"{store.root}/_turnover_history/staged={time.time_ns()}")
    per_fund = staged_turnover(store).groupBy("code").agg(
        F.count(F.lit(1)).alias("n"), F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    report = store.stage(todo.join(per_fund, "code", "left").select(
        "code", F.when(F.col("n") > 0, "ok").otherwise("empty").alias("outcome"),
        F.coalesce("n", F.lit(0)).alias("staged_rows"), "first_date", "last_date"), f"{run}/report")
    store.mark_done("turnover_fetch", report, "code")
    return report


def staged_turnover(store: TableStore) -> DataFrame:
    """The turnover history that the fetch stage has staged, of all funds so far; a file
    that cannot be read fails the job."""
    folder, schema = f"{store.root}/_turnover_history", "date date, symbol string, amount double, code string"
    read = lambda columns, folders: store.spark.read.schema(columns).option("basePath", folder).parquet(*folders)
    runs = store.finished_folders("_turnover_history")
    rows = read(f"{schema}, staged long", runs) if runs else store.spark.createDataFrame([], f"{schema}, staged long")
    by_fund = f"{folder}/code=*"  # stores of earlier versions have a folder for each fund
    base, fs = hadoop_path(store.spark, by_fund)
    earlier = bool(fs.globStatus(base))
    if earlier:
        rows = rows.unionByName(read(schema, [by_fund]).withColumn("staged", F.lit(0).cast("long")))
    if len(runs) + earlier > 1:
        latest = rows.groupBy("code").agg(F.max("staged").alias("staged"))
        rows = rows.join(latest, ["code", "staged"], "left_semi")
    return rows.select("date", "symbol", "amount", "code")


def turnover_backfill_job(spark: SparkSession, turnover_bars: DataFrame, store: TableStore) -> JobResult:
    """Patch not-supplied zero amounts in ``etf_daily`` from turnover history, after
    staging the history of the funds that the fetch stage has not finished.

    Months are picked from the data: only months with a changed row are
    rewritten (and within them only the touched symbol buckets), so a rerun
    changes nothing. Each patched month is marked in the progress log."""
    t0 = time.time()
    fetch_turnover_job(spark, turnover_bars, turnover_bars.select("code"), store)
    changed, folder = _stage(spark, patch_turnover(store.read("etf_daily"), staged_turnover(store)), store, "turnover_changed")
    try:
        n = store.upsert(changed, "etf_daily")
        months = changed.select(F.date_format("date", "yyyy-MM").alias("unit")).distinct()
        store.mark_done("turnover_patch", months)
        store.append_report("turnover_patch", zero_turnover(store.read("etf_daily")).select(
            F.lit(n).cast("long").alias("changed_rows"), "zero_count", "total_count",
            F.current_timestamp().alias("reported_at")))
    finally:
        remove_own_path(spark, folder)
    return JobResult("turnover_backfill", "etf_daily", True, n, elapsed_seconds=time.time() - t0)


def zero_turnover(stored: DataFrame) -> DataFrame:
    """(zero_count, total_count): rows still at the not-supplied zero amount."""
    return stored.agg(F.count_if(F.col("amount") == 0.0).cast("long").alias("zero_count"),
                      F.count(F.lit(1)).alias("total_count"))
