"""User-level jobs: history backfill, resume, turnover patch, daily update,
exports, spool replay and run reports.

Every job writes into a :class:`TableStore`; the query helpers at the bottom
build a fresh store under the session's shared checkpoint folder, run the
job over the given input tables and return the resulting stored rows.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.operators.calendar import is_open_day
from fundlake.operators.quality import quarantine_records, rule_counts, volume_warnings
from fundlake.schemas import BAR_RULES
from fundlake.operators.market import premium_rate as premium_of
from fundlake.operators.sets import union_batches
from fundlake.plans import backfill as B
from fundlake.plans import daily as D
from fundlake.plans.factors import closes_of_day, daily_factor_rows
from fundlake.plans.reference import universe
from fundlake.plans.responses import known_responses
from fundlake.plans.turnover import turnover_history
from fundlake.schemas import RUN_RESULTS
from fundlake.session import new_work_dir
from fundlake.sinks import export as X
from fundlake.sinks.spool import Spool, write_or_spool
from fundlake.sinks.store import TableStore, remove_own_path
from fundlake.sources.tables import read_table
from fundlake.together import run_together


def results_frame(spark: SparkSession, results: list[B.JobResult], run_date: dt.date | None,
                  run_id: int | None = None) -> DataFrame:
    """Run-result rows of a list of job outcomes (one small row per job)."""
    run_id = run_id if run_id is not None else int(time.time() * 1000)
    started = dt.datetime.now()
    rows = [(run_id, run_date, started, r.pipeline_name, r.table_name, r.success, int(r.record_count),
             int(r.skip_count), int(r.drop_count), r.error_message, float(r.elapsed_seconds))
            for r in results]
    return spark.createDataFrame(rows, RUN_RESULTS)


def _guard(name: str, table: str, fn) -> B.JobResult:
    """Run one pipeline; a failure is reported, not raised, so the others go on."""
    t0 = time.time()
    try:
        return fn()
    except Exception as exc:
        return B.JobResult(name, table, False, error_message=f"{type(exc).__name__}: {exc}",
                           elapsed_seconds=time.time() - t0)


# ---------------------------------------------------------------- history

def run_history_backfill(spark: SparkSession, root: str, store: TableStore) -> list[B.JobResult]:
    """Rebuild all six tables from landed responses, resuming from the
    store's progress log; one step failing does not stop the others."""
    payloads = read_table(spark, root, "vendor_payloads")
    master, taxonomy = read_table(spark, root, "fund_master"), read_table(spark, root, "fund_taxonomy")
    store.create_tables()
    responses = known_responses(store, payloads)  # read once, before the jobs that share it
    jobs = {
        "backfill_etf_daily": ("etf_daily", lambda: B.backfill_etf_daily_job(spark, responses, store)),
        "backfill_index_daily": ("index_daily", lambda: B.backfill_index_daily_job(spark, responses, store)),
        "backfill_adjust_factor": ("adjust_factor", lambda: B.backfill_adjust_factor_job(spark, responses, store)),
        "backfill_etf_nav": ("etf_nav", lambda: B.backfill_etf_nav_job(spark, responses, store)),
        "metadata_refresh": ("etf_metadata", lambda: B.metadata_refresh_job(spark, master, taxonomy, store)),
    }
    results = _guarded_together(spark, jobs)
    premium = _guard("backfill_etf_premium", "etf_premium", lambda: B.backfill_etf_premium_job(spark, store))
    return [*results[:-1], premium, results[-1]]


def _guarded_together(spark: SparkSession, jobs: dict) -> list[B.JobResult]:
    """Run pipelines (name: table, function) that write different tables at the same time."""
    return list(run_together(spark, {
        name: (lambda name=name, table=table, job=job: _guard(name, table, job)) for name, (table, job) in jobs.items()}).values())


def fresh_store(spark: SparkSession, purpose: str) -> TableStore:
    return TableStore(spark, new_work_dir(spark, purpose))


def history_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Resumable rebuild of all six stored tables; returns the run results."""
    store = fresh_store(spark, "history")
    results = run_history_backfill(spark, root, store)
    return results_frame(spark, results, None)


def resume_history_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Restart a history backfill from an existing progress log: finished
    funds are skipped and the rest are rebuilt. Returns the run results."""
    return results_frame(spark, run_history_backfill(spark, root, interrupted_store(spark, root)), None)


def interrupted_store(spark: SparkSession, root: str) -> TableStore:
    """A store as an interrupted backfill left it: the rows of the funds that the
    progress log calls finished, and the log."""
    store = fresh_store(spark, "resume")
    progress, payloads = read_table(spark, root, "backfill_progress"), read_table(spark, root, "vendor_payloads")
    for unit, job in (("etf_daily", B.backfill_etf_daily_job), ("adjust_factor", B.backfill_adjust_factor_job),
                      ("etf_nav", B.backfill_etf_nav_job)):
        finished = _ProgressView(progress).finished(unit).withColumnRenamed("unit", "code")
        job(spark, payloads.join(finished, "code", "left_semi"), store)
    store.seed_progress(progress)
    return store


def backfill_date_range(spark: SparkSession, root: str, start: dt.date = dt.date(2023, 7, 1),
                        end: dt.date = dt.date(2024, 6, 30)) -> DataFrame:
    """Rebuild the dated tables for some days only; per table and symbol, the number
    of rebuilt rows and the days they span."""
    rebuilt = B.rebuild_range(spark, read_table(spark, root, "vendor_payloads"), fresh_store(spark, "range"), start, end)
    return union_batches(*[
        rows.groupBy(F.lit(table).alias("table_name"), "symbol").agg(
            F.count("*").alias("row_count"), F.min("date").alias("first_date"), F.max("date").alias("last_date"))
        for table, rows in rebuilt.items()])


def pending_units(spark: SparkSession, root: str) -> DataFrame:
    """Units each history job still has to do according to the progress log."""
    store_like = _ProgressView(read_table(spark, root, "backfill_progress"))
    codes = universe(read_table(spark, root, "fund_master")).select(F.col("code").alias("unit"))
    months = turnover_months(read_table(spark, root, "turnover_bars")).select(F.col("month").alias("unit"))
    parts = []
    for job in ("etf_daily", "adjust_factor", "etf_nav", "turnover_fetch"):
        parts.append(codes.join(store_like.finished(job), "unit", "left_anti").select(
            F.lit(job).alias("job"), "unit"))
    parts.append(months.join(store_like.finished("turnover_patch"), "unit", "left_anti").select(
        F.lit("turnover_patch").alias("job"), "unit"))
    return union_batches(*parts)


class _ProgressView:
    """Finished units of a progress log that was not written by a store."""

    def __init__(self, progress: DataFrame):
        self.progress = progress

    def finished(self, job: str) -> DataFrame:
        unit = F.trim(F.col("unit"), F.lit(" \t\r\n"))
        return (self.progress.where(F.col("job") == job).select(unit.alias("unit"))
                .where(F.col("unit") != "").distinct())


def turnover_months(bars: DataFrame) -> DataFrame:
    from fundlake.operators.calendar import month_bounds
    return month_bounds(turnover_history(bars))


# ---------------------------------------------------------------- single tables

def _backfilled(spark: SparkSession, root: str, job, table: str) -> DataFrame:
    store = fresh_store(spark, table)
    result = job(spark, read_table(spark, root, "vendor_payloads"), store)
    if not result.success:
        raise RuntimeError(result.error_message)
    return store.read(table)


def backfill_etf_daily(spark: SparkSession, root: str) -> DataFrame:
    """Stored fund bars after a full history backfill."""
    return _backfilled(spark, root, B.backfill_etf_daily_job, "etf_daily")


def backfill_index_daily(spark: SparkSession, root: str) -> DataFrame:
    """Stored index bars after a full history backfill."""
    return _backfilled(spark, root, B.backfill_index_daily_job, "index_daily")


def backfill_adjust_factor(spark: SparkSession, root: str) -> DataFrame:
    """Stored adjustment factors after a full history backfill."""
    return _backfilled(spark, root, B.backfill_adjust_factor_job, "adjust_factor")


def backfill_etf_nav(spark: SparkSession, root: str) -> DataFrame:
    """Stored NAV after a full history backfill."""
    return _backfilled(spark, root, B.backfill_etf_nav_job, "etf_nav")


def backfill_etf_premium(spark: SparkSession, root: str) -> DataFrame:
    """Stored premium after backfilling bars and NAV."""
    store = fresh_store(spark, "premium")
    payloads = read_table(spark, root, "vendor_payloads")
    responses = known_responses(store, payloads)
    run_together(spark, {"etf_daily": lambda: B.backfill_etf_daily_job(spark, responses, store),
                         "etf_nav": lambda: B.backfill_etf_nav_job(spark, responses, store)})
    B.backfill_etf_premium_job(spark, store)
    return store.read("etf_premium")


def metadata_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The fund dimension after a refresh from master and taxonomy."""
    store = fresh_store(spark, "metadata")
    result = B.metadata_refresh_job(spark, read_table(spark, root, "fund_master"),
                                    read_table(spark, root, "fund_taxonomy"), store)
    if not result.success:
        raise RuntimeError(result.error_message)
    return store.read("etf_metadata")


def turnover_fetch(spark: SparkSession, root: str) -> DataFrame:
    """Turnover history staged for every fund that the progress log leaves to do."""
    store = fresh_store(spark, "turnover-fetch")
    store.seed_progress(read_table(spark, root, "backfill_progress"))
    return B.fetch_turnover_job(spark, read_table(spark, root, "turnover_bars"),
                                universe(read_table(spark, root, "fund_master")), store)


def _patched_store(spark: SparkSession, root: str) -> TableStore:
    store = fresh_store(spark, "turnover")
    B.backfill_etf_daily_job(spark, read_table(spark, root, "vendor_payloads"), store)
    B.turnover_backfill_job(spark, read_table(spark, root, "turnover_bars"), store)
    return store


def turnover_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Stored fund bars after patching not-supplied zero amounts from turnover history."""
    return _patched_store(spark, root).read("etf_daily")


def zero_turnover_count(spark: SparkSession, root: str) -> DataFrame:
    """Stored bars still at the not-supplied zero amount after the patch."""
    return B.zero_turnover(_patched_store(spark, root).read("etf_daily"))


def rebuilt_store(spark: SparkSession, root: str) -> TableStore:
    """A store holding all six tables rebuilt from history, turnover patched."""
    store = fresh_store(spark, "rebuild")
    failed = [f"{r.pipeline_name}: {r.error_message}" for r in run_history_backfill(spark, root, store) if not r.success]
    if failed:
        raise RuntimeError(f"the rebuild failed in {'; '.join(failed)}")
    B.turnover_backfill_job(spark, read_table(spark, root, "turnover_bars"), store)
    return store


def export_by_symbol(spark: SparkSession, root: str) -> DataFrame:
    """Per-symbol export of the rebuilt fact tables: (table_name, file_key, record_count)."""
    store = rebuilt_store(spark, root)
    counts, reports = X.export_by_symbol(spark, store, new_work_dir(spark, "export"))
    failed = [r for r in reports if not r["success"]]
    if failed:
        raise RuntimeError(f"export failed: {failed}")
    return counts


def export_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Single-file export of the refreshed fund dimension."""
    store = fresh_store(spark, "metadata-export")
    B.metadata_refresh_job(spark, read_table(spark, root, "fund_master"),
                           read_table(spark, root, "fund_taxonomy"), store)
    rows, _ = X.export_metadata(spark, store, new_work_dir(spark, "export"))
    return rows


def export_all(spark: SparkSession, store: TableStore, out_dir: str) -> tuple[DataFrame, list[dict]]:
    """Export the facts and the dimension and write the manifest."""
    counts, reports = X.export_by_symbol(spark, store, out_dir)
    try:
        _, meta = X.export_metadata(spark, store, out_dir)
        reports.append(meta)
    except Exception as exc:
        reports.append({"table_name": "etf_metadata", "success": False, "error": str(exc)})
    return X.write_manifest(spark, out_dir, reports, store.root), reports


def export_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Manifest rows of a full export of the rebuilt store."""
    store = rebuilt_store(spark, root)
    manifest, _ = export_all(spark, store, new_work_dir(spark, "export"))
    return manifest


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile of the six rebuilt stored tables."""
    return X.table_profile(spark, rebuilt_store(spark, root))


# ---------------------------------------------------------------- daily update

# ---------------------------------------------------------------- daily pipelines

def daily_etf_job(spark: SparkSession, root: str, store: TableStore, day: dt.date) -> B.JobResult:
    """Fund bars of one date: quarantine the rejected deliveries, report the
    day's rule counts and warnings, upsert the survivors. An open day on
    which no delivery survives is a failure."""
    t0 = time.time()
    quotes, cal = read_table(spark, root, "quote_bars"), read_table(spark, root, "trade_calendar")
    # Judged once and staged: the counts, the quarantine and the survivors all read it.
    folder = f"{store.root}/_staging/judged-{uuid.uuid4().hex}"
    try:
        return _daily_etf(spark, root, store, day, store.stage(D.judged_deliveries(quotes, cal, day), folder),
                          cal, t0)
    finally:
        remove_own_path(spark, folder)


def _daily_etf(spark, root, store, day, judged, cal, t0) -> B.JobResult:
    counts = judged.agg(
        F.count(F.lit(1)).alias("input_count"),
        F.count_if(F.col("rule").isNull()).cast("long").alias("pass_count"),
        *rule_counts(judged, BAR_RULES + ("V1",)),
        *volume_warnings(F.col("rule").isNull() | (F.col("rule") == "V1")),
    ).withColumn("run_date", F.lit(day)).cache()
    store.append_report("daily_rules", counts)
    n_rejected = int(counts.select(F.col("input_count") - F.col("pass_count")).first()[0])
    store.quarantine(quarantine_records(judged))
    n = write_or_spool(store, D.bars_from_judged(judged, read_table(spark, root, "turnover_bars")), "etf_daily")
    if n == 0 and is_open_day(cal, day):
        return B.JobResult("etf_daily", "etf_daily", False, 0, drop_count=n_rejected,
                           error_message="no delivery survived the quality rules", elapsed_seconds=time.time() - t0)
    return B.JobResult("etf_daily", "etf_daily", True, n, drop_count=n_rejected, elapsed_seconds=time.time() - t0)


def daily_index_job(spark: SparkSession, root: str, store: TableStore, day: dt.date) -> B.JobResult:
    """Configured index bars of one date; an open day with no survivor is a failure."""
    t0 = time.time()
    cal = read_table(spark, root, "trade_calendar")
    rows = D.index_rows(read_table(spark, root, "index_bars"), read_table(spark, root, "tracked_indices"), cal, day)
    n = write_or_spool(store, rows, "index_daily")
    if n == 0 and is_open_day(cal, day):
        return B.JobResult("index_daily", "index_daily", False, 0,
                           error_message="no delivery survived the quality rules", elapsed_seconds=time.time() - t0)
    return B.JobResult("index_daily", "index_daily", True, n, elapsed_seconds=time.time() - t0)


def daily_factor_job(spark: SparkSession, root: str, store: TableStore, day: dt.date) -> B.JobResult:
    """Adjustment factors of one date; an empty result is a success."""
    t0 = time.time()
    closes = closes_of_day(read_table(spark, root, "vendor_payloads"), day)
    n = write_or_spool(store, daily_factor_rows(closes, read_table(spark, root, "trade_calendar"), day), "adjust_factor")
    return B.JobResult("adjust_factor", "adjust_factor", True, n, elapsed_seconds=time.time() - t0)


def daily_nav_job(spark: SparkSession, root: str, store: TableStore, day: dt.date) -> B.JobResult:
    """NAV of one date; an empty result is a success."""
    t0 = time.time()
    rows = D.nav_rows(read_table(spark, root, "nav_quotes"), read_table(spark, root, "trade_calendar"), day)
    n = write_or_spool(store, rows, "etf_nav")
    return B.JobResult("etf_nav", "etf_nav", True, n, elapsed_seconds=time.time() - t0)


def daily_premium_job(spark: SparkSession, store: TableStore, day: dt.date) -> B.JobResult:
    """Premium of one date from the stored bar and NAV rows of that date
    (including rows stored by retries or earlier runs)."""
    t0 = time.time()
    nxt = day + dt.timedelta(days=1)
    rows = premium_of(store.read("etf_daily", day, nxt), store.read("etf_nav", day, nxt))
    n = write_or_spool(store, rows, "etf_premium")
    return B.JobResult("etf_premium", "etf_premium", True, n, elapsed_seconds=time.time() - t0)


def run_daily_update(spark: SparkSession, root: str, store: TableStore, day: dt.date,
                     export_dir: str | None = None, run_id: int | None = None) -> DataFrame:
    """Refresh all six tables for one trading date and export them.

    Pipelines of different tables run at the same time and on their own: a failure is
    recorded in its result row and the others still run. Rejected deliveries go to the quarantine. Batches
    that an earlier run could not write are replayed first."""
    store.create_tables()
    for table in ("etf_daily", "index_daily", "adjust_factor", "etf_nav", "etf_premium"):
        Spool(store).replay(table)
    results = _guarded_together(spark, {
        "etf_daily": ("etf_daily", lambda: daily_etf_job(spark, root, store, day)),
        "index_daily": ("index_daily", lambda: daily_index_job(spark, root, store, day)),
        "adjust_factor": ("adjust_factor", lambda: daily_factor_job(spark, root, store, day)),
        "etf_nav": ("etf_nav", lambda: daily_nav_job(spark, root, store, day)),
        "metadata_refresh": ("etf_metadata", lambda: B.metadata_refresh_job(
            spark, read_table(spark, root, "fund_master"), read_table(spark, root, "fund_taxonomy"), store)),
    })
    results.append(_guard("etf_premium", "etf_premium", lambda: daily_premium_job(spark, store, day)))
    if export_dir:
        def export():
            t0 = time.time()
            _, reports = export_all(spark, store, export_dir)
            bad = [r for r in reports if not r["success"]]
            return B.JobResult("export", "all", not bad, sum(r.get("record_count", 0) for r in reports),
                               error_message=str(bad) if bad else None, elapsed_seconds=time.time() - t0)
        results.append(_guard("export", "all", export))
    frame = results_frame(spark, results, day, run_id)
    store.record_run(frame)
    return frame


def _single_pipeline(spark: SparkSession, root: str, day: dt.date | None, table: str, jobs) -> DataFrame:
    """Run one or more daily pipelines for a date into a fresh store, record
    their results and return the stored rows of ``table``; a failed one raises."""
    day = day or D.default_run_date(spark, root)
    store = fresh_store(spark, table)
    store.create_tables()
    results = [job(store, day) for job in jobs]
    store.record_run(results_frame(spark, results, day))
    if failed := [f"{r.pipeline_name}: {r.error_message}" for r in results if not r.success]:
        raise RuntimeError("; ".join(failed))
    return store.read(table)


def daily_etf_bars(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    """Fund-bar refresh of one date (default: the latest trading day), stored."""
    return _single_pipeline(spark, root, day, "etf_daily", [lambda s, d: daily_etf_job(spark, root, s, d)])


def daily_index_bars(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    """Index-bar refresh of one date, stored."""
    return _single_pipeline(spark, root, day, "index_daily", [lambda s, d: daily_index_job(spark, root, s, d)])


def daily_adjust_factors(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    """Adjustment factors of one date, stored."""
    return _single_pipeline(spark, root, day, "adjust_factor", [lambda s, d: daily_factor_job(spark, root, s, d)])


def daily_nav(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    """NAV refresh of one date, stored."""
    return _single_pipeline(spark, root, day, "etf_nav", [lambda s, d: daily_nav_job(spark, root, s, d)])


def daily_premium(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    """Premium of one date from that date's stored bars and NAV, stored."""
    return _single_pipeline(spark, root, day, "etf_premium", [
        lambda s, d: daily_etf_job(spark, root, s, d),
        lambda s, d: daily_nav_job(spark, root, s, d),
        lambda s, d: daily_premium_job(spark, s, d),
    ])


def quarantine_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every rejected quote delivery, appended to a quarantine table and read back."""
    from fundlake.plans.quotes import quarantine_rows as rejected
    store = fresh_store(spark, "quarantine")
    store.quarantine(rejected(spark, root))
    return store.quarantined()


def standardize_vendor_factors(spark: SparkSession, root: str) -> DataFrame:
    """Vendor text factors standardized and upserted into the factor table."""
    from fundlake.plans.factors import standardize_vendor_factors as rows
    store = fresh_store(spark, "vendor-factors")
    store.upsert(rows(spark, root), "adjust_factor")
    return store.read("adjust_factor")


def daily_update(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    """One daily run for a trading date into a fresh store, with export; returns its results."""
    day = day or D.default_run_date(spark, root)
    store = fresh_store(spark, "daily")
    return run_daily_update(spark, root, store, day, export_dir=f"{store.root}/_export")


# ---------------------------------------------------------------- spool

def spool_replay(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    """A failed daily bar write saved to the spool and replayed before the next run.

    The batch of the day's fund bars is spooled as if its write had failed,
    then replayed into the store; returns the replay report."""
    day = day or D.default_run_date(spark, root)
    store = fresh_store(spark, "spool")
    spool = Spool(store)
    rows = D.daily_etf_bars(spark, root, day)
    spool.save("etf_daily", rows)
    report = spool.replay("etf_daily")
    again = spool.replay("etf_daily")
    return report.unionByName(again)
