"""Nightly NAV runs that survive an outage of the store.

A run whose write fails saves its batch and reports the failure. The next run replays the
saved batches, oldest first, before it writes its own. Stored rows carry the number of
the delivery they come from, so an old batch that arrives late never undoes a newer row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.plans.backfill import JobResult
from fundlake.plans.daily import versioned_nav_rows
from fundlake.plans.jobs import fresh_store, results_frame
from fundlake.sinks.spool import Spool, write_or_spool
from fundlake.sinks.store import TableStore
from fundlake.sources.tables import read_table


class UnreachableStore(TableStore):
    """A store whose tables cannot be written, as during an outage; saved batches and
    logs lie in another place and still can."""

    def upsert(self, batch: DataFrame, table: str, keys=("date", "symbol"), replace_keys: DataFrame | None = None) -> int:
        raise ConnectionError(f"{table} cannot be reached")


def nav_run(store: TableStore, deliveries: DataFrame, calendar: DataFrame) -> JobResult:
    """Write the NAV rows of newly landed deliveries, saved batches first."""
    waiting = Spool(store).replay("etf_nav").where("status != 'replayed'").count()
    try:
        written = write_or_spool(store, versioned_nav_rows(deliveries, calendar), "etf_nav")
        return JobResult("etf_nav", "etf_nav", True, written)
    except Exception as exc:  # the batch is saved; the next run writes it
        return JobResult("etf_nav", "etf_nav", False, skip_count=waiting, error_message=f"{type(exc).__name__}: {exc}")


def nav_runs_with_outage(spark: SparkSession, navs: DataFrame, calendar: DataFrame, store: TableStore,
                         first: dt.date, last: dt.date) -> list[JobResult]:
    """Run every landing day of ``navs``, oldest first, while the store cannot be reached
    from ``first`` to ``last``. Days on which writes succeed one after another are written
    together, each key with its latest delivery, which leaves the same rows."""
    landed = F.to_date("landed_at")
    unreachable = UnreachableStore(spark, store.root, store.buckets)
    results = [nav_run(store, navs.where(landed < F.lit(first)), calendar)]
    outage = navs.where(landed.between(F.lit(first), F.lit(last))).select(landed.alias("day")).distinct()
    for day in sorted(r["day"] for r in outage.collect()):  # one row per day of the outage
        results.append(nav_run(unreachable, navs.where(landed == F.lit(day)), calendar))
    results.append(nav_run(store, navs.where(landed > F.lit(last)), calendar))
    return results


def outage_recovery(spark: SparkSession, root: str, first: dt.date = dt.date(2024, 7, 1),
                    last: dt.date = dt.date(2024, 7, 5)) -> DataFrame:
    """The stored NAV table after an outage: equal to that of runs without one."""
    store = fresh_store(spark, "outage")
    results = nav_runs_with_outage(spark, read_table(spark, root, "nav_quotes"), read_table(spark, root, "trade_calendar"), store, first, last)
    store.record_run(results_frame(spark, results, last))
    return store.read("etf_nav")
