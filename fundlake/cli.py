"""Command line for the main jobs.

    python -m fundlake.cli daily-update --tables DIR --store DIR [--date YYYY-MM-DD] [--export DIR]
    python -m fundlake.cli history-backfill --tables DIR --store DIR
    python -m fundlake.cli rebuild-range --tables DIR --store DIR --start YYYY-MM-DD --end YYYY-MM-DD
    python -m fundlake.cli turnover-backfill --tables DIR --store DIR
    python -m fundlake.cli ingest --feed quote_bars --landing DIR --tables DIR --store DIR [--continuous]
    python -m fundlake.cli export --store DIR --out DIR

``--tables`` is the folder of landed input tables, ``--store`` the root of
the stored tables. With ``--master`` unset the job joins the cluster the
``spark-submit`` launcher provides.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from fundlake.plans import backfill as B
from fundlake.plans import daily as D
from fundlake.plans import jobs as J
from fundlake.session import RECOMMENDED_CONF
from fundlake.sinks.store import TableStore
from fundlake.sources.tables import read_table
from fundlake.streaming.ingest import run_until_caught_up, start_ingest


def _session(master: str | None) -> SparkSession:
    builder = SparkSession.builder.appName("fundlake")
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fundlake")
    parser.add_argument("--master", default=None)
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("daily-update")
    p.add_argument("--tables", required=True)
    p.add_argument("--store", required=True)
    p.add_argument("--date", type=dt.date.fromisoformat)
    p.add_argument("--export")

    for name in ("history-backfill", "turnover-backfill"):
        p = sub.add_parser(name)
        p.add_argument("--tables", required=True)
        p.add_argument("--store", required=True)

    p = sub.add_parser("rebuild-range")
    p.add_argument("--tables", required=True)
    p.add_argument("--store", required=True)
    p.add_argument("--start", type=dt.date.fromisoformat, required=True)
    p.add_argument("--end", type=dt.date.fromisoformat, required=True)

    p = sub.add_parser("ingest")
    p.add_argument("--feed", choices=["quote_bars", "nav_quotes", "index_bars"], required=True)
    p.add_argument("--landing", required=True)
    p.add_argument("--tables", required=True)
    p.add_argument("--store", required=True)
    p.add_argument("--max-files-per-trigger", type=int, default=None)
    p.add_argument("--continuous", action="store_true")

    p = sub.add_parser("export")
    p.add_argument("--store", required=True)
    p.add_argument("--out", required=True)

    args = parser.parse_args(argv)
    spark = _session(args.master)
    store = TableStore(spark, args.store)

    if args.command == "daily-update":
        day = args.date or D.default_run_date(spark, args.tables)
        J.run_daily_update(spark, args.tables, store, day, args.export).show(truncate=False)
    elif args.command == "history-backfill":
        J.results_frame(spark, J.run_history_backfill(spark, args.tables, store), None).show(truncate=False)
    elif args.command == "rebuild-range":
        rebuilt = B.rebuild_range(spark, read_table(spark, args.tables, "vendor_payloads"), store, args.start, args.end)
        for table, rows in rebuilt.items():
            print(table, rows.count())
    elif args.command == "turnover-backfill":
        result = B.turnover_backfill_job(spark, read_table(spark, args.tables, "turnover_bars"), store)
        print(result)
        B.zero_turnover(store.read("etf_daily")).show()
    elif args.command == "ingest":
        query = start_ingest(
            spark, args.landing, store, f"{store.root}/_checkpoint/{args.feed}", args.feed,
            calendar=read_table(spark, args.tables, "trade_calendar"),
            turnover=read_table(spark, args.tables, "turnover_bars") if args.feed == "quote_bars" else None,
            tracked=read_table(spark, args.tables, "tracked_indices") if args.feed == "index_bars" else None,
            max_files_per_trigger=args.max_files_per_trigger,
            available_now=not args.continuous,
        )
        run_until_caught_up(query)
    elif args.command == "export":
        manifest, _ = J.export_all(spark, store, args.out)
        manifest.show(truncate=False)


if __name__ == "__main__":
    main()
