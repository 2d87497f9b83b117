"""Vendor responses that a store has read: every body is parsed once in its life.

What ``read_responses`` finds is kept under ``<store>/_responses``, one folder per run
that found new responses. Decoders, finished marks and retry lists start from it.
"""

from __future__ import annotations

import threading
import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.sinks.store import TableStore
from fundlake.sources import payloads as P

_READING = threading.Lock()


def _finished_folders(store: TableStore) -> list[str]:
    return store.finished_folders("_responses")


def known_responses(store: TableStore, payloads: DataFrame) -> DataFrame:
    """All responses the store has seen, after reading those in ``payloads`` that are new
    to it. A run that stops halfway leaves its responses to the next one."""
    if "body" not in payloads.columns:
        return payloads
    schema = P.read_responses(payloads).schema
    read = lambda folders: store.spark.read.schema(schema).parquet(*folders)
    with _READING:
        folders = _finished_folders(store)
        new = payloads.select("ingest_seq")
        if folders:
            new = new.join(read(folders).select("ingest_seq"), "ingest_seq", "left_anti")
        lowest, count = new.agg(F.min("ingest_seq"), F.count("*")).first()
        if count or not folders:
            rows = payloads.where(F.col("ingest_seq") >= F.lit(lowest))  # row groups below are not read
            if folders and not read(folders).where(F.col("ingest_seq") >= F.lit(lowest)).isEmpty():
                rows = rows.join(new, "ingest_seq", "left_semi")
            folders.append(f"{store.root}/_responses/{time.time_ns():020d}")
            P.read_responses(rows).write.parquet(folders[-1])
    return read(folders)


def requests_to_retry(store: TableStore, payloads: DataFrame) -> DataFrame:
    """Requests without a row so far, from all responses the store has seen."""
    requests = P.request_outcomes(known_responses(store, payloads))
    return requests.where(F.col("outcome") != P.OK).select(*P.REQUEST_KEYS, "outcome")
