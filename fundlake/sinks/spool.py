"""Spool of batches whose write failed, replayed in order by a later run."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame

from fundlake.sinks.store import TableStore, path_exists


class Spool:
    """Batches whose write failed, kept until a later run replays them.

    Batch ids sort by time, so replay follows the order of failure; a
    replayed batch is recorded in the progress log instead of being deleted,
    so a replay that is interrupted resumes where it stopped."""

    def __init__(self, store: TableStore):
        self.store = store
        self.root = f"{store.root}/_spool"

    def save(self, table: str, batch: DataFrame) -> str:
        batch_id = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        batch.write.mode("overwrite").parquet(f"{self.root}/{table}/{batch_id}")
        return batch_id

    def _ids(self, table: str) -> list[str]:
        spark = self.store.spark
        jvm = spark.sparkContext._jvm
        if not path_exists(spark, f"{self.root}/{table}"):
            return []
        p = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{table}")
        fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())

    def pending(self, table: str) -> list[str]:
        """Saved batches of a table that were not replayed yet, oldest first."""
        saved = self._ids(table)
        done = {r[0] for r in self.store.finished_units(f"spool:{table}").collect()} if saved else set()
        return [batch for batch in saved if batch not in done]

    def replay(self, table: str) -> DataFrame:
        """Upsert every pending batch of a table in order; returns a report row per
        batch. The first failure ends the replay, so that no older batch can later
        overwrite a newer one."""
        spark = self.store.spark
        rows = []
        for batch_id in self.pending(table):
            try:
                batch = spark.read.parquet(f"{self.root}/{table}/{batch_id}")  # versions included, where it has them
                keys = ("symbol",) if table == "etf_metadata" else ("date", "symbol")
                n = self.store.upsert(batch, table, keys=keys)
                self.store.mark_done(f"spool:{table}", spark.createDataFrame([(batch_id,)], "unit string"))
                rows.append((table, batch_id, n, "replayed"))
            except Exception as exc:
                rows.append((table, batch_id, 0, f"kept: {type(exc).__name__}"))
                break
        return spark.createDataFrame(rows, "table_name string, batch_id string, record_count bigint, "
                                           "status string")


def write_or_spool(store: TableStore, batch: DataFrame, table: str) -> int:
    """Upsert a batch. If the write fails, or older batches of the table still wait,
    the batch is saved for a later replay, and the failure is raised."""
    spool = Spool(store)
    if spool.pending(table):
        spool.save(table, batch)
        raise RuntimeError(f"{table}: saved behind older batches that are not written yet")
    try:
        return store.upsert(batch, table)
    except Exception:
        spool.save(table, batch)
        raise
