"""Month-partitioned Parquet tables with key-based upserts.

Layout: ``<root>/<table>/month=yyyy-MM/bucket=N/part-*.parquet``. ``month``
follows the date so date-range reads prune to a few folders; ``bucket`` is a
hash of the symbol so that a batch of funds (a backfill batch, say) rewrites
only its own slice of each month instead of the whole month. The dimension
table ``etf_metadata`` is one small unpartitioned folder.

An upsert replaces whole rows by key:

1. the batch is written to a staging folder, cutting its lineage so it is
   computed exactly once even if executors are lost later;
2. the touched (month, bucket) partitions are read, rows whose key is in the
   batch (or in an explicit set of keys to replace) are dropped, the batch
   is added, and the result is staged as well;
3. the staged partitions replace the old ones through dynamic partition
   overwrite; untouched partitions are never read or written.

Replaying the same batch gives the same table, so a retried job is safe. If
step 3 fails halfway, the merged rows stay in ``<root>/_unfinished``, with the list of
the partitions they replace, and the next write to the table completes them first.
Only one writer per table is expected at a time.

Facts are stored with ``ingest_seq``, the delivery number of the row's source, where the
batch has one. A stored row never gives way to one with a lower number, so a batch that is
written late, after an outage say, cannot undo newer rows. Reads leave the column out.
"""

from __future__ import annotations

import datetime as dt
import json
import threading
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlake.functions.columns import month_key
from fundlake.schemas import PROGRESS, QUARANTINE, RUN_RESULTS, STORED_SCHEMAS

DEFAULT_BUCKETS = 4
PARTITION_COLUMNS = ("month", "bucket")
VERSION = "ingest_seq"


def hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = hadoop_path(spark, path)
    return fs.exists(p)


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created earlier in the same run."""
    p, fs = hadoop_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, replacing one that is there."""
    p, fs = hadoop_path(spark, path)
    stream = fs.create(p, True)
    stream.write(bytearray(text.encode("utf-8")))
    stream.close()


def symbol_bucket(symbol, buckets: int):
    return F.pmod(F.xxhash64(symbol), F.lit(buckets)).cast("int")


class TableStore:
    """The six stored tables plus the job logs, under one root folder."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = DEFAULT_BUCKETS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = self._saved_buckets() or buckets
        self._logging = threading.Lock()

    def _saved_buckets(self) -> int | None:
        """The bucket count that the store was first written with; keys would be
        stored twice if it changed."""
        if not path_exists(self.spark, f"{self.root}/_buckets"):
            return None
        return self.spark.read.schema("buckets int").parquet(f"{self.root}/_buckets").first()[0]

    def _save_buckets(self) -> None:
        with self._logging:
            if path_exists(self.spark, f"{self.root}/_buckets"):
                return
            rows = self.spark.createDataFrame([(self.buckets,)], "buckets int")
            rows.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/_buckets")

    # ------------------------------------------------------------ paths
    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _staging(self) -> str:
        return f"{self.root}/_staging/{uuid.uuid4().hex}"

    def finished_folders(self, name: str) -> list[str]:
        """Folders under ``<root>/<name>`` whose write was completed, in order of their names."""
        base, fs = hadoop_path(self.spark, f"{self.root}/{name}")
        found = [str(s.getPath()) for s in fs.listStatus(base)] if fs.exists(base) else []
        return sorted(f for f in found if path_exists(self.spark, f"{f}/_SUCCESS"))

    def exists(self, table: str) -> bool:
        return path_exists(self.spark, self.path(table))

    def create_tables(self, names=tuple(STORED_SCHEMAS)) -> list[str]:
        """Create the stored tables that are absent (empty, with their schema);
        existing tables are left untouched. Returns the names created."""
        created = []
        for name in names:
            if self.exists(name):
                continue
            empty = self.spark.createDataFrame([], self._stored_schema(name))
            writer = empty.write.mode("overwrite")
            if name != "etf_metadata":
                writer = writer.partitionBy(*PARTITION_COLUMNS)
            writer.parquet(self.path(name))
            created.append(name)
        return created

    # ------------------------------------------------------------ reads
    def _stored_schema(self, table: str) -> T.StructType:
        schema = STORED_SCHEMAS[table]
        if table == "etf_metadata":
            return schema
        return T.StructType(schema.fields + [T.StructField(VERSION, T.LongType()), T.StructField("month", T.StringType()),
                                             T.StructField("bucket", T.IntegerType())])

    def read_physical(self, table: str) -> DataFrame:
        """Stored rows with the partition columns."""
        schema = self._stored_schema(table)
        if not self.exists(table):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path(table))

    def read(self, table: str, start: dt.date | None = None, end: dt.date | None = None,
             columns: list[str] | None = None) -> DataFrame:
        """Stored rows, optionally for the half-open date range [start, end).

        A date range also becomes a ``month`` predicate, so only the folders
        of those months are listed and scanned."""
        df = self.read_physical(table)
        if table != "etf_metadata":
            if start is not None:
                df = df.where((F.col("month") >= start.strftime("%Y-%m")) & (F.col("date") >= F.lit(start)))
            if end is not None:
                last = end - dt.timedelta(days=1)
                df = df.where((F.col("month") <= last.strftime("%Y-%m")) & (F.col("date") < F.lit(end)))
        names = columns or [f.name for f in STORED_SCHEMAS[table].fields]
        return df.select(*names)

    # ------------------------------------------------------------ writes
    def _unfinished(self, table: str) -> str:
        return f"{self.root}/_unfinished/{table}/{time.time_ns():020d}"

    def complete_unfinished(self, table: str) -> None:
        """Write the merged rows that an earlier write to the table left behind when
        it failed: they hold all rows of the partitions it was replacing. What is
        completed is noted in the progress log; its folder stays, as it is from another run."""
        base, fs = hadoop_path(self.spark, f"{self.root}/_unfinished/{table}")
        if not fs.exists(base):
            return
        names = sorted(s.getPath().getName() for s in fs.listStatus(base))
        done = {r[0] for r in self.finished_units(f"unfinished:{table}").collect()} if names else set()
        for name in names:
            rows = f"{base}/{name}/rows"
            if name in done or not path_exists(self.spark, f"{rows}/_SUCCESS"):
                continue
            merged = self.spark.read.schema(self._stored_schema(table)).parquet(rows)
            if table == "etf_metadata":
                merged.coalesce(1).write.mode("overwrite").parquet(self.path(table))
            else:
                replaced = json.loads(self.spark.read.text(f"{base}/{name}/partitions.json").first()[0])
                self._replace_partitions(merged, table, [(month, bucket) for month, bucket in replaced])
            self.mark_done(f"unfinished:{table}", self.spark.createDataFrame([(name,)], "unit string"))

    def _replace_partitions(self, merged: DataFrame, table: str, replaced: list[tuple[str, int]]) -> None:
        """Put the merged rows in place of all rows of the replaced partitions."""
        # A dynamic overwrite leaves partitions alone for which it has no rows.
        filled = {(r[0], r[1]) for r in merged.select(*PARTITION_COLUMNS).distinct().collect()}
        for month, bucket in sorted(set(replaced) - filled):
            empty = merged.drop(*PARTITION_COLUMNS).limit(0).coalesce(1)
            (empty.write.mode("overwrite").option("partitionOverwriteMode", "static")
             .parquet(f"{self.path(table)}/month={month}/bucket={bucket}"))
        self._write_partitions(merged, table)

    def _with_partitions(self, df: DataFrame) -> DataFrame:
        return df.withColumn("month", month_key(F.col("date"))).withColumn(
            "bucket", symbol_bucket(F.col("symbol"), self.buckets))

    def stage(self, df: DataFrame, folder: str) -> DataFrame:
        """Write a frame to a folder and read it back: the lineage stops here,
        so the frame is computed once even if executors are lost later."""
        df.write.mode("overwrite").parquet(folder)
        return self.spark.read.schema(df.schema).parquet(folder)

    def _existing_partitions(self, table: str, touched: list[tuple[str, int]]) -> list[tuple[str, int]]:
        """Touched partitions that already hold files (a metadata listing, no job)."""
        jvm = self.spark.sparkContext._jvm
        base, fs = hadoop_path(self.spark, self.path(table))
        if not fs.exists(base):
            return []
        return [(m, b) for m, b in touched
                if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{self.path(table)}/month={m}/bucket={b}"))]

    def _write_partitions(self, df: DataFrame, table: str) -> None:
        self._save_buckets()
        (df.repartition(*PARTITION_COLUMNS)
         .sortWithinPartitions("symbol", "date")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*PARTITION_COLUMNS).parquet(self.path(table)))

    def upsert(self, batch: DataFrame, table: str, keys=("date", "symbol"),
               replace_keys: DataFrame | None = None) -> int:
        """Replace whole rows by key and insert new keys; returns the batch size.

        ``replace_keys`` lists further keys whose stored rows are removed even
        when the batch has no row for them (a recomputed key that no longer
        has a surviving row)."""
        self.complete_unfinished(table)
        if table == "etf_metadata":
            return self._replace_dimension(batch, keys)
        public = [f.name for f in STORED_SCHEMAS[table].fields]
        versioned = VERSION in batch.columns
        version = F.col(VERSION).cast("long") if versioned else F.lit(None).cast("long")
        staging = self._staging()
        try:
            staged = self.stage(self._with_partitions(batch.select(*public, version.alias(VERSION))), f"{staging}/batch")
            touched_src = staged.select(*PARTITION_COLUMNS)
            # One row per (month, bucket): bounded by the calendar span times
            # the bucket count, so it is safe to bring to the driver.
            per_part = staged.groupBy(*PARTITION_COLUMNS).count().collect()
            count = sum(r["count"] for r in per_part)
            touched = {(r[0], r[1]) for r in per_part}
            if replace_keys is not None:
                replace_keys = self.stage(self._with_partitions(replace_keys.select(*keys)), f"{staging}/replace")
                touched_src = touched_src.unionByName(replace_keys.select(*PARTITION_COLUMNS))
                touched |= {(r[0], r[1]) for r in touched_src.distinct().collect()}
            if not touched:
                return count
            existing = self._existing_partitions(table, sorted(touched))
            if not existing:
                # Only new partitions: nothing stored to merge with.
                self._write_partitions(staged, table)
                return count
            months = sorted({m for m, _ in existing})
            buckets = sorted({b for _, b in existing})
            old = self.read_physical(table).where(
                F.col("month").isin(*months) & F.col("bucket").isin(*buckets))
            old = old.join(F.broadcast(touched_src.distinct()), list(PARTITION_COLUMNS), "left_semi")
            if versioned:
                newer = old.select(*keys, F.col(VERSION).alias("stored_seq")).join(staged.select(*keys, VERSION), list(keys))
                newer = self.stage(newer.where(F.col("stored_seq") > F.col(VERSION)).select(*keys), f"{staging}/newer")
                staged = staged.join(newer, list(keys), "left_anti")
            drop_keys = staged.select(*keys)
            if replace_keys is not None:
                drop_keys = drop_keys.unionByName(replace_keys.select(*keys))
            merged = old.join(drop_keys.distinct(), list(keys), "left_anti").unionByName(staged)
            unfinished = self._unfinished(table)
            write_text(self.spark, f"{unfinished}/partitions.json", json.dumps(existing))
            merged = self.stage(merged.select(*[f.name for f in self._stored_schema(table)]), f"{unfinished}/rows")
            self._replace_partitions(merged, table, existing)
            remove_own_path(self.spark, unfinished)
            return count
        finally:
            remove_own_path(self.spark, staging)

    def _replace_dimension(self, batch: DataFrame, keys) -> int:
        public = [f.name for f in STORED_SCHEMAS["etf_metadata"].fields]
        staging = self._staging()
        try:
            staged = self.stage(batch.select(*public), f"{staging}/batch")
            count = staged.count()
            old = self.read_physical("etf_metadata")
            merged = old.join(staged.select(*keys), list(keys), "left_anti").unionByName(staged)
            unfinished = self._unfinished("etf_metadata")
            merged_staged = self.stage(merged, f"{unfinished}/rows")
            merged_staged.coalesce(1).write.mode("overwrite").parquet(self.path("etf_metadata"))
            remove_own_path(self.spark, unfinished)
            return count
        finally:
            remove_own_path(self.spark, staging)

    # ------------------------------------------------------------ logs
    def _append(self, df: DataFrame, name: str) -> None:
        with self._logging:  # two appends to one folder would remove each other's unfinished files
            df.write.mode("append").parquet(f"{self.root}/_{name}")

    def _read_log(self, name: str, schema: T.StructType) -> DataFrame:
        path = f"{self.root}/_{name}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def mark_done(self, job: str, units: DataFrame, unit_col: str = "unit") -> None:
        """Record units of a job as finished (append-only)."""
        self._append(units.select(F.lit(job).alias("job"), F.col(unit_col).cast("string").alias("unit"),
                                  F.current_timestamp().alias("marked_at")).distinct(), "progress")

    def seed_progress(self, progress: DataFrame) -> None:
        """Start the progress log from an existing one (for a resumed run)."""
        self._append(progress.select("job", "unit", "marked_at"), "progress")

    def progress(self) -> DataFrame:
        return self._read_log("progress", PROGRESS)

    def finished_units(self, job: str) -> DataFrame:
        """Units a job has finished: trimmed, blank ones ignored, repeats once."""
        unit = F.trim(F.col("unit"), F.lit(" \t\r\n"))
        return (self.progress().where(F.col("job") == job).select(unit.alias("unit"))
                .where(F.col("unit") != "").distinct())

    def record_run(self, rows: DataFrame) -> None:
        self._append(rows.select(*[f.name for f in RUN_RESULTS.fields]), "runs")

    def runs(self) -> DataFrame:
        return self._read_log("runs", RUN_RESULTS)

    def quarantine(self, records: DataFrame) -> None:
        self._append(records.select(*[f.name for f in QUARANTINE.fields]), "quarantine")

    def quarantined(self) -> DataFrame:
        return self._read_log("quarantine", QUARANTINE)

    def append_report(self, name: str, df: DataFrame) -> None:
        self._append(df, f"report_{name}")

    def report(self, name: str, schema: T.StructType) -> DataFrame:
        return self._read_log(f"report_{name}", schema)
