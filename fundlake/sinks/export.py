"""Exports of the stored tables: one Parquet file per symbol, the dimension
as a single file, and a JSON manifest of the run.

Per-symbol files are written by one distributed job per table: all rows of a fund go
to one task, which writes them in date order into that fund's folder; the part files
are then moved to ``<table>/<file_key>.parquet``, many at a time (a metadata-only rename
per fund). Making a file costs more than its few thousand rows, so the number of tasks
follows the number of funds, not the size of the table. On disks, tasks write the files
themselves: there Hadoop starts several processes per file to set its permissions. Files on
disks are also listed, moved and counted without Hadoop, which takes milliseconds for each.

An export with a name can be resumed after a stop: tables that were written are not
written again, and only files that are still in their scratch folder are moved.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from glob import escape, glob
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.operators.sets import union_batches
from fundlake.schemas import FACT_TABLES, STORED_SCHEMAS
from fundlake.sinks.store import TableStore, hadoop_path, path_exists, remove_own_path, write_text
from fundlake.together import run_together


def file_key(symbol) -> F.Column:
    """File name key of a symbol: every '.' and ':' becomes '_'."""
    return F.translate(symbol, ".:", "__")


#: Files that are moved at a time.
MOVES = 16

#: Name of the file for rows without a symbol, as Spark names such a partition.
NO_SYMBOL = "__HIVE_DEFAULT_PARTITION__"

#: Files that one task writes, on average.
FILES_PER_TASK = 100


def _on_disk(spark: SparkSession, folder: str) -> str | None:
    """Where the folder lies on a disk that all tasks share; None if it is in another store."""
    path, fs = hadoop_path(spark, folder)
    return path.toUri().getPath() if fs.getUri().getScheme() == "file" else None


def _mover(spark: SparkSession, folder: str):
    """A function that moves one file and replaces the target; it raises when it fails."""
    jvm = spark.sparkContext._jvm
    path, fs = hadoop_path(spark, folder)
    fs.mkdirs(path)
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    replace = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 1)
    replace[0] = getattr(jvm.org.apache.hadoop.fs, "Options$Rename").OVERWRITE
    file_at = jvm.org.apache.hadoop.fs.Path
    disk = _on_disk(spark, folder)

    def move(source: str, name: str) -> None:
        if disk and source.startswith("/") and "/" not in name:  # a path on disk, not an address that Hadoop listed
            os.replace(source, f"{disk}/{name}.parquet")
            return
        start, end = file_at(source), file_at(f"{folder}/{name}.parquet")
        # The plain rename is far cheaper on local disks, but some stores refuse it where the target exists.
        if not fs.rename(start, end):
            files.rename(start, end, replace)

    return move


def _part_files(spark: SparkSession, pattern: str) -> list[str]:
    path, fs = hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(path) or []]


def _move_parts(spark: SparkSession, written: str, target: str) -> None:
    """Move ``written/file_key=K/part-*.parquet`` to ``target/K.parquet``. A file that
    has been moved is gone from ``written``, so a repeated call moves the rest."""
    move = _mover(spark, target)
    disk, parts = _on_disk(spark, written), "file_key=*/part-*.parquet"

    def move_one(path: str) -> None:
        move(path, unquote(path.split("/")[-2].split("=", 1)[1]))

    with ThreadPoolExecutor(MOVES) as threads:
        list(threads.map(move_one, glob(f"{escape(disk)}/{parts}") if disk else _part_files(spark, f"{written}/{parts}")))


def _drop_empty_scratch(spark: SparkSession, out_dir: str) -> None:
    """Remove the scratch folder of this export once it is empty."""
    path, fs = hadoop_path(spark, f"{out_dir.rstrip('/')}/_writing")
    if fs.exists(path) and len(fs.listStatus(path)) == 0:
        fs.delete(path, False)


def _write_files(by_fund: DataFrame, folder: str) -> None:
    """Write ``folder/file_key=K/part-0.parquet`` for every K, on a disk that all tasks share.
    The rows of a K must follow one another."""

    def write(batches):
        import pyarrow as pa
        import pyarrow.compute as pc
        import pyarrow.parquet as pq

        def pieces():
            for batch in batches:
                runs, start = pc.run_end_encode(batch["file_key"]), 0
                for key, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
                    yield key, batch.slice(start, end - start)
                    start = end

        for key, parts in groupby(pieces(), itemgetter(0)):
            rows = pa.Table.from_batches([part for _, part in parts])
            place = f"{folder}/file_key={NO_SYMBOL if key is None else quote(key, safe='')}"
            os.makedirs(place, exist_ok=True)
            unfinished = f"{place}/{uuid.uuid4().hex}"  # a repeated task may still be running elsewhere
            pq.write_table(rows.drop_columns("file_key"), unfinished)
            os.replace(unfinished, f"{place}/part-0.parquet")
            yield pa.RecordBatch.from_pydict({"written": [rows.num_rows]})

    by_fund.mapInArrow(write, "written long").agg(F.sum("written")).first()


def export_table(spark: SparkSession, df: DataFrame, table: str, out_dir: str, name: str | None = None) -> DataFrame:
    """Write one table as one file per symbol; returns (table_name, file_key,
    record_count) read back from the written files. With a ``name``, an export of that
    name that was stopped goes on where it was."""
    target = f"{out_dir.rstrip('/')}/{table}"
    written = f"{out_dir.rstrip('/')}/_writing/{table}-{name or uuid.uuid4().hex}"
    resumed = path_exists(spark, f"{written}/_SUCCESS")
    if not resumed:
        keyed = df.withColumn("file_key", file_key(F.col("symbol")))
        tasks = keyed.agg(F.count_distinct("file_key")).first()[0] // FILES_PER_TASK + 1
        by_fund = keyed.repartition(tasks, "file_key").sortWithinPartitions("file_key", "date")
        if disk := _on_disk(spark, written):
            _write_files(by_fund, disk)
            write_text(spark, f"{written}/_SUCCESS", "")
        else:
            (by_fund.write.mode("overwrite").option("partitionOverwriteMode", "static")
             .partitionBy("file_key").parquet(written))
    _move_parts(spark, written, target)
    if not name:  # a named one stays, as the sign that this table is finished
        remove_own_path(spark, written)
    return exported_files(spark, table, target)


def _rows_in_files(spark: SparkSession, folder: str) -> DataFrame:
    """(file_key, record_count) from the footers of the files in a folder on a disk that all
    tasks share. As for Spark's readers, names that start with '_' or '.' are hidden."""
    keys = [name.removesuffix(".parquet") for name in os.listdir(folder) if name.endswith(".parquet") and name[0] not in "_."]

    def count(batches):
        import pyarrow as pa
        import pyarrow.parquet as pq

        for batch in batches:
            rows = [pq.read_metadata(f"{folder}/{key}.parquet").num_rows for key in batch["file_key"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["file_key"], pa.array(rows, pa.int64())], names=["file_key", "record_count"])

    names = spark.createDataFrame([(key,) for key in keys], "file_key string")
    return names.mapInArrow(count, "file_key string, record_count bigint").where("record_count > 0")


def exported_files(spark: SparkSession, table: str, target: str) -> DataFrame:
    """Row count per exported file of a table folder."""
    schema = STORED_SCHEMAS[table]
    src, fs = hadoop_path(spark, target)
    if not fs.exists(src) or not fs.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
            f"{target}/*.parquet")):
        return spark.createDataFrame([], "table_name string, file_key string, record_count bigint")
    if disk := _on_disk(spark, target):
        return _rows_in_files(spark, disk).select(F.lit(table).alias("table_name"), "file_key", "record_count")
    files = spark.read.schema(schema).option("pathGlobFilter", "*.parquet").parquet(target).select(
        F.regexp_extract(F.input_file_name(), r"([^/]+)\.parquet$", 1).alias("file_key"))
    return files.groupBy("file_key").agg(F.count(F.lit(1)).alias("record_count")).select(
        F.lit(table).alias("table_name"), "file_key", "record_count")


def export_by_symbol(spark: SparkSession, store: TableStore, out_dir: str,
                     tables=FACT_TABLES, name: str | None = None) -> tuple[DataFrame, list[dict]]:
    """Export every fact table in full, one file per symbol, several tables at a time.

    Returns the per-file counts and a report per table; a table whose read or
    write fails is reported as a failure, never as zero rows."""

    def export(table: str) -> tuple[list, dict]:
        try:
            if not store.exists(table):
                raise FileNotFoundError(f"stored table {table} is missing")
            counts = export_table(spark, store.read(table), table, out_dir, name).cache()
            totals = counts.agg(F.sum("record_count"), F.count(F.lit(1))).first()
            return [counts], {"table_name": table, "success": True, "record_count": int(totals[0] or 0),
                              "file_count": int(totals[1]), "output_dir": f"{out_dir}/{table}",
                              "last_updated": dt.datetime.now()}
        except Exception as exc:
            return [], {"table_name": table, "success": False, "error": str(exc)}

    done = run_together(spark, {table: (lambda table=table: export(table)) for table in tables})
    _drop_empty_scratch(spark, out_dir)
    parts, reports = [c for counts, _ in done.values() for c in counts], [report for _, report in done.values()]
    if not parts:
        return spark.createDataFrame([], "table_name string, file_key string, record_count bigint"), reports
    return union_batches(*parts), reports


def export_metadata(spark: SparkSession, store: TableStore, out_dir: str) -> tuple[DataFrame, dict]:
    """Export the fund dimension as one file under ``metadata/``."""
    target = f"{out_dir.rstrip('/')}/metadata"
    written = f"{out_dir.rstrip('/')}/_writing/metadata-{uuid.uuid4().hex}"
    df = store.read("etf_metadata")
    df.coalesce(1).write.mode("overwrite").parquet(written)
    move = _mover(spark, target)
    for path in _part_files(spark, f"{written}/part-*.parquet"):
        move(path, "etf_metadata")
    remove_own_path(spark, written)
    _drop_empty_scratch(spark, out_dir)
    count = spark.read.schema(STORED_SCHEMAS["etf_metadata"]).parquet(
        f"{target}/etf_metadata.parquet").count()
    report = {"table_name": "etf_metadata", "success": True, "record_count": count, "file_count": 1,
              "output_dir": target, "last_updated": dt.datetime.now()}
    rows = spark.createDataFrame([("etf_metadata", count, 1)],
                                 "table_name string, record_count bigint, file_count bigint")
    return rows, report


def write_manifest(spark: SparkSession, out_dir: str, reports: list[dict], store_root: str) -> DataFrame:
    """Write ``manifest.json`` beside the exported folders; returns its table rows.

    The manifest holds one small entry per exported table."""
    generated = dt.datetime.now()
    ok = [r for r in reports if r.get("success")]
    doc = {
        "generated_at": generated.isoformat(),
        "db_path": store_root,
        "tables": {r["table_name"]: {
            "record_count": r["record_count"], "file_count": r["file_count"],
            "output_dir": r["output_dir"], "last_updated": r["last_updated"].isoformat(),
        } for r in ok},
    }
    write_text(spark, f"{out_dir.rstrip('/')}/manifest.json", json.dumps(doc, ensure_ascii=False, indent=2))
    rows = [(r["table_name"], r["record_count"], r["file_count"], r["output_dir"], r["last_updated"], generated)
            for r in ok]
    return spark.createDataFrame(rows, "table_name string, record_count bigint, file_count bigint, "
                                       "output_dir string, last_updated timestamp, generated_at timestamp")


def table_profile(spark: SparkSession, store: TableStore, tables=tuple(STORED_SCHEMAS)) -> DataFrame:
    """Row count, symbol count, date range and stored column list per table,
    one aggregate pass per table."""
    parts = []
    for table in tables:
        df = store.read(table)
        cols = ",".join(f.name for f in STORED_SCHEMAS[table].fields)
        has_date = "date" in df.columns
        parts.append(df.agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("symbol").alias("symbol_count"),
            (F.min("date") if has_date else F.lit(None).cast("date")).alias("first_date"),
            (F.max("date") if has_date else F.lit(None).cast("date")).alias("last_date"),
        ).select(F.lit(table).alias("table_name"), "row_count", "symbol_count", "first_date", "last_date",
                 F.lit(cols).alias("column_list")))
    return union_batches(*parts)
