"""Arrow batches inside tasks: bounded slices and columns added to whole rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Text bytes worked on at a time; one longer text is a slice of its own.
SLICE_BYTES = 4 << 20


def slices(batches: Iterator[pa.RecordBatch], text: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about `most` bytes of text, so that memory
    follows the longest text and not the number of rows in a batch. A column that
    holds no text does not cut the batches."""
    for batch in batches:
        if not (pa.types.is_string(batch[text].type) or pa.types.is_binary(batch[text].type)):
            yield batch
            continue
        sizes = pc.fill_null(pc.binary_length(batch[text]), 0).to_pylist()
        begin = total = 0
        for k, size in enumerate(sizes):
            if total and total + size > most:
                yield batch.slice(begin, k - begin)
                begin, total = k, 0
            total += size
        if begin < len(sizes):
            yield batch.slice(begin)


def with_columns(
    rows: DataFrame,
    text: str,
    fields: list[T.StructField],
    compute: Callable[[pa.RecordBatch], list[pa.Array]],
    keep: list[str] | None = None,
    most: int = SLICE_BYTES,
) -> DataFrame:
    """The columns of `rows` (all, or those named in `keep`) and the ones that
    `compute` makes of each slice. A column that is already there under a new
    column's name is replaced."""
    names = {f.name.lower() for f in fields}
    kept = [i for i, c in enumerate(rows.columns) if c.lower() not in names and (keep is None or c in keep)]
    schema = T.StructType([rows.schema[i] for i in kept] + fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text, most):
            columns = [part.column(i) for i in kept] + compute(part)
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return rows.mapInArrow(run, schema)
