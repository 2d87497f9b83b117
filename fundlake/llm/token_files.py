"""Token ids in ORC files that can be read in parallel and pruned by document.

The files are ranges of ascending doc_id. ORC stores the ids as integers with
run-length encoding, cuts each file into stripes that tasks read separately, and
keeps a row index and a Bloom filter on doc_id, so that a reader who filters on
doc_id skips files, stripes and row groups without decoding them.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from fundlake.llm.batches import with_columns
from fundlake.llm.byte_bpe import RememberedIds
from fundlake.llm.tables import documents
from fundlake.session import new_work_dir

ORC_OPTIONS = {
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(32 << 20),
    "compression": "zstd",
}
SCHEMA = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("token_ids", T.ArrayType(T.IntegerType()))])


#: Byte-level vocabularies write printable Latin-1 bytes as themselves and the others, in
#: order, as the characters from U+0100 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_WRITTEN_AS = {byte: 0x100 + k for k, byte in enumerate(b for b in range(256) if b not in _PRINTABLE)}
_WRITTEN_AS_SPACE = chr(_WRITTEN_AS[ord(" ")])


@lru_cache(maxsize=2)
def _remembered_ids(definition: str) -> RememberedIds:
    """Packed ids by run of text, for one Python worker. The library's merge model gets
    each piece when it is first seen: the tokenizer cuts texts by the same pattern, and
    merges only inside a piece."""
    merged = Tokenizer.from_str(definition).model.tokenize

    def encode(piece: str) -> bytes:
        if piece.isascii() and piece.isprintable():  # most pieces; only the space is written differently
            written = piece.replace(" ", _WRITTEN_AS_SPACE)
        else:
            written = piece.encode().decode("latin-1").translate(_WRITTEN_AS)
        return array("i", [token.id for token in merged(written)]).tobytes()

    return RememberedIds(encode)


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int, path: str) -> None:
    """Encode each whole text, append `end_id`, and write the ids in ascending
    doc_id order (null ids first, equal ids in no fixed order). `docs` needs the
    columns doc_id and text; others are ignored. A null or empty text gives just
    the end id. An empty table gives a readable folder without rows."""
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(part: pa.RecordBatch) -> list[pa.Array]:
        encoded, last = _remembered_ids(shared.value).of_text, array("i", [end_id]).tobytes()
        packed = [encoded(t or "") + last for t in part["text"].to_pylist()]
        bounds = np.cumsum([0, *map(len, packed)]) // 4
        return [pa.ListArray.from_arrays(pa.array(bounds, type=pa.int32()), pa.array(np.frombuffer(b"".join(packed), dtype=np.int32)))]

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    ranged = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ids = with_columns(ranged, "text", [SCHEMA["token_ids"]], encode, keep=["doc_id"])
    ids.write.mode("overwrite").options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Rows of doc_id and token_ids; a filter on doc_id prunes stripes."""
    return spark.read.schema(SCHEMA).orc(path)


def token_positions(tokens: DataFrame) -> DataFrame:
    """Per document of token files: where its ids start when all documents follow
    one another in doc_id order, how many it has, and their CRC-32. Sums per file
    come first, so that no task sees more than one file's documents."""
    schema = "doc_id long, n_tokens long, ids_crc32 long, file string"

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["token_ids"]
            bounds = ids.offsets.to_numpy()
            flat = memoryview(ids.values.to_numpy(zero_copy_only=False).astype("<u4"))
            sums = [zlib.crc32(flat[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
            columns = [batch["doc_id"], pa.array(np.diff(bounds).astype(np.int64)), pa.array(sums, type=pa.int64()), batch["file"]]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_tokens", "ids_crc32", "file"])

    rows = tokens.withColumn("file", F.col("_metadata.file_name")).mapInArrow(measure, schema)
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("in_file"), F.min("doc_id").alias("first_id"))
    before = F.sum("in_file").over(Window.orderBy(F.col("first_id").asc_nulls_first(), "file")) - F.col("in_file")
    within = F.sum("n_tokens").over(
        Window.partitionBy("file").orderBy("doc_id", "ids_crc32").rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        rows.join(files.select("file", before.alias("before")), "file")
        .select("doc_id", (F.col("before") + within - F.col("n_tokens")).alias("start"), "n_tokens", "ids_crc32")
    )


def token_file_contents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files and list what the files hold, for
    checking an export before training reads it."""
    path = new_work_dir(spark, "token-files")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_token_files(documents(spark, folder), tokenizer, 2, path)
    return token_positions(read_token_files(spark, path))
