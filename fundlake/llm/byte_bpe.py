"""Byte-level BPE through a sentencepiece model written straight from a rank file.

Every byte is mapped to one character of its own, every vocabulary entry becomes
a piece whose score is its negative rank, and normalisation is the identity. The
merge order of sentencepiece (highest score first, leftmost on ties) is then the
merge order of the ranks, and piece numbers are the ranks themselves.
"""

from __future__ import annotations

import base64
import os
import re
import struct
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlake.llm.batches import with_columns
from fundlake.llm.tables import documents

#: How vocabularies of this family cut a text; merges stay inside one piece.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters that stand together, with the space before them, or white space. The split
#: pattern always cuts between such runs and never looks beyond one, so ids can be
#: remembered by run, and few runs need the slower pattern.
_SPACES = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_RUNS = re.compile(f" ?[^{_SPACES}]+|[{_SPACES}]+(?![^{_SPACES}])|[{_SPACES}]+").findall
_PIECES = regex.compile(SPLIT_PATTERN).findall

#: Byte b is written as the character FIRST_CHARACTER + b: none is white space.
FIRST_CHARACTER = 0x100
_TO_CHARACTER = {b: chr(FIRST_CHARACTER + b) for b in range(256)}


def read_vocabulary(path: str) -> bytes:
    """The rank file (a base64 entry and its rank per line) as it lies on disk."""
    return Path(path).read_bytes()


def parse_vocabulary(vocabulary: bytes) -> list[bytes]:
    """Entries by rank. The ranks must run from 0 without gaps."""
    ranked = sorted((int(rank), base64.b64decode(entry)) for entry, rank in map(bytes.split, vocabulary.splitlines()))
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError("the ranks of the vocabulary have gaps or repeats")
    return [entry for _, entry in ranked]


def _characters(data: bytes) -> str:
    return data.decode("latin-1").translate(_TO_CHARACTER)


def _varint(number: int) -> bytes:
    out = b""
    while number > 127:
        out, number = out + bytes([number & 127 | 128]), number >> 7
    return out + bytes([number])


def _field(number: int, value: bytes | str | int | float) -> bytes:
    """One protocol-buffer field: text and bytes with a length, floats in 4 bytes."""
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    value = value.encode() if isinstance(value, str) else value
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def sentencepiece_model(entries: list[bytes]) -> bytes:
    """A serialised sentencepiece model: pieces (field 1: text 1, score 2, type 3),
    trainer settings (2: type BPE, size) and normaliser settings (3: identity; no
    space put in front, removed or escaped). The unknown piece comes last."""
    pieces = b"".join(_field(1, _field(1, _characters(e)) + _field(2, float(-rank))) for rank, e in enumerate(entries))
    unknown = _field(1, _field(1, "<unk>") + _field(2, 0.0) + _field(3, 2))
    trainer = _field(2, _field(3, 2) + _field(4, len(entries) + 1) + _field(40, len(entries)))
    return pieces + unknown + trainer + _field(3, _field(1, "identity") + _field(3, 0) + _field(4, 0) + _field(5, 0))


class RememberedIds(dict):
    """Packed ids by run of text, put together from those of its pieces. `encode_piece`
    is asked when a piece is first seen; up to a fixed number of short runs and pieces
    is remembered."""

    def __init__(self, encode_piece: Callable[[str], bytes], most: int = 400_000):
        super().__init__()
        self._encode_piece, self._most = encode_piece, most

    def __missing__(self, run: str) -> bytes:
        # Letters, with or without a space before them, are one piece: no need for the slower pattern.
        pieces = [run] if run.removeprefix(" ").isalpha() else _PIECES(run)
        ids = self._encode_piece(run) if len(pieces) == 1 else b"".join(map(self.__getitem__, pieces))
        if len(self) < self._most and len(run) < 50:
            self[run] = ids
        return ids

    def of_text(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, _RUNS(text)))


class ByteBpe:
    """Encodes texts to packed little-endian 32-bit ids, and ids back to bytes."""

    def __init__(self, vocabulary: bytes):
        self.entries = parse_vocabulary(vocabulary)
        self._rank = {e: rank for rank, e in enumerate(self.entries)}
        self._model = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(self.entries))
        self.encode = RememberedIds(self._encode_piece).of_text

    def _encode_piece(self, piece: str) -> bytes:
        data = piece.encode()
        # An entry that equals the whole piece wins, even if merging would not reach it.
        rank = self._rank.get(data)
        ids = self._model.encode(_characters(data)) if rank is None else [rank]
        return struct.pack(f"<{len(ids)}I", *ids)

    def decode(self, ids: bytes) -> bytes:
        """The inverse mapping of the vocabulary."""
        return b"".join(map(self.entries.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@lru_cache(maxsize=2)
def codec(vocabulary: bytes) -> ByteBpe:
    """One codec per Python worker, kept between tasks."""
    return ByteBpe(vocabulary)


def encode_texts(
    docs: DataFrame, vocabulary: bytes, text: str = "text", ids: str = "token_ids", keep: list[str] | None = None
) -> DataFrame:
    """Adds the token ids of each whole text as packed little-endian unsigned
    32-bit integers. A null or empty text has no ids (an empty value, not null).
    All rows stay, with all columns or those in `keep`; an existing column named
    `ids` is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def compute(part: pa.RecordBatch) -> list[pa.Array]:
        encode = codec(shared.value).encode
        return [pa.array([encode(t or "") for t in part[text].to_pylist()], type=pa.binary())]

    return with_columns(docs, text, [T.StructField(ids, T.BinaryType())], compute, keep)


def decode_ids(tokens: DataFrame, vocabulary: bytes, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """Adds the bytes that the packed ids stand for. Null ids give no bytes."""
    shared = tokens.sparkSession.sparkContext.broadcast(vocabulary)

    def compute(part: pa.RecordBatch) -> list[pa.Array]:
        decode = codec(shared.value).decode
        return [pa.array([decode(i or b"") for i in part[ids].to_pylist()], type=pa.binary())]

    return with_columns(tokens, ids, [T.StructField(decoded, T.BinaryType())], compute)


def token_round_trip(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: its number of tokens and digests of its ids and of the bytes
    they decode to, for comparing encoders and proving that nothing is lost."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    vocabulary = read_vocabulary(file)
    tokens = encode_texts(documents(spark, folder).select("doc_id", "text"), vocabulary, keep=["doc_id"])
    return decode_ids(tokens, vocabulary).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
