"""Byte-level BPE encoding and decoding with a SentencePiece model made from the rank file.

No tokenizer is trained or converted by trial: the model is serialised straight
from the vocabulary. Every byte becomes one letter, every vocabulary entry a
piece with the negative rank as its score, and normalisation is the identity, so
merging by best score is merging by lowest rank.
"""

from __future__ import annotations

import base64
import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, IntegerType, StructField, StructType

from tallyframe.llm.text_arrays import stretch_hashes, text_runs
from tallyframe.llm.token_ids import RememberedIds
from tallyframe.sources.tables import read_table

#: The published split pattern of the rank files; every match is encoded by itself.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: UTF-8 of the characters beyond ASCII that have the Unicode property White_Space.
_WIDE_SPACE = re.compile(b"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")

RUN_BYTES = 1 << 21

_LETTER_OF_BYTE = {byte: chr(256 + byte) for byte in range(256)}


def _varint(value: int) -> bytes:
    value &= (1 << 64) - 1
    out = bytearray()
    while value > 127:
        out.append(value & 127 | 128)
        value >>= 7
    return bytes([*out, value])


def _field(number: int, value: int | float | bytes) -> bytes:
    """One protocol-buffer field: integer, 32-bit float or bytes."""
    if isinstance(value, bytes):
        return _varint(number << 3 | 2) + _varint(len(value)) + value
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    return _varint(number << 3) + _varint(value)


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


def model_bytes(tokens: list[bytes]) -> bytes:
    """A SentencePiece BPE model whose piece ids are the positions in ``tokens``."""
    pieces = [_field(1, _field(1, token.decode("latin-1").translate(_LETTER_OF_BYTE).encode()) + _field(2, float(-rank)))
              for rank, token in enumerate(tokens)]
    pieces.append(_field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2)))
    trainer = (_field(3, 2) + _field(4, len(pieces)) + _field(40, len(tokens))
               + _field(41, -1) + _field(42, -1) + _field(43, -1))
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(pieces) + _field(2, trainer) + _field(3, normalizer)


class ByteCodec(RememberedIds):
    """Encodes texts to ids and decodes ids to bytes for one rank file.

    The split pattern never joins characters across the end of a word, so white
    space and the word after it are encoded once and remembered.
    """

    def __init__(self, path: str):
        super().__init__()
        self.ranks = read_ranks(path)
        tokens = sorted(self.ranks, key=self.ranks.__getitem__)
        self.id_of_piece = [self.ranks[token] for token in tokens]
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model_bytes(tokens))
        self.split = regex.compile(SPLIT_PATTERN)
        self.token_bytes = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self.token_lengths = np.full(max(self.id_of_piece) + 1, -1, dtype=np.int64)
        self.token_lengths[self.id_of_piece] = [len(token) for token in tokens]
        self.token_starts = np.zeros(len(self.token_lengths), dtype=np.int64)
        self.token_starts[self.id_of_piece] = np.cumsum([0, *map(len, tokens[:-1])])

    def encode_new(self, stretches: list[str]) -> list[list[int]]:
        """Encode every match of the split pattern by itself."""
        matches = [[m.encode() for m in self.split.findall(stretch)] for stretch in stretches]
        # A match that is a vocabulary entry is that entry; the others are merged.
        unmerged = list({m for found in matches for m in found if m not in self.ranks})
        pieces = self.model.encode([m.decode("latin-1").translate(_LETTER_OF_BYTE) for m in unmerged], num_threads=1) if unmerged else []
        merged = {m: [self.id_of_piece[p] for p in ids] for m, ids in zip(unmerged, pieces, strict=True)}
        return [[i for m in found for i in ((self.ranks[m],) if m in self.ranks else merged[m])] for found in matches]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text starts (one more entry than texts)."""
        parts, counts = [np.zeros(0, dtype="<u4")], [np.zeros(1, dtype=np.int64)]
        for run in text_runs(texts, RUN_BYTES):
            data = run.data.tobytes()
            if _WIDE_SPACE.search(data):
                # White space that the word finder does not know: these texts are encoded whole.
                starts, ends = run.offsets[:-1], run.offsets[1:]
                coded = self.encode_new([data[a:b].decode() for a, b in zip(starts.tolist(), ends.tolist(), strict=True)])
                parts.append(np.array([i for ids in coded for i in ids], dtype="<u4"))
                counts.append(np.array([len(ids) for ids in coded], dtype=np.int64))
                continue
            # Stretches end with each word, and with each text that ends in white space.
            ends = np.union1d(run.words().ends, run.offsets[1:][run.offsets[1:] > 0])
            starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)[: len(ends)]
            ids, before = self.ids_of(data, starts, ends, stretch_hashes(run.data, starts, ends))
            parts.append(ids)
            counts.append(np.diff(before[np.searchsorted(starts, run.offsets)]))
        return np.concatenate(parts), np.cumsum(np.concatenate(counts))

    def decode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bytes of all ids in a row, and how many come before each id (and after the last)."""
        lengths = self.token_lengths[ids]
        if len(lengths) and lengths.min() < 0:
            raise ValueError("an id is not in the vocabulary")
        ends = np.cumsum(lengths)
        at = np.repeat(self.token_starts[ids] - (ends - lengths), lengths)
        at += np.arange(len(at))
        return self.token_bytes[at].tobytes(), np.concatenate([[0], ends]).astype(np.int64)


@lru_cache(maxsize=1)
def _codec(path: str) -> ByteCodec:
    return ByteCodec(path)


def _local(path: str) -> str:
    """The rank file on this machine: the given path, or the copy Spark distributed."""
    return path if os.path.exists(path) else SparkFiles.get(os.path.basename(path))


def _with_field(df: DataFrame, name: str, kind: DataType) -> StructType:
    return StructType([*df.schema.fields, StructField(name, kind)])


def encode_texts(documents: DataFrame, rank_file: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the array column ``ids`` with the byte-level BPE ids of column ``text``.

    ``rank_file`` must exist on every machine, or have been given to
    ``SparkContext.addFile``. A null or empty text has an empty array. Other
    columns pass through; an existing column named like the result is replaced.
    Whole texts are encoded, with no special tokens, equal to merging by rank
    within every match of :data:`SPLIT_PATTERN`.
    """
    kept = documents.drop(ids).withColumn(text, F.coalesce(F.col(text).cast("string"), F.lit("")))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(_local(rank_file))
        for batch in batches:
            values, starts = codec.encode(batch.column(text))
            column = pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(values.view(np.int32)))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, ids])

    return kept.mapInArrow(encode, _with_field(kept, ids, ArrayType(IntegerType())))


def decode_ids(encoded: DataFrame, rank_file: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the binary column ``decoded`` with the bytes that column ``ids`` stands for.

    Null or empty ids give no bytes; an id outside the vocabulary is an error.
    """
    kept = encoded.drop(decoded)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(_local(rank_file))
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                lists = part.column(ids)
                counts = np.array([len(x) if x.is_valid else 0 for x in lists], dtype=np.int64)
                data, before = codec.decode(lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64))
                cuts = before[np.concatenate([[0], np.cumsum(counts)])].tolist()
                rows = [data[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(rows, pa.binary())], [*part.schema.names, decoded])

    return kept.mapInArrow(decode, _with_field(kept, decoded, BinaryType()))


def ids_digest(ids: str) -> Column:
    """SHA-256 of the decimal ids joined by commas."""
    return F.sha2(F.array_join(F.col(ids).cast("array<string>"), ",").cast("binary"), 256)


def encoded_documents(spark: SparkSession, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document.

    ``rank_file`` defaults to the many-language vocabulary in TOKENIZER_DIR.
    """
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    coded = decode_ids(encode_texts(documents, rank_file).drop("text"), rank_file)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), ids_digest("ids").alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
