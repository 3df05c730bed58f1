"""Store a tokenized corpus as flat binary files of token ids with Elias-Fano document boundaries.

A corpus is a directory with `index.json` and, under `shards/`, files with this little-endian layout:

    header       48 bytes, see `_Header`
    token ids    concatenated across documents, 2 bytes each if all fit, otherwise 4
    boundaries   Elias-Fano: the start offset of each document, and the end offset of the last
    document ids Elias-Fano: deltas from the first id; documents with a null id come first and have no entry
    a line feed

Each write task produces one part, a sequence of shards in document id order. The index records each part's
token offset in the corpus. It is written last, so a directory without it is incomplete.
"""

from __future__ import annotations

import json
import posixpath
import struct
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring, xxhash64

from pawledger.llm.arrays import (
    TOKENIZED_SLICE_BYTES,
    binary_array,
    flatten_binary,
    lengths_to_offsets,
    slice_batches,
)
from pawledger.llm.columns import sanitize_text
from pawledger.llm.elias_fano import EliasFano, encode
from pawledger.llm.tokenizing import ID_TYPE, TextEncoder, broadcast_tokenizer
from pawledger.storage.files import Folder

SHARD_TOKENS = 4_000_000

_MAGIC = b"PAWTOKS1"
_HEADER_FORMAT = "<8sIIIIQQq"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_INDEX_FILENAME = "index.json"
_DOCUMENT_BATCH_SIZE = 1_024


class _Header(NamedTuple):
    magic: bytes
    id_bytes: int
    documents: int
    boundary_bytes: int
    part: int
    start_in_part: int
    tokens: int
    first_doc_id: int


class _TokenizedBatch(NamedTuple):
    doc_ids: np.ndarray
    lengths: np.ndarray
    ids: np.ndarray


class Shard:
    """Zero-copy reader for one shard file, backed by bytes or a memory map."""

    def __init__(self, content: bytes | memoryview):
        content = memoryview(content)
        self.header = header = _read_header(content)
        self.ids = np.frombuffer(
            content, f"<u{header.id_bytes}", header.tokens, _HEADER_BYTES
        )
        footer = content[_HEADER_BYTES + self.ids.nbytes :]
        self.boundaries = EliasFano(footer[: header.boundary_bytes])
        self._id_steps = EliasFano(footer[header.boundary_bytes :])
        self._nameless = header.documents - len(self._id_steps)

    def __len__(self) -> int:
        return self.header.documents

    def __getitem__(self, number: int) -> np.ndarray:
        """Return the token ids of the document at index `number` in the shard."""
        start, end = self.boundaries.select(number, number + 2)
        return self.ids[start:end]

    def find(self, doc_id: int) -> np.ndarray | None:
        """Return the token ids of the first document with `doc_id`, or None if it is not in the shard."""
        delta = doc_id - self.header.first_doc_id
        index = bisect_left(self._id_steps, delta)
        return (
            self[self._nameless + index]
            if index < len(self._id_steps) and self._id_steps[index] == delta
            else None
        )

    def doc_ids(self) -> pa.Array:
        """Return all document ids in storage order."""
        non_null_ids = (
            self._id_steps.select(0, len(self._id_steps)).view(np.int64)
            + self.header.first_doc_id
        )
        return pa.concat_arrays(
            [pa.nulls(self._nameless, pa.int64()), pa.array(non_null_ids)]
        )


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    *,
    shard_tokens: int = SHARD_TOKENS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Tokenize all documents, append `end_id` to each, and write them to a new directory in ascending id order.

    A null or empty text is stored as just `end_id`. Null ids sort first, and ties between duplicate
    ids are broken by a hash of the text. Documents are never split, so a shard can exceed
    `shard_tokens`. Empty input produces an index with no shards. An existing corpus is not overwritten.
    """
    spark = docs.sparkSession
    texts = docs.select(
        col(id_column).cast("long").alias("id"), col(text_column).alias("text")
    )
    sorted_texts = texts.withColumn("tie", xxhash64("text")).orderBy("id", "tie")
    tokenizer_bc = broadcast_tokenizer(spark, tokenizer_path)
    slice_bytes = min(TOKENIZED_SLICE_BYTES, shard_tokens)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _serialize_shards(
            _tokenize_batches(
                slice_batches(batches, slice_bytes), tokenizer_bc, end_id
            ),
            shard_tokens,
        )

    shards = sorted_texts.select("id", sanitize_text("text").alias("text")).mapInArrow(
        encode_partition, "content binary"
    )
    # The text sink writes bytes unchanged, supports any file system and commits each task exactly once.
    writer = shards.select(col("content").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(_shard_folder(path), compression="none")

    def read_shard_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            headers = [
                _read_header(header)._asdict() for header in batch["header"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(headers).select(["part", "tokens"])

    headers = _read_shard_files(spark, path).select(
        substring("content", 1, _HEADER_BYTES).alias("header")
    )
    part_sizes = dict(
        sorted(
            headers.mapInArrow(read_shard_sizes, "part long, tokens long")
            .groupBy("part")
            .sum("tokens")
            .collect()
        )
    )
    part_starts = dict(zip(part_sizes, accumulate(part_sizes.values(), initial=0)))
    Folder(spark, path).add_text(
        _INDEX_FILENAME,
        json.dumps({"tokens": sum(part_sizes.values()), "part_starts": part_starts}),
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a corpus without a shuffle, returning `doc_id`, `start` (global token offset), `n_tokens` and `ids`."""
    part_starts_bc = spark.sparkContext.broadcast(
        json.loads(Folder(spark, path).read_text(_INDEX_FILENAME))["part_starts"]
    )

    def decode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                shard = Shard(content.as_buffer())
                yield from _iter_document_batches(
                    shard,
                    part_starts_bc.value[str(shard.header.part)]
                    + shard.header.start_in_part,
                )

    return _read_shard_files(spark, path).mapInArrow(
        decode_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def _shard_folder(path: str) -> str:
    return posixpath.join(path, "shards")


def _read_shard_files(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .load(_shard_folder(path))
        .filter("length > 0")
        .select("content")
    )


def _read_header(content: bytes | memoryview) -> _Header:
    if bytes(content[: len(_MAGIC)]) != _MAGIC:
        raise ValueError("this is not a token file")
    return _Header(*struct.unpack_from(_HEADER_FORMAT, content))


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], tokenizer_bc: Broadcast[str], end_id: int
) -> Iterator[_TokenizedBatch]:
    encoder = None
    for batch in batches:
        encoder = encoder or TextEncoder(tokenizer_bc.value)
        ids, lengths = flatten_binary(encoder.encode(batch["text"]), ID_TYPE)
        ids = np.insert(ids, np.cumsum(lengths), end_id)
        downcast_ids = ids.astype("<u2") if ids.max() < 2**16 else ids
        yield _TokenizedBatch(
            batch["id"].drop_null().to_numpy(), lengths + 1, downcast_ids
        )


def _serialize_shards(
    batches: Iterator[_TokenizedBatch], shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    offset = 0
    for doc_ids, lengths, ids in _group_into_shards(batches, shard_tokens):
        first_id = int(doc_ids[0]) if len(doc_ids) else 0
        boundaries = encode(lengths_to_offsets(lengths))
        id_deltas = encode((doc_ids - first_id).view(np.uint64))
        header = _Header(
            _MAGIC,
            ids.itemsize,
            len(lengths),
            len(boundaries),
            partition_id,
            offset,
            len(ids),
            first_id,
        )
        content = b"".join(
            [struct.pack(_HEADER_FORMAT, *header), ids.data, boundaries, id_deltas]
        )
        yield pa.record_batch(
            {"content": binary_array(np.frombuffer(content, np.uint8), [len(content)])}
        )
        offset += len(ids)


def _group_into_shards(
    batches: Iterator[_TokenizedBatch], shard_tokens: int
) -> Iterator[_TokenizedBatch]:
    for first_batch in batches:
        shard_batches = [first_batch]
        num_tokens = len(first_batch.ids)
        while num_tokens < shard_tokens and (next_batch := next(batches, None)):
            shard_batches.append(next_batch)
            num_tokens += len(next_batch.ids)
        yield _TokenizedBatch(*map(np.concatenate, zip(*shard_batches)))


def _iter_document_batches(shard: Shard, shard_start: int) -> Iterator[pa.RecordBatch]:
    doc_ids = shard.doc_ids()
    for batch_start in range(0, len(shard), _DOCUMENT_BATCH_SIZE):
        batch_end = min(batch_start + _DOCUMENT_BATCH_SIZE, len(shard))
        offsets = shard.boundaries.select(batch_start, batch_end + 1).astype(np.int64)
        lengths = np.diff(offsets)
        ids = binary_array(shard.ids[offsets[0] : offsets[-1]].astype(ID_TYPE), lengths)
        starts = shard_start + offsets[:-1]
        yield pa.record_batch(
            {
                "doc_id": doc_ids[batch_start:batch_end],
                "start": starts,
                "n_tokens": lengths,
                "ids": ids,
            }
        )
