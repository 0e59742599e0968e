"""Token ids of all documents as one stream, in patched frame-of-reference blocks.

Documents are range-partitioned by key, encoded in key order and written as a table of
*segments*, one after another in the stream. A segment's ``ids`` hold its packed token ids in
blocks of ``BLOCK``: each block subtracts its minimum and packs what is left at the width that
``FITTING`` percent of its ids need. The few that need more bits keep their low bits in place and
go whole to an exception list. An index of block starts lets a reader unpack any block alone.
Segments are rows of a Parquet table, since that is what all executors can write to a shared
store; ``segment_tokens`` reads one back.

Layout of ``ids``, little-endian: number of ids (u32), number of blocks b (u32), b block starts
in bytes (u32) and the end, b minima (u32), b widths (u8), number of exceptions (u32), their places
and their ids (u32 each), then the packed blocks.

A null or empty text has only the end id. Rows that share a key are ordered by text and stay
separate documents; rows without a key come first. An empty table gives no segments.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..workspace import run_dir
from .words import slices

BLOCK = 1024
#: Percent of a block's ids that its width must hold.
FITTING = 97
#: Id put after each document.
END = 2
#: Widths that need no bit work.
_WHOLE = {8: "<u1", 16: "<u2", 32: "<u4"}


def pack(ids: np.ndarray) -> bytes:
    """Token ids as patched frame-of-reference blocks."""
    n, blocks = len(ids), -(-len(ids) // BLOCK)
    padded = np.full(blocks * BLOCK, ids[-1] if n else 0, np.uint32)
    padded[:n] = ids
    rows = padded.reshape(blocks, BLOCK)
    low = rows.min(1) if blocks else np.zeros(0, np.uint32)
    rest = rows - low[:, None]
    need = np.partition(rest, BLOCK * FITTING // 100, 1)[:, BLOCK * FITTING // 100] if blocks else low
    width = np.ceil(np.log2(need.astype(np.float64) + 1)).astype(np.uint8)
    odd = np.flatnonzero((rest.astype(np.uint64) >> width[:, None].astype(np.uint64)).ravel() > 0)
    starts = np.concatenate([[0], np.cumsum(width.astype(np.int64) * (BLOCK // 8))])
    body = np.zeros(int(starts[-1]), np.uint8)
    for w in np.unique(width[width > 0]).tolist():
        of = np.flatnonzero(width == w)
        if w in _WHOLE:
            packed = rest[of].astype(_WHOLE[w]).view(np.uint8)
        else:
            bits = np.unpackbits(rest[of].astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, count=w, bitorder="little")
            packed = np.packbits(bits.reshape(len(of), -1), axis=1, bitorder="little")
        body[starts[of][:, None] + np.arange(w * BLOCK // 8)] = packed
    head = struct.pack("<II", n, blocks) + starts.astype("<u4").tobytes() + low.astype("<u4").tobytes() + width.tobytes()
    return head + struct.pack("<I", len(odd)) + odd.astype("<u4").tobytes() + padded[odd].astype("<u4").tobytes() + body.tobytes()


def unpack(data: bytes) -> np.ndarray:
    """The token ids that ``pack`` was given."""
    n, blocks = struct.unpack_from("<II", data)
    at = 8
    starts = np.frombuffer(data, "<u4", blocks + 1, at).astype(np.int64)
    at += 4 * (blocks + 1)
    low = np.frombuffer(data, "<u4", blocks, at)
    at += 4 * blocks
    width = np.frombuffer(data, np.uint8, blocks, at)
    at += blocks
    (odd,) = struct.unpack_from("<I", data, at)
    places, values = np.frombuffer(data, "<u4", 2 * odd, at + 4).reshape(2, odd)
    body = np.frombuffer(data, np.uint8, offset=at + 4 + 8 * odd)
    rows = np.repeat(low[:, None], BLOCK, 1)
    for w in np.unique(width[width > 0]).tolist():
        of = np.flatnonzero(width == w)
        packed = body[starts[of][:, None] + np.arange(w * BLOCK // 8)]
        if w in _WHOLE:
            rows[of] += packed.view(_WHOLE[w])
        else:
            wide = np.zeros((len(of) * BLOCK, 32), np.uint8)
            wide[:, :w] = np.unpackbits(packed, axis=1, bitorder="little").reshape(-1, w)
            rows[of] += np.packbits(wide, axis=1, bitorder="little").view("<u4").reshape(len(of), BLOCK)
    out = rows.reshape(-1)
    out[places] = values
    return out[:n]


@lru_cache(maxsize=1)
def _tokenizer(tokenizer_json: str):
    """One tokenizer for all tasks that a worker process runs."""
    from tokenizers import Tokenizer

    return Tokenizer.from_str(tokenizer_json)


def encode(tokenizer, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """All ids with an end id after each text, and the number of ids of each text."""
    found = tokenizer.encode_batch_fast([text or "" for text in texts], add_special_tokens=False)
    ids = [np.array([*one.ids, END], np.uint32) for one in found]
    return np.concatenate(ids), np.array([len(i) for i in ids], np.int64)


def write_tokens(docs: DataFrame, folder: str, tokenizer_file: str, key: str = "doc_id") -> None:
    """Encodes whole texts in key order and writes the segments to ``folder``."""
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = docs.sparkSession.sparkContext.broadcast(f.read())

    def segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        tokenizer, part = _tokenizer(tokenizer_json.value), TaskContext.get().partitionId()
        before = 0
        for rows in slices(batches):
            ids, lengths = encode(tokenizer, rows.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([part], pa.int32()), pa.array([before], pa.int64()), pa.array([len(ids)], pa.int64()),
                    pa.array([rows.column("key").to_pylist()], pa.list_(rows.column("key").type)),
                    pa.array([lengths], pa.list_(pa.int64())), pa.array([pack(ids)], pa.binary()),
                ],
                ["part", "before", "n_ids", "keys", "lengths", "ids"],
            )
            before += len(ids)

    ordered = docs.select(F.col(key).alias("key"), "text").repartitionByRange("key", F.xxhash64("text")).sortWithinPartitions("key", "text")
    kind = docs.schema[key].dataType.simpleString()
    ordered.mapInArrow(
        segments, f"part int, before bigint, n_ids bigint, keys array<{kind}>, lengths array<bigint>, ids binary"
    ).write.parquet(folder)


def segment_tokens(segment: bytes, lengths: list[int]) -> list[np.ndarray]:
    """The ids of each document of a segment."""
    return np.split(unpack(segment), np.cumsum(lengths)[:-1])


def _checked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1)
            lengths = row.column("lengths")[0].as_py()
            crc = [zlib.crc32(ids.astype("<u4").tobytes()) for ids in segment_tokens(row.column("ids")[0].as_py(), lengths)]
            first = row.column("start")[0].as_py()
            starts = first + np.cumsum([0, *lengths[:-1]])
            yield pa.RecordBatch.from_arrays(
                [row.column("keys").flatten(), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(crc, pa.int64())],
                ["key", "start", "n_tokens", "ids_crc32"],
            )


def read_index(spark: SparkSession, folder: str, key: str = "doc_id") -> DataFrame:
    """Per document of a written stream: its key, the ids before it, its number of ids and their CRC-32."""
    segments = spark.read.parquet(folder)
    # A segment knows the ids before it in its part, so only parts, as few as the writing tasks, are summed and sent around.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = segments.groupBy("part").agg(F.sum("n_ids").alias("n")).select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_start"))
    placed = segments.join(F.broadcast(parts), "part").select("keys", "lengths", "ids", (F.col("part_start") + F.col("before")).alias("start"))
    kind = segments.schema["keys"].dataType.elementType.simpleString()
    return placed.mapInArrow(_checked, f"key {kind}, start bigint, n_tokens bigint, ids_crc32 bigint").withColumnRenamed("key", key)


def token_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in the token stream, read back from the written segments."""
    folder = run_dir(spark, "tokens")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    write_tokens(docs, folder, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_index(spark, folder)
