"""Packing documents into training sequences of power-of-two lengths.

A document's ids are cut into pieces whose lengths are the powers of two that
add up to its length, longest first. Each piece is a sequence of its own, so no
sequence crosses documents and none needs padding; batches are drawn from
sequences of one length, which form a bucket.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waveplan.llm.storage import landed
from waveplan.llm.token_ids import text_encoder, tokenizer_path

MAX_TOKENS = 1024
END_OF_TEXT = 0

SEQUENCES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
_ARROW = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
                    ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary())])
_ROWS_PER_BATCH = 4096


def binary_lengths(n: int, longest: int = MAX_TOKENS) -> list[int]:
    """Powers of two up to ``longest`` (itself one) that add up to ``n``, longest first."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def pack_sequences(docs: DataFrame, tokenizer: str | None = None, end_id: int = END_OF_TEXT,
                   max_tokens: int = MAX_TOKENS) -> DataFrame:
    """One row per sequence, its ids as little-endian unsigned 32-bit integers.

    Reads ``doc_id`` and ``text``; other columns are ignored. Every document
    ends with ``end_id``, so a null or empty text gives one sequence of length
    1; rows with a repeated or null ``doc_id`` are packed like any other. No
    input rows, no output rows. ``sequence_id`` is unique and sorts by length first: the
    bucket, then the task, then the task's running number in that bucket.
    """
    if max_tokens < 1 or max_tokens & (max_tokens - 1):
        raise ValueError("max_tokens must be a power of two")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_path(tokenizer))
        end = np.array([end_id], "<u4").tobytes()
        task = TaskContext.get().partitionId()
        made: Counter[int] = Counter()
        rows: list[tuple] = []
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py()) + end
                start, total = 0, len(ids) // 4
                for length in binary_lengths(total, max_tokens):
                    bucket = length.bit_length() - 1
                    rows.append((doc_id, start, length, total, bucket << 56 | task << 32 | made[bucket], 0,
                                 ids[4 * start:4 * (start + length)]))
                    made[bucket] += 1
                    start += length
                    if len(rows) == _ROWS_PER_BATCH:
                        yield _record_batch(rows)
                        rows = []
        if rows:
            yield _record_batch(rows)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, SEQUENCES)


def _record_batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _ARROW)], schema=_ARROW)


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write the sequences to a new folder, one subfolder for each length."""
    sequences.write.partitionBy("length").parquet(path)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every part of every document went, with a checksum of its ids."""
    packed = pack_sequences(landed(spark, base_dir, "documents"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")
