"""Removing passages of words that a document shares with an earlier one.

Stretches of text that may repeat are dealt out to shards by content. Each shard
builds a compressed index of its distinct stretches and searches it for every
window of every stretch; the range found tells the first document that holds the window.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waveplan.llm.fm_index import FMIndex
from waveplan.llm.repeats import (
    NO_DOC_ID, ROWS_PER_BATCH, Runs, keyed, record_batch, repeated_runs, window_runs, with_repeated_anchors,
)
from waveplan.llm.storage import landed, stored

WINDOW_WORDS = 13
ANCHOR_WORDS = 4
STRETCHES_PER_SHARD = 40_000
_WORD = re.compile("[^\x20\x09-\x0d]+")
_STRETCHES = pa.schema([("deal", pa.int64()), ("key", pa.binary()), ("stretch", pa.string()),
                        ("doc_id", pa.int64()), ("first", pa.int32())])
_LEFT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())])


def _word_runs(words: list[str], size: int) -> Iterator[Runs]:
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), "u8", len(words))
    return window_runs(hashes, size, ANCHOR_WORDS)


def _stretches(docs: DataFrame, size: int) -> DataFrame:
    """Stretches of words that may repeat, joined by spaces, with the number of their first word."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, anchors, common in zip(*(column.to_pylist() for column in batch.columns)):
                words = _WORD.findall(text)
                for part in _word_runs(words, size):
                    for deal, _, first, end in repeated_runs(part, np.array(anchors), np.array(common)):
                        stretch = " ".join(words[first:end + size - 1])
                        key = xxhash.xxh3_128_digest(stretch)
                        rows.append((deal or int.from_bytes(key[:8], "big", signed=True), key, stretch, doc_id, first))
                if len(rows) >= ROWS_PER_BATCH:
                    yield record_batch(rows, _STRETCHES)
                    rows = []
            yield record_batch(rows, _STRETCHES)

    marked = with_repeated_anchors(docs, lambda text: _word_runs(_WORD.findall(text), size))
    return marked.select("doc_id", "text", "anchors", "common").mapInArrow(
        cut, "deal long, key binary, stretch string, doc_id long, first int")


def first_holders(stretches: list[str], documents: np.ndarray, size: int) -> list[np.ndarray]:
    """For each window of each stretch, the smallest of ``documents`` among all stretches that hold it."""
    words = [s.split(" ") for s in stretches]
    lengths = np.fromiter(map(len, words), "i8", len(words))
    symbols = pd.factorize(np.array(list(chain.from_iterable(words)), object))[0] + 1
    # A zero ends each stretch. No window that is searched for holds one.
    ends = np.cumsum(lengths)
    text = np.insert(symbols, ends, 0)
    starts = ends - lengths + np.arange(len(words))
    index = FMIndex(text, 1 << (size - 1).bit_length())
    counts = lengths - size + 1
    windows = np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    low, high = index.search(text[windows[:, None] + np.arange(size)])
    holders = np.append(np.repeat(documents, lengths + 1)[index.places], 0)
    ranges, which = np.unique(low, return_inverse=True)  # equally long windows share a range or no part of it
    ends_of = np.zeros(len(ranges), "i8")
    ends_of[which] = high
    least = np.minimum.reduceat(holders, np.stack([ranges, ends_of], axis=1).ravel())[::2]
    return np.split(least[which], np.cumsum(counts)[:-1])


def removed_windows(docs: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """(``doc_id``, ``windows``): numbers of the first words of windows that a document of smaller ``doc_id`` holds too."""
    stretches = stored(_stretches(docs, size), "stretches")
    distinct = stored(stretches.groupBy("deal", "key", "stretch").agg(
        F.min("doc_id").alias("least"), F.max("doc_id").alias("greatest")), "distinct-stretches")
    shards = max(1, distinct.count() // STRETCHES_PER_SHARD)

    def search(shard: pd.DataFrame) -> pd.DataFrame:
        # A stretch with an anchor of its own shares no window with any other stretch.
        alone = ~shard["deal"].duplicated(keep=False)
        copied = shard[alone & (shard["least"] < shard["greatest"])]
        whole = [np.full(s.count(" ") + 2 - size, least) for s, least in zip(copied["stretch"], copied["least"])]
        rest = shard[~alone]
        found = first_holders(rest["stretch"].tolist(), rest["least"].to_numpy(), size) if len(rest) else []
        shared = [bool((f < g).any()) for f, g in zip(found, rest["greatest"])]
        return pd.DataFrame({"key": [*copied["key"], *rest["key"][shared]],
                             "holders": [*whole, *(f for f, s in zip(found, shared) if s)]})

    holders = stored(distinct.withColumn("shard", F.pmod(F.xxhash64("deal"), F.lit(shards))).groupBy("shard")
                     .applyInPandas(search, "key binary, holders array<long>"), "holders")
    windows = F.filter(F.transform("holders", lambda h, i: F.when(h < F.col("doc_id"), F.col("first") + i)),
                       lambda w: w.isNotNull())
    return (stretches.select("key", "doc_id", "first").join(holders, "key")
            .select("doc_id", windows.alias("windows")).where(F.size("windows") > 0)
            .groupBy("doc_id").agg(F.flatten(F.collect_list("windows")).alias("windows")))


def remove_shared_passages(docs: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """One row per input row: ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the words left joined by spaces.

    A word goes if a window of ``size`` words around it starts in a document of
    smaller ``doc_id`` too. Reads ``doc_id`` and ``text``. Null, empty and short texts stay
    whole; a null ``doc_id`` counts as smallest; rows of one ``doc_id`` should hold one
    text and then lose the same words, none on each other's account. An empty table gives no rows.
    """
    docs = keyed(docs)
    removed = stored(removed_windows(docs, size), "removed-windows")

    def rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, windows in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                words = kept = _WORD.findall(text.as_py())
                if windows.is_valid:
                    gone = covered(windows.values.to_numpy(), size, len(words))
                    kept = list(compress(words, (~gone).tolist()))
                rows.append((None if doc_id == NO_DOC_ID else doc_id, len(words), len(words) - len(kept), " ".join(kept)))
            yield record_batch(rows, _LEFT)

    return docs.join(removed, "doc_id", "left").select("doc_id", "text", "windows").mapInArrow(
        rest, "doc_id long, n_words long, n_removed long, kept string")


def covered(starts: np.ndarray, size: int, length: int) -> np.ndarray:
    """Which of ``length`` units lie in a window of ``size`` that begins at one of ``starts``."""
    steps = np.zeros(length + 1, "i8")
    starts = np.unique(starts[starts < length])
    steps[starts] += 1
    np.subtract.at(steps, np.minimum(starts + size, length), 1)
    return np.cumsum(steps[:-1]) > 0


def documents_without_shared_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document is left, with a checksum, once passages seen earlier are gone."""
    left = remove_shared_passages(landed(spark, base_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
