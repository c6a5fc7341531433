"""Removing byte strings that stand earlier in the corpus already.

Suffixes are sorted across the cluster: each task sorts its own, sends them on as front-coded
runs by range, and the runs of a range are merged. Only suffixes that begin at an
anchor (see ``repeats``) take part; each brings along the few bytes before it, so
that all windows around the anchor are judged from the merged order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waveplan.llm.merge_runs import front_code, merge
from waveplan.llm.repeats import (
    NO_DOC_ID, ROWS_PER_BATCH, Runs, keyed, record_batch, repeated_runs, window_runs, with_repeated_anchors,
)
from waveplan.llm.storage import landed, stored

WINDOW_BYTES = 100
ANCHOR_BYTES = 32
SUFFIXES_PER_RANGE = 100_000
SUFFIXES_PER_RUN = 200_000
_PLACES = pa.schema([("key", pa.binary()), ("before", pa.binary()), ("suffix", pa.binary()), ("doc_id", pa.int64()),
                     ("place", pa.int64()), ("first", pa.int64()), ("end", pa.int64())])
_LEFT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                   ("kept", pa.binary())])
_NUMBERS = ("doc_id", "place", "low", "high", "copies")


def _byte_runs(text: bytes, size: int) -> Iterator[Runs]:
    return window_runs(np.frombuffer(text, "u1"), size, ANCHOR_BYTES)


def _places(docs: DataFrame, size: int) -> DataFrame:
    """Every place of an anchor that may lie in a repeat: the windows around it
    (``first`` to ``end``), the ``suffix`` that begins there, and the bytes ``before`` it."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, anchors, common in zip(*(column.to_pylist() for column in batch.columns)):
                data = text.encode()
                for part in _byte_runs(data, size):
                    for deal, place, first, end in repeated_runs(part, np.array(anchors), np.array(common)):
                        if not deal:  # a window under a very common anchor is a suffix of its own
                            place = first
                        before, suffix = data[first:place], data[place:end - 1 + size]
                        rows.append((xxhash.xxh3_128_digest(bytes([len(before)]) + before + suffix), before, suffix,
                                     doc_id, place, first, end))
                if len(rows) >= ROWS_PER_BATCH:
                    yield record_batch(rows, _PLACES)
                    rows = []
            yield record_batch(rows, _PLACES)

    marked = with_repeated_anchors(docs, lambda text: _byte_runs(text.encode(), size))
    return marked.select("doc_id", "text", "anchors", "common").mapInArrow(
        cut, "key binary, before binary, suffix binary, doc_id long, place long, first long, end long")


def _gathered(batches: Iterator[pd.DataFrame], rows: int) -> Iterator[pd.DataFrame]:
    """The batches joined up to at least ``rows`` rows each, but for the last."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= rows:
            yield pd.concat(held)
            held = []
    if held:
        yield pd.concat(held)


def sorted_runs(suffixes: DataFrame, bounds: list[int]) -> DataFrame:
    """The suffixes of each task as front-coded sorted runs, one for each range of their leading bytes."""
    def sort(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _gathered(batches, SUFFIXES_PER_RUN):
            rows = rows.sort_values("suffix", ignore_index=True)
            ranges = np.searchsorted(np.array(bounds, "i8"), rows["lead"].to_numpy(), "right")
            made = []
            for number, run in rows.groupby(ranges):
                shared, lengths, rest = front_code(run["suffix"].tolist())
                made.append((number, shared, lengths, rest, b"".join(run["before"]), b"".join(run["key"]),
                             run[list(_NUMBERS)].to_numpy("i8").tobytes()))
            yield pd.DataFrame(made, columns=["range", "shared", "lengths", "rest", "before", "keys", "numbers"])

    return suffixes.mapInPandas(sort, "range int, shared binary, lengths binary, rest binary, before binary, "
                                      "keys binary, numbers binary")


def seen_windows(shared: np.ndarray, before: list[bytes], numbers: np.ndarray, size: int) -> np.ndarray:
    """Which windows stand at an earlier place too, one row for each suffix in sorted order.

    Column r is the window that begins r bytes before the suffix. ``shared``: leading bytes in common with the suffix
    above. ``numbers``: a row of ``_NUMBERS`` for each suffix.
    """
    widest = size - ANCHOR_BYTES + 1
    seen = np.zeros((len(shared), widest), bool)
    close = shared >= ANCHOR_BYTES
    grouped = np.flatnonzero(close | np.append(close[1:], False))
    if not len(grouped):
        return seen
    order = grouped[np.lexsort((numbers[grouped, 1], numbers[grouped, 0]))]  # by document and place
    padded = np.frombuffer(b"".join(before[i].rjust(widest, b"\0") for i in order), "u1").reshape(-1, widest)
    behind = np.zeros(len(order), "i8")  # equal for those whose last r bytes before the suffix agree
    for r in range(widest):
        if r:
            behind = np.unique(behind * 256 + padded[:, -r], return_inverse=True)[1]
        has = (numbers[order, 2] <= r) & (r <= numbers[order, 3])
        if has.any():
            ahead = np.cumsum(shared < size - r)[order]  # equal for those whose first size - r bytes agree
            again = np.ones(int(has.sum()), bool)
            again[np.unique(ahead[has] * len(order) + behind[has], return_index=True)[1]] = False
            seen[order[has], r] = again
    return seen


def _spans(flags: np.ndarray) -> list[dict[str, int]]:
    """Runs of neighbouring windows among ``flags`` as first and end, counted from the suffix on."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags[::-1], [0]]))) - len(flags) + 1
    return [{"first": int(a), "end": int(b)} for a, b in edges.reshape(-1, 2)]


def removed_windows(docs: DataFrame, size: int = WINDOW_BYTES) -> DataFrame:
    """(``doc_id``, ``spans``): windows that also start earlier, as runs of their first bytes."""
    places = stored(_places(docs, size), "anchor-places")
    # Places with the same surroundings are judged once. All but the first of them are repeats as a whole.
    lead = F.conv(F.hex(F.substring("suffix", 1, 7)), 16, 10).cast("long")
    distinct = stored(places.groupBy("key", "before", "suffix", (F.col("place") - F.col("end") + 1).alias("low"),
                                     (F.col("place") - F.col("first")).alias("high"))
                      .agg(F.min(F.struct("doc_id", "place")).alias("at"), F.count("*").alias("copies"))
                      .select("key", "before", "suffix", lead.alias("lead"), "at.doc_id", "at.place", "low", "high",
                              "copies"), "distinct-suffixes")
    ranges = distinct.count() // SUFFIXES_PER_RANGE + 1
    cuts = [i / ranges for i in range(1, ranges)]
    bounds = sorted(set(distinct.agg(F.percentile_approx("lead", cuts)).first()[0] or [])) if cuts else []

    def merge_range(runs: pd.DataFrame) -> pd.DataFrame:
        _, origin, shared = merge(list(zip(runs["shared"], runs["lengths"], runs["rest"])))
        # The k-th string from a run is its k-th row.
        row = np.argsort(np.argsort(origin, kind="stable"), kind="stable")
        numbers = np.frombuffer(b"".join(runs["numbers"]), "i8").reshape(-1, len(_NUMBERS))
        keys, lefts, ends = b"".join(runs["keys"]), b"".join(runs["before"]), np.cumsum(numbers[:, 3])
        before = [lefts[ends[i] - numbers[i, 3]:ends[i]] for i in row]
        seen = seen_windows(shared, before, numbers[row], size)
        found = np.flatnonzero(seen.any(axis=1) | (numbers[row, 4] > 1))
        return pd.DataFrame({"key": [keys[16 * i:16 * i + 16] for i in row[found]], "doc": numbers[row[found], 0],
                             "at": numbers[row[found], 1], "seen": [_spans(seen[i]) for i in found]})

    judged = stored(sorted_runs(distinct, bounds).groupBy("range").applyInPandas(
        merge_range, "key binary, doc long, at long, seen array<struct<first: long, end: long>>"), "judged-suffixes")
    is_first = (F.col("doc_id") == F.col("doc")) & (F.col("place") == F.col("at"))
    spans = F.when(is_first, F.transform("seen", lambda s: F.struct((F.col("place") + s["first"]).alias("first"),
                                                                    (F.col("place") + s["end"]).alias("end")))
                   ).otherwise(F.array(F.struct("first", "end")))
    return (places.select("key", "doc_id", "place", "first", "end").join(judged, "key")
            .select("doc_id", spans.alias("spans")).where(F.size("spans") > 0)
            .groupBy("doc_id").agg(F.flatten(F.collect_list("spans")).alias("spans")))


def remove_repeated_bytes(docs: DataFrame, size: int = WINDOW_BYTES) -> DataFrame:
    """One row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes left.

    A byte goes if a string of ``size`` bytes around it also starts earlier: in a
    document of smaller ``doc_id``, or further up in its own. Reads ``doc_id`` and
    ``text`` as UTF-8. Null, empty and short texts stay whole; a null ``doc_id`` counts as smallest; rows of one
    ``doc_id`` should hold one text, whose first copy is then kept in each. An empty table gives no rows.
    """
    docs = keyed(docs)
    removed = stored(removed_windows(docs, size), "removed-bytes")

    def rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, spans in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                data = kept = text.as_py().encode()
                n_spans = 0
                if spans.is_valid:
                    first, end = (column.to_numpy() for column in spans.values.flatten())
                    steps = np.zeros(len(data) + 1, "i4")
                    np.add.at(steps, np.minimum(first, len(data)), 1)
                    np.subtract.at(steps, np.minimum(end - 1 + size, len(data)), 1)
                    gone = np.cumsum(steps[:-1]) > 0
                    kept = np.frombuffer(data, "u1")[~gone].tobytes()
                    n_spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                rows.append((None if doc_id == NO_DOC_ID else doc_id, len(data), len(data) - len(kept), n_spans, kept))
            yield record_batch(rows, _LEFT)

    return docs.join(removed, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        rest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeated_bytes(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document is left, with a checksum, once repeated byte strings are gone."""
    left = remove_repeated_bytes(landed(spark, base_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
