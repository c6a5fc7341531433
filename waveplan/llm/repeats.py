"""Finding the places of long texts that may repeat elsewhere, without comparing all of them.

Every window of ``size`` neighbouring units (words or bytes) is filed under one
of the short runs of units in it, its anchor: the one with the smallest hash. Equal windows have
equal anchors, and neighbouring windows mostly share theirs. Windows whose anchor stands
nowhere else are unique, and need no further look.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waveplan.llm.storage import stored

NO_DOC_ID = -(1 << 63)  # stands for a null doc_id, which so comes first

# From so many places on, an anchor's windows are dealt out by their own content, so
# that the surroundings of a passage in very many documents do not meet in one task.
COMMON_PLACES = 10_000

ROWS_PER_BATCH = 20_000

_BLOCK = 1 << 18


class Runs(NamedTuple):
    """Runs of neighbouring windows with one anchor: its hash and place, first window, and end."""

    anchor: np.ndarray
    place: np.ndarray
    first: np.ndarray
    end: np.ndarray


def window_runs(units: np.ndarray, size: int, anchor_units: int) -> Iterator[Runs]:
    """The runs of a text given as an array of numbers, in parts of bounded length.

    ``anchor_units``, a power of two, is the length of an anchor.
    """
    for begin in range(0, len(units) - size + 1, _BLOCK):
        hashes = units[begin:begin + _BLOCK + size - 1].astype("u8")
        length = 1
        while length < anchor_units:
            hashes = hashes[:-length] * np.uint64(0x9E3779B97F4A7C15) + hashes[length:]
            hashes ^= hashes >> np.uint64(29)
            hashes *= np.uint64(0xBF58476D1CE4E5B9)
            hashes ^= hashes >> np.uint64(32)
            length *= 2
        spans = np.lib.stride_tricks.sliding_window_view(hashes, size - anchor_units + 1)
        places = spans.argmin(axis=1) + np.arange(len(spans))
        first = np.concatenate([[0], np.flatnonzero(places[1:] != places[:-1]) + 1])
        yield Runs(hashes[places[first]].view("i8"), places[first] + begin, first + begin,
                   np.append(first[1:], len(places)) + begin)


def record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def keyed(docs: DataFrame) -> DataFrame:
    """``doc_id`` (a null one replaced) and ``text`` (null: empty) alone."""
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_DOC_ID)).alias("doc_id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))


def with_repeated_anchors(docs: DataFrame, runs: Callable[[str], Iterator[Runs]]) -> DataFrame:
    """The documents (``doc_id``, ``text``) that hold anchors found in more than one place, with
    these as ``anchors`` and those of them that are very common as ``common``."""
    def list_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchors = [[part.anchor for part in runs(text.as_py())] for text in batch.column(1)]
            counts = [sum(map(len, of_document)) for of_document in anchors]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([np.empty(0, "i8"), *chain.from_iterable(anchors)])),
                 pa.array(np.repeat(batch.column(0).to_numpy(), counts))], names=["anchor", "doc_id"])

    places = stored(docs.mapInArrow(list_anchors, "anchor long, doc_id long"), "anchors")
    repeated = stored(places.groupBy("anchor").agg(F.count("*").alias("places")).where("places > 1")
                      .select("anchor", (F.col("places") > COMMON_PLACES).alias("common")), "repeated-anchors")
    by_document = stored(places.join(repeated, "anchor").groupBy("doc_id").agg(
        F.collect_set("anchor").alias("anchors"),
        F.collect_set(F.when(F.col("common"), F.col("anchor"))).alias("common")), "anchors-by-document")
    return docs.join(by_document, "doc_id")


def repeated_runs(part: Runs, anchors: np.ndarray, common: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """(deal, place, first, end) of the runs under one of ``anchors``; those under
    one of ``common`` are cut into single windows, and have ``deal`` 0 for the
    caller to replace by a hash of the window."""
    for i in np.flatnonzero(np.isin(part.anchor, anchors)):
        anchor, place, first, end = (int(column[i]) for column in part)
        if len(common) and anchor in common:
            yield from ((0, place, w, w + 1) for w in range(first, end))
        else:
            yield anchor, place, first, end
