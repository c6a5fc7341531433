"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints are compared exactly, by exclusive-or and bit counts over numpy
tiles. Two fingerprints within the radius agree in at least one of radius + 1
bands of bits, and the bits outside that band have an agreeing part again, so
each fingerprint is only compared with those that share such a pair of parts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waveplan.llm.storage import landed, stored
from waveplan.operators.graph import component_roots

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42

_WORD = re.compile("[^\x20\x09-\x0d]+")
_LOWER = {c: c + 32 for c in range(65, 91)}
_BLOCK = 1 << 16
_TILE = 1024
_TILE_GROUP_ROWS = 200_000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash over the hashes of a text's word shingles, repeats included.

    A bit is set where it is set in over half of the hashes. A text of fewer
    words is one shingle; one without words has fingerprint zero.
    """
    words = _WORD.findall((text or "").translate(_LOWER))
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    votes = np.zeros(64, "i8")
    for begin in range(0, count, _BLOCK):
        end = min(count, begin + _BLOCK)
        part = words[begin:end + shingle_words - 1]
        shingles = map(" ".join, zip(*(part[k:] for k in range(shingle_words)))) if len(words) > shingle_words \
            else [" ".join(words)]
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), "<u8", end - begin)
        votes += np.unpackbits(hashes.view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype="i8")
    return int(np.packbits(2 * votes > count, bitorder="little").view("<u8")[0])


def _cuts(bits: list[int], parts: int) -> list[list[int]]:
    return [list(map(int, p)) for p in np.array_split(bits, parts)]


def _masks(max_bits: int) -> list[int]:
    """Bit masks such that any two fingerprints within ``max_bits`` agree under at least one."""
    masks = []
    for band in _cuts(list(range(64)), max_bits + 1):
        rest = [b for b in range(64) if b not in band]
        masks += [sum(1 << b for b in band + part) for part in _cuts(rest, max_bits + 1)]
    return masks


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def tile_links(fingerprints: np.ndarray, max_bits: int) -> np.ndarray:
    """Rows (greater index, smaller index) that tie together all fingerprints within ``max_bits``.

    Every pair is compared, but of the pairs found only enough are returned to
    keep the same components: at most one for each fingerprint and tile.
    Fingerprints are taken in the order of their bit counts, so tiles whose counts differ by more than
    the radius are skipped.
    """
    counts = np.bitwise_count(fingerprints).astype("i8")
    order = np.argsort(counts, kind="stable")
    values, counts = fingerprints[order], counts[order]
    links = []
    for i in range(0, len(values), _TILE):
        upper = min(i + _TILE, len(values)) - 1
        for j in range(i, len(values), _TILE):
            if counts[j] - counts[upper] > max_bits:
                break
            near = np.bitwise_count(values[i:i + _TILE, None] ^ values[None, j:j + _TILE]) <= max_bits
            links.append(_spanning(near, i, j))
    found = np.concatenate(links) if links else np.empty((0, 2), "i8")
    return order[found]


def _spanning(near: np.ndarray, i: int, j: int) -> np.ndarray:
    """Links of a forest that spans the same components as the pairs marked in a tile."""
    rows, columns = np.nonzero(near)
    rows, columns = rows + i, columns + j
    rows, columns = rows[rows < columns], columns[rows < columns]
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.get(x, x)) != x:
            parent[x] = parent.get(up, up)
            x = up
        return x

    kept = []
    for a, b in zip(rows.tolist(), columns.tolist()):
        if (x := root(a)) != (y := root(b)):
            parent[y] = x
            kept.append((b, a))
    return np.array(kept, "i8").reshape(-1, 2)


def near_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (``a``, ``b``), b < a, between the distinct longs of column ``fp`` that tie together
    all those within ``max_bits`` bits, directly or through others."""
    groups = max(1, fingerprints.count() * (max_bits + 1) ** 2 // _TILE_GROUP_ROWS)
    keys = F.explode(F.array(*(F.struct(F.lit(i).alias("mask"), F.col("fp").bitwiseAND(F.lit(_signed(m))).alias("bits"))
                               for i, m in enumerate(_masks(max_bits)))))
    tiles = (fingerprints.select("fp", keys.alias("key"))
             .select("fp", "key.mask", "key.bits", F.pmod(F.xxhash64("key"), F.lit(groups)).alias("tile")))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["mask", "bits"], ignore_index=True)
        fp, mask, bits = (rows[c].to_numpy() for c in ("fp", "mask", "bits"))
        new = (mask[1:] != mask[:-1]) | (bits[1:] != bits[:-1])
        starts = np.flatnonzero(np.concatenate([[True], new]))
        sizes = np.diff(np.append(starts, len(fp)))
        pairs = starts[sizes == 2]
        near = np.bitwise_count((fp[pairs] ^ fp[pairs + 1]).view("u8")) <= max_bits
        found = [np.stack([fp[pairs[near]], fp[pairs[near] + 1]], axis=1)]
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
            group = fp[start:start + size]
            found.append(group[tile_links(group.view("u8"), max_bits)])
        both = np.concatenate(found).reshape(-1, 2)
        return pd.DataFrame({"a": both.max(axis=1), "b": both.min(axis=1)})

    return tiles.groupBy("tile").applyInPandas(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per input row: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` reachable through fingerprints
    that differ in at most ``max_bits`` bits, the document itself included.
    Reads ``doc_id`` and ``text``. Null and empty texts have fingerprint zero
    and are linked like any other; a null ``doc_id`` is never a component's
    name unless the component holds no other. An empty table gives no rows.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)), "u8", len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view("i8"))], names=["doc_id", "fp"])

    prints = stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
                    .mapInArrow(hashed, "doc_id long, fp long"), "fingerprints")
    classes = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first")), "fingerprint-classes")
    roots = component_roots(near_fingerprints(classes.select("fp"), max_bits))
    labelled = classes.join(roots, classes["fp"] == roots["a"], "left").select(
        "fp", "first", F.coalesce("b", "fp").alias("root"))
    names = labelled.groupBy("root").agg(F.min("first").alias("component_id"))
    components = stored(labelled.join(names, "root").select("fp", "component_id"), "fingerprint-components")
    return prints.join(components, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents are near copies of each other."""
    return near_duplicates(landed(spark, base_dir, "documents"))
