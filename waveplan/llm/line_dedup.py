"""Removing runs of lines that repeat across documents.

A rolling hash over every two neighbouring lines says where chunks lie: a chunk is taken where this hash is smaller
than at the line before or after. The choice depends on the lines alone, so a passage has the same chunks wherever it
stands, and one of three lines or more always holds at least one. Later copies of a chunk go, once their bytes have
been compared, and with them the next line on either side if it is the same at the first copy: together, the
chunks of a passage reach its ends. Blank lines don't count as lines.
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
from pyspark.sql import types as T

from waveplan.llm.storage import landed, stored

LEAST_WORDS = 10  # a shorter run, such as the closing brackets of a function, is no passage

_BLOCK_CHARS = 1 << 21
_WORD = re.compile(r"[^\W\d_]+")
_CHUNKS = "doc_id long, number int, a long, b long, before long, after long"
_TEXTS = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("least", pa.string()), ("most", pa.string())])


def filled_lines(text: str | None) -> list[tuple[int, str]]:
    """(place, line) of each line that isn't blank, without white space around it."""
    return [(n, line.strip()) for n, line in enumerate((text or "").split("\n")) if line and not line.isspace()]


def _line_hash(line: str) -> int:
    return xxhash.xxh3_64_intdigest(line)


def chunk_places(hashes: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """Where chunks of two lines begin, given the lines' hashes and the document each is in.

    Of any two neighbouring places in a document, the one with the smaller rolling hash is chosen.
    """
    if len(hashes) < 2:
        return np.empty(0, "i8")
    rolling = hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:]
    rolling = (rolling ^ (rolling >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    inside = documents[:-1] == documents[1:]
    followed = np.append(inside[:-1] & inside[1:], False)
    preceded = np.append(False, followed[:-1])
    less_than_next = np.append(rolling[:-1] <= rolling[1:], False)
    less_than_last = np.append(False, rolling[1:] < rolling[:-1])
    return np.flatnonzero(inside & ((followed & less_than_next) | (preceded & less_than_last) | ~(followed | preceded)))


def _blocks(batch: pa.RecordBatch) -> Iterator[list[tuple]]:
    """The batch's rows in groups of a few million characters."""
    rows, chars = [], 0
    for row in zip(*(column for column in batch.columns)):
        rows.append(tuple(v.as_py() for v in row))
        chars += len(rows[-1][1] or "")
        if chars >= _BLOCK_CHARS:
            yield rows
            rows, chars = [], 0
    if rows:
        yield rows


def _find_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in _blocks(batch):
            lines = [filled_lines(text) for _, text in rows]
            counts = list(map(len, lines))
            hashes = np.array([_line_hash(line) for own in lines for _, line in own], "u8")
            documents = np.repeat(np.arange(len(rows)), counts)
            at = chunk_places(hashes, documents)
            signed = np.concatenate([[0], hashes.view("i8"), [0, 0]])
            same = np.concatenate([[-1], documents, [-1, -1]])
            doc_ids = pa.array([i for i, _ in rows], pa.int64())
            number = at - np.concatenate([[0], np.cumsum(counts)])[documents[at]]
            yield pa.RecordBatch.from_arrays(
                [doc_ids.take(pa.array(documents[at])), pa.array(number, pa.int32()), pa.array(signed[at + 1]), pa.array(signed[at + 2]),
                 pa.array(signed[at], mask=same[at] != documents[at]), pa.array(signed[at + 3], mask=same[at + 3] != documents[at])],
                names=["doc_id", "number", "a", "b", "before", "after"])


def _read_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts behind the chunks ``numbers`` of each document: of equal hashes, the least and greatest text of every block."""
    for batch in batches:
        for rows in _blocks(batch):
            found: dict[tuple[int, int], tuple[str, str]] = {}
            for _, text, numbers in rows:
                lines = filled_lines(text)
                for n in numbers:
                    if n + 1 >= len(lines):  # a line of another text with the same doc_id
                        continue
                    first, second = lines[n][1], lines[n + 1][1]
                    key, chunk = (_line_hash(first), _line_hash(second)), f"{first}\n{second}"
                    least, most = found.get(key, (chunk, chunk))
                    found[key] = min(least, chunk), max(most, chunk)
            keys = np.array(list(found), "u8").reshape(-1, 2).view("i8")
            yield pa.RecordBatch.from_arrays([pa.array(keys[:, 0].copy()), pa.array(keys[:, 1].copy()),
                                              *(pa.array([v[i] for v in found.values()], pa.string()) for i in (0, 1))], schema=_TEXTS)


def repeated_chunks(docs: DataFrame) -> DataFrame:
    """Every chunk that stands in two places or more, at each of them: (``a``, ``b``, ``doc_id``, ``number``, ``before``, ``after``, ``later``).

    ``later`` tells copies from the first one, in the smallest ``doc_id`` and highest up there; ``before`` and ``after``
    say whether the lines around a copy are the same as at the first one.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    chunks = stored(texts.mapInArrow(_find_chunks, _CHUNKS), "line-chunks")
    # Written out, the first copies are a plain side of the joins, so that a very common chunk can be split among tasks.
    first = stored(chunks.groupBy("a", "b").agg(F.min(F.struct("doc_id", "number", "before", "after")).alias("first"), F.count("*").alias("copies"))
                   .where("copies > 1").select("a", "b", "first"), "first-chunks")
    # In three equal lines, the second chunk shares a line with the first one, which stays.
    same = F.col("doc_id").eqNullSafe(F.col("first.doc_id"))
    around = [(~same & F.coalesce(F.col(c) == F.col(f"first.{c}"), F.lit(False))).alias(c) for c in ("before", "after")]
    return stored(chunks.join(first, ["a", "b"]).select(
        "a", "b", "doc_id", "number", *around, (~same | (F.col("number") > F.col("first.number") + 1)).alias("later")), "repeated-chunks")


def with_chunks(docs: DataFrame, copies: DataFrame) -> DataFrame:
    """(``row``, ``chunks``): every row of ``docs`` as a struct, with the list of its document's ``copies`` or null."""
    lists = copies.groupBy("doc_id").agg(F.collect_set(F.struct("number", "before", "after", "later")).alias("chunks"))
    return (docs.select(F.struct("*").alias("row")).join(lists, F.col("row.doc_id").eqNullSafe(F.col("doc_id")), "left")
            .select("row", "chunks"))


def unequal_chunks(marked: DataFrame) -> DataFrame:
    """Hashes (``a``, ``b``) that stand for more than one text."""
    compared = (marked.where("chunks is not null").select(
        F.col("row.doc_id").cast("long").alias("doc_id"), F.col("row.text").cast("string").alias("text"), F.col("chunks.number").alias("numbers"))
                .mapInArrow(_read_chunks, "a long, b long, least string, most string"))
    return (compared.groupBy("a", "b").agg(F.min("least").alias("least"), F.max("most").alias("most"))
            .where("least <> most").select("a", "b"))


def without_lines(text: str | None, chunks: list, least_words: int) -> tuple[str | None, int]:
    """``text`` without the lines of ``chunks``, and how many went; runs of fewer words than ``least_words`` stay."""
    lines = filled_lines(text)
    gone = sorted({n for c in chunks for n in range(c["number"] - c["before"], c["number"] + 2 + c["after"]) if n < len(lines)})
    cut: set[int] = set()
    while gone:
        run = next((i for i, (a, b) in enumerate(zip(gone, gone[1:]), 1) if b != a + 1), len(gone))
        if sum(len(_WORD.findall(lines[n][1])) for n in gone[:run]) >= least_words:
            cut.update(range(lines[gone[0]][0], lines[gone[run - 1]][0] + 1))
        gone = gone[run:]
    if not cut:
        return text, 0
    own = text.split("\n")
    ends = ["\n"] * (len(own) - 1) + [""]
    return "".join(line + end for n, (line, end) in enumerate(zip(own, ends)) if n not in cut), len(cut)


def remove_repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with repeated runs of lines cut from ``text``, and ``removed_lines`` added last.

    Passages of three lines or more are always found, one of two lines only where it is a chunk in both places. A run
    with fewer than ``least_words`` words stays. All other columns stay as they are (a ``removed_lines`` column in the input is replaced).
    A null or empty text stays as it is. A text all of whose lines repeat becomes empty. Rows that share a
    ``doc_id``, null included, are seen as one document and treated alike if their texts are equal.
    """
    @F.pandas_udf(T.StructType([T.StructField("text", T.StringType()), T.StructField("removed_lines", T.LongType())]))
    def cut_lines(texts: pd.Series, chunks: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(t, 0) if c is None else without_lines(t, c, least_words) for t, c in zip(texts, chunks)],
                            columns=["text", "removed_lines"])

    copies = repeated_chunks(docs)
    # Texts move once, to their chunks; comparing and cutting both read them from there.
    marked = stored(with_chunks(docs, copies), "marked-documents")
    unequal = stored(unequal_chunks(marked), "unequal-chunks")
    if not unequal.isEmpty():
        marked = with_chunks(docs, copies.join(unequal, ["a", "b"], "left_anti"))
    later = F.filter("chunks", lambda c: c["later"])
    cut = marked.select("row", cut_lines("row.text", F.when(F.size(later) > 0, later)).alias("cut"))
    kept = [F.col("cut.text").alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns
            if c != "removed_lines"]
    return cut.select(*kept, "cut.removed_lines")


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document once repeated runs of lines are gone."""
    cut = remove_repeated_lines(landed(spark, base_dir, "documents"))
    return cut.select("doc_id", "removed_lines", F.length("text").alias("n_chars_left"), "text")
