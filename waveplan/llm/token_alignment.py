"""Which tokens of one tokenizer stand for which tokens of another, counted over a corpus.

A text's tokens in both vocabularies are cut into groups where tokens of both end at the
same byte; within a group, every token of one links to every token of the other.
Most groups are a single token in each with the same bytes. For these an array from each
id to its twin is made beforehand, and one vector as long as the vocabulary counts them. Only the
links of irregular groups are shuffled as pairs.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waveplan.llm.storage import landed, stored
from waveplan.llm.token_ids import _LETTERS, _SPACE, tokenizer_path

PIECE_FILE = "piece_bpe_32k.model"

# So many irregular pairs at most are looked up in every task. Each is in over one in so
# many of all (document, pair) rows, so the join of the others has no frequent key.
COMMON_PAIRS = 1 << 17

# Both tokenizers start a new token at a space or line break behind another character, and at punctuation
# behind a letter, so the stretches between such places can be encoded one by one.
_PUNCTUATION = r"!-/:-@\[-`{-~"
_STRETCH = re.compile(f"[ \n]?[{_LETTERS}]++(?=[{_PUNCTUATION} \n]|\\Z)"
                      f"|(?=.)[{_SPACE}]*[^{_SPACE}]*(?:(?![ \n])[{_SPACE}]+[^{_SPACE}]*)*", re.DOTALL)
_SPANNING = re.compile(f"[^▁]▁|\n|[{_LETTERS}][{_PUNCTUATION}]")
_KNOWN_STRETCHES = 250_000
_CHARS_AT_ONCE = 1 << 21

ALIGNED = ("row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "same array<long>, same_times array<long>, pairs array<long>, pair_times array<long>")


def byte_values() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: printable Latin-1 characters stand
    for themselves, the characters from U+0100 on for the other bytes in ascending order."""
    plain = [b for b in range(256) if 33 <= b <= 126 or b >= 161 and b != 173]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}


def common_ends(a: list[int], b: list[int], a_sizes: list[int], b_sizes: list[int]) -> Iterator[tuple[list[int], list[int]]]:
    """Cut the ids ``a`` and ``b`` of the same bytes into groups, as short as they can be."""
    first_a = first_b = j = a_end = b_end = 0
    for i, token in enumerate(a, 1):
        a_end += a_sizes[token]
        while b_end < a_end:
            b_end += b_sizes[b[j]]
            j += 1
        if a_end == b_end:
            yield a[first_a:i], b[first_b:j]
            first_a, first_b = i, j


def _counted(ids: list[int]) -> Iterable[tuple[int, int]]:
    """The ids with how often each occurs; those of a short list one by one."""
    return Counter(ids).items() if len(ids) > 8 else [(i, 1) for i in ids]


class Aligner:
    """Aligns texts in two vocabularies, and keeps what it has found for each stretch of text."""

    def __init__(self, a_path: str, b_path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer
        self._a, self._b = Tokenizer.from_file(a_path), SentencePieceProcessor(model_file=b_path)
        self._a.encode_special_tokens = True
        value = byte_values()
        entries = [self._a.id_to_token(i) or "" for i in range(self._a.get_vocab_size())]
        self.a_bytes = [bytes(map(value.__getitem__, e)) if set(e) <= value.keys() else e.encode() for e in entries]
        pieces = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        if any(_SPANNING.search(p) for i, p in enumerate(pieces)
               if not (self._b.is_byte(i) or self._b.is_control(i) or self._b.is_unknown(i))):
            raise ValueError(f"{b_path} has pieces that span words or lines")
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)]
        self._a_sizes, self._b_sizes = list(map(len, self.a_bytes)), list(map(len, self.b_bytes))
        # Of a byte's own piece and a character with the same byte, the character is the twin.
        twins = {self.b_bytes[i]: i for i in sorted(range(len(pieces)), key=self._b.is_byte, reverse=True)}
        self.twin = [twins.get(b, -1) for b in self.a_bytes]
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._groups: list[str] = []
        self._totals = np.empty((0, 5), "i8")  # ids of a, of b, groups, links, whether bytes differ
        self._same, self._pairs = _Lists(), _Lists()

    def _learn(self, stretches: list[str]) -> None:
        a_ids = [found.ids for found in self._a.encode_batch_fast(stretches, add_special_tokens=False)]
        # The piece tokenizer puts a space before its input, unless that is empty, and never joins anything to a line break.
        spaced = [s[0] == " " and s != " " for s in stretches]
        b_ids = self._b.encode([s[1:] if own_space else f"\n{s}" for s, own_space in zip(stretches, spaced)], num_threads=1)
        totals, same, pairs = [], [], []
        for stretch, own_space, a, b in zip(stretches, spaced, a_ids, b_ids):
            b = b if own_space else b[2:]
            self._known[stretch] = len(self._known)
            text = stretch.encode()
            twins: list[tuple[int, int]] = []
            others: list[tuple[int, int]] = []
            groups, links, differs = [], 0, sum(map(self._a_sizes.__getitem__, a)) != len(text) or b"".join(
                map(self.b_bytes.__getitem__, b)) != text
            for in_a, in_b in () if differs else common_ends(a, b, self._a_sizes, self._b_sizes):
                if len(in_a) == len(in_b) == 1 and self.twin[in_a[0]] == in_b[0]:
                    twins.append((in_a[0], 1))
                    groups.append(f"{in_a[0]}|{in_b[0]}")
                    links += 1
                    continue
                groups.append(f"{','.join(map(str, in_a))}|{','.join(map(str, in_b))}")
                links += len(in_a) * len(in_b)
                for x, x_times in _counted(in_a):
                    for y, y_times in _counted(in_b):
                        if self.twin[x] == y:
                            twins.append((x, x_times * y_times))
                        else:
                            others.append((x * len(self.b_bytes) + y, x_times * y_times))
            self._groups.append(";".join(groups))
            totals.append((0, 0, 0, 0, 1) if differs else (len(a), len(b), len(groups), links, 0))
            same.append(twins)
            pairs.append(others)
        self._totals = np.concatenate([self._totals, np.array(totals, "i8")])
        self._same.extend(same)
        self._pairs.extend(pairs)

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], tuple, tuple]:
        """Of each text: the four totals, the groups' checksum, and its distinct links with how often each
        stands in it, between twins and others apart."""
        stretches = [_STRETCH.findall(f" {text}") if text else [] for text in texts]
        new = set().union(*stretches).difference(self._known)
        if len(self._known) + len(new) > _KNOWN_STRETCHES:
            self._forget()
            new = set().union(*stretches)
        if new:
            self._learn(list(new))
        places = [np.fromiter(map(self._known.__getitem__, own), "i8", len(own)) for own in stretches]
        sums = np.array([self._totals[own].sum(axis=0) for own in places], "i8").reshape(-1, 5)
        places = [own[:0] if differs else own for own, differs in zip(places, sums[:, 4])]
        sums[sums[:, 4] > 0] = 0
        checksums = [hashlib.sha256(";".join(map(self._groups.__getitem__, own.tolist())).encode()).hexdigest() if len(own)
                     else "" for own in places]
        every = np.concatenate([np.empty(0, "i8"), *places])
        texts_of = np.repeat(np.arange(len(texts)), list(map(len, places)))
        return sums[:, :4], checksums, self._same.gathered(texts_of, every, len(texts)), self._pairs.gathered(
            texts_of, every, len(texts))


class _Lists:
    """Many short lists of (key, times) in flat arrays."""

    def __init__(self):
        self._starts, self._keys, self._times = np.zeros(1, "i8"), np.empty(0, "i8"), np.empty(0, "i8")

    def extend(self, lists: list[list[tuple[int, int]]]) -> None:
        self._starts = np.concatenate([self._starts, np.cumsum(list(map(len, lists))) + self._starts[-1]])
        added = np.array(list(chain.from_iterable(lists)), "i8").reshape(-1, 2)
        self._keys, self._times = np.concatenate([self._keys, added[:, 0]]), np.concatenate([self._times, added[:, 1]])

    def gathered(self, owners: np.ndarray, lists: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ``lists`` of each of ``count`` owners joined, equal keys added up: (offsets, keys, times)."""
        sizes = self._starts[lists + 1] - self._starts[lists]
        at = np.repeat(self._starts[lists] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        owners, keys, times = np.repeat(owners, sizes), self._keys[at], self._times[at]
        order = np.lexsort((keys, owners))
        owners, keys, times = owners[order], keys[order], times[order]
        first = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]) | (owners[1:] != owners[:-1])])[:len(keys)])
        times = np.add.reduceat(times, first) if len(first) else times
        return np.searchsorted(owners[first], np.arange(count + 1)), keys[first], times


@lru_cache(maxsize=1)
def _aligner(a_path: str, b_path: str) -> Aligner:
    return Aligner(a_path, b_path)


def piece_path(path: str | None = None) -> str:
    """``path``, or the default piece model in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE)


def _list_array(offsets: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.int64()))


def _in_parts(texts: list[str | None]) -> Iterator[slice]:
    """Neighbouring texts of a few million characters together."""
    first = chars = 0
    for i, text in enumerate(texts):
        chars += len(text or "")
        if chars >= _CHARS_AT_ONCE:
            yield slice(first, i + 1)
            first, chars = i + 1, 0
    if first < len(texts):
        yield slice(first, len(texts))


def aligned_documents(docs: DataFrame, a_path: str | None = None, b_path: str | None = None) -> DataFrame:
    """One row for each document with its totals, checksum and distinct links; written once."""
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(tokenizer_path(a_path), piece_path(b_path))
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for part in _in_parts(texts):
                totals, checksums, same, pairs = aligner.align(texts[part])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(len(totals)) + row), batch.column(0)[part.start:part.stop], *map(pa.array, totals.T.copy()),
                     pa.array(checksums, pa.string()), _list_array(*same[:2]), _list_array(same[0], same[2]),
                     _list_array(*pairs[:2]), _list_array(pairs[0], pairs[2])],
                    names=["row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "same", "same_times",
                           "pairs", "pair_times"])
                row += len(totals)

    return stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(align, ALIGNED),
                  "aligned-tokens")


def link_counts(aligned: DataFrame, twin: np.ndarray, b_size: int) -> DataFrame:
    """In how many documents each pair of ids is linked: (``pair``, ``a``, ``documents``, ``twins``)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(pairs: np.ndarray, documents: np.ndarray, twins: bool) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(pairs.astype("i8")), pa.array(documents.astype("i8")),
                                               pa.array(np.full(len(pairs), twins))], names=["pair", "documents", "twins"])

        vector = np.zeros(len(twin), "i8")
        for batch in batches:
            vector += np.bincount(batch.column(0).flatten().to_numpy(), minlength=len(twin))
            yield rows(*np.unique(batch.column(1).flatten().to_numpy(), return_counts=True), False)
        found = np.flatnonzero(vector)
        yield rows(found * b_size + twin[found], vector[found], True)

    counted = aligned.select("same", "pairs").mapInArrow(count, "pair long, documents long, twins boolean")
    return stored(counted.groupBy("pair", "twins").agg(F.sum("documents").alias("documents"))
                  .select("pair", F.expr(f"pair div {b_size}").alias("a"), "documents", "twins"), "link-counts")


def align_tokens(docs: DataFrame, a_path: str | None = None, b_path: str | None = None,
                 common_pairs: int = COMMON_PAIRS) -> tuple[DataFrame, DataFrame]:
    """Align every document's tokens in two vocabularies: (documents, link counts).

    Vocabulary a is a byte-level ``tokenizers`` file, b a ``sentencepiece`` model that puts a space before a text; a gets the same
    space. Reads ``doc_id`` and ``text``, whole. The first result has one row for each input row: ``doc_id``; the numbers of ids
    ``n_a`` and ``n_b``, ``n_groups`` and ``n_links``; ``n_best``, how many links no other of the same a id outnumbers;
    ``count_sum``, the links' counts added up; and ``groups_sha256`` of the groups as text. A link's count is the number of
    documents that hold it. A null or empty text, and one whose bytes a vocabulary can't give back, has zeros and an empty
    checksum. Repeated rows count as documents of their own; an empty table gives no rows.
    """
    aligner = _aligner(tokenizer_path(a_path), piece_path(b_path))
    twin, b_size = np.array(aligner.twin), len(aligner.b_bytes)
    aligned = aligned_documents(docs, a_path, b_path)
    counts = link_counts(aligned, twin, b_size)

    # One number for each id of a, for each with a twin, and for the most common other pairs: never more, whatever the corpus.
    best_counts, twin_counts = np.zeros(len(twin), "i8"), np.zeros(len(twin), "i8")
    for a, most, of_twins in counts.groupBy("a").agg(F.max("documents"), F.max(F.when(F.col("twins"), F.col("documents")))).collect():
        best_counts[a], twin_counts[a] = most, of_twins or 0
    others = counts.where(~F.col("twins"))
    least = (others.agg(F.sum("documents")).first()[0] or 0) / common_pairs
    is_common = F.col("documents") > least
    common = others.where(is_common).select("pair", "documents").orderBy("pair").toPandas()
    common_keys, common_counts = common["pair"].to_numpy("i8"), common["documents"].to_numpy("i8")

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same, same_times, pairs, pair_times = (batch.column(i).flatten().to_numpy() for i in range(1, 5))
            same_starts, pair_starts = (np.concatenate([[0], np.cumsum(batch.column(i).value_lengths().to_numpy())]) for i in (1, 3))
            at = np.searchsorted(common_keys, pairs)
            known = np.zeros(len(pairs), bool)
            known[at < len(common_keys)] = common_keys[at[at < len(common_keys)]] == pairs[at < len(common_keys)]
            documents = np.zeros(len(pairs), "i8")
            documents[known] = common_counts[at[known]]
            best = best_counts[pairs // b_size]

            def totals(of_twins: np.ndarray, of_others: np.ndarray) -> pa.Array:
                parts = [np.diff(np.concatenate([[0], np.cumsum(v)])[starts]) for v, starts in ((of_twins, same_starts),
                                                                                               (of_others, pair_starts))]
                return pa.array(sum(parts))

            rare_starts = np.concatenate([[0], np.cumsum(~known)])[pair_starts]
            rare = pa.StructArray.from_arrays([pa.array(v[~known]) for v in (pairs, pair_times, best)], ["pair", "times", "best"])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), totals(same_times * twin_counts[same], pair_times * documents),
                 totals(same_times * (twin_counts[same] == best_counts[same]), pair_times * (known & (documents == best))),
                 pa.ListArray.from_arrays(pa.array(rare_starts, pa.int32()), rare)],
                names=["row", "count_sum", "n_best", "rare"])

    summed = stored(aligned.select("row", "same", "same_times", "pairs", "pair_times").mapInArrow(
        add_up, "row long, count_sum long, n_best long, rare array<struct<pair:long,times:long,best:long>>"), "common-links")
    rare = (summed.select("row", F.inline("rare")).join(others.where(~is_common).select("pair", "documents"), "pair")
            .select("row", (F.col("times") * F.col("documents")).alias("count_sum"),
                    F.when(F.col("documents") == F.col("best"), F.col("times")).otherwise(0).alias("n_best")))
    scores = (summed.select("row", "count_sum", "n_best").unionByName(rare).groupBy("row")
              .agg(F.sum("count_sum").alias("count_sum"), F.sum("n_best").alias("n_best")))
    result = aligned.drop("same", "same_times", "pairs", "pair_times").join(scores, "row").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    return result, counts.select("a", F.expr(f"pair % {b_size}").alias("b"), "documents")


def aligned_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of the two default vocabularies line up in every document."""
    return align_tokens(landed(spark, base_dir, "documents"))[0]
