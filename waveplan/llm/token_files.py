"""Token ids in files of fixed-width packed bits.

An id takes the fewest bits that hold the vocabulary's largest one. A file has

    blocks          packed ids, ``BLOCK_IDS`` to a block (the last may be shorter)
    block offsets   where each block begins, unsigned 64-bit
    documents       for each one its doc_id and its number of ids, signed 64-bit
    footer          number of blocks, documents and ids, bits per id, magic word

so a reader finds any run of ids from the footer and unpacks whole blocks with
numpy. Files are written by tasks that each hold a range of doc_id, and join up
in ascending order.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waveplan.llm.storage import landed, scratch_folder, stored
from waveplan.llm.token_ids import text_encoder, tokenizer_path

END_OF_TEXT = 2
BLOCK_IDS = 1 << 16
_FOOTER = struct.Struct("<QQQQ8s")
_MAGIC = b"PACKBITS"
_NO_ID = -(1 << 63)  # stands for a null doc_id

WRITTEN = "file_no int, path string, documents long, ids long"


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` in ``bits`` bits each, lowest bit first."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    return np.packbits((ids.astype("<u4")[:, None] >> np.arange(bits, dtype="<u4") & 1).astype("u1"),
                       bitorder="little").tobytes()


def unpack_bits(packed: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of ``pack_bits``' result, as unsigned 32-bit integers."""
    if bits in (8, 16, 32):
        return np.frombuffer(packed, f"<u{bits // 8}", count).astype("<u4")
    flags = np.unpackbits(np.frombuffer(packed, "u1"), count=count * bits, bitorder="little").reshape(count, bits)
    return (flags.astype("<u4") << np.arange(bits, dtype="<u4")).sum(axis=1, dtype="<u4")


class TokenFileWriter:
    """Writes one file, a block at a time."""

    def __init__(self, stream, bits: int):
        self._stream, self._bits = stream, bits
        self._waiting: list[bytes] = []
        self._waiting_ids = self._at = self.ids = 0
        self._offsets: list[int] = []
        self._documents: list[tuple[int, int]] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        """``ids``: little-endian unsigned 32-bit."""
        count = len(ids) // 4
        self._documents.append((_NO_ID if doc_id is None else doc_id, count))
        self._waiting.append(ids)
        self._waiting_ids += count
        self.ids += count
        if self._waiting_ids >= BLOCK_IDS:
            self._flush(self._waiting_ids - self._waiting_ids % BLOCK_IDS)

    def _flush(self, count: int) -> None:
        ids = np.frombuffer(b"".join(self._waiting), "<u4")
        for i in range(0, count, BLOCK_IDS):
            packed = pack_bits(ids[i:min(i + BLOCK_IDS, count)], self._bits)
            self._offsets.append(self._at)
            self._at += self._stream.write(packed)
        self._waiting, self._waiting_ids = [ids[count:].tobytes()], len(ids) - count

    def close(self) -> None:
        if self._waiting_ids:
            self._flush(self._waiting_ids)
        self._stream.write(np.array(self._offsets, "<u8").tobytes())
        self._stream.write(np.array(self._documents, "<i8").tobytes())
        self._stream.write(_FOOTER.pack(len(self._offsets), len(self._documents), self.ids, self._bits, _MAGIC))
        self._stream.close()


class TokenFile:
    """Random access to the ids of one file."""

    def __init__(self, path: str):
        store, name = fs.FileSystem.from_uri(path)
        self._file = store.open_input_file(name)
        size = self._file.size()
        blocks, documents, self.ids, self._bits, magic = _FOOTER.unpack(
            self._file.read_at(_FOOTER.size, size - _FOOTER.size))
        if magic != _MAGIC:
            raise ValueError(f"{path} is not a token file")
        index = self._file.read_at(8 * blocks + 16 * documents, size - _FOOTER.size - 8 * blocks - 16 * documents)
        self._offsets = np.frombuffer(index, "<u8", blocks)
        self.documents = np.frombuffer(index, "<i8", 2 * documents, 8 * blocks).reshape(documents, 2)

    def read(self, start: int, count: int) -> np.ndarray:
        """``count`` ids from position ``start`` on."""
        if not count:
            return np.empty(0, "<u4")
        parts = []
        for block in range(start // BLOCK_IDS, (start + count - 1) // BLOCK_IDS + 1):
            held = min(BLOCK_IDS, self.ids - block * BLOCK_IDS)
            packed = self._file.read_at((held * self._bits + 7) // 8, int(self._offsets[block]))
            parts.append(unpack_bits(packed, self._bits, held))
        begin = start % BLOCK_IDS
        return np.concatenate(parts)[begin:begin + count]

    def __iter__(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """(doc_id, start, ids) of each document; neighbours are read together."""
        starts = np.concatenate([[0], np.cumsum(self.documents[:, 1])])
        first = 0
        while first < len(self.documents):
            last = max(first + 1, int(np.searchsorted(starts, starts[first] + BLOCK_IDS, "right")) - 1)
            ids = self.read(int(starts[first]), int(starts[last] - starts[first]))
            for i in range(first, last):
                doc_id, count = map(int, self.documents[i])
                begin = int(starts[i] - starts[first])
                yield None if doc_id == _NO_ID else doc_id, int(starts[i]), ids[begin:begin + count]
            first = last

    def close(self) -> None:
        self._file.close()


def write_token_files(docs: DataFrame, folder: str, tokenizer: str | None = None,
                      end_id: int = END_OF_TEXT) -> DataFrame:
    """Write the ids of every whole text, in ascending ``doc_id`` order, and list the files.

    Reads ``doc_id`` and ``text``. A null or empty text is stored as ``end_id`` alone, a null
    ``doc_id`` comes first, rows of one ``doc_id`` keep no set order among
    themselves, and an empty table gives no file. Each attempt of a task
    writes a file of its own name, and only the files of tasks that
    finished are listed.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_path(tokenizer))
        end = np.array([end_id], "<u4").tobytes()
        bits = max(encoder.vocabulary_size - 1, end_id, 1).bit_length()
        task, writer, documents = TaskContext.get().partitionId(), None, 0
        path = f"{folder}/{task:08d}-{uuid.uuid4().hex}.ids"
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if writer is None:
                    store, name = fs.FileSystem.from_uri(path)
                    store.create_dir(name.rpartition("/")[0])
                    writer = TokenFileWriter(store.open_output_stream(name), bits)
                writer.add(doc_id, encoder.encode(text.as_py()) + end)
                documents += 1
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_arrays(
                [pa.array([task], pa.int32()), pa.array([path]), pa.array([documents]), pa.array([writer.ids])],
                names=["file_no", "path", "documents", "ids"])

    ordered = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    return stored(ordered.mapInArrow(write, WRITTEN), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """One row per stored document: its place among all ids, their number and checksum.

    ``files`` is the list that ``write_token_files`` returns: one row per
    file, so adding up their sizes in order is cheap.
    """
    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("first", F.coalesce(F.sum("ids").over(before), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                file = TokenFile(row["path"])
                found = [(doc_id, row["first"] + start, len(ids), zlib.crc32(ids.tobytes()))
                         for doc_id, start, ids in file]
                file.close()
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)],
                                                 names=["doc_id", "start", "n_tokens", "ids_crc32"])

    # One file to a task: the list itself is tiny, what it names is not.
    return (placed.select("path", "first", "file_no").repartition(max(1, files.count()), "file_no")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def stored_token_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's ids written to token files and read back from them."""
    docs = landed(spark, base_dir, "documents")
    return read_token_files(write_token_files(docs, scratch_folder(spark, "ids")))
