import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from waveplan.llm import token_ids
from waveplan.llm.packing import binary_lengths, pack_sequences, write_buckets
from waveplan.llm.storage import scratch_folder
from waveplan.llm.token_files import TokenFile, pack_bits, read_token_files, unpack_bits, write_token_files

PIECES = [" ", "  ", "\n", "\t", "a", "the", "É", "ß", "ő", "'s", "'t", "12", ",", "!!", "_", "\xa0", " ", "　",
          "中", "́", "\x1c", "\x85", "µ", "²", "<|endoftext|>", "\U0001f642", "\r\n"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(token_ids.tokenizer_path())


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=15).map("".join) | st.text(max_size=20))
def test_word_by_word_equals_whole_text(tokenizer, text):
    encoder = token_ids.text_encoder(token_ids.tokenizer_path())
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_long_texts_and_a_full_store(monkeypatch, tokenizer, prose):
    monkeypatch.setattr(token_ids, "_SLICE_CHARS", 50)
    monkeypatch.setattr(token_ids, "_KNOWN_WORDS", 20)
    text = prose(500, 3) + "x" * 300
    ids = token_ids.TextEncoder(token_ids.tokenizer_path()).encode(text)
    assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def texts(prose):
    return [(3, prose(3000, 1)), (1, None), (2, ""), (9, "word"), (5, prose(40, 2)), (7, " \n ")]


def ids_of(tokenizer, text, end):
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, end], "<u4")


def test_sequences_hold_every_id_once(documents, prose, tokenizer):
    pairs = texts(prose)
    rows = pack_sequences(documents(pairs)).collect()
    pieces = defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        assert r["length"] in {1 << b for b in range(11)} and r["offset"] == 0
    for i, text in pairs:
        parts = sorted(pieces[i], key=lambda r: r["start"])
        assert b"".join(r["ids"] for r in parts) == ids_of(tokenizer, text, 0).tobytes()
        assert [r["length"] for r in parts] == binary_lengths(parts[0]["doc_tokens"])
    by_id = sorted(rows, key=lambda r: r["sequence_id"])
    assert len({r["sequence_id"] for r in rows}) == len(rows)
    assert [r["length"] for r in by_id] == sorted(r["length"] for r in rows)
    assert pack_sequences(documents([])).count() == 0


def test_buckets_hold_one_length_each(spark, documents, prose):
    folder = scratch_folder(spark, "buckets")
    write_buckets(pack_sequences(documents(texts(prose))), folder)
    back = spark.read.parquet(folder)
    assert {len(r["ids"]) // 4 - r["length"] for r in back.collect()} == {0}


@given(st.integers(1, 32), st.data())
def test_bits_round_trip(bits, data):
    ids = np.array(data.draw(st.lists(st.integers(0, 2 ** bits - 1), max_size=50)), "<u4")
    packed = pack_bits(ids, bits)
    assert len(packed) == (len(ids) * bits + 7) // 8
    assert unpack_bits(packed, bits, len(ids)).tolist() == ids.tolist()


def test_token_files_give_back_all_ids_in_order(spark, documents, prose, tokenizer, monkeypatch):
    pairs = [*texts(prose), (None, "no id")]
    files = write_token_files(documents(pairs), scratch_folder(spark, "ids"))
    start, expected = 0, []
    for i, text in sorted(pairs, key=lambda p: -1 if p[0] is None else p[0]):
        ids = ids_of(tokenizer, text, 2)
        expected.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    rows = read_token_files(files).collect()
    assert sorted(map(tuple, rows), key=lambda r: r[1]) == expected
    file = TokenFile(max(files.collect(), key=lambda r: r["ids"])["path"])
    everything = file.read(0, file.ids)
    assert file.read(7, 20).tolist() == everything[7:27].tolist()
    empty = write_token_files(documents([]), scratch_folder(spark, "ids"))
    assert read_token_files(empty).count() == 0
