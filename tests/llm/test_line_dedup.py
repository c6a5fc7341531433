import random

import numpy as np
import pyarrow as pa

from waveplan.llm import line_dedup
from waveplan.llm.line_dedup import chunk_places, remove_repeated_lines


def lines(prefix, n):
    return [f"{prefix} line number {i}" for i in range(n)]


def places(own):
    hashes = np.array([line_dedup._line_hash(line) for line in own], "u8")
    return chunk_places(hashes, np.zeros(len(own), int)).tolist()


def left_by(documents, pairs, **options):
    return {r["doc_id"]: r["text"] for r in remove_repeated_lines(documents(pairs), **options).collect()}


def test_chunks_do_not_depend_on_what_stands_around():
    shared = lines("shared", 100)
    inner = {shared[i] for i in places(shared) if 0 < i < 97}
    around = lines("other", 7) + shared + lines("more", 3)
    assert inner <= {around[i] for i in places(around)}
    assert all(b - a <= 2 for a, b in zip(places(shared), places(shared)[1:]))
    assert [places(lines("x", n)) for n in (0, 1, 2)] == [[], [], [0]]


def test_every_passage_of_three_lines_or_more_is_cut_and_nothing_else(documents):
    rng = random.Random(1)
    pairs, left = [], {}
    for k in range(140):
        shared = lines(f"shared {k}", 3 + k % 6)
        for doc_id in (k, 1000 + k):
            above, below = lines(f"above {doc_id}", rng.randrange(5)), lines(f"below {doc_id}", 1 + rng.randrange(5))
            pairs.append((doc_id, "\n".join(above + shared + below)))
            left[doc_id] = "\n".join(above + (shared if doc_id < 1000 else []) + below)
    assert left_by(documents, pairs, least_words=9) == left


def by_comparing_all(texts):
    """Every later run of three lines or more that stands earlier too, found by comparing all places; texts in ascending doc_id."""
    seen, left = set(), {}
    for doc_id, text in texts:
        own = text.split("\n")
        triples = [tuple(own[i:i + 3]) for i in range(len(own) - 2)]
        gone = {n for i, t in enumerate(triples) if t in seen for n in (i, i + 1, i + 2)}
        seen.update(triples)
        left[doc_id] = [line for n, line in enumerate(own) if n not in gone]
    return left


def test_finds_what_a_comparison_of_all_places_finds(documents):
    rng = random.Random(6)
    passages = [lines(f"passage {k}", rng.randrange(3, 9)) for k in range(12)]
    texts = []
    for doc_id in range(80):
        parts = [lines(f"own {doc_id} {j}", rng.randrange(1, 4)) + rng.choice(passages) for j in range(rng.randrange(1, 4))]
        own = list(dict.fromkeys(line for part in parts for line in part))  # no repeats within a text
        texts.append((doc_id, "\n".join([*own, f"end {doc_id}"])))
    found = left_by(documents, texts, least_words=0)
    expected = by_comparing_all(texts)
    assert {i: [line for line in t.split("\n") if line] for i, t in found.items()} == expected


def test_code_keeps_its_closing_lines(documents):
    # Functions made up for the test.
    code = [(i, f"int f{i}(int x) {{\n  while (x > {i}) {{\n    x -= {i + 2};\n    }}\n  return x;\n  }}\n}}\n}}") for i in range(5)]
    assert left_by(documents, code) == dict(code)


def test_texts_behind_equal_hashes_are_compared(monkeypatch):
    batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2, 3], "text": ["a\nb", "a\nb", "c\nd"], "numbers": [[0], [0], [0]]})
    rows = [r for out in line_dedup._read_chunks([batch]) for r in out.to_pylist()]
    assert sorted((r["least"], r["most"]) for r in rows) == [("a\nb", "a\nb"), ("c\nd", "c\nd")]
    monkeypatch.setattr(line_dedup, "_line_hash", lambda line: 7)
    rows = [r for out in line_dedup._read_chunks([batch]) for r in out.to_pylist()]
    assert [(r["a"], r["b"], r["least"], r["most"]) for r in rows] == [(7, 7, "a\nb", "c\nd")]


def test_chunks_with_equal_hashes_but_other_texts_stay(documents, monkeypatch):
    first, second = lines("first", 12), lines("second", 12)
    docs = documents([(1, "\n".join(first)), (2, "\n".join(first)), (3, "\n".join(second)), (4, "\n".join(second))])
    hashes = [int(np.uint64(line_dedup._line_hash(line)).astype("i8")) for line in first]
    found = docs.sparkSession.createDataFrame(list(zip(hashes, hashes[1:])), "a long, b long")
    monkeypatch.setattr(line_dedup, "unequal_chunks", lambda marked: found)
    assert {r["doc_id"]: r["removed_lines"] for r in remove_repeated_lines(docs).collect()} == {1: 0, 2: 0, 3: 0, 4: 12}


def test_rows_that_share_a_key_may_hold_texts_of_other_lengths(documents):
    shared = "\n".join(lines("shared", 30))
    left = remove_repeated_lines(documents([(1, shared), (2, shared), (2, "short"), (2, None)])).collect()
    assert sorted((r["doc_id"], r["removed_lines"]) for r in left) == [(1, 0), (2, 0), (2, 0), (2, 30)]


def test_later_copies_go_and_first_ones_stay(documents):
    shared, own = lines("shared", 60), lines("own", 20)
    pairs = [(5, "\n".join(own + shared)), (2, "\n".join(shared)), (7, "\n\n".join(shared)), (3, None), (4, ""),
             (8, "just one line"), (9, "just one line"), (None, "a\nb\nc"), (6, "\n".join(lines("unique", 50)))]
    docs = documents(pairs)
    rows = {r["doc_id"]: r for r in remove_repeated_lines(docs).collect()}
    before = dict(pairs)
    for i in (2, 3, 4, 6, 8, 9, None):
        assert rows[i]["text"] == before[i] and rows[i]["removed_lines"] == 0
    assert rows[7]["text"] == "" and rows[7]["removed_lines"] == 119
    assert rows[5]["text"] == "\n".join(own) + "\n" and rows[5]["removed_lines"] == 60
    assert remove_repeated_lines(docs).columns == [*docs.columns, "removed_lines"]
    assert {r["number"] for r in rows.values()} == {"x"}  # a column named like one used inside


def test_repeated_rows_and_empty_tables(documents):
    twice = [(1, "a\nb\nc\nd"), (1, "a\nb\nc\nd")]
    assert [r["removed_lines"] for r in remove_repeated_lines(documents(twice), 0).collect()] == [0, 0]
    assert remove_repeated_lines(documents([])).count() == 0
