import hashlib
import random
import re

import numpy as np
import pytest

from waveplan.llm import repeats
from waveplan.llm.merge_runs import common_prefix, front_code, merge
from waveplan.llm.substring_dedup import remove_shared_passages
from waveplan.llm.suffix_dedup import remove_repeated_bytes


def test_merge_equals_sorting():
    rng = random.Random(1)
    for _ in range(200):
        runs = [sorted(bytes(rng.choices(b"ab", k=rng.randint(0, 9))) for _ in range(rng.randint(0, 6)))
                for _ in range(rng.randint(1, 7))]
        strings, origin, shared = merge([front_code(r) for r in runs])
        assert strings == sorted(s for r in runs for s in r)
        assert shared.tolist() == [common_prefix(a, b) for a, b in zip([b"", *strings], strings)]
        assert [strings[i] for i in range(len(strings)) if origin[i] == 0] == runs[0]


def test_runs_cover_every_window_once(monkeypatch):
    """Also where a long text is taken in parts; equal windows come under equal anchors."""
    monkeypatch.setattr(repeats, "_BLOCK", 64)
    rng = np.random.default_rng(1)
    units = rng.integers(0, 3, 400)
    anchors, at = {}, 0
    for part in repeats.window_runs(units, 13, 4):
        for anchor, place, first, end in zip(*(column.tolist() for column in part)):
            assert first == at and end - 1 <= place <= first + 9
            for w in range(first, end):
                assert anchors.setdefault(tuple(units[w:w + 13]), (anchor, place - w)) == (anchor, place - w)
            at = end
    assert at == 400 - 12


def texts(prose):
    passage, other = prose(120, 1), prose(60, 2)
    return [(1, prose(50, 3) + " " + passage), (2, passage), (3, None), (4, ""), (5, "a " * 300), (6, passage + " " + other),
            (7, prose(30, 4) + other[40:] + passage[9:400] + prose(30, 5)), (8, other + " " + other), (9, "é" * 150),
            (10, "xé" + "é" * 120), (11, passage), (12, prose(12, 6)), *((20 + i, f"{i} {passage} {i}") for i in range(5))]


def slow_words(pairs, size=13):
    first, rows = {}, []
    for i, text in sorted(pairs):
        words = re.findall("[^\x20\x09-\x0d]+", text or "")
        gone = [False] * len(words)
        for k in range(len(words) - size + 1):
            if first.setdefault(tuple(words[k:k + size]), i) < i:
                gone[k:k + size] = [True] * size
        rows.append((i, len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g)))
    return rows


def slow_bytes(pairs, size=100):
    seen, rows = set(), []
    for i, text in sorted(pairs):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - size + 1):
            if data[k:k + size] in seen:
                gone[k:k + size] = b"\1" * size
            seen.add(data[k:k + size])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        rows.append((i, len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest()))
    return rows


@pytest.mark.parametrize("common_places", [10_000, 2])
def test_passages_equal_brute_force(documents, prose, monkeypatch, common_places):
    """Also with anchors dealt out window by window, as those of very common passages are."""
    monkeypatch.setattr(repeats, "COMMON_PLACES", common_places)
    pairs = texts(prose)
    assert sorted(map(tuple, remove_shared_passages(documents(pairs)).collect())) == slow_words(pairs)


@pytest.mark.parametrize("common_places", [10_000, 2])
def test_bytes_equal_brute_force(documents, prose, monkeypatch, common_places):
    monkeypatch.setattr(repeats, "COMMON_PLACES", common_places)
    monkeypatch.setattr("waveplan.llm.suffix_dedup.SUFFIXES_PER_RANGE", 50)
    pairs = texts(prose)
    rows = remove_repeated_bytes(documents(pairs)).collect()
    assert sorted((*r[:4], hashlib.sha256(r["kept"]).hexdigest()) for r in rows) == slow_bytes(pairs)


def test_empty_tables_and_rows_without_id(documents, prose):
    assert remove_shared_passages(documents([])).count() == 0
    assert remove_repeated_bytes(documents([])).count() == 0
    pairs = [(None, prose(50, 1)), (4, prose(50, 1)), (4, prose(50, 1))]
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in remove_shared_passages(documents(pairs)).collect()) == [
        (0, 0), (4, 50), (4, 50)]
