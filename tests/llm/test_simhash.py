import re

import numpy as np
import xxhash

from waveplan.llm.simhash import _masks, fingerprint, near_duplicates, tile_links


def slow_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, max_bits=2):
    parent = {i: i for i in prints}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in prints:
        for j in prints:
            if bin(prints[i] ^ prints[j]).count("1") <= max_bits:
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {i: root(i) for i in prints}


def test_equals_brute_force(documents, prose):
    base = prose(2000, 1)
    pairs = [(2, base), (1, base + " end"), (3, base.upper()), (4, "start " + base), (5, None), (6, ""), (7, " \n"),
             (8, "one"), (9, "One"), (10, "one two"), (11, "one two three"), *((20 + i, prose(30, i)) for i in range(9))]
    prints = {i: slow_fingerprint(t) for i, t in pairs}
    assert all(fingerprint(t) == prints[i] for i, t in pairs)
    groups = components(prints)
    rows = near_duplicates(documents(pairs)).collect()
    assert sorted(map(tuple, rows)) == sorted((i, f"{prints[i]:016x}", groups[i]) for i, _ in pairs)
    assert near_duplicates(documents([])).count() == 0


def test_close_fingerprints_always_meet():
    rng = np.random.default_rng(1)
    masks = _masks(2)
    for _ in range(500):
        a, b = rng.integers(0, 64, 2)
        flipped = (1 << int(a)) | (1 << int(b))
        assert any(flipped & m == 0 for m in masks)


def test_tiles_keep_components(monkeypatch):
    """Crowded fingerprints over several tiles, against every pair."""
    monkeypatch.setattr("waveplan.llm.simhash._TILE", 16)
    rng = np.random.default_rng(2)
    centres = rng.integers(0, 1 << 63, 12, dtype="u8")
    prints = np.unique(rng.choice(centres, 150) ^ (np.uint64(1) << rng.integers(0, 64, 150).astype("u8")))
    expected = components(dict(enumerate(map(int, prints))))
    links = tile_links(prints, 2)
    found = {i: i for i in range(len(prints))}
    for _ in range(len(prints)):
        for a, b in links.tolist():
            found[a] = found[b] = min(found[a], found[b])
    assert found == expected
