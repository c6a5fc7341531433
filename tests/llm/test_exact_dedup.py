import hashlib
import re
from collections import defaultdict

from pyspark.sql import functions as F

from waveplan.llm.exact_dedup import exact_duplicates


def expected(pairs):
    groups = defaultdict(list)
    for i, text in pairs:
        groups[re.sub("[\x20\x09-\x0d]", "", text or "")].append((-len(text or ""), i))
    return sorted((i, min(g)[1], len(g), (n, i) == min(g), hashlib.sha256(t.encode()).hexdigest())
                  for t, g in groups.items() for n, i in g)


def cases(prose):
    long = prose(20_000, 1)
    return [(1, "a b"), (2, "ab"), (3, " a\tb\n"), (4, None), (5, ""), (6, " \n"), (7, long), (8, long.replace(" ", "  ")),
            (9, long + "x"), (10, long[:-1]), (11, "a b"), (12, "é" * 9000), (13, "é" * 9000), (14, "é" * 9001)]


def test_groups_equal_brute_force(documents, prose):
    pairs = cases(prose)
    rows = exact_duplicates(documents(pairs)).collect()
    assert sorted(map(tuple, rows)) == expected(pairs)


def test_shared_hashes_are_told_apart(documents, prose):
    """With a hash that many chunks share, another one is added until none do."""
    pairs = cases(prose)
    rows = exact_duplicates(documents(pairs), hashes=[lambda chunk: F.length(chunk).cast("long")]).collect()
    assert sorted(map(tuple, rows)) == expected(pairs)


def test_empty_table_and_rows_without_id(documents):
    assert exact_duplicates(documents([])).count() == 0
    rows = exact_duplicates(documents([(None, "a"), (1, "a"), (1, "a")])).collect()
    assert [r["group_size"] for r in rows] == [3, 3, 3]
    assert {r["keep_id"] for r in rows} == {None}
