"""Similar names against a comparison of every pair. All names are made up for the test."""

import random

from helpers import frame
from waveplan.operators.matching import EDITS, _parts, comparable_name, similar_names
from waveplan.plans.directory import cloud_match_candidates_from


def edits(a, b):
    before = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
        before = row
    return before[-1]


def alike(a, b):
    return edits(a, b) <= min(2, max(len(a), len(b)) // 5)


def misspelt(rng, name):
    letters = list(name)
    for _ in range(rng.randrange(4)):
        at = rng.randrange(len(letters) + 1)
        letters[at:at + rng.randrange(2)] = rng.choice(["", "x", "é", "中", "a"])
    return "".join(letters)


def test_every_similar_pair_is_found(spark):
    rng = random.Random(4)
    first = ["an", "eva", "li wei", "josé maria", "zoë", "maximiliane", "a", "中文名", "bo ek"]
    left = sorted({f"{rng.choice(first)} {rng.choice(first)}" for _ in range(60)} | set(first))
    right = sorted({misspelt(rng, n) for n in left * 3} - {""})
    rows = similar_names(spark.createDataFrame([(n,) for n in [*left, None]], "name string"),
                         spark.createDataFrame([(n,) for n in [*right, *right, None]], "name string")).collect()
    assert {(r["left"], r["right"]): r["distance"] for r in rows} == {(a, b): edits(a, b) for a in left for b in right if alike(a, b)}
    assert len(rows) == len({(r["left"], r["right"]) for r in rows})


def test_names_are_compared_without_case_and_extra_space(spark):
    names = spark.createDataFrame([(" Éva \t　 MÜLLER ",), ("  ",), (None,)], "name string")
    assert [r[0] for r in names.select(comparable_name("name")).collect()] == ["éva müller", None, None]


def test_candidates_share_a_sign_in_name_or_a_similar_one(spark):
    def guid(i):
        return f"00000000-0000-0000-0000-{i:012d}"

    directory = frame(spark, "directory_users", [
        {"ObjectGUID": guid(i), "sAMAccountType": 805306368, "displayName": name, "userPrincipalName": upn}
        for i, (name, upn) in enumerate([("Marianne Weber", "mw@x"), ("Someone Else", " SE@x"), (None, None), ("", "")])])
    cloud = frame(spark, "cloud_users", [
        {"ObjectId": f"c{i}", "DisplayName": name, "UserPrincipalName": upn, "IsLicensed": True}
        for i, (name, upn) in enumerate([("mariane  webber", "other@x"), ("Quite Different", "se@X "), ("Marianne", "y@x"), ("", "")])])
    rows = cloud_match_candidates_from(directory, cloud).collect()
    assert sorted(map(tuple, rows)) == [(guid(0), "c0", False, 2), (guid(1), "c1", True, edits("someone else", "quite different"))]


def test_pieces_of_a_name_come_once_each(spark):
    rows = _parts(spark.createDataFrame([("aaaaaaa",), ("é",), ("anna b",)], "name string"), EDITS).collect()
    assert len(rows) == len(set(rows)) and {r["name"] for r in rows} == {"aaaaaaa", "é", "anna b"}
