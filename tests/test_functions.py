"""Column functions on hand-picked edge values."""

from decimal import Decimal

from pyspark.sql import functions as F

from waveplan.functions.guids import guid_from_bytes, immutable_id
from waveplan.functions.sizes import bytes_to_gb, size_bytes
from waveplan.functions.text import utf16_length, xml_escape
from waveplan.functions.values import null_if_falsy
from waveplan.functions.waves import check_wave, parse_wave_text
from waveplan.operators.profile import profile_max_lengths

import pytest


def one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], f"x {ddl}").select(expr(F.col("x")).alias("y")).first()["y"]


def test_guid_from_little_endian_bytes(spark):
    raw = bytes.fromhex("33221100554477668899aabbccddeeff")
    assert one(spark, guid_from_bytes, bytearray(raw), "binary") == "00112233-4455-6677-8899-aabbccddeeff"
    assert one(spark, guid_from_bytes, bytearray(raw[:10]), "binary") is None


def test_immutable_id(spark):
    assert one(spark, immutable_id, "00112233-4455-6677-8899-aabbccddeeff", "string") == "MyIRAFVEd2aImaq7zN3u/w=="
    assert one(spark, immutable_id, "not-a-guid", "string") is None


def test_size_text(spark):
    assert one(spark, size_bytes, "1.5 GB (1,610,612,736 bytes)", "string") == 1610612736
    assert one(spark, size_bytes, "0 B (0 bytes)", "string") == 0
    assert one(spark, size_bytes, "Unlimited", "string") is None
    assert one(spark, size_bytes, None, "string") is None


def test_gigabytes_round_twice(spark):
    got = [one(spark, bytes_to_gb, v, "bigint") for v in (1610612736, 67108864, 1078681000, 5000000)]
    assert got == [Decimal("1.50"), Decimal("0.06"), Decimal("1.01"), Decimal("0.01")]


def test_falsy_values_become_null(spark):
    df = spark.createDataFrame([(False, 0, "", "False", [])], "b boolean, n bigint, s string, t string, a array<string>")
    row = df.select(*[null_if_falsy(F.col(f.name), f.dataType).alias(f.name) for f in df.schema.fields]).first()
    assert (row["b"], row["n"], row["s"], row["t"], row["a"]) == (None, None, None, "False", None)


def test_utf16_length_counts_surrogates(spark):
    assert one(spark, utf16_length, "a\U0001F600", "string") == 3


def test_xml_escape(spark):
    assert one(spark, xml_escape, "r&d<x>", "string") == "r&amp;d&lt;x&gt;"


def test_wave_text(spark):
    values = ["4", "4.5", " 4.50 ", "10", "4.505", "x", "9.99", "-1", ""]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r["w"] for r in df.select(parse_wave_text("t").alias("w")).collect()]
    assert got == [Decimal("4.00"), Decimal("4.50"), Decimal("4.50"), None, None, None, Decimal("9.99"), None, None]


def test_wave_parameter_checked():
    assert check_wave("4.5") == Decimal("4.50")
    for bad in ("10", "4.505", "x"):
        with pytest.raises(ValueError):
            check_wave(bad)


def test_profile_lengths(spark):
    df = spark.createDataFrame([(["ab", "cde"], "a\U0001F600", None, True)],
                               "l array<string>, s string, n string, f boolean")
    got = {r["column_name"]: r["max_length"] for r in profile_max_lengths(df).collect()}
    assert got == {"l": 5, "s": 3, "n": 0, "f": 4}
