"""Nested values as XML text. All rows are made up for the test."""

import datetime
from xml.etree import ElementTree
from xml.sax.saxutils import escape

import pytest
from pyspark.sql import types as T

from waveplan.operators.normalize import conform_records, flat_records
from waveplan.plans.staging import load_nested_export

SCHEMA = """id int, name string, flag boolean, zero long, many array<struct<A:string,B:array<string>>>, one struct<x:int,`y&z`:struct<w:boolean>>,
            deep array<array<array<int>>>, pairs map<string,array<int>>, texts array<string>, at timestamp_ntz"""


def content(value, dtype):
    if value is None:
        return None
    if isinstance(dtype, T.MapType):
        entry = T.StructType([T.StructField("Key", dtype.keyType), T.StructField("Value", dtype.valueType)])
        return content(list(value.items()), T.ArrayType(entry))
    if isinstance(dtype, T.ArrayType):
        return "".join(tag("Property", "", content(v, dtype.elementType)) for v in value)
    if isinstance(dtype, T.StructType):
        return "".join(tag("Property", f' Name="{escape(f.name)}"', content(v, f.dataType)) for v, f in zip(value, dtype))
    return escape("".join(c for c in str(value) if c >= " " or c in "\t\n\r"))


def tag(name, attributes, inner):
    return f"<{name}{attributes} />" if inner is None else f"<{name}{attributes}>{inner}</{name}>"


def as_xml(value, dtype):
    if isinstance(dtype, T.StructType) and value is not None:
        value, dtype = [value], T.ArrayType(dtype)
    if isinstance(dtype, T.MapType) and value is not None:
        value = list(value.items())
        dtype = T.ArrayType(T.StructType([T.StructField("Key", dtype.keyType), T.StructField("Value", dtype.valueType)]))
    return "<Objects>" + "".join(tag("Object", "", content(v, dtype.elementType)) for v in value) + "</Objects>" if value else None


@pytest.fixture(scope="module")
def export(spark):
    at = datetime.datetime(2026, 1, 2)
    rows = [(1, "a", True, 5, [("x", ["y", None])], (1, (False,)), [[[1, 2], []], None], {"k": [1]}, ["p", "", None], at),
            (2, "", False, 0, [], None, [], {}, [], None),
            (3, None, None, None, None, (None, None), [None], {"<&>": None, "b": []}, [None], None),
            (4, "x\x01", True, 1, [None, (None, None), ("a<b>&\x02\n", [])], (7, (None,)), [[]], None, ["é 中 🙂"], at)]
    return spark.createDataFrame(rows, T._parse_datatype_string(SCHEMA))


def test_flat_tables_hold_every_nested_value(export):
    flat = {r["id"]: r for r in flat_records(export).collect()}
    for row in export.collect():
        for field in export.schema:
            got, value = flat[row["id"]][field.name], row[field.name]
            if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
                assert got == as_xml(value, field.dataType), field.name
                assert got is None or ElementTree.fromstring(got).tag == "Objects"
            else:
                assert got == (value or None)
    assert flat[1]["many"] == ('<Objects><Object><Property Name="A">x</Property><Property Name="B"><Property>y</Property>'
                               "<Property /></Property></Object></Objects>")


def test_conformed_records_can_be_loaded_whatever_their_types(export):
    conformed = conform_records(export)
    assert {f.dataType.simpleString() for f in conformed.schema} <= {"int", "bigint", "string", "timestamp_ntz"}
    rows = {r["id"]: r for r in conformed.collect()}
    assert rows[1]["texts"] == "p|" and rows[1]["one"].startswith('<Objects><Object><Property Name="x">1</Property>')


def test_a_load_replaces_the_last_one_and_takes_any_export(spark, sf0001, tmp_path):
    first = load_nested_export(spark, sf0001, warehouse=str(tmp_path))
    assert first.count() == spark.read.parquet(f"{sf0001}/cloud_users.parquet").count()
    assert dict(first.dtypes)["Licenses"] == "string"
    assert load_nested_export(spark, sf0001, warehouse=str(tmp_path)).count() == first.count()
    assert load_nested_export(spark, sf0001, "directory_users", warehouse=str(tmp_path)).count() > 0
