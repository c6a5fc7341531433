"""Nested values as XML text.

A list becomes ``<Objects>`` with an ``<Object>`` for each element. Inside, a struct is one
``<Property Name="FIELD">`` for each field and a list one ``<Property>`` for each element, to any depth.
"""

from __future__ import annotations

from html import escape

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, DataType, MapType, StructField, StructType

from waveplan.functions.guids import guid_from_bytes
from waveplan.functions.text import xml_escape

FORBIDDEN = r"[\x00-\x08\x0B\x0C\x0E-\x1F￾￿]"  # characters that XML 1.0 has no way to write


def _element(name: str, attributes: str, content: Column) -> Column:
    filled = F.concat(F.lit(f"<{name}{attributes}>"), content, F.lit(f"</{name}>"))
    return F.when(content.isNull(), F.lit(f"<{name}{attributes} />")).otherwise(filled)


def _entries(c: Column, dtype: MapType) -> tuple[Column, ArrayType]:
    """A map as the list of its entries, each a struct of Key and Value."""
    fields = [StructField("Key", dtype.keyType), StructField("Value", dtype.valueType)]
    pairs = F.transform(F.map_entries(c), lambda e: F.struct(e["key"].alias("Key"), e["value"].alias("Value")))
    return pairs, ArrayType(StructType(fields))


def _list(c: Column, element: DataType, name: str) -> Column:
    return F.array_join(F.transform(c, lambda x: _element(name, "", xml_content(x, element))), "")


def xml_content(c: Column, dtype: DataType) -> Column:
    """What stands between a value's tags; NULL for NULL."""
    if isinstance(dtype, MapType):
        return xml_content(*_entries(c, dtype))
    if isinstance(dtype, ArrayType):
        return _list(c, dtype.elementType, "Property")
    if isinstance(dtype, StructType):
        fields = [_element("Property", f' Name="{escape(f.name)}"', xml_content(c.getField(f.name), f.dataType)) for f in dtype]
        return F.when(c.isNotNull(), F.concat(F.lit(""), *fields))
    if isinstance(dtype, BooleanType):
        return F.when(c, F.lit("True")).when(~c, F.lit("False"))
    text = F.coalesce(guid_from_bytes(c), F.base64(c)) if isinstance(dtype, BinaryType) else c.cast("string")
    return xml_escape(F.regexp_replace(text, FORBIDDEN, ""))


def xml_text(c: Column, dtype: DataType) -> Column:
    """The XML text of a list, map or struct (as a list of one); NULL for one that is NULL or empty."""
    if isinstance(dtype, MapType):
        c, dtype = _entries(c, dtype)
    if isinstance(dtype, StructType):
        c, dtype = F.when(c.isNotNull(), F.array(c)), ArrayType(dtype)
    return F.when(F.size(c) > 0, F.concat(F.lit("<Objects>"), _list(c, dtype.elementType, "Object"), F.lit("</Objects>")))
