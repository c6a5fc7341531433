"""Table-level cleaning steps: each takes and returns a DataFrame.

These are the building blocks of the snapshot normalisers, usable on their
own for any export with the same conventions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from waveplan.functions.guids import guid_from_bytes, immutable_id
from waveplan.functions.sizes import bytes_to_gb, size_bytes
from waveplan.functions.values import null_if_falsy
from waveplan.operators.constraints import violations


def _replace(df: DataFrame, exprs: dict) -> DataFrame:
    return df.select(*[exprs[c].alias(c) if c in exprs else F.col(f"`{c}`") for c in df.columns])


def flatten_multivalued(df: DataFrame, cols: list[str], sep: str = "|") -> DataFrame:
    """Join each listed multi-valued column with ``sep`` in list order; an empty list gives NULL."""
    return _replace(df, {c: F.when(F.size(c) > 0, F.array_join(c, sep)) for c in cols})


def flatten_licenses(df: DataFrame, col: str = "Licenses") -> DataFrame:
    """Replace the nested licence list with ``Licenses`` (each AccountSkuID)
    and add ``ServiceStatus`` (ServiceName=ProvisioningStatus of every plan of
    every licence, in order, duplicates kept), both pipe-joined; a NULL inner
    list adds nothing and an empty result is NULL."""
    lic = F.col(col)
    skus = F.array_join(F.transform(lic, lambda x: x["AccountSkuID"]), "|")
    plans = F.array_join(F.flatten(F.transform(lic, lambda x: F.coalesce(
        F.transform(x["ServiceStatus"], lambda s: F.concat(
            F.coalesce(s["ServicePlan"]["ServiceName"], F.lit("")), F.lit("="),
            F.coalesce(s["ProvisioningStatus"], F.lit("")))),
        F.array().cast("array<string>")))), "|")
    out = [F.when(skus != "", skus).alias(col) if c == col else F.col(f"`{c}`") for c in df.columns]
    return df.select(*out, F.when(plans != "", plans).alias("ServiceStatus"))


def normalize_guids(df: DataFrame, cols: list[str]) -> DataFrame:
    """Binary GUID columns become lower-case 36-character text (first three
    fields little-endian); text GUIDs are lower-cased and trimmed."""
    types = dict(df.dtypes)
    return _replace(df, {c: guid_from_bytes(c) if types[c] == "binary" else F.lower(F.trim(c)) for c in cols})


def derive_immutable_ids(df: DataFrame, guid_col: str = "ObjectGUID",
                         out: str = "ExpectedAzureADImmutableID") -> DataFrame:
    """Add each user's expected 24-character cloud anchor."""
    return df.withColumn(out, immutable_id(F.col(guid_col)))


def parse_size_columns(df: DataFrame, cols: dict[str, str]) -> DataFrame:
    """Add ``{text column: bytes column}`` byte counts parsed from size text."""
    return df.select("*", *[size_bytes(src).alias(dst) for src, dst in cols.items()])


def size_columns_to_gb(df: DataFrame, cols: dict[str, str]) -> DataFrame:
    """Add ``{bytes column: GB column}`` sizes in gigabytes with two decimals."""
    return df.select("*", *[bytes_to_gb(F.col(src)).alias(dst) for src, dst in cols.items()])


def null_falsy_values(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """False, numeric zero, the empty string and the empty list become NULL."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return _replace(df, {c: null_if_falsy(F.col(f"`{c}`"), types[c]) for c in (cols or df.columns)})


def tag_source(df: DataFrame, org: str, col: str = "SourceOrganization") -> DataFrame:
    """Stamp the source organisation on every row."""
    return df.withColumn(col, F.lit(org))


FLAG_TEXT = r"^(?i)(true|false|[+-]?[0-9]+)$"
TIMESTAMP_FORMATS = ("yyyy-MM-dd HH:mm:ss[.SSSSSS]", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]", "M/d/yyyy h:mm:ss a")


def enforce_schema(df: DataFrame, schema: StructType, widths: dict[str, int | None] | None = None,
                   not_null: list[str] | None = None, key: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Cast text columns to ``schema`` and list the values a load would reject.

    Returns (typed rows, violations). Flags accept only true, false and
    integers; timestamps accept ISO text and ``M/d/yyyy h:mm:ss a``; a value
    that does not cast is a 'cast' violation, text longer than its width in
    UTF-16 code units a 'width' violation and a NULL in ``not_null`` a
    'not_null' violation.
    """
    types = dict(df.dtypes)
    typed, checks = [], []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        target = f.dataType.simpleString()
        if types.get(f.name) == "string" and target == "boolean":
            v = F.when(c.rlike(FLAG_TEXT), F.when(F.lower(c) == "true", True).when(F.lower(c) == "false", False)
                       .otherwise(~c.rlike("^[+-]?0+$")))
            checks.append((f.name, "cast", c.isNotNull() & v.isNull()))
        elif types.get(f.name) == "string" and target in ("timestamp_ntz", "timestamp"):
            v = F.coalesce(*[F.try_to_timestamp(c, F.lit(fmt)) for fmt in TIMESTAMP_FORMATS]).cast("timestamp_ntz")
            checks.append((f.name, "cast", c.isNotNull() & v.isNull()))
        elif types.get(f.name) != target and not isinstance(f.dataType, StringType):
            v = c.try_cast(target)
            checks.append((f.name, "cast", c.isNotNull() & v.isNull()))
        else:
            v = c
        typed.append(v.alias(f.name))
    found = violations(df, key, not_null or [], widths or {}, extra=checks)
    return df.select(*typed), found


