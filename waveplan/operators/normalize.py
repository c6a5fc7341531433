"""Snapshot normalisers: landed exports to flat staging rows.

Each normaliser is one narrow ``select``: values that are false, zero, empty
text or an empty list are cleared first, then lists are pipe-joined in their
order, binary GUIDs become text, remaining true flags become the text 'True',
and derived columns are added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, MapType, StringType, StructType

from waveplan.functions.guids import guid_from_bytes
from waveplan.functions.text import eq_ci
from waveplan.functions.values import bool_text, join_list, null_if_falsy
from waveplan.functions.xml import xml_text
from waveplan.operators.cleaning import (
    derive_immutable_ids, flatten_licenses, null_falsy_values, parse_size_columns, size_columns_to_gb, tag_source,
)
from waveplan.operators.filters import live_statistics, user_accounts
from waveplan.operators.joins import stats_in_mounted_databases


def conformed_columns(df: DataFrame, renames: dict[str, str] | None = None,
                      flags_as_text: bool = True) -> list[Column]:
    """Staging expressions for every column of ``df``, in its column order.

    Falsy values become NULL first. Then string lists are joined with '|', other
    nested values become XML text, 16-byte binaries become GUID text, and (with
    ``flags_as_text``) a remaining true flag becomes 'True'. Other types keep their value.
    """
    renames = renames or {}
    out = []
    for f in df.schema.fields:
        v = null_if_falsy(F.col(f"`{f.name}`"), f.dataType)
        if isinstance(f.dataType, ArrayType) and isinstance(f.dataType.elementType, StringType):
            v = join_list(v)
        elif isinstance(f.dataType, (ArrayType, MapType, StructType)):
            v = xml_text(v, f.dataType)
        elif isinstance(f.dataType, BinaryType):
            v = guid_from_bytes(v)
        elif isinstance(f.dataType, BooleanType) and flags_as_text:
            v = bool_text(v)
        out.append(v.alias(renames.get(f.name, f.name)))
    return out


def conform_records(df: DataFrame, renames: dict[str, str] | None = None, flags_as_text: bool = True) -> DataFrame:
    """Make records a flat, loadable table: see ``conformed_columns``."""
    return df.select(*conformed_columns(df, renames, flags_as_text))


def flat_records(df: DataFrame) -> DataFrame:
    """Any export as a flat table: nested values, string lists too, become XML text, and falsy values NULL."""
    nested = (ArrayType, MapType, StructType)
    columns = [(F.col(f"`{f.name}`"), f) for f in df.schema]
    return df.select(*[(xml_text(c, f.dataType) if isinstance(f.dataType, nested) else null_if_falsy(c, f.dataType)).alias(f.name)
                       for c, f in columns])


def normalize_directory_users(raw: DataFrame, org: str, columns: list[str] | None = None) -> DataFrame:
    """Directory staging rows: user accounts only, flat lists, decoded GUIDs,
    the expected cloud anchor and the organisation tag. ``columns`` limits
    the export's attributes that are kept."""
    users = user_accounts(raw).drop("sAMAccountType")
    if columns:
        users = users.select(*[c for c in users.columns if c in set(columns) | {"ObjectGUID"}])
    flat = conform_records(users, renames={"sAMAccountName": "SamAccountName"})
    return tag_source(derive_immutable_ids(flat, "ObjectGUID"), org)


def normalize_cloud_users(cloud_users: DataFrame, org_name: str) -> DataFrame:
    """Cloud user staging rows, active and soft-deleted alike, tagged with the
    tenant's initial domain name. Licences become two pipe-joined texts."""
    lic_type = cloud_users.schema["Licenses"].dataType
    flat = cloud_users.select(*conformed_columns(cloud_users.drop("Licenses")),
                              null_if_falsy(F.col("Licenses"), lic_type).alias("Licenses"))
    return tag_source(flatten_licenses(flat, "Licenses"), org_name)


def initial_domain_name(domains: DataFrame) -> str:
    """Name of the tenant's initial domain; exactly one must exist.

    The domain list holds a handful of rows, so reading the single name on
    the driver is bounded.
    """
    rows = domains.where(F.col("IsInitial")).select("Name").limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"expected exactly one initial tenant domain, found {len(rows)}")
    return rows[0]["Name"]


def normalize_recipients(recipients: DataFrame, org: str) -> DataFrame:
    """Staging rows of one organisation's recipients; repeated rows are kept."""
    return conform_records(recipients.where(eq_ci("SourceOrganization", org)))


def normalize_mailboxes(mailboxes: DataFrame) -> DataFrame:
    """Mailbox staging rows; quota texts stay text and the all-zero
    ArchiveGuid is text, so it stays."""
    return conform_records(mailboxes)


STATS_SIZE_COLUMNS = {"TotalItemSize": "TotalItemSizeInBytes",
                      "TotalDeletedItemSize": "TotalDeletedItemSizeInBytes"}
STATS_GB_COLUMNS = {"TotalItemSizeInBytes": "TotalItemSizeInGB",
                    "TotalDeletedItemSizeInBytes": "TotalDeletedItemSizeInGB"}


def normalize_mailbox_stats(stats: DataFrame, databases: DataFrame, org: str) -> DataFrame:
    """Live statistics of mounted databases, with sizes in bytes and gigabytes.

    Falsy values are cleared last, so zero sizes and counts become NULL too.
    """
    live = live_statistics(stats_in_mounted_databases(stats, databases))
    sized = size_columns_to_gb(parse_size_columns(live, STATS_SIZE_COLUMNS), STATS_GB_COLUMNS)
    return null_falsy_values(tag_source(sized, org))
