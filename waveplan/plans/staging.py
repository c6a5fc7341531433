"""Staging refresh jobs: landed exports to validated staging tables.

Every job builds its rows as one narrow plan, checks the column names against
the staging schema (case-sensitively) and the values against the target's
constraints, and only then writes a new version of the staging table. A
refused load leaves the current version as it was; a rerun over unchanged
inputs finds its own committed version and returns it.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from waveplan.functions.text import eq_ci
from waveplan.operators.cleaning import enforce_schema
from waveplan.operators.constraints import raise_if_violations, violations
from waveplan.operators.filters import CLOUD_ORG, ONPREM_ORG
from waveplan.operators.normalize import (
    flat_records, initial_domain_name, normalize_cloud_users, normalize_directory_users, normalize_mailbox_stats,
    normalize_mailboxes, normalize_recipients,
)
from waveplan.operators.profile import profile_max_lengths
from waveplan.schemas import (
    FEED_STAGING_TABLE, FULL_STAGING_COLUMNS, PERMISSION_COLUMNS, PERMISSION_NOT_NULL, PERMISSION_WIDTHS, RAW_DDL,
    STAGED_USER_DEFAULT_WIDTH, STAGED_USER_WIDTHS, STAGING_COLUMNS, columns_of,
)
from waveplan.session import job_warehouse
from waveplan.sources.staging import (
    VersionedTable, check_columns, check_landed_columns, column_mismatches, input_token, load_append, load_replace,
)
from waveplan.sources.tables import Tables, read_csv_feed, read_snapshot, table_path

DIRECTORY_ORG = "ventrel"
PERMISSION_DDL = RAW_DDL["grants"]


def _table(spark: SparkSession, base_dir: str, name: str, warehouse: str | None, job: str) -> VersionedTable:
    return VersionedTable(spark, name, warehouse or job_warehouse(spark, base_dir, job))


def _token(spark: SparkSession, base_dir: str, tables: list[str], *params) -> str:
    return input_token(spark, [table_path(base_dir, t) for t in tables], *params)


# ----------------------------------------------------------------- row builders

def directory_staging_rows(spark: SparkSession, base_dir: str, org: str = DIRECTORY_ORG) -> DataFrame:
    return normalize_directory_users(Tables(spark, base_dir).directory_users, org)


def cloud_staging_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return normalize_cloud_users(t.cloud_users, initial_domain_name(t.tenant_domains))


def permission_violations(grants: DataFrame) -> DataFrame:
    """One row per broken NOT NULL or width rule of the permission staging schema."""
    return violations(grants, None, PERMISSION_NOT_NULL, PERMISSION_WIDTHS)


def check_permission_feed(grants: DataFrame) -> None:
    check_columns(grants, PERMISSION_COLUMNS, "permissions_staging")
    raise_if_violations(permission_violations(grants), "permission feed")


# ----------------------------------------------------------------- jobs

def refresh_directory_staging(spark: SparkSession, base_dir: str, org: str = DIRECTORY_ORG,
                              warehouse: str | None = None) -> DataFrame:
    """Replace the directory staging table with the user accounts of the export."""
    rows = directory_staging_rows(spark, base_dir, org)
    check_landed_columns(spark, base_dir, "directory_users")
    table = _table(spark, base_dir, "directory_users_staging", warehouse, "refresh_directory_staging")
    return load_replace(rows, table, STAGING_COLUMNS[table.name],
                        token=_token(spark, base_dir, ["directory_users"], org))


def refresh_cloud_user_staging(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Replace the cloud user staging table with active and deleted cloud users."""
    rows = cloud_staging_rows(spark, base_dir)
    check_landed_columns(spark, base_dir, "cloud_users", "tenant_domains")
    table = _table(spark, base_dir, "cloud_users_staging", warehouse, "refresh_cloud_user_staging")
    return load_replace(rows, table, STAGING_COLUMNS[table.name],
                        token=_token(spark, base_dir, ["cloud_users", "tenant_domains"]))


def refresh_recipient_staging(spark: SparkSession, base_dir: str, org: str = ONPREM_ORG,
                              warehouse: str | None = None) -> DataFrame:
    """Replace one organisation's rows of the shared recipient staging table.

    The next version is the current version's rows of other organisations
    plus this organisation's new rows; it is written beside the current one,
    never over the files being read. Returns the organisation's rows.
    """
    rows = normalize_recipients(Tables(spark, base_dir).recipients, org)
    check_landed_columns(spark, base_dir, "recipients")
    table = _table(spark, base_dir, "recipients_staging", warehouse, "refresh_recipient_staging")
    committed = table.committed_versions()
    # A version is named by its inputs and the version it was built on, so a
    # rerun that finds its own result current returns it unchanged.
    if committed:
        base_version = committed[-2] if len(committed) > 1 else None
        if table.token(committed[-1]) == _token(spark, base_dir, ["recipients"], org, base_version):
            return table.read(version=committed[-1]).where(eq_ci("SourceOrganization", org))
    token = _token(spark, base_dir, ["recipients"], org, committed[-1] if committed else None)
    written = load_replace(rows, table, STAGING_COLUMNS[table.name], token=token,
                           scope=("SourceOrganization", org))
    return written.where(eq_ci("SourceOrganization", org))


def refresh_mailbox_staging(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Replace the mailbox staging table."""
    rows = normalize_mailboxes(Tables(spark, base_dir).mailboxes)
    check_landed_columns(spark, base_dir, "mailboxes")
    table = _table(spark, base_dir, "mailboxes_staging", warehouse, "refresh_mailbox_staging")
    return load_replace(rows, table, STAGING_COLUMNS[table.name],
                        token=_token(spark, base_dir, ["mailboxes"]))


def refresh_mailbox_stats_staging(spark: SparkSession, base_dir: str, org: str = ONPREM_ORG,
                                  warehouse: str | None = None) -> DataFrame:
    """Replace the statistics staging table with live statistics of mounted databases."""
    t = Tables(spark, base_dir)
    rows = normalize_mailbox_stats(t.mailbox_stats, t.mail_databases, org)
    check_landed_columns(spark, base_dir, "mailbox_stats", "mail_databases")
    table = _table(spark, base_dir, "mailbox_stats_staging", warehouse, "refresh_mailbox_stats_staging")
    return load_replace(rows, table, STAGING_COLUMNS[table.name],
                        token=_token(spark, base_dir, ["mailbox_stats", "mail_databases"], org))


def _permission_feed(spark: SparkSession, base_dir: str, feed_path: str | None, schema, fmt: str) -> DataFrame:
    """The landed grants table, or a feed file read with the caller's schema
    (CSV with a header, failing on malformed records)."""
    if feed_path is None:
        check_landed_columns(spark, base_dir, "grants")
        return Tables(spark, base_dir).grants
    if fmt == "csv":
        return read_csv_feed(spark, feed_path, schema or PERMISSION_DDL)
    check_columns(spark.read.format(fmt).load(feed_path), PERMISSION_COLUMNS, "permissions_staging")
    return read_snapshot(spark, feed_path, schema or PERMISSION_DDL, fmt)


def load_permission_feed(spark: SparkSession, base_dir: str, warehouse: str | None = None,
                         feed_path: str | None = None, schema=None, fmt: str = "csv") -> DataFrame:
    """Check every grant against the permission staging schema, then replace
    the permission staging table; on any violation fail and write nothing.

    The feed is the landed grants table, or ``feed_path`` read as ``fmt``
    with ``schema`` (default: the permission staging schema).
    """
    grants = _permission_feed(spark, base_dir, feed_path, schema, fmt)
    check_permission_feed(grants)
    table = _table(spark, base_dir, "permissions_staging", warehouse, "load_permission_feed")
    inputs = [feed_path] if feed_path else [table_path(base_dir, "grants")]
    return load_replace(grants, table, PERMISSION_COLUMNS, token=input_token(spark, inputs))


def append_permission_batch(spark: SparkSession, base_dir: str, batch_id: str | None = None,
                            warehouse: str | None = None, feed_path: str | None = None, schema=None,
                            fmt: str = "csv") -> DataFrame:
    """Append the grants as one batch to the permission staging table.

    The batch id defaults to one derived from the input files, so rerunning
    the same batch after a stop stores it once.
    """
    grants = _permission_feed(spark, base_dir, feed_path, schema, fmt)
    check_permission_feed(grants)
    table = _table(spark, base_dir, "permissions_staging", warehouse, "append_permission_batch")
    inputs = [feed_path] if feed_path else [table_path(base_dir, "grants")]
    return load_append(grants, table, PERMISSION_COLUMNS, batch_id or input_token(spark, inputs))


def refresh_all_staging(spark: SparkSession, base_dir: str, directory_org: str = DIRECTORY_ORG,
                        onprem_org: str = ONPREM_ORG, cloud_org: str = CLOUD_ORG,
                        warehouse: str | None = None) -> DataFrame:
    """Refresh all six staging tables as one job and report their row counts.

    Every feed is checked before the first write. Each table's write carries
    a token of its inputs, so a rerun after a stop skips the tables already
    written and finishes the rest.
    """
    check_landed_columns(spark, base_dir, "directory_users", "cloud_users", "tenant_domains", "recipients", "mailboxes",
                         "mailbox_stats", "mail_databases", "grants")
    t = Tables(spark, base_dir)
    stats = normalize_mailbox_stats(t.mailbox_stats, t.mail_databases, onprem_org)
    recips = normalize_recipients(t.recipients, onprem_org).unionByName(normalize_recipients(t.recipients, cloud_org))
    plan = {
        "directory_users_staging": (normalize_directory_users(t.directory_users, directory_org),
                                    ["directory_users"], (directory_org,)),
        "cloud_users_staging": (normalize_cloud_users(t.cloud_users, initial_domain_name(t.tenant_domains)),
                                ["cloud_users", "tenant_domains"], ()),
        "recipients_staging": (recips, ["recipients"], (onprem_org, cloud_org)),
        "mailboxes_staging": (normalize_mailboxes(t.mailboxes), ["mailboxes"], ()),
        "mailbox_stats_staging": (stats, ["mailbox_stats", "mail_databases"], (onprem_org,)),
        "permissions_staging": (t.grants, ["grants"], ()),
    }
    for name, (rows, _, _) in plan.items():
        check_columns(rows, STAGING_COLUMNS[name], name)
    raise_if_violations(permission_violations(t.grants), "permission feed")

    def write_one(name: str) -> tuple[str, int]:
        rows, inputs, params = plan[name]
        table = _table(spark, base_dir, name, warehouse, "refresh_all_staging")
        token = _token(spark, base_dir, inputs, "all", *params)
        version = table.write(rows.select(*STAGING_COLUMNS[name]), token=token)
        return name, table.read(version=version).count()

    # The six tables are independent: submit their jobs concurrently so the
    # cluster's task slots are shared between them.
    with ThreadPoolExecutor(max_workers=len(plan)) as pool:
        counts = list(pool.map(write_one, plan))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


# ----------------------------------------------------------------- checks and profiles

def compare_feed_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing and extra column names of each landed feed against its full staging schema.

    The names are those that the feed's own files hold. They are compared
    case-sensitively; '-' in a staging name stands for the '_' that landed tables write.
    """
    rows = []
    for feed, staging in FEED_STAGING_TABLE.items():
        spelled = {c.replace("-", "_"): c for c in FULL_STAGING_COLUMNS[staging]}
        landed = spark.read.parquet(table_path(base_dir, feed)).columns
        rows += [(feed, spelled[c] if side == "missing" else c, side) for c, side in column_mismatches(landed, list(spelled))]
    return spark.createDataFrame(rows, "feed string, column_name string, side string")


def _checked_users(spark: SparkSession, base_dir: str, org: str = DIRECTORY_ORG) -> tuple[DataFrame, DataFrame]:
    """Staged directory users with the master's types, and every value that breaks a rule of its schema."""
    staged = directory_staging_rows(spark, base_dir, org)
    schema = StructType([StructField(f.name, BooleanType() if f.name == "enabled" else f.dataType) for f in staged.schema])
    widths = {c: STAGED_USER_WIDTHS.get(c, STAGED_USER_DEFAULT_WIDTH)
              for c, dtype in staged.dtypes if dtype == "string" and c != "enabled"}
    return enforce_schema(staged, schema, widths, ["ObjectGUID", "SourceOrganization"], key="ObjectGUID")


def schema_violations(spark: SparkSession, base_dir: str, org: str = DIRECTORY_ORG) -> DataFrame:
    """Every staged directory value that would break the master schema at merge time."""
    return _checked_users(spark, base_dir, org)[1]


def quarantined(users: DataFrame, violations: DataFrame) -> DataFrame:
    """The ``violations``, and one row of rule 'unique' for every user whose ObjectGUID others share."""
    guid = F.lower("ObjectGUID")
    shared = (users.where(F.col("ObjectGUID").isNotNull()).groupBy(guid.alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
              .where(F.col("_n") > 1).select("_k"))
    repeated = users.select("ObjectGUID").join(shared, guid == F.col("_k"), "left_semi")
    return violations.unionByName(repeated.select("ObjectGUID", F.lit("ObjectGUID").alias("column_name"),
                                                  F.lit("unique").alias("rule"), F.col("ObjectGUID").alias("value")))


def without_quarantined(users: DataFrame, quarantine: DataFrame) -> DataFrame:
    """The users that have an ObjectGUID and no row in ``quarantine``."""
    held = quarantine.select(F.lower("ObjectGUID").alias("_k")).where(F.col("_k").isNotNull()).distinct()
    return users.where(F.col("ObjectGUID").isNotNull()).join(held, F.lower("ObjectGUID") == F.col("_k"), "left_anti")


def load_typed_users(spark: SparkSession, base_dir: str, org: str = DIRECTORY_ORG, warehouse: str | None = None) -> DataFrame:
    """Load the directory users that keep every rule of the master's schema, with its types; set the others aside.

    The others go to the ``quarantined_users`` table, one row for each rule they break. It is
    written first, and a rerun after a stop over unchanged inputs takes up what was committed.
    """
    check_landed_columns(spark, base_dir, "directory_users")
    users, violations = _checked_users(spark, base_dir, org)
    token = _token(spark, base_dir, ["directory_users"], org)
    held = _table(spark, base_dir, "quarantined_users", warehouse, "load_typed_users")
    quarantine = held.read(version=held.write(quarantined(users, violations), token=token))
    loaded = _table(spark, base_dir, "typed_users", warehouse, "load_typed_users")
    typed = without_quarantined(users, quarantine).withColumnRenamed("SamAccountName", "sAMAccountName")
    return loaded.read(version=loaded.write(typed, token=token))


def profile_column_lengths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Longest value of every column of the raw directory export."""
    return profile_max_lengths(spark.read.parquet(table_path(base_dir, "directory_users")))


def load_nested_export(spark: SparkSession, base_dir: str, export: str = "cloud_users", warehouse: str | None = None) -> DataFrame:
    """Load an export that has no staging job of its own into the flat table ``<export>_flat``, whatever its columns.

    Nested values become XML text. The load replaces the last one of the same export.
    """
    table = _table(spark, base_dir, f"{export}_flat", warehouse, "load_nested_export")
    rows = flat_records(spark.read.parquet(table_path(base_dir, export)))
    return table.read(version=table.write(rows, token=_token(spark, base_dir, [export])))


def load_batch_feed(spark: SparkSession, base_dir: str, warehouse: str | None = None) -> DataFrame:
    """Replace the staging table of the migration batch feed, the mailboxes that the permission analysis would move together.

    It has a table of its own, so it never overwrites the permission staging table.
    """
    check_landed_columns(spark, base_dir, "batch_feed")
    table = _table(spark, base_dir, "migration_batches_staging", warehouse, "load_batch_feed")
    return load_replace(Tables(spark, base_dir).batch_feed, table, columns_of(RAW_DDL["batch_feed"]),
                        token=_token(spark, base_dir, ["batch_feed"]))
