"""Constraint checks that a load or merge would enforce.

Parquet tables accept any width and NULL in any column, so the checks run in
Spark before a write: one narrow pass that emits one row per broken rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waveplan.functions.text import utf16_length

VIOLATION_DDL = "column_name string, rule string, value string"


def _violation(name: str, rule: str, cond: Column, value: Column) -> Column:
    return F.when(cond, F.struct(F.lit(name).alias("column_name"), F.lit(rule).alias("rule"),
                                 value.cast("string").alias("value")))


def violations(df: DataFrame, key: str | None, not_null: list[str], widths: dict[str, int | None],
               extra: list[tuple[str, str, Column]] | None = None) -> DataFrame:
    """Rows ``(key, column_name, rule, value)`` for every broken rule.

    ``not_null`` columns must not be NULL; ``widths`` bounds text in UTF-16
    code units (None means unbounded); ``extra`` adds (column, rule,
    broken-condition) checks.
    """
    checks = [_violation(c, "not_null", F.col(c).isNull(), F.lit(None)) for c in not_null]
    checks += [_violation(c, "width", utf16_length(c) > w, F.col(c))
               for c, w in widths.items() if w is not None]
    checks += [_violation(c, rule, cond, F.col(c)) for c, rule, cond in (extra or [])]
    found = F.filter(F.array(*checks), lambda v: v.isNotNull())
    keep = [F.col(key)] if key else []
    return (df.select(*keep, F.explode(found).alias("_v"))
            .select(*keep, "_v.column_name", "_v.rule", "_v.value"))


def summarize(found: DataFrame) -> list[tuple[str, str, int]]:
    """(column, rule, rows) for each kind of violation.

    The summary has at most one row per column and rule, so collecting it is
    bounded by the schema, not the data.
    """
    rows = found.groupBy("column_name", "rule").count().orderBy("column_name", "rule").collect()
    return [(r["column_name"], r["rule"], r["count"]) for r in rows]


class ConstraintError(ValueError):
    """Input breaks the target schema; nothing was written."""


def raise_if_violations(found: DataFrame, what: str) -> None:
    problems = summarize(found)
    if problems:
        detail = "; ".join(f"{c} {rule} ({n} rows)" for c, rule, n in problems)
        raise ConstraintError(f"{what}: {detail}")
