"""Column expressions shared by the jobs. All are built from Spark's own functions."""

from waveplan.functions.text import (
    fold, fold_trim, blank_to_null, utf16_length, xml_escape, ilike, contains_ci, starts_with_ci,
    ends_with_ci, eq_ci,
)
