"""Generic cleaning steps.  Each is a DataFrame -> DataFrame function whose
column names, defaults and periods are parameters.

Order matters when they are chained: filter, then fill, then
de-duplicate, then project.  Filling can make two rows equal, and
projecting before de-duplication would merge rows that differ only in a
dropped column.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laketrail.functions import timestamp_literal


def keep_positive(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Keep rows whose listed columns are all > 0.  NULL fails the test: a
    filter keeps only rows where the condition is TRUE, and the plain
    comparison lets Parquet skip row groups on it."""
    cond = None
    for name in columns:
        term = F.col(name) > 0
        cond = term if cond is None else cond & term
    return df.where(cond) if cond is not None else df


def drop_all_null(df: DataFrame) -> DataFrame:
    """Drop rows in which every column is NULL."""
    return df.na.drop(how="all")


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULLs in the given columns with their default values."""
    return df.na.fill(dict(defaults))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove whole-row duplicates; NULLs compare equal.

    Runs as a hash aggregate with a map-side partial step, so a group of
    many identical copies is collapsed inside each task before the
    shuffle and cannot overload one reducer.
    """
    return df.dropDuplicates()


def period_condition(start_col: str, end_col: str, start: str, end: str) -> Column:
    """``start_col >= start AND end_col < end`` with string bounds read as
    timestamps.  The period starts on one column and ends on another, so
    a trip that ends after the period is out while a negative duration
    inside it stays."""
    return (F.col(start_col) >= timestamp_literal(start)) & (F.col(end_col) < timestamp_literal(end))


def keep_period(df: DataFrame, start_col: str, end_col: str, start: str, end: str) -> DataFrame:
    """Keep rows inside the half-open period (see ``period_condition``)."""
    return df.where(period_condition(start_col, end_col, start, end))


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns, matching the old names without regard to case."""
    lower = {c.lower(): c for c in df.columns}
    actual = {}
    for old, new in mapping.items():
        key = old.lower()
        if key not in lower:
            raise ValueError(f"cannot rename missing column {old!r}")
        actual[lower[key]] = new
    return df.withColumnsRenamed(actual)
