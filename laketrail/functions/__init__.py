"""Reusable column expressions.  All are built from ``pyspark.sql.functions``
so they stay inside whole-stage code generation."""

from laketrail.functions.columns import (
    all_null,
    coded_label,
    date_parts,
    epoch_seconds,
    exact_sum,
    normalized_code,
    rounded_minutes,
    rule_holds,
    timestamp_literal,
)

__all__ = [
    "all_null",
    "coded_label",
    "date_parts",
    "epoch_seconds",
    "exact_sum",
    "normalized_code",
    "rounded_minutes",
    "rule_holds",
    "timestamp_literal",
]
