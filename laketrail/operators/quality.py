"""Row rules (expectations, constraints) and write-time schema checks.

A rule passes only when its predicate is TRUE; NULL is a violation.
Violation counts for all rules come from one aggregation over the input,
computed before anything is published, so a failing rule can abort a
write with nothing half-written.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from laketrail.functions import rule_holds

DROP = "drop"
FAIL = "fail"


@dataclass(frozen=True)
class Rule:
    """A named row predicate (SQL text) and what to do with violators."""

    name: str
    expression: str
    action: str = DROP

    def holds(self) -> Column:
        return rule_holds(self.expression)


class RuleViolation(Exception):
    """A fail rule (or table constraint) was broken; nothing was written."""

    def __init__(self, message: str, counts: dict[str, int] | None = None):
        super().__init__(message)
        self.counts = counts or {}


class SchemaMismatch(Exception):
    """Incoming values or columns do not fit the table schema."""

    def __init__(self, message: str, bad_columns: Sequence[str] = ()):
        super().__init__(message)
        self.bad_columns = list(bad_columns)


def violation_counts(df: DataFrame, rules: Sequence[Rule]) -> dict[str, int]:
    """Rows violating each rule plus the input row count (key ``None``),
    from a single aggregation.  A row breaking two rules counts under both."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(~r.holds()).alias(f"_v{i}") for i, r in enumerate(rules)]
    row = df.agg(*aggs).collect()[0]
    out: dict[str, int] = {None: int(row["_rows"])}
    for i, r in enumerate(rules):
        out[r.name] = int(row[f"_v{i}"])
    return out


def rule_report(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Per-rule violation counts as a DataFrame: rule, action, violations,
    passed (input rows minus violations).  One aggregation, then unpivot."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(~r.holds()).alias(f"_v{i}") for i, r in enumerate(rules)]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(r.name).alias("rule"),
            F.lit(r.action).alias("action"),
            F.col(f"_v{i}").alias("violations"),
            (F.col("_rows") - F.col(f"_v{i}")).alias("passed"),
        )
        for i, r in enumerate(rules)
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def keep_passing(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Drop rows that break any of the given rules.  A filter keeps only
    rows where its condition is TRUE, so the bare predicates are used:
    NULL still fails, and simple comparisons reach the Parquet scan."""
    cond = None
    for r in rules:
        term = F.expr(r.expression)
        cond = term if cond is None else cond & term
    return df.where(cond) if cond is not None else df


def raise_on_fail_rules(counts: dict[str, int], rules: Sequence[Rule], what: str) -> None:
    """Raise ``RuleViolation`` naming every fail rule with violations."""
    broken = [r.name for r in rules if r.action == FAIL and counts.get(r.name, 0) > 0]
    if broken:
        detail = ", ".join(f"{n} ({counts[n]} rows)" for n in broken)
        raise RuleViolation(f"{what}: rule violated: {detail}", counts)


# --------------------------------------------------------------------------
# Schema enforcement


def _resolve(df: DataFrame, schema: T.StructType, allow_new_columns: bool):
    by_lower = {c.lower(): c for c in df.columns}
    target = {f.name.lower() for f in schema.fields}
    unknown = [c for c in df.columns if c.lower() not in target]
    if unknown and not allow_new_columns:
        raise SchemaMismatch(
            f"columns not in the table schema: {', '.join(unknown)}; "
            "request schema evolution to add them",
            unknown,
        )
    return by_lower, unknown


def _narrowing(src: T.DataType, dst: T.DataType) -> bool:
    numeric = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
    return isinstance(src, numeric) and isinstance(dst, numeric) and src != dst


def type_violations(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Values of ``df`` that do not fit the column types of ``schema``.

    Columns match by name without regard to case.  A value is bad when it
    is not NULL and casting it gives NULL ('JUNK' as an integer), or when
    a numeric cast changes it (2.7 into an integer).  ISO-8601 strings
    are valid timestamps.  Result: one row per bad value with
    ``column_name`` and ``bad_value`` (as text).
    """
    by_lower, _ = _resolve(df, schema, allow_new_columns=True)
    src_types = {f.name: f.dataType for f in df.schema.fields}
    checks = []
    for field in schema.fields:
        src_name = by_lower.get(field.name.lower())
        if src_name is None:
            continue
        src_type = src_types[src_name]
        if src_type == field.dataType:
            continue
        src = F.col(src_name)
        cast = src.try_cast(field.dataType)
        bad = src.isNotNull() & cast.isNull()
        if _narrowing(src_type, field.dataType):
            bad = bad | (src.isNotNull() & cast.isNotNull() & (cast.cast(src_type) != src))
        checks.append(
            F.when(bad, F.struct(F.lit(field.name).alias("column_name"), src.cast("string").alias("bad_value")))
        )
    if not checks:
        return df.sparkSession.createDataFrame([], "column_name string, bad_value string")
    return (
        df.select(F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("v"))
        .select("v.column_name", "v.bad_value")
    )


def conform(df: DataFrame, schema: T.StructType, allow_new_columns: bool = False) -> tuple[DataFrame, list[str]]:
    """Align ``df`` to ``schema`` by name (case-insensitive) and cast.

    Omitted columns become NULL.  Unknown columns are rejected unless
    ``allow_new_columns``; then they are kept after the table's columns
    and returned as the second element.  Raises ``SchemaMismatch`` when a
    value does not fit its column type; the error names the columns.
    """
    by_lower, unknown = _resolve(df, schema, allow_new_columns)
    src_types = {c.lower(): t for c, t in ((f.name, f.dataType) for f in df.schema.fields)}
    needs_check = any(
        f.name.lower() in src_types and src_types[f.name.lower()] != f.dataType for f in schema.fields
    )
    bad = type_violations(df, schema) if needs_check else None
    if bad is not None and not bad.isEmpty():
        sample = bad.limit(5).collect()
        cols = sorted(r["column_name"] for r in bad.select("column_name").distinct().collect())
        shown = "; ".join(f"{r['column_name']}={r['bad_value']!r}" for r in sample)
        raise SchemaMismatch(f"values do not fit the column types of {', '.join(cols)}: {shown}", cols)
    out = []
    for field in schema.fields:
        src_name = by_lower.get(field.name.lower())
        col = F.col(src_name) if src_name is not None else F.lit(None)
        out.append(col.cast(field.dataType).alias(field.name))
    out += [F.col(c) for c in unknown]
    return df.select(*out), unknown
