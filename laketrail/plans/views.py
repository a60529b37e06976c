"""Materialized views: stored query results with declared schemas, row
rules, partitioning and comments, refreshed as a whole.

A refresh

1. builds the view's DataFrame (reading upstream views' stored results),
2. fits it to the declared schema by name (types cast, order restored),
3. counts violations of every rule in one aggregation and aborts on a
   fail rule before anything is written,
4. writes the rows that pass the drop rules to a new folder, and
5. repoints the catalog table at that folder.

Because each refresh lands in its own folder and the table only moves
after the write succeeds, a failed refresh leaves the previous result
readable.  Per-rule counts of every refresh, failed ones included, are
appended to a refresh log table.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from laketrail.operators.quality import (
    DROP,
    Rule,
    RuleViolation,
    keep_passing,
    raise_on_fail_rules,
    violation_counts,
)
from laketrail.plans.catalog import _literal, _quote, ensure_database

DECLARED_COLUMNS_PROPERTY = "laketrail.declared_columns"

LOG_SCHEMA = T.StructType(
    [
        T.StructField("refresh_id", T.StringType()),
        T.StructField("view", T.StringType()),
        T.StructField("refreshed_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("rule", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("input_rows", T.LongType()),
        T.StructField("violations", T.LongType()),
    ]
)


@dataclass
class View:
    """Definition of a stored dataset."""

    name: str
    build: Callable[["ViewStore"], DataFrame]
    schema: T.StructType | None = None
    rules: Sequence[Rule] = ()
    partition_by: Sequence[str] = ()
    comment: str | None = None
    # Deals the rows to be written to tasks, each of which writes its own files.
    arrange: Callable[[DataFrame], DataFrame] | None = None


@dataclass
class RefreshResult:
    view: str
    ok: bool
    counts: dict = field(default_factory=dict)
    error: str | None = None
    location: str | None = None


def fit_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns by name (case-insensitive), cast to the
    declared types and carry the declared comments."""
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for f in schema.fields:
        src = by_lower.get(f.name.lower())
        if src is None:
            raise ValueError(f"query does not produce declared column {f.name!r}")
        cols.append(F.col(src).cast(f.dataType).alias(f.name, metadata=f.metadata))
    return df.select(*cols)


def _column_ddl(schema: T.StructType) -> str:
    parts = []
    for f in schema.fields:
        text = f"`{f.name}` {f.dataType.simpleString()}"
        comment = f.metadata.get("comment") if f.metadata else None
        if comment:
            text += f" COMMENT {_literal(comment)}"
        parts.append(text)
    return ", ".join(parts)


class ViewStore:
    """Stored views of one database, with their data under ``root``."""

    def __init__(self, spark: SparkSession, database: str, root: str):
        self.spark = spark
        self.database = database
        self.root = root.rstrip("/")
        self._pending_log: list[tuple] = []
        self._buffer_log = False
        ensure_database(spark, database, f"{self.root}/{database}.db")

    def table_name(self, view: str) -> str:
        return f"{self.database}.{view}"

    def exists(self, view: str) -> bool:
        return self.spark.catalog.tableExists(self.table_name(view))

    def declared_columns(self, view: str) -> list[str]:
        props = self.spark.sql(f"SHOW TBLPROPERTIES {_quote(self.table_name(view))}").collect()
        for row in props:
            if row["key"] == DECLARED_COLUMNS_PROPERTY:
                return row["value"].split(",")
        return self.spark.table(self.table_name(view)).columns

    def read(self, view: str) -> DataFrame:
        """The stored result, columns in declared order."""
        return self.spark.table(self.table_name(view)).select(*self.declared_columns(view))

    def refresh(self, view: View, refreshed_at: dt.datetime | None = None) -> RefreshResult:
        """Recompute and publish ``view``.  Raises ``RuleViolation`` (after
        logging the counts) when a fail rule is broken; the previous
        result stays in place."""
        refresh_id = uuid.uuid4().hex[:12]
        when = refreshed_at or dt.datetime.now(dt.timezone.utc)
        df = view.build(self)
        if view.schema is not None:
            df = fit_to_schema(df, view.schema)
        counts: dict = {}
        if view.rules:
            counts = violation_counts(df, view.rules)
            try:
                raise_on_fail_rules(counts, view.rules, f"refresh of {view.name}")
            except RuleViolation:
                self._log(refresh_id, view, when, "failed", counts)
                raise
            df = keep_passing(df, [r for r in view.rules if r.action == DROP])
        location = f"{self.root}/{view.name}/refresh-{refresh_id}"
        writer_df = df.hint("rebalance", *view.partition_by) if view.partition_by else df
        writer_df = view.arrange(df) if view.arrange else writer_df
        writer = writer_df.write.mode("overwrite")
        if view.partition_by:
            writer = writer.partitionBy(*view.partition_by)
        writer.parquet(location)
        self._publish(view, df.schema, location)
        self._log(refresh_id, view, when, "ok", counts)
        return RefreshResult(view.name, True, counts, None, location)

    def _publish(self, view: View, schema: T.StructType, location: str) -> None:
        name = _quote(self.table_name(view.name))
        if self.exists(view.name):
            stored = self.spark.table(self.table_name(view.name))
            same = {(f.name, f.dataType) for f in stored.schema} == {(f.name, f.dataType) for f in schema}
            if same and not view.partition_by:
                # One catalog update moves readers to the new folder.
                self.spark.sql(f"ALTER TABLE {name} SET LOCATION {_literal(location)}")
                self.spark.sql(f"REFRESH TABLE {name}")
                return
        # Other columns, or partitions whose folders the catalog records, need a
        # new table.  It is complete before the old one goes.  The tables are
        # external: dropping one leaves every refresh's files in place.
        final, name = name, _quote(self.table_name(f"{view.name}_{uuid.uuid4().hex[:8]}"))
        ddl = f"CREATE TABLE {name} ({_column_ddl(schema)}) USING parquet"
        if view.partition_by:
            ddl += f" PARTITIONED BY ({', '.join(f'`{c}`' for c in view.partition_by)})"
        ddl += f" LOCATION {_literal(location)}"
        if view.comment:
            ddl += f" COMMENT {_literal(view.comment)}"
        ddl += f" TBLPROPERTIES ({_literal(DECLARED_COLUMNS_PROPERTY)} = {_literal(','.join(schema.fieldNames()))})"
        self.spark.sql(ddl)
        if view.partition_by:
            self.spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        self.spark.sql(f"DROP TABLE IF EXISTS {final}")
        self.spark.sql(f"ALTER TABLE {name} RENAME TO {final}")

    def _log(self, refresh_id: str, view: View, when: dt.datetime, status: str, counts: dict) -> None:
        rows = [
            (refresh_id, view.name, when, status, r.name, r.action, counts.get(None), counts.get(r.name))
            for r in view.rules
        ] or [(refresh_id, view.name, when, status, None, None, None, None)]
        self._pending_log.extend(rows)
        if not self._buffer_log:
            self.flush_log()

    @contextmanager
    def batched_log(self) -> Iterator[None]:
        """Collect refresh records made inside the block and append them to
        the refresh log in one write at its end."""
        self._buffer_log = True
        try:
            yield
        finally:
            self._buffer_log = False
            self.flush_log()

    def record_failure(self, view: View, when: dt.datetime) -> None:
        """Record a refresh that failed before its rules were counted."""
        self._log(uuid.uuid4().hex[:12], view, when, "failed", {})

    def flush_log(self) -> None:
        """Append the buffered refresh records to the refresh log table."""
        if self._pending_log:
            rows, self._pending_log = self._pending_log, []
            self.spark.createDataFrame(rows, LOG_SCHEMA).write.mode("append").parquet(
                f"{self.root}/_refresh_log"
            )

    def refresh_log(self) -> DataFrame:
        """Every recorded refresh with its per-rule counts."""
        return self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.root}/_refresh_log")


def refresh_in_order(store: ViewStore, views: Sequence[View], depends_on: dict[str, Sequence[str]],
                     refreshed_at: dt.datetime | None = None) -> list[RefreshResult]:
    """Refresh views in the given (dependency) order.  A failed view keeps
    its previous result and every view that depends on it, directly or
    not, is skipped and keeps its previous result too; independent views
    still refresh.  Returns one result per view."""
    failed: set[str] = set()
    results = []
    with store.batched_log():
        for view in views:
            blocked = [d for d in depends_on.get(view.name, ()) if d in failed]
            if blocked:
                failed.add(view.name)
                results.append(RefreshResult(view.name, False, {}, f"skipped: upstream failed ({', '.join(blocked)})"))
                continue
            try:
                results.append(store.refresh(view, refreshed_at))
            except RuleViolation as exc:
                failed.add(view.name)
                results.append(RefreshResult(view.name, False, exc.counts, str(exc)))
            except Exception as exc:
                # Any other failure (unreadable input, a bad query) is also
                # confined to this dataset and the ones that depend on it.
                failed.add(view.name)
                store.record_failure(view, refreshed_at or dt.datetime.now(dt.timezone.utc))
                results.append(RefreshResult(view.name, False, {}, f"{type(exc).__name__}: {exc}"))
    return results
