"""Tables with versions: every change is a new version, and any committed
version stays readable.

Under the table's root folder:

* ``data/_write=<id>/<partition folders>/`` holds the rows that one write
  stored, as ordinary Parquet.  Stored folders never change.
* ``_history/`` is a small Parquet table with one row per version: time,
  operation, row counts, schema, partitioning, constraints, and the folders
  that make up the state with the number of rows in each.

Reading a version is one scan of its folders.  An append adds folders.  An
update, delete or merge first finds the folders with matching rows, then
writes these anew and keeps all others, so a condition or merge key on a
partition column leaves the other partitions unread.  Choose partition
columns with at most some thousands of values.

Rows are written first, checked where they lie, and only then named by a
history row.  A write that fails or breaks a constraint leaves files that no
version names.  One writer at a time; there are no concurrent commits.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from laketrail.operators.quality import FAIL, Rule, RuleViolation, conform, violation_counts

WRITE = "_write"

# A merge reads only the partitions whose values occur in the source when
# there are at most this many such values.
PRUNE_MAX_VALUES = 10_000

HISTORY_COLUMNS = (
    "version bigint, timestamp timestamp, operation string, num_rows bigint, rows_inserted bigint, "
    "rows_updated bigint, rows_deleted bigint, schema_json string, partition_by array<string>, "
    "constraints map<string, string>, parameters map<string, string>, folders map<string, bigint>"
)


class VersionNotFound(Exception):
    """The requested version or time has no committed state."""


class MergeConflict(Exception):
    """Several source rows matched the same target row."""


def _expr(e: str | Column) -> Column:
    return F.expr(e) if isinstance(e, str) else e


def _folder() -> Column:
    """The stored folder of a row, from its write's folder on (URL-encoded)."""
    return F.regexp_extract("_metadata.file_path", f"({WRITE}=.*)/[^/]*$", 1)


class VersionedTable:
    """A table with history and time travel, stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str, name: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.name = name or self.root.rsplit("/", 1)[-1]
        self.data_root = f"{self.root}/data"
        self._versions: list[dict] | None = None
        self._in_sql = False

    # ------------------------------------------------------------------
    # History

    def _entries(self) -> list[dict]:
        if self._versions is None:
            try:
                rows = self.spark.read.schema(HISTORY_COLUMNS).parquet(f"{self.root}/_history").collect()
            except AnalysisException as exc:
                if exc.getCondition() != "PATH_NOT_FOUND":
                    raise
                rows = []  # never committed
            self._versions = sorted((r.asDict() for r in rows), key=lambda r: r["version"])
        return self._versions

    def reload(self) -> None:
        """Forget the cached history; the next call reads it from storage."""
        self._versions = None

    def exists(self) -> bool:
        return bool(self._entries())

    def history_entry(self, version: int | None = None) -> dict:
        """The history row of a committed version, by default the latest."""
        found = [r for r in self._entries() if version is None or r["version"] == version]
        if not found:
            raise VersionNotFound(f"table {self.name} has no version" + ("" if version is None else f" {version}"))
        return found[-1]

    def latest_version(self) -> int:
        return self.history_entry()["version"]

    def schema(self, version: int | None = None) -> T.StructType:
        return T.StructType.fromJson(json.loads(self.history_entry(version)["schema_json"]))

    def history(self) -> DataFrame:
        """One row per committed operation, newest first."""
        rows = [tuple(r.values()) for r in reversed(self._entries())]
        return self.spark.createDataFrame(rows, HISTORY_COLUMNS)

    def version_at(self, timestamp: dt.datetime) -> int:
        """The latest version committed at or before ``timestamp``."""
        utc = dt.timezone.utc
        found = [r["version"] for r in self._entries() if r["timestamp"].astimezone(utc) <= timestamp.astimezone(utc)]
        if not found:
            raise VersionNotFound(f"table {self.name} has no version at or before {timestamp}")
        return found[-1]

    # ------------------------------------------------------------------
    # Reads

    def _scan(self, folders: Sequence[str], schema: T.StructType) -> DataFrame:
        """The rows of stored folders; columns they lack are NULL."""
        if not folders:
            return self.spark.createDataFrame([], schema)
        stored = self.spark.read.schema(T.StructType([*schema.fields, T.StructField(WRITE, T.StringType())]))
        rows = stored.option("basePath", self.data_root).parquet(*[f"{self.data_root}/{f}" for f in folders])
        return rows.select(*schema.fieldNames())

    def read(self, version: int | None = None, timestamp: dt.datetime | None = None) -> DataFrame:
        """The state after ``version`` (or at ``timestamp``); latest by default."""
        if timestamp is not None:
            version = self.version_at(timestamp)
        return self._scan(list(self.history_entry(version)["folders"]), self.schema(version))

    def register(self, version: int | None = None) -> None:
        """Make the table readable in SQL under its name, which then follows
        later changes made here; a given version is readable under
        ``<name>_version_<version>`` and stays as it is."""
        if version is None:
            self._in_sql = True
            self.read().createOrReplaceTempView(self.name)
        else:
            self.read(version).createOrReplaceTempView(f"{self.name}_version_{version}")

    def diff(self, from_version: int, to_version: int) -> DataFrame:
        """Bag difference between two states: rows of ``to_version`` not
        matched by an equal row of ``from_version`` (``change`` = 'insert')
        and the reverse ('delete').  Equal rows match one for one, NULLs
        equal.  Folders that both states share aren't read."""
        schema = self.schema(to_version)
        before, after = (self.history_entry(v)["folders"] for v in (from_version, to_version))
        old = self._scan([f for f in before if f not in after], schema)
        new = self._scan([f for f in after if f not in before], schema)
        return new.exceptAll(old).select(F.lit("insert").alias("change"), "*").unionByName(
            old.exceptAll(new).select(F.lit("delete").alias("change"), "*")
        )

    # ------------------------------------------------------------------
    # Writes

    def _store(self, rows: DataFrame, partition_by: Sequence[str], constraints: Mapping[str, str],
               max_rows_per_file: int = 0) -> dict[str, int]:
        """Write rows to new folders and return each folder with its number of
        rows.  Raises ``RuleViolation`` if stored rows break a constraint.
        The check reads only the constraints' columns of what was written."""
        write = f"{WRITE}={uuid.uuid4().hex}"
        rows.write.partitionBy(*partition_by).option("maxRecordsPerFile", max_rows_per_file).parquet(
            f"{self.data_root}/{write}")
        rules = [Rule(n, e, FAIL) for n, e in constraints.items()]
        broken = [F.count_if(~r.holds()).alias(f"_broken{i}") for i, r in enumerate(rules)]
        found = self._scan([write], rows.schema).groupBy(_folder().alias("_folder")).agg(
            F.count(F.lit(1)).alias("_rows"), *broken).collect()
        folders = {unquote(r["_folder"]): r["_rows"] for r in found}
        counts = {r.name: sum(f[f"_broken{i}"] for f in found) for i, r in enumerate(rules)}
        if any(counts.values()):
            detail = ", ".join(f"{n} ({c} rows)" for n, c in counts.items() if c)
            raise RuleViolation(f"write to {self.name} rejected: constraint violated: {detail}",
                                {None: sum(folders.values()), **counts})
        return folders

    def _commit(self, operation: str, folders: Mapping[str, int], inserted: int = 0, updated: int = 0,
                deleted: int = 0, parameters: Mapping[str, object] | None = None, **changed: object) -> int:
        """Add the history row of a new version.  ``changed`` holds the schema,
        partitioning or constraints where they differ from the last version's."""
        last = self._entries()[-1] if self.exists() else {"version": -1}
        now = dt.datetime.now(dt.timezone.utc)
        if "timestamp" in last:
            now = max(now, last["timestamp"].astimezone(dt.timezone.utc) + dt.timedelta(milliseconds=1))
        entry = {
            "version": last["version"] + 1, "timestamp": now, "operation": operation,
            "num_rows": sum(folders.values()), "rows_inserted": inserted, "rows_updated": updated,
            "rows_deleted": deleted,
            **{k: changed.get(k, last.get(k)) for k in ("schema_json", "partition_by", "constraints")},
            "parameters": {k: str(v) for k, v in (parameters or {}).items()}, "folders": dict(folders),
        }
        self.spark.createDataFrame([tuple(entry.values())], HISTORY_COLUMNS).coalesce(1).write.mode("append").parquet(
            f"{self.root}/_history")
        self._versions = [*self._entries(), entry] if last["version"] >= 0 else [entry]
        if self._in_sql:
            self.register()
        return entry["version"]

    def overwrite(self, df: DataFrame, partition_by: Sequence[str] | None = None, operation: str = "overwrite",
                  schema: T.StructType | None = None) -> int:
        """Replace the contents (creating the table if needed); earlier
        versions stay readable."""
        last = self.history_entry() if self.exists() else {"partition_by": [], "constraints": {}}
        parts = last["partition_by"] if partition_by is None else list(partition_by)
        target = schema or df.schema
        rows, _ = conform(df, target)
        folders = self._store(rows, parts, last["constraints"])
        return self._commit(operation, folders, inserted=sum(folders.values()), schema_json=target.json(),
                            partition_by=parts, constraints=last["constraints"])

    def create(self, df: DataFrame, partition_by: Sequence[str] = (), schema: T.StructType | None = None) -> int:
        """Create the table at version 0; an existing table is an error."""
        if self.exists():
            raise ValueError(f"table {self.name} already exists")
        return self.overwrite(df, partition_by, operation="create", schema=schema)

    def append(self, df: DataFrame, evolve: bool = False, operation: str = "append") -> int:
        """Add rows without de-duplication.  Values must fit the column types
        (names match without regard to case, omitted columns are NULL).  A
        column the table lacks is an error unless ``evolve``; then it is
        added and earlier rows read it as NULL."""
        last = self.history_entry()
        schema = self.schema()
        rows, new_columns = conform(df, schema, allow_new_columns=evolve)
        folders = self._store(rows, last["partition_by"], last["constraints"])
        wider = T.StructType(schema.fields + [df.schema[c] for c in new_columns])
        return self._commit(operation, {**last["folders"], **folders}, inserted=sum(folders.values()),
                            parameters={"new_columns": ", ".join(new_columns)} if new_columns else None,
                            schema_json=wider.json())

    def insert_values(self, rows: Sequence[Sequence[object]], columns: Sequence[str] | None = None) -> int:
        """Insert literal rows by column list (all columns in declared order
        by default).  Text is coerced to the column types; text that does
        not fit (for example 'JUNK' as an integer) rejects the write."""
        names = list(columns) if columns else self.schema().fieldNames()
        text_schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
        as_text = [tuple(None if v is None else str(v) for v in row) for row in rows]
        return self.append(self.spark.createDataFrame(as_text, text_schema), operation="write")

    def _replace(self, touched: Sequence[str], rows: DataFrame) -> tuple[dict[str, int], int]:
        """Store ``rows`` in place of the touched folders.  Returns the new
        state's folders and by how many rows the table grew."""
        last = self.history_entry()
        stored = self._store(rows, last["partition_by"], last["constraints"])
        kept = {f: n for f, n in last["folders"].items() if f not in touched}
        return {**kept, **stored}, sum(stored.values()) - sum(last["folders"][f] for f in touched)

    def _matching(self, where: Column) -> dict[str, int]:
        """Folders of the latest state with rows where ``where`` is TRUE, and
        the number of these rows."""
        found = self.read().where(where).groupBy(_folder().alias("_folder")).count().collect() \
            if self.history_entry()["folders"] else []
        return {unquote(r["_folder"]): r["count"] for r in found}

    def update(self, assignments: Mapping[str, str | Column], where: str | Column) -> int:
        """Set columns on rows where ``where`` is TRUE (NULL leaves the row).
        Predicate and assignments all see the old row."""
        schema = self.schema()
        values = {column.lower(): _expr(value) for column, value in assignments.items()}
        missing = values.keys() - {f.name.lower() for f in schema.fields}
        if missing:
            raise ValueError(f"cannot update missing columns: {', '.join(sorted(missing))}")
        matching = self._matching(_expr(where))
        rows = self._scan(list(matching), schema).select(*[
            F.when(_expr(where), values[f.name.lower()].cast(f.dataType)).otherwise(F.col(f.name)).alias(f.name)
            if f.name.lower() in values else F.col(f.name) for f in schema.fields
        ])
        folders = self._replace(matching, rows)[0] if matching else self.history_entry()["folders"]
        return self._commit("update", folders, updated=sum(matching.values()))

    def delete(self, where: str | Column) -> int:
        """Remove rows where ``where`` is TRUE; NULL keeps the row."""
        matching = self._matching(_expr(where))
        rows = self._scan(list(matching), self.schema()).where(~F.coalesce(_expr(where), F.lit(False)))
        folders = self._replace(matching, rows)[0] if matching else self.history_entry()["folders"]
        return self._commit("delete", folders, deleted=sum(matching.values()))

    def merged_as(self, batch: str) -> int | None:
        """The version that merged the batch of that name, if any did."""
        return next((r["version"] for r in self._entries() if r["parameters"].get("batch") == batch), None)

    def merge(self, source: DataFrame, on: Sequence[str], update_columns: Sequence[str],
              insert_unmatched: bool = True, batch: str | None = None) -> int:
        """Merge ``source`` into the table.

        A source row matches a target row when all ``on`` columns are equal
        (plain equality: NULL never matches).  Every matched target row,
        duplicates included, takes ``update_columns`` from its source row
        (possibly NULL); other columns stay.  Source rows matching nothing
        are inserted whole when ``insert_unmatched``.  If several source
        rows match one target row nothing is committed and ``MergeConflict``
        is raised.  A named ``batch`` is merged once; merging it again
        returns the version that holds it.

        The source is stored beside the table first, so it is computed once.
        """
        if batch is not None and self.merged_as(batch) is not None:
            return self.merged_as(batch)
        schema = self.schema()
        names = schema.fieldNames()
        staged = f"{self.root}/_sources/{uuid.uuid4().hex}"
        conform(source, schema)[0].write.parquet(staged)
        incoming = self.spark.read.schema(schema).parquet(staged)

        # One pass over the merge keys tells which folders have matches, how
        # many, and whether a target row has several.
        target = self.merge_target(incoming, on)
        keys = incoming.groupBy(*on).agg(F.count(F.lit(1)).alias("_sources"))
        found = target.select(*on, _folder().alias("_folder")).join(keys, list(on)).groupBy("_folder").agg(
            F.count(F.lit(1)).alias("_matched"), F.max("_sources").alias("_most")).collect() \
            if self.history_entry()["folders"] else []
        if any(r["_most"] > 1 for r in found):
            raise MergeConflict(f"merge into {self.name}: several source rows match the same target row")
        matching = {unquote(r["_folder"]): r["_matched"] for r in found}

        news = incoming.select(*on, *[F.col(c).alias(f"_new_{c}") for c in update_columns], F.lit(True).alias("_hit"))
        rows = self._scan(list(matching), schema).join(news, list(on), "left").select(*[
            F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in update_columns else F.col(c)
            for c in names
        ])
        if insert_unmatched:
            rows = rows.unionByName(incoming.join(target.select(*on), list(on), "left_anti").select(*names))
        folders, grown = self._replace(matching, rows)
        return self._commit("merge", folders, inserted=grown, updated=sum(matching.values()),
                            parameters={"batch": batch} if batch is not None else None)

    def merge_target(self, source: DataFrame, on: Sequence[str]) -> DataFrame:
        """The latest state, limited to what ``source`` can match: a merge key
        that is also a partition column restricts the scan to the partitions
        whose values occur in the source (NULL never matches), when there are
        at most ``PRUNE_MAX_VALUES`` such values."""
        target = self.read()
        for key in [k for k in on if k in self.history_entry()["partition_by"]]:
            values = source.where(F.col(key).isNotNull()).select(key).distinct().limit(PRUNE_MAX_VALUES + 1)
            found = [r[0] for r in values.collect()]
            if len(found) <= PRUNE_MAX_VALUES:
                target = target.where(F.col(key).isin(found))
        return target

    def add_constraint(self, name: str, expression: str) -> int:
        """Record a row rule after checking that every current row passes it.
        A rule with violations is not added and creates no version."""
        violations = violation_counts(self.read(), [Rule(name, expression, FAIL)])[name]
        if violations:
            raise RuleViolation(
                f"cannot add constraint {name} to {self.name}: {violations} existing rows violate it",
                {name: violations},
            )
        last = self.history_entry()
        return self._commit("add constraint", last["folders"], parameters={"name": name, "expr": expression},
                            constraints={**last["constraints"], name: expression})

    def compact(self, target_rows_per_file: int | None = None) -> int:
        """Rewrite the latest state in fewer files: one file per partition
        value, or about ``target_rows_per_file`` rows per file.  Rows are
        unchanged; earlier versions stay readable."""
        last = self.history_entry()
        parts, names = last["partition_by"], self.schema().fieldNames()
        state = self.read()
        if not target_rows_per_file:
            laid_out = state.repartition(*parts) if parts else state.coalesce(1)
        elif parts and last["folders"]:
            # Each partition value gets as many writers as its size needs.  Rows
            # are dealt out by where they lie, so copies don't share a writer.
            # NULL is a partition value too, so the sizes join is NULL-safe.
            sizes = state.groupBy(*[F.col(p).alias(f"_{i}") for i, p in enumerate(parts)]).agg(
                F.ceil(F.count(F.lit(1)) / target_rows_per_file).alias("_files"))
            placed = state.select("*", F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("_place"))
            same = [F.col(p).eqNullSafe(F.col(f"_{i}")) for i, p in enumerate(parts)]
            laid_out = placed.join(sizes, same).repartition(*parts, F.pmod("_place", "_files")).select(*names)
        else:
            laid_out = state.repartition(max(1, -(-last["num_rows"] // target_rows_per_file)))
        folders = self._store(laid_out, parts, {}, target_rows_per_file or 0)
        return self._commit("optimize", folders, parameters={"target_rows_per_file": target_rows_per_file})

    def file_counts(self, version: int | None = None) -> DataFrame:
        """Data files holding each partition's rows at ``version``."""
        entry = self.history_entry(version)
        files = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").option(
            "pathGlobFilter", "*.parquet").load([f"{self.data_root}/{f}" for f in entry["folders"]]).select("path")
        parts = [F.regexp_extract("path", f"/{p}=([^/]*)/", 1).alias(p) for p in entry["partition_by"]]
        return files.groupBy(*parts).agg(F.count(F.lit(1)).alias("files"))
