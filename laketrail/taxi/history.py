"""The versioned green trip table (GreenTaxis) and its change sequence.

The sequence, each step a version unless it fails:

    v0 create from the green trips, partitioned by vendor
    v1 overwrite with the same rows
       insert of a row whose vendor is not a number -> rejected
    v2 insert one literal trip (vendor 4)
    v3 append the new vendor-3 trips of the change file
    v4 set rate code 2 on vendor 4's trips
    v5 merge the rest of the change file (flag updates and new rows);
       rejected, with no version, if several change rows match one trip
       add a passenger rule of at most 6 -> rejected (counts reach 9)
    v6 add the passenger rule of at most 9
       insert of a 10-passenger trip -> rejected by the rule
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laketrail.operators.quality import RuleViolation, SchemaMismatch, type_violations
from laketrail.plans.versioned import MergeConflict, VersionedTable
from laketrail.taxi.schemas import GREEN, GREEN_COLUMNS, GREEN_MERGE_KEYS

TABLE_NAME = "GreenTaxis"
PARTITION_BY = ["VendorId"]

# The literal trip inserted by column list, in the 19 green columns'
# declared order; its times are UTC instants in ISO-8601 text.
INSERT_ROW = (
    4, "2025-01-01T00:00:00.000Z", "2025-01-01T00:15:34.000Z", "N", 1, 145, 148, 1, 2.9,
    100.0, 15.3, 13.0, 0.5, 0.5, 1.0, 0.0, 140.0, 1, 1,
)

# The same trip with a vendor that is not a number and other times; its
# insert must be rejected by the column types.
BAD_TYPE_ROW = (
    "JUNK", "2019-12-01T00:00:00.000Z", "2019-12-01T00:15:34.000Z", "N", 1, 145, 148, 1, 2.9,
    100.0, 15.3, 13.0, 0.5, 0.5, 1.0, 0.0, 140.0, 1, 1,
)

# The literal trip with 10 passengers; rejected once the passenger rule holds.
TOO_MANY_PASSENGERS_ROW = INSERT_ROW[:7] + (10,) + INSERT_ROW[8:]

RULE_NAME = "PassengerCountCheck"
RULE_AT_MOST_6 = "passenger_count IS NULL OR passenger_count <= 6"
RULE_AT_MOST_9 = "passenger_count IS NULL OR passenger_count <= 9"

NEW_VENDOR = 3
UPDATE_SET = {"RatecodeID": "2"}
UPDATE_WHERE = "VendorId = 4"
MERGE_UPDATES = ["store_and_fwd_flag"]
DELETE_WHERE = "trip_distance <= 0"


def open_table(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, root, TABLE_NAME)


def create_green_table(spark: SparkSession, root: str, green: DataFrame) -> VersionedTable:
    """GreenTaxis at version 0 holding ``green``, partitioned by vendor."""
    table = open_table(spark, root)
    table.create(green, PARTITION_BY, schema=GREEN)
    return table


def literal_rows_frame(spark: SparkSession, rows) -> DataFrame:
    """Literal rows as text columns named after the green columns."""
    text = [tuple(None if v is None else str(v) for v in r) for r in rows]
    return spark.createDataFrame(text, ", ".join(f"`{c}` string" for c in GREEN_COLUMNS))


def new_trips(changes: DataFrame, state: DataFrame) -> DataFrame:
    """Change rows of the new vendor whose merge keys match no row of
    ``state`` (plain equality, so a NULL key never matches)."""
    candidates = changes.where(F.col("VendorId") == NEW_VENDOR)
    return candidates.join(state.select(*GREEN_MERGE_KEYS), GREEN_MERGE_KEYS, "left_anti").select(*changes.columns)


@dataclass
class ScenarioResult:
    table: VersionedTable
    rejected: list[str]


def run_scenario(spark: SparkSession, root: str, green: DataFrame, changes: DataFrame) -> ScenarioResult:
    """Replay the change sequence on a new table under ``root``."""
    rejected = []
    table = create_green_table(spark, root, green)
    table.overwrite(green)
    try:
        table.insert_values([BAD_TYPE_ROW])
    except SchemaMismatch as exc:
        rejected.append(f"insert: {exc}")
    table.insert_values([INSERT_ROW])
    appended = new_trips(changes, table.read())
    table.append(appended)
    table.update(UPDATE_SET, UPDATE_WHERE)
    before_append = table.read(version=2)
    remaining = changes.exceptAll(new_trips(changes, before_append))
    try:
        table.merge(remaining, GREEN_MERGE_KEYS, MERGE_UPDATES)
    except MergeConflict as exc:
        rejected.append(f"merge: {exc}")
    try:
        table.add_constraint(RULE_NAME, RULE_AT_MOST_6)
    except RuleViolation as exc:
        rejected.append(f"constraint: {exc}")
    table.add_constraint(RULE_NAME, RULE_AT_MOST_9)
    try:
        table.insert_values([TOO_MANY_PASSENGERS_ROW])
    except RuleViolation as exc:
        rejected.append(f"insert: {exc}")
    return ScenarioResult(table, rejected)


def version_summary(table: VersionedTable) -> DataFrame:
    """version, operation and row count of each committed version."""
    return table.history().select("version", "operation", "num_rows").orderBy("version")


def attempt_rules(table: VersionedTable, name: str, expressions: list[str]) -> DataFrame:
    """Try to add each rule in turn; one row per attempt with the number of
    existing rows that break it and whether it was added."""
    rows = []
    for expression in expressions:
        try:
            table.add_constraint(name, expression)
            rows.append((name, expression, 0, True))
        except RuleViolation as exc:
            rows.append((name, expression, int(exc.counts.get(name, 0)), False))
    return table.spark.createDataFrame(
        rows, "constraint_name string, expression string, violations bigint, added boolean"
    )


def checked_writes(table: VersionedTable, writes: list[DataFrame]) -> DataFrame:
    """Append each frame in turn under the table's rules; one row per write
    with rows offered, violating rows and whether it committed."""
    rows = []
    for i, df in enumerate(writes, start=1):
        try:
            before = table.latest_version()
            table.append(df, operation="write")
            offered = int(table.history_entry(table.latest_version())["rows_inserted"])
            rows.append((i, offered, 0, table.latest_version() > before))
        except RuleViolation as exc:
            broken = sum(v for k, v in exc.counts.items() if k is not None)
            rows.append((i, int(exc.counts.get(None, 0)), int(broken), False))
    return table.spark.createDataFrame(
        rows, "write_no int, rows_offered bigint, violations bigint, committed boolean"
    )


def rejected_values(spark: SparkSession, table: VersionedTable, rows) -> DataFrame:
    """Attempt a literal insert; return the values that do not fit the
    column types (the insert itself is rejected and adds no version)."""
    attempt = literal_rows_frame(spark, rows)
    try:
        table.insert_values(rows)
    except SchemaMismatch:
        pass
    return type_violations(attempt, table.schema())
