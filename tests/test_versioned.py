"""Versioned table semantics: versions, failures, time travel, merge rules,
compaction, schema evolution, and a property test against a Python bag."""

import datetime as dt
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from laketrail.operators.quality import RuleViolation, SchemaMismatch
from laketrail.plans.versioned import MergeConflict, VersionedTable, VersionNotFound
from laketrail.session import run_dir
from laketrail.taxi import history
from laketrail.taxi.schemas import GREEN, GREEN_MERGE_KEYS
from tests.rows import ALL_NULL, frame, trip


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def new_table(spark, rows, partition_by=("VendorId",)):
    table = VersionedTable(spark, run_dir(spark, "test-table"), "t")
    table.create(frame(spark, rows), list(partition_by), schema=GREEN)
    return table


def test_versions_start_at_zero_and_failures_leave_none(spark):
    rows = [trip(), trip(), ALL_NULL, trip(vendor=None)]
    table = new_table(spark, rows)
    assert table.latest_version() == 0
    with pytest.raises(SchemaMismatch) as err:
        table.insert_values([history.BAD_TYPE_ROW])
    assert "VendorId" in str(err.value)
    assert table.latest_version() == 0
    table.insert_values([history.INSERT_ROW])
    assert table.latest_version() == 1
    assert bag(table.read(version=0)) == bag(frame(spark, rows))
    inserted = [r for r in table.read().collect() if r["VendorId"] == 4][0]
    assert inserted["lpep_pickup_datetime"].astimezone(dt.timezone.utc) == dt.datetime(
        2025, 1, 1, tzinfo=dt.timezone.utc)
    assert inserted["ehail_fee"] == 1.0


def test_update_sees_old_row_and_null_predicate_keeps_row(spark):
    table = new_table(spark, [trip(vendor=4, rate=1), trip(vendor=None, rate=3), trip(vendor=2, rate=5)])
    table.update({"RatecodeID": "RatecodeID + 1", "VendorId": "VendorId * 10"}, "VendorId = 4")
    got = sorted((r["VendorId"] or 0, r["RatecodeID"]) for r in table.read().collect())
    assert got == [(0, 3), (2, 5), (40, 2)]
    assert table.history_entry(1)["operation"] == "update"


def test_delete_keeps_null_predicate_rows(spark):
    table = new_table(spark, [trip(distance=0.0), trip(distance=None), ALL_NULL, trip(distance=2.0)])
    table.delete("trip_distance <= 0")
    assert table.read().count() == 3
    assert table.read(version=0).count() == 4
    assert table.history_entry(1)["rows_deleted"] == 1


def test_merge_updates_matches_and_inserts_the_rest(spark):
    target = [trip(flag="N", pu=1), trip(flag="N", pu=1), trip(flag="N", pu=2)]
    source = [trip(flag="Y", pu=1), trip(flag="Y", pu=9), trip(vendor=None, flag="Y", pu=2)]
    table = new_table(spark, target)
    table.merge(frame(spark, source), GREEN_MERGE_KEYS, ["store_and_fwd_flag"])
    got = Counter((r["VendorId"], r["PULocationID"], r["store_and_fwd_flag"]) for r in table.read().collect())
    assert got == {(2, 1, "Y"): 2, (2, 2, "N"): 1, (2, 9, "Y"): 1, (None, 2, "Y"): 1}
    assert table.history_entry(1)["num_rows"] == 5


def test_merge_with_two_matching_source_rows_fails_and_changes_nothing(spark):
    table = new_table(spark, [trip(pu=1)])
    source = frame(spark, [trip(flag="Y", pu=1), trip(flag=None, pu=1, tip=3.0)])
    with pytest.raises(MergeConflict):
        table.merge(source, GREEN_MERGE_KEYS, ["store_and_fwd_flag"])
    assert table.latest_version() == 0


def test_constraints_check_existing_and_incoming_rows(spark):
    table = new_table(spark, [trip(passengers=9), trip(passengers=None)])
    with pytest.raises(RuleViolation):
        table.add_constraint("PassengerCountCheck", history.RULE_AT_MOST_6)
    assert table.latest_version() == 0
    table.add_constraint("PassengerCountCheck", history.RULE_AT_MOST_9)
    with pytest.raises(RuleViolation):
        table.insert_values([history.TOO_MANY_PASSENGERS_ROW])
    assert table.latest_version() == 1
    table.append(frame(spark, [trip(passengers=None), trip(passengers=9)]))
    assert table.read().count() == 4


def test_time_travel_by_version_and_time(spark):
    table = new_table(spark, [trip()])
    table.append(frame(spark, [trip(tip=5.0)]))
    hist = {r["version"]: r["timestamp"] for r in table.history().collect()}
    assert hist[1] > hist[0]
    assert table.read(timestamp=hist[0]).count() == 1
    assert table.read(timestamp=hist[1] + dt.timedelta(hours=1)).count() == 2
    with pytest.raises(VersionNotFound):
        table.read(timestamp=hist[0] - dt.timedelta(hours=1))
    with pytest.raises(VersionNotFound):
        table.read(version=7)


def test_diff_reports_updated_rows_as_delete_and_insert(spark):
    table = new_table(spark, [trip(flag="N", pu=1), trip(flag=None, pu=2)])
    table.merge(frame(spark, [trip(flag="Y", pu=1), trip(flag=None, pu=2)]), GREEN_MERGE_KEYS,
                ["store_and_fwd_flag"])
    got = Counter((r["change"], r["store_and_fwd_flag"]) for r in table.diff(0, 1).collect())
    assert got == {("delete", "N"): 1, ("insert", "Y"): 1}


def test_compaction_keeps_rows_and_reduces_files(spark):
    table = new_table(spark, [trip(vendor=1), trip(vendor=2), ALL_NULL])
    for i in range(3):
        table.append(frame(spark, [trip(vendor=1, tip=float(i)), trip(vendor=2, tip=float(i))]))
    before = bag(table.read())
    files_before = {r["VendorId"]: r["files"] for r in table.file_counts().collect()}
    table.compact()
    files_after = {r["VendorId"]: r["files"] for r in table.file_counts().collect()}
    assert bag(table.read()) == before
    assert all(files_after[k] == 1 for k in files_after)
    assert sum(files_after.values()) < sum(files_before.values())
    assert table.history_entry(table.latest_version())["operation"] == "optimize"
    assert bag(table.read(version=1)).total() == 5


def test_schema_evolution_only_on_request(spark):
    table = new_table(spark, [trip()], partition_by=())
    with_note = T.StructType(GREEN.fields + [T.StructField("note", T.StringType())])
    extra = spark.createDataFrame([tuple(trip(tip=7.0)) + ("hello",)], with_note)
    with pytest.raises(SchemaMismatch):
        table.append(extra)
    assert table.latest_version() == 0
    table.append(extra, evolve=True)
    rows = table.read().collect()
    assert table.read().columns[-1] == "note"
    assert sorted(r["note"] or "" for r in rows) == ["", "hello"]


def test_enforce_schema_reports_bad_values(spark):
    table = new_table(spark, [trip()])
    bad = history.rejected_values(spark, table, [history.BAD_TYPE_ROW]).collect()
    assert [(r["column_name"], r["bad_value"]) for r in bad] == [("VendorId", "JUNK")]
    assert table.latest_version() == 0
    narrowing = spark.createDataFrame([(2.7,)], "passenger_count double")
    with pytest.raises(SchemaMismatch):
        table.append(narrowing)


OPS = st.lists(
    st.tuples(st.sampled_from(["append", "delete", "update"]), st.integers(min_value=0, max_value=3)),
    min_size=1, max_size=4,
)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(OPS)
def test_random_changes_match_a_python_bag(spark, ops):
    model = Counter({(1, 0): 2, (2, 1): 1, (None, 2): 1})
    table = VersionedTable(spark, run_dir(spark, "prop-table"), "p")
    schema = "VendorId int, passenger_count int"

    def to_frame(counter):
        return spark.createDataFrame([k for k, n in counter.items() for _ in range(n)], schema)

    table.create(to_frame(model), ["VendorId"])
    for op, value in ops:
        if op == "append":
            table.append(to_frame(Counter({(value % 3, value): 1})))
            model[(value % 3, value)] += 1
        elif op == "delete":
            table.delete(f"passenger_count = {value}")
            model = Counter({k: n for k, n in model.items() if k[1] != value})
        else:
            table.update({"passenger_count": f"passenger_count + 10"}, f"VendorId = {value % 3}")
            updated = Counter()
            for (v, p), n in model.items():
                updated[(v, p + 10) if v == value % 3 else (v, p)] += n
            model = updated
        assert bag(table.read()) == +model


def test_reopened_table_reads_every_version_from_storage(spark):
    table = new_table(spark, [trip(), trip(pu=3)])
    table.update({"store_and_fwd_flag": "'Y'"}, "PULocationID = 3")
    table.delete("PULocationID = 74")
    reopened = VersionedTable(spark, table.root, "t")
    assert reopened.latest_version() == 2
    assert [r["operation"] for r in reopened.history().collect()] == ["delete", "update", "create"]
    for v in range(3):
        assert bag(reopened.read(version=v)) == bag(table.read(version=v))
    assert [r["store_and_fwd_flag"] for r in reopened.read().collect()] == ["Y"]


def test_compaction_to_a_target_size_spreads_large_partitions(spark):
    rows = [trip(vendor=1, tip=float(i)) for i in range(40)] + [trip(vendor=None, tip=float(i)) for i in range(10)]
    table = new_table(spark, rows)
    before = bag(table.read())
    table.compact(target_rows_per_file=10)
    files = {r["VendorId"]: r["files"] for r in table.file_counts().collect()}
    assert bag(table.read()) == before
    assert files["1"] >= 2


def test_change_sequence_skips_a_conflicting_merge(spark):
    green = frame(spark, [trip(pu=1, passengers=9), trip(pu=2)])
    # Two made-up change rows for the same trip, plus one new vendor-3 trip.
    changes = frame(spark, [trip(flag="Y", pu=1), trip(flag=None, pu=1, tip=5.0), trip(vendor=3, pu=5)])
    result = history.run_scenario(spark, run_dir(spark, "sequence"), green, changes)
    ops = [r["operation"] for r in history.version_summary(result.table).collect()]
    assert ops == ["create", "overwrite", "write", "append", "update", "add constraint"]
    assert any(m.startswith("merge:") for m in result.rejected)
    assert result.table.read().count() == 4


def test_changes_keep_the_folders_without_matches(spark):
    """Partition values that need escaping in folder names are found as well."""
    places = ["a b:c+d/é%", "x=1", None]
    table = VersionedTable(spark, run_dir(spark, "kept-folders"), "places")
    table.create(spark.createDataFrame([(p, i) for i, p in enumerate(places)], "place string, n int"), ["place"])
    table.update({"n": "n + 10"}, "n = 0")
    table.delete("place = 'x=1'")
    table.merge(spark.createDataFrame([(places[0], 10, "new")], "place string, n int, note string").drop("note"),
                ["place", "n"], ["n"])
    first, *later = [set(table.history_entry(v)["folders"]) for v in range(4)]
    assert [len(first & kept) for kept in later] == [2, 1, 1]
    assert bag(table.read()) == Counter({(places[0], 10): 1, (None, 2): 1})
    assert bag(table.read(version=0)) == Counter({(p, i): 1 for i, p in enumerate(places)})
    assert bag(table.diff(1, 2)) == Counter({("delete", "x=1", 1): 1})


def test_sql_follows_later_changes(spark):
    table = VersionedTable(spark, run_dir(spark, "in-sql"), "numbers_in_sql")
    table.create(spark.range(3))
    table.register()
    table.register(version=0)
    table.append(spark.range(2))
    sizes = [spark.sql(f"SELECT COUNT(*) FROM {name}").first()[0] for name in ("NUMBERS_in_sql", "numbers_in_sql_version_0")]
    assert sizes == [5, 3]


def test_tables_without_rows(spark):
    table = VersionedTable(spark, run_dir(spark, "no-rows"), "e")
    table.create(spark.range(0))
    table.update({"id": "id + 1"}, "id = 1")
    table.delete("id = 1")
    table.compact(target_rows_per_file=5)
    assert table.read().count() == 0 and table.diff(0, 3).count() == 0
    table.merge(spark.range(2), ["id"], ["id"])
    table.delete("id >= 0")
    assert table.read().count() == 0 and table.read(version=4).count() == 2
