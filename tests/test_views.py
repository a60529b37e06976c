"""Materialized views: rules, failed refreshes, empty results, catalog data."""

import pytest
from pyspark.sql import functions as F

from laketrail.operators.quality import DROP, FAIL, Rule, RuleViolation
from laketrail.plans import catalog
from laketrail.plans.views import View, ViewStore, refresh_in_order
from laketrail.session import run_dir
from laketrail.taxi import pipeline, tables


def store(spark):
    root = run_dir(spark, "views")
    return ViewStore(spark, "views_" + root.rsplit("-", 1)[-1], root)


def source_view(spark, rows):
    df = spark.createDataFrame(rows, "id long, amount double, part int")
    return View("src", lambda s: df, partition_by=["part"], comment="made-up source")


RULES = [
    Rule("positive_amount", "amount > 0", DROP),
    Rule("valid_id", "id IS NOT NULL AND id > 0", FAIL),
]


def test_failed_refresh_keeps_previous_result(spark):
    s = store(spark)
    s.refresh(source_view(spark, [(1, 5.0, 1), (2, -1.0, 2), (3, None, 1)]))
    checked = View("checked", lambda st: st.read("src"), rules=RULES, partition_by=["part"])
    first = s.refresh(checked)
    assert first.counts["positive_amount"] == 2 and first.counts["valid_id"] == 0
    assert sorted(r["id"] for r in s.read("checked").collect()) == [1]
    s.refresh(source_view(spark, [(0, -5.0, 1), (4, 9.0, 2)]))
    with pytest.raises(RuleViolation) as err:
        s.refresh(checked)
    assert "valid_id" in str(err.value)
    assert sorted(r["id"] for r in s.read("checked").collect()) == [1]
    log = s.refresh_log().where(F.col("view") == "checked").collect()
    assert {r["status"] for r in log} == {"ok", "failed"}


def test_every_row_dropped_gives_empty_readable_result(spark):
    s = store(spark)
    s.refresh(source_view(spark, [(1, -5.0, 1), (2, None, 2)]))
    result = s.refresh(View("checked", lambda st: st.read("src"), rules=RULES, partition_by=["part"]))
    assert result.counts["positive_amount"] == 2
    assert s.read("checked").count() == 0
    assert s.read("checked").columns == ["id", "amount", "part"]


def test_dependents_of_a_failed_view_are_skipped(spark):
    s = store(spark)
    views = [
        source_view(spark, [(0, 1.0, 1)]),
        View("checked", lambda st: st.read("src"), rules=RULES),
        View("summary", lambda st: st.read("checked").groupBy("part").count()),
    ]
    results = refresh_in_order(s, views, {"checked": ["src"], "summary": ["checked"]})
    assert [r.ok for r in results] == [True, False, False]
    assert not s.exists("summary")


def test_silver_description_and_comments(spark, sf0001):
    s = store(spark)
    pipeline.refresh_all(s, tables.table_path(sf0001, "taxi_zones"), tables.table_path(sf0001, "yellow_trips"))
    name = s.table_name(pipeline.YELLOW_SILVER_VIEW)
    described = catalog.describe_columns(spark, name, order=s.declared_columns(pipeline.YELLOW_SILVER_VIEW)).collect()
    assert [r["col_name"] for r in described][:5] == ["RideId", "VendorId", "PickupTime", "DropTime", "PickupLocationId"]
    assert [r["col_name"] for r in described if r["is_partition"]] == ["PickupLocationId"]
    assert described[0]["comment"] == "This is the primary key column"
    assert all(r["comment"] is None for r in described[1:])
    comments = {r["table_name"]: r["comment"] for r in pipeline.stored_comments(s).collect()}
    assert comments[pipeline.ZONES_BRONZE] == pipeline.ZONES_BRONZE_COMMENT
    assert comments[pipeline.YELLOW_BRONZE_VIEW] == pipeline.YELLOW_BRONZE_COMMENT
    assert pipeline.ZONES_SILVER in comments


def test_rerun_gives_same_rows_apart_from_load_time(spark, sf0001):
    s = store(spark)
    zones, yellow = tables.table_path(sf0001, "taxi_zones"), tables.table_path(sf0001, "yellow_trips")
    pipeline.refresh_all(s, zones, yellow)
    first = sorted(map(tuple, s.read(pipeline.GOLD_BY_ZONE).collect()), key=str)
    pipeline.refresh_all(s, zones, yellow)
    assert sorted(map(tuple, s.read(pipeline.GOLD_BY_ZONE).collect()), key=str) == first
    silver = s.read(pipeline.YELLOW_SILVER_VIEW)
    assert silver.select("CreatedOn").distinct().count() == 1


def test_database_lifecycle_and_drop(spark, sf0001):
    from laketrail.taxi import jobs, queries

    listed = {r["table_name"] for r in queries.database_lifecycle(spark, sf0001).collect()}
    assert listed == {"greentaxis", "taxizones"}
    with pytest.raises(Exception):
        catalog.drop_table(spark, "taxidb.no_such_table")
    catalog.drop_table(spark, "taxidb.no_such_table", if_exists=True)
    with pytest.raises(Exception):
        catalog.drop_database(spark, jobs.TRIP_DATABASE, cascade=False)
    catalog.drop_database(spark, jobs.TRIP_DATABASE, cascade=True)
    assert not spark.catalog.databaseExists(jobs.TRIP_DATABASE)


def test_drop_table_removes_its_data(spark, sf0001):
    import os

    from laketrail.session import local_path
    from laketrail.taxi import queries

    queries.green_trips_job(spark, sf0001)
    location = spark.sql("DESCRIBE TABLE EXTENDED taxidb.greentaxis").where("col_name = 'Location'").collect()[0][1]
    assert os.path.exists(local_path(location))
    assert queries.drop_table(spark, sf0001).count() == 0
    assert not os.path.exists(local_path(location))


def test_unreadable_input_fails_only_its_branch(spark, sf0001, tmp_path):
    s = store(spark)
    zones = tables.table_path(sf0001, "taxi_zones")
    results = pipeline.refresh_all(s, zones, str(tmp_path / "no-such-folder"))
    status = {r.view: r.ok for r in results}
    assert status[pipeline.ZONES_BRONZE] and status[pipeline.ZONES_SILVER]
    assert not any(status[v] for v in [pipeline.YELLOW_BRONZE_VIEW, pipeline.YELLOW_SILVER_VIEW,
                                       pipeline.GOLD_BY_LOCATION, pipeline.GOLD_BY_ZONE])


def test_refresh_log_records_rule_counts(spark, sf0001):
    s = store(spark)
    pipeline.refresh_all(s, tables.table_path(sf0001, "taxi_zones"), tables.table_path(sf0001, "yellow_trips"))
    log = {(r["view"], r["rule"]): (r["input_rows"], r["violations"]) for r in s.refresh_log().collect()}
    bronze_rows = tables.yellow_trips(spark, sf0001).count()
    assert log[(pipeline.YELLOW_SILVER_VIEW, "Valid_RideId")] == (bronze_rows, 0)
    assert log[(pipeline.ZONES_SILVER, "Valid_LocationId")][1] == 1


def test_catalog_selection_and_table_comments(spark):
    catalog.use_catalog(spark, "spark_catalog")
    assert spark.catalog.currentCatalog() == "spark_catalog"
    s = store(spark)
    s.refresh(source_view(spark, [(1, 2.0, 1)]))
    name = s.table_name("src")
    assert catalog.table_comment(spark, name) == "made-up source"
    catalog.set_table_comment(spark, name, "trips it's safe to share")
    assert catalog.table_comment(spark, name) == "trips it's safe to share"
    rows = catalog.table_schema_rows(spark, name).collect()
    assert [(r["position"], r["col_name"], r["nullable"]) for r in rows][:2] == [(1, "id", True), (2, "amount", True)]


def test_refresh_log_report_matches_rule_counts(spark, sf0001):
    from laketrail.operators.quality import rule_report
    from laketrail.taxi import queries, yellow

    got = {(r["view"], r["rule"]): (r["status"], r["input_rows"], r["violations"])
           for r in queries.refresh_log_report(spark, sf0001).collect()}
    expected = {r["rule"]: r["violations"]
                for r in rule_report(tables.yellow_trips(spark, sf0001), yellow.SILVER_RULES).collect()}
    rows = tables.yellow_trips(spark, sf0001).count()
    for rule, violations in expected.items():
        assert got[(pipeline.YELLOW_SILVER_VIEW, rule)] == ("ok", rows, violations)
    assert got[(pipeline.GOLD_BY_ZONE, None)][0] == "ok"
