"""Late files, changed columns and values that only look valid."""

import os
import time

import pytest
from pyspark.sql import functions as F

from laketrail.functions.columns import normalized_code
from laketrail.operators.quality import RuleViolation
from laketrail.plans.views import View, ViewStore
from laketrail.plans.versioned import VersionedTable
from laketrail.session import run_dir
from laketrail.sources.csv import read_csv_declared
from laketrail.taxi import queries, reports, streams
from laketrail.taxi.schemas import YELLOW


def test_stream_reads_files_that_land_with_an_old_date(spark, sf0001, tmp_path):
    trips = spark.read.parquet(f"{sf0001}/yellow_trips.parquet").limit(10).coalesce(1)
    landing = tmp_path / "landing"
    for days in (0, 10):
        trips.write.mode("append").parquet(str(landing))
        for file in landing.glob("*.parquet"):
            if days and file.stat().st_mtime > time.time() - 3600 and file.name not in seen:
                os.utime(file, (time.time() - 86400 * days,) * 2)
        seen = {f.name for f in landing.glob("*.parquet")}
        found = streams.yellow_bronze_stream(spark, f"{landing}/*.parquet", str(tmp_path / "bronze"), str(tmp_path / "checkpoint"))
        assert found.count() == (20 if days else 10)


def test_fail_rule_sees_rows_that_a_drop_rule_removes(spark, sf0001, tmp_path):
    """Made-up rows that break both kinds of rule."""
    bad = spark.read.schema(YELLOW).parquet(f"{sf0001}/yellow_trips.parquet").limit(20)
    bad.withColumns({"RideId": F.lit(0).cast("long"), "TotalAmount": F.lit(-1.0)}).write.parquet(str(tmp_path / "in"))
    with pytest.raises(Exception, match="rule violated"):
        streams.gold_by_location_stream(spark, str(tmp_path / "in/*.parquet"), str(tmp_path / "out"), str(tmp_path / "checkpoint"))


def test_reports_refuse_bad_ride_ids(spark, sf0001, tmp_path):
    trips = spark.read.schema(YELLOW).parquet(f"{sf0001}/yellow_trips.parquet").limit(20)
    trips.withColumn("RideId", F.lit(0).cast("long")).write.parquet(str(tmp_path / "yellow_trips.parquet"))
    with pytest.raises(RuleViolation):
        queries.top_routes_by_revenue(spark, str(tmp_path))


def test_refresh_follows_changed_columns(spark):
    root = run_dir(spark, "changed")
    store = ViewStore(spark, "changed_" + root[-12:], root)
    for columns in (["id"], ["id", "id * 2 AS twice"], ["id AS renamed"]):
        store.refresh(View("numbers", lambda s, c=tuple(columns): s.spark.range(3).selectExpr(*c)))
        found = store.read("numbers")
        assert found.columns == [c.split(" ")[-1] for c in columns]
        assert found.where(F.col(found.columns[-1]).isNull()).count() == 0 and found.count() == 3


def test_partial_timestamps_are_no_timestamps(spark, tmp_path):
    lines = ["2025-01-05 10:30:00", "2025-01-05T10:30:00Z", "2025-01-05 10:30:00.123456", "2025", "2025-01-05", "10:30"]
    (tmp_path / "t.csv").write_text("\n".join(lines) + "\n")
    read = read_csv_declared(spark, str(tmp_path), "t timestamp", header=False).collect()
    assert [r.t is not None for r in read] == [True, True, True, False, False, False]


def test_codes_lose_all_white_space_around_them(spark):
    codes = spark.createDataFrame([("\tab1\n",), (" AB1 ",)], "c string")
    assert codes.select(normalized_code("c")).distinct().collect() == [("AB1",)]


def test_versions_side_by_side_in_sql(spark, sf0001):
    found = queries.versioned_table_sql(spark, sf0001).groupBy("state").agg(F.sum("trips").alias("n"))
    sizes = {r.version: r.num_rows for r in queries.table_history(spark, sf0001).collect()}
    assert {r.state: r.n for r in found.collect()} == {"latest": sizes[max(sizes)], "version 4": sizes[4]}


def test_restatement_shows_both_states(spark):
    before = spark.createDataFrame([("2025-01-01", 1.0), ("2025-01-02", None)], "t string, TotalAmount double").withColumn("PickupTime", F.col("t").cast("timestamp"))
    after = before.where("TotalAmount = 1").union(before.where("TotalAmount = 1"))
    rows = sorted((str(r[0]), *r[1:]) for r in reports.restatement(before, after).collect())
    assert rows == [("2025-01-01", 1, 2, 1.0, 2.0), ("2025-01-02", 1, 0, 0.0, 0.0)]


def test_compaction_spreads_copies_of_one_row(spark):
    table = VersionedTable(spark, run_dir(spark, "copies"))
    table.create(spark.range(1000).selectExpr("1 AS part", "7 AS same"), partition_by=["part"])
    table.compact(target_rows_per_file=100)
    assert table.file_counts().first()["files"] >= 5 and table.read().count() == 1000
