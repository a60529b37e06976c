"""Incremental loads: exactly-once files across restarts, streaming gold,
and batch-by-batch merges that are not applied twice."""

import random
from collections import Counter

from laketrail.plans.versioned import VersionedTable
from laketrail.session import run_dir
from laketrail.taxi import streams, tables, yellow
from laketrail.taxi.schemas import GREEN, GREEN_MERGE_KEYS
from tests.rows import frame, trip


def test_bronze_stream_takes_each_file_once_across_restart(spark, sf0001, tmp_path):
    landing = tmp_path / "yellow"
    raw = tables.yellow_trips(spark, sf0001)
    first, second = raw.randomSplit([0.5, 0.5], seed=7)
    first.write.parquet(str(landing / "part1.parquet"))
    out = run_dir(spark, "bronze-stream-test")
    source = str(landing) + "/*.parquet"
    bronze = streams.yellow_bronze_stream(spark, source, f"{out}/bronze", f"{out}/_cp")
    n1 = bronze.count()
    second.write.parquet(str(landing / "part2.parquet"))
    streams.yellow_bronze_stream(spark, source, f"{out}/bronze", f"{out}/_cp")
    bronze = streams.yellow_bronze_stream(spark, source, f"{out}/bronze", f"{out}/_cp")
    assert n1 == first.count()
    assert bronze.count() == raw.count()
    assert bronze.select("FileName").distinct().count() == len(
        [p for p in landing.rglob("*.parquet") if p.is_file()])


def test_gold_stream_equals_batch_gold(spark, sf0001):
    out = run_dir(spark, "gold-stream-test")
    got = streams.gold_by_location_stream(
        spark, tables.table_path(sf0001, "yellow_trips"), f"{out}/gold", f"{out}/_cp"
    )
    batch = yellow.gold_by_location(yellow.silver_rows(tables.yellow_trips(spark, sf0001)))
    def by_pair(df):
        return {(r["PickupLocationId"], r["DropLocationId"]): (r["TotalRides"], round(r["TotalDistance"], 6))
                for r in df.collect()}

    got_rows, exp_rows = by_pair(got), by_pair(batch)
    assert got_rows == exp_rows


def test_merge_stream_applies_each_batch_once(spark, tmp_path):
    table = VersionedTable(spark, run_dir(spark, "merge-stream-test"), "m")
    table.create(frame(spark, [trip(pu=1), trip(pu=2)]), ["VendorId"], schema=GREEN)
    landing = tmp_path / "changes"
    frame(spark, [trip(flag="Y", pu=1), trip(flag="Y", pu=7)]).write.parquet(str(landing / "c1.parquet"))
    checkpoint = f"{table.root}/_cp"
    streams.green_changes_stream_merge(spark, str(landing) + "/*.parquet", table, checkpoint)
    frame(spark, [trip(flag="N", pu=7, tip=4.0)]).write.parquet(str(landing / "c2.parquet"))
    state = streams.green_changes_stream_merge(spark, str(landing) + "/*.parquet", table, checkpoint)
    got = Counter((r["PULocationID"], r["store_and_fwd_flag"], r["tip_amount"]) for r in state.collect())
    # The second batch matches the row the first batch inserted: only the
    # flag changes.
    assert got == {(1, "Y", 1.0): 1, (2, "N", 1.0): 1, (7, "N", 1.0): 1}
    assert table.latest_version() == 2
    # Replaying an already committed batch is a no-op.
    first = table.history_entry(1)["parameters"]["batch"]
    version = table.merge(frame(spark, [trip(flag="N", pu=7)]), GREEN_MERGE_KEYS, ["store_and_fwd_flag"], batch=first)
    assert version == 1 and table.latest_version() == 2
    # Another checkpoint is another stream, whose batches are new.
    streams.green_changes_stream_merge(spark, str(landing) + "/c1.parque[t]", table, checkpoint + "2")
    assert table.latest_version() == 3


def test_malformed_lines_have_their_numbers_across_blocks_and_restarts(spark, tmp_path):
    """Made-up lines: fitting ones, blank ones and ones with bad values."""
    good = "2,2025-01-02 09:58:09,2025-01-02 10:14:06,N,1,93,94,1,5.07,22.03,2.5,0.5,3.02,0.0,,1.0,29.05,2,1"
    kinds = {good: None, "": None, " \t": "field_count", good + ",x": "field_count", good.replace("22.03", "N/A"): "bad_value", good.replace(",,", ", ,"): None, good.replace(",N,", ',"a,b",'): None}
    draw = random.Random(5)
    expected = []
    landing, out = tmp_path / "landing", run_dir(spark, "quarantine-test")

    def land(name, count):
        lines = ["VendorID", *draw.choices(list(kinds), k=count)]
        (landing / name).parent.mkdir(parents=True, exist_ok=True)
        (landing / name).write_text("".join(f"{line}\n" for line in lines))
        expected.extend((name, k, kinds[line], line) for k, line in enumerate(lines, 1) if k > 1 and kinds[line])

    def found():
        rows = streams.quarantine_green_lines(spark, str(landing), f"{out}/bad", f"{out}/_cp", max_files_per_trigger=2)
        return sorted(map(tuple, rows.collect()))

    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")  # about 20 blocks for the largest file
    try:
        land("2025-01/a.csv", 900)
        land("2025-01/b.csv", 50)
        land("2025-02/a.csv", 300)
        assert found() == sorted(expected)
        land("2025-02/b.csv", 200)
        assert found() == found() == sorted(expected)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
