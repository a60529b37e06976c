"""Loading landed green CSV files month by month."""

from pyspark.sql import functions as F

from laketrail.sources.csv import records_from_lines
from laketrail.taxi import csv_jobs, green, queries, tables
from laketrail.taxi.schemas import GREEN

HEADER = ",".join(GREEN.fieldNames())


def line(day, passengers=1):
    """A made-up trip of ten minutes."""
    return f"2,{day} 10:00:00,{day} 10:10:00,N,1,74,42,{passengers},2.0,10,0.5,0.5,1,0,,1,15,1,1"


def landed(spark, files):
    rows = [(name, no, text) for name, body in files.items() for no, text in enumerate([HEADER, *body], 1)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def test_a_reload_replaces_only_its_months(spark):
    tables.prepare(spark)

    def load(files):
        loaded = csv_jobs.green_monthly_load(landed(spark, files), table="monthly_reload_test")
        return sorted((r.ServiceMonth, r.TripDay) for r in loaded.collect())

    first = {
        "in/2025-01/a.csv": [line("2025-01-05"), line("2025-02-05")],
        "in/2025-01/b.csv": [line("2025-01-05"), line("2025-01-06"), "  "],
        "in/2025-02/a.csv": [line("2025-02-07"), line("2025-01-05")],
        "in/other/a.csv": [line("2025-01-09")],
    }
    assert load(first) == [("2025-01", 5), ("2025-01", 6), ("2025-02", 7)]
    assert load(first) == [("2025-01", 5), ("2025-01", 6), ("2025-02", 7)]
    assert load({"in/2025-02/a.csv": [line("2025-02-08")]}) == [("2025-01", 5), ("2025-01", 6), ("2025-02", 8)]
    assert load({"in/2025-01/a.csv": [line("2025-01-05", passengers=0)]}) == [("2025-02", 8)]


def test_each_month_equals_its_own_cleaning(spark, sf0001):
    loaded = queries.green_monthly_load(spark, sf0001)
    lines = spark.read.parquet(tables.table_path(sf0001, "green_monthly_csv_lines"))
    for month, end in [("2025-01", "2025-02"), ("2025-02", "2025-03"), ("2025-03", "2025-04")]:
        own = records_from_lines(lines.where(F.col("file_name").contains(f"/{month}/")), GREEN)
        want = green.green_trips(own, f"{month}-01", f"{end}-01")
        got = loaded.where(F.col("ServiceMonth") == month).drop("ServiceMonth")
        assert want.count() == got.count() > 0
        assert want.exceptAll(got).isEmpty()
