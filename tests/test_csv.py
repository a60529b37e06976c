"""CSV reading modes and landed-line parsing on small made-up files."""

import csv
import io

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from laketrail.sources import csv as csv_source
from laketrail.sources import files as file_source
from laketrail.taxi.schemas import GREEN

HEADER = ",".join(["VendorID"] + GREEN.fieldNames()[1:])
GOOD = "2,2025-01-02 09:58:09.872677,2025-01-02 10:14:06.203377,N,1,93,94,1,5.07,22.03,2.5,0.5,3.02,0.0,,1.0,29.05,2,1"
# Made-up dirty lines: a bad number, too few fields, two extra fields, an ISO
# time, a quoted flag, trailing blanks and a carriage return.
LINES = [
    HEADER,
    GOOD,
    "",
    GOOD.replace("22.03", "N/A"),
    "2,2025-01-05 06:44:16.671593,2025-01-05 06:59:10.291891,N,1,41,87,1,3.68,19.6,1.0,0.5,0.0,0.0,,1.0",
    GOOD + ",EXTRA,1",
    GOOD.replace("2025-01-02 09:58:09.872677", "2025-01-02T09:58:09Z"),
    GOOD.replace(",N,", ',"N",'),
    GOOD + " \r",
    GOOD.replace("0.0,,1.0", "0.0,12,50,1.0"),
    GOOD,
]


def land(tmp_path, name="a.csv", lines=LINES):
    folder = tmp_path / "landing"
    folder.mkdir(exist_ok=True)
    (folder / name).write_bytes("".join(line + "\n" for line in lines).encode())
    return str(folder)


def python_fields(line):
    return next(csv.reader(io.StringIO(line)))


def test_raw_mode_keeps_header_and_text(spark, tmp_path):
    rows = csv_source.read_csv_raw(spark, land(tmp_path), n_fields=19).collect()
    assert len(rows) == len(LINES) - 1
    assert rows[0]["_c0"] == "VendorID"
    assert any(r["_c18"] == "1 \r" for r in rows)
    assert any(r["_c3"] == "N" for r in rows)
    short = [r for r in rows if r["_c16"] is None]
    assert len(short) == 1


def test_header_mode_names_and_strings(spark, tmp_path):
    df = csv_source.read_csv_header(spark, land(tmp_path))
    assert df.columns[0] == "VendorID" and len(df.columns) == 19
    assert all(isinstance(f.dataType, T.StringType) for f in df.schema.fields)
    assert df.count() == len(LINES) - 2


def test_declared_schema_rules(spark, tmp_path):
    rows = csv_source.read_csv_declared(spark, land(tmp_path), GREEN).collect()
    assert len(rows) == len(LINES) - 2
    fares = sorted(r["fare_amount"] for r in rows if r["fare_amount"] is not None)
    assert len(fares) == len(rows) - 1
    assert all(r["trip_type"] == 1 for r in rows if r["total_amount"] == 29.05)
    iso = [r for r in rows if r["lpep_pickup_datetime"] and r["lpep_pickup_datetime"].microsecond == 0]
    assert len(iso) == 1
    # Too few fields, and an unquoted "12,50" that shifts the amount into
    # the payment type.
    assert sum(1 for r in rows if r["payment_type"] is None) == 2


def test_lines_parse_like_files(spark, tmp_path):
    from_files = csv_source.read_csv_declared(spark, land(tmp_path), GREEN)
    lines = spark.createDataFrame(
        [("a.csv", i + 1, line) for i, line in enumerate(LINES)], "file_name string, line_no int, line string"
    )
    from_lines = csv_source.records_from_lines(lines, GREEN)
    assert sorted(map(tuple, from_files.collect()), key=str) == sorted(map(tuple, from_lines.collect()), key=str)


def test_bad_records_match_a_python_check(spark):
    lines = spark.createDataFrame(
        [("a.csv", i + 1, line) for i, line in enumerate(LINES)], "file_name string, line_no int, line string"
    )
    got = {(r["line_no"], r["reason"]) for r in csv_source.bad_records(lines, GREEN).collect()}
    expected = set()
    for i, line in enumerate(LINES[1:], start=2):
        if line == "":
            continue
        fields = python_fields(line)
        if len(fields) != 19:
            expected.add((i, "field_count"))
        elif "N/A" in fields:
            expected.add((i, "bad_value"))
    assert got == expected


def test_only_misfits_are_examined_field_by_field(spark):
    """Made-up lines: the parser stumbles over some that are no bad records."""
    odd = {
        GOOD: None, "": None, None: None, "," * 18: None, " ": "field_count", GOOD + ",": "field_count",
        GOOD.replace("22.03", '" "'): None, GOOD.replace("22.03", "\x01"): None, GOOD.replace(",N,", ',"N,'): None,
        GOOD.replace(",N,", ',"a,b",'): None, GOOD.replace(",1,93", ",1.0,93"): "bad_value", GOOD.replace("22.03", "NaN"): None,
    }
    lines = spark.createDataFrame([("a.csv", i, line) for i, line in enumerate([*odd, *odd], 2)], "file_name string, line_no int, line string")
    assert {r["line"]: r["reason"] for r in csv_source.with_reason(lines, GREEN).collect()} == odd
    bad = csv_source.bad_records(lines, GREEN)
    assert sorted((r["line"], r["reason"]) for r in bad.collect()) == sorted(2 * [(k, v) for k, v in odd.items() if v])
    condition = bad._jdf.queryExecution().optimizedPlan().toString().partition("Filter")[2]
    assert 0 < condition.find("._misfit)") < condition.find(".VendorId)")


def test_file_inventory_counts_lines_and_bytes(spark, tmp_path):
    root = land(tmp_path)
    land(tmp_path, "b.csv", [HEADER, GOOD])
    got = {r["file_name"]: (r["lines"], r["bytes"]) for r in file_source.file_inventory(spark, root).collect()}
    assert got == {
        "a.csv": (len(LINES), sum(len(line.encode()) + 1 for line in LINES)),
        "b.csv": (2, len(HEADER) + len(GOOD) + 2),
    }


def test_source_file_tagging(spark, tmp_path):
    root = land(tmp_path)
    land(tmp_path, "b.csv", [HEADER, GOOD])
    records = csv_source.read_csv_declared(spark, root, GREEN, file_column="path")
    records = records.withColumn("file_name", csv_source.relative_name(F.col("path"), root))
    got = {r["file_name"]: r["records"] for r in file_source.records_per_file(records).collect()}
    assert got == {"a.csv": len(LINES) - 2, "b.csv": 1}


def test_lines_of_white_space_are_records(spark, tmp_path):
    root = land(tmp_path, "c.csv", [HEADER, "  ", GOOD, "", "\t\r"])
    raw = csv_source.read_csv_raw(spark, root, n_fields=19)
    assert sorted(r["_c0"] for r in raw.collect()) == ["\t\r", "  ", "2", "VendorID"]
    assert sorted(str(r["VendorID"]) for r in csv_source.read_csv_header(spark, root).collect()) == ["\t\r", "  ", "2"]
    typed = csv_source.read_csv_declared(spark, root, GREEN, file_column="path").collect()
    assert [r["VendorId"] for r in typed].count(None) == 2 and all(r["path"].endswith("c.csv") for r in typed)


def test_json_lines_with_inferred_types(spark, tmp_path):
    from laketrail.sources.tables import read_json_lines

    path = tmp_path / "codes.json"
    # Made-up payment codes.
    path.write_text('{"PaymentTypeID": 1, "PaymentType": "Card"}\n{"PaymentTypeID": 2, "PaymentType": "Cash"}\n')
    df = read_json_lines(spark, str(path))
    assert dict(df.dtypes) == {"PaymentTypeID": "bigint", "PaymentType": "string"}
    assert df.count() == 2


def test_csv_export_has_a_header_in_every_file_and_round_trips(spark, sf0001):
    import glob

    from laketrail.session import local_path, run_dir
    from laketrail.sinks import files as sink_files
    from laketrail.taxi import queries, schemas

    clean = queries.green_trips_job(spark, sf0001).repartition(3)
    out = run_dir(spark, "csv-export")
    sink_files.write_csv(clean, out)
    parts = glob.glob(local_path(out) + "/part-*.csv")
    assert len(parts) == 3
    for part in parts:
        with open(part) as fh:
            assert fh.readline().strip() == ",".join(schemas.CLEAN_GREEN.fieldNames())
    back = sink_files.read_csv_back(spark, out, schemas.CLEAN_GREEN)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, clean.collect()), key=str)


def _fits(text, dtype):
    import datetime as dt

    value = text.strip()
    if value == "":
        return True
    try:
        if isinstance(dtype, T.IntegerType):
            int(value)
        elif isinstance(dtype, T.DoubleType):
            float(value)
        elif isinstance(dtype, T.TimestampType):
            dt.datetime.fromisoformat(value)
        return True
    except ValueError:
        return False


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bad_records_on_landed_lines_match_python_parsing(spark, folder):
    import os

    from laketrail.taxi import queries, tables
    from tests.compare import DATA_ROOT

    data = os.path.join(DATA_ROOT, folder)
    got = {(r["file_name"], r["line_no"]): r["reason"] for r in queries.csv_bad_records(spark, data).collect()}
    expected = {}
    for r in tables.green_csv_lines(spark, data).collect():
        if r["line_no"] == 1 or r["line"] == "":
            continue
        fields = python_fields(r["line"])
        if len(fields) != len(GREEN.fields):
            expected[(r["file_name"], r["line_no"])] = "field_count"
        elif not all(_fits(v, f.dataType) for v, f in zip(fields, GREEN.fields)):
            expected[(r["file_name"], r["line_no"])] = "bad_value"
    assert got == expected
    assert set(got.values()) == {"field_count", "bad_value"}


def test_columns_bind_to_each_files_own_header(spark, tmp_path):
    """Made-up files with other orders, numbers and spellings of columns."""
    schema = T.StructType.fromDDL("id int, at timestamp, name string, price double")
    root = land(tmp_path, "a b.csv", ["id,at,name,price", "1,2025-01-02 03:04:05.000006, A ,1.5", ",,,"])
    land(tmp_path, "b.csv", ["PRICE,note,ID", " 2.5 ,x,2\r", "x,y,3"])
    land(tmp_path, "c.csv", ['Name,"id"', '"say ""a, b""",4'.replace('""', '\\"'), ",5"])
    found = csv_source.read_csv_by_name(spark, root, schema).select("id", F.col("at").cast("string"), "name", "price")
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        (1, "2025-01-02 03:04:05.000006", " A ", 1.5), (None, None, None, None), (2, None, None, 2.5), (3, None, None, None),
        (4, None, 'say "a, b"', None), (5, None, None, None),
    ], key=str)


def test_white_space_around_numbers_and_times_goes_without_a_pattern(spark, tmp_path):
    """Made-up values with white space and control characters around them."""
    schema = T.StructType.fromDDL("n int, x double, at timestamp, note string")
    moment = "2025-01-02 03:04:05.000006"
    blanks = ["", " ", "\t ", "\v\f", " \r"]
    lines = [f"{a}7{b},{a}-1.5e1{b},{a}{moment}{b},{a}N{b}" for a in blanks[:-1] for b in blanks]
    lines += [" , ,\t,", "7 7,1.5 x,2025-01-02,N", "7.5,NaN, 03:04:05 ,N"]
    found = csv_source.read_csv_by_name(spark, land(tmp_path, lines=["n,x,at,note", *lines]), schema)
    rows = found.select("n", "x", F.col("at").cast("string"), "note").collect()
    assert sorted(r["note"] for r in rows if r["at"]) == sorted(f"{a}N{b}" for a in blanks[:-1] for b in blanks)
    assert {tuple(r)[:3] for r in rows if r["at"]} == {(7, -15.0, moment)}
    assert sorted(str(tuple(r)) for r in rows if not r["at"]) == sorted(
        ["(None, None, None, None)", "(None, None, None, 'N')", "(None, nan, None, 'N')"])
    assert "regexp_replace" not in found._jdf.queryExecution().optimizedPlan().toString()
