"""Landed CSV: the reader's four schema modes, parsing of landed line tables
and quarantine of records that do not fit a declared schema.

Rules shared by every mode:

* records are separated by a bare newline, so a carriage return before
  it stays part of the last field's text;
* fields split on commas outside double quotes, and the quotes go;
* an empty field is NULL, a missing field is NULL, extra fields are
  ignored, and a value that does not parse as its column's type is NULL
  (the rest of the record is kept);
* empty lines yield no record; a line of white space is one with a single field.

Spark's own reader skips lines of white space.  They are read as text beside it.

With a declared schema, surrounding white space (carriage returns
included) is not part of a value, so ``" 7 "`` and ``"7\\r"`` read as 7.
Timestamps accept ``yyyy-MM-dd HH:mm:ss`` with
an optional fraction, and ISO-8601 with ``T`` and ``Z``; a date or a time
alone is no timestamp, and text without an offset is read in the session time zone.
"""

from __future__ import annotations

import csv
import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Date and time to the second at least, with a blank or a T between them.
TIMESTAMP_FORMAT = "yyyy-MM-dd[' ']['T']HH:mm:ss[.SSSSSS][XXX]"

BASE_OPTIONS = {"lineSep": "\n", "mode": "PERMISSIVE"}
TYPED_OPTIONS = {**BASE_OPTIONS, "ignoreLeadingWhiteSpace": "true", "ignoreTrailingWhiteSpace": "true", "timestampFormat": TIMESTAMP_FORMAT}


def positional_schema(n_fields: int) -> T.StructType:
    """String columns ``_c0`` ... ``_c{n-1}``."""
    return T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(n_fields)])


def _reader(spark: SparkSession, options: dict, recursive: bool):
    reader = spark.read.options(**options)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader


def text_lines(spark: SparkSession, path: str, recursive: bool = True, **options: str) -> DataFrame:
    """The lines of text files, unchanged but for the newline, as ``line``."""
    return _reader(spark, {"lineSep": "\n", **options}, recursive).text(path).withColumnRenamed("value", "line")


def _with_blank_lines(records: DataFrame, path: str, options: dict, recursive: bool, file_column: str | None = None) -> DataFrame:
    """``records`` and those of the lines of white space that Spark skipped.
    ``file_column`` names a column for the path of each record's file."""
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in records.schema)
    source = [F.col("_metadata.file_path").alias(file_column)] if file_column else []
    blank = text_lines(records.sparkSession, path, recursive).where(F.col("line").rlike(r"^\s+$"))
    return records.select("*", *source).union(blank.select(F.from_csv("line", fields, options).alias("_r"), *source).select("_r.*", *([file_column] if file_column else [])))


def read_csv_raw(spark: SparkSession, path: str, n_fields: int | None = None, recursive: bool = True) -> DataFrame:
    """Every non-empty line as a row of positional strings; a header line is
    an ordinary row.  Without ``n_fields`` the column count is taken from
    the first line."""
    reader = _reader(spark, BASE_OPTIONS, recursive)
    if n_fields is not None:
        reader = reader.schema(positional_schema(n_fields))
    return _with_blank_lines(reader.csv(path), path, BASE_OPTIONS, recursive)


def read_csv_header(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """Column names from the first line of each file (which is not a row);
    every value stays a string."""
    return _with_blank_lines(_reader(spark, {**BASE_OPTIONS, "header": "true"}, recursive).csv(path), path, BASE_OPTIONS, recursive)


def read_csv_infer(spark: SparkSession, path: str, sampling_ratio: float = 1.0, recursive: bool = True) -> DataFrame:
    """Header names and column types inferred from the values.  Inference
    is an extra pass over the data (or over ``sampling_ratio`` of it);
    production jobs pass a declared schema instead."""
    opts = {**BASE_OPTIONS, "header": "true", "inferSchema": "true", "samplingRatio": str(sampling_ratio)}
    return _reader(spark, opts, recursive).csv(path)


def read_csv_declared(spark: SparkSession, path: str, schema: T.StructType, header: bool = True,
                      recursive: bool = True, file_column: str | None = None) -> DataFrame:
    """Records bound by position to a declared schema (header names are
    ignored, no inference pass).  With ``file_column``, each has its file's
    path in a column of that name."""
    opts = {**TYPED_OPTIONS, "header": str(header).lower()}
    return _with_blank_lines(_reader(spark, opts, recursive).schema(schema).csv(path), path, TYPED_OPTIONS, recursive, file_column)


def _value(text: Column, kind: T.DataType) -> Column:
    """A field's text as ``kind``; white space around numbers and times goes."""
    if isinstance(kind, T.StringType):
        return text
    if isinstance(kind, T.NumericType):
        return text.try_cast(kind)  # casts to numbers skip white space themselves
    if isinstance(kind, T.TimestampType):
        return F.try_to_timestamp(F.btrim(text, F.lit(" \t\n\v\f\r")), F.lit(TIMESTAMP_FORMAT))
    return F.regexp_replace(text, r"^\s+|\s+$", "").try_cast(kind)


def read_csv_by_name(spark: SparkSession, path: str, schema: T.StructType, recursive: bool = True) -> DataFrame:
    """Records of files with different headers, in the columns of ``schema``.

    Fields bind by name to the header of their own file, in any case.  A column
    that a file lacks is null, and one that isn't in ``schema`` is ignored.  A
    value that doesn't parse is null; texts are kept as written.

    Files with one header are read together, so there are as many scans as
    different headers.
    """
    first = with_block(text_lines(spark, path, recursive)).where("block = 0").withColumn("place", F.monotonically_increasing_id())
    headers = first.where(F.col("line").rlike(r"\S")).groupBy("file_path").agg(F.min_by("line", "place").alias("header"))
    records = spark.createDataFrame([], schema)
    for row in headers.groupBy("header").agg(F.collect_list("file_path").alias("files")).collect():
        names = [name.strip().lower() for name in next(csv.reader([row["header"].lstrip("\ufeff")]))]
        lines = _reader(spark, {**BASE_OPTIONS, "header": "true"}, False).schema(positional_schema(len(names)))
        fields = lines.csv([unquote(file) for file in row["files"]])
        found = [F.col(f"_c{names.index(f.name.lower())}") if f.name.lower() in names else F.lit(None).cast("string") for f in schema]
        records = records.union(fields.select(*(_value(text, f.dataType).alias(f.name) for text, f in zip(found, schema, strict=True))))
    return records


def relative_name(path: Column, root: str) -> Column:
    """The part of a file path (or URI) after ``root``."""
    bare = re.sub(r"^file:/*", "/", root).rstrip("/")
    return F.element_at(F.split(path, re.escape(bare) + "/", 2), -1)


def with_block(lines: DataFrame) -> DataFrame:
    """A text scan with each line's ``file_path`` and the start of the ``block``
    of the file that it was read from.  Call on the scan itself."""
    return lines.select("line", F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("block"))


def numbered_lines(placed: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted``, a part of the ``placed`` lines, with ``line_no`` from 1.

    ``placed`` holds all lines' ``file_path``, ``block`` and ``place``, a number
    that goes up by one from line to line of a block.

    Large files are read in blocks by several tasks, none of which knows how
    many lines lie before its own.  So the lines of each block are counted, and
    a line's number is its place in its block after the lines of all blocks
    before.
    """
    blocks = placed.groupBy("file_path", "block").agg(F.min("place").alias("first"), F.count("*").alias("lines"))
    earlier = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("file_path", "block", (F.coalesce(F.sum("lines").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return wanted.join(starts, ["file_path", "block"]).withColumn("line_no", (F.col("place") + F.col("shift")).cast("int")).drop("shift")


# ---------------------------------------------------------------------------
# Landed line tables: one row per text line of a landed file


def field_count(line: Column) -> Column:
    """Number of comma-separated fields, commas inside double quotes not
    splitting."""
    unquoted = F.regexp_replace(line, '"[^"]*"', "")
    return F.size(F.split(unquoted, ",", -1))


def parse_lines(lines: DataFrame, schema: T.StructType, line_col: str = "line",
                typed: bool = True) -> Column:
    """A struct column holding ``line_col`` parsed by position into
    ``schema``, with the same rules as ``read_csv_declared`` (or, with
    ``typed=False``, as the raw reader)."""
    return F.from_csv(F.col(line_col), schema.simpleString(), TYPED_OPTIONS if typed else BASE_OPTIONS)


def records_from_lines(lines: DataFrame, schema: T.StructType, header_lines: int = 1,
                       keep: list[str] | None = None) -> DataFrame:
    """Parse a landed line table (``file_name``, ``line_no``, ``line``) into
    typed records: header lines and empty lines skipped, repeats kept."""
    body = lines.where((F.col("line_no") > header_lines) & (F.col("line") != ""))
    parsed = body.select(*(keep or []), parse_lines(body, schema).alias("_r"))
    return parsed.select(*(keep or []), "_r.*")


def with_reason(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """``lines`` with the ``reason`` why a ``line`` does not fit ``schema``.

    'field_count' when a line has another number of fields than the schema has
    columns; otherwise 'bad_value' when some field that isn't blank does not
    parse as its column's type.  Null for lines that fit and for empty ones.

    The parser itself tells which lines gave it trouble, so only those have their
    fields looked at one by one.
    """
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    typed_schema = T.StructType([*schema.fields, T.StructField("_misfit", T.StringType())])
    parsed = lines.select(
        "*",
        field_count(F.col("line")).alias("_fields"),
        F.from_csv(F.col("line"), typed_schema.simpleString(), {**TYPED_OPTIONS, "columnNameOfCorruptRecord": "_misfit"}).alias("_typed"),
        F.from_csv(F.col("line"), text_schema.simpleString(), TYPED_OPTIONS).alias("_text"),
    )
    unparsed = F.lit(False)
    for f in schema.fields:
        if not isinstance(f.dataType, T.StringType):
            unparsed |= F.col(f"_typed.`{f.name}`").isNull() & F.coalesce(F.col(f"_text.`{f.name}`").rlike(r"\S"), F.lit(False))
    reason = F.when(F.col("_fields") != len(schema.fields), F.lit("field_count")).when(F.col("_typed._misfit").isNotNull() & unparsed, F.lit("bad_value"))
    return parsed.select(*lines.columns, F.when(F.col("line") != "", reason).alias("reason"))


def bad_records(lines: DataFrame, schema: T.StructType, header_lines: int = 1) -> DataFrame:
    """Lines of a landed line table that do not fit ``schema``, with the reason.

    Well-formed lines, header lines and empty lines are not returned.  Columns:
    ``file_name``, ``line_no``, ``reason`` and the raw ``line``.
    """
    body = lines.where((F.col("line_no") > header_lines) & (F.col("line") != "")).select("file_name", "line_no", "line")
    return with_reason(body, schema).where("reason IS NOT NULL").select("file_name", "line_no", "reason", "line")


def preview_lines(lines: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` lines of each landed file, text unchanged."""
    return lines.where(F.col("line_no") <= n).select("file_name", "line_no", "line")
