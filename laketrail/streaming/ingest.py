"""Incremental file ingestion with Structured Streaming.

Each job reads a landing path as a stream of files with a declared schema
(no inference), keeps its progress in a checkpoint folder and writes
through a file sink whose commit log makes every file count exactly once,
also across a stop and restart.  ``run_available`` processes what has
landed and stops, which is how a scheduled incremental load runs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from laketrail.operators.clean import distinct_rows, drop_all_null, fill_defaults, keep_period, keep_positive
from laketrail.session import run_dir
from laketrail.sources.csv import TYPED_OPTIONS, numbered_lines, relative_name, with_block, with_reason

MALFORMED = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("reason", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)

# By default a running stream ignores files over a week older than its newest
# one.  Late files count too, so the age is out of reach.
ALL_FILES = {"maxFileAge": "36500d"}


def exact_glob(path: str) -> str:
    """A glob matching exactly ``path``.  A file stream source needs a
    folder or a glob; this lets a single landed file (or dataset) be the
    source while more files matching the same name can join later."""
    stripped = path.rstrip("/")
    if any(ch in stripped for ch in "*?[]{}"):
        return stripped
    head, last = stripped[:-1], stripped[-1]
    return f"{head}[{last}]"


@contextmanager
def state_partitions(spark: SparkSession, n: int | None) -> Iterator[None]:
    """Fix the number of state partitions of stateful streams started in
    this block (taken from the shuffle setting when a checkpoint is first
    created; later runs keep the checkpoint's number)."""
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    if n:
        spark.conf.set("spark.sql.shuffle.partitions", str(n))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait for an available-now query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def stream_files_with_lineage(spark: SparkSession, source: str, schema: T.StructType, fmt: str = "parquet",
                              max_files_per_trigger: int | None = None, options: dict | None = None) -> DataFrame:
    """A streaming read of landed files, each row tagged with ``FileName``
    (its file's full path) and ``CreatedOn`` (the micro-batch's load time)."""
    reader = spark.readStream.schema(schema).format(fmt).options(**ALL_FILES, **(options or {}))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    scan = reader.load(source)
    return scan.select(
        *schema.fieldNames(),
        F.col("_metadata.file_path").alias("FileName"),
        F.current_timestamp().alias("CreatedOn"),
    )


def ingest_to_bronze(spark: SparkSession, source: str, schema: T.StructType, target: str, checkpoint: str,
                     partition_by: Sequence[str] = (), max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append newly landed files to a bronze folder, partitioned as given."""
    rows = stream_files_with_lineage(spark, source, schema, max_files_per_trigger=max_files_per_trigger)
    writer = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return run_available(writer.trigger(availableNow=True).start(target))


def stream_csv(spark: SparkSession, source: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of landed CSV files bound to a declared schema, with
    the declared-schema parsing rules of ``laketrail.sources.csv``.  Lines of
    white space yield no record."""
    reader = _landed(spark, {**TYPED_OPTIONS, "header": "true"}, max_files_per_trigger)
    return reader.schema(schema).csv(source)


def _landed(spark: SparkSession, options: dict, max_files_per_trigger: int | None):
    reader = spark.readStream.options(**ALL_FILES, **options).option("recursiveFileLookup", "true")
    return reader.option("maxFilesPerTrigger", str(max_files_per_trigger)) if max_files_per_trigger else reader


def clean_stream(raw: DataFrame, positive: Sequence[str], defaults: dict, start_col: str, end_col: str,
                 start: str, end: str) -> DataFrame:
    """The batch cleaning steps on a stream.  De-duplication is stateful:
    a row equal (after filling) to any row seen in an earlier micro-batch
    is dropped too, so duplicates are removed across all files so far."""
    df = keep_positive(raw, positive)
    df = drop_all_null(df)
    df = fill_defaults(df, defaults)
    df = distinct_rows(df)
    return keep_period(df, start_col, end_col, start, end)


def quarantine_malformed(spark: SparkSession, landing: str, schema: T.StructType, quarantine: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Add the malformed lines of newly landed CSV files to ``quarantine``;
    returns the whole quarantine.

    Columns: ``file_name`` (below ``landing``), ``line_no``, ``reason`` (see
    ``laketrail.sources.csv.with_reason``) and the raw ``line``.  The first line of
    each file is its header.  Every micro-batch has a folder of its own, which
    is written anew if the batch is repeated after a failure, so each file
    counts once.  A quarantine belongs to one ``checkpoint``.
    """
    lines = with_block(_landed(spark, {"lineSep": "\n"}, max_files_per_trigger).text(landing).withColumnRenamed("value", "line"))

    def keep(batch: DataFrame, batch_id: int) -> None:
        # A place in the scan holds for one reading only, so all places are
        # stored before the lines are counted; only malformed lines keep their text.
        staged = run_dir(spark, "landed-lines")
        text = F.when(F.col("reason").isNotNull(), F.col("line")).alias("line")
        placed = batch.withColumn("place", F.monotonically_increasing_id())
        with_reason(placed, schema).select("file_path", "block", "place", "reason", text).write.parquet(staged)
        placed = spark.read.parquet(staged)
        bad = numbered_lines(placed, placed.where("reason IS NOT NULL")).where("line_no > 1")
        name = relative_name(F.col("file_path"), landing).alias("file_name")
        bad.select(name, "line_no", "reason", "line").write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")

    run_available(lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(keep).trigger(availableNow=True).start())
    return spark.read.schema(MALFORMED).parquet(quarantine).select(*MALFORMED.fieldNames())
