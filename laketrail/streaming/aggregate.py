"""Streaming aggregates and streaming merges.

``maintain_aggregate`` keeps a grouped aggregate current as rows arrive:
the running state lives in the checkpoint (so it survives a restart) and
each micro-batch publishes the updated groups as a new version of a table,
so readers find the last complete result at any time.
Its state holds one entry per group, so it stays bounded when the group
keys are (location pairs, zones, days).

``merge_each_batch`` applies every micro-batch to a versioned table by
merge.  Each batch is one version, which records the batch's name; a batch
replayed after a failure is found there and skipped, so it is never applied
twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from laketrail.operators.quality import Rule
from laketrail.plans.versioned import VersionedTable
from laketrail.streaming import ingest
from laketrail.streaming.ingest import run_available


def fail_on(rules: Sequence[Rule]) -> Column:
    """A condition that raises an error naming the first broken rule and is
    TRUE otherwise; put in a filter it stops the stream on a violation."""
    check = F.lit(True)
    for r in reversed(list(rules)):
        check = F.when(~r.holds(), F.raise_error(F.lit(f"rule violated: {r.name} ({r.expression})"))).otherwise(check)
    return check


def maintain_aggregate(rows: DataFrame, keys: Sequence[str], measures: Sequence[Column], target: VersionedTable,
                       checkpoint: str, state_partitions: int | None = None) -> StreamingQuery:
    """Publish ``rows`` grouped by ``keys`` as the contents of ``target``, one
    version per micro-batch; runs until the landed input is done.

    ``state_partitions`` fixes how many partitions hold the aggregate state
    when the checkpoint is first created (later runs keep it).  The state
    has one entry per group, so it does not need to grow with the input.
    """
    grouped = rows.groupBy(*keys).agg(*measures)
    spark = rows.sparkSession

    def publish(batch: DataFrame, batch_id: int) -> None:
        target.reload()
        target.overwrite(batch)

    with ingest.state_partitions(spark, state_partitions):
        query = (
            grouped.writeStream.outputMode("complete")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(publish)
            .trigger(availableNow=True)
            .start()
        )
        return ingest.run_available(query)


def merge_each_batch(spark: SparkSession, changes: DataFrame, table: VersionedTable, on: Sequence[str],
                     update_columns: Sequence[str], checkpoint: str, name: str) -> StreamingQuery:
    """Merge every micro-batch of ``changes`` into ``table``, one version
    per batch, each batch applied at most once."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        # Batch numbers start anew with each checkpoint; the query's ID tells
        # checkpoints apart and outlives restarts.
        query_id = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        table.reload()
        table.merge(batch, on, update_columns, batch=f"{name}-{query_id}-{batch_id}")

    query = (
        changes.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(apply)
        .trigger(availableNow=True)
        .start()
    )
    return run_available(query)
