"""The term-total snapshot kept current from the totals log as a stream.

The snapshot is a streaming aggregation keyed by word whose state holds each
word's newest valid record (highest offset, ties to the higher partition), so
an older record never overwrites a newer one whatever order records arrive
in. Each micro-batch upserts the words it changed into a change table keyed by
batch id (committed once; a replay writes nothing); the current snapshot is
the newest change per word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from termweave.functions.plan import evaluate_once
from termweave.operators.snapshots import total_value
from termweave.functions.records import decode_utf8
from termweave.sources import stored

CHANGES = "changes"


def start_snapshot_stream(records: DataFrame, location: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    valid = (evaluate_once(records.select("key", "offset", "partition",
                                          total_value(F.col("value")).alias("total")))
             .where(F.col("total").isNotNull()))
    latest = valid.groupBy("key").agg(F.max_by(F.struct("total", "offset", "partition"),
                                               F.struct("offset", "partition")).alias("r"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        changes = batch.select(decode_utf8("key").alias("word"),
                               F.col("r.total").alias("total_frequency"),
                               F.col("r.offset").alias("offset"),
                               F.col("r.partition").alias("partition"))
        stored.write_once(batch.sparkSession, changes, f"{location}/{CHANGES}", batch_id, "batch_id")

    writer = (latest.writeStream.outputMode("update").foreachBatch(handle)
              .option("checkpointLocation", checkpoint))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def current_snapshot(spark: SparkSession, location: str) -> DataFrame:
    """Each word's total from its newest change."""
    changes = stored.read_committed(spark, f"{location}/{CHANGES}")
    newest = changes.groupBy("word").agg(
        F.max_by("total_frequency", F.struct("offset", "partition")).alias("total_frequency"))
    return newest.select("word", F.col("total_frequency").cast("long").alias("total_frequency"))
