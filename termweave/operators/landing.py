"""Landing the document log as a typed documents table, incrementally.

Each run lands only records past the per-(topic, partition) high-water mark of
the previous run, so landing the same records again adds nothing. A run
writes its rows to a fresh ``run=<n>/attempt=<id>`` folder of the documents
table and of the quarantine table, and then commits one state table holding
the new marks and the list of committed runs; readers take only the attempts
that state names. A failed run is therefore invisible, the next run simply
writes a new attempt, and nothing is overwritten or removed. The marks have
one row per log partition, so they are broadcast with a proven size bound.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.operators.documents import parse_document_records
from termweave.sources import stored

DOCUMENTS = "documents"
QUARANTINE = "quarantine"
STATE = "_state"

LANDED_COLUMNS = ["topic", "partition", "offset", "timestamp", "key_text", "folder", "name",
                  "content", "usable"]
_STATE_SCHEMA = "kind string, topic string, partition int, landed bigint, run int, attempt string"


def landed_documents(parsed: DataFrame) -> DataFrame:
    """Typed documents: one row per record, ``usable`` when content is present."""
    return parsed.select("topic", "partition", "offset", "timestamp", "key_text", "folder", "name",
                         "content", F.col("content").isNotNull().alias("usable"))


def land(spark: SparkSession, log: DataFrame, location: str) -> int:
    """Land the records of ``log`` not landed before; returns the committed run number."""
    state_at = f"{location}/{STATE}"
    previous = stored.current_version(spark, state_at)
    if previous is None:
        run, fresh, state = 0, log, None
    else:
        state = stored.read_current(spark, state_at)
        marks = state.where(F.col("kind") == "mark").select("topic", "partition", "landed")
        run = previous + 1
        fresh = (log.join(F.broadcast(marks), ["topic", "partition"], "left")
                 .where(F.col("landed").isNull() | (F.col("offset") > F.col("landed")))
                 .drop("landed"))
    attempt = uuid.uuid4().hex
    parsed = parse_document_records(fresh).persist()
    landed_documents(parsed).write.mode("errorifexists") \
        .parquet(f"{location}/{DOCUMENTS}/run={run}/attempt={attempt}")
    parsed.where(F.col("status").isNotNull()).select(
        "topic", "partition", "offset", "timestamp", F.col("key_text").alias("key"),
        F.col("status").alias("reason")) \
        .write.mode("errorifexists").parquet(f"{location}/{QUARANTINE}/run={run}/attempt={attempt}")
    new_marks = parsed.groupBy("topic", "partition").agg(F.max("offset").alias("landed"))
    runs = spark.createDataFrame([("run", None, None, None, run, attempt)], _STATE_SCHEMA)
    if state is not None:
        old_marks = state.where(F.col("kind") == "mark").select("topic", "partition", "landed")
        new_marks = (old_marks.unionByName(new_marks).groupBy("topic", "partition")
                     .agg(F.max("landed").alias("landed")))
        runs = state.where(F.col("kind") == "run").unionByName(runs)
    marks_rows = new_marks.select(F.lit("mark").alias("kind"), "topic", "partition", "landed",
                                  F.lit(None).cast("int").alias("run"),
                                  F.lit(None).cast("string").alias("attempt"))
    stored.commit(spark, marks_rows.unionByName(runs), state_at, expected=previous)
    parsed.unpersist()
    return run


def read_landed(spark: SparkSession, location: str, table: str = DOCUMENTS) -> DataFrame:
    """Rows of committed runs only."""
    if stored.current_version(spark, f"{location}/{STATE}") is None:
        raise FileNotFoundError(f"nothing landed under {location}")
    state = stored.read_current(spark, f"{location}/{STATE}")
    runs = state.where(F.col("kind") == "run").select("run", "attempt").collect()
    paths = [f"{location}/{table}/run={r.run}/attempt={r.attempt}" for r in runs]
    return (spark.read.option("basePath", f"{location}/{table}").parquet(*paths)
            .drop("run", "attempt"))
