"""Reading the collection tables and materializing intermediate results."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.session import checkpoint_dir

# Up to this many 8-byte keys are broadcast (about 100 MB hashed); more are joined by a shuffle.
MAX_BROADCAST_KEYS = 1_000_000
# Rows of whole texts that go to Python at once; Spark's usual 10,000 take tens of MB in the JVM and in each worker.
TEXT_ROWS_PER_BATCH = 1_000
ROWS_PER_BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored_rows(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet to a new folder in the shared checkpoint folder and read it from there.

    Smaller on disk than ``materialize`` where rows hold long arrays; the folder stays.
    """
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/rows-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def in_parts(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in batches small enough to work on in memory."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


def batch_texts(docs: DataFrame) -> DataFrame:
    """``docs``, in a session that sends rows to Python in small batches.

    Lowers the session's setting, as rows leave only when a result is computed;
    a lower one stays, and no result depends on it.
    """
    conf = docs.sparkSession.conf
    rows = int(conf.get(ROWS_PER_BATCH))
    if not 0 < rows <= TEXT_ROWS_PER_BATCH:
        conf.set(ROWS_PER_BATCH, str(TEXT_ROWS_PER_BATCH))
    return docs


def whole_text(column: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only, leaving every other character as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sized_for_join(keys: DataFrame) -> DataFrame:
    """Mark materialized ``keys`` for broadcast if they are few enough, else leave the join to Spark."""
    few = keys.limit(MAX_BROADCAST_KEYS + 1).count() <= MAX_BROADCAST_KEYS
    return F.broadcast(keys) if few else keys
