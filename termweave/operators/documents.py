"""From document-log records to documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.functions.records import decode_utf8, parse_document_value
from termweave.sources.logs import distinct_records

# Bytes of log records whose words one task counts; the counts take about thirty times as much memory.
RECORD_BYTES_PER_TASK = 8 * 2 ** 20

DOCUMENT_COLUMNS = ["topic", "partition", "offset", "timestamp", "key_text",
                    "folder", "name", "content", "status"]


def parse_document_records(log: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per record with its parsed document and rejection status.

    Columns: topic, partition, offset, timestamp, key_text, folder, name,
    content, status (null when the record is usable). The key of a document is
    (folder, name), compared exactly; a null folder or name is a value of its
    own. Set ``dedupe=False`` for input already free of copies (a landed table
    or a single micro-batch of a replay-safe source).
    """
    records = distinct_records(log) if dedupe else log
    records = records.select("topic", "partition", "offset", "timestamp",
                             decode_utf8("key").alias("key_text"), "value")
    parsed = parse_document_value(records)
    return parsed.select(
        "topic", "partition", "offset", "timestamp", "key_text",
        F.col("_doc.folder").alias("folder"), F.col("_doc.name").alias("name"),
        F.col("_doc.content").alias("content"), F.col("_doc.status").alias("status"))


def counting_tasks(log: DataFrame) -> int:
    """How many tasks should count the log's words per document; grows with the bytes of its records."""
    size = log.agg(F.sum(F.octet_length("value").cast("long"))).first()[0] or 0
    return max(log.sparkSession.sparkContext.defaultParallelism, -(-size // RECORD_BYTES_PER_TASK))
