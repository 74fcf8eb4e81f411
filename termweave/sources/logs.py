"""Kafka-style record logs: the document log and the two result logs.

A log is read either from Kafka (``format="kafka"``) or from a stored table of
the same columns (Parquet by default). Rows equal in (topic, partition,
offset) are copies of one record, as a log replayed after a producer retry
holds them; ``distinct_records`` keeps one of each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.schemas import RECORD_LOG

RECORD_KEY = ["topic", "partition", "offset"]


def read_record_log(spark: SparkSession, path: str | None = None, fmt: str = "parquet",
                    options: dict[str, str] | None = None) -> DataFrame:
    """Read a whole log as it stands now; returns the declared record columns.

    For ``fmt="kafka"`` pass ``kafka.bootstrap.servers`` and ``subscribe`` in
    ``options``; the read covers ``earliest`` to ``latest`` and finishes.
    """
    if fmt == "kafka":
        opts = {"startingOffsets": "earliest", "endingOffsets": "latest",
                "failOnDataLoss": "false", **(options or {})}
        return (spark.read.format("kafka").options(**opts).load()
                .select(*[F.col(f.name).cast(f.dataType) for f in RECORD_LOG.fields]))
    return spark.read.schema(RECORD_LOG).options(**(options or {})).format(fmt).load(path)


def read_record_stream(spark: SparkSession, path: str | None = None, fmt: str = "parquet",
                       options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to a log as a stream with the declared record schema.

    Kafka sources default to ``startingOffsets=earliest`` so that records sent
    before the first start are included, and tolerate lost offsets.
    """
    if fmt == "kafka":
        opts = {"startingOffsets": "earliest", "failOnDataLoss": "false", **(options or {})}
        return (spark.readStream.format("kafka").options(**opts).load()
                .select(*[F.col(f.name).cast(f.dataType) for f in RECORD_LOG.fields]))
    return spark.readStream.schema(RECORD_LOG).options(**(options or {})).format(fmt).load(path)


def distinct_records(log: DataFrame) -> DataFrame:
    """One row per record: copies sharing (topic, partition, offset) collapse.

    Planned as a partial (map-side) plus final aggregation on the record key,
    so even a very large group of copies reaches its reducer as at most one row
    per map task.
    """
    return log.dropDuplicates(RECORD_KEY)


def write_record_log(records: DataFrame, path: str | None = None, fmt: str = "parquet",
                     options: dict[str, str] | None = None, mode: str = "append") -> None:
    """Append keyed records (``key``, ``value`` columns) to a log.

    With ``fmt="kafka"`` the rows go to the topic named in ``options``; with a
    file format they are appended to a table of the record layout.
    """
    writer = records.write.format(fmt).options(**(options or {}))
    if fmt == "kafka":
        writer.save()
    else:
        writer.mode(mode).save(path)
