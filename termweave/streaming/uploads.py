"""Uploads published to the document log as they arrive.

Each micro-batch expands archives, decodes text and appends one keyed JSON
record per accepted document to the log (a record table whose part per batch
id is committed once, so every upload is published once across restarts, and
optionally a Kafka topic). Requests holding an unreadable archive publish nothing
and are listed in a side table. A request's files must arrive in the same
micro-batch, as the upload endpoint writes one input file per request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from termweave.operators import uploads as U
from termweave.operators.encoding import as_log_records
from termweave.sources import stored
from termweave.schemas import DOCUMENTS

LOG = "doc_log"
REJECTED = "rejected_requests"


def start_upload_stream(uploads: DataFrame, location: str, checkpoint: str,
                        trigger: dict | None = None, kafka_options: dict | None = None
                        ) -> StreamingQuery:
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if str(batch_id) in stored.committed_parts(spark, f"{location}/{LOG}"):
            batch.write.format("noop").mode("overwrite").save()
            return
        candidates = U.upload_candidates(batch)
        records = as_log_records(U.document_records(U.accepted_documents(candidates)), "doc-uploads", batch_id,
                                 keep=("upload_id", "ordinal"))
        stored.write_once(spark, candidates.where(F.col("failed")).select("request_id").distinct(),
                          f"{location}/{REJECTED}", batch_id, "batch_id")
        written = stored.write_once(spark, records, f"{location}/{LOG}", batch_id, "batch_id")
        if kafka_options:
            spark.read.parquet(written).select("key", "value").write.format("kafka") \
                .options(**kafka_options).save()

    writer = uploads.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def published_documents(spark: SparkSession, location: str) -> DataFrame:
    """The published records parsed back: upload_id, ordinal, folder, name, content."""
    records = stored.read_committed(spark, f"{location}/{LOG}")
    doc = F.from_json(F.col("value").cast("string"), DOCUMENTS, {"maxStringLen": "2147483647"})
    return records.select("upload_id", "ordinal", doc["folder"].alias("folder"),
                          doc["name"].alias("name"), doc["content"].alias("content"))
