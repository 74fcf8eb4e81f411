"""Declared schemas of every table the library reads or writes.

Nothing is inferred: logs and uploads are read with these schemas so that a
malformed file fails fast instead of silently changing column types.
"""

from pyspark.sql import types as T

# A Kafka-style record log (document log and both result logs).
RECORD_LOG = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestampType", T.IntegerType(), True),
])

# Files as received by the upload endpoint.
UPLOADS = T.StructType([
    T.StructField("upload_id", T.LongType(), True),
    T.StructField("request_id", T.LongType(), True),
    T.StructField("file_name", T.StringType(), True),
    T.StructField("content", T.BinaryType(), True),
    T.StructField("uploaded_at", T.TimestampType(), True),
])

# Offsets of the document log that each run of the indexer took.
INDEX_COMMITS = T.StructType([
    T.StructField("commit_id", T.LongType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("first_offset", T.LongType(), True),
    T.StructField("last_offset", T.LongType(), True),
    T.StructField("committed_at", T.TimestampType(), True),
])

STOP_WORDS = T.StructType([
    T.StructField("word", T.StringType(), True),
    T.StructField("lang", T.StringType(), True),
])

SEARCH_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType(), True),
    T.StructField("term", T.StringType(), True),
    T.StructField("requested_at", T.TimestampType(), True),
])

TOPN_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType(), True),
    T.StructField("n", T.StringType(), True),
    T.StructField("requested_at", T.TimestampType(), True),
])

# JSON value of a document record. A field of another JSON type (number,
# boolean, object, array) is read as its JSON text; the extra column collects
# values that are not one JSON object.
DOCUMENT_VALUE = T.StructType([
    T.StructField("folder", T.StringType(), True),
    T.StructField("name", T.StringType(), True),
    T.StructField("content", T.StringType(), True),
])

POSTING_ENTRY = T.StructType([
    T.StructField("folder", T.StringType(), True),
    T.StructField("name", T.StringType(), True),
    T.StructField("count", T.LongType(), True),
])

# Stored postings: the flat, queryable form of the inverted index.
POSTINGS = T.StructType([
    T.StructField("word", T.StringType(), True),
    T.StructField("folder", T.StringType(), True),
    T.StructField("name", T.StringType(), True),
    T.StructField("count", T.LongType(), True),
])

DOCUMENTS = T.StructType([
    T.StructField("folder", T.StringType(), True),
    T.StructField("name", T.StringType(), True),
    T.StructField("content", T.StringType(), True),
])
