"""Files in storage as uploads.

Reads a folder (or glob) of files with Spark's ``binaryFile`` source and
shapes them like the upload table, so the same loading, archive expansion and
indexing operators apply. Each file is its own request; the file name is the
last part of its path. ``binaryFile`` skips files whose names start with ``.``
or ``_`` and cannot read a file over 2 GiB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_file_uploads(spark: SparkSession, path: str, recursive: bool = True,
                      glob: str | None = None) -> DataFrame:
    """Upload-shaped rows: upload_id, request_id, file_name, content, uploaded_at."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(path)
    ident = F.xxhash64("path")
    return files.select(
        ident.alias("upload_id"), ident.alias("request_id"),
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("content"), F.col("modificationTime").alias("uploaded_at"))
