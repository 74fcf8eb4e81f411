"""From raw documents to packed training sequences, one operator after the other."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from termweave.llm.exact_dedup import drop_exact_copies
from termweave.llm.language_id import keep_identified
from termweave.llm.near_dedup import drop_near_copies
from termweave.llm.packing import pack_documents
from termweave.llm.secrets import redact_secrets
from termweave.llm.tables import read_table
from termweave.session import checkpoint_dir


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    return keep_identified(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_copies(docs)


def redact_live_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Blank out credentials, except examples that many owners copy."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the remaining texts out in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language", identify_language),
    ("exact copies", remove_exact_copies),
    ("near copies", remove_near_copies),
    ("secrets", redact_live_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is stored before the next stage reads it.

    Results go to a new folder below the session's shared checkpoint folder.
    """
    folder = os.path.join(checkpoint_dir(spark), f"corpus-{uuid.uuid4().hex}")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, f"stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
