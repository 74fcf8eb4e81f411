"""The whole service in one load: from uploaded files to what searches and top-N read.

Documents of the uploads go to the document log, the records read from it are indexed,
posting lists and totals of the words they touch are published in two result logs, and
both logs are read on to their end to bring the served snapshots up to date. All
of it is committed at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.operators import postings as P
from termweave.operators import snapshots
from termweave.operators import uploads as U
from termweave.operators.documents import parse_document_records
from termweave.operators.encoding import as_log_records, encode_frequency_records, encode_index_records
from termweave.operators.tokens import explode_tokens
from termweave.schemas import POSTING_ENTRY, POSTINGS
from termweave.sources.segments import Load

DOCUMENT_LOG, INDEX_LOG, TOTALS_LOG, REJECTED = "document_log", "index_log", "totals_log", "rejected"
SERVED_LISTS = f"word string, load long, documents array<{POSTING_ENTRY.simpleString()}>"
SERVED_TOTALS = "word string, load long, total_frequency long"
REJECTED_FILES = "upload_id long, ordinal int, member string, request_id long, reason string"


def _summed(postings: DataFrame) -> DataFrame:
    return postings.groupBy("word", "folder", "name").agg(F.sum("count").cast("long").alias("count"))


def _latest(snapshot: DataFrame) -> DataFrame:
    """The row of each word from its last load."""
    value = snapshot.columns[-1]
    return snapshot.groupBy("word").agg(F.max("load").alias("load"), F.max_by(value, "load").alias(value))


def serve_uploads(spark: SparkSession, uploads: DataFrame, stop_words, location: str) -> None:
    """Carry ``uploads`` through the whole service at ``location``.

    Requests holding an unreadable archive are listed as rejected and change nothing.
    Files sent again count again. Raises NoFilesError if there is no file, and leaves
    everything as it was if the load fails anywhere.
    """
    U.require_files(uploads)
    load = Load(spark, location)
    candidates = U.upload_candidates(uploads)
    load.append(REJECTED, U.rejected_uploads(uploads, candidates), ["upload_id"])
    records = load.append(DOCUMENT_LOG, as_log_records(U.document_records(U.accepted_documents(candidates)), "doc-uploads", load.number), ["offset"])

    documents = parse_document_records(records, dedupe=False)
    new = load.append("postings", P.term_document_counts(explode_tokens(documents, stop_words, ["folder", "name"])),
                      POSTINGS.fieldNames()[:3], merge=_summed)
    changed = _summed(load.read("postings", POSTINGS).join(new.select("word").distinct(), "word", "left_semi"))
    lists = load.append(INDEX_LOG, as_log_records(encode_index_records(P.inverted_index(changed)), "index-results", load.number), ["key"])
    totals = load.append(TOTALS_LOG, as_log_records(encode_frequency_records(P.totals_from_postings(changed)), "totals-results", load.number), ["key"])

    number = F.lit(load.number).cast("long").alias("load")
    load.append("served_lists", snapshots.latest_index_records(lists).select("word", number, "documents"), ["word"], merge=_latest)
    load.append("served_totals", snapshots.totals_snapshot(totals).select("word", number, "total_frequency"), ["word"], merge=_latest)
    load.commit()


def served_words(spark: SparkSession, location: str) -> DataFrame:
    """What searches and top-N read: every word with its total and its posting list."""
    state = Load(spark, location)
    return (_latest(state.read("served_totals", SERVED_TOTALS)).select("word", "total_frequency")
            .join(_latest(state.read("served_lists", SERVED_LISTS)).select("word", "documents"), "word"))


def rejected_files(spark: SparkSession, location: str) -> DataFrame:
    """Every file and archive member that no load took, with its reason."""
    return Load(spark, location).read(REJECTED, REJECTED_FILES)
