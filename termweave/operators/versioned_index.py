"""An index of each document's latest version only.

Postings carry the log record that they come from, and a second table names the newest
record of every document. A load appends both; a posting counts when its record still is
the newest one of its document, so a resent document takes its old words out of the index
without anything being rewritten. Merging segments drops what no longer counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.operators.documents import parse_document_records
from termweave.operators.tokens import explode_tokens
from termweave.session import checkpoint_dir
from termweave.sources.logs import RECORD_KEY
from termweave.sources.segments import Load

# Records are compared by these, in this order.
VERSION = ["timestamp", "offset", "partition", "topic"]
VERSION_TYPE = "timestamp timestamp, offset long, partition int, topic string"
VERSIONS = f"folder string, name string, version struct<{VERSION_TYPE.replace(' ', ':').replace(',:', ',')}>"
VERSIONED_POSTINGS = "word string, folder string, name string, count long, topic string, partition int, offset long"


def newest(versions: DataFrame) -> DataFrame:
    return versions.groupBy("folder", "name").agg(F.max("version").alias("version"))


def _counting(postings: DataFrame, versions: DataFrame) -> DataFrame:
    """Postings whose record is the newest of its document."""
    return postings.join(newest(versions).select("version.*").select(*RECORD_KEY), RECORD_KEY, "left_semi")


def load_versions(spark: SparkSession, records: DataFrame, stop_words, location: str) -> None:
    """Add log records to the index of latest versions at ``location``.

    Older versions, in this load or of earlier ones, change nothing, nor does a record that was loaded
    before; the index depends neither on the order of loads nor on how records are split
    into them. A load writes the postings of its new versions and nothing else, but for the merging of segments.
    """
    load = Load(spark, location)
    usable = parse_document_records(records, dedupe=False).where("content is not null")
    version = F.struct(*VERSION)
    # Each task passes on one text for each document, so neither copies nor older versions are shuffled in full.
    latest = usable.groupBy("folder", "name").agg(F.max(version).alias("version"), F.max_by("content", version).alias("content"))
    known = newest(load.read("versions", VERSIONS)).select(F.col("folder").alias("in_folder"), F.col("name").alias("in_name"),
                                                           F.col("version").alias("known"))
    same = F.col("folder").eqNullSafe(F.col("in_folder")) & F.col("name").eqNullSafe(F.col("in_name"))
    checkpoint_dir(spark)
    # Both tables come from the new versions, so these are kept while the load runs.
    fresh = (latest.join(known, same, "left").where("known is null or version > known")
             .select("folder", "name", "version", "content").checkpoint())
    keep = ["folder", "name", *[f"version.{c}" for c in RECORD_KEY]]
    tokens = explode_tokens(fresh, stop_words, keep)
    postings = tokens.groupBy("word", "folder", "name", *RECORD_KEY).agg(F.count("*").alias("count"))
    load.append("versions", fresh.select("folder", "name", "version"), ["folder", "name"], merge=newest)
    versions = load.read("versions", VERSIONS)
    load.append("postings", postings.select("word", "folder", "name", "count", *RECORD_KEY), ["word", "folder", "name"],
                merge=lambda rows: _counting(rows, versions))
    load.commit()


def latest_postings(spark: SparkSession, location: str) -> DataFrame:
    """(word, folder, name, count) in the latest version of every document.

    A filter on the word reaches the sorted segments.
    """
    state = Load(spark, location)
    postings = _counting(state.read("postings", VERSIONED_POSTINGS), state.read("versions", VERSIONS))
    return postings.select("word", "folder", "name", "count")
