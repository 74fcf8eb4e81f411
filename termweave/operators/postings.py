"""Aggregations of token rows: postings, term totals, document frequencies.

Postings (word, folder, name, count) are the stored, flat form of the
inverted index. Everything else is derived from them with one more
aggregation. Aggregations per word are planned with a map-side partial step, so a hot
word is combined before it is shuffled. Postings of a whole corpus are not: few occurrences
would combine, and a task would hold more of them the larger the corpus is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENT_KEY = ["folder", "name"]


def term_document_counts(tokens: DataFrame, tasks: int | None = None) -> DataFrame:
    """Postings: occurrences of each word in each (folder, name).

    With ``tasks``, occurrences are dealt to that many tasks before they are counted. They go
    by word and document, so a document sent very often is still spread by its words.
    """
    if tasks is not None:
        tokens = tokens.repartition(tasks, "word", *DOCUMENT_KEY)
    return tokens.groupBy("word", "folder", "name").agg(F.count(F.lit(1)).alias("count"))


def term_frequencies(tokens: DataFrame) -> DataFrame:
    """Corpus total of each word, counted straight from the tokens."""
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("total_frequency"))


def sum_postings(parts: DataFrame) -> DataFrame:
    """Postings whose counts are spread over several rows, one row each."""
    return parts.groupBy("word", *DOCUMENT_KEY).agg(F.sum("count").cast("long").alias("count"))


def totals_from_postings(postings: DataFrame) -> DataFrame:
    return postings.groupBy("word").agg(F.sum("count").cast("long").alias("total_frequency"))


def document_frequencies(postings: DataFrame) -> DataFrame:
    """Distinct documents holding each word, with its corpus total."""
    return postings.groupBy("word").agg(
        F.count(F.lit(1)).alias("documents"),
        F.sum("count").cast("long").alias("total_frequency"))


# Posting lists longer than this are assembled from pre-sorted chunks.
HOT_LIST_ENTRIES = 1_000_000
# Entries per chunk of a hot list.
CHUNK_ENTRIES = 100_000
# Hot words are passed as an in-list up to this many, else joined.
MAX_INLINE_HOT_WORDS = 100_000


def inverted_index(postings: DataFrame, hot_entries: int = HOT_LIST_ENTRIES,
                   chunk_entries: int = CHUNK_ENTRIES) -> DataFrame:
    """One row per word with its posting list, ordered by folder then name.

    A word with more than ``hot_entries`` postings is not sorted by one task:
    its entries are numbered with the distributed numbering, sorted in chunks
    of ``chunk_entries`` in parallel, and the chunks are concatenated in order,
    so only the output row itself is assembled in one place. The flat
    postings stay the stored and served form; ``chunked_index_records``
    publishes long lists without building one row per word.
    """
    from termweave.operators.ranking import number_rows, sorting_tasks
    from termweave.sources.stored import keep
    # Materialized once: the list sizes are measured and the lists built from it.
    postings = keep(postings, "postings")
    entry = F.struct("folder", "name", "count")
    sizes = postings.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    hot = sizes.where(F.col("n") > F.lit(int(hot_entries))).select("word")
    found = hot.limit(MAX_INLINE_HOT_WORDS + 1).collect()
    tasks = sorting_tasks(postings)
    if tasks > int(postings.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        postings = postings.repartition(tasks, "word")
    if not found:
        return postings.groupBy("word").agg(F.sort_array(F.collect_list(entry)).alias("documents"))
    if len(found) <= MAX_INLINE_HOT_WORDS:
        words = [r.word for r in found]
        is_hot = F.col("word").isin(words)
        hot_rows, cold_rows = postings.where(is_hot), postings.where(~is_hot)
    else:
        hot_rows = postings.join(hot, "word", "left_semi")
        cold_rows = postings.join(hot, "word", "left_anti")
    cold_index = cold_rows.groupBy("word").agg(F.sort_array(F.collect_list(entry)).alias("documents"))
    order = [F.col("folder").asc_nulls_first(), F.col("name").asc_nulls_first()]
    numbered = number_rows(hot_rows, order, "_i", group=["word"])
    chunks = (numbered.withColumn("_c", F.floor((F.col("_i") - 1) / F.lit(int(chunk_entries))))
              .groupBy("word", "_c").agg(F.sort_array(F.collect_list(entry)).alias("_part")))
    hot_index = (chunks.groupBy("word")
                 .agg(F.sort_array(F.collect_list(F.struct("_c", "_part"))).alias("_parts"))
                 .select("word", F.flatten(F.transform("_parts", lambda p: p["_part"]))
                         .alias("documents")))
    return cold_index.unionByName(hot_index)


def stored_inverted_index(parts: DataFrame, hot_entries: int = HOT_LIST_ENTRIES) -> DataFrame:
    """``inverted_index`` of postings that are stored, their counts spread over several rows.

    Rows are shuffled once, by word, and both summed and put into lists there. Where a word
    may have more than ``hot_entries`` postings, lists are assembled from chunks instead.
    """
    from termweave.operators.ranking import ROWS_PER_TASK
    sizes = parts.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    longest, rows = sizes.agg(F.max("n"), F.sum("n")).first()
    if (longest or 0) > hot_entries:
        return inverted_index(sum_postings(parts), hot_entries)
    tasks = max(int(parts.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-(rows or 0) // ROWS_PER_TASK))
    entry = F.struct(*DOCUMENT_KEY, "count")
    return (sum_postings(parts.repartition(tasks, "word"))
            .groupBy("word").agg(F.sort_array(F.collect_list(entry)).alias("documents")))


def folder_term_frequencies(tokens: DataFrame, tasks: int | None = None) -> DataFrame:
    """Per (folder, word): occurrences and distinct names holding it.

    Counted as postings first, so distinct names are a count of groups rather
    than a distinct-set aggregate.
    """
    return (term_document_counts(tokens, tasks)
            .groupBy("folder", "word")
            .agg(F.sum("count").cast("long").alias("total_frequency"),
                 F.count(F.lit(1)).alias("documents")))
