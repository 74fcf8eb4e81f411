"""Jobs over the document log: tokens, postings, totals, rankings, statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.operators import postings as P
from termweave.operators import ranking as R
from termweave.operators import tokens as TK
from termweave.operators.documents import counting_tasks, parse_document_records
from termweave.plans import tables


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct document-log records, parsed."""
    return parse_document_records(tables.doc_records(spark, data_dir))


def corpus_tokens(spark: SparkSession, data_dir: str, keep=("folder", "name")) -> DataFrame:
    """One row per surviving word occurrence of the whole document log."""
    return TK.explode_tokens(documents(spark, data_dir), tables.stop_words(spark, data_dir),
                             list(keep))


def corpus_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.term_document_counts(corpus_tokens(spark, data_dir), counting_tasks(tables.doc_records(spark, data_dir)))


def corpus_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.term_frequencies(corpus_tokens(spark, data_dir, keep=()))


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's ordered words, stop words kept."""
    return TK.tokenize(documents(spark, data_dir), ["topic", "partition", "offset"])


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's content with whitespace runs collapsed and lowercased."""
    return TK.normalize_text(documents(spark, data_dir), ["topic", "partition", "offset"])


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per surviving word occurrence with its position in the record."""
    out = TK.positioned_tokens(documents(spark, data_dir), tables.stop_words(spark, data_dir),
                               ["topic", "partition", "offset", "folder", "name"])
    return out.select("topic", "partition", "offset", "position", "folder", "name", "word")


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus total of every word (occurrences, not documents)."""
    return corpus_totals(spark, data_dir)


def top_n_terms(spark: SparkSession, data_dir: str, n=10) -> DataFrame:
    """The N most frequent words, ranked from 1."""
    return R.top_n(corpus_totals(spark, data_dir), n)


def sort_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole vocabulary ranked by total, highest first."""
    return R.rank_terms(corpus_totals(spark, data_dir))


def inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each word's posting list, ordered by folder then name."""
    return P.inverted_index(corpus_postings(spark, data_dir))


def document_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct documents holding each word, and its total."""
    return P.document_frequencies(corpus_postings(spark, data_dir))


def folder_term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences and distinct names per (folder, word)."""
    return P.folder_term_frequencies(corpus_tokens(spark, data_dir), counting_tasks(tables.doc_records(spark, data_dir)))


def top_n_terms_per_folder(spark: SparkSession, data_dir: str, n=10) -> DataFrame:
    """The N most frequent words of each folder."""
    totals = (corpus_tokens(spark, data_dir, keep=("folder",))
              .groupBy("folder", "word").agg(F.count(F.lit(1)).alias("total_frequency")))
    return R.top_n_per_group(totals, ["folder"], n)


def search_term(spark: SparkSession, data_dir: str, term: str = "flast") -> DataFrame:
    """Documents holding one exact term, with its count in each."""
    from termweave.operators.search import search_term as lookup
    return lookup(corpus_postings(spark, data_dir), term)


def _counted_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose value is one JSON object, with raw and surviving word counts."""
    docs = documents(spark, data_dir)
    considered = docs.where(F.col("status").isNull() | (F.col("status") == "no_content"))
    return TK.with_word_counts(considered, tables.stop_words(spark, data_dir),
                               ["topic", "partition", "offset"])


def corpus_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of corpus sizes: records, documents, words, postings, vocabulary."""
    from termweave.operators.statistics import corpus_statistics as stats
    docs = documents(spark, data_dir)
    flagged = TK.flagged_postings(docs, tables.stop_words(spark, data_dir), ["folder", "name"],
                                  tasks=counting_tasks(tables.doc_records(spark, data_dir)))
    return stats(docs, flagged)


def folder_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per folder: records, distinct names, word occurrences and vocabulary."""
    from termweave.operators.statistics import folder_statistics as stats
    docs = documents(spark, data_dir)
    considered = docs.where(F.col("status").isNull() | (F.col("status") == "no_content"))
    tokens = TK.explode_tokens(considered, tables.stop_words(spark, data_dir), ["folder"])
    folder_words = tokens.groupBy("folder", "word").agg(F.count(F.lit(1)).alias("count"))
    return stats(considered, folder_words)


def empty_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents indexed under no word, so no search can find them."""
    from termweave.operators.statistics import empty_documents as empty
    return empty(_counted_objects(spark, data_dir))


def repeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents sent more than once, whose counts therefore add up."""
    from termweave.operators.statistics import repeated_documents as repeated
    docs = documents(spark, data_dir)
    return repeated(docs.where(F.col("status").isNull() | (F.col("status") == "no_content")))


def rejected_document_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of records that can yield no words, with the reason."""
    from termweave.operators.statistics import rejected_document_records as rejected
    return rejected(documents(spark, data_dir))


def land_document_log(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Land the document log as a typed documents table (one row per record) and read it back.

    Unusable records also go to a quarantine table; a later run lands only
    records past each partition's last landed offset.
    """
    from termweave.operators.landing import land, read_landed
    from termweave.sources import stored
    location = location or stored.new_location(spark, "landed")
    land(spark, tables.doc_records(spark, data_dir), location)
    return read_landed(spark, location)


def large_posting_lists(spark: SparkSession, data_dir: str, fraction: float = 0.05) -> DataFrame:
    """Words held by at least the given share of documents."""
    from termweave.operators.statistics import large_posting_lists as large
    return large(corpus_postings(spark, data_dir), fraction)


def encode_index_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word's posting list as a keyed JSON record of the index log."""
    from termweave.operators.encoding import encode_index_records as encode
    return encode(P.inverted_index(corpus_postings(spark, data_dir)))


def encode_frequency_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word's corpus total as a keyed JSON record of the totals log."""
    from termweave.operators.encoding import encode_frequency_records as encode
    return encode(corpus_totals(spark, data_dir))


def oversized_index_records(spark: SparkSession, data_dir: str,
                            limit_bytes: int = 104_857_600) -> DataFrame:
    """Words whose encoded posting list would exceed the log's largest message."""
    from termweave.operators.encoding import oversized_index_records as oversized
    return oversized(corpus_postings(spark, data_dir), limit_bytes)


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct words (HyperLogLog++, about 1% error)."""
    from termweave.operators.approximate import approx_vocabulary_size as estimate
    return estimate(corpus_tokens(spark, data_dir, keep=()))


def approx_top_n_terms(spark: SparkSession, data_dir: str, n=100) -> DataFrame:
    """The N most frequent words from a small-memory mergeable summary."""
    from termweave.operators.approximate import approx_top_n_terms as estimate
    return estimate(corpus_tokens(spark, data_dir, keep=()), n)


def approx_document_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents holding each word, as a double."""
    from termweave.operators.approximate import approx_document_frequencies as estimate
    return estimate(corpus_postings(spark, data_dir))


def chunked_index_records(spark: SparkSession, data_dir: str, max_bytes: int = 65_536) -> DataFrame:
    """Every word's posting list as index-log records of at most ``max_bytes`` each."""
    from termweave.operators.encoding import encode_index_record_chunks
    return encode_index_record_chunks(corpus_postings(spark, data_dir), max_bytes)
