"""Approximate counting with bounded memory.

* Vocabulary size: HyperLogLog++ (``approx_count_distinct``); each task keeps
  one fixed-size sketch and only sketches are shuffled. Sketches ignore
  repeats, so resending a record or document never changes the estimate.
* Frequent words: a frequent-items sketch (``approx_top_k``) in each task,
  merged across tasks; its error is a fixed share of all word occurrences.
* Document frequencies: the postings already hold one row per (word,
  document), so counting them per word is exact and cheaper than a per-word
  distinct sketch, whose fixed size would exceed the postings of most words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.operators.ranking import top_n, validate_n

# The most items that Spark's frequent-items sketch can track.
MAX_TRACKED = 1_000_000


def approx_vocabulary_size(tokens: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """One row: estimated number of distinct words (HyperLogLog++)."""
    return tokens.agg(F.approx_count_distinct("word", rsd=relative_error)
                      .cast("double").alias("vocabulary"))


def approx_top_n_terms(tokens: DataFrame, n=100, max_error: float = 0.001) -> DataFrame:
    """The N words with the highest estimated counts, ranked from 1; all words if there are fewer.

    Each task keeps one frequent-items sketch, which tracks enough words for an
    error below ``max_error`` of all occurrences. Where no N words stand out, as
    when all are equally frequent, or N is beyond what a sketch can track, words
    are counted exactly.
    """
    n = validate_n(n)
    tracked = max(int(8 / max_error), 8 * n)
    if 0 < n and tracked <= MAX_TRACKED:
        top = tokens.agg(F.expr(f"approx_top_k(word, {n}, {tracked})").alias("top")).first()["top"] or []
        if len(top) == n:
            rows = sorted(((t["item"], float(t["count"])) for t in top), key=lambda r: (-r[1], r[0]))
            return tokens.sparkSession.createDataFrame([(k, *row) for k, row in enumerate(rows, 1)],
                                                       "rank long, term string, estimate double")
    return top_n(tokens.groupBy("word").agg(F.count(F.lit(1)).alias("total_frequency")), n).select(
        "rank", "term", F.col("total_frequency").cast("double").alias("estimate"))


def approx_document_frequencies(postings: DataFrame) -> DataFrame:
    """Per word: number of distinct documents holding it (counted from postings)."""
    return postings.groupBy("word").agg(F.count(F.lit(1)).cast("double").alias("documents"))
