"""Tokenization operators: word arrays, normalized text and token rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from termweave.functions.text import (ascii_words, is_ascii_word, normalize_whitespace,
                                      without_stop_words, word_runs)
from termweave.sources.stopwords import drop_stop_word_rows, inline_stop_words


def tokenize(documents: DataFrame, keep: list[str], content: str = "content") -> DataFrame:
    """Each row's ordered words (stop words kept); null content gives []."""
    words = F.coalesce(ascii_words(content), F.array().cast("array<string>"))
    return documents.select(*keep, words.alias("words"))


def normalize_text(documents: DataFrame, keep: list[str], content: str = "content") -> DataFrame:
    """Whitespace runs collapsed to one space and the text lowercased."""
    return documents.select(*keep, normalize_whitespace(content).alias("text"))


def explode_tokens(documents: DataFrame, stop_words, keep: list[str],
                   content: str = "content") -> DataFrame:
    """One row per surviving word occurrence: ``keep`` columns plus ``word``.

    Runs are exploded first and filtered as rows, so the whole step stays in
    one code-generated stage; a document with no surviving word gives no row.
    """
    runs = documents.select(*keep, F.explode(word_runs(content)).alias("word"))
    return drop_stop_word_rows(runs.where(is_ascii_word(F.col("word"))), stop_words)


def positioned_tokens(documents: DataFrame, stop_words, keep: list[str],
                      content: str = "content") -> DataFrame:
    """Token rows with ``position``: the word's place among the row's surviving words."""
    inline = inline_stop_words(stop_words)
    if inline is not None:
        words = without_stop_words(ascii_words(content), inline)
        return documents.select(*keep, F.posexplode(words).alias("position", "word")) \
            .withColumn("position", F.col("position").cast("long") + 1)
    raw = documents.select(*keep, F.posexplode(ascii_words(content)).alias("_raw", "word"))
    kept = drop_stop_word_rows(raw, stop_words)
    # A document's words are bounded by the largest accepted message, so the
    # renumbering window per document stays small.
    w = Window.partitionBy(*keep).orderBy("_raw")
    return kept.withColumn("position", F.row_number().over(w).cast("long")).drop("_raw")


def with_word_counts(documents: DataFrame, stop_words, key: list[str],
                     content: str = "content") -> DataFrame:
    """Add ``raw_words`` (before stop words) and ``words`` (after) per row.

    ``key`` must identify a row; it is only used when the stop-word list is too
    large to inline, in which case the counts are aggregated from token rows.
    """
    raw = F.size(F.coalesce(ascii_words(content), F.array().cast("array<string>")))
    inline = inline_stop_words(stop_words)
    if inline is not None:
        kept = F.coalesce(without_stop_words(ascii_words(content), inline),
                          F.array().cast("array<string>"))
        return documents.withColumn("raw_words", raw.cast("long")) \
            .withColumn("words", F.size(kept).cast("long"))
    counts = (explode_tokens(documents, stop_words, key, content)
              .groupBy(*key).agg(F.count(F.lit(1)).alias("words")))
    joined = documents.withColumn("raw_words", raw.cast("long")).join(counts, key, "left")
    return joined.withColumn("words", F.coalesce(F.col("words"), F.lit(0)).cast("long"))


def flagged_postings(documents: DataFrame, stop_words, keep: list[str],
                     content: str = "content", tasks: int | None = None) -> DataFrame:
    """Counts per (``keep``, word) over all ASCII words, with ``stop`` marking stop words.

    With ``tasks``, occurrences are dealt to that many tasks before they are counted.

    One tokenization feeds every statistic that needs counts both before and
    after stop-word removal; downstream aggregates share its shuffle.
    """
    runs = documents.select(*keep, F.explode(word_runs(content)).alias("word"))
    runs = runs.where(is_ascii_word(F.col("word")))
    inline = inline_stop_words(stop_words)
    if inline is not None:
        stop = F.col("word").isin(inline) if inline else F.lit(False)
        flagged = runs.withColumn("stop", stop)
    else:
        marks = stop_words.select("word").distinct().withColumn("stop", F.lit(True))
        flagged = runs.join(marks, "word", "left").withColumn("stop", F.coalesce("stop", F.lit(False)))
    if tasks is not None:
        flagged = flagged.repartition(tasks, "word", *keep)
    return flagged.groupBy(*keep, "word", "stop").agg(F.count(F.lit(1)).alias("count"))
