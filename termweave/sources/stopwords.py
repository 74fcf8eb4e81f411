"""The stop-word list.

The list is a small, fixed table (one language). It is pulled to the driver
only behind a size check, so the filter compiles to a hashed ``InSet``
inside whole-stage code generation; a list over the bound is applied as an
anti join on the word instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.schemas import STOP_WORDS

# Largest list applied as an in-expression constant.
MAX_INLINE_STOP_WORDS = 50_000


def read_stop_words(spark: SparkSession, path: str, lang: str | None = "english") -> DataFrame:
    df = spark.read.schema(STOP_WORDS).parquet(path)
    if lang is not None:
        df = df.where(F.col("lang") == lang)
    return df.select("word").where(F.col("word").isNotNull())


def inline_stop_words(stop_words: DataFrame | list[str] | None) -> list[str] | None:
    """The list as Python strings when it is within the inline bound, else None."""
    if stop_words is None:
        return []
    if isinstance(stop_words, (list, tuple, set, frozenset)):
        return sorted(set(stop_words))
    # A limited scan, no shuffle: more rows than the bound (repeats included)
    # send the list to the join path.
    bounded = stop_words.select("word").limit(MAX_INLINE_STOP_WORDS + 1).collect()
    if len(bounded) > MAX_INLINE_STOP_WORDS:
        return None
    return sorted({r.word for r in bounded if r.word is not None})


def drop_stop_word_rows(tokens: DataFrame, stop_words: DataFrame | list[str] | None,
                        word_col: str = "word") -> DataFrame:
    """Remove token rows whose word is a stop word."""
    inline = inline_stop_words(stop_words)
    if inline is not None:
        return tokens.where(~F.col(word_col).isin(inline)) if inline else tokens
    other = stop_words.select(F.col("word").alias(word_col)).distinct()
    return tokens.join(other, word_col, "left_anti")
