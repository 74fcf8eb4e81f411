"""Exact deduplication through counting quotient filters.

Every task summarizes the fingerprints of its documents in a counting quotient
filter: a fingerprint splits into a quotient, which names a run, and a
remainder, kept sorted inside the run with its count. Such filters merge without
loss by merging their sorted remainders, so the cluster learns which
fingerprints occur more than once from a few bytes a document. Only documents
with such a fingerprint are then compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.llm.tables import lower_ascii, materialize, read_table, sized_for_join, whole_text

REMAINDER_BITS = 40
SEGMENT = "segment int, runs binary, lengths binary, remainders binary, counts binary"


@dataclass
class CountingQuotientFilter:
    """Counts of 64-bit fingerprints: occupied runs, their lengths, sorted remainders and counts."""

    runs: np.ndarray  # uint32 quotients, ascending
    lengths: np.ndarray  # uint32 remainders in each run
    remainders: np.ndarray  # uint64, ascending inside a run
    counts: np.ndarray  # uint64

    @classmethod
    def of(cls, fingerprints: np.ndarray, counts: np.ndarray | None = None) -> CountingQuotientFilter:
        """Build from uint64 fingerprints in any order, repeats included."""
        fingerprints = fingerprints.astype(np.uint64)
        counts = np.ones(len(fingerprints), np.uint64) if counts is None else counts
        order = np.argsort(fingerprints, kind="stable")
        fingerprints, counts = fingerprints[order], counts[order]
        first = np.flatnonzero(np.concatenate(([True], fingerprints[1:] != fingerprints[:-1]))) \
            if len(fingerprints) else np.zeros(0, np.int64)
        distinct = fingerprints[first]
        runs, lengths = np.unique((distinct >> np.uint64(REMAINDER_BITS)).astype(np.uint32), return_counts=True)
        return cls(runs, lengths.astype(np.uint32), distinct & np.uint64((1 << REMAINDER_BITS) - 1),
                   np.add.reduceat(counts, first) if len(first) else counts)

    def fingerprints(self) -> np.ndarray:
        return (np.repeat(self.runs, self.lengths).astype(np.uint64) << np.uint64(REMAINDER_BITS)) | self.remainders

    @classmethod
    def merge(cls, parts: Iterable[CountingQuotientFilter]) -> CountingQuotientFilter:
        """The filter of all fingerprints of ``parts``: sorted remainders are merged and counts added."""
        parts = list(parts)
        return cls.of(np.concatenate([p.fingerprints() for p in parts]), np.concatenate([p.counts for p in parts]))

    def segments(self, bits: int) -> Iterator[tuple]:
        """Cut into rows of SEGMENT by the top ``bits`` of the quotient; empty segments give none."""
        of_run = self.runs >> np.uint32(64 - REMAINDER_BITS - bits)
        ends = np.concatenate(([0], np.cumsum(self.lengths, dtype=np.int64)))
        names, starts = np.unique(of_run, return_index=True)
        for name, a, b in zip(names.tolist(), starts.tolist(), [*starts[1:].tolist(), len(self.runs)]):
            rows = slice(ends[a], ends[b])
            yield (name, self.runs[a:b].tobytes(), self.lengths[a:b].tobytes(), self.remainders[rows].tobytes(),
                   self.counts[rows].tobytes())

    @classmethod
    def from_segment(cls, row: tuple) -> CountingQuotientFilter:
        _, runs, lengths, remainders, counts = row
        return cls(np.frombuffer(runs, np.uint32), np.frombuffer(lengths, np.uint32),
                   np.frombuffer(remainders, np.uint64), np.frombuffer(counts, np.uint64))


def repeated_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Values of the single long column that occur more than once, as column ``fingerprint``.

    Filters are built per partition and cut into segments by quotient; one task
    merges a segment, whose size falls as ``spark.sql.shuffle.partitions`` rises.
    A value counts once for each partition that holds it, so a very frequent one
    is as cheap as any other.
    """
    spark = fingerprints.sparkSession
    bits = min(20, max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length() + 1)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        columns = [b["fingerprint"].to_numpy().view(np.uint64) for b in batches]
        if columns:
            yield pd.DataFrame(CountingQuotientFilter.of(np.concatenate(columns)).segments(bits),
                               columns=["segment", "runs", "lengths", "remainders", "counts"])

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        merged = CountingQuotientFilter.merge(map(CountingQuotientFilter.from_segment, rows.itertuples(index=False)))
        return pd.DataFrame({"fingerprint": merged.fingerprints()[merged.counts > 1].view(np.int64)})

    def build_arrow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in build(batches):
            yield pa.RecordBatch.from_pandas(frame.astype({"segment": "int32"}), preserve_index=False)

    named = fingerprints.toDF("fingerprint").where("fingerprint is not null")
    return named.mapInArrow(build_arrow, SEGMENT).groupBy("segment").applyInPandas(merge, "fingerprint long")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group ``docs`` (doc_id, text) by equal text, ignoring the case of A-Z.

    Returns one row for each input row: doc_id, keep_id (the largest doc_id of
    the group), group_size, kept and text_sha256 of the normalized text. A null
    text is an empty one. Rows that repeat both id and text share their result,
    so all of them are marked as kept or dropped together; a null doc_id is kept
    only where its group has no other id.
    """
    text = lower_ascii(whole_text())
    prints = docs.select("doc_id", F.sha2(text, 256).alias("text_sha256"), F.xxhash64(text).alias("fingerprint"))
    prints = materialize(prints)
    repeated = sized_for_join(materialize(repeated_fingerprints(prints.select("fingerprint"))))
    suspects = (docs.select("doc_id", text.alias("text")).withColumn("fingerprint", F.xxhash64("text"))
                .join(repeated, "fingerprint", "left_semi"))
    # Grouping on the text itself compares bytes; copies that share a task are combined before they move.
    groups = (suspects.groupBy("text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
              .where("group_size > 1")
              .select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    return (prints.drop("fingerprint").join(groups, "text_sha256", "left")
            .select("doc_id", F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
                    .alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"), "text_sha256")
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256"))


def deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents by equal text and mark the one of each group that stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns kept.

    Among rows that repeat both id and text, one stays.
    """
    decisions = materialize(exact_duplicates(docs).select("doc_id", "kept", "text_sha256"))
    gone = decisions.where("not kept").select("doc_id", "text_sha256").distinct()
    tied = decisions.where("kept").groupBy("doc_id", "text_sha256").count().where("count > 1").drop("count")
    return without(docs, gone, tied)


def without(docs: DataFrame, gone: DataFrame, tied: DataFrame) -> DataFrame:
    """Drop rows whose (doc_id, normalized text) is in ``gone``; of those in ``tied`` keep one each.

    ``docs`` may have any further columns; their names don't matter.
    """
    columns = docs.columns
    keyed = docs.select(F.struct(*[docs[c] for c in columns]).alias("row"), F.col("doc_id").alias("id"),
                        F.sha2(lower_ascii(whole_text()), 256).alias("sha"))

    def matches(keys: DataFrame) -> tuple[DataFrame, object]:
        keys = sized_for_join(materialize(keys.toDF("key_id", "key_sha")))
        return keys, F.col("sha").eqNullSafe(F.col("key_sha")) & F.col("id").eqNullSafe(F.col("key_id"))

    left = keyed.join(*matches(gone), "left_anti")
    repeats, same = matches(tied)
    if not repeats.isEmpty():
        one = (left.join(repeats, same, "left_semi").groupBy("id", "sha").agg(F.first("row").alias("row")))
        left = left.join(repeats, same, "left_anti").select("row").union(one.select("row"))
    return left.select("row.*")
