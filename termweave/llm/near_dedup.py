"""Near-duplicate detection with one-permutation MinHash.

One hash of every five-word shingle serves all signature bins: the hash range is
cut into equal bins and each bin keeps its smallest value. Empty bins borrow
from a bin chosen by a fixed random sequence (optimal densification), so two
sets still agree in a bin with the probability of their similarity. Bands of
bins name buckets. Inside a bucket only stars are compared: every member against
a centre. Members that no centre has tied in become centres themselves in later
rounds, so no link between two groups is missed, and each candidate is confirmed
on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termweave.llm.connected import connected_components
from termweave.llm.tables import batch_texts, in_parts, materialize, read_table, sized_for_join, whole_text

WORDS = 5
# A pair at 85 % shares no band with probability (1 - 0.85^6)^32, about 3e-7; one at 80 % with 6e-5.
BANDS, ROWS = 32, 6
BINS = BANDS * ROWS
# Centres that a bucket tries at once after the first; the others follow in later rounds.
CENTRES_PER_ROUND = 512
# 64-bit columns that hold the parities of a set in brief.
BRIEF = ["p0", "p1", "p2", "p3"]
MIX = [np.uint64(x) for x in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * MIX[0]
    values = (values ^ (values >> np.uint64(27))) * MIX[1]
    return values ^ (values >> np.uint64(31))


class WordHashes(dict):
    """64-bit hashes of words, computed at first use."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


class Shingler:
    """Turns texts into sorted sets of 64-bit shingle hashes, remembering the hashes of words."""

    def __init__(self, remembered: int = 60_000):
        self.words = WordHashes()
        self.remembered = remembered
        self.factors = [pow(0x9E3779B97F4A7C15, k, 1 << 64) for k in range(WORDS)]

    def hashes(self, text: str) -> np.ndarray:
        # bytes.lower() folds A-Z only, and bytes.split() cuts at the blank and at 0x09-0x0D.
        tokens = text.encode("utf-8", "surrogatepass").lower().split()
        if len(self.words) > self.remembered:
            self.words.clear()
        return np.fromiter(map(self.words.__getitem__, tokens), np.uint64, len(tokens))

    def shingles(self, text: str) -> np.ndarray:
        """Distinct shingles; fewer than five words make one, no word makes none."""
        words = self.hashes(text)
        width = min(WORDS, len(words))
        if not width:
            return words
        total = np.full(len(words) - width + 1, width, np.uint64)
        for k in range(width):
            total += words[k:len(words) - width + 1 + k] * np.uint64(self.factors[k])
        return np.unique(mixed(total))


def borrowing_order(bins: int = BINS, tries: int = 64) -> np.ndarray:
    """For each bin, the bins from which it borrows when it is empty, in order."""
    return np.random.default_rng(7).integers(0, bins, (tries, bins))


BOUNDS = np.array([(i << 64) // BINS for i in range(BINS)], np.uint64)


def signature(shingles: np.ndarray, order: np.ndarray) -> np.ndarray:
    """The densified one-permutation signature of a sorted, non-empty set."""
    first = np.searchsorted(shingles, BOUNDS)
    filled = np.diff(np.append(first, len(shingles))) > 0
    source = np.arange(len(BOUNDS))
    empty = np.flatnonzero(~filled)
    for step in order:
        if not len(empty):
            break
        source[empty] = step[empty]
        empty = empty[~filled[source[empty]]]
    if len(empty):  # very small sets: the next filled bin after the last one tried
        have = np.flatnonzero(filled)
        source[empty] = have[np.searchsorted(have, source[empty]) % len(have)]
    return shingles[first[source]]


def band_keys(values: np.ndarray) -> np.ndarray:
    """One bucket name for each band of the signature."""
    weights = mixed(np.arange(1, ROWS + 1, dtype=np.uint64))
    sums = (values.reshape(BANDS, ROWS) * weights).sum(axis=1, dtype=np.uint64)
    return mixed(sums + mixed(np.arange(1, BANDS + 1, dtype=np.uint64) << np.uint64(32)))


def list_column(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.concatenate(([0], np.cumsum([len(x) for x in arrays])))
    flat = np.concatenate([np.zeros(0, np.uint64), *arrays]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, pa.int64()))


def set_name(shingles: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(shingles.tobytes())


def shingle_signatures(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, set_id, bands) for each row; equal sets have equal set_id, empty ones no band."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, order = Shingler(), borrowing_order()
        for batch in in_parts(batches):
            signed = []  # of each set only this is kept
            for text in batch["text"]:
                found = shingler.shingles(text.as_py())
                signed.append((len(found), set_name(found), band_keys(signature(found, order)) if len(found) else found))
            sizes, names, bands = zip(*signed)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(names, pa.binary()), list_column(bands)],
                                             ["doc_id", "n_shingles", "set_id", "bands"])

    return (batch_texts(docs).select(F.col("doc_id").cast("long"), whole_text().alias("text"))
            .mapInArrow(sign, "doc_id long, n_shingles long, set_id binary, bands array<long>"))


def parities(shingles: np.ndarray) -> np.ndarray:
    """2048 bits: whether an odd number of shingles falls into the cell that their highest bits name."""
    cells = np.bincount((shingles >> np.uint64(53)).astype(np.int64), minlength=2048)
    return np.packbits((cells & 1).astype(np.bool_)).view(np.uint64)


def shingle_sets(docs: DataFrame) -> DataFrame:
    """(set_id, shingles, bits) for each row of ``docs``."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch in in_parts(batches):
            sets = [shingler.shingles(t) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array([set_name(s) for s in sets], pa.binary()), list_column(sets),
                                              list_column([parities(s) for s in sets])], ["set_id", "shingles", "bits"])

    return batch_texts(docs).select(whole_text().alias("text")).mapInArrow(collect, "set_id binary, shingles array<long>, bits array<long>")


def confirmed(pairs: DataFrame, marks: DataFrame, sets: DataFrame, similar_percent: int) -> DataFrame:
    """The pairs (a, b) of set names whose full sets are similar enough.

    ``marks`` has (set_id, n, bits) for every set. Parities come first: shingles
    that both sets hold cancel out, so each bit in which two of them differ stands
    for a shingle that only one set has, and too many such bits rule a pair out
    for certain. Only sets of the remaining pairs are sent in full. A set that is
    in many pairs meets them by a shuffle join, which adaptive execution splits.
    """
    differing = F.greatest(F.abs(F.col("n_a") - F.col("n_b")), F.aggregate(
        F.zip_with("bits_a", "bits_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n))
    near = materialize(pairs.join(marks.toDF("a", "n_a", "bits_a"), "a").join(marks.toDF("b", "n_b", "bits_b"), "b")
                       .where((100 + similar_percent) * differing <= (100 - similar_percent) * (F.col("n_a") + F.col("n_b")))
                       .select("a", "b"))
    if near.isEmpty():
        return near
    named = sized_for_join(materialize(near.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()))
    full = sets.select("set_id", "shingles").join(named, "set_id", "left_semi")
    left, right = full.toDF("a", "of_a"), full.toDF("b", "of_b")
    common = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - common
    return materialize(near.join(left, "a").join(right, "b").where(100 * common >= similar_percent * union).select("a", "b"))


def brief_parities() -> list[Column]:
    """The 2048 parities folded into 256: cells that are merged merge their parities by exclusive or."""
    return [F.aggregate(F.transform(F.sequence(F.lit(k), F.lit(31), F.lit(len(BRIEF))), lambda i: F.get("bits", i)),
                        F.lit(0).cast("long"), lambda total, x: total.bitwiseXOR(x)).alias(name) for k, name in enumerate(BRIEF)]


def ordered(one: str, other: str) -> list:
    return [F.least(one, other).alias("a"), F.greatest(one, other).alias("b")]


def linked_sets(members: DataFrame, sets: DataFrame, similar_percent: int) -> DataFrame:
    """Components (node, root) of the sets that share a bucket and are similar, directly or over others.

    ``members`` has (bucket, set_id, n, size), n being the set's shingles. The first centre of a bucket is the
    member that meets most others over all its buckets. Members left outside its
    component then take turns as centres, by set name, against those in other
    components that were not centres before them. Brief parities rule most of
    these pairs out inside the join, so it returns few rows for a large bucket too.
    """
    marks = materialize(sets.select("set_id", F.size("shingles").alias("n"), "bits"))
    reach = members.groupBy("set_id").agg(F.sum("size").alias("reach"))
    centres = (members.join(reach, "set_id").groupBy("bucket")
               .agg(F.max(F.struct("reach", "set_id")).alias("top")).select("bucket", F.col("top.set_id").alias("centre")))
    stars = materialize(members.join(centres, "bucket"))
    links = confirmed(stars.where("set_id != centre").select(*ordered("set_id", "centre")).distinct(), marks, sets, similar_percent)
    roots = connected_components(links)
    # Buckets of two are settled by their star.
    open_stars = with_root(with_root(stars.where("size > 2"), "set_id", roots, "root"), "centre", roots, "centre_root")
    others = materialize(open_stars.select("bucket", "set_id", "n", (F.col("root") != F.col("centre_root")).alias("outside"))
                         .join(marks.select("set_id", *brief_parities()), "set_id"))
    waiting = others.where("outside").drop("outside")
    differing = reduce(add, [F.bit_count(F.col(name).bitwiseXOR(F.col(f"centre_{name}"))) for name in BRIEF])
    while not waiting.isEmpty():
        turn = F.row_number().over(Window.partitionBy("bucket").orderBy("set_id"))
        chosen = materialize(waiting.withColumn("turn", turn).where(F.col("turn") <= CENTRES_PER_ROUND)
                             .select("bucket", F.col("set_id").alias("centre"), *[F.col(x).alias(f"centre_{x}") for x in ["n", *BRIEF]]))
        tested = with_root(chosen, "centre", roots, "centre_root")
        pairs = (with_root(others, "set_id", roots, "root").join(tested, "bucket")
                 .where("root != centre_root and (not outside or set_id > centre)")
                 .where(100 * F.least("n", "centre_n") >= similar_percent * F.greatest("n", "centre_n"))
                 .where((100 + similar_percent) * differing <= (100 - similar_percent) * (F.col("n") + F.col("centre_n")))
                 .select(*ordered("set_id", "centre")).distinct())
        found = confirmed(pairs, marks, sets, similar_percent)
        if not found.isEmpty():
            links = links.union(found)
            roots = connected_components(links)
        waiting = materialize(waiting.join(chosen.select("bucket", F.col("centre").alias("set_id")), ["bucket", "set_id"], "left_anti"))
    return roots


def with_root(rows: DataFrame, column: str, roots: DataFrame, name: str) -> DataFrame:
    """Add the component of ``column``; a set without links is its own."""
    found = roots.select(F.col("node").alias(column), F.col("root").alias(name))
    return rows.join(found, column, "left").withColumn(name, F.coalesce(name, column))


def near_duplicates(docs: DataFrame, similar_percent: int = 85) -> DataFrame:
    """Group ``docs`` (doc_id, text) by chains of links at ``similar_percent`` shingle similarity or more.

    Returns one row for each input row: doc_id, n_shingles, component_id (the
    smallest doc_id reachable) and kept. Texts without a word are linked with
    nothing, null ones included. Rows that repeat a doc_id are judged by their
    own text. A row without a doc_id links others but names no group.
    """
    prints = materialize(shingle_signatures(docs))
    names = prints.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("lowest"), F.first("bands").alias("bands"),
                                                                       F.first("n_shingles").alias("n"))
    entries = names.select("set_id", "n", F.explode("bands").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = materialize(entries.join(shared, "bucket"))
    wanted = sized_for_join(materialize(members.select("set_id").distinct()))
    examples = prints.join(wanted, "set_id", "left_semi").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    ids = sized_for_join(materialize(examples.select("doc_id").distinct()))
    sets = materialize(shingle_sets(docs.select("doc_id", "text").join(ids, "doc_id", "left_semi"))
                       .join(wanted, "set_id", "left_semi").dropDuplicates(["set_id"]))
    roots = linked_sets(members, sets, similar_percent)
    linked = (prints.select("set_id", "doc_id").join(roots.withColumnRenamed("node", "set_id"), "set_id"))
    lowest = linked.groupBy("root").agg(F.min("doc_id").alias("component"))
    of_set = roots.join(lowest, "root").select(F.col("node").alias("set_id"), "component")
    alone = names.select("set_id", "lowest")
    return (prints.select("doc_id", "n_shingles", "set_id").join(alone, "set_id", "left").join(of_set, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "lowest", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def deduplicate_near(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents by near-duplicate text and mark the one of each group that stays."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def drop_near_copies(docs: DataFrame, similar_percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, all columns kept.

    An id goes when none of its rows stays; rows without an id are left alone.
    """
    decisions = near_duplicates(docs, similar_percent).groupBy("doc_id").agg(F.bool_or("kept").alias("kept"))
    gone = materialize(decisions.where("not kept and doc_id is not null").select(F.col("doc_id").alias("gone_id")))
    return docs.join(sized_for_join(gone), docs["doc_id"] == gone["gone_id"], "left_anti")
