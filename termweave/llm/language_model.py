"""Scoring texts with a word-pair language model, run as a weighted backoff automaton.

Each known word is a state. Its arcs are the pairs seen in training, weighted by
smoothed log-probabilities; a failure arc, weighted too, leads to the root, whose
arcs are single words. One traversal from left to right carries the state through
a text and adds up the weights.

The model grows with the corpus, so it is never held in one place. Documents are
encoded into blocks, each block asks for the counts of its own words and pairs,
and runs the part of the automaton that its texts can reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.llm.tables import materialize, read_table, whole_text

# Tokens after which a block is closed; a longer text makes a longer block.
BLOCK_TOKENS = 4_000_000
END = b" "  # no word holds a blank
BUCKET_BITS = 6  # pairs carry the magnitude of their first word's count in their lowest bits
BLOCK = "block long, tokens binary, lengths binary, training binary, words binary, doc_ids binary, named binary"
COUNTS = "block long, shard int, counts binary, known array<long>, singles array<long>, totals array<long>"
SCORES = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
          "score double")


def packed(values: np.ndarray) -> bytes:
    """The array's type, length and compressed bytes."""
    head = np.array([len(values)], np.int64).tobytes()
    return head + pa.compress(np.ascontiguousarray(values).tobytes(), codec="zstd", asbytes=True) if len(values) else head


def unpacked(data: bytes, kind: type) -> np.ndarray:
    size = int(np.frombuffer(data[:8], np.int64)[0])
    if not size:
        return np.zeros(0, kind)
    return np.frombuffer(pa.decompress(data[8:], size * np.dtype(kind).itemsize, codec="zstd", asbytes=True), kind)


class WordNumbers(dict):
    """Numbers words in the order they are first seen."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def encoded_blocks(docs: DataFrame) -> DataFrame:
    """Documents (doc_id, text, training) as rows of BLOCK: numbered tokens and hashes of the words."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        place, made = TaskContext.get().partitionId() << 32, 0
        texts: list[np.ndarray] = []
        ids, training, size, words = [], [], 0, WordNumbers({END: 0})

        def block() -> pd.DataFrame:
            hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in words], np.uint64)
            return pd.DataFrame([(place + made, packed(np.concatenate(texts)), packed(np.array([len(t) for t in texts], np.int64)),
                                  packed(np.array(training, np.bool_)), hashes.tobytes(),
                                  packed(np.array([i or 0 for i in ids], np.int64)),
                                  packed(np.array([i is not None for i in ids], np.bool_)))],
                                columns=["block", "tokens", "lengths", "training", "words", "doc_ids", "named"])

        for batch in batches:
            for doc_id, text, train in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "training"))):
                # bytes.lower() folds A-Z only, and bytes.split() cuts at the blank and at 0x09-0x0D.
                tokens = text.encode("utf-8", "surrogatepass").lower().split()
                tokens.append(END)
                texts.append(np.fromiter(map(words.__getitem__, tokens), np.int32, len(tokens)))
                ids.append(doc_id)
                training.append(train)
                size += len(tokens)
                if size >= BLOCK_TOKENS:
                    yield block()
                    made += 1
                    texts, ids, training, size, words = [], [], [], 0, WordNumbers({END: 0})
        if texts:
            yield block()

    def encode_arrow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("block", pa.int64()), *[
            (c, pa.binary()) for c in ("tokens", "lengths", "training", "words", "doc_ids", "named")]])
        for frame in encode(batches):
            yield pa.RecordBatch.from_pandas(frame, schema=schema, preserve_index=False)

    return docs.select(F.col("doc_id").cast("long"), whole_text().alias("text"), "training").mapInArrow(encode_arrow, BLOCK)


def scrambled(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@dataclass
class Block:
    """The decoded texts of a block as one stream; the end of a text is the state that the next one starts in."""

    stream: np.ndarray
    lengths: np.ndarray
    training: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, row) -> Block:
        return cls(unpacked(row.tokens, np.int32), unpacked(row.lengths, np.int64),
                   unpacked(row.training, np.bool_), np.frombuffer(row.words, np.uint64))

    def in_training(self) -> np.ndarray:
        return np.repeat(self.training, self.lengths)

    def word_counts(self) -> np.ndarray:
        return np.bincount(self.stream, self.in_training(), len(self.words)).astype(np.int64)

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct (state, word) codes, and for each position the number of its pair."""
        codes = self.stream.astype(np.int64)
        codes[1:] += self.stream[:-1].astype(np.int64) * len(self.words)
        return np.unique(codes, return_inverse=True)

    def pair_keys(self, codes: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
        """Names of pairs that hold in every block, ending in the magnitude of the state's count."""
        state, word = np.divmod(codes, len(self.words))
        names = scrambled(self.words[state] * np.uint64(0x9E3779B97F4A7C15) + self.words[word])
        return names >> np.uint64(BUCKET_BITS) << np.uint64(BUCKET_BITS) | magnitude(word_counts[state])


def magnitude(counts: np.ndarray) -> np.ndarray:
    return np.ceil(np.log2(counts + 1.0)).astype(np.uint64)


def requests(block: int, keys: np.ndarray, counts: np.ndarray, shards: int) -> pd.DataFrame:
    """One row for each shard: the block's keys there, ascending, with their counts in the block."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    limits = np.array([(s << 64) // shards for s in range(shards)], np.uint64)
    cuts = [*np.searchsorted(keys, limits).tolist(), len(keys)]
    return pd.DataFrame([(block, s, keys[a:b].tobytes(), packed(counts[a:b].astype(np.uint32)))
                         for s, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a], columns=["block", "shard", "keys", "counts"])


REQUEST = "block long, shard int, keys binary, counts binary"


def corpus_counts(asked: DataFrame) -> DataFrame:
    """Answer every request with the counts over all blocks, in the order of its keys.

    On one of its rows, each shard also states by the lowest bits of the keys how
    many keys occur (known), how many of them once (singles), and how often all
    do (totals).
    """
    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("block", ignore_index=True)
        parts = [np.frombuffer(k, np.uint64) for k in rows["keys"]]
        keys, where = np.unique(np.concatenate(parts), return_inverse=True)
        sums = np.bincount(where, np.concatenate([unpacked(c, np.uint32) for c in rows["counts"]]), len(keys)).astype(np.int64)
        group = (keys & np.uint64((1 << BUCKET_BITS) - 1)).astype(np.int64)
        answers = np.split(sums[where], np.cumsum([len(p) for p in parts])[:-1])
        none = np.zeros(0, np.int64)
        sizes = 1 << BUCKET_BITS
        stated = {name: [np.bincount(group, weights, sizes).astype(np.int64), *[none] * (len(rows) - 1)]
                  for name, weights in (("known", sums > 0), ("singles", sums == 1), ("totals", sums))}
        return pd.DataFrame({"block": rows["block"], "shard": rows["shard"], "counts": [packed(a) for a in answers]} | stated)

    return asked.groupBy("shard").applyInPandas(add_up, COUNTS)


def answers_of(rows: pd.DataFrame, keys: np.ndarray) -> np.ndarray:
    """The counts for ``keys``, put together from the shards' answers."""
    found = np.zeros(len(keys), np.int64)
    if len(rows):
        found[np.argsort(keys)] = np.concatenate([unpacked(c, np.int64) for c in rows.sort_values("shard")["counts"]])
    return found


@dataclass
class BackoffAutomaton:
    """The states and arcs that a block can reach, with log10 weights."""

    root_arcs: np.ndarray  # by word
    failure_arcs: np.ndarray  # by state
    pair_arcs: np.ndarray  # by pair; NaN where the state has no such arc

    @classmethod
    def build(cls, codes: np.ndarray, pair_counts: np.ndarray, word_counts: np.ndarray, total: int, vocabulary: int,
              novelty: np.ndarray) -> BackoffAutomaton:
        """``novelty``: by magnitude of a state's count, the share of its probability that goes to the root."""
        root = (word_counts + 0.5) / (total + 0.5 * (vocabulary + 1))
        state, word = np.divmod(codes, len(word_counts))
        away = np.where(word_counts > 0, novelty[magnitude(word_counts)], 1.0)
        seen = (1 - away[state]) * pair_counts / np.maximum(word_counts[state], 1) + away[state] * root[word]
        return cls(np.log10(root), np.log10(away), np.where(pair_counts > 0, np.log10(seen), np.nan))

    def traverse(self, stream: np.ndarray, pair_of: np.ndarray) -> np.ndarray:
        """The weight added at each token, carrying the state from one to the next."""
        weights = self.pair_arcs[pair_of]
        failed = np.flatnonzero(np.isnan(weights))
        states = np.where(failed > 0, stream[failed - 1], 0)
        weights[failed] = self.failure_arcs[states] + self.root_arcs[stream[failed]]
        return weights


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score ``docs`` (doc_id, text) by a model of those that are not ``held_out``.

    Tokens are the words of the text, A-Z lower-cased, and one end. Returns one
    row for each input row: doc_id, held_out, n_tokens, n_known (tokens that
    occur in training), train_tokens, base_score (log10 probability by single
    words) and score (by the automaton). A null text is an empty one and has
    only its end. Without training rows both scores are those of unknown tokens.
    """
    shards = max(1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    blocks = materialize(encoded_blocks(docs.select("doc_id", "text", (~held_out).alias("training"))))

    def ask_words(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (r for f in frames for r in f.itertuples()):
            block = Block.of(row)
            yield requests(row.block, block.words, block.word_counts(), shards)

    def ask_pairs(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        block = Block.of(row := next(rows.itertuples()))
        codes, where = block.pairs()
        keys = block.pair_keys(codes, answers_of(answers, block.words))
        return requests(row.block, keys, np.bincount(where, block.in_training(), len(codes)), shards)

    def grouped(df: DataFrame):
        return df.groupBy("block")

    words = materialize(corpus_counts(blocks.mapInPandas(ask_words, REQUEST)).withColumn("pairs", F.lit(False)))
    pairs = materialize(corpus_counts(grouped(blocks).cogroup(grouped(words)).applyInPandas(ask_pairs, REQUEST))
                        .withColumn("pairs", F.lit(True)))

    of_words = statements(words).values()
    vocabulary, total = sum(x[0] for x in of_words), sum(x[2] for x in of_words)
    # What was seen once is as likely as something new: the share of single pairs is what a state leaves to the root.
    novelty = np.ones(1 << BUCKET_BITS)
    for size, (_, singles, occurrences) in statements(pairs).items():
        if occurrences:
            novelty[size] = min(0.999, max(0.001, singles / occurrences))

    def score(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        row = next(rows.itertuples())
        block = Block.of(row)
        word_counts = answers_of(answers[~answers["pairs"]], block.words)
        codes, where = block.pairs()
        pair_counts = answers_of(answers[answers["pairs"]], block.pair_keys(codes, word_counts))
        machine = BackoffAutomaton.build(codes, pair_counts, word_counts, total, vocabulary, novelty)
        first = np.concatenate(([0], np.cumsum(block.lengths)[:-1]))
        return pd.DataFrame({
            "doc_id": pd.arrays.IntegerArray(unpacked(row.doc_ids, np.int64).copy(), ~unpacked(row.named, np.bool_)), "held_out": ~block.training, "n_tokens": block.lengths,
            "n_known": np.add.reduceat((word_counts > 0)[block.stream].astype(np.int64), first), "train_tokens": total,
            "base_score": np.add.reduceat(machine.root_arcs[block.stream], first),
            "score": np.add.reduceat(machine.traverse(block.stream, where), first)})

    return grouped(blocks).cogroup(grouped(words.union(pairs))).applyInPandas(score, SCORES)


def statements(counts: DataFrame) -> dict[int, tuple[int, int, int]]:
    """The shards' sums of known, singles and totals; a fixed number of rows reaches the driver."""
    rows = (counts.select(F.posexplode(F.arrays_zip("known", "singles", "totals")))
            .groupBy("pos").agg(*[F.sum(f"col.{c}").alias(c) for c in ("known", "singles", "totals")]))
    return {r["pos"]: (r["known"], r["singles"], r["totals"]) for r in rows.collect()}


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents by a model that learns from four fifths of them."""
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    return score_texts(read_table(spark, data_dir, "documents"), held)
