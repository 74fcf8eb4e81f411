"""Alignment of two tokenizers' tokens over the same bytes.

Both tokenizers cut a text into byte ranges. Merging their sorted token ends shows
which tokens overlap, and where both end at the same byte a group closes. The merge
is cut into pieces of equal work by merge-path partitioning: a binary search on each
diagonal finds how many ends of either side lie before it, so pieces are independent
however unevenly the two sides cut the text. Counts of overlapping id pairs are then
gathered over the whole corpus and joined back to the documents.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termweave.llm.tables import in_parts, read_table, sized_for_join, stored_rows

MARKER = "▁"
# A word begins at a blank after a visible character, where both tokenizers always cut.
WORD = re.compile(r" *[^ ]+(?:(?<=\s) +[^ ]*)*| +")
# Ends merged by one piece, and code points of text handled at a time: both bound the memory of a task.
PIECE_ENDS = 1 << 16
SLICE_CHARACTERS = 1 << 18
# Words given to the library at once, which describes each at length.
ENCODED_TOGETHER = 2_000
# Code points of remembered words; more than this starts the memory afresh.
REMEMBERED = 2_000_000
ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           "links array<struct<pair:bigint,times:int>>")


@dataclass
class Vocabulary:
    """One tokenizer: the ids of words, and the bytes of every id."""

    encode: Callable[[list[str]], list[list[int]]]
    token_bytes: list[bytes]

    def __post_init__(self) -> None:
        self.lengths = np.array([len(t) for t in self.token_bytes], np.int64)
        # Every id in decimal, as it stands inside a group and at the end of one side.
        self.inside, self.last_a, self.last_b = (
            np.array([f"{i}{after}" for i in range(len(self.token_bytes))], object) for after in ",|;")

    def gives_back(self, ids: list[list[int]], words: list[str]) -> list[bool]:
        """Whether the bytes of each word's tokens are those of the word; halves are only searched if they differ."""
        if b"".join(map(self.token_bytes.__getitem__, chain.from_iterable(ids))) == "".join(words).encode("utf-8", "surrogatepass"):
            return [True] * len(words)
        if len(words) == 1:
            return [False]
        half = len(words) // 2
        return self.gives_back(ids[:half], words[:half]) + self.gives_back(ids[half:], words[half:])


def byte_level_vocabulary(path: str) -> Vocabulary:
    """A byte-level BPE tokenizer file; texts hold no special tokens, only plain text."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    # The printable stand-ins of bytes: visible Latin-1 characters stand for themselves, the rest for 256 onwards.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    stands_for = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}
    special = set(tokenizer.get_added_tokens_decoder())
    names = {i: name for name, i in tokenizer.get_vocab().items() if i not in special}
    tokens = [bytes(stands_for[c] for c in names.get(i, "")) for i in range(max(names) + 1)]

    def encode(words: list[str]) -> list[list[int]]:
        parts = (words[at:at + ENCODED_TOGETHER] for at in range(0, len(words), ENCODED_TOGETHER))
        return [e.ids for part in parts for e in tokenizer.encode_batch_fast(part, add_special_tokens=False)]

    return Vocabulary(encode, tokens)


def piece_vocabulary(path: str) -> Vocabulary:
    """A SentencePiece model file that puts one blank before a text; the words given to it begin with that blank."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    tokens = [bytes([int(model.id_to_piece(i)[1:-1], 16)]) if model.is_byte(i)
              else b"" if model.is_control(i) else model.id_to_piece(i).replace(MARKER, " ").encode()
              for i in range(model.get_piece_size())]
    blank = [model.piece_to_id(MARKER)]  # the library puts none before an empty text

    def encode(words: list[str]) -> list[list[int]]:
        return [ids or blank for ids in model.encode([w[1:] for w in words], num_threads=1)]

    return Vocabulary(encode, tokens)


def merge_path(a: np.ndarray, b: np.ndarray, diagonals: np.ndarray) -> np.ndarray:
    """For each diagonal, how many of its ends come from ``a`` when ``a`` and ``b`` are merged, equal ends of ``a`` first."""
    low, high = np.maximum(0, diagonals - len(b)), np.minimum(diagonals, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        other = diagonals - middle - 1
        before = open_ & (a[np.minimum(middle, len(a) - 1)] <= b[np.clip(other, 0, len(b) - 1)])
        low, high = np.where(before, middle + 1, low), np.where(open_ & ~before, middle, high)
    return low


def overlaps(a: np.ndarray, b: np.ndarray, piece_ends: int = PIECE_ENDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index pairs of overlapping tokens, given both sides' ends (ascending, with the same last one).

    Also tells for each pair whether both tokens end together, which closes a group.
    """
    diagonals = np.append(np.arange(0, len(a) + len(b), piece_ends), len(a) + len(b))
    from_a = merge_path(a, b, diagonals)
    from_b = diagonals - from_a
    found, last = [], -1
    for i, i_end, j, j_end in zip(from_a[:-1], from_a[1:], from_b[:-1], from_b[1:]):
        ends = np.concatenate((a[i:i_end], b[j:j_end]))
        order = np.argsort(ends, kind="stable")
        ends, is_a = ends[order], order < i_end - i
        first = np.ones(len(ends), bool)
        first[1:] = ends[1:] != ends[:-1]
        together = np.append(~first[1:], False)
        if len(ends) and ends[0] == last:  # the other half of a common end that the cut separates
            found[-1][2][-1], first[0] = True, False
        before_a = np.cumsum(is_a) - is_a
        found.append((i + before_a[first], j + (np.arange(len(ends)) - before_a)[first], together[first]))
        last = ends[-1] if len(ends) else last
    return tuple(np.concatenate(column) for column in zip(*found))


class AlignedWords:
    """Aligns whole texts; every distinct word is encoded and merged once while it is remembered."""

    def __init__(self, a: Vocabulary, b: Vocabulary):
        self.a, self.b, self.pair_range = a, b, len(a.token_bytes) * len(b.token_bytes)
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.groups: list[str] = []
        # Of each word: tokens of either side, groups, links, and 1 if a side doesn't give the word back.
        self.counts = np.zeros((0, 5), np.int64)
        self.pairs, self.first_pair, self.size = np.zeros(0, np.int64), np.zeros(0, np.int64), 0

    def learn(self, words: list[str]) -> None:
        sides = [side.encode(words) for side in (self.a, self.b)]
        good = np.logical_and(*[side.gives_back(ids, words) for side, ids in zip((self.a, self.b), sides)])
        counts = np.zeros((len(words), 5), np.int64)
        counts[~good, 4] = 1
        groups = np.full(len(words), "", object)
        if good.any():
            counts[good], groups[good], pairs = self.merge(*[list(compress(ids, good)) for ids in sides])
            self.pairs = np.concatenate((self.pairs, pairs))
        self.number.update(zip(words, range(len(self.groups), len(self.groups) + len(words))))
        self.groups += groups.tolist()
        self.counts = np.concatenate((self.counts, counts))
        self.first_pair = np.cumsum(self.counts[:, 3]) - self.counts[:, 3]
        self.size += sum(map(len, words))

    def merge(self, words_a: list[list[int]], words_b: list[list[int]]) -> tuple[np.ndarray, list[str], np.ndarray]:
        """Counts, groups as text and id pairs of words, whose tokens are merged as one text."""
        stops_a, stops_b = (np.cumsum([len(ids) for ids in side]) for side in (words_a, words_b))
        ids_a, ids_b = (np.fromiter(chain.from_iterable(side), np.int64) for side in (words_a, words_b))
        at_a, at_b, together = overlaps(np.cumsum(self.a.lengths[ids_a]), np.cumsum(self.b.lengths[ids_b]))
        ends_a, ends_b = at_a[together] + 1, at_b[together] + 1
        written = np.empty(len(ids_a) + len(ids_b), object)
        for ids, ends, before, inside, last in ((ids_a, ends_a, np.append(0, ends_b), self.a.inside, self.a.last_a),
                                                (ids_b, ends_b, ends_a, self.b.inside, self.b.last_b)):
            closes = np.zeros(len(ids), np.int64)
            closes[ends - 1] = 1
            written[np.arange(len(ids)) + before[np.cumsum(closes) - closes]] = np.where(closes, last[ids], inside[ids])
        links = np.searchsorted(at_a, stops_a)
        groups = np.searchsorted(ends_a, stops_a, "right")
        numbers = np.stack([stops_a, stops_b, groups, links, np.zeros_like(links)], axis=1)
        stops = np.append(0, stops_a + stops_b).tolist()
        texts = ["".join(written[i:j])[:-1] for i, j in zip(stops, stops[1:])]
        return np.diff(numbers, axis=0, prepend=0), texts, ids_a[at_a] * len(self.b.token_bytes) + ids_b[at_b]

    def align(self, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """(tokens of either side, groups, links) and the hash of the groups for each text, then all distinct pairs:
        where each text's begin and end, the pairs, and how often each is linked."""
        if self.size > REMEMBERED:
            self.forget()
        split = [WORD.findall(" " + t) if t else [] for t in texts]
        new = [w for w in dict.fromkeys(chain.from_iterable(split)) if w not in self.number]
        if new:
            self.learn(new)
        words = np.fromiter(map(self.number.__getitem__, chain.from_iterable(split)), np.int64)
        stops = np.append(0, np.cumsum([len(w) for w in split]))
        sums = np.diff(np.concatenate((np.zeros((1, 5), np.int64), np.cumsum(self.counts[words], axis=0)))[stops], axis=0)
        whole = sums[:, 4] == 0
        sums[~whole] = 0
        hashes = [hashlib.sha256(";".join(map(self.groups.__getitem__, words[i:j].tolist())).encode()).hexdigest()
                  if good and i < j else "" for good, i, j in zip(whole, stops, stops[1:])]
        of_text = np.repeat(np.arange(len(texts)), np.diff(stops))
        words, of_text = words[whole[of_text]], of_text[whole[of_text]]
        n = self.counts[words, 3]
        at = np.arange(n.sum()) + np.repeat(self.first_pair[words] - (np.cumsum(n) - n), n)
        distinct, times = np.unique(np.repeat(of_text, n) * self.pair_range + self.pairs[at], return_counts=True)
        ends = np.searchsorted(distinct, np.arange(len(texts) + 1) * self.pair_range)
        return sums[:, :4], hashes, ends, distinct % self.pair_range, times


def slices(texts: list[str]) -> Iterator[slice]:
    """Runs of texts with about SLICE_CHARACTERS together; a longer text is a run of its own."""
    begin, size = 0, 0
    for at, text in enumerate(texts):
        if size and size + len(text) > SLICE_CHARACTERS:
            yield slice(begin, at)
            begin, size = at, 0
        size += len(text) + 1
    if texts:
        yield slice(begin, len(texts))


def align_tokens(docs: DataFrame, byte_level_path: str, piece_path: str) -> DataFrame:
    """Align the tokens of ``docs`` (doc_id, text), one row for each input row, as ALIGNED.

    Both tokenizers read one blank and the text. A text that is null or empty, or
    that one tokenizer doesn't give back byte by byte, has no tokens: zeros and an
    empty hash. Repeated rows each count.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = AlignedWords(byte_level_vocabulary(byte_level_path), piece_vocabulary(piece_path))
        for batch in in_parts(batches):
            texts = [t or "" for t in batch["text"].to_pylist()]
            for part in slices(texts):
                sums, hashes, ends, pairs, times = aligner.align(texts[part])
                links = pa.StructArray.from_arrays([pa.array(pairs), pa.array(times, pa.int32())], ["pair", "times"])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][part], *map(pa.array, sums.T), pa.array(hashes, pa.string()),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), links)],
                    ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, ALIGNED)


def pair_counts(aligned: DataFrame, piece_ids: int) -> DataFrame:
    """(pair, links, best): how often each id pair is linked in all documents, and whether its piece is linked with none more often."""
    counts = (aligned.select(F.explode("links").alias("link")).groupBy("link.pair")
              .agg(F.sum("link.times").alias("links")))
    of_piece = Window.partitionBy(F.col("pair") % piece_ids)  # at most one row for each id of the other vocabulary
    return counts.select("pair", "links", (F.col("links") == F.max("links").over(of_piece)).alias("best"))


def align_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align the byte-level BPE and the SentencePiece tokens of all documents.

    Returns doc_id, n_a, n_b, n_groups, n_links, n_best (links of a piece with a
    token that it is linked with most often), count_sum (the corpus-wide counts of
    all links together) and groups_sha256. The tokenizer files are those of the
    folder TOKENIZER_DIR unless another is given.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    piece_path = os.path.join(folder, "piece_bpe_32k.model")
    docs = read_table(spark, data_dir, "documents")
    aligned = stored_rows(align_tokens(docs, os.path.join(folder, "byte_bpe_50k.json"), piece_path))
    counts = sized_for_join(stored_rows(pair_counts(aligned, len(piece_vocabulary(piece_path).token_bytes))))
    told = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    links = (aligned.select(F.monotonically_increasing_id().alias("row"), *told, "links")
             .select("row", *told, F.explode_outer("links").alias("link"))
             .select("row", *told, "link.pair", "link.times"))
    total = lambda amount, name: F.coalesce(F.sum(amount), F.lit(0)).cast("long").alias(name)
    return (links.join(counts, "pair", "left").groupBy("row", *told)
            .agg(total(F.when(F.col("best"), F.col("times")), "n_best"), total(F.col("times") * F.col("links"), "count_sum"))
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"))
