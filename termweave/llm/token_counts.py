"""Token counts that follow edits without encoding a text again.

A byte-pair tokenizer first cuts a text into pre-tokens and encodes each by
itself. Runs of pre-tokens are the leaves of a segment tree whose nodes sum
characters and tokens. After an edit, only the leaves it touches and a little
context are cut and encoded again: cutting goes on until it meets an old leaf
boundary, from where everything is as it was.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How the vocabulary's tokenizer cuts a text into pre-tokens.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_PRE_TOKENS = 64
EDITS = "array<struct<start:long,removed:long,inserted:string>>"


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """The vocabulary file's tokens; ``byte_bpe_50k.tiktoken`` of the folder TOKENIZER_DIR unless given."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class PreTokenCounts(dict):
    """Tokens of each pre-token, encoded at first use."""

    def __init__(self, ranks: dict[bytes, int], remembered: int = 500_000):
        super().__init__()
        self.cut = regex.compile(PRE_TOKENS)
        self.encoding = tiktoken.Encoding("counting", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})
        self.remembered = remembered

    def __missing__(self, piece: str) -> int:
        if len(self) > self.remembered:
            self.clear()
        count = self[piece] = len(self.encoding.encode_ordinary(piece))
        return count


def leaf_sums(values: list[int]) -> np.ndarray:
    """The sums of runs of LEAF_PRE_TOKENS values."""
    return np.add.reduceat(np.array(values, np.int64), np.arange(0, len(values), LEAF_PRE_TOKENS)) if values else np.zeros(0, np.int64)


def tree_sums(leaves: np.ndarray) -> np.ndarray:
    """The sums of all nodes over ``leaves``; the root is node 1."""
    width = 1 << max(0, len(leaves) - 1).bit_length()
    sums = np.zeros(2 * width, np.int64)
    sums[width:width + len(leaves)] = leaves
    while width > 1:
        width //= 2
        sums[width:2 * width] = sums[2 * width:4 * width].reshape(-1, 2).sum(axis=1)
    return sums


@dataclass
class TokenTree:
    """Sums of characters and tokens; leaves are the second half of each array, node i covers 2i and 2i + 1."""

    chars: np.ndarray
    tokens: np.ndarray

    @classmethod
    def build(cls, text: str, counts: PreTokenCounts) -> TokenTree:
        pieces = counts.cut.findall(text)
        return cls(tree_sums(leaf_sums([len(p) for p in pieces])), tree_sums(leaf_sums([counts[p] for p in pieces])))

    def total(self) -> int:
        return int(self.tokens[1])

    def leaf_at(self, position: int) -> tuple[int, int]:
        """The leaf that holds the character at ``position``, and where the leaf begins."""
        node, start = 1, 0
        while node < len(self.chars) // 2:
            node *= 2
            if position - start >= self.chars[node] and self.chars[node + 1]:
                start += int(self.chars[node])
                node += 1
        return node, start

    def put(self, leaf: int, chars: int, tokens: int) -> None:
        """Set a leaf and correct the sums above it."""
        more = chars - self.chars[leaf], tokens - self.tokens[leaf]
        while leaf:
            self.chars[leaf] += more[0]
            self.tokens[leaf] += more[1]
            leaf //= 2

    def split(self, first: int, last: int, chars: list[int], tokens: list[int]) -> None:
        """Put as many leaves as the pre-tokens need in place of ``first`` to ``last``, and balance the tree again."""
        used = np.flatnonzero(self.chars[len(self.chars) // 2:]) + len(self.chars) // 2
        before, after = used[used < first], used[used > last]
        self.chars, self.tokens = (tree_sums(np.concatenate((sums[before], leaf_sums(new), sums[after])))
                                   for sums, new in ((self.chars, chars), (self.tokens, tokens)))

    def edit(self, text: str, start: int, removed: int, inserted: str, counts: PreTokenCounts) -> tuple[str, int]:
        """Replace ``removed`` characters of ``text`` from ``start`` on; return the new text and the characters encoded.

        A pre-token depends on at most two characters after it, so cutting
        starts at the leaf two characters before the edit. A leaf that has grown
        to more than twice its usual pre-tokens is split.
        """
        start = min(max(0, start), len(text))
        stop = min(len(text), start + max(0, removed))
        new = text[:start] + inserted + text[stop:]
        leaf, begin = self.leaf_at(max(0, start - 2))
        last, shift = leaf, len(new) - len(text)
        boundary = begin + int(self.chars[leaf])  # in the old text
        at, chars, tokens = begin, [], []
        for piece in counts.cut.finditer(new, begin):
            at = piece.end()
            chars.append(len(piece[0]))
            tokens.append(counts[piece[0]])
            while last + 1 < len(self.chars) and (boundary < stop or boundary + shift < at):
                last += 1
                boundary += int(self.chars[last])
            if boundary >= stop and boundary + shift == at:
                break
        else:
            last, at = len(self.chars) - 1, len(new)
        if len(chars) > 2 * LEAF_PRE_TOKENS:
            self.split(leaf, last, chars, tokens)
            return new, at - begin
        self.put(leaf, at - begin, sum(tokens))
        for other in range(leaf + 1, last + 1):
            if self.chars[other]:
                self.put(other, 0, 0)
        return new, at - begin


def count_edited(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Count the tokens of ``docs`` (doc_id, text, edits) before and after their edits.

    ``edits`` is an array of (start, removed, inserted) in code points, applied
    one after the other, each to the text that the one before left; positions
    beyond the text mean its end. Returns one row for each input row: doc_id,
    n_tokens, edited_tokens, edited_chars, encoded_chars (encoded again for the
    edits) and the sums of the leaves, leaf_chars and leaf_tokens, from which a
    tree can be made again. A null text is an empty one; null edits are none, and
    nulls inside an edit mean 0 or nothing to insert.
    """
    kinds = ("doc_id long, n_tokens long, edited_tokens long, edited_chars long, encoded_chars long, "
             "leaf_chars array<long>, leaf_tokens array<long>")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = PreTokenCounts(ranks)
        for batch in batches:
            rows = []
            for doc_id, text, edits in zip(batch["doc_id"].tolist(), batch["text"], batch["edits"]):
                text = text or ""
                tree, encoded = TokenTree.build(text, counts), 0
                before = tree.total()
                for edit in edits if edits is not None else ():
                    text, again = tree.edit(text, edit["start"], edit["removed"], edit["inserted"], counts)
                    encoded += again
                leaves = slice(len(tree.chars) // 2, None)
                used = np.flatnonzero(tree.chars[leaves])
                rows.append((None if doc_id != doc_id else doc_id, before, tree.total(), len(text), encoded,
                             tree.chars[leaves][used], tree.tokens[leaves][used]))
            frame = pd.DataFrame(rows, columns=[k.split()[0] for k in kinds.split(", ")])
            yield frame.astype({"doc_id": "Int64"})

    edits = F.transform(F.col("edits").cast(EDITS), lambda e: F.struct(
        F.coalesce(e["start"], F.lit(0)).alias("start"), F.coalesce(e["removed"], F.lit(0)).alias("removed"),
        F.coalesce(e["inserted"], F.lit("")).alias("inserted")))
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), edits.alias("edits")).mapInPandas(count, kinds)
