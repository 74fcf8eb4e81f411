"""SentencePiece encoding and decoding with a unigram model.

Pieces lie in a double-array trie with their log scores. The best segmentation of
a text is found by Viterbi; a character that no piece covers falls back to the
pieces of its bytes. Blanks are written as the marker U+2581, and no piece goes
on past a marker, so every word is encoded by itself and remembered.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.llm.tables import read_table

MARKER = "▁"
UNKNOWN_PENALTY = 10.0  # below the lowest score of a piece
ENCODED = "doc_id long, piece_ids array<int>, n_pieces long, n_byte_pieces long, round_trip boolean"


@dataclass
class DoubleArrayTrie:
    """Byte transitions from state s by byte b lead to base[s] + b + 1 if check there is s."""

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray  # piece that ends in the state, or -1

    @classmethod
    def build(cls, words: dict[bytes, int]) -> DoubleArrayTrie:
        children: list[dict[int, int]] = [{}]
        ends = {}
        for word, number in words.items():
            node = 0
            for byte in word:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                node = children[node][byte]
            ends[node] = number
        base, check, value = [0], [0], [-1]
        free, waiting = 1, [(0, 0)]
        for node, state in waiting:  # grows while it is read
            value[state] = ends.get(node, -1)
            if not children[node]:
                continue
            lowest, start = min(children[node]), max(0, free - min(children[node]) - 1)
            while True:
                if start + 257 > len(check):
                    for array, blank in ((base, 0), (check, -1), (value, -1)):
                        array.extend([blank] * (len(array) + 257))
                if all(check[start + byte + 1] == -1 for byte in children[node]):
                    break
                start += 1
            if start + lowest + 1 - free > 32:  # few holes are left before this place
                free = start + lowest + 1
            base[state] = start
            for byte, child in children[node].items():
                check[start + byte + 1] = state
                waiting.append((child, start + byte + 1))
        return cls(*(np.array(a, np.int32) for a in (base, check, value)))


@dataclass
class PieceModel:
    """Pieces, their log scores and their trie."""

    pieces: list[bytes]  # what each piece stands for; a byte piece for its byte, control pieces for nothing
    scores: np.ndarray
    byte_ids: list[int]
    trie: DoubleArrayTrie

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Read a SentencePiece model file.

        A byte-pair model orders its pieces by merges and has no probabilities;
        its scores become those of a Zipf distribution over that order.
        """
        from sentencepiece import sentencepiece_model_pb2 as proto

        model = proto.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        scores = np.array([p.score for p in model.pieces])
        kinds = [p.type for p in model.pieces]
        normal = [i for i, kind in enumerate(kinds) if kind == 1]
        if model.trainer_spec.model_type != 1:
            order = sorted(normal, key=lambda i: -scores[i])
            total = math.log(sum(1 / (r + 1) for r in range(len(order))))
            scores[order] = [-math.log(r + 1) - total for r in range(len(order))]
        byte_ids = [i for i, kind in enumerate(kinds) if kind == 6]
        text = {i: model.pieces[i].piece.encode() for i in normal}
        text |= {i: bytes([b]) for b, i in enumerate(byte_ids)}
        return cls([text.get(i, b"") for i in range(len(kinds))], scores, byte_ids,
                   DoubleArrayTrie.build({text[i]: i for i in normal}))


class PieceCoder(dict):
    """Encodes and decodes whole texts; as a mapping, remembers the pieces of each word.

    When it is full, its words move to ``older``, from where those still in use come back.
    """

    def __init__(self, model: PieceModel, remembered: int = 300_000):
        super().__init__()
        self.older: dict[str, list[int]] = {}
        self.pieces, self.byte_ids, self.remembered = model.pieces, model.byte_ids, remembered
        self.base, self.check, self.value = (a.tolist() for a in (model.trie.base, model.trie.check, model.trie.value))
        self.scores = model.scores.tolist()
        used = [model.scores[v] for v in model.trie.value[model.trie.value >= 0]]
        self.unknown = min(used, default=0.0) - UNKNOWN_PENALTY

    def __missing__(self, word: str) -> list[int]:
        found = self[word] = self.older.pop(word, None) or self.viterbi(word.replace(" ", MARKER).encode("utf-8", "surrogatepass"))
        return found

    def viterbi(self, word: bytes) -> list[int]:
        """The pieces with the highest sum of scores; of equal ones, those that begin with the longer last piece."""
        base, check, value, scores = self.base, self.check, self.value, self.scores
        best = [-math.inf] * (len(word) + 1)
        best[0] = 0.0
        came: list[tuple[int, int]] = [(0, -1)] * (len(word) + 1)
        for start, score in enumerate(best):  # filled ahead of the reader
            if score == -math.inf or start == len(word):
                continue
            first = word[start]
            character = start + (1 if first < 0x80 else 2 if first < 0xE0 else 3 if first < 0xF0 else 4)
            state, whole = 0, False
            for at in range(start, len(word)):
                following = base[state] + word[at] + 1
                if check[following] != state:
                    break
                state = following
                piece = value[state]
                if piece >= 0:
                    whole |= at + 1 == character
                    if score + scores[piece] > best[at + 1]:
                        best[at + 1], came[at + 1] = score + scores[piece], (start, piece)
            if not whole and score + self.unknown > best[character]:
                best[character], came[character] = score + self.unknown, (start, -1)
        out: list[int] = []
        at = len(word)
        while at:
            start, piece = came[at]
            out += [piece] if piece >= 0 else [self.byte_ids[b] for b in reversed(word[start:at])]
            at = start
        return out[::-1]

    def encode(self, text: str) -> np.ndarray:
        """Piece ids of the text, which is read with one blank before it; none for an empty text."""
        if len(self) > self.remembered // 2:
            self.older = dict(self)
            self.clear()
        words = re.findall(" +[^ ]*", " " + text) if text else []
        return np.fromiter(chain.from_iterable(map(self.__getitem__, words)), np.int32)

    def decode(self, ids: list[int]) -> str:
        """The text of the pieces, with markers as blanks and without the one before the text."""
        text = b"".join(map(self.pieces.__getitem__, ids)).decode("utf-8", "replace").replace(MARKER, " ")
        return text.removeprefix(" ")


def encode_pieces(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Encode ``docs`` (doc_id, text).

    Returns one row for each input row: doc_id, piece_ids, n_pieces,
    n_byte_pieces (of characters without a piece) and round_trip, whether the
    pieces decode to the text. That fails only for texts that hold the marker
    itself, which comes back as a blank. A null text is an empty one and has no
    piece.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = PieceCoder(model)
        is_byte = np.zeros(len(model.pieces), np.int64)
        is_byte[model.byte_ids] = 1
        for batch in batches:
            for at in range(0, len(batch), 500):  # bounds the ids in memory
                part = batch.slice(at, 500)
                texts = [t or "" for t in part["text"].to_pylist()]
                ids = [coder.encode(t) for t in texts]
                ends = np.concatenate(([0], np.cumsum([len(i) for i in ids])))
                arrays = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids), pa.int32()))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], arrays, pa.array([len(i) for i in ids], pa.int64()),
                     pa.array([int(is_byte[i].sum()) for i in ids], pa.int64()),
                     pa.array([coder.decode(i.tolist()) == t for i, t in zip(ids, texts)])],
                    ["doc_id", "piece_ids", "n_pieces", "n_byte_pieces", "round_trip"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, ENCODED)


def encode_documents(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Encode all documents; the model is ``piece_bpe_32k.model`` of the folder TOKENIZER_DIR unless given."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_pieces(read_table(spark, data_dir, "documents"), PieceModel.load(path))
