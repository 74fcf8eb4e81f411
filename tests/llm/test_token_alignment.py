"""Token alignment against all pairs of byte ranges."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from termweave.llm import token_alignment
from termweave.llm.tables import read_table

PIECES = ["a", "b ", " ", "  ", "\n", "\t", "é", "日本", "\U0001F600", "'s", "don't", "1234", "<|endoftext|>", "▁", "<s>", "\xa0", "\r\n", "!!", "\0"]


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ["TOKENIZER_DIR"]
    return (token_alignment.byte_level_vocabulary(os.path.join(folder, "byte_bpe_50k.json")),
            token_alignment.piece_vocabulary(os.path.join(folder, "piece_bpe_32k.model")))


def plain_alignment(text: str, vocabularies) -> tuple[list[int], str, Counter]:
    """Both tokenizers over the whole text, and every pair of their tokens."""
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    byte_level = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    sides = []
    for ids, vocabulary in zip((byte_level.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)), vocabularies):
        if not text or b"".join(vocabulary.token_bytes[i] for i in ids) != (" " + text).encode():
            return [0] * 4, "", Counter()
        ends = np.cumsum([len(vocabulary.token_bytes[i]) for i in ids]).tolist()
        sides.append(list(zip([0] + ends, ends, ids)))
    links = Counter((a[2], b[2]) for a in sides[0] for b in sides[1] if a[0] < b[1] and b[0] < a[1])
    groups, begin = [], 0
    for end in sorted({a[1] for a in sides[0]} & {b[1] for b in sides[1]}):
        groups.append("|".join(",".join(str(t[2]) for t in side if begin < t[1] <= end) for side in sides))
        begin = end
    return [len(sides[0]), len(sides[1]), len(groups), sum(links.values())], hashlib.sha256(";".join(groups).encode()).hexdigest(), links


@pytest.mark.parametrize("piece_ends", [1, 3, 1 << 16])
def test_alignment_matches_all_pairs(vocabularies, monkeypatch, piece_ends):
    monkeypatch.setattr(token_alignment.overlaps, "__defaults__", (piece_ends,))
    draw = random.Random(piece_ends)
    texts = [""] + ["".join(draw.choices(PIECES, k=draw.randint(1, 14))) for _ in range(60)]
    sums, hashes, ends, pairs, times = token_alignment.AlignedWords(*vocabularies).align(texts)
    size = len(vocabularies[1].token_bytes)
    for k, text in enumerate(texts):
        part = slice(ends[k], ends[k + 1])
        found = {(p // size, p % size): t for p, t in zip(pairs[part].tolist(), times[part].tolist())}
        assert (sums[k].tolist(), hashes[k], found) == plain_alignment(text, vocabularies)


def test_diagonals_cut_a_merge_anywhere():
    a, b = np.array([1, 4, 5, 9]), np.array([2, 4, 9])
    merged = sorted([(end, 0) for end in a] + [(end, 1) for end in b])
    cuts = token_alignment.merge_path(a, b, np.arange(len(merged) + 1))
    assert cuts.tolist() == [sum(side == 0 for _, side in merged[:k]) for k in range(len(merged) + 1)]


def test_corpus_counts_reach_every_document(spark, sf001, vocabularies):
    aligner, size = token_alignment.AlignedWords(*vocabularies), len(vocabularies[1].token_bytes)
    links, counts, highest = {}, Counter(), defaultdict(int)
    for row in read_table(spark, sf001, "documents").select("doc_id", "text").collect():
        *_, pairs, times = aligner.align([row.text or ""])
        links[row.doc_id] = dict(zip(pairs.tolist(), times.tolist()))
        counts.update(links[row.doc_id])
    for pair, count in counts.items():
        highest[pair % size] = max(highest[pair % size], count)
    rows = token_alignment.align_documents(spark, sf001).collect()
    assert len(rows) == len(links)
    for row in rows:
        own = links[row.doc_id].items()
        assert row.count_sum == sum(times * counts[pair] for pair, times in own)
        assert row.n_best == sum(times for pair, times in own if counts[pair] == highest[pair % size])


def test_odd_rows_have_no_tokens(spark):
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.createDataFrame([(1, None, 5), (1, "", 5), (None, "a▁b", 5), (2, "a", 5)], "doc_id long, text string, links long")
    aligned = token_alignment.align_tokens(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    assert [(r.doc_id, r.n_a, r.groups_sha256 == "") for r in aligned.collect()] == [(1, 0, True), (1, 0, True), (None, 0, True), (2, 1, False)]
