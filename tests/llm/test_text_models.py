"""Language identification, scoring, pieces, token counts, fingerprints and page text."""

from __future__ import annotations

import math
import os
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from termweave.llm import fingerprints, html_text, language_id, language_model, pieces, token_counts

ODD = ["", " ", "  a  b ", "日本語\U0001F600 \n\tx", "a" * 3000, "it's  done \r\n"]


def test_held_out_accuracy_of_language_identification(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang")
    rows = language_id.identify_languages(spark, sf001).join(docs, "doc_id").where("held_out").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)


def test_texts_without_letters_have_no_language(spark):
    docs = spark.createDataFrame([(1, None, "en"), (2, "12 !", "en"), (3, "the cat", None), (4, "the dog", "en")],
                                 "doc_id long, text string, lang string")
    assert sorted(tuple(r)[::2] for r in language_id.keep_identified(docs).collect()) == [(3, "en"), (4, "en")]


def test_scores_match_a_plain_count(spark):
    texts = [None, "A b a", "a b\tc", "c é É", "a b a b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = language_model.score_texts(docs, F.col("doc_id") == 3).collect()
    tokens = [(t or "").encode().lower().split() + [b"end of text"] for t in texts]
    counts = Counter(w for k, t in enumerate(tokens) if k != 3 for w in t)
    total = sum(counts.values())
    assert len(rows) == len(texts)
    for r in rows:
        own = tokens[r.doc_id]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own)
        assert math.isclose(r.base_score, base) and r.score <= 0
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)


def test_each_state_shares_out_its_whole_probability():
    counts, novelty = np.array([3, 2, 1, 0]), np.full(64, 0.4)
    codes = np.arange(4)  # all words after state 0
    machine = language_model.BackoffAutomaton.build(codes, np.array([1, 2, 0, 0]), counts, 6, 3, novelty)
    weights = machine.traverse(np.array([0, 1, 2, 3]), codes)
    arcs = np.where(np.isnan(machine.pair_arcs), machine.failure_arcs[0] + machine.root_arcs, machine.pair_arcs)
    assert math.isclose((10 ** arcs).sum(), 1) and math.isclose(weights[0], arcs[0])


def test_pieces_are_the_best_of_the_library_and_decode_to_the_text(sf001):
    import pyarrow.parquet as pq
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2 as proto
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = pieces.PieceModel.load(path)
    same = proto.ModelProto()
    with open(path, "rb") as file:
        same.ParseFromString(file.read())
    same.trainer_spec.model_type = 1
    for piece, score in zip(same.pieces, model.scores.tolist()):
        piece.score = score
    library, coder = sentencepiece.SentencePieceProcessor(model_proto=same.SerializeToString()), pieces.PieceCoder(model)
    for text in pq.read_table(os.path.join(sf001, "documents.parquet"))["text"].to_pylist()[:200] + ODD:
        own, other = coder.encode(text), library.encode(text)
        assert coder.decode(own.tolist()) == text
        # Equal sums may belong to different pieces.
        assert math.isclose(model.scores[own].sum(), model.scores[other].sum(), rel_tol=1e-5, abs_tol=1e-9)


def test_edited_counts_equal_a_full_encoding():
    counts, rng = token_counts.PreTokenCounts(token_counts.read_ranks()), random.Random(1)
    for text in [*ODD, "The quick, brown fox's 123 jumps.\n\n  Over  it! " * 40]:
        tree = token_counts.TokenTree.build(text, counts)
        for _ in range(25):
            text, _ = tree.edit(text, rng.randint(0, len(text) + 2), rng.choice([0, 1, 3, 30, 1000]),
                                rng.choice(["", "a", " ", "  ", "\n \n", "it's  done ", text[:200]]), counts)
            assert tree.total() == len(counts.encoding.encode_ordinary(text)) and tree.chars[1] == len(text)


def test_a_letter_after_a_large_insert_encodes_its_surroundings_only():
    counts, insert = token_counts.PreTokenCounts(token_counts.read_ranks()), "many more words, " * 7000
    for text in ("", "short text", "some words of a text " * 500):
        tree = token_counts.TokenTree.build(text, counts)
        for start, new in ((len(text) // 2, insert), (len(text) + len(insert), "a"), (len(insert) // 2, "b"), (0, "c")):
            text, encoded = tree.edit(text, start, 0, new, counts)
            assert tree.total() == len(counts.encoding.encode_ordinary(text)) and tree.chars[1] == len(text)
            assert encoded < len(new) + 3000
        text, _ = tree.edit(text, 1, len(text), "", counts)
        assert (text, tree.total(), tree.chars[1]) == ("c", 1, 1)


def test_edited_counts_of_a_table(spark):
    edit = [(2, 1, "new words "), (None, None, None), (900, 5, " end")]
    rows = [(1, "a text of words", edit), (1, "a text of words", edit), (None, None, edit), (4, "x", None), (5, "", []), (6, "long " * 9000, edit)]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, edits {token_counts.EDITS}").withColumn("n_tokens", F.lit("not a count"))
    encode = token_counts.PreTokenCounts(token_counts.read_ranks()).encoding.encode_ordinary
    expected = []
    for doc_id, text, edits in rows:
        new = text = text or ""
        for start, removed, inserted in edits or []:
            start = min(start or 0, len(new))
            new = new[:start] + (inserted or "") + new[start + (removed or 0):]
        expected.append((doc_id, len(encode(text)), len(encode(new)), len(new)))
    found = token_counts.count_edited(docs, token_counts.read_ranks()).collect()
    assert sorted(map(str, expected)) == sorted(str(tuple(r)[:4]) for r in found)
    assert all(sum(r.leaf_tokens) == r.edited_tokens and sum(r.leaf_chars) == r.edited_chars for r in found)
    assert token_counts.count_edited(docs.limit(0), token_counts.read_ranks()).count() == 0


def test_fingerprints_tell_edits_from_other_texts(spark):
    rng = random.Random(2)
    words = [f"w{k}" for k in range(2000)]
    texts = [" ".join(rng.choices(words, k=200)) for _ in range(60)]
    edited = [" ".join([*t.split()[:180], *rng.choices(words, k=20)]) for t in texts]
    docs = spark.createDataFrame([(k, a, b, c) for k, (a, b, c) in enumerate(zip(texts, edited, texts[1:] + texts[:1]))]
                                 + [(60, None, "", "x"), (60, None, "", "x")], "fingerprint long, text string, edited string, other string")
    lexicon = fingerprints.term_lexicon(docs)
    rows = fingerprints.fingerprints(docs, lexicon, ("text", "edited", "other")).select(
        "fingerprint", "text", fingerprints.likeness(F.col("text"), F.col("edited")).alias("near"),
        fingerprints.likeness(F.col("text"), F.col("other")).alias("far")).collect()
    assert len(rows) == 62 and sum(r.near == 1 for r in rows if r.fingerprint == 60) == 2
    assert all(r.near > r.far for r in rows) and len({r.text for r in rows}) == 61


def test_fingerprints_cover_every_term_of_a_long_text(spark):
    words = [f"w{k}" for k in range(700)]
    swapped = [" ".join([*words[:k], f"v{k}", *words[k + 1:]]) for k in range(0, 700, 7)]  # one term differs
    docs = spark.createDataFrame(list(enumerate([" ".join(words), " ".join(words[:400]), *swapped])), "doc_id long, text string")
    lexicon = spark.createDataFrame([(w,) for w in [*words, *[f"v{k}" for k in range(700)]]], "word string").select(F.xxhash64("word").alias("term"))
    prints = {r.doc_id: r.text for r in fingerprints.fingerprints(docs, lexicon).collect()}
    assert len(set(prints.values())) == len(docs.collect())
    pairs = spark.createDataFrame([(k, prints[0], prints[k]) for k in prints], "k long, a string, b string")
    near = {r.k: r.near for r in pairs.select("k", fingerprints.likeness(F.col("a"), F.col("b")).alias("near")).collect()}
    assert near[0] == 1 and all(0.98 < near[k] < 1 for k in prints if k > 1) and 0.2 < near[1] < 0.9


def test_halved_hashes_are_those_of_half_as_many_subsets(spark):
    terms = spark.range(300).select(F.sort_array(F.collect_set(F.hash("id"))).alias("terms"))
    fine, coarse = (fingerprints.subset_hashes(F.col("terms"), F.lit(n)) for n in (256, 128))
    row = terms.select(fingerprints.halved(F.split(fine, ",")).alias("halved"), F.split(coarse, ",").alias("coarse")).first()
    assert row.halved == row.coarse and len(row.coarse) == 128


def test_main_text_of_generated_pages_and_of_odd_ones(spark):
    rng, labeller = np.random.default_rng(99), html_text.default_labeller()
    right = 0
    for _ in range(100):
        page, main = html_text.generated_page(rng)
        blocks = html_text.text_blocks(page)
        right += next(labeller.main_texts([blocks])) == " ".join(b.text for b in blocks if b.text in main)
    assert right >= 95
    page = "<nav><a href=x>Menu</a></nav><script>'</p>'</script><article><p>A&amp;B <b>c<p>d\n e</article><footer>f</footer>"
    rows = html_text.extract_main_text(spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", "<<a")],
                                                             "page_id long, url string, html string"), labeller).collect()
    assert [r.text for r in rows][:2] == ["A&B c d e", ""] and len(rows) == 3


def test_fingerprints_follow_lexicon_terms_alone(spark):
    words = [f"term{k}" for k in range(300)]
    texts = {1: words[:20], 2: words[:20] + [f"filler{k}" for k in range(400)], 3: words, 4: words[:280] + words[:5], 5: ["filler1"]}
    docs = spark.createDataFrame([(k, " ".join(t), "x") for k, t in texts.items()], "doc_id long, text string, row string")
    lexicon = spark.createDataFrame([(w,) for w in words], "word string").select(F.xxhash64("word").alias("term"))
    prints = {r.doc_id: r.text for r in fingerprints.fingerprints(docs, lexicon).collect()}
    assert prints[1] == prints[2] != prints[3] and prints[5].startswith("text:")

    def coarser(hashes: list[str]) -> list[str]:
        pairs = zip(hashes[::2], hashes[1::2])
        return [a or b if not (a and b) else f"{int(a, 16) ^ int(b, 16):04X}" for a, b in pairs]

    def plain_likeness(a: str, b: str) -> float:
        a, b = sorted((a.split(","), b.split(",")), key=len)
        while len(b) > len(a):
            b = coarser(b)
        used = [(x, y) for x, y in zip(a, b) if x or y]
        return sum(x == y for x, y in used) / len(used)

    pairs = [(prints[a], prints[b]) for a, b in ((1, 3), (3, 1), (3, 4), (1, 2))]
    rows = spark.createDataFrame(pairs, "a string, b string").select(fingerprints.likeness(F.col("a"), F.col("b"))).collect()
    assert [round(r[0], 9) for r in rows] == [round(plain_likeness(*p), 9) for p in pairs] and rows[3][0] == 1.0


def test_quotes_inside_tags_take_no_text():
    texts = lambda page: [b.text for b in html_text.text_blocks(page)]
    assert texts("<p title='it's'>Text one, don't stop.</p><p>Two.</p>") == ["Text one, don't stop.", "Two."]
    assert texts("<p title=it's>One</p><p data-x = \"a > b\" class='c'>Two</p><p '>Three") == ["One", "Two", "Three"]
    assert texts("<p title='open>One</p><p>Two</p>") == ["One", "Two"]
    assert texts("1 <b 2 and 3 = 4") == ["1 <b 2 and 3 = 4"]


def test_malformed_pages_of_a_megabyte_are_read_in_seconds():
    import time
    begin = time.process_time()
    for piece, end in (('<a "', ""), ('<a ="', ""), ('<a ="', '">"'), ("<a ='", "'>'"), ("<!", ""), ("<", ""), ("<a =", "")):
        html_text.text_blocks(piece * (1_000_000 // len(piece)) + end)
    assert time.process_time() - begin < 60
