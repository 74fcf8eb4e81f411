"""Tokenizer, normalization and the small hand-checked corpus."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from termweave.functions.text import ascii_words, normalize_whitespace
from termweave.operators import postings as P
from termweave.operators import tokens as TK
from termweave.operators.ranking import top_n

TOKENIZER_CASES = [
    ("Hello, WORLD!", ["hello", "world"]),
    ("red\tgreen\r\nblue", ["red", "green", "blue"]),
    ("well-known", ["well", "known"]),
    ("king's don't", ["king", "s", "don", "t"]),
    ("abc123 4ever r2d2 ok", ["ok"]),
    ("snake_case _lead", []),
    ("café naïve straße tea", ["tea"]),
    ("cafe\N{COMBINING ACUTE ACCENT}", ["cafe"]),
    ("x² z", ["z"]),
    ("\N{KELVIN SIGN}elvin", ["kelvin"]),
    ("İstanbul", ["i", "stanbul"]),
    ("中文abc def", ["def"]),
    ("hi\U0001F600yo", ["hi", "yo"]),
    ("\U00020000abc ok", ["ok"]),
    ("abc\U00020000 ok", ["ok"]),
    ("\N{ZERO WIDTH NO-BREAK SPACE}start", ["start"]),
    ("bob@mail.org", ["bob", "mail", "org"]),
    ("", []),
]

STOP = ["a", "and", "of", "the", "s", "i"]

# A made-up corpus of four short documents.
SMALL_CORPUS = [
    ("plays", "hamlet.txt", "The King, the king! A ghost."),
    ("plays", "lear.txt", "King's storm; storm and fool"),
    ("N/A", "notes.txt", "ghost-storm r2d2 café"),
    ("poems", "blank.txt", "the and of 123"),
]


def test_tokenizer_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(TOKENIZER_CASES)], "i int, t string")
    got = {r.i: r.w for r in df.select("i", ascii_words("t").alias("w")).collect()}
    for i, (_, want) in enumerate(TOKENIZER_CASES):
        assert got[i] == want, TOKENIZER_CASES[i][0]


def test_normalize_keeps_ends_and_invisible_characters(spark):
    cases = [(" A\t\tB  C ", " a b c "), ("X﻿Y​Z", "x﻿y​z"),
             ("\x1c\x85Q", " q"), (None, None)]
    df = spark.createDataFrame(cases, "t string, want string")
    for r in df.select(normalize_whitespace("t").alias("got"), "want").collect():
        assert r.got == r.want


@pytest.fixture()
def small(spark):
    return spark.createDataFrame(SMALL_CORPUS, "folder string, name string, content string")


def test_small_corpus_postings(spark, small):
    tokens = TK.explode_tokens(small, ["the", "a", "and", "of", "s"], ["folder", "name"])
    got = {tuple(r) for r in P.term_document_counts(tokens).collect()}
    assert got == {("king", "plays", "hamlet.txt", 2), ("ghost", "plays", "hamlet.txt", 1),
                   ("king", "plays", "lear.txt", 1), ("storm", "plays", "lear.txt", 2),
                   ("fool", "plays", "lear.txt", 1), ("ghost", "N/A", "notes.txt", 1),
                   ("storm", "N/A", "notes.txt", 1)}


def test_positions_count_only_surviving_words(spark, small):
    got = TK.positioned_tokens(small, ["the", "a", "and", "of", "s"], ["name"]) \
        .where(F.col("name") == "lear.txt").orderBy("position").collect()
    assert [(r.position, r.word) for r in got] == [(1, "king"), (2, "storm"), (3, "storm"), (4, "fool")]


def test_large_stop_list_falls_back_to_join(spark, small, monkeypatch):
    import termweave.sources.stopwords as SW
    monkeypatch.setattr(SW, "MAX_INLINE_STOP_WORDS", 2)
    stops = spark.createDataFrame([(w,) for w in ["the", "a", "and", "of", "s"]], "word string")
    tokens = TK.explode_tokens(small, stops, ["folder", "name"])
    assert P.term_frequencies(tokens).where(F.col("word") == "king").collect()[0][1] == 3
    pos = TK.positioned_tokens(small, stops, ["name"]).where(F.col("name") == "lear.txt")
    assert [r.word for r in pos.orderBy("position").collect()] == ["king", "storm", "storm", "fool"]


@pytest.mark.parametrize("n", [-1, 1.5, None, "ten"])
def test_jobs_reject_invalid_n(spark, sf001, n):
    from termweave.plans import corpus
    with pytest.raises(ValueError):
        corpus.top_n_terms(spark, sf001, n)
    with pytest.raises(ValueError):
        corpus.top_n_terms_per_folder(spark, sf001, n)


@pytest.mark.parametrize("term", ["", None])
def test_jobs_reject_an_empty_term(spark, sf001, term):
    from termweave.plans import corpus, results
    with pytest.raises(ValueError):
        corpus.search_term(spark, sf001, term)
    with pytest.raises(ValueError):
        results.number_search_results(spark, sf001, term)


def test_top_zero_gives_no_rows(spark, sf001):
    from termweave.plans import corpus
    assert corpus.top_n_terms(spark, sf001, 0).count() == 0
