"""Approximate counts stay within their stated bounds of the exact answer."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from termweave.operators.approximate import approx_top_n_terms, approx_vocabulary_size
from termweave.plans import corpus


def test_vocabulary_within_five_percent(spark, sf001):
    tokens = corpus.corpus_tokens(spark, sf001, keep=())
    exact = tokens.select("word").distinct().count()
    estimate = approx_vocabulary_size(tokens).collect()[0][0]
    assert abs(estimate - exact) <= 0.05 * exact
    doubled = tokens.unionByName(tokens)
    assert approx_vocabulary_size(doubled).collect()[0][0] == estimate


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_top_n_bounds(spark, request, which):
    tokens = corpus.corpus_tokens(spark, request.getfixturevalue(which), keep=()).repartition(5)
    exact = {r.word: r.c for r in tokens.groupBy("word").agg(F.count(F.lit(1)).alias("c")).collect()}
    total = sum(exact.values())
    n = 100
    t = sorted(exact.values(), reverse=True)[n - 1]
    got = approx_top_n_terms(tokens, n).collect()
    assert len(got) == min(n, len(exact))
    terms = {r.term for r in got}
    for r in got:
        assert abs(r.estimate - exact[r.term]) <= 0.001 * total
        assert exact[r.term] >= t - 0.002 * total
    for w, f in exact.items():
        if f > t + 0.002 * total:
            assert w in terms


def test_counts_are_exact_when_all_words_are_tracked(spark):
    words = spark.createDataFrame([(w,) for w in ["a"] * 5 + ["b"] * 3 + ["c"]], "word string")
    got = [tuple(r) for r in approx_top_n_terms(words.repartition(3), 10).orderBy("rank").collect()]
    assert got == [(1, "a", 5.0), (2, "b", 3.0), (3, "c", 1.0)]


@pytest.mark.parametrize("n", [100, 5000])
def test_equally_frequent_words_still_fill_the_answer(spark, n):
    flat = spark.range(40_000).select(F.format_string("w%d", F.col("id") % 20_000).alias("word"))
    rows = approx_top_n_terms(flat.repartition(7), n).collect()
    assert len(rows) == len({r.term for r in rows}) == n
    assert all(abs(r.estimate - 2) <= 40 for r in rows)
