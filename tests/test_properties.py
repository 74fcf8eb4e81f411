"""Properties over generated documents: conservation, partitioning, round trips."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from termweave.operators import postings as P
from termweave.operators import snapshots as S
from termweave.operators import tokens as TK
from termweave.operators.ranking import number_rows

STOP = ["the", "a", "of"]
PIECES = ["the", "King", "storm", "café", "r2d2", "x²", "well-known", "a", "ghost's", "😀", "\t",
          " ", "\n", ",", "İ", "of", "snake_case", "zeta"]
SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

texts = st.lists(st.lists(st.sampled_from(PIECES), max_size=15).map("".join),
                 min_size=1, max_size=12)
folders = st.sampled_from(["plays", "Plays", "drafts ", None])


@SETTINGS
@given(st.lists(st.tuples(folders, st.sampled_from(["a.txt", "b.txt", None]), texts.map(" ".join)),
                min_size=1, max_size=10))
def test_counts_are_conserved_and_partition_free(spark, docs):
    df = spark.createDataFrame(docs, "folder string, name string, content string")
    tokens = TK.explode_tokens(df, STOP, ["folder", "name"])
    n_tokens = tokens.count()
    postings = P.term_document_counts(tokens)
    totals = P.totals_from_postings(postings)
    assert (postings.agg(F.sum("count")).collect()[0][0] or 0) == n_tokens
    assert (totals.agg(F.sum("total_frequency")).collect()[0][0] or 0) == n_tokens
    one = sorted(tuple(r) for r in P.term_frequencies(
        TK.explode_tokens(df.repartition(1), STOP, [])).collect())
    many = sorted(tuple(r) for r in P.term_frequencies(
        TK.explode_tokens(df.repartition(7), STOP, [])).collect())
    assert one == many == sorted(tuple(r) for r in totals.collect())


def _as_log(records, topic="t"):
    return records.select(
        F.encode("key", "UTF-8").alias("key"), F.encode("value", "UTF-8").alias("value"),
        F.lit(topic).alias("topic"), F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.lit(dt.datetime(2026, 2, 1)).alias("timestamp"), F.lit(0).alias("timestampType"))


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["g1", "g2", None]), st.integers(0, 50)),
                min_size=1, max_size=60, unique=True),
       st.integers(1, 6))
def test_numbering_matches_sorting(spark, rows, partitions):
    df = spark.createDataFrame(rows, "g string, v int")
    got = {(r.g, r.v): r.n for r in
           number_rows(df, [F.col("v").asc()], "n", group=["g"], partitions=partitions).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        for i, (_, v) in enumerate(sorted(r for r in rows if r[0] == g), 1):
            want[(g, v)] = i
    assert got == want


def test_hot_lists_are_assembled_from_chunks(spark, sf001):
    from termweave.plans import corpus
    postings = corpus.corpus_postings(spark, sf001)
    plain = {r.word: [tuple(e) for e in r.documents]
             for r in P.inverted_index(postings, hot_entries=10 ** 12).collect()}
    chunked = {r.word: [tuple(e) for e in r.documents]
               for r in P.inverted_index(postings, hot_entries=50, chunk_entries=7).collect()}
    assert chunked == plain
    assert max(len(v) for v in plain.values()) > 50
