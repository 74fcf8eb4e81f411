"""Exact and near deduplication, packing and secrets on small made-up documents."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from termweave.llm import exact_dedup, near_dedup, packing, secrets

DOCS = "doc_id long, text string, lang string, source string, n_chars long, kept string"


def _docs(spark, texts):
    """Documents with a further column whose name the operators use themselves."""
    rows = [(k, t, "en", f"s{k % 3}", len(t or ""), "mine") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def _varied():
    rng = random.Random(3)
    words = [f"w{k}" for k in range(300)]
    base = [" ".join(rng.choices(words, k=60)) for _ in range(6)]
    texts = [None, "", " \t", "one", "ONE", "two words", "É", "é"]
    for text in base:
        split = text.split()
        texts += [text, text, text.upper()]
        for changes in (1, 1, 2, 3, 5):
            copy = list(split)
            for _ in range(changes):
                copy[rng.randrange(60)] = "new"
            texts.append(" ".join(copy))
    return texts


def test_exact_groups_match_a_plain_reading(spark):
    texts = _varied()
    fold = [(t or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")) for t in texts]
    got = sorted(tuple(r) for r in exact_dedup.exact_duplicates(_docs(spark, texts)).collect())
    last = {t: k for k, t in enumerate(fold)}
    assert got == [(k, last[t], fold.count(t), last[t] == k, hashlib.sha256(t.encode()).hexdigest()) for k, t in enumerate(fold)]


def test_repeated_rows_leave_one(spark):
    docs = _docs(spark, ["a", "b"])
    left = exact_dedup.drop_exact_copies(docs.union(docs))
    assert left.columns == docs.columns
    assert sorted(r.text for r in left.collect()) == ["a", "b"]


def _components(texts):
    """Links by comparing every pair, then the smallest index that each one reaches."""
    sets = []
    for text in texts:
        words = [w for w in re.split("[ \t\n\r\f\v]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    low = list(range(len(texts)))
    for _ in texts:
        for a, one in enumerate(sets):
            for b, other in enumerate(sets):
                if one and other and 100 * len(one & other) >= 85 * len(one | other):
                    low[a] = low[b] = min(low[a], low[b])
    return [(k, len(s), low[k], low[k] == k) for k, s in enumerate(sets)]


def test_near_groups_match_all_pairs(spark):
    texts = _varied()
    got = sorted(tuple(r) for r in near_dedup.near_duplicates(_docs(spark, texts)).collect())
    assert got == _components(texts)


def test_near_groups_over_outsiders_of_a_star(spark):
    words = [f"w{k}" for k in range(100)]
    chain = [" ".join(["x"] * k + words[k:]) for k in range(0, 40, 3)]  # each like its neighbours only
    got = sorted(tuple(r) for r in near_dedup.near_duplicates(_docs(spark, chain)).collect())
    assert got == _components(chain)


def test_near_copies_go_from_80_percent(spark):
    words = [f"w{k}" for k in range(100)]
    docs = _docs(spark, [" ".join(words), " ".join(["x"] * 12 + words[12:]), " ".join(["y"] * 25 + words[25:])])
    # Of 96 shingles, 84 are in the second text too (of 101 in all), and 71 in the third.
    assert sorted(r.doc_id for r in near_dedup.drop_near_copies(docs).collect()) == [0, 2]
    assert near_dedup.drop_near_copies(docs, 85).count() == 3


def test_parities_never_exceed_the_true_difference(spark):
    texts = [t for t in _varied() if t and t.strip()]
    shingler = near_dedup.Shingler()
    sets = [shingler.shingles(t) for t in texts]
    bits = [[int(x) for x in near_dedup.parities(s).view("int64")] for s in sets]
    brief = spark.createDataFrame(list(enumerate(bits)), "k int, bits array<long>").select("k", *near_dedup.brief_parities())
    folded = [tuple(r)[1:] for r in sorted(brief.collect())]

    def differing(one, other):
        return sum(((x ^ y) & (2**64 - 1)).bit_count() for x, y in zip(one, other))

    for i, one in enumerate(sets):
        for j, other in enumerate(sets):
            assert differing(folded[i], folded[j]) <= differing(bits[i], bits[j]) <= len(set(one.tolist()) ^ set(other.tolist()))


@pytest.mark.parametrize("operator", [exact_dedup.exact_duplicates, near_dedup.near_duplicates, packing.pack_documents,
                                      secrets.secret_spans])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(_docs(spark, ["a"]).where("false")).count() == 0


def test_best_fit_takes_the_tightest_compatible_bin():
    assert packing.best_fit([6, 5, 4, 3], [1, 2, 1, 4], 10) == [(0, 0), (1, 0), (1, 5), (0, 6)]


def test_packing_covers_every_text_without_conflicts(spark):
    docs = _docs(spark, [*_varied(), "z" * 1250])
    rows = packing.pack_documents(docs, capacity=500).collect()
    length = {r.doc_id: len(r.text or "") for r in docs.collect()}
    covered = dict.fromkeys(length, 0)
    bins = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == covered[r.doc_id]
        covered[r.doc_id] += r.n_chars
        if r.bin_id is not None:
            bins.setdefault(r.bin_id, []).append(r)
    assert covered == length
    for held in bins.values():
        held.sort(key=lambda r: r.bin_start)
        assert all(a.bin_start + a.n_chars <= b.bin_start for a, b in zip(held, held[1:]))
        assert held[-1].bin_start + held[-1].n_chars <= 500
        assert len({r.source for r in held}) == len({r.cluster for r in held}) == len(held)


def test_packed_pieces_hold_their_text(spark):
    docs = _docs(spark, [*_varied(), "😀b" * 600])
    rows = packing.pack_documents(docs.union(docs.where("doc_id = 8")), capacity=500).collect()
    pieces = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        pieces[r.doc_id] = pieces.get(r.doc_id, "") + r.text
    # The ninth row is there twice, and so is its text.
    assert pieces == {r.doc_id: (r.text or "") * (1 + (r.doc_id == 8)) for r in docs.collect()}


# Credentials made up for the tests.
LIVE, SHARED = "a1b2c3d4e5f60718", "ffeeddccbbaa0099"


def test_secrets_of_one_owner_are_live_and_found_bare(spark):
    texts = [f"é token = '{LIVE}'", f"password: {SHARED}", f"Secret={SHARED}", f"see {LIVE} here", "token: short", None,
             "AKIA" + "Q7" * 8, "0123456789abcdef" * 2]
    rows = {r.doc_id: r for r in secrets.secret_spans(_docs(spark, texts).withColumn(
        "source", F.when(F.col("doc_id").isin(0, 3), "s0").otherwise(F.col("source")))).collect()}
    assert rows[0].spans == "assign:2:27" and rows[0].n_live == 1
    assert rows[1].n_copied == rows[2].n_copied == 1 and rows[1].n_live == 0
    assert rows[3].spans == "reuse:4:20" and rows[3].n_assign == 0
    assert rows[4].spans == rows[5].spans == "" and rows[5].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert (rows[6].n_access, rows[7].n_hex) == (1, 1)
    clean = {r.doc_id: r for r in secrets.redact_secrets(_docs(spark, texts)).collect()}
    assert clean[0].text == "é token = '<secret>'" and clean[0].n_chars == len(clean[0].text)
    assert clean[1].text == "password: <secret>" and clean[5].text is None and len(clean) == len(texts)


def test_bare_occurrences_count_as_owners_and_may_touch_borders(spark):
    # Credentials made up for the test.
    key, example = "q1w2e3r4t5y6u7i8", "z9x8c7v6b5n4m3a2"
    texts = [f"api_key={key}", f"AUTH={key}", f"so it is {key}.", f"token={example}", f"see {example}."]
    docs = _docs(spark, texts).withColumn("source", F.when(F.col("doc_id") < 4, "s0").otherwise("s1"))
    rows = {r.doc_id: r for r in secrets.secret_spans(docs).collect()}
    assert (rows[1].spans, rows[2].spans) == ("reuse:5:21", "reuse:9:25")
    assert (rows[3].n_live, rows[3].n_copied, rows[4].spans) == (0, 1, "")


def test_secrets_in_many_places_without_an_owner_are_not_live(spark):
    # A credential made up for the test.
    docs = _docs(spark, ["api_key=q1w2e3r4t5y6u7i8"] * 5).withColumn("source", F.lit(None).cast("string"))
    assert [(r.n_live, r.n_copied) for r in secrets.secret_spans(docs).collect()] == [(0, 1)] * 5
    assert [r.n_live for r in secrets.secret_spans(docs.where("doc_id = 0")).collect()] == [1]


def test_further_columns_of_any_name_stay(spark):
    from termweave.llm.language_id import keep_identified
    from termweave.llm.near_dedup import drop_near_copies
    names = ["cuts", "of_doc", "of_text", "clean", "row", "gone_id", "told", "_language"]
    docs = _docs(spark, ["secret: correcthorse", "the plain text"]).select("*", *[F.lit(name).alias(name) for name in names])
    for stage in (secrets.redact_secrets, drop_near_copies, keep_identified):
        rows = stage(docs).collect()
        assert len(rows) == 2 and all([r[name] for name in names] == names for r in rows)


def test_secrets_of_few_owners_go_and_examples_stay(spark):
    # Credentials made up for the test.
    key, example = "q1w2e3r4t5y6u7i8", "z9x8c7v6b5n4m3a2"
    texts = [f"api_key={key}", f"AUTH={key}", f"so it is {key}.", f"at /{key}/x", "password=Sunset2024", "secret: correcthorse",
             f"token={example}", *[f"see {example}." for _ in range(12)]]
    docs = _docs(spark, texts).withColumn("source", F.when(F.col("doc_id") < 4, "s0").otherwise(F.col("doc_id").cast("string")))
    clean = {r.doc_id: r.text for r in secrets.redact_secrets(docs).collect()}
    assert [clean[k] for k in range(6)] == ["api_key=<secret>", "AUTH=<secret>", "so it is <secret>.", "at /<secret>/x",
                                            "password=<secret>", "secret: <secret>"]
    assert all(clean[k] == texts[k] for k in range(6, len(texts)))
