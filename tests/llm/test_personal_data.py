"""Personal data against plain patterns. All names, numbers and addresses are made up for the tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from termweave.llm import personal_data

PIECES = ["a@b.c", "%d@e-f.gh", "1.2.3.4", "256.1.1.1", "000255.1.2.3", "4111 1111 1111 1111", "4111111111111111", "+1 (017) 555-7713",
          "+49.", "\U0001F600", "é", ".", " ", "-", "@", "9", "12", "+", "\n", "a.b@", "..", "0", "4242-4242-4242-4242"]


def luhn(number: str) -> bool:
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(number))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def plain_spans(text: str) -> str:
    digits = lambda m: re.sub("[^0-9]", "", m)
    rules = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15)]
    found = [(m.start(), rank, kind, m.end()) for rank, (kind, pattern, test) in enumerate(rules)
             for m in re.finditer(pattern, text) if test(m[0])]
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))


def test_spans_match_plain_patterns(spark, monkeypatch):
    monkeypatch.setattr(personal_data, "BLOCK", 3)
    draw = random.Random(5)
    texts = [None, ""] + ["".join(draw.choices(PIECES, k=draw.randint(1, 25))) for _ in range(1500)]
    base = F.filter("spans", lambda s: s["kind"].isin(*personal_data.BASE_KINDS))
    rows = personal_data.personal_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")) \
        .select("doc_id", personal_data.as_text(base).alias("spans")).collect()
    assert len(rows) == len(texts)
    assert [r for r in rows if r.spans != plain_spans(texts[r.doc_id] or "")] == []


def test_checksums_and_context_decide(spark):
    texts = ["my iban: DE89 3704 0044 0532 0130 00 AND GB82WEST12345698765432", "my iban: DE88 3704 0044 0532 0130 00",
             "ssn 123-45-6789", "part 123-45-6789", "call me at +1 (017) 555-7713", "version 1.2.3.4"]
    rows = personal_data.personal_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = {r.doc_id: [(s.kind, s.score) for s in r.spans] for r in rows}
    assert found == {0: [("iban", 1.0), ("iban", 0.9)], 1: [], 2: [("ssn", 0.6)], 3: [], 4: [("phone", 0.9)], 5: [("ip", 0.2)]}


def test_masking_keeps_everything_else(spark):
    docs = spark.createDataFrame([(1, "write to a@b.org, a@b.org!", "x", 25), (2, None, None, None)],
                                 "doc_id long, text string, row string, n_chars long")
    masked = {tuple(r) for r in personal_data.mask_personal_data(docs).collect()}
    assert masked == {(1, "write to <email>, <email>!", "x", 26), (2, None, None, None)}


def test_long_runs_take_one_look(spark):
    texts = ["a" * 400_000, "9" * 400_000, "+1 " * 100_000, "a@" * 100_000]
    rows = personal_data.personal_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r.spans for r in rows] == [[]] * 4


def test_query_runs_without_python(spark, sf001):
    found = personal_data.find_personal_data(spark, sf001)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Exchange" not in plan
    assert found.where("n_email > 0").count() > 0
