"""As-of joins against brute force, including a hot key over many partitions."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from termweave.operators.asof import as_of_by_key, latest_at_or_before

T0 = dt.datetime(2026, 2, 1)


def _brute(lefts, rights):
    out = {}
    for lid, k, lt in lefts:
        best = None
        for rk, rt, off, val in rights:
            if rk == k and rt <= lt and (best is None or (rt, off) > (best[0], best[1])):
                best = (rt, off, val)
        out[lid] = None if best is None else best[2]
    return out


@pytest.mark.parametrize("partitions", [1, 4, 9])
def test_keyed_as_of_matches_brute_force(spark, partitions):
    rng = random.Random(3)
    keys = ["hot"] * 40 + ["a", "b", "c"]
    rights = [(rng.choice(keys), T0 + dt.timedelta(minutes=rng.randrange(500)), i, i * 10)
              for i in range(120)]
    lefts = [(i, rng.choice(keys + ["zzz"]), T0 + dt.timedelta(minutes=rng.randrange(520)))
             for i in range(150)]
    left = spark.createDataFrame(lefts, "id long, word string, at timestamp")
    right = spark.createDataFrame(rights, "word string, ts timestamp, offset long, total long")
    got = {r.id: r.total for r in as_of_by_key(left, right, "word", "at", "ts", ["total"],
                                                right_order=["offset"], partitions=partitions).collect()}
    assert got == _brute(lefts, rights)


def test_unkeyed_as_of_matches_brute_force(spark):
    rng = random.Random(5)
    rights = [(T0 + dt.timedelta(minutes=rng.randrange(1000)), i) for i in range(30)]
    lefts = [(i, T0 + dt.timedelta(minutes=rng.randrange(-50, 1100))) for i in range(80)]
    left = spark.createDataFrame(lefts, "id long, at timestamp")
    right = spark.createDataFrame(rights, "ts timestamp, batch_id long")
    got = {r.id: r.r_batch_id for r in
           latest_at_or_before(left, right, "at", "ts", "id", order=["batch_id"]).collect()}
    want = {}
    for lid, lt in lefts:
        cands = [(t, b) for t, b in rights if t <= lt]
        want[lid] = max(cands)[1] if cands else None
    assert got == want
