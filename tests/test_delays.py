"""First commits of log records against all pairs of records and ranges."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np

from termweave.operators.delays import commit_times, first_covering

START = dt.datetime(2024, 1, 1)
RECORDS = "topic string, partition int, offset long, timestamp timestamp"
COMMITS = "commit_id long, partition int, first_offset long, last_offset long, committed_at timestamp"


def test_each_offset_goes_to_the_first_range_that_holds_it():
    draw = random.Random(1)
    for _ in range(300):
        offsets = np.array(sorted(draw.sample(range(40), draw.randint(0, 20))), np.int64)
        first = np.array([draw.randint(-5, 45) for _ in range(draw.randint(0, 9))], np.int64)
        last = first + np.array([draw.randint(0, 25) for _ in first], np.int64)
        want = [next((k for k in range(len(first)) if first[k] <= o <= last[k]), -1) for o in offsets]
        assert first_covering(offsets, first, last).tolist() == want


def test_overlapping_ranges_copies_and_gaps(spark):
    at = lambda minutes: START + dt.timedelta(minutes=minutes)
    draw = random.Random(2)
    records = [("t", int(draw.random() < 0.1), o, at(o)) for o in range(200)] * 2 + [("u", 0, 7, at(1))]
    commits = [(9, 0, 0, 10 ** 12, at(900)), (3, 0, 20, 60, at(300)), (2, 0, 50, 90, at(300)), (4, 0, None, 5, at(1)), (5, 1, 0, None, at(1)),
               (1, 0, 0, 3, at(500)), (1, 0, 0, 3, at(500))]
    rows = commit_times(spark.createDataFrame(records, RECORDS), spark.createDataFrame(commits, COMMITS), block_offsets=16).collect()
    assert len(rows) == len(set(records))
    for r in rows:
        covering = sorted((c[4], c[0]) for c in commits if None not in c and c[1] == r.partition and c[2] <= r.offset <= c[3])
        assert (r.committed_at, r.commit_id) == (covering[0] if covering else (None, None))
        assert r.delay_seconds == ((r.committed_at - r.timestamp).total_seconds() if covering else None)


def test_records_meet_ranges_in_blocks_only(spark):
    found = commit_times(spark.createDataFrame([("t", 0, 1, START)], RECORDS), spark.createDataFrame([(1, 0, 0, 5, START)], COMMITS))
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
    none = commit_times(spark.createDataFrame([], RECORDS), spark.createDataFrame([(1, 0, 0, 5, START)], COMMITS))
    assert none.count() == 0
