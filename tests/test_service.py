"""Loads that commit several tables at once: the service and the index of latest versions."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from termweave.operators import service
from termweave.operators import versioned_index as V
from termweave.plans import tables
from termweave.schemas import RECORD_LOG, UPLOADS
from termweave.sources import segments, stored
from tests.compare import normalized

NOON = dt.datetime(2024, 1, 1, 12)


def files(spark, *rows):
    return spark.createDataFrame([(n, n, name, bytearray(text.encode()), None) for n, (name, text) in enumerate(rows)], UPLOADS)


def served(spark, location):
    return {r.word: (r.total_frequency, [(d.folder, d.name, d["count"]) for d in r.documents])
            for r in service.served_words(spark, location).collect()}


def test_later_loads_add_up_and_merge(spark, scratch):
    location = f"{scratch}/service"
    for _ in range(segments.FAN_IN + 1):
        service.serve_uploads(spark, files(spark, ("b.txt", "king queen king"), ("broken.tar.gz", "no archive")).where("request_id = 0"), [], location)
    service.serve_uploads(spark, files(spark, ("a.txt", "king"), ("broken.tar.gz", "no archive")), [], location)
    n = segments.FAN_IN + 1
    assert served(spark, location) == {"king": (2 * n + 1, [("N/A", "a.txt", 1), ("N/A", "b.txt", 2 * n)]), "queen": (n, [("N/A", "b.txt", n)])}
    assert [(r.request_id, r.reason) for r in service.rejected_files(spark, location).collect()] == [(1, "unreadable_archive")]
    tiers = [s["tier"] for s in segments.Load(spark, location).tables["postings"]]
    assert tiers == [1, 0, 0]
    log = segments.Load(spark, location).read(service.DOCUMENT_LOG, RECORD_LOG)
    assert log.select("topic", "partition", "offset").distinct().count() == log.count() == n + 1


def test_a_load_that_stops_anywhere_changes_nothing(spark, scratch, monkeypatch):
    location = f"{scratch}/stopped"
    service.serve_uploads(spark, files(spark, ("a.txt", "king")), [], location)
    before = segments.Load(spark, location).tables
    write, writes = segments.Load._write, []

    for stop in range(8):
        def failing(self, *rest, **named):
            writes.append(1)
            if len(writes) > stop:
                raise OSError("the writer is gone")
            return write(self, *rest, **named)

        writes.clear()
        with monkeypatch.context() as patched:
            patched.setattr(segments.Load, "_write", failing)
            if stop == 7:  # all tables are written, the manifest is not
                patched.setattr(segments.Load, "_write", write)
                patched.setattr(stored, "_create_marker", lambda *_: False)
            with pytest.raises((OSError, RuntimeError)):
                service.serve_uploads(spark, files(spark, ("b.txt", "king")), [], location)
        assert segments.Load(spark, location).tables == before and served(spark, location) == {"king": (1, [("N/A", "a.txt", 1)])}


def test_a_second_writer_is_refused(spark, scratch):
    first, second = segments.Load(spark, f"{scratch}/two"), segments.Load(spark, f"{scratch}/two")
    first.append("t", spark.range(3), ["id"])
    second.append("t", spark.range(5), ["id"])
    first.commit()
    with pytest.raises(RuntimeError):
        second.commit()
    assert segments.Load(spark, f"{scratch}/two").read("t", "id long").count() == 3


def versions(spark, rows):
    """Made-up log records: (offset, minutes, name, content)."""
    from json import dumps
    value = lambda name, content: bytearray(dumps({"folder": None, "name": name, "content": content}).encode())
    return spark.createDataFrame([(None, value(name, content), "t", 0, offset, NOON + dt.timedelta(minutes=minutes), 0)
                                  for offset, minutes, name, content in rows], RECORD_LOG)


def test_latest_versions_do_not_depend_on_loads(spark, scratch):
    rows = [(1, 0, "a", "king queen"), (2, 5, "a", "queen queen"), (3, 3, "a", "late king"), (4, 1, "b", "king"), (5, 2, "b", "..."),
            (6, 9, "a", None), (7, 0, "c", "king"), (7, 0, "c", "king"), (8, 0, "c", "king"), (9, 0, None, "null name")]
    want = [("name", None, None, 1), ("null", None, None, 1), ("king", None, "c", 1), ("queen", None, "a", 2)]
    for seed in range(2):
        draw, location = random.Random(seed), f"{scratch}/latest-{seed}"
        for _ in range(5):  # loads overlap, and all of the log is loaded at last
            V.load_versions(spark, versions(spark, draw.sample(rows, 4)), [], location)
        V.load_versions(spark, versions(spark, rows), [], location)
        assert normalized(V.latest_postings(spark, location).collect()) == normalized(want)


def test_a_repeated_load_writes_no_posting(spark, scratch):
    location = f"{scratch}/again"
    load = versions(spark, [(1, 0, "a", "king queen"), (2, 0, "b", "king")])
    V.load_versions(spark, load, [], location)
    V.load_versions(spark, load, [], location)
    V.load_versions(spark, versions(spark, [(3, 1, "b", "knight")]), [], location)
    parts = [spark.read.parquet(s["path"]).count() for s in segments.Load(spark, location).tables["postings"]]
    assert parts == [3, 0, 1]
    assert normalized(V.latest_postings(spark, location).collect()) == normalized(
        [("king", None, "a", 1), ("queen", None, "a", 1), ("knight", None, "b", 1)])
