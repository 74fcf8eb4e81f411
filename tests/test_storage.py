"""Versioned tables, write-once parts and the load ledger."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from termweave.sources import stored


def _postings(spark, rows):
    return spark.createDataFrame(rows, "word string, folder string, name string, count long")


def test_commit_from_a_stale_version_is_rejected(spark, scratch):
    location = os.path.join(scratch, "t")
    df = spark.range(3)
    assert stored.commit(spark, df, location) == 0
    assert stored.commit(spark, df, location, expected=0) == 1
    with pytest.raises(RuntimeError):
        stored.commit(spark, df, location, expected=0)
    assert stored.current_version(spark, location) == 1


def test_write_once_keeps_the_first_part(spark, scratch):
    folder = os.path.join(scratch, "parts")
    first = stored.write_once(spark, spark.range(2), folder, 0, "batch_id")
    again = stored.write_once(spark, spark.range(5), folder, 0, "batch_id")
    assert again == first
    stored.write_once(spark, spark.range(1), folder, 1, "batch_id")
    counts = {r.batch_id: r.n for r in stored.read_committed(spark, folder)
              .groupBy("batch_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert counts == {0: 2, 1: 1}
    assert sorted(stored.committed_parts(spark, folder)) == ["0", "1"]


def test_a_writer_that_stops_leaves_no_marker(spark, scratch, monkeypatch):
    folder = os.path.join(scratch, "stopped")
    stored.commit(spark, spark.range(3), folder)
    with monkeypatch.context() as patched:
        patched.setattr(stored, "bytearray", lambda *_: (_ for _ in ()).throw(OSError("stopped")), raising=False)
        with pytest.raises(OSError):
            stored.commit(spark, spark.range(5), folder)
    assert stored.current_version(spark, folder) == 0 and stored.read_current(spark, folder).count() == 3
    assert stored.commit(spark, spark.range(5), folder) == 1


def test_named_parts_are_read_without_the_others(spark, scratch, monkeypatch):
    folder = f"{scratch}/parts"
    for part in range(4):
        stored.write_once(spark, spark.range(part, part + 1), folder, part, "batch_id")
    opened, read = [], stored._read_text
    monkeypatch.setattr(stored, "_read_text", lambda session, path: opened.append(path) or read(session, path))
    assert [r.id for r in stored.read_committed(spark, folder, parts=[2]).collect()] == [2]
    assert len(opened) == 1
    with pytest.raises(FileNotFoundError):
        stored.read_committed(spark, folder, "id bigint", parts=[9])
