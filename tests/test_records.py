"""Parsing of document records and reduction of result logs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from termweave.functions.records import parse_document_value
from termweave.operators import snapshots as S
from termweave.schemas import RECORD_LOG


def _values(spark, values):
    rows = [(None if v is None else bytearray(v.encode("utf-8") if isinstance(v, str) else v),)
            for v in values]
    return spark.createDataFrame(rows, "value binary")


def test_document_value_cases(spark):
    values = ['{"folder":"plays","name":"hamlet.txt","content":"The King"}', "{bad", None,
              '{"folder":"f","name":"n"}', '{"folder":1,"name":"n","content":"x","z":2}',
              '[{"content":"a"}]', '"text"', '{"content":null}', b"\xff{}",
              '{"content":"a"} trailing', '{"content":""}', '  {"content":"a"}\n']
    parsed = parse_document_value(_values(spark, values).coalesce(1), out="d")
    got = [tuple(r) for r in parsed.select("d.folder", "d.name", "d.content", "d.status").collect()]
    assert got == [
        ("plays", "hamlet.txt", "The King", None),
        (None, None, None, "invalid_json"),
        (None, None, None, "null_value"),
        ("f", "n", None, "no_content"),
        ("1", "n", "x", None),
        (None, None, None, "not_object"),
        (None, None, None, "not_object"),
        (None, None, None, "no_content"),
        (None, None, None, "invalid_json"),
        (None, None, None, "invalid_json"),
        (None, None, "", None),
        (None, None, "a", None),
    ]


def _log(spark, rows):
    ts = dt.datetime(2026, 2, 1)
    data = [(bytearray(k.encode()), None if v is None else bytearray(v.encode()), "t", p, o,
             ts + dt.timedelta(hours=o), 0) for k, v, p, o in rows]
    return spark.createDataFrame(data, RECORD_LOG)


def test_latest_value_per_key(spark):
    log = _log(spark, [("king", '{"total_frequency":2}', 0, 0), ("ghost", '{"total_frequency":1}', 1, 0),
                       ("king", '{"total_frequency":3}', 0, 1), ("king", '{"total_frequency":3}', 0, 1)])
    assert {tuple(r) for r in S.totals_snapshot(log).collect()} == {("king", 3), ("ghost", 1)}
    latest = {r.key: (r.offset, r.value) for r in S.latest_per_key(log).collect()}
    assert latest == {"king": (1, '{"total_frequency":3}'), "ghost": (0, '{"total_frequency":1}')}


def test_invalid_newer_totals_do_not_win(spark):
    log = _log(spark, [("w", '{"total_frequency":5}', 0, 0), ("w", '{"total_frequency":null}', 0, 1),
                       ("w", '{"total_frequency":', 0, 2), ("w", None, 0, 3),
                       ("w", '{"total_frequency":7.5}', 0, 4), ("v", '{"total_frequency":4}', 2, 9),
                       ("v", '{"total_frequency":6}', 1, 9)])
    assert {tuple(r) for r in S.totals_snapshot(log).collect()} == {("w", 5), ("v", 4)}
    raw = {r.key: r.value for r in S.latest_per_key(log).collect()}
    assert raw["w"] == '{"total_frequency":7.5}'


def test_changed_between_and_consistency(spark):
    totals = _log(spark, [("a", '{"total_frequency":1}', 0, 0), ("a", '{"total_frequency":3}', 0, 5),
                          ("b", '{"total_frequency":2}', 0, 1), ("c", '{"total_frequency":9}', 0, 6)])
    t1 = dt.datetime(2026, 2, 1, 2)
    t2 = dt.datetime(2026, 2, 1, 10)
    got = {tuple(r) for r in S.changed_totals_between(totals, t1, t2).collect()}
    assert got == {("a", 1, 3), ("c", None, 9)}
    index = _log(spark, [("a", '{"documents":[{"folder":"f","name":"x","count":2},{"name":"y","count":1}]}', 0, 0),
                         ("b", '{"documents":[{"folder":"f","name":"x","count":5}]}', 0, 0),
                         ("d", '{"documents":[]}', 0, 0)])
    got = {tuple(r) for r in S.snapshot_consistency(index, totals).collect()}
    assert got == {("b", 2, 5), ("c", 9, None), ("d", None, 0)}


def test_index_snapshot_positions(spark):
    index = _log(spark, [("a", '{"documents":[{"folder":"f","name":"x","count":2}]}', 0, 0),
                         ("a", '{"documents":[{"name":"y","count":"z"},{"folder":"g","name":"x","count":1}]}', 0, 1),
                         ("a", '{"documents":[', 0, 2)])
    got = [tuple(r) for r in S.index_snapshot(index).orderBy("position").collect()]
    assert got == [("a", 1, None, "y", None), ("a", 2, "g", "x", 1)]
    decoded = S.decode_result_records(index).collect()
    assert len(decoded) == 3


def test_snapshot_timeline_matches_snapshots_as_of(spark, sf001):
    from termweave.plans import tables
    log = tables.total_records(spark, sf001)
    line = S.snapshot_timeline(log, S.total_value(F.col("value"))).collect()
    for row in line[:: max(1, len(line) // 6)]:
        snap = S.totals_snapshot(log, as_of=row.time)
        words, total = snap.agg(F.count(F.lit(1)), F.sum("total_frequency")).collect()[0]
        assert (row.words, row.amount) == (words, total)


def test_decode_total_records_keeps_every_valid_version(spark):
    log = _log(spark, [("w", '{"total_frequency":5}', 0, 0), ("w", '{"total_frequency":null}', 0, 1),
                       ("w", '{"total_frequency":6}', 0, 2), ("w", '{"total_frequency":6}', 0, 2)])
    got = sorted(tuple(r) for r in S.decode_total_records(log).collect())
    assert got == [(0, 0, "w", 5), (0, 2, "w", 6)]


def _nulls_first(row):
    return tuple((x is not None, x if x is not None else "") for x in row)
