"""Records hold exactly one JSON object, of any length; requests accept any whole number."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from termweave.functions.records import parse_document_value
from termweave.operators import snapshots as S
from termweave.schemas import RECORD_LOG

# Values that are deliberately wrong, with the reason that each is rejected for.
REJECTED = {
    '{"content":"a"}}': "invalid_json", '{"content":"a"} {"content":"b"}': "invalid_json",
    '{"content":"a"},{"content":"b"}': "invalid_json", '{"content":"a"} x}': "invalid_json",
    "{'content':'a'}": "invalid_json", '{"content":"a"': "invalid_json", "": "invalid_json",
    '["a"]': "not_object", '"a"': "not_object", "null": "not_object", "7 8": "invalid_json",
    '{"content":null}': "no_content", "{}": "no_content",
}


@pytest.mark.parametrize("value", REJECTED)
def test_rejection_reasons(spark, value):
    df = spark.createDataFrame([(bytearray(value.encode()),)], "value binary")
    assert parse_document_value(df).select("_doc.status").first()[0] == REJECTED[value]


def test_object_with_blanks_around_it_is_valid(spark):
    df = spark.createDataFrame([(bytearray(b' {"content":"a","more":[1]}\r\n'),)], "value binary")
    assert parse_document_value(df).select("_doc.content", "_doc.status").first() == ("a", None)


def test_very_long_content_is_read_whole(spark):
    df = spark.range(1).select(F.concat(F.lit('{"content":"'), F.repeat(F.lit("word "), 4_200_000), F.lit('"}'))
                               .cast("binary").alias("value"))
    row = parse_document_value(df).select(F.length("_doc.content"), "_doc.status").first()
    assert tuple(row) == (21_000_000, None)


def _log(spark, values):
    return spark.createDataFrame([(bytearray(b"w"), bytearray(v.encode()), "t", 0, k, dt.datetime(2026, 2, 1), 0)
                                  for k, v in enumerate(values)], RECORD_LOG)


def test_totals_must_be_json_integers(spark):
    log = _log(spark, ['{"total_frequency":5}', '{"total_frequency":"7"}', '{"total_frequency":7.5}', '{"total_frequency":true}'])
    assert [tuple(r) for r in S.totals_snapshot(log).collect()] == [("w", 5)]


def test_wrong_entries_keep_their_place(spark):
    log = _log(spark, ['{"documents":[{"folder":5,"name":"a","count":"3"},7,{"folder":"f","name":"b","count":2}]}'])
    got = sorted(tuple(r) for r in S.index_snapshot(log).collect())
    assert got == [("w", 1, None, "a", None), ("w", 2, None, None, None), ("w", 3, "f", "b", 2)]
