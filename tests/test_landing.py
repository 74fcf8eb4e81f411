"""Incremental landing of the document log."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from termweave.operators.landing import land, read_landed
from termweave.schemas import RECORD_LOG


def _rows(spark, offsets, partition=0):
    out = []
    for o in offsets:
        value = json.dumps({"folder": "f", "name": f"d{o}.txt", "content": f"word{o}"}).encode()
        if o % 5 == 4:
            value = b'{"folder": "f", "name": '  # made-up truncated record
        out.append((bytearray(b"k"), bytearray(value), "docs", partition, o,
                    dt.datetime(2026, 2, 1) + dt.timedelta(minutes=o), 0))
    return spark.createDataFrame(out, RECORD_LOG)


def test_landing_appends_new_records_once(spark, scratch):
    first = _rows(spark, [0, 1, 2, 3, 4]).unionByName(_rows(spark, [0, 1], partition=1))
    land(spark, first.unionByName(_rows(spark, [2])), scratch)   # a copy of offset 2
    assert read_landed(spark, scratch).count() == 7
    # The same records again, plus new ones on both partitions.
    second = first.unionByName(_rows(spark, [5, 6])).unionByName(_rows(spark, [2], partition=1))
    land(spark, second, scratch)
    landed = read_landed(spark, scratch)
    assert landed.count() == 10
    assert landed.groupBy("topic", "partition", "offset").count().where(F.col("count") > 1).count() == 0
    quarantined = read_landed(spark, scratch, "quarantine")
    assert [tuple(r) for r in quarantined.select("offset", "reason").collect()] == [(4, "invalid_json")]
    assert landed.where(~F.col("usable")).count() == 1
    land(spark, second, scratch)
    assert read_landed(spark, scratch).count() == 10
