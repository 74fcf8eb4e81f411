"""Words are counted per document by more tasks the larger the log is, also for a document sent very often."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from termweave.operators import documents, ranking
from termweave.operators.postings import inverted_index, stored_inverted_index
from termweave.plans import corpus
from termweave.schemas import RECORD_LOG

RECORDS = 60


@pytest.fixture()
def log_dir(spark, tmp_path) -> str:
    """Made-up records: every second one is the same document, sent again."""
    rows = []
    for i in range(RECORDS):
        name = "often.txt" if i % 2 else f"{i}.txt"
        value = json.dumps({"folder": "f", "name": name, "content": f"the king w{'x' * (i % 7)} king"}).encode()
        rows.append((None, bytearray(value), "docs", 0, i, dt.datetime(2026, 2, 1), 0))
    spark.createDataFrame(rows, RECORD_LOG).write.parquet(str(tmp_path / "doc_records.parquet"))
    spark.createDataFrame([("the", "en")], "word string, lang string").write.parquet(str(tmp_path / "stop_words.parquet"))
    return str(tmp_path)


def test_tasks_follow_the_size_of_the_log(spark, log_dir, monkeypatch):
    monkeypatch.setattr(documents, "RECORD_BYTES_PER_TASK", 100)
    postings = corpus.corpus_postings(spark, log_dir)
    assert postings.rdd.getNumPartitions() > RECORDS // 2
    counts = {r.name: r["count"] for r in postings.where("word = 'king'").collect()}
    assert counts == {"often.txt": RECORDS} | {f"{i}.txt": 2 for i in range(0, RECORDS, 2)}
    # The words of the document sent often are not all counted by one task.
    places = postings.rdd.glom().map(lambda part: {r.word for r in part if r.name == "often.txt"}).collect()
    assert sum(bool(words) for words in places) > 1


def _postings(spark, read=None):
    """Made-up postings of three words; ``read`` counts how often their rows are computed."""
    def rows(batches):
        for batch in batches:
            if read is not None:
                read.add(batch.num_rows)
            yield batch
    postings = spark.range(90).selectExpr("concat('w', id % 3) AS word", "'f' AS folder", "cast(id AS string) AS name", "id AS count")
    return postings.mapInArrow(rows, postings.schema)


def test_more_rows_are_sorted_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(ranking, "ROWS_PER_TASK", 5)
    assert ranking.sorting_tasks(_postings(spark)) == 18
    lists = inverted_index(_postings(spark))
    assert lists.rdd.getNumPartitions() == 18
    assert {r.word: len(r.documents) for r in lists.collect()} == {"w0": 30, "w1": 30, "w2": 30}


def test_lists_of_stored_postings_are_shuffled_once(spark):
    # Made-up postings whose counts are spread over two rows each.
    parts = _postings(spark).unionByName(_postings(spark))
    lists = stored_inverted_index(parts)
    assert lists._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    found = {r.word: [(d["name"], d["count"]) for d in r.documents] for r in lists.collect()}
    assert found == {f"w{w}": sorted((str(i), 2 * i) for i in range(w, 90, 3)) for w in range(3)}
    chunked = {r.word: [(d["name"], d["count"]) for d in r.documents] for r in stored_inverted_index(parts, hot_entries=10).collect()}
    assert chunked == found
