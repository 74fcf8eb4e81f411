"""Jobs over the two result logs (index_records and total_records)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.operators import snapshots as S
from termweave.operators.delays import commit_times
from termweave.operators.ranking import number_rows
from termweave.operators.search import validate_term
from termweave.plans import tables
from termweave.sources import stored


def _stored_by_word(spark: SparkSession, snapshot: DataFrame, location: str) -> DataFrame:
    stored.commit(spark, snapshot, location, sort_by=["word"])
    return stored.read_current(spark, location)


def index_snapshot(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Each word's latest posting list, one row per entry, stored by word for the search service."""
    return _stored_by_word(spark, S.index_snapshot(tables.index_records(spark, data_dir)),
                           location or stored.new_location(spark, "index-snapshot"))


def totals_snapshot(spark: SparkSession, data_dir: str, location: str | None = None) -> DataFrame:
    """Each word's latest total, stored by word for the top-N service."""
    return _stored_by_word(spark, S.totals_snapshot(tables.total_records(spark, data_dir)),
                           location or stored.new_location(spark, "totals-snapshot"))


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The totals log compacted to the last record of each key."""
    return S.latest_per_key(tables.total_records(spark, data_dir))


def decode_result_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every index-log record as typed rows, one per posting."""
    return S.decode_result_records(tables.index_records(spark, data_dir))


def read_result_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both result logs as they stand now, records decoded but unparsed."""
    return S.read_result_log(tables.index_records(spark, data_dir),
                             tables.total_records(spark, data_dir))


def number_search_results(spark: SparkSession, data_dir: str, term: str = "flast") -> DataFrame:
    """One word's latest published posting list as numbered result rows."""
    term = validate_term(term)
    log = tables.index_records(spark, data_dir)
    # Bytes equality on the key reaches the Parquet scan as a pushed filter.
    log = log.where(F.col("key") == F.lit(bytearray(term.encode("utf-8"))))
    entries = S.index_snapshot(log).select("folder", "name", "count")
    order = [F.col("folder").asc_nulls_first(), F.col("name").asc_nulls_first(),
             F.col("count").asc_nulls_first()]
    return number_rows(entries, order, "id").select("id", "folder", "name", "count")


def _log_end(log: DataFrame):
    return log.agg(F.max("timestamp")).collect()[0][0]


def result_snapshot_as_of(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The totals snapshot the service held at a time (default: the log's end)."""
    log = tables.total_records(spark, data_dir)
    if as_of is None:
        as_of = _log_end(log)
    return S.totals_snapshot(log, as_of=as_of, with_record=True)


def changed_totals_between(spark: SparkSession, data_dir: str, t1=None, t2=None) -> DataFrame:
    """Words whose published total changed between two times.

    Without explicit times, compares the middle of the log's time span with
    its end.
    """
    log = tables.total_records(spark, data_dir)
    if t1 is None or t2 is None:
        lo, hi = log.agg(F.min("timestamp"), F.max("timestamp")).collect()[0]
        if lo is not None:  # an empty log has no time to compare
            t1 = t1 if t1 is not None else lo + (hi - lo) / 2
        t2 = t2 if t2 is not None else hi
    return S.changed_totals_between(log, t1, t2)


def snapshot_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words whose latest total disagrees with their latest posting list."""
    return S.snapshot_consistency(tables.index_records(spark, data_dir),
                                  tables.total_records(spark, data_dir))


def indexing_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each record of the document log was first committed, and how long it waited."""
    return commit_times(tables.doc_records(spark, data_dir), tables.index_commits(spark, data_dir))
