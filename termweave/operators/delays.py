"""When the indexer committed each record of the document log.

Commits name ranges of offsets, which may overlap where the indexer took records again.
Ranges and records are cut into blocks of offsets. In each block the ranges are laid
over the sorted offsets, earliest commit first, and each takes those still free.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termweave.sources.logs import RECORD_KEY

BLOCK_OFFSETS = 100_000
COMMITTED = "topic string, partition int, offset long, timestamp timestamp, commit_id long, committed_at timestamp"


def first_covering(offsets: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """For each of the ascending ``offsets`` the index of the first range that holds it, or -1.

    Every offset is taken once and then skipped, so the work follows the offsets and
    the ranges, not their pairs.
    """
    taken = np.full(len(offsets), -1)
    free = list(range(len(offsets) + 1))  # the next offset not taken, followed from place to place
    begins, ends = np.searchsorted(offsets, first), np.searchsorted(offsets, last, "right")
    for number, (at, end) in enumerate(zip(begins.tolist(), ends.tolist())):
        while True:
            while free[at] != at:
                free[at] = at = free[free[at]]
            if at >= end:
                break
            taken[at], free[at] = number, at + 1
    return taken


def commit_times(records: DataFrame, commits: DataFrame, block_offsets: int = BLOCK_OFFSETS) -> DataFrame:
    """The first commit of every log record, with the record's delay.

    ``commits`` holds commit_id, partition, first_offset, last_offset (both included, null for
    none) and committed_at; of commits at one time the lowest id counts. Records that no range
    holds keep nulls. Copies of rows on either side change nothing.
    """
    block = lambda offset: F.floor(F.col(offset) / block_offsets)
    rows = records.select(*RECORD_KEY, "timestamp").dropDuplicates(RECORD_KEY).withColumn("block", block("offset"))
    # A range may go far beyond the log; its blocks end where the log does.
    low, high = records.agg(F.min("offset"), F.max("offset")).first()
    ranges = (commits.where("first_offset is not null and last_offset is not null")
              .select("partition", "commit_id", "committed_at", F.greatest("first_offset", F.lit(low)).alias("first"),
                      F.least("last_offset", F.lit(high)).alias("last"))
              .distinct().where("first <= last").withColumn("block", F.explode(F.sequence(block("first"), block("last")))))

    def sweep(found: pa.Table, covering: pa.Table) -> pa.Table:
        found = found.sort_by("offset")
        covering = covering.sort_by([("committed_at", "ascending"), ("commit_id", "ascending")])
        taken = first_covering(found["offset"].to_numpy(), covering["first"].to_numpy(), covering["last"].to_numpy())
        which = pa.array(taken, mask=taken < 0)
        columns = [found[c] for c in (*RECORD_KEY, "timestamp")] + [covering[c].take(which) for c in ("commit_id", "committed_at")]
        return pa.table(columns, [*RECORD_KEY, "timestamp", "commit_id", "committed_at"])

    swept = (rows.groupBy("partition", "block").cogroup(ranges.groupBy("partition", "block")).applyInArrow(sweep, COMMITTED))
    delay = (F.unix_micros("committed_at") - F.unix_micros("timestamp")) / F.lit(1e6)
    return swept.withColumn("delay_seconds", delay)
