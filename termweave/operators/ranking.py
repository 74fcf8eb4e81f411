"""Ordering operators: distributed row numbering, term ranking and top-N.

A rank over a whole vocabulary, or a numbering of every hit of a frequent
term, must not funnel through one task. ``number_rows`` range-partitions the
rows on (group, order), numbers them inside each partition, materializes the
result in the checkpoint folder, and then fixes up only the groups that cross
a partition boundary. The fix-up table has at most one entry per partition,
so it is a driver-side constant of proven size however large the data is.
"""

from __future__ import annotations

import numbers

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window

from termweave.session import checkpoint_dir
from termweave.sources.stored import keep

# Top-N requests up to this size are planned as a bounded top-k
# (TakeOrderedAndProject); larger N use the distributed ranking.
MAX_TAKE_ORDERED = 100_000
# Rows that one task sorts; more rows take more tasks, not more memory.
ROWS_PER_TASK = 500_000
_ID_BITS = 33  # monotonically_increasing_id keeps the row index in 33 low bits
_MAX_RANK = 2 ** 63 - 1  # ranks are longs; any larger N asks for every row


def validate_n(n) -> int:
    """A whole, non-negative N; a missing, negative or fractional N is an error."""
    if n is None or isinstance(n, bool):
        raise ValueError("N is required")
    if isinstance(n, str):
        if not n.isdecimal():
            raise ValueError(f"invalid N: {n!r}")
        n = int(n)
    if isinstance(n, float):
        if not n.is_integer():
            raise ValueError(f"N must be a whole number: {n!r}")
        n = int(n)
    if not isinstance(n, numbers.Integral) or n < 0:
        raise ValueError(f"N must be a non-negative whole number: {n!r}")
    return int(n)


def sorting_tasks(df: DataFrame) -> int:
    """How many tasks should sort these rows, which are counted for it; at least the session's usual number."""
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-df.count() // ROWS_PER_TASK))


def _local_numbers(keys: list[str], schema: T.StructType, weight: str | None = None):
    """Per sorted partition: running count (or running ``weight`` sum) inside each key group.

    Works on Arrow batches with vectorized comparisons of neighbouring rows
    (nulls equal to nulls) and segmented cumulative sums; a group continuing
    from the previous batch carries its running value over.
    """
    import numpy as np
    import pyarrow as pa
    import pyarrow.compute as pc

    def number(batches):
        prev_key, run = None, 0
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            if weight is None:
                w = np.ones(n, dtype=np.int64)
            else:
                w = np.asarray(pc.fill_null(batch.column(weight), 0).to_numpy(zero_copy_only=False),
                               dtype=np.int64)
            cs = np.cumsum(w)
            if keys:
                same = np.ones(n, dtype=bool)
                for k in keys:
                    col = batch.column(k)
                    a, b = col.slice(1), col.slice(0, n - 1)
                    eq = pc.fill_null(pc.equal(a, b), False)
                    both_null = pc.and_(pc.is_null(a), pc.is_null(b))
                    same[1:] &= np.asarray(pc.or_(eq, both_null).to_numpy(zero_copy_only=False),
                                           dtype=bool)
                first = tuple(batch.column(k)[0].as_py() for k in keys)
                continues = prev_key is not None and first == prev_key
                boundary = ~same
                boundary[0] = True
                gid = np.cumsum(boundary) - 1
                before = np.concatenate(([0], cs))[np.flatnonzero(boundary)]
                local = cs - before[gid]
                if continues:
                    local[gid == 0] += run
                prev_key = tuple(batch.column(k)[n - 1].as_py() for k in keys)
            else:
                local = cs + run
            run = int(local[-1])
            yield pa.RecordBatch.from_arrays(
                batch.columns + [pa.array(local, type=pa.int64())],
                names=batch.schema.names + ["_local"])

    return number


def number_rows(df: DataFrame, order: list[Column], out: str = "rank",
                group: list[str] | None = None, partitions: int | None = None,
                weight: str | None = None) -> DataFrame:
    """Add ``out`` = 1-based row number in ``order`` (within ``group`` when given).

    With ``weight`` (a non-negative integer column) ``out`` is instead the
    running sum of the weights up to and including the row. ``order`` must be
    a total order within each group. Work is spread by range partitioning on
    (group, order), so a group holding a third of all rows is still handled by
    many tasks.
    """
    group = list(group or [])
    checkpoint_dir(df.sparkSession)
    keys = [F.col(g).asc_nulls_first() for g in group] + list(order)
    # Range partitioning samples its input before shuffling it; keep the input
    # so the upstream plan runs once (lost blocks are recomputed from lineage).
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    n = int(partitions) if partitions else sorting_tasks(source)
    ranged = source.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    ranged = ranged.withColumn("_pid", F.spark_partition_id())
    if group or weight:
        schema = T.StructType(ranged.schema.fields + [T.StructField("_local", T.LongType())])
        local = ranged.mapInArrow(_local_numbers(group, schema, weight), schema)
    else:
        local = ranged.withColumn(
            "_local", F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("long"), _ID_BITS) + 1)
    local = keep(local.withColumn("_mid", F.monotonically_increasing_id()), "numbered")
    source.unpersist()

    key_struct = F.struct(*[F.col(g) for g in group]) if group else F.lit(0)
    summary = (local.groupBy("_pid")
               .agg(F.min_by(key_struct, "_mid").alias("first"),
                    F.max_by(key_struct, "_mid").alias("last"),
                    F.max_by("_local", "_mid").alias("last_run"),
                    (F.sum(F.coalesce(F.col(weight), F.lit(0))) if weight else F.count(F.lit(1)))
                    .cast("long").alias("rows"))
               .collect())
    offsets: dict[int, tuple] = {}
    carry_key, carry = None, 0
    for row in sorted(summary, key=lambda r: r["_pid"]):
        first, last = row["first"], row["last"]
        start = carry if (carry_key is not None and first == carry_key) else 0
        if start:
            offsets[row["_pid"]] = (first, start)
        if first == last:
            carry_key, carry = first, start + row["rows"]
        else:
            carry_key, carry = last, row["last_run"]

    fix = F.lit(0).cast("long")
    if offsets:
        size = max(offsets) + 1
        starts = [offsets[p][1] if p in offsets else 0 for p in range(size)]
        start_at = F.element_at(F.array(*[F.lit(s).cast("long") for s in starts]), F.col("_pid") + 1)
        if group:
            firsts = [offsets[p][0] if p in offsets else None for p in range(size)]
            first_type = local.select(key_struct.alias("k")).schema["k"].dataType
            first_at = F.element_at(F.array(*[
                (F.struct(*[F.lit(v) for v in f]) if f is not None else F.lit(None))
                .cast(first_type) for f in firsts]), F.col("_pid") + 1)
            fix = F.when((F.col("_pid") < size) & key_struct.eqNullSafe(first_at), start_at).otherwise(fix)
        else:
            fix = F.when(F.col("_pid") < size, start_at).otherwise(fix)
    return local.withColumn(out, (F.col("_local") + fix).cast("long")).drop("_pid", "_local", "_mid")


def rank_terms(totals: DataFrame, word: str = "word", total: str = "total_frequency") -> DataFrame:
    """Whole vocabulary ranked by total descending, then word ascending."""
    ranked = number_rows(totals, [F.col(total).desc(), F.col(word).asc()], "rank")
    return ranked.select("rank", word, total)


def top_n(totals: DataFrame, n, word: str = "word", total: str = "total_frequency",
          term_out: str = "term") -> DataFrame:
    """The first N words by total descending then word ascending, ranked from 1.

    N = 0 gives no rows and N above the vocabulary gives all of it. Small N is
    planned as a bounded top-k, so only N rows per task are ever kept.
    """
    n = min(validate_n(n), _MAX_RANK)
    order = [F.col(total).desc(), F.col(word).asc()]
    if n <= MAX_TAKE_ORDERED:
        top = totals.orderBy(*order).limit(n)
        ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))
    else:
        ranked = number_rows(totals, order, "rank").where(F.col("rank") <= n)
    return ranked.select("rank", F.col(word).alias(term_out), total)


def top_n_per_group(totals: DataFrame, group: list[str], n, word: str = "word",
                    total: str = "total_frequency", term_out: str = "term") -> DataFrame:
    """First N words of each group; a per-task group limit runs before the shuffle."""
    n = min(validate_n(n), _MAX_RANK)
    w = Window.partitionBy(*group).orderBy(F.col(total).desc(), F.col(word).asc())
    ranked = totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select(*group, F.col("rank").cast("long").alias("rank"),
                         F.col(word).alias(term_out), total)


def running_total(df: DataFrame, weight: str, order: list[Column], out: str,
                  group: list[str] | None = None) -> DataFrame:
    """Add ``out`` = sum of ``weight`` over the group's rows up to this one, in ``order``."""
    return number_rows(df, order, out, group=group, weight=weight)
