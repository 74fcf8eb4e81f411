"""As-of joins: for each row, the latest row of another table at or before its time.

Without an equality key, rows are matched through time buckets: each left
row meets the right rows of its own bucket plus one carried-in row (the
latest right row of any earlier bucket). The bucket width follows the right
side's average spacing, so a left row meets about one candidate, and the
dense bucket table has about as many rows as the right side has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window


def _seconds(col: str) -> F.Column:
    return F.unix_micros(F.col(col)).cast("double") / 1e6


def latest_at_or_before(left: DataFrame, right: DataFrame, left_time: str, right_time: str,
                        left_id: str, order: list[str] | None = None) -> DataFrame:
    """Left rows with the columns of their latest right row (right_time <= left_time).

    ``order`` breaks ties between right rows at the same time (highest wins).
    Left rows with no such right row keep nulls. ``left_id`` identifies a left
    row.
    """
    order = list(order or [])
    lo, hi, n = right.agg(F.min(_seconds(right_time)), F.max(_seconds(right_time)),
                          F.count(F.lit(1))).collect()[0]
    right_cols = [c for c in right.columns]
    if n == 0:
        return left.select("*", *[F.lit(None).alias(f"r_{c}") for c in right_cols])
    width = max((hi - lo) / max(n, 1), 1.0)

    def bucket(col: str) -> F.Column:
        return F.floor((_seconds(col) - F.lit(lo)) / F.lit(width)).cast("long")

    r = right.select(*[F.col(c).alias(f"r_{c}") for c in right_cols]) \
        .withColumn("_b", bucket(f"r_{right_time}"))
    rank_key = F.struct(F.col(f"r_{right_time}"), *[F.col(f"r_{c}") for c in order])
    last_per_bucket = r.groupBy("_b").agg(F.max_by(F.struct(*[f"r_{c}" for c in right_cols]),
                                                   rank_key).alias("_last"))
    nb = int((hi - lo) // width) + 2
    dense = left.sparkSession.range(0, nb + 1).withColumnRenamed("id", "_b")
    # The bucket table has about as many rows as the right side (one per
    # commit or version), so this running "last" stays small.
    w = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = (dense.join(last_per_bucket, "_b", "left")
             .withColumn("_carry", F.last("_last", ignorenulls=True).over(w))
             .where(F.col("_carry").isNotNull())
             .select("_b", *[F.col(f"_carry.r_{c}").alias(f"r_{c}") for c in right_cols]))
    candidates = r.unionByName(carry)
    lb = F.greatest(F.least(bucket(left_time), F.lit(nb)), F.lit(0))
    tagged = left.withColumn("_b", lb)
    joined = tagged.join(candidates, "_b", "left").where(
        F.col(f"r_{right_time}").isNull() | (F.col(f"r_{right_time}") <= F.col(left_time)))
    best = joined.groupBy(left_id).agg(F.max_by(F.struct(*[f"r_{c}" for c in right_cols]),
                                                rank_key).alias("_best"))
    return left.join(best, left_id, "left").select(
        *left.columns, *[F.col(f"_best.r_{c}").alias(f"r_{c}") for c in right_cols])


def _fill_forward(keys: list[str], values: list[str]):
    """Per sorted partition: carry each key's latest non-null values forward."""
    import pandas as pd

    def fill(batches):
        prev_key, prev_vals = None, None
        for pdf in batches:
            if pdf.empty:
                continue
            frame = pdf[keys]
            shifted = frame.shift(1)
            same = pd.Series(True, index=pdf.index)
            for k in keys:
                a, b = frame[k], shifted[k]
                same &= (a == b) | (a.isna() & b.isna())
            first = tuple(frame.iloc[0])
            cont = prev_key is not None and all(
                (x == y) or (pd.isna(x) and pd.isna(y)) for x, y in zip(first, prev_key))
            same.iloc[0] = cont
            groups = (~same).cumsum()
            present = pdf[values[0]].notna()
            out = pdf.copy()
            for v in values:
                out[v] = pdf[v].where(present).groupby(groups.values).ffill()
            if cont and prev_vals is not None:
                head = (groups == groups.iloc[0]) & out[values[0]].isna()
                for v, pv in zip(values, prev_vals):
                    out.loc[head, v] = pv
            last = out.iloc[-1]
            prev_key = tuple(frame.iloc[-1])
            prev_vals = tuple(last[v] for v in values) if pd.notna(last[values[0]]) else None
            yield out

    return fill


def as_of_by_key(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str,
                 values: list[str], right_order: list[str] | None = None,
                 partitions: int | None = None) -> DataFrame:
    """Left rows with ``values`` of the latest right row of the same key at or before left_time.

    Both sides are merged into one event stream range partitioned on (key,
    time), so a key holding a third of all rows is still spread over many
    tasks and no pair of rows is ever formed. Each partition carries values
    forward in order; a key continuing from an earlier partition receives
    that partition's last values through a fix-up table of at most one row
    per partition. ``values[0]`` must be non-null on every right row.
    """
    from pyspark import StorageLevel
    from termweave.session import checkpoint_dir

    checkpoint_dir(left.sparkSession)
    right_order = list(right_order or [])
    rtypes = {f.name: f.dataType for f in right.schema.fields}
    lcols = [c for c in left.columns]
    events_l = left.select(
        F.col(key).alias("_k"), F.col(left_time).alias("_t"), F.lit(1).alias("_side"),
        *[F.lit(None).cast("long").alias(f"_o{i}") for i, _ in enumerate(right_order)],
        F.struct(*[F.col(c) for c in lcols]).alias("_left"),
        *[F.lit(None).cast(rtypes[v]).alias(v) for v in values])
    events_r = right.select(
        F.col(key).alias("_k"), F.col(right_time).alias("_t"), F.lit(0).alias("_side"),
        *[F.col(c).cast("long").alias(f"_o{i}") for i, c in enumerate(right_order)],
        F.lit(None).cast(events_l.schema["_left"].dataType).alias("_left"),
        *[F.col(v) for v in values])
    events = events_l.unionByName(events_r).persist(StorageLevel.MEMORY_AND_DISK)
    order = [F.col("_k").asc_nulls_first(), F.col("_t").asc_nulls_first(), F.col("_side").asc()] + \
        [F.col(f"_o{i}").asc_nulls_first() for i, _ in enumerate(right_order)]
    n = partitions or int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = events.repartitionByRange(n, *order).sortWithinPartitions(*order) \
        .withColumn("_pid", F.spark_partition_id())
    schema = ranged.schema
    filled = ranged.mapInPandas(_fill_forward(["_k"], values), schema) \
        .withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    events.unpersist()
    vals = F.struct(*[F.col(v) for v in values])
    summary = (filled.groupBy("_pid")
               .agg(F.min_by("_k", "_mid").alias("first"), F.max_by("_k", "_mid").alias("last"),
                    F.max_by(vals, "_mid").alias("last_vals"))
               .collect())
    carry_in: dict[int, tuple] = {}
    carry_key, carry_vals = None, None
    for row in sorted(summary, key=lambda r: r["_pid"]):
        if carry_key is not None and row["first"] == carry_key and carry_vals is not None:
            carry_in[row["_pid"]] = (row["first"], carry_vals)
        last_vals = row["last_vals"]
        has_own = last_vals is not None and last_vals[0] is not None
        if row["first"] == row["last"] and row["last"] == carry_key and not has_own:
            pass
        else:
            carry_key, carry_vals = row["last"], (last_vals if has_own else None)
            if not has_own and row["first"] == row["last"] and row["_pid"] in carry_in:
                carry_vals = carry_in[row["_pid"]][1]
    out = filled.where(F.col("_side") == 1)
    for v_index, v in enumerate(values):
        fix = F.lit(None).cast(rtypes[v])
        for pid, (k, vals_row) in carry_in.items():
            fix = F.when((F.col("_pid") == pid) & F.col("_k").eqNullSafe(F.lit(k)),
                         F.lit(vals_row[v_index]).cast(rtypes[v])).otherwise(fix)
        out = out.withColumn(v, F.coalesce(F.col(v), fix))
    return out.select(*[F.col(f"_left.{c}").alias(c) for c in lcols], *values)
