"""Result logs read back: decoding, latest value per key, snapshots in time.

Both result logs are keyed by word and rewritten by later micro-batches, so
the served state is each key's latest valid record: highest offset, ties to
the higher partition. Copies of a record are harmless to a latest-value
reduction, so those reductions skip the copy-removal shuffle; every reduction
is one aggregation whose map-side step keeps one candidate per key per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from termweave.functions.plan import evaluate_once
from termweave.functions.records import decode_utf8, json_object, utf8_text
from termweave.sources.logs import distinct_records
from termweave.sources.stored import keep

INDEX_VALUE = T.StructType([T.StructField("documents", T.ArrayType(T.VariantType()))])
TOTAL_VALUE = T.StructType([T.StructField("total_frequency", T.VariantType())])


def _field(value: Column, path: str, kind: str, json_kind: str) -> Column:
    """A field of a variant as ``kind``, or null when its JSON type is another."""
    found = F.try_variant_get(value, path, "variant")
    return F.when(F.schema_of_variant(found) == json_kind, F.try_variant_get(value, path, kind))


def index_entries(value: Column) -> Column:
    """The documents array of an index value, or null when the record is invalid.

    Each entry: folder and name (null unless strings), count (null unless an
    integer). An entry that is not an object keeps its place, with null fields.
    """
    documents = json_object(utf8_text(value), INDEX_VALUE)["documents"]
    return F.transform(documents, lambda e: F.struct(
        _field(e, "$.folder", "string", "STRING").alias("folder"), _field(e, "$.name", "string", "STRING").alias("name"),
        _field(e, "$.count", "bigint", "BIGINT").alias("count")))


def total_value(value: Column) -> Column:
    """The integer total of a totals value, or null when the record is invalid."""
    return _field(json_object(utf8_text(value), TOTAL_VALUE)["total_frequency"], "$", "bigint", "BIGINT")


def _recency() -> Column:
    return F.struct(F.col("offset"), F.col("partition"))


def latest_per_key(log: DataFrame) -> DataFrame:
    """Each key's record with the highest offset (ties to the higher partition)."""
    latest = (log.groupBy("key")
              .agg(F.max_by(F.struct("offset", "value"), _recency()).alias("r")))
    return latest.select(decode_utf8("key").alias("key"), F.col("r.offset").alias("offset"),
                         decode_utf8(F.col("r.value")).alias("value"))


def newest_records(log: DataFrame) -> DataFrame:
    """Each key's newest record, for logs that hold valid records only.

    Keys and offsets alone tell which these are, so the values of older records are never
    parsed, however often a word was published.
    """
    newest = log.groupBy("key").agg(F.max(_recency()).alias("r")).select("key", "r.offset", "r.partition")
    # Stored, so that its size is known and a small one is sent to the records instead of shuffling them.
    return log.join(keep(newest, "newest"), ["key", "offset", "partition"], "left_semi")


def totals_snapshot(log: DataFrame, as_of=None, with_record: bool = False) -> DataFrame:
    """Each word's latest valid total; with ``as_of``, only records at or before it."""
    rows = evaluate_once(log.select("key", "offset", "partition", "timestamp",
                                    total_value(F.col("value")).alias("total")))
    rows = rows.where(F.col("total").isNotNull())
    if as_of is not None:
        rows = rows.where(F.col("timestamp") <= F.lit(as_of).cast("timestamp"))
    latest = rows.groupBy("key").agg(
        F.max_by(F.struct("total", "offset", "timestamp"), _recency()).alias("r"))
    cols = [decode_utf8("key").alias("word"), F.col("r.total").alias("total_frequency")]
    if with_record:
        cols += [F.col("r.offset").alias("offset"), F.col("r.timestamp").alias("timestamp")]
    return latest.select(*cols)


def latest_index_records(log: DataFrame) -> DataFrame:
    """Each word's latest valid index record: word, offset, partition, timestamp, documents."""
    rows = evaluate_once(log.select("key", "offset", "partition", "timestamp",
                                    index_entries(F.col("value")).alias("documents")))
    rows = rows.where(F.col("documents").isNotNull())
    latest = rows.groupBy("key").agg(
        F.max_by(F.struct("offset", "partition", "timestamp", "documents"), _recency()).alias("r"))
    return latest.select(decode_utf8("key").alias("word"), "r.offset", "r.partition",
                         "r.timestamp", "r.documents")


def index_snapshot(log: DataFrame) -> DataFrame:
    """One row per entry of each word's latest valid posting list."""
    latest = latest_index_records(log)
    return latest.select("word", F.posexplode("documents").alias("pos", "e")).select(
        "word", (F.col("pos") + 1).cast("long").alias("position"),
        F.col("e.folder").alias("folder"), F.col("e.name").alias("name"),
        F.col("e.count").alias("count"))


def decode_result_records(log: DataFrame) -> DataFrame:
    """Every valid index record as typed rows, one per posting, older versions included."""
    rows = distinct_records(log).select(
        "partition", "offset", decode_utf8("key").alias("word"),
        index_entries(F.col("value")).alias("documents"))
    return rows.select("partition", "offset", "word",
                       F.posexplode("documents").alias("pos", "e")).select(
        "partition", "offset", (F.col("pos") + 1).cast("long").alias("position"), "word",
        F.col("e.folder").alias("folder"), F.col("e.name").alias("name"),
        F.col("e.count").alias("count"))


def decode_total_records(log: DataFrame) -> DataFrame:
    """Every valid totals record as a typed row, older versions included."""
    rows = evaluate_once(distinct_records(log).select(
        "partition", "offset", decode_utf8("key").alias("word"),
        total_value(F.col("value")).alias("total_frequency")))
    return rows.where(F.col("total_frequency").isNotNull())


def read_result_log(*logs: DataFrame) -> DataFrame:
    """Distinct records of the given logs with key and value decoded, unparsed."""
    out = None
    for log in logs:
        part = distinct_records(log).select(
            "topic", "partition", "offset", "timestamp",
            decode_utf8("key").alias("key"), decode_utf8("value").alias("value"))
        out = part if out is None else out.unionByName(part)
    return out


def changed_totals_between(log: DataFrame, t1, t2) -> DataFrame:
    """Words whose snapshot total differs between times t1 and t2.

    Both snapshots come out of one aggregation: each record competes for the
    t1 snapshot only when it is old enough, and max_by skips null orderings.
    """
    rows = evaluate_once(log.select("key", "offset", "partition", "timestamp",
                                    total_value(F.col("value")).alias("total"))) \
        .where(F.col("total").isNotNull())
    at1 = F.when(F.col("timestamp") <= F.lit(t1).cast("timestamp"), _recency())
    at2 = F.when(F.col("timestamp") <= F.lit(t2).cast("timestamp"), _recency())
    snap = rows.groupBy("key").agg(F.max_by("total", at1).alias("before"),
                                   F.max_by("total", at2).alias("after"))
    differ = ~F.col("before").eqNullSafe(F.col("after"))
    return snap.where(differ).select(decode_utf8("key").alias("word"), "before", "after")


def snapshot_consistency(index_log: DataFrame, totals_log: DataFrame) -> DataFrame:
    """Words whose latest total disagrees with the sum of their latest posting list."""
    summed = F.aggregate(F.col("documents"), F.lit(0).cast("long"),
                         lambda acc, e: acc + F.coalesce(e["count"], F.lit(0).cast("long")))
    idx = (evaluate_once(index_log.select("key", "offset", "partition",
                                          index_entries(F.col("value")).alias("documents")))
           .where(F.col("documents").isNotNull())
           .select("key", "offset", "partition", summed.alias("index_total"),
                   F.lit(None).cast("long").alias("snapshot_total")))
    tot = (evaluate_once(totals_log.select("key", "offset", "partition",
                                           total_value(F.col("value")).alias("snapshot_total")))
           .where(F.col("snapshot_total").isNotNull())
           .select("key", "offset", "partition", F.lit(None).cast("long").alias("index_total"),
                   "snapshot_total"))
    both = idx.unionByName(tot)
    from_index = F.when(F.col("index_total").isNotNull(), _recency())
    from_totals = F.when(F.col("snapshot_total").isNotNull(), _recency())
    snap = both.groupBy("key").agg(F.max_by("snapshot_total", from_totals).alias("snapshot_total"),
                                   F.max_by("index_total", from_index).alias("index_total"))
    return snap.where(~F.col("snapshot_total").eqNullSafe(F.col("index_total"))).select(
        decode_utf8("key").alias("word"), "snapshot_total", "index_total")


def snapshot_timeline(log: DataFrame, amount: Column) -> DataFrame:
    """Size of the latest-value snapshot after each publish time.

    ``amount`` measures a valid record (null when invalid). Columns: time,
    words (keys with a valid record so far) and amount (sum over keys of their
    latest record's amount). Built from per-version changes; a key's versions
    number at most the micro-batches that published it, and the cumulative
    sums run over distinct publish times only.
    """
    from pyspark.sql import Window
    rows = (evaluate_once(log.select("key", "timestamp", "offset", "partition", amount.alias("_a")))
            .where(F.col("_a").isNotNull()).dropDuplicates(["key", "offset", "partition"]))
    per_key = Window.partitionBy("key").orderBy("offset", "partition")
    changes = rows.select(
        "timestamp",
        (F.col("_a") - F.coalesce(F.lag("_a").over(per_key), F.lit(0))).alias("delta"),
        F.when(F.lag("_a").over(per_key).isNull(), 1).otherwise(0).alias("new_key"))
    per_time = changes.groupBy("timestamp").agg(F.sum("delta").alias("delta"),
                                                F.sum("new_key").alias("new_keys"))
    running = Window.orderBy("timestamp").rowsBetween(Window.unboundedPreceding, 0)
    return per_time.select(F.col("timestamp").alias("time"),
                           F.sum("new_keys").over(running).cast("long").alias("words"),
                           F.sum("delta").over(running).cast("long").alias("amount"))
