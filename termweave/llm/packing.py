"""Best-fit packing of texts into training sequences, under conflicts.

A sequence (bin) holds at most one text of each source and one of each cluster
of duplicates, so that a model never attends from a text to its own copy or to a
neighbour from the same place. Open bins are ordered by the room they have left
and carry a bitmap of their sources and clusters; for each text, the search
walks from the tightest bin that has room to the next until one is compatible.
Documents are dealt into blocks by hash, and every block is packed by itself.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termweave.llm.tables import lower_ascii, materialize, read_table, whole_text

CAPACITY = 8192
# Documents in a block, in expectation; each block leaves a few bins partly filled.
BLOCK_DOCUMENTS = 5000
PACKED = "doc_id long, piece int, start long, n_chars long, bin_id long, bin_start long, source string, cluster long, text_id long"


def best_fit(sizes: list[int], marks: list[int], capacity: int) -> list[tuple[int, int]]:
    """Place items, largest first, and return (bin, offset in it) for each.

    ``marks`` has a bitmap for each item; items with a common bit never share a
    bin. Sizes are between 1 and ``capacity``. Equal sizes are placed in the
    order given.
    """
    placed: list[tuple[int, int]] = [(0, 0)] * len(sizes)
    room: list[tuple[int, int]] = []  # (room left, bin), ascending
    held: list[int] = []
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size, own = sizes[item], marks[item]
        at = bisect_left(room, (size, -1))
        while at < len(room) and held[room[at][1]] & own:
            at += 1
        if at < len(room):
            left, number = room.pop(at)
            held[number] |= own
        else:
            left, number = capacity, len(held)
            held.append(own)
        placed[item] = (number, capacity - left)
        if left > size:
            insort(room, (left - size, number))
    return placed


def pack_layout(docs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Pack ``docs`` (doc_id, text, source) into bins of ``capacity`` code points.

    Returns one row for each piece of a text: doc_id, piece (from 0), start and
    n_chars of the piece in the text, bin_id, bin_start (where it begins in the
    bin), source, cluster (texts equal but for the case of A-Z share it) and
    text_id (a hash of the text). A
    text longer than a bin fills whole bins alone, and its rest is packed like
    any other. An empty or null text has one piece of no length and no bin. A
    row without a source conflicts with no source.
    """
    text = whole_text()
    items = materialize(docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"),
                                    F.length(text).cast("long").alias("size"), F.xxhash64(lower_ascii(text)).alias("cluster"),
                                    F.xxhash64(text).alias("text_id")))
    blocks = max(1, items.count() // BLOCK_DOCUMENTS)
    block = F.pmod(F.xxhash64("doc_id", "cluster"), F.lit(blocks))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "cluster", "source", "text_id"], ignore_index=True)
        number = int(rows["block"].iloc[0]) << 32
        repeated = {c for c, n in Counter(rows["cluster"].tolist()).items() if n > 1}
        bits: dict = {}
        out, rest = [], []
        for doc_id, source, size, cluster, text_id in zip(*(rows[c].tolist() for c in ("doc_id", "source", "size", "cluster", "text_id"))):
            doc_id = None if doc_id != doc_id else doc_id
            marks = 0 if source is None else 1 << bits.setdefault(("source", source), len(bits))
            if cluster in repeated:
                marks |= 1 << bits.setdefault(("cluster", cluster), len(bits))
            for piece in range(size // capacity):
                out.append((doc_id, piece, piece * capacity, capacity, number, 0, source, cluster, text_id))
                number += 1
            if size % capacity:
                rest.append((marks, (doc_id, size // capacity, size - size % capacity, size % capacity), (source, cluster, text_id)))
            elif not size:
                out.append((doc_id, 0, 0, 0, None, None, source, cluster, text_id))
        places = best_fit([r[1][3] for r in rest], [r[0] for r in rest], capacity)
        out += [(*piece, number + bin_, start, *about) for (_, piece, about), (bin_, start) in zip(rest, places)]
        names = [field.split()[0] for field in PACKED.split(", ")]
        kinds = {n: "Int64" for n in ("doc_id", "start", "n_chars", "bin_id", "bin_start", "cluster", "text_id")}
        return pd.DataFrame(out, columns=names, dtype=object).astype(kinds | {"piece": "int32"})

    return items.withColumn("block", block).groupBy("block").applyInPandas(pack, PACKED)


def pack_documents(docs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """The layout of ``docs`` in bins of ``capacity`` code points, with the ``text`` of every piece."""
    keys = ["doc_id", "source", "text_id"]
    texts = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.xxhash64(whole_text()).alias("text_id"),
                        whole_text().alias("text")).dropDuplicates(keys)  # equal rows have a layout each, but one text
    named = texts.select(*[F.col(k).alias(f"of_{k}") for k in keys], F.col("text").alias("whole"))
    layout = pack_layout(docs, capacity)
    same = [layout[k].eqNullSafe(named[f"of_{k}"]) for k in keys]
    return layout.join(named, same).select(*[c for c in layout.columns if c != "text_id"], F.substring(
        "whole", (F.col("start") + 1).cast("int"), F.col("n_chars").cast("int")).alias("text"))


def pack_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences."""
    return pack_layout(read_table(spark, data_dir, "documents")).drop("text_id")
