"""The tree of conversation beginnings, measured along its Euler tour.

Conversations that begin with the same turns share the path of these turns. The
tree is never walked: every node becomes an arc that enters its subtree and one that
leaves it, each arc names the one after it, and ranking this list gives every arc its
position and the sums of all weights before it. What a subtree holds is the difference
between its two arcs. No step gathers a conversation, the children of a node or the
tour in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termweave.llm.tables import materialize, read_table, sized_for_join, whole_text
from termweave.operators.ranking import number_rows

SHARED_FROM = 20  # conversations whose id has the same multiple below it share a beginning
BLOCK_TURNS = 1024  # turns of a conversation that are summed up together
BLOCK_IDS = 4096  # range of conversation ids written as one text
BLOCK_ARCS = 500_000  # arcs ranked in the memory of one task
RUNS = ("x long, y long, head_x long, head_y long, arcs long, leaves long, saved long, is_head boolean, "
        "next_x long, next_y long, all_arcs long, all_leaves long, all_saved long")


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, turn_no from 0, a, b, words): a and b are a 128-bit hash of role and text.

    Turns are ordered by ``turn``, nulls first; equal ones by their hash.
    """
    role, text = whole_text("role"), whole_text()
    turns = conversations.select("conv_id", "turn", F.xxhash64(F.lit(1), role, text).alias("a"), F.xxhash64(F.lit(2), text, role).alias("b"),
                                 F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    order = [F.col("turn").asc_nulls_first(), F.col("a").asc(), F.col("b").asc()]
    return number_rows(turns, order, "turn_no", group=["conv_id"]).withColumn("turn_no", F.col("turn_no") - 1).drop("turn")


def with_shared_beginnings(turns: DataFrame) -> DataFrame:
    """Replace the first 0 to 3 turns of every conversation by those of the one at the multiple of 20 below its id.

    The CRC-32 of the id tells how many. Returns (conv_id, depth, a, b, words, ends); depth 0 stands for
    the beginning before any turn, and ``ends`` marks the last row of a conversation.
    """
    sizes = materialize(turns.groupBy("conv_id").agg(F.count("*").alias("own")))
    first = F.crc32(F.col("conv_id").cast("string").cast("binary")) % 4
    sources = sizes.select(F.col("conv_id").alias("source"), F.col("own").alias("given"))
    plans = (sizes.select("conv_id", "own", first.alias("replaced"), (F.col("conv_id") - F.col("conv_id") % SHARED_FROM).alias("source"))
             .join(sources, "source", "left")
             .withColumn("given", F.least("replaced", F.coalesce("given", F.lit(0))))
             .withColumn("length", F.col("given") + F.greatest(F.col("own") - F.col("replaced"), F.lit(0))))
    plans = sized_for_join(materialize(plans))
    own = turns.join(plans, "conv_id").where("turn_no >= replaced").select(
        "conv_id", (F.col("turn_no") - F.col("replaced") + F.col("given") + 1).alias("depth"), "a", "b", "words", "length")
    given = (turns.where("turn_no < 3").withColumnRenamed("conv_id", "source").join(plans, "source").where("turn_no < given")
             .select("conv_id", (F.col("turn_no") + 1).alias("depth"), "a", "b", "words", "length"))
    zero = F.lit(0).cast("long")
    start = plans.select("conv_id", zero.alias("depth"), zero.alias("a"), zero.alias("b"), zero.alias("words"), "length")
    return own.union(given).union(start).withColumn("ends", F.col("depth") == F.col("length")).drop("length")


def beginnings(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, depth, a, b and others) with ``a`` and ``b`` standing for all turns up to this one.

    ``above_a`` and ``above_b`` stand for the turns before it. Each turn is hashed with its place, and
    the hashes are combined by exclusive or: in blocks of turns first, then over the blocks before.
    """
    block = F.floor(F.col("depth") / BLOCK_TURNS)
    placed = turns.withColumn("block", block).withColumn("own_a", F.when(F.col("depth") == 0, 0).otherwise(F.xxhash64("depth", "a", "b"))) \
        .withColumn("own_b", F.when(F.col("depth") == 0, 0).otherwise(F.xxhash64("b", "depth", "a")))
    inside = Window.partitionBy("conv_id", "block").orderBy("depth")
    placed = materialize(placed.withColumn("a", F.bit_xor("own_a").over(inside)).withColumn("b", F.bit_xor("own_b").over(inside)))
    blocks = placed.groupBy("conv_id", "block").agg(F.bit_xor("own_a").alias("a"), F.bit_xor("own_b").alias("b"))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select("conv_id", "block", F.bit_xor("a").over(earlier).alias("carried_a"), F.bit_xor("b").over(earlier).alias("carried_b"))
    carried = sized_for_join(materialize(carried.where("block > 0")))
    whole = [F.col(c).bitwiseXOR(F.coalesce(f"carried_{c}", F.lit(0))).alias(c) for c in "ab"]
    kept = [c for c in turns.columns if c not in "ab"]
    return placed.join(carried, ["conv_id", "block"], "left").select(*kept, *whole, "own_a", "own_b").select(
        *kept, "a", "b", *[F.col(c).bitwiseXOR(F.col(f"own_{c}")).alias(f"above_{c}") for c in "ab"])


def hashed_ids(ends: DataFrame) -> DataFrame:
    """(depth, a, b, ends_sha256): the hash of all conv_ids of a node, in order and joined by commas.

    Ids are written in blocks; a task then reads the blocks of a node one after the other.
    """
    node = ["depth", "a", "b"]
    blocks = (ends.groupBy(*node, F.floor(F.col("conv_id") / BLOCK_IDS).alias("block"))
              .agg(F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest = None, None
        for batch in batches:
            done = []
            for *key, ids in zip(*[batch[c].to_pylist() for c in (*node, "ids")]):
                if key == last:
                    digest.update(b"," + ids.encode())
                    continue
                if last:
                    done.append([*last, digest.hexdigest()])
                last, digest = key, hashlib.sha256(ids.encode())
            yield rows(done)
        if last:
            yield rows([[*last, digest.hexdigest()]])

    def rows(done: list[list]) -> pa.RecordBatch:
        columns = list(zip(*done)) or [()] * 4
        return pa.RecordBatch.from_arrays([*[pa.array(c, pa.int64()) for c in columns[:3]], pa.array(columns[3], pa.string())],
                                          [*node, "ends_sha256"])

    return (blocks.repartition(*node).sortWithinPartitions(*node, "block").select(*node, "ids")
            .mapInArrow(run, "depth long, a long, b long, ends_sha256 string"))


def linked_runs(arcs: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Rank a part of a linked list by itself: columns of RUNS, one row for each arc.

    Every arc learns the head of its run and the sums before it in the run; a head
    also learns the sums of the whole run and which arc comes after it.
    """
    x, y, n = arcs["x"], arcs["y"], len(arcs["x"])
    weights = np.stack([arcs["arcs"], arcs["leaves"], arcs["saved"]], axis=1)
    order = np.lexsort((y, x))
    sorted_x, sorted_y = np.append(x[order], 0), np.append(y[order], 0)
    at = np.searchsorted(sorted_x[:n], arcs["next_x"])
    here = lambda: (at < n) & (sorted_x[at] == arcs["next_x"])
    while (other := here() & (sorted_y[at] != arcs["next_y"])).any():
        at[other] += 1
    inside = here()
    head, numbers = np.arange(n), np.arange(n)
    head[order[at[inside]]] = numbers[inside]
    before = np.where((head != numbers)[:, None], weights[head], 0)
    while (head[head] != head).any():
        before, head = before + before[head], head[head]
    is_head = head == numbers
    after = np.zeros((n, 5), np.int64)
    after[head[~inside]] = np.column_stack([arcs["next_x"], arcs["next_y"], before + weights])[~inside]
    return dict(zip([c.split()[0] for c in RUNS.split(", ")], (x, y, x[head], y[head], *before.T, is_head, *after.T)))


def rank_list(arcs: DataFrame, near: list[str]) -> DataFrame:
    """(x, y, arcs, leaves, saved): for each arc of one linked list the sums of these columns over all arcs before it.

    ``arcs`` holds x and y (an arc's name), next_x and next_y (the arc after it; of the last one any name
    that no arc has), the three columns to sum and ``near``, by which arcs that follow each other lie close.
    Arcs in one task are joined to runs there, and only the heads of runs go on to the next round. From the
    second round on, every arc either stays at its own name or moves to that of the arc after it, so a
    quarter of the heads goes in each round, however the list is laid out. One task ranks the last BLOCK_ARCS.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = [batch for batch in batches if len(batch)]
        if filled:
            table = pa.Table.from_batches(filled)
            found = linked_runs({c: table[c].to_numpy() for c in table.column_names})
            yield from pa.table(found).to_batches(max_chunksize=100_000)

    columns = ["x", "y", "next_x", "next_y", "arcs", "leaves", "saved"]
    levels: list[DataFrame] = []
    count = arcs.count()
    placed = arcs.repartitionByRange(count // BLOCK_ARCS + 1, *near)
    while count:
        levels.append(materialize(placed.select(*columns).mapInArrow(run, RUNS)))
        heads = levels[-1].where("is_head").select("x", "y", "next_x", "next_y", F.col("all_arcs").alias("arcs"),
                                                   F.col("all_leaves").alias("leaves"), F.col("all_saved").alias("saved"))
        count = heads.count()
        if count == 1:
            break
        stays = F.xxhash64("x", "y", F.lit(len(levels))) % 2 == 0
        placed = heads.repartition(1) if count <= BLOCK_ARCS else heads.repartition(
            count // BLOCK_ARCS + 1, F.when(stays, F.col("x")).otherwise(F.col("next_x")))
    if not levels:
        return arcs.select("x", "y", "arcs", "leaves", "saved")
    sums = levels.pop().select("x", "y", "arcs", "leaves", "saved")
    for level in reversed(levels):
        heads = sums.toDF("head_x", "head_y", "arcs_0", "leaves_0", "saved_0")
        sums = level.join(heads, ["head_x", "head_y"]).select("x", "y", *[(F.col(c) + F.col(f"{c}_0")).alias(c) for c in ("arcs", "leaves", "saved")])
    return sums


def arc(depth: Column, above_a: Column, above_b: Column, child_no: Column, leaves: bool) -> tuple[Column, Column]:
    """The name of the arc that enters or leaves the given child of a node."""
    y = F.xxhash64(child_no, above_b, depth, above_a).bitwiseAND(F.lit(-2))
    return F.xxhash64(depth, above_a, above_b, child_no), y + F.lit(int(leaves))


def tour(nodes: DataFrame) -> DataFrame:
    """Both arcs of every node, each with the arc after it and its weights."""
    own, above = [F.col(c) for c in ("depth", "above_a", "above_b", "child_no")], [F.col(f"parent_{c}") for c in ("depth", "above_a", "above_b", "child_no")]
    enter, leave = arc(*own, leaves=False), arc(*own, leaves=True)
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    child = arc(F.col("depth") + 1, F.col("a"), F.col("b"), one, leaves=False)
    sibling = arc(*own[:3], F.col("child_no") + 1, leaves=False)
    up = arc(*above, leaves=True)
    is_leaf = F.col("n_children") == 0
    last = F.col("child_no") == F.col("parent_n_children")
    end = F.col("depth") == 0
    names = ("x", "y", "next_x", "next_y", "arcs", "leaves", "saved")
    rows = [(*enter, *[F.when(is_leaf, out).otherwise(down) for out, down in zip(leave, child)], one, is_leaf.cast("long"), F.col("saved")),
            (*leave, *[F.when(end, none).when(last, parent).otherwise(beside) for parent, beside in zip(up, sibling)], one, none, none)]
    arcs = F.array(*[F.struct(*[value.alias(name) for name, value in zip(names, row)]) for row in rows])
    return nodes.select("conv_id", "depth", F.explode(arcs).alias("arc")).select("conv_id", "depth", "arc.*")


def beginning_tree(turns: DataFrame) -> DataFrame:
    """The tree of all beginnings of ``turns`` (conv_id, depth, a, b, words, ends), one row for each node.

    Returns conv_id (the smallest that begins so), depth, parent_conv_id, n_convs, n_children, n_leaves,
    saved_tokens (words that need no second look if each beginning is read once), ends_sha256 (of the
    conversations that end here) and tour_position. Without turns there is no node.
    """
    turns = materialize(beginnings(turns))
    same = ["depth", "a", "b", "above_a", "above_b"]
    nodes = turns.groupBy(*same).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
                                     ((F.count("*") - 1) * F.min("words")).alias("saved"))
    nodes = materialize(number_rows(nodes, [F.col("conv_id").asc()], "child_no", group=["depth", "above_a", "above_b"]))
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("above_a").alias("a"), F.col("above_b").alias("b")).agg(
        F.count("*").alias("n_children"))
    nodes = materialize(nodes.join(children, ["depth", "a", "b"], "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))))
    parents = nodes.where("n_children > 0").select(
        (F.col("depth") + 1).alias("depth"), F.col("a").alias("above_a"), F.col("b").alias("above_b"), F.col("conv_id").alias("parent_conv_id"),
        *[F.col(c).alias(f"parent_{c}") for c in ("depth", "above_a", "above_b", "child_no", "n_children")])
    nodes = materialize(nodes.join(parents, ["depth", "above_a", "above_b"], "left"))
    sums = rank_list(tour(nodes), ["conv_id", "depth"])
    # An odd name leaves a subtree: what lies before it less what lies before the way in.
    leaves = F.col("y").bitwiseAND(F.lit(1)) == 1
    within = [F.sum(F.when(leaves, F.col(c)).otherwise(-F.col(c))).alias(f"all_{c}") for c in ("leaves", "saved")]
    subtrees = sums.groupBy("x", F.col("y").bitwiseAND(F.lit(-2)).alias("y")).agg(F.min("arcs").alias("tour_position"), *within)
    x, y = arc(F.col("depth"), F.col("above_a"), F.col("above_b"), F.col("child_no"), leaves=False)
    return (nodes.withColumn("x", x).withColumn("y", y).join(subtrees, ["x", "y"])
            .join(hashed_ids(turns.where("ends")), ["depth", "a", "b"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("all_leaves").alias("n_leaves"),
                    F.col("all_saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"), "tour_position"))


def conversation_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tree of all conversations, each begun with turns of the one that it shares a beginning with."""
    return beginning_tree(with_shared_beginnings(numbered_turns(read_table(spark, data_dir, "conversations"))))
