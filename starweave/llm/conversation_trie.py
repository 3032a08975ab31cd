"""A trie of conversations: which of them start alike, up to which turn, and what sharing these turns saves."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starweave.functions.keys import sequence_number
from starweave.session import stored

BLOCK = 8
STRETCH = 4096
CODES = ["x", "y"]


def numbered_turns(turns: DataFrame, *, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """(``conv_id``, ``at``, ``role``, ``text``): each conversation's turns counted from 1.

    They go by turn number, null first; equal numbers by role and text. Null roles
    and texts become empty. Rows without a conversation id belong to none and are left
    out. All rows are sorted across the cluster, so one huge conversation is no
    bottleneck.
    """
    rows = turns.select(F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"), *[F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((role, "role"), (text, "text"))])
    placed = sequence_number(rows.where("conv_id is not null"), ["conv_id", "turn", "role", "text"], "n")
    first = placed.groupBy("conv_id").agg(F.min("n").alias("first"))
    return placed.join(first, "conv_id").select("conv_id", (F.col("n") - F.col("first") + 1).cast("int").alias("at"), "role", "text")


def _running(rows: DataFrame, values: list[str], place: Column, order: Column) -> DataFrame:
    """``rows`` with the running sum of each value within its conversation, its own row included.

    Sums of stretches of ``STRETCH`` places come first and give each stretch its start,
    so a long conversation is shared by many tasks.
    """
    rows = rows.withColumn("__stretch", F.floor(place / STRETCH))
    before = Window.partitionBy("conv_id").orderBy("__stretch").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("conv_id", "__stretch").orderBy(order)
    starts = rows.groupBy("conv_id", "__stretch").agg(*[F.sum(v).alias(v) for v in values]).select(
        "conv_id", "__stretch", *[F.coalesce(F.sum(v).over(before), F.lit(0)).alias(f"__{v}") for v in values])
    sums = rows.withColumns({v: F.sum(v).over(inside) for v in values})
    return sums.join(starts, ["conv_id", "__stretch"]).withColumns({v: (F.col(v) + F.col(f"__{v}")).cast("decimal(38,0)") for v in values}).drop(
        "__stretch", *[f"__{v}" for v in values])


def _blocks(turns: DataFrame) -> DataFrame:
    """Blocks of ``BLOCK`` turns, each with its turns' codes and the code of all turns up to its end.

    A turn's code is made of 128 bits of a SHA-256 of its place, role and text, and a
    run of turns has the sum of its turns' codes.
    """
    digest = F.sha2(F.concat_ws(":", "at", F.char_length("role"), "role", "text"), 256)
    codes = [F.conv(F.substring(digest, i, 16), 16, 10).cast("decimal(38,0)").alias(c) for i, c in zip((1, 17), CODES)]
    coded = turns.select("conv_id", "at", F.char_length("text").cast("long").alias("chars"), *codes)
    blocks = coded.groupBy("conv_id", F.floor((F.col("at") - 1) / BLOCK).cast("int").alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("at", "chars", *CODES))).alias("turns"), *[F.sum(c).cast("decimal(38,0)").alias(c) for c in CODES])
    return _running(blocks, CODES, F.col("block"), F.col("block"))


def _code(turns: str | Column, code: str) -> Column:
    return F.aggregate(turns, F.lit(0).cast("decimal(38,0)"), lambda total, turn: (total + turn[code]).cast("decimal(38,0)"))


def _nodes(blocks: DataFrame) -> DataFrame:
    """One row for each node below the root: its code, depth, the code of its parent, its members' number and the smallest of them.

    Blocks are grouped by their digest first, so that conversations which agree go on
    as one row with a count. Only where a group's blocks differ are its single turns
    compared; elsewhere all turns of the block have the same members.
    """
    start = [(F.col(c) - _code("turns", c)).cast("decimal(38,0)").alias(f"from_{c}") for c in CODES]
    groups = stored(blocks.select("conv_id", "block", *CODES, *start, "turns").groupBy("block", *CODES, "from_x", "from_y").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.any_value("turns").alias("turns")), "turn-blocks")
    siblings = groups.groupBy("block", "from_x", "from_y").agg((F.count("*") > 1).alias("diverge"))

    def upto(c: str) -> Column:
        return (F.col(f"from_{c}") + _code(F.slice("turns", 1, F.col("i") + 1), c)).cast("decimal(38,0)")

    each = groups.join(siblings, ["block", "from_x", "from_y"]).select("*", F.posexplode("turns").alias("i", "t")).select(
        "diverge", "conv_id", "n_convs", F.col("t.at").alias("depth"), F.col("t.chars").alias("chars"), *[upto(c).alias(c) for c in CODES],
        *[(upto(c) - F.col(f"t.{c}")).cast("decimal(38,0)").alias(f"up_{c}") for c in CODES])
    same = ["depth", *CODES, "up_x", "up_y", "chars"]
    apart = each.where("diverge").groupBy(*same).agg(F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"))
    return apart.unionByName(each.where("not diverge").drop("diverge"))


def _subtree_sums(chains: DataFrame, values: list[str]) -> DataFrame:
    """Each chain's values added up over all chains below it; ``up`` names the chain it hangs from.

    After k rounds a chain has the sum over the 2**k levels from itself down, and knows
    the chain 2**k levels up, so the rounds grow with the logarithm of the height.
    """
    while chains.where("up is not null").limit(1).count():
        below = chains.where("up is not null").groupBy(F.col("up").alias("conv_id")).agg(*[F.sum(v).alias(f"__{v}") for v in values])
        further = chains.where("up is not null").select(F.col("conv_id").alias("up"), F.col("up").alias("__up"))
        chains = stored(chains.join(below, "conv_id", "left").join(further, "up", "left").select(
            "conv_id", F.col("__up").alias("up"), *[(F.col(v) + F.coalesce(f"__{v}", F.lit(0))).alias(v) for v in values]), "chain-sums")
    return chains


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie of numbered turns (``conv_id``, ``at``, ``role``, ``text``) as its nodes and its ends.

    A node stands for each different run of first turns, the root for no turns at all;
    its members are the conversations that start so. Nodes: ``conv_id`` (the smallest
    member) and ``depth``, which name the node, ``parent_conv_id`` (null for the root),
    ``n_convs`` members, ``n_children``, ``n_leaves`` of its subtree, and ``saved_tokens``:
    over its subtree, the code points of each node's last text for every member but
    one. Ends: each conversation (``member``) with the node that has all of its turns.

    ``conversations`` lists the ids of all conversations, so that those without turns
    count too. Without any conversation there are no nodes.
    """
    blocks = stored(_blocks(turns), "conversation-blocks")
    every = (turns if conversations is None else conversations.select("conv_id").union(turns.select("conv_id"))).select("conv_id").distinct()
    total = every.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    zero = F.lit(0).cast("decimal(38,0)")
    root = total.select("conv_id", F.lit(0).alias("depth"), F.lit(0).cast("long").alias("chars"), "n_convs",
                        *[zero.alias(c) for c in CODES], *[F.lit(None).cast("decimal(38,0)").alias(f"up_{c}") for c in CODES])
    nodes = stored(_nodes(blocks).unionByName(root), "trie-nodes")

    # The nodes with one smallest member form a chain, which hangs from a node of a smaller one.
    tops = nodes.groupBy("conv_id").agg(F.min_by(F.struct("depth", "up_x", "up_y"), "depth").alias("top"), F.max("depth").alias("end"))
    parents = nodes.select(F.col("conv_id").alias("up"), (F.col("depth") + 1).alias("d"), F.col("x").alias("px"), F.col("y").alias("py"))
    hangs = (F.col("top.depth") == F.col("d")) & (F.col("top.up_x") == F.col("px")) & (F.col("top.up_y") == F.col("py"))
    tops = stored(tops.join(parents, hangs, "left").select("conv_id", F.col("top.depth").alias("top"), "end", "up"), "trie-chains")

    own = nodes.groupBy("conv_id").agg(F.sum((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
    held = tops.where("up is not null").select(F.col("up").alias("conv_id"), (F.col("top") - 1).alias("end")).distinct().withColumn("held", F.lit(1))
    chains = tops.join(own, "conv_id").join(held, ["conv_id", "end"], "left").select("conv_id", "up", F.when(F.col("held").isNull(), 1).otherwise(0).cast("long").alias("leaves"), "saved")
    sums = _subtree_sums(chains, ["leaves", "saved"])
    hanging = tops.where("up is not null").select("conv_id", "up", (F.col("top") - 1).alias("depth")).join(sums.drop("up"), "conv_id").groupBy(
        F.col("up").alias("conv_id"), "depth").agg(F.count("*").alias("n"), F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))

    # Up each chain, from its end: what hangs from a node belongs to all nodes above it.
    at_node = nodes.select("conv_id", "depth", "n_convs", "chars").join(hanging, ["conv_id", "depth"], "left").join(tops, "conv_id")
    more = F.col("depth") < F.col("end")
    values = at_node.select(
        "conv_id", "depth", "n_convs", F.when(F.col("depth") > F.col("top"), F.col("conv_id")).otherwise(F.col("up")).alias("parent_conv_id"),
        (F.coalesce("n", F.lit(0)) + F.when(more, 1).otherwise(0)).alias("n_children"),
        (F.coalesce("leaves", F.lit(0)) + F.when(more | F.col("n").isNotNull(), 0).otherwise(1)).alias("n_leaves"),
        (F.coalesce("saved", F.lit(0)) + (F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"))
    trie = _running(values, ["n_leaves", "saved_tokens"], -F.col("depth"), F.desc("depth"))
    trie = trie.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("n_leaves").cast("long"), F.col("saved_tokens").cast("long"))

    last = blocks.groupBy("conv_id").agg(F.max_by(F.struct(F.element_at("turns", -1)["at"].alias("depth"), *CODES), "block").alias("last")).select(F.col("conv_id").alias("member"), "last.*")
    silent = every.join(last.select(F.col("member").alias("conv_id")), "conv_id", "left_anti").select(F.col("conv_id").alias("member"), F.lit(0).alias("depth"), *[zero.alias(c) for c in CODES])
    ends = last.union(silent).join(nodes.select("conv_id", "depth", *CODES), ["depth", *CODES]).select("member", "conv_id", "depth")
    return trie, ends


def members_digest(ends: DataFrame) -> DataFrame:
    """(``conv_id``, ``depth``, ``ends_sha256``): SHA-256 of the ascending members that end at each node, joined by commas.

    Members are sorted across the cluster and joined to texts of a few thousand. A
    node's texts then pass through one digest in order, which no task keeps whole.
    """
    node = ["conv_id", "depth"]

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*[c.to_pylist() for c in batch.columns])
            parts = [(*k, (m := [r[2] for r in part])[0], ",".join(map(str, m))) for k, part in groupby(rows, key=lambda r: r[:2])]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*parts), [*batch.schema.types, pa.string()])], ["conv_id", "depth", "first", "members"])

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((batch.schema.types, r) for batch in batches for r in zip(*[c.to_pylist() for c in batch.columns]))
        for key, part in groupby(rows, key=lambda r: r[1][:2]):
            sha, mark = hashlib.sha256(), ""
            for types, (*_, members) in part:
                sha.update((mark + members).encode())
                mark = ","
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip((*key, sha.hexdigest()), [*types[:2], pa.string()])], [*node, "ends_sha256"])

    kind = ends.schema["conv_id"].dataType.simpleString()
    order = [*node, "member"]
    texts = ends.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(joined, f"conv_id {kind}, depth int, first {kind}, members string")
    return texts.repartition(*node).sortWithinPartitions(*node, "first").mapInArrow(digested, f"conv_id {kind}, depth int, ends_sha256 string")


def summary(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie, each with a digest of the conversations that end there."""
    trie, ends = prefix_trie(turns, conversations)
    return trie.join(members_digest(ends), ["conv_id", "depth"], "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
