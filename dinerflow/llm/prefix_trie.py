"""The tree of common beginnings of conversations.

A conversation becomes rows of WIDTH turn columns; each row but the first is keyed by the
node that the turns before it lead to.  One ROLLUP over the columns then aggregates the
prefixes of all lengths together.

A node is named by its smallest member.  That conversation also names all further nodes on
its own way down, so every conversation owns one chain of nodes, or none.  What a subtree
holds is the rest of its top node's chain, and all chains that start below it; a second
ROLLUP sums these.  So no step waits for the level above or below it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinerflow.operators.running import total_before
from dinerflow.plans.tables import durable

WIDTH = 4  # turn columns of a row
SPAN = 4096  # turns of a conversation that one task orders at a time, about
HOT = 1000  # a node with over one in HOT of all branches below it is looked up by broadcast; there are fewer than HOT
TURNS = [f"t{i}" for i in range(WIDTH)]
NODE = ["x", "y", "depth"]  # identify a node: two hashes of its turns, and their number


@dataclass(frozen=True)
class PrefixTrie:
    """`nodes`: x, y, depth, id (smallest member), parent (its id), n_members, n_children,
    n_leaves, saved.  `ends`: x, y and depth of the node where each conversation (id) ends."""

    nodes: DataFrame
    ends: DataFrame


def _hashes(place: Column, turn: Column) -> tuple[Column, Column]:
    """What a turn at a place (from 0) adds to the two hashes of a prefix, by exclusive or."""
    return F.xxhash64(place, turn), F.xxhash64(turn, place)


def _xor(a: Column, b: Column) -> Column:
    return a.bitwiseXOR(b)


def _rows_of_turns(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """(id, block, x, y, own_x, own_y, size, t0, t1, ...): WIDTH turns in each row, with the
    hashes of all turns before and of those in it.  Conversations without turns have a row."""
    order = [F.asc_nulls_first("turn"), "role", "said.text"]
    piece = F.coalesce(F.floor(F.col("turn") / SPAN), F.lit(-2**62))
    placed = total_before(turns, {"place": F.lit(1)}, ["id"], piece, order)
    x, y = _hashes(F.col("place"), F.col("said"))
    slot = F.struct((F.col("place") % WIDTH).alias("slot"), "said")
    rows = placed.withColumns({"x": x, "y": y}).groupBy("id", F.floor(F.col("place") / WIDTH).alias("block")).agg(
        F.sort_array(F.collect_list(slot)).alias("said"), F.bit_xor("x").alias("own_x"), F.bit_xor("y").alias("own_y"))
    keyed = total_before(rows, {"x": F.col("own_x"), "y": F.col("own_y")}, ["id"], F.floor(F.col("block") / SPAN), ["block"],
                         F.bit_xor, _xor)
    silent = ids.join(turns, "id", "left_anti").select("id", F.lit(0).cast("long").alias("block"))
    return keyed.select("id", "block", "x", "y", "own_x", "own_y", F.size("said").cast("long").alias("size"), *[
        F.get("said", F.lit(i))["said"].alias(t) for i, t in enumerate(TURNS)]).unionByName(
        silent.withColumns({c: F.lit(0).cast("long") for c in ("x", "y", "own_x", "own_y", "size")}), allowMissingColumns=True)


def _all_prefixes(rows: DataFrame, totals: str) -> DataFrame:
    """Aggregates `totals` (SQL) of every prefix of `rows`, with its node, the node above it
    (above_x, above_y) and its last turn."""
    found = rows.sparkSession.sql(
        f"SELECT block, x, y, {', '.join(TURNS)}, {WIDTH} - bit_count(grouping_id()) AS level, {totals} "
        f"FROM {{rows}} GROUP BY block, x, y, ROLLUP({', '.join(TURNS)})", rows=rows)
    hashes = {}
    for name, side in (("x", 0), ("y", 1)):
        added = [_hashes(F.col("block") * WIDTH + i, F.col(t))[side] for i, t in enumerate(TURNS)]
        until = lambda n: reduce(_xor, [F.when(F.lit(i) < n, h).otherwise(F.lit(0)) for i, h in enumerate(added)], F.col(name))
        hashes |= {name: until(F.col("level")), f"above_{name}": until(F.col("level") - 1)}
    last = F.get(F.array(*TURNS), F.col("level") - 1)
    # A row that ends before a level repeats there what the level of its end holds.
    return found.where((F.col("level") == 0) & (F.col("block") == 0) | (F.col("level") > 0) & last.isNotNull()).withColumns(
        hashes | {"depth": F.col("block") * WIDTH + F.col("level"), "last": last}).drop("block", "level", *TURNS)


def _parents(tops: DataFrame, nodes: DataFrame) -> DataFrame:
    """(id, depth, parent): the node above the top of each chain, by its smallest member."""
    above = tops.select("id", F.col("above_x").alias("x"), F.col("above_y").alias("y"), (F.col("depth") - 1).alias("depth"))
    wanted = above.groupBy(*NODE).count().join(nodes.select(*NODE, F.col("id").alias("parent")), NODE)
    most = tops.count() / HOT
    hot = F.broadcast(wanted.where(F.col("count") > most))
    found = above.join(hot, NODE).unionByName(above.join(hot, NODE, "left_anti").join(wanted.where(F.col("count") <= most), NODE))
    return found.select("id", (F.col("depth") + 1).alias("depth"), "parent")


def build_trie(conversations: DataFrame, ids: DataFrame | None = None, id_col: str = "conv_id", turn: str = "turn",
               role: str = "role", text: str = "text") -> PrefixTrie:
    """The trie of all prefixes of `conversations`, from the root, which has no turn.

    A conversation's turns are ordered by `turn` (null first), then role and content; null roles
    and texts are empty.  `ids` may name conversations that have no turn, which end at the
    root.  Rows without an id belong to no conversation.  `n_leaves` counts the childless nodes
    of a subtree, its top included; `saved` adds up, over a subtree, the code points of each
    node's last text that its members but one needn't process again.  Without conversations
    there is no node.
    """
    spark = conversations.sparkSession
    role_, text_ = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    said = F.struct(F.unhex(F.md5(F.concat(F.length(role_), F.lit(":"), role_, text_))).alias("text"), F.length(text_).alias("n"))
    turns = conversations.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(turn).cast("long").alias("turn"), role_.alias("role"), said.alias("said"))
    named = turns if ids is None else ids.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"))
    rows = durable(spark, _rows_of_turns(durable(spark, turns), named.select("id").distinct()))
    nodes = durable(spark, _all_prefixes(rows, "count(*) AS n_members, min(id) AS id").withColumn(
        "cost", F.when(F.col("depth") > 0, (F.col("n_members") - 1) * F.col("last.n")).otherwise(0)))
    children = nodes.where("depth > 0").groupBy(
        F.col("above_x").alias("x"), F.col("above_y").alias("y"), (F.col("depth") - 1).alias("depth")).agg(
        F.count("*").alias("n_children"))
    nodes = durable(spark, nodes.drop("last").join(children, NODE, "left").fillna(0, ["n_children"]).withColumn(
        "leaf", (F.col("n_children") == 0).cast("long")))
    chains = durable(spark, nodes.groupBy("id").agg(
        F.min("depth").alias("top"), F.sum("cost").alias("cost"), F.sum("leaf").alias("leaf")).where("top > 0"))
    parents = _parents(nodes.join(chains.select("id", F.col("top").alias("depth")), ["id", "depth"]), nodes)
    # The rows of turns above each chain take its totals up to the root.
    reach = F.explode(F.sequence(F.lit(0), F.floor((F.col("top") - 1) / (WIDTH * SPAN)))).alias("piece")
    carried = rows.withColumn("piece", F.floor(F.col("block") / SPAN)).join(chains.select("*", reach), ["id", "piece"]).where(
        (F.col("block") == 0) | (F.col("block") * WIDTH + 1 < F.col("top")))
    cut = {t: F.when(F.col("block") * WIDTH + i + 1 < F.col("top"), F.col(t)) for i, t in enumerate(TURNS)}
    below = _all_prefixes(carried.withColumns(cut), "sum(cost) AS cost_below, sum(leaf) AS leaves_below").select(
        *NODE, "cost_below", "leaves_below")
    # The rest of a node's own chain: totals from the chain's end upwards.
    onward = total_before(nodes, {"later_cost": F.col("cost"), "later_leaf": F.col("leaf")}, ["id"],
                          -F.floor(F.col("depth") / SPAN), [F.desc("depth")])
    filled = onward.join(parents, ["id", "depth"], "left").join(below, NODE, "left").fillna(0, ["cost_below", "leaves_below"])
    result = filled.select(
        *NODE, "id", F.when(F.col("depth") > 0, F.coalesce("parent", "id")).alias("parent"), "n_members", "n_children",
        (F.col("leaf") + F.col("later_leaf") + F.col("leaves_below")).alias("n_leaves"),
        (F.col("cost") + F.col("later_cost") + F.col("cost_below")).alias("saved"))
    ends = rows.groupBy("id").agg(F.bit_xor("own_x").alias("x"), F.bit_xor("own_y").alias("y"), F.sum("size").alias("depth"))
    return PrefixTrie(result, ends)


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids of sorted rows joined by commas, for each node of a batch."""
    for batch in batches:
        rows: dict[tuple, list[int]] = {}
        for *node, i in zip(*[batch[c].to_pylist() for c in (*NODE, "id")]):
            rows.setdefault(tuple(node), []).append(i)
        yield pa.RecordBatch.from_pylist([dict(zip(NODE, node)) | {"first": ids[0], "ids": ",".join(map(str, ids))}
                                          for node, ids in rows.items()],
                                         pa.schema([(c, pa.int64()) for c in (*NODE, "first")] + [("ids", pa.string())]))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each node's joined ids, which arrive in order and are never held together."""
    schema = pa.schema([(c, pa.int64()) for c in NODE] + [("digest", pa.string())])
    last, digest = None, None
    for batch in batches:
        done = []
        for *node, ids in zip(*[batch[c].to_pylist() for c in (*NODE, "ids")]):
            if node == last:
                digest.update(b",")
            else:
                if last:
                    done.append(dict(zip(NODE, last)) | {"digest": digest.hexdigest()})
                last, digest = node, hashlib.sha256()
            digest.update(ids.encode())
        yield pa.RecordBatch.from_pylist(done, schema)
    if last:
        yield pa.RecordBatch.from_pylist([dict(zip(NODE, last)) | {"digest": digest.hexdigest()}], schema)


def end_digests(ends: DataFrame) -> DataFrame:
    """(x, y, depth, digest): SHA-256 of the ids that end at a node, ascending, joined by commas.

    A node's ids are spread over tasks and joined there; only the digest itself, which can't
    be made in parts, reads their text in one pass.
    """
    order = [*NODE, "id"]
    texts = ends.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        _joined, "x long, y long, depth long, first long, ids string")
    return texts.repartition(*NODE).sortWithinPartitions(*NODE, "first").mapInArrow(
        _digests, "x long, y long, depth long, digest string")


def prefix_report(conversations: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Per node of the trie: its figures, and a digest of the conversations that end there."""
    trie = build_trie(conversations, ids)
    return trie.nodes.join(end_digests(trie.ends), NODE, "left").select(
        F.col("id").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"), F.col("n_members").alias("n_convs"),
        "n_children", "n_leaves", F.col("saved").alias("saved_tokens"),
        F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
