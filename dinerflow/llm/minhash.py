"""Near-duplicate documents by MinHash signatures in an LSH forest.

Every distinct set of word shingles gets one signature.  The signatures are sorted in
several orders, each of which starts at another part of the signature.  In an order, the
neighbours with the longest common prefix are candidates: where many signatures agree,
the nearest ones share more of it, so the depth adapts to the region.  In a dense region
a document meets those of its neighbours whose signatures agree most, so no group of
similar documents is ever expanded into all its pairs.  Documents that had more neighbours
than they met are then joined exactly across the groups found so far: two similar sets
always share one of their rarest shingles.  Candidates are confirmed on the full shingle
sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dinerflow.llm.words import ODD, mix, text_batches, word_hashes
from dinerflow.operators.components import connected_components
from dinerflow.plans.tables import durable
from dinerflow.tables import read_table

ORDERS = 20  # sorted signature orders
FLOOR = 4  # hash values that two neighbours of an order must share at least
DEPTH = 24  # hash values by which an order is sorted
WINDOW = 64  # next rows of an order whose signatures are compared with a row's
NEIGHBOURS = 8  # of these, the rows that agree most and become candidates
SPARE = 3  # hash values of DEPTH by which candidates may agree less than expected of similar sets
LIKELIEST = 4  # candidates of a document that are confirmed before the others
COUNTED = 20_000  # documents in which shingles are first counted to tell the common ones, about
COMMON = 200_000  # shingles that a count adds to the common ones, at most; the others count as equally rare
HOLDERS = 100  # groups that may share a shingle before it is counted among the common ones


def shingles(texts: list[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes of the distinct shingles of every text, ascending within it; sizes).

    Words are runs without ASCII white space, with A-Z lower-cased; a text of fewer than
    `width` words is one shingle, a text without words has none.
    """
    hashes, owner, n_words = word_hashes(texts)
    if not len(hashes):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    first = np.cumsum(n_words) - n_words
    place = np.arange(len(hashes)) - first[owner]
    begins = np.flatnonzero(place <= np.maximum(n_words[owner] - width, 0))
    own = owner[begins]
    out = np.zeros(len(begins), np.uint64)
    for k in range(width):
        at = begins + k
        inside = k < n_words[own]
        term = np.where(inside, hashes[np.minimum(at, len(hashes) - 1)], np.uint64(k))
        out = mix(out * ODD + term)
    order = np.lexsort((out, own))
    out, own = out[order], own[order]
    new = np.ones(len(out), bool)
    new[1:] = (out[1:] != out[:-1]) | (own[1:] != own[:-1])
    return out[new], np.bincount(own[new], minlength=len(texts))


def signatures(values: np.ndarray, sizes: np.ndarray, length: int) -> np.ndarray:
    """The MinHash signature of every set that isn't empty, a row of `length` values of
    which the lowest 16 bits are kept."""
    seeds = np.random.default_rng(7).integers(0, 2**32, (length, 2), dtype=np.uint64).astype(np.uint32)
    low = (values >> np.uint64(32)).astype(np.uint32)
    starts = (np.cumsum(sizes) - sizes)[sizes > 0]
    out = np.zeros((len(starts), length), np.uint16)
    if len(starts):
        for k, (add, times) in enumerate(seeds):
            out[:, k] = np.minimum.reduceat((low ^ add) * (times | np.uint32(1)), starts)
    return out


def _sketch(width: int, length: int):
    """Column function: text -> size, 128-bit fingerprint and signature of its shingle set."""

    @F.arrow_udf("struct<size:long, high:long, low:long, signature:binary>")
    def sketch(text: pa.Array) -> pa.Array:
        parts = []
        for texts in text_batches([t or "" for t in text.to_pylist()]):
            values, sizes = shingles(texts, width)
            full = sizes > 0
            starts = (np.cumsum(sizes) - sizes)[full]
            prints = np.zeros((2, len(texts)), np.uint64)
            if len(starts):
                prints[0, full] = np.add.reduceat(mix(values), starts)
                prints[1, full] = np.add.reduceat(mix(values ^ ODD), starts)
            packed = iter(signatures(values, sizes, length))
            parts.append(pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int64()), pa.array(prints[0].view(np.int64)), pa.array(prints[1].view(np.int64)),
                 pa.array([next(packed).tobytes() if f else None for f in full], pa.binary())],
                ["size", "high", "low", "signature"]))
        return pa.concat_arrays(parts)

    return sketch


def _shingle_set(width: int):
    """Column function: text -> its shingle set as ascending 64-bit values."""

    @F.arrow_udf("binary")
    def shingle_set(text: pa.Array) -> pa.Array:
        out = []
        for texts in text_batches([t or "" for t in text.to_pylist()]):
            values, sizes = shingles(texts, width)
            ends = np.cumsum(sizes)
            out += [values[e - s:e].tobytes() for e, s in zip(ends, sizes)]
        return pa.array(out, pa.binary())

    return shingle_set


@F.arrow_udf(T.ArrayType(T.LongType()))
def _values(shingles: pa.Array) -> pa.Array:
    """The shingles of every set as numbers."""
    return pa.array([np.frombuffer(s.as_buffer(), np.int64) for s in shingles], pa.list_(pa.int64()))


def _rarest(percent: int, common):
    """Column function: shingle set -> the rarest of its shingles, of which it shares at least one
    with every set that has `percent` % of their union in common; `left` counts the shingles
    from this one on.  `common` has (shingles, ascending; how often each occurs)."""

    @F.arrow_udf("array<struct<shingle:long, left:int>>")
    def rarest(shingles: pa.Array) -> pa.Array:
        known, often = common.value
        out = []
        for s in shingles:
            values = np.frombuffer(s.as_buffer(), np.int64)
            count = np.zeros(len(values), np.int64)
            if len(known):
                at = np.minimum(np.searchsorted(known, values), len(known) - 1)
                count = np.where(known[at] == values, often[at], 0)
            n = len(values)
            first = np.lexsort((values, count))[:n + percent * -n // 100 + 1 if n else 0]
            out.append([{"shingle": v, "left": n - k} for k, v in enumerate(values[first].tolist())])
        return pa.array(out, pa.list_(pa.struct([("shingle", pa.int64()), ("left", pa.int32())])))

    return rarest


def _similar(percent: int):
    """Column function: whether two shingle sets share at least `percent` % of their union."""

    @F.arrow_udf("boolean")
    def similar(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(a, b):
            x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
            common = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * common >= percent * (len(x) + len(y) - common))
        return pa.array(out, pa.bool_())

    return similar


def _neighbours(agreeing: int):
    """Function of batches of sorted rows: candidate pairs (a, b) among neighbours that agree in
    at least `agreeing` hash values; b is null in the first and last rows, which are returned so
    that neighbours across partitions can meet.  A pair (a, a) tells that `a` may have more
    neighbours than it met."""

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: pa.Table | None = None
        first = True
        for batch in batches:
            new = pa.Table.from_batches([batch])
            known = last.num_rows if last else 0
            rows = pa.concat_tables([last, new]).combine_chunks() if last else new
            n = rows.num_rows
            if not n:
                continue
            ids, tree = rows["node"].to_numpy(), rows["tree"].to_numpy()
            keys = np.frombuffer(b"".join(rows["key"].to_pylist()), np.uint16).reshape(n, DEPTH)
            near = [np.zeros((0, 3), np.int64)]  # row, next row, values in which they agree
            crowded = []
            for step in range(1, min(WINDOW, n - 1) + 1):
                same = (keys[step:, :FLOOR] == keys[:-step, :FLOOR]).all(1) & (tree[step:] == tree[:-step])
                same[:max(0, known - step)] = False  # met with the batch before
                same &= ids[step:] != ids[:-step]
                row = np.flatnonzero(same)
                near.append(np.column_stack([row, row + step, (keys[row] == keys[row + step]).sum(1)]))
                if step == WINDOW:
                    crowded += [row, row + step]
            row, beside, agree = np.concatenate(near).T
            order = np.lexsort((beside, -agree, row))
            row, beside, agree = row[order], beside[order], agree[order]
            best = np.arange(len(row)) - np.searchsorted(row, row) < NEIGHBOURS
            alike = agree >= agreeing
            crowded += [row[alike & ~best], beside[alike & ~best]]
            best &= alike
            more = np.unique(ids[np.concatenate(crowded)])
            found = np.concatenate([np.column_stack([ids[row[best]], ids[beside[best]]]), np.column_stack([more, more])])
            yield pa.RecordBatch.from_pydict({
                "a": found.min(1) if len(found) else found[:, 0], "b": found.max(1) if len(found) else found[:, 1],
                "tree": pa.nulls(len(found), pa.int32()), "key": pa.nulls(len(found), pa.binary())})
            if first:
                yield _edge_rows(rows.slice(0, WINDOW))
                first = False
            last = rows.slice(max(0, n - WINDOW))
        if last:
            yield _edge_rows(last)

    return meet


def _edge_rows(rows: pa.Table) -> pa.RecordBatch:
    rows = rows.combine_chunks()
    return pa.RecordBatch.from_pydict({
        "a": rows["node"].to_numpy(), "b": pa.nulls(rows.num_rows, pa.int64()),
        "tree": rows["tree"].to_numpy(), "key": pa.array(rows["key"].to_pylist(), pa.binary())})


def candidates(nodes: DataFrame, percent: int) -> DataFrame:
    """(a, b, hits): pairs of nodes that are neighbours in some order, a < b, and in how many.
    Nodes that may have more neighbours than they met are paired with themselves.

    `nodes` has (node, signature).  Each order is split by ranges of its sorted keys, so a
    region of any size spreads over tasks.  Pairs whose signatures tell that they share much
    less than `percent` % of their union are left out.
    """
    spark = nodes.sparkSession
    whole = F.concat("signature", F.substring("signature", 1, 2 * DEPTH))
    rows = nodes.select("node", F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1))).alias("tree"),
                        whole.alias("whole")).select(
        "node", "tree", F.expr(f"substring(whole, tree * {2 * FLOOR} + 1, {2 * DEPTH})").alias("key"))
    schema = "a long, b long, tree int, key binary"
    meet = _neighbours(DEPTH * percent // 100 - SPARE)
    order = ["tree", "key", "node"]
    met = durable(spark, rows.repartitionByRange(*order).sortWithinPartitions(*order)
                  .mapInArrow(meet, schema))
    # A few rows from each end of a partition.
    ends = met.where("b is null").select(F.col("a").alias("node"), "tree", "key").distinct()
    across = ends.coalesce(1).sortWithinPartitions(*order).mapInArrow(meet, schema)
    return met.union(across).where("b is not null").groupBy("a", "b").agg(F.count("*").alias("hits"))


def _confirm(sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The candidate `pairs` (a, b) whose full shingle sets are similar enough."""
    return durable(sets.sparkSession, pairs
                   .join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a")
                   .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b")
                   .where(_similar(percent)("x", "y")).select("a", "b"))


def linked_groups(sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """(id, component) of the nodes that confirmed candidate `pairs` (a, b, hits) link.

    A node's likeliest candidates are confirmed first, on the full `sets` (node, shingles).
    They join most of a large group of similar documents; of the other pairs, only those
    that still lie in two groups can change a component, and all of these are confirmed.
    """
    sides = pairs.select("a", "b", "hits", F.col("a").alias("node")).union(
        pairs.select("a", "b", "hits", F.col("b").alias("node")))
    best = Window.partitionBy("node").orderBy(F.desc("hits"), "a", "b")
    likely = durable(sets.sparkSession, sides.withColumn("k", F.row_number().over(best)).where(
        F.col("k") <= LIKELIEST).select("a", "b").distinct())
    groups = durable(sets.sparkSession, connected_components(_confirm(sets, likely, percent)))
    left = pairs.select("a", "b").join(likely, ["a", "b"], "left_anti")
    for end in ("a", "b"):
        group = groups.select(F.col("id").alias(end), F.col("component").alias(f"g{end}"))
        left = left.join(group, end, "left").withColumn(f"g{end}", F.coalesce(f"g{end}", end))
    rest = _confirm(sets, left.where("ga != gb").select("a", "b"), percent)
    return connected_components(groups.select(F.col("id").alias("a"), F.col("component").alias("b")).union(rest))


def _most_common(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of the largest `counts` (shingle, count), COMMON at most, ascending, and their counts."""
    table = counts.select("shingle", "count").orderBy(F.desc("count"), "shingle").limit(COMMON).toArrow().sort_by("shingle")
    return table["shingle"].to_numpy(), table["count"].to_numpy()


def links_between_groups(sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """All pairs (a, b) of similar `sets` (node, shingles) that lie in different `groups` (id,
    component) and so can still change a component.

    Only the rarest shingles of a set are joined, and of these only such as occur in several
    groups: neither a passage that many documents share nor a large group of near copies is
    expanded into its pairs.  Any order of the shingles finds all pairs; a good one puts the
    common ones last.  It starts with counts in a part of the documents.  Then the chosen
    shingles are counted in all of them, and as long as some turn out to be common, the
    choice is made again.
    """
    spark = sets.sparkSession
    n = sets.count()
    if not n:
        return spark.createDataFrame([], "a long, b long")
    parts = -(-n // COUNTED)
    part = sets.where(F.pmod(F.xxhash64("node"), F.lit(parts)) == 0)
    counted = part.select(F.explode(_values("shingles")).alias("shingle")).groupBy("shingle").count().where("count > 1")
    common = _most_common(counted.withColumn("count", F.col("count") * parts))
    grouped = sets.join(groups.withColumnRenamed("id", "node"), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"), "shingles")
    while True:
        rare = durable(spark, grouped.select(
            "node", "component", (F.octet_length("shingles") / 8).cast("int").alias("size"),
            F.explode(_rarest(percent, spark.sparkContext.broadcast(common))("shingles")).alias("s")).select(
            "node", "component", "size", "s.*"))
        held = durable(spark, rare.groupBy("shingle", "component").count().groupBy("shingle").agg(
            F.count("*").alias("groups"), F.sum("count").alias("count")).where("groups > 1"))
        shingle, count = _most_common(held.where(F.col("groups") > HOLDERS))
        new = ~np.isin(shingle, common[0])
        if not new.any():
            break
        shingle, count = (np.concatenate(x) for x in zip(common, (shingle[new], count[new])))
        order = np.argsort(shingle)
        common = shingle[order], count[order]
    rare = durable(spark, rare.join(held.select("shingle"), "shingle"))
    side = lambda end: rare.select("shingle", *[F.col(c).alias(f"{c}_{end}") for c in ("node", "component", "left", "size")])
    # Sets whose first common shingle is this one share no more than the smaller rest.
    shared = F.least("left_a", "left_b")
    pairs = side("a").join(side("b"), "shingle").where(
        (F.col("component_a") < F.col("component_b"))
        & (100 * shared >= percent * (F.col("size_a") + F.col("size_b") - shared)))
    return _confirm(sets, pairs.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct(), percent)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text", width: int = 5,
                    percent: int = 80) -> DataFrame:
    """Per row of `docs`: (id, n_shingles, component_id).

    Documents whose sets of `width`-word shingles share at least `percent` % of their
    union are linked; component_id is the smallest id that links reach, itself included.
    Rows without text or words are linked with nothing.  Rows that repeat an id count as
    one document: they share a component.  Rows without an id have no component.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text"))
    sketched = durable(spark, rows.select("id", _sketch(width, ORDERS * FLOOR)("text").alias("s")).select("id", "s.*"))
    # Copies share a fingerprint; the smallest id among them stands for them all.
    key = ["size", "high", "low"]
    usable = sketched.where("size > 0 and id is not null")
    nodes = durable(spark, usable.groupBy(*key).agg(F.min("id").alias("node"), F.any_value("signature").alias("signature")))
    met = durable(spark, candidates(nodes.select("node", "signature"), percent))
    pairs, crowded = met.where("a < b"), met.where("a = b").select(F.col("a").alias("node"))
    members = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).union(crowded).distinct()
    sets = durable(spark, rows.join(members, "id", "left_semi").select(
        F.col("id").alias("node"), _shingle_set(width)("text").alias("shingles")).distinct())
    groups = durable(spark, linked_groups(sets, pairs, percent))
    more = links_between_groups(durable(spark, sets.join(crowded, "node", "left_semi")), groups, percent)
    groups = connected_components(groups.select(F.col("id").alias("a"), F.col("component").alias("b")).union(more)).select(
        F.col("id").alias("node"), "component")
    # A copy takes its representative's group.
    own = nodes.select(*key, "node").join(groups, "node", "left").select(
        *key, F.coalesce("component", "node").alias("component"))
    return sketched.join(own, key, "left").select(
        "id", F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents: three-word shingles, 85 % of the union."""
    docs = read_table(spark, tables_dir, "documents")
    return near_duplicates(docs, width=3, percent=85).select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
