"""A Merkle manifest of a dataset: one digest that stands for all rows, and a proof for each row.

Every row is a leaf.  The leaves of a group (a source) form a tree in which up to
sixteen neighbours at a time become one digest; the groups' own digests form
another tree, whose top is the root.

Only every other level is written.  A proof needs the levels between as well: they
are computed again from the written nodes below them, one aligned subtree of 256
nodes at a time, and dropped as soon as its proofs are done.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.session import materialize, write_table

FANOUT = 16
_BLOCK_BITS = 8  # a written node stands for 2**8 = 16 * 16 written nodes below it
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
_HEX = 64  # characters of a digest


def _hash(text: Column) -> Column:
    return F.sha2(text, 256)


def leaf_digest(columns: Sequence[str] = COLUMNS) -> Column:
    """Digest of a row.  Each value comes after its length in bytes, so no two rows read alike; null is ``-``."""
    text = [F.col(c).cast("string") for c in columns]
    return _hash(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text)))


def _placed(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """Adds each node's place ``pos`` in its ``tree`` and the number ``n`` of the tree's nodes.

    Rows are sorted over all tasks and numbered in each; a table with one row per
    task and tree says where each stretch starts.  So a tree of any size is spread.
    """
    in_order = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = materialize(in_order.withColumn("row", F.monotonically_increasing_id()), "sorted")
    rows = rows.withColumn("part", F.shiftright("row", 33))
    parts = rows.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("rows"), F.min("row").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    shifts = parts.select(
        "tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("n")
    )
    return rows.join(shifts, ["tree", "part"]).select(*nodes.columns, (F.col("row") + F.col("shift")).alias("pos"), "n")


def _subtrees(nodes: DataFrame, *more: str) -> DataFrame:
    """Nodes with a common written ancestor in one row, and the digests between them made again.

    ``runs`` are the digests of each run of sixteen nodes, joined; ``inner`` are the runs' digests.
    """
    members = F.sort_array(F.collect_list(F.struct("pos", "digest", *more)))
    found = nodes.groupBy("tree", F.shiftright("pos", _BLOCK_BITS).alias("block")).agg(
        F.max("n").alias("n"), members.alias("members")
    )
    digests = found.withColumn("digests", F.transform("members", lambda x: x["digest"]))
    starts = F.sequence(F.lit(1), F.size("digests"), F.lit(FANOUT))
    runs = digests.withColumn("runs", F.transform(starts, lambda i: F.array_join(F.slice("digests", i, FANOUT), "")))
    return runs.withColumn("inner", F.transform("runs", _hash)).drop("digests")


def _ancestors(nodes: DataFrame) -> DataFrame:
    """The next written level.  The top of a tree is carried along until all trees are done."""
    digest = (
        F.when(F.col("n") == 1, F.col("members")[0]["digest"])
        .when(F.col("n") <= FANOUT, F.col("inner")[0])
        .otherwise(_hash(F.array_join("inner", "")))
    )
    n = F.ceil(F.col("n") / (1 << _BLOCK_BITS))
    return _subtrees(nodes).select("tree", F.col("block").alias("pos"), n.alias("n"), digest.alias("digest"))


def _grow(nodes: DataFrame, folder: str) -> DataFrame:
    """Write the levels above ``nodes`` and return the last, where each tree has one node."""
    n, level = nodes.agg(F.max("n")).first()[0] or 0, 0
    while n > 1:
        level += 1
        nodes = write_table(_ancestors(nodes), f"{folder}/{level}")
        n = -(-n >> _BLOCK_BITS)
    return nodes


def write_manifest(docs: DataFrame, folder: str, columns: Sequence[str] = COLUMNS, doc_id: str = "doc_id", group: str = "source") -> None:
    """Write the manifest of ``docs`` to the new folder ``folder``.

    Leaves stand in order of ``doc_id`` within their ``group``, groups in the order of
    their UTF-8 bytes, null first.  Rows that repeat are leaves side by side, and rows
    with an equal id stand in order of their digest.  An empty table gives a manifest without a root.
    """
    named = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))  # "-" sorts before "="
    leaves = materialize(docs.select(named.alias("tree"), F.col(doc_id).alias("id"), leaf_digest(columns).alias("digest")), "leaves")
    tops = _grow(write_table(_placed(leaves, ["id", "digest"]), f"{folder}/rows/0"), f"{folder}/rows")
    groups = _placed(tops.select(F.lit("").alias("tree"), F.col("tree").alias("id"), "digest"), ["id"])
    _grow(write_table(groups, f"{folder}/groups/0"), f"{folder}/groups")


def _levels(spark: SparkSession, folder: str) -> list[DataFrame]:
    """The written levels, leaves first."""
    levels = [spark.read.parquet(f"{folder}/0")]
    n = levels[0].agg(F.max("n")).first()[0] or 0
    while n > 1:
        levels.append(spark.read.parquet(f"{folder}/{len(levels)}"))
        n = -(-n >> _BLOCK_BITS)
    return levels


def _with_paths(nodes: DataFrame, above: DataFrame, *more: str) -> DataFrame:
    """Adds to each node its ``path`` to the root.

    A step of it is the joined digests of the ``run`` that the node or its ancestor
    stands in, and the place ``at`` which it has there.
    """
    upper = above.select("tree", F.col("pos").alias("block"), F.col("path").alias("upper"), "subroot", "root")
    found = _subtrees(nodes, *more).join(upper, ["tree", "block"])
    node = found.select("*", F.explode("members").alias("node")).drop("members")
    at = lambda shift: F.shiftright(node["node"]["pos"], shift).bitwiseAND(F.lit(FANOUT - 1)).cast("int")
    step = lambda run, place: F.struct(place.alias("at"), run.alias("run"))
    low = step(F.col("runs")[at(4)], at(0))
    steps = (
        F.when(F.col("n") == 1, F.slice(F.array(low), 1, 0))
        .when(F.col("n") <= FANOUT, F.array(low))
        .otherwise(F.array(low, step(F.array_join("inner", ""), at(4))))
    )
    return node.select("tree", "node.*", F.concat(steps, "upper").alias("path"), "subroot", "root")


def siblings_digest(path: Column) -> Column:
    """Digest of all siblings along a path, from the leaf's own to those below the root."""
    others = F.transform(path, lambda s: F.overlay(s["run"], F.lit(""), s["at"] * _HEX + 1, F.lit(_HEX)))
    return _hash(F.array_join(others, ""))


def folded(digest: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its siblings."""
    return F.aggregate(path, digest, lambda d, s: _hash(F.overlay(s["run"], d, s["at"] * _HEX + 1, F.lit(_HEX))))


def check_rows(docs: DataFrame, folder: str, columns: Sequence[str] = COLUMNS, doc_id: str = "doc_id") -> DataFrame:
    """Prove for every row of a manifest whether ``docs`` still holds it unchanged.

    Returns one row per leaf: the id, its recorded ``leaf``, ``subroot`` and ``root``, the
    digest ``proof_sha256`` of its siblings, the root ``folded_root`` that follows from the row
    as it is now, and ``verified``.  A row that is gone has no folded root and isn't verified.
    Where an id repeats, a leaf is unchanged if any row of that id still has its digest.
    Rows added since then aren't in the manifest and have no row here.
    """
    now = materialize(docs.select(F.col(doc_id).alias("id"), leaf_digest(columns).alias("digest")).distinct(), "digests")
    rows, *upper_rows = _levels(docs.sparkSession, f"{folder}/rows")
    groups = _levels(docs.sparkSession, f"{folder}/groups")

    same = now.select(F.col("id").alias("same_id"), F.col("digest").alias("same"))
    other = now.groupBy(F.col("id").alias("other_id")).agg(F.min("digest").alias("other"))
    rows = rows.join(same, F.col("id").eqNullSafe(F.col("same_id")) & (F.col("digest") == F.col("same")), "left")
    rows = rows.join(other, F.col("id").eqNullSafe(F.col("other_id")), "left")
    rows = rows.withColumn("now", F.coalesce("same", "other")).select("tree", "pos", "n", "digest", "id", "now")

    no_steps = F.array().cast("array<struct<at:int,run:string>>")
    top = groups[-1].select("tree", "pos", no_steps.alias("path"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    if len(groups) > 1:
        *upper_groups, first = reversed(groups[:-1])
        top = _with_paths(first, reduce(lambda above, nodes: _with_paths(nodes, above), upper_groups, top), "id")
    else:
        top = top.join(groups[0].select("tree", "pos", "id", "digest"), ["tree", "pos"])
    tops = top.select(F.col("id").alias("tree"), F.lit(0).cast("bigint").alias("pos"), "path", F.col("digest").alias("subroot"), "root")
    if upper_rows:
        above = reduce(lambda above, nodes: _with_paths(nodes, above), reversed(upper_rows[:-1]), tops)
        found = _with_paths(rows, above, "id", "now")
    else:
        found = rows.join(tops, ["tree", "pos"])
    checked = found.withColumn("folded_root", folded(F.col("now"), F.col("path")))
    return checked.select(
        F.col("id").alias(doc_id),
        F.col("digest").alias("leaf"),
        "subroot",
        "root",
        siblings_digest(F.col("path")).alias("proof_sha256"),
        "folded_root",
        F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified"),
    )
