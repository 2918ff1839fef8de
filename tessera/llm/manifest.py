"""A Merkle manifest of a data set: one digest for all of it, and for each row a short proof that it belongs.

Rows are the leaves of one tree per group, and the groups' digests the leaves of a last tree. Each level is one
aggregation: the children of a node are spread over as many columns as a node can have, its slots. All columns joined
give the node's digest; all but a child's own slot give that child's siblings, its part of the proof.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.sources.store import materialized


def digest(*parts: Column) -> Column:
    """SHA-256 of the joined parts, in lower-case hexadecimal."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*fields: Column) -> Column:
    """Digest of a row: each field with its length in bytes before it, or ``-`` for null, so no two rows look alike."""
    texts = [f.cast("string") for f in fields]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _numbered(rows: DataFrame, tree: Column, order: Column) -> DataFrame:
    """Adds ``tree``, ``place`` (a row's number in its tree, from 0) and ``size`` (of the tree).

    Rows are sorted in ranges; each range then needs only the number of rows that each tree has in earlier ranges, so a
    tree that holds a third of all rows is spread over many tasks.
    """
    keyed = rows.select(tree.alias("tree"), order.alias("order"), F.struct("*").alias("row"))
    by = ["tree", "order", "tie"]
    ranges = keyed.withColumn("tie", F.monotonically_increasing_id()).repartitionByRange(*by).sortWithinPartitions(*by)
    sorted_rows = materialized(ranges.select("tree", "row", F.monotonically_increasing_id().alias("at")), "leaves")
    part = F.shiftright("at", 33)
    runs = sorted_rows.groupBy("tree", part.alias("part")).agg(F.min("at").alias("start"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("tree").orderBy("part")) - F.col("n")
    runs = runs.select("tree", "part", "start", before.alias("before"), F.sum("n").over(Window.partitionBy("tree")).alias("size"))
    placed = sorted_rows.withColumn("part", part).join(runs, ["tree", "part"])
    return placed.select("tree", "size", (F.col("before") + F.col("at") - F.col("start")).alias("place"), "row")


def _level(nodes: DataFrame, fanout: int) -> DataFrame:
    """The parents of ``nodes`` (tree, size, place, digest), with their children in the columns ``slot0``, ``slot1``, ...

    A tree down to one node is finished: that node is handed on as it is.
    """
    slot = F.pmod("place", F.lit(fanout))
    slots = [F.max(F.when(slot == k, F.col("digest"))).alias(f"slot{k}") for k in range(fanout)]
    parents = nodes.groupBy("tree", "size", F.floor(F.col("place") / fanout).alias("place")).agg(*slots)
    own = F.sha2(F.concat_ws("", *[f"slot{k}" for k in range(fanout)]), 256)
    return parents.withColumn("digest", F.when(F.col("size") > 1, own).otherwise(F.col("slot0")))


def _levels(leaves: DataFrame, fanout: int) -> list[DataFrame]:
    """All levels above the leaves, each written once; the last has one node per tree."""
    most = leaves.agg(F.max("size")).first()[0] or 1
    levels, nodes = [], leaves
    while most > 1 or not levels:
        levels.append(materialized(_level(nodes, fanout), f"level{len(levels) + 1}"))
        nodes = levels[-1].select("tree", F.ceil(F.col("size") / fanout).alias("size"), "place", "digest")
        most = -(-most // fanout)
    return levels


def _with_proof(children: DataFrame, parents: DataFrame, fanout: int) -> DataFrame:
    """Gives each child its parent's ``tops`` and its proof: its siblings, then its parent's own proof."""
    slot, parent = F.pmod("place", F.lit(fanout)), F.col("parent")

    def siblings(side) -> Column:
        return F.concat_ws("", *[F.when(side(k), parent[f"slot{k}"]) for k in range(fanout)])

    step = F.struct(siblings(lambda k: slot > k).alias("before"), siblings(lambda k: slot < k).alias("after"))
    proof = F.when(parent["size"] > 1, F.concat(F.array(step), parent["proof"])).otherwise(parent["proof"])
    above = parents.select("tree", F.col("place").alias("above"), F.struct("*").alias("parent"))
    joined = children.withColumn("above", F.floor(F.col("place") / fanout)).join(above, ["tree", "above"])
    return joined.select(*children.columns, proof.alias("proof"), parent["tops"].alias("tops"))


def _proofs(leaves: DataFrame, levels: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """Hands proofs down from ``tops`` (tree, proof, tops) to the leaves, level by level."""
    parents = levels[-1].join(tops, "tree")
    for level in reversed(levels[:-1]):
        parents = _with_proof(level, parents, fanout)
    return _with_proof(leaves, parents, fanout)


def with_proofs(rows: DataFrame, leaf: str, group: str, order: str, fanout: int = 16) -> DataFrame:
    """Adds ``subroot``, ``root`` and ``proof`` to rows that have their digest in the column ``leaf``.

    Within each ``group``, rows stand in ascending ``order``. Null is a group of its own, before all others, and so is
    a null order. Rows that are alike get neighbouring places. An empty table gives no rows. The columns of ``rows`` may
    have any names but the three that are added.

    ``proof`` lists, from the leaf to the root, the joined digests of the siblings before and after each node.
    """
    named = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))
    numbered = _numbered(rows, named, F.struct(order, leaf))
    leaves = numbered.select("tree", "place", "row")
    levels = _levels(numbered.select("tree", "size", "place", F.col(f"row.{leaf}").alias("digest")), fanout)

    subroots = levels[-1].select(F.col("tree").alias("group"), F.col("digest").alias("subroot"))
    groups = _numbered(subroots, F.lit(""), F.col("group"))
    top = _levels(groups.select("tree", "size", "place", F.col("row.subroot").alias("digest")), fanout)
    no_proof = F.array().cast("array<struct<before:string,after:string>>")
    root = top[-1].select("tree", no_proof.alias("proof"), F.struct(F.col("digest").alias("root")).alias("tops"))
    proven = _proofs(groups.select("tree", "place", "row"), top, root, fanout)
    tops = proven.select(F.col("row.group").alias("tree"), "proof", F.struct("row.subroot", "tops.root").alias("tops"))
    return _proofs(leaves, levels, tops, fanout).select("row.*", "tops.subroot", "tops.root", "proof")


def proof_digest(proof: Column) -> Column:
    """Digest of all siblings in a proof, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to: the true one only if the leaf belongs there."""
    return F.aggregate(proof, leaf, lambda node, s: digest(s["before"], node, s["after"]))
