"""A Merkle manifest of a table: one root digest that vouches for every document.

Every document is a leaf, and the leaves of a group (a language, say) form a
binary tree whose top is the group's root; the group roots form one more tree
up to the root of the whole table.  Whoever keeps the root can later check a
single document with a few digests, its proof.

Trees are cut into blocks of leaves.  A first pass reduces every block to its
top node, and the few tops form the tree above in the same way.  Then each
block of leaves meets the proof of its own top, and one grouped pass builds
the digests inside the block, joins both parts of the proof and folds it.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.sources.tables import read_table

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
# Leaves per block, a power of two: what one call builds in memory.
BLOCK = 1024


def digest(parts: Iterable[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_digest(values: Sequence[Column]) -> Column:
    """Digest of a row's values, each as its UTF-8 byte count, a colon and the value; null is '-'."""

    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(framed, values)), 256)


def tree_levels(nodes: list[str], rounds: int) -> list[list[str]]:
    """The nodes and the levels above them; a node without a neighbour is hashed alone."""
    levels = [nodes]
    for _ in range(rounds):
        below = levels[-1]
        levels.append([digest(below[i : i + 2]) for i in range(0, len(below), 2)])
    return levels


def rounds_inside(size: int, block: int) -> int:
    """Levels that a block adds in a tree of this size, which ends at a single node."""
    return min((int(size) - 1).bit_length(), (block - 1).bit_length())


def proof_inside(levels: list[list[str]], place: int) -> tuple[str, str]:
    """Siblings of a node up to the top of its block, and for each level their side.

    The sides are L and R for a sibling to the left or right, and - for none.
    """
    siblings, sides = [], []
    for level in levels[:-1]:
        other = place ^ 1
        if other < len(level):
            siblings.append(level[other])
        sides.append("-" if other >= len(level) else "L" if other < place else "R")
        place >>= 1
    return "".join(siblings), "".join(sides)


def fold(node: str, siblings: str, sides: str) -> str:
    """The root that a node and its proof lead to."""
    at = 0
    for side in sides:
        if side == "-":
            node = digest([node])
            continue
        other = siblings[at : at + 64]
        node = digest([other, node] if side == "L" else [node, other])
        at += 64
    return node


def placed(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add each node's ``place`` in its ``tree``, from 0, and the tree's ``size``.

    A distributed sort numbers the rows of every partition; what the earlier
    partitions hold of a tree comes from a table with one row per partition and tree.
    """
    row = F.monotonically_increasing_id()
    rows = nodes.orderBy("tree", *order).withColumn("row", row).withColumn("part", F.shiftright("row", 33)).checkpoint()
    runs = rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    earlier = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = runs.select("tree", "part", (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return rows.join(starts, ["tree", "part"]).withColumn("place", F.col("row") + F.col("shift")).drop("row", "part", "shift")


def tops(nodes: DataFrame, block: int) -> DataFrame:
    """The top node of every block, placed in the tree above."""

    def top(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        first = rows.iloc[0]
        levels = tree_levels(rows["node"].tolist(), rounds_inside(first["size"], block))
        above = [first["tree"], first["place"] // block, -(-first["size"] // block), levels[-1][0]]
        return pd.DataFrame([above], columns=["tree", "place", "size", "node"])

    own = nodes.select("tree", "place", "size", "node", F.expr(f"place div {block}").alias("block"))
    return own.groupBy("tree", "block").applyInPandas(top, "tree string, place long, size long, node string")


def levels_above(nodes: DataFrame, block: int) -> list[DataFrame]:
    """The nodes, then the tops of their blocks, and so on until every tree is a single node."""
    size, levels = nodes.agg(F.max("size")).first()[0] or 1, [nodes]
    while size > 1 or len(levels) == 1:
        levels.append(tops(levels[-1], block).checkpoint())
        size = -(-size // block)
    return levels


def proofs(nodes: DataFrame, outer: DataFrame, block: int) -> DataFrame:
    """Cogroup nodes with the proof of their block's top: complete proofs, folded from ``now``."""

    def complete(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place")
        levels = tree_levels(rows["node"].tolist(), rounds_inside(rows["size"].iloc[0], block))
        top = above.iloc[0]
        inside = [proof_inside(levels, i) for i in range(len(rows))]
        rows["siblings"] = [siblings + top["siblings"] for siblings, _ in inside]
        rows["sides"] = [sides + top["sides"] for _, sides in inside]
        rows["folded_root"] = [fold(*x) for x in zip(rows["now"], rows["siblings"], rows["sides"])]
        return rows.assign(subroot=top["subroot"], root=top["root"]).drop(columns="block")

    own = nodes.withColumn("block", F.expr(f"place div {block}"))
    above = outer.select("tree", F.col("place").alias("block"), "siblings", "sides", "subroot", "root")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
    schema += ", siblings string, sides string, folded_root string, subroot string, root string"
    return own.groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInPandas(complete, schema)


def all_proofs(levels: list[DataFrame], outer: DataFrame, block: int) -> DataFrame:
    """Proofs of the lowest level, worked out from the single top nodes down."""
    for nodes in reversed(levels[:-1]):
        nodes = nodes if "now" in nodes.columns else nodes.withColumn("now", F.col("node"))
        outer = proofs(nodes, outer, block)
    return outer


def manifest(
    docs: DataFrame,
    fields: Sequence[str] = FIELDS,
    key: str = "doc_id",
    group: str = "lang",
    found: dict[str, Column] | None = None,
    block: int = BLOCK,
) -> DataFrame:
    """One row per document: its leaf, its proof, and the root that today's values lead to.

    The manifest is that of ``fields`` as ``docs`` holds them.  ``found`` gives
    the values of some columns as found later; ``folded_root`` follows from
    them and equals ``root`` only if nothing changed.  Columns: ``key``,
    ``leaf``, ``subroot`` (the group's root), ``root``, ``siblings`` (hex
    digests up to the root, end to end), ``sides`` (for each level L or R, the
    sibling's side, or - without one) and ``folded_root``.

    Leaves are ordered by key, null first, then by digest, so repeated rows
    and keys have proofs of their own.  A null group is a group, before all
    others.  Other columns of ``docs`` take no part; no rows give no rows.
    """
    now = [(found or {}).get(c, F.col(c)) for c in fields]
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))
    leaves = docs.select(
        tree.alias("tree"), F.col(key).alias("key"), leaf_digest([F.col(c) for c in fields]).alias("node"), leaf_digest(now).alias("now"),
        F.monotonically_increasing_id().alias("copy"),  # spreads equal rows in the sort
    ).checkpoint()
    groups = levels_above(placed(leaves, ["key", "node", "now", "copy"]).drop("copy"), block)
    subroots = groups[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "node")
    table = levels_above(placed(subroots, ["group"]), block)
    nothing = [F.lit("").alias("siblings"), F.lit("").alias("sides")]
    root = table[-1].select("tree", "place", *nothing, F.col("node").alias("subroot"), F.col("node").alias("root"))
    subtrees = all_proofs(table, root, block).select(
        F.col("group").alias("tree"), F.lit(0).cast("bigint").alias("place"), "siblings", "sides", F.col("node").alias("subroot"), "root"
    )
    return all_proofs(groups, subtrees, block).select(
        F.col("key").alias(key), F.col("node").alias("leaf"), "subroot", "root", "siblings", "sides", "folded_root"
    )


def audited_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of all documents, and which of them a changed length gives away.

    Stands for an audit after tampering: in every seventh document or so, chosen
    by a checksum of its id, ``n_chars`` was found one too high.
    """
    docs = read_table(spark, data_dir, "documents")
    hit = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, F.lit(False))
    leaves = manifest(docs, found={"n_chars": F.when(hit, F.col("n_chars") + 1).otherwise(F.col("n_chars"))})
    return leaves.select(
        "doc_id", "leaf", "subroot", "root", F.sha2("siblings", 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
