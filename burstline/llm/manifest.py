"""Merkle manifest of a dataset: a root digest, and for every row a witness that the row belongs to it.

A row's leaf is the digest of its values. The leaves of one tree (for documents: of one language), in order,
are hashed in pairs until one node remains; a node without a partner is hashed alone. The trees' roots, in
order of the tree, are hashed the same way to the dataset's root.

Witnesses grow incrementally. ``OpenTrees`` takes leaves one after the other and keeps complete subtrees that
wait for their right-hand sibling, each with the partial witnesses of its leaves. A sibling that completes
extends them. Spark deals the leaves out in aligned blocks of 2^12 and works on each block alone; the
blocks' roots are then appended in the same way, level by level, and extend the witnesses of their blocks. No
task holds more than one block, however many rows a tree has.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from burstline.llm.session import prepare

BLOCK_LEVELS = 12
SIBLINGS = "siblings array<struct<before string, after string>>"
_PAIRS = pa.struct([("before", pa.string()), ("after", pa.string())])


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


class OpenTrees:
    """Complete subtrees in order, larger ones first, with the witnesses of their leaves so far.

    A witness lists, from the leaf upwards, what stands before and after the node in its parent's input.
    """

    def __init__(self):
        self._open: list[tuple[int, str, list[list[str]]]] = []

    def append(self, node: str) -> None:
        self._add(0, node, [[]])

    def _add(self, level: int, root: str, witnesses: list[list[str]]) -> None:
        while self._open and self._open[-1][0] == level:
            _, left, earlier = self._open.pop()
            for witness in earlier:
                witness += ("", root)
            for witness in witnesses:
                witness += (left, "")
            level, root, witnesses = level + 1, digest(left + root), earlier + witnesses
        self._open.append((level, root, witnesses))

    def close(self, levels: int) -> tuple[str, list[list[str]]]:
        """The root at a level and all witnesses up to it, once no node follows."""
        while self._open[-1][0] < levels:
            level, root, witnesses = self._open.pop()
            for witness in witnesses:
                witness += ("", "")
            self._add(level + 1, digest(root), witnesses)
        _, root, witnesses = self._open.pop()
        return root, witnesses


def _close_block(nodes: pa.Table, levels: int) -> tuple[pa.Table, str, list[list[str]]]:
    nodes = nodes.sort_by("place")
    trees = OpenTrees()
    for node in nodes["node"].to_pylist():
        trees.append(node)
    return nodes, *trees.close(min(levels, (nodes["total"][0].as_py() - 1).bit_length()))


def _blocks(nodes: int, levels: int) -> int:
    return (nodes - 1 >> levels) + 1


def _block_root(nodes: pa.Table, levels: int) -> pa.Table:
    nodes, root, _ = _close_block(nodes, levels)
    return pa.table({"tree": nodes["tree"][:1], "place": nodes["block"][:1], "node": [root],
                     "total": [_blocks(nodes["total"][0].as_py(), levels)]})


def _extend_witnesses(nodes: pa.Table, above: pa.Table, levels: int) -> pa.Table:
    """Witnesses of a block's nodes, continued by that of the block."""
    nodes, _, witnesses = _close_block(nodes, levels)
    rest = [text for pair in above["siblings"][0].as_py() for text in (pair["before"], pair["after"])]
    flat = [text for witness in witnesses for text in (*witness, *rest)]
    pairs = pa.StructArray.from_arrays([pa.array(flat[::2], pa.string()), pa.array(flat[1::2], pa.string())], fields=list(_PAIRS))
    size = (len(witnesses[0]) + len(rest)) // 2
    siblings = pa.ListArray.from_arrays(pa.array(range(0, size * len(witnesses) + 1, size) if size else [0] * (len(witnesses) + 1), pa.int32()), pairs)
    for name in ("subroot", "root"):
        nodes = nodes.append_column(name, pa.array([above[name][0].as_py()] * len(witnesses), pa.string()))
    return nodes.append_column("siblings", siblings)


def _in_blocks(nodes: DataFrame, levels: int) -> DataFrame:
    return nodes.withColumn("block", F.shiftright("place", levels))


def _roots(nodes: DataFrame, levels: int) -> DataFrame:
    """The root of every block, as nodes (tree, place, node, total)."""
    return nodes.groupBy("tree", "block").applyInArrow(
        lambda block: _block_root(block, levels), "tree long, place long, node string, total long")


def _witnesses(nodes: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """``nodes`` with subroot, root and siblings; ``above`` has these of every block (tree, block)."""
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
    return nodes.groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInArrow(
        lambda block, of_block: _extend_witnesses(block, of_block, levels), f"{schema}, subroot string, root string, {SIBLINGS}")


def _climb(nodes: DataFrame, largest: int, levels: int) -> DataFrame:
    """(tree, block, subroot, root, siblings) of every node (tree, place, total, node), as a block of lower nodes.

    ``largest`` is the number of nodes in the largest tree.
    """
    if largest == 1:
        found = nodes.withColumns({"subroot": F.col("node"), "root": F.col("node"), "siblings": F.expr(f"cast(array() as {SIBLINGS[9:]})")})
    else:
        nodes = _in_blocks(nodes, levels)
        found = _witnesses(nodes, _climb(_roots(nodes, levels), _blocks(largest, levels), levels), levels)
    return found.select("tree", F.col("place").alias("block"), "subroot", "root", "siblings")


def _numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``rows`` with their place in their group by ``order``, from 0, and the group's total. Null is a group, and first.

    Rows are sorted over all partitions; each partition then only needs the number of rows before it.
    """
    parts = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order).withColumns(
        {"part": F.spark_partition_id(), "at": F.monotonically_increasing_id()}).checkpoint()
    spans = parts.groupBy(F.col(group).alias("of"), F.col("part").alias("in")).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("of").orderBy("in").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumns({"before": F.coalesce(F.sum("n").over(earlier), F.lit(0)), "total": F.sum("n").over(Window.partitionBy("of"))})
    joined = parts.join(spans, F.col("part").eqNullSafe(F.col("in")) & F.col(group).eqNullSafe(F.col("of")))
    return joined.select(*rows.columns, (F.col("at") - F.col("first") + F.col("before")).alias("place"), "total")


def leaf_digest(*values: Column) -> Column:
    """Digest of a row's values: "-" for null, else the number of bytes, a colon and the value as text."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)).cast("binary"), 256)


def build_manifest(leaves: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """``leaves`` with their subroot, root and siblings (array of what stands before and after the node).

    ``leaves`` has tree_key (text; null is a tree of its own, and first), row_id, leaf and any further columns
    except block, node, place, total and tree. A tree's leaves are in order of row_id (null first), rows with
    equal ids in order of their leaf. An empty table gives an empty one.
    """
    prepare(leaves.sparkSession)
    leaves = _numbered(leaves.checkpoint(), "tree_key", ["row_id", "leaf"]).checkpoint()
    trees = leaves.groupBy("tree_key").agg(F.max("total").alias("leaves"))
    trees = _numbered(trees.withColumn("all", F.lit(0)), "all", ["tree_key"]).select(
        F.col("tree_key").alias("key"), "leaves", F.col("place").alias("tree"), F.col("total").alias("trees")).checkpoint()
    sizes = trees.agg(F.max("leaves"), F.max("trees")).first()
    largest, count = (sizes[0] or 1), (sizes[1] or 1)

    nodes = leaves.join(trees.select("key", "tree"), F.col("tree_key").eqNullSafe(F.col("key"))).drop("key")
    nodes = _in_blocks(nodes.withColumn("node", F.col("leaf")), block_levels)
    blocks = _climb(_roots(nodes, block_levels), _blocks(largest, block_levels), block_levels).checkpoint()
    tops = blocks.where("block = 0").join(trees, "tree").select(
        F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.col("trees").alias("total"), F.col("subroot").alias("node"))
    tops = _climb(tops, count, block_levels).select(F.col("block").alias("tree"), F.col("root").alias("top"), F.col("siblings").alias("last"))
    above = blocks.join(tops, "tree").select(
        "tree", "block", "subroot", F.col("top").alias("root"), F.concat("siblings", "last").alias("siblings"))
    return _witnesses(nodes, above, block_levels).drop("block", "node", "place", "total", "tree")


def fold(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf and its witness lead to; it equals the dataset's root only for an unchanged row."""
    return F.aggregate(siblings, leaf, lambda node, pair: F.sha2(F.concat(pair["before"], node, pair["after"]).cast("binary"), 256))


def tampering_digests(documents: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """The manifest of documents by language, and whether it notices that some rows' n_chars has changed.

    Every document gets its leaf, subroot, root and the digest of its witness. About every seventh one, by the
    checksum of its id, is then folded with n_chars one higher, the others as they are: folded_root says where
    that leads and verified whether it is the root. A null n_chars can't change, so such rows always verify.
    """
    values = lambda n_chars: leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    more = (F.col("n_chars").cast("decimal(20,0)") + 1).cast("decimal(20,0)")
    leaves = documents.select(F.col("lang").cast("string").alias("tree_key"), F.col("doc_id").alias("row_id"), values(F.col("n_chars")).alias("leaf"),
                              F.when(changed, values(more)).alias("changed_leaf"))
    siblings = F.col("siblings")
    return build_manifest(leaves, block_levels).select(
        F.col("row_id").alias("doc_id"), "leaf", "subroot", "root",
        F.sha2(F.array_join(F.transform(siblings, lambda pair: F.concat(pair["before"], pair["after"])), "").cast("binary"), 256).alias("proof_sha256"),
        fold(F.coalesce("changed_leaf", "leaf"), siblings).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
