"""Connected components of a graph given as links, without gathering links or components anywhere."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union-find over each batch: every node with its root, so at most one link per node stays."""
    for batch in batches:
        parent: dict = {}

        def root(node):
            while parent.setdefault(node, node) != node:
                parent[node] = node = parent[parent[node]]
            return node

        for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(), strict=True):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
        links = [(node, root(node)) for node in parent]
        links = [(a, b) for a, b in links if a != b]
        yield pa.record_batch([pa.array([x[i] for x in links], batch.schema.field("a").type) for i in (0, 1)], ["a", "b"])


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b), the component being its smallest node.

    Union-find shrinks the links of each batch to a forest. Then alternating star steps hang nodes on
    smaller neighbours until nothing moves. A step groups with map-side minima and joins, so a node with
    very many links is spread over tasks. Nodes without links, and nulls, are not in the result.
    """
    kind = links.schema["a"].dataType.simpleString()
    links = links.select("a", "b").where("a != b").mapInArrow(_forest, f"a {kind}, b {kind}").distinct().checkpoint()
    before = None
    while (now := _state(links)) != before:
        before = now
        # Large step: larger neighbours move to the smallest of a node and its neighbours.
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        links = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        # Small step: a node and its smaller neighbours move to the smallest of them.
        least = links.groupBy("a").agg(F.min("b").alias("low"))
        moved = links.join(least, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = moved.unionByName(least.withColumnRenamed("low", "b")).distinct().checkpoint()
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
