"""Connected components of a graph with 64-bit integer node IDs."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from studylake.llm.tables import stage
from studylake.operators.joins import lookup
from studylake.sources.scratch import make_parquet_materializer, workspace


def connected_components(edges: DataFrame) -> DataFrame:
    """Given (`node`, `root`) edges, return one row per `node` with its component's minimum node ID as `root`.

    Root nodes get no row of their own. Large-star and small-star steps (Kiveris et al., 2014) alternate
    until the graph is a star forest. Each step is an aggregation and a join that Spark can split, so a
    node's neighbours are never collected into a single task.
    """
    with workspace(edges.sparkSession, "components") as scratch_dir:
        materialize = make_parquet_materializer(scratch_dir)
        oriented_edges = edges.select(
            greatest("node", "root").alias("node"), least("node", "root").alias("root")
        )
        edges = materialize(oriented_edges.filter("node != root").distinct())
        while not _is_star_forest(edges):
            edges = materialize(_small_star(materialize(_large_star(edges))))
        return stage(edges, "components")


def spanning_stars(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce an edge list to a star forest with the same components and one edge per non-root node."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = np.split(endpoints, 2)
    parent = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        needs_merge = parent[left] != parent[right]
        left = parent[left[needs_merge]]
        right = parent[right[needs_merge]]
    is_leaf = parent != np.arange(len(nodes))
    return nodes[is_leaf], nodes[parent[is_leaf]]


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    joined = lookup(
        edges, _min_neighbours(edges).withColumnRenamed("node", "root"), "root"
    )
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined = lookup(edges, _min_neighbours(edges), "node", "inner")
    larger_endpoint = when(col("root") == col("lowest"), col("node")).otherwise(
        col("root")
    )
    return joined.select(
        larger_endpoint.alias("node"), col("lowest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("is_upper", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("is_upper").alias("is_upper"), count("*").alias("degree")
    )
    return degrees.filter("is_upper = 1 AND degree > 1").isEmpty()
