"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    min_by,
    when,
    xxhash64,
)

from milepost.sources.workspace import materialize, release

# Approximate limit on the number of edges a task holds in memory.
MAX_EDGES_PER_BATCH = 1_000_000


def connected_components(
    edges: DataFrame, max_edges_per_batch: int = MAX_EDGES_PER_BATCH
) -> DataFrame:
    """Return ``node`` and ``component`` for every node linked to another node by an edge ``(a, b)``.

    Nodes are 64-bit integers, and each component is labelled with one of its nodes. Each iteration
    merges every node into its minimum-hash neighbour, itself included. This removes a constant fraction
    of the nodes regardless of topology, so even a high-diameter component needs only logarithmically
    many iterations, each on a smaller table than the last. Iteration stops once at most
    ``max_edges_per_batch`` edges remain.
    """
    mappings = []
    edges = materialize(edges.filter("a != b").select("a", "b"))
    while (n_edges := edges.count()) > max_edges_per_batch:
        n_partitions = max(
            ceil(n_edges / max_edges_per_batch),
            edges.sparkSession.sparkContext.defaultParallelism,
        )
        # Nodes with nearby ids tend to be linked, so range partitioning keeps most of a component in one task.
        partitioned = _normalize_edges(edges).repartitionByRange(n_partitions, "a", "b")
        stars = materialize(
            _reduce_to_stars(partitioned, len(mappings), max_edges_per_batch).filter(
                "a != b"
            )
        )
        mappings.append(materialize(_find_min_hash_neighbours(stars, len(mappings))))
        contracted = materialize(
            _normalize_edges(_relabel_endpoints(stars, mappings[-1]))
        )
        release(edges, stars)
        edges = contracted

    stars = _reduce_to_stars(edges.coalesce(1), len(mappings), max_edges_per_batch)
    labels = materialize(stars.selectExpr("b AS node", "a AS component"))
    release(edges)
    for mapping in reversed(mappings):
        labels = mapping.join(
            labels.toDF("component", "final"), "component", "left"
        ).select("node", coalesce("final", "component").alias("component"))
    return labels


def _hash_node(node_col: str, seed: int) -> Column:
    return xxhash64(lit(seed), node_col)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _reduce_to_stars(
    edges: DataFrame, seed: int, max_edges_per_batch: int
) -> DataFrame:
    """Replace each task-local component with a star graph, preserving connectivity with fewer edges.

    The centre ``a`` is the minimum-hash node, so the star contracts in a single iteration.
    The centre also has a self-loop.
    """

    def label_connected_components(endpoints: np.ndarray, n_nodes: int) -> np.ndarray:
        """Label each 0-based node with the smallest node in its component; ``endpoints`` has one column per edge."""
        labels = np.arange(n_nodes)
        while (endpoints[0] != endpoints[1]).any():
            np.minimum.at(labels, endpoints.max(axis=0), endpoints.min(axis=0))
            while (labels != labels[labels]).any():
                labels = labels[labels]
            endpoints = labels[endpoints]
        return labels

    def chunk_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[list[pa.RecordBatch]]:
        chunk, n_buffered = [], 0
        for batch in batches:
            if n_buffered >= max_edges_per_batch:
                yield chunk
                chunk, n_buffered = [], 0
            chunk.append(batch)
            n_buffered += len(batch)
        if chunk:
            yield chunk

    def build_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            a, b, hash_a, hash_b = (
                column.to_numpy() for column in pa.Table.from_batches(chunk).columns
            )
            nodes, first_indices, endpoints = np.unique(
                np.concatenate([a, b]), return_index=True, return_inverse=True
            )
            hash_order = np.argsort(np.concatenate([hash_a, hash_b])[first_indices])
            nodes = nodes[hash_order]
            endpoints = np.argsort(hash_order)[endpoints].reshape(2, -1)
            yield pa.record_batch(
                [nodes[label_connected_components(endpoints, len(nodes))], nodes],
                names=["a", "b"],
            )

    hashed = edges.withColumns(
        {f"hash_{endpoint}": _hash_node(endpoint, seed) for endpoint in "ab"}
    )
    return hashed.mapInArrow(build_star_edges, "a long, b long")


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_endpoint = when(
        _hash_node("a", seed) < _hash_node("b", seed), col("a")
    ).otherwise(col("b"))
    return (
        edges.select(
            min_hash_endpoint.alias("choice"), explode(array("a", "b")).alias("node")
        )
        .groupBy("node")
        .agg(min_by("choice", _hash_node("choice", seed)).alias("component"))
    )


def _relabel_endpoints(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    relabelled = edges.join(mapping.toDF("a", "new_a"), "a").join(
        mapping.toDF("b", "new_b"), "b"
    )
    return relabelled.selectExpr("new_a AS a", "new_b AS b")
