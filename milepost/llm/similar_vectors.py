"""Cluster near-duplicate embeddings by cosine similarity, using one HNSW index per shard.

Identical vectors are deduplicated into one node. Each label's nodes are hash-partitioned into shards of
bounded size, and each node queries every shard of its label. A task first measures its index's recall
against brute force and doubles the beam width until it meets the target. It returns match counts and
spanning edges, never all pairs of a cluster.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    first,
    forall,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from milepost.llm.arrays import sizes_to_bounds, label_connected_components
from milepost.llm.batches import columns
from milepost.llm.frames import propagate_component_min, unique_column_name
from milepost.llm.hnsw import NEIGHBOUR_CAPACITY, HnswGraph, layer_sizes
from milepost.operators.placement import get_target_parallelism
from milepost.sources.workspace import materialize

_GROUP_KEY = ["label", "dimensions"]
_INDEX_SCHEMA = "node long, copies long, embedding array<double>, slot int, clump int, neighbours array<int>"
_N_RECALL_QUERIES = 256
# The graph computes in single precision, so its similarity threshold is relaxed by this much.
_ROUNDING_TOLERANCE = 1e-4


def cluster_similar_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    shard_size: int = 16_384,
    min_recall: float = 0.99,
    beam: int = 32,
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to rows of ``vec_id``, ``embedding`` and ``label``.

    Two rows are linked if they have the same non-null label and their double-precision cosine similarity
    is at least ``min_cosine``. ``n_links`` counts the other rows linked directly. The smallest id in a
    connected component is its ``component_id`` and is marked ``kept``. There are no false positives, and
    recall on the validation queries is at least ``min_recall``.

    A vector that is null, empty or zero, or has a null or non-finite element, is never linked; nor are
    vectors of different lengths. Duplicate rows link to each other. A row with a null id is clustered, but
    is kept only if every id in its component is null. Existing columns with the output names are replaced.
    Empty input gives empty output. The cost per label is proportional to its rows times its shards.
    """
    if not 0 < min_cosine < 1:
        raise ValueError("need 0 < min_cosine < 1")
    valid_vectors = vectors.select(
        "vec_id", "label", "embedding", _vector_digest().alias("digest")
    ).filter("digest IS NOT NULL")
    nodes = materialize(
        valid_vectors.groupBy("digest", "label")
        .agg(
            F.min("vec_id").alias("least_id"),
            count("*").alias("copies"),
            first("embedding").alias("embedding"),
        )
        .withColumns(
            {"dimensions": F.size("embedding"), "node": monotonically_increasing_id()}
        )
    )
    search = _Search(min_cosine, min_recall, beam)
    matches = materialize(
        _query_every_shard(_build_index(nodes, shard_size, search), search)
    )

    edges = matches.selectExpr("node AS a", "linked_to AS b").filter("a != b")
    link_counts = matches.groupBy("node").agg((F.sum("n_found") - 1).alias("n_links"))
    components = propagate_component_min(
        nodes.select("node", "digest", "least_id"), edges, "least_id"
    ).join(link_counts, "node")

    struct_name = unique_column_name(vectors)
    struct_col = col(struct_name)
    joined = vectors.join(
        components.select(struct("*").alias(struct_name)),
        struct_col["digest"] == _vector_digest(),
        "left",
    )
    component_id = coalesce(struct_col["least_id"], "vec_id").cast("long")
    output_cols = {
        "n_links": coalesce(struct_col["n_links"], lit(0)),
        "component_id": component_id,
    }
    return joined.withColumns(
        {**output_cols, "kept": component_id.eqNullSafe(col("vec_id"))}
    ).drop(struct_name)


def _vector_digest() -> Column:
    """Return a 128-bit hash of the label and embedding, or null if the row cannot be linked."""
    is_finite = forall(
        "embedding", lambda value: coalesce(F.abs(value) < float("inf"), lit(False))
    )
    can_link = (
        isnotnull("label") & is_finite & exists("embedding", lambda value: value != 0)
    )
    return when(
        can_link,
        struct(*(xxhash64(lit(seed), "label", "embedding") for seed in (0, 1))),
    )


def _build_index(nodes: DataFrame, shard_size: int, search: "_Search") -> DataFrame:
    """Materialize each shard's HNSW graph, one row per node. ``group`` identifies a (label, dimensions) pair."""
    groups = materialize(
        nodes.groupBy(*_GROUP_KEY)
        .agg(ceil(count("*") / shard_size).alias("n_shards"))
        .withColumn("group", monotonically_increasing_id())
    )
    sharded_nodes = nodes.join(groups, _GROUP_KEY).select(
        "group",
        "n_shards",
        pmod(F.hash("digest"), "n_shards").alias("shard"),
        "node",
        "copies",
        col("embedding").cast("array<double>"),
        xxhash64("digest").alias("draw"),
    )
    shards = sharded_nodes.repartition(
        get_target_parallelism(nodes.sparkSession), "group", "shard"
    ).groupBy("group", "shard")
    return materialize(
        shards.applyInArrow(
            lambda shard: search.index(shard),
            f"group long, n_shards long, shard long, {_INDEX_SCHEMA}",
        )
    )


def _query_every_shard(index: DataFrame, search: "_Search") -> DataFrame:
    all_shards = explode(sequence(lit(0), col("n_shards") - 1))
    cogroup_keys = ["group", "asking", "asked"]
    graphs = index.withColumn("asking", all_shards).withColumnRenamed("shard", "asked")
    # Alias the columns because Spark cannot disambiguate those shared by both sides of a cogroup.
    query_cols = [
        col(name).alias(name) for name in ("group", "node", "slot", "embedding")
    ]
    queries = index.select(
        *query_cols, col("shard").alias("asking"), all_shards.alias("asked")
    )
    n_partitions = get_target_parallelism(index.sparkSession)
    queries, graphs = (
        df.repartition(n_partitions, *cogroup_keys).groupBy(*cogroup_keys)
        for df in (queries, graphs)
    )
    return queries.cogroup(graphs).applyInArrow(
        lambda query_shard, index_shard: search.query(query_shard, index_shard),
        "node long, n_found long, linked_to long",
    )


@dataclass(frozen=True)
class _Search:
    """Builds and queries the index of a single shard within a Spark task."""

    min_cosine: float
    min_recall: float
    first_beam: int

    def index(self, shard: pa.Table) -> pa.Table:
        """Build the graph and add each node's slot, clump id and per-layer neighbours, bottom layer first."""
        shard = shard.sort_by("draw").drop_columns("draw")
        graph = HnswGraph.build(
            _unit_vectors(shard), self.min_cosine - _ROUNDING_TOLERANCE
        )
        slot = np.arange(len(shard), dtype=np.int32)
        bounds = _neighbour_list_bounds(len(shard))
        neighbour_lists = np.empty((bounds[-1], NEIGHBOUR_CAPACITY), np.int32)
        for level, layer in enumerate(graph.layers):
            neighbour_lists[bounds[: len(layer)] + level] = layer
        index_cols = {
            "slot": slot,
            "clump": graph.clump.astype(np.int32),
            "neighbours": pa.ListArray.from_arrays(
                bounds * NEIGHBOUR_CAPACITY, neighbour_lists.ravel()
            ),
        }
        return pa.table(dict(zip(shard.column_names, shard.columns)) | index_cols)

    def query(self, query_shard: pa.Table, index_shard: pa.Table) -> pa.Table:
        """Return each query's matching row count, including itself, and each node's component representative."""
        query_shard = query_shard.sort_by("slot")
        index_shard = index_shard.sort_by("slot")
        queries = _unit_vectors(query_shard)
        index_vectors = _unit_vectors(index_shard)
        copies, clump = columns(index_shard, "copies", "clump")
        neighbour_lists = (
            index_shard["neighbours"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, NEIGHBOUR_CAPACITY)
        )
        bounds = _neighbour_list_bounds(len(index_vectors))
        layers = [
            neighbour_lists[bounds[:size] + level]
            for level, size in enumerate(layer_sizes(len(index_vectors)))
        ]
        graph = HnswGraph(index_vectors.astype(np.float32), layers, clump)
        beam = self._audited_beam(graph, index_vectors, queries)
        is_same_shard = query_shard["node"][0] == index_shard["node"][0]

        nodes = np.concatenate([query_shard["node"], index_shard["node"]])
        n_matches = np.zeros(len(nodes), np.int64)
        roots = np.arange(len(nodes))
        for batch in graph.batches(len(queries)):
            is_reached = self._reached_clumps(graph, queries[batch], beam).any(axis=0)
            if is_same_shard:
                is_reached[clump[batch]] = True
            candidates = np.flatnonzero(is_reached[clump])
            query_idx, candidate_idx = np.nonzero(
                queries[batch] @ index_vectors[candidates].T >= self.min_cosine
            )
            query_idx = query_idx + batch.start
            match_idx = candidates[candidate_idx]
            np.add.at(n_matches, query_idx, copies[match_idx])
            roots = label_connected_components(
                roots[query_idx], roots[len(queries) + match_idx], len(nodes)
            )[roots]
        result = pa.table(
            {"node": nodes, "n_found": n_matches, "linked_to": nodes[roots]}
        )
        return result.filter((n_matches > 0) | (nodes != nodes[roots]))

    def _reached_clumps(
        self, graph: HnswGraph, queries: np.ndarray, beam: int | None
    ) -> np.ndarray:
        """Return a query-by-clump mask of the near-duplicate groups reached; all true if ``beam`` is None."""
        is_reached = np.full((len(queries), len(graph.clump)), beam is None)
        if beam is not None:
            nodes, cosines = graph.search(queries, beam)
            # A node within twice the threshold angle may have a near-duplicate within the threshold.
            query_idx, candidate_idx = np.nonzero(
                cosines >= 2 * self.min_cosine**2 - 1 - _ROUNDING_TOLERANCE
            )
            is_reached[query_idx, graph.clump[nodes[query_idx, candidate_idx]]] = True
        return is_reached

    def _audited_beam(
        self, graph: HnswGraph, index_vectors: np.ndarray, queries: np.ndarray
    ) -> int | None:
        """Return the smallest beam width that passes both recall checks, or None if it amounts to a full scan.

        Few real queries have any match, so the second check queries the shard's own vectors,
        each perturbed by almost the threshold angle.
        """
        rng = np.random.default_rng(0)
        query_sample, index_sample = (
            vectors[rng.permutation(len(vectors))[:_N_RECALL_QUERIES]]
            for vectors in (queries, index_vectors)
        )
        perturbed = _l2_normalize(
            index_sample
            + np.sqrt(1 - self.min_cosine**2)
            * _l2_normalize(rng.standard_normal(index_sample.shape))
        )
        beam = self.first_beam
        while any(
            self._recall(graph, index_vectors, sample, beam) < self.min_recall
            for sample in (perturbed, query_sample)
        ):
            beam *= 2
            if beam * NEIGHBOUR_CAPACITY >= 4 * len(index_vectors):
                return None
        return beam

    def _recall(
        self,
        graph: HnswGraph,
        index_vectors: np.ndarray,
        queries: np.ndarray,
        beam: int,
    ) -> float:
        """Return recall macro-averaged over queries, so that large clusters do not outweigh isolated pairs."""
        recalls = []
        for batch in graph.batches(len(queries)):
            is_match = queries[batch] @ index_vectors.T >= self.min_cosine
            is_found = (
                is_match
                & self._reached_clumps(graph, queries[batch], beam)[:, graph.clump]
            )
            recalls += [
                n_found / n_expected
                for n_found, n_expected in zip(
                    is_found.sum(axis=1), is_match.sum(axis=1)
                )
                if n_expected
            ]
        return np.mean(recalls) if recalls else 1.0


def _neighbour_list_bounds(n_nodes: int) -> np.ndarray:
    """Return the offsets of each node's neighbour lists; a node has one list per layer it belongs to."""
    return sizes_to_bounds(
        sum(np.arange(n_nodes) < size for size in layer_sizes(n_nodes))
    )


def _unit_vectors(shard: pa.Table) -> np.ndarray:
    return _l2_normalize(
        shard["embedding"].combine_chunks().flatten().to_numpy().reshape(len(shard), -1)
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row, first scaling by its largest magnitude to avoid overflow and underflow."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
