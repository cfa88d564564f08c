"""Cluster near-duplicate documents by word shingle similarity and keep one document per cluster.

Identical shingle sets are first deduplicated into one node. Each node is then compared with its best
candidates in an LSH forest, which connects most of each cluster with a few edges per document. A second
pass compares all candidates still in different components, and a third covers pairs separated when
a hot bucket was split. Candidate pairs are verified against the full shingle sets.
"""

from collections.abc import Iterator
from functools import partial
from hashlib import md5
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, monotonically_increasing_id, struct

from milepost.llm.arrays import run_bounds
from milepost.llm.batches import rebatch_by_key
from milepost.llm.crowds import find_hot_bucket_candidates
from milepost.llm.frames import (
    ROW_KEY,
    annotate,
    join_on_row_key,
    select_keyed_texts,
    propagate_component_min,
    row_key_columns,
    materialize_and_release_shuffle,
)
from milepost.llm.lsh_forest import (
    LshForest,
    filter_multi_component_hot_buckets,
    find_nearest_neighbours,
    find_cross_component_neighbours,
    find_shared_roots,
)
from milepost.llm.minhash import is_similar, shingle_sets, signature
from milepost.operators.components import connected_components
from milepost.operators.joins import join_lookup, disable_broadcast
from milepost.operators.placement import get_target_parallelism
from milepost.sources.workspace import materialize


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 75,
    region_size: int = 1024,
) -> DataFrame:
    """Return ``doc_id``, the row key, ``n_shingles``, ``component_id`` and a ``kept`` flag for each input row.

    Two documents match if the Jaccard similarity of their shingle sets is at least ``min_percent`` percent.
    Words are split on ASCII whitespace, A to Z are lower-cased, and a text with too few words is a single
    shingle. The document with the smallest id supplies the ``component_id`` and is kept. With the defaults,
    the false negative rate for a pair at the threshold is about 1 in 100,000, regardless of how many other
    sets resemble it. ``region_size`` only limits how many sets a task compares at once.

    Text that is null or has no words never matches. Null ids sort last and give a null ``component_id`` if kept.
    Ties on id are broken by text hash, and duplicate rows get the same result. Empty input produces empty output.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("need 0 < min_percent <= 100")
    signatures = annotate(
        docs.select("doc_id", *row_key_columns(), "text"),
        partial(_compute_signatures, shingle_words),
        "n_shingles long, digest binary, signature binary",
    )
    signatures = materialize(
        signatures.drop("text").withColumn("node", monotonically_increasing_id())
    )
    sets = materialize(
        signatures.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min(struct(*ROW_KEY, "doc_id", "node", "n_shingles", "signature")).alias(
                "first"
            )
        )
        .select("digest", "first.*")
    )
    edges = _find_duplicate_edges(
        sets,
        select_keyed_texts(docs),
        shingle_words,
        LshForest(min_percent, region_size),
    )

    doc_key = struct(*ROW_KEY, "doc_id")
    canonical_docs = propagate_component_min(
        sets.select("digest", "node", doc_key.alias("leader")), edges, "leader"
    )
    canonical_key = coalesce("leader", doc_key)
    return join_lookup(
        disable_broadcast(signatures.drop("node")), canonical_docs, "digest", "left"
    ).select(
        "doc_id",
        *ROW_KEY,
        "n_shingles",
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == doc_key).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Keep one full row per cluster from ``cluster_near_duplicates``, also removing exact duplicates of that row."""
    kept_counts = materialize(
        cluster_near_duplicates(docs, **options)
        .filter("kept")
        .groupBy(*ROW_KEY)
        .count()
    )
    unique_keys, duplicate_keys = (
        kept_counts.filter(condition).drop("count")
        for condition in ("count = 1", "count > 1")
    )
    unique_docs = join_on_row_key(docs, disable_broadcast(unique_keys), "inner")
    if duplicate_keys.isEmpty():
        return unique_docs
    duplicate_docs = join_on_row_key(
        docs, disable_broadcast(materialize(duplicate_keys)), "inner"
    )
    return unique_docs.union(duplicate_docs.dropDuplicates(["doc_id", "text"]))


def _compute_signatures(shingle_words: int, texts: pa.Array) -> tuple[list, list, list]:
    sets = list(shingle_sets(texts, shingle_words))
    digests = [md5(shingles, usedforsecurity=False).digest() for shingles in sets]
    return list(map(len, sets)), digests, list(map(signature, sets))


def _find_duplicate_edges(
    sets: DataFrame, texts: DataFrame, shingle_words: int, forest: LshForest
) -> DataFrame:
    """Return enough verified edges ``(a, b)`` between nodes to span every connected component."""
    shared_roots = materialize_and_release_shuffle(
        find_shared_roots(sets, forest).join(disable_broadcast(sets), "node")
    )
    members = materialize_and_release_shuffle(
        texts.join(disable_broadcast(shared_roots), ROW_KEY).dropDuplicates(["node"])
    )

    def verify_pairs(candidates: DataFrame, labelled: DataFrame) -> DataFrame:
        return (
            candidates.join(
                disable_broadcast(labelled.select("node", "component", "text")), "node"
            )
            .repartition(get_target_parallelism(sets.sparkSession), "region")
            .sortWithinPartitions("region")
            .mapInArrow(
                partial(_verify_candidates, shingle_words, forest.min_percent),
                "a long, b long",
            )
        )

    def label_members(components: DataFrame) -> DataFrame:
        labelled = members.join(disable_broadcast(components), "node", "left")
        return labelled.withColumn("component", coalesce("component", "node"))

    singletons = members.withColumn("component", col("node"))
    components = connected_components(
        materialize_and_release_shuffle(
            verify_pairs(find_nearest_neighbours(singletons, forest), singletons)
        )
    )
    clustered = label_members(components)
    edges = materialize_and_release_shuffle(
        verify_pairs(
            find_cross_component_neighbours(clustered, forest), clustered
        ).union(components)
    )
    if shared_roots.filter("crowded != 0").isEmpty():
        return edges
    hot_members = materialize_and_release_shuffle(
        filter_multi_component_hot_buckets(
            label_members(connected_components(edges)).filter("crowded != 0")
        )
    )
    return edges.union(
        materialize_and_release_shuffle(
            verify_pairs(
                find_hot_bucket_candidates(hot_members, shingle_words, forest),
                hot_members,
            )
        )
    )


def _verify_candidates(
    shingle_words: int, min_percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Verify candidate pairs by region. A region receives each text once, however many pairs it appears in."""
    for batch in rebatch_by_key(batches, "region"):
        sets = shingle_sets(batch["text"], shingle_words)
        edges = []
        for start, stop in pairwise(run_bounds(batch["region"].to_numpy()).tolist()):
            members = (
                batch[start:stop].select(["node", "component", "partners"]).to_pydict()
            )
            edges += _find_spanning_edges(
                members, dict(zip(members["node"], sets)), min_percent
            )
        yield pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, 2).T), names=["a", "b"]
        )


def _find_spanning_edges(
    members: dict[str, list], sets: dict, min_percent: int
) -> Iterator[tuple[int, int]]:
    """Yield candidate pairs that pass the exact Jaccard check, using union-find to skip already connected pairs."""
    component = dict(zip(members["node"], members["component"]))
    parent = {}

    def find_root(node: int) -> int:
        while component[node] in parent:
            component[node] = parent[component[node]]
        return component[node]

    for node, partners in zip(members["node"], members["partners"]):
        for partner in partners:
            if find_root(node) != find_root(partner) and is_similar(
                sets[node], sets[partner], min_percent
            ):
                parent[find_root(node)] = find_root(partner)
                yield node, partner
