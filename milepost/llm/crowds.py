"""Recover pairs missed when an LSH forest splits a hot bucket, using prefix filtering (Xiao et al., WWW 2008).

All sets are sorted in one global order, rarest shingles first. Two similar sets can only reach the required
overlap if their first common shingle lies in a short prefix of both. The frequent shingles that caused the hot
bucket sort last, and shingles found in only one component are skipped, so few sets become candidates.
Those that do are compared in tiles of bounded size, however many there are.
"""

from collections.abc import Iterator
from functools import partial
from hashlib import md5
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from milepost.llm.arrays import run_bounds
from milepost.llm.batches import columns, text_chunk_slices, rebatch_by_key
from milepost.llm.frames import materialize_and_release_shuffle, aggregate_counters
from milepost.llm.lsh_forest import (
    CANDIDATE_SCHEMA,
    REGION_SHINGLES,
    LshForest,
    all_partners,
)
from milepost.llm.minhash import shingle_sets, to_signature_matrix
from milepost.operators.joins import join_lookup, disable_broadcast
from milepost.operators.placement import get_target_parallelism, repartition_small_input
from milepost.sources.workspace import release

# Counter collisions only overestimate shingle frequency. Any global order finds the same pairs.
_N_COUNTERS = 1 << 20
_PREFIX_SCHEMA = "shingle long, node long, component long, n_shingles long, room long"


def find_hot_bucket_candidates(
    members: DataFrame, shingle_words: int, forest: LshForest
) -> DataFrame:
    """Return all candidate pairs of members in different components as ``region``, ``node`` and ``partners``.

    ``members`` has one row per ``node`` with its ``component``, ``text`` and ``signature``.
    """
    texts = repartition_small_input(members.select("node", "component", "text"))
    frequency = aggregate_counters(
        texts, partial(_shingle_counter_indices, shingle_words), _N_COUNTERS
    )
    extract_prefixes = partial(
        _extract_prefix_shingles,
        shingle_words,
        forest.min_percent,
        frequency.astype(np.float32),
    )
    prefixes = materialize_and_release_shuffle(
        texts.mapInArrow(extract_prefixes, _PREFIX_SCHEMA)
    )
    shared_prefixes = materialize_and_release_shuffle(
        _filter_cross_component_prefixes(prefixes, forest.region_size)
    )
    release(prefixes)
    return (
        _assign_tiles(
            shared_prefixes.join(
                disable_broadcast(members.select("node", "signature")), "node"
            )
        )
        .repartition(get_target_parallelism(members.sparkSession), "tile")
        .sortWithinPartitions("tile", "node")
        .mapInArrow(partial(_generate_candidate_pairs, forest), CANDIDATE_SCHEMA)
        .dropDuplicates(["region", "node"])
    )


def _shingle_counter_indices(shingle_words: int, texts: pa.Array) -> np.ndarray:
    return np.concatenate(list(shingle_sets(texts, shingle_words))) % _N_COUNTERS


def _extract_prefix_shingles(
    shingle_words: int,
    min_percent: int,
    frequency: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each set's prefix shingles. ``room`` is the maximum size of a similar set that first overlaps there."""
    for batch in batches:
        for chunk in text_chunk_slices(batch["text"]):
            rows, prefixes = batch[chunk], []
            for shingles, *ids in zip(
                shingle_sets(rows["text"], shingle_words),
                *columns(rows, "node", "component"),
            ):
                size = len(shingles)
                max_sizes = (100 + min_percent) * np.arange(
                    size, 0, -1
                ) // min_percent - size
                max_sizes = max_sizes[
                    100 * np.arange(size, 0, -1) >= min_percent * size
                ]
                prefix = shingles[
                    np.argsort(frequency[shingles % _N_COUNTERS], kind="stable")[
                        : len(max_sizes)
                    ]
                ]
                prefixes.append(
                    np.broadcast_arrays(prefix.view(np.int64), *ids, size, max_sizes)
                )
            yield pa.record_batch(
                list(np.hstack(prefixes)),
                names=["shingle", "node", "component", "n_shingles", "room"],
            )


def _filter_cross_component_prefixes(
    prefixes: DataFrame, region_size: int
) -> DataFrame:
    """Keep the prefix rows that could match another component, and add each shingle's block counts.

    Nodes outside a shingle's largest component form the probe side (``is_stranger``). Every new edge includes one.
    """

    def count_blocks(n_sets: Column, n_shingles: Column) -> Column:
        return ceil(2 * greatest(n_sets / region_size, n_shingles / REGION_SHINGLES))

    component_stats = prefixes.groupBy("shingle", "component").agg(
        count("*").alias("n"),
        F.sum("n_shingles").alias("load"),
        F.min("n_shingles").alias("smallest"),
        F.max("room").alias("most_room"),
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        F.max(struct("n", "component", "load")).alias("largest"),
        F.sum("n").alias("n"),
        F.sum("load").alias("load"),
        F.min("smallest").alias("smallest"),
        F.max("most_room").alias("most_room"),
    )
    return (
        join_lookup(
            disable_broadcast(prefixes),
            shingle_stats.filter("n > largest.n AND smallest <= most_room"),
            "shingle",
        )
        .filter("n_shingles <= most_room AND smallest <= room")
        .select(
            *prefixes.columns,
            (col("component") != col("largest.component")).alias("is_stranger"),
            count_blocks(col("n"), col("load")).alias("n_asked"),
            count_blocks(expr("n - largest.n"), expr("load - largest.load")).alias(
                "n_asking"
            ),
        )
    )


def _assign_tiles(prefixes: DataFrame) -> DataFrame:
    """Replicate rows so that each of a shingle's probe blocks shares a ``tile`` with each block of all its nodes."""

    def tile_id(probe: Column, index: Column) -> Column:
        return xxhash64("shingle", probe, index)

    probe_block, index_block = (
        pmod(xxhash64("node"), name) for name in ("n_asking", "n_asked")
    )
    probe_blocks, index_blocks = (
        sequence(lit(0), col(name) - 1) for name in ("n_asking", "n_asked")
    )
    index_tiles = transform(probe_blocks, lambda block: tile_id(block, index_block))
    probe_tiles = transform(index_blocks, lambda block: tile_id(probe_block, block))
    tiles = when(col("is_stranger"), array_union(index_tiles, probe_tiles)).otherwise(
        index_tiles
    )
    return prefixes.select(
        explode(tiles).alias("tile"),
        "node",
        "component",
        "n_shingles",
        "room",
        "signature",
    )


def _generate_candidate_pairs(
    forest: LshForest, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each tile's candidate pairs, using a hash of the pairs as the region id.

    Sets that share one rare shingle tend to share many, so the hash lets repeated regions be deduplicated.
    """
    for tiles in rebatch_by_key(batches, "tile"):
        arrays = [
            *columns(tiles, "node", "component", "n_shingles", "room"),
            to_signature_matrix(tiles["signature"]),
        ]
        results = []
        for start, stop in pairwise(run_bounds(tiles["tile"].to_numpy()).tolist()):
            node, component, size, max_size, signatures = (
                array[start:stop] for array in arrays
            )
            size_ok = size[:, None] <= max_size
            is_eligible = size_ok & size_ok.T & (component[:, None] != component)
            if (
                is_eligible.any()
                and (
                    agreement := forest.plausible_agreements(signatures) * is_eligible
                ).any()
            ):
                digest = md5(
                    node[np.argwhere(agreement)].tobytes(), usedforsecurity=False
                ).digest()
                candidates = all_partners(node, agreement)
                region_id = np.frombuffer(digest, np.int64)[0]
                results.append(
                    pa.record_batch(
                        {
                            "region": np.full(len(candidates["node"]), region_id),
                            **candidates,
                        }
                    )
                )
        if results:
            yield pa.concat_batches(results)
