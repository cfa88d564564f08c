"""Generate near-duplicate candidates with an LSH forest (Bawa, Condie and Ganesan, WWW 2005).

Each of the 32 trees lists all signatures, rotated by a different offset and sorted, so that
neighbours share long prefixes. A root is a bucket keyed by a prefix of four values. The signatures under
one root form a region. Oversized regions are split recursively between the neighbours with the
shortest common prefix, so hot buckets are searched at a greater depth.
A node is a distinct shingle set, with its ``n_shingles`` and ``signature``.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    expr,
    lit,
    nullif,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from milepost.llm.arrays import sizes_to_bounds, run_bounds
from milepost.llm.batches import columns
from milepost.llm.minhash import SIGNATURE_LENGTH, to_signature_matrix
from milepost.operators.joins import join_lookup, disable_broadcast
from milepost.operators.placement import get_target_parallelism

CANDIDATE_SCHEMA = "region long, node long, partners array<long>"

_ROOT_BYTES = 8
_N_TREES = 2 * SIGNATURE_LENGTH // _ROOT_BYTES
# Regions are also capped by total shingle count, since a single task verifies all of a region's candidates.
REGION_SHINGLES = 1 << 22
# Number of rows on each side of a split that belong to both regions.
_OVERLAP = 2
# Discard pairs whose estimated similarity is this many standard deviations below the threshold.
_N_STD_DEVS = 4.5


@dataclass(frozen=True)
class LshForest:
    """Searches a partition of the sorted trees for pairs whose Jaccard similarity may reach ``min_percent``."""

    min_percent: int
    region_size: int

    def search(
        self, selector: Callable, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the candidates that ``selector`` picks from each region's nodes and signature agreement matrix."""
        for chunk in self._stretches(batches):
            root, node, component, n_shingles = columns(
                chunk, "root", "node", "component", "n_shingles"
            )
            paths = to_signature_matrix(chunk["path"])
            attributes, results = [
                paths,
                component,
                n_shingles,
                *columns(chunk, "tree", "crowded"),
            ], []
            for region in self._regions(root, paths, component, n_shingles):
                agreement = self._agreements(
                    *(attribute[region] for attribute in attributes)
                )
                if agreement.any():
                    selected = selector(node[region], agreement)
                    region_id = root[region.start] ^ node[region.start]
                    results.append(
                        pa.record_batch(
                            {
                                "region": np.full(len(selected["node"]), region_id),
                                **selected,
                            }
                        )
                    )
            if results:
                yield pa.concat_batches(results)

    def plausible_agreements(self, signatures: np.ndarray) -> np.ndarray:
        """Count the matching values for each pair of signatures, zeroing counts too low for a near-duplicate."""
        agreement = np.zeros((len(signatures), len(signatures)), np.uint8)
        by_position = np.ascontiguousarray(signatures.T)
        block_size = max((1 << 18) // agreement.size, 1)
        for start in range(0, SIGNATURE_LENGTH, block_size):
            values = by_position[start : start + block_size]
            agreement += (
                (values[:, :, None] == values[:, None])
                .view(np.uint8)
                .sum(axis=0, dtype=np.uint8)
            )
        threshold = self.min_percent / 100
        min_matches = SIGNATURE_LENGTH * threshold - _N_STD_DEVS * sqrt(
            SIGNATURE_LENGTH * threshold * (1 - threshold)
        )
        return agreement * (agreement >= min_matches)

    def _stretches(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        """Yield each batch prefixed with up to ``region_size`` rows from the previous chunk's last root."""
        carryover = []
        for batch in filter(len, batches):
            chunk = pa.Table.from_batches([*carryover, batch])
            yield chunk
            last_root_start = run_bounds(chunk["root"].to_numpy())[-2]
            carryover = chunk[
                max(last_root_start, len(chunk) - self.region_size) :
            ].to_batches()

    def _regions(
        self,
        root: np.ndarray,
        paths: np.ndarray,
        component: np.ndarray,
        n_shingles: np.ndarray,
    ) -> Iterator[slice]:
        """Yield the regions that contain more than one component, splitting oversized ones."""
        pending = list(pairwise(run_bounds(root).tolist()))
        n_changes = sizes_to_bounds(component[1:] != component[:-1])
        offsets = sizes_to_bounds(n_shingles)
        while pending:
            start, stop = pending.pop()
            if n_changes[start] == n_changes[stop - 1]:
                continue
            quarter = (stop - start) // 4
            within_limits = (
                stop - start <= self.region_size
                and offsets[stop] - offsets[start] <= REGION_SHINGLES
            )
            if within_limits or quarter <= _OVERLAP:
                yield slice(start, stop)
            else:
                middle = paths[start + quarter : stop - quarter]
                common_prefix = np.logical_and.accumulate(
                    middle[1:] == middle[:-1], axis=1
                ).sum(axis=1)
                split = start + quarter + 1 + int(common_prefix.argmin())
                pending += [(start, split + _OVERLAP), (split - _OVERLAP, stop)]

    def _agreements(
        self,
        paths: np.ndarray,
        component: np.ndarray,
        n_shingles: np.ndarray,
        tree: np.ndarray,
        hot_mask: np.ndarray,
    ) -> np.ndarray:
        """Count the matching signature values for each pair, zeroing pairs that are not candidates in this region."""
        agreement = self.plausible_agreements(paths)
        is_candidate = (agreement > 0) & (component[:, None] != component)
        is_large_enough = 100 * n_shingles[:, None] >= self.min_percent * n_shingles
        is_candidate &= is_large_enough & is_large_enough.T
        # Deduplicate across trees: a pair belongs to the first tree in which it shares an unsplit root.
        roots = paths.view(np.uint64)
        for earlier_tree in range(tree[0]):
            if not is_candidate.any():
                break
            root = roots[:, earlier_tree - tree[0]]
            is_candidate &= (root[:, None] != root) | (
                hot_mask >> earlier_tree & 1 == 1
            )
        return agreement * is_candidate


def find_shared_roots(sets: DataFrame, forest: LshForest) -> DataFrame:
    """Return each node that shares a root, the ``trees`` where it does, and a ``crowded`` bitmask of hot buckets."""
    exploded = sets.withColumn("tree", explode(sequence(lit(0), lit(_N_TREES - 1))))
    exploded = exploded.select("node", "tree", "n_shingles", _root().alias("root"))
    is_hot = (count("*") > forest.region_size) | (F.sum("n_shingles") > REGION_SHINGLES)
    roots = exploded.groupBy("root").agg(
        count("*").alias("n"), is_hot.cast("long").alias("is_crowded")
    )
    return (
        join_lookup(disable_broadcast(exploded), roots.filter("n > 1"), "root")
        .groupBy("node")
        .agg(
            collect_list("tree").alias("trees"),
            expr("bit_or(shiftleft(is_crowded, tree))").alias("crowded"),
        )
    )


def find_nearest_neighbours(members: DataFrame, forest: LshForest) -> DataFrame:
    """Pair each node with its best lower-id and higher-id candidates, as ``region``, ``node``, ``partners``."""
    candidates = _search_forest(
        members,
        forest,
        _select_nearest,
        "region long, node long, partner long, agreement long",
    )
    best = candidates.groupBy("node", col("partner") < col("node")).agg(
        F.max(struct("agreement", "region", "partner")).alias("best")
    )
    pairs = best.selectExpr(
        "best.region",
        "greatest(node, best.partner) AS a",
        "least(node, best.partner) AS b",
    )
    return (
        pairs.withColumn("node", explode(array("a", "b")))
        .groupBy("region", "node")
        .agg(collect_set(nullif("b", "node")).alias("partners"))
    )


def find_cross_component_neighbours(members: DataFrame, forest: LshForest) -> DataFrame:
    """Return all candidate pairs that differ in ``component``, as ``region``, ``node``, ``partners``."""
    return _search_forest(members, forest, all_partners, CANDIDATE_SCHEMA)


def filter_multi_component_hot_buckets(members: DataFrame) -> DataFrame:
    """Keep the members of hot buckets that span several components, where a split may have separated a match."""
    exploded = members.withColumn("tree", explode("trees")).filter(
        bit_get("crowded", "tree") == 1
    )
    exploded = exploded.select("node", "component", _root().alias("root"))
    roots = exploded.groupBy("root").agg(
        (F.min("component") < F.max("component")).alias("is_divided")
    )
    affected_nodes = join_lookup(
        disable_broadcast(exploded), roots.filter("is_divided"), "root"
    ).select("node")
    return members.join(disable_broadcast(affected_nodes), "node", "left_semi")


def _search_forest(
    members: DataFrame, forest: LshForest, selector: Callable, schema: str
) -> DataFrame:
    path = substring(
        concat("signature", "signature"),
        col("tree") * _ROOT_BYTES + 1,
        2 * SIGNATURE_LENGTH,
    )
    exploded = members.withColumn("tree", explode("trees")).select(
        _root().alias("root"),
        path.alias("path"),
        "node",
        "component",
        "n_shingles",
        "tree",
        "crowded",
    )
    # Only hot buckets are split across partitions.
    split_key = when(bit_get("crowded", "tree") == 1, col("path"))
    partitioned = exploded.repartitionByRange(
        get_target_parallelism(members.sparkSession), "root", split_key
    )
    return partitioned.sortWithinPartitions("root", "path", "node").mapInArrow(
        partial(forest.search, selector), schema
    )


def _select_nearest(node: np.ndarray, agreement: np.ndarray) -> dict:
    is_smaller = node < node[:, None]
    by_side = np.concatenate([agreement * is_smaller, agreement * ~is_smaller])
    best = by_side.max(axis=1).astype(np.int64)
    (rows,) = best.nonzero()
    return {
        "node": node[rows % len(node)],
        "partner": node[by_side[rows].argmax(axis=1)],
        "agreement": best[rows],
    }


def all_partners(node: np.ndarray, agreement: np.ndarray) -> dict:
    """Return each node that is in a candidate pair, with its partners among the preceding nodes."""
    has_partner = agreement.any(axis=1)
    is_candidate = np.tril(agreement)[has_partner] > 0
    partners = pa.ListArray.from_arrays(
        sizes_to_bounds(is_candidate.sum(axis=1)), node[is_candidate.nonzero()[1]]
    )
    return {"node": node[has_partner], "partners": partners}


def _root() -> Column:
    return xxhash64(
        "tree", substring("signature", col("tree") * _ROOT_BYTES + 1, _ROOT_BYTES)
    )
