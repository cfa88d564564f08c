"""Exact, skew-tolerant spatiotemporal range search for earlier neighbours.

Space and time are partitioned into boxes, and each site probes the few boxes in its search range.
Most boxes are sparse, and their sites are compared with the probe in a join. A dense box is first
checked against its bounds: it is pruned if out of range, and aggregated as one group if fully in
range. The remaining, partially overlapping boxes are bisected until they fit in a block, which a
task reduces to one row per probe without emitting the individual pairs.
"""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftleft,
    xxhash64,
)

from milepost.functions.geo import arc_to_chord
from milepost.operators.joins import join_lookup, union_all
from milepost.sources.workspace import materialize

REACH_MI = 1.0
REACH_SECONDS = 1800

# A box with more sites than this is treated as dense.
CROWD_SIZE = 128
# A task compares at most this many sites with about as many probes at a time.
BLOCK_SIZE = 8192

# Side lengths of the top-level boxes, in miles and seconds. Powers of two, so child boxes nest exactly.
_SIDES = {"x": 8.0, "y": 8.0, "z": 8.0, "second": 8192.0}
# At this subdivision level and deeper, any two sites in a box are within range of each other.
CLIQUE_LEVEL = 4

AXES = list(_SIDES)
BOX = [f"box_{axis}" for axis in AXES]

_CHORD = arc_to_chord(REACH_MI)
_VISITOR = ["label", *(f"from_{axis}" for axis in AXES)]
_BOUNDS = [f"{bound}_{axis}" for bound in ("low", "high") for axis in AXES]
_GROUP = ["label", "neighbour", "weight"]
# Probes per batch, small enough that the distance matrix against a block's sites fits in the CPU cache.
_VISITORS_PER_STEP = 32


def box_columns(level: int) -> dict[str, Column]:
    """Return the ``BOX`` columns for a site at the given subdivision level."""
    return {f"box_{axis}": expr(_box_index(axis, axis, level)) for axis in AXES}


def _box_index(value: str, axis: str, level: int) -> str:
    return f"floor(({value}) / {_SIDES[axis] / 2**level!r}D)"


def find_earlier_neighbours(
    sites: DataFrame, min_gap: int, links_only: bool = False
) -> DataFrame:
    """Find each site's in-range neighbours that are at least ``min_gap`` seconds earlier, aggregated in groups.

    ``sites`` must be a materialized table with distinct ``AXES``, an integer ``label`` and a ``weight``.
    Each output row holds the site's ``label`` with one group's minimum label (``neighbour``) and total
    ``weight``. A site's groups are disjoint.

    Use ``links_only`` when labels identify ``CLIQUE_LEVEL`` boxes and only connectivity matters.
    Every linked pair of labels is then returned, and the weights are meaningless.
    """
    probes = _build_initial_probes(sites, min_gap)
    sites = sites.select(*AXES, col("label").alias("neighbour"), "weight").withColumns(
        box_columns(0)
    )
    dense_boxes = materialize(
        sites.groupBy(*BOX).count().filter(col("count") > CROWD_SIZE)
    )
    groups = [
        _compare_by_join(probes, sites.join(dense_boxes, BOX, "left_anti"), min_gap)
    ]
    if dense_boxes.isEmpty():
        return groups[0]

    sites = sites.join(dense_boxes, BOX, "left_semi")
    for level in count():
        sites = materialize(sites)
        boxes = materialize(_summarize_boxes(sites))
        probes = (
            _expand_to_child_boxes(probes, boxes) if level else probes.join(boxes, BOX)
        )
        candidates = materialize(
            _prune_and_flag_candidates(probes, min_gap, links_only)
        )
        contained = candidates.filter("is_whole").select(*_GROUP)
        partial = candidates.filter("NOT is_whole")
        if links_only:
            partial = _exclude_linked_candidates(partial, contained)
        groups += [
            contained,
            _compare_in_blocks(
                partial.filter("fits_block"), sites, min_gap, links_only
            ),
        ]

        probes = partial.filter("NOT fits_block")
        if probes.isEmpty():
            return union_all(groups)
        # Splitting on the fixed grid leads to single-label boxes, where links are resolved soonest.
        child_box_cols = (
            box_columns(level + 1)
            if links_only and level < CLIQUE_LEVEL
            else _bisect_by_bounds()
        )
        oversized_boxes = boxes.filter("NOT fits_block").select(*BOX, *_BOUNDS)
        sites = (
            sites.join(oversized_boxes, BOX).withColumns(child_box_cols).drop(*_BOUNDS)
        )


def _build_initial_probes(sites: DataFrame, min_gap: int) -> DataFrame:
    search_bounds = {
        axis: (f"{axis} - {_CHORD!r}D", f"{axis} + {_CHORD!r}D") for axis in "xyz"
    }
    search_bounds["second"] = (f"second - {REACH_SECONDS}", f"second - {min_gap}")
    for axis, (low, high) in search_bounds.items():
        box_indices = (
            f"sequence({_box_index(low, axis, 0)}, {_box_index(high, axis, 0)})"
        )
        sites = sites.selectExpr("*", f"explode({box_indices}) AS box_{axis}")
    return sites.selectExpr("label", *(f"{axis} AS from_{axis}" for axis in AXES), *BOX)


def _within_chord(offset: str) -> str:
    """Build a SQL predicate for the search radius from an ``offset`` template, where ``{0}`` is the axis."""
    squares = (f"({offset}) * ({offset})".format(axis) for axis in "xyz")
    return f"{' + '.join(squares)} <= {_CHORD**2!r}D"


def _compare_by_join(probes: DataFrame, sites: DataFrame, min_gap: int) -> DataFrame:
    in_time_range = f"from_second - second BETWEEN {min_gap} AND {REACH_SECONDS}"
    return (
        probes.join(sites, BOX)
        .filter(in_time_range)
        .filter(_within_chord("from_{0} - {0}"))
        .select(*_GROUP)
    )


def _summarize_boxes(sites: DataFrame) -> DataFrame:
    return sites.groupBy(*BOX).agg(
        (F.count("*") <= BLOCK_SIZE).alias("fits_block"),
        (F.min("neighbour") == F.max("neighbour")).alias("has_one_label"),
        F.min("neighbour").alias("neighbour"),
        F.sum("weight").alias("weight"),
        *(F.min(axis).alias(f"low_{axis}") for axis in AXES),
        *(F.max(axis).alias(f"high_{axis}") for axis in AXES),
    )


def _bisect_by_bounds() -> dict[str, Column]:
    """Split a box at the midpoint of its sites' bounds, along the axes with the largest relative extent."""
    extents = {
        axis: f"(high_{axis} - low_{axis}) / {side!r}D" for axis, side in _SIDES.items()
    }
    max_extent = f"greatest({', '.join(extents.values())})"
    child_box_cols = {}
    for axis, extent in extents.items():
        is_upper = f"2 * {extent} >= {max_extent} AND {axis} - low_{axis} > high_{axis} - {axis}"
        child_box_cols[f"box_{axis}"] = expr(
            f"shiftleft(box_{axis}, 1) + int({is_upper})"
        )
    return child_box_cols


def _expand_to_child_boxes(probes: DataFrame, child_boxes: DataFrame) -> DataFrame:
    """Expand each probe into one per child box, up to 16."""
    probes = probes.select(
        *_VISITOR, *(shiftleft(box, 1).alias(f"lower_{box}") for box in BOX)
    )
    return probes.join(
        child_boxes, [expr(f"lower_{box} = ({box} & ~1)") for box in BOX]
    )


def _prune_and_flag_candidates(
    probes: DataFrame, min_gap: int, links_only: bool
) -> DataFrame:
    """Drop probes whose box is out of range, and flag those whose box can be aggregated as one group."""
    shortest_gap = "from_second - high_second"
    longest_gap = "from_second - low_second"
    nearest_in_range = _within_chord(
        "greatest(low_{0} - from_{0}, from_{0} - high_{0}, 0D)"
    )
    farthest_in_range = _within_chord(
        "greatest(from_{0} - low_{0}, high_{0} - from_{0})"
    )
    intersects = f"{longest_gap} >= {min_gap} AND {shortest_gap} <= {REACH_SECONDS} AND {nearest_in_range}"
    is_contained = f"{shortest_gap} >= {min_gap} AND {longest_gap} <= {REACH_SECONDS} AND {farthest_in_range}"
    if links_only:
        is_contained += " AND has_one_label"
    return probes.filter(intersects).selectExpr(
        *_VISITOR,
        *BOX,
        "neighbour",
        "weight",
        "fits_block",
        "has_one_label",
        f"{is_contained} AS is_whole",
    )


def _exclude_linked_candidates(probes: DataFrame, links: DataFrame) -> DataFrame:
    """Drop probes of single-label boxes whose label is the probe's own or is already linked to it."""
    linked = materialize(
        links.selectExpr("label", "neighbour", "true AS has_one_label").distinct()
    )
    return probes.filter("NOT has_one_label OR label != neighbour").join(
        linked, linked.columns, "left_anti"
    )


def _compare_in_blocks(
    probes: DataFrame, sites: DataFrame, min_gap: int, links_only: bool
) -> DataFrame:
    """Salt each box's probes into buckets of bounded size, and compare each with a copy of the box's sites."""

    def search_block(probe_table: pa.Table, site_table: pa.Table) -> pa.Table:
        probe_table, site_table = probe_table.sort_by(
            "from_second"
        ), site_table.sort_by("neighbour")
        label, *probe_xyz, probe_time = (
            probe_table[name].to_numpy() for name in _VISITOR
        )
        neighbour, weight, *site_xyz, site_time = (
            site_table[name].to_numpy() for name in ("neighbour", "weight", *AXES)
        )
        # Move the origin to one of the sites to avoid precision loss in the squared terms below.
        probe_xyz, site_xyz = (
            np.column_stack(points) - [axis[0] for axis in site_xyz]
            for points in (probe_xyz, site_xyz)
        )
        thresholds = _CHORD**2 - (probe_xyz**2).sum(axis=1)
        site_sq_norms = (site_xyz**2).sum(axis=1)

        results = []
        for start in range(0, len(label), _VISITORS_PER_STEP):
            batch = slice(start, start + _VISITORS_PER_STEP)
            min_time = probe_time[batch, None] - REACH_SECONDS
            max_time = probe_time[batch, None] - min_gap
            (candidate_idx,) = np.nonzero(
                (site_time >= min_time[0]) & (site_time <= max_time[-1])
            )
            in_range = (
                site_sq_norms[candidate_idx]
                - (2 * probe_xyz[batch]) @ site_xyz[candidate_idx].T
                <= thresholds[batch, None]
            )
            in_range &= (site_time[candidate_idx] >= min_time) & (
                site_time[candidate_idx] <= max_time
            )
            if not in_range.any():
                continue
            if links_only:
                unique_labels, label_offsets = np.unique(
                    neighbour[candidate_idx], return_index=True
                )
                probe_idx, label_idx = np.nonzero(
                    np.logical_or.reduceat(in_range, label_offsets, axis=1)
                )
                results.append(
                    np.stack(
                        [
                            label[batch][probe_idx],
                            unique_labels[label_idx],
                            np.ones_like(probe_idx),
                        ]
                    )
                )
            else:
                groups = np.stack(
                    [
                        label[batch],
                        neighbour[candidate_idx][in_range.argmax(axis=1)],
                        in_range @ weight[candidate_idx],
                    ]
                )
                results.append(groups[:, in_range.any(axis=1)])
        return pa.table(
            list(np.hstack([np.empty((len(_GROUP), 0), np.int64), *results])),
            names=_GROUP,
        )

    salt_counts = probes.groupBy(*BOX).agg(
        ceil(F.count("*") / BLOCK_SIZE).alias("n_shares")
    )
    probe_salt = pmod(xxhash64(*_VISITOR), "n_shares")
    all_salts = explode(sequence(lit(0), col("n_shares") - 1))
    salted_probes = join_lookup(probes, salt_counts, BOX).select(
        *BOX, probe_salt.alias("share"), *_VISITOR
    )
    replicated_sites = sites.join(salt_counts, BOX).select(
        *BOX, all_salts.alias("share"), "neighbour", "weight", *AXES
    )
    blocks = salted_probes.groupBy(*BOX, "share").cogroup(
        replicated_sites.groupBy(*BOX, "share")
    )
    return blocks.applyInArrow(search_block, "label long, neighbour long, weight long")
