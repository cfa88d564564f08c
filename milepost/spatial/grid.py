"""Grid-based hotspot detection. Rows are aggregated by cell first; later steps use only the aggregates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    isnotnull,
    min_by,
    row_number,
    shiftleft,
    try_divide,
)

from milepost.functions.geo import cell_index, is_valid_coordinate, parse_degrees
from milepost.operators.components import connected_components
from milepost.operators.placement import filter_without_pushdown
from milepost.operators.totals import mean, totals
from milepost.sources.workspace import materialize

CELL_KEYS = ["cell_y", "cell_x"]

_NEIGHBOURHOOD_OFFSETS = tuple((dy, dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1))


def aggregate_by_cell(
    accidents: DataFrame, keys: Sequence[str] = (), values: Sequence[str] = ()
) -> DataFrame:
    """Aggregate rows with valid coordinates by grid cell and any additional ``keys``."""
    parsed = accidents.withColumns(
        {"lat": parse_degrees("start_lat"), "lng": parse_degrees("start_lng")}
    )
    geolocated = filter_without_pushdown(parsed, is_valid_coordinate("lat", "lng"))
    with_cells = geolocated.withColumns(
        {"cell_y": cell_index(col("lat")), "cell_x": cell_index(col("lng"))}
    )
    return totals(with_cells, [*CELL_KEYS, *keys], values)


def explode_cell_offsets(
    cells: DataFrame, offsets: Sequence[tuple[int, int]] = _NEIGHBOURHOOD_OFFSETS
) -> DataFrame:
    """Replicate each row per grid offset, by default to its own cell (``is_own``) and its eight neighbours."""
    offsets_sql = ", ".join(f"struct({dy} AS dy, {dx} AS dx)" for dy, dx in offsets)
    shifted_cols = {
        "cell_y": expr("cell_y + dy"),
        "cell_x": expr("cell_x + dx"),
        "is_own": expr("dy = 0 AND dx = 0"),
    }
    return (
        cells.selectExpr("*", f"inline(array({offsets_sql}))")
        .withColumns(shifted_cols)
        .drop("dy", "dx")
    )


def find_top_cells(accidents: DataFrame, limit: int = 100) -> DataFrame:
    """Rank the top cells by neighbourhood accident count, limiting first to keep the global window small."""
    cells = aggregate_by_cell(accidents, values=["severity"]).withColumn(
        "avg_severity", mean("severity")
    )
    sort_keys = [desc("nb_around"), desc("nb_accidents"), *CELL_KEYS]
    return (
        explode_cell_offsets(cells)
        .groupBy(*CELL_KEYS)
        .agg(
            expr("max(n_rows) FILTER (WHERE is_own)").alias("nb_accidents"),
            F.sum("n_rows").alias("nb_around"),
            expr("max(avg_severity) FILTER (WHERE is_own)").alias("avg_severity"),
        )
        .filter(isnotnull("nb_accidents"))
        .orderBy(*sort_keys)
        .limit(limit)
        .select(
            row_number().over(Window.orderBy(*sort_keys)).alias("hotspot_rank"), "*"
        )
    )


def find_dense_regions(accidents: DataFrame, min_rows: int = 3) -> DataFrame:
    """Group adjacent cells with at least ``min_rows`` each into regions, identified by their minimum cell key."""
    dense_cells = aggregate_by_cell(accidents, values=["severity"]).filter(
        col("n_rows") >= min_rows
    )
    dense_cells = materialize(
        dense_cells.withColumn(
            "node", shiftleft(col("cell_y").cast("long"), 32) + col("cell_x")
        )
    )
    forward_neighbours = explode_cell_offsets(
        dense_cells, [offset for offset in _NEIGHBOURHOOD_OFFSETS if offset > (0, 0)]
    ).withColumnRenamed("node", "a")
    edges = (
        forward_neighbours.select(*CELL_KEYS, "a")
        .join(dense_cells.withColumnRenamed("node", "b"), CELL_KEYS)
        .select("a", "b")
    )
    return (
        dense_cells.join(connected_components(edges), "node", "left")
        .groupBy(coalesce("component", "node"))
        .agg(
            min_by("cell_y", "node").alias("cell_y"),
            min_by("cell_x", "node").alias("cell_x"),
            count("*").alias("n_cells"),
            F.sum("n_rows").alias("nb_accidents"),
            try_divide(F.sum("severity_sum"), F.sum("severity_count")).alias(
                "avg_severity"
            ),
        )
        .select(*CELL_KEYS, "n_cells", "nb_accidents", "avg_severity")
    )
