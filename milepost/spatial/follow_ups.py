"""Detect secondary accidents and chains: accidents within one mile and 30 minutes of an earlier one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    monotonically_increasing_id,
    sqrt,
    struct,
    when,
)

from milepost.functions.clock import to_seconds
from milepost.functions.geo import chord_to_arc, to_cartesian, is_valid_coordinate
from milepost.functions.parsing import parse_number, parse_time
from milepost.operators.components import connected_components
from milepost.operators.joins import join_lookup
from milepost.sources.workspace import materialize
from milepost.spatial.neighbours import (
    AXES,
    BOX,
    CLIQUE_LEVEL,
    box_columns,
    find_earlier_neighbours,
)


def build_accident_points(accidents: DataFrame) -> DataFrame:
    """Return one space-time point per id, from its earliest row with a valid timestamp and coordinates."""
    parsed = accidents.filter(isnotnull("id")).select(
        "id",
        to_seconds(parse_time("start_time")).alias("second"),
        parse_number("start_lat").alias("lat"),
        parse_number("start_lng").alias("lng"),
    )
    valid_point = when(
        isnotnull("second") & is_valid_coordinate("lat", "lng"),
        struct("second", "lat", "lng"),
    )
    earliest = (
        parsed.groupBy("id").agg(F.min(valid_point).alias("at")).filter(isnotnull("at"))
    )
    return earliest.withColumns(
        {"second": col("at.second"), **to_cartesian("at.lat", "at.lng")}
    ).drop("at")


def find_secondary(accidents: DataFrame) -> DataFrame:
    """Find accidents with earlier ones in range, reporting their count and the earliest as the likely primary."""
    points = materialize(build_accident_points(accidents))
    # Deduplicate by position and second so each site is searched once. Labels increase by time, then id.
    sites = materialize(
        points.groupBy(*AXES)
        .agg(count("*").alias("weight"), F.min("id").alias("id"))
        .orderBy("second", "id")
        .withColumn("label", monotonically_increasing_id())
    )
    matches = (
        find_earlier_neighbours(sites, min_gap=1)
        .groupBy("label")
        .agg(
            F.sum("weight").alias("n_candidates"), F.min("neighbour").alias("neighbour")
        )
    )
    primaries = sites.select(
        col("label").alias("neighbour"), struct("id", *AXES).alias("primary")
    )
    site_matches = matches.join(sites.select("label", *AXES), "label").join(
        primaries, "neighbour"
    )
    chord = sqrt(sum((col(axis) - col("primary")[axis]) ** 2 for axis in "xyz"))
    return points.join(site_matches, AXES).select(
        "id",
        col("primary.id").alias("primary_id"),
        (col("second") - col("primary.second")).alias("gap_seconds"),
        chord_to_arc(chord).alias("distance_mi"),
        "n_candidates",
    )


def find_chains(accidents: DataFrame) -> DataFrame:
    """Find accidents in chains: connected components of two or more accidents linked by proximity.

    Points close enough to form a clique are collapsed into a single node first. This bounds the
    number of edges per node, regardless of accident density.
    """
    points = materialize(build_accident_points(accidents)).withColumns(
        box_columns(CLIQUE_LEVEL)
    )
    cliques = materialize(
        points.groupBy(*BOX)
        .agg(
            count("*").alias("size"),
            F.min(struct("second", "id")).alias("first"),
            F.max("second").alias("last"),
        )
        .withColumn("label", monotonically_increasing_id())
    )
    sites = (
        points.select(*AXES, *BOX)
        .distinct()
        .join(cliques, BOX)
        .select(*AXES, "label", lit(1).alias("weight"))
    )
    edges = find_earlier_neighbours(materialize(sites), min_gap=0, links_only=True)
    components = connected_components(
        edges.selectExpr("label AS a", "neighbour AS b")
    ).toDF("label", "component")

    chain_cliques = materialize(
        cliques.join(components, "label", "left")
        .filter("size > 1 OR component IS NOT NULL")
        .withColumn("component", coalesce("component", "label"))
    )
    chains = chain_cliques.groupBy("component").agg(
        F.min("first")["id"].alias("chain_id"),
        F.sum("size").alias("chain_size"),
        (F.max("last") - F.min("first")["second"]).alias("chain_seconds"),
    )
    members = points.join(join_lookup(chain_cliques, chains, "component"), BOX)
    return members.select("id", "chain_id", "chain_size", "chain_seconds")
