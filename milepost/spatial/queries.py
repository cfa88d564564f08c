"""Spatial queries over the accident table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from milepost.sources.tables import read_table
from milepost.spatial import emerging, follow_ups, grid


def _read_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "silver_accidents")


def grid_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 grid cells by neighbourhood accident count."""
    return grid.find_top_cells(_read_accidents(spark, data_dir))


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return arbitrarily shaped hotspot regions formed by adjacent accident-dense cells."""
    return grid.find_dense_regions(_read_accidents(spark, data_dir))


def emerging_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify hotspots as new, growing, lasting, fading or sporadic to prioritize road-safety work."""
    return emerging.classify_hotspots(_read_accidents(spark, data_dir))


def secondary_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accidents that occurred near and shortly after another, with the likely primary accident."""
    return follow_ups.find_secondary(_read_accidents(spark, data_dir))


def accident_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pile-ups and chain reactions: accidents transitively linked by proximity in space and time."""
    return follow_ups.find_chains(_read_accidents(spark, data_dir))
