"""Plausibility checks on parsed Silver values. Implausible values stay in the tables and skew mart averages."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from milepost.functions.clock import DAY, clearance_seconds
from milepost.functions.geo import is_valid_coordinate
from milepost.functions.parsing import parse_number
from milepost.schemas import SEVERITY_LEVELS
from milepost.silver.refine import ACCIDENTS, WEATHER, Silver

# Plausible (min, max) range of each weather measure, in that measure's unit.
MEASURE_RANGES = {
    "temperature_f_": (-80, 140),
    "humidity_pct_": (0, 100),
    "visibility_mi_": (0, 100),
    "wind_speed_mph_": (0, 200),
}


def count_implausible_values(silver: Silver) -> DataFrame:
    """Return the checked and failing row counts and the smallest failing id for each table and check."""
    accidents_df = silver.accidents.withColumns(
        {
            "seconds": clearance_seconds(),
            "lat": parse_number("start_lat"),
            "lng": parse_number("start_lng"),
        }
    )
    accident_checks = {
        "severity_off_scale": ~col("severity").isin(*SEVERITY_LEVELS),
        "end_not_after_start": col("seconds") <= 0,
        "open_over_a_day": col("seconds") > DAY,
        "negative_distance": col("distance_mi_") < 0,
        "position_off_globe": ~is_valid_coordinate("lat", "lng"),
        "position_at_zero": (col("lat") == 0) & (col("lng") == 0),
    }
    weather_checks = {
        f"{name}out_of_range": ~col(name).between(*bounds)
        for name, bounds in MEASURE_RANGES.items()
    }
    counts_df = _count_violations(accidents_df, ACCIDENTS.name, accident_checks)
    counts_df = counts_df.union(
        _count_violations(silver.weather, WEATHER.name, weather_checks)
    )
    return counts_df.withColumn("faulty_share", try_divide("n_faulty", "n_checked"))


def _count_violations(
    df: DataFrame, table_name: str, checks: Mapping[str, Column]
) -> DataFrame:
    """Evaluate all checks in one scan. A condition is true for a violation and null if its inputs are missing."""
    check_stats = (
        struct(
            lit(table_name).alias("table_name"),
            lit(check_name).alias("fault"),
            count(check_name).alias("n_checked"),
            count_if(check_name).alias("n_faulty"),
            F.min(when(col(check_name), col("id"))).alias("example_id"),
        )
        for check_name in checks
    )
    return (
        df.withColumns(dict(checks))
        .agg(array(*check_stats).alias("counts"))
        .select(inline("counts"))
    )
