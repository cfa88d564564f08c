"""Join accidents with their weather readings and impute missing weather."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    isnotnull,
    last,
    sequence,
    struct,
    when,
)

from milepost.functions.clock import DAY, from_seconds, to_seconds
from milepost.functions.parsing import parse_time
from milepost.functions.predicates import all_not_null
from milepost.operators.hot_ids import join_on_id
from milepost.operators.joins import join_lookup
from milepost.operators.placement import filter_without_pushdown
from milepost.silver.refine import Silver
from milepost.sources.workspace import materialize

_TIMELINE_KEYS = ["state", "city", "second"]


def join_accidents_with_weather(silver: Silver) -> DataFrame:
    """Join accidents and weather on id, returning one row per matching pair."""
    accidents_df = silver.accidents.withColumnRenamed("start_time", "start_time_acc")
    return join_on_id(
        accidents_df,
        silver.weather.withColumnRenamed("start_time", "start_time_weather"),
    )


def _count_rows_per_id(silver: Silver) -> DataFrame:
    ids_df = silver.accidents.selectExpr("id", "true AS is_accident").union(
        silver.weather.selectExpr("id", "false")
    )
    return (
        ids_df.filter(isnotnull("id"))
        .groupBy("id")
        .agg(
            count_if("is_accident").alias("accident_rows"),
            count_if(~col("is_accident")).alias("weather_rows"),
        )
    )


def audit_join_cardinality(silver: Silver) -> DataFrame:
    """Count ids and expected output rows for each combination of per-side row counts, without running the join."""
    return (
        _count_rows_per_id(silver)
        .groupBy("accident_rows", "weather_rows")
        .agg(
            count("*").alias("n_ids"),
            expr("sum(accident_rows * weather_rows)").alias("joined_rows"),
            F.min("id").alias("example_id"),
        )
    )


def impute_missing_weather(silver: Silver, max_age_seconds: int = DAY) -> DataFrame:
    """Impute missing weather from a donor: the city's latest accident with weather at or before the start time."""
    missing_df = materialize(
        _count_rows_per_id(silver)
        .filter("weather_rows = 0")
        .selectExpr("id", "true AS in_need")
    )
    valid_df = silver.accidents.filter(all_not_null("id", "state", "city"))
    parsed_df = valid_df.select(
        "id", "state", "city", to_seconds(parse_time("start_time")).alias("second")
    )
    events_df = materialize(
        filter_without_pushdown(parsed_df, isnotnull("second"))
        .join(missing_df, "id", "left")
        .fillna(False)
    )

    to_impute_df = events_df.filter("in_need").distinct()
    matched_df = materialize(
        join_lookup(
            to_impute_df,
            _find_latest_donors(events_df, max_age_seconds),
            _TIMELINE_KEYS,
            "left",
        )
    )
    readings_df = silver.weather.withColumnRenamed("id", "donor_id")
    donor_averages_df = (
        readings_df.join(matched_df, "donor_id", "left_semi")
        .groupBy("donor_id")
        .agg(
            avg("temperature_f_").alias("temperature_f_"),
            avg("humidity_pct_").alias("humidity_pct_"),
        )
    )
    return join_lookup(matched_df, donor_averages_df, "donor_id", "left").select(
        "id",
        "state",
        "city",
        from_seconds(col("second")).alias("started_at"),
        "donor_id",
        "age_seconds",
        "temperature_f_",
        "humidity_pct_",
    )


def _find_latest_donors(events_df: DataFrame, max_age_seconds: int) -> DataFrame:
    """Find the latest donor for each city and second with missing weather (an as-of join).

    Each city's events are aggregated to one row per second and split into time buckets of
    ``max_age_seconds``, so even the largest city is spread over many small window partitions.
    Rows with missing weather search both their own bucket and the previous one.
    """
    bucket = floor(col("second") / max_age_seconds)
    timeline_df = (
        events_df.withColumn(
            "period", explode(sequence(bucket - col("in_need").cast("long"), bucket))
        )
        .groupBy(*_TIMELINE_KEYS, "period")
        .agg(
            expr("min(id) FILTER (WHERE NOT in_need)").alias("id"),
            bool_or("in_need").alias("in_need"),
        )
    )
    window = Window.partitionBy("state", "city", "period").orderBy("second")
    donor_candidate = when(isnotnull("id"), struct("second", "id"))
    return (
        timeline_df.withColumn(
            "donor", last(donor_candidate, ignorenulls=True).over(window)
        )
        .filter("in_need")
        .groupBy(*_TIMELINE_KEYS)
        .agg(F.max("donor").alias("donor"))
        .selectExpr(
            *_TIMELINE_KEYS,
            "donor.id AS donor_id",
            "second - donor.second AS age_seconds"
        )
        .filter(col("age_seconds") <= max_age_seconds)
    )
