"""Deduplication and change tracking for accidents that are redelivered, unchanged or with corrections."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    equal_null,
    isnotnull,
    isnull,
    lag,
    lead,
    row_number,
    try_divide,
    xxhash64,
)

from milepost.functions.parsing import parse_integer
from milepost.operators.ordering import max_row_per_key
from milepost.schemas import REPORT_COLUMNS

# Versions are ordered by delivery date. The other columns break ties, so results do not depend on row order.
VERSION_ORDER = (
    "situation_date",
    "end_time",
    "severity",
    "start_time",
    "distance_mi_",
    "city",
    "state",
    "weather_condition",
)


def current_versions(bronze_rows: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the latest version of each id, with optional aggregates over all its rows. Supports streaming."""
    return max_row_per_key(
        bronze_rows.filter(isnotnull("id")), ["id"], VERSION_ORDER, *aggregates
    )


def get_latest_versions_with_delivery_stats(bronze_rows: DataFrame) -> DataFrame:
    """Return the latest version of each id, with its delivery count and first delivery date."""
    return current_versions(
        bronze_rows,
        count("*").alias("n_deliveries"),
        F.min("situation_date").alias("first_delivered"),
    )


def build_severity_history(bronze_rows: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per period of unchanged severity; ``valid_to`` is exclusive.

    Rows are first aggregated to the daily maximum severity, so the window has one row per id and delivery day.
    """
    daily_df = (
        bronze_rows.filter(isnotnull("id"))
        .groupBy("id", col("situation_date").alias("valid_from"))
        .agg(F.max(parse_integer("severity")).alias("severity"))
        .filter(isnotnull("severity"))
    )
    window = Window.partitionBy("id").orderBy("valid_from")
    changes_df = daily_df.withColumn("previous", lag("severity").over(window)).filter(
        ~equal_null("severity", "previous")
    )
    return changes_df.select(
        "id",
        row_number().over(window).alias("version_no"),
        "severity",
        "valid_from",
        lead("valid_from").over(window).alias("valid_to"),
    ).withColumn("is_current", isnull("valid_to"))


def count_field_corrections(bronze_rows: DataFrame) -> DataFrame:
    """Count, for each report field, the redelivered ids whose value changed.

    Null counts as a value. Strings are compared by 64-bit hash so that the aggregation state per id
    has a fixed size, regardless of description length or number of deliveries.
    """
    fields = [name for name in REPORT_COLUMNS if name != "id"]
    hashed_df = bronze_rows.filter(isnotnull("id")).withColumns(
        {name: xxhash64(name) for name in fields}
    )
    redelivered_df = (
        hashed_df.groupBy("id")
        .agg(
            count("*").alias("n_rows"),
            *((F.min(name) != F.max(name)).alias(name) for name in fields)
        )
        .filter("n_rows > 1")
    )
    return (
        redelivered_df.agg(
            count("*").alias("n_redelivered"),
            *(count_if(name).alias(name) for name in fields)
        )
        .unpivot("n_redelivered", fields, "column_name", "n_corrected")
        .select("column_name", "n_redelivered", "n_corrected")
        .withColumn("corrected_share", try_divide("n_corrected", "n_redelivered"))
    )
