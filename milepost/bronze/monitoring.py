"""Delivery metrics and column profiles for monitoring the source feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    isnull,
    length,
    posexplode,
    struct,
    when,
)

from milepost.functions.parsing import parse_date
from milepost.schemas import REPORT_COLUMNS
from milepost.sources.tables import create_local_df

# A report counts as late when it is delivered more than this many days after the accident.
LATE_AFTER_DAYS = 1


def build_delivery_report(bronze_rows: DataFrame) -> DataFrame:
    """Compute row counts, first-seen id counts, their running totals and lag metrics per delivery day."""
    daily_stats = (
        bronze_rows.select(
            "situation_date",
            datediff("situation_date", parse_date("start_time")).alias("lag"),
        )
        .groupBy("situation_date")
        .agg(
            count("*").alias("n_rows"),
            count_if(isnull("lag")).alias("n_undated"),
            count_if(col("lag") > LATE_AFTER_DAYS).alias("n_late"),
            avg("lag").alias("avg_lag_days"),
            F.max("lag").alias("max_lag_days"),
        )
    )
    new_id_counts = (
        bronze_rows.filter(isnotnull("id"))
        .groupBy("id")
        .agg(F.min("situation_date").alias("situation_date"))
        .groupBy("situation_date")
        .agg(count("*").alias("n_new_ids"))
    )
    running_window = Window.orderBy(
        "situation_date"
    )  # Unpartitioned, but only one row per calendar day
    return (
        daily_stats.join(new_id_counts, "situation_date", "left")
        .fillna({"n_new_ids": 0})
        .select(
            "situation_date",
            "n_rows",
            "n_new_ids",
            F.sum("n_rows").over(running_window).alias("total_rows"),
            F.sum("n_new_ids").over(running_window).alias("total_ids"),
            "n_undated",
            "n_late",
            "avg_lag_days",
            "max_lag_days",
        )
    )


def profile_columns(
    bronze_rows: DataFrame, columns: Sequence[str] = REPORT_COLUMNS
) -> DataFrame:
    """Compute each string column's null count, exact distinct count, max length and mode in a single scan."""
    values = bronze_rows.select(posexplode(array(*columns)).alias("index", "value"))
    value_counts = values.groupBy("index", "value").count()
    frequency_sort_key = struct((-col("count")).alias("negated_count"), "value")
    profiles = value_counts.groupBy("index").agg(
        F.sum(when(isnull("value"), col("count"))).alias("n_null"),
        count("value").alias("n_distinct"),
        F.max(length("value")).alias("max_length"),
        F.min(when(isnotnull("value"), frequency_sort_key)).alias("top"),
    )
    return (
        create_local_df(
            bronze_rows.sparkSession,
            enumerate(columns),
            "index int, column_name string",
        )
        .join(profiles, "index", "left")
        .withColumns(
            {"top_value": col("top.value"), "top_count": -col("top.negated_count")}
        )
        .drop("index", "top")
        .fillna(0, ["n_null", "n_distinct", "top_count"])
    )
