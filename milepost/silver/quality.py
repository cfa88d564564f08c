"""Bronze-to-Silver data quality reports: rejected rows, cast failures and daily summaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat_ws,
    count,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)

from milepost.functions.parsing import parse_integer, parse_number, parse_time
from milepost.functions.predicates import all_not_null
from milepost.schemas import MEASURES
from milepost.silver.refine import ACCIDENTS, SILVER_TABLES, WEATHER, Silver

_PARSERS = {
    "start_time": parse_time,
    "end_time": parse_time,
    "severity": parse_integer,
    **dict.fromkeys(
        ("start_lat", "start_lng", "distance_mi_", *MEASURES), parse_number
    ),
}


def find_rejected_rows(bronze_df: DataFrame) -> DataFrame:
    """Return each Bronze row once per Silver table (``target``) that rejects it, with its ``missing_columns``."""
    null_checks = [
        struct(
            lit(table.name).alias("target"),
            concat_ws(
                ",", *(when(isnull(name), name) for name in table.required)
            ).alias("missing_columns"),
        )
        for table in SILVER_TABLES
    ]
    incomplete_df = bronze_df.filter(
        ~all_not_null(*(name for table in SILVER_TABLES for name in table.required))
    )
    return incomplete_df.select("*", inline(array(*null_checks))).filter(
        col("missing_columns") != ""
    )


def find_cast_failures(bronze_df: DataFrame) -> DataFrame:
    """Return each column's distinct unparseable values, with row counts and first and last delivery dates."""
    failed_values = [
        when(parser(name).isNull(), col(name)).alias(name)
        for name, parser in _PARSERS.items()
    ]
    return (
        bronze_df.select(
            "situation_date",
            posexplode(array(*failed_values)).alias("index", "raw_text"),
        )
        .filter(isnotnull("raw_text"))
        .groupBy(get(lit(list(_PARSERS)), "index").alias("column_name"), "raw_text")
        .agg(
            count("*").alias("n_rows"),
            F.min("situation_date").alias("first_seen"),
            F.max("situation_date").alias("last_seen"),
        )
    )


def build_daily_summary(silver: Silver) -> DataFrame:
    """Count rows per Silver table and day, with average severity or temperature as a sanity check."""
    accidents_df = silver.accidents.select(
        lit(ACCIDENTS.name).alias("table_name"), "event_date", "severity"
    )
    weather_df = silver.weather.select(
        lit(WEATHER.name).alias("table_name"),
        col("start_time").alias("event_date"),
        "temperature_f_",
    )
    return (
        accidents_df.unionByName(weather_df, allowMissingColumns=True)
        .groupBy("table_name", "event_date")
        .agg(
            count("*").alias("n_rows"),
            avg("severity").alias("avg_severity"),
            avg("temperature_f_").alias("avg_temp"),
        )
    )
