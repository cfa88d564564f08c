"""Reports on the results of Bronze loads."""

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    posexplode,
    when,
)

from milepost.bronze.ingest import ingest, read_bronze
from milepost.bronze.load_log import LoadLog
from milepost.sources.drops import LOADABLE, DropFile, inspect_drops
from milepost.sources.tables import create_local_df
from milepost.sources.workspace import materialize


def summarize_loaded_days(spark: SparkSession, bronze: str) -> DataFrame:
    """Return the source file, run number, row count and distinct id count of each complete day, even if empty."""
    loads = LoadLog(spark, bronze).days()
    completed_loads = [
        (load.situation_date, load.file_name, load.run_no)
        for load in loads
        if load.is_complete
    ]
    days = create_local_df(
        spark,
        completed_loads,
        "situation_date date, file_name string, loaded_in_run int",
    )
    daily_counts = (
        read_bronze(spark, bronze)
        .groupBy("situation_date")
        .agg(count("*").alias("n_rows"), count_distinct("id").alias("n_ids"))
    )
    return days.join(daily_counts, "situation_date", "left").fillna(
        0, ["n_rows", "n_ids"]
    )


def replace_days_and_report(spark: SparkSession, source: str, bronze: str) -> DataFrame:
    """Overwrite each drop's Bronze partition and report the changes per day.

    ``action`` is ``replaced``, ``added`` or ``kept``, and ``ids_withdrawn`` counts the ids that the
    overwrite removed from that day. Ids are compared on the delivered days only.
    """
    drops = inspect_drops(spark, source)
    days = [drop.situation_date for drop in drops if drop.status == LOADABLE]

    def count_by_day_and_id(count_col: str) -> DataFrame:
        compared_id = when(col("situation_date").isin(days), col("id")).alias("id")
        return (
            read_bronze(spark, bronze)
            .groupBy("situation_date", compared_id)
            .agg(count("*").alias(count_col))
        )

    counts_before = materialize(count_by_day_and_id("rows_before"))
    ingest(
        spark,
        source,
        bronze,
        replace=True,
        file_names=[drop.file_name for drop in drops],
    )
    changes = (
        counts_before.unionByName(
            count_by_day_and_id("rows_after"), allowMissingColumns=True
        )
        .groupBy("situation_date", "id")
        .agg(
            F.sum("rows_before").alias("rows_before"),
            F.sum("rows_after").alias("rows_after"),
        )
        .groupBy("situation_date")
        .agg(
            F.sum("rows_before").alias("rows_before"),
            F.sum("rows_after").alias("rows_after"),
            count_if(isnotnull("id") & isnull("rows_after")).alias("ids_withdrawn"),
        )
    )
    delivered = create_local_df(
        spark, [(day, True) for day in days], "situation_date date, has_file boolean"
    )
    action = (
        when(isnull("has_file"), "kept")
        .when(isnull("rows_before"), "added")
        .otherwise("replaced")
    )
    count_cols = ["rows_before", "rows_after", "ids_withdrawn"]
    all_days = changes.join(delivered, "situation_date", "full")
    return all_days.select(
        "situation_date", action.alias("action"), *count_cols
    ).fillna(0, count_cols)


def column_coverage(merged_bronze: DataFrame, drops: Iterable[DropFile]) -> DataFrame:
    """Report file count, date range and null/non-null counts for each column of the merged Bronze schema.

    ``drops`` are the loaded files; their headers distinguish a missing column from an all-null one.
    """
    days_by_column = defaultdict(list)
    for drop in drops:
        for name in drop.columns:
            days_by_column[name].append(drop.situation_date)
    reports = merged_bronze.drop("situation_date")
    header_columns = create_local_df(
        merged_bronze.sparkSession,
        [
            (index, name, day)
            for index, name in enumerate(reports.columns)
            for day in days_by_column[name]
        ],
        "index int, column_name string, situation_date date",
    )
    non_null_counts = array(
        *(count("`{}`".format(name.replace("`", "``"))) for name in reports.columns)
    )
    daily_counts = (
        merged_bronze.groupBy("situation_date")
        .agg(count("*").alias("n_rows"), non_null_counts.alias("counts"))
        .select(
            "situation_date", "n_rows", posexplode("counts").alias("index", "n_filled")
        )
    )
    day_with_column = when(isnotnull("column_name"), col("situation_date"))
    return (
        daily_counts.join(header_columns, ["index", "situation_date"], "left")
        .groupBy("index")
        .agg(
            F.max("column_name").alias("column_name"),
            count("column_name").alias("n_files"),
            F.min(day_with_column).alias("first_day"),
            F.max(day_with_column).alias("last_day"),
            F.sum("n_filled").alias("n_filled"),
            F.sum(col("n_rows") - col("n_filled")).alias("n_null"),
        )
        .filter("n_files > 0")
        .drop("index")
    )
