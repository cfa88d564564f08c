"""The cumulative Bronze layout: ``yyyy/MM/dd`` folders, with the full history in the latest one.

Intended for consumers that read only the latest folder. Reading all folders double-counts each
older day, which is why :mod:`milepost.bronze.ingest` is the default.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    regexp_extract,
    translate,
    when,
)

from milepost.bronze.ingest import warn_unloadable_files
from milepost.functions.predicates import all_not_null
from milepost.operators.totals import Side, aggregate_pairs
from milepost.schemas import BRONZE
from milepost.silver.refine import ACCIDENTS, WEATHER
from milepost.sources.drops import LOADABLE, DropFile, inspect_drops, read_drops
from milepost.sources.files import Folder, ManagedFolder

_FOLDER_DATE_PATTERN = r"(\d{4}/\d\d/\d\d)/[^/]+\z"


def _day_folder(day: date) -> str:
    return day.isoformat().replace("-", "/")


def ingest_cumulative(spark: SparkSession, source: str, bronze: str) -> list[DropFile]:
    """Backfill missing folders for older days and overwrite the latest day's folder with the full history."""
    drops = inspect_drops(spark, source)
    warn_unloadable_files(drops)
    root = Folder(spark, bronze)
    root.create()
    loadable = [drop for drop in drops if drop.status == LOADABLE]
    missing = [
        drop
        for drop in loadable[:-1]
        if not root.exists(_day_folder(drop.situation_date))
    ]
    if missing:
        _write_day_folders(spark, root, missing)
    if loadable:
        latest_path = f"{root.path}/{_day_folder(loadable[-1].situation_date)}"
        read_drops(spark, loadable).write.mode("overwrite").parquet(latest_path)
    return drops


def _write_day_folders(
    spark: SparkSession, root: Folder, drops: Sequence[DropFile]
) -> None:
    """Stage all days in one job, then move each into place so that no day folder is partially written."""
    staging_dir = (
        f"{ManagedFolder(spark, root.path, '_staging', is_temporary=True).name}/days"
    )
    rows = read_drops(spark, drops).withColumn("folder_date", col("situation_date"))
    rows.write.partitionBy("folder_date").parquet(f"{root.path}/{staging_dir}")
    for drop in drops:
        staged_partition = (
            f"{staging_dir}/folder_date={drop.situation_date.isoformat()}"
        )
        if root.exists(staged_partition):
            root.move(staged_partition, _day_folder(drop.situation_date))


def list_stored_days(spark: SparkSession, bronze: str) -> list[date]:
    """List the days that have a folder, oldest first."""
    folders = Folder(spark, bronze).matching(
        "[0-9][0-9][0-9][0-9]/[0-9][0-9]/[0-9][0-9]"
    )
    return [date(*map(int, folder.split("/"))) for folder in folders]


def read_cumulative(
    spark: SparkSession, bronze: str, merge_schema: bool = False
) -> DataFrame:
    """Read all day folders, adding a ``folder_date`` column parsed from each row's file path.

    Uses the declared Bronze schema, or the merged schema of all folders if ``merge_schema`` is set.
    """
    should_merge = merge_schema and list_stored_days(spark, bronze)
    reader = (
        spark.read.option("mergeSchema", True)
        if should_merge
        else spark.read.schema(BRONZE)
    )
    rows = reader.option("recursiveFileLookup", True).parquet(bronze)
    folder = regexp_extract("_metadata.file_path", _FOLDER_DATE_PATTERN, 1)
    return rows.withColumn("folder_date", translate(folder, "/", "-").try_cast("date"))


def count_rows_by_folder(spark: SparkSession, bronze: str) -> DataFrame:
    """Count rows and distinct ids per folder and delivery day."""
    by_folder_and_day = read_cumulative(spark, bronze).groupBy(
        "folder_date", "situation_date"
    )
    return by_folder_and_day.agg(
        count("*").alias("n_rows"), count_distinct("id").alias("n_ids")
    )


def audit_double_counts(bronze_rows: DataFrame) -> DataFrame:
    """Compare accident-weather pair counts per condition between the default and cumulative layouts.

    Duplicates are not materialized: each row is weighted 1 or 2, and each pair by the product of its weights.
    """
    latest_day = bronze_rows.agg(F.max("situation_date")).scalar()
    n_copies = when(col("situation_date") < latest_day, 2).otherwise(1)
    accidents = bronze_rows.filter(all_not_null(*ACCIDENTS.required)).withColumn(
        "accident_copies", n_copies
    )
    weather = bronze_rows.filter(all_not_null(*WEATHER.required)).withColumn(
        "weather_copies", n_copies
    )
    return (
        aggregate_pairs(
            Side(accidents, ["accident_copies"]),
            Side(weather, ["weather_condition", "weather_copies"]),
        )
        .groupBy("weather_condition")
        .agg(
            F.sum("n_rows").alias("nb_plain"),
            expr("sum(n_rows * accident_copies * weather_copies)").alias(
                "nb_cumulative"
            ),
        )
        .withColumn("inflation", col("nb_cumulative") / col("nb_plain"))
    )
