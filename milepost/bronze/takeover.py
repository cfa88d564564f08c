"""Migrate Bronze from the cumulative layout, which has no load log and stores older days twice."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from milepost.bronze.cumulative import read_cumulative, list_stored_days
from milepost.bronze.ingest import ingest, read_bronze, store_days
from milepost.bronze.load_log import DayLoad, LoadLog
from milepost.sources.drops import LOADABLE, inspect_drops
from milepost.sources.tables import create_local_df

log = logging.getLogger(__name__)


def migrate_bronze(
    spark: SparkSession, legacy_bronze: str, source: str, bronze: str
) -> DataFrame:
    """Migrate one copy of each legacy day into ``bronze``, then ingest the days found only in the source.

    Legacy folders are never modified and take precedence over source files. Returns one row per day
    with the action (``adopted`` or ``loaded``), source file, number of duplicates in other days' folders,
    and resulting row and distinct id counts. Safe to rerun, including after an interruption.
    """
    legacy_days = list_stored_days(spark, legacy_bronze)
    _migrate_days(spark, legacy_bronze, bronze, legacy_days)
    files = {
        drop.situation_date: drop.file_name
        for drop in inspect_drops(spark, source)
        if drop.status == LOADABLE
    }
    for day in sorted(files.keys() & legacy_days):
        log.info("skipping %s: its day is stored", files[day])
    ingest(spark, source, bronze)

    duplicate_rows = read_cumulative(spark, legacy_bronze).filter(
        "folder_date != situation_date"
    )
    duplicate_counts = dict(duplicate_rows.groupBy("situation_date").count().collect())
    actions = dict.fromkeys(files, "loaded") | dict.fromkeys(legacy_days, "adopted")
    for day in sorted(duplicate_counts.keys() - actions.keys()):
        log.warning(
            "%s has neither folder nor file; its %d rows in other folders are left out",
            day,
            duplicate_counts[day],
        )
    days = create_local_df(
        spark,
        [
            (day, action, files.get(day), duplicate_counts.get(day, 0))
            for day, action in actions.items()
        ],
        "situation_date date, action string, file_name string, copies_dropped long",
    )
    daily_counts = (
        read_bronze(spark, bronze)
        .groupBy("situation_date")
        .agg(count("*").alias("n_rows"), count_distinct("id").alias("n_ids"))
    )
    return days.join(daily_counts, "situation_date", "left").fillna(
        0, ["n_rows", "n_ids"]
    )


def _migrate_days(
    spark: SparkSession, legacy_bronze: str, bronze: str, days: list[date]
) -> None:
    load_log = LoadLog(spark, bronze)
    pending_days = sorted(
        set(days)
        - {load.situation_date for load in load_log.days() if load.is_complete}
    )
    if not pending_days:
        return
    legacy_rows = read_cumulative(spark, legacy_bronze, merge_schema=True)
    pending_rows = legacy_rows.filter("folder_date = situation_date").filter(
        col("situation_date").isin(pending_days)
    )
    load_log.note([DayLoad(day, None, 0, is_complete=False) for day in pending_days])
    store_days(
        pending_rows.toDF(*map(str.lower, legacy_rows.columns)).drop("folder_date"),
        bronze,
    )
    load_log.note(
        [
            DayLoad(day, None, 0, True, list(map(str.lower, legacy_rows.columns)))
            for day in pending_days
        ]
    )
