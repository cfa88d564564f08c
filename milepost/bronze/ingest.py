"""Load the daily CSV drops into Bronze, and read Bronze back."""

import logging
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr, lit

from milepost.bronze.load_log import DAY_FOLDER, LoadLog
from milepost.schemas import BRONZE
from milepost.sources.drops import (
    BAD_NAME,
    LOADABLE,
    REFUSED,
    DropFile,
    inspect_drops,
    read_drops,
)
from milepost.sources.files import Folder
from milepost.sources.tables import create_local_df, store

log = logging.getLogger(__name__)

# Commit a large backlog in batches, so an interrupted run loses at most this many days of progress.
DAYS_PER_WRITE = 100


def ingest(
    spark: SparkSession,
    source: str,
    bronze: str,
    *,
    replace: bool = False,
    own_columns: bool = False,
    file_names: Iterable[str] | None = None,
) -> list[DropFile]:
    """Load the source folder's drops into Bronze and return each file with its status.

    The load is idempotent: it skips fully loaded days, picks up late-arriving files and reloads days
    left partially written by an interrupted run. With ``replace``, a file overwrites its day's partition
    even if it is complete. Other partitions are never modified, and no shuffle is needed.

    Partitions are written with the declared report columns plus any extra columns in the files.
    With ``own_columns``, each partition contains only the columns of its source file.
    """
    load_log = LoadLog(spark, bronze)
    previous_loads = load_log.days()
    run_no = max((day.run_no for day in previous_loads), default=0) + 1
    completed_days = (
        set()
        if replace
        else {day.situation_date for day in previous_loads if day.is_complete}
    )
    drops = inspect_drops(spark, source, file_names, completed_days)
    warn_unloadable_files(drops)

    Folder(spark, bronze).create()
    for batch in _batch_drops(
        [drop for drop in drops if drop.status == LOADABLE], own_columns
    ):
        rows = read_drops(spark, batch)
        load_log.record(run_no, batch, is_complete=False)
        row_counts = _overwrite_day_partitions(
            rows if own_columns else add_missing_columns(rows), bronze, batch
        )
        load_log.record(run_no, batch, is_complete=True)
        for drop, count in zip(batch, row_counts):
            log.info("loaded %d rows of %s", count, drop.file_name)
    return drops


def warn_unloadable_files(drops: Iterable[DropFile]) -> None:
    """Log a warning for each drop rejected for an invalid file name or colliding column names."""
    reasons = {
        BAD_NAME: "its name is not a real dd-MM-yyyy date",
        REFUSED: "two header names clean to the same",
    }
    for drop in drops:
        if drop.status in reasons:
            log.warning("not loading %s: %s", drop.file_name, reasons[drop.status])


def add_missing_columns(rows: DataFrame) -> DataFrame:
    """Add any missing columns of the Bronze schema as typed nulls."""
    missing_fields = [field for field in BRONZE if field.name not in rows.columns]
    return rows.withColumns(
        {field.name: lit(None).cast(field.dataType) for field in missing_fields}
    )


def _batch_drops(
    drops: Sequence[DropFile], group_by_schema: bool
) -> Iterator[list[DropFile]]:
    groups = defaultdict(list)
    for drop in drops:
        groups[frozenset(drop.columns) if group_by_schema else None].append(drop)
    for group in groups.values():
        for start in range(0, len(group), DAYS_PER_WRITE):
            yield group[start : start + DAYS_PER_WRITE]


def _overwrite_day_partitions(
    rows: DataFrame, bronze: str, drops: Sequence[DropFile]
) -> list[int]:
    """Overwrite each drop's partition and return the per-drop row counts observed during the write."""
    observation = Observation()
    counts_sql = ", ".join(
        f"count_if(situation_date = DATE '{drop.situation_date}')" for drop in drops
    )
    store_days(
        rows.observe(observation, expr(f"array({counts_sql}) AS n_rows")), bronze
    )
    row_counts = list(observation.get["n_rows"])
    # Dynamic partition overwrite skips days with no rows, so a day redelivered empty must be cleared explicitly.
    for drop, count in zip(drops, row_counts):
        if not count:
            empty_df = create_local_df(rows.sparkSession, [], "id string")
            empty_df.write.mode("overwrite").parquet(
                f"{bronze}/{DAY_FOLDER.format(drop.situation_date)}"
            )
    return row_counts


def store_days(rows: DataFrame, bronze: str) -> None:
    """Overwrite only the day partitions present in ``rows``."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("situation_date").parquet(bronze)


def read_bronze(
    spark: SparkSession, bronze: str, merge_schema: bool = False
) -> DataFrame:
    """Read Bronze, excluding days whose load is incomplete.

    Uses the declared schema by default. ``merge_schema`` merges the schemas of all stored
    partitions instead, at the cost of reading every file's footer.
    """
    reader = (
        spark.read.option("mergeSchema", True)
        if merge_schema
        else spark.read.schema(BRONZE)
    )
    try:
        rows = reader.parquet(bronze)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return create_local_df(spark, [], BRONZE)
    incomplete_days = [
        day.situation_date
        for day in LoadLog(spark, bronze).logged_days()
        if not day.is_complete
    ]
    return (
        rows.filter(~col("situation_date").isin(incomplete_days))
        if incomplete_days
        else rows
    )


def read_delivered_columns(spark: SparkSession, bronze: str) -> DataFrame:
    """Read Bronze, dropping declared columns that were never delivered and would otherwise appear as all null."""
    rows = read_bronze(spark, bronze)
    days = [day for day in LoadLog(spark, bronze).days() if day.is_complete]
    delivered_cols = {
        "situation_date",
        *(name for day in days for name in day.columns or ()),
    }
    if unknown_schema_paths := [
        f"{bronze}/{DAY_FOLDER.format(day.situation_date)}"
        for day in days
        if day.columns is None
    ]:
        delivered_cols.update(
            name.lower()
            for name in spark.read.parquet(
                *unknown_schema_paths, mergeSchema=True
            ).columns
        )
    return rows.drop(*set(rows.columns) - delivered_cols) if days else rows


def write_snapshot(
    bronze_rows: DataFrame, as_of: date, snapshot_path: str
) -> DataFrame:
    """Overwrite the snapshot with all rows delivered on or before ``as_of``; later days are not read."""
    return store(bronze_rows.filter(col("situation_date") <= as_of), snapshot_path)
