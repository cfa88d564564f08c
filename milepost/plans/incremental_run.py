"""Incrementally load new CSV drops through Bronze and Silver into the four marts.

:mod:`milepost.plans.daily_run` cleans and joins the full history on every run. This pipeline appends new
days to the same Silver tables and adds them to the marts' stored totals. Both pipelines share one step
journal, so they can alternate on the same lake. Each layer tracks which load of each day it contains, and
is rebuilt if one of those days has since been replaced or if its last write did not finish.
"""

from collections.abc import Collection, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from milepost.bronze.ingest import read_delivered_columns
from milepost.gold.incremental import MartTotals
from milepost.gold.publish import publish
from milepost.plans.daily_run import (
    STEPS,
    Loads,
    StepOutput,
    StepReport,
    get_bronze_loads,
    iter_published_outputs,
    rebuild_silver,
    run_steps,
)
from milepost.plans.settings import RunSettings
from milepost.silver.catalog import append_to_silver
from milepost.silver.refine import SILVER_TABLES, Silver
from milepost.sources.journal import Journal
from milepost.sources.workspace import make_unique_name


def catch_up(spark: SparkSession, settings: RunSettings) -> list[StepReport]:
    """Incrementally update Bronze, Silver and the marts, producing the same result as a full refresh."""
    if settings.cumulative_bronze:
        raise ValueError(
            "an incremental run only adds days; the cumulative layout needs a full run"
        )
    return run_steps(
        spark,
        settings,
        {"bronze": STEPS["bronze"], "silver": _update_silver, "gold": _update_gold},
    )


def _update_silver(
    spark: SparkSession, settings: RunSettings, earlier: StepReport | None
) -> Iterator[StepOutput]:
    loads = get_bronze_loads(spark, settings)
    database = settings.silver_database
    tables_exist = all(
        spark.catalog.tableExists(f"{database}.{table.name}") for table in SILVER_TABLES
    )
    if not (tables_exist and earlier and _is_append_only(earlier.loads, loads)):
        yield from rebuild_silver(spark, settings, earlier)
    elif new_days := loads.keys() - earlier.loads.keys():
        previous_counts = {output.name: output.n_rows for output in earlier.outputs}
        for count in append_to_silver(
            _read_bronze_days(spark, settings, new_days), database
        ):
            yield StepOutput(
                count.table.name, previous_counts[count.table.name] + count.rows_kept
            )
    else:
        yield from earlier.outputs


def _update_gold(
    spark: SparkSession, settings: RunSettings, _earlier: StepReport | None
) -> Iterator[StepOutput]:
    """Update the marts, journaling each batch's days first so that an interrupted run replays the same batch."""
    loads = get_bronze_loads(spark, settings)
    batch_journal = Journal(spark, f"{settings.lake}/incremental/_batches")
    batch = batch_journal.last()
    if not (batch and _is_append_only(batch["loads"], loads)):
        batch = {
            "folder": make_unique_name("totals"),
            "no": -1,
            "days": [],
            "loads": {},
        }
    totals = MartTotals(spark, f"{settings.lake}/incremental/{batch['folder']}")
    totals.add(
        Silver.from_bronze(_read_bronze_days(spark, settings, batch["days"])),
        batch["no"],
    )

    if new_days := sorted(loads.keys() - batch["loads"].keys()):
        batch_journal.append(
            batch | {"no": batch["no"] + 1, "days": new_days, "loads": loads}
        )
        totals.add(
            Silver.from_bronze(_read_bronze_days(spark, settings, new_days)),
            batch["no"] + 1,
        )
    yield from iter_published_outputs(
        publish(totals.read, settings.mart_target, numbered=settings.numbered_marts)
    )


def _is_append_only(previous_loads: Loads | None, current_loads: Loads) -> bool:
    return (
        previous_loads is not None and previous_loads.items() <= current_loads.items()
    )


def _read_bronze_days(
    spark: SparkSession, settings: RunSettings, days: Collection[str]
) -> DataFrame:
    date_literals = [lit(day).cast("date") for day in days]
    return read_delivered_columns(spark, settings.bronze).filter(
        col("situation_date").isin(date_literals)
    )
