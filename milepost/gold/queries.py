"""Mart jobs that read tables from a data directory and write to a new path in the workspace."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from milepost.gold import incremental, paging, serving
from milepost.gold.marts import (
    CALENDAR_MART,
    CITY_MART,
    HOURLY_MART,
    MARTS,
    WEATHER_MART,
    Mart,
    severity_by_place_day_weather,
)
from milepost.gold.publish import publish_marts
from milepost.gold.reconciliation import reconcile
from milepost.operators.joins import union_all
from milepost.silver.catalog import register_silver
from milepost.silver.city_names import reconcile_city_names
from milepost.silver.refine import Silver
from milepost.sources.tables import read_table, create_local_df
from milepost.sources.targets import (
    CatalogDatabase,
    ParquetFolders,
    SqlDatabase,
    Target,
)
from milepost.sources.workspace import is_local, new_output_path, make_unique_name

log = logging.getLogger(__name__)

_PAGE_COLUMNS = (
    *(
        "route",
        "page",
        "row_no",
        "city",
        "event_date",
        "weather_condition",
        "state",
        "hour",
        "year",
        "month",
        "day",
    ),
    *(
        "day_of_week",
        "is_weekend",
        "nb_accidents",
        "avg_severity",
        "avg_temp",
        "avg_humidity",
    ),
    *("total_distance", "avg_duration_min"),
)


def mart_severity_by_city_day_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the city mart: accident count and mean severity, temperature and humidity by city, day and weather."""
    return CITY_MART.build(Silver.from_folder(spark, data_dir))


def mart_accidents_by_hour_and_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly mart: accidents by state and hour of day."""
    return HOURLY_MART.build(Silver.from_folder(spark, data_dir))


def mart_weather_impact_on_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weather mart: accident count and severity by weather condition."""
    return WEATHER_MART.build(Silver.from_folder(spark, data_dir))


def mart_temporal_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the calendar mart: accident count, severity, affected distance and duration by day."""
    return CALENDAR_MART.build(Silver.from_folder(spark, data_dir))


def mart_severity_by_place_day_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the city mart by state and reconciled city name, merging typos and separating same-named cities."""
    silver = Silver.from_folder(spark, data_dir)
    return severity_by_place_day_weather(silver, reconcile_city_names(silver.accidents))


def mart_page_offset(
    spark: SparkSession, data_dir: str, offset: int = 500, limit: int = 100
) -> DataFrame:
    """Return a page of the city mart using offset pagination. Defaults to the sixth page of 100 rows."""
    return paging.page_at_offset(
        mart_severity_by_city_day_weather(spark, data_dir),
        CITY_MART.keys,
        offset,
        limit,
    )


def mart_page_keyset(
    spark: SparkSession,
    data_dir: str,
    last_key: Sequence = ("Vorquellin", date(2023, 6, 20), "Clear"),
    limit: int = 100,
) -> DataFrame:
    """Return the page of the city mart after ``last_key`` using keyset pagination."""
    return paging.page_after_key(
        mart_severity_by_city_day_weather(spark, data_dir),
        CITY_MART.keys,
        last_key,
        limit,
    )


def page_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the route, offset and limit of each logged request."""
    return serving.validate_requests(read_table(spark, data_dir, "page_requests"))


def mart_pages_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four marts and return the page for each valid logged request."""
    target = ParquetFolders(new_output_path(spark, "paged_marts"))
    serving.store_numbered_marts(Silver.from_folder(spark, data_dir), target)
    return serving.serve_requests(
        spark, read_table(spark, data_dir, "page_requests"), target
    )


def mart_temporal_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the calendar mart from Silver, then load Bronze month by month, updating only the affected days."""
    accidents = read_table(spark, data_dir, "silver_accidents")
    table = incremental.create_calendar_mart(
        accidents, new_output_path(spark, CALENDAR_MART.name)
    )
    incremental.add_months_to_calendar_mart(
        table, read_table(spark, data_dir, "bronze_accidents")
    )
    return incremental.read_calendar_mart(table)


def mart_temporal_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published days that late-arriving Bronze records will restate, so consumers can be notified."""
    accidents, bronze_df = (
        read_table(spark, data_dir, name)
        for name in ("silver_accidents", "bronze_accidents")
    )
    return incremental.find_restated_days(accidents, bronze_df)


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each mart's total with the accident row count, raising on any unexplained difference."""
    return reconcile(Silver.from_folder(spark, data_dir))


def gold_marts_publish(
    spark: SparkSession, data_dir: str, database: Target | None = None
) -> DataFrame:
    """Simulate an outage: publish the marts with the hourly mart's write failing, then republish them all.

    Shows that the failure does not affect the other marts, and that the rerun fills the gap without duplicating
    rows. ``database`` holds the connection details and credentials; it defaults to a temporary database.
    """

    def simulate_outage(mart: Mart) -> None:
        if mart is HOURLY_MART:
            raise ConnectionError("rehearsed outage")

    silver_database, database = make_unique_name(
        "silver"
    ), database or _create_temp_target(spark)
    register_silver(spark, data_dir, silver_database, new_output_path(spark, "silver"))
    report = [
        (run_no, result.mart, result.status, result.n_rows, result.nb_accidents)
        for run_no, before_write in enumerate([simulate_outage, None], 1)
        for result in publish_marts(
            Silver.from_catalog(spark, silver_database), database, before_write
        )
    ]
    return create_local_df(
        spark,
        report,
        "run_no int, mart string, status string, n_rows long, nb_accidents long",
    )


def _create_temp_target(spark: SparkSession) -> Target:
    """Return an in-memory Derby target in local mode, or a catalog target if executors run in separate processes."""
    if is_local(spark):
        return SqlDatabase(f"jdbc:derby:memory:{make_unique_name('marts')};create=true")
    log.warning(
        "no database was given and executors cannot reach one in this process; publishing to the catalog"
    )
    return CatalogDatabase(make_unique_name("marts"), new_output_path(spark, "marts"))
