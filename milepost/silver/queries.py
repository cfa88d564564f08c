"""Silver jobs that run on the tables in a data directory.

The input directory is never modified: jobs write their output to a new path in the workspace.
"""

from pyspark.sql import DataFrame, SparkSession

from milepost.silver import catalog, incremental, quality, versions, weather_match
from milepost.silver.city_names import reconcile_city_names
from milepost.silver.plausibility import count_implausible_values
from milepost.silver.refine import ACCIDENTS, WEATHER, Silver
from milepost.sources.tables import read_with_merged_schema, read_table, store
from milepost.sources.workspace import new_output_path, make_unique_name


def _bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bronze_accidents")


def silver_accidents_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the Silver accident table from Bronze, with typed severity, distance and date."""
    return store(
        ACCIDENTS.refine(_bronze(spark, data_dir)),
        new_output_path(spark, ACCIDENTS.name),
    )


def silver_weather_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the Silver weather table from Bronze, with typed measures."""
    return store(
        WEATHER.refine(_bronze(spark, data_dir)), new_output_path(spark, WEATHER.name)
    )


def silver_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both tables in a new catalog database, refresh them in place, and report on the retained rows."""
    bronze_df = read_with_merged_schema(spark, data_dir, "bronze_accidents")
    database = make_unique_name("silver")
    location = new_output_path(spark, "silver")
    catalog.refresh_silver(bronze_df, database, location)
    return catalog.build_refresh_report(
        spark, database, catalog.refresh_silver(bronze_df, database, location)
    )


def silver_reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full rejected rows to a quarantine directory and list them with the rejection reason."""
    df = store(
        quality.find_rejected_rows(_bronze(spark, data_dir)),
        new_output_path(spark, "reject_quarantine"),
    )
    return df.select("target", "id", "situation_date", "city", "missing_columns")


def silver_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw values that cannot be parsed as timestamps or numbers, so they can be fixed upstream."""
    return quality.find_cast_failures(_bronze(spark, data_dir))


def silver_plausibility_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count implausible Silver values, such as an end time before the start time or humidity above 100."""
    return count_implausible_values(Silver.from_folder(spark, data_dir))


def accident_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently delivered version of each accident."""
    return versions.get_latest_versions_with_delivery_stats(_bronze(spark, data_dir))


def accident_severity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of each accident's severity across deliveries."""
    return versions.build_severity_history(_bronze(spark, data_dir))


def accident_field_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which fields change on redelivery and are therefore unreliable in an initial report."""
    return versions.count_field_corrections(_bronze(spark, data_dir))


def silver_accidents_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and corrected Bronze reports into a stored copy of the accident table."""
    accidents_df = read_table(spark, data_dir, ACCIDENTS.name)
    table = incremental.create_accident_table(
        accidents_df, new_output_path(spark, ACCIDENTS.name)
    )
    incremental.merge_accidents(table, _bronze(spark, data_dir), batch="bronze")
    return table.read()


def silver_weather_append_new(
    spark: SparkSession, data_dir: str, loads: int = 2
) -> DataFrame:
    """Append new Bronze readings to a stored copy of the weather table. Repeated loads are idempotent."""
    path = new_output_path(spark, WEATHER.name)
    incremental.create_weather_table(read_table(spark, data_dir, WEATHER.name), path)
    for _ in range(loads):
        incremental.append_new_weather(_bronze(spark, data_dir), path)
    return spark.read.parquet(path)


def accident_weather_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join accidents with their weather readings into a wide table."""
    return weather_match.join_accidents_with_weather(
        Silver.from_folder(spark, data_dir)
    )


def accident_weather_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ids that are dropped or fan out when accidents are joined with weather."""
    return weather_match.audit_join_cardinality(Silver.from_folder(spark, data_dir))


def missing_weather_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing accident weather from the latest reading in the same city within the previous 24 hours."""
    return weather_match.impute_missing_weather(Silver.from_folder(spark, data_dir))


def city_name_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each state and city spelling in Silver or Bronze to a canonical name."""
    columns = ("state", "city", "start_lat", "start_lng")
    accidents_df = read_table(spark, data_dir, ACCIDENTS.name)
    return reconcile_city_names(
        accidents_df.select(*columns).union(_bronze(spark, data_dir).select(*columns))
    )
