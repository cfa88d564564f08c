"""Bronze jobs over the tables in a data directory. Each output is written to a new path in the workspace."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from milepost.bronze import drop_checks, monitoring
from milepost.bronze.cumulative import audit_double_counts
from milepost.bronze.ingest import write_snapshot
from milepost.sources.tables import read_table, store
from milepost.sources.workspace import new_output_path


def source_file_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a load plan: which files are valid drops, their load order, and which days are already loaded."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("drop_files", "drop_lines", "bronze_accidents")
    )
    return drop_checks.build_load_plan(*tables)


def header_name_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each header field to its cleaned column name, flagging collisions before any write."""
    return drop_checks.parse_header_names(read_table(spark, data_dir, "drop_files"))


def header_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each daily file for missing, added or reordered columns relative to the first delivery."""
    return drop_checks.detect_header_drift(read_table(spark, data_dir, "drop_files"))


def csv_line_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed CSV lines so that they can be fixed upstream."""
    files, lines = (
        read_table(spark, data_dir, name) for name in ("drop_files", "drop_lines")
    )
    return store(
        drop_checks.find_malformed_lines(files, lines),
        new_output_path(spark, "line_quarantine"),
    )


def bronze_as_of_snapshot(
    spark: SparkSession, data_dir: str, as_of: date = date(2023, 9, 30)
) -> DataFrame:
    """Write a snapshot of Bronze as of the end of a delivery day."""
    return write_snapshot(
        read_table(spark, data_dir, "bronze_accidents"),
        as_of,
        new_output_path(spark, "snapshot"),
    )


def cumulative_double_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much reading all folders of the cumulative Bronze layout would inflate the weather mart."""
    return audit_double_counts(read_table(spark, data_dir, "bronze_accidents"))


def daily_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume, new accidents and lag per delivery day to monitor feed health."""
    return monitoring.build_delivery_report(
        read_table(spark, data_dir, "bronze_accidents")
    )


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column: null count, cardinality, max length and most frequent value."""
    return monitoring.profile_columns(read_table(spark, data_dir, "bronze_accidents"))
