"""Shared test helpers."""

import math
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from milepost.schemas import TABLES
from milepost.sources.tables import create_local_df, table_path
from milepost.sources.workspace import make_unique_name

_DUCKDB_TO_SPARK_TYPE = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "DOUBLE[]": "array<double>",
}


def create_table_df(spark: SparkSession, table: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the given table's schema, filling missing columns with null."""
    schema = TABLES[table]
    return create_local_df(
        spark, [[row.get(name) for name in schema.names] for row in rows], schema
    )


def sql_result(data_dir: str, query: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a query in DuckDB and return its (column name, Spark type) pairs and its rows."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        result = connection.sql(query)
        spark_types = [
            _DUCKDB_TO_SPARK_TYPE.get(str(dtype), str(dtype)) for dtype in result.types
        ]
        return list(zip(result.columns, spark_types)), result.fetchall()


def sql_rows(data_dir: str, query: str) -> list[tuple]:
    """Run a query in DuckDB and return its rows."""
    return sql_result(data_dir, query)[1]


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB query result."""
    expected_dtypes, expected_rows = sql_result(data_dir, query)
    assert df.dtypes == expected_dtypes
    assert_same_rows(df, expected_rows)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, duplicates included, with a float tolerance for summation order."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(expected)


def _sort_key(row: tuple) -> tuple:
    values = [
        item
        for value in row
        for item in (value if isinstance(value, list) else [value])
    ]
    float_mask = [
        isinstance(value, float) and not math.isnan(value) for value in values
    ]
    exact_key = [
        "number" if is_float else repr(value)
        for value, is_float in zip(values, float_mask)
    ]
    return exact_key, [value for value, is_float in zip(values, float_mask) if is_float]


def _is_close(got, wanted) -> bool:
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def get_parquet_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of each Parquet file under the directory."""
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*.parquet")}


def executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_rows_per_task(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty partition in the final stage."""
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]


def count_shuffled_rows(spark: SparkSession, action: Callable[[], None]) -> int:
    """Run the action and return the total number of shuffle records written by its jobs."""
    sc = spark.sparkContext
    job_group = make_unique_name("measured")
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        status_store.lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    )


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop all shuffle outputs and cached blocks, as Spark does when their host is lost."""
    jsc = spark.sparkContext._jsc
    block_manager = jsc.sc().env().blockManager()
    jsc.sc().env().mapOutputTracker().removeOutputsOnHost(
        block_manager.blockManagerId().host()
    )
    for rdd_id in jsc.getPersistentRDDs():
        block_manager.removeRdd(rdd_id)
