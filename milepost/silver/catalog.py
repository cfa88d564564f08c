"""Register, refresh and append to the Silver tables in the catalog."""

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, count_if, isnull, lit

from milepost.operators.concurrency import in_parallel
from milepost.operators.joins import union_all
from milepost.silver.refine import SILVER_TABLES, SilverTable
from milepost.sources.tables import create_database, table_path

log = logging.getLogger(__name__)


class RefreshCount(NamedTuple):
    """Input and output row counts for one table, observed during the write."""

    table: SilverTable
    rows_in: int
    rows_kept: int


def register_silver(
    spark: SparkSession, data_dir: str, database: str, location: str | None = None
) -> None:
    """Register a data directory's Silver tables as external tables, without moving their files."""
    create_database(spark, database, location)
    for table in SILVER_TABLES:
        spark.catalog.createTable(
            f"{database}.{table.name}",
            table_path(data_dir, table.name),
            "parquet",
            table.schema,
        )


def refresh_silver(
    bronze_df: DataFrame,
    database: str,
    location: str | None = None,
    tables: Sequence[SilverTable] = SILVER_TABLES,
    id_buckets: int | None = None,
) -> list[RefreshCount]:
    """Overwrite the Silver tables from all of Bronze. Nothing is written if a required column is missing.

    With ``id_buckets``, the tables are bucketed by id. This adds a shuffle here and avoids one when
    building the marts and the training data, but puts all rows of one id into a single task.
    """
    _require_columns(bronze_df)
    database_dir = create_database(bronze_df.sparkSession, database, location)

    def overwrite(name: str, df: DataFrame) -> None:
        writer = (
            df.repartition(id_buckets, "id").write.bucketBy(id_buckets, "id")
            if id_buckets
            else df.write
        )
        # An explicit path lets even a session with a fresh catalog overwrite the table.
        writer.saveAsTable(
            f"{database}.{name}", "parquet", "overwrite", path=f"{database_dir}/{name}"
        )

    return in_parallel(
        bronze_df.sparkSession,
        lambda table: _write(bronze_df, table, overwrite),
        tables,
    )


def append_to_silver(bronze_df: DataFrame, database: str) -> list[RefreshCount]:
    """Transform the Bronze rows and append them to both existing Silver tables."""

    def append(name: str, df: DataFrame) -> None:
        df.write.insertInto(f"{database}.{name}")

    _require_columns(bronze_df)
    return in_parallel(
        bronze_df.sparkSession,
        lambda table: _write(bronze_df, table, append),
        SILVER_TABLES,
    )


def _require_columns(bronze_df: DataFrame) -> None:
    available = {name.lower() for name in bronze_df.columns}
    missing = sorted(
        {name for table in SILVER_TABLES for name in table.bronze_columns} - available
    )
    if missing:
        raise ValueError(
            f"Bronze lacks columns that Silver needs: {', '.join(missing)}"
        )


def _write(
    bronze_df: DataFrame, table: SilverTable, write_fn: Callable[[str, DataFrame], None]
) -> RefreshCount:
    input_metrics = Observation()
    output_metrics = Observation()
    row_count = F.count("*").alias("n")
    source_df = bronze_df.select(*table.bronze_columns)
    write_fn(
        table.name,
        table.refine(source_df.observe(input_metrics, row_count)).observe(
            output_metrics, row_count
        ),
    )
    count = RefreshCount(table, input_metrics.get["n"], output_metrics.get["n"])
    log.info("%s: kept %d of %d rows", table.name, count.rows_kept, count.rows_in)
    return count


def build_refresh_report(
    spark: SparkSession, database: str, counts: Sequence[RefreshCount]
) -> DataFrame:
    """Read each table from the catalog and report input, kept and dropped rows, distinct ids and null dates."""
    return union_all(
        spark.table(f"{database}.{table.name}").agg(
            lit(table.name).alias("table_name"),
            lit(rows_in).cast("long").alias("rows_in"),
            F.count("*").alias("rows_kept"),
            (rows_in - F.count("*")).alias("rows_dropped"),
            count_distinct("id").alias("n_ids"),
            count_if(isnull(table.date_column)).alias("n_undated"),
        )
        for table, rows_in, _ in counts
    )
