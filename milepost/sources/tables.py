"""Read and write Parquet tables."""

from collections.abc import Iterable, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from milepost.schemas import TABLES
from milepost.sources.files import Folder


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in the data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, which avoids reading Parquet footers during planning."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_with_merged_schema(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with schema merging, so a missing column is not mistaken for an all-null one."""
    return spark.read.option("mergeSchema", True).parquet(table_path(data_dir, name))


def store(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` as Parquet and return a DataFrame that reads it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_database(
    spark: SparkSession, database: str, location: str | None = None
) -> str:
    """Create a catalog database if it does not exist, and return its location."""
    if not database.isidentifier():
        raise ValueError(f"not a database name: {database!r}")
    statement = f"CREATE DATABASE IF NOT EXISTS `{database}`"
    if location:
        # Use the full path: the catalog resolves relative paths against its warehouse directory.
        escaped = (
            Folder(spark, location)
            .full_path()
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        statement += f" LOCATION '{escaped}'"
    spark.sql(statement)
    return unquote(spark.catalog.getDatabase(database).locationUri)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so Spark knows its size and needs no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
