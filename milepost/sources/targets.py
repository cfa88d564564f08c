"""Publish targets for output tables: a SQL database, the Spark catalog, or Parquet directories."""

import logging
import math
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from typing import ClassVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if

from milepost.functions.numbers import finite_or_null, is_finite, sum_or_zero
from milepost.sources.tables import create_database
from milepost.sources.workspace import make_unique_name

log = logging.getLogger(__name__)

_ROWS_PER_INSERT = 10_000
# Open one JDBC connection per this many rows.
_ROWS_PER_CONNECTION = 200_000
_WRITE_ATTEMPTS = 3


class Target(ABC):
    """A destination that stores named tables."""

    # Whether ``row_no`` is exposed only to paginated reads, which lets every mart include it.
    hides_row_numbers: ClassVar[bool] = False

    @abstractmethod
    def overwrite(self, table: str, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""

    @abstractmethod
    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read the stored table."""

    def read_for_paging(self, spark: SparkSession, table: str) -> DataFrame:
        """Read the table, including its ``row_no`` column if it has one."""
        return self.read(spark, table)

    def count_and_sum(
        self, spark: SparkSession, table: str, column: str
    ) -> tuple[int, int]:
        """Return the table's row count and the sum of an integer column (0 for an empty table)."""
        return tuple(
            self.read(spark, table).agg(count("*"), sum_or_zero(column)).first()
        )


@dataclass(frozen=True)
class ParquetFolders(Target):
    """A target with one Parquet directory per table under ``path``."""

    path: str

    def overwrite(self, table: str, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/{table}")

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.parquet(f"{self.path}/{table}")


@dataclass(frozen=True)
class CatalogDatabase(Target):
    """A Spark catalog database of Parquet tables, created at ``location`` if it does not exist."""

    name: str
    location: str | None = None

    def overwrite(self, table: str, df: DataFrame) -> None:
        database_dir = create_database(df.sparkSession, self.name, self.location)
        df.write.saveAsTable(
            f"{self.name}.{table}",
            "parquet",
            "overwrite",
            path=f"{database_dir}/{table}",
        )

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.table(f"{self.name}.{table}")


@dataclass(frozen=True)
class SqlDatabase(Target):
    """A database accessed over JDBC.

    ``options`` are Spark's JDBC options, such as ``user`` and ``password``; they are excluded from
    ``repr`` to keep them out of logs. ``max_connections`` stops a large cluster overloading the database.
    Most databases reject NaN and infinity, so these are written as null unless ``stores_non_finite`` is set.

    Data with a ``row_no`` column is written to the table ``NAME_pages``, indexed on that column, and
    ``NAME`` becomes a view of the remaining columns.
    """

    hides_row_numbers: ClassVar[bool] = True

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8
    stores_non_finite: bool = False

    def overwrite(self, table: str, df: DataFrame) -> None:
        """Overwrite the table with ``df``.

        Rows are written to a staging table, and the old table stays readable until a single transaction
        swaps them. Losing an executor just after it commits causes duplicate inserts, so the staging
        table's row count is validated first and the write is retried on a mismatch.
        """
        double_cols = [
            name
            for name, dtype in df.dtypes
            if dtype == "double" and not self.stores_non_finite
        ]
        df.persist()
        try:
            n_rows, *n_non_finite = df.agg(
                count("*"), *(count_if(~is_finite(name)) for name in double_cols)
            ).first()
            if any(n_non_finite):
                log.warning(
                    "%s: %d values that are NaN or infinite are stored as null",
                    table,
                    sum(n_non_finite),
                )
            sanitized_df = df.withColumns(
                {name: finite_or_null(df[name]) for name in double_cols}
            )
            self._write_until_exact(f"{table}_draft", sanitized_df, n_rows)
        finally:
            df.unpersist()
        self._put_in_place(df.sparkSession, f"{table}_draft", table, df.columns)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read the table, using parallel connections if it is large and has a ``row_no`` to partition on."""
        df = self.read_for_paging(spark, table)
        if "row_no" not in df.columns:
            return df
        (n_rows,) = self._ask(
            spark, f"SELECT MAX({self._quoted('row_no')}) AS n_rows FROM {table}_pages"
        )
        bounds = {
            "lowerBound": "0",
            "upperBound": str(n_rows),
            "numPartitions": str(self._n_connections(n_rows)),
        }
        return self._scan(
            spark, f"{table}_pages", partitionColumn="row_no", **bounds
        ).drop("row_no")

    def read_for_paging(self, spark: SparkSession, table: str) -> DataFrame:
        try:
            return self._scan(spark, f"{table}_pages")
        except (Py4JJavaError, PySparkException):
            # There is no portable error code for a missing table. Any other error recurs in this read.
            return self._scan(spark, table)

    def count_and_sum(
        self, spark: SparkSession, table: str, column: str
    ) -> tuple[int, int]:
        """Compute the count and sum in the database to avoid transferring the rows to Spark."""
        return self._ask(
            spark,
            f"SELECT COUNT(*) AS n_rows, SUM({self._quoted(column)}) AS total FROM {table}",
        )

    def _n_connections(self, n_rows: int) -> int:
        return min(self.max_connections, math.ceil(n_rows / _ROWS_PER_CONNECTION) or 1)

    def _quoted(self, column: str) -> str:
        return (
            f"`{column}`"
            if self.url.startswith(("jdbc:mysql:", "jdbc:mariadb:"))
            else f'"{column}"'
        )

    def _write_until_exact(self, table: str, df: DataFrame, n_expected: int) -> None:
        options = {
            "numPartitions": str(self._n_connections(n_expected)),
            "batchsize": str(_ROWS_PER_INSERT),
        }
        for _ in range(_WRITE_ATTEMPTS):
            df.write.jdbc(
                self.url,
                table,
                mode="overwrite",
                properties={**options, **self.options},
            )
            (n_stored,) = self._ask(
                df.sparkSession, f"SELECT COUNT(*) AS n_rows FROM {table}"
            )
            if n_stored == n_expected:
                return
            log.warning("%s holds %d rows instead of %d", table, n_stored, n_expected)
        raise OSError(
            f"{table} is not exact after {_WRITE_ATTEMPTS} attempts to write it"
        )

    def _put_in_place(
        self,
        spark: SparkSession,
        staging_table: str,
        table: str,
        columns: Sequence[str],
    ) -> None:
        """Swap in the staging table over a direct JDBC connection, as Spark's writer cannot index or rename."""
        rename_sql = (
            "RENAME TABLE {} TO {}"
            if self.url.startswith("jdbc:derby:")
            else "ALTER TABLE {} RENAME TO {}"
        )
        pages_table = f"{table}_pages"
        index_ddl = []
        swap_ddl = [rename_sql.format(staging_table, table)]
        if "row_no" in columns:
            view_cols = ", ".join(
                self._quoted(name) for name in columns if name != "row_no"
            )
            index_ddl = [
                f"CREATE INDEX {make_unique_name('by_row_no')} ON {staging_table} ({self._quoted('row_no')})"
            ]
            swap_ddl = [
                rename_sql.format(staging_table, pages_table),
                f"CREATE VIEW {table} AS SELECT {view_cols} FROM {pages_table}",
            ]

        properties = getattr(spark._jvm, "java.util.Properties")()
        properties.update(self.options)
        driver_manager = getattr(spark._jvm, "java.sql.DriverManager")
        with closing(driver_manager.getConnection(self.url, properties)) as connection:
            drop_ddl = [
                f"DROP {table_type} {name}"
                for name in (table, pages_table)
                if (table_type := _get_table_type(connection, name))
            ]
            connection.setAutoCommit(False)
            try:
                for statement in (*index_ddl, *drop_ddl, *swap_ddl):
                    connection.createStatement().execute(statement)
                connection.commit()
            finally:
                connection.rollback()

    def _scan(self, spark: SparkSession, table: str, **options: str) -> DataFrame:
        """Read over JDBC with column pruning and predicate pushdown, except for predicates on strings.

        The database compares strings using its own collation, so keyset pagination could skip rows.
        Casting to binary and back keeps these comparisons in Spark.
        """
        df = spark.read.jdbc(self.url, table, properties={**self.options, **options})
        string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
        return df.withColumns(
            {name: df[name].cast("binary").cast("string") for name in string_cols}
        )

    def _ask(self, spark: SparkSession, query: str) -> tuple[int, ...]:
        (row,) = self._scan(spark, f"({query}) answer").collect()
        return tuple(int(value or 0) for value in row)


def _get_table_type(connection, name: str) -> str | None:
    """Return ``TABLE`` or ``VIEW`` for a name in the connection's current schema, or None if not found."""
    metadata = connection.getMetaData()
    name = name.upper() if metadata.storesUpperCaseIdentifiers() else name
    with closing(
        metadata.getTables(connection.getCatalog(), connection.getSchema(), name, None)
    ) as result_set:
        while result_set.next():
            if result_set.getString("TABLE_NAME") == name:
                return (
                    "VIEW" if result_set.getString("TABLE_TYPE") == "VIEW" else "TABLE"
                )
    return None
