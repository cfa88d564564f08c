"""Transform raw Bronze strings into the two typed Silver tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from milepost.functions.parsing import parse_date, parse_integer, parse_number
from milepost.functions.predicates import all_not_null
from milepost.schemas import MEASURES, REPORT_COLUMNS, SILVER_ACCIDENTS, SILVER_WEATHER
from milepost.sources.tables import read_table


@dataclass(frozen=True)
class SilverTable:
    """Definition of a Silver table, including its required Bronze columns and type conversions."""

    name: str
    schema: StructType
    required: tuple[str, ...]
    typed_columns: Callable[[], dict[str, Column]]
    date_column: str

    @property
    def bronze_columns(self) -> list[str]:
        """The table's source columns in Bronze."""
        return [name for name in self.schema.names if name in REPORT_COLUMNS]

    def refine(self, bronze_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Drop rows with a null in any required column, then cast to Silver types. Supports streaming.

        The null check runs before casting, so a row with an unparseable value is kept and the value becomes null.
        ``keep`` lists additional Bronze columns to pass through.
        """
        valid_df = bronze_df.filter(all_not_null(*self.required))
        return valid_df.withColumns(self.typed_columns()).select(
            *self.schema.names, *keep
        )


def _parse_accident_columns() -> dict[str, Column]:
    return {
        "severity": parse_integer("severity"),
        "distance_mi_": parse_number("distance_mi_"),
        "event_date": parse_date("start_time"),
    }


def parse_measures() -> dict[str, Column]:
    """Return expressions that parse the four Bronze weather measures as numbers."""
    return {name: parse_number(name) for name in MEASURES}


def _parse_weather_columns() -> dict[str, Column]:
    return {"start_time": parse_date("start_time"), **parse_measures()}


ACCIDENTS = SilverTable(
    name="silver_accidents",
    schema=SILVER_ACCIDENTS,
    required=("start_time", "end_time", "start_lat", "start_lng"),
    typed_columns=_parse_accident_columns,
    date_column="event_date",
)
WEATHER = SilverTable(
    name="silver_weather",
    schema=SILVER_WEATHER,
    required=("start_time", "temperature_f_", "humidity_pct_"),
    typed_columns=_parse_weather_columns,
    date_column="start_time",
)
SILVER_TABLES = (ACCIDENTS, WEATHER)


class Silver(NamedTuple):
    """DataFrames for both Silver tables. Ids are not unique in either, so a join on id is many-to-many."""

    accidents: DataFrame
    weather: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> "Silver":
        """Read both tables from a data directory."""
        return cls(
            *(read_table(spark, data_dir, table.name) for table in SILVER_TABLES)
        )

    @classmethod
    def from_bronze(cls, bronze_df: DataFrame) -> "Silver":
        """Derive both tables from Bronze rows."""
        return cls(*(table.refine(bronze_df) for table in SILVER_TABLES))

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> "Silver":
        """Read both tables from a catalog database, failing fast if either is missing."""
        return cls(
            *(spark.table(f"{database}.{table.name}") for table in SILVER_TABLES)
        )
