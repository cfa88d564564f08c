"""Update marts incrementally by merging each batch's totals into the stored totals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, trunc, try_divide, zeroifnull

from milepost.gold import marts
from milepost.gold.marts import (
    CALENDAR_MART,
    CITY_KEYS,
    HOURLY_MART,
    Mart,
    calendar_mart_from_totals,
    aggregate_daily_totals,
)
from milepost.operators.concurrency import in_parallel
from milepost.operators.hot_ids import find_hot_ids
from milepost.operators.totals import Side, merge_totals, join_totals, mean
from milepost.silver.refine import ACCIDENTS, SILVER_TABLES, Silver
from milepost.sources.keyed_table import KeyedTable
from milepost.sources.tables import create_local_df
from milepost.sources.workspace import materialize, release


def upsert_totals(
    table: KeyedTable, keys: Sequence[str], batch_totals: DataFrame, batch: int | str
) -> None:
    """Add a batch's totals to the table idempotently. Only the affected keys are re-aggregated and written."""
    if table.has_batch(batch):
        return
    batch_totals = materialize(merge_totals(batch_totals, keys))
    table.upsert(
        merge_totals(
            table.read_matching(batch_totals.select(*keys)).unionByName(batch_totals),
            keys,
        ),
        batch,
    )
    release(batch_totals)


class PairTotals:
    """Incrementally maintained city mart totals, where either side of the join may arrive first.

    Per-id totals are also stored for each side. A batch looks up only its own ids and adds the join delta
    to the mart: new accidents joined to all weather so far, plus previous accidents joined to new weather.
    """

    def __init__(self, spark: SparkSession, path: str):
        empty = _empty_silver(spark)
        sides = marts.city_accident_side(empty.accidents), marts.city_weather_side(
            empty.weather
        )
        pairs = join_totals(*(side.id_totals() for side in sides), hot_ids=None)
        self._spark = spark
        self._pairs = KeyedTable(spark, f"{path}/totals").declare(
            CITY_KEYS, merge_totals(pairs, CITY_KEYS).schema
        )
        self._histories = [
            KeyedTable(spark, f"{path}/{name}").declare(
                ["id", *side.keys], side.id_totals().schema
            )
            for name, side in zip(("accident_totals", "weather_totals"), sides)
        ]

    def add(self, accidents: Side, weather: Side, batch: int) -> None:
        """Apply a batch. The mart is written before the per-id totals, so a replay cannot double-count it."""
        if all(history.has_batch(batch) for history in self._histories):
            return
        new = in_parallel(
            self._spark,
            lambda side: materialize(side.id_totals()),
            (accidents, weather),
        )
        ids = new[0].select("id").union(new[1].select("id"))
        previous = in_parallel(
            self._spark,
            lambda history: materialize(history.read_matching(ids)),
            self._histories,
        )
        cumulative = [stored.unionByName(added) for stored, added in zip(previous, new)]

        hot_ids = find_hot_ids(*cumulative)
        join_delta = join_totals(new[0], cumulative[1], hot_ids).unionByName(
            join_totals(previous[0], new[1], hot_ids)
        )
        upsert_totals(self._pairs, CITY_KEYS, join_delta, batch)
        for history, side, side_totals in zip(
            self._histories, (accidents, weather), cumulative
        ):
            history.upsert(merge_totals(side_totals, ["id", *side.keys]), batch)
        release(*new, *previous)

    def read(self) -> DataFrame:
        """Read the totals per city, day and weather condition."""
        return self._pairs.read()


class MartTotals:
    """Stored totals from which all four marts are derived."""

    def __init__(self, spark: SparkSession, path: str):
        accidents = _empty_silver(spark).accidents
        self._pairs = PairTotals(spark, f"{path}/pairs")
        self._hours = KeyedTable(spark, f"{path}/hours").declare(
            HOURLY_MART.keys, _aggregate_hourly_totals(accidents).schema
        )
        self._days = KeyedTable(spark, f"{path}/days").declare(
            CALENDAR_MART.keys, aggregate_daily_totals(accidents).schema
        )

    def add(self, silver: Silver, batch: int) -> None:
        """Apply a batch of new Silver rows. Batches are numbered from 0, and replays are idempotent."""
        self._pairs.add(
            marts.city_accident_side(silver.accidents),
            marts.city_weather_side(silver.weather),
            batch,
        )
        upsert_totals(
            self._hours,
            HOURLY_MART.keys,
            _aggregate_hourly_totals(silver.accidents),
            batch,
        )
        upsert_totals(
            self._days,
            CALENDAR_MART.keys,
            aggregate_daily_totals(silver.accidents),
            batch,
        )

    def read(self, mart: Mart) -> DataFrame:
        """Build the mart from the current totals."""
        if mart.from_pair_sums:
            return mart.from_pair_sums(self._pairs.read())
        if mart is HOURLY_MART:
            return self._hours.read().withColumnRenamed("n_rows", "nb_accidents")
        return read_calendar_mart(self._days)


def _empty_silver(spark: SparkSession) -> Silver:
    return Silver(
        *(create_local_df(spark, [], table.schema) for table in SILVER_TABLES)
    )


def _aggregate_hourly_totals(accidents: DataFrame) -> DataFrame:
    return marts.accidents_by_hour_and_state(accidents).withColumnRenamed(
        "nb_accidents", "n_rows"
    )


def create_calendar_mart(accidents: DataFrame, path: str) -> KeyedTable:
    """Store the calendar mart as daily sums and counts, because means are not additive."""
    return KeyedTable(accidents.sparkSession, path).create(
        CALENDAR_MART.keys, aggregate_daily_totals(accidents)
    )


def add_to_calendar_mart(
    table: KeyedTable, bronze_rows: DataFrame, batch: int | str
) -> None:
    """Merge one batch of Bronze rows into the daily totals by accident start date."""
    upsert_totals(
        table,
        CALENDAR_MART.keys,
        aggregate_daily_totals(ACCIDENTS.refine(bronze_rows)),
        batch,
    )


def add_months_to_calendar_mart(table: KeyedTable, bronze_rows: DataFrame) -> None:
    """Apply one batch per delivery month. Each month is applied once, so pass only complete months."""
    delivery_date = col("situation_date")
    months = (
        bronze_rows.select(trunc(delivery_date, "month"), F.last_day(delivery_date))
        .distinct()
        .collect()
    )
    for first_day, last_day in sorted(months):
        add_to_calendar_mart(
            table,
            bronze_rows.filter(delivery_date.between(first_day, last_day)),
            f"{first_day:%Y-%m}",
        )


def find_restated_days(accidents: DataFrame, bronze_rows: DataFrame) -> DataFrame:
    """Return before and after metrics for the existing calendar mart days that these Bronze rows change."""
    existing_totals = aggregate_daily_totals(accidents).select(
        "event_date", "n_rows", "severity_sum", "severity_count"
    )
    late_totals = aggregate_daily_totals(ACCIDENTS.refine(bronze_rows)).select(
        "event_date", struct(*existing_totals.columns).alias("late")
    )

    def restate_total(column: str) -> Column:
        return zeroifnull(column) + zeroifnull(f"late.{column}")

    return existing_totals.join(late_totals, "event_date").select(
        "event_date",
        col("n_rows").alias("nb_before"),
        restate_total("n_rows").alias("nb_after"),
        mean("severity").alias("avg_severity_before"),
        try_divide(
            restate_total("severity_sum"), restate_total("severity_count")
        ).alias("avg_severity_after"),
    )


def read_calendar_mart(table: KeyedTable) -> DataFrame:
    """Build the calendar mart from the current totals."""
    return calendar_mart_from_totals(table.read())
