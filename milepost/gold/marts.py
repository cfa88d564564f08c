"""Definitions of the four marts. Null keys form their own groups, and strings are compared exactly.

Each mart is derived from additive totals (see :mod:`milepost.operators.totals`), so the batch,
incremental and streaming jobs share one definition.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, day, month, year

from milepost.functions.clock import clearance_seconds, is_weekend, weekday_name
from milepost.functions.parsing import parse_date, parse_time
from milepost.operators.totals import Side, merge_totals, mean, aggregate_pairs, totals
from milepost.silver.city_names import with_canonical_names
from milepost.silver.refine import Silver
from milepost.sources.workspace import materialize

CITY_KEYS = ("city", "event_date", "weather_condition")


def city_accident_side(accidents: DataFrame) -> Side:
    """Define the grouping keys and measures for the accident side of the city mart join."""
    return Side(
        accidents.withColumn("event_date", parse_date("start_time")),
        ["city", "event_date"],
        ["severity"],
    )


def city_weather_side(weather: DataFrame) -> Side:
    """Define the grouping keys and measures for the weather side of the city mart join."""
    return Side(weather, ["weather_condition"], ["temperature_f_", "humidity_pct_"])


def aggregate_city_totals(silver: Silver) -> DataFrame:
    """Aggregate the joined accident-weather pairs by city, day and weather condition."""
    return aggregate_pairs(
        city_accident_side(silver.accidents), city_weather_side(silver.weather)
    )


def city_mart_of(pair_sums: DataFrame, keys: Sequence[str] = CITY_KEYS) -> DataFrame:
    """Build the city mart from its totals, excluding groups with no severity values."""
    return pair_sums.filter("severity_count > 0").select(
        *keys,
        mean("severity").alias("avg_severity"),
        col("n_rows").alias("nb_accidents"),
        mean("temperature_f_").alias("avg_temp"),
        mean("humidity_pct_").alias("avg_humidity"),
    )


def severity_by_city_day_weather(silver: Silver) -> DataFrame:
    """Compute accident count and mean severity, temperature and humidity per city, day and weather condition."""
    return city_mart_of(aggregate_city_totals(silver))


def severity_by_place_day_weather(silver: Silver, name_mapping: DataFrame) -> DataFrame:
    """Build the city mart with spelling variants merged and same-named cities separated by state.

    Canonical names from :mod:`milepost.silver.city_names` are applied after aggregation rather than per row.
    """
    accidents = city_accident_side(silver.accidents)
    keys = ("state", *CITY_KEYS)
    accidents_by_state = Side(
        accidents.rows, ("state", *accidents.keys), accidents.values
    )
    raw_name_totals = aggregate_pairs(
        accidents_by_state, city_weather_side(silver.weather)
    )
    return city_mart_of(
        merge_totals(with_canonical_names(raw_name_totals, name_mapping), keys), keys
    )


def accidents_by_hour_and_state(accidents: DataFrame) -> DataFrame:
    """Count accidents by state and local start hour. Also supports streaming DataFrames."""
    hour = F.hour(parse_time("start_time")).alias("hour")
    return accidents.groupBy("state", hour).agg(count("*").alias("nb_accidents"))


def weather_mart_of(pair_sums: DataFrame) -> DataFrame:
    """Roll up totals by weather condition into the weather mart, excluding conditions with no severity values."""
    condition_totals = merge_totals(pair_sums, ["weather_condition"]).filter(
        "severity_count > 0"
    )
    return condition_totals.select(
        "weather_condition",
        mean("severity").alias("avg_severity"),
        col("n_rows").alias("nb_accidents"),
    )


def weather_impact_on_severity(silver: Silver) -> DataFrame:
    """Compute mean severity and accident count per weather condition."""
    accidents = Side(silver.accidents, values=["severity"])
    weather = Side(silver.weather, ["weather_condition"])
    return weather_mart_of(aggregate_pairs(accidents, weather))


def aggregate_daily_totals(accidents: DataFrame) -> DataFrame:
    """Aggregate accident totals by start date."""
    enriched = accidents.withColumns(
        {"event_date": parse_date("start_time"), "seconds": clearance_seconds()}
    )
    return totals(enriched, ["event_date"], ["severity", "distance_mi_", "seconds"])


def calendar_mart_from_totals(daily_totals: DataFrame) -> DataFrame:
    """Build the calendar mart from daily totals. Date parts are computed per day, not per accident."""
    return daily_totals.select(
        "event_date",
        year("event_date").alias("year"),
        month("event_date").alias("month"),
        day("event_date").alias("day"),
        weekday_name("event_date").alias("day_of_week"),
        is_weekend("event_date").alias("is_weekend"),
        col("n_rows").alias("nb_accidents"),
        mean("severity").alias("avg_severity"),
        col("distance_mi__sum").alias("total_distance"),
        (mean("seconds") / 60).alias("avg_duration_min"),
    )


def temporal_analysis(accidents: DataFrame) -> DataFrame:
    """Compute accident count, mean severity, total affected distance and mean duration per calendar day."""
    return calendar_mart_from_totals(aggregate_daily_totals(accidents))


@dataclass(frozen=True)
class Mart:
    """A mart definition: table name, serving route, key columns in pagination order, and build function.

    Marts on the accident-weather join can also be built by passing :func:`aggregate_city_totals` output
    to ``from_pair_sums``.
    """

    name: str
    route: str
    keys: tuple[str, ...]
    build: Callable[[Silver], DataFrame]
    from_pair_sums: Callable[[DataFrame], DataFrame] | None = None


CITY_MART = Mart(
    name="mart_severity_by_city_day_weather",
    route="/severity-by-city-weather",
    keys=CITY_KEYS,
    build=severity_by_city_day_weather,
    from_pair_sums=city_mart_of,
)
HOURLY_MART = Mart(
    name="mart_accidents_by_hour_and_state",
    route="/accidents-hourly-state",
    keys=("state", "hour"),
    build=lambda silver: accidents_by_hour_and_state(silver.accidents),
)
WEATHER_MART = Mart(
    name="mart_weather_impact_on_severity",
    route="/weather-impact-severity",
    keys=("weather_condition",),
    build=weather_impact_on_severity,
    from_pair_sums=weather_mart_of,
)
CALENDAR_MART = Mart(
    name="mart_temporal_analysis",
    route="/temporal-analysis",
    keys=("event_date",),
    build=lambda silver: temporal_analysis(silver.accidents),
)
MARTS = (CITY_MART, HOURLY_MART, WEATHER_MART, CALENDAR_MART)


@dataclass
class MartBuilder:
    """Builds multiple marts from the same Silver tables, running the join (the most expensive step) only once."""

    silver: Silver

    @cached_property
    def pair_sums(self) -> DataFrame:
        """The materialized result of :func:`aggregate_city_totals`."""
        return materialize(aggregate_city_totals(self.silver))

    def build(self, mart: Mart) -> DataFrame:
        """Build the mart, reusing the materialized join totals where possible."""
        return (
            mart.from_pair_sums(self.pair_sums)
            if mart.from_pair_sums
            else mart.build(self.silver)
        )
