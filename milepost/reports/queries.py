"""Report queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from milepost.reports import estimates, rankings, timeline, weather_effects
from milepost.silver.refine import Silver
from milepost.sources.tables import read_table, store
from milepost.sources.workspace import new_output_path


def _read_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "silver_accidents")


def top_cities_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten cities with the most accidents in each state."""
    return rankings.get_top_cities(_read_accidents(spark, data_dir))


def state_monthly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states by monthly accident count, with year-over-year growth."""
    return rankings.rank_states_by_month(_read_accidents(spark, data_dir))


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up accidents by year, month and weekday, with subtotals and a grand total."""
    return timeline.compute_calendar_totals(_read_accidents(spark, data_dir))


def state_daily_trend_and_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's daily accident count with its rolling baseline and flag spikes."""
    return timeline.compute_daily_trend(_read_accidents(spark, data_dir))


def utc_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nationwide accidents per hour, with local times converted to UTC."""
    return timeline.count_by_utc_hour(_read_accidents(spark, data_dir))


def severity_distribution_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the severity distribution and the lift in severe accidents per weather condition."""
    return weather_effects.compute_severity_distribution(
        Silver.from_folder(spark, data_dir)
    )


def weather_severity_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the odds ratio of a severe accident per weather condition, controlling for state."""
    return weather_effects.compute_severe_odds_ratios(
        Silver.from_folder(spark, data_dir)
    )


def severity_by_weather_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accident count and mean severity by temperature, humidity, visibility and wind speed band."""
    return weather_effects.aggregate_severity_by_band(
        Silver.from_folder(spark, data_dir)
    )


def weather_severity_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among severity and the four weather measures."""
    return weather_effects.compute_correlations(Silver.from_folder(spark, data_dir))


def approx_distinct_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a HyperLogLog sketch per state and delivery date, and estimate distinct accidents from them."""
    sketches = estimates.build_daily_id_sketches(
        read_table(spark, data_dir, "bronze_accidents")
    )
    return estimates.estimate_distinct_ids_by_month(
        store(sketches, new_output_path(spark, "id_sketches"))
    )


def approx_weather_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of each measure per weather condition."""
    return estimates.estimate_weather_quantiles(
        read_table(spark, data_dir, "silver_weather")
    )


def approx_frequent_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the streets estimated to account for at least 0.1% of all reports."""
    return estimates.find_frequent_streets(
        read_table(spark, data_dir, "bronze_accidents")
    )
