"""Forecast daily accident counts per state.

A state's forecast is its long-run mean multiplied by two nationwide factors: day-of-week seasonality
and a recent-level adjustment. Individual states are too noisy to estimate these factors from, and
both are shrunk toward 1 when even the nationwide counts are low.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, explode, get, lit, sequence, zeroifnull

from milepost.reports.timeline import count_by_state_day
from milepost.sources.tables import create_local_df
from milepost.sources.workspace import materialize

# Pseudocount added to the observed and expected counts to shrink each factor toward 1.
_PRIOR_ACCIDENTS = 100
_RECENT_DAYS = 28
# Fraction of the recent deviation from the long-run level that is expected to persist.
_PERSISTENCE = 0.5

_SCHEMA = "state string, event_date date, actual long, baseline double, forecast double"


def forecast_days(
    daily_counts: DataFrame, first_day: date, last_day: date, horizon: int
) -> DataFrame:
    """Return ``baseline`` and ``forecast`` per state for the ``horizon`` days after ``last_day``.

    ``daily_counts`` holds counts per state and day. Only the days from ``first_day`` to ``last_day`` are
    used, and missing days count as 0.
    """
    history = daily_counts.filter(col("event_date").between(first_day, last_day))
    n_days = (last_day - first_day).days + 1
    factors = lit(_compute_weekday_factors(history, first_day, n_days))
    days_ahead = sequence(lit(1), lit(horizon))
    return (
        history.groupBy("state")
        .agg((F.sum("nb_accidents") / n_days).alias("baseline"))
        .withColumn("ahead", explode(days_ahead))
        .select(
            "state", date_add(lit(last_day), "ahead").alias("event_date"), "baseline"
        )
        .withColumn("forecast", col("baseline") * get(factors, F.weekday("event_date")))
    )


def _compute_weekday_factors(
    history: DataFrame, first_day: date, n_days: int
) -> list[float]:
    """Return the multiplier on the long-run mean for each weekday, Monday to Sunday."""
    n_recent = min(n_days, _RECENT_DAYS)
    is_recent = col("event_date") >= first_day + timedelta(n_days - n_recent)
    totals = (
        history.groupBy(F.weekday("event_date"), is_recent)
        .agg(F.sum("nb_accidents"))
        .collect()
    )
    daily_mean = sum(count for _, _, count in totals) / n_days

    def estimate_factor(count: int, days: int) -> float:
        return (count + _PRIOR_ACCIDENTS) / (daily_mean * days + _PRIOR_ACCIDENTS)

    level = 1 + _PERSISTENCE * (
        estimate_factor(sum(count for _, recent, count in totals if recent), n_recent)
        - 1
    )
    factors = []
    for weekday in range(7):
        occurrences = len(range((weekday - first_day.weekday()) % 7, n_days, 7))
        factors.append(
            level
            * estimate_factor(
                sum(count for day, _, count in totals if day == weekday), occurrences
            )
        )
    return factors


def holdout_forecast(accidents: DataFrame, horizon: int = 28) -> DataFrame:
    """Backtest the last ``horizon`` days, returning forecasts from earlier data with the ``actual`` counts."""
    daily_counts = materialize(count_by_state_day(accidents))
    first_day, last_day = daily_counts.agg(
        F.min("event_date"), F.max("event_date")
    ).first()
    if first_day is None or (last_day - first_day).days < horizon:
        return create_local_df(accidents.sparkSession, [], _SCHEMA)
    return (
        forecast_days(daily_counts, first_day, last_day - timedelta(horizon), horizon)
        .join(daily_counts, ["state", "event_date"], "left")
        .select(
            "state",
            "event_date",
            zeroifnull("nb_accidents").alias("actual"),
            "baseline",
            "forecast",
        )
    )
