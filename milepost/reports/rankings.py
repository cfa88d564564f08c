"""City and state rankings by accident count. Rows are aggregated before they are ranked."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    expr,
    month,
    rank,
    row_number,
    trunc,
    year,
    zeroifnull,
)

from milepost.functions.predicates import all_not_null


def get_top_cities(accidents: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each state's ``top_n`` cities by accident count, with their share of the state total.

    The state total is a separate aggregate, so that Spark can apply the rank limit within each task
    before shuffling for the ranking window.
    """
    valid_df = accidents.filter(all_not_null("state", "city"))
    rank_window = Window.partitionBy("state").orderBy(desc("nb_accidents"), "city")
    top_cities = (
        valid_df.groupBy("state", "city")
        .agg(count("*").alias("nb_accidents"), avg("severity").alias("avg_severity"))
        .withColumn("city_rank", row_number().over(rank_window))
        .filter(col("city_rank") <= top_n)
    )
    return top_cities.join(valid_df.groupBy("state").count(), "state").selectExpr(
        "state",
        "city_rank",
        "city",
        "nb_accidents",
        "nb_accidents / count AS state_share",
        "avg_severity",
    )


def rank_states_by_month(accidents: DataFrame) -> DataFrame:
    """Rank states by accident count within each month and compute year-over-year growth."""
    monthly_counts = (
        accidents.filter(all_not_null("state", "event_date"))
        .groupBy(trunc("event_date", "month").alias("month_start"), "state")
        .agg(count("*").alias("nb_accidents"))
    )
    month_index = year("month_start") * 12 + month("month_start")
    prior_year_window = (
        Window.partitionBy("state").orderBy(month_index).rangeBetween(-12, -12)
    )
    return monthly_counts.select(
        "*",
        rank()
        .over(Window.partitionBy("month_start").orderBy(desc("nb_accidents")))
        .alias("state_rank"),
        zeroifnull(F.sum("nb_accidents").over(prior_year_window)).alias(
            "nb_year_before"
        ),
    ).withColumn(
        "growth", expr("try_divide(nb_accidents - nb_year_before, nb_year_before)")
    )
