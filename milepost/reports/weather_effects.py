"""Associations between weather and accident severity. All metrics are computed over accident-weather pairs."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    expr,
    inline,
    isnotnull,
    try_divide,
    var_pop,
    when,
)

from milepost.functions.numbers import bin_start, is_finite, sum_or_zero
from milepost.operators.joins import join_lookup
from milepost.operators.moments import compute_centred_sums
from milepost.operators.totals import Side, merge_totals, mean, aggregate_pairs
from milepost.schemas import BAND_WIDTHS, MEASURES, SEVERE_LEVELS, SEVERITY_LEVELS
from milepost.silver.refine import Silver
from milepost.sources.tables import create_local_df
from milepost.sources.workspace import materialize


def compute_severity_distribution(silver: Silver) -> DataFrame:
    """Count severity levels per weather condition, with the severe share and its lift over the overall share."""
    accidents = Side(silver.accidents.withColumn("level", _valid_severity()), ["level"])
    counts = aggregate_pairs(accidents, Side(silver.weather, ["weather_condition"]))
    level = col("level")
    severe_share = try_divide(
        _count_pairs_where(level.isin(*SEVERE_LEVELS)),
        _count_pairs_where(level.isNotNull()),
    )
    return (
        counts.groupBy("weather_condition")
        .agg(
            *(
                _count_pairs_where(level == value).alias(f"severity_{value}")
                for value in SEVERITY_LEVELS
            ),
            _count_pairs_where(level.isNull()).alias("severity_other"),
            severe_share.alias("severe_share"),
        )
        .withColumn(
            "severe_lift", try_divide("severe_share", counts.agg(severe_share).scalar())
        )
    )


def compute_severe_odds_ratios(silver: Silver) -> DataFrame:
    """Compute the odds ratio of a severe accident for each weather condition versus all others.

    States differ both in their weather and in how they rate severity, which confounds ``odds_ratio``.
    ``odds_ratio_within_states`` is the Mantel-Haenszel pooled odds ratio, stratified by state.
    Out-of-range severities are excluded.
    """
    valid_df = silver.accidents.withColumn("level", _valid_severity()).filter(
        isnotnull("level")
    )
    counts = aggregate_pairs(
        Side(valid_df, ["state", "level"]), Side(silver.weather, ["weather_condition"])
    )
    is_severe = col("level").isin(*SEVERE_LEVELS)
    contingency_df = materialize(
        counts.groupBy("state", "weather_condition").agg(
            _count_pairs_where(is_severe).alias("severe"),
            _count_pairs_where(~is_severe).alias("mild"),
        )
    )
    state_window = Window.partitionBy("state")
    severe = col("severe")
    mild = col("mild")
    state_total = F.sum(severe + mild).over(state_window)
    mh_terms = {
        "raising": severe / state_total * (F.sum(mild).over(state_window) - mild),
        "lowering": mild / state_total * (F.sum(severe).over(state_window) - severe),
    }
    pooled = (
        contingency_df.withColumns(mh_terms)
        .groupBy("weather_condition")
        .agg(*(F.sum(name).alias(name) for name in ("severe", "mild", *mh_terms)))
    )
    total_severe, total_mild = (
        contingency_df.agg(F.sum(count).cast("double")).scalar()
        for count in (severe, mild)
    )
    return pooled.select(
        "weather_condition",
        (severe + mild).alias("nb_accidents"),
        severe.alias("nb_severe"),
        try_divide(severe * (total_mild - mild), mild * (total_severe - severe)).alias(
            "odds_ratio"
        ),
        try_divide("raising", "lowering").alias("odds_ratio_within_states"),
    )


def _valid_severity() -> Column:
    return when(col("severity").isin(*SEVERITY_LEVELS), col("severity"))


def _count_pairs_where(condition: Column) -> Column:
    return sum_or_zero(when(condition, col("n_rows")))


def aggregate_severity_by_band(silver: Silver) -> DataFrame:
    """Compute the count and mean severity per band of each measure. Missing values form a null band."""
    banded = silver.weather.withColumns(
        {name: bin_start(col(name), width) for name, width in BAND_WIDTHS.items()}
    )
    pair_totals = aggregate_pairs(
        Side(silver.accidents, values=["severity"]), Side(banded, MEASURES)
    )
    unpivoted = pair_totals.unpivot(
        ["n_rows", "severity_sum", "severity_count"],
        list(MEASURES),
        "measure",
        "band_from",
    )
    return merge_totals(unpivoted, ["measure", "band_from"]).select(
        "measure",
        "band_from",
        col("n_rows").alias("nb_accidents"),
        mean("severity").alias("avg_severity"),
    )


def compute_correlations(silver: Silver) -> DataFrame:
    """Compute Pearson correlations among severity and the measures, using pairwise-complete observations.

    A weather row pairs with every accident row of the same id, so it is represented as one weighted
    point with the mean and variance of that id's severities.
    """
    variable_pairs = list(combinations(("severity", *MEASURES), 2))
    severity_stats = silver.accidents.groupBy("id").agg(
        F.count("*").alias("n_rows"),
        F.count("severity").alias("n_graded"),
        avg("severity").alias("severity"),
        var_pop("severity").alias("severity_variance"),
    )
    points = (
        join_lookup(silver.weather, severity_stats, "id")
        .select(
            inline(
                array(
                    *(
                        _weighted_point_struct(index, *pair)
                        for index, pair in enumerate(variable_pairs)
                    )
                )
            )
        )
        .filter(is_finite("x") & is_finite("y"))
    )
    pair_labels = create_local_df(
        points.sparkSession,
        [(index, *pair) for index, pair in enumerate(variable_pairs)],
        "index int, variable_a string, variable_b string",
    )
    return pair_labels.join(
        compute_centred_sums(points, ["index"]), "index", "left"
    ).selectExpr(
        "variable_a",
        "variable_b",
        "zeroifnull(n) AS n_pairs",
        "try_divide(xy, sqrt(xx) * sqrt(yy)) AS correlation",
    )


def _weighted_point_struct(index: int, x: str, y: str) -> Column:
    weight, variance = (
        ("n_graded", "severity_variance") if x == "severity" else ("n_rows", "0D")
    )
    return expr(
        f"struct({index} AS index, {x} AS x, {y} AS y, {weight} AS weight, {variance} AS x_variance)"
    )
