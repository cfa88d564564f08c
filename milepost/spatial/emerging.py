"""Emerging hotspot analysis: classify how hotspots change over time.

For each month, the Getis-Ord Gi* score measures how far the accident count in a cell's neighbourhood
exceeds the expected count, based on all cells that ever had an accident. A Cochran-Armitage test
then detects a trend in the neighbourhood's share of each month's accidents, which controls for
seasonality and nationwide growth.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    least,
    lit,
    row_number,
    sqrt,
    trunc,
    try_divide,
    when,
)

from milepost.sources.workspace import materialize
from milepost.spatial.grid import CELL_KEYS, aggregate_by_cell, explode_cell_offsets

# Critical z-score for a two-sided test at the 5% significance level.
SIGNIFICANT_Z = 1.96
# On a sparse grid even a single accident scores high, so a hot month also requires a minimum count.
MIN_HOT_ACCIDENTS = 3


def classify_hotspots(accidents: DataFrame, recent_months: int = 6) -> DataFrame:
    """Return one row per cell that was hot in any month, with the first matching ``pattern``:

    - ``new``: hot in at least half of the recent months, and in at most a tenth of the earlier ones;
    - ``growing``: hot in at least half of the recent months, with a rising trend;
    - ``fading``: hot in at least a quarter of the earlier months, with a falling trend; or hot in at
      least half of all months, but in less than half of the recent ones;
    - ``lasting``: hot in at least half of all months and of the recent ones;
    - ``sporadic``: none of the above.
    """
    with_month = accidents.filter(isnotnull("event_date")).withColumn(
        "month", trunc("event_date", "month")
    )
    counts = materialize(aggregate_by_cell(with_month, ["month"]))
    hot_month = when(col("is_hot"), col("month"))
    is_recent = col("month_no") > col("n_months") - recent_months
    cell_stats = (
        _compute_monthly_scores(counts)
        .groupBy(*CELL_KEYS)
        .agg(
            F.max("nb_accidents").alias("nb_accidents"),
            F.max("n_months").alias("n_months"),
            count_if("is_hot").alias("n_hot_months"),
            count_if(col("is_hot") & is_recent).alias("n_recent_hot_months"),
            F.min(hot_month).alias("first_hot_month"),
            F.max(hot_month).alias("last_hot_month"),
            F.max("z").alias("peak_z"),
            _trend_z().alias("trend_z"),
        )
        .filter("n_hot_months > 0")
    )
    return cell_stats.select(
        *CELL_KEYS,
        _classify_pattern(recent_months).alias("pattern"),
        *cell_stats.columns[len(CELL_KEYS) :]
    )


def _compute_monthly_scores(counts: DataFrame) -> DataFrame:
    """Compute the Gi* score ``z`` and ``is_hot`` for each cell and month with accidents in the neighbourhood."""
    cells = counts.groupBy(*CELL_KEYS).agg(F.sum("n_rows").alias("n_rows"))
    neighbourhoods = (
        explode_cell_offsets(cells)
        .groupBy(*CELL_KEYS)
        .agg(
            expr("max(n_rows) FILTER (WHERE is_own)").alias("nb_accidents"),
            count("*").alias("n_near"),
        )
        .filter(isnotnull("nb_accidents"))
        .withColumn("n_cells", cells.agg(count("*")).scalar())
    )
    observed_counts = (
        explode_cell_offsets(counts)
        .groupBy(*CELL_KEYS, "month")
        .agg(F.sum("n_rows").alias("observed"))
    )
    # Broadcast the month index, which has only one row per month.
    cell_months = observed_counts.join(neighbourhoods, CELL_KEYS).join(
        broadcast(_build_month_index(counts)), "month"
    )

    observed = col("observed")
    n_cells = col("n_cells")
    n_near = col("n_near")
    cell_mean = col("total") / n_cells
    expected = cell_mean * n_near
    variance = (col("squares") / n_cells - cell_mean**2) * try_divide(
        n_near * (n_cells - n_near), n_cells - 1
    )
    z = when(variance > 0, (observed - expected) / sqrt(variance)).otherwise(0.0)
    # Gi* overstates small counts. The variance-stabilizing transform 2 * sqrt(count) has roughly unit variance.
    is_count_significant = 2 * (sqrt(observed) - sqrt(expected)) >= SIGNIFICANT_Z
    is_hot = (
        (col("z") >= SIGNIFICANT_Z)
        & is_count_significant
        & (observed >= MIN_HOT_ACCIDENTS)
    )
    return cell_months.withColumn("z", z).withColumn("is_hot", is_hot)


def _build_month_index(counts: DataFrame) -> DataFrame:
    """Number the months with accidents from 1; ``lateness`` is that number minus its accident-weighted mean."""
    global_window = Window.partitionBy()

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * col("total")).over(global_window) / F.sum("total").over(
            global_window
        )

    return (
        counts.groupBy("month")
        .agg(F.sum("n_rows").alias("total"), F.sum(col("n_rows") ** 2).alias("squares"))
        .withColumn("month_no", row_number().over(global_window.orderBy("month")))
        .withColumn("lateness", col("month_no") - weighted_mean(col("month_no")))
        .withColumns(
            {
                "n_months": count("*").over(global_window),
                "grand_total": F.sum("total").over(global_window),
                "lateness_variance": weighted_mean(col("lateness") ** 2),
            }
        )
    )


def _trend_z() -> Column:
    """Build the Cochran-Armitage z-score aggregate, which is positive if a neighbourhood's share is rising."""
    n = F.sum("observed")
    variance = n * (1 - n / F.max("grand_total")) * F.max("lateness_variance")
    return when(
        variance > 0, F.sum(col("observed") * col("lateness")) / sqrt(variance)
    ).otherwise(0.0)


def _classify_pattern(recent_months: int) -> Column:
    n_months = col("n_months")
    n_hot = col("n_hot_months")
    n_recent_hot = col("n_recent_hot_months")
    n_recent = least(n_months, lit(recent_months))
    is_recently_hot = 2 * n_recent_hot >= n_recent
    earlier_hot_ratio = try_divide(n_hot - n_recent_hot, n_months - n_recent)
    return (
        when(is_recently_hot & (earlier_hot_ratio <= 0.1), "new")
        .when(is_recently_hot & (col("trend_z") >= SIGNIFICANT_Z), "growing")
        .when(
            (earlier_hot_ratio >= 0.25) & (col("trend_z") <= -SIGNIFICANT_Z), "fading"
        )
        .when(
            2 * n_hot >= n_months, when(is_recently_hot, "lasting").otherwise("fading")
        )
        .otherwise("sporadic")
    )
