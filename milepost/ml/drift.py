"""Measure weather feature drift between newly ingested data and the classifier's training data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    explode,
    greatest,
    isnotnull,
    lit,
    log,
    trunc,
    when,
)

from milepost.functions.numbers import bin_start
from milepost.schemas import BAND_WIDTHS, MEASURES
from milepost.silver.refine import parse_measures


def compute_stability_index(weather: DataFrame, bronze_df: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) per measure and ingestion month against the stored weather.

    Values above about 0.25 are commonly taken as a reason to retrain. Add-one smoothing is applied to
    every bin present in either dataset, so the index stays finite when a bin appears in only one.
    """
    parsed = bronze_df.withColumns(
        {**parse_measures(), "month_start": trunc("situation_date", "month")}
    )
    actual = _count_by_band(parsed, ["month_start"], "n_new")
    # One row per measure, listing calendar months.
    months = actual.groupBy("measure").agg(
        collect_set(when(col("n_new") > 0, col("month_start"))).alias("months")
    )
    expected = _count_by_band(weather, [], "n_old").join(broadcast(months), "measure")
    expected = expected.select(
        "measure", "band", explode("months").alias("month_start"), "n_old"
    )
    bin_counts = expected.join(
        actual, ["measure", "month_start", "band"], "full"
    ).fillna(0, ["n_old", "n_new"])

    # Both distributions sum to 1, so the normalising totals cancel out of the log ratio.
    p, q = col("n_old") + 1, col("n_new") + 1
    log_ratio = log(p / q)
    psi = F.sum(p * log_ratio) / F.sum(p) - F.sum(q * log_ratio) / F.sum(q)
    return (
        bin_counts.groupBy("measure", "month_start")
        .agg(
            F.sum("n_old").alias("n_old"),
            F.sum("n_new").alias("n_new"),
            greatest(psi, lit(0.0)).alias("psi"),
        )
        .filter("n_old > 0")
    )


def _count_by_band(readings: DataFrame, keys: list[str], count_col: str) -> DataFrame:
    binned = readings.withColumns(
        {name: bin_start(col(name), width) for name, width in BAND_WIDTHS.items()}
    )
    return (
        binned.unpivot(keys, list(MEASURES), "measure", "band")
        .filter(isnotnull("band"))
        .groupBy("measure", "band", *keys)
        .agg(count("*").alias(count_col))
    )
