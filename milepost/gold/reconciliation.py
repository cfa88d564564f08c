"""Reconcile mart totals with the accident table's row count."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from milepost.functions.numbers import sum_or_zero
from milepost.gold.marts import MARTS, Mart, MartBuilder
from milepost.operators.joins import union_all
from milepost.operators.totals import merge_totals
from milepost.silver.refine import Silver
from milepost.silver.weather_match import audit_join_cardinality
from milepost.sources.tables import create_local_df

_SCHEMA = "mart string, accident_rows long, unmatched long, multiplied long, filtered long, mart_total long"


class MartReconciliationError(RuntimeError):
    """Raised when a mart's total differs from the total expected from Silver."""


def reconcile(
    silver: Silver, marts: Mapping[Mart, DataFrame] | None = None
) -> DataFrame:
    """Reconcile each mart's total with Silver, raising on a mismatch.

    ``marts`` holds the DataFrames to check, such as the published marts; by default all four are rebuilt.
    A mart that joins accidents to weather loses the ``unmatched`` accident rows, gains the ``multiplied``
    rows from join fan-out, and loses the ``filtered`` rows in groups that have no severity.
    """
    builder = MartBuilder(silver)
    marts = marts or {mart: builder.build(mart) for mart in MARTS}
    accident_rows, unmatched, fan_out = _compute_join_stats(silver)
    mart_totals = _sum_by_mart(marts, "nb_accidents")
    joined_marts = {
        mart: merge_totals(builder.pair_sums, mart.keys)
        for mart in MARTS
        if mart.from_pair_sums
    }
    filtered = _sum_by_mart(
        {mart: df.filter("severity_count = 0") for mart, df in joined_marts.items()},
        "n_rows",
    )

    report = []
    for mart, total in mart_totals.items():
        n_unmatched, n_fan_out, n_filtered = (
            (unmatched, fan_out, filtered[mart]) if mart in joined_marts else (0, 0, 0)
        )
        expected = accident_rows - n_unmatched + n_fan_out - n_filtered
        if total != expected:
            raise MartReconciliationError(
                f"{mart.name} totals {total} accidents, but Silver explains {expected}"
            )
        report.append(
            (mart.name, accident_rows, n_unmatched, n_fan_out, n_filtered, total)
        )
    return create_local_df(silver.accidents.sparkSession, report, _SCHEMA)


def _compute_join_stats(silver: Silver) -> tuple[int, int, int]:
    """Count accident rows, rows with no weather match and extra rows from join fan-out, using only the ids."""
    accident_rows = silver.accidents.count()
    matched_df = audit_join_cardinality(silver).filter("weather_rows > 0")
    matched, n_pairs = matched_df.agg(
        sum_or_zero(expr("n_ids * accident_rows")), sum_or_zero("joined_rows")
    ).first()
    return accident_rows, accident_rows - matched, n_pairs - matched


def _sum_by_mart(mart_dfs: Mapping[Mart, DataFrame], column: str) -> dict[Mart, int]:
    """Sum ``column`` for every mart in a single query."""
    sum_dfs = [
        df.agg(lit(mart.name).alias("mart"), sum_or_zero(column).alias("n"))
        for mart, df in mart_dfs.items()
    ]
    sums = dict(union_all(sum_dfs).collect())
    return {mart: sums[mart.name] for mart in mart_dfs}
