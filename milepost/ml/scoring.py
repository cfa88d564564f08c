"""Score incoming reports with the severity classifier."""

from pyspark.sql import DataFrame

from milepost.ml.examples import FEATURES
from milepost.ml.model import SeverityModel
from milepost.silver.refine import parse_measures


def score_reports(model: SeverityModel, bronze_df: DataFrame) -> DataFrame:
    """Return each Bronze row's predicted severity, or the reason it could not be scored. Supports streaming."""
    reports = bronze_df.withColumns(parse_measures()).select(
        "id", "situation_date", "severity", *FEATURES
    )
    scored = model.predict(reports)
    return scored.select(
        "id",
        "situation_date",
        "city",
        "severity",
        "status",
        "prediction",
        "probability",
    )
