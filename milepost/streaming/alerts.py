"""Streaming jobs for accident surge alerts, sessionization into episodes, and severity scoring."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    floor,
    isnotnull,
    isnull,
    lit,
    when,
    window,
)

from milepost.functions.clock import SECONDS_PER_HOUR, to_seconds
from milepost.functions.parsing import parse_time
from milepost.functions.predicates import all_not_null
from milepost.ml.model import SeverityModel
from milepost.ml.scoring import score_reports
from milepost.schemas import SEVERE_LEVELS
from milepost.sources.keyed_table import KeyedTable
from milepost.streaming.jobs import StreamJob, append_job, upsert_job

_CITY_KEYS = ["state", "city"]


def alert_on_surges(
    accident_stream: DataFrame, path: str, min_accidents: int = 5
) -> StreamJob:
    """Upsert an alert for each state and three-hour window, sliding hourly, with at least ``min_accidents``.

    Window counts only increase, so a late row can trigger or update an alert but never retract one.
    """
    events = accident_stream.filter(isnotnull("state")).withColumn(
        "started_at", parse_time("start_time")
    )
    alerts = (
        events.groupBy("state", window("started_at", "3 hours", "1 hour"))
        .agg(
            count("*").alias("nb_accidents"),
            count_if(col("severity").isin(*SEVERE_LEVELS)).alias("nb_severe"),
        )
        .filter(col("nb_accidents") >= min_accidents)
        .selectExpr(
            "state",
            "window.start AS window_start",
            "window.end AS window_end",
            "nb_accidents",
            "nb_severe",
        )
    )
    return upsert_job(alerts, ["state", "window_start"], path)


def maintain_city_episodes(
    accident_stream: DataFrame, path: str, gap_seconds: int = SECONDS_PER_HOUR
) -> StreamJob:
    """Maintain a keyed table of episodes per city: sessions of accidents at most ``gap_seconds`` apart.

    Without a watermark, Spark's session windows would re-emit every episode in each micro-batch.
    Instead, each batch upserts only new or changed episodes, and deletes those that a late row has
    merged into an earlier one.
    """
    spark = accident_stream.sparkSession
    events = accident_stream.select(
        *_CITY_KEYS, parse_time("start_time").alias("started_at"), "severity"
    )
    events = events.filter(all_not_null(*_CITY_KEYS, "started_at"))
    table = KeyedTable(spark, path).declare(
        [*_CITY_KEYS, "first_start"],
        _aggregate_time_buckets(events, gap_seconds).schema,
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        buckets = _aggregate_time_buckets(batch_df, gap_seconds).withColumn(
            "is_new", lit(True)
        )
        existing = _select_mergeable_episodes(
            table.read(), buckets, gap_seconds
        ).withColumn("is_new", lit(False))
        intervals = _with_episode_start(
            existing.unionByName(buckets), gap_seconds
        ).persist()
        try:
            superseded = intervals.filter("NOT is_new AND first_start != episode_start")
            table.upsert(
                _merge_changed_episodes(intervals), batch_id, removed=superseded
            )
        finally:
            intervals.unpersist()

    return StreamJob(
        spark, events.writeStream.foreachBatch(merge_batch), path, table.read
    )


def _aggregate_time_buckets(events: DataFrame, gap_seconds: int) -> DataFrame:
    """Pre-aggregate into ``gap_seconds`` buckets to limit skew from large cities; a bucket never spans episodes."""
    bucket = floor(to_seconds(col("started_at")) / gap_seconds).alias("slot")
    return (
        events.groupBy(*_CITY_KEYS, bucket)
        .agg(
            F.min("started_at").alias("first_start"),
            F.max("started_at").alias("last_start"),
            count("*").alias("nb_accidents"),
            F.max("severity").alias("max_severity"),
        )
        .drop("slot")
    )


def _select_mergeable_episodes(
    episodes: DataFrame, buckets: DataFrame, gap_seconds: int
) -> DataFrame:
    gap = lit(gap_seconds).cast("interval second")
    since = F.min("first_start") - gap
    until = F.max("last_start") + gap
    bounds = buckets.groupBy(*_CITY_KEYS).agg(
        since.alias("since"), until.alias("until")
    )
    return (
        episodes.join(bounds, _CITY_KEYS)
        .filter("last_start >= since AND first_start <= until")
        .drop("since", "until")
    )


def _with_episode_start(intervals: DataFrame, gap_seconds: int) -> DataFrame:
    city_window = Window.partitionBy(*_CITY_KEYS).orderBy("first_start", "is_new")
    previous_end = F.max("last_start").over(
        city_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gaps = intervals.withColumn(
        "pause", (col("first_start") - previous_end).cast("long")
    )
    new_episode_start = when(
        isnull("pause") | (col("pause") > gap_seconds), col("first_start")
    )
    return with_gaps.withColumn(
        "episode_start", F.max(new_episode_start).over(city_window)
    )


def _merge_changed_episodes(intervals: DataFrame) -> DataFrame:
    return (
        intervals.groupBy(*_CITY_KEYS, col("episode_start").alias("first_start"))
        .agg(
            F.max("last_start").alias("last_start"),
            F.sum("nb_accidents").alias("nb_accidents"),
            F.max("max_severity").alias("max_severity"),
            bool_or("is_new").alias("has_changed"),
        )
        .filter("has_changed")
        .drop("has_changed")
    )


def score_stream(bronze_stream: DataFrame, model_path: str, path: str) -> StreamJob:
    """Predict severity with the saved model and append the successfully scored reports to ``path``."""
    scored = score_reports(
        SeverityModel.load(bronze_stream.sparkSession, model_path), bronze_stream
    )
    return append_job(
        scored.filter(col("status") == "scored").drop("status", "probability"), path
    )
