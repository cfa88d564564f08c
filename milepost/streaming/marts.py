"""Streaming jobs that incrementally update the marts from Silver."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from milepost.gold import marts
from milepost.gold.incremental import PairTotals
from milepost.gold.marts import CALENDAR_MART, HOURLY_MART
from milepost.operators.joins import union_all
from milepost.silver.refine import Silver
from milepost.streaming.jobs import SMALL_STATE_CONF, StreamJob, upsert_job


def keep_hourly_mart(accident_stream: DataFrame, path: str) -> StreamJob:
    """Maintain the hour-and-state mart in the keyed table at ``path``."""
    return upsert_job(
        marts.accidents_by_hour_and_state(accident_stream),
        HOURLY_MART.keys,
        path,
        SMALL_STATE_CONF,
    )


def keep_calendar_mart(accident_stream: DataFrame, path: str) -> StreamJob:
    """Maintain the calendar mart's totals in the keyed table at ``path``; a late row updates only its own day."""
    job = upsert_job(
        marts.aggregate_daily_totals(accident_stream),
        CALENDAR_MART.keys,
        path,
        SMALL_STATE_CONF,
    )
    return replace(job, read=lambda: marts.calendar_mart_from_totals(job.read()))


def maintain_city_mart(streams: Silver, path: str) -> StreamJob:
    """Maintain the city mart from the accident and weather streams; matching rows may arrive in either order.

    A stream-stream join without a watermark would retain every row in state and emit every matching
    pair. Instead, each micro-batch is aggregated into :class:`PairTotals`.
    """
    spark = streams.accidents.sparkSession
    accidents = marts.city_accident_side(streams.accidents)
    weather = marts.city_weather_side(streams.weather)
    totals = PairTotals(spark, path)

    def add_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_accidents_df = batch_df.filter("is_accident")
        new_weather_df = batch_df.filter("NOT is_accident")
        totals.add(
            accidents._replace(rows=new_accidents_df),
            weather._replace(rows=new_weather_df),
            batch_id,
        )

    combined_stream = union_all(
        [
            accidents.needed_columns().withColumn("is_accident", lit(True)),
            weather.needed_columns().withColumn("is_accident", lit(False)),
        ],
        allow_missing_columns=True,
    )
    return StreamJob(
        spark,
        combined_stream.writeStream.foreachBatch(add_batch),
        path,
        lambda: marts.city_mart_of(totals.read()),
    )


def read_weather_mart(spark: SparkSession, city_mart_path: str) -> DataFrame:
    """Derive the weather mart from the totals written by :func:`maintain_city_mart`."""
    return marts.weather_mart_of(PairTotals(spark, city_mart_path).read())
