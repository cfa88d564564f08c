"""Incrementally load new Bronze rows into existing Silver tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import every, isnotnull, lit

from milepost.operators.ordering import max_row_per_key
from milepost.silver.refine import ACCIDENTS, WEATHER
from milepost.sources.keyed_table import KeyedTable


def create_accident_table(accidents: DataFrame, path: str) -> KeyedTable:
    """Create an accident table that supports upserts. ``action`` records each row's merge outcome."""
    return KeyedTable(accidents.sparkSession, path).create(
        ["id"], accidents.withColumn("action", lit("kept"))
    )


def merge_accidents(table: KeyedTable, bronze_df: DataFrame, batch: int | str) -> None:
    """Atomically upsert the latest report for each id, replacing all existing rows with that id.

    Only the latest reports are written, and only the id column of the target table is read.
    """
    value_columns = [name for name in ACCIDENTS.schema.names if name != "id"]
    changes = ACCIDENTS.refine(
        bronze_df.filter(isnotnull("id")), keep=["situation_date"]
    )
    latest_df = max_row_per_key(changes, ["id"], ["situation_date", *value_columns])
    existing_ids = (
        table.read().select("id").distinct().withColumn("action", lit("updated"))
    )
    upserts = latest_df.join(existing_ids, "id", "left").fillna({"action": "inserted"})
    table.upsert(upserts.drop("situation_date"), batch)


def create_weather_table(weather: DataFrame, path: str) -> None:
    """Create an append-only weather table. ``is_new`` marks rows added by incremental loads."""
    weather.withColumn("is_new", lit(False)).write.parquet(path)


def append_new_weather(bronze_df: DataFrame, path: str) -> None:
    """Append distinct readings not already in the table. Idempotent across repeated or resumed loads.

    One aggregation over existing and incoming rows both deduplicates and identifies new readings.
    Unlike an anti join, it needs a single shuffle, and both inputs are deduplicated map-side first.
    """
    existing_df = (
        bronze_df.sparkSession.read.schema(WEATHER.schema)
        .parquet(path)
        .withColumn("is_new", lit(False))
    )
    incoming_df = WEATHER.refine(bronze_df).withColumn("is_new", lit(True))
    readings = (
        existing_df.unionByName(incoming_df)
        .groupBy(*WEATHER.schema.names)
        .agg(every("is_new").alias("is_new"))
    )
    readings.filter("is_new").write.mode("append").parquet(path)
