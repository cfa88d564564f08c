"""Streaming jobs for the Bronze and Silver layers."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, sha2, substring_index, to_json, unhex

from milepost.bronze.ingest import DAYS_PER_WRITE, ingest, read_bronze
from milepost.schemas import REPORT_COLUMNS
from milepost.silver.refine import SILVER_TABLES, Silver
from milepost.silver.versions import current_versions
from milepost.sources.files import Folder
from milepost.streaming.jobs import LARGE_STATE_CONF, StreamJob, append_job, upsert_job

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
# By default, the file source ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


def stream_to_bronze(
    spark: SparkSession,
    source_dir: str,
    bronze_path: str,
    files_per_batch: int = DAYS_PER_WRITE,
) -> StreamJob:
    """Ingest each file into Bronze once, when it lands in the source directory.

    A CSV stream would map fields by position against a single schema. Instead, the stream reads only
    file names, not contents, and passes each micro-batch of names to the header-aware batch ingestion.
    """
    file_stream = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE)
        .load(source_dir)
        .select(substring_index("path", "/", -1).alias("file_name"))
    )

    def ingest_batch(batch_df: DataFrame, _batch_id: int) -> None:
        ingest(
            spark,
            source_dir,
            bronze_path,
            file_names=[row.file_name for row in batch_df.collect()],
        )

    return StreamJob(
        spark,
        file_stream.writeStream.foreachBatch(ingest_batch),
        bronze_path,
        lambda: read_bronze(spark, bronze_path),
    )


def stream_to_silver(bronze_stream: DataFrame, path: str) -> StreamJob:
    """Append each micro-batch of Bronze rows to both Silver tables under ``path``.

    Writes are idempotent: each batch overwrites its own partition in each table, so replaying it
    recovers from a failure between the two writes.
    """
    spark = bronze_stream.sparkSession
    for table in SILVER_TABLES:
        Folder(spark, f"{path}/{table.name}").create()

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        for table in SILVER_TABLES:
            table.refine(batch_df).write.mode("overwrite").parquet(
                f"{path}/{table.name}/batch={batch_id}"
            )

    required_columns = dict.fromkeys(
        name for table in SILVER_TABLES for name in table.bronze_columns
    )
    writer = bronze_stream.select(*required_columns).writeStream.foreachBatch(
        write_batch
    )
    return StreamJob(spark, writer, path, lambda: read_streamed_silver(spark, path))


def read_streamed_silver(spark: SparkSession, path: str) -> Silver:
    """Read the tables that :func:`stream_to_silver` has written so far."""
    table_dfs = (
        spark.read.schema(table.schema).parquet(f"{path}/{table.name}")
        for table in SILVER_TABLES
    )
    return Silver(*(df.drop("batch") for df in table_dfs))


def keep_current_versions(bronze_stream: DataFrame, path: str) -> StreamJob:
    """Upsert each accident's current version into a keyed table, ignoring late-arriving older versions."""
    return upsert_job(current_versions(bronze_stream), ["id"], path, LARGE_STATE_CONF)


def drop_redeliveries(bronze_stream: DataFrame, path: str) -> StreamJob:
    """Deduplicate reports across micro-batches, appending the first occurrence of each to ``path``.

    The state stores a SHA-256 digest of each report instead of its text. Spark's streaming deduplication
    has no map-side step, so each Arrow batch is deduplicated before the shuffle. Otherwise, a heavily
    duplicated report would become a hot key processed by a single task.
    """

    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(~batch["digest"].to_pandas().duplicated()))

    digest = unhex(sha2(to_json(array(*REPORT_COLUMNS)), 256))
    reports_df = bronze_stream.select(*REPORT_COLUMNS, digest.alias("digest"))
    deduplicated_df = reports_df.mapInArrow(
        deduplicate_within_batches, reports_df.schema
    ).dropDuplicates(["digest"])
    return append_job(deduplicated_df.drop("digest"), path, LARGE_STATE_CONF)
