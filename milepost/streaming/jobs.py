"""Shared building blocks for streaming jobs: the file source, the upsert sink and the job runner."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Generic, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from milepost.sources.keyed_table import KeyedTable
from milepost.sources.workspace import make_unique_name

Result = TypeVar("Result")

FILES_PER_BATCH = 10_000

# For state that grows with the data: store it on disk in RocksDB and checkpoint only the changelog.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Each partition has a state store that writes files every batch, which is wasteful for a few thousand groups.
SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "8"}


def parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a Parquet directory, such as Bronze or a Silver table, as a stream."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


@dataclass(frozen=True)
class StreamJob(Generic[Result]):
    """A configured streaming job that writes to ``output``; ``read()`` returns the output so far.

    The checkpoint is stored inside the output directory, so both are retained, moved or deleted together.
    ``spark`` is the session whose ``streams`` lists the query: the caller's, unless the job overrides configs.
    """

    spark: SparkSession
    writer: DataStreamWriter
    output: str
    read: Callable[[], Result]

    def start(self, **trigger) -> StreamingQuery:
        """Start the query in the background. Accepts the arguments of ``DataStreamWriter.trigger``."""
        writer = self.writer.option("checkpointLocation", f"{self.output}/_checkpoint")
        return writer.trigger(**(trigger or {"processingTime": "1 minute"})).start()

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(availableNow=True).awaitTermination()


def _with_settings(stream: DataFrame, settings: Mapping[str, str] | None) -> DataFrame:
    """Rebind the stream to a cloned session with ``settings`` applied, so other queries are unaffected."""
    if not settings:
        return stream
    spark = stream.sparkSession
    view_name = make_unique_name("stream")
    isolated_session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **settings,
    }.items() - isolated_session.conf.getAll.items():
        isolated_session.conf.set(key, value)
    stream.createGlobalTempView(view_name)
    try:
        return isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def upsert_job(
    aggregated_df: DataFrame,
    keys: Sequence[str],
    path: str,
    settings: Mapping[str, str] | None = None,
) -> StreamJob:
    """Build a job that upserts each micro-batch's updated groups into the :class:`KeyedTable` at ``path``."""
    table = KeyedTable(aggregated_df.sparkSession, path).declare(
        keys, aggregated_df.schema
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            # The batch is already committed, but it must still be evaluated for Spark's state to advance.
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            table.upsert(batch_df, batch_id)

    stream = _with_settings(aggregated_df, settings)
    writer = stream.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return StreamJob(stream.sparkSession, writer, path, table.read)


def append_job(
    df: DataFrame, path: str, settings: Mapping[str, str] | None = None
) -> StreamJob:
    """Build a job that appends to a Parquet sink, whose metadata log exposes each batch exactly once."""
    spark = df.sparkSession
    stream = _with_settings(df, settings)
    writer = stream.writeStream.format("parquet").option("path", path)
    return StreamJob(
        stream.sparkSession,
        writer,
        path,
        lambda: spark.read.schema(df.schema).parquet(path),
    )
