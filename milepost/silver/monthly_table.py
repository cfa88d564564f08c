"""Silver accident table partitioned by month, with daily incremental loads and periodic compaction."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    regexp_extract,
    substring_index,
    trunc,
    when,
)

from milepost.operators.concurrency import in_parallel
from milepost.silver.refine import ACCIDENTS
from milepost.sources.files import Folder, ManagedFolder
from milepost.sources.journal import Journal
from milepost.sources.segments import RETENTION, SegmentManager
from milepost.sources.tables import create_local_df
from milepost.sources.workspace import materialize

TARGET_FILE_BYTES = 128 << 20

_UNDATED = "undated"


class MonthlyAccidentTable:
    """Accident table whose monthly partitions hold one segment (subfolder) per load or compaction.

    Readers only use the active segments listed in the journal, so every row remains readable exactly
    once if a write is interrupted at any point. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, path: str, retention: timedelta = RETENTION
    ):
        self._spark = spark
        self._root = Folder(spark, path)
        self._journal = Journal(spark, f"{path}/_journal")
        self._segments = SegmentManager(spark, path, retention)

    def add_deliveries(self, bronze_df: DataFrame) -> None:
        """Refine and append the delivery days not yet loaded. Each output file contains a single day."""
        state = self._state()
        delivery_day = col("situation_date").cast("string")
        loaded_days = sorted({day for days in state["days"].values() for day in days})
        df = ACCIDENTS.refine(
            bronze_df.filter(~delivery_day.isin(loaded_days)), keep=["situation_date"]
        )
        staging = ManagedFolder(
            self._spark, self._root.path, "_staging", is_temporary=True
        )
        df = df.withColumn("month", _month_partition()).hint(
            "rebalance", "month", "situation_date"
        )
        df.write.mode("append").partitionBy("month", "situation_date").parquet(
            staging.path
        )

        for partition_dir in staging.matching("month=*/situation_date=*"):
            month, new_day = (
                part.partition("=")[2] for part in partition_dir.split("/")
            )
            state["days"].setdefault(month, []).append(new_day)
        for partition_dir in staging.matching("month=*"):
            state["live"].append(
                self._segments.new(f"{partition_dir.partition('=')[2]}/load")
            )
            self._root.move(
                f"{staging.name}/{partition_dir}", f"{state['live'][-1]}/days"
            )
        self._journal.append(state)
        staging.remove()

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> None:
        """Merge small files until each month has at most ``1 + 2 * month_bytes / target_bytes`` files.

        Months within the limit and segments of large files are not rewritten. Merged files are smaller
        than their combined inputs, so a month may need a second pass.
        """
        while candidates := self._crowded_months(target_bytes):
            merged_segments = in_parallel(
                self._spark, self._merge, candidates, at_once=8
            )
            superseded, state = {
                name for candidate in candidates for name in candidate.small
            }, self._state()
            state["live"] = [
                name for name in state["live"] if name not in superseded
            ] + merged_segments
            self._journal.append(state)
            self._segments.supersede(superseded)
        self._segments.vacuum()

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        if paths := self._paths(self._state()["live"]):
            return self._spark.read.schema(ACCIDENTS.schema).parquet(
                *paths, recursiveFileLookup=True
            )
        return create_local_df(self._spark, [], ACCIDENTS.schema)

    def files(self) -> DataFrame:
        """Return ``month``, ``subfolder``, ``n_files`` and ``n_bytes`` per active segment, from a storage listing."""
        files_df = create_local_df(self._spark, [], "path string, length long")
        if paths := self._paths(self._state()["live"]):
            files_df = self._spark.read.load(
                paths, "binaryFile", recursiveFileLookup=True
            )
        subfolder = regexp_extract("path", r".*/([^/]+/(?:load|merged)-[0-9a-f]+)/", 1)
        return files_df.groupBy(
            substring_index(subfolder, "/", 1).alias("month"),
            subfolder.alias("subfolder"),
        ).agg(count("*").alias("n_files"), F.sum("length").alias("n_bytes"))

    def delivery_days(self) -> DataFrame:
        """Count the delivery days that contributed rows to each ``month``."""
        counts = [(month, len(days)) for month, days in self._state()["days"].items()]
        return create_local_df(self._spark, counts, "month string, n_days long")

    def _state(self) -> dict:
        return self._journal.last() or {"live": [], "days": {}}

    def _paths(self, subfolders: list[str]) -> list[str]:
        return [f"{self._root.path}/{name}" for name in subfolders]

    def _crowded_months(self, target_bytes: int) -> list[Row]:
        has_small_files = col("n_bytes") < col("n_files") * target_bytes / 2
        files_by_month = self.files().groupBy("month")
        stats_df = files_by_month.agg(
            (F.sum("n_files") > 1 + 2 * F.sum("n_bytes") / target_bytes).alias(
                "is_crowded"
            ),
            collect_list(when(has_small_files, col("subfolder"))).alias("small"),
            ceil(F.sum(when(has_small_files, col("n_bytes"))) / target_bytes).alias(
                "n_merged_files"
            ),
        )
        return stats_df.filter("is_crowded").collect()

    def _merge(self, candidate: Row) -> str:
        df = self._spark.read.schema(ACCIDENTS.schema).parquet(
            *self._paths(candidate.small), recursiveFileLookup=True
        )
        df = (
            df.repartition(candidate.n_merged_files)
            if candidate.n_merged_files > 1
            else df.coalesce(1)
        )
        segment_name = self._segments.new(f"{candidate.month}/merged")
        df.write.mode("append").option("maxRecordsPerFile", 0).parquet(
            f"{self._root.path}/{segment_name}"
        )
        return segment_name


def compact_and_report(
    table: MonthlyAccidentTable, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the table and report, per month, the resulting row statistics and file counts before and after."""
    before_df = materialize(
        table.files().groupBy("month").agg(F.sum("n_files").alias("files_before"))
    )
    table.compact(target_bytes)
    file_aggs = F.sum("n_files").alias("files_after"), F.sum("n_bytes").alias(
        "bytes_after"
    )
    row_aggs = map(
        expr,
        [
            "count(*) AS n_rows",
            "count(DISTINCT id) AS n_ids",
            "avg(severity) AS avg_severity",
        ],
    )
    return (
        table.delivery_days()
        .join(
            table.read().groupBy(_month_partition().alias("month")).agg(*row_aggs),
            "month",
        )
        .join(before_df, "month")
        .join(table.files().groupBy("month").agg(*file_aggs), "month")
        .withColumn("month", col("month").try_cast("date"))
        .withColumnRenamed("month", "month_start")
    )


def _month_partition() -> Column:
    return coalesce(trunc("event_date", "month").cast("string"), lit(_UNDATED))
