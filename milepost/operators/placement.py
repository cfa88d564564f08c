"""Control pushdown and partitioning so that expensive expressions run once per row and use all cores."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, lit, when


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter without predicate pushdown, for conditions on expensive columns such as parsed text.

    Spark pushes a filter below the projection it references, which evaluates those columns twice.
    Exploding a single-element or null array keeps the same rows and is not pushed down.
    """
    return df.withColumn("_kept", explode(when(condition, array(lit(True))))).drop(
        "_kept"
    )


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a few small files, or a streaming micro-batch, before work that costs far more than a shuffle.

    Batch input with enough files or bytes to give every core a split keeps its scan partitioning.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    # Count files in the JVM; Python would fetch a large table's file names one at a time.
    has_enough_splits = not df.isStreaming and (
        len(df._jdf.inputFiles()) >= n_cores or _count_full_splits(df) >= n_cores
    )
    return df if has_enough_splits else df.repartition(n_cores)


def get_target_parallelism(spark: SparkSession) -> int:
    """Return an explicit partition count for small but compute-heavy data that Spark would otherwise coalesce."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def _count_full_splits(df: DataFrame) -> int:
    """How often the scanned files fill ``spark.sql.files.maxPartitionBytes``, by the listing that Spark has made."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    ]
    tables = [scan.relation() for scan in scans]
    n_bytes = sum(
        table.sizeInBytes()
        for table in tables
        if table.getClass().getSimpleName() == "HadoopFsRelation"
    )
    return (
        n_bytes
        // df.sparkSession._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
