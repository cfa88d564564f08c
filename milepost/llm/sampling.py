"""Deterministic, size-limited sampling of labelled texts for classifier training."""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    least,
    lit,
    octet_length,
    shiftrightunsigned,
    xxhash64,
)

from milepost.sources.workspace import materialize


def sample_training_data(
    labelled_docs: DataFrame, max_rows: int, max_bytes: int
) -> pa.Table:
    """Return a hash-based stratified sample of (``text``, ``label``) rows, with equal row and byte quotas per label.

    The quotas add up to ``max_rows`` and ``max_bytes``. Texts are never truncated; any text larger than
    the byte quota is excluded. Duplicate texts are sampled once. The order is pseudorandom but
    deterministic for the same input rows.
    """
    text_bytes = octet_length("text")
    texts = labelled_docs.select("label", coalesce("text", lit("")).alias("text"))
    class_stats = materialize(
        texts.groupBy("label").agg(
            count("*").alias("n_rows"), F.sum(text_bytes).alias("n_bytes")
        )
    )
    n_classes = max(class_stats.count(), 1)
    row_quota = max(max_rows // n_classes, 1)
    byte_quota = max_bytes // n_classes

    # Oversample by 2x so that enough rows remain after deduplication, while keeping the sort for the exact cutoff small.
    sample_fraction = 2 * least(
        row_quota / col("n_rows"), byte_quota / (col("n_bytes") + 1)
    )
    oversampled = (
        texts.withColumn("draw", shiftrightunsigned(xxhash64("text"), 11) / 2**53)
        .join(class_stats, "label")
        .filter((col("draw") < sample_fraction) & (text_bytes <= byte_quota))
        .distinct()
    )
    cumulative_window = Window.partitionBy("label").orderBy("draw")
    within_quota = (count("*").over(cumulative_window) <= row_quota) & (
        F.sum(text_bytes).over(cumulative_window) <= byte_quota
    )
    sample = (
        oversampled.withColumn("fits", within_quota)
        .filter("fits")
        .select("text", "label", "draw")
        .toArrow()
    )
    return sample.sort_by([("draw", "ascending"), ("label", "ascending")])
