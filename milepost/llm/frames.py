"""DataFrame helpers for applying operators to a document table.

A document table has an integer ``doc_id``, a ``text`` column and any other columns. Ids may be null or
duplicated, so intermediate steps key each row by its id and a hash of its text. An operator that adds
columns overwrites input columns with the same names and passes all others through.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from milepost.llm.batches import CHUNK_BYTES, text_chunk_slices
from milepost.operators.components import connected_components
from milepost.operators.joins import join_lookup, disable_broadcast
from milepost.operators.placement import repartition_small_input
from milepost.sources.workspace import materialize

ROW_KEY = ["id", "tag"]

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def row_key_columns() -> list[Column]:
    """Return the ``id`` and ``tag`` key columns. Null ids get a surrogate from the top of the 64-bit range."""
    surrogate_id = lit(2**63 - 1) - shiftrightunsigned(xxhash64("text"), 16)
    return [
        coalesce(col("doc_id").cast("long"), surrogate_id).alias("id"),
        F.hash("text").alias("tag"),
    ]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``id``, ``tag`` and ``text`` for every row."""
    return docs.select(*row_key_columns(), "text")


def make_text_udf(
    compute: Callable[..., Sequence], schema: str, portion_bytes: int = CHUNK_BYTES
) -> Callable:
    """Create a struct-valued UDF from ``compute``, which maps Arrow columns (text first) to one column per field."""
    struct = StructType.fromDDL(schema)
    fields = list(to_arrow_type(struct))

    def compute_in_chunks(*inputs: pa.Array) -> pa.Array:
        results = [pa.array([], pa.struct(fields))]
        for chunk in text_chunk_slices(inputs[0], portion_bytes):
            outputs = compute(*(column[chunk] for column in inputs))
            arrays = [
                pa.array(output, field.type)
                for output, field in zip(outputs, fields, strict=True)
            ]
            results.append(pa.StructArray.from_arrays(arrays, fields=fields))
        return pa.concat_arrays(results)

    return arrow_udf(compute_in_chunks, struct)


def with_struct_fields(docs: DataFrame, struct: Column) -> DataFrame:
    """Add an expensive struct's fields as columns. The explode stops a downstream filter from recomputing it."""
    temp_column = unique_column_name(docs)
    computed = docs.withColumn(temp_column, explode(array(struct)))
    return _flatten_struct(
        computed, temp_column, computed.schema[temp_column].dataType.names
    )


def annotate(
    docs: DataFrame, compute: Callable, schema: str, portion_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to the ``text`` column."""
    return with_struct_fields(
        repartition_small_input(docs),
        make_text_udf(compute, schema, portion_bytes)("text"),
    )


def join_on_row_key(
    docs: DataFrame, annotations: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``annotations``, which must have at most one row per ``ROW_KEY``, onto the documents."""
    temp_column = unique_column_name(docs)
    join_condition = [
        col(temp_column)[key] == value for key, value in zip(ROW_KEY, row_key_columns())
    ]
    joined = docs.join(
        annotations.select(F.struct("*").alias(temp_column)), join_condition, how
    )
    return _flatten_struct(
        joined,
        temp_column,
        [column for column in annotations.columns if column not in ROW_KEY],
    )


def aggregate_counters(
    docs: DataFrame, get_indices: Callable[[pa.Array], np.ndarray], n_counters: int
) -> np.ndarray:
    """Count how often ``get_indices`` returns each counter index across all texts, pre-aggregating per partition."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_counters, np.int64)
        for batch in batches:
            for chunk in text_chunk_slices(batch["text"]):
                np.add.at(counts, get_indices(batch["text"][chunk]), 1)
        nonzero = np.flatnonzero(counts)
        yield pa.record_batch({"counter": nonzero, "n": counts[nonzero]})

    partials = docs.select("text").mapInArrow(count_partition, "counter long, n long")
    totals = partials.groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(n_counters, np.int64)
    counts[totals["counter"].to_numpy()] = totals["n"].to_numpy()
    return counts


def propagate_component_min(
    nodes: DataFrame, edges: DataFrame, column: str
) -> DataFrame:
    """Replace ``column`` with its minimum over the connected component of each ``node``, given edges ``(a, b)``."""
    components = disable_broadcast(connected_components(edges))
    component_mins = (
        nodes.join(components, "node")
        .groupBy("component")
        .agg(F.min(column).alias("least"))
    )
    node_mins = disable_broadcast(
        join_lookup(components, component_mins, "component").select("node", "least")
    )
    return (
        nodes.join(node_mins, "node", "left")
        .withColumn(column, coalesce("least", column))
        .drop("least")
    )


def materialize_and_release_shuffle(df: DataFrame) -> DataFrame:
    """Materialize the small result of a large shuffle to shared storage and clean up the shuffle files.

    By default, shuffle files remain until their plan is garbage collected, which can take 30 minutes,
    so disk usage would accumulate across steps. The cleanup setting does not affect results.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


def unique_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    name = "_work"
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def _flatten_struct(
    df: DataFrame, struct_column: str, fields: Sequence[str]
) -> DataFrame:
    return df.withColumns({field: col(struct_column)[field] for field in fields}).drop(
        struct_column
    )
