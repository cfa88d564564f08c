"""Mix sources to target weights using hash thresholds, without sorting or shuffling documents.

Each source is repeated in full as many times as fit in its target. The remaining budget is filled by
sampling the documents whose hash is below a threshold. The threshold comes from a histogram of word counts
per hash bucket, refining only the bucket where the budget runs out. Samples are nested: a larger
budget selects a superset of what a smaller one does.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from milepost.llm.frames import unique_column_name
from milepost.operators.joins import union_all
from milepost.operators.ordering import with_row_number
from milepost.operators.placement import repartition_small_input
from milepost.sources.workspace import materialize

_HASH_BITS = 60
_BUCKET_BITS = 12
_BOUNDARY_COLUMNS = ["threshold", "n_tied", "n_taken"]


def round_robin_weights(*pattern: float) -> Callable[[DataFrame], DataFrame]:
    """Return a function that assigns weights by cycling ``pattern`` over sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        index = ((col("row_no") - 1) % len(pattern)).cast("int")
        return with_row_number(sources, [asc_nulls_last("source")]).withColumn(
            "weight", lit(list(pattern))[index]
        )

    return add_weights


def weights_by_name(
    weights: dict[str, float], default_weight: float = 0.0
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that assigns weights by source name. Unlisted and null sources get ``default_weight``."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = [
            when(col("source") == name, float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn(
            "weight", coalesce(*cases, lit(float(default_weight)))
        )

    return add_weights


def plan_mix(
    docs: DataFrame,
    weight_fn: Callable[[DataFrame], DataFrame],
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of copies of each document in a mix of ``share`` times the corpus word count.

    ``weight_fn`` adds a ``weight`` column to a DataFrame with one row per ``source``. Each source's target is
    capped at ``max_repeats`` times its size, and the excess is redistributed by weight. Adds ``size`` (word count,
    split on ASCII whitespace), ``source_size``, ``target`` and ``copies``. Each source's sampled word count
    is within half a document of its target, and the mix is deterministic for the same input rows.

    A null source is its own group, and null text has size 0. A source with no words or zero weight contributes
    nothing. Among duplicate rows with the same id, text and source, as many are selected as the target needs,
    but which ones is unspecified. Empty input produces empty output.
    """
    word_count = coalesce(regexp_count("text", lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "long"
    )
    doc_hash = shiftrightunsigned(
        xxhash64(lit(seed), "doc_id", "text"), 64 - _HASH_BITS
    )
    docs = repartition_small_input(docs)
    doc_sizes = materialize(
        docs.select("source", word_count.alias("size"), doc_hash.alias("position"))
    )
    sources = materialize(
        weight_fn(doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    )

    full_repeats = coalesce(floor(try_divide("target", "source_size")), lit(0))
    targets = _with_targets(sources, share, max_repeats).withColumn(
        "whole", full_repeats
    )
    budgets = targets.select(
        "source", (col("target") - col("whole") * col("source_size")).alias("budget")
    )
    thresholds = _compute_thresholds(doc_sizes, budgets.filter("budget > 0"))
    plans = materialize(
        _join_source(targets, thresholds, _BOUNDARY_COLUMNS, "left").fillna(
            0, _BOUNDARY_COLUMNS
        )
    )

    plan_col = unique_column_name(docs)
    plan = col(plan_col)
    planned = _join_source(
        docs, plans.select("source", struct("*").alias(plan_col)), [plan_col]
    )
    copies = plan["whole"] + (doc_hash < plan["threshold"]).cast("long")
    planned = planned.withColumns(
        {
            "size": word_count,
            "source_size": plan["source_size"],
            "target": plan["target"],
            "copies": copies,
        }
    )
    if not plans.filter("n_taken > 0").isEmpty():
        is_tied = (plan["n_taken"] > 0) & (doc_hash == plan["threshold"])
        planned = planned.filter(~is_tied).union(
            _break_ties(planned.filter(is_tied), plan_col)
        )
    return planned.drop(plan_col)


def repeat_documents(planned: DataFrame) -> DataFrame:
    """Explode each planned document into ``copies`` rows, numbered from 1 in ``copy_no``."""
    return planned.filter("copies > 0").withColumn(
        "copy_no", explode(sequence(lit(1), "copies"))
    )


def _join_source(
    df: DataFrame, per_source: DataFrame, columns: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a materialized table on source, null-safe. Spark broadcasts it if small, or else splits skewed sources."""
    join_key = f"{unique_column_name(df)}_source"
    lookup = per_source.select(col("source").alias(join_key), *columns)
    return df.join(lookup, col("source").eqNullSafe(lookup[join_key]), how).drop(
        lookup[join_key]
    )


def _break_ties(tied: DataFrame, plan_col: str) -> DataFrame:
    """Add one copy to ``n_taken`` of each source's ``n_tied`` rows, which all have the same hash.

    Row numbers are consecutive within a source, so each remainder modulo ``n_tied`` occurs exactly once.
    """
    materialized = materialize(
        tied.select(
            struct("*").alias("row"), monotonically_increasing_id().alias("serial")
        )
    )
    row = col("row")
    is_selected = col("row_no") % row[plan_col]["n_tied"] < row[plan_col]["n_taken"]
    updated_row = row.withField(
        "copies", row["copies"] + is_selected.cast("long")
    ).alias("row")
    return (
        with_row_number(materialized, [row["source"], "serial"])
        .select(updated_row)
        .select("row.*")
    )


def _with_targets(sources: DataFrame, share: float, max_repeats: int) -> DataFrame:
    """Add ``target``, raising the words per unit of weight until uncapped sources cover the capped ones' shortfall."""
    cap = max_repeats * col("source_size").cast("double")
    weight = col("weight").cast("double")
    scale = 0.0
    while True:
        is_capped = weight * scale >= cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (next_scale := (share * total_words - capped_words) / uncapped_weight)
            <= scale
        ):
            return sources.withColumn("target", least(cap, weight * scale))
        scale = next_scale


def _compute_thresholds(doc_sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """Find each source's hash ``threshold`` so that the rows below it total as close as possible to ``budget`` words.

    If the budget runs out among ``n_tied`` duplicate rows at the threshold, ``n_taken`` of them are needed to fill it.
    """
    boundaries = budgets.withColumn("bucket", lit(0))
    results = []
    for shift in range(_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        boundary_docs = _join_source(
            doc_sizes, boundaries, ["bucket", "budget"]
        ).filter(shiftright("position", shift + _BUCKET_BITS) == col("bucket"))
        histogram = boundary_docs.groupBy(
            "source", "budget", shiftright("position", shift).alias("bucket")
        ).agg(
            F.sum("size").alias("words"),
            count("*").alias("n_tied"),
            F.min("position").alias("least"),
            F.max("position").alias("greatest"),
        )
        preceding_words = F.sum("words").over(
            Window.partitionBy("source").orderBy("bucket")
        ) - col("words")
        boundaries = materialize(
            histogram.withColumn("budget", col("budget") - preceding_words).filter(
                "budget >= 0 AND budget < words"
            )
        )
        # For a bucket with a single hash value, select the row count that comes closest to the budget.
        n_selected = F.round(col("budget") * col("n_tied") / col("words")).cast("long")
        threshold = col("least") + (n_selected == col("n_tied")).cast("long")
        thresholds = boundaries.withColumns(
            {"threshold": threshold, "n_taken": n_selected % col("n_tied")}
        )
        results.append(
            thresholds.filter("least = greatest").select("source", *_BOUNDARY_COLUMNS)
        )
        boundaries = boundaries.filter("least < greatest")
        if boundaries.isEmpty():
            break
    return union_all(results)
