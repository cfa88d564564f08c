"""Deterministic mart pagination. Rows are ordered by the mart's key, ascending with nulls last."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, lit, row_number

from milepost.operators.ordering import with_row_number

DEFAULT_OFFSET = 0
DEFAULT_LIMIT = 10
MAX_LIMIT = 100

# Largest offset + limit served by a top-k query, in which every task retains up to that many rows.
MAX_TOP_K_DEPTH = 2_000

# Number of subranges per iteration when searching a numbered mart for a key.
_SEARCH_PARTS = 8


def page_order(keys: Sequence[str]) -> list[Column]:
    """Return the sort expressions used for pagination."""
    return [asc_nulls_last(key) for key in keys]


def with_row_numbers(mart: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a 1-based ``row_no`` column in pagination order."""
    return with_row_number(mart, page_order(keys))


def page_at_offset(
    mart: DataFrame,
    keys: Sequence[str],
    offset: int = DEFAULT_OFFSET,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Return rows ``offset + 1`` through ``offset + limit``, with each row's position as ``row_no``.

    If the mart was stored with row numbers (see :func:`with_row_numbers`), the page filter is pushed down.
    """
    _validate_limit(limit)
    if offset < 0:
        raise ValueError(f"offset must not be negative, got {offset}")
    if "row_no" in mart.columns:
        numbered_mart = mart
    elif offset + limit <= MAX_TOP_K_DEPTH:
        numbered_mart = _top_k_rows(mart, keys, offset + limit)
    else:
        numbered_mart = with_row_numbers(mart, keys)
    return numbered_mart.filter(col("row_no").between(offset + 1, offset + limit))


def page_after_key(
    mart: DataFrame, keys: Sequence[str], last_key: Sequence, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Return the page after ``last_key``, numbered from 1. The key may contain nulls and need not exist.

    Keyset pagination costs the same at any depth, and on a stored mart the predicate is pushed down to the
    scan. A numbered mart is queried only by ``row_no``, a few rows at a time, so the source's string
    collation does not matter.
    """
    _validate_limit(limit)
    is_after_key = lit(False)
    for key, value in reversed(list(zip(keys, last_key, strict=True))):
        column = col(key)
        if value is None:
            is_after_key = column.isNull() & is_after_key
        else:
            is_after_key = (
                column.isNull() | (column > value) | ((column == value) & is_after_key)
            )
    if "row_no" not in mart.columns:
        return _top_k_rows(mart.filter(is_after_key), keys, limit)
    offset = _count_rows_through_key(mart, is_after_key)
    return page_at_offset(mart, keys, offset, limit).withColumn(
        "row_no", col("row_no") - offset
    )


def _count_rows_through_key(numbered_mart: DataFrame, is_after_key: Column) -> int:
    """Find the last ``row_no`` at or before the key by k-ary search. Probes past the end count as after the key."""
    low, high = 0, 2**62
    probes = [_SEARCH_PARTS**power for power in range(20)]
    while probes:
        probe_results = (
            numbered_mart.filter(col("row_no").isin(probes))
            .select("row_no", is_after_key)
            .collect()
        )
        low = max(
            [low, *(row_no for row_no, is_after in probe_results if not is_after)]
        )
        high = min([high, *(row_no for row_no in probes if row_no > low)])
        probes = list(range(low, high, math.ceil((high - low) / _SEARCH_PARTS)))[1:]
    return low


def _validate_limit(limit: int) -> None:
    if not 0 <= limit <= MAX_LIMIT:
        raise ValueError(f"limit must be from 0 to {MAX_LIMIT}, got {limit}")


def _top_k_rows(mart: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """Return the first ``k`` rows with ``row_no``. The limit is applied first, so the window covers only those rows."""
    order = page_order(keys)
    row_no = row_number().over(Window.orderBy(*order)).cast("long")
    return mart.orderBy(*order).limit(k).select(row_no.alias("row_no"), "*")
