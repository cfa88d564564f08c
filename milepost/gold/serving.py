"""Serve mart pages individually or in bulk. Logged requests have ``route``, ``offset_text`` and ``limit_text``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from milepost.gold.marts import MARTS, Mart, MartBuilder
from milepost.gold.paging import (
    DEFAULT_LIMIT,
    DEFAULT_OFFSET,
    MAX_LIMIT,
    page_after_key,
    page_at_offset,
    with_row_numbers,
)
from milepost.operators.concurrency import in_parallel
from milepost.operators.joins import join_lookup, union_all
from milepost.silver.refine import Silver
from milepost.sources.targets import Target

# Up to 18 digits always fit in a 64-bit integer, even after adding a limit.
_INT_PARAMETER_PATTERN = r"\A[0-9]{1,18}\z"

_RESPONSE_COLUMNS = (
    "city",
    "event_date",
    "weather_condition",
    "state",
    "hour",
    "nb_accidents",
    "avg_severity",
)


def read_page(
    spark: SparkSession,
    target: Target,
    route: str,
    limit: int = DEFAULT_LIMIT,
    offset: int = DEFAULT_OFFSET,
    last_key: Sequence | None = None,
) -> DataFrame:
    """Read a page of the published mart for ``route``, by keyset if ``last_key`` is given, otherwise by offset."""
    mart = next((mart for mart in MARTS if mart.route == route), None)
    if mart is None:
        raise ValueError(f"unknown route {route!r}")
    mart_df = target.read_for_paging(spark, mart.name)
    if last_key is None:
        return page_at_offset(mart_df, mart.keys, offset, limit)
    return page_after_key(mart_df, mart.keys, last_key, limit)


def read_sample_pages(
    spark: SparkSession, target: Target, mart: Mart, n_rows: int
) -> DataFrame:
    """Read a mart's first, middle and last pages and the page after the middle, numbering each page's rows from 1."""

    def read_at_offset(offset: int, limit: int = DEFAULT_LIMIT) -> DataFrame:
        return read_page(spark, target, mart.route, limit, offset).withColumn(
            "row_no", col("row_no") - offset
        )

    pages = {
        "first": read_at_offset(0),
        "middle": read_at_offset(n_rows // 2),
        "last": read_at_offset(max(n_rows - MAX_LIMIT // 2, 0), MAX_LIMIT),
    }
    if last_key := pages["middle"].orderBy(desc("row_no")).select(*mart.keys).first():
        pages["next"] = read_page(
            spark, target, mart.route, MAX_LIMIT, last_key=last_key
        )
    route = lit(mart.route).alias("route")
    return union_all(
        df.select(route, lit(name).alias("page"), "*") for name, df in pages.items()
    )


def _parse_int_parameter(name: str, default: int) -> Column:
    text = col(name)
    return when(text.isNull(), default).when(
        text.rlike(_INT_PARAMETER_PATTERN), text.try_cast("long")
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Return each request's ``status``, with ``page_offset`` and ``page_limit`` set when the status is ``ok``."""
    offset = _parse_int_parameter("offset_text", DEFAULT_OFFSET)
    limit = _parse_int_parameter("limit_text", DEFAULT_LIMIT)
    status = (
        when(
            isnull("route") | ~col("route").isin([mart.route for mart in MARTS]),
            "unknown_route",
        )
        .when(offset.isNull(), "bad_offset")
        .when(limit.isNull() | (limit > MAX_LIMIT), "bad_limit")
        .otherwise("ok")
    )
    is_ok = col("status") == "ok"
    return requests.withColumn("status", status).select(
        "request_id",
        "route",
        "status",
        when(is_ok, offset).alias("page_offset"),
        when(is_ok, limit).cast("int").alias("page_limit"),
    )


def store_numbered_marts(silver: Silver, target: Target) -> None:
    """Write each mart with a precomputed ``row_no``, so that pages can be served without sorting."""
    builder = MartBuilder(silver)
    mart_dfs = {mart: builder.build(mart) for mart in MARTS}
    in_parallel(
        silver.accidents.sparkSession,
        lambda mart: target.overwrite(
            mart.name, with_row_numbers(mart_dfs[mart], mart.keys)
        ),
        MARTS,
    )


def serve_requests(
    spark: SparkSession, requests: DataFrame, target: Target
) -> DataFrame:
    """Return the page rows for each valid request, from marts written by :func:`store_numbered_marts`.

    The marts are split into blocks of the maximum page size, so a request spans at most two blocks. This
    turns a range join into an equi-join, where adaptive query execution splits the skewed first block.
    Blocks are exploded into page rows only after the last shuffle.
    """
    marts = [
        target.read(spark, mart.name).withColumn("route", lit(mart.route))
        for mart in MARTS
    ]
    blocks = (
        union_all(marts, allow_missing_columns=True)
        .groupBy("route", _block_index("row_no").alias("block"))
        .agg(
            sort_array(collect_list(struct("row_no", *_RESPONSE_COLUMNS))).alias("rows")
        )
    )
    requested_blocks = (
        validate_requests(requests)
        .filter("page_limit > 0")
        .selectExpr(
            "request_id",
            "route",
            "page_offset + 1 AS first_no",
            "page_offset + page_limit AS last_no",
        )
        .withColumn(
            "block",
            explode(sequence(_block_index("first_no"), _block_index("last_no"))),
        )
    )
    block_offset = col("block") * MAX_LIMIT
    start = greatest(col("first_no") - block_offset, lit(1))
    page_slice = F.slice(
        "rows",
        start.cast("int"),
        (col("last_no") - block_offset - start + 1).cast("int"),
    )
    pages = join_lookup(requested_blocks, blocks, ["route", "block"]).select(
        "request_id", "route", inline(page_slice)
    )
    return pages.select("request_id", "row_no", "route", *_RESPONSE_COLUMNS)


def _block_index(row_no_column: str) -> Column:
    return expr(f"({row_no_column} - 1) DIV {MAX_LIMIT}")
