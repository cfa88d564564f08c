"""Pre-load validation of the CSV drops: file names, headers and lines.

``files`` has one row per file in the source folder (``file_name``, ``header_line``), and ``lines``
has one row per line after the header (``line_id``, ``file_name``, ``line_text``).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    broadcast,
    col,
    count,
    get,
    isnotnull,
    lit,
    min_by,
    posexplode,
    row_number,
    size,
    sort_array,
    translate,
    trim,
    when,
)

from milepost.functions.csv_text import (
    clean_name,
    parse_delivery_date,
    field_count,
    file_name_status,
    has_open_quote,
    header_fields,
    normalize_column_names,
)


def _filter_dated_files(files: DataFrame) -> DataFrame:
    """Keep files whose name parses to a ``situation_date``. Returns at most one row per calendar day."""
    return files.withColumn(
        "situation_date", parse_delivery_date(col("file_name"))
    ).filter(isnotnull("situation_date"))


def build_load_plan(
    files: DataFrame, lines: DataFrame, bronze_rows: DataFrame
) -> DataFrame:
    """Return each file's status and line count, plus load order and an already-loaded flag for dated files."""
    stored_days = (
        bronze_rows.select("situation_date")
        .distinct()
        .withColumn("is_stored", lit(True))
    )
    date_window = Window.orderBy(
        "situation_date"
    )  # Unpartitioned, but only one row per calendar day
    load_queue = (
        _filter_dated_files(files)
        .join(stored_days, "situation_date", "left")
        .select(
            "file_name",
            "situation_date",
            row_number().over(date_window).alias("load_order"),
            translate(col("situation_date").cast("string"), "-", "/").alias("folder"),
            isnotnull("is_stored").alias("already_loaded"),
        )
    )
    line_counts = lines.groupBy("file_name").agg(count("*").alias("n_lines"))
    return (
        files.select("file_name", file_name_status(col("file_name")).alias("status"))
        .join(load_queue, "file_name", "left")
        .join(line_counts, "file_name", "left")
        .fillna({"n_lines": 0})
    )


def parse_header_names(files: DataFrame) -> DataFrame:
    """Return each header field with its cleaned name, flagging name collisions within a file."""
    header = col("header_line")
    fields = files.withColumn("names", normalize_column_names(header)).select(
        "file_name",
        "names",
        posexplode(header_fields(header)).alias("index", "raw_name"),
    )
    matching_names = F.filter("names", lambda name: name == get("names", "index"))
    return fields.select(
        "file_name",
        (col("index") + 1).alias("column_no"),
        "raw_name",
        clean_name(col("raw_name")).alias("clean_name"),
        (size(matching_names) > 1).alias("collides"),
    )


def detect_header_drift(files: DataFrame) -> DataFrame:
    """Detect schema drift by comparing each dated file's columns with those of the earliest file."""
    headers = _filter_dated_files(files).withColumn(
        "names", normalize_column_names(col("header_line"))
    )
    with_baseline = headers.withColumn(
        "base", headers.agg(min_by("names", "situation_date")).scalar()
    )
    missing = array_except("base", "names")
    added = array_except("names", "base")
    has_unique_names = size(array_distinct("names")) == size("names")
    return with_baseline.select(
        "file_name",
        _join_sorted_names(missing).alias("missing"),
        _join_sorted_names(added).alias("added"),
        # array_intersect keeps the order of its first argument.
        (array_intersect("base", "names") != array_intersect("names", "base")).alias(
            "reordered"
        ),
        ((size(missing) + size(added) == 0) & has_unique_names).alias("unionable"),
    )


def _join_sorted_names(names: Column) -> Column:
    return array_join(sort_array(names), ",")


def find_malformed_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Find and classify lines in dated files that a permissive read would pad, truncate or mistake for data."""
    line = col("line_text")
    headers = _filter_dated_files(files).select(
        "file_name", "header_line", field_count(col("header_line")).alias("n_expected")
    )
    problem = (
        when(line == col("header_line"), "repeated_header")
        .when(has_open_quote(line), "open_quote")
        .when(col("n_fields") < col("n_expected"), "too_few_fields")
        .when(col("n_fields") > col("n_expected"), "too_many_fields")
    )
    return (
        lines.filter(trim(line) != "")
        .withColumn("n_fields", field_count(line))
        # Broadcast the headers (one per calendar day) to avoid shuffling the lines, however large a file is.
        .join(broadcast(headers), "file_name")
        .select(
            "line_id",
            "file_name",
            problem.alias("problem"),
            "n_fields",
            "n_expected",
            "line_text",
        )
        .filter(isnotnull("problem"))
    )
