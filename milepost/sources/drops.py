"""Inspect and read daily CSV drops from the source directory, handling schema drift between files."""

from collections import defaultdict
from collections.abc import Collection, Iterable
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from milepost.functions.csv_text import (
    clean_column_names,
    parse_delivery_date_unchecked,
    parse_delivery_date,
    file_name_status,
)
from milepost.operators.joins import union_all
from milepost.sources.files import Folder
from milepost.sources.tables import create_local_df

LOADABLE = "loadable"
ALREADY_LOADED = "already_loaded"
REFUSED = "refused"
BAD_NAME = "bad_name"


@dataclass(frozen=True)
class DropFile:
    """Metadata for a source file. ``columns`` holds its normalized column names in header order.

    ``status`` is ``loadable``, ``already_loaded``, ``refused`` (duplicate column names after
    normalization), ``bad_name`` or ``ignored``.
    """

    file_name: str
    path: str
    status: str
    situation_date: date | None
    columns: tuple[str, ...] = ()


def inspect_drops(
    spark: SparkSession,
    source_dir: str,
    file_names: Iterable[str] | None = None,
    loaded_days: Collection[date] = (),
) -> list[DropFile]:
    """Classify all source files, or only ``file_names``, sorted by ascending date with undated files last.

    Only headers are read, and only for days not in ``loaded_days``. The size of the result depends
    on the number of delivery days, not on data volume.
    """
    folder = Folder(spark, source_dir)
    if not folder.exists():
        raise FileNotFoundError(f"source folder {source_dir} does not exist")
    names = folder.file_names() if file_names is None else file_names
    file_name_col = col("file_name")
    classified_df = create_local_df(spark, zip(names), "file_name string").select(
        file_name_col,
        file_name_status(file_name_col),
        parse_delivery_date(file_name_col),
    )
    drops = [
        DropFile(
            file_name,
            f"{folder.path}/{file_name}",
            ALREADY_LOADED if day in loaded_days else status,
            day,
        )
        for file_name, status, day in classified_df.collect()
    ]
    headers = _read_headers(
        spark, folder, [drop.file_name for drop in drops if drop.status == "dated"]
    )
    drops = [
        (
            _with_header(drop, headers[drop.file_name])
            if drop.file_name in headers
            else drop
        )
        for drop in drops
    ]
    return sorted(
        drops, key=lambda drop: (drop.situation_date or date.max, drop.file_name)
    )


def _read_headers(
    spark: SparkSession, folder: Folder, file_names: list[str]
) -> dict[str, list[str]]:
    header_lines = [(name, folder.first_line(name)) for name in file_names]
    headers_df = create_local_df(
        spark, header_lines, "file_name string, header_line string"
    )
    cleaned_headers = headers_df.select(
        "file_name", clean_column_names(col("header_line"))
    ).collect()
    # Lowercase in Python because Spark's ``lower`` takes seconds to load its case-mapping tables.
    return {
        file_name: [name.lower() for name in columns]
        for file_name, columns in cleaned_headers
    }


def _with_header(drop: DropFile, columns: list[str]) -> DropFile:
    status = LOADABLE if len(set(columns)) == len(columns) else REFUSED
    return replace(drop, status=status, columns=tuple(columns))


def read_drops(
    spark: SparkSession, drops: Iterable[DropFile], strict: bool = False
) -> DataFrame:
    """Read one or more loadable files as strings, adding each file's delivery date as ``situation_date``.

    Spark maps CSV fields by position, which would silently swap the columns of a reordered file.
    To avoid this, each distinct header gets its own scan and the results are unioned by name.
    Missing columns are filled with null, or raise an error if ``strict`` is set.
    """
    paths_by_header = defaultdict(list)
    paths_by_first_column = defaultdict(list)
    for drop in drops:
        paths_by_header[drop.columns].append(drop.path)
        for name in drop.columns[:1]:
            paths_by_first_column[name].append(drop.path)
    csv_dfs = [
        _scan(spark, columns, paths) for columns, paths in paths_by_header.items()
    ]
    recovered_dfs = [
        _read_control_char_lines(spark, name, paths)
        for name, paths in paths_by_first_column.items()
    ]
    return union_all(
        [union_all(csv_dfs, allow_missing_columns=not strict), *recovered_dfs],
        allow_missing_columns=True,
    )


def _scan(spark: SparkSession, columns: tuple[str, ...], paths: list[str]) -> DataFrame:
    # Parquet requires at least one data column, and an empty file has none.
    field_names = columns if set(columns) - {"situation_date"} else (*columns, "id")
    schema = StructType([StructField(name, StringType()) for name in field_names])
    return _with_situation_date(
        spark.read.csv(paths, schema=schema, header=True, escape='"')
    )


def _read_control_char_lines(
    spark: SparkSession, first_column: str, paths: list[str]
) -> DataFrame:
    """Read lines containing only tabs or control characters, which Spark's CSV reader skips as blank."""
    line = col("value")
    lines_df = spark.read.text(paths).filter(
        (line < "!") & line.rlike(r"\A *+[\x00-\x20]+\z")
    )
    return _with_situation_date(lines_df.select(line.alias(first_column)))


def _with_situation_date(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "situation_date",
        parse_delivery_date_unchecked(df.metadataColumn("_metadata")["file_name"]),
    )
