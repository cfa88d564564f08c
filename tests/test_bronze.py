"""Tests for CSV ingestion into the bronze layer. All files, including the malformed ones, are synthetic."""

from datetime import date

import pytest
from pyspark.errors import AnalysisException

from milepost.bronze import ingest as ingest_module
from milepost.bronze.cumulative import (
    count_rows_by_folder,
    ingest_cumulative,
    read_cumulative,
)
from milepost.bronze.drop_checks import find_malformed_lines
from milepost.bronze.ingest import (
    ingest,
    read_delivered_columns,
    read_bronze,
    store_days,
    write_snapshot,
)
from milepost.bronze.load_reports import (
    column_coverage,
    summarize_loaded_days,
    replace_days_and_report,
)
from milepost.bronze.takeover import migrate_bronze
from milepost.sources.drops import inspect_drops, read_drops
from tests.helpers import assert_same_rows, get_parquet_mtimes, create_table_df

DAY_1 = date(2020, 1, 30)
DAY_2 = date(2020, 1, 31)
DAY_3 = date(2020, 2, 1)


@pytest.fixture
def source(tmp_path) -> str:
    (tmp_path / "daily drops").mkdir()
    return str(tmp_path / "daily drops")


@pytest.fixture
def bronze(tmp_path) -> str:
    return str(tmp_path / "bronze")


@pytest.fixture
def drop(tmp_path, source):
    def write_csv(day_or_name: date | str, *lines: str, newline: str = "\n") -> None:
        file_name = (
            day_or_name
            if isinstance(day_or_name, str)
            else f"{day_or_name:%d-%m-%Y}.csv"
        )
        (tmp_path / source / file_name).write_bytes(newline.join(lines).encode())

    return write_csv


def test_resolves_columns_by_name_not_position(spark, source, bronze, drop):
    drop(DAY_1, "ID,City,Humidity(%)", "a,Oslo,10")
    drop(
        DAY_2, '﻿"humidity(%)",[CITY],ID,Lanes [closed]', "20,Rome,b,2", newline="\r\n"
    )
    drop(DAY_3, "ID", "c")
    ingest(spark, source, bronze)
    merged_df = read_bronze(spark, bronze, merge_schema=True)
    assert_same_rows(
        merged_df.select(
            "id", "city", "humidity_pct_", "lanes_closed", "situation_date"
        ),
        [
            ("a", "Oslo", "10", None, DAY_1),
            ("b", "Rome", "20", "2", DAY_2),
            ("c", None, None, None, DAY_3),
        ],
    )


def test_ingests_every_non_blank_line_with_raw_values(spark, source, bronze, drop):
    rows_by_line = {
        'a,"say ""hi"", x"': [("a", 'say "hi", x')],
        "": [],
        "  ": [],
        " \t": [(" \t", None)],
        " b ,N\\S\\": [(" b ", "N\\S\\")],
        '"",': [(None, None)],
        "c": [("c", None)],
        "d,Rome,surplus": [("d", "Rome")],
        "ID,City": [("ID", "City")],
        "#e,Oslo": [("#e", "Oslo")],
    }
    drop(DAY_1, "ID,City", *rows_by_line)
    ingest(spark, source, bronze)
    expected = [row for rows in rows_by_line.values() for row in rows]
    assert_same_rows(read_bronze(spark, bronze).select("id", "city"), expected)


def test_skips_blank_lines_before_header(spark, source, bronze, drop):
    drop(DAY_1, "", "  ", "City,ID", "Oslo,a")
    ingest(spark, source, bronze)
    assert_same_rows(read_bronze(spark, bronze).select("id", "city"), [("a", "Oslo")])


def test_reads_large_file_in_splits_and_skips_only_header(
    spark, source, drop, set_conf
):
    set_conf("spark.sql.files.maxPartitionBytes", "10000")
    drop(DAY_1, "ID,City", *(f"{i},Oslo" for i in range(5000)))
    df = read_drops(spark, inspect_drops(spark, source))
    assert df.selectExpr("spark_partition_id()").distinct().count() > 1
    assert_same_rows(df.select("id"), [(str(i),) for i in range(5000)])


def test_reports_and_skips_invalid_files(spark, source, bronze, drop, caplog):
    for day_or_name in (DAY_3, "31-11-2020.csv", "notes.csv"):
        drop(day_or_name, "ID", "a")
    drop(DAY_2, "a b,A_B", "1,2")
    statuses = [(file.file_name, file.status) for file in ingest(spark, source, bronze)]
    assert statuses == [
        ("31-01-2020.csv", "refused"),
        ("01-02-2020.csv", "loadable"),
        ("31-11-2020.csv", "bad_name"),
        ("notes.csv", "ignored"),
    ]
    assert read_bronze(spark, bronze).count() == 1
    assert "31-01-2020.csv" in caplog.text and "31-11-2020.csv" in caplog.text


def test_raises_on_missing_source_directory(spark, source, bronze):
    with pytest.raises(FileNotFoundError):
        ingest(spark, f"{source}/mistyped", bronze)


def test_strict_read_rejects_schema_mismatch(spark, source, drop):
    drop(DAY_1, "ID,City", "a,Oslo")
    drop(DAY_2, "ID", "b")
    with pytest.raises(AnalysisException):
        read_drops(spark, inspect_drops(spark, source), strict=True)


def test_rerun_ingests_only_late_arriving_files(spark, tmp_path, source, bronze, drop):
    drop(DAY_2, "ID", "b", "b")
    drop(DAY_3, "ID")
    ingest(spark, source, bronze)
    mtimes_before = get_parquet_mtimes(tmp_path)
    drop(DAY_1, "ID", "a")
    assert [file.status for file in ingest(spark, source, bronze)] == [
        "loadable",
        "already_loaded",
        "already_loaded",
    ]
    assert mtimes_before.items() <= get_parquet_mtimes(tmp_path).items()
    summary_df = summarize_loaded_days(spark, bronze).drop("file_name")
    assert_same_rows(summary_df, [(DAY_1, 2, 1, 1), (DAY_2, 1, 2, 1), (DAY_3, 1, 0, 0)])


def test_preserves_existing_partition_without_load_record(
    spark, tmp_path, source, bronze, drop
):
    existing_df = create_table_df(
        spark, "bronze_accidents", [{"id": "old", "situation_date": DAY_1}] * 5
    )
    store_days(existing_df.select("id", "city", "situation_date"), bronze)
    mtimes_before = get_parquet_mtimes(tmp_path)
    for day in (DAY_1, DAY_2):
        drop(day, "ID,State", "new,JF")
    assert [file.status for file in ingest(spark, source, bronze)] == [
        "already_loaded",
        "loadable",
    ]
    assert mtimes_before.items() <= get_parquet_mtimes(tmp_path).items()
    assert_same_rows(
        read_delivered_columns(spark, bronze),
        [("old", None, None, DAY_1)] * 5 + [("new", None, "JF", DAY_2)],
    )


def test_migration_keeps_each_legacy_day_once_and_loads_only_missing_days(
    spark, tmp_path, source, bronze, drop
):
    drop(DAY_1, "ID,Lanes", "a,1", "a,1", ",2")
    drop(DAY_2, "ID", "b")
    ingest_cumulative(spark, source, str(tmp_path / "old"))
    drop(DAY_1, "ID", "sent again")
    drop(DAY_3, "ID", "c", "d")
    expected = [
        (DAY_1, "adopted", 3, 3, 1),
        (DAY_2, "adopted", 0, 1, 1),
        (DAY_3, "loaded", 0, 2, 2),
    ]
    assert_same_rows(
        migrate_bronze(spark, str(tmp_path / "old"), source, bronze).drop("file_name"),
        expected,
    )
    mtimes_before = get_parquet_mtimes(tmp_path)
    assert_same_rows(
        migrate_bronze(spark, str(tmp_path / "old"), source, bronze).drop("file_name"),
        expected,
    )
    assert get_parquet_mtimes(tmp_path) == mtimes_before
    assert (
        read_bronze(spark, bronze, merge_schema=True).filter("lanes = '1'").count() == 2
    )


def test_partially_written_partition_is_hidden_and_reloaded_on_retry(
    spark, source, bronze, drop, monkeypatch
):
    drop(DAY_1, "ID", "a")
    drop(DAY_2, "ID", "b", "c")
    store_days = ingest_module.store_days

    def fail_before_row_c(df, path):
        store_days(df.filter("id != 'c'"), path)
        if df.filter("id = 'c'").count():
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ingest_module, "DAYS_PER_WRITE", 1)
        patch.setattr(ingest_module, "store_days", fail_before_row_c)
        ingest(spark, source, bronze)
    assert_same_rows(read_bronze(spark, bronze).select("id"), ["a"])
    assert [file.status for file in ingest(spark, source, bronze)] == [
        "already_loaded",
        "loadable",
    ]
    assert_same_rows(read_bronze(spark, bronze).select("id"), ["a", "b", "c"])


def test_redelivered_file_overwrites_only_its_partition(
    spark, tmp_path, source, bronze, drop
):
    for day in (DAY_1, DAY_2, DAY_3):
        drop(day, "ID", "a", "b")
    ingest(spark, source, bronze)
    unchanged_partition = tmp_path / "bronze" / f"situation_date={DAY_1}"
    mtimes_before = get_parquet_mtimes(unchanged_partition)
    drop(DAY_1, "ID,id", "refused,file")
    drop(DAY_2, "ID", "b", "c", "c")
    drop(DAY_3, "ID")
    assert_same_rows(
        replace_days_and_report(spark, source, bronze),
        [
            (DAY_1, "kept", 2, 2, 0),
            (DAY_2, "replaced", 2, 3, 1),
            (DAY_3, "replaced", 2, 0, 2),
        ],
    )
    assert get_parquet_mtimes(unchanged_partition) == mtimes_before


def test_merges_partition_schemas_on_read(spark, source, bronze, drop):
    drop(DAY_1, "ID,City", "a,", "b,Oslo")
    drop(DAY_2, "ID,Lanes", "c,")
    drops = ingest(spark, source, bronze, own_columns=True)
    assert spark.read.parquet(f"{bronze}/situation_date={DAY_2}").columns == [
        "id",
        "lanes",
    ]
    assert_same_rows(
        column_coverage(read_bronze(spark, bronze, merge_schema=True), drops),
        [
            ("id", 2, DAY_1, DAY_2, 3, 0),
            ("city", 1, DAY_1, DAY_1, 1, 2),
            ("lanes", 1, DAY_2, DAY_2, 0, 3),
        ],
    )


def test_snapshot_overwrites_previous_snapshot(spark, tmp_path):
    df = create_table_df(
        spark,
        "bronze_accidents",
        [{"situation_date": day} for day in (DAY_1, DAY_2, DAY_2, DAY_3)],
    )
    assert [
        write_snapshot(df, day, str(tmp_path / "snapshot")).count()
        for day in (DAY_2, DAY_1)
    ] == [3, 1]


def test_cumulative_layout_duplicates_older_days(spark, tmp_path, source, bronze, drop):
    for day in (DAY_1, DAY_2, DAY_3):
        drop(day, "ID", f"a{day.day}", f"b{day.day}")
    ingest_cumulative(spark, source, bronze)
    mtimes_before = get_parquet_mtimes(tmp_path / "bronze/2020/01")
    ingest_cumulative(spark, source, bronze)
    assert (
        mtimes_before
        and get_parquet_mtimes(tmp_path / "bronze/2020/01") == mtimes_before
    )
    folders = [
        (DAY_1, DAY_1),
        (DAY_2, DAY_2),
        (DAY_3, DAY_1),
        (DAY_3, DAY_2),
        (DAY_3, DAY_3),
    ]
    assert_same_rows(
        count_rows_by_folder(spark, bronze), [(*dates, 2, 2) for dates in folders]
    )
    ids_df = read_cumulative(spark, bronze).select("id")
    assert ids_df.join(ids_df, "id").count() == 18


def test_reports_first_failed_check_for_each_malformed_line(spark):
    files_df = create_table_df(
        spark, "drop_files", [{"file_name": "30-01-2020.csv", "header_line": "a,b"}]
    )
    texts = ["a,b", '1,"2,3', "1", "1,2,3", '1,"2,3"', " "]
    lines = [
        {"line_id": line_id, "file_name": "30-01-2020.csv", "line_text": text}
        for line_id, text in enumerate(texts)
    ]
    assert_same_rows(
        find_malformed_lines(
            files_df, create_table_df(spark, "drop_lines", lines)
        ).select("line_id", "problem", "n_fields"),
        [
            (0, "repeated_header", 2),
            (1, "open_quote", 2),
            (2, "too_few_fields", 1),
            (3, "too_many_fields", 3),
        ],
    )
