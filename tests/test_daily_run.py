"""End-to-end tests for pipeline runs and the CLI."""

import json
from dataclasses import replace
from pathlib import Path

import pytest

from milepost.cli import PASSWORD_ENV_VAR, main
from milepost.gold.marts import CALENDAR_MART, HOURLY_MART, MARTS, WEATHER_MART
from milepost.plans.daily_run import StepError, run
from milepost.plans.incremental_run import catch_up
from milepost.plans.settings import RunSettings
from milepost.silver.refine import Silver
from milepost.sources.targets import ParquetFolders
from milepost.sources.workspace import make_unique_name
from tests.awkward_tables import DEFAULT_CSV_HEADER
from tests.helpers import assert_same_rows, get_parquet_mtimes

LAYERS = ["bronze", "silver", "gold"]


def _write_daily_csv(source_dir: Path, day: int) -> None:
    lines = (
        f"A-{day}-{i},{2 + i % 2},2024-01-0{day} 08:00:00,2024-01-0{day} 09:00:00,40,-75,0.5,Crash,Main St,"
        f"Oslo,JF,XA,America/New_York,50,60,{10 - 9 * (i % 2)},5,Clear"
        for i in range(30)
    )
    source_dir.mkdir(exist_ok=True)
    (source_dir / f"0{day}-01-2024.csv").write_text(
        "\n".join([DEFAULT_CSV_HEADER, *lines])
    )


@pytest.fixture
def settings(spark, tmp_path) -> RunSettings:
    for day in (1, 2):
        _write_daily_csv(tmp_path / "source", day)
    return RunSettings(
        str(tmp_path / "source"), str(tmp_path / "lake"), make_unique_name("silver")
    )


def _get_outputs_by_name(reports) -> dict:
    return {output.name: output for report in reports for output in report.outputs}


def test_redelivered_file_is_loaded_only_with_replace_days(spark, tmp_path, settings):
    run(spark, settings, ["bronze"])
    (tmp_path / "source" / "01-01-2024.csv").write_text("ID\nthe only one left")
    assert _get_outputs_by_name(run(spark, settings, ["bronze"]))["bronze"].n_rows == 60
    assert (
        _get_outputs_by_name(
            run(spark, replace(settings, replace_days=True), ["bronze"])
        )["bronze"].n_rows
        == 31
    )


def _assert_matches_full_rebuild(spark, settings: RunSettings) -> None:
    rebuild_settings = replace(
        settings,
        lake=make_unique_name(settings.lake),
        silver_database=make_unique_name("silver"),
    )
    run(spark, rebuild_settings, LAYERS)
    for tables in zip(
        *(
            Silver.from_catalog(spark, run_settings.silver_database)
            for run_settings in (settings, rebuild_settings)
        )
    ):
        assert_same_rows(*tables)
    for mart in MARTS:
        assert_same_rows(
            settings.mart_target.read(spark, mart.name),
            rebuild_settings.mart_target.read(spark, mart.name),
        )


def test_catch_up_matches_full_rebuild_without_rewriting_bronze_or_silver(
    spark, tmp_path, settings
):
    location_args = ["--source", settings.source, "--lake", settings.lake]
    main(["catch-up", *location_args, "--silver-database", settings.silver_database])
    mtimes_before = (
        get_parquet_mtimes(tmp_path / "lake").items()
        - get_parquet_mtimes(tmp_path / "lake" / "gold").items()
    )
    _write_daily_csv(tmp_path / "source", 3)
    (tmp_path / "source" / "04-01-2024.csv").write_text(
        (tmp_path / "source" / "01-01-2024.csv").read_text()
    )
    catch_up(spark, settings)
    assert mtimes_before <= get_parquet_mtimes(tmp_path / "lake").items()
    _assert_matches_full_rebuild(spark, settings)


def test_full_runs_and_catch_ups_can_alternate_on_same_lake(spark, tmp_path, settings):
    run(spark, settings, LAYERS)
    _write_daily_csv(tmp_path / "source", 3)
    assert (
        _get_outputs_by_name(catch_up(spark, settings))["silver_accidents"].n_rows == 90
    )
    _assert_matches_full_rebuild(spark, settings)
    assert (
        _get_outputs_by_name(run(spark, settings, ["gold", "train"]))[
            "training_frame"
        ].n_rows
        == 90
    )
    _assert_matches_full_rebuild(spark, settings)

    (tmp_path / "source" / "01-01-2024.csv").write_text(
        (tmp_path / "source" / "02-01-2024.csv").read_text()
    )
    run(spark, replace(settings, replace_days=True), ["bronze"])
    for _ in range(2):
        catch_up(spark, settings)
    _assert_matches_full_rebuild(spark, settings)


def test_catch_up_does_not_double_count_after_failure_between_marts(
    spark, tmp_path, settings, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("milepost.gold.incremental.release", lambda *_: 1 / 0)
        catch_up(spark, settings)
    _write_daily_csv(tmp_path / "source", 3)
    catch_up(spark, settings)
    _assert_matches_full_rebuild(spark, settings)


def test_catch_up_rejects_cumulative_layout(spark, settings):
    with pytest.raises(ValueError, match="only adds days"):
        catch_up(spark, replace(settings, cumulative_bronze=True))


@pytest.mark.parametrize("cumulative", [False, True])
def test_column_missing_from_all_files_fails_run_before_silver(
    spark, tmp_path, settings, cumulative
):
    for file in (tmp_path / "source").iterdir():
        file.write_text(file.read_text().replace("End_Time", "Cleared"))
    with pytest.raises(ValueError, match="end_time"):
        run(spark, replace(settings, cumulative_bronze=cumulative))
    assert not (tmp_path / "lake" / "silver").exists()


def test_cumulative_bronze_doubles_older_rows_and_quadruples_them_after_join(
    spark, settings
):
    outputs = _get_outputs_by_name(
        run(spark, replace(settings, cumulative_bronze=True), LAYERS)
    )
    assert (
        outputs[HOURLY_MART.name].nb_accidents,
        outputs[WEATHER_MART.name].nb_accidents,
    ) == (90, 150)


def test_interrupted_run_blocks_downstream_steps_and_can_resume(
    spark, tmp_path, settings
):
    def fail_in_silver(output):
        if output.name == "silver_accidents":
            raise InterruptedError

    with pytest.raises(InterruptedError):
        run(spark, replace(settings, silver_in_turn=True), on_output=fail_in_silver)
    with pytest.raises(StepError, match="silver is not finished"):
        run(spark, settings, ["gold"])
    mtimes_before = get_parquet_mtimes(tmp_path / "lake" / "bronze")
    reports = run(spark, settings, LAYERS, resume=True)
    assert [report.skipped for report in reports] == [True, False, False]
    assert (
        _get_outputs_by_name(reports)["bronze"].n_rows
        == _get_outputs_by_name(reports)[WEATHER_MART.name].nb_accidents
        == 60
    )
    assert get_parquet_mtimes(tmp_path / "lake" / "bronze") == mtimes_before


def test_resume_reruns_stale_steps_after_bronze_update(spark, tmp_path, settings):
    run(spark, settings, LAYERS)
    assert all(report.skipped for report in run(spark, settings, LAYERS, resume=True))
    _write_daily_csv(tmp_path / "source", 3)
    run(spark, settings, ["bronze"])
    assert (
        _get_outputs_by_name(run(spark, settings, LAYERS, resume=True))[
            CALENDAR_MART.name
        ].n_rows
        == 3
    )


def test_mart_write_error_fails_step_after_other_marts_are_written(
    spark, tmp_path, settings
):
    class DiskFullTarget(ParquetFolders):
        def overwrite(self, table, df):
            if table == HOURLY_MART.name:
                raise OSError("disk full")
            super().overwrite(table, df)

    with pytest.raises(StepError, match=HOURLY_MART.name):
        run(
            spark,
            replace(settings, marts=DiskFullTarget(str(tmp_path / "marts"))),
            LAYERS,
        )
    assert len(list((tmp_path / "marts").iterdir())) == 3
    assert [report.skipped for report in run(spark, settings, LAYERS, resume=True)] == [
        True,
        True,
        False,
    ]


def test_cli_publishes_to_database_and_paginates_results(settings, capsys, monkeypatch):
    # Derby is embedded in the test JVM and opens no port. The password is a dummy value.
    monkeypatch.setenv(PASSWORD_ENV_VAR, "made-up")
    jdbc_args = [
        "--jdbc-url",
        f"jdbc:derby:memory:{make_unique_name('marts')};create=true",
        "--jdbc-option",
        "user=app",
    ]
    location_args = [
        "--source",
        settings.source,
        "--lake",
        settings.lake,
        "--silver-database",
        settings.silver_database,
    ]
    main(["run", *location_args, *jdbc_args, "--steps", *LAYERS])
    assert "silver_weather: 60 rows" in capsys.readouterr().out
    main(["page", "/temporal-analysis", *jdbc_args, "--offset", "1"])
    (row,) = json.loads(capsys.readouterr().out)
    assert (row["row_no"], row["event_date"], row["avg_duration_min"]) == (
        2,
        "2024-01-02",
        60.0,
    )
    main(["page", "/temporal-analysis", *jdbc_args, "--after", '["2024-01-01"]'])
    assert json.loads(capsys.readouterr().out) == [{**row, "row_no": 1}]
    with pytest.raises(SystemExit, match="limit"):
        main(["page", "/temporal-analysis", *jdbc_args, "--limit", "101"])


def test_cli_exits_with_message_when_mart_is_missing(spark, tmp_path):
    with pytest.raises(SystemExit, match="does not exist"):
        main(["page", "/temporal-analysis", "--lake", str(tmp_path)])


def test_cli_lists_and_runs_queries(spark, tmp_path, awkward_data, capsys):
    main(["list"])
    assert "bronze_column_profile: " in capsys.readouterr().out
    main(
        [
            "query",
            "bronze_column_profile",
            "--data",
            awkward_data,
            "--output",
            str(tmp_path / "profile"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "profile")).count() == 18
