"""Tests for streaming jobs: late data, interruptions, and batch replay after a crash."""

import os
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from milepost.gold.marts import CITY_MART, HOURLY_MART, temporal_analysis
from milepost.ml.scoring import score_reports
from milepost.ml.training import train_on_all
from milepost.schemas import REPORT_COLUMNS, TABLES
from milepost.silver.refine import ACCIDENTS, WEATHER, Silver, SilverTable
from milepost.silver.versions import current_versions
from milepost.sources.tables import read_table
from milepost.streaming import alerts, layers, marts
from milepost.streaming.jobs import StreamJob, parquet_stream
from tests.helpers import assert_same_rows, get_parquet_mtimes, create_table_df


class StreamSourceDir:
    """A Parquet streaming source directory that tests append data to."""

    def __init__(self, spark, folder: Path, table_name: str):
        (folder / table_name).mkdir()
        self.path = str(folder / table_name)
        self.stream = parquet_stream(spark, self.path, TABLES[table_name])

    def add(self, df) -> None:
        df.write.mode("append").parquet(self.path)


def run_and_replay_batch(job: StreamJob) -> None:
    """Run a batch, then replay it to simulate a crash between the sink write and Spark's checkpoint commit."""
    job.catch_up()
    commits_dir = Path(job.output, "_checkpoint", "commits")
    latest_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (f"{latest_batch_id}", f".{latest_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)
    job.catch_up()


@pytest.mark.parametrize(
    ("table", "make_job", "in_one_go"),
    [
        (
            "silver_accidents",
            marts.keep_hourly_mart,
            lambda df: HOURLY_MART.build(Silver(df, None)),
        ),
        ("silver_accidents", marts.keep_calendar_mart, temporal_analysis),
        ("bronze_accidents", layers.keep_current_versions, current_versions),
        (
            "bronze_accidents",
            layers.drop_redeliveries,
            lambda df: df.select(*REPORT_COLUMNS).distinct(),
        ),
    ],
    ids=["hourly_mart", "calendar_mart", "current_versions", "redeliveries"],
)
def test_batch_replay_is_idempotent(
    spark, tmp_path, awkward_data, table, make_job, in_one_go
):
    input_df = read_table(spark, awkward_data, table)
    source = StreamSourceDir(spark, tmp_path, table)
    provider = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    for batch_df in input_df.randomSplit([1.0, 1.0], seed=1):
        source.add(batch_df)
        job = make_job(source.stream, str(tmp_path / "output"))
        run_and_replay_batch(job)
    assert_same_rows(job.read(), in_one_go(input_df))
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == provider


def test_small_mart_limits_state_partitions_on_large_cluster(spark, tmp_path, set_conf):
    set_conf("spark.sql.shuffle.partitions", "2000")
    source = StreamSourceDir(spark, tmp_path, "silver_accidents")
    source.add(_create_accidents_df(spark, "01:00:00"))
    marts.keep_hourly_mart(source.stream, str(tmp_path / "mart")).catch_up()
    assert len(list((tmp_path / "mart").glob("_checkpoint/state/0/[0-9]*"))) == 8
    assert spark.conf.get("spark.sql.shuffle.partitions") == "2000"


def test_stream_inherits_caller_conf_without_modifying_it(
    spark, tmp_path, set_conf, monkeypatch
):
    set_conf("spark.sql.session.timeZone", "Asia/Tokyo")
    source = StreamSourceDir(spark, tmp_path, "silver_accidents")
    source.add(_create_accidents_df(spark, "01:00:00"))
    with monkeypatch.context() as patch:
        patch.setattr(
            spark.conf, "set", lambda key, _value: pytest.fail(f"{key} was changed")
        )
        job = marts.keep_hourly_mart(source.stream, str(tmp_path / "mart"))
        job.catch_up()
    assert job.spark.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
    assert job.read().sparkSession is spark


def test_stream_join_is_independent_of_arrival_order(spark, tmp_path, awkward_data):
    silver = Silver.from_folder(spark, awkward_data)
    accidents, weather = (
        StreamSourceDir(spark, tmp_path, table.name) for table in (ACCIDENTS, WEATHER)
    )
    (accidents_1, accidents_2), (weather_1, weather_2) = (
        df.randomSplit([1.0, 1.0], seed=1) for df in silver
    )
    job = marts.maintain_city_mart(
        Silver(accidents.stream, weather.stream), str(tmp_path / "mart")
    )
    for batches in (
        {weather: weather_1},
        {accidents: accidents_1},
        {accidents: accidents_2, weather: weather_2},
    ):
        for source, batch_df in batches.items():
            source.add(batch_df)
        run_and_replay_batch(job)
    assert_same_rows(job.read(), CITY_MART.build(silver))


def test_stream_recovers_from_failure_between_silver_writes(
    spark, tmp_path, awkward_data, monkeypatch
):
    bronze_df = read_table(spark, awkward_data, "bronze_accidents")
    source = StreamSourceDir(spark, tmp_path, "bronze_accidents")
    source.add(bronze_df)
    job = layers.stream_to_silver(source.stream, str(tmp_path / "silver"))
    refine = SilverTable.refine
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            SilverTable,
            "refine",
            lambda table, df: refine(table, df) if table is ACCIDENTS else 1 / 0,
        )
        job.catch_up()
    assert not job.read().accidents.isEmpty() and job.read().weather.isEmpty()
    job.catch_up()
    assert_same_rows(job.read().accidents, ACCIDENTS.refine(bronze_df))
    assert_same_rows(job.read().weather, WEATHER.refine(bronze_df))


def _create_accidents_df(spark, *times: str):
    rows = [
        {
            "state": "JF",
            "city": "Oslo",
            "severity": 3,
            "start_time": f"2023-03-12 {time}",
        }
        for time in times
    ]
    return create_table_df(spark, "silver_accidents", rows)


def _make_timestamp(*time_parts: int) -> datetime:
    return datetime(2023, 3, 12, *time_parts)


def test_late_row_merges_two_episodes(spark, tmp_path):
    source = StreamSourceDir(spark, tmp_path, "silver_accidents")
    job = alerts.maintain_city_episodes(source.stream, str(tmp_path / "episodes"))
    source.add(_create_accidents_df(spark, "01:00:00", "03:00:00", "04:00:01", "never"))
    run_and_replay_batch(job)
    assert job.read().count() == 3
    source.add(_create_accidents_df(spark, "02:00:00", "00:30:00", "01:00:00"))
    run_and_replay_batch(job)
    assert_same_rows(
        job.read().drop("state", "city"),
        [
            (_make_timestamp(0, 30), _make_timestamp(3), 5, 3),
            (_make_timestamp(4, 0, 1), _make_timestamp(4, 0, 1), 1, 3),
        ],
    )


def test_late_rows_trigger_and_update_surge_alerts(spark, tmp_path):
    source = StreamSourceDir(spark, tmp_path, "silver_accidents")
    job = alerts.alert_on_surges(source.stream, str(tmp_path / "alerts"))
    source.add(
        _create_accidents_df(
            spark, "02:00:00", "02:00:00", "04:59:59", "04:59:59", "23:00:00"
        )
    )
    job.catch_up()
    assert job.read().isEmpty()
    for time, count in [("02:30:00", 5), ("04:00:00", 6)]:
        source.add(_create_accidents_df(spark, time))
        run_and_replay_batch(job)
        assert_same_rows(
            job.read(), [("JF", _make_timestamp(2), _make_timestamp(5), count, count)]
        )


def test_bronze_stream_ingests_each_file_once_regardless_of_age(spark, tmp_path):
    source = tmp_path / "source"
    source.mkdir()
    job = layers.stream_to_bronze(
        spark, str(source), str(tmp_path / "bronze"), files_per_batch=1
    )
    (source / "02-01-2024.csv").write_text("ID,City\na,Oslo\n")
    (source / "read me.txt").write_text("no drop")
    run_and_replay_batch(job)
    (source / "01-01-2024.csv").write_text("City,ID\nRome,b\n")
    os.utime(source / "01-01-2024.csv", (0, 86_400))
    job.catch_up()
    mtimes_before = get_parquet_mtimes(tmp_path)
    job.catch_up()
    assert get_parquet_mtimes(tmp_path) == mtimes_before
    expected = [("a", "Oslo", date(2024, 1, 2)), ("b", "Rome", date(2024, 1, 1))]
    assert_same_rows(job.read().select("id", "city", "situation_date"), expected)


def test_streaming_predictions_match_batch_predictions(spark, tmp_path, awkward_data):
    model = train_on_all(Silver.from_folder(spark, awkward_data))
    model.save(str(tmp_path / "model"))
    bronze_df = read_table(spark, awkward_data, "bronze_accidents")
    source = StreamSourceDir(spark, tmp_path, "bronze_accidents")
    job = alerts.score_stream(
        source.stream, str(tmp_path / "model"), str(tmp_path / "predictions")
    )
    for batch_df in bronze_df.randomSplit([1.0, 1.0], seed=1):
        source.add(batch_df)
        run_and_replay_batch(job)
    assert_same_rows(
        job.read(),
        score_reports(model, bronze_df)
        .filter("status = 'scored'")
        .drop("status", "probability"),
    )
