"""Process the CSV drops through Bronze, Silver, the marts and model training in one Spark session."""

import logging
import time
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from milepost.bronze.cumulative import ingest_cumulative, read_cumulative
from milepost.bronze.ingest import ingest, read_delivered_columns
from milepost.bronze.load_log import LoadLog
from milepost.gold.publish import FAILED, WRITTEN, PublishResult, publish_marts
from milepost.ml.training import train_and_evaluate
from milepost.plans.settings import RunSettings
from milepost.silver.catalog import refresh_silver
from milepost.silver.refine import SILVER_TABLES, Silver
from milepost.sources.journal import Journal
from milepost.sources.workspace import make_unique_name

log = logging.getLogger(__name__)

# Maps each fully loaded Bronze day to the run number of the load that wrote it.
Loads = dict[str, int]


class StepOutput(NamedTuple):
    """A dataset or model written by a step. ``path`` is set for the saved model."""

    name: str
    n_rows: int
    nb_accidents: int | None = None
    f1: float | None = None
    path: str | None = None


class StepReport(NamedTuple):
    """A step's outputs, duration and snapshot of Bronze loads. A skipped step reports its previous run."""

    step: str
    outputs: list[StepOutput]
    seconds: float
    skipped: bool = False
    loads: Loads | None = None


class StepError(RuntimeError):
    """A step could not start or did not finish."""


def get_bronze_loads(spark: SparkSession, settings: RunSettings) -> Loads | None:
    """Return the current Bronze loads, or None for the cumulative layout, which does not track them."""
    if settings.cumulative_bronze:
        return None
    return {
        str(day.situation_date): day.run_no
        for day in LoadLog(spark, settings.bronze).days()
        if day.is_complete
    }


def _bronze(
    spark: SparkSession, settings: RunSettings, _earlier: StepReport | None
) -> Iterator[StepOutput]:
    if settings.cumulative_bronze:
        ingest_cumulative(spark, settings.source, settings.bronze)
    else:
        ingest(spark, settings.source, settings.bronze, replace=settings.replace_days)
    yield StepOutput("bronze", _read_bronze_rows(spark, settings).count())


def _read_bronze_rows(spark: SparkSession, settings: RunSettings) -> DataFrame:
    if settings.cumulative_bronze:
        return read_cumulative(spark, settings.bronze, merge_schema=True)
    return read_delivered_columns(spark, settings.bronze)


def rebuild_silver(
    spark: SparkSession, settings: RunSettings, _earlier: StepReport | None
) -> Iterator[StepOutput]:
    """Overwrite both Silver tables from all of Bronze; fail before writing if a required column was never delivered."""
    bronze_df = _read_bronze_rows(spark, settings)
    location = f"{settings.lake}/silver"
    for tables in (
        [[table] for table in SILVER_TABLES]
        if settings.silver_in_turn
        else [SILVER_TABLES]
    ):
        for count in refresh_silver(
            bronze_df, settings.silver_database, location, tables, settings.id_buckets
        ):
            yield StepOutput(count.table.name, count.rows_kept)


def _run_gold_step(
    spark: SparkSession, settings: RunSettings, _earlier: StepReport | None
) -> Iterator[StepOutput]:
    silver = Silver.from_catalog(spark, settings.silver_database)
    return iter_published_outputs(
        publish_marts(silver, settings.mart_target, numbered=settings.numbered_marts)
    )


def iter_published_outputs(results: Sequence[PublishResult]) -> Iterator[StepOutput]:
    """Yield an output for each written mart, then raise ``StepError`` if any mart failed to publish."""
    yield from (
        StepOutput(result.mart, result.n_rows, result.nb_accidents)
        for result in results
        if result.status == WRITTEN
    )
    failed = [result.mart for result in results if result.status == FAILED]
    if failed:
        raise StepError(f"could not publish {', '.join(failed)}")


def _run_train_step(
    spark: SparkSession, settings: RunSettings, _earlier: StepReport | None
) -> Iterator[StepOutput]:
    result = train_and_evaluate(Silver.from_catalog(spark, settings.silver_database))
    path = f"{settings.lake}/models/{make_unique_name('severity')}"
    result.model.save(path)
    yield StepOutput(
        "training_frame", result.n_train + result.n_test, f1=result.f1, path=path
    )


# Each step also receives the report of its previous run, if that run finished.
Step = Callable[[SparkSession, RunSettings, StepReport | None], Iterator[StepOutput]]

STEPS: dict[str, Step] = {
    "bronze": _bronze,
    "silver": rebuild_silver,
    "gold": _run_gold_step,
    "train": _run_train_step,
}
STEP_NAMES = tuple(STEPS)
_UPSTREAM_STEP = {
    "bronze": None,
    "silver": "bronze",
    "gold": "silver",
    "train": "silver",
}


class _Progress:
    """Tracks each step's latest report (None while unfinished) in execution order."""

    def __init__(self, spark: SparkSession, lake: str):
        self._journal = Journal(spark, f"{lake}/steps")
        self._reports: dict[str, dict | None] = self._journal.last() or {}

    def record(self, step: str, report: StepReport | None) -> None:
        """Mark the step as started, or as finished if a report is given."""
        self._reports.pop(step, None)
        self._reports[step] = report._asdict() if report else None
        self._journal.append(self._reports)

    def is_finished(self, step: str) -> bool:
        return self._reports.get(step) is not None

    def is_up_to_date(self, step: str) -> bool:
        """Return whether the step and all its upstream steps finished in dependency order."""
        upstream = _UPSTREAM_STEP[step]
        run_order = list(self._reports)
        return self.is_finished(step) and (
            upstream is None
            or (
                self.is_up_to_date(upstream)
                and run_order.index(upstream) < run_order.index(step)
            )
        )

    def earlier_report(self, step: str) -> StepReport | None:
        if not (report := self._reports.get(step)):
            return None
        return StepReport(**report)._replace(
            outputs=[StepOutput(*output) for output in report["outputs"]], skipped=True
        )


def run(
    spark: SparkSession,
    settings: RunSettings,
    steps: Collection[str] = STEP_NAMES,
    resume: bool = False,
    on_output: Callable[[StepOutput], None] | None = None,
) -> list[StepReport]:
    """Run the selected steps in dependency order, each reading the stored output of its upstream step.

    A step cannot start if the last upstream write did not finish. With ``resume``, steps that are
    finished and up to date are skipped. ``on_output`` is called with each output as soon as it is written.
    """
    unknown = set(steps) - set(STEP_NAMES)
    if unknown:
        raise ValueError(f"unknown steps {sorted(unknown)}; choose from {STEP_NAMES}")
    return run_steps(
        spark,
        settings,
        {name: step for name, step in STEPS.items() if name in steps},
        resume,
        on_output,
    )


def run_steps(
    spark: SparkSession,
    settings: RunSettings,
    steps: Mapping[str, Step],
    resume: bool = False,
    on_output: Callable[[StepOutput], None] | None = None,
) -> list[StepReport]:
    """Run the steps in the given order, recording progress in the lake's step journal."""
    progress = _Progress(spark, settings.lake)
    reports = []
    for name, step in steps.items():
        previous_report = progress.earlier_report(name)
        upstream = _UPSTREAM_STEP[name]
        if resume and progress.is_up_to_date(name):
            reports.append(previous_report)
            continue
        if upstream and not progress.is_finished(upstream):
            raise StepError(f"cannot start {name}: {upstream} is not finished")

        progress.record(name, None)
        start_time, outputs = time.monotonic(), []
        for output in step(spark, settings, previous_report):
            outputs.append(output)
            if on_output:
                on_output(output)
        reports.append(
            StepReport(
                name,
                outputs,
                time.monotonic() - start_time,
                loads=get_bronze_loads(spark, settings),
            )
        )
        progress.record(name, reports[-1])
        log.info("step %s took %.1f s", name, reports[-1].seconds)
    return reports


def format_reports(reports: list[StepReport]) -> str:
    """Format step durations and output row counts as text."""
    lines = []
    for report in reports:
        lines.append(
            f"{report.step}: "
            + ("finished earlier" if report.skipped else f"{report.seconds:.1f} s")
        )
        for output in report.outputs:
            f1_suffix = "" if output.f1 is None else f", weighted F1 {output.f1:.4f}"
            path_suffix = f", saved to {output.path}" if output.path else ""
            lines.append(
                f"  {output.name}: {output.n_rows} rows{f1_suffix}{path_suffix}"
            )
    return "\n".join(lines)
