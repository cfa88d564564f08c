"""Track which delivery days are fully loaded into Bronze."""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import SparkSession

from milepost.sources.drops import DropFile
from milepost.sources.files import Folder
from milepost.sources.journal import Journal

DAY_FOLDER = "situation_date={}"


class DayLoad(NamedTuple):
    """The latest load attempt for one day. An externally written day has no file name or known ``columns``."""

    situation_date: date
    file_name: str | None
    run_no: int
    is_complete: bool
    columns: Sequence[str] | None = None


class LoadLog:
    """Records the start and completion of each write.

    Only the log can identify a partially written partition or a day loaded with zero rows. A partition
    missing from the log was written externally and is treated as complete. The log is stored inside
    Bronze under a name that Spark's readers ignore.
    """

    def __init__(self, spark: SparkSession, bronze: str):
        self._bronze = Folder(spark, bronze)
        self._journal = Journal(spark, f"{bronze}/_loads")

    def days(self) -> list[DayLoad]:
        """Return the load state of every stored or logged day, oldest first."""
        stored_days = (
            folder.partition("=")[2]
            for folder in self._bronze.matching(DAY_FOLDER.format("????-??-??"))
        )
        default_loads = {
            day: DayLoad(day, None, 0, True)
            for day in map(date.fromisoformat, stored_days)
        }
        return sorted(
            (
                default_loads
                | {load.situation_date: load for load in self.logged_days()}
            ).values()
        )

    def logged_days(self) -> list[DayLoad]:
        """Return the latest load attempt for each logged day."""
        return [
            DayLoad(date.fromisoformat(day), **load)
            for day, load in (self._journal.last() or {}).items()
        ]

    def record(self, run_no: int, drops: Sequence[DropFile], is_complete: bool) -> None:
        """Mark the write of these drops as started or complete."""
        self.note(
            [
                DayLoad(
                    drop.situation_date,
                    drop.file_name,
                    run_no,
                    is_complete,
                    drop.columns,
                )
                for drop in drops
            ]
        )

    def note(self, day_loads: Sequence[DayLoad]) -> None:
        """Upsert the given log entries, keyed by day."""
        entries = self._journal.last() or {}
        for load in map(DayLoad._asdict, day_loads):
            entries[load.pop("situation_date").isoformat()] = load
        self._journal.append(entries)
