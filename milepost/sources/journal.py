"""A durable commit log that lets a job resume after an interruption."""

import json
from bisect import bisect_left

from pyspark.sql import SparkSession

from milepost.sources.files import Folder


class Journal:
    """A single-writer log of job state, stored as JSON files numbered consecutively from 0.

    Each entry is a full state snapshot, so recovery reads one file regardless of how long the job has run.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def append(self, state: dict) -> None:
        """Atomically append an entry."""
        self._folder.write_line(_entry_file_name(self._size()), json.dumps(state))

    def last(self) -> dict | None:
        """Return the latest entry, or None if the journal is empty."""
        size = self._size()
        return (
            json.loads(self._folder.first_line(_entry_file_name(size - 1)))
            if size
            else None
        )

    def _size(self) -> int:
        """Count entries by binary search. Streams add an entry per batch, so listing would slow down over time."""

        def is_missing(index: int) -> bool:
            return not self._folder.exists(_entry_file_name(index))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(upper_bound), True, key=is_missing)


def _entry_file_name(index: int) -> str:
    return f"{index:010d}.json"
