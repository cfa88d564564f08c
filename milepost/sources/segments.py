"""Segments: immutable data directories that are committed through a journal and superseded by newer ones."""

import logging
import time
from collections import deque
from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import SparkSession

from milepost.sources.files import ManagedFolder

log = logging.getLogger(__name__)

RETENTION = timedelta(hours=1)


class SegmentManager:
    """Create a table's segments and delete them once they have been superseded for ``retention``.

    The retention period lets in-flight reads finish. Only segments created by this instance are deleted;
    superseded segments from earlier runs are logged for external cleanup.
    """

    def __init__(
        self, spark: SparkSession, path: str, retention: timedelta = RETENTION
    ):
        self._spark = spark
        self._path = path.rstrip("/")
        self._retention = retention.total_seconds()
        self._made: dict[str, ManagedFolder] = {}
        self._superseded: deque[tuple[float, ManagedFolder]] = deque()

    def new(self, prefix: str) -> str:
        """Create an empty segment and return its path relative to the table root."""
        folder = ManagedFolder(self._spark, self._path, prefix)
        self._made[folder.name] = folder
        return folder.name

    def supersede(self, segment_names: Iterable[str]) -> None:
        """Mark segments that the journal no longer lists as superseded, then vacuum expired segments."""
        for name in segment_names:
            if name in self._made:
                self._superseded.append((time.monotonic(), self._made.pop(name)))
            else:
                log.info(
                    "%s/%s of an earlier run is no longer needed", self._path, name
                )
        self.vacuum()

    def vacuum(self) -> None:
        """Delete superseded segments whose retention period has expired."""
        while (
            self._superseded
            and time.monotonic() - self._superseded[0][0] >= self._retention
        ):
            self._superseded.popleft()[1].remove()
