"""The shared work folder, named by ``spark.checkpoint.dir``, for outputs and intermediate tables."""

import re
import tempfile
import uuid
from functools import cache
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from milepost.sources.files import ManagedFolder
from milepost.sources.tables import store

_SETTING = "spark.checkpoint.dir"
_TABLE_FOLDERS: WeakKeyDictionary[DataFrame, ManagedFolder] = WeakKeyDictionary()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver process."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_work_root(spark: SparkSession) -> str:
    """Return this library's path under the checkpoint directory, which must be set except in local mode."""
    checkpoint_dir = (
        spark.conf.get(_SETTING, None) or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not is_local(spark):
        raise RuntimeError(f"set {_SETTING} to a folder that every executor can reach")
    return f"{(checkpoint_dir or _local_work_root()).rstrip('/')}/milepost"


@cache
def _local_work_root() -> str:
    return tempfile.mkdtemp(prefix="milepost-")


def make_unique_name(label: str) -> str:
    """Generate a directory or database name that is unique across runs."""
    return f"{label}_{uuid.uuid4().hex[:16]}"


def new_output_path(spark: SparkSession, label: str) -> str:
    """Return a unique path for a job's output, which is retained after the application exits."""
    return f"{get_work_root(spark)}/{make_unique_name(label)}"


def new_temp_path(spark: SparkSession) -> str:
    """Return a unique temporary path that is cleaned up when the application exits."""
    return f"{_get_temp_folder(spark).path}/data"


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to a temporary table in the working directory and read it back.

    This truncates the lineage and survives executor loss. Unlike ``checkpoint()``, it also gives
    Spark accurate size statistics for join planning and allows downstream column pruning.
    """
    folder = _get_temp_folder(rows.sparkSession)
    table = store(rows, f"{folder.path}/data")
    _TABLE_FOLDERS[table] = folder
    return table


def release(*tables: DataFrame) -> None:
    """Delete tables returned by ``materialize``. They must not be read afterwards."""
    for table in tables:
        _TABLE_FOLDERS.pop(table).remove()


def _get_temp_folder(spark: SparkSession) -> ManagedFolder:
    return ManagedFolder(spark, get_work_root(spark), "intermediate", is_temporary=True)
