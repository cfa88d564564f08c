"""Upserts on plain Parquet, for clusters without a transactional table format."""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, xxhash64
from pyspark.sql.types import StructType

from milepost.operators.joins import rows_in, null_safe_anti_join
from milepost.sources.files import Folder
from milepost.sources.journal import Journal
from milepost.sources.segments import RETENTION, SegmentManager
from milepost.sources.tables import create_local_df

COMPACTION_THRESHOLD = 16

# A segment is rewritten only when the newer segments add up to at least this fraction of its size.
_MERGE_RATIO_THRESHOLD = 0.25
# Maximum number of leading key values to push down to the scan for file skipping.
_MAX_PUSHDOWN_VALUES = 1_000


class KeyedTable:
    """A merge-on-read table with a base segment and one change segment per batch; the latest change per key wins.

    An upsert writes only its own rows and commits atomically through the journal. An interruption
    leaves either the old or the new snapshot, and a committed batch is never reapplied.
    Once there are ``compact_after`` change segments, the latest are compacted into files sorted by key. Older
    segments and the base are included only if the changes are large relative to them, which keeps write
    amplification logarithmic. Superseded segments are deleted after ``retention``; see :class:`SegmentManager`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        compact_after: int = COMPACTION_THRESHOLD,
        retention: timedelta = RETENTION,
    ):
        self.path = path
        self._spark = spark
        self._compact_after = compact_after
        self._journal = Journal(spark, f"{path}/_journal")
        self._segments = SegmentManager(spark, path, retention)

    def declare(self, keys: Sequence[str], schema: StructType) -> "KeyedTable":
        """Create an empty table if it does not exist."""
        if self._journal.last() is None:
            self._create(keys, schema, base=None)
        return self

    def create(self, keys: Sequence[str], df: DataFrame) -> "KeyedTable":
        """Create the table from ``df`` if it does not exist. Duplicate keys are allowed."""
        if self._journal.last() is None:
            self._create(keys, df.schema, base=self._write(df, "base"))
        return self

    def has_batch(self, batch: int | str) -> bool:
        """Return whether the batch was applied. Named batches may arrive in any order; numbered ones must ascend."""
        state = self._state()
        return (
            batch in state["batch_names"]
            if isinstance(batch, str)
            else batch <= state["last_batch_no"]
        )

    def upsert(
        self, df: DataFrame, batch: int | str, removed: DataFrame | None = None
    ) -> None:
        """Insert or replace the rows for each key in ``df`` and delete the rows for each key in ``removed``.

        Each key may appear at most once across both DataFrames. Key comparison is null-safe.
        """
        if self.has_batch(batch):
            return
        state = self._state()
        changes_df = df.withColumn("_removed", lit(False))
        if removed is not None:
            tombstones_df = removed.select(*state["keys"], lit(True).alias("_removed"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        state["last_change_no"] = state.get("last_change_no", len(state["changes"])) + 1
        changes_df = changes_df.withColumn("_change_no", lit(state["last_change_no"]))
        state["changes"].append(self._write(changes_df, "changes"))
        segments_before_compaction = _get_active_folders(state)
        if len(state["changes"]) >= self._compact_after:
            self._compact(state)
        if isinstance(batch, str):
            state["batch_names"].append(batch)
        else:
            state["last_batch_no"] = batch
        self._journal.append(state)
        self._segments.supersede(
            set(segments_before_compaction) - set(_get_active_folders(state))
        )

    def read(self) -> DataFrame:
        """Return the current snapshot. It is unaffected by later upserts and valid for the retention period."""
        return self._rows(self._state())

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Read rows matching a materialized DataFrame of leading keys. If it is small, other rows are not shuffled."""
        state = self._state()
        if not _get_active_folders(state):
            return self._rows(state)
        leading_key = col(state["keys"][0])
        key_values = [
            value
            for (value,) in keys_df.select(leading_key)
            .distinct()
            .take(_MAX_PUSHDOWN_VALUES + 1)
        ]

        def filter_by_keys(df: DataFrame) -> DataFrame:
            if len(key_values) <= _MAX_PUSHDOWN_VALUES:
                df = df.filter(leading_key.isin(key_values) | leading_key.isNull())
            return rows_in(df, keys_df, keys_df.columns)

        return self._rows(state, filter_by_keys)

    def folders_in_use(self) -> list[str]:
        """Return the names of the segment directories in the current snapshot."""
        return _get_active_folders(self._state())

    def _create(
        self, keys: Sequence[str], schema: StructType, base: str | None
    ) -> None:
        metadata = {"keys": list(keys), "schema": schema.toNullable().jsonValue()}
        self._journal.append(
            {
                **metadata,
                "base": base,
                "changes": [],
                "batch_names": [],
                "last_batch_no": -1,
            }
        )

    def _state(self) -> dict:
        state = self._journal.last()
        if state is None:
            raise FileNotFoundError(f"no table has been created at {self.path}")
        return state

    def _write(self, df: DataFrame, segment_type: str) -> str:
        segment_name = self._segments.new(segment_type)
        df.write.mode("append").parquet(f"{self.path}/{segment_name}")
        return segment_name

    def _compact(self, state: dict) -> None:
        def sort_by_key(df: DataFrame) -> DataFrame:
            return df.orderBy(*state["keys"], xxhash64(*df.columns))

        sizes = list(
            map(Folder(self._spark, self.path).n_bytes, _get_active_folders(state))
        )
        n_to_merge = 2
        while (
            n_to_merge < len(sizes)
            and sum(sizes[-n_to_merge:])
            >= _MERGE_RATIO_THRESHOLD * sizes[-n_to_merge - 1]
        ):
            n_to_merge += 1
        if n_to_merge >= len(sizes):
            state.update(
                base=self._write(sort_by_key(self._rows(state)), "base"), changes=[]
            )
        else:
            latest_df = _get_latest_changes(
                self._changes(state, state["changes"][-n_to_merge:]), state["keys"]
            )
            state["changes"][-n_to_merge:] = [
                self._write(sort_by_key(latest_df), "changes")
            ]

    def _changes(self, state: dict, segment_names: Sequence[str]) -> DataFrame:
        change_schema = (
            StructType.fromJson(state["schema"])
            .add("_removed", "boolean")
            .add("_change_no", "integer")
        )
        return self._spark.read.schema(change_schema).parquet(
            *(f"{self.path}/{name}" for name in segment_names)
        )

    def _rows(
        self, state: dict, filter_fn: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        keys = state["keys"]
        schema = StructType.fromJson(state["schema"])
        if state["base"]:
            base_df = filter_fn(
                self._spark.read.schema(schema).parquet(f"{self.path}/{state['base']}")
            )
        else:
            base_df = create_local_df(self._spark, [], schema)
        if not state["changes"]:
            return base_df
        changes_df = filter_fn(self._changes(state, state["changes"]))
        latest_df = (
            _get_latest_changes(changes_df, keys)
            if len(state["changes"]) > 1
            else changes_df
        )
        return null_safe_anti_join(base_df, changes_df, keys).unionByName(
            latest_df.filter("NOT _removed").select(*schema.names)
        )


def _get_active_folders(state: dict) -> list[str]:
    return [name for name in (state["base"], *state["changes"]) if name]


def _get_latest_changes(changes_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    value_columns = [name for name in changes_df.columns if name not in keys]
    return changes_df.groupBy(*keys).agg(
        *(max_by(name, "_change_no").alias(name) for name in value_columns)
    )
