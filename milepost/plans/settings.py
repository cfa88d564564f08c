"""Input and output configuration for pipeline runs."""

from dataclasses import dataclass

from milepost.sources.targets import ParquetFolders, Target


@dataclass(frozen=True)
class RunSettings:
    """Paths and options for a pipeline run.

    The ``lake`` directory holds the Bronze and Silver data, saved models and the step journal.
    It also holds the marts unless ``marts`` specifies another target.

    - ``cumulative_bronze`` selects the layout of :mod:`milepost.bronze.cumulative`, in which Silver
      receives every older day twice.
    - ``replace_days`` lets each source file overwrite its day even if that day is already loaded.
    - ``id_buckets`` buckets Silver by id; see :func:`milepost.silver.catalog.refresh_silver`.
    - ``numbered_marts`` stores mart row numbers in file targets too; SQL targets always store them.
    - ``silver_in_turn`` writes the two Silver tables sequentially instead of concurrently.
    """

    source: str
    lake: str
    silver_database: str = "silver"
    marts: Target | None = None
    cumulative_bronze: bool = False
    replace_days: bool = False
    id_buckets: int | None = None
    numbered_marts: bool = False
    silver_in_turn: bool = False

    def __post_init__(self):
        if self.cumulative_bronze and self.replace_days:
            raise ValueError("the cumulative layout never replaces an older day")

    @property
    def bronze(self) -> str:
        """The Bronze path for the configured layout."""
        return (
            f"{self.lake}/bronze_cumulative"
            if self.cumulative_bronze
            else get_bronze_path(self.lake)
        )

    @property
    def mart_target(self) -> Target:
        """The target that the marts are published to."""
        return self.marts or get_mart_target(self.lake)


def get_bronze_path(lake: str) -> str:
    """Return the lake's non-cumulative Bronze path, which stores each delivery day once."""
    return f"{lake}/bronze"


def get_mart_target(lake: str) -> Target:
    """Return the default Parquet target for the lake's marts."""
    return ParquetFolders(f"{lake}/gold")
