"""Publish the marts to a serving target."""

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from milepost.gold.marts import MARTS, Mart, MartBuilder
from milepost.gold.paging import with_row_numbers
from milepost.silver.refine import Silver
from milepost.sources.targets import Target

log = logging.getLogger(__name__)

WRITTEN = "written"
FAILED = "failed"


class PublishResult(NamedTuple):
    """Result for one mart: ``written`` with counts read back from the target, or ``failed`` with the error."""

    mart: str
    status: str
    n_rows: int | None = None
    nb_accidents: int | None = None
    error: str | None = None


def publish_marts(
    silver: Silver,
    target: Target,
    before_write: Callable[[Mart], None] | None = None,
    numbered: bool = False,
) -> list[PublishResult]:
    """Build the four marts from Silver and :func:`publish` them."""
    return publish(MartBuilder(silver).build, target, before_write, numbered)


def publish(
    build_mart: Callable[[Mart], DataFrame],
    target: Target,
    before_write: Callable[[Mart], None] | None = None,
    numbered: bool = False,
) -> list[PublishResult]:
    """Overwrite the four marts in the target. If one fails, record the error and continue with the rest.

    The ``before_write`` hook runs before each mart is built and can raise to prevent its write. ``numbered``
    adds a ``row_no`` column so that pages can be read without sorting the mart. The column is always
    added for targets that hide it from other consumers.
    """
    results = []
    numbered = numbered or target.hides_row_numbers
    for mart in MARTS:
        try:
            if before_write:
                before_write(mart)
            mart_df = build_mart(mart)
            target.overwrite(
                mart.name, with_row_numbers(mart_df, mart.keys) if numbered else mart_df
            )
            n_rows, nb_accidents = target.count_and_sum(
                mart_df.sparkSession, mart.name, "nb_accidents"
            )
        except Exception as error:
            log.error("could not publish %s: %s", mart.name, error)
            results.append(PublishResult(mart.name, FAILED, error=str(error)))
        else:
            log.info("published %s: %d rows", mart.name, n_rows)
            results.append(PublishResult(mart.name, WRITTEN, n_rows, nb_accidents))
    return results
