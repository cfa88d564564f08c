"""Resolve city name variants to one canonical name per city.

Names are matched in two steps. Spellings that differ only in case, whitespace or accents are
normalized to the same string. A rare name is then treated as a typo if a much more frequent name
in the same state is one edit away and located nearby. The location check matters: many real towns
have names one letter apart.
"""

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    exists,
    explode,
    expr,
    floor,
    isnotnull,
    least,
    length,
    levenshtein,
    lit,
    lower,
    min_by,
    overlay,
    percentile_approx,
    regexp_replace,
    reverse,
    sequence,
    struct,
    substring,
    transform,
    translate,
    trim,
    upper,
    when,
)

from milepost.functions.geo import to_cartesian, arc_to_chord, is_valid_coordinate
from milepost.functions.parsing import parse_number
from milepost.functions.predicates import all_not_null
from milepost.sources.workspace import materialize

# Maximum distance between the locations of a typo and its correction.
MAX_MATCH_DISTANCE_MI = 6.0
# Bounds on how many times more frequent the correction must be: from a typo seen once to one seen hundreds of times.
MIN_REQUIRED_COUNT_RATIO = 1.5
MAX_REQUIRED_COUNT_RATIO = 50.0
# One edit easily turns a short name into another real one, so its required ratio is multiplied by a penalty.
SHORT_NAME_LENGTH = 4
SHORT_NAME_PENALTY = 10

_MEDIAN_ACCURACY = 100
_NAME_KEYS = ["state_key", "name"]


def _build_unaccent_map() -> dict[str, str]:
    """Map each lowercase accented Latin letter to its base letter, using NFD decomposition."""
    letters = map(chr, [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)])
    base_letters = {
        letter: unicodedata.normalize("NFD", letter)[0]
        for letter in letters
        if letter.islower()
    }
    return {letter: base for letter, base in base_letters.items() if base != letter}


_UNACCENT_MAP = _build_unaccent_map()


def _normalize_whitespace(text: Column | str) -> Column:
    return trim(regexp_replace(text, r"[\s\p{Z}]+", " "))


def normalize_name(text: Column | str) -> Column:
    """Lowercase the text, strip precomposed and combining accents, and trim and collapse whitespace."""
    stripped = regexp_replace(
        lower(_normalize_whitespace(text)), r"\p{InCombiningDiacriticalMarks}", ""
    )
    return translate(stripped, "".join(_UNACCENT_MAP), "".join(_UNACCENT_MAP.values()))


def reconcile_city_names(reports: DataFrame) -> DataFrame:
    """Map each raw ``(state, city)`` to its ``canonical_state`` and ``canonical_city``.

    ``match`` is ``exact``, ``spelling`` or ``typo``, and ``n_rows`` counts the reports with that
    spelling. Requires ``start_lat`` and ``start_lng``. Reports with a null state or city are not mapped.
    """
    spellings = materialize(_aggregate_spellings(reports))
    most_frequent_first = struct(-col("n_rows"), "city", "state")
    names = spellings.groupBy(*_NAME_KEYS).agg(
        F.sum("n_rows").alias("n_rows"),
        min_by(_normalize_whitespace("city"), most_frequent_first).alias("written"),
        min_by("position", when(isnotnull("position.x"), most_frequent_first)).alias(
            "position"
        ),
    )
    names = materialize(names)
    mapped = spellings.join(names.select(*_NAME_KEYS, "written"), _NAME_KEYS).join(
        _find_typo_corrections(names), _NAME_KEYS, "left"
    )
    is_exact_match = (col("state") == col("state_key")) & (
        col("city") == col("written")
    )
    return mapped.select(
        "state",
        "city",
        col("state_key").alias("canonical_state"),
        coalesce("meant", "written").alias("canonical_city"),
        when(isnotnull("meant"), "typo")
        .when(is_exact_match, "exact")
        .otherwise("spelling")
        .alias("match"),
        "n_rows",
    )


def with_canonical_names(df: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace ``state`` and ``city`` with their canonical names, leaving unmapped rows unchanged."""
    lookup_df = mapping.select("state", "city", "canonical_state", "canonical_city")
    return (
        df.join(lookup_df, ["state", "city"], "left")
        .withColumns(
            {
                column: coalesce(f"canonical_{column}", column)
                for column in ("state", "city")
            }
        )
        .select(*df.columns)
    )


def _aggregate_spellings(reports: DataFrame) -> DataFrame:
    """Compute each spelling's row count and median position, which is robust to swapped or zero coordinates."""
    has_valid_position = is_valid_coordinate("lat", "lng") & expr(
        "lat != 0 OR lng != 0"
    )
    medians = (
        percentile_approx(
            when(has_valid_position, col(axis)), 0.5, _MEDIAN_ACCURACY
        ).alias(axis)
        for axis in ("lat", "lng")
    )
    position = struct(
        *(value.alias(axis) for axis, value in to_cartesian("lat", "lng").items())
    )
    return (
        reports.filter(all_not_null("state", "city"))
        .withColumns(
            {"lat": parse_number("start_lat"), "lng": parse_number("start_lng")}
        )
        .groupBy("state", "city")
        .agg(count("*").alias("n_rows"), *medians)
        .withColumns(
            {
                "state_key": upper(_normalize_whitespace("state")),
                "name": normalize_name("city"),
                "position": position,
            }
        )
    )


def _find_typo_corrections(names: DataFrame) -> DataFrame:
    """Return the normalized names that are typos, with the corrected spelling in ``meant``.

    Two names one insertion, deletion, substitution or transposition apart share a variant with at
    most one character deleted, which serves as a blocking key. Only the most frequent name per
    variant and grid cell is a candidate correction, which avoids an all-pairs comparison.
    """
    char_indices = sequence(lit(1), length("name") + 1)
    deletion_variants = transform(
        char_indices, lambda index: overlay("name", lit(""), index, 1)
    )
    variants = names.filter(isnotnull("position.x")).withColumn(
        "variant", explode(array_distinct(deletion_variants))
    )
    grid_cell = (
        floor(col("position")[axis] / (MAX_MATCH_DISTANCE_MI / 2)) for axis in "xyz"
    )
    candidates = (
        variants.groupBy("state_key", "variant", *grid_cell)
        .agg(F.max(struct("n_rows", "name", "written", "position")).alias("offer"))
        .select("state_key", "variant", "offer")
    )
    squared_distance = sum(
        (col("position")[axis] - col("offer.position")[axis]) ** 2 for axis in "xyz"
    )
    corrections = (
        variants.join(candidates, ["state_key", "variant"])
        .filter(col("offer.n_rows") >= _required_ratio() * col("n_rows"))
        .filter(_is_single_edit(col("name"), col("offer.name")))
        .filter(squared_distance <= arc_to_chord(MAX_MATCH_DISTANCE_MI) ** 2)
        .groupBy(*_NAME_KEYS)
        .agg(F.max("offer").alias("offer"))
        .select(
            *_NAME_KEYS,
            col("offer.name").alias("target"),
            col("offer.written").alias("meant"),
        )
    )
    return _resolve_correction_chains(materialize(corrections)).drop("target")


def _required_ratio() -> Column:
    """Return the minimum correction-to-typo count ratio, higher for frequent names as they are less likely typos."""
    ratio = least(
        MIN_REQUIRED_COUNT_RATIO * col("n_rows") ** 0.75, lit(MAX_REQUIRED_COUNT_RATIO)
    )
    return ratio * when(
        length("name") <= SHORT_NAME_LENGTH, SHORT_NAME_PENALTY
    ).otherwise(1)


def _is_single_edit(name: Column, other: Column) -> Column:
    """Check whether two names differ by one insertion, deletion, substitution or adjacent transposition.

    A shared deletion variant is not sufficient: Easton and Weston both produce "eston".
    """

    def transpose_at(index: Column) -> Column:
        return overlay(name, reverse(substring(name, index, 2)), index)

    is_transposition = exists(
        sequence(lit(1), length(name)), lambda index: transpose_at(index) == other
    )
    return (levenshtein(name, other, 1) == 1) | is_transposition


def _resolve_correction_chains(corrections: DataFrame) -> DataFrame:
    """Resolve transitive corrections to their final target. Counts increase at each hop, so chains are short."""
    while True:
        next_hops = corrections.toDF("state_key", "target", "next_target", "next_meant")
        joined = corrections.join(next_hops, ["state_key", "target"], "left")
        if joined.filter(isnotnull("next_target")).isEmpty():
            return corrections
        corrections = materialize(
            joined.select(
                *_NAME_KEYS,
                *(
                    coalesce(f"next_{column}", column).alias(column)
                    for column in ("target", "meant")
                ),
            )
        )
