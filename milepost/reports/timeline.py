"""Time series reports: calendar rollups, daily trends and hourly accident counts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    collect_set,
    convert_timezone,
    flatten,
    hour,
    inline,
    isnotnull,
    isnull,
    lit,
    month,
    struct,
    transform,
    unix_date,
    when,
    year,
    zeroifnull,
)

from milepost.functions.clock import weekday_name
from milepost.functions.parsing import parse_time
from milepost.functions.predicates import all_not_null
from milepost.operators.totals import merge_totals, mean, totals
from milepost.sources.tables import create_local_df

# A day is a spike if its count is at least SPIKE_MIN_ACCIDENTS and exceeds SPIKE_FACTOR times its baseline.
SPIKE_MIN_ACCIDENTS = 5
SPIKE_FACTOR = 3


def compute_calendar_totals(accidents: DataFrame) -> DataFrame:
    """Roll up accidents by year, month and weekday, with a grand total. ``grain`` is the aggregation level."""
    dated_df = accidents.filter(isnotnull("event_date")).withColumns(
        {
            "year": year("event_date"),
            "month": month("event_date"),
            "day_of_week": weekday_name("event_date"),
        }
    )
    grain = (
        when(isnull("year"), "all")
        .when(isnull("month"), "year")
        .when(isnull("day_of_week"), "month")
        .otherwise("weekday")
    )
    keys = ["year", "month", "day_of_week"]
    base_totals = totals(dated_df, keys, ["severity", "distance_mi_"])
    # Shuffle each id only once, along with its small set of (year, month, weekday) groups.
    groups_by_id = (
        dated_df.filter(isnotnull("id"))
        .groupBy("id")
        .agg(collect_set(struct(*keys)).alias("weekdays"))
    )

    def expand_rollup_keys(group: Column) -> Column:
        def truncate_key(depth: int) -> Column:
            return struct(
                *(
                    when(lit(index < depth), group[key]).alias(key)
                    for index, key in enumerate(keys)
                )
            )

        return array(*map(truncate_key, range(len(keys) + 1)))

    id_groups = groups_by_id.select(
        inline(array_distinct(flatten(transform("weekdays", expand_rollup_keys))))
    )
    partials = base_totals.select(
        inline(expand_rollup_keys(struct(*keys))), *base_totals.drop(*keys).columns
    )
    return merge_totals(
        partials.unionByName(
            id_groups.withColumn("id_count", lit(1)), allowMissingColumns=True
        ),
        keys,
    ).select(
        grain.alias("grain"),
        *keys,
        col("n_rows").alias("nb_accidents"),
        zeroifnull("id_count").alias("n_ids"),
        mean("severity").alias("avg_severity"),
        col("distance_mi__sum").alias("total_distance"),
    )


def count_by_state_day(accidents: DataFrame) -> DataFrame:
    """Count accidents per state and day as ``nb_accidents``. Days without accidents are omitted."""
    valid_df = accidents.filter(all_not_null("state", "event_date"))
    return valid_df.groupBy("state", "event_date").agg(
        F.count("*").alias("nb_accidents")
    )


def compute_daily_trend(accidents: DataFrame) -> DataFrame:
    """Compute each state's daily count, 7-day moving average and prior 28-day baseline, and flag spikes.

    The windows span calendar days, not rows, so days without accidents count as zero.
    """
    date_window = Window.partitionBy("state").orderBy(unix_date("event_date"))
    count = col("nb_accidents")
    rolling_sums = count_by_state_day(accidents).withColumns(
        {
            "week": F.sum(count).over(date_window.rangeBetween(-6, 0)),
            "weeks_before": zeroifnull(
                F.sum(count).over(date_window.rangeBetween(-28, -1))
            ),
        }
    )
    return rolling_sums.select(
        "state",
        "event_date",
        count,
        (col("week") / 7).alias("avg_7d"),
        (col("weeks_before") / 28).alias("baseline_28d"),
        (
            (count >= SPIKE_MIN_ACCIDENTS)
            & (count * 28 > col("weeks_before") * SPIKE_FACTOR)
        ).alias("is_spike"),
    )


def count_by_utc_hour(accidents: DataFrame) -> DataFrame:
    """Count accidents per UTC hour. Rows without a parseable time or a known time zone form one null group."""
    zones = create_local_df(
        accidents.sparkSession,
        zip(_get_iana_zone_ids(accidents.sparkSession)),
        "known_zone string",
    )
    utc_time = convert_timezone(col("known_zone"), lit("UTC"), parse_time("start_time"))
    return (
        # Spark fails on unknown time zones, so validate against a broadcast lookup of a few hundred ids.
        accidents.join(broadcast(zones), col("timezone") == col("known_zone"), "left")
        .select(utc_time.alias("utc"))
        .groupBy(
            col("utc").cast("date").alias("utc_date"), hour("utc").alias("utc_hour")
        )
        .agg(F.count("*").alias("nb_accidents"))
    )


def _get_iana_zone_ids(spark: SparkSession) -> list[str]:
    """Return the IANA ``Area/Location`` ids the JVM supports, excluding Java-specific ``SystemV`` ids."""
    java = spark._jvm.java
    zone_ids = java.lang.String.join(
        " ", java.time.ZoneId.getAvailableZoneIds()
    ).split()
    return [
        zone_id
        for zone_id in zone_ids
        if "/" in zone_id and not zone_id.startswith("SystemV/")
    ]
