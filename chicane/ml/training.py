"""Training set preparation: clean the lap features and label each lap with the next lap time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chicane.functions.times import utc_year
from chicane.operators.keyed import Lookup
from chicane.plans.features import compute_features_from_tables
from chicane.scratch import materialize
from chicane.sources.exports import Tables
from chicane.tables import DRIVER_SESSION, LAP_KEY

LABEL = "next_lap_time"
TIME_COLUMNS = (
    "previous_lap_time",
    "current_lap_time",
    "lap_time_delta",
    "accumulated_time",
)
INPUT_COLUMNS = (*TIME_COLUMNS, "laps_on_current_tire", "box_stops")
# Maximum lap time as a multiple of the personal best. MLlib models use the default, the network the strict one.
SLOW_LAP_FACTOR = 1.20
STRICT_SLOW_LAP_FACTOR = 1.15
EXCLUDED_TIRE = "TEST_UNKNOWN"
# Cleaning rules, in evaluation order.
CLEANING_RULES = ("unusable", "too_slow", "incomplete", "excluded_tire", "unlabelled")
_PACE_GROUP = ["circuit_key", "season", "driver_number"]


def build_model_features(tables: Tables) -> DataFrame:
    """Materialize only the features the models use, which avoids the shuffle needed for race order."""
    columns = [
        *LAP_KEY,
        "date",
        "circuit_key",
        "session_type",
        "current_tire",
        *INPUT_COLUMNS,
    ]
    return materialize(
        compute_features_from_tables(tables).select(*columns), "features"
    )


def _all_not_null(columns: Sequence[str]) -> Column:
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def _is_usable() -> Column:
    return _all_not_null(["circuit_key", "date", "current_lap_time"])


def _is_tire_allowed(keep_null: bool) -> Column:
    return F.coalesce(F.col("current_tire") != EXCLUDED_TIRE, F.lit(keep_null))


def filter_scorable_laps(features: DataFrame) -> DataFrame:
    """Return the laps with no nulls in the time features the models require."""
    return features.filter(_all_not_null(TIME_COLUMNS))


def filter_complete_laps(features: DataFrame) -> DataFrame:
    """Return the scorable laps whose tyre is neither null nor a test compound. Slow laps are retained."""
    return filter_scorable_laps(features).filter(_is_tire_allowed(keep_null=False))


def _with_personal_best(features: DataFrame) -> DataFrame:
    """Add ``season`` and ``min_lap_time``, the driver's fastest lap at that circuit in that season.

    Popular circuits cause skew, so the minimum is aggregated and joined back instead of using a window.
    """
    laps = features.withColumn("season", utc_year("date"))
    best_times = (
        laps.filter(_is_usable())
        .groupBy(*_PACE_GROUP)
        .agg(F.min("current_lap_time").alias("min_lap_time"))
    )
    return Lookup.counted(
        materialize(best_times, "personal-bests"), _PACE_GROUP
    ).join_to(laps, "left", spread_by=LAP_KEY)


def _is_within_slow_lap_limit(factor: float) -> Column:
    return F.col("current_lap_time") <= F.col("min_lap_time") * factor


def apply_cleaning_rules(
    features: DataFrame, factor: float = SLOW_LAP_FACTOR, keep_null_tire: bool = False
) -> DataFrame:
    """Add ``dropped_by``, the first cleaning rule a lap fails, and label the laps that pass.

    The label is the time of the driver's next clean lap, provided its tyres are exactly one lap older.
    """
    dropped_by = (
        F.when(~_is_usable(), "unusable")
        .when(~_is_within_slow_lap_limit(factor), "too_slow")
        .when(~_all_not_null(TIME_COLUMNS), "incomplete")
        .when(~_is_tire_allowed(keep_null_tire), "excluded_tire")
    )
    lap_window = Window.partitionBy(*DRIVER_SESSION, "dropped_by").orderBy("lap_number")
    is_tire_age_consecutive = F.lead("laps_on_current_tire").over(
        lap_window
    ) - 1 == F.col("laps_on_current_tire")
    return (
        _with_personal_best(features)
        .select(*features.columns, dropped_by.alias("dropped_by"))
        .withColumn(
            LABEL,
            F.when(
                is_tire_age_consecutive, F.lead("current_lap_time").over(lap_window)
            ),
        )
    )


def build_training_set(
    features: DataFrame, factor: float = SLOW_LAP_FACTOR, keep_null_tire: bool = False
) -> DataFrame:
    """Return cleaned, labelled laps, excluding those above ``factor`` times the driver's season best at the circuit.

    ``features`` is scanned more than once, so it should be materialized.
    """
    flagged_df = apply_cleaning_rules(features, factor, keep_null_tire)
    return flagged_df.filter(F.isnull("dropped_by") & F.isnotnull(LABEL)).drop(
        "dropped_by"
    )


def count_dropped_laps(
    features: DataFrame, factor: float = SLOW_LAP_FACTOR
) -> DataFrame:
    """Count the laps dropped by each cleaning rule and the laps retained, per session."""
    status = F.coalesce(
        "dropped_by", F.when(F.isnull(LABEL), "unlabelled").otherwise("kept")
    )
    return (
        apply_cleaning_rules(features, factor)
        .groupBy("session_key")
        .agg(
            F.count("*").alias("feature_rows"),
            *(
                F.count_if(status == name).alias(name)
                for name in (*CLEANING_RULES, "kept")
            ),
        )
    )


def compute_slow_lap_limits(
    features: DataFrame,
    factors: Sequence[float] = (SLOW_LAP_FACTOR, STRICT_SLOW_LAP_FACTOR),
) -> DataFrame:
    """Return each driver's fastest lap per circuit and season, with the lap count retained at each factor."""
    return (
        _with_personal_best(features.filter(_is_usable()))
        .groupBy(*_PACE_GROUP, "min_lap_time")
        .agg(
            F.count("*").alias("timed_laps"),
            *(
                F.count_if(_is_within_slow_lap_limit(factor)).alias(
                    f"kept_at_{round(factor * 100)}"
                )
                for factor in factors
            ),
        )
    )
