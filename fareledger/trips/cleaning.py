"""Trip cleaning: type casts, validation rules, derived columns and duration filters.

No deduplication or imputation is applied. Nulls drop a trip only in validated columns, since some
charge columns are null for entire years.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareledger.functions.columns import all_of, is_true, all_not_null
from fareledger.functions.numbers import is_positive, round_half_up
from fareledger.functions.trips import duration_seconds
from fareledger.schemas import DROPOFF, PICKUP

MAX_PASSENGERS = 6
MAX_MINUTES = 180

CLEAN_TYPES = {
    "VendorID": "int",
    "passenger_count": "int",
    "trip_distance": "double",
    "fare_amount": "double",
    "tip_amount": "double",
    "total_amount": "double",
}


def _has_plausible_duration(max_minutes: int) -> Column:
    return duration_seconds().between(1, max_minutes * 60 - 1)


def validity_rules(max_passengers: int = MAX_PASSENGERS) -> dict[str, Column]:
    """Return validation predicates for the source columns, keyed by failure reason."""
    return {
        "bad_distance": is_positive("trip_distance"),
        "bad_fare": is_positive("fare_amount"),
        "bad_total": is_positive("total_amount"),
        "bad_passengers": F.col("passenger_count").between(1, max_passengers),
        "missing_time": all_not_null(PICKUP, DROPOFF),
    }


def cleaning_rules(
    max_passengers: int = MAX_PASSENGERS, max_minutes: int = MAX_MINUTES
) -> dict[str, Column]:
    """Return the validation rules followed by the duration rule."""
    return {
        **validity_rules(max_passengers),
        "bad_duration": _has_plausible_duration(max_minutes),
    }


def is_clean(
    max_passengers: int = MAX_PASSENGERS, max_minutes: int = MAX_MINUTES
) -> Column:
    """Return a predicate that is true when a raw trip passes every cleaning rule."""
    return all_of(cleaning_rules(max_passengers, max_minutes).values())


def cast_trip_types(trips: DataFrame) -> DataFrame:
    """Cast columns to `CLEAN_TYPES`. Values that cannot be cast become null."""
    return trips.withColumns(
        {name: F.col(name).try_cast(dtype) for name, dtype in CLEAN_TYPES.items()}
    )


def valid_trips(trips: DataFrame, max_passengers: int = MAX_PASSENGERS) -> DataFrame:
    """Keep trips with positive distance, fare and total, a valid passenger count and both timestamps."""
    return trips.filter(all_of(validity_rules(max_passengers).values()))


def trip_features(trips: DataFrame) -> DataFrame:
    """Add the duration in minutes, metered fare per mile, and pickup hour, month and year."""
    metric_cols = {
        "trip_duration_min": duration_seconds() / 60,
        "fare_per_mile": F.try_divide("fare_amount", "trip_distance"),
    }
    date_part_cols = {
        "pickup_hour": F.hour(PICKUP),
        "pickup_month": F.month(PICKUP),
        "pickup_year": F.year(PICKUP),
    }
    rounded_cols = {name: round_half_up(name) for name in metric_cols}
    return trips.withColumns(metric_cols).withColumns(rounded_cols | date_part_cols)


def plausible_durations(trips: DataFrame, max_minutes: int = MAX_MINUTES) -> DataFrame:
    """Keep trips with a positive duration shorter than `max_minutes`."""
    return trips.filter(_has_plausible_duration(max_minutes))


def clean_trips(
    trips: DataFrame,
    max_passengers: int = MAX_PASSENGERS,
    max_minutes: int = MAX_MINUTES,
) -> DataFrame:
    """Apply the cleaning rules, type casts and derived columns to a batch or streaming DataFrame.

    Filters run first, on the source columns, to allow predicate pushdown.
    """
    valid_df = trips.filter(is_clean(max_passengers, max_minutes))
    return valid_df.transform(cast_trip_types).transform(trip_features)


def audit_aggregates(
    max_passengers: int = MAX_PASSENGERS, max_minutes: int = MAX_MINUTES
) -> list[Column]:
    """Build the aggregates for `cleaning_audit`, also usable with `observe` during a write."""
    agg_exprs = [F.count("*").alias("rows_before")]
    passed = F.lit(True)
    for failure_reason, rule in cleaning_rules(max_passengers, max_minutes).items():
        agg_exprs.append(F.count_if(passed & ~is_true(rule)).alias(failure_reason))
        passed &= rule
    return [*agg_exprs, F.count_if(passed).alias("rows_after")]


def cleaning_audit(
    trips: DataFrame,
    max_passengers: int = MAX_PASSENGERS,
    max_minutes: int = MAX_MINUTES,
) -> DataFrame:
    """Return one row of trip counts: before cleaning, rejected by first failed rule, and after."""
    return trips.agg(*audit_aggregates(max_passengers, max_minutes))
