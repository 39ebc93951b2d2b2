"""Row-level expressions for trip records. A null input never satisfies a predicate."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fareledger.functions.clock import epoch_seconds
from fareledger.functions.columns import all_not_null
from fareledger.functions.numbers import is_positive, is_zero
from fareledger.schemas import DROPOFF, PICKUP, ROUTE_COLUMNS


def duration_seconds() -> Column:
    """Return wall-clock dropoff minus pickup, truncating each to whole seconds first."""
    return epoch_seconds(DROPOFF) - epoch_seconds(PICKUP)


def has_route() -> Column:
    return all_not_null(*ROUTE_COLUMNS)


def is_metered() -> Column:
    """Check that the meter recorded a positive fare and distance."""
    return is_positive("fare_amount") & is_positive("trip_distance")


def is_paid_distance() -> Column:
    """Check that the total amount and distance are positive, so price per mile is defined."""
    return is_positive("total_amount") & is_positive("trip_distance")


def is_zero_distance_paid() -> Column:
    return is_zero("trip_distance") & is_positive("total_amount")


def is_zero_fare_moving() -> Column:
    return is_zero("fare_amount") & is_positive("trip_distance")


def has_zero_passengers() -> Column:
    return F.col("passenger_count") == 0


def is_shorter_than(seconds: int) -> Column:
    """Match durations under `seconds`. Negative durations are excluded as a separate anomaly."""
    return duration_seconds().between(0, seconds - 1)


def is_stationary_occupied() -> Column:
    return is_zero_distance_paid() & (F.col("passenger_count") > 0)


def has_no_surcharge() -> Column:
    return is_zero("extra") & is_zero("mta_tax")
