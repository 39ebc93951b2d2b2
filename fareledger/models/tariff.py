"""Estimate each vendor's tariff from its metered trips."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareledger.functions.trips import duration_seconds
from fareledger.trips.cleaning import is_clean

METERED_RATE = 1

# Miles and minutes are treated as collinear when 1 - correlation ** 2 is within rounding error.
_COLLINEARITY_THRESHOLD = 1e-12


def _has_variance(column: str) -> Column:
    return F.min(column) < F.max(column)


def fit_tariffs(
    trips: DataFrame, min_trips: int = 30, max_miles: float = 100, max_fare: float = 500
) -> DataFrame:
    """Fit fare = base_fare + per_mile * miles + per_minute * minutes per vendor by least squares.

    Uses clean trips at the metered rate, excluding outliers above `max_miles` or `max_fare`. The
    closed-form solution needs only means and covariances, so one aggregation fits all vendors.
    The estimates are null when the solution is not unique.
    """
    metered_trips = trips.filter(
        is_clean()
        & (F.col("RatecodeID") == METERED_RATE)
        & (F.col("trip_distance") <= max_miles)
        & (F.col("fare_amount") <= max_fare)
    ).select(
        "VendorID",
        F.col("trip_distance").alias("miles"),
        (duration_seconds() / 60).alias("minutes"),
        F.col("fare_amount").alias("fare"),
    )
    var_miles = F.var_pop("miles")
    var_minutes = F.var_pop("minutes")
    cov_miles_minutes = F.covar_pop("miles", "minutes")
    cov_fare_miles = F.covar_pop("fare", "miles")
    cov_fare_minutes = F.covar_pop("fare", "minutes")
    determinant = var_miles * var_minutes - cov_miles_minutes * cov_miles_minutes
    is_full_rank = determinant > _COLLINEARITY_THRESHOLD * var_miles * var_minutes
    determinant = F.when(
        _has_variance("miles") & _has_variance("minutes") & is_full_rank, determinant
    )

    per_mile = F.try_divide(
        cov_fare_miles * var_minutes - cov_fare_minutes * cov_miles_minutes, determinant
    )
    per_minute = F.try_divide(
        cov_fare_minutes * var_miles - cov_fare_miles * cov_miles_minutes, determinant
    )
    base_fare = (
        F.avg("fare") - per_mile * F.avg("miles") - per_minute * F.avg("minutes")
    )
    residual_variance = (
        F.var_pop("fare") - per_mile * cov_fare_miles - per_minute * cov_fare_minutes
    )
    return (
        metered_trips.groupBy("VendorID")
        .agg(
            F.count("*").alias("trips"),
            base_fare.alias("base_fare"),
            per_mile.alias("per_mile"),
            per_minute.alias("per_minute"),
            F.sqrt(
                F.when(residual_variance < 0, 0.0).otherwise(residual_variance)
            ).alias("rmse"),
        )
        .filter(F.col("trips") >= min_trips)
    )
