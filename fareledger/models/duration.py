"""Predict trip duration from the pickup zone, dropoff zone and pickup time.

Log duration is modelled as a time-of-day baseline plus effects for the origin, destination, zone
pair and direction. Each effect is shrunk towards zero, so a route with few or no trips falls back
on its zone-level estimates.
"""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareledger.functions.clock import HOURS_PER_DAY, is_weekend, timestamp_ntz_lit
from fareledger.functions.columns import array_literal, is_true, sum_columns
from fareledger.functions.numbers import sum_or_zero
from fareledger.functions.trips import duration_seconds
from fareledger.operators.joins import Lookup
from fareledger.schemas import PICKUP, ROUTE_COLUMNS
from fareledger.sources import files
from fareledger.trips.cleaning import is_clean
from fareledger.workspace import checkpoint

logger = logging.getLogger(__name__)

FIRST_PREDICTED_DAY = datetime(2016, 3, 1)

# One context per combination of intra-zone flag, weekend flag and hour of day.
_NUM_TRIP_CONTEXTS = 2 * 2 * HOURS_PER_DAY
# Shrinkage pseudocounts: each acts as this many extra trips with zero residual from the fallback.
_SITUATION_PRIOR = 3
_ZONE_PRIOR = 5
_PAIR_PRIOR = 0.3
_DIRECTION_PRIOR = 10


def _is_intra_zone() -> Column:
    return is_true(F.col("PULocationID") == F.col("DOLocationID"))


def _trip_context_index() -> Column:
    group_index = 2 * _is_intra_zone().cast("int") + is_weekend(PICKUP).cast("int")
    return group_index * HOURS_PER_DAY + F.hour(PICKUP)


@dataclass(frozen=True)
class DurationModel:
    """An additive model of log trip duration.

    `baselines` holds a log duration per trip context. `routes` holds each route's trip count
    (`trips`) and its sum of residuals from the baselines (`excess`).
    """

    baselines: list[float]
    routes: DataFrame

    @classmethod
    def fit(cls, trips: DataFrame) -> "DurationModel":
        """Fit the model on the clean rows of `trips` in a single pass."""
        route_context_stats = checkpoint(
            trips.filter(is_clean())
            .groupBy(*ROUTE_COLUMNS, _trip_context_index().alias("situation"))
            .agg(
                F.count("*").alias("trips"),
                F.sum(F.log(duration_seconds())).alias("logs"),
            )
        )
        context_stats = (
            route_context_stats.groupBy("situation")
            .agg(*sum_columns(["trips", "logs"]))
            .collect()
        )
        global_mean = sum(row.logs for row in context_stats) / max(
            sum(row.trips for row in context_stats), 1
        )
        baselines = [global_mean] * _NUM_TRIP_CONTEXTS
        for context, n_trips, log_sum in context_stats:
            baselines[context] += (log_sum - n_trips * global_mean) / (
                n_trips + _SITUATION_PRIOR
            )
        residual = (
            F.col("logs")
            - F.col("trips") * array_literal(baselines)[F.col("situation")]
        )
        routes = route_context_stats.groupBy(*ROUTE_COLUMNS).agg(
            *sum_columns(["trips"]), F.sum(residual).alias("excess")
        )
        return cls(baselines, routes)

    def _effects(self, requested_routes: DataFrame) -> DataFrame:
        """Compute the `effect` of every known or requested route.

        Each window partition holds at most one row per other zone.
        """
        routes = (
            self.routes.unionByName(requested_routes, allowMissingColumns=True)
            .groupBy(*ROUTE_COLUMNS)
            .agg(
                sum_or_zero("trips").alias("trips"),
                sum_or_zero("excess").alias("excess"),
            )
            .withColumn("effect", F.lit(0.0))
        )
        residual = F.col("excess") - F.col("trips") * F.col("effect")
        pair_keys = [
            F.least(*ROUTE_COLUMNS),
            F.greatest(*ROUTE_COLUMNS),
            _is_intra_zone(),
        ]
        for keys, prior in (
            (["PULocationID", _is_intra_zone()], _ZONE_PRIOR),
            (["DOLocationID", _is_intra_zone()], _ZONE_PRIOR),
            (pair_keys, _PAIR_PRIOR),
        ):
            window = Window.partitionBy(*keys)
            group_effect = F.sum(residual).over(window) / (
                F.sum("trips").over(window) + prior
            )
            routes = routes.withColumn("effect", F.col("effect") + group_effect)
        direction_effect = residual / (F.col("trips") + _DIRECTION_PRIOR)
        return routes.select(
            *ROUTE_COLUMNS, (F.col("effect") + direction_effect).alias("effect")
        )

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add `predicted_seconds`, using only the pickup time and the two zones."""
        effects = Lookup.of(self._effects(trips.select(*ROUTE_COLUMNS)))
        seconds = F.exp(
            array_literal(self.baselines)[_trip_context_index()] + F.col("effect")
        )
        return (
            effects.join(trips, ROUTE_COLUMNS)
            .withColumn("predicted_seconds", seconds)
            .drop("effect")
        )


def train_and_predict(
    trips: DataFrame, folder: str, first_predicted_day: datetime = FIRST_PREDICTED_DAY
) -> DataFrame:
    """Train on clean trips before `first_predicted_day` and predict the remaining clean trips.

    Error metrics for the test set are logged and saved in `folder`.
    """
    is_training = F.col(PICKUP) < timestamp_ntz_lit(first_predicted_day)
    test_df = trips.filter(is_clean() & ~is_training).select(
        PICKUP, *ROUTE_COLUMNS, duration_seconds().alias("actual_seconds")
    )
    predictions = DurationModel.fit(trips.filter(is_training)).predict(test_df)
    error = F.col("predicted_seconds") - F.col("actual_seconds")
    metrics = predictions.agg(
        F.count("*").alias("trips"),
        F.avg("actual_seconds").alias("mean_actual_seconds"),
        F.avg(F.abs(error)).alias("mean_absolute_error"),
        F.avg(error).alias("mean_error"),
    ).first()
    logger.info("duration model: %s", metrics)
    files.write_json(
        trips.sparkSession, f"{folder}/duration_error.json", metrics.asDict()
    )
    return predictions
