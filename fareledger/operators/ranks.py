"""Running totals and exact quantiles over groups too large for one task.

Both operate on value counts: one row per group and distinct non-null value. Counting first lets
Spark partially aggregate equal values before the shuffle, however many rows share them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fareledger.functions.columns import all_not_null, sum_columns
from fareledger.operators.skew import Salting
from fareledger.workspace import checkpoint

_POSITION_COL = "_place"
_RANGE_COL = "_range"


def running_totals(
    counts: DataFrame, keys: Sequence[str], value: str, measures: Sequence[str]
) -> DataFrame:
    """Add `<measure>_so_far` (up to and including the row's value) and `<measure>_total`.

    The counts are range-partitioned evenly, regardless of group size. Each range is summed in its
    own task and offset by the total of the preceding ranges, so the per-group window processes only
    one row per range.
    """
    range_keys = [*keys, _RANGE_COL]
    # Checkpoint to pin the range boundaries, which Spark would resample on each evaluation.
    partitioned = checkpoint(
        counts.repartitionByRange(*keys, value).withColumn(
            _RANGE_COL, F.spark_partition_id()
        )
    )
    range_totals = partitioned.groupBy(*range_keys).agg(*sum_columns(measures))
    # An offset row has a null value, so it sorts first within its range.
    offsets = window_totals(range_totals, keys, _RANGE_COL, measures).withColumns(
        {m: F.col(f"{m}_so_far") - F.col(m) for m in measures}
    )
    range_window = Window.partitionBy(*range_keys).orderBy(F.asc_nulls_first(value))
    return (
        partitioned.unionByName(offsets, allowMissingColumns=True)
        .withColumns(
            {f"{m}_so_far": F.sum(m).over(range_window) for m in measures}
            | {f"{m}_total": F.max(f"{m}_total").over(range_window) for m in measures}
        )
        .filter(all_not_null(value))
        .drop(_RANGE_COL)
    )


def window_totals(
    counts: DataFrame, keys: Sequence[str], value: str, measures: Sequence[str]
) -> DataFrame:
    """Compute `running_totals` with one task per group, for a `value` with a small fixed range."""
    running_window = Window.partitionBy(*keys).orderBy(value)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts.select(
        "*",
        *(F.sum(m).over(running_window).alias(f"{m}_so_far") for m in measures),
        *(F.sum(m).over(full_window).alias(f"{m}_total") for m in measures),
    )


def min_gaps_between_sides(
    points: DataFrame,
    keys: Sequence[str],
    side: str,
    value: str,
    extra_cols: Sequence[str] = (),
    salting: Salting | None = None,
) -> DataFrame:
    """Return each group's minimum `gap` between a value on one `side` and a value on the other.

    The minimum occurs between adjacent rows in sort order, so no cross join is needed. The result
    also has the group's `min_<name>` and `max_<name>` for `side` and each of `extra_cols`.

    A non-skewed group is sorted in one task, without a shuffle if it is already partitioned by key.
    The distinct points of hot keys are range-partitioned evenly, and only each range's first and
    last points are compared across ranges. Hot keys are detected first unless `salting` is provided.
    """
    is_hot = (salting or Salting.measure(points, keys)).is_hot()
    points = points.select(*keys, value, side, *extra_cols)
    point = F.struct(value, side)
    min_max_specs = [
        (f"{prefix}_{column}", agg_func, column)
        for column in (side, *extra_cols)
        for prefix, agg_func in (("min", F.min), ("max", F.max))
    ]

    def compute_gap(lower: Column, upper: Column) -> Column:
        return F.when(lower[side] != upper[side], F.abs(upper[value] - lower[value]))

    def compute_lag_gap(window: WindowSpec) -> Column:
        return compute_gap(
            F.struct(*(F.lag(c).over(window).alias(c) for c in (value, side))), point
        )

    # A window reuses the sorted rows, whereas `groupBy` would build a hash table of all groups.
    group_window = Window.partitionBy(*keys).orderBy(value, side)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    non_skewed_gaps = (
        points.filter(~is_hot)
        .withColumns(
            {
                "gap": compute_lag_gap(group_window),
                _POSITION_COL: F.row_number().over(group_window),
            }
        )
        .select(
            *keys,
            _POSITION_COL,
            F.min("gap").over(full_window).alias("gap"),
            *(
                agg_func(column).over(full_window).alias(name)
                for name, agg_func, column in min_max_specs
            ),
        )
        .filter(F.col(_POSITION_COL) == 1)
        .drop(_POSITION_COL)
    )

    hot_points = checkpoint(points.filter(is_hot).distinct())
    range_window = Window.partitionBy(*keys, _RANGE_COL).orderBy(value, side)
    cross_range_window = Window.partitionBy(*keys).orderBy(_RANGE_COL)
    return non_skewed_gaps.unionByName(
        hot_points.repartitionByRange(*keys, value, side)
        .withColumn(_RANGE_COL, F.spark_partition_id())
        .withColumn("gap", compute_lag_gap(range_window))
        .groupBy(*keys, _RANGE_COL)
        .agg(
            F.min("gap").alias("inside"),
            F.min(point).alias("first"),
            F.max(point).alias("last"),
            *(agg_func(column).alias(name) for name, agg_func, column in min_max_specs),
        )
        .withColumn(
            "across",
            compute_gap(F.lag("last").over(cross_range_window), F.col("first")),
        )
        .groupBy(*keys)
        .agg(
            F.min(F.least("inside", "across")).alias("gap"),
            *(agg_func(name).alias(name) for name, agg_func, _ in min_max_specs),
        )
    )


def quantile(value: str, count_col: str, p: float) -> Column:
    """Return an aggregate for a group's exact `p` quantile, over value counts with running totals.

    Interpolates linearly at the zero-based position p * (n - 1) of the n sorted values.
    """
    cumulative_count = F.col(f"{count_col}_so_far")
    position = (F.col(f"{count_col}_total") - 1) * p
    lower = F.min(F.when(cumulative_count > F.floor(position), F.col(value)))
    upper = F.min(F.when(cumulative_count > F.ceil(position), F.col(value)))
    fraction = F.max(position - F.floor(position))
    return F.when(lower == upper, lower).otherwise(lower + fraction * (upper - lower))
