"""Single-pass approximate aggregations that shuffle mergeable sketches instead of rows.

A large table has hundreds of thousands of input partitions, each with its own sketch. These are
merged in two stages, first within `MERGE_BUCKETS` buckets, so that no task receives them all.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MERGE_BUCKETS = 256

# Rank error of about 0.02% at 99% confidence.
_QUANTILE_SKETCH_SIZE = 16384
# 2 ** 14 registers give a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14
# A frequent-items sketch with m counters has a count error of at most 3.5 / m of all rows.
_FREQUENT_ITEMS_ERROR = 3.5


def _lane() -> Column:
    return (F.spark_partition_id() % MERGE_BUCKETS).alias("_lane")


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    percentiles: Sequence[int],
) -> DataFrame:
    """Return the exact value count `n` and an `estimate` per group, column and percentile.

    The estimate is one of the input values, with a rank well within 0.1% of the requested rank.
    """
    partial_sketches = df.groupBy(*keys, _lane()).agg(
        *(
            F.kll_sketch_agg_double(
                F.col(name).cast("double"), _QUANTILE_SKETCH_SIZE
            ).alias(name)
            for name in columns
        )
    )
    sketches = (
        partial_sketches.unpivot(list(keys), list(columns), "column_name", "sketch")
        .groupBy(*keys, "column_name")
        .agg(F.kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch"))
    )
    n = F.kll_sketch_get_n_double("sketch")
    ranks = F.lit([percentile / 100 for percentile in percentiles])
    estimates = sketches.withColumns(
        {
            "n": n,
            "estimates": F.when(
                n > 0, F.kll_sketch_get_quantile_double("sketch", ranks)
            ),
        }
    )
    exploded_percentiles = F.posexplode(F.lit(list(percentiles))).alias(
        "position", "percentile"
    )
    return estimates.select("*", exploded_percentiles).select(
        *keys,
        "column_name",
        "percentile",
        "n",
        F.get("estimates", "position").alias("estimate")
    )


def approx_rolling_distinct(
    df: DataFrame, period: str, columns: Sequence[str], span: int
) -> DataFrame:
    """Estimate the number of distinct non-null values across `columns`, per integer `period`.

    Returns the period's exact `n_rows` and estimates for the period itself (`in_period`), the last
    `span` periods (`in_span`) and all periods so far (`to_date`). The windows process one sketch
    per period.
    """
    # Hash the values first, because HLL sketches ignore empty strings.
    hashes = [F.when(F.col(name).isNotNull(), F.xxhash64(name)) for name in columns]
    exploded = df.select(period, F.posexplode(F.array(*hashes)).alias("side", "member"))
    partial_sketches = exploded.groupBy(period, _lane()).agg(
        F.count_if(F.col("side") == 0).alias("n_rows"),
        F.hll_sketch_agg("member", _DISTINCT_SKETCH_BITS).alias("sketch"),
    )
    merged = F.hll_union_agg("sketch")
    period_sketches = partial_sketches.groupBy(period).agg(
        F.sum("n_rows").alias("n_rows"), merged.alias("sketch")
    )
    running_window = Window.orderBy(period)
    return period_sketches.select(
        period,
        "n_rows",
        F.hll_sketch_estimate("sketch").alias("in_period"),
        F.hll_sketch_estimate(
            merged.over(running_window.rangeBetween(1 - span, 0))
        ).alias("in_span"),
        F.hll_sketch_estimate(merged.over(running_window)).alias("to_date"),
    )


def approx_heavy_hitters(df: DataFrame, column: str, min_support: float) -> DataFrame:
    """Find the values that make up more than a `min_support` fraction of `column`, ignoring nulls.

    Regardless of row order, every such value is reported, none below half that fraction is, and the
    error in `estimated_count` is less than a quarter of that fraction. `total` is exact.
    """
    n_counters = F.lit(math.ceil(_FREQUENT_ITEMS_ERROR / (min_support / 5)))
    max_items = F.lit(math.ceil(2 / min_support))
    partial_sketches = (
        df.filter(F.col(column).isNotNull())
        .groupBy(_lane())
        .agg(
            F.count("*").alias("total"),
            F.call_function("approx_top_k_accumulate", F.col(column), n_counters).alias(
                "sketch"
            ),
        )
    )
    # Group by a constant so that empty partitions yield no sketch; combining empty input would fail.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.sum("total").alias("total"),
        F.call_function("approx_top_k_combine", F.col("sketch"), n_counters).alias(
            "sketch"
        ),
    )
    top_k = F.call_function("approx_top_k_estimate", F.col("sketch"), max_items)
    return (
        merged.select(F.inline(top_k).alias(column, "estimated_count"), "total")
        .filter(F.col("estimated_count") > F.col("total") * (0.75 * min_support))
        .orderBy(F.desc("estimated_count"), column)
    )
