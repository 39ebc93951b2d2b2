"""Exact correlation and drift statistics over the full distributions of trip measures.

Both are computed from value counts, which avoids sorting the individual trips.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareledger.functions.columns import alias_columns, all_not_null
from fareledger.functions.numbers import sum_where
from fareledger.functions.trips import duration_seconds
from fareledger.operators.joins import Lookup
from fareledger.operators.profiling import aggregate_to_rows
from fareledger.operators.ranks import running_totals
from fareledger.sources.literal import literal_table
from fareledger.trips.analysis import SUMMARY_COLUMNS
from fareledger.trips.cleaning import is_clean
from fareledger.workspace import stage


def _value_counts(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    numeric_df = df.select(*keys, *(F.col(name).cast("double") for name in columns))
    unpivoted = numeric_df.unpivot(list(keys), list(columns), "column_name", "value")
    return stage(unpivoted.groupBy(*unpivoted.columns).count(), "values")


def _z_scores(counts: DataFrame) -> DataFrame:
    """Compute the z-score of each value (`pearson`) and of its rank (`spearman`) per column.

    Both scores are null for a constant column.
    """
    count = F.col("count")
    centred_rank = F.col("count_so_far") - (count + F.col("count_total")) / 2
    means = counts.groupBy("column_name").agg(
        (F.sum(count * F.col("value")) / F.sum(count)).alias("mean")
    )
    deviations = {"pearson": F.col("value") - F.col("mean"), "spearman": centred_rank}
    ranked = running_totals(counts, ["column_name"], "value", ["count"])
    centred = stage(
        ranked.join(F.broadcast(means), "column_name").withColumns(deviations), "ranks"
    )

    def weighted_stddev(name: str) -> Column:
        variance = F.sum(count * F.col(name) ** 2) / F.sum(count)
        return F.when(F.count("*") > 1, F.sqrt(variance)).alias(f"{name}_spread")

    stddevs = centred.groupBy("column_name").agg(*map(weighted_stddev, deviations))
    scores = (F.try_divide(name, f"{name}_spread").alias(name) for name in deviations)
    return centred.join(F.broadcast(stddevs), "column_name").select(
        "column_name", "value", *scores
    )


def correlations(df: DataFrame, measures: Mapping[str, Column]) -> DataFrame:
    """Compute the Pearson and exact Spearman correlations for each pair of non-null measures.

    Each coefficient is the mean product of two z-scores, and is null if either measure is constant.
    """
    df = df.select(
        *alias_columns({name: expr.cast("double") for name, expr in measures.items()})
    )
    scores = Lookup.of(_z_scores(_value_counts(df, [], list(measures))))
    for name in measures:
        measure_scores = scores.table.filter(F.col("column_name") == name).drop(
            "column_name"
        )
        lookup = Lookup(measure_scores, scores.n_rows, scores.n_bytes)
        df = lookup.with_names(name, f"{name}_pearson", f"{name}_spearman").join(
            df, [name]
        )

    def pair_aggregates(col_a: str, col_b: str) -> dict[str, Column]:
        return {
            "column_a": F.lit(col_a),
            "column_b": F.lit(col_b),
            "n": F.count("*"),
        } | {
            method: F.try_divide(
                F.sum(F.col(f"{col_a}_{method}") * F.col(f"{col_b}_{method}")),
                F.count("*"),
            )
            for method in ("pearson", "spearman")
        }

    pairs = {
        i: pair_aggregates(*pair) for i, pair in enumerate(combinations(measures, 2))
    }
    return aggregate_to_rows(df, "pair", pairs).drop("pair")


def trip_correlations(trips: DataFrame) -> DataFrame:
    """Correlate duration, fare, passenger count, tip, total and distance across clean trips."""
    measures = {"duration_seconds": duration_seconds()}
    measures |= {name: F.col(name) for name in sorted(SUMMARY_COLUMNS)}
    return correlations(trips.filter(is_clean() & all_not_null("tip_amount")), measures)


def distribution_drift(
    trips: DataFrame, columns: Sequence[str] = SUMMARY_COLUMNS
) -> DataFrame:
    """Compute each column's Kolmogorov-Smirnov `distance` between consecutive `file_month` values.

    `at_value` is the smallest value at which that distance is reached. The empirical CDFs are
    compared as exact fractions. `distance` and `at_value` are null if either month has no non-null
    values in the column.
    """
    counts = _value_counts(trips, ["file_month"], columns)
    months = sorted(
        month for (month,) in counts.select("file_month").dropna().distinct().collect()
    )
    keys = ["file_month", "column_name", "previous_month"]
    comparisons = literal_table(
        trips.sparkSession,
        [
            dict(zip(keys, (str(month), name, str(previous))))
            for previous, month in pairwise(months)
            for name in columns
        ],
        "file_month date, column_name string, previous_month date",
    )
    exploded = comparisons.withColumn(
        "month", F.explode(F.array("file_month", "previous_month"))
    )
    is_current = F.col("month") == F.col("file_month")
    paired_counts = (
        counts.filter(all_not_null("value"))
        .withColumnRenamed("file_month", "month")
        .join(F.broadcast(exploded), ["month", "column_name"])
        .groupBy(*keys, "value")
        .agg(
            sum_where(is_current, "count").alias("n"),
            sum_where(~is_current, "count").alias("m"),
        )
    )
    n, m = (F.col(f"{sample}_total").cast("decimal(19,0)") for sample in "nm")
    scaled_diff = F.abs(F.col("n_so_far") * m - F.col("m_so_far") * n)
    ks_stats = (
        running_totals(paired_counts, keys, "value", ["n", "m"])
        .groupBy(*keys)
        .agg(
            F.max("n_total").alias("n"),
            F.max("m_total").alias("n_previous"),
            F.max(
                F.try_divide(scaled_diff.cast("double"), (n * m).cast("double"))
            ).alias("distance"),
            F.min(F.when(n * m > 0, F.struct(-scaled_diff, "value")))["value"].alias(
                "at_value"
            ),
        )
    )
    return comparisons.join(ks_stats, keys, "left").fillna(0, ["n", "n_previous"])
