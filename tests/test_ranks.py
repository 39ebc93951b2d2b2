"""Tests comparing running totals and exact quantiles with NumPy."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from fareledger.operators.ranks import (
    min_gaps_between_sides,
    quantile,
    running_totals,
    window_totals,
)
from tests.compare import get_physical_plan, collect_rows

pytestmark = pytest.mark.usefixtures("as_if_large")

PROBABILITIES = (0.0, 0.25, 0.5, 0.9, 1.0)


@pytest.fixture(scope="module")
def samples():
    rng = np.random.default_rng(3)
    return {
        "wide": rng.normal(size=2000) * 10.0 ** rng.integers(-9, 9, 2000),
        "narrow": 1 + rng.random(501) * 1e-9,
        "tied": np.concatenate([np.full(1000, 52.0), rng.integers(-5, 99, 2000)]),
        "single": np.array([4.5]),
        None: np.array([-1.0, 0.0, 0.0, 2.0]),
    }


@pytest.fixture(scope="module")
def counts(spark, samples):
    pdf = pd.concat(
        pd.DataFrame({"group": g, "value": values}) for g, values in samples.items()
    )
    df = spark.createDataFrame(pa.Table.from_pandas(pdf, preserve_index=False))
    return df.groupBy("group", "value").count()


@pytest.mark.parametrize("totals", [running_totals, window_totals])
def test_quantiles_are_exact(samples, counts, totals):
    totals_df = totals(counts, ["group"], "value", ["count"])
    quantile_exprs = [quantile("value", "count", p) for p in PROBABILITIES]
    rows = collect_rows(totals_df.groupBy("group").agg(*quantile_exprs))
    assert len(rows) == len(samples)
    for group, *quantiles in rows:
        assert quantiles == pytest.approx(
            np.quantile(samples[group], PROBABILITIES), rel=1e-12
        )


def test_running_totals_without_partition_keys(samples, counts):
    values = samples["wide"]
    totals_df = running_totals(counts.where("group = 'wide'"), [], "value", ["count"])
    rows = collect_rows(totals_df.select("value", "count_so_far", "count_total"))
    assert sorted(rows) == [
        (x, (values <= x).sum(), len(values)) for x in np.unique(values)
    ]


def test_min_gaps_match_brute_force_for_skewed_and_unskewed_groups(spark, samples):
    pdf = pd.concat(
        pd.DataFrame({"group": group, "value": values, "number": range(len(values))})
        for group, values in samples.items()
    )
    points_df = spark.createDataFrame(pa.Table.from_pandas(pdf, preserve_index=False))
    points_df = points_df.withColumn("side", points_df["number"] % 2)
    gaps_df = min_gaps_between_sides(points_df, ["group"], "side", "value", ["number"])
    gaps_df = gaps_df.select("group", "gap", "max_number")
    assert {group: actual for group, *actual in collect_rows(gaps_df)} == {
        group: [
            min(abs(values[::2, None] - values[1::2]).flat, default=None),
            len(values) - 1,
        ]
        for group, values in samples.items()
    }
    assert (
        "rangepartitioning" in get_physical_plan(gaps_df).partition("Initial Plan")[0]
    )
