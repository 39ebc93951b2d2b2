"""Tests that joins and windows stay correct and balanced when one key has a third of the rows."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fareledger.operators import joins
from fareledger.operators.joins import Lookup, null_safe_join, salted_join
from fareledger.operators.skew import SALT, Salting, apply_per_key, running_sum
from tests.compare import (
    assert_results_equal,
    collect_column,
    get_physical_plan,
    collect_sorted_rows,
)

NUM_ROWS = 900_000


def make_skewed_df(spark, hot_key, copies=False, rows=NUM_ROWS):
    is_hot = F.col("id") % 3 == 0
    return spark.range(0, rows, 1, 64).select(
        F.when(is_hot, F.lit(hot_key))
        .otherwise(F.col("id").cast("string"))
        .alias("key"),
        F.when(is_hot & F.lit(copies), -1).otherwise(F.col("id")).alias("value"),
    )


@pytest.mark.parametrize(
    "hot_key, copies", [("bulk", False), (None, False), ("bulk", True)]
)
def test_salting_splits_hot_key_into_small_buckets(spark, hot_key, copies):
    df = make_skewed_df(spark, hot_key, copies)
    salted_df = (
        Salting.measure(df, ["key"])
        .scatter(df)
        .filter(F.col("key").eqNullSafe(hot_key))
    )
    bucket_sizes = collect_column(salted_df.groupBy(SALT).count(), "count")
    assert sum(bucket_sizes) == NUM_ROWS / 3
    assert max(bucket_sizes) < NUM_ROWS / 15


def test_salt_bucket_count_scales_with_shuffle_partitions(spark):
    bucket_counts = []
    for num_partitions in 8, 80:
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        bucket_counts += Salting.measure(
            make_skewed_df(session, "bulk"), ["key"]
        ).parts_by_slot.values()
    assert bucket_counts == [6, 54]


def test_salt_bucket_count_is_looked_up_by_index_with_many_hot_slots(spark):
    salting = Salting(("id",), dict.fromkeys(range(0, 4096, 2), 3), n_slots=4096)
    replicated_df = salting.replicate(spark.range(2000))
    assert "element_at" not in get_physical_plan(replicated_df)
    assert set(collect_column(replicated_df.groupBy("id").count(), "count")) == {1, 3}


def test_only_hot_keys_are_replicated(spark):
    df = make_skewed_df(spark, "bulk")
    keys_df = df.filter("value < 30000").select("key").distinct()
    replicated_df = Salting.measure(df, ["key"]).replicate(keys_df)
    assert 1 < replicated_df.count() / keys_df.count() < 1.01


def test_uniform_keys_are_not_salted(spark):
    assert Salting.measure(spark.range(NUM_ROWS), ["id"]).salted_keys == ["id"]


def test_salt_is_deterministic_when_rows_are_reordered(spark):
    df = make_skewed_df(spark, "bulk", rows=150_000)
    salting = Salting.measure(df, ["key"])
    reordered_df = df.sortWithinPartitions(F.desc("value"))
    assert salting.parts_by_slot
    assert salting.scatter(df).exceptAll(salting.scatter(reordered_df)).isEmpty()


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    df = make_skewed_df(spark, None, rows=300)
    lookup_df = df.filter("value < 100").groupBy("key").count()
    assert_results_equal(
        salted_join(df, lookup_df, ["key"], how),
        null_safe_join(df, lookup_df, ["key"], how),
    )


def test_salted_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        salted_join(
            spark.range(3), spark.range(3).select(F.col("id").cast("int")), ["id"]
        )


@pytest.mark.parametrize("hot_key, copies", [("bulk", False), (None, True)])
def test_salted_running_sum_matches_unsalted_window(spark, hot_key, copies):
    period = F.nullif(F.pmod("value", F.lit(50)), F.lit(7))
    df = make_skewed_df(spark, hot_key, copies, rows=60_000).withColumn(
        "period", period
    )
    salted_df = running_sum(df, ["key"], "period", "value", "so_far")
    window_sum = F.sum("value").over(Window.partitionBy("key").orderBy("period"))
    assert_results_equal(salted_df, df.withColumn("so_far", window_sum))
    assert SALT in get_physical_plan(salted_df).partition("Window ")[2].splitlines()[0]


def test_apply_per_key_shuffles_unskewed_keys_once_for_chained_aggregations(spark):
    def count_distinct_per_key(rows):
        return rows.distinct().groupBy("key").count()

    uniform_df = spark.range(1000).select((F.col("id") % 100).alias("key"), "id")
    assert (
        get_physical_plan(
            apply_per_key(uniform_df, ["key"], count_distinct_per_key)
        ).count("Exchange")
        == 1
    )
    skewed_df = make_skewed_df(spark, None, rows=30_000)
    assert_results_equal(
        apply_per_key(skewed_df, ["key"], count_distinct_per_key),
        count_distinct_per_key(skewed_df),
    )


def test_null_join_key_matches_null_but_not_empty_string(spark):
    df = spark.sql("VALUES (NULL, 1), ('', 2) AS rows(key, value)")
    lookup_df = spark.sql("VALUES (CAST(NULL AS STRING), 'found') AS lookup(key, note)")
    assert collect_sorted_rows(null_safe_join(df, lookup_df, ["key"], "left")) == [
        (None, 1, "found"),
        ("", 2, None),
    ]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name_length, is_broadcast", [(10, True), (5000, False)])
def test_lookup_broadcast_depends_on_size_in_bytes(
    spark, monkeypatch, name_length, is_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10_000)
    lookup = Lookup.of(
        spark.range(20).withColumn("name", F.repeat(F.lit("C"), name_length))
    )
    joined_df = lookup.join(spark.range(100), ["id"])
    assert len(joined_df.collect()) == lookup.n_rows == 20
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast


def test_lookup_rejects_columns_whose_size_cannot_be_estimated(spark):
    with pytest.raises(TypeError, match="members"):
        Lookup.of(spark.range(3).select(F.array("id").alias("members")))


@pytest.mark.usefixtures("as_if_large")
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    lookup = Lookup.of(spark.range(0, 200_000, 100))
    candidate_ids = set(
        collect_column(lookup.narrow(spark.range(200_000), ["id"]), "id")
    )
    assert candidate_ids >= set(range(0, 200_000, 100))
    assert len(candidate_ids) < 2000 + 0.02 * 200_000


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("null_is_wanted", [False, True])
def test_bloom_filter_false_positives_remain_unmatched(spark, null_is_wanted):
    df = make_skewed_df(spark, None, copies=True, rows=9000).coalesce(4)
    is_in_lookup = F.col("value").between(-1 if null_is_wanted else 0, 600)
    lookup = Lookup.of(df.filter(is_in_lookup).select("key").distinct())
    assert not lookup.narrow(df.filter(~is_in_lookup), ["key"]).isEmpty()
    assert_results_equal(lookup.matched(df, ["key"]), df.filter(is_in_lookup))
    assert_results_equal(lookup.unmatched(df, ["key"]), df.filter(~is_in_lookup))
