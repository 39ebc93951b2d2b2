"""Streaming results match batch results regardless of arrival order, batching and restarts."""

import os
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fareledger.queries import streams
from fareledger.schemas import WALLET_SCHEMA
from fareledger.streaming import trips as trip_streams
from fareledger.streaming.sinks import AppendTable, UpsertTable
from fareledger.streaming.trips import CleanTripStream, ZoneDemandStream
from fareledger.streaming.wallet import (
    CashoutAlertStream,
    DetectorMetricsStream,
    SenderExposureStream,
)
from fareledger.trips.cleaning import clean_trips
from tests.compare import (
    assert_results_equal,
    get_physical_plan,
    collect_rows,
    collect_sorted_rows,
    run_duckdb_query,
)
from tests.rows import to_arrow_table, make_transaction

STREAMS = {
    CleanTripStream: ("taxi_trips", streams.STREAM_CLEAN_TRIPS_SQL),
    ZoneDemandStream: ("taxi_trips", streams.STREAM_ZONE_HOURLY_DEMAND_SQL),
    DetectorMetricsStream: ("wallet_log", streams.STREAM_DETECTOR_METRICS_SQL),
    SenderExposureStream: ("wallet_log", streams.STREAM_SENDER_EXPOSURE_SQL),
    CashoutAlertStream: ("wallet_log", streams.STREAM_CASHOUT_ALERTS_SQL),
}


class FileStreamHarness:
    """Manage a file source directory and create a new stream instance for each run."""

    def __init__(self, spark, folder: Path, stream_type):
        self.folder = folder / "inbox"
        self.folder.mkdir()
        self.stream = lambda: stream_type(spark, str(self.folder), str(folder / "out"))

    def put(self, table) -> None:
        pq.write_table(
            table, self.folder / f"{len(list(self.folder.iterdir()))}.parquet"
        )

    def take_in(self, *transactions) -> list[tuple]:
        self.put(to_arrow_table(list(transactions), WALLET_SCHEMA))
        return collect_sorted_rows(self.stream().catch_up())


@pytest.mark.parametrize("stream_type", STREAMS)
def test_stream_matches_batch_after_out_of_order_input_restarts_and_replay(
    spark, awkward_dir, tmp_path, monkeypatch, stream_type
):
    monkeypatch.setattr(UpsertTable, "MAX_FOLDERS", 2)
    table_name, sql = STREAMS[stream_type]
    table = run_duckdb_query(f"FROM {table_name}", awkward_dir)
    first_split, *later_splits = np.array_split(
        np.random.default_rng(7).permutation(len(table)), 4
    )
    harness = FileStreamHarness(spark, tmp_path, stream_type)
    harness.put(table.take(first_split))
    harness.stream().catch_up()
    for row_indices in later_splits:
        harness.put(table.take(row_indices))

    def fail_after(write):
        def write_then_fail(*args):
            write(*args)
            raise RuntimeError("stopped in the middle of a batch")

        return write_then_fail

    def clean_trips_with_failure(trips_df):
        failure = F.when(
            F.col("PULocationID") == 3, F.raise_error("stopped in the middle")
        )
        return clean_trips(trips_df).withColumn(
            "VendorID", failure.otherwise(F.col("VendorID"))
        )

    with monkeypatch.context() as patch:
        patch.setattr(trip_streams, "clean_trips", clean_trips_with_failure)
        for sink in AppendTable, UpsertTable:
            if sink is AppendTable or stream_type is not CashoutAlertStream:
                patch.setattr(sink, "write", fail_after(sink.write))
        with pytest.raises(StreamingQueryException, match="stopped in the middle"):
            harness.stream().catch_up(files_per_batch=1)
    assert_results_equal(
        harness.stream().catch_up(files_per_batch=1), run_duckdb_query(sql, awkward_dir)
    )


@pytest.mark.parametrize("stream_type", STREAMS)
def test_stream_without_input_files_returns_empty_result(spark, tmp_path, stream_type):
    assert FileStreamHarness(spark, tmp_path, stream_type).stream().catch_up().isEmpty()


def test_running_stream_updates_result_as_files_arrive(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, DetectorMetricsStream)
    query = harness.stream().start(every="100 milliseconds")
    try:
        for n_files in (1, 2):
            pq.write_table(
                to_arrow_table([make_transaction()], WALLET_SCHEMA),
                tmp_path / f"{n_files}.parquet",
            )
            (harness.folder / f"{n_files}.parquet").hardlink_to(
                tmp_path / f"{n_files}.parquet"
            )
            while (
                sum(progress.numInputRows for progress in query.recentProgress)
                < n_files
            ):
                query.processAllAvailable()
            assert collect_rows(
                harness.stream().result().select("day", "transactions")
            ) == [(1, n_files)]
    finally:
        query.stop()


def test_file_with_old_modification_time_is_not_skipped(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, DetectorMetricsStream)
    harness.take_in(make_transaction())
    harness.put(to_arrow_table([make_transaction()], WALLET_SCHEMA))
    os.utime(harness.folder / "1.parquet", (0, 0))
    assert collect_rows(harness.stream().catch_up().select("transactions")) == [(2,)]


def test_exposure_uses_decimal_sums_and_updates_alert_on_late_data(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, SenderExposureStream)
    amounts = {5: 999_999.4, 6: 0.3, 7: 0.3}
    assert 999_999.4 + 0.3 + 0.3 > 1_000_000
    at_threshold = harness.take_in(
        *(make_transaction("A", step=s, amount=x) for s, x in amounts.items())
    )
    assert at_threshold == [("A", 3, 1e6, 7, None)]
    assert harness.take_in(make_transaction("A", step=1, amount=0.5)) == [
        ("A", 4, 1e6 + 0.5, 7, 6)
    ]
    assert harness.take_in(make_transaction("A", step=6, amount=-2.0)) == [
        ("A", 5, 1e6 - 1.5, 7, None)
    ]


def test_cashout_alert_is_emitted_once_after_both_join_sides_arrive(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, CashoutAlertStream)
    transfer = make_transaction("victim", "mule", step=1)
    cashout = make_transaction("mule", None, step=25, type="CASH_OUT")
    alert = ("victim", "mule", 100.0, 1, 25)
    assert (
        harness.take_in(cashout, cashout | {"step": 26}, make_transaction(step=744))
        == []
    )
    assert harness.take_in(transfer, transfer | {"nameOrig": None}) == [alert]
    assert harness.take_in(transfer, cashout) == [alert]


def test_sender_total_handles_very_large_and_very_small_amounts(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, SenderExposureStream)
    harness.take_in(
        make_transaction("large", amount=1e26), make_transaction("small", amount=1e6)
    )
    later_rows = make_transaction("large", step=2, amount=5.0), make_transaction(
        "small", step=2, amount=1e-13
    )
    assert harness.take_in(*later_rows, make_transaction("tiny", amount=1e-13)) == [
        ("large", 2, 1e26, 2, 1),
        ("small", 2, 1e6, 2, 2),
        ("tiny", 1, 1e-13, 1, None),
    ]


@pytest.mark.parametrize("stream_type", [SenderExposureStream, CashoutAlertStream])
def test_small_batch_reads_one_bucket_and_shuffles_only_matching_keys(
    spark, tmp_path, monkeypatch, stream_type
):
    harness = FileStreamHarness(spark, tmp_path, stream_type)
    for step in 1, 2:
        harness.take_in(
            *(make_transaction(f"C{n}", f"C{n}", step) for n in range(2000))
        )
    original_before = UpsertTable.before
    state_reads = []

    def spy_before(table, batch_id, only=None):
        state_df = original_before(table, batch_id, only)
        if only is not None:
            bucket_dirs = {
                Path(file).parent.name
                for file in state_df.inputFiles()
                if "/out/" in file
            }
            state_reads.append(
                (bucket_dirs, get_physical_plan(state_df), state_df.count())
            )
        return state_df

    monkeypatch.setattr(UpsertTable, "before", spy_before)
    harness.take_in(make_transaction("C7", "C8", 3, type="CASH_OUT"))
    ((buckets, plan, n_rows),) = state_reads
    assert len(buckets) == 1 and 1 <= n_rows <= 2
    assert (
        "LeftSemi"
        in plan.partition("FileScan")[0].rpartition("Exchange hashpartitioning")[2]
    )
    assert len(list(tmp_path.glob("out/*/batch=1/bucket=*"))) == 8
    assert {
        bucket_dir.name for bucket_dir in tmp_path.glob("out/*/batch=2/bucket=*")
    } == buckets


def test_only_buckets_exceeding_max_folders_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(UpsertTable, "MAX_FOLDERS", 2)
    table = UpsertTable(
        spark, str(tmp_path), StructType.fromDDL("key int, value int"), ["key"]
    )
    for batch_id, key in enumerate(["NULL", 1, 1, 1, 1]):
        table.write(
            spark.sql(f"SELECT CAST({key} AS INT) AS key, {batch_id} AS value"),
            batch_id,
        )
    assert collect_sorted_rows(table.read()) == [(None, 0), (1, 4)]
    scanned_batches = {Path(file).parents[1].name for file in table.read().inputFiles()}
    assert scanned_batches == {"batch=0", "batch=3", "batch=4"}


def test_uncommitted_batch_is_not_read(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), spark.range(0).schema)
    table.write(spark.range(1), 0)
    (tmp_path / "batch=1").mkdir()
    pq.write_table(spark.range(5).toArrow(), tmp_path / "batch=1" / "part-0.parquet")
    assert collect_rows(table.read()) == [(0,)]
