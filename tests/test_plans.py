"""Tests for multi-step pipelines: outputs, idempotent reruns and crash recovery."""

from contextlib import contextmanager
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from fareledger.operators import joins
from fareledger.plans import incremental, ingest, publish, reports, upsert
from fareledger.plans.full_run import full_run
from fareledger.queries import all_queries
from fareledger.schemas import TRIP_KEY_COLUMNS, TRIP_SCHEMA
from fareledger.sources import files, tables
from fareledger.sources.monthly import MonthlyTripFiles
from fareledger.sources.parquet import REPLACED, write_parquet
from tests.compare import (
    assert_results_equal,
    collect_column,
    collect_rows,
    collect_sorted_rows,
)
from tests.rows import (
    CSV_HEADER,
    to_arrow_table,
    make_lines_df,
    make_transactions_df,
    make_transaction,
    trip,
    make_trips_df,
)

JANUARY, FEBRUARY, MARCH = (date(2016, month, 1) for month in (1, 2, 3))

# Synthetic CSV records: one valid, one with an invalid flag, and one malformed.
CSV_LINES = [
    CSV_HEADER,
    "1,DEBIT,1.005,C1,2,1,C2,0,1,0,0",
    "2,DEBIT,3,C1,4,1,C2,0,3,2,0",
    "3,DEBIT,n/a",
]


class Stop(Exception):
    """Raised to simulate the job being killed."""


def stop(*_args, **_kwargs):
    raise Stop


def write_one_row_and_stop(df, path, **options):
    write_parquet(df.limit(1), path, **options)
    raise Stop


def list_data_files(folder: Path) -> set[Path]:
    return {path for path in folder.rglob("part-*") if REPLACED not in path.parts}


@contextmanager
def planned(spark, operator: str, naming: str):
    """Capture matching physical plan nodes from the queries executed in the block.

    Yields a list that is populated with node descriptions on exit. A node matches if its name
    starts with `operator` and its description contains `naming`.
    """
    status_store = spark._jsparkSession.sharedState().statusStore()
    matches = []
    as_list = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def get_execution_ids():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return {
            execution.executionId()
            for execution in as_list(status_store.executionsList())
        }

    previous_ids = get_execution_ids()
    yield matches
    for execution_id in get_execution_ids() - previous_ids:
        for node in as_list(status_store.planGraph(execution_id).allNodes()):
            if node.name().startswith(operator) and naming in node.desc():
                matches.append(node.desc())


def capture_table_scans(spark, table: str):
    """Capture the block's Parquet scans of `table` in a list that is populated on exit."""
    return planned(spark, "Scan parquet", table)


@pytest.mark.parametrize(
    "report, as_queries, others",
    [
        (
            "trips_quality_report",
            "zero_passenger_by_vendor no_surcharge_by_hour",
            "zero_distance_examples zero_fare_examples under_a_minute_examples stationary_examples",
        ),
        (
            "trips_analysis_report",
            """numeric_summary fare_per_mile_by_vendor payment_mix trips_by_vendor trips_by_hour
            year_over_year monthly_trend top_fare_hours""",
            "null_counts",
        ),
        (
            "wallet_quality_report",
            "table_summary distinct_flag_pairs prefix_counts length_counts",
            "null_counts short_name_examples zero_amount_examples",
        ),
        (
            "fraud_report",
            """transaction_mix fraud_prevalence detector_metrics fraud_amount_by_type
            fraud_rate_by_type mule_accounts fraud_impact_tiers top_fraud_exposure""",
            "",
        ),
    ],
    ids=["trip quality", "trip analysis", "wallet quality", "fraud"],
)
def test_reports_write_expected_tables(
    spark, awkward_dir, tmp_path, report, as_queries, others
):
    queries = all_queries()
    queries[report](spark, awkward_dir, str(tmp_path))
    for name in as_queries.split():
        assert_results_equal(
            pq.read_table(tmp_path / name), queries[name](spark, awkward_dir)
        )
    for name in others.split():
        assert 1 <= len(pq.read_table(tmp_path / name)) <= 19
    if "null_counts" in others:
        read_source = tables.trips if report.startswith("trips") else tables.wallet_log
        raw = read_source(spark, awkward_dir).toArrow()
        null_counts = {name: raw[name].null_count for name in raw.column_names}
        assert (
            dict(collect_rows(pq.read_table(tmp_path / "null_counts"))) == null_counts
        )
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


# Three of the quality report's scans only fetch example rows and stop early at their limit.
@pytest.mark.parametrize(
    "name, n_scans", [("trips_analysis_report", 2), ("full_run", 4 + 3)]
)
def test_reports_share_trip_table_scans(spark, small_dir, name, n_scans):
    with capture_table_scans(spark, "taxi_trips.parquet") as scans:
        all_queries()[name](spark, small_dir).collect()
    assert len(scans) == n_scans


def test_republishing_trips_overwrites_output_and_audit_counts(spark, tmp_path):
    publish.publish_clean_trips(make_trips_df(spark, [trip()] * 5), str(tmp_path))
    second_df = make_trips_df(
        spark, [trip(VendorID=2), trip(VendorID=2), trip(fare_amount=0.0)]
    )
    assert collect_column(
        publish.publish_clean_trips(second_df, str(tmp_path)), "VendorID"
    ) == [2, 2]
    audit = files.read_json(spark, f"{tmp_path}/{publish.CLEANING_AUDIT}")
    assert (audit["rows_before"], audit["bad_fare"], audit["rows_after"]) == (3, 1, 2)


def test_csv_conversion_quarantines_malformed_lines_and_reports_invalid_flags(
    spark, tmp_path
):
    for _ in range(2):
        cleaned_df = publish.lines_to_parquet(
            make_lines_df(spark, CSV_LINES), str(tmp_path)
        )
    assert collect_sorted_rows(cleaned_df.select("amount", "isFraud")) == [
        (1.01, False),
        (3.0, True),
    ]
    quarantined = collect_rows(pq.read_table(tmp_path / publish.QUARANTINE))
    assert quarantined == [(4, CSV_LINES[3], 3, "too_few_fields", None)]
    assert collect_rows(pq.read_table(tmp_path / publish.INVALID_FLAGS)) == [
        ("isFraud", 2, 1)
    ]


def test_quarantine_records_source_file_and_line_number_across_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    # These malformed lines are synthetic.
    malformed = {
        ("large.csv", 3): ('1,"a,b",n/a,C1,x,1,C2,0,1,0,0', 11, "bad_number", "amount"),
        ("large.csv", 250): (f"{CSV_LINES[1]},", 12, "too_many_fields", None),
        ("large.csv", 400): ('1,DE"BIT', None, "stray_quote", None),
        ("small.csv", 3): ("cut", 1, "too_few_fields", None),
    }
    (tmp_path / "in").mkdir()
    for name, repeats in ("large.csv", 100), ("small.csv", 1):
        valid_lines = enumerate(
            [CSV_HEADER, CSV_LINES[1], CSV_LINES[2], ""] * repeats, start=1
        )
        lines = [
            malformed.get((name, line_number), [line])[0]
            for line_number, line in valid_lines
        ]
        (tmp_path / "in" / name).write_text("\n".join(lines))
    publish.csv_to_parquet(session, f"{tmp_path}/in", str(tmp_path))
    assert (
        len(set(pq.read_table(tmp_path / publish.WALLET_RECORDS)["split"].to_pylist()))
        > 10
    )
    quarantined = collect_rows(pq.read_table(tmp_path / publish.QUARANTINE))
    assert {(Path(row[0]).name, row[1]): row[2:] for row in quarantined} == malformed


def test_validation_reports_repaired_and_rejected_rows_and_is_idempotent(
    spark, tmp_path
):
    rows = [
        make_transaction(" c1 ", "m2", type="cash-out "),
        make_transaction(),
        make_transaction(step=745, type="x"),
    ]
    rows += [
        make_transaction("C1\n"),
        make_transaction(recipient="\u04212"),
        make_transaction(isFraud=None),
    ]
    validated_df = publish.publish_valid_wallet(
        make_transactions_df(spark, rows), str(tmp_path)
    )
    assert collect_sorted_rows(
        validated_df.select("reject_reason", "repaired", "type", "nameOrig")
    ) == [
        (None, False, "TRANSFER", "C1000"),
        (None, True, "CASH_OUT", "C1"),
        ("flags", False, "TRANSFER", "C1000"),
        ("nameDest", False, "TRANSFER", "C1000"),
        ("nameOrig", False, "TRANSFER", "C1\n"),
        ("step", True, "X", "C1000"),
    ]
    report_path = f"{tmp_path}/{publish.VALIDATION_COUNTS}"
    rejected = dict.fromkeys(["step", "nameOrig", "nameDest", "flags"], 1)
    assert files.read_json(spark, report_path) == {
        "valid": 2,
        "repaired": 2,
        "rejected": rejected,
    }

    published_df = spark.createDataFrame(pq.read_table(tmp_path / publish.VALID_WALLET))
    publish.publish_valid_wallet(published_df, str(tmp_path))
    assert files.read_json(spark, report_path) == {
        "valid": 2,
        "repaired": 0,
        "rejected": {},
    }


def test_ingest_folder_validates_schema_per_batch(spark, tmp_path):
    valid = to_arrow_table([trip(), trip(passenger_count=0)], TRIP_SCHEMA)
    drifted = valid.set_column(3, "Passenger_count", pa.array([1.5, 0.5]))
    input_files = {
        "a b+.1": valid,
        "b.1": valid,
        "b.2": drifted,
        "c.1": valid,
        "c.2": valid.drop("extra"),
    }
    (tmp_path / "in").mkdir()
    for name, table in input_files.items():
        pq.write_table(table, tmp_path / "in" / f"{name}.parquet")
    assert collect_sorted_rows(
        ingest.ingest_folder(spark, f"{tmp_path}/in", str(tmp_path))
    ) == [
        ("a b+", "unchanged", 0, 0, 0, 2, 2, 1),
        ("b", "conformed", 0, 1, 1, 4, 4, 2),
        ("c", "rejected", 1, 0, 0, 4, 0, 0),
    ]
    ((path, missing_columns),) = collect_rows(
        pq.read_table(tmp_path / ingest.REJECTED_FILES)
    )
    assert (Path(path).name, missing_columns) == ("c.2.parquet", ["extra"])

    (tmp_path / "in" / "d.parquet").write_text("made up, and not Parquet")
    with pytest.raises(PythonException, match="d.parquet is not a Parquet file"):
        ingest.ingest_folder(spark, f"{tmp_path}/in", str(tmp_path))
    assert len(pq.read_table(tmp_path / ingest.INGESTED_TRIPS)) == 6


def test_batch_union_reports_schema_drift(spark, small_dir, tmp_path):
    all_queries()["trips_union_drifted"](spark, small_dir, str(tmp_path))
    report = files.read_json(spark, f"{tmp_path}/{publish.SCHEMA_DRIFT}")
    assert report["monthly"] == []
    assert {drift["stored_name"]: drift["stored_type"] for drift in report["late"]} == {
        "VendorID": "int",
        "passenger_count": "double",
        "RatecodeID": "double",
        "payment_type": "int",
        "congestion_surcharge": "int",
        "Airport_fee": "double",
    }


def test_full_run_resumes_after_crash_and_reprocesses_changed_input(
    spark, tmp_path, monkeypatch
):
    output_dir = tmp_path / "out"
    csv_path = tmp_path / "export.csv"
    csv_path.write_text("\n".join(CSV_LINES))
    for month in ("2016-01", "2016-02"):
        rows = [trip(), trip(trip_distance=0.0)]
        pq.write_table(
            to_arrow_table(rows, TRIP_SCHEMA), tmp_path / f"trips_{month}.parquet"
        )

    def run_pipeline(**options):
        trips_glob = f"{tmp_path}/trips_*.parquet"
        return collect_sorted_rows(
            full_run(spark, trips_glob, str(csv_path), str(output_dir), **options)
        )

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(reports, "fraud_report", stop)
        run_pipeline()
    previous_files = list_data_files(output_dir)
    assert run_pipeline() == [("trips", 4, 2, 24), ("wallet", 3, 2, 11)]
    assert previous_files < list_data_files(output_dir)
    anomalies = collect_rows(pq.read_table(output_dir / "trips_quality/summary"))
    assert ("zero_distance_paid", 2, 4, 50.0) in anomalies

    clean_trip_files = list_data_files(output_dir / publish.CLEAN_TRIPS)
    csv_path.write_text("\n".join(CSV_LINES[:2]))
    assert run_pipeline() == [("trips", 4, 2, 24), ("wallet", 1, 1, 11)]
    assert list_data_files(output_dir / publish.CLEAN_TRIPS) == clean_trip_files

    previous_files = list_data_files(output_dir)
    assert run_pipeline(resume=False) == [("trips", 4, 2, 24), ("wallet", 1, 1, 11)]
    assert previous_files.isdisjoint(list_data_files(output_dir))


class TestIncrementalLoad:
    @pytest.fixture
    def load(self, spark, tmp_path):
        source = MonthlyTripFiles(spark, str(tmp_path), "trips_{month}.parquet")
        return incremental.IncrementalTripLoad(source, f"{tmp_path}/table")

    @pytest.fixture
    def arrive(self, tmp_path):
        def write_monthly_file(month, rows):
            pq.write_table(
                to_arrow_table(rows, TRIP_SCHEMA), tmp_path / f"trips_{month}.parquet"
            )

        return write_monthly_file

    def test_each_month_is_loaded_once_in_any_order(self, load, arrive):
        assert load.run() == []
        arrive("2016-03", [trip(total_amount=5.0)] * 2)
        assert load.run() == ["2016-03"]
        arrive("2016-01", [trip(fare_amount=0.0)])
        assert load.run() == ["2016-01"]
        assert load.run() == []
        assert collect_sorted_rows(load.summary()) == [
            (JANUARY, 1, 0, 0.0),
            (MARCH, 2, 2, 10.0),
        ]

    def test_interrupted_reload_completes_on_next_run(
        self, load, arrive, tmp_path, monkeypatch
    ):
        arrive("2016-01", [trip(total_amount=1.0)])
        arrive("2016-02", [trip(total_amount=1.0)])
        load.run()
        january_files = list_data_files(tmp_path / "table/file_month=2016-01-01")

        arrive("2016-02", [trip(total_amount=2.0)] * 3)
        with monkeypatch.context() as patch, pytest.raises(Stop):
            patch.setattr(incremental, "write_parquet", write_one_row_and_stop)
            load.reload("2016-02")
        assert collect_column(load.read(), "file_month") == [JANUARY]
        assert load.run() == ["2016-02"]
        assert collect_sorted_rows(load.summary()) == [
            (JANUARY, 1, 1, 1.0),
            (FEBRUARY, 3, 3, 6.0),
        ]
        assert (
            list_data_files(tmp_path / "table/file_month=2016-01-01") == january_files
        )

    def test_reload_raises_for_missing_month(self, load):
        with pytest.raises(FileNotFoundError):
            load.reload("2016-01")


class TestTripStore:
    DELIVERY = [
        trip(VendorID=None, tip_amount=3.0, file_month=FEBRUARY),
        trip(VendorID=None, tip_amount=3.0, file_month=FEBRUARY),
        trip(VendorID=None, tip_amount=4.0, file_month=FEBRUARY),
        trip(VendorID=7, file_month=FEBRUARY),
    ]
    MERGED = [
        (None, 3.0, FEBRUARY, "replaced"),
        (None, 4.0, FEBRUARY, "replaced"),
        (2, 2.0, FEBRUARY, "kept"),
        (2, 2.0, FEBRUARY, "kept"),
        (6, 2.0, MARCH, "kept"),
        (7, 2.0, FEBRUARY, "inserted"),
    ]

    @pytest.fixture
    def store(self, spark, tmp_path):
        rows = [trip(VendorID=None), trip(VendorID=6, file_month=MARCH)]
        store = upsert.TripStore(spark, str(tmp_path))
        store.replace(
            make_trips_df(spark, rows + [trip(VendorID=2, file_month=FEBRUARY)] * 2)
        )
        return store

    @staticmethod
    def contents(store):
        columns = ["VendorID", "tip_amount", "file_month", upsert.ACTION]
        return collect_sorted_rows(store.read().select(*columns))

    def test_upsert_replaces_matching_trips_across_partitions(
        self, spark, store, tmp_path
    ):
        store.upsert(make_trips_df(spark, self.DELIVERY))
        assert self.contents(store) == self.MERGED
        assert len(list(tmp_path.glob(f"*/file_month={MARCH}"))) == 1

        store.upsert(make_trips_df(spark, self.DELIVERY))
        assert [row[:3] for row in self.contents(store)] == [
            row[:3] for row in self.MERGED
        ]

    def test_interrupted_upsert_is_atomic_and_can_be_retried(
        self, spark, store, monkeypatch
    ):
        before = self.contents(store)
        with monkeypatch.context() as patch, pytest.raises(Stop):
            patch.setattr(upsert, "write_parquet", write_one_row_and_stop)
            store.upsert(make_trips_df(spark, self.DELIVERY))
        assert self.contents(store) == before
        store.upsert(make_trips_df(spark, self.DELIVERY))
        assert self.contents(store) == self.MERGED

    @pytest.mark.parametrize("stops_at", ["append_partitions", "TripStore._commit"])
    def test_crash_after_partition_copy_creates_no_duplicates(
        self, spark, store, monkeypatch, stops_at
    ):
        before = self.contents(store)
        with monkeypatch.context() as patch, pytest.raises(Stop):
            patch.setattr(f"{upsert.__name__}.{stops_at}", stop)
            store.upsert(make_trips_df(spark, self.DELIVERY))
        assert self.contents(store) == before
        store.upsert(make_trips_df(spark, self.DELIVERY))
        assert self.contents(store) == self.MERGED

    @pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, -1])
    def test_upsert_scans_target_partition_once(
        self, spark, store, tmp_path, monkeypatch, broadcast_bytes
    ):
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
        (february_partition,) = tmp_path.glob(f"*/file_month={FEBRUARY}")
        with capture_table_scans(spark, str(february_partition)) as scans:
            store.upsert(make_trips_df(spark, self.DELIVERY))
        assert len(scans) == 1
        assert self.contents(store) == self.MERGED
        assert len(list(tmp_path.rglob(f"file_month={MARCH}"))) == 1

    @pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, -1])
    def test_upsert_with_duplicate_null_keys_can_empty_a_partition(
        self, spark, store, monkeypatch, broadcast_bytes
    ):
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
        null_key = dict.fromkeys(TRIP_KEY_COLUMNS)
        store.replace(make_trips_df(spark, [trip(**null_key)] * 2))
        store.upsert(
            make_trips_df(
                spark, [trip(**null_key, tip_amount=5.0, file_month=MARCH)] * 2
            )
        )
        assert self.contents(store) == [(None, 5.0, MARCH, "replaced")]
        store.upsert(make_trips_df(spark, []))
        assert self.contents(store) == [(None, 5.0, MARCH, "kept")]

    def test_partitioned_writes_do_not_sort_by_month(self, spark, store, tmp_path):
        trips_df = make_trips_df(spark, [trip(), trip(VendorID=7, file_month=MARCH)])
        with planned(spark, "Sort", "month") as sorts:
            store.replace(trips_df)
            store.upsert(make_trips_df(spark, self.DELIVERY))
            MonthlyTripFiles.export(store.read(), f"{tmp_path}/exported")
        assert sorts == []

    @pytest.mark.usefixtures("as_if_large")
    def test_large_upsert_shuffles_few_unmatched_trips(self, spark, store, monkeypatch):
        original_salted_join = joins.salted_join
        shuffled_counts = []

        def spy_salted_join(df, *args):
            shuffled_counts.append(df.count())
            return original_salted_join(df, *args)

        monkeypatch.setattr(joins, "salted_join", spy_salted_join)
        store.replace(make_trips_df(spark, [trip(VendorID=n) for n in range(2000)]))
        store.upsert(
            make_trips_df(spark, [trip(VendorID=n, tip_amount=5.0) for n in range(100)])
        )
        assert self.contents(store) == [
            (n, 5.0, JANUARY, "replaced") if n < 100 else (n, 2.0, JANUARY, "kept")
            for n in range(2000)
        ]
        assert max(shuffled_counts) < 200
