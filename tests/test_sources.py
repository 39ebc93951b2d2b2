"""Tests for Parquet I/O, schema drift handling and SQL execution."""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter
from pyspark.sql.types import StructType

from fareledger.plans.incremental import IncrementalTripLoad
from fareledger.schemas import PICKUP, TRIP_SCHEMA
from fareledger.sources import files, tables
from fareledger.sources.drift import (
    ColumnDrift,
    SchemaError,
    conform_to_schema,
    schema_drift,
)
from fareledger.sources.monthly import MonthlyTripFiles
from fareledger.sources.parquet import MAX_OPEN_FILES, read_parquet_set, write_parquet
from fareledger.sources.sql import run_sql
from fareledger.workspace import cached
from tests.compare import assert_results_equal, collect_column, collect_sorted_rows
from tests.rows import NOON, to_arrow_table, trip, make_trips_df


@pytest.fixture
def expected(spark):
    return StructType.fromDDL("riders long, fee double")


def test_glob_reads_all_matching_files_and_preserves_duplicates(spark, tmp_path):
    for name in ("trips_1.parquet", "trips_2.parquet", "other.parquet"):
        pq.write_table(pa.table({"riders": [1]}), tmp_path / name)
    assert collect_column(
        read_parquet_set(spark, f"{tmp_path}/trips_*.parquet"), "riders"
    ) == [1, 1]


def test_read_conforms_drifted_files_to_expected_schema(spark, tmp_path, expected):
    pq.write_table(
        pa.table({"riders": [1], "fee": pa.nulls(1)}), tmp_path / "1.parquet"
    )
    pq.write_table(
        pa.table({"Fee": [1.25], "riders": [2.0], "new": [0]}), tmp_path / "2.parquet"
    )
    merged_df = read_parquet_set(spark, f"{tmp_path}/*.parquet", expected)
    assert merged_df.schema == expected
    assert collect_sorted_rows(merged_df) == [(1, None), (2, 1.25)]


def test_read_validates_schema_of_every_file_in_directory(spark, tmp_path, expected):
    for number in range(12):
        riders = pa.array([number], "double" if number == 7 else "int64")
        pq.write_table(
            pa.table({"riders": riders, "fee": [0.0]}),
            tmp_path / f"[{number}] %41.parquet",
        )
    assert sorted(
        collect_column(read_parquet_set(spark, str(tmp_path), expected), "riders")
    ) == [*range(12)]
    with pytest.raises(SchemaError, match=r"\[7\] %41.parquet: stored unlike"):
        read_parquet_set(spark, str(tmp_path))

    pq.write_table(pa.table({"riders": [1]}), tmp_path / "short.parquet")
    with pytest.raises(SchemaError, match="short.parquet: fee double is missing"):
        read_parquet_set(spark, str(tmp_path), expected)


def test_partition_column_is_preserved_under_schema_drift(spark, tmp_path, expected):
    for riders, fee in (1, 2), (3, 4.5):
        (tmp_path / f"riders={riders}").mkdir()
        pq.write_table(
            pa.table({"fee": [fee]}), tmp_path / f"riders={riders}" / "0.parquet"
        )
    assert collect_sorted_rows(read_parquet_set(spark, str(tmp_path), expected)) == [
        (1, 2.0),
        (3, 4.5),
    ]


@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York"])
def test_timestamps_use_requested_time_zone_over_session_time_zone(
    spark, tmp_path, session_zone
):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", session_zone)
    path = str(tmp_path / "old.parquet")
    pq.write_table(
        to_arrow_table([trip()], TRIP_SCHEMA),
        path,
        use_deprecated_int96_timestamps=True,
    )
    assert collect_column(read_parquet_set(session, path, TRIP_SCHEMA), PICKUP) == [
        NOON
    ]
    tokyo_df = read_parquet_set(session, path, TRIP_SCHEMA, zone="Asia/Tokyo")
    assert collect_column(tokyo_df, PICKUP) == [NOON.replace(hour=21)]
    raw_df = session.read.parquet(path)
    assert_results_equal(
        conform_to_schema(tokyo_df, raw_df.schema, zone="Asia/Tokyo"), raw_df
    )


def test_glob_without_matches_raises(spark, tmp_path, expected):
    with pytest.raises(FileNotFoundError):
        read_parquet_set(spark, f"{tmp_path}/*.parquet", expected)


def test_cast_to_long_truncates_fractions_and_nulls_overflow_and_nan(spark, expected):
    riders = [1.9, -1.9, -(2.0**63), 2.0**63, float("nan")]
    df = spark.createDataFrame(pa.table({"riders": riders, "fee": [0] * 5}))
    assert collect_column(conform_to_schema(df, expected), "riders") == [
        1,
        -1,
        -(2**63),
        None,
        None,
    ]


def test_drift_reports_expected_and_actual_names_and_missing_column_raises(
    spark, expected
):
    df = spark.range(1).selectExpr("1 AS RIDERS")
    assert schema_drift(df.schema, expected) == [
        ColumnDrift("riders", "bigint", "RIDERS", "int"),
        ColumnDrift("fee", "double", None, None),
    ]
    with pytest.raises(SchemaError, match="fee double is missing"):
        conform_to_schema(df, expected)


def test_conform_rejects_numeric_column_stored_as_string(spark, expected):
    with pytest.raises(SchemaError, match="fee double is stored as fee string"):
        conform_to_schema(
            spark.range(1).selectExpr("1 AS riders", "'free' AS fee"), expected
        )


def test_write_overwrites_all_existing_partitions(spark, tmp_path):
    def write_rows(num_rows):
        df = spark.range(num_rows).selectExpr("id", "id AS part")
        return write_parquet(df, f"{tmp_path}/odd [name]", partition_by=["part"])

    write_rows(3)
    assert collect_sorted_rows(write_rows(1)) == [(0, 0)]


def test_task_can_write_more_partitions_than_max_open_files(spark, tmp_path):
    df = spark.range(0, 500, 1, 1).selectExpr(
        "id", f"nullif(id % {3 * MAX_OPEN_FILES}, 1) part"
    )
    assert_results_equal(
        write_parquet(df, f"{tmp_path}/table", partition_by=["part"]), df
    )


@pytest.mark.parametrize("chosen", [None, "0", "3"])
def test_partitioned_write_preserves_session_config(spark, tmp_path, chosen):
    session = spark.newSession()
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    if chosen:
        session.conf.set(config_key, chosen)
    df = session.range(4).selectExpr("id", "id % 2 AS part")
    write_parquet(df, f"{tmp_path}/table", partition_by=["part"])
    assert session.conf.get(config_key, None) == chosen
    failing_df = df.selectExpr("if(id = 3, raise_error('halfway'), id) AS id", "part")
    with pytest.raises(Exception, match="halfway"):
        write_parquet(failing_df, f"{tmp_path}/table", partition_by=["part"])
    assert session.conf.get(config_key, None) == chosen


def test_session_config_and_cache_are_unchanged_during_write(
    spark, tmp_path, monkeypatch
):
    original_parquet = DataFrameWriter.parquet
    config_snapshots = []
    session = spark.newSession()
    session.conf.set("spark.sql.parquet.compression.codec", "gzip")

    def spy_parquet(writer, path):
        config_snapshots.append(session.conf.getAll)
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    with cached(session.range(0, 4, 1, 1).selectExpr("id", "id % 2 AS part")) as df:
        write_parquet(df, f"{tmp_path}/table", partition_by=["part"])
        assert df.storageLevel.useMemory
    assert config_snapshots == [session.conf.getAll]
    assert len(list(tmp_path.glob("table/part=*/part-*.gz.parquet"))) == 2


def test_failed_write_preserves_existing_table(spark, tmp_path):
    path = f"{tmp_path}/table"
    write_parquet(spark.range(3), path)
    with pytest.raises(Exception, match="halfway"):
        write_parquet(
            spark.range(100).selectExpr("if(id = 99, raise_error('halfway'), id)"), path
        )
    assert sorted(collect_column(spark.read.parquet(path), "id")) == [0, 1, 2]


def test_write_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    for target in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write_parquet(spark.range(1), str(target))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_read_json_treats_truncated_file_as_missing(spark, tmp_path):
    files.write_json(spark, f"{tmp_path}/whole.json", {"zone": "Sélandre"})
    (tmp_path / "cut.json").write_text('{"zone": "Sél')
    assert files.read_json(spark, f"{tmp_path}/whole.json") == {"zone": "Sélandre"}
    assert files.read_json(spark, f"{tmp_path}/cut.json") is None
    assert files.read_json(spark, f"{tmp_path}/absent.json") is None


def test_monthly_export_round_trips(spark, awkward_dir, tmp_path):
    source = MonthlyTripFiles.export(
        tables.trips_with_file_month(spark, awkward_dir), str(tmp_path)
    )
    pq.write_table(
        to_arrow_table([trip()], TRIP_SCHEMA), tmp_path / "month=2016-01.backup"
    )
    assert source.months() == ["2015-01", "2016-01", "2016-02", "2016-03"]
    assert_results_equal(source.read_all(), tables.trips(spark, awkward_dir))


def test_export_partitions_by_file_month_not_pickup_time(spark, tmp_path):
    mismatched_month_df = make_trips_df(spark, [trip(file_month=date(2015, 7, 1))])
    assert MonthlyTripFiles.export(mismatched_month_df, str(tmp_path)).months() == [
        "2015-07"
    ]


def test_shapes_validates_schema_of_each_month(spark, tmp_path):
    source = MonthlyTripFiles(spark, str(tmp_path), "trips_{month}.parquet")
    january_table = to_arrow_table([trip()], TRIP_SCHEMA)
    pq.write_table(january_table, tmp_path / "trips_2016-01.parquet")
    assert collect_sorted_rows(source.shapes()) == [
        ("2016-01", 1, 19),
        ("merged", 1, 19),
    ]

    renamed_table = january_table.rename_columns({"airport_fee": "Airport_fee"})
    pq.write_table(renamed_table, tmp_path / "trips_2016-02.parquet")
    with pytest.raises(SchemaError, match="Airport_fee"):
        source.shapes()


def test_validates_schema_of_every_file_in_month_partition(spark, tmp_path):
    source = MonthlyTripFiles(spark, str(tmp_path))
    month_dir = tmp_path / "month=2016-01"
    valid = to_arrow_table([trip()], TRIP_SCHEMA)
    month_dir.mkdir()
    pq.write_table(valid, month_dir / "1.parquet")
    pq.write_table(
        valid.set_column(3, "passenger_count", pa.array([2.0])), month_dir / "2.parquet"
    )
    load = IncrementalTripLoad(source, f"{tmp_path}/table")
    load.run()
    assert sorted(collect_column(load.read(), "passenger_count")) == [1, 2]
    with pytest.raises(
        SchemaError, match="2.parquet: passenger_count bigint is stored as"
    ):
        source.shapes()

    pq.write_table(valid.drop("fare_amount"), month_dir / "3.parquet")
    with pytest.raises(SchemaError, match="3.parquet: fare_amount double is missing"):
        load.reload("2016-01")
    assert load.read().count() == 2


def test_run_sql_scopes_tables_to_each_statement(spark):
    sql = "SELECT count(*) AS n, '{braces}' AS note FROM rides"
    first_df, second_df = (run_sql(spark, sql, rides=spark.range(n)) for n in (3, 5))
    assert collect_sorted_rows(first_df.union(second_df)) == [
        (3, "{braces}"),
        (5, "{braces}"),
    ]
    with pytest.raises(AnalysisException):
        run_sql(spark, sql, other=spark.range(1))


def test_run_sql_preserves_existing_temp_views_and_caches(spark):
    spark.range(2).createOrReplaceTempView("fares")
    with cached(spark.range(7)) as input_df, cached(spark.table("fares")) as view_df:
        union_df = run_sql(
            spark, "TABLE fares UNION ALL TABLE more", fares=input_df, more=input_df
        )
        assert union_df.count() == 14
        assert spark.table("fares").count() == 2
        assert input_df.storageLevel.useMemory
        assert view_df.storageLevel.useMemory
    spark.catalog.dropTempView("fares")
