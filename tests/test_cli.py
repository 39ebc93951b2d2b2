"""Tests for the command-line interface."""

import pyarrow.parquet as pq
import pytest

from fareledger.cli import main
from fareledger.queries import all_queries
from fareledger.schemas import PARTITIONED_TRIP_SCHEMA
from tests.rows import to_arrow_table, trip

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def run(capsys):
    def run_cli(*args) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out.replace(" ", "")

    return run_cli


@pytest.fixture
def january(tmp_path):
    (tmp_path / "in").mkdir()
    path = tmp_path / "in" / "2016-01.parquet"
    pq.write_table(
        to_arrow_table(
            [trip(), trip(VendorID=2, fare_amount=0.0)], PARTITIONED_TRIP_SCHEMA
        ),
        path,
    )
    return path


def test_list_describes_every_query(run):
    assert len(run("list").splitlines()) == len(all_queries())


def test_query_saves_full_result_regardless_of_display_limit(run, small_dir, tmp_path):
    output = run(
        "query", "year_over_year", "--data", small_dir, "--rows", 1, "--save", tmp_path
    )
    assert "|2015|" in output
    assert pq.read_table(tmp_path)["year"].to_pylist() == [2015, 2016]


def test_query_rejects_unused_out_option(run, small_dir, tmp_path):
    with pytest.raises(SystemExit, match="--save"):
        run("query", "year_over_year", "--data", small_dir, "--out", tmp_path)


def test_missing_input_exits_with_error_message(run, tmp_path):
    missing_path = tmp_path / "absent"
    with pytest.raises(SystemExit, match="nothing matches .*absent"):
        run(
            "run",
            "--trips",
            missing_path,
            "--wallet",
            missing_path,
            "--out",
            tmp_path / "out",
        )


def test_sql_queries_file_registered_as_table(run, january):
    assert "|10.0|" in run(
        "sql", "SELECT sum(fare_amount) FROM taxi", "--table", "taxi", january
    )


def test_load_months_prints_monthly_summary(run, january, tmp_path):
    source_args = ["--source", january.parent, "--file-name", "{month}.parquet"]
    assert "|2016-01-01|2|1|13.3|" in run(
        "load-months", *source_args, "--table", tmp_path / "table"
    )


def test_upsert_inserts_into_new_store(run, january, tmp_path):
    assert "|inserted|2|" in run(
        "upsert", "--store", tmp_path / "store", "--delivery", january
    )


def test_stream_processes_available_files(run, january, tmp_path):
    output = run(
        "stream", "zone-demand", "--source", january.parent, "--out", tmp_path / "out"
    )
    assert "|2016-01-0512:00:00|10|2|26.6|0|" in output
