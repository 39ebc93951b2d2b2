"""Audit, clean and analyse taxi trips and mobile-money transactions with Spark."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from fareledger.plans.full_run import full_run
from fareledger.plans.incremental import IncrementalTripLoad
from fareledger.plans.ingest import ingest_folder
from fareledger.plans.upsert import ACTION, TripStore
from fareledger.queries import all_queries
from fareledger.schemas import PARTITIONED_TRIP_SCHEMA
from fareledger.session import session_builder
from fareledger.sources.drift import SchemaError
from fareledger.sources.monthly import MonthlyTripFiles
from fareledger.sources.parquet import read_parquet, read_parquet_set, write_parquet
from fareledger.sources.sql import run_sql
from fareledger.streaming.trips import CleanTripStream, ZoneDemandStream
from fareledger.streaming.wallet import (
    CashoutAlertStream,
    DetectorMetricsStream,
    SenderExposureStream,
)

STREAMS = {
    "clean-trips": CleanTripStream,
    "zone-demand": ZoneDemandStream,
    "sender-exposure": SenderExposureStream,
    "cashout-alerts": CashoutAlertStream,
    "detector-metrics": DetectorMetricsStream,
}


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).partition("\n")[0]


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """run a named query over a data folder"""
    query = all_queries()[args.name]
    if args.out is None:
        return query(spark, args.data)
    if "out_dir" not in inspect.signature(query).parameters:
        raise SystemExit(
            f"{args.name} writes no files of its own; use --save to keep its result"
        )
    return query(spark, args.data, args.out)


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """run SQL text over Parquet tables"""
    tables = {name: read_parquet(spark, path) for name, path in args.table}
    return run_sql(spark, args.text, **tables)


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """load, audit, analyse, clean and save both data sets, or resume doing so"""
    return full_run(
        spark, args.trips, args.wallet, args.out, not args.afresh, args.zone
    )


def _load_months(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """clean and publish the monthly trip files that are not yet in the table"""
    source = MonthlyTripFiles(spark, args.source, args.file_name, args.zone)
    loader = IncrementalTripLoad(source, args.table)
    for month in args.reload:
        loader.reload(month)
    loader.run()
    return loader.summary()


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """publish a folder of trip deliveries as one table, rejecting incomplete ones"""
    return ingest_folder(spark, args.source, args.out, args.zone)


def _upsert(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """merge a late delivery into the stored trips"""
    store = TripStore(spark, args.store)
    if args.start_from:
        store.replace(
            read_parquet_set(spark, args.start_from, PARTITIONED_TRIP_SCHEMA, args.zone)
        )
    store.upsert(
        read_parquet_set(spark, args.delivery, PARTITIONED_TRIP_SCHEMA, args.zone)
    )
    return store.read().groupBy(ACTION).count()


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """take in the files that have arrived, once or continuously"""
    stream = STREAMS[args.name](spark, args.source, args.out)
    stream.start(every=args.every).awaitTermination()
    return stream.result()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fareledger", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the named queries")

    def add_command(name: str, job: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=_get_doc_summary(job), description=_get_doc_summary(job)
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="rows of the result to print"
        )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="also write the result as Parquet"
        )
        subparser.set_defaults(job=job)
        return subparser

    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name", choices=sorted(all_queries()), metavar="NAME", help="see `list`"
    )
    query_parser.add_argument(
        "--data", required=True, help="the folder that holds the tables"
    )
    query_parser.add_argument("--out", help="where a query that writes files puts them")

    sql_parser = add_command("sql", _sql)
    sql_parser.add_argument("text")
    sql_parser.add_argument(
        "--table", nargs=2, action="append", default=[], metavar=("NAME", "PATH")
    )

    run_parser = add_command("run", _run)
    run_parser.add_argument("--trips", required=True, help="a Parquet path or pattern")
    run_parser.add_argument(
        "--wallet", required=True, help="CSV files, or a .parquet table of lines"
    )
    run_parser.add_argument("--out", required=True)
    run_parser.add_argument(
        "--afresh", action="store_true", help="also redo the finished stages"
    )

    load_parser = add_command("load-months", _load_months)
    load_parser.add_argument(
        "--source", required=True, help="the folder in which the files arrive"
    )
    load_parser.add_argument(
        "--file-name", default=MonthlyTripFiles.name, help="default: %(default)s"
    )
    load_parser.add_argument(
        "--table", required=True, help="the folder of the published table"
    )
    load_parser.add_argument("--reload", action="append", default=[], metavar="YYYY-MM")

    upsert_parser = add_command("upsert", _upsert)
    upsert_parser.add_argument(
        "--store", required=True, help="the folder of the stored trips"
    )
    upsert_parser.add_argument("--delivery", required=True)
    upsert_parser.add_argument(
        "--start-from", metavar="TRIPS", help="first make these the whole table"
    )

    ingest_parser = add_command("ingest", _ingest)
    ingest_parser.add_argument(
        "--source", required=True, help="the folder that holds the deliveries"
    )
    ingest_parser.add_argument("--out", required=True)

    for subparser in (run_parser, load_parser, upsert_parser, ingest_parser):
        subparser.add_argument(
            "--zone", default="UTC", help="for trip times stored as instants"
        )

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--source", required=True, help="the folder in which Parquet files arrive"
    )
    stream_parser.add_argument(
        "--out", required=True, help="holds the result and the checkpoint"
    )
    stream_parser.add_argument(
        "--every", help='keep running and look this often, such as "1 minute"'
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in sorted(all_queries().items()):
            print(f"{name:28}{_get_doc_summary(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("fareledger").setLevel(logging.INFO)
    spark = session_builder(f"fareledger {args.command}").getOrCreate()
    try:
        result = args.job(spark, args)
        if args.save:
            result = write_parquet(result, args.save)
    except (AnalysisException, FileExistsError, FileNotFoundError, SchemaError) as exc:
        raise SystemExit(f"fareledger: {exc}") from None
    result.show(args.rows, truncate=False)
