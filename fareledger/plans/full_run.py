"""Resumable end-to-end pipeline that loads, audits, analyses, cleans and writes both datasets."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fareledger.concurrency import memoize_action, run_concurrently
from fareledger.plans import publish, reports
from fareledger.plans.progress import StageMetrics, CheckpointStore, fingerprint_files
from fareledger.schemas import LINE_SCHEMA, TRIP_SCHEMA
from fareledger.sources import files
from fareledger.sources.csv import read_lines
from fareledger.sources.literal import literal_table
from fareledger.sources.parquet import read_parquet, read_parquet_set
from fareledger.trips import cleaning, totals

Stage = Callable[[], DataFrame]

_SUMMARY_SCHEMA = "dataset string, rows_in long, rows_out long, n_cols int"


def _run_pending_stages(
    checkpoints: CheckpointStore, stages: Mapping[str, Stage]
) -> dict[str, StageMetrics]:
    """Run independent stages concurrently, skipping completed ones, and return metrics for all."""

    def run_with_metrics(stage: Stage) -> StageMetrics:
        output_df = stage()
        return {"rows_out": output_df.count(), "n_cols": len(output_df.columns)}

    actions = {
        name: partial(checkpoints.run_once, name, partial(run_with_metrics, stage))
        for name, stage in stages.items()
    }
    return run_concurrently(checkpoints.spark, actions)


def _load_checkpoint(
    spark: SparkSession, source: str, folder: str, resume: bool, settings: str = ""
) -> CheckpointStore:
    """Load the checkpoints for the current `source` files, clearing them unless `resume` is set."""
    checkpoints = CheckpointStore(
        spark, f"{folder}/progress", fingerprint_files(spark, source) + settings
    )
    if not resume:
        for stage in checkpoints.finished():
            checkpoints.withdraw(stage)
    return checkpoints


def _run_trips(
    spark: SparkSession, source: str, folder: str, resume: bool, zone: str
) -> StageMetrics:
    """Run the trip stages in four scans: write, aggregate, profile and find the shortest trips."""
    checkpoints = _load_checkpoint(spark, source, folder, resume, zone)
    trips = read_parquet_set(spark, source, TRIP_SCHEMA, zone)
    agg_exprs = [
        *totals.price_aggregates(),
        *totals.anomaly_aggregates(),
        *cleaning.audit_aggregates(),
    ]
    get_aggregates = memoize_action(partial(totals.sum_up, trips, agg_exprs))
    stages = {
        "trips_clean": lambda: publish.publish_clean_trips(
            trips, folder, audit=lambda _: totals.cleaning_audit(get_aggregates())
        ),
        "trips_quality": lambda: reports.trip_quality_report(
            trips, f"{folder}/trips_quality", summed=get_aggregates()
        ),
        "trips_analysis": lambda: reports.trip_analysis_report(
            trips, f"{folder}/trips_analysis", summed=get_aggregates()
        ),
    }
    output_metrics = _run_pending_stages(checkpoints, stages)["trips_clean"]
    audit = files.read_json(spark, f"{folder}/{publish.CLEANING_AUDIT}")
    return {"rows_in": audit["rows_before"], **output_metrics}


def _run_wallet(
    spark: SparkSession, source: str, folder: str, resume: bool
) -> StageMetrics:
    checkpoints = _load_checkpoint(spark, source, folder, resume)
    if source.rstrip("/").endswith(".parquet"):
        lines = read_parquet(spark, source, LINE_SCHEMA)
    else:
        lines = read_lines(spark, source)
    load_metrics = _run_pending_stages(
        checkpoints, {"wallet_load": partial(publish.load_wallet_csv, lines, folder)}
    )

    records = read_parquet(
        spark, f"{files.escape_glob(folder)}/{publish.WALLET_RECORDS}"
    )
    log = publish.well_formed_transactions(records)
    stages = {
        "wallet_clean": partial(publish.publish_clean_wallet, log, folder),
        "wallet_quality": partial(
            reports.wallet_quality_report, log, f"{folder}/wallet_quality"
        ),
        "wallet_fraud": partial(reports.fraud_report, log, f"{folder}/wallet_fraud"),
    }
    output_metrics = _run_pending_stages(checkpoints, stages)["wallet_clean"]
    return {"rows_in": load_metrics["wallet_load"]["rows_out"], **output_metrics}


def full_run(
    spark: SparkSession,
    trips_source: str,
    wallet_source: str,
    folder: str,
    resume: bool = True,
    zone: str = "UTC",
) -> DataFrame:
    """Process both raw datasets into reports and cleaned Parquet tables under `folder`.

    `trips_source` is a Parquet path or glob. `wallet_source` points to CSV files, or to a
    `.parquet` table of numbered CSV lines. Reports are computed before cleaning. Trip timestamps
    stored as instants are converted to local time in the time zone `zone`.

    Rerunning after an interruption skips completed stages. If a dataset's input files have changed,
    or `resume` is false, the dataset is reprocessed and its previous output is overwritten.
    Returns the input row count and the output row and column counts for each dataset.
    """
    pipelines = {
        "trips": partial(_run_trips, spark, trips_source, folder, resume, zone),
        "wallet": partial(_run_wallet, spark, wallet_source, folder, resume),
    }
    rows = [
        {"dataset": name, **metrics}
        for name, metrics in run_concurrently(spark, pipelines).items()
    ]
    return literal_table(spark, rows, _SUMMARY_SCHEMA)
