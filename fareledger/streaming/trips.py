"""Streaming jobs for incoming trip files."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from fareledger.schemas import TRIP_COLUMNS, TRIP_SCHEMA
from fareledger.sources.parquet import read_parquet
from fareledger.streaming.base import AggregateStream, FileStream
from fareledger.trips.cleaning import clean_trips
from fareledger.trips.demand import zone_hourly_demand


class CleanTripStream(FileStream):
    """Cleans incoming trips and appends them to a Parquet table."""

    schema = TRIP_SCHEMA

    @property
    def table(self) -> str:
        return f"{self.folder}/trips_clean"

    def writer(self, rows: DataFrame) -> DataStreamWriter:
        cleaned_df = clean_trips(rows.select(*TRIP_COLUMNS))
        return cleaned_df.writeStream.format("parquet").option("path", self.table)

    def result(self) -> DataFrame:
        return read_parquet(self.spark, self.table, clean_trips(self.no_rows()).schema)


class ZoneDemandStream(AggregateStream):
    """Aggregates trip counts, revenue and meter anomalies by hourly window and pickup zone.

    State is limited to a few aggregates per zone and hour, regardless of trip volume.
    """

    schema = TRIP_SCHEMA
    name = "zone_demand"
    keys = ("hour_start", "PULocationID")

    def aggregate(self, rows: DataFrame) -> DataFrame:
        return zone_hourly_demand(rows)
