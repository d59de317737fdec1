"""Input tables stored as Parquet in a single folder."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wingweather import schemas


class Dataset:
    """Reads `<folder>/<table>.parquet`, a file or a folder of files, with its declared schema."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    @cached_property
    def reports(self) -> DataFrame:
        """The full export of strike reports."""
        return self._read("strike_reports", schemas.REPORTS)

    @cached_property
    def exports(self) -> DataFrame:
        """Incremental exports of new and updated reports, one CSV file per row."""
        return self._read("strike_exports", schemas.EXPORT_FILES)

    @cached_property
    def catalog(self) -> DataFrame:
        """All weather stations, active and closed."""
        return self._read("station_catalog", schemas.CATALOG)

    @cached_property
    def catalog_files(self) -> DataFrame:
        """A later full snapshot of the station catalog, split into CSV files, one per row."""
        return self._read("catalog_files", schemas.CATALOG_FILES)

    @cached_property
    def observations(self) -> DataFrame:
        """Weather observations appended by previous loads."""
        return self._read("observations", schemas.OBSERVATIONS)

    @cached_property
    def archive_files(self) -> DataFrame:
        """The weather archive, one CSV file per station and year, one file per row."""
        return self._read("archive_files", schemas.ARCHIVE_FILES)

    @cached_property
    def manifest_lines(self) -> DataFrame:
        """The download manifest of archive URLs."""
        return self._read("manifest_lines", schemas.MANIFEST_LINES)

    @cached_property
    def service_replies(self) -> DataFrame:
        """Recorded weather service responses, one per request."""
        return self._read("service_replies", schemas.SERVICE_REPLIES)

    @cached_property
    def load_log(self) -> DataFrame:
        """The audit log of previous loads."""
        return self._read("load_log", schemas.LOAD_LOG)

    @cached_property
    def state_zones(self) -> DataFrame:
        """The time zone of each state."""
        return self._read("state_zones", schemas.STATE_ZONES)

    def _read(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{table}.parquet")
