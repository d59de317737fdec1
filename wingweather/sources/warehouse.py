"""Warehouse table definitions, organized in three layers.

`raw` holds ingested data, `stg` holds validated and rejected records, and `ods` holds the tables
that analysts query.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from wingweather import schemas
from wingweather.session import run_concurrently
from wingweather.sources.folders import Folder
from wingweather.sources.scratch import new_scratch_folder
from wingweather.sources.tables import BatchTable, MergeTable, Partitioning, Table

AnyTable = Table | BatchTable | MergeTable

BUCKETS_SETTING = "spark.wingweather.buckets"

# Report numbers increase over time, so an export affects only the last few of the 1,024 partitions.
_NUMBER_BLOCK_PARTITIONING = {"number_block": "pmod(index_nr DIV 1000000, 1024)"}
_OBSERVED_YEAR_PARTITIONING = {schemas.OBSERVED_YEAR: "year(observed_at)"}


class Warehouse:
    """The tables under one root folder. Each is created lazily on first write.

    Merge tables hash each month or year into `buckets` by station or airport, and a merge rewrites
    only the affected buckets. The count defaults to the session's `BUCKETS_SETTING`, or 2. Increase
    it until each bucket holds about 1 GB. It cannot be changed once such a table is written.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        self.spark = spark
        self.root = Folder(spark, root)
        raw = self.root / "raw"
        stg = self.root / "stg"
        ods = self.root / "ods"
        buckets = buckets or int(spark.conf.get(BUCKETS_SETTING, "2"))

        def partition_by_station_month(time_col: str) -> Partitioning:
            return {
                schemas.OBSERVED_YEAR: f"year({time_col})",
                "observed_month": f"month({time_col})",
                "station_bucket": f"pmod(xxhash64(station), {buckets})",
            }

        airport_year_partitioning = {
            "incident_year": "year(first_at)",
            "airport_bucket": f"pmod(xxhash64(airport_id), {buckets})",
        }

        self.stations = Table(raw / "stations", schemas.STATIONS)
        self.reports = Table(raw / "reports", schemas.REPORTS)
        self.links = Table(raw / "links", schemas.STORED_LINKS)
        self.incident_weather = BatchTable(
            raw / "incident_weather", schemas.STORED_ENRICHED
        )
        self.observations = BatchTable(
            raw / "observations",
            schemas.LOADED_OBSERVATIONS,
            _OBSERVED_YEAR_PARTITIONING,
        )
        self.load_audit = BatchTable(raw / "load_audit", schemas.LOAD_AUDIT)

        self.incidents = Table(stg / "incidents", schemas.INCIDENTS)
        self.clean_reports = BatchTable(stg / "clean_reports", schemas.REPORTS)
        self.quarantine = BatchTable(stg / "quarantine", schemas.QUARANTINED_REPORTS)
        self.quality_counts = BatchTable(stg / "quality_counts", schemas.QUALITY_COUNTS)
        self.rejected_files = BatchTable(stg / "rejected_files", schemas.REJECTED_FILES)
        self.rejected_records = BatchTable(
            stg / "rejected_records", schemas.REJECTED_RECORDS
        )
        self.malformed_lines = BatchTable(
            stg / "malformed_lines", schemas.MANIFEST_LINES
        )
        self.failed_requests = BatchTable(
            stg / "failed_requests", schemas.FAILED_REQUESTS
        )
        self.failed_lookups = Table(stg / "failed_lookups", schemas.FAILED_LOOKUPS)
        self.keyless_observations = Table(
            stg / "keyless_observations", schemas.OBSERVATIONS
        )
        self.strike_slots = MergeTable(
            stg / "strike_slots",
            schemas.STRIKE_SLOTS,
            airport_year_partitioning,
            ["airport_id", "slot"],
        )
        self.arrived_requests = BatchTable(
            stg / "arrived_requests",
            schemas.REQUESTS,
            {"incident_year": "year(raw_incidented_at)"},
        )
        self.arrived_readings = BatchTable(
            stg / "arrived_readings", schemas.READINGS, _OBSERVED_YEAR_PARTITIONING
        )
        self.hourly_records = BatchTable(
            stg / "hourly_records", schemas.HOURLY_RECORDS, _OBSERVED_YEAR_PARTITIONING
        )

        self.strike_weather = Table(ods / "strike_weather", schemas.STRIKE_WEATHER)
        self.window_matches = BatchTable(ods / "window_matches", schemas.WINDOW_MATCHES)
        self.current_conditions = Table(
            ods / "current_conditions", schemas.CURRENT_CONDITIONS
        )
        self.model_weights = BatchTable(ods / "model_weights", schemas.MODEL_WEIGHTS)
        self.current_reports = MergeTable(
            ods / "current_reports",
            schemas.CURRENT_REPORTS,
            _NUMBER_BLOCK_PARTITIONING,
            ["index_nr"],
        )
        self.current_weather = MergeTable(
            ods / "current_weather",
            schemas.CURRENT_WEATHER,
            _NUMBER_BLOCK_PARTITIONING,
            ["index_nr"],
        )
        self.compacted_observations = MergeTable(
            ods / "compacted_observations",
            schemas.COMPACTED_OBSERVATIONS,
            partition_by_station_month("observed_at"),
            ["station", "observed_at"],
        )
        self.hourly_weather = MergeTable(
            ods / "hourly_weather",
            schemas.HOURLY_WEATHER,
            partition_by_station_month("hour_at"),
            ["station", "hour_at"],
        )
        self.strike_bursts = MergeTable(
            ods / "strike_bursts",
            schemas.BURSTS,
            airport_year_partitioning,
            ["airport_id", "first_at"],
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Return a new, empty warehouse in the cluster's shared checkpoint directory."""
        return cls(spark, new_scratch_folder(spark, "warehouse").path)

    def tables(self) -> dict[str, AnyTable]:
        return {
            name: value
            for name, value in vars(self).items()
            if isinstance(value, AnyTable)
        }

    def create(self, *tables: AnyTable) -> None:
        """Create the given tables (default: all) and their layer folders if they do not exist."""
        run_concurrently(
            self.spark, *(table.create for table in tables or self.tables().values())
        )

    def sql(self, query: str, **parameters: Any) -> DataFrame:
        """Run SQL in which `{links}` references a table and `:name` is a bind parameter."""
        referenced = {
            name: table
            for name, table in self.tables().items()
            if f"{{{name}}}" in query
        }
        return self.spark.sql(
            query, parameters, **{name: referenced[name].read() for name in referenced}
        )
