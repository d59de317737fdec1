"""Builders for small test inputs. All airports, stations and reports in the tests are synthetic."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wingweather import schemas

DAY = "2020-06-01"


def at(text: str) -> datetime:
    """Parse an ISO date or timestamp, or a time of day on `DAY`."""
    return datetime.fromisoformat(text if "-" in text else f"{DAY} {text}")


def make_arrow_table(schema: StructType, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table from tuples in column order or dicts, where missing keys become null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(schema: str | StructType, rows: Iterable[tuple | dict]) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return SparkSession.active().createDataFrame(make_arrow_table(schema, rows), schema)


def row_multiset(rows: DataFrame | Iterable[tuple], *columns: str) -> Counter:
    """Return rows as a multiset of tuples, optionally selecting columns or expressions first."""
    if isinstance(rows, DataFrame):
        rows = (rows.selectExpr(*columns) if columns else rows).collect()
    return Counter(map(tuple, rows))


def report(number: int, time: str | None = "12:00", **columns: object) -> dict:
    defaults = {
        "incident_date": at(DAY),
        "airport_id": "AAA",
        "latitude": 10.0,
        "longitude": 20.0,
    }
    return {"index_nr": number, "time_text": time, **defaults, **columns}


def station(
    usaf: str = "S1", lat: float = 10.1, lon: float = 20.1, **columns: object
) -> dict:
    return {
        "usaf": usaf,
        "wban": "",
        "lat": lat,
        "lon": lon,
        "end_date": "20240101",
        **columns,
    }


def observation(
    time: str | None, station: str | None = "S1", **columns: object
) -> dict:
    return {"station": station, "observed_at": time and at(time), **columns}


def reports(*rows: dict) -> DataFrame:
    return make_df(schemas.REPORTS, rows)


def catalog(*rows: dict) -> DataFrame:
    return make_df(schemas.CATALOG, rows)


def observations(*rows: dict) -> DataFrame:
    return make_df(schemas.OBSERVATIONS, rows)


def links(**station_by_airport: str) -> DataFrame:
    return make_df(
        "airport_id string, meteostation_id string", station_by_airport.items()
    )


def make_csv(header: Iterable[str], *records: dict) -> str:
    header = list(header)
    rows = [header, *([record.get(name, "") for name in header] for record in records)]
    quoted_rows = (
        ['"{}"'.format(str(value).replace('"', '""')) for value in row] for row in rows
    )
    return "".join(",".join(row) + "\n" for row in quoted_rows)


def make_export_csv(*records: dict) -> str:
    return make_csv(schemas.REPORTS.names, *records)
