"""Small input tables in which nearly every row exercises an edge case.

All data is synthetic, including the malformed files and API responses.
"""

from __future__ import annotations

import json
from pathlib import Path

import pyarrow.parquet as pq

from tests.builders import (
    make_arrow_table,
    at,
    make_csv,
    make_export_csv,
    observation,
    report,
    station,
)
from wingweather import schemas
from wingweather.functions.names import ARCHIVE_URL

NAN = float("nan")

REPORTS = [
    *[report(1, lupdate="2020-06-02", sky="Overcast", reg="Q-1", species_id="B")] * 2,
    report(1, "12:20", lupdate="2023-01-01", cost_repairs=NAN, species_id="A"),
    report(
        2, "12:50", reg="Q-1", opid="X", flt="7", cost_repairs=5.0, indicated_damage=1
    ),
    report(
        3,
        "13:20",
        reg="UNK",
        opid="X",
        flt="7",
        str_nose=1,
        dam_nose=1,
        lupdate="2021-12-31",
    ),
    report(4, "14:20", reg="UNK", opid="X", flt="7", str_nose=2, latitude=None),
    report(
        5, "23:45", incident_date=at("2020-12-31"), lupdate="2022-01-01", longitude=NAN
    ),
    report(6, "23:59", incident_date=at("2018-01-01")),
    report(7, "00:00", incident_date=at("2018-01-01 06:00")),
    report(8, incident_date=None, species_id="C"),
    report(9, "02:30", incident_date=at("2021-03-14"), state_code="IL"),
    report(10, "01:30", incident_date=at("2021-11-07"), state_code="IL"),
    report(11, airport_id=None, state_code="XX"),
    report(12, airport_id="aaa ", latitude=52.0, longitude=179.95),
    report(13, airport_id="POLE", latitude=89.0),
    report(14, airport_id="TWO", latitude=30.0, lupdate="2020-01-01"),
    report(15, airport_id="TWO", latitude=10.15),
    report(16, airport_id="ZZZZ", latitude=None),
    *(
        report(20 + i, time)
        for i, time in enumerate([None, "", "9:05", "113:31", "13:31\n"])
    ),
]

STATIONS = [
    *[station("S1", begin_date="20200602")] * 2,
    station("S2", 10.2, 20.0, end_date="20180101"),
    station("S2", 40.0, 20.0),
    station("S3", 10.1, 20.1, begin_date="2020-01", end_date="20201231"),
    station("EAST", 52.0, -179.95),
    station("WEST", 52.0, 175.0),
    station("CLOSED", 10.0, 20.0, end_date="20171231"),
    station("UNDATED", 10.0, 20.02, end_date="20210230"),
    station("NOWHERE", NAN),
    station("ZERO", 0.0, 0.0),
    station("HALF", 10.0, 20.0, wban=None),
]

OBSERVATIONS = [
    observation("00:00", latitude=1.0, longitude=1.0),
    observation("03:00", latitude=1.0, longitude=2.0),
    observation("06:00:00.5", latitude=1.0, longitude=1.0),
    observation("11:29:59", tmp="+0100,1"),
    observation("11:30", report_type=None, tmp="+0100,1"),
    *[observation("11:30", report_type="FM-15", tmp="+0120,1", cig="00300,1")] * 2,
    observation("11:30", report_type="FM-15", tmp=None),
    observation(
        "12:00", wnd="090,1,N,0030,1", vis="001600,1", tmp="+0130,3", dew="+0010,1"
    ),
    observation("12:40", tmp="+0150,1"),
    observation("2021-01-01 00:15", tmp="-0005,1"),
    observation("12:10", "S2", tmp="+0300,1"),
    observation("12:20", "S3", tmp="+0099,1"),
    observation("14:50", "S3"),
    observation("2017-12-31 23:50"),
    observation(None),
    observation(None, "WEST"),
    observation("12:00", None),
]

_REVISED_OBSERVATION = {
    "STATION": "S1",
    "DATE": "2020-06-01T12:40:00",
    "NAME": 'A "B"; C',
    "EXTRA": "007",
}

_REQUEST_WINDOW = ("S1", at("11:30"), at("12:30"))
_RECORDS = json.dumps(
    [{"DATE": "2020-06-01T12:10:00"}, {"TMP": "x"}], separators=(",", ":")
)
API_RESPONSES = [
    (1, *_REQUEST_WINDOW, 500, "[]"),
    (2, *_REQUEST_WINDOW, 200, _RECORDS),
    (3, *_REQUEST_WINDOW, 200, "[]"),
    *(
        (response_id, "S1", at("11:50"), at("12:50"), 200, body)
        for response_id, body in enumerate(["[", "{}", "[1]", "[]"], 4)
    ),
    (8, "S1", at("12:20"), at("13:20"), 200, "[]"),
]

_UPDATED_REPORT = {"index_nr": 1, "lupdate": "2023-01-01"}
_NEW_REPORT = {"index_nr": 99}
EXPORTS = [
    (1, at("2024-02-01"), make_export_csv({**_UPDATED_REPORT, "remarks": 'a\n"b"'})),
    (2, at("2024-01-01"), make_export_csv(_UPDATED_REPORT, {"index_nr": 3})),
    (
        3,
        at("2024-01-01"),
        make_export_csv(_NEW_REPORT, {**_NEW_REPORT, "cost_repairs": "low"}, {}),
    ),
    (4, at("2024-01-01"), make_export_csv() + "2,short\n"),
    (5, at("2024-01-01"), None),
]

LOADS = [
    (3, at("01:00"), "a"),
    (2, at("02:00"), "a"),
    (1, at("03:00:00.1"), "b"),
    (4, None, "2020-S1.csv"),
]

_CATALOG_HEADER = ["END", "LON", "LAT", "NOTE", "WBAN", "USAF"]
_ACTIVE_STATION = {"USAF": "S", "END": "20240101"}
CATALOG_FILES = [
    (
        1,
        make_csv(
            _CATALOG_HEADER,
            {**_ACTIVE_STATION, "WBAN": "2", "LAT": "+10.000", "LON": "+020.000"},
        ),
    ),
    (
        2,
        make_csv(
            _CATALOG_HEADER,
            {**_ACTIVE_STATION, "WBAN": "1", "LAT": "10", "LON": "20"},
            _ACTIVE_STATION,
        ),
    ),
    (3, "USAF,WBAN,LAT,LON,END\r\nWE,ST,52,176,20240101\r\n"),
    (4, "USAF,WBAN,LAT,END\nX,1,10,20240101"),
    (5, None),
]

TABLES = {
    "catalog_files": (schemas.CATALOG_FILES, CATALOG_FILES),
    "strike_reports": (schemas.REPORTS, REPORTS),
    "station_catalog": (schemas.CATALOG, STATIONS),
    "observations": (schemas.OBSERVATIONS, OBSERVATIONS),
    "service_replies": (schemas.SERVICE_REPLIES, API_RESPONSES),
    "strike_exports": (schemas.EXPORT_FILES, EXPORTS),
    "state_zones": (
        schemas.STATE_ZONES,
        [("IL", "America/Chicago"), ("XX", "Mars/Olympus")],
    ),
    "manifest_lines": (
        schemas.MANIFEST_LINES,
        [
            (f"{ARCHIVE_URL}2020/{suffix}",)
            for suffix in ("S1.csv", "S1.csv ", "S2.csv", "S9.csv", "")
        ],
    ),
    "load_log": (schemas.LOAD_LOG, LOADS),
}


def write_tables(folder: Path, without_rows: bool = False) -> str:
    for name, (schema, rows) in TABLES.items():
        table = make_arrow_table(schema, [] if without_rows else rows)
        # Parquet statistics exclude NaN, which makes DuckDB assume the column contains none.
        pq.write_table(table, folder / f"{name}.parquet", write_statistics=False)
    return str(folder)
