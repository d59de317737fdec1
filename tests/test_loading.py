"""Tests for the side outputs of the ingestion jobs and their behaviour on reruns."""

import csv

import pytest

from tests.builders import (
    at,
    row_multiset,
    catalog,
    make_csv,
    make_df,
    report,
    reports,
    station,
)
from tests.edge_cases import write_tables
from wingweather import schemas
from wingweather.functions.names import ARCHIVE_URL
from wingweather.plans import deliveries, incidents, manifests
from wingweather.plans.observations import upsert_archive_observations
from wingweather.plans.refresh import refresh_from_csv
from wingweather.sources import csv_files
from wingweather.sources.dataset import Dataset

# Compare rows as JSON strings so that NaN equals NaN.
ROW_JSON_EXPR = "to_json(struct(*))"

# Synthetic strings that exercise CSV parsing edge cases.
EDGE_CASE_STRINGS = [
    " 007 ",
    'a "b", c',
    "back\\",
    '\\"',
    "two\nlines",
    "cr\r\nlf\r",
    '"',
    "é😀",
    "na",
]
EDGE_CASE_STRINGS += ['""', '","', " ", "\n", "a\0b", "\ufeff#\u2028", "long " * 20_000]


@pytest.fixture(scope="module")
def edges(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("edges"))


def test_refresh_preserves_strings_and_overwrites_both_tables(
    spark, warehouse, tmp_path
):
    texts = [*EDGE_CASE_STRINGS, "", "NA", "N/A", "NULL", "NaN"]
    rows = [
        report(n, remarks=text, height=float("nan")) for n, text in enumerate(texts)
    ]
    paths = str(tmp_path / "catalog"), str(tmp_path / "reports")
    csv_files.write_csv(
        catalog(station("007", wban="00099"), station(lat=None)), paths[0]
    )
    csv_files.write_csv(reports(*rows), paths[1])
    warehouse.reports.replace(reports(report(999)))

    profile_df = refresh_from_csv(*paths, warehouse)

    expected = [
        (n, text if text in EDGE_CASE_STRINGS else None, None)
        for n, text in enumerate(texts)
    ]
    assert row_multiset(
        warehouse.reports.read(), "index_nr", "remarks", "height"
    ) == row_multiset(expected)
    assert row_multiset(warehouse.stations.read(), "meteostation_id") == row_multiset(
        [("00700099",)]
    )
    remarks_profile = (
        "reports",
        "remarks",
        len(texts),
        len(EDGE_CASE_STRINGS),
        len("".join(EDGE_CASE_STRINGS)),
    )
    assert len(row_multiset(profile_df)) == 112 and remarks_profile in row_multiset(
        profile_df
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_load_csv_reads_externally_written_reports(spark, tmp_path, line_end):
    with open(tmp_path / "export.csv", "w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, schemas.REPORTS.names, lineterminator=line_end)
        writer.writeheader()
        writer.writerows(
            {"remarks": text, "height": "low"} for text in EDGE_CASE_STRINGS
        )
    loaded_df = csv_files.load_csv(spark, str(tmp_path), csv_files.REPORT_CSV)
    expected = [(text.replace(line_end, "\n"), None) for text in EDGE_CASE_STRINGS]
    assert row_multiset(loaded_df, "remarks", "height") == row_multiset(expected)


def test_custom_null_tokens_preserve_na_country_code(spark, tmp_path):
    path = str(tmp_path / "catalog")
    csv_files.write_csv(
        catalog(station(ctry="NA", icao="don't know", state_code="\\N")), path
    )
    layout = csv_files.CATALOG_CSV._replace(null_tokens=["don't know", "\\N"])
    loaded_df = csv_files.load_csv(spark, path, layout)
    assert row_multiset(loaded_df, "ctry", "icao", "state_code") == row_multiset(
        [("NA", None, None)]
    )


def test_published_csv_columns_are_mapped_by_header_and_dates_are_parsed(
    warehouse, tmp_path, caplog
):
    header = "USAF,WBAN,STATION NAME,CTRY,STATE,ICAO,LON,LAT,ELEV(M),BEGIN,END,NOTE"
    (tmp_path / "catalog").write_text(
        f"{header}\n007,9,A,US,IL,,-087.9,+41.9,5,,20240101,x\n"
    )
    header_names = [
        csv_files.REPORT_CSV.names_of(name)[0]
        for name in reversed(schemas.REPORTS.names)
    ]
    dates = ["06/18/19 00:00:00", "3/14/2021 2:30", "12/31/95", "2020-01-02", "someday"]
    common_fields = {"TIME": "12:00", "SIZE": "Small", "INDICATED_DAMAGE": "1.0"}
    records = ({**common_fields, "INCIDENT_DATE": date} for date in dates)
    (tmp_path / "reports").write_text(make_csv(header_names, *records))

    refresh_from_csv(f"{tmp_path}/catalog", f"{tmp_path}/reports", warehouse)

    stations = row_multiset(
        warehouse.stations.read(), "meteostation_id", "lat", "lon", "elev_m"
    )
    assert stations == row_multiset([("0079", 41.9, -87.9, 5.0)])
    times = [
        *map(at, ["2019-06-18", "2021-03-14 02:30", "1995-12-31", "2020-01-02"]),
        None,
    ]
    columns = "incident_date", "time_text", "animal_size", "indicated_damage"
    files_df = csv_files.load_whole_files(warehouse.spark, f"{tmp_path}/reports")
    parsed_df = csv_files.parse_csv_files(files_df, csv_files.REPORT_CSV)
    for df in (warehouse.reports.read(), parsed_df):
        assert row_multiset(df, *columns) == row_multiset(
            (time, "12:00", "Small", 1) for time in times
        )
    assert "{'incident_date': 1}" in caplog.text


def test_missing_column_or_mismatched_header_raises(spark, tmp_path):
    layout = csv_files.CATALOG_CSV
    (tmp_path / "short.csv").write_text(make_csv(schemas.CATALOG.names[:-1], {}))
    with pytest.raises(ValueError, match="lacks the columns END"):
        csv_files.load_csv(spark, str(tmp_path), layout)
    with pytest.raises(Exception, match="short.csv lacks the column END"):
        files_df = csv_files.load_whole_files(spark, str(tmp_path))
        csv_files.parse_csv_files(files_df, layout).collect()

    (tmp_path / "short.csv").write_text(make_csv(schemas.CATALOG.names, {}))
    (tmp_path / "other.csv").write_text(make_csv(reversed(schemas.CATALOG.names), {}))
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        csv_files.load_csv(spark, str(tmp_path), layout).collect()


def test_union_of_clean_and_quarantined_reports_equals_input(spark, edges, warehouse):
    for _ in range(2):
        incidents.quarantine_incidents(spark, edges, warehouse)
    rejected_df = warehouse.quarantine.read().drop("reject_reason")
    combined_df = warehouse.clean_reports.read().unionByName(rejected_df)
    assert row_multiset(combined_df, ROW_JSON_EXPR) == row_multiset(
        Dataset(spark, edges).reports, ROW_JSON_EXPR
    )


def test_manifest_is_plain_text_and_overwrites_previous_version(
    spark, edges, warehouse
):
    manifests.write_manifest(
        make_df("meteostation_id string", [("OLD",)]), 2018, warehouse
    )
    returned_df = manifests.archive_manifest(spark, edges, warehouse)
    written_df = spark.read.text(manifests.manifest_path(warehouse, 2018))
    assert row_multiset(written_df) == row_multiset(returned_df, "url")


def test_export_merge_is_order_independent_and_idempotent(spark, edges, warehouse):
    deliveries.merge_strike_exports(spark, edges, warehouse)
    single_merge_rows = row_multiset(warehouse.current_reports.read(), ROW_JSON_EXPR)
    rejected = row_multiset(
        warehouse.rejected_records.read(), "export_id", "record_no", "reject_reason"
    )
    assert rejected == row_multiset(
        [(3, 3, "missing_report_number"), (4, 1, "wrong_field_count")]
    )

    dataset = Dataset(spark, edges)
    warehouse.current_reports.replace(deliveries.newest_exported(dataset.reports))
    for step, condition in enumerate(["export_id != 2", "export_id >= 2"]):
        deliveries.merge_exports(
            dataset.exports.filter(condition), warehouse, f"step-{step}"
        )
    assert (
        row_multiset(warehouse.current_reports.read(), ROW_JSON_EXPR)
        == single_merge_rows
    )
