"""Tests for updating and relinking a populated warehouse, including recovery from interruptions."""

import pytest

from tests.builders import (
    at,
    row_multiset,
    catalog,
    make_export_csv,
    make_df,
    observations,
    report,
    reports,
    station,
)
from wingweather import schemas
from wingweather.plans import relinking, updates
from wingweather.sources import tables


def test_merge_prunes_unaffected_stored_reports(warehouse, monkeypatch):
    monkeypatch.setattr(tables, "SMALL_FILE_BYTES", 0)
    warehouse.current_reports.replace(reports(*map(report, range(200))))
    compared_row_counts = []
    original_fn = updates.with_deliveries
    monkeypatch.setattr(
        updates,
        "with_deliveries",
        lambda *args: compared_row_counts.append(args[0].count()) or original_fn(*args),
    )
    exports_df = make_df(
        schemas.EXPORT_FILES, [(1, at("12:00"), make_export_csv(report(3, "04:20")))]
    )
    updates._merge_reports(exports_df, warehouse, "first")
    assert 1 <= compared_row_counts[0] < 10
    assert row_multiset(warehouse.current_reports.read(), "time_text") == {
        ("12:00",): 199,
        ("04:20",): 1,
    }
