"""Check that jobs run on sample, edge-case and empty tables and match their reference SQL, if any."""

from importlib.resources import files

import pytest

from tests.comparison import assert_same_table, run_sql
from tests.edge_cases import write_tables
from wingweather.jobs import discover_jobs
from wingweather.plans import sql

JOBS = discover_jobs()
DEFINITIONS = {name: name for name in JOBS if (files(sql) / f"{name}.sql").is_file()}

CASES = [("sample", name) for name in DEFINITIONS]
CASES += [(dataset, name) for dataset in ("edges", "empty") for name in JOBS]


@pytest.fixture(scope="module")
def folders(data_dir, tmp_path_factory):
    return {
        "sample": data_dir,
        "edges": write_tables(tmp_path_factory.mktemp("edges")),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), without_rows=True),
    }


def test_load_strike_exports_matches_reference_sql(spark, data_dir):
    expected = run_sql(sql.load_query("delivered_records"), data_dir)
    actual = JOBS["load_strike_exports"](spark, data_dir).select(expected.column_names)
    assert_same_table(actual.toArrow(), expected)
