"""End-to-end tests for the command-line interface."""

import pytest

from tests.builders import row_multiset, catalog, reports, station
from wingweather.cli import main
from wingweather.sources.csv_files import write_csv

pytestmark = pytest.mark.usefixtures("spark")


def test_lists_jobs_and_runs_job_by_name(spark, small_data_dir, tmp_path, capsys):
    main(["jobs"])
    assert "stage_incidents" in capsys.readouterr().out
    main(["run", "stage_incidents", small_data_dir, "--out", str(tmp_path / "out")])
    assert row_multiset(spark.read.parquet(str(tmp_path / "out")))
