"""Tests for enrichment runs: resumption, reruns, failure handling and service requests."""

import io
import json
import time

import pytest

from tests.builders import (
    at,
    row_multiset,
    catalog,
    links,
    observations,
    report,
    reports,
    station,
)
from wingweather.plans.requests import plan_requests, build_weather_requests
from wingweather.plans.sql import load_query

pytestmark = pytest.mark.usefixtures("spark")


def make_requests(*times):
    rows = [report(index, time_text) for index, time_text in enumerate(times)]
    return build_weather_requests(reports(*rows), links(AAA="S1"))


def test_requests_are_sorted_by_time_and_start_after_watermark(spark, small_data_dir):
    watermark = at("2020-01-01 00:00")
    times = [
        row.raw_incidented_at
        for row in plan_requests(spark, small_data_dir, watermark).collect()
    ]
    assert times == sorted(times) and times[0] > watermark


def make_stub_service(success_condition):
    """Return a stub service with empty responses: HTTP 200 if the condition holds, else 503."""
    response_exprs = (
        f"if({success_condition}, 200, 503) AS http_status",
        "'[]' AS body",
        "string(NULL) AS error",
    )
    return lambda calls_df: calls_df.selectExpr("*", *response_exprs)
