"""Tests for the physical plan properties that let jobs scale on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F

from tests.builders import at, row_multiset, links, reports
from wingweather.jobs import discover_jobs
from wingweather.operators.joins import with_group_aggregates
from wingweather.sources import scratch


@pytest.fixture
def plan(capsys):
    def get_formatted_plan(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.mark.parametrize(
    "name",
    [
        "link_great_circle",
        "rank_nearest_stations",
        "stations_within_radius",
        "observations_in_window",
        "approx_link_nearest",
        "covering_stations",
    ],
)
def test_spatial_and_interval_joins_use_only_equi_joins_and_no_python_udfs(
    spark, small_data_dir, plan, name, monkeypatch
):
    plans, original_write = [], scratch._written
    monkeypatch.setattr(
        scratch, "_written", lambda df: plans.append(plan(df)) or original_write(df)
    )
    plans.append(plan(discover_jobs()[name](spark, small_data_dir)))
    assert not re.search(
        "CartesianProduct|NestedLoop|EvalPython|InPandas|InArrow", "".join(plans)
    )


def test_linked_stations_prunes_report_columns_and_ranks_before_shuffle(
    spark, data_dir, plan
):
    plan_text = plan(discover_jobs()["linked_stations"](spark, data_dir))
    assert (
        "ReadSchema: struct<airport_id:string,latitude:double,longitude:double>"
        in plan_text
    )
    assert re.search(r"\[airport_id#\d+\], .*row_number\(\), 1, Partial", plan_text)


def test_group_aggregates_use_skew_join_when_too_large_to_broadcast(spark, plan):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "100k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    range_df = session.range(0, 400_000, 1, 8)
    skewed_df = range_df.selectExpr(
        "if(id % 2 = 0, 0, id % 999) AS key", "xxhash64(id) AS payload"
    )
    joined_df = with_group_aggregates(skewed_df, ["key"], F.count("*"))
    joined_df.toArrow()
    assert "skew=true" in plan(joined_df)
