"""Test each stream with late and duplicate rows, restarts between inputs, and a replayed batch."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    at,
    row_multiset,
    make_export_csv,
    make_df,
    links,
    observation,
    observations,
    report,
)
from wingweather import schemas
from wingweather.streaming import inbox, progress, reports, weather


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Return `deliver(build_writer, input_schemas, *batches)`, which runs a stream after each batch.

    Each batch holds one list of rows per input schema. On the last batch, the query fails after
    writing its output but before committing its checkpoint, and is then restarted.
    """

    def failing_batch_writer(stream_df, warehouse, job_name, write_batch, *mode):
        return progress.batch_writer(
            stream_df,
            warehouse,
            job_name,
            lambda *args: (write_batch(*args), 1 / 0),
            *mode,
        )

    def run_batches(build_writer, input_schemas, *batches):
        paths = [str(tmp_path / f"inbox{index}") for index in range(len(input_schemas))]

        def run_query():
            streams = [
                inbox.read_parquet_stream(spark, *source)
                for source in zip(paths, input_schemas)
            ]
            progress.run_available_now(build_writer(*streams))

        for batch in batches:
            for path, schema, rows in zip(paths, input_schemas, batch):
                make_df(schema, rows).coalesce(1).write.mode("append").parquet(path)
            if batch is batches[-1]:
                with monkeypatch.context() as patch:
                    for module in (reports, weather):
                        patch.setattr(module, "batch_writer", failing_batch_writer)
                    with pytest.raises(
                        StreamingQueryException, match="ZeroDivisionError"
                    ):
                        run_query()
            run_query()

    return run_batches


def test_validation_quarantines_invalid_reports_and_tracks_counts(deliver, warehouse):
    deliver(
        lambda stream_df: reports.build_validation_writer(stream_df, warehouse),
        [schemas.REPORTS],
        [[report(1), report(2, "9:05", report_source="Web")]],
        [[report(1), report(3, None)]],
    )
    expected_counts = [
        (None, "clean", 2),
        ("Web", "bad_format", 1),
        (None, "missing_time", 1),
    ]
    assert row_multiset(reports.get_running_quality_counts(warehouse)) == row_multiset(
        expected_counts
    )
    assert row_multiset(warehouse.clean_reports.read(), "index_nr") == {(1,): 2}
    assert row_multiset(warehouse.quarantine.read(), "index_nr") == row_multiset(
        [(2,), (3,)]
    )


def test_enrichment_joins_reports_to_observations(deliver, warehouse):
    static_dfs = links(AAA="S1"), observations(
        observation("12:30"), observation("07:40")
    )
    deliver(
        lambda stream_df: reports.build_enrichment_writer(
            stream_df, *static_dfs, warehouse
        ),
        [schemas.REPORTS],
        [[report(1)]],
        [[report(1), report(2, "08:00"), report(3, airport_id="unlinked")]],
    )
    actual = row_multiset(warehouse.incident_weather.read(), "index_nr", "observed_at")
    assert actual == {(1, at("12:30")): 2, (2, at("07:40")): 1}


def test_export_merge_keeps_latest_report_version(deliver, warehouse):
    latest, stale = (
        {"lupdate": day, "remarks": day} for day in ("2024-02-01", "2024-01-01")
    )
    deliver(
        lambda stream_df: reports.build_export_merge_writer(stream_df, warehouse),
        [schemas.EXPORT_FILES],
        [
            [
                (
                    1,
                    at("12:00"),
                    make_export_csv(
                        {"index_nr": 1, **latest}, {"index_nr": 2, **stale}
                    ),
                )
            ]
        ],
        [
            [
                (
                    2,
                    at("13:00"),
                    make_export_csv(
                        {"index_nr": 1, **stale}, {"index_nr": 2, **latest}, {}
                    ),
                )
            ]
        ],
    )
    actual = row_multiset(
        warehouse.current_reports.read(), "index_nr", "remarks", "export_id"
    )
    assert actual == row_multiset([(1, "2024-02-01", 1), (2, "2024-02-01", 2)])
    assert warehouse.rejected_records.read().count() == 1


@pytest.mark.parametrize("max_delay, old_bursts", [(None, 1), (timedelta(days=30), 0)])
def test_late_report_merges_two_bursts(deliver, warehouse, max_delay, old_bursts):
    old_reports = [
        report(index_nr, incident_date=at("2019-01-01")) for index_nr in (51, 52, 53)
    ]
    times = ["08:00", "08:30", "09:00", "11:00", "11:00", "12:00", "13:01"]
    initial_reports = [report(index_nr, time) for index_nr, time in enumerate(times)]
    other_airport_reports = [
        report(n, airport_id=airport_id)
        for n in (1, 2, 3)
        for airport_id in ("B", "ZZZZ")
    ]
    deliver(
        lambda stream_df: reports.build_burst_detection_writer(
            stream_df, warehouse, max_delay=max_delay
        ),
        [schemas.REPORTS],
        [initial_reports + other_airport_reports],
        [[report(99, "10:00"), initial_reports[0], *old_reports]],
    )
    expected = [
        ("AAA", at("08:00"), at("12:00"), 7),
        ("B", at("12:00"), at("12:00"), 3),
    ]
    expected += [
        ("AAA", at("2019-01-01 12:00"), at("2019-01-01 12:00"), 3)
    ] * old_bursts
    assert row_multiset(warehouse.strike_bursts.read()) == row_multiset(expected)


def test_current_conditions_track_latest_observation(deliver, warehouse):
    deliver(
        lambda stream_df: weather.build_current_conditions_writer(stream_df, warehouse),
        [schemas.OBSERVATIONS],
        [
            [
                observation("12:00", tmp=None),
                observation("12:00", tmp="b"),
                observation(None),
            ]
        ],
        [[observation("11:00", tmp="late"), observation("12:00", tmp="a")]],
    )
    actual = row_multiset(
        warehouse.current_conditions.read(), "observed_at", "tmp", "row_count"
    )
    assert actual == row_multiset([(at("12:00"), "a", 4)])


@pytest.mark.parametrize("max_delay, old_hours", [(None, 1), (timedelta(days=30), 0)])
def test_hourly_summary_handles_duplicate_and_late_observations(
    deliver, warehouse, max_delay, old_hours
):
    noon_row = observation("12:00", tmp="+0100,1")
    old_row = observation("2018-01-01 00:10")
    deliver(
        lambda stream_df: weather.build_hourly_summary_writer(
            stream_df, warehouse, max_delay
        ),
        [schemas.OBSERVATIONS],
        [[noon_row, noon_row, observation("13:00")]],
        [[noon_row, observation("12:59", tmp="+0200,1"), old_row]],
    )
    expected = [(at("12:00"), 2, 20.0), (at("13:00"), 1, None)]
    expected += [(at("2018-01-01 00:00"), 1, None)] * old_hours
    actual = row_multiset(
        warehouse.hourly_weather.read(), "hour_at", "record_count", "max_temp_c"
    )
    assert actual == row_multiset(expected)


def test_hourly_summary_deduplicates_after_compaction_without_state_store(
    deliver, warehouse
):
    def compact_and_build_writer(stream_df):
        progress.compact_stream_batches(warehouse)
        return weather.build_hourly_summary_writer(stream_df, warehouse)

    noon_row = observation("12:00")
    new_year_row = observation("2019-01-01 00:00")
    deliver(
        compact_and_build_writer,
        [schemas.OBSERVATIONS],
        [[noon_row]],
        [[new_year_row, observation("2018-12-31 23:59")]],
        [[observation("13:00")]],
        [[noon_row, new_year_row, observation("2019-01-01 00:59")]],
    )
    expected_counts = {
        "12:00": 1,
        "13:00": 1,
        "2018-12-31 23:00": 1,
        "2019-01-01 00:00": 2,
    }
    actual = row_multiset(warehouse.hourly_weather.read(), "hour_at", "record_count")
    assert actual == row_multiset(
        [(at(hour), count) for hour, count in expected_counts.items()]
    )
    assert "hours-0" not in warehouse.hourly_records.batches()
    assert (warehouse.root / "progress").subfolders_with("state") == []


def test_window_matching_supports_compaction_without_state_store(deliver, warehouse):
    def compact_and_build_writer(*streams):
        progress.compact_stream_batches(warehouse)
        return weather.build_window_match_writer(*streams, links(AAA="S1"), warehouse)

    old_report = report(3, incident_date=at("2019-01-01"))
    deliver(
        compact_and_build_writer,
        [schemas.REPORTS, schemas.OBSERVATIONS],
        [[report(1)], [observation("14:30")]],
        [[], [observation("2019-01-01 12:00")]],
        [
            [report(2, "14:00"), old_report],
            [observation("11:30")] * 2 + [observation("12:31")],
        ],
    )
    expected = [(1, at("11:30"))] * 2 + [(2, at("14:30")), (3, at("2019-01-01 12:00"))]
    assert row_multiset(
        warehouse.window_matches.read(), "index_nr", "observed_at"
    ) == row_multiset(expected)
    assert not (warehouse.root / "progress" / "matches").has("state")
    assert warehouse.arrived_readings.batches() == ["matches-2", "revision-1"]
