"""Tests for merging profile uploads into the SCD Type 2 user history, by time range and by cursor."""

from collections import Counter

import pytest

from stockhouse.jobs.user_history import load_user_history, merge_uploads
from stockhouse.schemas import OPEN_END_DATE
from stockhouse.sources.tables import ConcurrentWriteError
from stockhouse.streaming.profiles import ProfileLoader, poll_uploads
from tests.outages import FlakyWarehouse, PowerCutError, retry_until_done
from tests.support import day, make_df, collect_multiset

STORED_VERSIONS = [
    {"user_id": 1, "start_date": day(2), "end_date": OPEN_END_DATE, "is_current": True}
]


def _make_uploads(*days, user=1):
    return [
        {
            "user_id": user,
            "upload_date": day_number and day(day_number),
            "loaded_at": day(9),
        }
        for day_number in days
    ]


def _expected_periods(*periods):
    return Counter(
        (day(start), day(end) if end else OPEN_END_DATE, end is None)
        for start, end in periods
    )


def _read_stored_periods(warehouse):
    return collect_multiset(
        warehouse.read("dim_user_history"), "start_date", "end_date", "is_current"
    )


@pytest.mark.parametrize(
    ("stamps", "after", "until", "periods", "counts"),
    [
        pytest.param(
            (2, 3, 4, 5), 2, 4, [(2, 3), (3, 4), (4, None)], (1, 2), id="bounds"
        ),
        pytest.param(
            (2, 3), 1, 3, [(2, None), (3, None)], (0, 1), id="overlapping range"
        ),
        pytest.param((1,), 0, 1, [(1, None), (2, None)], (0, 1), id="late upload"),
        pytest.param(
            (3, 3), 2, 3, [(2, 3), (3, 3), (3, None)], (1, 2), id="equal stamps"
        ),
    ],
)
def test_merges_uploads_in_time_range(
    warehouse_with, stamps, after, until, periods, counts
):
    warehouse = warehouse_with(
        dim_user_history=STORED_VERSIONS, stg_userprofile=_make_uploads(*stamps)
    )
    bounds = f"{day(after):%F}T07:00:00+07:00", f"{day(until):%F} 07:00:00.000000 +0700"
    report = load_user_history(warehouse, *bounds)
    assert _read_stored_periods(warehouse) == _expected_periods(*periods)
    assert (report["rows_updated"], report["rows_inserted"]) == counts
    assert (report["start_after"], report["end_at"]) == bounds


def test_reloading_range_with_new_run_key_is_idempotent(spark, warehouse_with):
    history = warehouse_with(dim_user_history=STORED_VERSIONS).table("dim_user_history")
    uploads_df = make_df(spark, "stg_userprofile", _make_uploads(3, 4))
    _, rerun_report = (
        merge_uploads(history, uploads_df, day(2), day(4), run_key, {})
        for run_key in ("first", "second")
    )
    assert (
        rerun_report["rows_updated"],
        rerun_report["rows_inserted"],
        history.read().count(),
    ) == (0, 0, 3)


def test_merge_preserves_version_appended_between_its_two_reads(
    spark, warehouse_with, monkeypatch
):
    warehouse = warehouse_with(dim_user_history=STORED_VERSIONS)
    history, other_writer = (warehouse.table("dim_user_history") for _ in range(2))
    original_read = history.read
    uploads_df = make_df(spark, "stg_userprofile", _make_uploads(3))

    def read_then_append(*partitions):
        df = original_read(*partitions)
        other_writer.append(
            make_df(spark, "dim_user_history", [STORED_VERSIONS[0] | {"user_id": 2}]),
            "rival",
        )
        return df

    monkeypatch.setattr(history, "read", read_then_append)
    with pytest.raises(ConcurrentWriteError):
        merge_uploads(history, uploads_df, day(2), day(3), "load", {})
    merge_uploads(history, uploads_df, day(2), day(3), "load", {})
    assert _read_stored_periods(warehouse) == _expected_periods(
        (2, 3), (3, None), (2, None)
    )


def test_cursor_skips_and_counts_late_null_timestamp_and_null_user_uploads(
    spark, warehouse_with
):
    warehouse = warehouse_with()
    batches = [
        _make_uploads(2, 3),
        _make_uploads(3, 1, None, 4) + _make_uploads(8, user=None),
        _make_uploads(4),
    ]
    loader = ProfileLoader(warehouse)
    reports = [
        loader.load_increment(make_df(spark, "stg_userprofile", rows), str(n))
        for n, rows in enumerate(batches)
    ]
    assert [report["skipped_rows"] for report in reports] == [0, 4, 1]
    assert reports[-1]["cursor"] == "2024-01-04 07:00:00.000000 +0700"
    assert _read_stored_periods(warehouse) == _expected_periods(
        (2, 3), (3, 4), (4, None)
    )


def test_sparse_user_ids_are_versioned_with_native_state_operator(
    spark, warehouse_with
):
    warehouse = warehouse_with()
    user_ids = range(0, 2**50, 2**42)
    loader = ProfileLoader(warehouse)
    for day_number in (2, 3):
        uploads = [
            upload
            for user_id in user_ids
            for upload in _make_uploads(day_number, user=user_id)
        ]
        loader.load_increment(
            make_df(spark, "stg_userprofile", uploads), str(day_number)
        )

    (stateful_query,) = loader._running.values()
    assert (
        stateful_query.lastProgress.stateOperators[0].operatorName == "stateStoreSave"
    )
    assert _read_stored_periods(warehouse) == _expected_periods(
        *[(2, 3), (3, None)] * len(user_ids)
    )


def test_closing_version_without_inserting_successor_leaves_no_current_version(
    warehouse_with,
):
    closed_version = STORED_VERSIONS[0] | {
        "start_date": day(3),
        "end_date": day(4),
        "is_current": False,
    }
    warehouse = warehouse_with(
        dim_user_history=[*STORED_VERSIONS, closed_version],
        stg_userprofile=_make_uploads(3),
    )
    poll_uploads(warehouse)
    assert _read_stored_periods(warehouse) == _expected_periods((2, 3), (3, 4))


def test_polls_load_consecutive_ranges_and_write_nothing_when_idle(
    spark, warehouse_with
):
    warehouse = warehouse_with(stg_userprofile=_make_uploads(2, 3))
    assert (
        poll_uploads(warehouse)["run_key"] == "stg_user_2024-01-03_070000.000000_0700"
    )
    assert poll_uploads(warehouse) == {"new_rows": 0}
    warehouse.table("stg_userprofile").append(
        make_df(spark, "stg_userprofile", _make_uploads(1, 3, None, 5)), "more"
    )
    assert poll_uploads(warehouse)["new_rows"] == 1
    assert warehouse.table("dim_user_history").version() == 2
    assert _read_stored_periods(warehouse) == _expected_periods(
        (2, 3), (3, 5), (5, None)
    )


def test_poll_that_crashes_before_commit_is_recovered_before_next_range(
    spark, warehouse_with, monkeypatch
):
    def simulate_crash(*args):
        raise PowerCutError

    warehouse = warehouse_with(
        dim_user_history=STORED_VERSIONS, stg_userprofile=_make_uploads(3)
    )
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="PowerCutError"
    ):
        patch.setattr(ProfileLoader, "commit", simulate_crash)
        poll_uploads(warehouse)
    assert _read_stored_periods(warehouse) == _expected_periods((2, None))

    warehouse.table("stg_userprofile").append(
        make_df(spark, "stg_userprofile", _make_uploads(4)), "more"
    )
    flaky_warehouse = FlakyWarehouse(spark, warehouse.location, warehouse.source_dir)
    retry_until_done(lambda: poll_uploads(flaky_warehouse))
    assert _read_stored_periods(warehouse) == _expected_periods(
        (2, 3), (3, 4), (4, None)
    )


def test_poll_fails_without_duplicates_when_concurrent_poll_commits_first(
    warehouse_with, monkeypatch
):
    warehouse = warehouse_with(stg_userprofile=_make_uploads(2, 3))
    slow_loader = ProfileLoader(warehouse)
    monkeypatch.setattr(
        slow_loader,
        "hand_over",
        lambda *args: poll_uploads(warehouse)
        and ProfileLoader.hand_over(slow_loader, *args),
    )
    with pytest.raises(ConcurrentWriteError):
        slow_loader.poll()
    assert _read_stored_periods(warehouse) == _expected_periods((2, 3), (3, None))


def test_polls_interleave_with_other_jobs_and_close_duplicate_current_versions(
    spark, warehouse_with
):
    duplicate_versions = [STORED_VERSIONS[0] | {"user_id": 2, "start_date": day(1)}] * 2
    warehouse = warehouse_with(
        dim_user_history=STORED_VERSIONS + duplicate_versions,
        stg_userprofile=_make_uploads(3),
    )
    history = warehouse.table("dim_user_history")
    uploads = warehouse.table("stg_userprofile")
    poll_uploads(warehouse)
    history.compact("tidy")
    uploads.append(
        make_df(spark, "stg_userprofile", _make_uploads(4, user=2)), "second"
    )
    report = poll_uploads(warehouse)
    assert (
        report["rows_closed"],
        report["rows_inserted"],
        history.stored().filter("is_current").count(),
    ) == (2, 1, 0)

    uploads.append(make_df(spark, "stg_userprofile", _make_uploads(5)), "third")
    load_user_history(warehouse, day(4).isoformat(), day(5).isoformat())
    assert history.stored().count() == history.read().count() == 6
    uploads.append(
        make_df(spark, "stg_userprofile", _make_uploads(6, user=2)), "fourth"
    )
    poll_uploads(warehouse)
    assert _read_stored_periods(warehouse) == _expected_periods(
        (2, 3), (3, 5), (5, None), (1, 4), (1, 4), (4, 6), (6, None)
    )
