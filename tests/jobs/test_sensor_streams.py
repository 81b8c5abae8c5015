"""Test order-dependent sensor streaming jobs against row-by-row reference implementations."""

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from statistics import fmean

from tests.job_runs import parametrize_jobs
from tests.support import assert_same_rows


def get_sorted_readings(outcome, time_column):
    readings = [
        row
        for row in outcome.table("activity_readings")
        if row["creation_time"] is not None
    ]
    for row in readings:
        row["time"] = datetime(1970, 1, 1) + timedelta(
            microseconds=row["creation_time"] // 1000
        )
    return sorted(readings, key=lambda row: (row[time_column], row["reading_id"]))


def group_finite_readings(readings, key):
    groups = defaultdict(list)
    for row in readings:
        if row[key] is not None and row["x"] is not None and math.isfinite(row["x"]):
            groups[row[key]].append(row)
    return groups.items()


def drop_late_readings(readings, watermark_delay):
    max_event_time = datetime(1970, 1, 1)
    for row in readings:
        if row["time"] > max_event_time - watermark_delay:
            yield row
        max_event_time = max(max_event_time, row["time"])


@parametrize_jobs("stream_activity_state", also_large=True, n_batches=3)
def test_activity_state(outcome):
    state_by_user = {}
    for row in get_sorted_readings(outcome, "arrival_time"):
        user, activity, event_time = row["user_name"], row["activity"], row["time"]
        if user is None or activity is None:
            continue
        current_activity, start, end = state_by_user.get(
            user, (activity, event_time, event_time)
        )
        if activity == current_activity:
            state_by_user[user] = (
                activity,
                min(start, event_time),
                max(end, event_time),
            )
        elif event_time > end:
            state_by_user[user] = (activity, event_time, event_time)
    assert_same_rows(
        outcome.rows, [(user, *state) for user, state in state_by_user.items()]
    )


@parametrize_jobs("stream_count_windows", also_large=True, size=7, n_batches=3)
def test_count_windows_span_batches(outcome):
    expected = [
        (
            device,
            end // 7,
            rows[end - 1]["reading_id"],
            fmean(row["x"] for row in rows[end - 7 : end]),
        )
        for device, rows in group_finite_readings(
            get_sorted_readings(outcome, "creation_time"), "device"
        )
        for end in range(7, len(rows) + 1, 7)
    ]
    assert_same_rows(outcome.rows, expected)


@parametrize_jobs(
    "stream_capped_sessions", also_large=True, max_readings=11, n_batches=3
)
def test_capped_sessions(outcome):
    expected = []
    for user, rows in group_finite_readings(
        get_sorted_readings(outcome, "creation_time"), "user_name"
    ):
        sessions = [rows[:1]]
        for previous, row in zip(rows, rows[1:]):
            if len(sessions[-1]) == 11 or row["time"] - previous["time"] > timedelta(
                seconds=5
            ):
                sessions.append([])
            sessions[-1].append(row)
        for session_no, session in enumerate(sessions, 1):
            activities = [
                a
                for a in dict.fromkeys(row["activity"] for row in session)
                if a is not None
            ]
            mean = fmean(row["x"] for row in session)
            expected.append(
                (
                    user,
                    session_no,
                    session[0]["time"],
                    session[-1]["time"],
                    len(session),
                    mean,
                    activities,
                )
            )
    assert_same_rows(outcome.rows, expected)


@parametrize_jobs("stream_sliding_counts")
def test_sliding_counts_drop_only_late_rows(outcome):
    def count_by_window(rows):
        slide = timedelta(minutes=5)
        epoch = datetime(1970, 1, 1)
        buckets = [row["time"] - (row["time"] - epoch) % slide for row in rows]
        return Counter(
            (start, start + 2 * slide)
            for bucket in buckets
            for start in (bucket, bucket - slide)
        )

    readings = get_sorted_readings(outcome, "arrival_time")
    actual = Counter({(start, end): n for start, end, n in outcome.rows})
    assert len(actual) == len(outcome.rows)
    assert (
        count_by_window(drop_late_readings(readings, timedelta(minutes=30)))
        <= actual
        <= count_by_window(readings)
    )


@parametrize_jobs("stream_deduplicate")
def test_deduplication_keeps_all_distinct_on_time_events(outcome):
    def count_by_user(rows):
        return Counter(
            user for user, _ in {(row["user_name"], row["time"]) for row in rows}
        )

    readings = get_sorted_readings(outcome, "arrival_time")
    actual = Counter(dict(outcome.rows))
    assert (
        count_by_user(drop_late_readings(readings, timedelta(seconds=5)))
        <= actual
        <= count_by_user(readings)
    )


@parametrize_jobs("stream_activity_counts_restart")
def test_report_shows_rows_read_exactly_once_across_restart(outcome):
    batches = outcome.report()["batches"]
    assert [batch["batch"] for batch in batches] == list(range(len(batches))) != [0]
    assert sum(batch["input_rows"] for batch in batches) == len(
        outcome.table("activity_readings")
    )


@parametrize_jobs("stream_capped_sessions", "empty")
def test_empty_input_returns_no_sessions(outcome):
    assert outcome.rows == []
