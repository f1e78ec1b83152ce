"""Test queries against hand-computed expected rows. All names and responses are synthetic."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from tests.scenario import DAY_1, DAY_3, FIRST_RUN
from tests.support import assert_same_rows, write_tables
from trackdelta.plans.captures import queries as captures
from trackdelta.plans.catalogs.queries import regional_blocks
from trackdelta.plans.changes import queries as changes
from trackdelta.plans.ingest import queries as ingest
from trackdelta.plans.quality.queries import constraint_violations
from trackdelta.plans.reports.queries import daily_totals
from trackdelta.schemas import (
    ACCOUNTS,
    CAPTURES,
    FETCH_RUNS,
    MEMBERSHIP_SNAPSHOTS,
    PLAYLIST_LOG,
    PLAYLIST_SNAPSHOTS,
    RESPONSES,
    SONG_LOG,
    SONG_SNAPSHOTS,
)

NOON = FIRST_RUN.started_at
GOOD, THROTTLED = '{"code":200}', '{"code":429}'
EXIT_CODES = [1, 0, 1, 1, None, 1, 1, 1]
ATTEMPTS = [
    ("a", "<html>"),
    ("a", GOOD),
    *[("b", THROTTLED)] * 5,
    ("b", GOOD),
    ("c", None),
]


@pytest.fixture(scope="module")
def traced_dir(tmp_path_factory) -> str:
    """Write the shared test tables and return their directory.

    Capture 11 is a rerun of capture 10, and capture 30 follows four days later. Capture 99 has a snapshot row but
    is missing from the captures table.
    """
    tables = {
        ACCOUNTS: [(1, None)],
        CAPTURES: [
            (capture_id, 1, day, NOON, NOON)
            for capture_id, day in ((10, DAY_1), (11, DAY_1), (30, DAY_3))
        ],
        PLAYLIST_SNAPSHOTS: [
            (10, 1, "draft", False, 0, None),
            (11, 1, "mix", False, 1, None),
            (30, 1, None, True, 2, "u"),
        ],
        SONG_SNAPSHOTS: [
            (11, 5, "five", True),
            (11, 5, "five", True),
            (30, 6, "six", False),
            (99, 5, "five", True),
        ],
        MEMBERSHIP_SNAPSHOTS: [(11, 5, 1), (30, 7, 2)],
        FETCH_RUNS: [
            (n, 1, NOON + timedelta(minutes=n), None, code)
            for n, code in enumerate(EXIT_CODES)
        ],
        RESPONSES: [
            (1, seq, "detail", key, body, NOON, NOON)
            for seq, (key, body) in enumerate(ATTEMPTS)
        ]
        * 2,
        PLAYLIST_LOG: [
            (1, DAY_1, change_type, pid, "old", "new", 0, 0)
            for pid, change_type in enumerate(["ADD", "DEL", "CHG"])
        ],
        SONG_LOG: [
            (1, DAY_1, "DEL", 1, True, None, "only", None),
            (1, DAY_1, "ADD", 2, None, True, "", "new"),
        ],
    }
    return write_tables(tmp_path_factory.mktemp("traced"), tables)


def test_snapshots_and_baselines_are_complete_and_use_the_rerun(spark, traced_dir):
    rerun_rows = [
        ("playlist_snapshots", 11, 1, None),
        ("song_snapshots", 11, None, 5),
        ("membership_snapshots", 11, 1, 5),
    ]
    later_rows = [
        ("playlist_snapshots", 30, 1, None),
        ("song_snapshots", 30, None, 6),
        ("membership_snapshots", 30, 2, 7),
    ]
    columns = ["table_name", "capture_id", "pid", "sid", "snapshot_date"]
    expected_snapshots = [(*row, DAY_1) for row in rerun_rows] + [
        (*row, DAY_3) for row in later_rows
    ]
    assert_same_rows(
        captures.replace_snapshot(spark, traced_dir).select(columns), expected_snapshots
    )
    baselines_df = captures.baseline_snapshot(spark, traced_dir).select(
        *columns, "baseline_date"
    )
    assert_same_rows(baselines_df, [(*row, DAY_3, DAY_1) for row in rerun_rows])


def test_capture_counts_include_skipped_days(spark, traced_dir):
    skipped_days = [
        (1, date(2024, 3, day), 0, False, None, DAY_1, 11) for day in (2, 3, 4)
    ]
    expected = [
        (1, DAY_1, 2, True, 11, None, None),
        *skipped_days,
        (1, DAY_3, 1, True, 30, DAY_1, 11),
    ]
    assert_same_rows(captures.capture_counts(spark, traced_dir), expected)


def test_each_constraint_violation_is_reported_once(spark, traced_dir):
    assert_same_rows(
        constraint_violations(spark, traced_dir),
        [
            ("playlist_snapshots", "null_name", 30, 1, None, 1),
            ("song_snapshots", "duplicate_key", 11, None, 5, 2),
            ("song_snapshots", "unlogged_capture", 99, None, None, 1),
            ("membership_snapshots", "unknown_song", 30, 2, 7, 1),
            ("membership_snapshots", "unknown_playlist", 30, 2, 7, 1),
        ],
    )


def test_only_tracked_fields_are_compared(spark, traced_dir):
    changes_df = changes.playlist_field_changes(
        spark, traced_dir, tracked=["track_count"]
    )
    assert_same_rows(changes_df, [(1, DAY_3, 1, "track_count", "1", "2")])


def test_repair_copies_names_and_keeps_sole_non_null_name_unless_literal(
    spark, traced_dir
):
    name_columns = ["old_name", "new_name"]
    playlists_df = changes.repair_playlist_changes(spark, traced_dir).select(
        "change_type", *name_columns
    )
    assert_same_rows(
        playlists_df,
        [("ADD", "new", "new"), ("DEL", "old", "old"), ("CHG", "old", "new")],
    )
    for literal, expected_name in ((False, "only"), (True, None)):
        songs_df = changes.repair_song_changes(spark, traced_dir, literal).select(
            "sid", *name_columns
        )
        assert_same_rows(
            songs_df, [(1, expected_name, expected_name), (2, "new", "new")]
        )


def test_each_invalid_response_is_quarantined_once(spark, traced_dir, tmp_path):
    ingest.response_verdicts(spark, traced_dir, f"{tmp_path}/quarantine")
    expected = [(0, "<html>", "malformed"), (8, None, "malformed")]
    expected += [(seq, THROTTLED, "bad_code") for seq in range(2, 7)]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/quarantine").select("seq", "body", "verdict"),
        expected,
    )


def test_regional_blocks_grade_evidence_and_exclude_unknown_time_zones(spark, tmp_path):
    time_zones = (
        ["Asia/Tokyo"] * 3
        + ["Europe/Paris"] * 6
        + ["Mars/Olympus", None, "America/Lima"]
    )
    blocked_accounts = {1: {0, 1, 2}, 2: set(range(8)), 3: {11}, 4: {9}}
    tables = {
        ACCOUNTS: list(enumerate(time_zones)),
        CAPTURES: [(account, account, DAY_1, NOON, NOON) for account in range(12)],
        SONG_SNAPSHOTS: [
            (n, sid, "song", n not in accounts)
            for sid, accounts in blocked_accounts.items()
            for n in range(12)
        ],
    }
    assert_same_rows(
        regional_blocks(spark, write_tables(tmp_path, tables)),
        [
            (1, "Asia/Tokyo", 3, 9, "strong"),
            (2, "Asia/Tokyo", 3, 4, "weak"),
            (3, "America/Lima", 1, 11, "single"),
        ],
    )
