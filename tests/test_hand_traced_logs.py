"""Test the change log history, trend and audit queries against hand-computed rows. All names are synthetic."""

from __future__ import annotations

from datetime import date, timedelta

from tests.scenario import FIRST_RUN
from tests.support import assert_same_rows, write_tables
from trackdelta.plans.changes.queries import added_counts, deleted_counts
from trackdelta.plans.history.queries import (
    availability_outages,
    song_retention,
    song_versions,
)
from trackdelta.plans.quality.queries import false_deletions, healed_membership_log
from trackdelta.plans.trends.queries import (
    change_rollup,
    change_spikes,
    takedown_impact,
    trending_songs,
)
from trackdelta.schemas import (
    ACCOUNTS,
    CAPTURES,
    MEMBERSHIP_LOG,
    PLAYLIST_CATALOG,
    PLAYLIST_LOG,
    SONG_LOG,
    SONG_SNAPSHOTS,
)


def day(offset: int) -> date:
    """Return the date ``offset`` days after 2024-01-01, which is a Monday."""
    return date(2024, 1, 1) + timedelta(offset)


def membership_change_rows(
    change_type: str, day_offset: int, *sids: int, pid: int = 1, account: int = 1
) -> list[tuple]:
    return [(account, day(day_offset), change_type, sid, pid) for sid in sids]


def song_change_row(
    day_offset: int,
    sid: int,
    old_available: bool,
    new_available: bool | None,
    account: int = 1,
) -> tuple:
    return (
        account,
        day(day_offset),
        "DEL" if new_available is None else "CHG",
        sid,
        old_available,
        new_available,
        "song",
        "song",
    )


def test_song_gets_new_version_when_changed_or_re_added(spark, tmp_path):
    song_by_day = {
        0: ("A", True),
        1: ("A", True),
        4: ("B", True),
        6: ("B", True),
        7: ("B", False),
    }
    tables = {
        CAPTURES: [
            (n, 1, day(n), FIRST_RUN.started_at, FIRST_RUN.started_at)
            for n in (0, 1, 4, 5, 6, 7)
        ],
        SONG_SNAPSHOTS: [(n, 9, *song) for n, song in song_by_day.items()],
    }
    expected = [
        (1, 9, 1, "A", True, day(0), day(4)),
        (1, 9, 2, "B", True, day(4), day(5)),
        (1, 9, 3, "B", True, day(6), day(7)),
        (1, 9, 4, "B", False, day(7), None),
    ]
    assert_same_rows(song_versions(spark, write_tables(tmp_path, tables)), expected)


def test_outage_ends_when_song_is_restored_or_removed(spark, tmp_path):
    log = [
        song_change_row(0, 7, True, False),
        song_change_row(1, 7, False, False),
        song_change_row(3, 7, False, True),
    ]
    log += [
        song_change_row(5, 7, True, False),
        song_change_row(2, 8, True, False),
        song_change_row(9, 8, False, None),
    ]
    expected = [
        (1, 7, day(0), day(3), "restored", 3),
        (1, 7, day(5), None, "open", 4),
        (1, 8, day(2), day(9), "removed", 7),
    ]
    assert_same_rows(
        availability_outages(spark, write_tables(tmp_path, {SONG_LOG: log})), expected
    )


def test_retention_counts_only_horizons_within_log_date_range(spark, tmp_path):
    log = (
        membership_change_rows("ADD", 0, 1, 2, 3)
        + membership_change_rows("ADD", 6, 4)
        + membership_change_rows("DEL", 1, 1)
        + membership_change_rows("DEL", 7, 2)
        + membership_change_rows("ADD", 8, 5)
    )
    expected = [(day(0), 1, 4, 3, 3 / 4), (day(0), 7, 3, 1, 1 / 3)]
    assert_same_rows(
        song_retention(spark, write_tables(tmp_path, {MEMBERSHIP_LOG: log})), expected
    )


def test_trending_songs_rank_by_account_count_and_ignore_adds_from_new_playlists(
    spark, tmp_path
):
    log = (
        membership_change_rows("ADD", 0, 7, 8)
        + membership_change_rows("ADD", 6, 8, account=2)
        + membership_change_rows("ADD", 2, 7, pid=2)
    )
    log += membership_change_rows(
        "ADD", 3, 7, pid=3, account=3
    ) + membership_change_rows("ADD", 7, 7, 9, pid=4)
    tables = {
        MEMBERSHIP_LOG: log,
        PLAYLIST_LOG: [(3, day(3), "ADD", 3, "New", "New", 1, 0)],
    }
    expected = [
        (day(0), 1, 8, 2, 1, None),
        (day(0), 2, 7, 1, 2, None),
        (day(7), 1, 7, 1, 1, 2),
    ]
    assert_same_rows(
        trending_songs(spark, write_tables(tmp_path, tables)),
        [*expected, (day(7), 2, 9, 1, 1, None)],
    )


def test_takedown_impact_counts_playlists_containing_song_on_takedown_date(
    spark, tmp_path
):
    membership_log = (
        membership_change_rows("ADD", 0, 7, 8)
        + membership_change_rows("ADD", 5, 8, pid=2)
        + membership_change_rows("ADD", 6, 8, pid=3)
    )
    membership_log += membership_change_rows(
        "ADD", 0, 7, pid=4, account=2
    ) + membership_change_rows("DEL", 5, 7, pid=4, account=2)
    takedowns = [
        song_change_row(5, sid, True, False, account)
        for sid, account in ((7, 1), (7, 2), (8, 1), (9, 1))
    ]
    impact_df = takedown_impact(
        spark,
        write_tables(tmp_path, {MEMBERSHIP_LOG: membership_log, SONG_LOG: takedowns}),
    )
    assert_same_rows(
        impact_df, [(day(5), 7, 2, 1, 1), (day(5), 8, 1, 2, 2), (day(5), 9, 1, 0, 3)]
    )


def test_rollup_includes_all_subtotals(spark, tmp_path):
    tables = {
        ACCOUNTS: [(1, None), (2, None)],
        PLAYLIST_LOG: [
            (1, day(0), "ADD", 1, "A", "A", 5, 0),
            (1, day(6), "CHG", 1, "A", "B", 1, 2),
        ]
        + [(2, day(3), "DEL", 2, "C", "C", 0, 4)],
        PLAYLIST_CATALOG: [(1, 1, "B", False, 4, None), (2, 2, "C", True, 4, None)],
    }
    totals = {
        False: (1, 0, 1, 6, 2, 1),
        True: (0, 1, 0, 0, 4, 1),
        None: (1, 1, 1, 6, 6, 2),
    }
    groups = [
        (week, time_zone) for week in (day(0), None) for time_zone in ("UTC", None)
    ]
    expected = [
        (*group, subscribed, *metrics)
        for group in groups
        for subscribed, metrics in totals.items()
    ]
    assert_same_rows(change_rollup(spark, write_tables(tmp_path, tables)), expected)


def test_spike_threshold_is_five_times_the_14_day_baseline(spark, tmp_path):
    volumes = [
        (0, 1, 500, 0),
        (1, 1, 20, 8),
        (15, 1, 2, 2),
        (15, 2, 3, 4),
        (40, 1, 9, 0),
    ]
    non_spike_rows = [
        (2, day(n), "CHG", 1, "A", "A", added, 0)
        for n, added in ((0, 1), (1, 28), (15, 10))
    ]
    log = [
        (1, day(n), "CHG", pid, "A", "A", added, deleted)
        for n, pid, added, deleted in volumes
    ] + non_spike_rows
    assert_same_rows(
        change_spikes(spark, write_tables(tmp_path, {PLAYLIST_LOG: log})),
        [(1, day(15), 5, 6, 2.0, 2)],
    )


def test_emptied_then_refilled_playlist_is_flagged_as_false_deletion_and_repaired(
    spark, tmp_path
):
    real_changes = (
        membership_change_rows("ADD", 0, 1, 2, 3)
        + membership_change_rows("DEL", 2, 3)
        + membership_change_rows("ADD", 4, 4)
    )
    spurious_changes = membership_change_rows("DEL", 2, 1, 2) + membership_change_rows(
        "ADD", 4, 1, 2
    )
    cleared_playlist_changes = (
        membership_change_rows("ADD", 0, 1, 2, pid=2)
        + membership_change_rows("DEL", 1, 1, pid=2)
        + membership_change_rows("DEL", 3, 2, pid=2)
    )
    data_dir = write_tables(
        tmp_path,
        {MEMBERSHIP_LOG: real_changes + spurious_changes + cleared_playlist_changes},
    )
    expected = [(1, 1, day(2), 3, day(4), 2, True), (1, 2, day(3), 1, None, 0, False)]
    assert_same_rows(false_deletions(spark, data_dir), expected)
    assert_same_rows(
        healed_membership_log(spark, data_dir), real_changes + cleared_playlist_changes
    )
