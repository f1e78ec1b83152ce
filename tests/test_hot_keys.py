"""End-to-end query tests on skewed data: one account, one playlist and one song each have a third of the memberships."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, datetime, timezone

import pytest

from tests.scenario import DAY_3, Run, build_input_tables
from tests.support import (
    SKEW_JOIN_CONF,
    assert_matches_sql,
    before_each_write,
    configured,
    get_physical_plan,
    write_tables,
)
from trackdelta.registry import discover_queries
from trackdelta.schemas import (
    CAPTURES,
    MEMBERSHIP_LOG,
    MEMBERSHIP_SNAPSHOTS,
    PLAYLIST_CATALOG,
    PLAYLIST_LOG,
    PLAYLIST_SNAPSHOTS,
    SONG_CATALOG,
    SONG_SNAPSHOTS,
)
from trackdelta.statements import load_statement

ROWS_PER_THIRD = 6000
LOG_DAY = date(2024, 2, 1)
SMALL_SPLITS_CONF = SKEW_JOIN_CONF | {"spark.sql.files.maxPartitionBytes": "32k"}


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory) -> str:
    memberships = [(0, 10 + n // 20, 10 + n) for n in range(ROWS_PER_THIRD)]
    memberships += [(1 + n % 200, 1, 10 + n // 200) for n in range(ROWS_PER_THIRD)]
    memberships += [(1 + n % 200, 1000 + n, 1) for n in range(ROWS_PER_THIRD)]
    logged_at = datetime(2024, 3, 3, tzinfo=timezone.utc)
    snapshot_rows = [
        (account * 10 + day, sid, pid)
        for day in (1, 2)
        for account, pid, sid in memberships
        if (pid + sid + day) % 9
    ]
    # In the change log, all of the skewed account's songs are added to a single playlist.
    additions = [
        (account, pid if account else 10, sid) for account, pid, sid in memberships
    ]
    tables = {
        CAPTURES: [
            (n * 10 + day, n, date(2024, 3, day), logged_at, logged_at)
            for n in range(201)
            for day in (1, 2)
        ],
        MEMBERSHIP_SNAPSHOTS: snapshot_rows,
        PLAYLIST_SNAPSHOTS: {
            (capture_id, pid, "list", False, 0, None)
            for capture_id, _, pid in snapshot_rows
        },
        SONG_SNAPSHOTS: {
            (capture_id, sid, "song", (capture_id + sid) % 7 > 0)
            for capture_id, sid, _ in snapshot_rows
        },
        MEMBERSHIP_LOG: [
            (account, LOG_DAY, "ADD", sid, pid) for account, pid, sid in additions
        ],
        PLAYLIST_LOG: {
            (account, LOG_DAY, "ADD", pid, "list", "list", 0, 0)
            for account, pid, _ in additions
        },
        PLAYLIST_CATALOG: {
            (account, pid, "list", False, 0, None) for account, pid, _ in memberships
        },
        SONG_CATALOG: {(account, sid, "song", True) for account, _, sid in memberships},
    }
    playlists_by_account = defaultdict(dict)
    songs = {sid: ("song", True) for *_, sid in memberships}
    for account, pid, sid in memberships:
        playlists_by_account[account].setdefault(pid, ("list", False, []))[2].append(
            sid
        )
    tables |= build_input_tables(
        *(
            Run(10_000 + n, DAY_3, playlists, songs, account_id=n)
            for n, playlists in playlists_by_account.items()
        )
    )
    return write_tables(tmp_path_factory.mktemp("skewed"), tables, row_group_size=500)


@pytest.mark.parametrize(
    "name", ["membership_diff", "song_diff", "playlist_playability"]
)
def test_queries_use_skew_join_without_losing_rows(spark, skewed_dir, name):
    with configured(spark, SMALL_SPLITS_CONF):
        result_df = discover_queries()[name](spark, skewed_dir)
        assert_matches_sql(result_df.toArrow(), skewed_dir, load_statement(name))
    assert "skew=true" in get_physical_plan(result_df)


@pytest.mark.parametrize("name", ["report_page"])
def test_job_writes_use_skew_join_without_losing_rows(spark, skewed_dir, name):
    skew_join_flags = []

    def check_for_skew_join(df) -> None:
        if not any(skew_join_flags):
            df._jdf.queryExecution().toRdd().count()
            skew_join_flags.append("skew=true" in get_physical_plan(df))

    # The jobs have many stages, so use half as many shuffle partitions. That halves the skewed partition's size
    # relative to the median, so halve the skew factor too.
    fewer_partitions_conf = {
        "spark.sql.shuffle.partitions": "20",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2.5",
    }
    with configured(
        spark, SMALL_SPLITS_CONF | fewer_partitions_conf
    ), before_each_write(check_for_skew_join):
        result_df = discover_queries()[name](spark, skewed_dir)
    assert_matches_sql(result_df.toArrow(), skewed_dir, load_statement(name))
    assert any(skew_join_flags)
