"""Tests for runs that complete after a load has seen them, and for incremental load I/O on a large store."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.scenario import FIRST_RUN, Run
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    configured,
    get_shuffle_row_counts,
    write_tables,
)
from trackdelta.jobs.queries import create_scratch_store
from trackdelta.plans.captures.current import SnapshotReader, read_current_rows
from trackdelta.plans.changes import queries as changes
from trackdelta.plans.reports.queries import song_report
from trackdelta.schemas import (
    CAPTURES,
    FETCH_RUNS,
    MEMBERSHIP_LOG,
    MEMBERSHIP_SNAPSHOTS,
    PLAYLIST_SNAPSHOTS,
    RESPONSES,
    SLOTS,
    SONG_CATALOG,
    SONG_SNAPSHOTS,
    STORE_TABLES,
)
from trackdelta.sources.partitions import MAX_BUCKETS
from trackdelta.sources.store import Store
from trackdelta.sources.tables import Folder

N_DAYS, N_SONGS = 30, 20


@pytest.fixture
def landed(spark, tmp_path):
    """Return a factory that writes each version of the input tables to a new directory."""
    counter = count()
    return lambda tables: Folder(
        spark, write_tables(tmp_path / f"input-{next(counter)}", tables)
    )


def build_in_progress_tables(run: Run, tables: dict, exit_code: int | None) -> dict:
    """Return the input tables without the last response of ``run`` and with its exit code set to ``exit_code``."""
    last_response_key = (run.capture_id, len(run.answers()) - 1)
    markers = [
        (*row[:4], exit_code) if row[0] == run.capture_id else row
        for row in tables[FETCH_RUNS]
    ]
    return tables | {
        FETCH_RUNS: markers,
        RESPONSES: [row for row in tables[RESPONSES] if row[:2] != last_response_key],
    }


@pytest.fixture(scope="module")
def month_dir(tmp_path_factory) -> str:
    """Write 30 days of snapshots in which each account has its last capture on a different date."""
    captures = [
        (
            day * 100 + account_id,
            account_id,
            date(2024, 1, 15) + timedelta(day),
            FIRST_RUN.started_at,
            FIRST_RUN.started_at,
        )
        for account_id in range(N_DAYS)
        for day in range(account_id + 1)
    ]
    capture_songs = [
        (capture_id, sid)
        for capture_id, *_ in captures
        for sid in range(N_SONGS)
        if sid != capture_id // 100
    ]
    tables = {
        CAPTURES: captures,
        PLAYLIST_SNAPSHOTS: [
            (capture_id, 1, "list", False, N_SONGS, None) for capture_id, *_ in captures
        ],
        SONG_SNAPSHOTS: [
            (capture_id, sid, "song", sid > 0 or capture_id < 2000)
            for capture_id, sid in capture_songs
        ],
        MEMBERSHIP_SNAPSHOTS: [
            (capture_id, sid, 1) for capture_id, sid in capture_songs
        ],
    }
    return write_tables(tmp_path_factory.mktemp("month"), tables)


@pytest.fixture(scope="module")
def month_store(spark, month_dir) -> Store:
    return create_scratch_store(Folder(spark, month_dir), *STORE_TABLES)


def test_reading_current_state_does_not_scan_history(spark, month_store):
    slot_capture_ids = {
        day * 100 + account_id
        for account_id in range(N_DAYS)
        for day in (account_id - 1, account_id)
        if day >= 0
    }
    slots_df = month_store.read(SLOTS)
    reader = SnapshotReader(month_store, slots_df, range(MAX_BUCKETS))
    for df in (
        song_report(spark, month_store.root),
        read_current_rows(month_store, MEMBERSHIP_SNAPSHOTS),
        reader.read(MEMBERSHIP_SNAPSHOTS, month_store.dates(CAPTURES)),
    ):
        files = [
            uri.removeprefix("file://")
            for uri in df.inputFiles()
            if "membership" in uri
        ]
        assert (
            set(pq.read_table(files, partitioning=None)["capture_id"].to_pylist())
            == slot_capture_ids
        )


@pytest.mark.parametrize("query", [changes.membership_diff, changes.song_diff])
def test_store_diff_does_not_shuffle_full_history(spark, month_dir, month_store, query):
    with configured(spark, LARGE_DATA_CONF | {"spark.sql.files.minPartitionNum": "1"}):
        diff_df = query(spark, month_store.root)
        assert_same_rows(diff_df, query(spark, month_dir))
    max_shuffle_rows = max(
        get_shuffle_row_counts(diff_df._jdf.queryExecution().executedPlan())
    )
    assert max_shuffle_rows <= max(diff_df.count(), N_DAYS * N_SONGS) + N_DAYS
    assert month_store.read(MEMBERSHIP_SNAPSHOTS).count() > 5 * diff_df.count()
