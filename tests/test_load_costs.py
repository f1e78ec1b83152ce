"""The cost of loading 300 accounts scales with the changes, not the store size. All test data is synthetic."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest

from tests.scenario import DAY_1, DAY_2, FIRST_RUN, Run
from tests.support import (
    LARGE_DATA_CONF,
    configured,
    iter_plan_nodes,
    shuffles_of_writes,
    write_tables,
)
from trackdelta.jobs.compare import stage_incoming_captures, stage_catalogs
from trackdelta.jobs.queries import create_scratch_store
from trackdelta.schemas import (
    ACCOUNTS,
    CAPTURES,
    FETCH_RUNS,
    MEMBERSHIP_LOG,
    MEMBERSHIP_SNAPSHOTS,
    PLAYLIST_CATALOG,
    PLAYLIST_LOG,
    PLAYLIST_SNAPSHOTS,
    SONG_CATALOG,
    SONG_LOG,
    SONG_SNAPSHOTS,
)
from trackdelta.sources.tables import Folder

BATCH_ACCOUNT_IDS = range(300)
NO_BROADCAST_CONF = LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": "2"}


def build_history_tables(n_other_accounts: int, history_days: int = 2) -> dict:
    """Build one day of history for batch accounts and `history_days` for the rest, each with a one-song playlist."""
    other_ids = range(len(BATCH_ACCOUNT_IDS), len(BATCH_ACCOUNT_IDS) + n_other_accounts)
    started_at = FIRST_RUN.started_at
    account_days = [(account, 0) for account in BATCH_ACCOUNT_IDS] + [
        (account, day) for account in other_ids for day in range(history_days)
    ]
    captures = [
        (100 * account + day, account, DAY_1 + timedelta(day), started_at, started_at)
        for account, day in account_days
    ]
    return {
        ACCOUNTS: [(account, None) for account in (*BATCH_ACCOUNT_IDS, *other_ids)],
        CAPTURES: captures,
        PLAYLIST_SNAPSHOTS: [
            (capture_id, 1, "Mix", False, 1, None) for capture_id, *_ in captures
        ],
        SONG_SNAPSHOTS: [
            (capture_id, 10, "Alpha", True) for capture_id, *_ in captures
        ],
        MEMBERSHIP_SNAPSHOTS: [(capture_id, 10, 1) for capture_id, *_ in captures],
        PLAYLIST_LOG: [
            (account, DAY_2, "CHG", 1, "Mix", "Mix", 1, 0) for account in other_ids
        ],
        SONG_LOG: [
            (account, DAY_2, "ADD", 10, None, True, "Alpha", "Alpha")
            for account in other_ids
        ],
        MEMBERSHIP_LOG: [(account, DAY_2, "ADD", 10, 1) for account in other_ids],
        PLAYLIST_CATALOG: [
            (account, 1, "Mix", False, 1, None)
            for account in (*BATCH_ACCOUNT_IDS, *other_ids)
        ],
        SONG_CATALOG: [
            (account, 10, "Alpha", True) for account in (*BATCH_ACCOUNT_IDS, *other_ids)
        ],
    }


def make_song_swap_run(account_id: int, run_number: int = 1) -> Run:
    sid = 10 + run_number
    return Run(
        100 * account_id + run_number,
        DAY_2,
        {1: ("Mix", False, [sid])},
        {sid: ("Bravo", True)},
        account_id=account_id,
    )


def test_micro_batch_shuffle_size_is_independent_of_other_accounts_history(
    spark, tmp_path
):
    shuffle_totals = []
    for history_days in (2, 20):
        source = Folder(
            spark,
            write_tables(
                tmp_path / str(history_days), build_history_tables(2_000, history_days)
            ),
        )
        store = create_scratch_store(source)
        captures = source.read(CAPTURES)
        stage_incoming_captures(
            store, source, captures.filter(f"account_id >= {len(BATCH_ACCOUNT_IDS)}")
        )
        with configured(
            spark, NO_BROADCAST_CONF
        ), shuffles_of_writes() as shuffle_sizes:
            stage_incoming_captures(
                store, source, captures.filter(f"account_id < {len(BATCH_ACCOUNT_IDS)}")
            )
        assert store.read(MEMBERSHIP_LOG).count() == len(BATCH_ACCOUNT_IDS) + 2_000
        shuffle_totals.append(sum(shuffle_sizes))
    assert shuffle_totals[1] <= 1.05 * shuffle_totals[0]


def get_shuffled_scan_files(plan) -> list[str]:
    """Return the input files of all scans that feed an Exchange node."""
    exchanges = (
        node for node in iter_plan_nodes(plan) if "Exchange" in node.nodeName()
    )
    scans = (
        node
        for exchange in exchanges
        for node in iter_plan_nodes(exchange)
        if node.nodeName().startswith("Scan")
    )
    return [path for scan in scans for path in scan.relation().inputFiles()]
