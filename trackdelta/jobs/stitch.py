"""Combine snapshots with the change logs that predate them into one continuous history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set

from trackdelta.functions.changes import ADD, CHG, DEL, is_change_type
from trackdelta.jobs.compare import overwrite_days, stage_comparisons
from trackdelta.operators.diff import diff, roll_up_changes, union_old_and_new
from trackdelta.operators.joins import lookup_join
from trackdelta.operators.merge import latest_by_key
from trackdelta.plans.captures.days import get_rows_for_captures, snapshot_days
from trackdelta.schemas import (
    CAPTURES,
    MEMBERSHIP_LOG,
    PLAYLIST_LOG,
    SONG_LOG,
    TableSpec,
)
from trackdelta.session import parallel_map
from trackdelta.sources.scratch import (
    materialise_all,
    materialise_with_metrics,
    temporary_tables,
)
from trackdelta.sources.store import Store
from trackdelta.sources.tables import Snapshots, Tables, read_snapshots


def _reconstruct_prior_state(
    log: DataFrame, spec: TableSpec, first_days: DataFrame
) -> DataFrame:
    """Rebuild each account's state before its first snapshot from the latest log rows, using that snapshot's date."""
    first_dates = first_days.select("account_id", "snapshot_date")
    prior_changes = lookup_join(
        log, first_dates, "account_id", where=col("change_date") < col("snapshot_date")
    )
    latest_changes = latest_by_key(
        prior_changes,
        [name for name in spec.key if name != "change_date"],
        ["change_date"],
    )
    column_mapping = {
        "snapshot_date": "change_date",
        "new_name": "name",
        "new_available": "available",
    }
    return (
        latest_changes.filter(~is_change_type(DEL))
        .drop("change_date")
        .withColumnsRenamed(column_mapping)
    )


def build_bridge_logs(
    logs: Tables, snapshots: Snapshots, first_days: DataFrame
) -> dict[TableSpec, DataFrame]:
    """Return, for each log, the changes between an account's last logged state and its first snapshot."""
    captures = first_days.select(
        "capture_id", "account_id", col("snapshot_date").alias("change_date")
    )
    new = Snapshots(*(get_rows_for_captures(df, captures) for df in snapshots))
    old = Snapshots(
        _reconstruct_prior_state(logs.read(PLAYLIST_LOG), PLAYLIST_LOG, first_days),
        _reconstruct_prior_state(logs.read(SONG_LOG), SONG_LOG, first_days),
        _reconstruct_prior_state(
            logs.read(MEMBERSHIP_LOG).filter(is_change_type(ADD, DEL)),
            MEMBERSHIP_LOG,
            first_days,
        ),
    )
    songs, memberships = materialise_all(
        diff(old.songs, new.songs, SONG_LOG.key, ["available", "name"], ["name"]),
        diff(old.memberships, new.memberships, MEMBERSHIP_LOG.key),
    )
    affected_memberships = lookup_join(
        new.memberships, songs.filter(is_change_type(CHG)), SONG_LOG.key, "semi"
    )
    playlist_names = union_old_and_new(
        *(side.playlists.select(*PLAYLIST_LOG.key, "name") for side in (old, new))
    )
    playlists = roll_up_changes(
        playlist_names, memberships, affected_memberships, PLAYLIST_LOG.key, ["name"]
    )
    playlists = playlists.withColumnsRenamed(
        {"links_added": "songs_added", "links_deleted": "songs_deleted"}
    )
    return {PLAYLIST_LOG: playlists, SONG_LOG: songs, MEMBERSHIP_LOG: memberships}


def stitch(store: Store, source: Tables) -> None:
    """Write change logs for every captured day in ``source``, diffing first snapshots against the last logged state.

    Otherwise an account's first snapshot would report everything as new. Log rows for other days are left unchanged.
    """
    days = snapshot_days(source.read(CAPTURES))
    is_first = col("baseline_date").isNull()
    with temporary_tables(store.spark):
        first_days, metrics = materialise_with_metrics(
            days.filter(is_first), dates=collect_set("snapshot_date")
        )
        if dates := metrics["dates"]:
            logs = build_bridge_logs(store, read_snapshots(source, dates), first_days)
            parallel_map(
                store.spark,
                logs,
                lambda spec: overwrite_days(store, spec, logs[spec], first_days, dates),
            )
            stage_comparisons(store, source, days.filter(~is_first))
        store.commit()
