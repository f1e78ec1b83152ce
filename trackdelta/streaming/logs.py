"""Streaming consumers of the change logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count_if,
    sort_array,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from trackdelta.functions.changes import (
    CHANGE_TYPES,
    CHG,
    is_restoration,
    is_takedown,
    is_change_type,
    playlist_aggregates,
)
from trackdelta.jobs.maintenance import stage_compaction
from trackdelta.operators.merge import find_missing_rows
from trackdelta.plans.captures.current import join_current_playlists
from trackdelta.plans.history.memberships import (
    MEMBERSHIP_KEY,
    last_moves,
    get_membership_events,
)
from trackdelta.schemas import PLAYLIST_CATALOG, SONG_LOG, TableSpec
from trackdelta.sources.scratch import materialise_with_metrics
from trackdelta.sources.store import Store
from trackdelta.sources.tables import open_tables
from trackdelta.streaming.sinks import LiveTable, into_store

DAILY_TOTALS = LiveTable.of_updates(
    TableSpec(
        "daily_totals",
        dict(
            change_date="date",
            subscribed="boolean",
            playlists_added="bigint",
            playlists_deleted="bigint",
            playlists_changed="bigint",
            songs_added="bigint",
            songs_deleted="bigint",
        ),
        key=("change_date", "subscribed"),
    )
)

# Keep deletions as tombstones so that an older, late-arriving addition cannot reinsert a deleted song.
LATEST_MEMBERSHIP_CHANGES = LiveTable(
    TableSpec(
        "last_moves",
        dict(
            account_id="bigint",
            pid="bigint",
            sid="bigint",
            change_date="date",
            added="boolean",
        ),
        key=MEMBERSHIP_KEY,
    ),
    last_moves,
)

ALERTS = TableSpec(
    "alerts",
    dict(
        account_id="bigint",
        change_date="date",
        sid="bigint",
        alert="string",
        name="string",
        pids="array<bigint>",
    ),
    key=SONG_LOG.key,
    dated_by="change_date",
)


def track_daily_totals(
    playlist_log: DataFrame, playlist_catalog: DataFrame, root: str
) -> DataStreamWriter:
    """Maintain daily change totals across all accounts, separately for owned and subscribed playlists."""
    join_keys = list(PLAYLIST_CATALOG.key)
    daily_totals = (
        playlist_log.filter(is_change_type(*CHANGE_TYPES))
        .join(playlist_catalog.select(*join_keys, "subscribed"), join_keys)
        .groupBy("change_date", "subscribed")
        .agg(
            *playlist_aggregates(),
            count_if(is_change_type(CHG)).alias("playlists_changed"),
        )
    )
    return DAILY_TOTALS.follow(daily_totals, root, "update")


def replicate_memberships(membership_log: DataFrame, root: str) -> DataStreamWriter:
    """Apply additions and deletions to a replica of playlist memberships, handling out-of-order events."""
    return LATEST_MEMBERSHIP_CHANGES.follow(get_membership_events(membership_log), root)


def read_replica(store: Store) -> DataFrame:
    """Return the songs in each playlist as of the latest micro-batch of :func:`replicate_memberships`."""
    return (
        LATEST_MEMBERSHIP_CHANGES.read(store)
        .filter("added")
        .select(*MEMBERSHIP_KEY, col("change_date").alias("added_on"))
    )


def alert_on_takedowns(
    song_log: DataFrame, snapshot_dir: str, root: str
) -> DataStreamWriter:
    """Append one alert whenever a song in an account's own playlists is taken down or restored."""
    availability_changes = song_log.filter(is_takedown() | is_restoration()).select(
        *SONG_LOG.key,
        when(is_restoration(), "restored").otherwise("taken_down").alias("alert"),
        col("new_name").alias("name"),
    )

    def process_batch(store: Store, batch_df: DataFrame, batch_id: int) -> None:
        store.create([ALERTS])
        stage_compaction(store, [ALERTS])
        events, metrics = materialise_with_metrics(
            batch_df.distinct(), dates=collect_set("change_date")
        )
        if not metrics["dates"]:
            return
        alerts = (
            join_current_playlists(open_tables(store.spark, snapshot_dir), events)
            .filter(~col("subscribed").eqNullSafe(True))
            .groupBy(*events.columns)
            .agg(sort_array(collect_list("pid")).alias("pids"))
        )
        store.append(
            ALERTS,
            find_missing_rows(store.read(ALERTS, metrics["dates"]), alerts, ALERTS.key),
        )

    return into_store(availability_changes, root, ALERTS.name, process_batch)
