"""Update a store's change logs and catalogs from snapshots.

The ``stage_`` functions write without committing, so that a job can combine several of them in one version.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set

from trackdelta.functions.dates import ALL_DATES, DateRange
from trackdelta.jobs.rotation import stage_rotation
from trackdelta.operators.bloom import prefilter_by_keys, apply_bloom_filter
from trackdelta.operators.grouping import merge_versions
from trackdelta.operators.joins import lookup_join, union_by_name
from trackdelta.operators.merge import find_changed_rows, replace_groups, upsert
from trackdelta.plans.captures.current import (
    ComparedDays,
    SnapshotReader,
    prepare_compared_days,
)
from trackdelta.plans.captures.days import (
    find_affected_days,
    get_latest_days,
    snapshot_days,
)
from trackdelta.plans.catalogs.upsert import (
    FED_BY,
    captures_from,
    catalog_writes,
    last_merged_writes,
    last_writes,
)
from trackdelta.plans.changes.compare import (
    membership_diff,
    roll_up_playlists,
    song_diff,
)
from trackdelta.schemas import (
    ACCOUNT_DAY_KEY,
    CAPTURES,
    LOGS,
    MEMBERSHIP_LOG,
    MEMBERSHIP_SNAPSHOTS,
    PLAYLIST_CATALOG,
    PLAYLIST_LOG,
    PLAYLIST_SNAPSHOTS,
    SLOTS,
    SNAPSHOTS,
    SONG_CATALOG,
    SONG_LOG,
    SONG_SNAPSHOTS,
    TableSpec,
)
from trackdelta.session import parallel_map, run_in_parallel
from trackdelta.sources.files import COMPRESSION
from trackdelta.sources.partitions import Buckets, Dates, account_bucket
from trackdelta.sources.published import Draft
from trackdelta.sources.scratch import (
    materialise,
    materialise_with_metrics,
    temporary_tables,
)
from trackdelta.sources.store import KEY_BUCKETS, Store
from trackdelta.sources.tables import Folder, Snapshots, Tables


def _select_account_days(days: DataFrame) -> DataFrame:
    return days.select("account_id", col("snapshot_date").alias("change_date"))


def overwrite_days(
    store: Store | Draft,
    spec: TableSpec,
    df: DataFrame,
    days: DataFrame,
    dates: Dates,
    buckets: Buckets | None = None,
    n_days: int | None = None,
) -> None:
    """Overwrite a log's rows for ``days`` with ``df``, even if ``df`` is empty.

    ``days`` must fall within ``dates`` and ``buckets``. Only partitions that already hold rows for those days are
    rewritten, which happens after a rerun or a late capture. Elsewhere ``df`` is appended, leaving other accounts'
    files untouched.
    """
    days = _select_account_days(days)
    existing = store.read(spec, dates, buckets)
    stale_partitions = (), ()
    if existing.inputFiles():
        stale_rows = lookup_join(
            prefilter_by_keys(existing, days, ACCOUNT_DAY_KEY, n_days),
            days,
            ACCOUNT_DAY_KEY,
            "semi",
        )
        stale_partitions = stale_rows.agg(
            collect_set("change_date"), collect_set(account_bucket())
        ).first()
    store.replace(
        spec,
        replace_groups(store.read(spec, *stale_partitions), days, df),
        *stale_partitions,
    )


def _stage_logs(
    store: Store | Draft, compared: ComparedDays, snapshots: Snapshots
) -> None:
    """Stage the song and membership logs, then roll up the playlist log from them so the large diffs run only once."""
    days = compared.days

    def write_log(spec: TableSpec, df: DataFrame) -> DataFrame:
        overwrite_days(
            store, spec, df, days, compared.dates, compared.buckets, compared.n_days
        )
        log_df = store.read(spec, compared.dates, compared.buckets)
        return prefilter_by_keys(
            log_df, _select_account_days(days), ACCOUNT_DAY_KEY, compared.n_days
        )

    song_changes, membership_changes = run_in_parallel(
        store.spark,
        lambda: write_log(SONG_LOG, song_diff(days, snapshots.songs)),
        lambda: write_log(MEMBERSHIP_LOG, membership_diff(days, snapshots.memberships)),
    )
    # Changed songs are only matched against the new memberships, so skip rereading the baseline memberships.
    snapshots = snapshots._replace(
        memberships=compared.reader.read(MEMBERSHIP_SNAPSHOTS, compared.dates)
    )
    write_log(
        PLAYLIST_LOG,
        roll_up_playlists(days, snapshots, song_changes, membership_changes),
    )


def stage_comparisons(store: Store | Draft, source: Tables, days: DataFrame) -> None:
    """Diff ``days`` against their baselines and stage the three logs, reading only those snapshots from ``source``."""
    compared = prepare_compared_days(source, days)
    if compared.n_days:
        _stage_logs(store, compared, Snapshots(*map(compared.both_sides, SNAPSHOTS)))


def _materialise_writes_with_metrics(
    applied_captures: DataFrame, captures: DataFrame
) -> tuple[DataFrame, dict]:
    writes = catalog_writes(applied_captures, captures)
    return materialise_with_metrics(
        writes, **SnapshotReader.measures(), dates=collect_set("snapshot_date")
    )


def _stage_upsert(
    store: Store, catalog: TableSpec, incoming: DataFrame, buckets: Buckets
) -> None:
    changes = find_changed_rows(
        store.read_clustered(catalog, buckets), incoming, catalog.key
    )
    changes, metrics = materialise_with_metrics(
        changes, buckets=collect_set(account_bucket())
    )
    if changed_buckets := metrics["buckets"]:
        existing = store.read_clustered(catalog, changed_buckets)
        merged = upsert(existing, changes, catalog.key)
        store.replace(
            catalog,
            merged,
            buckets=changed_buckets,
            rebalance=not existing.inputFiles(),
        )


def stage_catalogs(
    store: Store,
    source: Tables,
    applied_captures: DataFrame,
    captures: DataFrame,
    catalogs: Mapping[TableSpec, TableSpec] = FED_BY,
) -> None:
    """Upsert ``applied_captures`` into the catalogs. ``catalogs`` maps each catalog to its snapshot table.

    Incoming rows are deduplicated by key and partitioned to match the catalog's buckets, so the catalog is never
    shuffled. Only account buckets that contain a changed row are rewritten.
    """
    writes, metrics = _materialise_writes_with_metrics(applied_captures, captures)
    if not metrics["buckets"]:
        return
    reader = SnapshotReader(source, writes, metrics["buckets"], metrics["extent"])

    def upsert_catalog(catalog: TableSpec) -> None:
        incoming = last_writes(
            catalog, writes, reader.read(catalogs[catalog], metrics["dates"])
        )
        _stage_upsert(store, catalog, incoming, metrics["buckets"])

    parallel_map(store.spark, catalogs, upsert_catalog)


def _merge_capture_versions(spec: TableSpec, df: DataFrame) -> DataFrame:
    return merge_versions(
        df,
        "account_id",
        "capture_id",
        [name for name in spec.columns if name != "capture_id"],
    )


def stage_changes(
    store: Store,
    source: Tables,
    days: DataFrame,
    applied_captures: DataFrame,
    captures: DataFrame,
) -> None:
    """Stage the logs for ``days`` and upsert ``applied_captures`` into the catalogs.

    ``applied_captures`` must include the captures of ``days``. When snapshot rows include the account ID, the song log
    and the song catalog share a single shuffle.
    """
    spark = store.spark
    if isinstance(source, Folder):
        run_in_parallel(
            spark,
            lambda: stage_comparisons(store, source, days),
            lambda: stage_catalogs(store, source, applied_captures, captures),
        )
        return
    compared, (writes, metrics) = run_in_parallel(
        spark,
        lambda: prepare_compared_days(source, days),
        lambda: _materialise_writes_with_metrics(applied_captures, captures),
    )
    if not (buckets := metrics["buckets"]):
        return
    reader = SnapshotReader(source, writes, buckets, metrics["extent"])

    def stage_playlist_catalog() -> None:
        incoming = last_writes(
            PLAYLIST_CATALOG, writes, reader.read(PLAYLIST_SNAPSHOTS, metrics["dates"])
        )
        _stage_upsert(store, PLAYLIST_CATALOG, incoming, buckets)

    def stage_song_catalog() -> None:
        incoming = last_merged_writes(
            SONG_CATALOG, writes, songs, store.notes.get(KEY_BUCKETS)
        )
        _stage_upsert(store, SONG_CATALOG, incoming, buckets)

    def stage_logs() -> None:
        if compared.n_days:
            memberships = _merge_capture_versions(
                MEMBERSHIP_SNAPSHOTS, compared.both_sides(MEMBERSHIP_SNAPSHOTS)
            )
            _stage_logs(
                store,
                compared,
                Snapshots(compared.both_sides(PLAYLIST_SNAPSHOTS), songs, memberships),
            )

    songs = materialise(
        _merge_capture_versions(
            SONG_SNAPSHOTS, reader.read(SONG_SNAPSHOTS, metrics["dates"])
        ),
        COMPRESSION,
    )
    run_in_parallel(spark, stage_logs, stage_song_catalog, stage_playlist_catalog)


def stage_incoming_captures(store: Store, source: Tables, captures: DataFrame) -> None:
    """Stage new captures, which may arrive out of order, and recompute the logs for every affected day.

    A capture affects its own day and, if it is a rerun or arrives late, the account's next captured day. The
    history of accounts that do not appear in ``captures`` is never shuffled.
    """
    store.create([CAPTURES, *LOGS])
    batch = captures.dropDuplicates(["capture_id"])
    batch, metrics = materialise_with_metrics(
        batch, buckets=collect_set(account_bucket())
    )
    existing = store.read(CAPTURES, buckets=metrics["buckets"])
    new_captures = materialise(
        batch.join(
            apply_bloom_filter(existing, batch, "capture_id"), "capture_id", "anti"
        )
    )
    run_in_parallel(
        store.spark,
        lambda: stage_comparisons(
            store, source, find_affected_days(existing, new_captures)
        ),
        lambda: store.append(CAPTURES, new_captures),
    )
    if store.has(SLOTS):
        stage_rotation(store, source, new_captures)


def compare_latest_snapshots(store: Store, source: Tables) -> None:
    """Diff each account's latest snapshot against its baseline, overwrite that day's logs and upsert the catalogs."""
    captures = source.read(CAPTURES)
    days = get_latest_days(captures)
    with temporary_tables(store.spark):
        stage_changes(store, source, days, days, captures)
        store.commit()


def backfill(source: Tables, output: Store | Draft) -> None:
    """Rebuild the three logs in ``output`` from all snapshots in ``source``, matching what daily runs would have written.

    Raises ``ValueError`` if an in-place backfill would drop log rows that cannot be rebuilt from snapshots.
    """
    same_store = (
        isinstance(source, Store)
        and isinstance(output, Store)
        and source.digest == output.digest
    )
    if same_store:
        logged_days = union_by_name(
            source.read(spec).select(*ACCOUNT_DAY_KEY) for spec in LOGS
        ).distinct()
        if not logged_days.subtract(
            _select_account_days(source.read(CAPTURES))
        ).isEmpty():
            raise ValueError(
                "the store's logs have days without a snapshot; use recompare or stitch, which keep them"
            )
    elif source.root == output.root:
        raise ValueError(
            "the logs need a folder apart from the tables that they are built from"
        )
    with temporary_tables(output.spark):
        output.clear(LOGS)
        stage_comparisons(output, source, snapshot_days(source.read(CAPTURES)))
        output.commit()


def recompare(store: Store, dates: DateRange = ALL_DATES) -> None:
    """Recompute the logs for the captured days in ``dates`` and upsert the catalogs. Other days' log rows are preserved."""
    captures = store.read(CAPTURES)
    days = dates.select(snapshot_days(captures), "snapshot_date")
    applied_captures = captures_from(dates.select(captures, "snapshot_date"), captures)
    with temporary_tables(store.spark):
        stage_changes(store, store, days, applied_captures, captures)
        store.commit()
