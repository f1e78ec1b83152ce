"""Archive of point-in-time daily reports, rebuilt from snapshots. Captures from later days never change a report.

Alongside the reports, the archive stores the version history of both catalogs and a checksum of each day's source
captures. Adding a day is therefore incremental: it reads only that day's snapshots and their baselines. If a capture
arrives late, the versions are recomputed from its date onwards.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, to_json

from trackdelta.functions.dates import DateRange
from trackdelta.functions.labels import DEFAULT_LABELS, ReportLabels
from trackdelta.functions.sets import fingerprint
from trackdelta.operators.diff import diff
from trackdelta.operators.joins import lookup_join
from trackdelta.plans.captures.current import SnapshotReader, prepare_compared_days
from trackdelta.plans.captures.days import snapshot_days
from trackdelta.plans.catalogs.upsert import FED_BY
from trackdelta.plans.catalogs.versions import (
    get_daily_writes,
    join_catalog_as_of,
    compute_new_versions,
)
from trackdelta.plans.changes import compare
from trackdelta.plans.reports import layout
from trackdelta.schemas import (
    CAPTURES,
    CATALOGS,
    PLAYLIST_CATALOG,
    SNAPSHOTS,
    SONG_CATALOG,
    SONG_LOG,
    TableSpec,
)
from trackdelta.session import parallel_map, run_in_parallel
from trackdelta.sources.exports import overwrite_date_partitions, read_date_partitions
from trackdelta.sources.scratch import (
    materialise,
    materialise_all,
    materialise_with_metrics,
    temporary_tables,
)
from trackdelta.sources.tables import Snapshots, Tables, collect_distinct_dates

# The leading underscore makes Spark skip this directory when reading the archive.
_CATALOG_VERSIONS_DIR = "_catalog_versions"


def read_catalog_versions(
    tables: Tables, archive_dir: str, spec: TableSpec
) -> DataFrame:
    """Read a catalog's version history from the archive in ``archive_dir``."""
    return read_date_partitions(
        tables.spark,
        f"{archive_dir}/{_CATALOG_VERSIONS_DIR}/{spec.name}",
        f"{spec.ddl}, change_date date",
    )


def _update_catalog_versions(
    tables: Tables, dates: DateRange, archive_dir: str
) -> None:
    """Update catalog versions through the end of ``dates``. Checksums are written last, so retries are safe."""
    captures = dates.select(tables.read(CAPTURES), "snapshot_date")
    checksum_path = f"{archive_dir}/{_CATALOG_VERSIONS_DIR}/captures"
    captures_by_day = captures.groupBy(col("snapshot_date").alias("change_date"))
    checksums = captures_by_day.agg(
        to_json(fingerprint("capture_id", "account_id")).alias("captures")
    )
    stored_checksums = dates.select(
        read_date_partitions(
            tables.spark, checksum_path, "change_date date, captures string"
        )
    )
    if not (
        stale_dates := collect_distinct_dates(
            diff(stored_checksums, checksums, ["change_date"], ["captures"]),
            "change_date",
        )
    ):
        return
    rebuild_range = DateRange(first=min(stale_dates))
    unchanged_range = DateRange(last=min(stale_dates) - timedelta(days=1))
    writes = get_daily_writes(rebuild_range.select(captures, "snapshot_date"), captures)
    writes, metrics = materialise_with_metrics(
        writes, **SnapshotReader.measures(), dates=collect_set("snapshot_date")
    )
    reader = SnapshotReader(tables, writes, metrics["buckets"], metrics["extent"])

    def write_new_versions(spec: TableSpec) -> None:
        prior_versions = unchanged_range.select(
            read_catalog_versions(tables, archive_dir, spec)
        )
        new_versions = compute_new_versions(
            spec, prior_versions, writes, reader.read(FED_BY[spec], metrics["dates"])
        )
        overwrite_date_partitions(
            new_versions,
            f"{archive_dir}/{_CATALOG_VERSIONS_DIR}/{spec.name}",
            rebuild_range,
        )

    parallel_map(tables.spark, CATALOGS, write_new_versions)
    overwrite_date_partitions(
        rebuild_range.select(checksums), checksum_path, rebuild_range
    )


def _read_changes(
    tables: Tables, dates: DateRange
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return playlist changes, membership changes and per-playlist song edits for the captured days in ``dates``."""
    compared_days = prepare_compared_days(
        tables, dates.select(snapshot_days(tables.read(CAPTURES)), "snapshot_date")
    )
    days = compared_days.days
    snapshots = Snapshots(*(compared_days.both_sides(spec) for spec in SNAPSHOTS))
    song_edits, membership_changes = materialise_all(
        compare.find_song_edits(days, snapshots.songs),
        compare.membership_diff(days, snapshots.memberships),
    )
    playlist_key = ["capture_id", "pid"]
    edits_by_playlist = compare.holders(days, song_edits, snapshots.memberships)
    song_changes = lookup_join(
        edits_by_playlist,
        snapshots.playlists.select(*playlist_key),
        playlist_key,
        "semi",
    ).select(*SONG_LOG.columns, "pid")
    return (
        materialise(
            compare.roll_up_playlists(days, snapshots, song_edits, membership_changes)
        ),
        membership_changes,
        song_changes.distinct(),
    )


def export_days(
    tables: Tables,
    dates: DateRange,
    archive_dir: str,
    labels: ReportLabels = DEFAULT_LABELS,
) -> DataFrame:
    """Overwrite the report pages for ``dates`` in ``archive_dir`` and return the full archive."""

    def enrich_from_catalog(
        log: DataFrame, catalog_spec: TableSpec, *fields: str
    ) -> DataFrame:
        return join_catalog_as_of(
            log,
            catalog_spec,
            tables.read(catalog_spec),
            read_catalog_versions(tables, archive_dir, catalog_spec),
            fields,
        )

    with temporary_tables(tables.spark):
        (playlist_changes, membership_changes, song_changes), _ = run_in_parallel(
            tables.spark,
            lambda: _read_changes(tables, dates),
            lambda: _update_catalog_versions(
                tables, DateRange(last=dates.last), archive_dir
            ),
        )
        items = layout.items(
            enrich_from_catalog(membership_changes, SONG_CATALOG, "name", "available"),
            song_changes,
        )
        playlist_report = enrich_from_catalog(
            playlist_changes, PLAYLIST_CATALOG, "subscribed"
        ).fillna(False, "subscribed")
        page = layout.page(
            layout.lines(*materialise_all(playlist_report, items)), labels
        )
        return overwrite_date_partitions(page, archive_dir, dates, rebalance=False)
