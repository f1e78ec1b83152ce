"""Query wrappers for the jobs. Each runs a job on a new scratch store and reads back its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, explode, lit, when

from trackdelta.functions.changes import DEL, is_change_type
from trackdelta.jobs import compare, rotation, stitch
from trackdelta.jobs.setup import initialise_store, summarise_load
from trackdelta.operators.diff import align_by_key, union_old_and_new
from trackdelta.operators.joins import lookup_join, union_by_name
from trackdelta.plans.captures.days import (
    find_affected_days,
    select_daily_snapshots,
    get_latest_captures,
    get_latest_days,
    get_rows_for_captures,
    snapshot_days,
    with_late_flag,
    with_local_time,
)
from trackdelta.plans.changes.compare import membership_diff
from trackdelta.plans.changes.counters import with_merge_action
from trackdelta.plans.changes.repair import is_deleted_with_only_old_name
from trackdelta.plans.ingest.payloads import DETAIL, LISTING, is_kind
from trackdelta.plans.quality.logs import union_logs
from trackdelta.schemas import (
    ACCOUNT_DAY_KEY,
    ACCOUNTS,
    CAPTURES,
    CATALOGS,
    FETCH_RUNS,
    LOG_NAMES,
    LOGS,
    MEMBERSHIP_LOG,
    MEMBERSHIP_SNAPSHOTS,
    PLAYLIST_CATALOG,
    PLAYLIST_LOG,
    SNAPSHOTS,
    SONG_CATALOG,
    SONG_LOG,
    TableSpec,
)
from trackdelta.sources.partitions import Dates
from trackdelta.sources.published import Draft
from trackdelta.sources.scratch import (
    materialise,
    materialise_with_metrics,
    new_scratch_path,
    temporary_tables,
)
from trackdelta.sources.store import Store
from trackdelta.sources.tables import Folder, Tables, open_tables, read_snapshots


def create_scratch_store(source: Tables, *specs: TableSpec) -> Store:
    """Create a store in scratch space, seeded with copies of the given tables."""
    return initialise_store(
        Store(source.spark, new_scratch_path(source.spark, "store")), source, specs
    )


def _get_written_dates(store: Store, spec: TableSpec) -> Dates:
    """Return the partition dates written since the store was initialised."""
    return {
        day
        for day, _ in store.changed_since(
            Store(store.spark, store.root, version=1), spec
        )
    }


def _read_log_for_days(
    store: Store, spec: TableSpec, days: DataFrame, dates: Dates
) -> DataFrame:
    """Read the log rows for ``days`` and add their ``capture_id``. ``days`` must fall within ``dates``."""
    day_keys = days.select(
        "account_id", col("snapshot_date").alias("change_date"), "capture_id"
    )
    return lookup_join(store.read(spec, dates), day_keys, ACCOUNT_DAY_KEY)


def read_log_for_new_runs(store: Store, spec: TableSpec, inputs: Tables) -> DataFrame:
    """Read the log rows for daily snapshots whose captures are in the store but not in ``inputs``."""
    days = select_daily_snapshots(store.read(CAPTURES)).join(
        inputs.read(CAPTURES), "capture_id", "anti"
    )
    return _read_log_for_days(store, spec, days, _get_written_dates(store, spec))


def init_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Create and load a store, initialise it again to exercise idempotency, and return its row counts.

    Snapshot rows are deduplicated. Rows that violate a not-null constraint are still stored, and are also recorded in
    a separate table.
    """
    source = open_tables(spark, data_dir)
    root = output or new_scratch_path(spark, "store")
    initialise_store(Store(spark, root), source)
    return summarise_load(initialise_store(Store(spark, root), source), source)


def compare_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the playlists that changed on each account's latest captured day, with counts of songs added and deleted.

    Overwrites that day in all three logs, and upserts the baseline rows and then the snapshot rows into both catalogs.
    """
    source = open_tables(spark, data_dir)
    store = create_scratch_store(source, *LOGS, *CATALOGS)
    compare.compare_latest_snapshots(store, source)
    days = get_latest_days(source.read(CAPTURES))
    return _read_log_for_days(
        store, PLAYLIST_LOG, days, _get_written_dates(store, PLAYLIST_LOG)
    ).drop("capture_id")


def backfill_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the three logs from the full snapshot history and return the playlist log.

    The result matches what daily runs would have written and uses the published layout. Rerunning with the same
    ``output`` overwrites the previous result.
    """
    draft = Draft(spark, output or new_scratch_path(spark, "backfill"))
    compare.backfill(open_tables(spark, data_dir), draft)
    return draft.read(PLAYLIST_LOG)


def union_change_logs(tables: Tables) -> DataFrame:
    """Union the three change logs, tagging each row with its ``log_name``."""
    value_cols = [
        "old_name",
        "new_name",
        "old_available",
        "new_available",
        "songs_added",
        "songs_deleted",
    ]
    all_logs = union_logs({spec: tables.read(spec) for spec in LOGS})
    return all_logs.select(
        "log_name", *ACCOUNT_DAY_KEY, "change_type", "pid", "sid", *value_cols
    )


def stitch_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the existing logs and later snapshots into one history, so a first snapshot is not logged as all additions.

    ``origin`` is ``log`` for retained log rows, ``bridge`` on an account's first captured day, and otherwise ``snapshots``.
    """
    source = open_tables(spark, data_dir)
    store = initialise_store(
        Store(spark, output or new_scratch_path(spark, "store")), source, LOGS
    )
    stitch.stitch(store, source)
    origin = when(col("baseline_date").isNull(), "bridge").otherwise("snapshots")
    origins = snapshot_days(source.read(CAPTURES)).select(
        "account_id", "snapshot_date", origin
    )
    return lookup_join(
        union_change_logs(store),
        origins.toDF(*ACCOUNT_DAY_KEY, "origin"),
        ACCOUNT_DAY_KEY,
        "left",
    ).fillna("log", "origin")


def replace_day_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the logs from each day's first run, overwrite the days that were rerun, and count the rows before and after.

    ``rows_undone`` counts the changes logged by the first run that are absent after the last run.
    """
    source = open_tables(spark, data_dir)
    store = create_scratch_store(source)
    captures = source.read(CAPTURES)
    first_runs = captures.groupBy("account_id", "snapshot_date").agg(
        F.min("capture_id").alias("first_run")
    )
    days = materialise(
        snapshot_days(captures).join(first_runs, ["account_id", "snapshot_date"])
    )
    rerun_days = days.filter(col("first_run") != col("capture_id"))
    rerun_keys = rerun_days.select(
        "account_id", col("snapshot_date").alias("change_date")
    )

    def compare_and_read_keys(days_to_compare: DataFrame) -> DataFrame:
        with temporary_tables(spark):
            compare.stage_comparisons(store, source, days_to_compare)
            store.commit()
        log_keys = union_logs(
            {spec: store.read(spec).select(*spec.key) for spec in LOGS}
        )
        return lookup_join(log_keys, rerun_keys, ACCOUNT_DAY_KEY, "semi")

    before = compare_and_read_keys(days.withColumn("capture_id", col("first_run")))
    after = compare_and_read_keys(rerun_days)
    counts = (
        align_by_key(union_old_and_new(before, after), before.columns)
        .groupBy(*ACCOUNT_DAY_KEY, "log_name")
        .agg(
            count_if("in_old").alias("rows_before"),
            count_if("in_new").alias("rows_after"),
            count_if(~col("in_new")).alias("rows_undone"),
        )
    )
    output_keys = rerun_keys.withColumn(
        "log_name", explode(lit(list(LOG_NAMES.values())))
    )
    return output_keys.join(counts, output_keys.columns, "left").fillna(0)


def late_capture_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the membership log without late captures, then apply them and return the retracted and inserted rows.

    A capture is late if a later day for the same account was logged before it. Only its own day and the next captured
    day are recomputed.
    """
    source = open_tables(spark, data_dir)
    store = create_scratch_store(source)
    captures = materialise(with_late_flag(source.read(CAPTURES)))
    on_time_captures = captures.filter(~col("late"))
    store.replace(
        MEMBERSHIP_LOG,
        membership_diff(
            snapshot_days(on_time_captures), source.read(MEMBERSHIP_SNAPSHOTS)
        ),
    )
    store.commit()

    days, metrics = materialise_with_metrics(
        find_affected_days(on_time_captures, captures.filter("late")),
        dates=collect_set("snapshot_date"),
        baseline_dates=collect_set("baseline_date"),
    )
    before = _read_log_for_days(store, MEMBERSHIP_LOG, days, metrics["dates"])
    memberships = source.read(
        MEMBERSHIP_SNAPSHOTS, {*metrics["dates"], *metrics["baseline_dates"]}
    )
    compare.overwrite_days(
        store,
        MEMBERSHIP_LOG,
        membership_diff(days, memberships),
        days,
        metrics["dates"],
    )
    store.commit()
    after = _read_log_for_days(store, MEMBERSHIP_LOG, days, metrics["dates"])

    aligned = align_by_key(
        union_old_and_new(before, after), list(MEMBERSHIP_LOG.columns)
    )
    action = when(~col("in_new"), "retract").when(~col("in_old"), "insert")
    return aligned.select(*MEMBERSHIP_LOG.columns, action.alias("action")).filter(
        col("action").isNotNull()
    )


def rotate_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a two-slot store with all but each account's latest capture, rotate that one in, and count the rows per slot.

    A capture for a new date moves ``current`` to ``baseline``; a rerun replaces ``current`` only.
    """
    source = open_tables(spark, data_dir)
    store = Store(spark, new_scratch_path(spark, "slots"))
    captures = source.read(CAPTURES)
    latest_captures = get_latest_captures(captures)
    rotation.rotate(store, source, captures.join(latest_captures, "capture_id", "anti"))
    rotation.rotate(store, source, captures.join(latest_captures, "capture_id", "semi"))
    return rotation.count_rows_per_slot(store)
