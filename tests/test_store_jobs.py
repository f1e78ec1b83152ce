"""Tests for job idempotency and for the state that jobs write to a store beyond their query results."""

from __future__ import annotations

import json
from datetime import date

import pytest

from tests.scenario import DAY_1, DAY_2, FIRST_RUN
from tests.support import (
    assert_same_rows,
    assert_same_tables,
    create_df,
    run_sql,
    write_tables,
)
from trackdelta.functions.dates import DateRange
from trackdelta.jobs import compare, rotation
from trackdelta.jobs.queries import (
    backfill_changes,
    create_scratch_store,
    stitch_history,
)
from trackdelta.jobs.setup import FLAGGED_ROWS, initialise_store
from trackdelta.schemas import (
    CAPTURES,
    CATALOGS,
    LOGS,
    MEMBERSHIP_LOG,
    MEMBERSHIP_SNAPSHOTS,
    PLAYLIST_CATALOG,
    PLAYLIST_LOG,
    PLAYLIST_SNAPSHOTS,
    SLOT_TABLES,
    SLOTS,
    SNAPSHOTS,
    SONG_CATALOG,
    SONG_LOG,
    SONG_SNAPSHOTS,
    STORE_TABLES,
)
from trackdelta.sources.store import Store
from trackdelta.sources.tables import Folder
from trackdelta.statements import load_statement


@pytest.fixture
def source(spark, awkward_dir):
    return Folder(spark, awkward_dir)


def test_setup_flags_nulls_and_is_idempotent(source):
    store = create_scratch_store(source, *STORE_TABLES)
    null_violations_sql = f"SELECT * EXCLUDE (n_rows) FROM ({load_statement('constraint_violations')}) WHERE rule LIKE 'null%'"
    assert_same_rows(
        store.read(FLAGGED_ROWS), run_sql(source.root, null_violations_sql)
    )
    assert (
        initialise_store(Store(source.spark, store.root), source).version
        == store.version
    )


def test_columns_missing_from_old_log_schema_use_defaults(spark, tmp_path):
    day = date(2024, 1, 1)
    base_schema = "account_id bigint, change_date date, pid bigint"
    old_schema_df = create_df(spark, base_schema, [(1, day, 1)])
    new_schema_df = create_df(
        spark,
        f"{base_schema}, change_type string, songs_added bigint",
        [(1, day, 2, "ADD", None)],
    )
    for df in (old_schema_df, new_schema_df):
        df.write.parquet(f"{tmp_path}/playlist_log.parquet", mode="append")
    stored_df = create_scratch_store(Folder(spark, tmp_path), *STORE_TABLES).read(
        PLAYLIST_LOG
    )
    assert_same_rows(
        stored_df,
        [(1, day, "CHG", 1, None, None, 0, 0), (1, day, "ADD", 2, None, None, None, 0)],
    )


def test_catalog_upsert_is_idempotent(source):
    store = create_scratch_store(source, *CATALOGS)
    captures_df = source.read(CAPTURES)
    for _ in range(2):
        compare.stage_catalogs(store, source, captures_df, captures_df)
        for spec in CATALOGS:
            assert_same_rows(
                store.read(spec), run_sql(source.root, load_statement(spec.name))
            )


def test_compare_latest_snapshots_preserves_other_rows_and_is_idempotent(source):
    store = create_scratch_store(source, *STORE_TABLES)
    compare.compare_latest_snapshots(store, store)

    for spec, diff_name in (
        (SONG_LOG, "song_diff"),
        (MEMBERSHIP_LOG, "membership_diff"),
    ):
        latest_dates_sql = (
            "SELECT (account_id, max(snapshot_date)) FROM captures GROUP BY account_id"
        )
        expected_sql = f"FROM {spec.name} UNION ALL FROM ({load_statement(diff_name)}) WHERE (account_id, change_date) IN ({latest_dates_sql})"
        assert_same_rows(store.read(spec), run_sql(source.root, expected_sql))
    expected_catalog_sql = f"""
        SELECT account_id, sid, name, available
        FROM (FROM song_catalog
              UNION ALL BY NAME FROM ({load_statement("rotate_snapshots")}) JOIN song_snapshots USING (capture_id))
        QUALIFY row_number() OVER (PARTITION BY account_id, sid ORDER BY snapshot_date DESC NULLS LAST) = 1"""
    assert_same_rows(
        store.read(SONG_CATALOG), run_sql(source.root, expected_catalog_sql)
    )

    rerun_store = Store(source.spark, store.root)
    compare.compare_latest_snapshots(rerun_store, rerun_store)
    assert_same_tables(rerun_store, store, LOGS + CATALOGS)


def test_recompare_date_range_preserves_legacy_log(source):
    store = create_scratch_store(source, CAPTURES, *SNAPSHOTS, PLAYLIST_LOG)
    compare.recompare(store, DateRange(date(2024, 3, 3), date(2024, 3, 6)))
    date_predicate = "change_date BETWEEN '2024-03-03' AND '2024-03-06'"
    expected_sql = f"FROM playlist_log UNION ALL FROM ({load_statement('playlist_changes')}) WHERE {date_predicate}"
    assert_same_rows(store.read(PLAYLIST_LOG), run_sql(source.root, expected_sql))


def test_backfill_refuses_to_overwrite_logs_without_snapshots(source):
    store = create_scratch_store(source, CAPTURES, SONG_LOG)
    with pytest.raises(ValueError, match="without a snapshot"):
        compare.backfill(store, Store(source.spark, f"file://{store.root}"))


def test_stitch_diffs_first_snapshot_against_legacy_log_and_is_idempotent(
    spark, tmp_path
):
    legacy_date = date(2024, 2, 1)
    noon = FIRST_RUN.started_at
    tables = {
        PLAYLIST_LOG: [
            (1, legacy_date, change_type, pid, "a", "a", 0, 0)
            for pid, change_type in ((1, "ADD"), (2, "CHG"), (3, "DEL"))
        ],
        SONG_LOG: [(1, legacy_date, "ADD", 5, None, True, "five", "five")],
        MEMBERSHIP_LOG: [
            (1, legacy_date, "ADD", 5, 1),
            (1, legacy_date, "ADD", 5, 2),
            (1, DAY_1, "ADD", 9, 9),
        ],
        CAPTURES: [(10, 1, DAY_1, noon, noon), (20, 1, DAY_2, noon, noon)],
        PLAYLIST_SNAPSHOTS: [
            (10, 1, "a", False, 1, None),
            (20, 1, "b", False, 1, None),
        ],
        SONG_SNAPSHOTS: [(10, 5, "five", False), (20, 5, "five", False)],
        MEMBERSHIP_SNAPSHOTS: [(10, 5, 1), (20, 5, 1)],
    }
    paths = write_tables(tmp_path / "input", tables), f"{tmp_path}/logs"
    stitched_df = stitch_history(spark, *paths)
    assert stitched_df.filter("origin = 'log'").count() == 6
    assert_same_rows(
        stitched_df.filter("origin != 'log'").select(
            "origin", "change_type", "pid", "sid", "songs_deleted"
        ),
        [
            ("bridge", "CHG", 1, None, 0),
            ("bridge", "DEL", 2, None, 1),
            ("bridge", "CHG", None, 5, None),
            ("bridge", "DEL", 2, 5, None),
            ("snapshots", "CHG", 1, None, 0),
        ],
    )
    assert_same_rows(stitch_history(spark, *paths), stitched_df)


def test_rotation_retains_only_slot_snapshots_and_is_idempotent(source, tmp_path):
    store = Store(source.spark, str(tmp_path))
    captures_df = source.read(CAPTURES)
    rotation.rotate(store, source, captures_df.filter("snapshot_date < '2024-03-05'"))
    rotation.rotate(store, source, captures_df)
    for spec in SLOT_TABLES.values():
        assert store.read(spec).join(store.read(SLOTS), "capture_id", "anti").isEmpty()
    rotation.rotate(store, source, captures_df)
    assert store.version == 2
