"""Tests that the cost of a report scales with the requested date or account, not the whole dataset."""

from __future__ import annotations

import json
import re
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tests.scenario import DAY_1, FIRST_RUN
from tests.support import (
    assert_same_rows,
    before_each_write,
    write_tables,
)
from trackdelta.functions.dates import ALL_DATES, DateRange
from trackdelta.jobs.setup import initialise_store
from trackdelta.operators.bloom import apply_bloom_filter
from trackdelta.plans.catalogs.versions import with_validity_period
from trackdelta.plans.reports import queries
from trackdelta.plans.reports.archive import read_catalog_versions, export_days
from trackdelta.schemas import (
    CAPTURES,
    MEMBERSHIP_LOG,
    MEMBERSHIP_SNAPSHOTS,
    PLAYLIST_CATALOG,
    PLAYLIST_LOG,
    PLAYLIST_SNAPSHOTS,
    SONG_CATALOG,
    SONG_LOG,
    SONG_SNAPSHOTS,
)
from trackdelta.sources.store import Store
from trackdelta.sources.tables import Folder

ACCOUNT_IDS = range(200)
SIDS = range(100)
NOON = FIRST_RUN.started_at


@pytest.mark.parametrize(
    "n_blocks, most_others", [(1 << 20, 0), (64, 500), (1, 99_500)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(spark, n_blocks, most_others):
    df = spark.range(100_000).selectExpr(
        "id % 1000 AS pid", "string(id DIV 1000) AS name", "id % 200 = 0 AS due"
    )
    filtered_df = apply_bloom_filter(df, df.filter("due"), ["pid", "name"], n_blocks)
    assert (
        filtered_df.filter("due").count() == 500
        and filtered_df.filter("NOT due").count() <= most_others
    )


def day(offset: int) -> date:
    return DAY_1 + timedelta(offset)


def week(spark, base_dir: Path, capture_days: list[int]) -> Store:
    """Build a store from one week of snapshots, with captures only on ``capture_days``.

    Song 1 is renamed on day 2 and removed on day 3. On day 6 it has a membership row again, but no song snapshot.
    """
    songs = [(n, 1, "Alpha" if n < 2 else "Alpha 2", True) for n in range(3)]
    songs += [(n, 2, "Bravo", True) for n in range(7)]
    tables = {
        CAPTURES: [(n, 42, day(n), NOON, NOON) for n in capture_days],
        PLAYLIST_SNAPSHOTS: [(n, 1, "Mix", False, 2, None) for n in range(7)],
        SONG_SNAPSHOTS: songs,
        MEMBERSHIP_SNAPSHOTS: [(capture_id, sid, 1) for capture_id, sid, *_ in songs]
        + [(6, 1, 1)],
    }
    return initialise_store(
        Store(spark, f"{base_dir}/store"),
        Folder(spark, write_tables(base_dir, tables)),
        fill_slots=False,
    )


def test_archiving_one_day_reads_only_that_day_and_baseline_partitions(spark, tmp_path):
    store = week(spark, tmp_path, list(range(7)))
    archive_dir = f"{tmp_path}/archive"
    input_files = []
    export_days(store, DateRange(last=day(5)), archive_dir)
    with before_each_write(lambda df: input_files.extend(df.inputFiles())):
        archive_df = export_days(store, DateRange.on(day(6)), archive_dir)
    assert set(
        re.findall(r"_snapshots/\S*snapshot_date=([\d-]+)", " ".join(input_files))
    ) == {str(day(5)), str(day(6))}
    expected_titles = [
        (day(0), "Alpha"),
        (day(2), "Alpha ⇒ Alpha 2"),
        (day(3), "Alpha 2"),
        (day(6), "Alpha 2"),
    ]
    assert_same_rows(
        archive_df.filter("sid = 1").select("change_date", "title"), expected_titles
    )
    periods_df = with_validity_period(
        SONG_CATALOG, read_catalog_versions(store, archive_dir, SONG_CATALOG)
    )
    expected_periods = [
        ("Alpha", day(0), day(2)),
        ("Alpha 2", day(2), None),
        ("Bravo", day(0), None),
    ]
    assert_same_rows(
        periods_df.select("name", "valid_from", "valid_to"), expected_periods
    )


def test_late_arriving_capture_corrects_archived_catalog_versions(spark, tmp_path):
    archive_dir = f"{tmp_path}/archive"
    is_song_1_on_last_day = (col("change_date") == day(6)) & (col("sid") == 1)
    stale_df = export_days(
        week(spark, tmp_path / "without", [0, 1, 3, 4, 5, 6]), ALL_DATES, archive_dir
    )
    assert stale_df.filter(is_song_1_on_last_day).first().title == "Alpha"
    corrected_df = export_days(
        week(spark, tmp_path / "with", list(range(7))),
        DateRange.on(day(6)),
        archive_dir,
    )
    assert corrected_df.filter(is_song_1_on_last_day).first().title == "Alpha 2"
