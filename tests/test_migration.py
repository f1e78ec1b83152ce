"""Importing monitors' database files. The files, the broken ones included, are made up for the tests."""

from __future__ import annotations

import sqlite3
from contextlib import closing
from datetime import date, datetime, timezone
from pathlib import Path

import pyarrow as pa
import pytest

from tests.scenario import DAY_1, DAY_2
from tests.support import assert_same_rows, configured, create_df
from trackdelta.jobs.migration import IMPORTED_FILES, IMPORTED_RUNS, import_monitors
from trackdelta.jobs.setup import FLAGGED_ROWS
from trackdelta.schemas import (
    ACCOUNTS,
    CAPTURES,
    SLOTS,
    SONG_CATALOG,
    SONG_LOG,
    SONG_SNAPSHOTS,
    with_account_and_date,
)
from trackdelta.sources.monitor_files import (
    FILE_TABLES,
    NUMERIC_COLUMNS,
    TEXT_COLUMNS,
    _make_batch_reader,
    list_files,
    read_files,
)

ONE_SONG_TABLES = dict(
    GrabTimeLog=[("2024-03-01", "12:00:00")],
    Songs=[(1, "Alpha", 1)],
    All_Songs=[(1, "Alpha", 1)],
)


def write_sqlite_file(
    path: Path, without: str | None = None, **tables: list[tuple]
) -> None:
    path.parent.mkdir(exist_ok=True)
    with closing(sqlite3.connect(":memory:")) as conn:
        for table in FILE_TABLES.keys() - {without}:
            columns = FILE_TABLES[table]
            conn.execute(f"CREATE TABLE {table} ({', '.join(columns)})")
            conn.executemany(
                f"INSERT INTO {table} VALUES ({', '.join('?' * len(columns))})",
                tables.get(table, []),
            )
        conn.commit()
        path.write_bytes(conn.serialize())


def test_import_preserves_values_and_creates_captures_only_for_retained_snapshots(
    spark, tmp_path
):
    runs = [("2024-02-20", "09:00:00"), ("2024-03-01", "08:00:00")]
    runs += [("2024-03-01", "21:30:05"), ("2024-03-02", "00:10:00")]
    songs = [
        (2**63 - 1, None, 1),
        (1, "", 0),
        (1, "", 0),
        (2, " 007\x00夜曲\n", 1),
        (3, "007", 1),
    ]
    log = [("2024-03-01", "ADD", 1, 255, 0, None, "")]
    write_sqlite_file(
        tmp_path / "files" / "7",
        GrabTimeLog=runs,
        Songs_Changes=log,
        **{"__Songs": songs},
    )
    with configured(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        accounts = create_df(spark, ACCOUNTS.ddl, [(7, "Asia/Tokyo")])
        store = import_monitors(f"{tmp_path}/files", accounts, f"{tmp_path}/store")

    timestamps = (
        datetime(2024, 3, 1, *time, tzinfo=timezone.utc)
        for time in ((12, 30, 5), (15, 10))
    )
    assert_same_rows(
        store.read(CAPTURES).select("snapshot_date", "captured_at"),
        zip((DAY_1, DAY_2), timestamps),
    )
    assert_same_rows(
        store.read(SLOTS).select("slot", "snapshot_date"),
        [("baseline", DAY_1), ("current", DAY_2)],
    )
    assert_same_rows(
        store.read(IMPORTED_RUNS).drop("captured_at"),
        [(7, date.fromisoformat(d), t) for d, t in runs],
    )
    assert_same_rows(
        store.read(with_account_and_date(SONG_SNAPSHOTS)).drop("capture_id"),
        {(*song, 7, DAY_1) for song in songs},
    )
    assert_same_rows(
        store.read(SONG_LOG), [(7, DAY_1, "ADD", 1, None, False, None, "")]
    )
    assert_same_rows(
        store.read(FLAGGED_ROWS).select("rule", "sid"), [("null_name", 2**63 - 1)]
    )


def test_invalid_files_are_recorded_and_imported_once_fixed(spark, tmp_path):
    input_dir = tmp_path / "files"
    accounts = create_df(spark, ACCOUNTS.ddl, [(n, None) for n in range(1, 9)])
    write_sqlite_file(input_dir / "1.db", **ONE_SONG_TABLES)
    write_sqlite_file(input_dir / "2.db", without="All_Songs", **ONE_SONG_TABLES)
    write_sqlite_file(
        input_dir / "3.db",
        **ONE_SONG_TABLES,
        Belongs_Changes=[("yesterday", "ADD", 1, 1)],
    )
    write_sqlite_file(
        input_dir / "4.db", **ONE_SONG_TABLES, Belongs=[(1, 1), ("one", 1)]
    )
    (input_dir / "5.db").write_text("no database at all")
    (input_dir / "6.db").touch()
    for name in ("7.db", "7.bak", "notes.db"):
        write_sqlite_file(input_dir / name, **ONE_SONG_TABLES)
    original_contents = {path: path.read_bytes() for path in input_dir.iterdir()}

    store = import_monitors(str(input_dir), accounts, f"{tmp_path}/store")
    errors = {
        row.file_name or row.account_id: row.problem
        for row in store.read(IMPORTED_FILES).collect()
    }
    assert "one" in errors.pop("4.db")
    assert errors == {
        "1.db": None,
        "2.db": "no such table: All_Songs",
        "3.db": "a key is null or malformed in Belongs_Changes",
        "5.db": "file is not a database",
        **dict.fromkeys([6, 8], "no file, or an empty one"),
        **dict.fromkeys(["7.db", "7.bak"], "the account has several files"),
        "notes.db": "its name is no account id",
    }
    assert_same_rows(
        store.read(with_account_and_date(SONG_SNAPSHOTS)).select("account_id"), [(1,)]
    )
    assert (
        import_monitors(str(input_dir), accounts, store.root).version == store.version
    )
    assert {
        path: path.read_bytes() for path in input_dir.iterdir()
    } == original_contents

    write_sqlite_file(input_dir / "2.db", **ONE_SONG_TABLES)
    updated_store = import_monitors(str(input_dir), accounts, store.root)
    assert_same_rows(
        updated_store.read(SONG_CATALOG), [(1, 1, "Alpha", True), (2, 1, "Alpha", True)]
    )
    assert_same_rows(
        updated_store.read(CAPTURES).select("account_id", "capture_id"),
        [(1, -1), (2, -2)],
    )
    assert_same_rows(
        updated_store.read(IMPORTED_FILES).filter("account_id = 2"), [(2, "2.db", None)]
    )


@pytest.mark.parametrize("mounted", [True, False])
def test_large_local_file_is_split_across_tasks_and_remote_file_is_fetched(
    spark, tmp_path, mounted
):
    memberships = [(sid, sid % 7) for sid in range(25_000)]
    write_sqlite_file(tmp_path / "files" / "1.db", Belongs=memberships)
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.monitors{mounted:d}.link./old", tmp_path.as_uri()
    )
    input_dir = f"{tmp_path}/files" if mounted else "viewfs://monitors0/old/files"
    df = read_files(input_dir, list_files(spark, input_dir), slice_bytes=50_000)
    assert_same_rows(df.select("sid", "pid"), memberships)
    assert not mounted or df.selectExpr("spark_partition_id()").distinct().count() > 3


def test_small_files_are_batched_and_errors_are_attributed_to_the_source_file(tmp_path):
    splits = []
    for n in range(30):
        write_sqlite_file(
            path := tmp_path / f"{n}.db",
            **ONE_SONG_TABLES,
            Belongs=[("one" if n else 1, 1)] * (n < 2),
        )
        splits.append(
            dict(
                file_name=path.name,
                account_id=n,
                path=str(path),
                content=None,
                part=0,
                n_parts=1,
            )
        )
    string_fields = dict.fromkeys(
        ("file_name", "table", "problem", *TEXT_COLUMNS), pa.string()
    )
    read_batches = _make_batch_reader(
        pa.schema(
            string_fields | dict.fromkeys(("account_id", *NUMERIC_COLUMNS), pa.int64())
        )
    )
    batches = list(read_batches([pa.RecordBatch.from_pylist(splits)]))
    rows = pa.Table.from_batches(batches).to_pylist()
    assert len(batches) == len(ONE_SONG_TABLES) + 2
    assert [row["file_name"] for row in rows if row["problem"]] == ["1.db"]
    valid_rows = [
        (row["account_id"], row["table"]) for row in rows if not row["problem"]
    ]
    assert_same_rows(
        valid_rows,
        [(0, "Belongs"), *((n, table) for n in range(30) for table in ONE_SONG_TABLES)],
    )
