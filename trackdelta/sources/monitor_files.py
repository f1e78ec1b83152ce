"""Read the SQLite files of single-account monitors into one DataFrame, in parallel on the executors."""

from __future__ import annotations

import sqlite3
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from contextlib import closing
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import ceil, regexp_extract, substring_index

from trackdelta.operators.bloom import apply_bloom_filter
from trackdelta.operators.joins import lookup_join
from trackdelta.session import get_shuffle_partitions
from trackdelta.sources import files

RUN_LOG_TABLE = "GrabTimeLog"
BASELINE_PREFIX = "__"

# The source schema: twelve SQLite tables, each with a mapping from source to target column names.
_PLAYLIST_COLUMN_MAP = dict(
    Pid="pid",
    Name="name",
    Subscribed="subscribed",
    TrackCount="track_count",
    Avartar="cover_url",
)
_SONG_COLUMN_MAP = dict(Sid="sid", Name="name", Available="available")
_MEMBERSHIP_COLUMN_MAP = dict(Sid="sid", Pid="pid")
_CHANGE_COLUMN_MAP = dict(ChangeDate="change_date", ChangeType="change_type")
_RENAME_COLUMN_MAP = dict(OldName="old_name", NewName="new_name")
FILE_TABLES = {
    RUN_LOG_TABLE: dict(GrabDate="snapshot_date", GrabTime="local_time"),
    "Playlists": _PLAYLIST_COLUMN_MAP,
    "Songs": _SONG_COLUMN_MAP,
    "Belongs": _MEMBERSHIP_COLUMN_MAP,
    "__Playlists": _PLAYLIST_COLUMN_MAP,
    "__Songs": _SONG_COLUMN_MAP,
    "__Belongs": _MEMBERSHIP_COLUMN_MAP,
    "Playlists_Changes": dict(
        _CHANGE_COLUMN_MAP,
        Pid="pid",
        **_RENAME_COLUMN_MAP,
        SongsAdded="songs_added",
        SongsDeleted="songs_deleted",
    ),
    "Songs_Changes": dict(
        _CHANGE_COLUMN_MAP,
        Sid="sid",
        OldAvailable="old_available",
        NewAvailable="new_available",
        **_RENAME_COLUMN_MAP,
    ),
    "Belongs_Changes": _CHANGE_COLUMN_MAP | _MEMBERSHIP_COLUMN_MAP,
    "All_Playlists": _PLAYLIST_COLUMN_MAP,
    "All_Songs": _SONG_COLUMN_MAP,
}

BOOLEAN_COLUMNS = ("subscribed", "available", "old_available", "new_available")
NUMERIC_COLUMNS = (
    "pid",
    "sid",
    "track_count",
    "songs_added",
    "songs_deleted",
    *BOOLEAN_COLUMNS,
)
TEXT_COLUMNS = (
    "snapshot_date",
    "local_time",
    "change_date",
    "change_type",
    "name",
    "old_name",
    "new_name",
    "cover_url",
)

SPLIT_SIZE_BYTES = 64 << 20
_BATCH_ROWS = 10_000


def _scan_binary_files(spark: SparkSession, input_dir: str) -> DataFrame:
    file_name = substring_index("path", "/", -1)
    account_id = regexp_extract(file_name, r"^(-?\d+)(\.\w+)?$", 1).try_cast("bigint")
    return (
        spark.read.format("binaryFile")
        .load(input_dir)
        .withColumns({"file_name": file_name, "account_id": account_id})
    )


def list_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the ``file_name`` of each non-empty file and the ``account_id`` parsed from it, as in ``42.db``."""
    return _scan_binary_files(spark, input_dir).select("file_name", "account_id")


def _make_batch_reader(
    schema: pa.Schema,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the ``mapInArrow`` function. Nested functions are pickled by value, so executors do not need this package."""

    def open_database(path: str, content: bytes | None) -> sqlite3.Connection:
        if content is None:
            return sqlite3.connect(
                f"{Path(path.removeprefix('file:')).as_uri()}?mode=ro", uri=True
            )
        conn = sqlite3.connect(":memory:")
        conn.deserialize(content)
        return conn

    def fetch_rows(
        path: str, content: bytes | None, part: int, n_parts: int
    ) -> Iterator[tuple[str, list[tuple]]]:
        with closing(open_database(path, content)) as conn:
            conn.execute("BEGIN")
            for table, column_map in FILE_TABLES.items():
                lower_bound, upper_bound = -(2**63), 2**63
                if n_parts > 1:
                    bound_cursors = (
                        conn.execute(f"SELECT {agg}(rowid) FROM {table}")
                        for agg in ("min", "max")
                    )
                    min_rowid, max_rowid = (
                        cur.fetchone()[0] or 0 for cur in bound_cursors
                    )
                    lower_bound, upper_bound = (
                        min_rowid + (max_rowid - min_rowid + 1) * i // n_parts
                        for i in (part, part + 1)
                    )
                query = f"SELECT {', '.join(column_map)} FROM {table} WHERE rowid BETWEEN ? AND ?"
                cursor = conn.execute(query, (lower_bound, upper_bound - 1))
                while rows := cursor.fetchmany(_BATCH_ROWS):
                    yield table, rows

    def build_batch(columns: dict[str, pa.Array]) -> pa.RecordBatch:
        null_column = pa.nulls(len(columns["file_name"]))
        return pa.record_batch(
            [columns.get(name, null_column) for name in schema.names], schema.names
        ).cast(schema)

    def build_error_batch(source: dict, error: Exception) -> pa.RecordBatch:
        return build_batch(
            {
                name: pa.array([value])
                for name, value in dict(source, problem=str(error)).items()
            }
        )

    def convert_chunks(
        table: str, chunks: list[tuple[dict, list[tuple]]]
    ) -> Iterator[pa.RecordBatch]:
        """Combine row chunks from several files into one batch. On a type mismatch, cast each chunk separately."""
        sources, rows = zip(*chunks)
        source_indices = np.repeat(np.arange(len(rows)), list(map(len, rows)))
        source_columns = {
            name: pa.array([source[name] for source in sources]).take(source_indices)
            for name in sources[0]
        }
        try:
            data_columns = dict(
                zip(
                    FILE_TABLES[table].values(),
                    map(pa.array, zip(*chain.from_iterable(rows))),
                )
            )
            matches_schema = all(
                array.type in (pa.null(), schema.field(name).type)
                for name, array in data_columns.items()
            )
            if matches_schema or len(chunks) == 1:
                yield build_batch(
                    dict(
                        source_columns,
                        **data_columns,
                        table=pa.repeat(table, len(source_indices)),
                    )
                )
                return
        except (pa.ArrowInvalid, pa.ArrowTypeError) as error:
            if len(chunks) == 1:
                yield build_error_batch(sources[0], error)
                return
        for chunk in chunks:
            yield from convert_chunks(table, [chunk])

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Read each split, buffering rows per table across files because a batch costs as much as hundreds of rows."""
        buffers = defaultdict(list)
        buffered_counts = Counter()
        for split in (split for batch in batches for split in batch.to_pylist()):
            source = {name: split.pop(name) for name in ("file_name", "account_id")}
            try:
                for table, rows in fetch_rows(**split):
                    buffers[table].append((source, rows))
                    buffered_counts[table] += len(rows)
                    if buffered_counts[table] >= _BATCH_ROWS:
                        del buffered_counts[table]
                        yield from convert_chunks(table, buffers.pop(table))
            except sqlite3.Error as error:
                yield build_error_batch(source, error)
        for table, chunks in buffers.items():
            yield from convert_chunks(table, chunks)

    return read_batches


def read_files(
    input_dir: str, selected_files_df: DataFrame, slice_bytes: int = SPLIT_SIZE_BYTES
) -> DataFrame:
    """Read all raw rows from the files whose ``file_name`` is in ``selected_files_df``, tagged with their ``table``.

    A file that cannot be read completely produces a row with the error message in ``problem``. Files in a directory
    mounted on the executors are opened in place, read-only, and large ones are split across tasks by rowid range. On
    any other file system Spark loads each file whole, which limits the file size to 2 GB.
    """
    spark = selected_files_df.sparkSession
    string_cols = ("file_name", "table", "problem", *TEXT_COLUMNS)
    bigint_cols = ("account_id", *NUMERIC_COLUMNS)
    read_batches = _make_batch_reader(
        pa.schema(
            dict.fromkeys(string_cols, pa.string())
            | dict.fromkeys(bigint_cols, pa.int64())
        )
    )
    ddl = ", ".join(
        [
            *(f"`{name}` string" for name in string_cols),
            *(f"{name} bigint" for name in bigint_cols),
        ]
    )
    files_df = _scan_binary_files(spark, input_dir)
    names_df = selected_files_df.select("file_name")
    source_cols = ("file_name", "account_id", "path")
    if not files.qualify_path(spark, input_dir).startswith("file:"):
        whole_files_df = apply_bloom_filter(files_df, names_df, "file_name").selectExpr(
            *source_cols, "content", "0 AS part", "1 AS n_parts"
        )
        return lookup_join(
            whole_files_df.mapInArrow(read_batches, ddl), names_df, "file_name", "semi"
        )
    matched_df = files_df.join(names_df, "file_name", "semi").select(
        *source_cols, ceil(files_df.length / slice_bytes).alias("n_parts")
    )
    splits_df = matched_df.selectExpr(
        "*", "binary(NULL) AS content", "explode(sequence(0, n_parts - 1)) AS part"
    )
    return splits_df.repartition(get_shuffle_partitions(spark)).mapInArrow(
        read_batches, ddl
    )
