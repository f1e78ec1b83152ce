"""Migrate the per-account database files of legacy monitors into a single store.

Each file holds an account's logs, catalogs and run log, but only two snapshots: current and baseline. These are
imported as captures, so the daily job diffs its next run against them just as the legacy monitor would have.
"""

from __future__ import annotations

from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    dayofmonth,
    desc,
    least,
    lit,
    make_timestamp,
    month,
    substring,
    when,
    year,
)

from trackdelta.functions.dates import zone_or_utc
from trackdelta.jobs.ingest import commit_captures, stage_slots
from trackdelta.jobs.setup import FLAGGED_ROWS, configure_layout, flagged_rows
from trackdelta.operators.constraints import conform_to_schema
from trackdelta.operators.joins import lookup_join, union_by_name
from trackdelta.operators.merge import find_missing_rows
from trackdelta.operators.ranking import add_row_number, top_k
from trackdelta.schemas import (
    ACCOUNTS,
    CAPTURES,
    CATALOGS,
    MEMBERSHIP_LOG,
    MEMBERSHIP_SNAPSHOTS,
    PLAYLIST_CATALOG,
    PLAYLIST_LOG,
    PLAYLIST_SNAPSHOTS,
    SNAPSHOTS,
    SONG_CATALOG,
    SONG_LOG,
    SONG_SNAPSHOTS,
    STORE_TABLES,
    TableSpec,
)
from trackdelta.session import run_in_parallel
from trackdelta.sources.monitor_files import (
    BASELINE_PREFIX,
    FILE_TABLES,
    BOOLEAN_COLUMNS,
    RUN_LOG_TABLE,
    list_files,
    read_files,
)
from trackdelta.sources.scratch import materialise, temporary_tables
from trackdelta.sources.store import Store

# One row per file seen and per account with no file. A null ``problem`` marks an imported file, which is not read again.
IMPORTED_FILES = TableSpec(
    "imported_files",
    dict(account_id="bigint", file_name="string", problem="string"),
    key=("account_id", "file_name"),
)

IMPORTED_RUNS = TableSpec(
    "imported_runs",
    dict(
        account_id="bigint",
        snapshot_date="date",
        local_time="string",
        captured_at="timestamp",
    ),
    key=("account_id", "snapshot_date", "local_time"),
)

FILE_TABLE_BY_SPEC = {
    PLAYLIST_SNAPSHOTS: "Playlists",
    SONG_SNAPSHOTS: "Songs",
    MEMBERSHIP_SNAPSHOTS: "Belongs",
    PLAYLIST_LOG: "Playlists_Changes",
    SONG_LOG: "Songs_Changes",
    MEMBERSHIP_LOG: "Belongs_Changes",
    PLAYLIST_CATALOG: "All_Playlists",
    SONG_CATALOG: "All_Songs",
}
_KEY_COLUMNS = ("snapshot_date", "local_time", "change_date", "pid", "sid")
_TIME_OF_DAY_PATTERN = r"^([01]\d|2[0-3]):[0-5]\d:[0-5]\d$"


def _prevalidate_new_files(store: Store, listed_files: DataFrame) -> DataFrame:
    """Return the files not yet imported, with any ``problem`` that can be detected without opening them."""
    imported_files = store.read(IMPORTED_FILES).filter("problem IS NULL")
    existing_accounts = union_by_name(
        df.select("account_id")
        for df in (imported_files, *map(store.read, (CAPTURES, *CATALOGS)))
    )
    new_files = listed_files.join(imported_files, "file_name", "anti")
    new_files = new_files.join(
        existing_accounts.distinct().withColumn("present", lit(True)),
        "account_id",
        "left",
    )
    problem = (
        when(col("account_id").isNull(), "its name is no account id")
        .when(col("present"), "the store has this account already")
        .when(
            count("*").over(Window.partitionBy("account_id")) > 1,
            "the account has several files",
        )
    )
    return new_files.select("account_id", "file_name", problem.alias("problem"))


def _cast_and_validate(df: DataFrame) -> DataFrame:
    """Cast date and boolean columns. Flags other than 0 or 1 become null, and a null or malformed key sets ``problem``."""
    date_cols = {
        name: col(name).try_cast("date") for name in ("snapshot_date", "change_date")
    }
    bool_cols = {
        name: when(col(name).isin(0, 1), col(name) == 1) for name in BOOLEAN_COLUMNS
    }
    time_cols = {
        "local_time": when(
            col("local_time").rlike(_TIME_OF_DAY_PATTERN), col("local_time")
        )
    }

    def is_missing_key(column: str) -> Column:
        tables = [
            table
            for table, column_map in FILE_TABLES.items()
            if column in column_map.values()
        ]
        return col("table").isin(tables) & col(column).isNull()

    key_error = when(
        reduce(or_, map(is_missing_key, _KEY_COLUMNS)),
        concat(lit("a key is null or malformed in "), "table"),
    )
    return df.withColumns(date_cols | bool_cols | time_cols).withColumn(
        "problem", coalesce("problem", key_error)
    )


def _build_run_logs(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Extract the run logs and derive ``captured_at`` using each account's time zone, falling back to UTC."""
    runs = lookup_join(
        df.filter(col("table") == RUN_LOG_TABLE), accounts, "account_id", "left"
    )
    date_parts = (extract("snapshot_date") for extract in (year, month, dayofmonth))
    time_parts = (substring("local_time", pos, 2).cast("int") for pos in (1, 4, 7))
    captured_at = make_timestamp(
        *date_parts, *time_parts, zone_or_utc(col("time_zone"))
    )
    return conform_to_schema(runs.withColumn("captured_at", captured_at), IMPORTED_RUNS)


def _build_captures(store: Store, runs: DataFrame) -> DataFrame:
    """Build a capture from the last run on each account's two latest dates, with the ``prefix`` of its snapshot tables.

    Capture IDs are negative and count down from below all existing IDs, so they sort before every fetcher run.
    """
    days = runs.groupBy("account_id", "snapshot_date").agg(
        F.max("captured_at").alias("captured_at")
    )
    latest_days = top_k(days, ["account_id"], [desc("snapshot_date")], 2).withColumn(
        "all", lit(0)
    )
    min_id = store.read(CAPTURES).agg(least(F.min("capture_id"), lit(0))).first()[0]
    return add_row_number(
        materialise(latest_days), ["all"], ["account_id", "place"], "number"
    ).select(
        (lit(min_id) - col("number")).alias("capture_id"),
        *days.columns,
        when(col("place") == 1, "").otherwise(BASELINE_PREFIX).alias("prefix"),
    )


def _stage_rows(store: Store, df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Write the rows from valid files without committing, and return their captures."""
    runs = materialise(_build_run_logs(df, accounts))
    captures = materialise(_build_captures(store, runs))

    def extract_table(spec: TableSpec) -> DataFrame:
        name = FILE_TABLE_BY_SPEC[spec]
        if spec not in SNAPSHOTS:
            return df.filter(col("table") == name).select(*spec.columns).distinct()
        snapshot_rows = df.filter(col("table").isin(name, BASELINE_PREFIX + name)).drop(
            "snapshot_date"
        )
        joined = lookup_join(
            snapshot_rows,
            captures.withColumn("table", concat("prefix", lit(name))),
            ["account_id", "table"],
        )
        return joined.select(*spec.columns, "account_id", "snapshot_date").distinct()

    tables = {spec: extract_table(spec) for spec in FILE_TABLE_BY_SPEC}
    tables[FLAGGED_ROWS] = flagged_rows(
        {spec: tables[spec] for spec in SNAPSHOTS if spec.required}
    )
    tables[IMPORTED_RUNS], tables[ACCOUNTS] = runs, find_missing_rows(
        store.read(ACCOUNTS), accounts, ACCOUNTS.key
    )
    run_in_parallel(
        store.spark,
        *(partial(store.append, spec, table) for spec, table in tables.items()),
    )
    stage_slots(store, captures)
    return captures


def import_monitors(
    files_dir: str, accounts: DataFrame, store_dir: str, n_buckets: int | None = None
) -> Store:
    """Import the files in ``files_dir``, each named after its account ID, creating the store if needed.

    ``accounts`` provides the time zones of the run logs. Each file is imported atomically: one that is unreadable, is
    missing a table or has a row with a missing key is recorded in ``imported_files`` with the reason and retried by
    the next import. The import is idempotent and never modifies the source files.
    """
    spark = accounts.sparkSession
    accounts = conform_to_schema(accounts, ACCOUNTS)
    store = Store(spark, store_dir)
    configure_layout(store, accounts, n_buckets)
    store.create([*STORE_TABLES, ACCOUNTS, FLAGGED_ROWS, IMPORTED_FILES, IMPORTED_RUNS])
    import_log = store.read(IMPORTED_FILES)
    listed_files = list_files(spark, files_dir)
    with temporary_tables(spark):
        new_files = materialise(_prevalidate_new_files(store, listed_files))
        rows = materialise(
            _cast_and_validate(
                read_files(
                    files_dir, new_files.filter("problem IS NULL").drop("problem")
                )
            )
        )
        problems = union_by_name(
            [new_files, rows.filter("problem IS NOT NULL").select(*new_files.columns)]
        )
        file_statuses = materialise(
            problems.groupBy(*IMPORTED_FILES.key).agg(F.min("problem").alias("problem"))
        )
        valid_rows = lookup_join(
            rows,
            file_statuses.filter("problem IS NOT NULL").select("file_name"),
            "file_name",
            "anti",
        )
        captures = (
            None
            if file_statuses.filter("problem IS NULL").isEmpty()
            else _stage_rows(store, valid_rows, accounts)
        )

        seen_files = union_by_name(
            [import_log.filter("problem IS NULL"), file_statuses]
        )
        missing_files = accounts.join(seen_files, "account_id", "anti").withColumn(
            "problem", lit("no file, or an empty one")
        )
        updated_log = materialise(
            conform_to_schema(
                union_by_name([seen_files, missing_files]), IMPORTED_FILES
            )
        )
        if (
            not updated_log.subtract(import_log)
            .union(import_log.subtract(updated_log))
            .isEmpty()
        ):
            store.replace(IMPORTED_FILES, updated_log)
        commit_captures(store, captures)
    return store
