"""Queries that replay tables through the streaming jobs in micro-batches, with restarts, and return the final state."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from trackdelta.jobs.queries import (
    read_log_for_new_runs,
    create_scratch_store,
    union_change_logs,
)
from trackdelta.schemas import (
    CAPTURES,
    FETCH_RUNS,
    LOGS,
    MEMBERSHIP_LOG,
    PLAYLIST_CATALOG,
    PLAYLIST_LOG,
    RESPONSES,
    SONG_LOG,
    STORE_TABLES,
    TableSpec,
)
from trackdelta.sources.published import PublishedTables
from trackdelta.sources.scratch import new_scratch_path
from trackdelta.sources.store import Store
from trackdelta.sources.tables import Folder, read_table
from trackdelta.streaming import logs, responses

_ARRIVAL_TIME_COLUMNS = {
    FETCH_RUNS: "started_at",
    RESPONSES: "landed_at",
    CAPTURES: "logged_at",
}
