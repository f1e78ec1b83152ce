"""Streaming materialised views of the fetcher's responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    make_dt_interval,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from trackdelta.operators.joins import lookup_join, union_by_name
from trackdelta.operators.merge import latest_by_key
from trackdelta.plans.ingest import flatten, payloads, requests
from trackdelta.schemas import FETCH_RUNS, RESPONSES, TableSpec
from trackdelta.session import run_in_parallel
from trackdelta.sources.scratch import materialise
from trackdelta.sources.store import Store
from trackdelta.streaming.sinks import LiveTable, into_store

# A response is late if it arrives more than this many seconds after its run has finished.
GRACE_SECONDS = 60

LIVE_SONGS = LiveTable(
    TableSpec(
        "live_songs",
        dict(
            sid="bigint",
            name="string",
            available="boolean",
            received_at="timestamp",
            capture_id="bigint",
            seq="bigint",
            position="int",
        ),
        key=("sid",),
    ),
    lambda df: latest_by_key(
        df, ["sid"], ["received_at", "capture_id", "seq", "position"]
    ),
)

INVALID_RESPONSES = LiveTable(
    TableSpec(
        "invalid_responses", RESPONSES.plus(verdict="string").columns, RESPONSES.key
    ),
    lambda df: df.distinct(),
)

REQUEST_ATTEMPTS = LiveTable(
    TableSpec(
        "request_attempts",
        dict(
            capture_id="bigint",
            kind="string",
            request_key="string",
            seq="bigint",
            valid="boolean",
        ),
        key=RESPONSES.key,
    ),
    requests.deciding_attempts,
)

FAILURE_WINDOWS = LiveTable.of_updates(
    TableSpec(
        "failure_windows",
        dict(
            window_start="timestamp",
            kind="string",
            n_responses="bigint",
            n_failed="bigint",
            failure_rate="double",
        ),
        key=("window_start", "kind"),
    )
)

RUN_SUMMARIES = LiveTable(
    TableSpec(
        "run_summaries",
        dict(
            capture_id="bigint",
            account_id="bigint",
            exit_code="int",
            n_responses="bigint",
            n_late="bigint",
            ready_at="timestamp",
        ),
        key=FETCH_RUNS.key,
    ),
    lambda df: df.groupBy("capture_id", "account_id", "exit_code").agg(
        F.sum("n_responses").alias("n_responses"),
        F.sum("n_late").alias("n_late"),
        F.max("ready_at").alias("ready_at"),
    ),
)

RUN_MARKERS = LiveTable(
    TableSpec("run_markers", FETCH_RUNS.columns, FETCH_RUNS.key), lambda df: df
)

# Response counts by arrival time, buffered for runs whose marker has not arrived yet.
UNMATCHED_ARRIVALS = TableSpec(
    "unmatched_arrivals",
    dict(capture_id="bigint", landed_at="timestamp", n_responses="bigint"),
    key=("capture_id", "landed_at"),
)


def track_songs(responses: DataFrame, root: str) -> DataStreamWriter:
    """Maintain the most recently received name and availability of each song, and quarantine invalid responses."""

    def process_batch(store: Store, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = materialise(
            payloads.clear_valid_bodies(payloads.parse_responses(batch_df))
        )
        run_in_parallel(
            store.spark,
            lambda: LIVE_SONGS.update(
                store, flatten.extract_song_writes(parsed_df, "received_at"), batch_id
            ),
            lambda: INVALID_RESPONSES.update(
                store, payloads.get_quarantined_responses(parsed_df), batch_id
            ),
        )

    return into_store(responses, root, LIVE_SONGS.spec.name, process_batch)


def track_requests(responses: DataFrame, root: str) -> DataStreamWriter:
    """Retain the first attempts of each request, which fully determine its state regardless of arrival order."""
    return REQUEST_ATTEMPTS.follow(requests.attempts(responses), root)


def run_progress(store: Store) -> DataFrame:
    """Summarise each run's requests by state as of the latest micro-batch of :func:`track_requests`."""
    return requests.run_progress(
        requests.request_states(store.read(REQUEST_ATTEMPTS.spec))
    )


def track_failure_rates(
    responses: DataFrame,
    root: str,
    window_duration: str = "1 hour",
    slide_duration: str = "15 minutes",
) -> DataStreamWriter:
    """Maintain the fraction of invalid responses per ``kind`` over sliding windows of ``received_at``."""
    failure_rates = (
        payloads.judge_responses(responses)
        .select(
            *RESPONSES.key, "kind", "received_at", payloads.is_valid().alias("valid")
        )
        .dropDuplicates(list(RESPONSES.key))
        .groupBy(window("received_at", window_duration, slide_duration), "kind")
        .agg(count("*").alias("n_responses"), count_if(~col("valid")).alias("n_failed"))
        .withColumns(
            {
                "window_start": col("window.start"),
                "failure_rate": col("n_failed") / col("n_responses"),
            }
        )
    )
    return FAILURE_WINDOWS.follow(failure_rates, root, "update")


def track_runs(markers: DataFrame, responses: DataFrame, root: str) -> DataStreamWriter:
    """Maintain the response count, late response count and ready time for each run marker.

    Streaming state holds one entry per key for deduplication. Markers and unmatched response counts are stored in
    tables and joined in each micro-batch, so skew from a very large run is handled like any other hot join key.
    """
    events = union_by_name(
        [markers, responses.select(*RESPONSES.key, "landed_at")]
    ).dropDuplicates(list(RESPONSES.key))
    finished_at = col("finished_at")
    is_late = col("landed_at") > finished_at + make_dt_interval(secs=lit(GRACE_SECONDS))
    metric_columns = {
        "n_late": when(is_late, col("n_responses")).otherwise(0),
        "ready_at": when(finished_at.isNotNull(), greatest(finished_at, "landed_at")),
    }

    def process_batch(store: Store, batch_df: DataFrame, batch_id: int) -> None:
        store.create([UNMATCHED_ARRIVALS])
        batch_df = materialise(batch_df)
        RUN_MARKERS.update(store, batch_df.filter(col("seq").isNull()), batch_id)
        # Treat each marker as an arrival with zero responses so that runs without responses still get a summary row.
        arrival_counts = batch_df.groupBy(*UNMATCHED_ARRIVALS.key).agg(
            count("seq").alias("n_responses")
        )
        stored_markers = RUN_MARKERS.read(store).withColumn("matched", lit(True))
        arrivals = lookup_join(
            arrival_counts.unionByName(store.read(UNMATCHED_ARRIVALS)),
            stored_markers,
            "capture_id",
            "left",
        )
        run_in_parallel(
            store.spark,
            lambda: RUN_SUMMARIES.update(
                store, arrivals.filter("matched").withColumns(metric_columns), batch_id
            ),
            lambda: store.replace(
                UNMATCHED_ARRIVALS, arrivals.filter(col("matched").isNull())
            ),
        )

    return into_store(events, root, RUN_SUMMARIES.spec.name, process_batch)
