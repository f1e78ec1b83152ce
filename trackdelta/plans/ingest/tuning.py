"""Find ways to reduce the fetcher's request count. Requests are sequential, so each one saved shortens a run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    lag,
    sort_array,
    unix_micros,
)

from trackdelta.operators.ranking import batch_number, add_row_number, top_k
from trackdelta.plans.ingest import flatten
from trackdelta.plans.ingest.payloads import is_valid, judge_responses
from trackdelta.plans.ingest.requests import MAX_ATTEMPTS, REQUEST


def compute_retry_yield(
    responses: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Compute the request count, success rate and mean retry delay per kind and attempt number.

    Attempts made after a request has already succeeded are excluded.
    """
    attempts = (
        judge_responses(responses)
        .select(*REQUEST, "seq", "received_at", is_valid().alias("valid"))
        .distinct()
    )
    request_window = Window.partitionBy(*REQUEST).orderBy("seq")
    earlier_successes = count_if("valid").over(
        request_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    wait_micros = unix_micros("received_at") - unix_micros(
        lag("received_at").over(request_window)
    )
    return (
        top_k(attempts, REQUEST, ["seq"], max_attempts, "attempt")
        .withColumns(
            {"needed": earlier_successes == 0, "waited": wait_micros / 1_000_000}
        )
        .filter("needed")
        .groupBy("kind", "attempt")
        .agg(
            count("*").alias("n_requests"),
            count_if("valid").alias("n_succeeded"),
            (count_if("valid") / count("*")).alias("success_rate"),
            avg("waited").alias("mean_wait_seconds"),
        )
    )


def plan_merged_batches(
    payloads: DataFrame, size: int = flatten.BATCH_SIZE
) -> DataFrame:
    """Plan the fewest follow-up requests per run by deduplicating songs and skipping those returned inline."""
    songs_to_fetch = (
        flatten.memberships(payloads)
        .filter(col("sid").isNotNull())
        .groupBy("capture_id", "sid")
        .agg(bool_or("is_inline").alias("described"))
        .filter(~col("described"))
    )
    return (
        add_row_number(songs_to_fetch, ["capture_id"], ["sid"], "place")
        .groupBy("capture_id", batch_number("place", size).alias("batch_no"))
        .agg(sort_array(collect_list("sid")).alias("batch"))
        .withColumns({"n_ids": F.size("batch"), "ids": flatten.batch_key(col("batch"))})
        .drop("batch")
    )
