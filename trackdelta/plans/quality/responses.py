"""Schema drift checks for the service's API responses, which have no guaranteed schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, inline, lit, size, struct

from trackdelta.functions.dates import to_local_date
from trackdelta.plans.ingest.payloads import DETAIL, LISTING, SONGS, get_valid_payloads


def _missing_field_stats(field: str, array_col: str, values: Column) -> Column:
    missing_count = size(array_col) - size(array_compact(values))
    return struct(
        lit(field).alias("field"),
        size(array_col).alias("entries"),
        missing_count.alias("missing"),
    )


def count_missing_fields(payloads: DataFrame) -> DataFrame:
    """Count the entries in valid responses that lack each field the monitor reads, by UTC day and response kind."""
    playlist_fields = ("id", "name", "subscribed", "trackCount", "coverImgUrl")
    field_stats = array(
        *(
            _missing_field_stats(field, "playlists", col("playlists")[field])
            for field in playlist_fields
        ),
        *(
            _missing_field_stats(field, "songs", col("songs")[field])
            for field in ("id", "name")
        ),
        _missing_field_stats("st", "songs", F.slice("statuses", 1, size("songs"))),
    )
    with_stats = payloads.withColumns(
        {
            "received_on": to_local_date(col("received_at"), lit("UTC")),
            "tallies": field_stats,
        }
    )
    return (
        get_valid_payloads(
            with_stats, (LISTING, DETAIL, SONGS), "received_on", "kind", "tallies"
        )
        .select("received_on", "kind", inline("tallies"))
        .filter(col("entries") > 0)
        .groupBy("received_on", "kind", "field")
        .agg(F.sum("entries").alias("n_entries"), F.sum("missing").alias("n_missing"))
        .withColumn("missing_share", col("n_missing") / col("n_entries"))
    )
