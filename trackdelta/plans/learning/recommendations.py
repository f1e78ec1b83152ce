"""Recommend songs for playlists based on the contents of similar playlists.

Playlists are assigned to *cohorts* (``circles`` in the stored data): one per MinHash of their songs, shared with a
probability equal to their Jaccard similarity (Das et al., 2007), one for their account, and one global cohort.
A song's score in a cohort is its mean share of the cohort's playlists plus its overall popularity. Its score for
a playlist is the maximum over that playlist's cohorts.
The model is one ranked list per cohort. It scales linearly with the data and needs no pairwise comparisons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    date_sub,
    desc,
    explode,
    floor,
    least,
    lit,
    min_by,
    sequence,
    xxhash64,
)

from trackdelta.functions.changes import ADD, is_change_type
from trackdelta.functions.dates import max_date_subquery
from trackdelta.operators.joins import lookup_join, union_by_name
from trackdelta.operators.ranking import add_row_number, top_k
from trackdelta.plans.learning.classifier import save_report
from trackdelta.session import run_in_parallel, get_shuffle_partitions
from trackdelta.sources.exports import export_parquet
from trackdelta.sources.scratch import materialise, materialise_all

NUM_MINHASHES = 8

_EVERYBODY, _ACCOUNT, _SONG = range(3)
_COHORT_KEY = ["circle_type", "circle_id"]
_RANKS_PER_BLOCK = 10_000

# Sum shares as fixed-point integers, because floating-point sums are order-dependent.
_FIXED_POINT_SCALE = 10**9


def _cohort_columns(cohort_type: int, cohort_id: Column) -> list[Column]:
    return [lit(cohort_type).alias("circle_type"), cohort_id.alias("circle_id")]


def _assign_cohorts(playlist_songs: DataFrame, popularity: DataFrame) -> DataFrame:
    """Assign each playlist to its cohorts, dropping single-playlist cohorts other than the global one."""
    shared_songs = lookup_join(
        playlist_songs, popularity.filter(col("holders") > 1), "sid", "semi"
    )
    minhashes = [
        min_by("sid", xxhash64(lit(seed), "sid")) for seed in range(NUM_MINHASHES)
    ]
    signatures = shared_songs.groupBy("pid").agg(
        array_distinct(array(*minhashes)).alias("sids")
    )
    owners = playlist_songs.groupBy("pid").agg(
        F.min("first_account").alias("first"), F.max("last_account").alias("last")
    )
    members = union_by_name(
        [
            signatures.select("pid", *_cohort_columns(_SONG, explode("sids"))),
            owners.filter(col("first") == col("last")).select(
                "pid", *_cohort_columns(_ACCOUNT, col("first"))
            ),
            owners.select("pid", *_cohort_columns(_EVERYBODY, lit(0))),
        ]
    )
    members = materialise(
        members.join(
            playlist_songs.groupBy("pid").agg(count("*").alias("length")), "pid"
        )
    )
    cohort_sizes = members.groupBy(*_COHORT_KEY).agg(count("*").alias("playlists"))
    return lookup_join(
        members,
        cohort_sizes.filter(
            (col("playlists") > 1) | (col("circle_type") == _EVERYBODY)
        ),
        _COHORT_KEY,
    )


def _train(playlist_songs: DataFrame, model_dir: str) -> tuple[DataFrame, DataFrame]:
    """Train and save the model, then return the reloaded cohort assignments and ranked songs per cohort."""
    popularity = playlist_songs.groupBy("sid").agg(count("*").alias("holders"))
    cohorts = export_parquet(
        _assign_cohorts(playlist_songs, popularity), f"{model_dir}/circles"
    )
    shares = (
        lookup_join(
            playlist_songs, cohorts.filter(col("circle_type") != _EVERYBODY), "pid"
        )
        .groupBy(*_COHORT_KEY, "sid")
        .agg(
            (
                F.sum(floor(_FIXED_POINT_SCALE / col("length")))
                / F.max("playlists")
                / _FIXED_POINT_SCALE
            ).alias("share")
        )
    )
    global_shares = popularity.select(
        *_cohort_columns(_EVERYBODY, lit(0)), "sid", lit(0.0).alias("share")
    )
    score = col("share") + col("holders") / playlist_songs.agg(count("*")).scalar()
    scored = lookup_join(
        union_by_name([shares, global_shares]), popularity, "sid"
    ).select(*_COHORT_KEY, "sid", score.alias("score"))
    return cohorts, export_parquet(
        add_row_number(scored, _COHORT_KEY, [desc("score"), "sid"], "rank"),
        f"{model_dir}/songs",
    )


def _top_k_new_songs(
    playlist_songs: DataFrame, cohorts: DataFrame, ranked_songs: DataFrame, k: int
) -> DataFrame:
    """Return the top ``k`` songs not already in each playlist.

    Each cohort's ranking is read only up to the playlist's length plus ``k``, which is enough for an exact result.
    """
    max_ranks = ranked_songs.groupBy(*_COHORT_KEY).agg(F.max("rank").alias("listed"))
    rank_limit = least(col("length") + k, "listed")
    # Generate ranks in blocks to bound the array size for very large playlists.
    block_start = explode(sequence(lit(1), rank_limit, lit(_RANKS_PER_BLOCK)))
    rank = explode(
        sequence("first", least(col("first") + _RANKS_PER_BLOCK - 1, rank_limit))
    )
    blocks = lookup_join(cohorts, max_ranks, _COHORT_KEY).withColumn(
        "first", block_start
    )
    repartitioned = blocks.repartition(
        get_shuffle_partitions(playlist_songs.sparkSession), "pid", "first"
    )
    candidate_ranks = repartitioned.select("pid", *_COHORT_KEY, rank.alias("rank"))
    candidates = (
        union_by_name(
            [
                lookup_join(candidate_ranks, ranked_songs, [*_COHORT_KEY, "rank"]),
                playlist_songs.withColumn("held", lit(True)),
            ]
        )
        .groupBy("pid", "sid")
        .agg(F.max("score").alias("score"), count("held").alias("held"))
        .filter(col("held") == 0)
    )
    return top_k(candidates, ["pid"], [desc("score"), "sid"], k).select(
        "pid", "place", "sid", "score"
    )


def recommend(
    membership_log: DataFrame, model_dir: str, k: int = 10, held_out_days: int = 14
) -> DataFrame:
    """Write and return ``k`` new songs per playlist, holding out the last ``held_out_days`` for evaluation."""
    is_training = col("change_date") <= date_sub(
        max_date_subquery(membership_log), held_out_days
    )
    additions = membership_log.filter(is_change_type(ADD))
    account_bounds = [
        F.min("account_id").alias("first_account"),
        F.max("account_id").alias("last_account"),
    ]
    train_df, test_df = materialise_all(
        additions.filter(is_training).groupBy("pid", "sid").agg(*account_bounds),
        additions.filter(~is_training).select("pid", "sid").distinct(),
    )
    cohorts, ranked_songs = _train(train_df, model_dir)
    popularity_baseline = _top_k_new_songs(
        train_df, cohorts.filter(col("circle_type") == _EVERYBODY), ranked_songs, k
    )

    def count_hits(predictions: DataFrame) -> int:
        return predictions.join(test_df, ["pid", "sid"]).count()

    recommendations, popularity_hits = run_in_parallel(
        train_df.sparkSession,
        lambda: export_parquet(
            _top_k_new_songs(train_df, cohorts, ranked_songs, k),
            f"{model_dir}/recommendations",
        ),
        lambda: count_hits(popularity_baseline),
    )
    metrics = {"hits": count_hits(recommendations), "popularity_hits": popularity_hits}
    save_report(train_df.sparkSession, model_dir, "quality", metrics)
    return recommendations
