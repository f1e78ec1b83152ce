from __future__ import annotations

from random import Random

from tests.support import assert_same_rows, create_df
from trackdelta.operators.joins import find_common_values
from trackdelta.plans.catalogs.service import find_playable_substitutes

SONGS_SCHEMA = "account_id bigint, sid bigint, name string, available boolean"


def test_common_values_are_correct_regardless_of_which_side_is_smaller(spark):
    rng = Random(0)
    pairs, left, right = (
        {(rng.randrange(20), rng.randrange(size)) for _ in range(90)}
        for size in (24, 9, 9)
    )
    result_df = find_common_values(
        create_df(spark, "one bigint, other bigint", sorted(pairs)),
        create_df(spark, "one bigint, value bigint", sorted(left)),
        create_df(spark, "other bigint, value bigint", sorted(right)),
        "value",
    )
    triples = [
        (left_key, right_key, value)
        for left_key, right_key in pairs
        for value in range(9)
    ]
    assert_same_rows(
        result_df,
        [triple for triple in triples if triple[::2] in left and triple[1:] in right],
    )


def test_excludes_substitute_unavailable_to_account_under_another_title(spark):
    songs = [
        (1, 10, "Rain", False),
        (1, 11, "Rain (old)", False),
        (4, 10, "RAIN ", False),
    ]
    songs += [(2, 11, "rain", True), (3, 11, "Rain", True), (2, 12, "Rain", True)]
    assert_same_rows(
        find_playable_substitutes(create_df(spark, SONGS_SCHEMA, songs)),
        [
            (1, 10, "Rain", 12, 1),
            (1, 11, "Rain (old)", None, 0),
            (4, 10, "RAIN ", 11, 2),
        ],
    )


def test_song_with_distinct_title_per_account_does_not_cause_join_explosion(spark):
    # Song 1 is unavailable in 50,000 accounts and playable under 50,000 titles, so a naive join yields 2.5B rows.
    songs_df = spark.range(50_000).selectExpr(
        "stack(3, 2 * id, 1L, false, 2 * id + 1, 1L, true, 2 * id + 1, id + 2, true) AS (account_id, sid, available)",
        "string(id) AS name",
    )
    result_df = find_playable_substitutes(songs_df).selectExpr(
        "substitute_sid - account_id div 2 AS gap", "n_accounts"
    )
    assert_same_rows(result_df.groupBy("gap", "n_accounts").count(), [(2, 1, 50_000)])
