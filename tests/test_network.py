"""Test set similarity joins and graph algorithms against brute-force reference implementations."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import permutations
from random import Random

import pytest
from pyspark.sql.functions import array, array_append, col, explode, floor, least, lit

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    collect_rows,
    run_sql,
    write_tables,
)
from trackdelta.operators.cooccurrence import (
    find_most_frequent_partner,
    find_top_partners,
)
from trackdelta.operators.graph import bipartite_pagerank, resolve_chain_ends
from trackdelta.operators.similarity import find_similar_sets
from trackdelta.plans.network import queries, structure
from trackdelta.plans.network.editions import song_editions
from trackdelta.schemas import MEMBERSHIP_LOG, PLAYLIST_LOG, SONG_CATALOG, SONG_LOG
from trackdelta.statements import load_statement

EDGE_SCHEMA = "pid bigint, sid bigint"
START_DATE = date(2024, 1, 1)


def random_edges(seed: int) -> list[tuple[int, int]]:
    """Generate (pid, sid) edges with skewed playlist sizes, exact and near duplicates, a hub song and colliding IDs."""
    rng, playlists = Random(seed), []
    for size in [1, 1, 2, 3, 4, 5, 5, 6, 8, 10, 12, 20, 45, 60, 70] * 2:
        songs = set(rng.sample(range(-10, 110), size))
        playlists += [
            songs,
            songs | {0},
            set(rng.sample(sorted(songs), size * 4 // 5)),
        ][: rng.randint(1, 3)]
    return [
        (pid - 5, sid)
        for pid, songs in enumerate(playlists + playlists[:4])
        for sid in songs
    ]


def group_by_key(pairs) -> dict[int, set]:
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return groups


def reference_components(edges) -> dict[int, tuple[set, set]]:
    """Map each playlist to the playlist IDs and song IDs in its connected component."""
    components = []
    for pid, songs in group_by_key(edges).items():
        overlapping = [comp for comp in components if comp[1] & songs]
        merged = (
            {pid}.union(*(comp[0] for comp in overlapping)),
            songs.union(*(comp[1] for comp in overlapping)),
        )
        components = [comp for comp in components if not comp[1] & songs] + [merged]
    return {pid: comp for comp in components for pid in comp[0]}


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_similar_sets_finds_every_pair(spark, threshold):
    edges = random_edges(1)
    pairs = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in permutations(group_by_key(edges).items(), 2)
    ]
    actual = find_similar_sets(
        create_df(spark, EDGE_SCHEMA, edges), "pid", "sid", threshold
    )
    assert_same_rows(actual, [pair for pair in pairs if pair[3] >= threshold])


def test_near_duplicates_skips_pairs_sharing_only_popular_songs(spark):
    # 100,000 playlists contain the same four popular songs plus a rare one, which only the last two share.
    rare_sid = least("id", lit(99_998))
    edges = spark.range(100_000).select(
        "id", explode(array_append(lit([-1, -2, -3, -4]), rare_sid))
    )
    assert_same_rows(
        structure.find_near_duplicates(edges.toDF("pid", "sid")),
        [(99_998, 99_999, 5, 1.0)],
    )


@pytest.mark.parametrize("short_group", [12, 1000])
def test_top_partners_is_exact_for_any_short_group_threshold(spark, short_group):
    edges = random_edges(2)
    edges += [
        (pid, 1000 + offset) for pid, sid in edges if sid == 7 for offset in range(8)
    ]
    pids_by_sid = group_by_key((sid, pid) for pid, sid in edges)
    expected = []
    for sid, pids in pids_by_sid.items():
        ranked = sorted(
            (-len(pids & other_pids), other)
            for other, other_pids in pids_by_sid.items()
            if other != sid
        )
        top_partners = [
            (other, -neg_count) for neg_count, other in ranked[:3] if neg_count <= -2
        ]
        expected += [
            (sid, rank, *partner) for rank, partner in enumerate(top_partners, 1)
        ]
    assert_same_rows(
        find_top_partners(
            create_df(spark, EDGE_SCHEMA, edges),
            "pid",
            "sid",
            3,
            short_group=short_group,
        ),
        expected,
    )


def test_top_partners_avoids_self_join_on_large_playlists(spark):
    # Two playlists contain all 100,000 songs, so a self-join would yield ten billion pairs. The rest have two each.
    sid = col("id").alias("sid")
    edges = spark.range(100_000).select(
        explode(array(lit(-1), lit(-2), floor(sid / 2))).alias("pid"), sid
    )
    actual = find_top_partners(edges, "pid", "sid", 3).filter("sid = 99999")
    assert_same_rows(
        actual, [(99_999, 1, 99_998, 3), (99_999, 2, 0, 2), (99_999, 3, 1, 2)]
    )


def test_top_partners_pairs_only_unresolved_songs_in_long_overlapping_playlists(spark):
    # One playlist per ID bit: no two songs have the same playlists, and a self-join would yield 470 million pairs.
    # Four-song albums, each repeated as 15 playlists, resolve the top partners of all songs except
    # `unresolved_sids`, whose albums are left out.
    n_bits = 14
    unresolved_sids = [*range(40, 44), *range(16_380, 16_384)]
    songs = spark.range(1 << n_bits).select(
        col("id").alias("sid"), explode(lit(list(range(15)))).alias("n")
    )
    bit_edges = songs.filter("bit_get(sid, n) = 1").selectExpr(
        "bigint(-1 - n) AS pid", "sid"
    )
    album_edges = songs.filter(~col("sid").isin(unresolved_sids)).selectExpr(
        "sid div 4 * 15 + n AS pid", "sid"
    )
    sample_sids = [*unresolved_sids, 0, 777, 16_379]
    expected = []
    for sid in sample_sids:
        counts = {
            other: (sid & other).bit_count()
            for other in range(1 << n_bits)
            if other != sid
        }
        counts |= {
            other: counts[other] + 15
            for other in counts
            if other // 4 == sid // 4 and sid not in unresolved_sids
        }
        top_partners = sorted(counts, key=lambda other: (-counts[other], other))[:3]
        expected += [
            (sid, rank, other, counts[other])
            for rank, other in enumerate(top_partners, 1)
        ]
    assert_same_rows(
        find_top_partners(bit_edges.union(album_edges), "pid", "sid", 3).filter(
            col("sid").isin(sample_sids)
        ),
        expected,
    )


def test_most_frequent_partner(spark):
    partners = random_edges(3)
    rng = Random(3)
    items = [
        (group, item)
        for item in range(60)
        for group in rng.sample(range(-8, 60), rng.randint(1, 5))
    ]
    partners_by_group = group_by_key(partners)
    cooccurrences = defaultdict(Counter)
    for group, item in items:
        cooccurrences[item].update(partners_by_group[group])
    expected = [
        (item, *min(counts.items(), key=lambda entry: (-entry[1], entry[0])))
        for item, counts in cooccurrences.items()
        if counts
    ]
    actual = find_most_frequent_partner(
        create_df(spark, "group bigint, item bigint", items),
        create_df(spark, "group bigint, partner bigint", partners),
    )
    assert_same_rows(actual, expected)


def test_components_handle_long_chain_hub_and_disconnected_subgraphs(spark):
    chain = Random(4).sample(range(200, 400), 120)
    edges = random_edges(4) + [
        (pid, 1000 + position + step)
        for position, pid in enumerate(chain)
        for step in (0, 1)
    ]
    edges += [(1000, 200), (1001, 2**62), (-(2**62), 2**62)]
    expected = [
        (pid, min(pids), len(pids), len(sids))
        for pid, (pids, sids) in reference_components(edges).items()
    ]
    assert_same_rows(
        structure.find_playlist_components(create_df(spark, EDGE_SCHEMA, edges)),
        expected,
    )


def test_chain_ends_are_resolved_or_null_for_cycles(spark):
    cyclic = [
        (100, 101),
        (101, 102),
        (102, 100),
        (103, 100),
        (200, 201),
        (201, 200),
        (300, 300),
    ]
    ends = resolve_chain_ends(
        create_df(
            spark,
            "a bigint, b bigint",
            [(node, node + 1) for node in range(37)] + cyclic,
        )
    )
    assert_same_rows(
        ends,
        [(node, 37, 37 - node) for node in range(37)]
        + [(node, None, None) for node, _ in cyclic],
    )


def test_pagerank_with_salted_hubs_matches_reference(spark):
    edges = random_edges(5) + [(500, 500), (501, 501), (501, 502)]
    sids_by_pid = group_by_key(edges)
    pids_by_sid = group_by_key((sid, pid) for pid, sid in edges)
    scores = dict.fromkeys(pids_by_sid, 1 / len(pids_by_sid))
    for _ in range(20):
        song_contribs = {
            sid: score / len(pids_by_sid[sid]) for sid, score in scores.items()
        }
        playlist_contribs = {
            pid: sum(song_contribs[sid] for sid in sids) / len(sids)
            for pid, sids in sids_by_pid.items()
        }
        scores = {
            sid: 0.15 / len(scores) + 0.85 * sum(playlist_contribs[pid] for pid in pids)
            for sid, pids in pids_by_sid.items()
        }
    ranked = bipartite_pagerank(
        create_df(spark, EDGE_SCHEMA, edges), "sid", "pid", 20, 0.85, edges_per_salt=4
    ).collect()
    assert {row.sid: row.score for row in ranked} == pytest.approx(scores, rel=1e-12)
    assert {row.sid: row.degree for row in ranked} == {
        sid: len(pids) for sid, pids in pids_by_sid.items()
    }


def validate_and_compute_modularity(
    edges: list[tuple], assignments: list[tuple]
) -> float:
    """Validate the community assignments and return their modularity.

    Communities must cover every node, stay within one connected component and be labeled with their lowest pid.
    """
    labels = {(kind, node): label for kind, node, label in assignments}
    assert len(assignments) == len({pid for pid, _ in edges}) + len(
        {sid for _, sid in edges}
    )
    components = reference_components(edges)
    assert all(
        node in components[label][kind == "song"] for kind, node, label in assignments
    )
    pids_by_label = group_by_key(
        (label, node) for kind, node, label in assignments if kind == "playlist"
    )
    assert all(label == min(pids_by_label[label]) for label in labels.values())

    edge_labels = [(labels["playlist", pid], labels["song", sid]) for pid, sid in edges]
    degrees = Counter(label for pair in edge_labels for label in pair)
    internal_fraction = sum(src == dst for src, dst in edge_labels) / len(edges)
    return internal_fraction - sum(
        (degree / 2 / len(edges)) ** 2 for degree in degrees.values()
    )


def test_communities_have_high_modularity_and_stay_within_components(spark, sample_dir):
    edges = collect_rows(run_sql(sample_dir, load_statement("current_edges")))
    assert (
        validate_and_compute_modularity(
            edges, collect_rows(queries.playlist_communities(spark, sample_dir))
        )
        >= 0.5
    )


def test_communities_separate_planted_clusters_regardless_of_row_order(spark):
    # Six clusters of twenty playlists use disjoint song pools but share one hub song. One extra playlist is isolated.
    rng = Random(7)
    edges = [
        (pid, sid + 100 * (pid // 20))
        for pid in range(120)
        for sid in rng.sample(range(30), 10)
    ]
    edges += [(pid, -1) for pid in range(120)] + [(-1, 2**62)]
    assignments = collect_rows(
        structure.detect_communities(create_df(spark, EDGE_SCHEMA, edges))
    )
    assert validate_and_compute_modularity(edges, assignments) >= 0.5
    assert all(
        node // 20 == label // 20
        for kind, node, label in assignments
        if kind == "playlist"
    )
    assert_same_rows(
        structure.detect_communities(
            create_df(spark, EDGE_SCHEMA, edges[::-1]).repartition(3)
        ),
        assignments,
    )


def test_recreated_playlists_require_same_account_and_week(spark, tmp_path):
    rng, events = Random(6), {}
    for _ in range(150):
        key = (
            rng.randrange(2),
            START_DATE + timedelta(rng.randrange(20)),
            rng.randrange(12),
        )
        events[key] = (
            rng.choice(["ADD", "DEL", "CHG"]),
            rng.sample(range(6), rng.choice([0, 1, 4, 5, 6])),
        )
    tables = {
        PLAYLIST_LOG: [
            (account, day, kind, pid, "", "", 0, 0)
            for (account, day, pid), (kind, _) in events.items()
        ],
        MEMBERSHIP_LOG: [
            (account, day, kind if rng.random() < 0.95 else "ADD", sid, pid)
            for (account, day, pid), (kind, sids) in events.items()
            for sid in sids
        ],
    }
    data_dir = write_tables(tmp_path, tables)
    actual = queries.recreated_playlists(spark, data_dir).toArrow()
    assert actual.num_rows > 20
    assert_matches_sql(actual, data_dir, load_statement("recreated_playlists"))


def test_editions_are_grouped_but_unrelated_songs_with_same_title_are_not(
    spark, tmp_path
):
    songs = {
        1: ("Night Train", False),
        2: ("NIGHT  TRAIN（现场）", True),
        3: ("Night Train - 2024 Edit", False),
        4: ("Sleeper Car", False),
        10: ("Intro", False),
        11: ("Intro", True),
        12: ("intro", True),
        20: ("", True),
        21: ("", False),
    }
    tables = {
        SONG_CATALOG: [(1, sid, *song) for sid, song in songs.items()],
        SONG_LOG: [
            (1, START_DATE, "CHG", 4, True, True, "Night Train (Demo)", "Sleeper Car")
        ],
        MEMBERSHIP_LOG: [
            (1, START_DATE, "DEL", 10, 7),
            (1, START_DATE, "ADD", 12, 7),
            (1, START_DATE, "ADD", 11, 8),
        ],
    }
    editions = queries.match_song_editions(spark, write_tables(tmp_path, tables))
    assert_same_rows(
        editions.select("sid", "edition", "work_sid", "n_editions", "surviving_sid"),
        [
            (1, None, 1, 4, 2),
            (2, "(现场)", 1, 4, 2),
            (3, "- 2024 edit", 1, 4, 2),
            (4, None, 1, 4, 2),
        ]
        + [(10, None, 10, 2, 12), (12, None, 10, 2, 12), (11, None, 11, 1, 11)]
        + [(20, None, 20, 1, 20), (21, None, 21, 1, None)],
    )


def test_editions_avoid_join_explosion_for_song_with_many_names_and_playlists(spark):
    # Song -1 has 30,000 names, each shared with another song, and is in 30,000 playlists: 900 million combinations.
    row_id = col("id")
    df = spark.range(30_000).withColumns(
        {"name": row_id.cast("string"), "available": lit(True), "pid": row_id}
    )
    catalog = df.withColumn("sid", explode(array(lit(-1), row_id)))
    memberships = df.withColumn("sid", lit(-1).cast("bigint"))
    works = song_editions(catalog, create_df(spark, SONG_LOG.ddl, []), memberships)
    assert_same_rows(works.groupBy("n_editions").count(), [(1, 30_001)])


def test_editions_match_pairwise_reference(spark, tmp_path):
    rng = Random(8)
    suffixes = ["", "", " (Live)", " - Edit"]
    log_names = {
        sid: (f"title {rng.randrange(40)}", rng.choice(suffixes))
        for sid in range(-5, 115)
    }
    catalog_names = log_names | {
        sid: (f"title {rng.randrange(40)}", rng.choice(suffixes))
        for sid in range(0, 115, 7)
    }
    pids = {sid: set(rng.sample(range(6), rng.randrange(3))) for sid in log_names}
    tables = {
        SONG_CATALOG: [
            (account, sid, "".join(catalog_names[sid]).upper(), True)
            for sid in catalog_names
            for account in (1, 2)
        ],
        SONG_LOG: [
            (1, START_DATE, "ADD", sid, None, True, None, "".join(log_names[sid]))
            for sid in log_names
        ],
        MEMBERSHIP_LOG: [
            (1, START_DATE, "ADD", sid, pid) for sid in pids for pid in pids[sid]
        ],
    }
    originals = group_by_key(
        (title, sid)
        for names in (log_names, catalog_names)
        for sid, (title, suffix) in names.items()
        if not suffix
    )

    def is_match(sid_a: int, sid_b: int) -> bool:
        titles = {log_names[sid_a][0], catalog_names[sid_a][0]} & {
            log_names[sid_b][0],
            catalog_names[sid_b][0],
        }
        return sid_a == sid_b or any(
            len(originals[title]) <= 1 or pids[sid_a] & pids[sid_b] for title in titles
        )

    works = reference_components(
        [
            (sid_a, sid_b)
            for sid_a in log_names
            for sid_b in log_names
            if is_match(sid_a, sid_b)
        ]
    )
    actual = queries.match_song_editions(spark, write_tables(tmp_path, tables))
    assert_same_rows(
        actual.select("sid", "work_sid"),
        [(sid, min(sids)) for sid, (sids, _) in works.items()],
    )


def test_editions_link_replaced_songs_to_their_re_releases(spark, large_sample_dir):
    work_by_sid = dict(
        collect_rows(
            queries.match_song_editions(spark, large_sample_dir).select(
                "sid", "work_sid"
            )
        )
    )
    replacements = collect_rows(
        run_sql(
            large_sample_dir,
            f"SELECT sid, next_sid FROM ({load_statement('song_replacement_chains')})",
        )
    )
    assert (
        sum(work_by_sid[old] == work_by_sid[new] for old, new in replacements)
        >= 0.95 * len(replacements)
        > 0
    )
    assert len(set(work_by_sid.values())) >= 0.9 * len(work_by_sid)
