from __future__ import annotations

from bisect import bisect_left
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
import regex
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    col,
    explode,
    expr,
    greatest,
    lit,
    lower,
    raise_error,
    regexp_extract_all,
    sequence,
    when,
)

from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_corpus,
    replace_random_words,
    brute_force_components,
    create_corpus_from_texts,
    prose,
)
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    before_each_write,
    configured,
    create_df,
    get_physical_plan,
    shuffles_of_writes,
)
from trackdelta.llm import simhash
from trackdelta.llm.buckets import find_bucket_components
from trackdelta.llm.edit_distance import max_allowed_edits, is_within_edit_distance
from trackdelta.llm.line_dedup import (
    LineDedupSettings,
    fingerprint_lines,
    normalised_words,
    remove_repeated_lines,
)
from trackdelta.llm.queries import deduplicated_lines


def normalise_line(line: str) -> str:
    return " ".join(regex.findall(r"[\p{L}\p{M}\p{N}]+", line.lower()))


def levenshtein(text: str, other: str) -> int:
    """Return the exact Levenshtein distance using the bit-parallel algorithm (Myers, 1999).

    Each column of the DP matrix is stored as two bit vectors: its positive and negative vertical deltas.
    """
    char_masks = defaultdict(int)
    for i, char in enumerate(text):
        char_masks[char] |= 1 << i
    v_pos = mask = (1 << len(text)) - 1
    v_neg = 0
    for char in other:
        diag_zero = (
            (((char_masks[char] & v_pos) + v_pos) ^ v_pos) | char_masks[char] | v_neg
        )
        h_pos = (v_neg | ~(diag_zero | v_pos)) << 1 | 1
        h_neg = (v_pos & diag_zero) << 1
        v_pos = (h_neg | ~(diag_zero | h_pos)) & mask
        v_neg = h_pos & diag_zero & mask
    return len(other) + v_pos.bit_count() - v_neg.bit_count()


def is_similar(line: str, other: str) -> bool:
    max_edits = max(len(line), len(other)) // 5
    return (
        abs(len(line) - len(other)) <= max_edits
        and levenshtein(line, other) <= max_edits
    )


def test_normalised_words_match_alphanumeric_regex(spark):
    rng = Random(0)
    lines = [
        "".join(rng.choices("aZ7  \t\r.,$\\_é\u0301\u00a0夜½𝒜🎵", k=length % 25))
        for length in range(500)
    ]
    lines += [None, LONG_TEXT, "aé " * 100_000, "." * 100_000]
    expected_words = regexp_extract_all(lower("line"), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    assert (
        create_df(spark, "line string", zip(lines))
        .filter(~normalised_words(col("line")).eqNullSafe(expected_words))
        .isEmpty()
    )


def test_character_lookup_tables_match_unicode_categories(spark):
    lines = [
        f"{char}a{char}{char}я{char}.{char} b{char}" for char in map(chr, range(0x180))
    ] + ["aя " * 100_000]
    df = create_df(
        spark,
        "line string, expected string",
        [(line, normalise_line(line)) for line in lines],
    )
    assert df.filter(
        array_join(normalised_words(col("line")), " ") != col("expected")
    ).isEmpty()


@pytest.mark.parametrize("n_voters", [3, 4, 5])
def test_simhash_block_is_bitwise_majority_of_sampled_hashes(spark, n_voters):
    lines_df = create_df(
        spark,
        "line string",
        zip(["a", "a b", "a a a b c", prose(1, 50), prose(2, 3000)]),
    )
    hashes_df = lines_df.select(
        explode(
            array(
                simhash.prepare_feature_hashes(
                    expr("transform(split(line, ' '), w -> xxhash64(w))")
                )
            )
        )
    )
    for hashes, blocks in hashes_df.select(
        "col", simhash.fingerprint(col("col"), 8, n_voters)
    ).collect():
        for ring_position, block in zip(
            range(-(2**63), 2**63, 2**61), blocks, strict=True
        ):
            sampled_hashes = (
                sorted(set(hashes), key=lambda h: (h - ring_position) % 2**64)
                * n_voters
            )[:n_voters]
            bits = np.unpackbits(
                np.array(sampled_hashes)[:, None].view(np.uint8), axis=1
            )
            assert np.array_equal(
                np.unpackbits(np.array([block]).view(np.uint8)), bits.mean(axis=0) > 0.5
            )


def test_fingerprint_lines_shuffles_once(spark):
    assert (
        get_physical_plan(
            fingerprint_lines(create_corpus(spark, EDGE_CASE_ROWS))
        ).count("Exchange")
        == 1
    )


def test_fingerprint_codegen_stays_within_jit_method_size_limit(spark):
    fingerprints_df = fingerprint_lines(create_corpus(spark, EDGE_CASE_ROWS))
    fingerprints_df.collect()
    stages = fingerprints_df._jdf.queryExecution().debug().codegenToSeq()
    assert (
        0
        < max(stages.apply(n)._3().maxMethodCodeSize() for n in range(stages.size()))
        <= 8000
    )


def test_multibyte_character_or_bom_counts_as_one_edit(spark):
    line = " ".join(
        f"{word}{char}" for word, char in zip(prose(0, 30).split(), "é夜🎵" * 10)
    )
    pairs = [
        (line, f"{line[:i]}{char}{line[i:]}")
        for i in range(len(line))
        for char in "\ufeff𝒜"
    ]
    df = create_df(spark, "line string, other string", pairs)
    text_cols = (col("line"), col("other"))
    assert df.filter(
        is_within_edit_distance(*text_cols, lit(0))
        | ~is_within_edit_distance(*text_cols, lit(1))
    ).isEmpty()


def test_edit_similarity_matches_reference_levenshtein(spark):
    rng = Random(0)
    lines = [
        " ".join(rng.choices(["a", "ab", "é"], k=rng.randint(1, 11)))
        for _ in range(150)
    ]
    lines += [
        f"{prefix}{replace_random_words(prose(0, 120), 0, n_edits)}"
        for prefix in ("", "moved ")
        for n_edits in (0, 23, 30, 60)
    ]
    pairs = [(line, other) for line in lines for other in lines]
    is_match = is_within_edit_distance(
        col("line"),
        col("other"),
        max_allowed_edits(F.length("line"), F.length("other"), 0.8),
    )
    matched_df = create_df(spark, "line string, other string", pairs).filter(is_match)
    assert_same_rows(matched_df, [pair for pair in pairs if is_similar(*pair)])


def test_edit_distance_check_rejects_pairs_over_limit(spark):
    texts = [prose(seed, 40, vocabulary=3 + seed) for seed in range(200)]
    pairs = [
        (text, replace_random_words(text, seed, seed % 9)[seed % 50 :])
        for seed, text in enumerate(texts)
    ]
    df = create_df(spark, "line string, other string", pairs).withColumn(
        "needed", F.levenshtein("line", "other")
    )
    assert_same_rows(df, [(*pair, levenshtein(*pair)) for pair in pairs])
    assert (
        df.filter("needed > 0")
        .filter(is_within_edit_distance(col("line"), col("other"), col("needed") - 1))
        .isEmpty()
    )


def test_levenshtein_runs_only_on_window_around_edit(spark, monkeypatch):
    def max_length_stub(left, right, limit=None):
        max_length = greatest(F.length(left), F.length(right))
        return (
            max_length
            if limit is None
            else when(max_length <= limit, max_length).otherwise(-1)
        )

    monkeypatch.setattr(F, "levenshtein", max_length_stub)
    monkeypatch.setattr(F, "call_function", lambda _, *args: max_length_stub(*args))
    line = prose(0, 60)
    pairs = [(line, f"{line[:i]}夜{line[i + 1 :]}") for i in range(64, 160)]
    df = create_df(spark, "line string, other string", pairs)
    assert_same_rows(
        df.filter(is_within_edit_distance(col("line"), col("other"), lit(8))), pairs
    )


def test_short_lines_are_exact_at_every_limit_with_overlapping_prefix_and_suffix(spark):
    rng = Random(0)
    lines = ["a" * length for length in range(0, 48, 3)]
    lines += [
        "".join(rng.choices("aé🎵", [20, 1, 1], k=length)) for length in range(48)
    ]
    pairs = [
        (line, other, levenshtein(line, other)) for line in lines for other in lines
    ]
    df = create_df(spark, "line string, other string, needed int", pairs)
    df = df.withColumn("allowed", explode(sequence(lit(0), col("needed") + 1)))
    is_match = is_within_edit_distance(col("line"), col("other"), col("allowed"))
    assert df.filter(is_match != (col("allowed") >= col("needed"))).isEmpty()


def test_partially_overlapping_lines_are_rejected_without_large_dp_matrix(
    spark, monkeypatch
):
    original_call_function = call_function

    def size_limited_levenshtein(left, right, *limit):
        is_small = F.length(left) * F.length(right) <= 160**2
        return when(
            is_small, original_call_function("levenshtein", left, right, *limit)
        ).otherwise(raise_error("a large table"))

    monkeypatch.setattr(F, "levenshtein", size_limited_levenshtein)
    monkeypatch.setattr(
        F, "call_function", lambda _, *args: size_limited_levenshtein(*args)
    )
    rng = Random(0)
    shared_text, prefix, suffix = (
        "".join(rng.choices("abcdefghijklmnop ", k=length))
        for length in (400, 250, 250)
    )
    pairs = [
        (prefix + shared_text, shared_text + suffix),
        (prefix + shared_text, suffix + shared_text),
    ]
    df = create_df(spark, "line string, other string", pairs)
    assert df.filter(
        is_within_edit_distance(col("line"), col("other"), lit(100))
    ).isEmpty()


def test_early_rejection_keeps_pairs_exactly_at_edit_limit(spark):
    shared_text = prose(0, 60)
    lengths = range(0, 90, 11)
    pairs = [
        ("X" * n_prefix + shared_text, shared_text + "Y" * n_suffix)
        for n_prefix in lengths
        for n_suffix in lengths
    ]
    pairs += [
        ("X" * n_prefix + shared_text, "Y" * n_other_prefix + shared_text)
        for n_prefix in lengths
        for n_other_prefix in lengths
    ]
    df = create_df(
        spark,
        "line string, other string, needed int",
        [(*pair, levenshtein(*pair)) for pair in pairs],
    )
    df = df.withColumn("spare", explode(lit([-1, 0])))
    is_match = is_within_edit_distance(
        col("line"), col("other"), col("needed") + col("spare")
    )
    assert df.filter(is_match != (col("spare") == 0)).isEmpty()


def test_two_node_buckets_are_not_reshuffled_after_comparison(spark):
    postings_df = spark.range(401).selectExpr(
        "id % 200 AS bucket", "id AS node", "1 AS weight", "0 AS place"
    )
    n_shuffles_at_call = []

    def return_no_edges(left, _):
        n_shuffles_at_call.append(len(shuffle_row_counts))
        return left.select("node", "label").limit(0)

    with configured(spark, LARGE_DATA_CONF), shuffles_of_writes() as shuffle_row_counts:
        assert find_bucket_components(postings_df, return_no_edges).isEmpty()
    # Only the two non-leader nodes of the single three-node bucket remain.
    assert max(shuffle_row_counts[n_shuffles_at_call[0] :]) == 2


def test_removes_near_duplicates_with_every_fifth_word_edited(spark):
    lines = []
    for seed, n_words in enumerate([5, 6, 9, 10, 14, 15, 25, 40, 60] * 20):
        words = prose(seed, n_words).split()
        lines.append(" ".join(words))
        for i in reversed(range(2, n_words - 2, 5)):
            words[i : i + 1] = [
                ["new"],
                [],
                ["new", words[i]],
                ["too", "far"],
                ["newer"],
            ][seed // 9 % 5]
        lines.append(" ".join(words))
    expected = {
        i for i in range(1, len(lines), 2) if is_similar(lines[i - 1], lines[i])
    }
    deduped_df = remove_repeated_lines(create_corpus_from_texts(spark, lines))
    removed = {row.original.doc_id for row in deduped_df.filter("text = ''").collect()}
    assert removed <= expected and len(removed) >= 0.95 * len(expected) > 100


def test_sample_dedup_has_high_recall_and_no_false_positives(spark, small_sample_dir):
    documents = (
        pq.read_table(f"{small_sample_dir}/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    )
    lines = {
        (row["doc_id"], n): normalise_line(line)
        for row in documents
        for n, line in enumerate(row["text"].split("\n"))
    }
    first_positions = {
        line: position for position, line in reversed(lines.items()) if line
    }
    exact_duplicates = {
        position
        for position, line in lines.items()
        if line and first_positions[line] != position
    }

    # One edit changes at most three character trigrams, so lines that share too few trigrams cannot be similar.
    distinct_lines = sorted(first_positions, key=len)
    lengths = np.array([*map(len, distinct_lines)])
    inverted_index = defaultdict(list)
    similar_pairs = set()
    for line_id, line in enumerate(distinct_lines):
        counts = Counter(line[start : start + 3] for start in range(len(line) - 2))
        trigrams = [
            (trigram, occurrence)
            for trigram, n in counts.items()
            for occurrence in range(n)
        ]
        min_id = lengths.searchsorted(len(line) - len(line) // 5)
        candidate_ids = [
            other_id
            for trigram in trigrams
            for other_id in inverted_index[trigram][
                bisect_left(inverted_index[trigram], min_id) :
            ]
        ]
        overlap_counts = np.bincount(np.array(candidate_ids, int), minlength=line_id)[
            min_id:
        ]
        for other_id in (
            np.flatnonzero(overlap_counts >= len(trigrams) - 3 * (len(line) // 5))
            + min_id
        ):
            if is_similar(line, distinct_lines[other_id]):
                similar_pairs.add(
                    frozenset(
                        {
                            first_positions[line],
                            first_positions[distinct_lines[other_id]],
                        }
                    )
                )
        for trigram in trigrams:
            inverted_index[trigram].append(line_id)
    groups = brute_force_components(
        frozenset().union(*similar_pairs),
        lambda *pair: frozenset(pair) in similar_pairs,
    )
    near_duplicates = {
        position for position, group in groups.items() if position != min(group)
    }

    deduped_rows = deduplicated_lines(spark, small_sample_dir).collect()
    removed = {(row.doc_id, n) for row in deduped_rows for n in row.removed_lines}
    assert exact_duplicates <= removed <= exact_duplicates | near_duplicates
    assert len(removed & near_duplicates) >= 0.95 * len(near_duplicates) > 0


@pytest.mark.parametrize("tile_rows", [256, 2])
def test_duplicate_groups_match_brute_force(spark, tile_rows):
    rng = Random(0)
    chain = [prose(20, 40)]
    original = prose(21, 30)
    for step in range(15):
        chain.append(replace_random_words(chain[-1], step, 1))
    permutations = [" ".join(rng.sample(original.split(), 30)) for _ in range(3)]
    variants = [
        replace_random_words(line, seed, 1 + seed % 3)
        for line in [original, *permutations]
        for seed in range(12)
    ]
    lines = [
        *chain,
        *variants,
        *permutations,
        *[original] * 30,
        *(prose(seed, 15) for seed in range(30, 50)),
    ]
    rng.shuffle(lines)

    groups = brute_force_components(lines, is_similar)
    assert not is_similar(chain[0], chain[-1]) and chain[-1] in groups[chain[0]]
    is_retained = [groups[line].isdisjoint(lines[:i]) for i, line in enumerate(lines)]

    starts = range(0, len(lines), 3)
    documents_df = create_corpus_from_texts(
        spark, ["\n".join(lines[n : n + 3]) for n in starts]
    )
    deduped_df = remove_repeated_lines(
        documents_df, LineDedupSettings(tile_rows=tile_rows)
    )
    expected = [
        "\n".join(lines[i] for i in range(n, n + 3) if is_retained[i]) for n in starts
    ]
    assert_same_rows(deduped_df.select("original.doc_id", "text"), enumerate(expected))


def test_known_examples_and_edge_cases(spark):
    notice = "Copyright 2023 Example Press. All rights reserved."
    cases = [
        (None, "Read more\nonly here", "only here", [0]),
        (1, None, None, []),
        (2, "", "", []),
        (
            3,
            f"Read more\n\n---\n{notice}\nREAD  MORE...\r\n\n---\n",
            f"Read more\n\n---\n{notice}\n\n---\n",
            [4],
        ),
        (4, notice.replace("2023", "2019"), "", [0]),
        (5, "1 2 3\n4 5 6\nmore read", "1 2 3\n4 5 6\nmore read", []),
        (6, "夜曲 é\nread more", "夜曲 é", [1]),
        (6, "夜曲 é\nread more", "夜曲 é", [1]),
        (7, LONG_TEXT, LONG_TEXT, []),
        (8, f"夜曲, É!\n{replace_random_words(LONG_TEXT, 0, 3)}\nlast", "last", [0, 1]),
    ]
    deduped_df = remove_repeated_lines(
        create_corpus(spark, [(doc_id, text, None) for doc_id, text, *_ in cases])
    )
    assert_same_rows(
        deduped_df.selectExpr(
            "original.doc_id", "original.text AS given", "text", "removed"
        ),
        cases,
    )


def test_similarity_is_character_level_for_any_length_and_script(spark):
    # These notices are synthetic test data.
    notice = "本站歌曲仅供试听，请勿用于商业用途，如有侵权请联系我们，我们会尽快处理，感谢您的支持，欢迎再次光临"
    cases = [
        ("Copyright 2023 Example Press", True),
        ("Copyright 2019 Example Press", False),
        ("Copyright 2019 Another House", True),
        ("Subscribe to news letter", True),
        ("Subscribe to newsletter", False),
        ("Join our weekly newsletter", True),
        ("Join our weekly news letter", False),
        ("My neighbour likes the colour of autumn", True),
        ("My neighbor likes the color of autumn", False),
        ("Room 101", True),
        ("Room 237", True),
        (notice, True),
        (
            notice.replace("歌曲", "音乐").replace("尽快", "立即").replace("您", "你"),
            False,
        ),
        ("本站歌曲仅供试听", True),
        ("本网歌曲仅供试听", False),
    ]
    deduped_df = remove_repeated_lines(
        create_corpus_from_texts(spark, [line for line, _ in cases])
    )
    expected = [line if is_retained else "" for line, is_retained in cases]
    assert_same_rows(deduped_df.select("original.doc_id", "text"), enumerate(expected))


def test_deduplicates_without_broadcast_joins(spark, monkeypatch):
    monkeypatch.setattr("trackdelta.operators.joins.BROADCAST_ROWS", 0)
    unique_lines = [prose(seed, 15) for seed in range(20)]
    texts = [
        f"Share this\n{line}\n{'Read more' if n % 2 else 'READ MORE!'}"
        for n, line in enumerate(unique_lines)
    ]
    deduped_df = remove_repeated_lines(create_corpus_from_texts(spark, texts))
    assert_same_rows(
        deduped_df.select("original.doc_id", "text"),
        enumerate([texts[0], *unique_lines[1:]]),
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    create_corpus(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert deduplicated_lines(spark, str(tmp_path)).isEmpty()


def test_singleton_blocks_are_shuffled_only_for_counting_and_buckets_omit_fingerprints(
    spark, monkeypatch
):
    monkeypatch.setattr("trackdelta.operators.joins.BROADCAST_ROWS", 0)
    lines = [
        " ".join(f"word{line_id}x{i}" for i in range(40)) for line_id in range(200)
    ]
    documents_df = create_corpus_from_texts(
        spark, ["\n".join(lines), f"{lines[0]} more"]
    )
    written_columns = []
    with configured(
        spark, LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": "2"}
    ), shuffles_of_writes() as shuffle_row_counts:
        with before_each_write(lambda df: written_columns.append(set(df.columns))):
            deduped_df = remove_repeated_lines(documents_df)
    assert_same_rows(deduped_df.select("text"), [("\n".join(lines),), ("",)])
    assert len([count for count in shuffle_row_counts if count >= len(lines)]) == 2
    assert not [
        columns for columns in written_columns if {"bucket", "fingerprint"} <= columns
    ]
