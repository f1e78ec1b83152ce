from __future__ import annotations

import math
import zlib
from itertools import combinations, product

from pyspark.sql.functions import col, lit, substring

from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_corpus,
    replace_random_words,
    create_corpus_from_texts,
    prose,
)
from tests.support import assert_same_rows, create_df, get_physical_plan
from trackdelta.llm.fingerprints import (
    MAX_DISTANCE,
    fingerprint_distance,
    fingerprint,
    likeness,
    add_partner_similarity,
)


def reference_digest(text: str | None) -> tuple[list[int], list[int]]:
    """Return the digest header and the quartile of each bucket's count."""
    data, counts = (text or "").encode(), [0] * 256
    padded = bytes(4) + data
    for end in range(4, len(padded)):
        for salt, (first, second) in enumerate(combinations(padded[end - 4 : end], 2)):
            counts[
                (salt << 24 | first << 16 | second << 8 | padded[end])
                * 0x9E3779B1
                % 2**32
                >> 24
            ] += 1
    quartiles = [sorted(counts)[index] for index in (63, 127, 191)]
    ratios = [16 * quartile // max(quartiles[2], 1) for quartile in quartiles[:2]]
    header = [zlib.crc32(data) % 256, int(4 * math.log2(len(data) + 1)), *ratios]
    return header, [sum(count > quartile for quartile in quartiles) for count in counts]


def reference_fingerprint(text: str | None) -> str:
    header, buckets = reference_digest(text)
    return bytes(header).hex() + f"{int(''.join(map(str, buckets)), 4):0128x}"


def reference_distance(text: str | None, other: str | None) -> int:
    (header, buckets), (other_header, other_buckets) = reference_digest(
        text
    ), reference_digest(other)
    checksum_diff, *header_diffs = (
        abs(left - right) for left, right in zip(header, other_header)
    )
    bucket_diffs = [
        abs(left - right)
        for left, right in zip(buckets, other_buckets)
        if left or right
    ]
    penalty = (
        bool(checksum_diff)
        + 4 * sum(header_diffs)
        + sum(6 if diff == 3 else diff for diff in bucket_diffs)
    )
    return min(math.ceil(500 * penalty / max(len(bucket_diffs), 1)), 1000)


def test_edge_case_fingerprints_match_reference_without_shuffle(spark):
    result_df = create_corpus(spark, EDGE_CASE_ROWS).select(
        "doc_id", fingerprint(col("text"))
    )
    assert_same_rows(
        result_df,
        [(doc_id, reference_fingerprint(text)) for doc_id, text, _ in EDGE_CASE_ROWS],
    )
    assert "Exchange" not in get_physical_plan(result_df)


def test_distance_matches_reference_and_is_bounded_and_zero_only_for_equal_texts(spark):
    texts = [
        "",
        "a",
        "b",
        "ab",
        "a" * 500,
        "夜曲",
        prose(1, 20),
        prose(1, 21),
        prose(2, 20),
        prose(3, 200),
    ]
    pairs_df = create_df(spark, "text string, other string", product(texts, texts))
    rows = pairs_df.withColumn(
        "apart",
        fingerprint_distance(fingerprint(col("text")), fingerprint(col("other"))),
    ).collect()
    for text, other, distance in rows:
        assert (
            distance
            == reference_distance(text, other)
            == reference_distance(other, text)
            <= MAX_DISTANCE
        )
        assert (distance == 0) == (text == other)
    assert reference_distance("a", "b") == MAX_DISTANCE


def test_similarity_decreases_with_more_edits(spark):
    original = prose(1, 300)
    versions = [
        replace_random_words(original, 0, n_edits) for n_edits in (0, 3, 30, 120)
    ] + [prose(2, 300), "0123456789," * 200]
    similarity = likeness(fingerprint(lit(original)), fingerprint(col("text")))
    scores = [
        score
        for _, score in sorted(
            create_corpus_from_texts(spark, versions)
            .select("doc_id", similarity)
            .collect()
        )
    ]
    assert scores == sorted(set(scores), reverse=True)
    assert scores[0] == 1 and scores[1] > 0.9 and scores[-1] < 0.1


def test_long_text_is_not_truncated(spark):
    docs = create_corpus_from_texts(
        spark, [LONG_TEXT + suffix * 20_000 for suffix in ("xyz", "uvw")]
    )
    assert (
        docs.select(substring(fingerprint(col("text")), 9, 128)).distinct().count() == 2
    )


def test_adds_similarity_to_partner_row(spark):
    word_fingerprint = reference_fingerprint("one")
    digits_fingerprint = reference_fingerprint("0123456789")
    cases = [
        (1, 1, word_fingerprint, 1.0),
        (1, 1, word_fingerprint, 1.0),
        (2, 1, digits_fingerprint, 0.0),
        (None, 2, digits_fingerprint, 1.0),
        (3, None, word_fingerprint, None),
        (4, 9, word_fingerprint, None),
        (5, 1, None, None),
        (6, 1, "no digest", None),
    ]
    df = create_df(
        spark,
        "partner bigint, row bigint, fingerprint string",
        [case[:3] for case in cases],
    )
    assert_same_rows(add_partner_similarity(df, key="partner", partner="row"), cases)
    assert add_partner_similarity(df.filter("false"), "partner", "row").isEmpty()
