"""The misspelt words here are made up for the tests."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations, pairwise
from os.path import commonprefix
from random import Random

import pytest

from tests.llm.support import EDGE_CASE_ROWS, create_corpus, create_corpus_from_texts
from tests.support import LARGE_DATA_CONF, assert_same_rows, configured
from trackdelta.llm.spelling import choose_pivots, group_spellings, word_occurrences


def extract_words(text: str | None) -> list[str]:
    return re.findall("[A-Za-zÀ-ÿ]+", (text or "").encode().lower().decode())


def is_one_edit_apart(word: str, other: str) -> bool:
    prefix_length = len(commonprefix([word, other]))
    suffix = word[prefix_length:]
    other_suffix = other[prefix_length:]
    return word != other and (
        suffix[1:] in (other_suffix, other_suffix[1:]) or suffix == other_suffix[1:]
    )


def brute_force_spelling_groups(
    words: list[str], min_length: int = 5, min_count: int = 3
) -> list[tuple]:
    counts = {
        word: n
        for word, n in Counter(words).items()
        if len(word) >= min_length and n >= min_count
    }
    neighbours = {word: [] for word in counts}
    for word, other in combinations(counts, 2):
        if abs(len(word) - len(other)) <= 1 and is_one_edit_apart(word, other):
            neighbours[word].append(other)
            neighbours[other].append(word)
    top_neighbours = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
        if others
    }
    corrections = {
        word: neighbour
        for word, neighbour in top_neighbours.items()
        if counts[neighbour] >= 2 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            w,
            corrections.get(w),
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(corrections.get(w)),
        )
        for w, n in counts.items()
    ]


def test_pivots_are_non_overlapping_with_minimum_total_weight():
    rng = Random(0)
    for n_pivots in (2, 2, 3, 4) * 50:
        positions = sorted(rng.sample(range(10), 2 * n_pivots - 1))
        weights = {position: rng.randrange(9) for position in positions}
        non_overlapping = [
            subset
            for subset in combinations(positions, n_pivots)
            if all(b - a >= 2 for a, b in pairwise(subset))
        ]
        pivots = choose_pivots(positions, list(weights.values()), n_pivots)
        assert pivots in non_overlapping
        assert sum(map(weights.get, pivots)) == min(
            sum(map(weights.get, subset)) for subset in non_overlapping
        )


def test_groups_match_hand_computed_results(spark):
    counts = dict(
        Colour=24,
        color=12,
        colr=9,
        colon=6,
        colin=3,
        dolor=12,
        molor=3,
        Élan=5,
        élans=3,
        Élans=3,
        rarely=2,
    )
    documents = create_corpus_from_texts(
        spark, [f"{word}, 1" * n for word, n in counts.items()]
    )
    expected = [
        ("colour", None, "colour", 24, 1, None),
        ("color", "colour", "colour", 12, 4, 24),
        ("colon", "color", "colour", 6, 2, 12),
        ("colin", "colon", "colour", 3, 1, 6),
        ("dolor", None, "dolor", 12, 2, None),
        ("molor", "color", "colour", 3, 2, 12),
        ("élans", None, "élans", 3, 1, None),
        ("Élans", None, "Élans", 3, 1, None),
    ]
    assert_same_rows(group_spellings(word_occurrences(documents)), expected)


def test_finds_all_one_edit_pairs_with_small_alphabet(spark):
    rng = Random(0)
    words = ["".join(rng.choices("aaabbé夜", k=rng.randint(3, 9))) for _ in range(2500)]
    words += ["a" * length for length in range(4, 12)] + [
        "ab" * 5,
        "ab" * 5 + "a",
        "ba" * 5,
    ]
    with configured(spark, LARGE_DATA_CONF):
        groups_df = group_spellings(
            word_occurrences(create_corpus_from_texts(spark, words), r"\p{L}"),
            min_length=4,
            min_count=1,
        )
        assert_same_rows(groups_df, brute_force_spelling_groups(words, 4, 1))


def test_handles_edge_case_rows_and_very_long_words(spark):
    long_word = "".join(Random(1).choices("abc", k=20_000))
    rows = EDGE_CASE_ROWS * 2 + [
        (None, f"{long_word} " * 6 + f"{long_word[:-9]}{long_word[-8:]} " * 3, None)
    ]
    expected = brute_force_spelling_groups(
        [word for _, text, _ in rows for word in extract_words(text)]
    )
    assert (long_word, None, long_word, 6, 1, None) in expected
    assert_same_rows(
        group_spellings(word_occurrences(create_corpus(spark, rows))), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert group_spellings(word_occurrences(create_corpus(spark, []))).isEmpty()


@pytest.mark.parametrize("setting", [dict(min_length=3), dict(min_ratio=1)])
def test_rejects_invalid_settings(spark, setting):
    with pytest.raises(ValueError):
        group_spellings(word_occurrences(create_corpus(spark, [])), **setting)
