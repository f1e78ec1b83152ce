"""Character-level edit similarity for strings of any length, as a column expression.

The Levenshtein matrix is quadratic in size, and for near-duplicates almost all of it is wasted work. Both strings are
therefore split wherever a short anchor from one also occurs in the other, and only the segments that differ are
compared. The segments' edits transform one string into the other, so their total is an upper bound on the true
distance, and rarely exceeds it.
"""

from __future__ import annotations

from codecs import BOM_UTF32_BE
from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    concat,
    decode,
    encode,
    greatest,
    least,
    levenshtein,
    lit,
    octet_length,
    pmod,
    position,
    sequence,
    shiftright,
    sqrt,
    struct,
    substr,
    transform,
    when,
)

from trackdelta.functions.evaluation import evaluate_once

_ANCHOR, _SHORTEST_PIECE = 16, 32

# Spark scans the whole string for each substring. With a fixed-width encoding, a substring is a plain byte copy.
_WIDE, _WIDTH = "UTF-32", 4

# The byte lengths at which two segments are tested for a common prefix or suffix.
_AFFIX_BYTE_LENGTHS = range(0, _SHORTEST_PIECE * _WIDTH, 4 * _WIDTH)

# Extra characters added to the prefixes used for early rejection, to compensate for chance matches.
_HEAD_MARGIN = 4


def max_allowed_edits(
    left_length: Column, right_length: Column, min_similarity: float
) -> Column:
    """Return the maximum number of edits for which ``1 - edits / max(lengths)`` is at least ``min_similarity``."""
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    ratio = 1 - Fraction(min_similarity).limit_denominator(10_000)
    return (
        greatest(left_length, right_length).cast("bigint")
        * ratio.numerator
        / ratio.denominator
    ).cast("int")


def _part(encoded: Column, start: Column, length: Column | int) -> Column:
    return substr(encoded, (start - 1) * _WIDTH + 1, lit(length * _WIDTH))


def _char_length(encoded: Column) -> Column:
    return (octet_length(encoded) / _WIDTH).cast("int")


def _decoded(encoded: Column) -> Column:
    return decode(concat(lit(BOM_UTF32_BE), encoded), _WIDE)


def _bisect_max_length(lengths: range, predicate: Callable[[Column], Column]) -> Column:
    """Binary search ``lengths`` for the last value that satisfies ``predicate``. The first is assumed to satisfy it."""
    if len(lengths) == 1:
        return lit(lengths[0])
    lower = lengths[: len(lengths) // 2]
    upper = lengths[len(lengths) // 2 :]
    return when(
        predicate(lit(upper[0])), _bisect_max_length(upper, predicate)
    ).otherwise(_bisect_max_length(lower, predicate))


def _strip_common_prefix(pair: Column) -> Column:
    prefix_len = _bisect_max_length(
        _AFFIX_BYTE_LENGTHS,
        lambda n: substr(pair[0], lit(1), n) == substr(pair[1], lit(1), n),
    )
    return evaluate_once(
        prefix_len, lambda n: transform(pair, lambda segment: substr(segment, n + 1))
    )


def _strip_common_suffix(pair: Column) -> Column:
    suffix_len = _bisect_max_length(
        _AFFIX_BYTE_LENGTHS, lambda n: substr(pair[0], -n, n) == substr(pair[1], -n, n)
    )
    return evaluate_once(
        suffix_len,
        lambda n: transform(
            pair, lambda segment: segment.substr(lit(1), F.length(segment) - n)
        ),
    )


def _bounded_edit_distance(
    left_segment: Column, right_segment: Column, limit: Column
) -> Column:
    """Return the edit distance of two UTF-32 segments, or some value above ``limit`` if the distance exceeds it.

    Common prefixes and suffixes are stripped first: they never affect the distance and are usually most of a segment.
    """

    def compute_distance(pair: Column) -> Column:
        left_length = _char_length(pair[0])
        right_length = _char_length(pair[1])
        min_length = least(left_length, right_length)
        length_diff = F.abs(left_length - right_length)
        texts = _decoded(pair[0]), _decoded(pair[1])
        # Trimming the same length off the end of both segments never increases their distance. Unrelated text needs
        # over two edits per three characters, so prefixes of 1.5 times the limit are enough to reject it.
        trim_length = (
            min_length + length_diff - limit - shiftright(limit, 1) - _HEAD_MARGIN
        )
        prefixes = (
            _decoded(_part(segment, lit(1), _char_length(segment) - trim_length))
            for segment in (pair[0], pair[1])
        )
        return (
            when(length_diff > limit, limit + 1)
            .when(min_length <= limit, levenshtein(*texts))
            .when(
                (4 * trim_length > min_length) & (levenshtein(*prefixes) > limit),
                limit + 1,
            )
            # A threshold makes each matrix cell more expensive, so it only pays off when many cells are skipped.
            .when(min_length <= 2 * limit, levenshtein(*texts))
            # levenshtein returns -1 above its threshold, which pmod maps to limit + 1.
            .otherwise(pmod(call_function("levenshtein", *texts, limit), limit + 2))
        )

    without_prefix = evaluate_once(
        array(left_segment, right_segment), _strip_common_prefix
    )
    return evaluate_once(
        evaluate_once(without_prefix, _strip_common_suffix), compute_distance
    )


def is_within_edit_distance(left: Column, right: Column, max_edits: Column) -> Column:
    """Return true only if ``max_edits`` insertions, deletions and substitutions can turn ``left`` into ``right``."""
    encoded_pair = array(encode(left, _WIDE), encode(right, _WIDE))
    return evaluate_once(
        encoded_pair,
        lambda encoded: _can_align(right, encoded[0], encoded[1], max_edits),
    )


def _can_align(
    right_text: Column, left_bytes: Column, right_bytes: Column, max_edits: Column
) -> Column:
    left_length = _char_length(left_bytes)
    right_length = _char_length(right_bytes)

    def split_at(state: Column, left_pos: Column, right_pos: Column) -> Column:
        # Both segments start with the previous anchor, and a common prefix never affects the distance.
        prefix_len = least(lit(_ANCHOR), state["own"] - 1, right_pos - state["theirs"])
        left_segment = _part(
            left_bytes, state["own"] + prefix_len, left_pos - state["own"] - prefix_len
        )
        right_segment = _part(
            right_bytes,
            state["theirs"] + prefix_len,
            right_pos - state["theirs"] - prefix_len,
        )

        def remaining_budget(limit: Column) -> Column:
            distance = _bounded_edit_distance(left_segment, right_segment, limit)
            return evaluate_once(
                distance,
                lambda edits: when(edits <= limit, state["spare"] - edits).otherwise(
                    -1
                ),
            )

        # The suffixes after the split need at least as many edits as their difference in length.
        limit = state["spare"] - F.abs(
            left_length - left_pos - (right_length - right_pos)
        )
        return _alignment_state(
            left_pos,
            right_pos,
            evaluate_once(
                limit, lambda n: when(n < 0, -1).otherwise(remaining_budget(n))
            ),
        )

    def advance(state: Column, left_pos: Column) -> Column:
        anchor = _part(left_bytes, left_pos, _ANCHOR)
        expected_pos = state["theirs"] + left_pos - state["own"]
        span_length = left_pos - state["own"] + _ANCHOR
        is_unchanged = _part(left_bytes, state["own"], span_length) == _part(
            right_bytes, state["theirs"], span_length
        )

        def split_if_in_range(right_pos: Column) -> Column:
            in_range = (right_pos > 0) & (
                F.abs(right_pos - expected_pos) <= state["spare"]
            )
            return when(in_range, split_at(state, left_pos, right_pos)).otherwise(state)

        next_occurrence = position(_decoded(anchor), right_text, state["theirs"])
        match_pos = when(
            _part(right_bytes, expected_pos, _ANCHOR) == anchor, expected_pos
        ).otherwise(next_occurrence)
        return (
            when(state["spare"] < 0, state)
            .when(
                is_unchanged, _alignment_state(left_pos, expected_pos, state["spare"])
            )
            .otherwise(evaluate_once(match_pos, split_if_in_range))
        )

    def finish(state: Column) -> Column:
        return (state["spare"] >= 0) & (
            split_at(state, left_length + 1, right_length + 1)["spare"] >= 0
        )

    # Locating a position in a string takes linear time, so very long strings use longer segments.
    step = greatest(sqrt(left_length).cast("int"), lit(_SHORTEST_PIECE))
    max_anchor_pos = left_length - _ANCHOR
    anchor_positions = when(
        step <= max_anchor_pos, sequence(step, max_anchor_pos, step)
    ).otherwise(array())
    return aggregate(
        anchor_positions, _alignment_state(lit(1), lit(1), max_edits), advance, finish
    )


def _alignment_state(left_pos: Column, right_pos: Column, budget: Column) -> Column:
    """Build the accumulator: the 1-based start of each string's unprocessed suffix, and the remaining edit budget."""
    return struct(
        left_pos.alias("own"), right_pos.alias("theirs"), budget.alias("spare")
    )
