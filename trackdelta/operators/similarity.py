"""Exact set similarity joins on one row per owner and element. Sets are never collected into a single row."""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, inline, least, lit, struct

from trackdelta.functions.sets import fingerprint
from trackdelta.operators.joins import lookup_join, tiled_join
from trackdelta.operators.ranking import add_row_number
from trackdelta.sources.scratch import materialise


def twins(members_df: DataFrame, owner_col: str, element_col: str) -> DataFrame:
    """Return each owner with its set ``size`` and ``representative``, the minimum owner with an identical set."""
    fingerprints_df = members_df.groupBy(owner_col).agg(
        fingerprint(element_col).alias("content")
    )
    representatives_df = fingerprints_df.groupBy("content").agg(
        F.min(owner_col).alias("representative")
    )
    return materialise(
        lookup_join(fingerprints_df, representatives_df, "content").select(
            owner_col, "representative", "content.size"
        )
    )


def keep_representatives(
    members_df: DataFrame, classes_df: DataFrame, owner_col: str
) -> DataFrame:
    """Deduplicate identical sets by keeping only the representatives from :func:`twins`, with their set ``size``."""
    return lookup_join(
        members_df,
        classes_df.filter(col(owner_col) == col("representative")).select(
            owner_col, "size"
        ),
        owner_col,
    )


def _meets_threshold(
    overlap: Column, left_size_col: str, right_size_col: str, threshold: Fraction
) -> Column:
    """Check whether sets with these sizes and ``overlap`` meet the Jaccard threshold, using integer arithmetic."""
    return (
        overlap * threshold.denominator
        >= (col(left_size_col) + col(right_size_col) - overlap) * threshold.numerator
    )


def _build_prefixes(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's prefix: its rarest elements, at least one of which any similar set must contain.

    ``reach`` is an element's position in its set by descending frequency. It is an upper bound on the overlap with
    any set that contains none of the rarer elements.
    """
    frequencies_df = (
        sets_df.groupBy("element")
        .agg(count("*").alias("frequency"))
        .filter(col("frequency") > 1)
    )
    ranked_df = add_row_number(
        lookup_join(sets_df, frequencies_df, "element"),
        ["owner"],
        [desc("frequency"), "element"],
        "reach",
    )
    return materialise(
        ranked_df.filter(
            col("reach") * threshold.denominator >= col("size") * threshold.numerator
        )
    )


def _find_candidate_pairs(prefixes_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the ``small`` and ``large`` set pairs that pass the prefix and position filters.

    The small set's ``side`` must match the large set's ``wanted_side``.
    """

    def select_for_role(df: DataFrame, role: str, side_col: str) -> DataFrame:
        token = struct("element", col(side_col).alias("side"))
        return df.select(token, "owner", "size", "reach").toDF(
            "token", role, f"{role}_size", f"{role}_reach"
        )

    # The smaller set needs at least the overlap required with a set of its own size, so a shorter prefix is enough.
    small_df = select_for_role(
        prefixes_df.filter(_meets_threshold(col("reach"), "size", "size", threshold)),
        "small",
        "side",
    )
    small_size = col("small_size")
    large_size = col("large_size")
    return (
        tiled_join(
            small_df, select_for_role(prefixes_df, "large", "wanted_side"), "token"
        )
        .filter(
            (small_size < large_size)
            | ((small_size == large_size) & (col("small") < col("large")))
        )
        .filter(
            _meets_threshold(
                least("small_reach", "large_reach"),
                "small_size",
                "large_size",
                threshold,
            )
        )
        .select("small", "large", small_size, large_size)
        .distinct()
    )


def _verify_candidates(
    candidates_df: DataFrame, members_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the candidate pairs that meet the threshold, in both orders, with their exact overlap."""
    small_elements_df = lookup_join(
        members_df.toDF("small", "element"), candidates_df, "small"
    )
    intersection_df = lookup_join(
        small_elements_df,
        members_df.toDF("large", "element"),
        ["large", "element"],
        "semi",
    )
    forward_pair = struct(
        col("small").alias("left_set"), col("large").alias("right_set")
    )
    reverse_pair = struct(
        col("large").alias("left_set"), col("small").alias("right_set")
    )
    similarity = col("shared") / (col("small_size") + col("large_size") - col("shared"))
    return (
        intersection_df.groupBy(*candidates_df.columns)
        .agg(count("*").alias("shared"))
        .filter(_meets_threshold(col("shared"), "small_size", "large_size", threshold))
        .select(
            inline(array(forward_pair, reverse_pair)),
            "shared",
            similarity.alias("similarity"),
        )
    )


def find_similar_sets(
    members_df: DataFrame,
    owner_col: str,
    element_col: str,
    threshold: float,
    is_left: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return all ordered owner pairs, ``left`` and ``right``, whose Jaccard ``similarity`` is at least ``threshold``.

    ``members_df`` must be distinct and is read several times. If the owner predicate ``is_left`` is given, only pairs
    whose left owner satisfies it and whose right owner does not are returned. Identical sets are deduplicated before
    the search. Two sets are compared only if, ordered rarest first, they share an element early enough to still reach
    the threshold (the prefix and position filters of Xiao et al., 2008). The filters have no false negatives, and an
    element that is in most sets generates almost no candidates.
    """
    exact_threshold = Fraction(str(threshold))
    members_df = members_df.select(owner_col, element_col).toDF("owner", "element")
    classes_df = twins(members_df, "owner", "element")
    prefixes_df = _build_prefixes(
        keep_representatives(members_df, classes_df, "owner"), exact_threshold
    )
    if is_left is None:
        left_df = right_df = classes_df
        prefixes_df = prefixes_df.withColumns(
            {"side": lit(True), "wanted_side": lit(True)}
        )
    else:
        is_left_owner = is_left(col("owner"))
        left_df = classes_df.filter(is_left_owner)
        right_df = classes_df.filter(~is_left_owner)
        sides_df = (
            classes_df.select("representative", is_left_owner, ~is_left_owner)
            .toDF("owner", "side", "wanted_side")
            .distinct()
        )
        prefixes_df = lookup_join(prefixes_df, sides_df, "owner")

    identical_df = (
        classes_df.filter(col("owner") != col("representative"))
        .drop("owner")
        .distinct()
    )
    identical_df = identical_df.select(
        "representative", "representative", "size", lit(1.0)
    )
    matches_df = materialise(
        _verify_candidates(
            _find_candidate_pairs(prefixes_df, exact_threshold),
            members_df,
            exact_threshold,
        ).union(identical_df)
    )
    left_df = lookup_join(
        left_df.drop("size").toDF("left", "left_set"), matches_df, "left_set"
    )
    pairs_df = tiled_join(
        left_df, right_df.drop("size").toDF("right", "right_set"), "right_set"
    )
    return pairs_df.filter(col("left") != col("right")).select(
        "left", "right", "shared", "similarity"
    )
