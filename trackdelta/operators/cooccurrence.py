"""Exact top-k co-occurrence search that avoids generating all pairs of a large group.

:func:`find_top_partners` searches recursively. At each level:

1. Items that belong to exactly the same groups form an equivalence class and are replaced by one representative.
2. Representatives are paired within the groups that are small at this level. The large groups are then probed for
   each pair to complete its count.
3. A pair that shares no small group gets its entire count from large ones, so the next level searches only the large
   groups. Far more items are equivalent there, so those groups shrink, most of them to a few items.
4. An item is resolved once its k-th partner shares more groups with it than the item has large groups. It then stops
   being a *query item* (the ``asks`` column) and is only paired with query items. Group sizes count only query items.

A pair may be found at several levels, in which case its highest count is the correct one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    inline,
    least,
    lit,
    struct,
    when,
)

from trackdelta.operators.grouping import spread
from trackdelta.operators.joins import lookup_join, union_by_name, tiled_join
from trackdelta.operators.ranking import top_k
from trackdelta.operators.similarity import twins, keep_representatives
from trackdelta.sources.scratch import (
    materialise,
    materialise_all,
    materialise_with_metrics,
)

MAX_SMALL_GROUP_SIZE = 128

# The small-group threshold grows by this factor at each level, which bounds the recursion depth.
_GROWTH_FACTOR = 4

# Keep tiles small, because half of each diagonal tile is wasted work.
_TILE_ROWS = 256


def _select_top_candidates(candidates: DataFrame, k: int) -> DataFrame:
    return top_k(candidates, ["item"], [desc("shared"), "partner"], k)


def _pair_struct(item: str, partner: str) -> Column:
    return struct(col(item).alias("item"), col(partner).alias("partner"), "shared")


def _count_small_group_pairs(
    small_df: DataFrame, large_df: DataFrame | None, all_queried: bool, min_shared: int
) -> DataFrame:
    """Count co-occurrences across all groups for each unordered pair that shares a small group and has a query item.

    Pairs that cannot reach ``min_shared`` may be omitted.
    """
    max_cooccurrences = small_df.agg(F.sum("length")).first()[0] or 0
    small_df = small_df.drop("length")
    if large_df is None:
        small_df = small_df.withColumn("n_long", lit(0))
    else:
        large_group_counts = large_df.groupBy("item").agg(count("*").alias("n_long"))
        small_df = materialise(
            lookup_join(small_df, large_group_counts, "item", "left").fillna(
                0, "n_long"
            )
        )
    partners = small_df.withColumnsRenamed(
        {"item": "partner", "n_long": "partner_n_long"}
    )
    item, partner, n_large, partner_n_large = map(
        col, ("item", "partner", "n_long", "partner_n_long")
    )
    is_ordered = (n_large < partner_n_large) | (
        (n_large == partner_n_large) & (item < partner)
    )
    query_items = small_df.filter("asks").drop("asks")
    joined = tiled_join(
        query_items,
        partners.filter("asks"),
        "group",
        _TILE_ROWS,
        unordered=("item", "partner"),
    )
    if not all_queried:
        joined = union_by_name(
            [
                joined,
                tiled_join(
                    query_items, partners.filter("NOT asks"), "group", _TILE_ROWS
                ),
            ]
        )
    cooccurrences = joined.select(
        when(is_ordered, item).otherwise(partner).alias("item"),
        when(is_ordered, partner).otherwise(item).alias("partner"),
        least(n_large, partner_n_large).alias("n_long"),
    )
    pairs = (
        spread(cooccurrences, ["item", "partner"], max_cooccurrences)
        .groupBy("item", "partner", "n_long")
        .agg(count("*").alias("shared"))
        .filter(col("shared") + n_large >= min_shared)
    )
    if large_df is None:
        return pairs.drop("n_long")
    pairs = materialise(pairs)
    # Pairs are ordered so that the item is in fewer large groups; probe each of those groups for the partner.
    partner_groups = large_df.select(
        "group", col("item").alias("partner"), lit(True).alias("holds_both")
    )
    probed = lookup_join(
        lookup_join(pairs.filter(n_large > 0), large_df, "item"),
        partner_groups,
        ["group", "partner"],
        "left",
    )
    total_counts = probed.groupBy("item", "partner").agg(
        (F.max("shared") + count("holds_both")).alias("shared")
    )
    return union_by_name([pairs.filter(n_large == 0).drop("n_long"), total_counts])


def _find_unresolved_items(
    large_df: DataFrame, top_partners: DataFrame, k: int
) -> DataFrame:
    """Return the query items whose top ``k`` could still include a partner that shares only large groups."""
    upper_bounds = (
        large_df.filter("asks").groupBy("item").agg(count("*").alias("n_long"))
    )
    kth_counts = top_partners.filter(col("place") == k).select("item", "shared")
    return lookup_join(
        upper_bounds, kth_counts, "item", "anti", col("shared") > col("n_long")
    ).select("item")


def _rank_partners(
    members: DataFrame,
    query_items: DataFrame | None,
    k: int,
    min_shared: int,
    short_group: int,
) -> DataFrame:
    """Return the top ``k`` partners of each of ``query_items``, or of every item if None. Self-pairs are included."""
    classes = query_classes = twins(members, "item", "group").filter(
        col("size") >= min_shared
    )
    distinct_items = keep_representatives(members, classes, "item").withColumn(
        "asks", lit(True)
    )
    if query_items is not None:
        query_classes = lookup_join(classes, query_items, "item", "semi")
        query_flags = query_classes.select(
            col("representative").alias("item"), lit(True).alias("asks")
        ).distinct()
        distinct_items = lookup_join(
            distinct_items.drop("asks"), query_flags, "item", "left"
        ).fillna(False, "asks")
    group_sizes = (
        distinct_items.filter("asks").groupBy("group").agg(count("*").alias("length"))
    )
    metric_exprs = {
        "shortest": F.min("length"),
        "longest": F.max("length"),
        "settled": count_if(~col("asks")),
    }
    with_sizes, metrics = materialise_with_metrics(
        lookup_join(distinct_items, group_sizes, "group"), **metric_exprs
    )
    # Skip levels with no small groups, which would only pass the same rows to the next level.
    while short_group < (metrics["shortest"] or 0):
        short_group *= _GROWTH_FACTOR
    is_large = col("length") > short_group
    small_df = with_sizes.filter(~is_large).select("group", "item", "asks", "length")
    large_df = (
        with_sizes.filter(is_large).select("group", "item", "asks")
        if (metrics["longest"] or 0) > short_group
        else None
    )

    pairs = _count_small_group_pairs(
        small_df, large_df, not metrics["settled"], min_shared
    ).filter(col("shared") >= min_shared)
    symmetric_pairs = pairs.select(
        inline(array(_pair_struct("item", "partner"), _pair_struct("partner", "item")))
    )
    self_pairs = classes.filter(col("item") == col("representative")).toDF(
        "item", "partner", "shared"
    )
    top_classes = _select_top_candidates(
        union_by_name([symmetric_pairs, self_pairs]), k
    ).withColumnRenamed("partner", "representative")

    # Equivalent items always tie, so only the k lowest in each class can be selected as partners.
    eligible_items = top_k(classes, ["representative"], ["item"], k).select(
        "representative", "item"
    )
    candidates = lookup_join(
        top_classes, eligible_items.toDF("representative", "partner"), "representative"
    )
    if large_df is not None:
        large_members = lookup_join(
            large_df.drop("asks").toDF("group", "representative"),
            eligible_items,
            "representative",
        )
        best, remaining = materialise_all(
            _select_top_candidates(candidates, k), large_members.select("group", "item")
        )
        next_level = _rank_partners(
            remaining,
            _find_unresolved_items(large_df, best, k),
            k,
            min_shared,
            short_group * _GROWTH_FACTOR,
        )
        candidates = (
            union_by_name([best, next_level])
            .groupBy("item", "partner")
            .agg(F.max("shared").alias("shared"))
        )

    class_partners = _select_top_candidates(candidates, k).select(
        col("item").alias("representative"), "partner", "shared"
    )
    return lookup_join(query_classes, class_partners, "representative").select(
        "item", "partner", "shared"
    )


def find_top_partners(
    members: DataFrame,
    group: str,
    item: str,
    k: int,
    min_shared: int = 2,
    short_group: int = MAX_SMALL_GROUP_SIZE,
) -> DataFrame:
    """Return the ``k`` other items that share the most groups with each item, as ``place``, ``partner`` and ``shared``.

    Ties are broken by the lowest partner. ``members`` must be distinct and is read several times. ``short_group`` is
    the small-group size threshold at the first level; it affects performance but never the result.
    """
    candidates = _rank_partners(
        members.select(group, item).toDF("group", "item"),
        None,
        k + 1,
        min_shared,
        short_group,
    )
    top_partners = _select_top_candidates(
        candidates.filter(col("item") != col("partner")), k
    )
    return top_partners.select(col("item").alias(item), "place", "partner", "shared")


def find_most_frequent_partner(items: DataFrame, partners: DataFrame) -> DataFrame:
    """Return the ``partner`` that shares the most groups with each ``item``, and the count. The lowest wins ties.

    Both DataFrames must have distinct rows and a ``group`` column, and are read several times. Groups with identical
    partners are collapsed into one weighted group. An item's largest group is only probed, never expanded: among the
    partners that share no other group with the item, only the lowest can rank first.
    """
    classes = twins(partners, "group", "partner")
    partners = keep_representatives(partners, classes, "group").select(
        "group", "partner"
    )
    weighted_groups = materialise(
        lookup_join(items, classes, "group")
        .groupBy("item", col("representative").alias("group"), "size")
        .agg(count("*").alias("shared"))
    )
    largest_groups = weighted_groups.groupBy("item").agg(
        F.max(struct("size", "group", "shared")).alias("top")
    )
    largest_groups = largest_groups.select(
        "item", "top.group", col("top.shared").alias("weight")
    )
    other_groups = weighted_groups.join(
        largest_groups, ["item", "group"], "anti"
    ).select("item", "group", "shared")
    min_partners = lookup_join(
        largest_groups,
        partners.groupBy("group").agg(F.min("partner").alias("partner")),
        "group",
    )
    candidates = (
        union_by_name(
            [
                tiled_join(other_groups, partners, "group"),
                min_partners.withColumn("shared", lit(0)),
            ]
        )
        .groupBy("item", "partner")
        .agg(F.sum("shared").alias("shared"))
    )
    members = partners.withColumn("met", lit(True))
    probed = lookup_join(
        lookup_join(candidates, largest_groups, "item"),
        members,
        ["group", "partner"],
        "left",
    )
    total = col("shared") + when(col("met"), col("weight")).otherwise(0)
    return _select_top_candidates(
        probed.select("item", "partner", total.alias("shared")), 1
    ).drop("place")
