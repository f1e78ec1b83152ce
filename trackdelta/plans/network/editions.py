"""Group song ids that are editions of one work: live versions, remixes, re-releases and retitled songs.

Songs are matched on title, which is the name without edition suffixes such as "(Live)". Many works share a title,
so a title match links two songs only if:

* at most one song in the service has that title without a suffix, making the title unambiguous; or
* both songs have appeared in the same playlist, and the title is the canonical or earliest title of each.

A work is a connected component of songs. Matching songs are linked to their lowest id, avoiding all-pairs edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    min_by,
    posexplode,
    struct,
    unix_date,
    when,
)

from trackdelta.functions.text import extract_edition_suffix, folded, extract_base_title
from trackdelta.operators.graph import connected_components, build_star_edges
from trackdelta.operators.joins import lookup_join, union_by_name
from trackdelta.sources.scratch import materialise


def _get_name_history(song_catalog: DataFrame, song_log: DataFrame) -> DataFrame:
    """Return one row per song and current or past name, with catalog counts and when it was first and last logged."""
    logged_names = song_log.select(
        "sid",
        "change_date",
        posexplode(array("old_name", "new_name")).alias("side", "name"),
    )
    # On the day of a rename, the old name sorts before the new one.
    logged_at = 2 * unix_date("change_date") + col("side")
    return (
        union_by_name([song_catalog.select("sid", "name", "available"), logged_names])
        .filter(col("name").isNotNull())
        .groupBy("sid", "name")
        .agg(
            count("available").alias("catalogs"),
            count_if("available").alias("playable_for"),
            F.min(logged_at).alias("first_logged"),
            F.max(logged_at).alias("last_logged"),
        )
        .withColumn("folded", folded(col("name")))
        .withColumns(
            {
                "title": extract_base_title(col("folded")),
                "edition": extract_edition_suffix(col("folded")),
            }
        )
        .drop("folded")
    )


def _canonical_song_names(names: DataFrame) -> DataFrame:
    """Return one row per song with its canonical name, the one used by the most catalogs."""
    canonical = F.max(struct("catalogs", "last_logged", "name", "edition", "title"))
    is_logged_title = col("first_logged").isNotNull() & col("title").isNotNull()
    earliest = F.min(when(is_logged_title, struct("first_logged", "title")))
    return names.groupBy("sid").agg(
        canonical["name"].alias("name"),
        canonical["edition"].alias("edition"),
        array_distinct(
            array_compact(array(canonical["title"], earliest["title"]))
        ).alias("main_titles"),
        F.sum("playable_for").alias("playable_for"),
    )


def _same_work_edges(
    names: DataFrame, songs: DataFrame, membership_log: DataFrame
) -> DataFrame:
    original_sid = when(col("edition").isNull(), col("sid"))
    titles = names.groupBy("title").agg(
        (F.min(original_sid) < F.max(original_sid)).eqNullSafe(True).alias("ambiguous")
    )
    ambiguous_titles = materialise(titles.filter("ambiguous").select("title"))
    unambiguous_songs = lookup_join(
        names.select("sid", "title"), ambiguous_titles, "title", "anti"
    )
    # A song may have any number of names but at most two main titles, so this join stays linear in the log size.
    ambiguous_songs = lookup_join(
        songs.select("sid", explode("main_titles").alias("title")),
        ambiguous_titles,
        "title",
        "semi",
    )
    ambiguous_memberships = lookup_join(
        membership_log.select("pid", "sid"), ambiguous_songs, "sid"
    )
    return union_by_name(
        [
            build_star_edges(unambiguous_songs, ["title"], "sid"),
            build_star_edges(ambiguous_memberships, ["pid", "title"], "sid"),
        ]
    )


def song_editions(
    song_catalog: DataFrame, song_log: DataFrame, membership_log: DataFrame
) -> DataFrame:
    """Map each named song to its work, keyed by lowest song id, and to that work's most widely playable edition."""
    names = materialise(_get_name_history(song_catalog, song_log))
    songs = materialise(_canonical_song_names(names))
    works = connected_components(_same_work_edges(names, songs, membership_log)).toDF(
        "sid", "root"
    )
    songs = songs.join(works, "sid", "left").withColumn(
        "work_sid", coalesce("root", "sid")
    )

    most_playable = min_by(
        "sid", when(col("playable_for") > 0, struct(-col("playable_for"), "sid"))
    )
    summary = songs.groupBy("work_sid").agg(
        count("*").alias("n_editions"), most_playable.alias("surviving_sid")
    )
    return lookup_join(songs, summary, "work_sid").select(
        "sid",
        "name",
        "edition",
        "playable_for",
        "work_sid",
        "n_editions",
        "surviving_sid",
    )
