"""Format the flat reports for display: group items under playlists, sort them and compute totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    datediff,
    sort_array,
    struct,
    transform,
)

from trackdelta.functions.changes import (
    ADD,
    CHANGE_TYPES,
    DEL,
    is_change_type,
    playlist_aggregates,
    change_type_order,
)
from trackdelta.functions.labels import DEFAULT_LABELS, ReportLabels
from trackdelta.operators.joins import lookup_join, union_by_name
from trackdelta.operators.ranking import add_row_number
from trackdelta.schemas import ACCOUNT_DAY_KEY, PLAYLIST_LOG

_ITEM_VALUE_COLUMNS = (
    "change_type",
    "old_name",
    "new_name",
    "old_available",
    "new_available",
)
_TOTAL_COLUMNS = (
    "playlists_added",
    "playlists_deleted",
    "songs_added",
    "songs_deleted",
)


def items(membership_report: DataFrame, song_report: DataFrame) -> DataFrame:
    """Return one item per account, day, playlist and song. A song edit ``overrides`` its addition or deletion."""
    join_key = [*PLAYLIST_LOG.key, "sid"]
    old_new_cols = {
        f"{side}_{field}": col(field)
        for field in ("name", "available")
        for side in ("old", "new")
    }
    membership_changes = membership_report.filter(is_change_type(ADD, DEL)).withColumns(
        old_new_cols
    )
    membership_items = membership_changes.select(
        *join_key, struct(*_ITEM_VALUE_COLUMNS).alias("move")
    )
    edit_items = song_report.select(
        *join_key, struct(*_ITEM_VALUE_COLUMNS).alias("edit")
    )
    overrides = col("move").isNotNull() & col("edit").isNotNull()
    return (
        membership_items.join(edit_items, join_key, "full")
        .withColumns({"item": coalesce("edit", "move"), "overrides": overrides})
        .select(*join_key, "item.*", "overrides")
    )


def _with_section(playlist_report: DataFrame) -> DataFrame:
    """Add the ``section`` sort key: owned playlists before subscribed ones, each ordered added, deleted, changed."""
    section = col("subscribed").cast("int") * len(CHANGE_TYPES) + change_type_order()
    return playlist_report.filter(is_change_type(*CHANGE_TYPES)).withColumn(
        "section", section
    )


def with_report_position(playlist_report: DataFrame) -> DataFrame:
    """Add each playlist's 1-based ``position`` in its account's daily report."""
    ordered = add_row_number(
        _with_section(playlist_report), ACCOUNT_DAY_KEY, ["section", "pid"], "position"
    )
    return ordered.select(*playlist_report.columns, col("position").cast("int"))


def tree(playlist_report: DataFrame, report_items: DataFrame) -> DataFrame:
    """Return playlists with their position and a sorted ``items`` array. Items with no playlist row are dropped.

    Each row holds all of a playlist's changes for one day; :func:`lines` returns the same content as flat rows.
    """
    sortable_item = struct(
        change_type_order().alias("order"), "sid", *_ITEM_VALUE_COLUMNS
    )
    sorted_items = transform(
        sort_array(collect_list(sortable_item)), lambda item: item.dropFields("order")
    )
    items_by_playlist = report_items.groupBy(*PLAYLIST_LOG.key).agg(
        sorted_items.alias("items")
    )
    playlists = with_report_position(playlist_report)
    return playlists.join(items_by_playlist, list(PLAYLIST_LOG.key), "left").select(
        *playlists.columns, coalesce("items", array()).alias("items")
    )


def lines(playlist_report: DataFrame, report_items: DataFrame) -> DataFrame:
    """Return each playlist followed by its items, numbered by ``line_no`` within the account's daily report.

    ``sid`` is null on a playlist's header line. No day or playlist has to be collected into a single task, and the
    result is range-partitioned by date.
    """
    playlists = _with_section(playlist_report)
    sections = playlists.select(*PLAYLIST_LOG.key, "section")
    songs = lookup_join(
        report_items.drop("overrides"), sections, PLAYLIST_LOG.key
    ).withColumn("item_order", change_type_order())
    order_by = ["section", "pid", asc_nulls_first("item_order"), "sid"]
    ordered = add_row_number(
        union_by_name([playlists, songs]),
        ["change_date", "account_id"],
        order_by,
        "line_no",
    )
    return ordered.drop("section", "item_order")


def page(report_lines: DataFrame, labels: ReportLabels = DEFAULT_LABELS) -> DataFrame:
    """Render the output of :func:`lines` as display columns: label, title, preview, greyed-out state and link."""
    display_cols = labels.line_columns()
    return report_lines.withColumns(display_cols).select(
        *ACCOUNT_DAY_KEY, "line_no", "pid", "sid", *display_cols
    )


def daily_totals(playlist_report: DataFrame) -> DataFrame:
    """Count playlists and songs added and deleted per account and day with changes. Songs count once per playlist."""
    return (
        playlist_report.filter(is_change_type(*CHANGE_TYPES))
        .groupBy(*ACCOUNT_DAY_KEY)
        .agg(*playlist_aggregates())
    )


def build_timeline(
    account_days: DataFrame,
    playlist_report: DataFrame,
    labels: ReportLabels = DEFAULT_LABELS,
) -> DataFrame:
    """Return zero-filled totals and a banner for every account and day; ``days_back`` is 0 on the latest day."""
    days_back = datediff(
        F.max("change_date").over(Window.partitionBy("account_id")), "change_date"
    )
    return (
        account_days.withColumn("days_back", days_back)
        .join(daily_totals(playlist_report), list(ACCOUNT_DAY_KEY), "left")
        .fillna(0, _TOTAL_COLUMNS)
        .withColumns(labels.banner_columns())
    )
