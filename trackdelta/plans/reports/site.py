"""Export the daily reports as a static HTML site that can be browsed without a server.

Each account's pages are in ``accounts/<account_id>``. ``index.html`` starts with the latest day, and each day links to
the previous one. Pagination is by line count rather than by day. This avoids millions of small files for days without
changes, and splits very large days across several pages that separate tasks can write.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    date_sub,
    desc,
    floor,
    format_string,
    lit,
    regexp_count,
    regexp_extract,
    replace,
    sort_array,
    split,
    struct,
    substring_index,
    when,
)

from trackdelta.functions.labels import DEFAULT_LABELS, ReportLabels
from trackdelta.operators.joins import broadcast_by_count, lookup_join, union_by_name
from trackdelta.plans.reports import layout, web
from trackdelta.plans.reports.daily import Reports
from trackdelta.schemas import ACCOUNT_DAY_KEY
from trackdelta.sources import files
from trackdelta.sources.exports import export_files
from trackdelta.sources.scratch import materialise, materialise_all, temporary_tables

MAX_LINES_PER_PAGE = 2000

_ACCOUNTS_DIR = "accounts"
_PAGE_KEY = ["account_id", "page_no"]

_STYLE = (
    web.STYLE
    + "summary{cursor:pointer;white-space:pre-wrap}section{margin:1em 0}.playlist{margin-left:1em}"
)
_PAGE_TEMPLATE = (
    '<!DOCTYPE html><meta charset="utf-8"><meta name="viewport" content="width=device-width"><title>%d</title>'
    f"<style>{_STYLE}</style>"
    '<p class="legend"><span class="unplayable">%s</span></p>\n%s\n%s\n'
)
_DAY_TEMPLATE = '<section class="%s" id="%s"><details open><summary>%s</summary>%s</details>%s</section>'
_BANNER_TEMPLATE = '<b class="heading">%s</b> <small class="totals">%s</small>'
_PLAYLIST_TEMPLATE = (
    '<details class="playlist"><summary class="%s">%s</summary><ul>%s</ul></details>'
)
_LINK_TEMPLATE = '<a class="%s" href="%s">%s</a>'


def _escaped_literal(text: str) -> Column:
    return web.escape_html(lit(text))


def _page_file_name(page_no: Column) -> Column:
    return when(page_no == 1, "index.html").otherwise(
        format_string("page-%d.html", page_no)
    )


def _concat_ordered_markup(markup: Column) -> Column:
    """Concatenate a group's markup in ``place`` order. Group size is bounded by the page size."""
    return array_join(
        sort_array(collect_list(struct("place", markup.alias("markup"))))["markup"], ""
    )


def _build_page_entries(
    timeline: DataFrame, report_lines: DataFrame, wording: ReportLabels, page_lines: int
) -> DataFrame:
    """Return each day's banner and lines, partitioned by page.

    ``place`` is an entry's offset within its account, latest day first. Markup accounts for most of a line's size,
    so it is rendered only after the last shuffle.
    """
    lines = materialise(report_lines)
    account_window = Window.partitionBy("account_id")
    latest_first_window = account_window.orderBy(desc("change_date"))
    entry_count = coalesce("count", lit(0)) + 1
    days_with_counts = timeline.join(
        lines.groupBy(*ACCOUNT_DAY_KEY).count(), list(ACCOUNT_DAY_KEY), "left"
    )
    offset_columns = {
        "end": F.sum(entry_count).over(latest_first_window),
        "n_entries": F.sum(entry_count).over(account_window),
    }
    days = materialise(
        days_with_counts.withColumns(offset_columns).withColumn(
            "place", col("end") - entry_count
        )
    )

    def page_number(offset_column: str) -> Column:
        return floor(col(offset_column) / page_lines) + 1

    previous_day_href = concat_ws(
        "#", _page_file_name(page_number("end")), date_sub("change_date", 1)
    )
    previous_day_link = format_string(
        _LINK_TEMPLATE,
        lit("earlier"),
        previous_day_href,
        _escaped_literal(wording.earlier_day),
    )
    banners = days.select(
        *ACCOUNT_DAY_KEY,
        "place",
        "n_entries",
        format_string(
            _BANNER_TEMPLATE,
            web.escape_html(col("heading")),
            web.escape_html(col("summary")),
        ).alias("banner"),
        when(col("end") < col("n_entries"), previous_day_link).alias("back"),
    )
    days_with_changes = days.filter("count > 0").select(
        *ACCOUNT_DAY_KEY, "place", "n_entries"
    )
    lines_with_offsets = lookup_join(
        lines, broadcast_by_count(days_with_changes), ACCOUNT_DAY_KEY
    )
    lines_with_offsets = lines_with_offsets.withColumn(
        "place", col("place") + col("line_no")
    )
    entries = (
        union_by_name([banners, lines_with_offsets])
        .withColumn("page_no", page_number("place"))
        .repartition(*_PAGE_KEY)
    )
    is_playlist = col("line_no").isNotNull() & col("sid").isNull()
    return entries.select(
        *banners.columns,
        "page_no",
        "pid",
        when(is_playlist, col("change_type")).alias("change_type"),
        when(is_playlist, web.render_playlist_title(wording)).alias("title"),
        when(col("sid").isNotNull(), web.render_song_line(wording)).alias("song"),
    )


def pages(
    timeline: DataFrame,
    report_lines: DataFrame,
    wording: ReportLabels = DEFAULT_LABELS,
    page_lines: int = MAX_LINES_PER_PAGE,
) -> DataFrame:
    """Return each page's ``path`` and ``content``. Days and playlists split across pages are marked as continued."""
    group_key = [*_PAGE_KEY, "n_entries"]
    continued_label = _escaped_literal(wording.continued)
    class_and_title = coalesce(F.max("change_type"), lit("continued")), coalesce(
        F.max("title"), continued_label
    )
    playlist_html = format_string(
        _PLAYLIST_TEMPLATE, *class_and_title, _concat_ordered_markup(col("song"))
    )
    playlists = (
        _build_page_entries(timeline, report_lines, wording, page_lines)
        .groupBy(*group_key, "change_date", "pid")
        .agg(
            *(F.min(name).alias(name) for name in ("place", "banner", "back")),
            when(col("pid").isNotNull(), playlist_html).alias("playlist"),
        )
    )
    banner = F.max("banner")
    day_html = format_string(
        _DAY_TEMPLATE,
        when(banner.isNull(), "continued").otherwise("day"),
        col("change_date").cast("string"),
        coalesce(
            banner,
            concat(
                web.escape_html(wording.banner_columns()["heading"]), continued_label
            ),
        ),
        _concat_ordered_markup(col("playlist")),
        coalesce(F.max("back"), lit("")),
    )
    days = playlists.groupBy(*group_key, "change_date").agg(
        F.min("place").alias("place"), day_html.alias("day")
    )

    # Escape line breaks, because read_site expects each day's section on a single line.
    single_line_html = replace(
        replace("day", lit("\r"), lit("&#13;")), lit("\n"), lit("&#10;")
    )
    next_page_link = format_string(
        _LINK_TEMPLATE,
        lit("next"),
        _page_file_name(col("page_no") + 1),
        _escaped_literal(wording.next_page),
    )
    footer = when(
        col("page_no") * page_lines < col("n_entries"), next_page_link
    ).otherwise("")
    bodies = days.groupBy(*group_key).agg(
        _concat_ordered_markup(concat(single_line_html, lit("\n"))).alias("body")
    )
    return bodies.select(
        concat_ws("/", "account_id", _page_file_name(col("page_no"))).alias("path"),
        format_string(
            _PAGE_TEMPLATE,
            "account_id",
            _escaped_literal(wording.legend),
            "body",
            footer,
        )
        .cast("binary")
        .alias("content"),
    )


def export_site(
    reports: Reports,
    site_dir: str,
    wording: ReportLabels = DEFAULT_LABELS,
    page_lines: int = MAX_LINES_PER_PAGE,
) -> None:
    """Overwrite the site in ``site_dir`` with pages for every account and date in ``reports``.

    The previous export stays live until the new one is complete, and is then moved to ``<site_dir>_replaced``.
    """
    spark = reports.tables.spark
    site_dir = str(site_dir).rstrip("/")
    live_dir = f"{site_dir}/{_ACCOUNTS_DIR}"
    staging_dir = f"{site_dir}{files.REPLACED_DIR}/{uuid4().hex}"
    is_first_export = not files.exists(spark, live_dir)
    with temporary_tables(spark):
        playlists, items = materialise_all(
            reports.playlists(), layout.items(reports.memberships(), reports.songs())
        )
        timeline = layout.build_timeline(reports.account_days(), playlists, wording)
        site_pages = pages(
            timeline, layout.lines(playlists, items), wording, page_lines
        )
        export_files(site_pages, live_dir if is_first_export else f"{staging_dir}/new")
    if not is_first_export:
        files.swap_subfolders(spark, live_dir, staging_dir, [""], [""])


def read_site(spark: SparkSession, site_dir: str) -> DataFrame:
    """Parse the site into one row per account and day: first page, banner, linked previous date and line counts."""

    def extract(pattern: str) -> Column:
        return regexp_extract("value", pattern, 1)

    def count_matches(pattern: str) -> Column:
        return F.sum(regexp_count("value", lit(pattern)))

    html_lines = spark.read.text(
        f"{site_dir}/{_ACCOUNTS_DIR}", recursiveFileLookup=True, pathGlobFilter="*.html"
    )
    page_path = substring_index("_metadata.file_path", "/", -3)
    day_header = struct(
        page_path.alias("page"),
        web.unescape_html(extract('<b class="heading">([^<]*)')).alias("heading"),
        web.unescape_html(extract('<small class="totals">([^<]*)')).alias("summary"),
        extract('<a class="earlier" href="([^"]*)').alias("link"),
    )
    days = materialise(
        html_lines.filter(col("value").startswith("<section"))
        .groupBy(
            split(page_path, "/")[1].cast("bigint").alias("account_id"),
            extract(' id="([^"]*)').alias("anchor"),
        )
        .agg(
            F.max(
                when(col("value").startswith('<section class="day"'), day_header)
            ).alias("beginning"),
            count_matches('<summary class="(?!continued)').alias("n_playlists"),
            count_matches('<li class="song').alias("n_songs"),
            count_matches('(?s)<span class="unplayable">.*?</li>').alias("n_greyed"),
        )
        .select("*", "beginning.*", col("anchor").cast("date").alias("change_date"))
    )
    day_href = concat_ws("#", substring_index("page", "/", -1), "anchor")
    link_targets = days.select(
        "account_id", day_href.alias("link"), col("change_date").alias("earlier_date")
    )
    return days.join(link_targets, ["account_id", "link"], "left").select(
        *ACCOUNT_DAY_KEY,
        "page",
        "heading",
        "summary",
        "earlier_date",
        "n_playlists",
        "n_songs",
        "n_greyed",
    )
