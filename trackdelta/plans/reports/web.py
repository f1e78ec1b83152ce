"""Render the daily report as self-contained HTML pages, one per row.

The pages are stored in a table for a web server to serve. See :mod:`trackdelta.plans.reports.site` for static files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    format_string,
    lit,
    replace,
    sort_array,
    struct,
    when,
)

from trackdelta.functions.changes import CHG, is_change_type
from trackdelta.functions.labels import DEFAULT_LABELS, ReportLabels
from trackdelta.operators.joins import lookup_join
from trackdelta.operators.ranking import batch_number
from trackdelta.schemas import ACCOUNT_DAY_KEY

PAGE_LINES = 500

_HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;"}

STYLE = (
    "li{list-style:none;white-space:pre-wrap}a{color:inherit}.song{margin-left:2em}"
    ".ADD{color:green}.DEL{color:firebrick}.unplayable{color:grey;font-style:italic}"
)
_PAGE_TEMPLATE = (
    '<!DOCTYPE html><meta charset="utf-8"><title>%1$s</title>'
    f"<style>{STYLE}</style>"
    "<h1>%1$s <small>%2$s</small></h1><ul>%3$s</ul>"
)
_LINE_TEMPLATE = '<li class="%s %s">%s</li>'
_TITLE_TEMPLATE = '<b>%s</b><a href="%s">%s</a>'


def escape_html(text: Column) -> Column:
    for character, entity in _HTML_ENTITIES.items():
        text = replace(text, lit(character), lit(entity))
    return coalesce(text, lit(""))


def unescape_html(text: Column) -> Column:
    for character, entity in reversed(_HTML_ENTITIES.items()):
        text = replace(text, lit(entity), lit(character))
    return text


def render_playlist_title(wording: ReportLabels) -> Column:
    escaped = {
        name: escape_html(column) for name, column in wording.playlist_columns().items()
    }
    return format_string(
        f"{_TITLE_TEMPLATE} <small>%s</small>",
        escaped["label"],
        escaped["link"],
        escaped["title"],
        escaped["preview"],
    )


def _render_playlist_line(wording: ReportLabels) -> Column:
    return format_string(
        _LINE_TEMPLATE, lit("playlist"), "change_type", render_playlist_title(wording)
    )


def render_song_line(wording: ReportLabels) -> Column:
    label_columns = wording.song_columns()

    def render_name(prefix: str) -> Column:
        opening_tag = when(
            label_columns[f"{prefix}_greyed"], '<span class="unplayable">'
        ).otherwise("<span>")
        return concat(opening_tag, escape_html(col(f"{prefix}_name")), lit("</span>"))

    old_name_html = when(
        is_change_type(CHG), concat(render_name("old"), escape_html(lit(wording.arrow)))
    ).otherwise("")
    label = escape_html(label_columns["label"])
    link = escape_html(label_columns["link"])
    title = concat(old_name_html, render_name("new"))
    return format_string(
        _LINE_TEMPLATE,
        lit("song"),
        "change_type",
        format_string(_TITLE_TEMPLATE, label, link, title),
    )


def pages(
    report_lines: DataFrame,
    daily_totals: DataFrame,
    wording: ReportLabels = DEFAULT_LABELS,
    page_lines: int = PAGE_LINES,
) -> DataFrame:
    """Render each account and day with changes as ``html`` pages of up to ``page_lines`` lines plus the day's banner."""
    markup = when(col("sid").isNull(), _render_playlist_line(wording)).otherwise(
        render_song_line(wording)
    )
    sorted_lines = sort_array(collect_list(struct("line_no", "markup")))
    bodies = (
        report_lines.withColumns(
            {"markup": markup, "page_no": batch_number("line_no", page_lines) + 1}
        )
        .groupBy(*ACCOUNT_DAY_KEY, "page_no")
        .agg(
            count("*").alias("n_lines"),
            array_join(sorted_lines["markup"], "").alias("body"),
        )
    )
    banner_columns = wording.banner_columns()
    html = format_string(
        _PAGE_TEMPLATE,
        escape_html(banner_columns["heading"]),
        escape_html(banner_columns["summary"]),
        "body",
    )
    return lookup_join(bodies, daily_totals, ACCOUNT_DAY_KEY).select(
        *ACCOUNT_DAY_KEY, "page_no", "n_lines", html.alias("html")
    )
