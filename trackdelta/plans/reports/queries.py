"""Reporting queries over the change logs. Each accepts a date range, which defaults to all dates.

The three flat reports can also be filtered to one ``account_id``, in which case only that account is processed.
Queries that write can reuse the same ``output`` across daily runs: they overwrite only the dates in their range.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from trackdelta.functions.changes import CHANGE_TYPES, is_change_type
from trackdelta.functions.dates import ALL_DATES, DateRange
from trackdelta.functions.labels import DEFAULT_LABELS, ReportLabels
from trackdelta.plans.reports import archive, documents, layout, site, web
from trackdelta.plans.reports.daily import Reports
from trackdelta.schemas import ACCOUNT_DAY_KEY, CAPTURES, PLAYLIST_LOG
from trackdelta.sources.exports import overwrite_date_partitions
from trackdelta.sources.scratch import new_scratch_path
from trackdelta.sources.tables import collect_distinct_dates, open_tables


def playlist_report(
    spark: SparkSession,
    data_dir: str,
    dates: DateRange = ALL_DATES,
    account_id: int | None = None,
) -> DataFrame:
    """Return playlist changes with each playlist's last known subscription status."""
    return Reports(open_tables(spark, data_dir), dates, account_id).playlists()


def membership_report(
    spark: SparkSession,
    data_dir: str,
    dates: DateRange = ALL_DATES,
    account_id: int | None = None,
) -> DataFrame:
    """Return songs added to and deleted from playlists, with their last known name and availability."""
    return Reports(open_tables(spark, data_dir), dates, account_id).memberships()


def song_report(
    spark: SparkSession,
    data_dir: str,
    dates: DateRange = ALL_DATES,
    account_id: int | None = None,
) -> DataFrame:
    """Return renamed, taken-down and restored songs for each playlist that currently contains them.

    Membership comes from the latest snapshot, so songs that are no longer in any playlist are omitted.
    """
    return Reports(open_tables(spark, data_dir), dates, account_id).songs()


def report_items(
    spark: SparkSession, data_dir: str, dates: DateRange = ALL_DATES
) -> DataFrame:
    """Combine membership changes and song edits into one item per playlist, song and day."""
    return layout.items(
        membership_report(spark, data_dir, dates), song_report(spark, data_dir, dates)
    )


def report_order(
    spark: SparkSession, data_dir: str, dates: DateRange = ALL_DATES
) -> DataFrame:
    """Return playlist changes with their position in the daily report."""
    return layout.with_report_position(playlist_report(spark, data_dir, dates))


def report_tree(
    spark: SparkSession, data_dir: str, dates: DateRange = ALL_DATES
) -> DataFrame:
    """Return playlist changes in display order, each with a nested list of items.

    Owned playlists come before subscribed ones. Playlists and items are sorted by change type (added, deleted,
    changed) and then by id.
    """
    return layout.tree(
        playlist_report(spark, data_dir, dates), report_items(spark, data_dir, dates)
    )


def playlist_labels(
    spark: SparkSession,
    data_dir: str,
    dates: DateRange = ALL_DATES,
    wording: ReportLabels = DEFAULT_LABELS,
) -> DataFrame:
    """Return the label, title, preview and link for each playlist change."""
    label_columns = wording.playlist_columns()
    changes = playlist_report(spark, data_dir, dates).filter(
        is_change_type(*CHANGE_TYPES)
    )
    return changes.withColumns(label_columns).select(*PLAYLIST_LOG.key, *label_columns)


def song_labels(
    spark: SparkSession,
    data_dir: str,
    dates: DateRange = ALL_DATES,
    wording: ReportLabels = DEFAULT_LABELS,
) -> DataFrame:
    """Return the label, title, greyed-out flags and link for each report item."""
    label_columns = wording.song_columns()
    return (
        report_items(spark, data_dir, dates)
        .withColumns(label_columns)
        .select(*PLAYLIST_LOG.key, "sid", *label_columns)
    )


def _build_report_lines(
    spark: SparkSession, data_dir: str, dates: DateRange
) -> DataFrame:
    return layout.lines(
        playlist_report(spark, data_dir, dates), report_items(spark, data_dir, dates)
    )


def report_page(
    spark: SparkSession,
    data_dir: str,
    dates: DateRange = ALL_DATES,
    wording: ReportLabels = DEFAULT_LABELS,
    output: str | None = None,
) -> DataFrame:
    """Write the rendered report with one row per line, partitioned by date."""
    page = layout.page(_build_report_lines(spark, data_dir, dates), wording)
    return dates.select(
        overwrite_date_partitions(
            page,
            output or new_scratch_path(spark, "report-page"),
            dates,
            rebalance=False,
        )
    )


def archive_daily_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally archive each day's report as of that day, and return the full archive.

    Backfills the earlier dates, exports the latest date, then exports it again to simulate a rerun.
    """
    tables = open_tables(spark, data_dir)
    output_dir = output or new_scratch_path(spark, "report-archive")
    latest_date = max(
        collect_distinct_dates(tables.read(CAPTURES), "snapshot_date"),
        default=date.today(),
    )
    archive.export_days(
        tables, DateRange(last=latest_date - timedelta(days=1)), output_dir
    )
    archive.export_days(tables, DateRange.on(latest_date), output_dir)
    return archive.export_days(tables, DateRange.on(latest_date), output_dir)


def report_html(
    spark: SparkSession,
    data_dir: str,
    dates: DateRange = ALL_DATES,
    wording: ReportLabels = DEFAULT_LABELS,
    page_lines: int = web.PAGE_LINES,
    output: str | None = None,
) -> DataFrame:
    """Write the report as a date-partitioned table of HTML pages with a banner, links and greyed-out songs."""
    pages = web.pages(
        _build_report_lines(spark, data_dir, dates),
        daily_totals(spark, data_dir, dates),
        wording,
        page_lines,
    )
    return dates.select(
        overwrite_date_partitions(
            pages, output or new_scratch_path(spark, "report-html"), dates
        )
    )


def export_report_site(
    spark: SparkSession,
    data_dir: str,
    dates: DateRange = ALL_DATES,
    wording: ReportLabels = DEFAULT_LABELS,
    page_lines: int = site.MAX_LINES_PER_PAGE,
    output: str | None = None,
) -> DataFrame:
    """Export the reports as a static HTML site, and return a per-day summary parsed from the written files.

    Each account's entry page is ``accounts/<account_id>/index.html``. Every export overwrites the whole site.
    """
    output_dir = output or new_scratch_path(spark, "site")
    site.export_site(
        Reports(open_tables(spark, data_dir), dates), output_dir, wording, page_lines
    )
    return site.read_site(spark, output_dir)


def report_json(
    spark: SparkSession,
    data_dir: str,
    dates: DateRange = ALL_DATES,
    output: str | None = None,
) -> DataFrame:
    """Write one JSON document of all changes per account and day.

    Each document contains the playlist, membership and song reports as three arrays, empty on days without changes.
    """
    daily_documents = documents.documents(Reports(open_tables(spark, data_dir), dates))
    return dates.select(
        overwrite_date_partitions(
            daily_documents,
            output or new_scratch_path(spark, "report-json"),
            dates,
            "json",
        )
    )


def report_json_pages(
    spark: SparkSession,
    data_dir: str,
    dates: DateRange = ALL_DATES,
    page_elements: int = documents.MAX_ELEMENTS_PER_PAGE,
    output: str | None = None,
) -> DataFrame:
    """Write the JSON documents in pages of bounded size, for accounts with too many daily changes for one document."""
    pages = documents.build_paginated_documents(
        Reports(open_tables(spark, data_dir), dates), page_elements
    )
    return dates.select(
        overwrite_date_partitions(
            pages, output or new_scratch_path(spark, "report-json-pages"), dates, "json"
        )
    )


def daily_totals(
    spark: SparkSession, data_dir: str, dates: DateRange = ALL_DATES
) -> DataFrame:
    """Count playlists and songs added and deleted for each account and day with changes."""
    return layout.daily_totals(playlist_report(spark, data_dir, dates))


def day_banner(
    spark: SparkSession,
    data_dir: str,
    dates: DateRange = ALL_DATES,
    wording: ReportLabels = DEFAULT_LABELS,
) -> DataFrame:
    """Return the heading and one-line summary for each account and day with changes."""
    banner_columns = wording.banner_columns()
    return (
        daily_totals(spark, data_dir, dates)
        .withColumns(banner_columns)
        .select(*ACCOUNT_DAY_KEY, *banner_columns)
    )


def report_timeline(
    spark: SparkSession,
    data_dir: str,
    dates: DateRange = ALL_DATES,
    wording: ReportLabels = DEFAULT_LABELS,
) -> DataFrame:
    """Return totals and a banner for every account and calendar day, numbered backwards from the latest day."""
    reports = Reports(open_tables(spark, data_dir), dates)
    return layout.build_timeline(reports.account_days(), reports.playlists(), wording)
