"""Tests for the exported static site, crawled by following links from each account's index page."""

from __future__ import annotations

from datetime import date
from html.parser import HTMLParser
from pathlib import Path

import pytest

from tests.scenario import DAY_1
from tests.support import assert_matches_sql, assert_same_rows, run_sql, write_tables
from trackdelta.functions.labels import DEFAULT_LABELS
from trackdelta.plans.reports.queries import export_report_site
from trackdelta.schemas import (
    ACCOUNTS,
    MEMBERSHIP_LOG,
    PLAYLIST_CATALOG,
    PLAYLIST_LOG,
    SONG_CATALOG,
)
from trackdelta.statements import load_statement


class ParsedPage(HTMLParser):
    """A site page parsed into its days, lines and next-page link.

    ``days`` maps each date to its link to the previous day. Each entry in ``lines`` holds the date, text, link and
    greyed-out flags.
    """

    def __init__(self, path: Path):
        super().__init__()
        self.days = {}
        self.lines = []
        self.next_page = None
        self.open_tags = []
        self._day = self._line = None
        self.text = path.read_text(encoding="utf-8")
        self.feed(self.text)
        assert not self.open_tags

    def handle_starttag(self, tag, attrs):
        css_class = dict(attrs).get("class")
        href = dict(attrs).get("href")
        if tag == "section":
            self._day = date.fromisoformat(dict(attrs)["id"])
            self.days |= {self._day: None} if css_class == "day" else {}
        elif tag == "li" or (tag == "summary" and css_class not in (None, "continued")):
            assert self.open_tags.count("details") == 2
            self._line = [self._day, "", None, []]
            self.lines.append(self._line)
        elif css_class == "earlier":
            self.days[self._day] = href
        elif css_class == "next":
            self.next_page = href
        elif tag == "a":
            self._line[2] = href
        elif tag == "span" and self._line:
            self._line[3].append(css_class == "unplayable")
        self.open_tags += [tag] * (tag != "meta")

    def handle_endtag(self, tag):
        assert self.open_tags.pop() == tag
        if tag in ("li", "summary"):
            self._line = None

    def handle_data(self, data):
        if self._line:
            self._line[1] += data


def crawl_pages(account_dir: Path) -> dict[str, ParsedPage]:
    pages, filename = {}, "index.html"
    while filename:
        pages[filename] = ParsedPage(account_dir / filename)
        filename = pages[filename].next_page
    assert set(pages) == {path.name for path in account_dir.iterdir()}
    return pages


@pytest.mark.parametrize("page_lines", [3, 2000])
def test_pagination_covers_all_days_and_lines_in_order(
    spark, awkward_dir, tmp_path, page_lines
):
    index_df = export_report_site(
        spark, awkward_dir, page_lines=page_lines, output=f"{tmp_path}/a site é"
    )
    assert_matches_sql(
        index_df.drop("page").toArrow(), awkward_dir, load_statement("site_days")
    )

    rendered_lines, day_start_pages = [], []
    for account_dir in (tmp_path / "a site é" / "accounts").iterdir():
        pages = crawl_pages(account_dir)
        days = [
            (day, filename, prev_link)
            for filename, page in pages.items()
            for day, prev_link in page.days.items()
        ]
        assert days == sorted(days, reverse=True)
        assert [prev_link for *_, prev_link in days] == [
            *(f"{filename}#{day}" for day, filename, _ in days[1:]),
            None,
        ]
        assert all(
            len(page.days) + len(page.lines) <= page_lines for page in pages.values()
        )
        assert all(DEFAULT_LABELS.legend in page.text for page in pages.values())
        for day, filename, _ in days:
            day_start_pages.append(
                (int(account_dir.name), day, f"accounts/{account_dir.name}/{filename}")
            )
            lines = [
                line[1:]
                for page in pages.values()
                for line in page.lines
                if line[0] == day
            ]
            rendered_lines += [
                (int(account_dir.name), day, line_no, *line)
                for line_no, line in enumerate(lines, 1)
            ]
    assert_same_rows(
        index_df.select("account_id", "change_date", "page"), day_start_pages
    )
    expected_sql = f"""
        SELECT account_id, change_date, line_no, concat(label, title, ' ' || preview), link,
               CASE WHEN sid IS NULL THEN [] WHEN label = '歌曲：' THEN [old_greyed, new_greyed] ELSE [new_greyed] END
        FROM ({load_statement("report_page")}) SEMI JOIN accounts USING (account_id)"""
    assert_same_rows(rendered_lines, run_sql(awkward_dir, expected_sql))


def test_site_escapes_markup_in_names(spark, tmp_path):
    # Synthetic HTML injection payload.
    name = '</a></li><script>alert("&amp; %s")</script>\r\n<section class="day" id="2024-01-01"> <li class="song'
    tables = {
        ACCOUNTS: [(-1, None)],
        PLAYLIST_LOG: [(-1, DAY_1, "ADD", 2, name, name, 1, 0)],
        PLAYLIST_CATALOG: [(-1, 2, name, False, 1, None)],
        MEMBERSHIP_LOG: [(-1, DAY_1, "ADD", 3, 2)],
        SONG_CATALOG: [(-1, 3, name, False)],
    }
    index_df = export_report_site(
        spark, write_tables(tmp_path, tables), output=f"{tmp_path}/site"
    )
    start_page = "accounts/-1/index.html"
    assert_same_rows(
        index_df,
        [(-1, DAY_1, start_page, "2024年3月1日", "歌单+1-0/歌曲+1-0", None, 1, 1, 1)],
    )
    page = ParsedPage(tmp_path / "site" / start_page)
    assert "<script" not in page.text and [
        name in text for _, text, *_ in page.lines
    ] == [True, True]
