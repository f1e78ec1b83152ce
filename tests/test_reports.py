from __future__ import annotations

import json
from dataclasses import replace
from datetime import date
from html.parser import HTMLParser

from tests.scenario import DAY_1, DAY_2
from tests.support import assert_same_rows, run_sql, write_tables
from trackdelta.functions.dates import DateRange
from trackdelta.plans.reports import queries
from trackdelta.schemas import (
    MEMBERSHIP_LOG,
    PLAYLIST_CATALOG,
    PLAYLIST_LOG,
    SONG_CATALOG,
)
from trackdelta.statements import load_statement

SECOND_DAY = DateRange.on(DAY_2)

REPORT_ARRAYS = {
    "Playlists_Changes": ("n_playlists", "playlist_report"),
    "Belongs_Changes": ("n_memberships", "membership_report"),
    "Songs_Changes": ("n_songs", "song_report"),
}


def assert_documents_match_reports(documents: list, data_dir: str) -> None:
    for array_key, (count_col, report_name) in REPORT_ARRAYS.items():
        actual = []
        for document in documents:
            elements = json.loads(document.report)[array_key]
            assert len(elements) == document[count_col]
            actual += [
                (document.account_id, document.change_date, sorted(element.items()))
                for element in elements
            ]
        expected = []
        for row in run_sql(
            data_dir,
            f"FROM ({load_statement(report_name)}) SEMI JOIN accounts USING (account_id)",
        ).to_pylist():
            account_id = row.pop("account_id")
            day = row["change_date"]
            element = {
                name.title().replace("_", ""): value for name, value in row.items()
            } | {"ChangeDate": str(day)}
            expected.append((account_id, day, sorted(element.items())))
        assert_same_rows(actual, expected)


def test_json_documents_match_sql_reports(spark, awkward_dir, tmp_path):
    documents = queries.report_json(
        spark, awkward_dir, output=f"{tmp_path}/out"
    ).collect()
    assert_same_rows(
        [document[:2] for document in documents],
        run_sql(awkward_dir, load_statement("account_days")),
    )
    assert_documents_match_reports(documents, awkward_dir)
    assert (tmp_path / "out" / f"change_date={documents[0].change_date}").is_dir()


def test_json_pages_respect_page_size_and_match_sql_reports(spark, awkward_dir):
    pages = queries.report_json_pages(spark, awkward_dir, page_elements=7).collect()
    assert (
        max(page.n_playlists + page.n_memberships + page.n_songs for page in pages) == 7
    )
    first_pages = [page[:2] for page in pages if page.page_no == 1]
    assert_same_rows(first_pages, run_sql(awkward_dir, load_statement("account_days")))
    assert_documents_match_reports(pages, awkward_dir)


class ReportPageParser(HTMLParser):
    """Parse a report page into its banner and each line's text, link and greyed-out flags."""

    def __init__(self, html: str):
        super().__init__()
        self.blocks = []
        self.feed(html)

    def handle_starttag(self, tag, attrs):
        if tag in ("h1", "li"):
            self.blocks.append({"text": "", "link": None, "greyed": []})
        elif tag == "a":
            self.blocks[-1]["link"] = dict(attrs)["href"]
        elif tag == "span":
            self.blocks[-1]["greyed"].append(("class", "unplayable") in attrs)

    def handle_data(self, data):
        if self.blocks:
            self.blocks[-1]["text"] += data


def test_html_pages_render_banner_and_all_lines_in_order(spark, awkward_dir):
    rendered_lines, banners = [], set()
    for page in queries.report_html(spark, awkward_dir, page_lines=5).collect():
        banner, *lines = ReportPageParser(page.html).blocks
        assert len(lines) == page.n_lines <= 5
        banners.add((*page[:2], banner["text"]))
        rendered_lines += [
            (*page[:2], line_no, *line.values())
            for line_no, line in enumerate(lines, 5 * page.page_no - 4)
        ]
    expected_lines_sql = f"""
        SELECT account_id, change_date, line_no, concat(label, title, ' ' || preview), link,
               CASE WHEN sid IS NULL THEN [] WHEN label = '歌曲：' THEN [old_greyed, new_greyed] ELSE [new_greyed] END
        FROM ({load_statement("report_page")})"""
    assert_same_rows(rendered_lines, run_sql(awkward_dir, expected_lines_sql))
    expected_banners_sql = f"SELECT account_id, change_date, heading || ' ' || summary FROM ({load_statement('day_banner')})"
    assert_same_rows(banners, run_sql(awkward_dir, expected_banners_sql))


def test_html_report_escapes_markup_in_names(spark, tmp_path):
    # Synthetic HTML injection payload.
    name = '</a><script>alert("&amp; %s")</script>'
    tables = {
        PLAYLIST_LOG: [(1, DAY_1, "ADD", 2, name, name, 1, 0)],
        PLAYLIST_CATALOG: [(1, 2, name, False, 1, None)],
        MEMBERSHIP_LOG: [(1, DAY_1, "ADD", 3, 2)],
        SONG_CATALOG: [(1, 3, name, True)],
    }
    (page,) = queries.report_html(spark, write_tables(tmp_path, tables)).collect()
    assert "<script" not in page.html
    assert [name in line["text"] for line in ReportPageParser(page.html).blocks] == [
        False,
        True,
        True,
    ]
