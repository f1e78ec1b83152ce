"""Labels and format strings for the daily report."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    dayofmonth,
    format_string,
    lit,
    month,
    when,
    year,
)

from trackdelta.functions.changes import ADD, CHG, DEL, differs, is_change_type


@dataclass(frozen=True)
class ReportLabels:
    """Report labels and ``printf`` templates, with methods that build report columns from them."""

    # Defaults match the monitor's Chinese report: added, deleted, changed, subscribed, playlist, song, then line templates.
    added: str = "新增"
    deleted: str = "删除"
    changed: str = ""
    subscribed: str = "收藏"
    playlist: str = "歌单："
    song: str = "歌曲："
    arrow: str = " ⇒ "
    preview: str = "歌曲+%d-%d"
    heading: str = "%d年%d月%d日"
    summary: str = "歌单+%d-%d/歌曲+%d-%d"
    playlist_link: str = "https://music.example/playlist?id=%d"
    song_link: str = "https://music.example/song?id=%d"
    # Web page labels: "songs in grey italics cannot be played", "previous day", "next page", "(continued)".
    legend: str = "灰色斜体的歌曲无法播放"
    earlier_day: str = "前一天"
    next_page: str = "下一页"
    continued: str = "（续）"

    def playlist_columns(self) -> dict[str, Column]:
        """Build the columns for playlist lines. The title shows both old and new names only if the name changed."""
        subscribed_label = when(col("subscribed"), self.subscribed).otherwise("")
        return {
            "label": concat(self._action(), subscribed_label, lit(self.playlist)),
            "title": self._title(is_change_type(CHG) & differs("name")),
            "preview": format_string(self.preview, "songs_added", "songs_deleted"),
            "link": format_string(self.playlist_link, "pid"),
        }

    def song_columns(self) -> dict[str, Column]:
        """Build the columns for song lines. A changed song always shows both names, each greyed unless known to be available."""
        return {
            "label": concat(self._action(), lit(self.song)),
            "title": self._title(is_change_type(CHG)),
            "old_greyed": ~col("old_available").eqNullSafe(True),
            "new_greyed": ~col("new_available").eqNullSafe(True),
            "link": format_string(self.song_link, "sid"),
        }

    def line_columns(self) -> dict[str, Column]:
        """Build the columns for a mix of playlist lines (null ``sid``) and song lines. Inapplicable columns are null."""
        playlist_cols = self.playlist_columns()
        song_cols = self.song_columns()
        return {
            name: when(col("sid").isNull(), playlist_cols.get(name)).otherwise(
                song_cols.get(name)
            )
            for name in (
                "label",
                "title",
                "preview",
                "old_greyed",
                "new_greyed",
                "link",
            )
        }

    def banner_columns(self) -> dict[str, Column]:
        day = col("change_date")
        total_cols = (
            "playlists_added",
            "playlists_deleted",
            "songs_added",
            "songs_deleted",
        )
        return {
            "heading": format_string(
                self.heading, year(day), month(day), dayofmonth(day)
            ),
            "summary": format_string(self.summary, *total_cols),
        }

    def _action(self) -> Column:
        return (
            when(is_change_type(ADD), self.added)
            .when(is_change_type(DEL), self.deleted)
            .otherwise(self.changed)
        )

    def _title(self, show_both_names: Column) -> Column:
        old_name, new_name = (
            coalesce(name, lit("")) for name in ("old_name", "new_name")
        )
        return when(
            show_both_names, concat(old_name, lit(self.arrow), new_name)
        ).otherwise(new_name)


DEFAULT_LABELS = ReportLabels()
