"""Look up one account's changes for one day, reading only that account's portion of the published copy."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from trackdelta.functions.dates import DateRange
from trackdelta.operators.joins import union_by_name
from trackdelta.plans.reports.daily import Reports
from trackdelta.plans.reports.documents import documents
from trackdelta.sources.published import PublishedTables

_COLUMNS = """
    section account_id change_date change_type pid sid old_name new_name songs_added songs_deleted subscribed
    name available old_available new_available
""".split()


class DayRequest:
    """A request for one account's changes on ``day`` (a date or ``YYYY-MM-DD``) from the copy in ``published_dir``.

    Arguments are validated before any data is read. An unknown account is not an error and simply has no changes.
    """

    def __init__(
        self, spark: SparkSession, published_dir: str, account_id: int, day: date | str
    ):
        if type(account_id) is not int or not -(2**63) <= account_id < 2**63:
            raise ValueError(f"an account id is a 64-bit integer, not {account_id!r}")
        day = date.fromisoformat(day) if isinstance(day, str) else day
        if type(day) is not date:
            raise ValueError(f"a day is a date or YYYY-MM-DD, not {day!r}")
        if not published_dir or not PublishedTables.found_at(spark, published_dir):
            raise LookupError(f"there is no published copy at {published_dir!r}")
        self._reports = Reports(
            PublishedTables(spark, published_dir), DateRange.on(day), account_id
        )

    def rows(self) -> DataFrame:
        """Return the union of the playlist, membership and song reports, with each row tagged by ``section``."""
        reports = self._reports
        sections = dict(
            playlist=reports.playlists(),
            membership=reports.memberships(),
            song=reports.songs(),
        )
        return union_by_name(
            df.withColumn("section", lit(name)) for name, df in sections.items()
        ).select(*_COLUMNS)

    def document(self) -> str:
        """Return the three reports as arrays in one JSON document. The arrays are empty if nothing changed."""
        return documents(self._reports).first().report
