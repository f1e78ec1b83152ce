"""The three flat reports that the other report formats are built from.

Log rows are enriched with the *last known* catalog rows and the *latest* memberships, so reports for past days can
change as new data arrives. See :mod:`trackdelta.plans.history.songs` for a point-in-time report.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from trackdelta.functions.changes import CHG, is_change_type
from trackdelta.functions.dates import ALL_DATES, DateRange
from trackdelta.operators.bloom import apply_bloom_filter
from trackdelta.operators.joins import lookup_join
from trackdelta.plans.captures.current import join_current_playlists
from trackdelta.schemas import (
    MEMBERSHIP_LOG,
    PLAYLIST_CATALOG,
    PLAYLIST_LOG,
    SONG_CATALOG,
    SONG_LOG,
    TableSpec,
)
from trackdelta.sources.tables import (
    AccountScopedTables,
    Tables,
    read_accounts,
    read_date_range,
)


@dataclass(frozen=True)
class Reports:
    """Flat reports over ``tables`` for a date range, optionally filtered to one account.

    Log partitions are pruned to the date range. For a single account, only its bucket of each table is read.
    """

    tables: Tables
    dates: DateRange = ALL_DATES
    account_id: int | None = None

    def playlists(self) -> DataFrame:
        """Return playlist log rows with ``subscribed``, excluding playlists missing from the account's catalog."""
        return self._described(PLAYLIST_LOG, PLAYLIST_CATALOG, "subscribed")

    def memberships(self) -> DataFrame:
        """Return membership log rows with ``name`` and ``available``, excluding songs missing from the catalog."""
        return self._described(MEMBERSHIP_LOG, SONG_CATALOG, "name", "available")

    def songs(self) -> DataFrame:
        """Return log rows for edited songs, one per ``pid`` that currently contains the song."""
        return join_current_playlists(
            self._source, self._log(SONG_LOG).filter(is_change_type(CHG))
        ).drop("subscribed")

    def account_days(self) -> DataFrame:
        """Return one row per account and date, including days with no changes."""
        accounts = (
            read_accounts(self.tables)
            if self.account_id is None
            else self._source.account
        )
        return self.dates.each_day(
            accounts.select("account_id"), self.tables.read(PLAYLIST_LOG)
        )

    @cached_property
    def _source(self) -> Tables:
        return (
            self.tables
            if self.account_id is None
            else AccountScopedTables(self.tables, self.account_id)
        )

    def _log(self, spec: TableSpec) -> DataFrame:
        return read_date_range(self._source, spec, self.dates)

    def _described(
        self, log_spec: TableSpec, catalog_spec: TableSpec, *fields: str
    ) -> DataFrame:
        log = self._log(log_spec)
        catalog = self._source.read(catalog_spec).select(*catalog_spec.key, *fields)
        # The full log references nearly every catalog row. A short date range references few, so a Bloom filter
        # reduces the shuffle.
        return lookup_join(
            log,
            (
                catalog
                if self.dates == ALL_DATES
                else apply_bloom_filter(catalog, log, catalog_spec.key)
            ),
            catalog_spec.key,
        )
