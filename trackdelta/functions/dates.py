"""Helpers for local dates, weeks and date ranges, all independent of the session time zone."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    from_utc_timestamp,
    lit,
    sequence,
    substring_index,
    timestamp_add,
    trunc,
    try_reflect,
    unix_micros,
    when,
)

# Special cases: IANA names that Spark supports but ``java.time`` rejects, and offsets that ``java.time`` accepts as zones.
_LEGACY_ZONES = ("EST", "HST", "MST")
_OFFSET_PATTERN = r"^(UTC?|GMT)?[+-]"


def zone_or_utc(zone: Column) -> Column:
    """Return ``zone`` if it is a valid IANA time zone name, otherwise UTC."""
    zone_id = try_reflect(lit("java.time.ZoneId"), lit("of"), zone)
    return when(
        (zone_id.isNotNull() & ~zone.rlike(_OFFSET_PATTERN))
        | zone.isin(*_LEGACY_ZONES),
        zone,
    ).otherwise("UTC")


def _to_local_timestamp(timestamp: Column, zone: Column) -> Column:
    micros = unix_micros(from_utc_timestamp(timestamp, zone))
    return timestamp_add(
        "MICROSECOND", micros, expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )


def to_local_date(timestamp: Column, zone: Column) -> Column:
    return _to_local_timestamp(timestamp, zone).cast("date")


def local_time(timestamp: Column, zone: Column) -> Column:
    """Format the local time of day as ``HH:MM:SS``, truncating fractional seconds."""
    return substring_index(
        _to_local_timestamp(timestamp, zone).cast("string"), " ", -1
    ).substr(1, 8)


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before ``day``."""
    return trunc(day, "week")


def is_in_period(day: str, start: str, end: str) -> Column:
    """Check whether ``day`` is in the half-open interval ``[start, end)``. A null ``end`` is unbounded."""
    return (col(day) >= col(start)) & (col(end).isNull() | (col(day) < col(end)))


def max_date_subquery(df: DataFrame, column: str = "change_date") -> Column:
    """Return the latest date in ``df`` as a scalar subquery."""
    return df.agg(F.max(column)).scalar()


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from ``first`` to ``last``. A bound of ``None`` leaves that end unbounded."""

    first: date | None = None
    last: date | None = None

    @classmethod
    def on(cls, day: date) -> DateRange:
        return cls(day, day)

    def __contains__(self, day: date) -> bool:
        return (self.first is None or self.first <= day) and (
            self.last is None or day <= self.last
        )

    def select(self, df: DataFrame, column: str = "change_date") -> DataFrame:
        """Filter ``df`` to this range. On a stored table this prunes partitions."""
        if self.first:
            df = df.filter(col(column) >= self.first)
        if self.last:
            df = df.filter(col(column) <= self.last)
        return df

    def each_day(
        self, df: DataFrame, bounds_df: DataFrame, column: str = "change_date"
    ) -> DataFrame:
        """Repeat each row for every date in the range. Missing bounds default to the min and max dates of ``bounds_df``."""
        first = lit(self.first) if self.first else F.min(column)
        last = lit(self.last) if self.last else F.max(column)
        calendar = when(first <= last, sequence(first, last))
        if not (self.first and self.last):
            calendar = bounds_df.agg(calendar).scalar()
        return df.withColumn("_calendar", calendar).select(
            *df.columns, explode("_calendar").alias(column)
        )


ALL_DATES = DateRange()
