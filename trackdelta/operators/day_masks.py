"""Encode sets of dates as a ``month`` and a bitmask with one bit per day.

Most snapshot rows repeat every day. Aggregating with ``bit_or`` collapses a month of occurrences into one row before
the shuffle, which cuts the input to downstream joins by a factor of about 30.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import date_add, explode, expr, getbit, lit, sequence, trunc


def truncate_to_month(date_col: str) -> Column:
    return trunc(date_col, "month").alias("month")


def day_to_bitmask(date_col: str) -> Column:
    """Return a bitmask with only the bit for this day of the month set."""
    return expr(f"shiftleft(1, dayofmonth(`{date_col}`) - 1)")


def explode_day_mask(
    df: DataFrame, day_mask: Column, output_col: str, **flags: str
) -> DataFrame:
    """Explode each row into one row per day set in ``day_mask``, with the date in ``output_col``.

    ``flags`` maps additional boolean output columns to mask columns. Each is true if its mask has that day's bit set.
    """
    flag_columns = {flag: getbit(mask, "_bit") == 1 for flag, mask in flags.items()}
    return (
        df.withColumn("_bit", explode(sequence(lit(0), lit(30))))
        .filter(getbit(day_mask, "_bit") == 1)
        .withColumns({output_col: date_add("month", "_bit"), **flag_columns})
        .drop("_bit")
    )
