"""Serialise the three flat reports as one JSON document per account and day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    lit,
    sort_array,
    struct,
    to_json,
    when,
)

from trackdelta.operators.joins import lookup_join, union_by_name
from trackdelta.operators.ranking import batch_number, add_row_number
from trackdelta.plans.reports.daily import Reports
from trackdelta.schemas import ACCOUNT_DAY_KEY

# Document schema: maps each array name to the ordered keys of its elements.
_ARRAY_FIELDS = {
    "Playlists_Changes": "ChangeDate ChangeType OldName NewName Pid SongsAdded SongsDeleted Subscribed",
    "Belongs_Changes": "ChangeDate ChangeType Sid Pid Name Available",
    "Songs_Changes": "ChangeDate ChangeType Sid OldAvailable NewAvailable OldName NewName Pid",
}
_COUNT_COLUMNS = ("n_playlists", "n_memberships", "n_songs")

MAX_ELEMENTS_PER_PAGE = 1000


def _serialize_report_rows(reports: Reports) -> DataFrame:
    """Serialise each report row to JSON, tagged with the name of its target ``array``."""

    def to_json_rows(array_name: str, df: DataFrame) -> DataFrame:
        columns_by_key = {name.title().replace("_", ""): name for name in df.columns}
        element = struct(
            *(
                col(columns_by_key[key]).alias(key)
                for key in _ARRAY_FIELDS[array_name].split()
            )
        )
        element_json = to_json(element, {"ignoreNullFields": "false"})
        return df.select(
            *ACCOUNT_DAY_KEY,
            lit(array_name).alias("array"),
            element_json.alias("element"),
        )

    return union_by_name(
        map(
            to_json_rows,
            _ARRAY_FIELDS,
            (reports.playlists(), reports.memberships(), reports.songs()),
        )
    )


def _document_aggregates() -> list[Column]:
    """Return aggregate expressions that build a group's ``report`` JSON and count the elements in each array."""
    json_arrays, counts = [], []
    for array_name, count_col in zip(_ARRAY_FIELDS, _COUNT_COLUMNS):
        element = when(col("array") == array_name, col("element"))
        body = array_join(sort_array(collect_list(element)), ",")
        json_arrays.append(concat(lit(f'"{array_name}":['), body, lit("]")))
        counts.append(count(element).alias(count_col))
    return [
        concat(lit("{"), concat_ws(",", *json_arrays), lit("}")).alias("report"),
        *counts,
    ]


def documents(reports: Reports) -> DataFrame:
    """Build one JSON ``report`` per account and day. A day with no changes has three empty arrays.

    All of an account's changes for a day must fit in a single value. :func:`build_paginated_documents` avoids this
    limit.
    """
    account_days = reports.account_days().withColumn("wanted", lit(True))
    grouped = union_by_name([_serialize_report_rows(reports), account_days]).groupBy(
        *ACCOUNT_DAY_KEY
    )
    return (
        grouped.agg(*_document_aggregates(), bool_or("wanted").alias("wanted"))
        .filter("wanted")
        .drop("wanted")
    )


def build_paginated_documents(
    reports: Reports, page_size: int = MAX_ELEMENTS_PER_PAGE
) -> DataFrame:
    """Build pages in the same format as :func:`documents`, with at most ``page_size`` elements each."""
    account_days = reports.account_days()
    elements = lookup_join(
        _serialize_report_rows(reports), account_days, ACCOUNT_DAY_KEY, "semi"
    )
    numbered = add_row_number(elements, ACCOUNT_DAY_KEY, ["array", "element"], "place")
    page_no = coalesce(batch_number("place", page_size), lit(0)) + 1
    return (
        union_by_name([numbered, account_days])
        .groupBy(*ACCOUNT_DAY_KEY, page_no.alias("page_no"))
        .agg(*_document_aggregates())
    )
