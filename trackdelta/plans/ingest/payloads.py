"""Parse response bodies against explicit schemas and validate them. An invalid body never fails a job."""

from __future__ import annotations

from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    size,
    struct,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)

from trackdelta.functions.evaluation import evaluate_once, expand_struct
from trackdelta.schemas import RESPONSES
from trackdelta.sources.tables import Tables

LISTING = "listing"
DETAIL = "detail"
SONGS = "songs"
VALID = "valid"

# The fields that the monitor reads from each kind of response, and the code that indicates success.
_FIELDS_BY_KIND = {
    LISTING: """code: string, more: boolean,
                playlist: array<struct<id: bigint, name: string, coverImgUrl: string, trackCount: bigint,
                                       subscribed: boolean>>""",
    DETAIL: """code: string,
               playlist: struct<id: bigint, tracks: array<struct<id: bigint, name: string>>,
                                trackIds: array<struct<id: bigint>>>,
               privileges: array<struct<st: bigint>>""",
    SONGS: "code: string, songs: array<struct<id: bigint, name: string>>, privileges: array<struct<st: bigint>>",
}
_SUCCESS_CODE = "200"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "failed",
}
# Randomly generated per process so that it cannot appear in a response body.
_END_MARKER = uuid4().hex


def is_kind(*kinds: str) -> Column:
    return col("kind").isin(*kinds)


def is_valid() -> Column:
    return col("verdict") == VALID


def read_responses(tables: Tables) -> DataFrame:
    """Read the responses, repartitioning across all cores if the input partitions would use at most half of them.

    Bodies compress well and parse slowly, so even small files can take minutes to process.
    """
    responses = tables.read(RESPONSES)
    cores = tables.spark.sparkContext.defaultParallelism
    return (
        responses.repartition(cores, *RESPONSES.key)
        if 2 * responses.rdd.getNumPartitions() <= cores
        else responses
    )


def _wrap_in_envelope(envelope_key: Column) -> Column:
    return concat(
        lit('{"'),
        envelope_key,
        lit('":['),
        "body",
        lit(f',{{"code":"{_END_MARKER}"}}]}}'),
    )


def _envelope_schema(fields_by_key: Mapping[str, str]) -> str:
    envelope_fields = ", ".join(
        f"{name}: array<struct<{fields}>>" for name, fields in fields_by_key.items()
    )
    return f"struct<{envelope_fields}, failed: string>"


def _parse_body(envelope_key: Column, fields_by_key: Mapping[str, str]) -> Column:
    """Parse the body as ``{"<envelope_key>": [<body>, <end marker>]}``, using the fields declared for that key.

    ``from_json`` ignores anything after the first object; the end marker forces it to consume the entire body.
    It also returns partial results after an error, so the result is reliable only if ``failed`` is null.
    """
    return from_json(
        _wrap_in_envelope(envelope_key),
        _envelope_schema(fields_by_key),
        _STRICT_JSON_OPTIONS,
    )


def _reparse_on_type_mismatch(parsed: Column, is_well_formed: Column) -> Column:
    """Return ``parsed``, or reparse the body if it is well-formed but contains a value of the wrong type.

    ``from_json`` drops the entire array containing such a value. Casting from a variant nulls only that value.
    """
    lenient = try_variant_get(
        try_parse_json(_wrap_in_envelope(col("kind"))),
        "$",
        _envelope_schema(_FIELDS_BY_KIND),
    )
    return coalesce(when(parsed.failed.isNotNull() & is_well_formed, lenient), parsed)


def _validate_response() -> Column:
    """Return a struct of ``code`` and ``verdict``.

    Both parsed fields accept any JSON value, so parsing fails only on syntax errors.
    """

    def classify(parsed: Column) -> Column:
        response = get(parsed.answers, 0)
        marker = get(parsed.answers, 1)
        is_fully_parsed = (
            parsed.failed.isNull()
            & (size(parsed.answers) == 2)
            & (marker.code == _END_MARKER)
        )
        is_well_formed = (is_fully_parsed & response.isNotNull()).eqNullSafe(True)
        verdict = (
            when(~is_well_formed, "malformed")
            .when(~response.code.eqNullSafe(_SUCCESS_CODE), "bad_code")
            .when(
                is_kind(LISTING) & ~to_json(response.more).eqNullSafe("false"),
                "partial",
            )
            .otherwise(VALID)
        )
        return struct(
            when(is_well_formed, response.code).alias("code"), verdict.alias("verdict")
        )

    return evaluate_once(
        _parse_body(lit("answers"), {"answers": "code: string, more: variant"}),
        classify,
    )


def judge_responses(responses: DataFrame) -> DataFrame:
    """Validate responses and add a ``verdict``: malformed, bad_code, partial (an incomplete listing) or valid."""
    return responses.select("*", expand_struct(_validate_response())).drop("code")


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse responses into *payloads*, adding ``code``, ``verdict`` and content in one schema for all kinds.

    ``playlists`` holds a listing's elements, ``pid`` a detail's playlist id, ``songs`` and ``statuses`` the song
    entries of a detail or batch, and ``overflow`` the ids that a detail lists after its inline songs. Missing
    arrays default to empty. Valid bodies are parsed once; the others are parsed again to classify the error.
    There is no shuffle, so responses are not deduplicated.
    """
    parsed = col("_decoded")
    codes = coalesce(*(parsed[kind].code for kind in _FIELDS_BY_KIND))
    is_complete = ~is_kind(LISTING) | ~get(parsed[LISTING].more, 0)
    is_fast_path = (
        parsed.failed.isNull()
        & (codes == lit([_SUCCESS_CODE, _END_MARKER]))
        & is_complete
    )
    fast_path_result = when(
        is_fast_path,
        struct(lit(_SUCCESS_CODE).alias("code"), lit(VALID).alias("verdict")),
    )
    content = when(is_kind(*_FIELDS_BY_KIND), _parse_body(col("kind"), _FIELDS_BY_KIND))
    payloads = responses.select("*", expand_struct(struct(content.alias("_decoded"))))
    payloads = payloads.select(
        "*", expand_struct(fast_path_result.otherwise(_validate_response()))
    )
    is_well_formed = col("verdict") != "malformed"
    payloads = payloads.select(
        "*",
        expand_struct(
            struct(_reparse_on_type_mismatch(parsed, is_well_formed).alias("_content"))
        ),
    )

    listing, detail, batch = (
        get(col("_content")[kind], 0) for kind in (LISTING, DETAIL, SONGS)
    )

    def coalesce_arrays(*arrays: Column) -> Column:
        return coalesce(when(is_well_formed, coalesce(*arrays)), array())

    songs = coalesce_arrays(detail.playlist.tracks, batch.songs)
    track_ids = coalesce_arrays(detail.playlist.trackIds.id)
    return payloads.select(
        *responses.columns,
        "code",
        "verdict",
        coalesce_arrays(listing.playlist).alias("playlists"),
        when(is_well_formed, detail.playlist.id).alias("pid"),
        songs.alias("songs"),
        coalesce_arrays(detail.privileges.st, batch.privileges.st).alias("statuses"),
        F.slice(track_ids, size(songs) + 1, size(track_ids)).alias("overflow"),
    )


def get_valid_payloads(
    payloads: DataFrame, kinds: tuple[str, ...], *columns: str
) -> DataFrame:
    """Return deduplicated valid payloads of the given kinds. Shuffles only the key and ``columns``, not the body."""
    return (
        payloads.filter(is_kind(*kinds) & is_valid())
        .select(*RESPONSES.key, *columns)
        .distinct()
    )


def clear_valid_bodies(payloads: DataFrame) -> DataFrame:
    """Set valid bodies to null. They make up nearly all of the data, and the quarantine does not need them."""
    return payloads.withColumn("body", when(~is_valid(), col("body")))


def get_quarantined_responses(payloads: DataFrame, *carried: str) -> DataFrame:
    """Return the distinct invalid responses in raw form, with their verdict and any ``carried`` columns."""
    return (
        payloads.filter(~is_valid())
        .select(*RESPONSES.columns, "verdict", *carried)
        .distinct()
    )


def entry_count() -> Column:
    """Return the number of playlist or song entries in a valid payload."""
    return when(is_valid(), size("playlists") + size("songs")).cast("bigint")
