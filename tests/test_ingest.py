"""All response bodies here, sound and corrupted, are made up for the tests."""

from __future__ import annotations

import json
from datetime import date, datetime, timezone
from random import Random

import pytest
from pyspark.sql.functions import substring_index

from tests.support import assert_same_rows, configured, create_df, get_physical_plan
from trackdelta.plans.captures.days import with_local_time
from trackdelta.plans.ingest import flatten, queries
from trackdelta.plans.ingest.payloads import (
    entry_count,
    judge_responses,
    parse_responses,
)
from trackdelta.schemas import ACCOUNTS, RESPONSES

NOON = datetime(2024, 3, 1, 12, tzinfo=timezone.utc)


def responses(spark, kind: str, bodies: list):
    texts = [json.dumps(body) if isinstance(body, dict) else body for body in bodies]
    return create_df(
        spark,
        RESPONSES.ddl,
        [(1, seq, kind, "key", text, NOON, NOON) for seq, text in enumerate(texts)],
    )


def detail(inline_sids: list, listed_sids: list, statuses: list = ()) -> dict:
    playlist = {
        "id": 9,
        "tracks": [{"id": sid} for sid in inline_sids],
        "trackIds": [{"id": sid} for sid in listed_sids],
    }
    return {"code": 200, "playlist": playlist, "privileges": list(statuses)}


def expected_response_status(kind: str, body: str | None) -> str:
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        content = json.loads(body, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return "malformed"
    if not isinstance(content, dict):
        return "malformed"
    if str(content.get("code")) != "200":
        return "bad_code"
    return (
        "partial" if kind == "listing" and content.get("more") is not False else "valid"
    )


@pytest.mark.parametrize("kind", ["listing", "detail"])
@pytest.mark.parametrize("judged", [judge_responses, parse_responses])
def test_response_validation_matches_strict_json_parser(spark, kind, judged):
    entries = [{"id": 1, "name": 'a"é\n'}, None, {"id": 2, "other": [1, {"x": True}]}]
    playlist = (
        entries
        if kind == "listing"
        else {"id": 5, "tracks": entries, "trackIds": entries}
    )
    valid = json.dumps(
        {"playlist": playlist, "privileges": [{"st": -1}], "code": 200, "more": False}
    )
    bodies = [
        None,
        valid,
        f" {valid}\n",
        f"{valid}x",
        f"{valid},{valid}",
        f"[{valid}]",
        f"{valid}]",
        "{'code':200}",
    ]
    bodies += [
        '{"code":200,"x":NaN}',
        '{"code":"200","more":false}',
        '{"code":200,"more":"false"}',
        '{"code":301}',
    ]
    bodies.append(
        '{"code":200,"songs":[{"id":1}]},{"code":"end of body"}]} trailing junk'
    )
    bodies += [valid[:i] for i in range(len(valid))] + [
        valid[:i] + valid[i + 1 :] for i in range(len(valid))
    ]
    rng = Random(0)
    for _ in range(3000):
        pos = rng.randrange(len(valid))
        bodies.append(
            valid[:pos]
            + rng.choice('{}[]",:\\\t x0-')
            + valid[pos + rng.randrange(2) :]
        )
    assert_same_rows(
        judged(responses(spark, kind, bodies)).select("body", "verdict"),
        [(body, expected_response_status(kind, body)) for body in bodies],
    )


def test_type_mismatch_nulls_only_the_affected_value(spark):
    body = {
        "songs": [{"id": 1}, 7, {"id": 3}, {"id": [4], "name": "four"}],
        "privileges": [[], {"st": 0}],
        "code": 200,
    }
    parsed = parse_responses(responses(spark, "songs", [body])).select(
        "verdict", entry_count(), "songs", "statuses"
    )
    assert_same_rows(
        parsed, [("valid", 4, [(1, None), None, (3, None), (None, "four")], [None, 0])]
    )


def test_each_body_is_parsed_once(spark, sample_dir):
    # The second from_json is a fallback, evaluated only for bodies where the first reports an error.
    assert (
        get_physical_plan(queries.extract_songs(spark, sample_dir)).count("from_json(")
        == 2
    )


def test_privileges_are_matched_to_songs_by_position(spark):
    statuses = [{"st": 0}, {"st": -1}, {"st": 1}, {"st": -200}, {}, {"st": None}]
    bodies = [detail([1, None, 2, 3, 4, 5, 6], [], statuses), detail([7], [], statuses)]
    payloads = parse_responses(responses(spark, "detail", bodies))
    assert_same_rows(
        flatten.songs(payloads).select("sid", "available"),
        [(s, s in (1, 2, 7)) for s in range(1, 8)],
    )
    assert_same_rows(
        flatten.find_misaligned_payloads(payloads),
        [(1, 0, "detail", 7, 6, True), (1, 1, "detail", 1, 6, False)],
    )


def test_memberships_list_inline_tracks_then_overflow_ids(spark):
    memberships = flatten.memberships(
        parse_responses(responses(spark, "detail", [detail([1, 3], [1, 2, 4])]))
    )
    assert_same_rows(
        memberships.select("position", "sid", "is_inline"),
        [(0, 1, True), (1, 3, True), (2, 4, False)],
    )


def test_overflow_is_split_into_batches_of_500(spark):
    bodies = [detail([-1], [-1, None, *range(count)]) for count in (0, 500, 501, 1001)]
    batches = flatten.build_overflow_batches(
        parse_responses(responses(spark, "detail", bodies))
    )
    assert_same_rows(
        batches.select("seq", "batch_no", "n_ids", substring_index("ids", ",", 2)),
        [(1, 0, 500, "0,1"), (2, 0, 500, "0,1"), (2, 1, 1, "500")]
        + [(3, 0, 500, "0,1"), (3, 1, 500, "500,501"), (3, 2, 1, "1000")],
    )


@pytest.mark.parametrize("session_zone", ["UTC", "America/Los_Angeles"])
def test_run_dates_use_account_time_zone(spark, session_zone):
    cases = [
        ("Asia/Shanghai", "2024-03-09T18:30:00.999", date(2024, 3, 10), "02:30:00"),
        ("America/New_York", "2024-03-10T06:59:59", date(2024, 3, 10), "01:59:59"),
        ("America/New_York", "2024-03-10T07:00:00", date(2024, 3, 10), "03:00:00"),
        ("Japan", "1969-12-31T14:59:59.500", date(1969, 12, 31), "23:59:59"),
        *(
            (zone, "2024-03-09T23:00:00", date(2024, 3, 9), "23:00:00")
            for zone in (None, "", "Mars/Olympus", "+08:00")
        ),
    ]
    accounts = create_df(
        spark,
        ACCOUNTS.ddl,
        [(account_id, case[0]) for account_id, case in enumerate(cases)],
    )
    run_rows = [
        (account_id, datetime.fromisoformat(f"{case[1]}+00:00"))
        for account_id, case in enumerate(cases)
    ]
    runs = create_df(spark, "account_id bigint, captured_at timestamp", run_rows)
    with configured(spark, {"spark.sql.session.timeZone": session_zone}):
        localized = with_local_time(runs, accounts).drop("captured_at")
        assert_same_rows(
            localized,
            [(account_id, *case[2:]) for account_id, case in enumerate(cases)],
        )
