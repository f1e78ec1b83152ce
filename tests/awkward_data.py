"""Small random tables with as many edge cases as the tables' key and not-null constraints allow.

All data is synthetic, including the deliberately corrupted response bodies.
"""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import date, datetime, timedelta, timezone
from random import Random

from tests.support import LINEITEM, ORDERS
from trackdelta import schemas
from trackdelta.schemas import TableSpec

ACCOUNT_IDS = [1, 2, 3, 4, 5, 6, 7, -8, 2**40]
TIME_ZONES = [
    None,
    "Asia/Shanghai",
    "America/New_York",
    "Australia/Lord_Howe",
    "Mars/Olympus",
    "",
    "UTC",
    "Asia/Kolkata",
]
PIDS = [1, 2, 3, 4, -5, 0, 2**33, 2**62]
SIDS = [1, 2, 3, 4, 5, 6, 7, 8, 9, -10, 0, 2**62]
NAMES = [
    "Intro",
    "intro",
    " Intro ",
    "INTRO",
    "Intro (Live)",
    "",
    " ",
    "null",
    "Caf\N{LATIN SMALL LETTER E WITH ACUTE}",
    "Cafe\N{COMBINING ACUTE ACCENT}",
    "夜\N{IDEOGRAPHIC SPACE}曲",
    "夜 曲",
    'say "hi"\t\\ %d\r\n🎵',
]
CHANGE_TYPES = ["ADD"] * 4 + ["DEL"] * 3 + ["CHG"] * 3 + ["add", ""]
CORRUPT_BODIES = [
    None,
    "",
    "null",
    "[]",
    '[{"code":200}]',
    "<html>",
    '{"code":200',
    '{"code":200,"more":false}x',
    "{}",
]
MARCH_START = datetime(2024, 3, 1, tzinfo=timezone.utc)


class _EdgeCaseDataBuilder:
    def __init__(self, seed: int, start: datetime):
        self.start = start
        self.random = Random(seed)
        self.tables: dict[TableSpec, list[tuple]] = defaultdict(list)
        self.capture_ids = iter(self.random.sample(range(-50, 5000), 1000))

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def some(self, values: list, fraction: float) -> list:
        return [
            value
            for value in self.random.sample(values, len(values))
            if self.chance(fraction)
        ]

    def name(self, entity_id: int = 0, nullable: bool = True) -> str | None:
        if self.chance(0.7):
            return NAMES[entity_id % 5]
        return self.random.choice(NAMES + [None] * 3 * nullable)

    def flag(self) -> bool | None:
        return self.random.choice([True, True, False, False, None])

    def add(self, spec: TableSpec, *row, repeats: bool = False) -> None:
        self.tables[spec] += [row] * (
            self.random.choice([1, 1, 1, 2, 3]) if repeats else 1
        )

    def snapshot(self, capture_id: int) -> None:
        for pid in self.some(PIDS, 0.8):
            track_count = self.random.choice([None, 0, 3, 4, 5])
            cover = self.random.choice([None, "a", "a", "b"])
            values = self.name(pid), self.flag(), track_count, cover
            self.add(schemas.PLAYLIST_SNAPSHOTS, capture_id, pid, *values, repeats=True)
        for sid in self.some(SIDS, 0.85):
            self.add(
                schemas.SONG_SNAPSHOTS,
                capture_id,
                sid,
                self.name(sid),
                self.chance(0.75),
                repeats=True,
            )
        for index, pid in enumerate(PIDS):
            for sid in (
                self.some(SIDS[index : 2 * index], 0.9) if self.chance(0.85) else []
            ):
                self.add(
                    schemas.MEMBERSHIP_SNAPSHOTS, capture_id, sid, pid, repeats=True
                )

    def captures(self, account_id: int) -> None:
        for _ in range(self.random.choice([0, 1, 6, 9, 12])):
            capture_id = next(self.capture_ids)
            day_offset = self.random.randrange(8)
            started_at = self.start + timedelta(day_offset)
            logged_at = started_at + timedelta(self.random.choice([0, 0, 0, 1, 3]))
            self.add(
                schemas.CAPTURES,
                capture_id,
                account_id,
                started_at.date(),
                started_at,
                logged_at,
            )
            if self.chance(0.9):
                self.snapshot(capture_id)
            if self.chance(0.1):
                self.add(
                    schemas.FETCH_RUNS,
                    capture_id,
                    account_id,
                    started_at,
                    started_at,
                    0,
                )

    def described(self, sids: list[int], fault_rate: float) -> tuple[list, list]:
        songs = [{"id": sid, "name": self.name(sid), "disc": {"id": 1}} for sid in sids]
        if self.chance(fault_rate):
            songs.append(self.random.choice([None, {"name": "no id"}, *songs[:1]]))
        privileges = [
            self.random.choice([{"st": 0}] * 4 + [{"st": -200}, {"st": None}, {}, None])
            for _ in songs
        ]
        if self.chance(fault_rate):
            privileges = privileges[:-1]
        return songs, privileges + [{"st": 0}] * self.chance(0.1)

    def answers(
        self, account_id: int, fault_rate: float
    ) -> list[tuple[str, str, dict]]:
        pids = self.some(PIDS, 0.5)
        playlists = [
            {
                "id": pid,
                "name": self.name(pid),
                "subscribed": self.flag(),
                "trackCount": 3,
            }
            for pid in pids
        ]
        if self.chance(fault_rate):
            playlists.append(
                self.random.choice([None, {"name": "no id"}, *playlists[:1]])
            )
        responses = [
            ("listing", str(account_id), {"more": False, "playlist": playlists or None})
        ]
        for pid in pids + [99] * self.chance(0.1):
            sids = self.some(SIDS, 0.3)
            n_inline = self.random.randint(0, len(sids))
            tracks, privileges = self.described(sids[:n_inline], fault_rate)
            track_ids = [{"id": sid} for sid in sids] + [{"id": None}] * self.chance(
                fault_rate
            )
            playlist = {
                "id": None if self.chance(fault_rate) else pid,
                "tracks": tracks or None,
                "trackIds": track_ids,
            }
            responses.append(
                ("detail", str(pid), {"playlist": playlist, "privileges": privileges})
            )
            if remaining_sids := sids[len(tracks) :]:
                songs, privileges = self.described(
                    self.some(remaining_sids, 0.9), fault_rate
                )
                responses.append(
                    (
                        "songs",
                        ",".join(map(str, remaining_sids)),
                        {"songs": songs, "privileges": privileges},
                    )
                )
        if self.chance(0.2):
            responses.append(
                (
                    self.random.choice(["login", "Detail"]),
                    "x",
                    {"songs": [{"id": 1}], "playlist": [1]},
                )
            )
        return responses + self.some(responses, fault_rate)

    def fetch_run(self, account_id: int, failure_rate: float) -> None:
        capture_id = next(self.capture_ids)
        started_at = self.start + timedelta(
            days=6, minutes=90 * self.random.randrange(80), microseconds=999_999
        )
        exit_code = (
            self.random.choice([None, 1, -1]) if self.chance(failure_rate) else 0
        )
        finished_at = None if self.chance(0.1) else started_at + timedelta(minutes=5)
        if self.chance(0.95):
            self.add(
                schemas.FETCH_RUNS,
                capture_id,
                account_id,
                started_at,
                finished_at,
                exit_code,
                repeats=True,
            )
        if self.chance(0.15):
            self.snapshot(capture_id)
        fault_rate = self.random.choice([0, 0, 0.04])
        seq = 0
        for kind, key, payload in (
            self.answers(account_id, fault_rate) if self.chance(0.95) else []
        ):
            valid_body = json.dumps(
                {**payload, "code": self.random.choice([200, "200"])},
                ensure_ascii=self.chance(0.5),
            )
            invalid_bodies = CORRUPT_BODIES + [
                valid_body[: len(valid_body) // 2],
                '{"code":429}',
                '{"code":"503"}',
                '{"code":null}',
            ]
            if kind == "listing":
                invalid_bodies += [
                    '{"code":200}',
                    '{"code":200,"more":true,"playlist":[{"id":7}]}',
                ] * 3
            n_failures = self.random.choice([0] * 12 + [1, 1, 2, 4, 5, 6])
            for body in self.random.choices(invalid_bodies, k=n_failures) + [
                valid_body
            ] * (not self.chance(2 * fault_rate)):
                seq += self.random.randint(1, 2)
                received_at = started_at + timedelta(
                    seconds=self.random.choice([0, 0, 100, 899, 900])
                )
                landed_at = started_at + timedelta(
                    seconds=self.random.choice([0, 360, 361, 200_000])
                )
                self.add(
                    schemas.RESPONSES,
                    capture_id,
                    seq,
                    kind,
                    key,
                    body,
                    received_at,
                    landed_at,
                    repeats=True,
                )

    def logs(self, account_id: int) -> None:
        for day_offset in self.some(
            list(range(0, 50, 2)) + [21, 23, 35, 47],
            self.random.choice([0.1, 0.4, 0.7]),
        ):
            account_day = (account_id, date(2024, 1, 7) + timedelta(day_offset))
            for pid in self.some(PIDS, 0.4):
                counters = self.random.choices([0, 0, 0, 1, 2, 2, 60], k=2)
                names = self.name(pid), self.name(pid + self.chance(0.3))
                self.add(
                    schemas.PLAYLIST_LOG,
                    *account_day,
                    self.random.choice(CHANGE_TYPES),
                    pid,
                    *names,
                    *counters,
                )
            for sid in self.some(SIDS, 0.3):
                values = (
                    self.flag(),
                    self.flag(),
                    self.name(sid),
                    self.name(sid + self.chance(0.3)),
                )
                self.add(
                    schemas.SONG_LOG,
                    *account_day,
                    self.random.choice(CHANGE_TYPES + ["CHG"] * 4),
                    sid,
                    *values,
                )
            for index, pid in enumerate(PIDS):
                dominant_type = self.random.choice(CHANGE_TYPES)
                for sid in (
                    self.some(SIDS[: index + 1], 0.8) if self.chance(0.5) else []
                ):
                    change_type = (
                        dominant_type
                        if self.chance(0.8)
                        else self.random.choice(CHANGE_TYPES)
                    )
                    self.add(
                        schemas.MEMBERSHIP_LOG, *account_day, change_type, sid, pid
                    )
        for pid in self.some(PIDS, 0.8):
            self.add(
                schemas.PLAYLIST_CATALOG,
                account_id,
                pid,
                self.name(pid, False),
                self.chance(0.3),
                3,
                None,
            )
        for sid in self.some(SIDS, 0.8):
            self.add(
                schemas.SONG_CATALOG,
                account_id,
                sid,
                self.name(sid, False),
                self.chance(0.6),
            )

    def sales(self) -> None:
        for order_key in range(60):
            order_date = self.random.choice(
                [None, *(date(year, 12, 31) for year in (1995, 1996, 1999, 2000))]
            )
            self.add(
                ORDERS, order_key, self.random.choice([None, *range(8)]), order_date
            )
        for _ in range(120):
            self.add(
                LINEITEM,
                self.random.randrange(70),
                self.random.choice([None, 1, 2, 3]),
                repeats=True,
            )


def build_edge_case_tables(
    seed: int, start: datetime = MARCH_START
) -> dict[TableSpec, list[tuple]]:
    """Generate change logs for January and February 2024, and eleven days of snapshots and fetch runs from ``start``."""
    builder = _EdgeCaseDataBuilder(seed, start)
    # The last id has data but no row in the accounts table, and account 100 has no data.
    for account_id, time_zone in [*zip(ACCOUNT_IDS, TIME_ZONES), (100, None)]:
        builder.add(schemas.ACCOUNTS, account_id, time_zone)
    for account_id in ACCOUNT_IDS:
        builder.captures(account_id)
        builder.logs(account_id)
        for _ in range(13):
            builder.fetch_run(
                account_id, failure_rate=0.9 if account_id % 4 == 0 else 0.15
            )
    builder.sales()
    for rows in builder.tables.values():
        builder.random.shuffle(rows)
    return builder.tables
