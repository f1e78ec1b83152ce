"""Three daily captures of one account, small enough to verify by hand. All names and responses are synthetic."""

from __future__ import annotations

import json
from collections import defaultdict
from dataclasses import dataclass
from datetime import date, datetime, time, timezone

from trackdelta.schemas import ACCOUNTS, FETCH_RUNS, RESPONSES, TableSpec

ACCOUNT_ID = 42
DAY_1 = date(2024, 3, 1)
DAY_2 = date(2024, 3, 2)
DAY_3 = date(2024, 3, 5)


@dataclass(frozen=True)
class Run:
    """The data captured by one fetch run.

    ``playlists`` maps pid to (name, subscribed, sids), and ``songs`` maps sid to (name, available).
    """

    capture_id: int
    day: date
    playlists: dict[int, tuple[str, bool, list[int]]]
    songs: dict[int, tuple[str, bool]]
    failing_pids: tuple[int, ...] = ()
    account_id: int = ACCOUNT_ID

    @property
    def started_at(self) -> datetime:
        return datetime.combine(self.day, time(12), timezone.utc)

    def answers(self) -> list[tuple[str, str, dict]]:
        """Return the API responses for this run as (kind, key, body) tuples.

        A detail response includes metadata for its first song only, so the remaining songs need a batch request.
        """

        def build_song_payloads(sids: list[int]) -> tuple[list, list]:
            songs = [{"id": sid, "name": self.songs[sid][0]} for sid in sids]
            return songs, [{"st": 0 if self.songs[sid][1] else -200} for sid in sids]

        listing = [
            {"id": pid, "name": name, "subscribed": subscribed, "trackCount": len(sids)}
            for pid, (name, subscribed, sids) in self.playlists.items()
        ]
        responses = [
            (
                "listing",
                str(self.account_id),
                {"code": 200, "more": False, "playlist": listing},
            )
        ]
        for pid, (_, _, sids) in self.playlists.items():
            if pid in self.failing_pids:
                responses += [("detail", str(pid), {"code": 429})] * 5
                continue
            tracks, privileges = build_song_payloads(sids[:1])
            playlist = {
                "id": pid,
                "tracks": tracks,
                "trackIds": [{"id": sid} for sid in sids],
            }
            responses.append(
                (
                    "detail",
                    str(pid),
                    {"code": 200, "playlist": playlist, "privileges": privileges},
                )
            )
            if remaining_sids := sids[1:]:
                songs, privileges = build_song_payloads(remaining_sids)
                batch = {"code": 200, "songs": songs, "privileges": privileges}
                responses.append(("songs", ",".join(map(str, remaining_sids)), batch))
        return responses


FIRST_RUN = Run(
    100,
    DAY_1,
    {
        1: ("Mix", False, [10, 11]),
        2: ("Road", False, [11]),
        3: ("Old", True, [11, 13]),
        4: ("Chill", True, [12]),
        5: ("Quiet", False, [14]),
        7: ("夜曲", False, [11, 14]),
    },
    {
        10: ("Alpha", True),
        11: ("Bravo", True),
        12: ("Coda", True),
        13: ("Delta", False),
        14: ("Echo", True),
    },
)

SECOND_RUN = Run(
    200,
    DAY_2,
    {
        1: ("Mix", False, [10, 12, 15]),
        2: ("Road 2", False, [11, 15]),
        4: ("Chill", True, [12]),
        5: ("Quiet", True, [14]),
        6: ("New", False, [15]),
        7: ("夜曲", False, [14]),
        8: ("Empty", True, []),
    },
    {
        10: ("Alpha 2", True),
        11: ("Bravo", True),
        12: ("Coda", False),
        14: ("Echo", True),
        15: ("Fugue", True),
    },
)

THIRD_RUN = Run(
    300,
    DAY_3,
    SECOND_RUN.playlists
    | {1: ("Mix", False, [15, 12, 10]), 5: ("Quiet", True, [10, 14])},
    SECOND_RUN.songs | {15: ("Fugue 2", True)},
)


def build_input_tables(*runs: Run) -> dict[TableSpec, list[tuple]]:
    """Build the input table rows that the fetcher would write for the given runs."""
    tables = defaultdict(list, {ACCOUNTS: [(ACCOUNT_ID, None)]})
    for run in runs:
        timestamp = run.started_at
        tables[FETCH_RUNS].append(
            (run.capture_id, run.account_id, timestamp, timestamp, 0)
        )
        for seq, (kind, key, body) in enumerate(run.answers()):
            tables[RESPONSES].append(
                (run.capture_id, seq, kind, key, json.dumps(body), timestamp, timestamp)
            )
    return tables
