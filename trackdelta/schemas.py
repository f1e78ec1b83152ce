"""Table definitions: columns, primary keys, not-null constraints, defaults and foreign keys."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's schema, constraints and storage layout.

    ``dated_by`` is the date partition column in a store; it need not be listed in ``columns``. A ``bucketed``
    table is also partitioned by a hash of the account id, and the store keeps the account on every row. Within
    those partitions, a ``clustered`` table uses Spark bucketing on its key.
    ``required`` lists the non-key columns that should not be null. ``references`` maps a foreign key rule name
    to the referenced table. Both are checked by audits rather than enforced on write.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    dated_by: str | None = None
    bucketed: bool = False
    clustered: bool = False
    required: tuple[str, ...] = ()
    defaults: Mapping[str, object] = field(default_factory=dict)
    references: Mapping[str, TableSpec] = field(default_factory=dict)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )

    @property
    def values(self) -> tuple[str, ...]:
        """The non-key column names."""
        return tuple(name for name in self.columns if name not in self.key)

    def plus(self, **columns: str) -> TableSpec:
        """Return a copy of this spec with additional columns."""
        return replace(self, columns={**self.columns, **columns})


ACCOUNTS = TableSpec(
    "accounts", dict(account_id="bigint", time_zone="string"), key=("account_id",)
)

FETCH_RUNS = TableSpec(
    "fetch_runs",
    dict(
        capture_id="bigint",
        account_id="bigint",
        started_at="timestamp",
        finished_at="timestamp",
        exit_code="int",
    ),
    key=("capture_id",),
)

RESPONSES = TableSpec(
    "responses",
    dict(
        capture_id="bigint",
        seq="bigint",
        kind="string",
        request_key="string",
        body="string",
        received_at="timestamp",
        landed_at="timestamp",
    ),
    key=("capture_id", "seq"),
)

CAPTURES = TableSpec(
    "captures",
    dict(
        capture_id="bigint",
        account_id="bigint",
        snapshot_date="date",
        captured_at="timestamp",
        logged_at="timestamp",
    ),
    key=("capture_id",),
    dated_by="snapshot_date",
    bucketed=True,
)

PLAYLIST_SNAPSHOTS = TableSpec(
    "playlist_snapshots",
    dict(
        capture_id="bigint",
        pid="bigint",
        name="string",
        subscribed="boolean",
        track_count="bigint",
        cover_url="string",
    ),
    key=("capture_id", "pid"),
    dated_by="snapshot_date",
    bucketed=True,
    required=("name", "subscribed", "track_count"),
)

SONG_SNAPSHOTS = TableSpec(
    "song_snapshots",
    dict(capture_id="bigint", sid="bigint", name="string", available="boolean"),
    key=("capture_id", "sid"),
    dated_by="snapshot_date",
    bucketed=True,
    required=("name",),
)

MEMBERSHIP_SNAPSHOTS = TableSpec(
    "membership_snapshots",
    dict(capture_id="bigint", sid="bigint", pid="bigint"),
    key=("capture_id", "pid", "sid"),
    dated_by="snapshot_date",
    bucketed=True,
    references=dict(unknown_song=SONG_SNAPSHOTS, unknown_playlist=PLAYLIST_SNAPSHOTS),
)

PLAYLIST_LOG = TableSpec(
    "playlist_log",
    dict(
        account_id="bigint",
        change_date="date",
        change_type="string",
        pid="bigint",
        old_name="string",
        new_name="string",
        songs_added="bigint",
        songs_deleted="bigint",
    ),
    key=("account_id", "change_date", "pid"),
    dated_by="change_date",
    bucketed=True,
    defaults=dict(change_type="CHG", songs_added=0, songs_deleted=0),
)

SONG_LOG = TableSpec(
    "song_log",
    dict(
        account_id="bigint",
        change_date="date",
        change_type="string",
        sid="bigint",
        old_available="boolean",
        new_available="boolean",
        old_name="string",
        new_name="string",
    ),
    key=("account_id", "change_date", "sid"),
    dated_by="change_date",
    bucketed=True,
)

MEMBERSHIP_LOG = TableSpec(
    "membership_log",
    dict(
        account_id="bigint",
        change_date="date",
        change_type="string",
        sid="bigint",
        pid="bigint",
    ),
    key=("account_id", "change_date", "sid", "pid"),
    dated_by="change_date",
    bucketed=True,
)

PLAYLIST_CATALOG = TableSpec(
    "playlist_catalog",
    dict(
        account_id="bigint",
        pid="bigint",
        name="string",
        subscribed="boolean",
        track_count="bigint",
        cover_url="string",
    ),
    key=("account_id", "pid"),
    bucketed=True,
    clustered=True,
)

SONG_CATALOG = TableSpec(
    "song_catalog",
    dict(account_id="bigint", sid="bigint", name="string", available="boolean"),
    key=("account_id", "sid"),
    bucketed=True,
    clustered=True,
)

SNAPSHOTS = (PLAYLIST_SNAPSHOTS, SONG_SNAPSHOTS, MEMBERSHIP_SNAPSHOTS)
LOGS = (PLAYLIST_LOG, SONG_LOG, MEMBERSHIP_LOG)
CATALOGS = (PLAYLIST_CATALOG, SONG_CATALOG)
STORE_TABLES = (CAPTURES, *SNAPSHOTS, *LOGS, *CATALOGS)


def with_account_and_date(snapshot_spec: TableSpec) -> TableSpec:
    """Extend a snapshot spec with the account and date columns that stores and published copies include."""
    return snapshot_spec.plus(account_id="bigint", snapshot_date="date")


# SLOTS identifies each account's current and baseline captures; SLOT_TABLES hold only those captures' rows.
SLOTS = TableSpec(
    "slots",
    dict(account_id="bigint", slot="string", capture_id="bigint", snapshot_date="date"),
    key=("account_id", "slot"),
)
SLOT_TABLES = {
    spec: replace(with_account_and_date(spec), name=name)
    for spec, name in zip(
        SNAPSHOTS, ("slot_playlists", "slot_songs", "slot_memberships")
    )
}

# Labels that identify the source log in results that union several logs.
LOG_NAMES = {PLAYLIST_LOG: "playlist", SONG_LOG: "song", MEMBERSHIP_LOG: "membership"}

# The grain of a snapshot diff: one account on one day.
ACCOUNT_DAY_KEY = ("account_id", "change_date")
