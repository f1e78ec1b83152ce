"""A versioned store of date-partitioned Parquet tables with atomic multi-table commits.

Jobs only ever add directories, ``<table>/write=<id>/<date column>=<day>``, using Spark's Parquet writer, and commit by
writing a small manifest under ``_versions`` that lists the active ones. Unlike with an in-place overwrite, an
interrupted job's output is never visible, a job can read the table it is rewriting, and a date can be overwritten with
no rows. A change rewrites only the affected dates and account buckets. A store supports one writing job at a time.
"""

from __future__ import annotations

import json
import logging
from collections import Counter
from collections.abc import Iterable, Iterator
from datetime import date
from hashlib import sha256
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from trackdelta.schemas import TableSpec
from trackdelta.sources import bucketing, files, partitions
from trackdelta.sources.partitions import Buckets, Dates, Partition

_log = logging.getLogger(__name__)

N_BUCKETS = "account_buckets"
KEY_BUCKETS = "key_buckets"

_VERSIONS_DIR = "_versions"


class Store:
    """Read one version of the tables under ``root``, the latest by default, and write the next.

    An instance sees its own writes immediately; other readers see them after :meth:`commit` returns. Threads within
    one job may write to different tables concurrently.
    """

    def __init__(self, spark: SparkSession, root: str, version: int | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/")
        if version is None:
            version = files.latest_file_number(spark, f"{self.root}/{_VERSIONS_DIR}")
        self.version = version
        self._committed = '{"notes": {}, "tables": {}}'
        if version:
            self._committed = files.read_text(
                spark, f"{self.root}/{_VERSIONS_DIR}/{version:010d}.json"
            )
        manifest = json.loads(self._committed)
        self.notes: dict[str, object] = manifest["notes"]
        self._folders: dict[str, list[str]] = manifest["tables"]
        self._lock = Lock()

    @staticmethod
    def found_at(spark: SparkSession, root: str) -> bool:
        return files.exists(spark, f"{root}/{_VERSIONS_DIR}")

    @property
    def digest(self) -> str:
        """Hash of the committed manifest. Distinguishes equal version numbers across stores, even at the same path."""
        return sha256(self._committed.encode()).hexdigest()

    @property
    def n_buckets(self) -> int:
        """Number of account buckets, as recorded when the store was initialised."""
        return self.notes.get(N_BUCKETS, 1)

    def has(self, spec: TableSpec) -> bool:
        return spec.name in self._folders

    def folders(self, spec: TableSpec) -> list[str]:
        """Return the table's active partition directories, relative to the table directory."""
        if not self.has(spec):
            raise LookupError(f"the store at {self.root} has no table {spec.name}")
        return self._folders[spec.name]

    def dates(self, spec: TableSpec) -> set[date | None]:
        """Return the dates for which a date-partitioned table has rows."""
        return set(self.folders_per_date(spec))

    def folders_per_date(self, spec: TableSpec) -> Counter[date | None]:
        return Counter(Partition.of(spec, path).day for path in self.folders(spec))

    def changed_since(self, previous: Store, spec: TableSpec) -> set[Partition]:
        return {
            Partition.of(spec, path)
            for path in set(self.folders(spec)) ^ set(previous.folders(spec))
        }

    def read(
        self,
        spec: TableSpec,
        dates: Dates | None = None,
        buckets: Buckets | None = None,
    ) -> DataFrame:
        """Read the table's declared columns, pruning partitions by ``dates`` and ``buckets`` if given."""
        base_path = f"{self.root}/{spec.name}"
        partition_dirs = partitions.chosen(
            spec, self.folders(spec), self.n_buckets, dates, buckets
        )
        return partitions.read(
            self.spark,
            spec,
            base_path,
            [f"{base_path}/{path}" for path in partition_dirs],
        )

    def read_clustered(self, spec: TableSpec, buckets: Buckets) -> DataFrame:
        """Like :meth:`read`, but load the table as a Spark bucketed table if it is bucketed by key."""
        partition_dirs = partitions.chosen(
            spec, self.folders(spec), self.n_buckets, None, buckets
        )
        if not (partition_dirs and self._key_buckets(spec)):
            return self.read(spec, buckets=buckets)
        return bucketing.read(
            self.spark,
            spec,
            f"{self.root}/{spec.name}",
            partition_dirs,
            self._key_buckets(spec),
        )

    def _key_buckets(self, spec: TableSpec) -> int | None:
        return self.notes.get(KEY_BUCKETS) if spec.clustered else None

    def unused_folders(self) -> list[str]:
        """Return the directories this version does not reference: replaced data and output of interrupted jobs.

        The store never deletes them. They may be expired while no job is writing and no older version is being read.
        """
        active_dirs = {
            f"{table}/{path}"
            for table, partition_dirs in self._folders.items()
            for path in partition_dirs
        }
        ancestor_dirs = {
            path.rsplit("/", depth)[0] for path in active_dirs for depth in (1, 2)
        }

        def find_unused(parent: str) -> Iterator[str]:
            for name in files.list_names(self.spark, f"{self.root}/{parent}"):
                if (path := f"{parent}/{name}") not in active_dirs and "=" in name:
                    yield from find_unused(path) if path in ancestor_dirs else [path]

        return [
            f"{self.root}/{path}"
            for table in self._folders
            for path in find_unused(table)
        ]

    def create(self, specs: Iterable[TableSpec]) -> None:
        """Create each table as an empty table if it does not exist."""
        for spec in specs:
            self._folders.setdefault(spec.name, [])

    def clear(self, specs: Iterable[TableSpec]) -> None:
        """Truncate each table. Its files are retained for readers of earlier versions."""
        self._folders.update({spec.name: [] for spec in specs})

    def append(self, spec: TableSpec, df: DataFrame) -> None:
        self.replace(spec, df, dates=())

    def replace(
        self,
        spec: TableSpec,
        df: DataFrame,
        dates: Dates | None = None,
        buckets: Buckets | None = None,
        rebalance: bool = True,
    ) -> None:
        """Overwrite the whole table with ``df``, or only its partitions for ``dates`` and ``buckets``."""
        write_dir = f"write=v{self.version + 1}-{uuid4().hex[:12]}"
        base_path = f"{self.root}/{spec.name}/{write_dir}"
        partitions.write(
            df, spec, base_path, self.n_buckets, rebalance, self._key_buckets(spec)
        )
        new_dirs = [
            write_dir + path
            for path in partitions.listed(self.spark, spec, base_path, self.n_buckets)
        ]
        with self._lock:
            existing_dirs = self._folders.get(spec.name, [])
            replaced_dirs = set(
                partitions.chosen(spec, existing_dirs, self.n_buckets, dates, buckets)
            )
            self._folders[spec.name] = [
                path for path in existing_dirs if path not in replaced_dirs
            ] + new_dirs

    def commit(self) -> None:
        """Atomically make all writes and ``notes`` visible to readers. No version is created if nothing changed."""
        manifest_json = json.dumps(
            {"notes": self.notes, "tables": self._folders}, sort_keys=True
        )
        if manifest_json != self._committed:
            files.create_text_atomically(
                self.spark,
                f"{self.root}/{_VERSIONS_DIR}",
                f"{self.version + 1:010d}.json",
                manifest_json,
            )
            self.version += 1
            self._committed = manifest_json
            _log.info("committed version %d of %s", self.version, self.root)
