"""Published tables: plain Parquet directories, ``<copy>/<table>/<date column>=<day>``, that any tool can read.

Publishing alternates between two copies, and the latest manifest under ``_current`` points to the active one. A
publication updates the inactive copy and only then commits a new manifest. Only changed data is written, and a copy
that a reader has opened stays unchanged until the publication after next begins.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from trackdelta.schemas import TableSpec
from trackdelta.sources import files, partitions
from trackdelta.sources.partitions import Buckets, Dates

_CURRENT_DIR = "_current"


class PublishedTables:
    """Reader for the tables of one publication under ``root``, the latest by default."""

    def __init__(self, spark: SparkSession, root: str, number: int | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.number = (
            files.latest_file_number(spark, f"{self.root}/{_CURRENT_DIR}")
            if number is None
            else number
        )
        manifest = {}
        if self.number > 0:
            manifest = json.loads(
                files.read_text(
                    spark, f"{self.root}/{_CURRENT_DIR}/{self.number:010d}.json"
                )
            )
        self.copy = f"copy-{'ba'[self.number % 2]}"
        self.n_buckets: int = manifest.get("n_buckets", 1)
        self.origin: dict | None = manifest.get("origin")
        self._tables: set[str] = set(manifest.get("tables", []))

    @staticmethod
    def found_at(spark: SparkSession, root: str) -> bool:
        return files.exists(spark, f"{root}/{_CURRENT_DIR}")

    def path(self, spec: TableSpec) -> str:
        """Return the table's directory. It contains only this table's data."""
        return f"{self.root}/{self.copy}/{spec.name}"

    def has(self, spec: TableSpec) -> bool:
        return spec.name in self._tables

    def read(
        self,
        spec: TableSpec,
        dates: Dates | None = None,
        buckets: Buckets | None = None,
    ) -> DataFrame:
        """Read the table's declared columns, pruning partitions by ``dates`` and ``buckets`` if given."""
        if not self.has(spec):
            raise LookupError(f"the copy at {self.root} has no table {spec.name}")
        return partitions.scan(
            self.spark, spec, self.path(spec), self.n_buckets, dates, buckets
        )


class Draft(PublishedTables):
    """Writer for the next publication under ``root``. It starts from the publication before last and reuses its copy.

    Nothing is deleted: replaced data is moved to ``_replaced``, which may be expired once a publication has completed.
    """

    def __init__(self, spark: SparkSession, root: str):
        current = PublishedTables(spark, root)
        super().__init__(spark, root, current.number - 1)
        self.number = current.number + 1
        attempt_prefix = f"{self.number:010d}-"
        replaced_dir = f"{self.root}/{files.REPLACED_DIR}"
        if any(
            name.startswith(attempt_prefix)
            for name in files.list_names(spark, replaced_dir)
        ):
            # An earlier attempt was interrupted, so the state of the copy is unknown.
            self.origin, self._tables = None, set()
        self._work = f"{replaced_dir}/{attempt_prefix}{uuid4().hex[:12]}"

    def clear(self, specs: Iterable[TableSpec], n_buckets: int = 1) -> None:
        """Reset the copy so that it contains only the given tables, all empty."""
        files.make_folder(self.spark, self._work)
        if files.exists(self.spark, f"{self.root}/{self.copy}"):
            files.move(
                self.spark, f"{self.root}/{self.copy}", f"{self._work}/{self.copy}"
            )
        self.origin, self.n_buckets, self._tables = None, n_buckets, set()
        for spec in specs:
            files.make_folder(self.spark, self.path(spec))
            self._tables.add(spec.name)

    def replace(
        self,
        spec: TableSpec,
        df: DataFrame,
        dates: Dates | None = None,
        buckets: Buckets | None = None,
        rebalance: bool = True,
    ) -> None:
        """Overwrite the whole table with ``df``, or only its partitions for ``dates`` and ``buckets``."""
        work_dir = f"{self._work}/{spec.name}-{uuid4().hex[:12]}"
        partitions.write(df, spec, f"{work_dir}/new", self.n_buckets, rebalance)
        if dates is None and buckets is None:
            replaced_dirs = [""] * files.exists(self.spark, self.path(spec))
            new_dirs = [""]
        else:
            existing_dirs = partitions.listed(
                self.spark, spec, self.path(spec), self.n_buckets
            )
            replaced_dirs = partitions.chosen(
                spec, existing_dirs, self.n_buckets, dates, buckets
            )
            new_dirs = partitions.listed(
                self.spark, spec, f"{work_dir}/new", self.n_buckets
            )
        files.swap_subfolders(
            self.spark, self.path(spec), work_dir, replaced_dirs, new_dirs
        )
        self._tables.add(spec.name)

    def commit(self) -> None:
        """Write the manifest that points readers to this copy."""
        manifest = dict(
            copy=self.copy,
            tables=sorted(self._tables),
            n_buckets=self.n_buckets,
            origin=self.origin,
        )
        files.create_text_atomically(
            self.spark,
            f"{self.root}/{_CURRENT_DIR}",
            f"{self.number:010d}.json",
            json.dumps(manifest),
        )
