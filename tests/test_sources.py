from __future__ import annotations

import json
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql.functions import col, count, raise_error

from tests.support import assert_same_rows, create_df
from trackdelta.functions.dates import ALL_DATES, DateRange
from trackdelta.schemas import RESPONSES, TableSpec
from trackdelta.sources.exports import overwrite_date_partitions, export_parquet
from trackdelta.sources.scratch import (
    CHECKPOINT_DIR_KEY,
    materialise,
    materialise_all,
    materialise_with_cleanup,
    materialise_with_metrics,
    release,
    new_scratch_path,
    temporary_tables,
)
from trackdelta.sources.store import Store
from trackdelta.sources.tables import Folder

MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)
PLAYS = TableSpec(
    "plays", dict(day="date", n="bigint"), key=("day", "n"), dated_by="day"
)
TOTALS = TableSpec("totals", dict(n="bigint"), key=("n",))


@pytest.fixture
def store(spark, tmp_path):
    seeded_store = Store(spark, str(tmp_path))
    seeded_store.append(
        PLAYS, create_df(spark, PLAYS.ddl, [(MONDAY, 1), (TUESDAY, 2), (None, 3)])
    )
    seeded_store.commit()
    return seeded_store


def test_replace_with_empty_df_clears_date_partition(store):
    store.replace(PLAYS, store.read(PLAYS).limit(0), [MONDAY])
    store.commit()
    assert_same_rows(
        Store(store.spark, store.root).read(PLAYS), [(TUESDAY, 2), (None, 3)]
    )
    replaced_partition_dir, empty_write_dir = map(Path, store.unused_folders())
    assert replaced_partition_dir.name == "day=2024-01-01"
    assert empty_write_dir.name.startswith("write=v2") and not list(
        empty_write_dir.rglob("*.parquet")
    )


def test_read_by_date_prunes_partitions(store):
    assert all(
        "day=2024-01-02" in uri for uri in store.read(PLAYS, [TUESDAY]).inputFiles()
    )
    assert_same_rows(store.read(PLAYS, [None]), [(None, 3)])


def test_writes_become_visible_on_commit_and_old_versions_stay_readable(store):
    store.replace(PLAYS, store.read(PLAYS).withColumn("n", col("n") * 10))
    assert_same_rows(
        Store(store.spark, store.root).read(PLAYS, [MONDAY]), [(MONDAY, 1)]
    )
    store.commit()
    assert_same_rows(
        Store(store.spark, store.root).read(PLAYS, [MONDAY]), [(MONDAY, 10)]
    )
    assert_same_rows(
        Store(store.spark, store.root, version=1).read(PLAYS, [MONDAY]), [(MONDAY, 1)]
    )


def test_failed_write_aborts_whole_transaction(store):
    store.replace(TOTALS, store.read(PLAYS))
    with pytest.raises(SparkRuntimeException):
        store.replace(
            PLAYS,
            store.read(PLAYS).withColumn(
                "n", raise_error("failure made up for the test")
            ),
        )
        store.commit()
    reader = Store(store.spark, store.root)
    assert not reader.has(TOTALS) and reader.read(PLAYS).count() == 3


def test_conflicting_concurrent_commit_is_rejected(store):
    concurrent_writer = Store(store.spark, store.root)
    store.create([TOTALS])
    store.commit()
    concurrent_writer.notes["by"] = "rival"
    with pytest.raises(FileExistsError):
        concurrent_writer.commit()


def test_unknown_table_raises_and_new_table_is_empty(store):
    with pytest.raises(LookupError):
        store.read(TOTALS)
    store.create([TOTALS, PLAYS])
    assert store.read(TOTALS).dtypes == [("n", "bigint")]
    assert (store.read(TOTALS).count(), store.read(PLAYS).count()) == (0, 3)


def test_reads_tables_from_json_lines(spark, awkward_dir, tmp_path):
    responses_df = Folder(spark, awkward_dir).read(RESPONSES)
    lines = (
        json.dumps(row, default=datetime.isoformat)
        for row in responses_df.toArrow().to_pylist()
    )
    (tmp_path / "responses.json").write_text("\n".join(lines))
    assert_same_rows(Folder(spark, tmp_path).read(RESPONSES), responses_df)
    with pytest.raises(LookupError):
        Folder(spark, tmp_path).read(PLAYS)


def test_export_never_overwrites(spark, tmp_path):
    with pytest.raises(AnalysisException):
        export_parquet(spark.range(1), str(tmp_path))


def test_empty_overwrite_clears_exported_partition_without_deleting_files(
    spark, tmp_path
):
    df = create_df(spark, "change_date date, n bigint", [(MONDAY, 1), (TUESDAY, 2)])
    overwrite_date_partitions(df, str(tmp_path), ALL_DATES)
    assert_same_rows(
        overwrite_date_partitions(df.limit(0), str(tmp_path), DateRange.on(MONDAY)),
        [(TUESDAY, 2)],
    )
    assert len(list(tmp_path.rglob("*.parquet"))) == 2


def test_cleanup_removes_intermediate_tables_and_keeps_result_until_released(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_KEY))
    paths_before = set(checkpoint_dir.iterdir())
    result_df = materialise_with_cleanup(
        spark, lambda: materialise(spark.range(3)).filter("id > 0")
    )
    release(result_df.select("id"))
    assert (
        len(set(checkpoint_dir.iterdir()) - paths_before) == 1
        and result_df.count() == 2
    )
    release(result_df)
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_temporary_tables_removes_only_tables_created_in_scope(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_KEY))
    outer_df = materialise(spark.range(3))
    paths_before = set(checkpoint_dir.iterdir())
    with temporary_tables(spark):
        materialise_all(outer_df, outer_df)
        assert len(set(checkpoint_dir.iterdir()) - paths_before) == 2
    assert set(checkpoint_dir.iterdir()) == paths_before and outer_df.count() == 3


def test_task_retry_does_not_duplicate_rows_or_metrics(spark):
    def fail_on_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 2 and TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("loss of a task, made up for the test")
            yield batch

    df = spark.range(100_000, numPartitions=2).mapInArrow(
        fail_on_first_attempt, "id bigint"
    )
    materialised_df, metrics = materialise_with_metrics(df, n=count("*"))
    assert metrics["n"] == materialised_df.count() == 100_000


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_KEY):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context), "table")
