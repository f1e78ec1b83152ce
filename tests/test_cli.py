from __future__ import annotations

import json

import pytest

from tests.scenario import FIRST_RUN, build_input_tables
from tests.support import write_tables
from trackdelta.cli import main
from trackdelta.registry import discover_queries
from trackdelta.schemas import FETCH_RUNS, PLAYLIST_LOG
from trackdelta.sources.published import PublishedTables


def test_missing_directory_argument_is_a_usage_error(capsys):
    with pytest.raises(SystemExit):
        main(["daily", "--input", "in", "--store", "store"])
    assert "--publish" in capsys.readouterr().err


def test_daily_job_reads_arguments_from_file(spark, tmp_path):
    input_dir = write_tables(tmp_path / "input", build_input_tables(FIRST_RUN))
    store_dir = f"{tmp_path}/store"
    (tmp_path / "daily.args").write_text(
        f"--input={input_dir}\n--store={store_dir}\n--publish={tmp_path}/published\n"
    )
    main(["daily", f"@{tmp_path}/daily.args"])
    assert PublishedTables(spark, f"{tmp_path}/published").read(
        PLAYLIST_LOG
    ).count() == len(FIRST_RUN.playlists)


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(f"\n{name}: " in help_text for name in discover_queries())
