"""Run every query against realistic, edge-case and empty tables.

The physical plans of the result and of every write must be free of unscalable operators. The result must have the
columns and unique key documented in the query guide, and match the query's reference SQL, if any.
"""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    before_each_write,
    get_physical_plan,
    collect_rows,
)
from trackdelta.registry import discover_queries
from trackdelta.statements import has_statement, load_statement

QUERIES = discover_queries()
UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")

# Unlike the library's default session: every join is shuffled, as on a cluster, and the time zone and ANSI mode differ.
NON_DEFAULT_CONF = LARGE_DATA_CONF | {
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "America/Los_Angeles",
    "spark.sql.ansi.enabled": "false",
}
SETUPS = {
    "sample": ("sample_dir", {}),
    "awkward": ("awkward_dir", {}),
    "foreign": ("other_awkward_dir", NON_DEFAULT_CONF),
    "empty": ("empty_dir", {}),
}


def get_documented_columns(query_name: str) -> tuple[list[str], list[str]]:
    """Return a query's columns and its key columns (marked in bold) from the query guide."""
    guide = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    columns_line = re.search(
        rf"^### {query_name}$.*?^- Columns: (.*?)$", guide, re.DOTALL | re.MULTILINE
    ).group(1)
    return re.findall(r"`(\w+)`", columns_line), re.findall(
        r"\*\*`(\w+)`", columns_line
    )


def assert_scalable(plan: str) -> None:
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.fixture(scope="module")
def runs(request, spark):
    """Submit all selected cases to a thread pool. Queries on small tables mostly wait, so they can share cores."""
    sessions = {setup: spark.newSession() for setup in SETUPS}
    for setup, (_, conf) in SETUPS.items():
        for key, value in conf.items():
            sessions[setup].conf.set(key, value)

    def run_query(name: str, setup: str, data_dir: str):
        result = QUERIES[name](sessions[setup], data_dir)
        return get_physical_plan(result), result.toArrow(), data_dir

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    data_dirs = {
        setup: request.getfixturevalue(fixture)
        for setup, (fixture, _) in SETUPS.items()
    }
    pool = ThreadPoolExecutor(6)
    with before_each_write(lambda df: assert_scalable(get_physical_plan(df))):
        yield {
            (case["name"], case["setup"]): pool.submit(
                run_query, **case, data_dir=data_dirs[case["setup"]]
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("setup", SETUPS)
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query(runs, name, setup):
    plan, result, data_dir = runs[name, setup].result()
    assert_scalable(plan)
    assert result.num_rows or setup != "sample"
    columns, key_columns = get_documented_columns(name)
    assert result.column_names == columns
    assert len(set(collect_rows(result.select(key_columns)))) == result.num_rows
    if has_statement(name):
        assert_matches_sql(result, data_dir, load_statement(name))
