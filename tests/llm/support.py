"""Small test corpora and helpers. All texts are synthetic."""

from __future__ import annotations

import re
from collections.abc import Callable, Hashable, Iterable
from itertools import combinations
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row document original columns origin size shard slot place removed score label count path _range".split()


def prose(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    rng = Random(seed)
    word_ids = (rng.randrange(vocabulary) for _ in range(n_words))
    return " ".join(
        "".join("ba de fi go ku la me ni po ru".split()[int(digit)] for digit in str(n))
        for n in word_ids
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng, words = Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = prose(rng.getrandbits(32), 1)
    return " ".join(words)


LONG_TEXT = prose(0, 60_000, vocabulary=1_000_000)

# Nulls, blank and very long texts, duplicate rows, duplicate ids, and non-ASCII whitespace and uppercase letters.
EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", None),
    (3, " \t\r\n\x0b\x0c", "b"),
    (4, "One", "a"),
    (5, "one", "B"),
    (6, LONG_TEXT, "b"),
    (7, prose(1, 40), "a"),
    (7, prose(1, 40), "a"),
    (8, prose(2, 30), ""),
    (8, prose(3, 30), "é"),
    (None, prose(2, 30), None),
    (None, prose(4, 12), "a"),
    (
        -(2**63),
        "École ΟΔΟΣ  İstanbul\n\n夜曲 😀 é it's 3.14,\x00 <|endoftext|> <|ENDOFTEXT|> ",
        "😀",
    ),
    (2**63 - 1, prose(1, 40).replace(" ", " \t"), "b"),
    (None, None, None),
]


def create_corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a three-partition documents DataFrame, with extra columns to expose name collisions."""
    return (
        create_df(spark, DOCUMENTS_SCHEMA, rows)
        .withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})
        .coalesce(3)
    )


def create_corpus_from_texts(spark: SparkSession, texts: Iterable[str]) -> DataFrame:
    return create_corpus(
        spark, [(doc_id, text, "a") for doc_id, text in enumerate(texts)]
    )


def tokenize_words(text: str | None, lower: bool = False) -> list[str]:
    text = (text or "").encode().lower().decode() if lower else text or ""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def brute_force_components(
    items: Iterable[Hashable], has_edge: Callable[[Hashable, Hashable], bool]
) -> dict:
    """Map each item to its connected component by comparing all pairs."""
    components = {item: {item} for item in items}
    for left, right in combinations(list(components), 2):
        if right not in components[left] and has_edge(left, right):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def run_corpus_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()
