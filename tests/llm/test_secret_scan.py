"""All credentials in this module are synthetic and come from a seeded random generator."""

from __future__ import annotations

import re
import string
from itertools import pairwise
from random import Random

import pyarrow.parquet as pq
import pytest
import regex
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql.functions import col, expr

from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_corpus,
    create_corpus_from_texts,
    prose,
)
from tests.support import assert_same_rows, create_df, get_physical_plan
from trackdelta.llm.forest import train_random_forest
from trackdelta.llm.queries import document_secrets
from trackdelta.llm.secret_scan import (
    COMMON_WORDS,
    MinCandidateLengths,
    build_features,
    find_candidates,
    get_frequent_words,
    score_candidates,
    redact_secrets,
    scan_secrets,
    train_secret_model,
)
from trackdelta.llm.starter_findings import (
    FINDING_FAMILIES,
    generate_synthetic_findings,
)
from trackdelta.sources.scratch import materialise

FINDINGS_SCHEMA = (
    "candidate string, before string, after string, path string, is_secret boolean"
)


def finding(seed: int) -> tuple:
    """Generate a labelled finding: a secret, or a false positive that differs from a secret in one feature type."""
    rng = Random(seed)
    alphanumeric = "".join(
        rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 40))
    )
    lowercase = "".join(rng.choices(string.ascii_lowercase, k=len(alphanumeric)))
    candidate, keyword, path, is_secret = [
        (alphanumeric, "token", "src/app.py", True),
        (lowercase, "password", "src/app.py", True),
        (alphanumeric, "checksum", "src/app.py", False),
        (alphanumeric, "token", "tests/app.py", False),
        (alphanumeric * 9, "token", "src/app.py", False),
        ("".join(sorted(alphanumeric)), "token", "src/app.py", False),
        ("".join(rng.sample(COMMON_WORDS, 5)), "password", "src/app.py", False),
    ][seed % 7]
    return (
        candidate,
        f"{prose(seed, 3)} {keyword} = ",
        f" {prose(seed + 1, 3)}",
        path,
        is_secret,
    )


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (None, "", "", "", True),
        ("", None, None, None, False),
        ("abcdefgh", None, None, None, None),
    ]
    return train_secret_model(
        create_df(spark, FINDINGS_SCHEMA, [*map(finding, range(700)), *invalid_rows]),
        n_trees=12,
        depth=8,
    )


def test_sql_random_forest_matches_spark_ml_predictions(spark):
    train_df = spark.range(300, numPartitions=1).selectExpr(
        "id % 17 - 8.5D AS a", "id / 1e9 AS b", "id % 5 DIV 3 AS label"
    )
    features_df = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(
        train_df
    )
    ml_model = RandomForestRegressor(
        numTrees=3, maxDepth=4, featureSubsetStrategy="sqrt", seed=1
    ).fit(features_df)
    predictions_df = ml_model.transform(features_df).select(
        "prediction", expr(train_random_forest(train_df, ["a", "b"], "label", 3, 4, 1))
    )
    ml_predictions, sql_predictions = zip(*predictions_df.collect())
    assert (
        sql_predictions == pytest.approx(ml_predictions)
        and len(set(sql_predictions)) > 5
    )


def test_candidates_have_correct_start_offsets(spark):
    key = "AKIA" + "Q7" * 8
    text = f"😀 é {key}. pw='p@ss.w0rd!', see https://example.test/x?id=1 a_rather_long_setting_name=abcdefgh==\n{key}"
    expected = [
        (text.index(candidate), candidate)
        for candidate in (key, "p@ss.w0rd!", "abcdefgh==")
    ] + [(text.rindex(key), key)]
    assert_same_rows(
        find_candidates(create_corpus_from_texts(spark, [text])).select(
            "start", "candidate"
        ),
        expected,
    )


def test_filters_each_false_positive_type_on_held_out_texts(spark, model):
    held_out = {seed: finding(seed) for seed in range(1001, 1211)}
    rows = [
        (seed, before + candidate + after, path)
        for seed, (candidate, before, after, path, _) in held_out.items()
    ]
    secrets_df = scan_secrets(create_corpus(spark, rows), model, path="source")
    reported_ids = {
        row.doc_id
        for row in secrets_df.collect()
        if row.secret == held_out[row.doc_id][0]
    }
    misclassified = [
        seed % 7
        for seed, (*_, is_secret) in held_out.items()
        if (seed in reported_ids) != is_secret
    ]
    assert all(misclassified.count(finding_type) <= 2 for finding_type in range(7))
    assert "Python" not in get_physical_plan(
        secrets_df
    ) and "UDF" not in get_physical_plan(secrets_df)


def test_edge_case_rows_are_fully_scanned_and_redacted_in_place(spark, model):
    secret = finding(7)[0]
    secret_rows = [
        (None, f"{LONG_TEXT} token = {secret}", None),
        *[(9, f"token = {secret} é", "a")] * 2,
    ]
    documents = create_corpus(spark, EDGE_CASE_ROWS + secret_rows)
    expected = [
        (doc_id, text.index(secret), len(secret), secret)
        for doc_id, text, _ in secret_rows
    ]
    assert_same_rows(
        scan_secrets(documents, model, path="source").drop("probability"), expected
    )
    redacted_rows = [
        (doc_id, text.replace(secret, "[SECRET]"), source)
        for doc_id, text, source in secret_rows
    ]
    assert_same_rows(
        redact_secrets(documents, model),
        create_corpus(spark, EDGE_CASE_ROWS + redacted_rows),
    )


def test_frequent_words_use_document_frequency(spark):
    documents = create_corpus_from_texts(
        spark, ["Two, two two one", "one of three", None, "one three"]
    )
    assert get_frequent_words(documents, 2) == ["one", "three"]


def test_empty_training_set_reports_every_candidate(spark):
    untrained_model = train_secret_model(create_df(spark, FINDINGS_SCHEMA, []))
    assert_same_rows(
        scan_secrets(create_corpus_from_texts(spark, ["a" * 16]), untrained_model),
        [(0, 0, 16, "a" * 16, 1.0)],
    )
    assert scan_secrets(create_corpus(spark, []), untrained_model).isEmpty()
    assert redact_secrets(create_corpus(spark, []), untrained_model).isEmpty()


def test_any_value_after_keyword_is_candidate_and_other_min_lengths_are_configurable(
    spark,
):
    keyword_templates = [
        "password=%s",
        "--db-password %s",
        "Password:" + " " * 500 + "%s",
        '{"apiKey" => "%s"}',
        "x://me:%s@h",
    ]
    documents = create_corpus_from_texts(
        spark, [template % "x7" for template in (*keyword_templates, "colour=%s", "%s")]
    )
    expected = [
        (doc_id, template.index("%s"), "x7")
        for doc_id, template in enumerate(keyword_templates)
    ]
    assert_same_rows(
        find_candidates(documents).select("document.doc_id", "start", "candidate"),
        expected,
    )
    assert (
        find_candidates(documents, floors=MinCandidateLengths(assigned=2, bare=2))
        .filter("candidate = 'x7'")
        .count()
        == 7
    )


def test_candidates_and_features_match_python_reference(spark):
    rng = Random(0)
    fragments = [
        " ",
        "  ",
        "=",
        ": ",
        '"',
        "é",
        "\n",
        "token",
        "--key",
        "userName",
        "aB3-x_9Zq+77",
        "0ff1ce",
        "://u:",
        "@",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(200)]
    prefix_pattern = regex.compile(
        r"""(://[\w.%-]*:|-[\w-]+ +"?|"? *(=>|:=|[=:]) *"?)?""", regex.ASCII
    )

    def compute_features(candidate: str) -> dict[str, float]:
        def count_transitions(charset_a: str, charset_b: str) -> int:
            return sum(
                (a in charset_a and b in charset_b)
                or (a in charset_b and b in charset_a)
                for a, b in pairwise(candidate)
            )

        word_offsets = (
            (offset, word) for word in COMMON_WORDS for offset in range(len(candidate))
        )
        spans = (
            range(n, n + len(word))
            for n, word in word_offsets
            if candidate.lower().startswith(word, n)
        )
        counts = dict(
            digit_share=sum(map(str.isdigit, candidate)),
            capital_share=sum(map(str.isupper, candidate)),
            hex_share=sum(character in string.hexdigits for character in candidate),
            digit_transitions=count_transitions(string.digits, string.ascii_letters),
            case_transitions=count_transitions(
                string.ascii_lowercase, string.ascii_uppercase
            ),
            symbol_transitions=count_transitions(
                string.ascii_letters + string.digits, string.punctuation
            ),
            repeats=sum(a == b for a, b in pairwise(candidate)),
            dictionary_coverage=len(set().union(*spans)),
        )
        return {name: count / len(candidate) for name, count in counts.items()}

    expected = []
    for doc_id, text in enumerate(texts):
        for match in regex.finditer(MinCandidateLengths().pattern(), text, regex.ASCII):
            candidate = match[0][prefix_pattern.match(match[0]).end() :]
            expected.append(
                (
                    doc_id,
                    match.end() - len(candidate),
                    candidate,
                    *compute_features(candidate).values(),
                )
            )
    features_df = find_candidates(create_corpus_from_texts(spark, texts)).withColumns(
        build_features(COMMON_WORDS)
    )
    assert len(expected) > 500
    assert_same_rows(
        features_df.select(
            "document.doc_id", "start", "candidate", *compute_features("x")
        ),
        expected,
    )


@pytest.fixture(scope="module")
def starters(spark, small_sample_dir):
    return materialise(
        generate_synthetic_findings(
            spark.read.parquet(f"{small_sample_dir}/documents.parquet")
        )
    )


def test_model_generalises_to_held_out_families(spark, starters):
    outcomes = []
    for fold in range(3):
        is_held_out = col("family").isin(list(FINDING_FAMILIES)[fold::3])
        model = train_secret_model(starters.filter(~is_held_out))
        outcomes += (
            score_candidates(starters.filter(is_held_out), model)
            .selectExpr("is_secret", "probability >= 0.5")
            .collect()
        )
    true_positives = outcomes.count((True, True))
    precision, recall = (
        true_positives / (true_positives + outcomes.count(error))
        for error in ((False, True), (True, False))
    )
    print(f"precision {precision:.3f}, recall {recall:.3f}")
    assert precision >= 0.8 and recall >= 0.8


def test_random_strings_are_classified_by_context(spark, starters):
    templates = {
        ("password=%s", 7): True,
        ("login --password %s --verbose", 14): True,
        ("password:        %s", 12): True,
        ("mongodb+srv://admin:%s@cluster.example:27017/shop", 12): True,
        ("![logo](data:image/gif;base64,%s==)", 120): False,
        ("Your order no. %s has shipped", 18): False,
        ("https://clips.example/play?clip=%s&t=42", 11): False,
    }
    rng = Random(0)
    cases = [
        (
            template
            % "".join(rng.choices(string.ascii_letters + string.digits, k=length)),
            is_secret,
        )
        for (template, length), is_secret in templates.items()
        for _ in range(20)
    ]
    secrets_df = scan_secrets(
        create_corpus_from_texts(spark, [text for text, _ in cases]),
        train_secret_model(starters),
    )
    reported_ids = {row.doc_id for row in secrets_df.collect()}
    misclassified = [
        doc_id // 20
        for doc_id, (_, is_secret) in enumerate(cases)
        if (doc_id in reported_ids) != is_secret
    ]
    assert max(map(misclassified.count, range(len(templates)))) <= 2, misclassified


def test_scan_has_high_precision_and_recall_on_sample_documents(
    spark, large_sample_dir
):
    credential_pattern = (
        r'(?<=token = ")[0-9a-f]{40}|(?<=password=)[0-9a-f]{18}|AKIA[0-9A-Z]{16}'
    )
    table = pq.read_table(
        f"{large_sample_dir}/documents.parquet", columns=["doc_id", "text"]
    )
    texts = dict(zip(*table.to_pydict().values()))
    rows = document_secrets(spark, large_sample_dir).collect()
    assert all(
        texts[row.doc_id][row.start : row.start + row.length] == row.secret
        for row in rows
    )
    detected = {(row.doc_id, row.start) for row in rows}
    expected = {
        (doc_id, match.start())
        for doc_id, text in texts.items()
        for match in re.finditer(credential_pattern, text, re.I)
    }
    assert len(expected & detected) >= 0.98 * max(len(expected), len(detected)) > 0
