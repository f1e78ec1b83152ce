"""Detect credentials in text using only DataFrame operations.

A high-recall regex extracts every string that could be a credential. A random forest trained on labelled findings
then filters out the false positives: long words, identifiers, checksums, placeholders and test values. Its features
are the candidate's length, character transitions, dictionary coverage, file path and surrounding words.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    left,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    right,
    size,
    sort_array,
    split,
    struct,
    substr,
    xxhash64,
)

from trackdelta.llm.corpus import document_key, text_or_empty
from trackdelta.llm.forest import train_random_forest
from trackdelta.operators.joins import lookup_join
from trackdelta.sources.scratch import materialise, materialise_with_metrics

_CONTEXT_CHARS = 48
_SHORTEST_WORD, _LONGEST_WORD = 3, 12

# Key and token prefixes of widely used services.
VENDOR_PREFIXES = (
    "AKIA",
    "ASIA",
    "AIza",
    "eyJ",
    "ghp_",
    "gho_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)

# Keywords that indicate a credential, another kind of random-looking string, or a placeholder.
_SECRET_KEYWORDS = "password|passphrase|passwd|pass|pwd|secret|token|key|auth(?!or)|bearer|credentials?"
_NON_SECRET_KEYWORDS = r"sha\d|md5|hash|checksum|digest|commit|revision|uuid|etag|integrity|version|(?<![a-z])id(?![a-z])"
_PLACEHOLDER_KEYWORDS = "example|sample|dummy|fake|placeholder"

# Path patterns for tests and documentation, config files, and generated files.
_SAMPLE_PATH_PATTERN = r"test|spec|fixture|mock|example|sample|(^|/)docs?/|readme"
_CONFIG_PATH_PATTERN = (
    r"\.env|config|settings|credential|secret|deploy|\.(ya?ml|ini|toml|properties)$"
)
_GENERATED_PATH_PATTERN = r"[.-]lock|\.sum$|\.min\.|vendor/|node_modules/"

# Words commonly found in placeholders and identifiers.
COMMON_WORDS = tuple("""
    access account admin api application auth change class client config connection create data database default
    dummy enter environment example factory false file get handler here hidden index insert key list local main
    manager message name none null number object password path placeholder private provider public redacted replace
    request required response sample secret server service session set string test the this todo token true type
    undefined update user value xxx your
    """.split())

# Patterns that can precede a value: a URL username, a CLI option or auth scheme that takes a credential, an assignment.
_URL_USER_PATTERN = r"://[\w.%-]*+:"
_CLI_OPTION_PATTERN = (
    rf"""(?:(?<![\w-])-[\w-]++(?<=(?i:{_SECRET_KEYWORDS}))|[Bb]earer)[ \t]++["']?"""
)
_ASSIGNMENT_PATTERN = r"""(?:=>|:=|[=:])[ \t]*+["']?"""
_KEY_SUFFIX_PATTERN = r"""["']?[ \t]*+"""
_VALUE_CHARS = r"!#-%*+\-/0-9@A-Z^_a-z~"


@dataclass(frozen=True)
class MinCandidateLengths:
    """Minimum lengths of candidates with no preceding secret keyword. After a keyword, any length matches."""

    assigned: int = 8
    bare: int = 16

    def pattern(self) -> str:
        value = rf"(?!//)[{_VALUE_CHARS}.?]*[{_VALUE_CHARS}]"
        keyword_assignment = rf"(?<=\w)(?={_KEY_SUFFIX_PATTERN}[=:])(?<=(?i:{_SECRET_KEYWORDS})){_KEY_SUFFIX_PATTERN}{_ASSIGNMENT_PATTERN}"
        generic_assignment = rf"{_ASSIGNMENT_PATTERN}(?=[{_VALUE_CHARS}.?]{{{self.assigned - 1},}}[{_VALUE_CHARS}])"
        token = (
            rf"(?<![\w+/-])[\w+/-]{{{self.bare},}}+(?:\.[\w-]{{{self.bare},}}+){{0,2}}"
        )
        trailing_assignment = rf"""[ \t]*+[=:][ \t]*+[\w"']"""
        alternatives = rf"{_URL_USER_PATTERN}[^\s@/]++(?=@)|(?:{keyword_assignment}|{_CLI_OPTION_PATTERN}|{generic_assignment}){value}|{token}(?!{trailing_assignment})"
        return rf"(?:{alternatives})(?:={{1,2}}(?![\w=]))?"


@dataclass(frozen=True)
class SecretModel:
    dictionary: tuple[str, ...]
    forest: str
    """SQL expression for the probability that a candidate is a secret."""


def find_candidates(
    documents: DataFrame,
    path: str | None = None,
    floors: MinCandidateLengths = MinCandidateLengths(),
) -> DataFrame:
    """Extract every ``candidate`` from each full text, with its ``document`` key, 0-based ``start`` character offset,
    the context ``before`` and ``after`` it, and the document's ``path``, read from the given column if there is one.
    """
    document_matches = documents.select(
        monotonically_increasing_id().alias("row"),
        document_key().alias("document"),
        (col(path) if path else lit(None)).cast("string").alias("path"),
        regexp_extract_all(text_or_empty(), lit(floors.pattern()), 0).alias("match"),
        split(text_or_empty(), floors.pattern()).alias("gap"),
    ).withColumn("next_gap", F.slice("gap", 2, size("match")))
    parts = posexplode(arrays_zip("gap", "match", "next_gap")).alias("number", "part")
    matches = (
        document_matches.select("row", "document", "path", parts)
        .select("*", "part.*")
        .filter("match IS NOT NULL")
    )
    prefix = regexp_extract(
        "match",
        f"^(?:{_URL_USER_PATTERN}|{_CLI_OPTION_PATTERN}|{_KEY_SUFFIX_PATTERN}{_ASSIGNMENT_PATTERN})",
        0,
    )
    # Collapse whitespace so that padding cannot push a value's key out of the context window.
    before = concat("gap", regexp_replace(prefix, r"[ \t]+", " "))
    candidates = matches.select(
        "row",
        "number",
        "document",
        "path",
        substr("match", F.length(prefix) + 1).alias("candidate"),
        right(before, lit(_CONTEXT_CHARS)).alias("before"),
        left("next_gap", lit(_CONTEXT_CHARS)).alias("after"),
        (F.length("gap") + F.length("match")).alias("advance"),
    )
    start = F.sum("advance").over(
        Window.partitionBy("row").orderBy("number")
    ) - F.length("candidate")
    return materialise(candidates).select(
        "document", start.alias("start"), "candidate", "before", "after", "path"
    )


def get_frequent_words(documents: DataFrame, n_words: int = 2000) -> list[str]:
    """Return the top ``n_words`` by document frequency, for use as a dictionary of the corpus's languages."""
    words = documents.select(
        explode(array_distinct(split(lower(text_or_empty()), "[^a-z]+"))).alias("word")
    )
    counts = (
        words.filter(F.length("word").between(_SHORTEST_WORD, _LONGEST_WORD))
        .groupBy("word")
        .count()
    )
    return [
        row.word
        for row in counts.orderBy(desc("count"), "word").limit(n_words).collect()
    ]


def _count_dictionary_chars(dictionary: Iterable[str]) -> Column:
    """Count the candidate's characters that are covered by a word in ``dictionary``."""
    words = ", ".join(f"'{word}'" for word in ("", *dictionary))
    lengths = f"sequence({_SHORTEST_WORD}, least({_LONGEST_WORD}, length(run) - first))"
    longest_match = (
        f"array_max(filter({lengths}, n -> substring(run, first + 1, n) IN ({words})))"
    )
    spans = f"transform(sequence(0, length(run) - {_SHORTEST_WORD}), first -> sequence(first + 1, first + {longest_match}))"
    n_covered = f"size(array_distinct(flatten(array_compact({spans}))))"
    letter_runs = (
        f"regexp_extract_all(lower(candidate), '[a-z]{{{_SHORTEST_WORD},64}}', 0)"
    )
    return expr(f"aggregate({letter_runs}, 0, (total, run) -> total + {n_covered})")


def build_features(dictionary: Iterable[str]) -> dict[str, Column]:
    """Build the numeric feature columns that the random forest uses to classify a candidate."""
    length = F.length("candidate")
    before, after, path = (
        lower(coalesce(name, lit(""))) for name in ("before", "after", "path")
    )
    previous_word = regexp_extract(before, r"([\w-]+)\W*$", 1)
    context = concat_ws(" ", before, after)

    is_url_password = before.rlike(f"{_URL_USER_PATTERN}$") & after.startswith("@")

    def match_ratio(pattern: str) -> Column:
        return regexp_count("candidate", lit(pattern)) / length

    features = {
        "length": length,
        "digit_share": match_ratio("[0-9]"),
        "capital_share": match_ratio("[A-Z]"),
        "hex_share": match_ratio("[0-9a-fA-F]"),
        "digit_transitions": match_ratio("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])"),
        "case_transitions": match_ratio("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "symbol_transitions": match_ratio(
            r"\p{Alnum}(?=\p{Punct})|\p{Punct}(?=\p{Alnum})"
        ),
        "repeats": match_ratio(r"(.)(?=\1)"),
        "dictionary_coverage": _count_dictionary_chars(dictionary) / length,
        "vendor_prefix": col("candidate").rlike(f"^({'|'.join(VENDOR_PREFIXES)})"),
        "sample_path": path.rlike(_SAMPLE_PATH_PATTERN),
        "settings_path": path.rlike(_CONFIG_PATH_PATTERN),
        "generated_path": path.rlike(_GENERATED_PATH_PATTERN),
        "assigned": before.rlike(f"{_ASSIGNMENT_PATTERN}$"),
        "follows_secret_cue": previous_word.rlike(_SECRET_KEYWORDS) | is_url_password,
        "follows_harmless_cue": previous_word.rlike(_NON_SECRET_KEYWORDS),
        "is_called": after.startswith("("),
        "near_secret_cue": context.rlike(_SECRET_KEYWORDS),
        "near_sample_cue": context.rlike(_PLACEHOLDER_KEYWORDS),
    }
    return {name: value.cast("double") for name, value in features.items()}


def train_secret_model(
    findings: DataFrame,
    dictionary: Iterable[str] = COMMON_WORDS,
    max_examples: int = 10_000,
    n_trees: int = 32,
    depth: int = 10,
    seed: int = 0,
) -> SecretModel:
    """Train on ``findings`` with columns ``candidate``, ``before``, ``after``, ``path`` and the label ``is_secret``.

    At most ``max_examples`` distinct findings are sampled by hash. Findings without a candidate or a label are
    dropped. If none remain, the model classifies every candidate as a secret.
    """
    words = tuple(
        sorted(
            {
                word
                for word in map(str.lower, dictionary)
                if re.fullmatch("[a-z]+", word)
            }
        )
    )
    features = build_features(words)
    labelled = findings.select(
        "candidate", "before", "after", "path", col("is_secret").cast("double")
    )
    labelled = labelled.filter("candidate != '' AND is_secret IS NOT NULL").distinct()
    sample = labelled.orderBy(xxhash64(lit(seed), *labelled.columns)).limit(
        max_examples
    )
    with_features = sample.withColumns(features).select(*features, "is_secret")
    examples, metrics = materialise_with_metrics(with_features, count=count("*"))
    forest = (
        train_random_forest(examples, list(features), "is_secret", n_trees, depth, seed)
        if metrics["count"]
        else "1D"
    )
    return SecretModel(words, forest)


def score_candidates(candidates: DataFrame, model: SecretModel) -> DataFrame:
    """Add the feature columns and the ``probability`` of being a secret to candidates or findings."""
    with_features = candidates.withColumns(build_features(model.dictionary))
    # The explode blocks predicate pushdown, which would inline the features and recompute them at every tree split.
    return with_features.withColumn("probability", explode(array(expr(model.forest))))


def _detect_secrets(
    documents: DataFrame,
    model: SecretModel,
    path: str | None,
    threshold: float,
    floors: MinCandidateLengths,
) -> DataFrame:
    return score_candidates(find_candidates(documents, path, floors), model).filter(
        col("probability") >= threshold
    )


def scan_secrets(
    documents: DataFrame,
    model: SecretModel,
    path: str | None = None,
    threshold: float = 0.5,
    floors: MinCandidateLengths = MinCandidateLengths(),
) -> DataFrame:
    """Return one row per secret: ``doc_id``, ``start`` and ``length`` in characters, ``secret`` and ``probability``.

    Texts are never truncated; null and empty texts yield no findings. ``path`` names a nullable column holding the
    document's path. Every row is scanned, including duplicates and rows without an id. No other columns are read,
    and empty input yields an empty result.
    """
    return _detect_secrets(documents, model, path, threshold, floors).select(
        "document.doc_id",
        "start",
        col("length").cast("bigint"),
        col("candidate").alias("secret"),
        "probability",
    )


def redact_secrets(
    documents: DataFrame,
    model: SecretModel,
    path: str | None = None,
    threshold: float = 0.5,
    floors: MinCandidateLengths = MinCandidateLengths(),
    mask: str = "[SECRET]",
) -> DataFrame:
    """Replace every occurrence of a secret detected in a text with ``mask``, keeping all rows and columns.

    Null texts stay null, duplicate rows are preserved, and empty input yields an empty result.
    """
    longest_first = sort_array(collect_set(struct("length", "candidate")), asc=False)[
        "candidate"
    ]
    secrets = _detect_secrets(documents, model, path, threshold, floors)
    secrets = secrets.groupBy("document").agg(longest_first.alias("secrets"))
    keyed_documents = documents.select(
        document_key().alias("document"), struct("*").alias("columns")
    )
    secrets_or_empty = coalesce("secrets", array())
    masked_text = aggregate(
        secrets_or_empty,
        col("columns.text"),
        lambda text, secret: replace(text, secret, lit(mask)),
    )
    redacted = lookup_join(keyed_documents, secrets, "document", "left").select(
        col("columns").withField("text", masked_text).alias("row")
    )
    return redacted.select("row.*")
