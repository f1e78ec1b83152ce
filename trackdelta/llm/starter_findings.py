"""Synthetic labelled findings to bootstrap the secret scanner until reviewed findings are available.

Generated strings with known labels are embedded in corpus passages, so the model also learns the corpus's ordinary
text. Most non-secret families look just as random as credentials and differ only in their context.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    base64,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    contains,
    create_map,
    explode,
    format_string,
    get,
    greatest,
    initcap,
    left,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    sha2,
    size,
    translate,
    unhex,
    upper,
    xxhash64,
)

from trackdelta.llm.corpus import document_key, text_or_empty
from trackdelta.llm.secret_scan import VENDOR_PREFIXES, find_candidates
from trackdelta.sources.scratch import materialise

_PRODUCTION_PATHS = (
    "config/production.yml",
    ".env",
    "deploy/run.sh",
    "src/client.py",
    None,
    None,
    None,
)
_SAMPLE_PATHS = ("tests/fixtures/login.py", "docs/setup.md", "examples/start.js")
_ALL_PATHS = (
    "package-lock.json",
    "go.sum",
    *_PRODUCTION_PATHS,
    *_SAMPLE_PATHS,
    None,
    None,
)

_KEY_TEMPLATES = (
    'token = "%s"',
    "api_key: %s",
    "SECRET_KEY='%s'",
    '"clientSecret": "%s",',
    "export AUTH_TOKEN=%s",
)
_PASSWORD_TEMPLATES = (
    "password=%s",
    "db_pass = '%s'",
    "Password:      %s",
    '"passwd": "%s"',
    "PWD=%s;",
)
_CLI_FLAG_TEMPLATES = ("--password %s", "--api-key %s", '--token "%s"', "-pass %s")
_LABEL_TEMPLATES = ("%s", "%s", "name: %s", 'class = "%s"', "contact: %s", "author: %s")


class FindingFamily(NamedTuple):
    is_secret: bool
    values: tuple[str, ...]
    """Value types to sample from, as keys of :func:`_generate_values`."""
    templates: tuple[str, ...]
    paths: tuple[str | None, ...] = _ALL_PATHS


FINDING_FAMILIES = {
    "assigned keys": FindingFamily(
        True, ("hex", "mixed", "base64", "uuid"), _KEY_TEMPLATES, _PRODUCTION_PATHS
    ),
    "generated passwords": FindingFamily(
        True, ("short", "hex", "mixed"), _PASSWORD_TEMPLATES, _PRODUCTION_PATHS
    ),
    "chosen passwords": FindingFamily(
        True,
        ("chosen",),
        (*_PASSWORD_TEMPLATES, *_KEY_TEMPLATES[:2]),
        _PRODUCTION_PATHS,
    ),
    "command lines": FindingFamily(
        True, ("short", "mixed", "chosen"), _CLI_FLAG_TEMPLATES, _PRODUCTION_PATHS
    ),
    "headers": FindingFamily(
        True,
        ("mixed", "base64"),
        ("Authorization: Bearer %s", "X-Api-Key: %s"),
        _PRODUCTION_PATHS,
    ),
    "connection strings": FindingFamily(
        True,
        ("short", "mixed", "chosen"),
        ("postgres://app:%s@db.example/x", "redis://:%s@cache.example"),
        _PRODUCTION_PATHS,
    ),
    "keys in addresses": FindingFamily(
        True,
        ("hex", "mixed"),
        ("https://api.example/v1?access_token=%s&n=1",),
        _PRODUCTION_PATHS,
    ),
    "vendor keys": FindingFamily(
        True,
        ("vendor",),
        ("%s", "%s", "value: %s", *_KEY_TEMPLATES[:2]),
        _PRODUCTION_PATHS,
    ),
    "vendor key ids": FindingFamily(
        True, ("vendor_id",), ("%s", "%s", "access_key_id = %s"), _PRODUCTION_PATHS
    ),
    "examples": FindingFamily(
        False,
        ("short", "hex", "mixed"),
        tuple(f"for example {t}" for t in _KEY_TEMPLATES),
        _SAMPLE_PATHS,
    ),
    "test fixtures": FindingFamily(
        False, ("short", "chosen", "mixed"), _PASSWORD_TEMPLATES, _SAMPLE_PATHS
    ),
    "placeholders": FindingFamily(
        False,
        ("placeholder",),
        (
            *_KEY_TEMPLATES,
            *_PASSWORD_TEMPLATES,
            *_CLI_FLAG_TEMPLATES,
            "mysql://me:%s@db.example",
        ),
    ),
    "variables": FindingFamily(
        False,
        ("variable",),
        ("password = %s", "token=%s", "key = %s(user)", "--password %s"),
    ),
    "prose after cues": FindingFamily(
        False,
        ("word",),
        ("the key: %s", "Password: %s", "a --token %s", "the bearer %s"),
    ),
    "checksums": FindingFamily(
        False,
        ("hex", "base64"),
        ("sha256: %s", "commit %s", 'integrity="%s"', "etag: %s", "%s"),
    ),
    "identifiers": FindingFamily(
        False,
        ("uuid", "mixed", "short", "hex"),
        ("request_id=%s", '"id": "%s"', "trace %s", "%s"),
    ),
    "references": FindingFamily(
        False,
        ("capitals", "mixed", "digits"),
        ("Order number: %s", "invoice %s", "ref=%s", "%s"),
    ),
    "addresses": FindingFamily(
        False,
        ("short", "mixed"),
        (
            "https://video.example/watch?v=%s",
            "https://files.example/d/%s/view",
            "?list=%s",
        ),
    ),
    "inline data": FindingFamily(
        False, ("base64", "blob"), ('src="data:image/png;base64,%s"', "data: %s", "%s")
    ),
    "long words": FindingFamily(False, ("compound",), _LABEL_TEMPLATES),
    "names in code": FindingFamily(False, ("name",), _LABEL_TEMPLATES),
}

_PLACEHOLDERS = "your_api_key_here changeme xxxxxxxxxxxxxxxx REPLACE_WITH_TOKEN ******** undefined password null true 0"


def _random_int(n: Column | int, salt: str) -> Column:
    return pmod(xxhash64("seed", lit(salt)), lit(n)).cast("int")


def _random_choice(salt: str, *options: Column | str | None) -> Column:
    return get(array(*map(lit, options)), _random_int(len(options), salt))


def _generate_values() -> dict[str, Column]:
    """Return a synthetic string expression for each value type."""
    digest = sha2(col("seed").cast("string"), 512)
    encoded = regexp_replace(base64(unhex(digest)), r"[\s=]", "")
    alphanumeric = translate(encoded, "+/", "")
    digits = translate(digest, "abcdef", "")
    words = [coalesce(get("words", index), lit("word")) for index in range(6)]

    def random_prefix(characters: Column, min_length: int, max_length: int) -> Column:
        return left(
            characters, min_length + _random_int(max_length - min_length + 1, "length")
        )

    compound = random_prefix(concat(*words), 16, 28)
    key_id = upper(random_prefix(alphanumeric, 16, 16))
    random_case_word = _random_choice("case", words[0], initcap(words[0]))
    return {
        "short": random_prefix(alphanumeric, 6, 15),
        "mixed": random_prefix(alphanumeric, 16, 44),
        "hex": random_prefix(digest, 12, 64),
        "digits": random_prefix(digits, 8, 19),
        "capitals": upper(random_prefix(alphanumeric, 8, 24)),
        "base64": concat(
            random_prefix(encoded, 22, 60), _random_choice("padding", "", "=", "==")
        ),
        "blob": random_prefix(concat(encoded, reverse(encoded)), 60, 170),
        "uuid": regexp_replace(
            digest, "^(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
        ),
        "vendor": concat(
            _random_choice("vendor", *VENDOR_PREFIXES),
            random_prefix(alphanumeric, 20, 48),
        ),
        "vendor_id": concat(
            _random_choice("vendor", *filter(str.isupper, VENDOR_PREFIXES)), key_id
        ),
        "chosen": concat(
            random_case_word,
            random_prefix(digits, 1, 4),
            _random_choice("end", "", "!"),
        ),
        "placeholder": _random_choice("placeholder", *_PLACEHOLDERS.split()),
        "variable": _random_choice(
            "variable",
            concat(lit("self."), lower(words[0])),
            concat(lit("$"), upper(concat_ws("_", *words[:2]))),
            concat(lit("get"), initcap(words[0])),
        ),
        "word": words[0],
        "compound": _random_choice(
            "case", lower(compound), lower(compound), initcap(compound), upper(compound)
        ),
        "name": _random_choice(
            "name",
            concat(*map(initcap, words[:4])),
            concat_ws("_", *words[:4]),
            concat_ws("/", *words[:3], random_prefix(digits, 1, 6)),
            format_string("%s-%s.0", words[0], random_prefix(digits, 1, 1)),
            format_string("%s.%s@%s.example", *words[:3]),
        ),
    }


def generate_synthetic_findings(
    documents: DataFrame, n_documents: int = 500
) -> DataFrame:
    """Generate a finding per ``family``, labelled with ``is_secret``, for each of ``n_documents`` sampled by hash.

    Each value is embedded in a 12-word passage and extracted with :func:`find_candidates`, as in a real scan.
    """
    seeded = documents.select(
        xxhash64(document_key()).alias("seed"), text_or_empty().alias("text")
    )
    sampled = seeded.join(
        broadcast(seeded.select("seed").distinct().orderBy("seed").limit(n_documents)),
        "seed",
    )
    tokenized = sampled.select(
        "seed", regexp_extract_all("text", lit("[A-Za-z]{3,12}"), 0).alias("words")
    )
    start = pmod("seed", greatest(size("words") - 11, lit(1))).cast("int") + 1
    passages = materialise(
        tokenized.select("seed", F.slice("words", start, 12).alias("words")).distinct()
    )

    def sample_family_field(field: str) -> Column:
        options_by_family = create_map(
            *(
                lit(x)
                for name, family in FINDING_FAMILIES.items()
                for x in (name, list(getattr(family, field)))
            )
        )
        options = options_by_family[col("family")]
        return get(options, _random_int(size(options), field))

    seeded = passages.withColumn("family", explode(lit(list(FINDING_FAMILIES))))
    reseeded = seeded.withColumn("seed", xxhash64("seed", "family"))
    value = create_map(
        *(lit(part) for pair in _generate_values().items() for part in pair)
    )[sample_family_field("values")]
    examples = materialise(
        reseeded.withColumns(
            {
                "value": value,
                "template": sample_family_field("templates"),
                "path": sample_family_field("paths"),
            }
        )
    )
    phrase = replace("template", lit("%s"), "value")
    text = concat_ws(" ", F.slice("words", 1, 6), phrase, F.slice("words", 7, 6))
    candidates = find_candidates(
        examples.select(col("seed").alias("doc_id"), text.alias("text"), "path"), "path"
    )
    ground_truth = examples.select("seed", "family", "value")
    is_secret = col("family").isin(
        [name for name, family in FINDING_FAMILIES.items() if family.is_secret]
    )
    matches_injected_value = contains("candidate", "value") | contains(
        "value", "candidate"
    )
    return candidates.join(ground_truth, col("document.doc_id") == col("seed")).select(
        "family",
        "candidate",
        "before",
        "after",
        "path",
        (is_secret & matches_injected_value).alias("is_secret"),
    )
