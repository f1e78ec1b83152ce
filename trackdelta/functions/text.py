"""Text normalisation for matching names that differ only in formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    java_method,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    trim,
    when,
)

# Space, tab, line feed, carriage return, no-break space and ideographic space.
_WHITESPACE_PATTERN = r"[ \t\n\r\u00a0\u3000]+"

# Matches a title's edition suffix: an opening bracket, a dash followed by text, a volume number, or symbols such as ♪.
_EDITION_SUFFIX_PATTERN = r"(?s)(?<=\S)(?: ?[(\[【]| - | vol\. ?\d| ?\p{So}+$).*"


def tidy_spaces(text: Column) -> Column:
    """Collapse each run of whitespace to a single space and trim both ends."""
    return trim(regexp_replace(text, _WHITESPACE_PATTERN, " "))


def composed(text: Column, compatibility: bool = False) -> Column:
    """Normalise to Unicode NFC, or NFKC if ``compatibility`` is set, using the ICU library bundled with Spark."""
    normalised = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("compose"), text, lit(compatibility)
    )
    return when(text.isNotNull(), normalised)


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)


def folded(name: Column) -> Column:
    """Normalise a name's Unicode form, character width, case and whitespace."""
    return lower(tidy_spaces(composed(name, compatibility=True)))


def extract_base_title(normalised_name: Column) -> Column:
    """Return the song name without its edition suffix, or null if the result is empty."""
    return null_if_empty(regexp_replace(normalised_name, _EDITION_SUFFIX_PATTERN, ""))


def extract_edition_suffix(normalised_name: Column) -> Column:
    """Return the edition suffix of a song name, such as ``(live)``, or null if there is none."""
    return null_if_empty(
        trim(regexp_extract(normalised_name, _EDITION_SUFFIX_PATTERN, 0))
    )
