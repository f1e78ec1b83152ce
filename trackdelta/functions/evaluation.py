"""Helpers that prevent Spark from re-evaluating an expensive expression at every reference."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, inline, transform


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row however often ``func`` references it."""
    return transform(array(value), func)[0]


def without_codegen(value: Column) -> Column:
    """Wrap ``value`` so that the enclosing ``select`` is excluded from whole-stage code generation.

    Whole-stage codegen computes all columns in one method, and the JVM does not JIT-compile methods over 8,000 bytes.
    """
    return evaluate_once(value, lambda x: x)


def expand_struct(struct: Column) -> Column:
    """Expand a struct into columns in a ``select``, so downstream filters read its fields without recomputing them."""
    return inline(array(struct))
