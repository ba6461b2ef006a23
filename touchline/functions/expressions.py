"""General-purpose helpers for building column expressions."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    call_function,
    coalesce,
    concat_ws,
    conv,
    explode,
    from_json,
    lit,
    md5,
    pmod,
    substring,
    transform,
    try_divide,
    try_element_at,
    when,
)


def bind(col: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to an expensive ``col``, evaluating it once however often it is referenced."""
    return transform(array(col), lambda x: func(x))[0]


def pushdown_barrier(col: Column) -> Column:
    """Wrap a column so that predicate pushdown can't inline its expression into later filters.

    Spark pushes a filter below a projection by substitution, but never below a generator.
    """
    return explode(array(col))


def collection_literal(value, data_type: str) -> Column:
    """Encode a list or dict as a single literal, far cheaper to build than one per element."""
    return from_json(lit(json.dumps(value)), data_type)


def quoted(name: str) -> str:
    """Quote and escape a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def count_where(
    array_col: Column | str, predicate: Callable[[Column], Column]
) -> Column:
    """Count the array elements that match the predicate; return 0 for a null array."""
    return coalesce(array_size(F.filter(array_col, predicate)), lit(0))


def last_where(
    array_col: Column | str, predicate: Callable[[Column], Column]
) -> Column:
    """Return the last array element that matches the predicate, or null if none does."""
    return try_element_at(F.filter(array_col, predicate), lit(-1))


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if either is null or the denominator is 0."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def rounded_quotient(dividend: Column, divisor: Column) -> Column:
    """Divide using exact integer arithmetic, rounding half up. ``divisor`` must be positive."""
    numerator = dividend * 2 + divisor
    denominator = divisor * 2
    return call_function("div", numerator - pmod(numerator, denominator), denominator)


def clip(col: Column, low: float, high: float) -> Column:
    """Clamp a column to a range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return when(col < low, low).when(col > high, high).otherwise(col)


def seeded_hash(seed: int, *key_cols: Column | str) -> Column:
    """Return a pseudorandom 60-bit integer that depends only on the seed and key columns.

    Unlike ``rand``, it is deterministic across row orderings and task retries.
    """
    digest = md5(concat_ws(":", lit(str(seed)), *key_cols))
    return conv(substring(digest, 1, 15), 16, 10).cast("bigint")
