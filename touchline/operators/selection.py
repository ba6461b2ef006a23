"""Column selection, row filtering and union helpers for match tables."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull
from pyspark.sql.types import NumericType

MAX_FILTERED_IDS = 1000


def column_group(
    df: DataFrame,
    prefixes: Sequence[str] = ("",),
    suffixes: Sequence[str] = ("",),
    except_prefixes: Sequence[str] = (),
    numeric_only: bool = False,
) -> list[str]:
    """Return the column names that match the prefix and suffix filters, in schema order."""
    return [
        field.name
        for field in df.schema
        if field.name.startswith(tuple(prefixes))
        and field.name.endswith(tuple(suffixes))
        and not field.name.startswith(tuple(except_prefixes))
        and (isinstance(field.dataType, NumericType) or not numeric_only)
    ]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that is not a substring of any lowercased column name."""
    while any(name in column.lower() for column in df.columns):
        name += "_"
    return name


def filter_odds_range(
    df: DataFrame,
    column: str,
    min_odds: Column | float | None = None,
    max_odds: Column | float | None = None,
) -> DataFrame:
    """Keep the rows whose odds are within the optional, inclusive bounds."""
    if min_odds is not None:
        df = df.filter(col(column) >= min_odds)
    if max_odds is not None:
        df = df.filter(col(column) <= max_odds)
    return df


def in_leagues(leagues: Sequence[str]) -> Column:
    """Return whether a row's league is in ``leagues``. A null league yields false, not null."""
    return isnotnull("league") & col("league").isin(list(leagues))


def exclude_leagues(df: DataFrame, leagues: Sequence[str]) -> DataFrame:
    """Filter out the given leagues, keeping rows with a null league."""
    return df.filter(~in_leagues(leagues))


def lookup_matches(matches: DataFrame, **filters) -> DataFrame:
    """Filter matches by exact column values, e.g. ``league="Crown League"``."""
    for column, value in filters.items():
        matches = matches.filter(col(column) == value)
    return matches


def find_by_id(matches: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the matches whose ``match_id`` is in ``ids``.

    Small ID sets are pushed down as a filter so that Parquet can skip row groups. Larger sets
    would touch most row groups anyway, so they use a semi join.
    """
    collected_ids = [
        row.match_id for row in ids.select("match_id").take(MAX_FILTERED_IDS + 1)
    ]
    if len(collected_ids) <= MAX_FILTERED_IDS:
        return matches.filter(col("match_id").isin(collected_ids))
    return matches.join(ids, "match_id", "semi")


def list_seasons(matches: DataFrame) -> list[str]:
    """Return the distinct seasons, oldest first."""
    return sorted(row.season for row in matches.select("season").distinct().collect())


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
