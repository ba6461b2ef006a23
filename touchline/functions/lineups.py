"""Expressions for parsing formations and the dash-separated player ratings of each line."""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_insert,
    array_repeat,
    array_size,
    coalesce,
    concat,
    concat_ws,
    element_at,
    least,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    shiftright,
    split,
    struct,
    when,
    zip_with,
)

from touchline.functions.expressions import bind
from touchline.functions.text import WHITESPACE, DIGITS, UNSIGNED_NUMBER, parse_number
from touchline.schema import LINEUP_SLOTS

FORMATION_GROUPS = ("offensive", "defensive", "balanced")

_FORMATION_PATTERN = (
    rf"\A{WHITESPACE}{DIGITS}{WHITESPACE}(?:-{WHITESPACE}{DIGITS}{WHITESPACE})*+\z"
)
_RATING_PATTERN = rf"(?<![^-]){WHITESPACE}(\+?{UNSIGNED_NUMBER}){WHITESPACE}(?![^-])"
_ALL_RATINGS_PATTERN = (
    rf"\A{UNSIGNED_NUMBER}(?:-{UNSIGNED_NUMBER}){{{LINEUP_SLOTS - 1}}}\z"
)


def is_formation(formation: Column) -> Column:
    return formation.rlike(_FORMATION_PATTERN)


def parse_formation(formation: Column) -> Column:
    """Parse outfield line sizes, e.g. ``4 - 4 - 2`` to [4, 4, 2]; return null if malformed."""
    counts = regexp_extract_all(formation, lit(DIGITS), 0).cast("array<int>")
    return when(is_formation(formation), counts)


def formation_group(formation: Column) -> Column:
    """Classify a formation as one of the ``FORMATION_GROUPS``.

    Return null unless it has ten outfield players in at least two lines.
    """
    offensive, defensive, balanced = FORMATION_GROUPS

    def classify(counts: Column) -> Column:
        num_players = aggregate(
            counts, lit(0).cast("bigint"), lambda acc, count: acc + count
        )
        defenders = element_at(counts, 1)
        forwards = element_at(counts, -1)
        group = when(defenders >= 5, defensive).when(
            (defenders <= 3) | (forwards >= 3), offensive
        )
        return when(
            (F.size(counts) > 1) & (num_players == LINEUP_SLOTS - 1),
            group.otherwise(balanced),
        )

    return bind(parse_formation(formation), classify)


def parse_ratings(line: Column) -> Column:
    """Extract the numeric ratings from a line such as ``6.1-b/o-7``."""
    return regexp_extract_all(line, lit(_RATING_PATTERN), 1).cast("array<double>")


def _remove_char(text: Column, character: str) -> Column:
    return replace(text, lit(character))


def _zeros(count: Column | int) -> Column:
    return array_repeat(lit(0.0), count)


def _lineup_segment(found_count: Column, players: Column) -> Column:
    return struct(
        found_count.cast("bigint").alias("found_count"), players.alias("players")
    )


def _outfield_line(count: Column, ratings: Column) -> Column:
    size = F.size(ratings)
    padded_ratings = array_insert(ratings, shiftright(size, 1) + 1, lit(0.0))
    return (
        when(
            ratings.isNull(),
            _lineup_segment(count, _zeros(least(count, lit(LINEUP_SLOTS)))),
        )
        .when(size < count, _lineup_segment(size + 1, padded_ratings))
        .otherwise(_lineup_segment(size, ratings))
    )


def _is_fully_rated(formation: Column, lines: Sequence[Column]) -> Column:
    """Check that the lines hold exactly eleven unsigned numbers, grouped to match the formation."""
    goalkeeper, *outfield = lines
    sizes = (
        octet_length(line) - octet_length(_remove_char(line, "-")) + 1
        for line in outfield
    )
    conditions = [
        ~goalkeeper.contains("-"),
        *(
            prev_line.isNotNull() | next_line.isNull()
            for prev_line, next_line in pairwise(outfield)
        ),
        concat_ws("-", *(size.cast("string") for size in sizes))
        == _remove_char(formation, " "),
        is_formation(formation),
        concat_ws("-", *lines).rlike(_ALL_RATINGS_PATTERN),
    ]
    return reduce(and_, conditions)


def expand_lineup(formation: Column, lines: Sequence[Column]) -> Column:
    """Expand a team's rating lines, goalkeeper first, into the eleven lineup slots.

    The stored lines omit unrated players, so a line shorter than the formation specifies gets a
    single 0 inserted in the middle, and a missing line is zero-filled. Return a struct of
    ``players``, truncated or zero-padded to eleven, and ``found_count``, the length before
    resizing. The result is null if the goalkeeper line is missing or the formation can't be parsed.
    """
    goalkeeper, *outfield = lines
    counts = parse_formation(formation)
    ratings = F.slice(array(*map(parse_ratings, outfield)), 1, array_size(counts))
    repaired_lineup = aggregate(
        zip_with(counts, ratings, _outfield_line),
        _lineup_segment(lit(1), array(coalesce(parse_number(goalkeeper), lit(0.0)))),
        lambda acc, line: _lineup_segment(
            acc["found_count"] + line["found_count"],
            concat(acc["players"], line["players"]),
        ),
        lambda acc: _lineup_segment(
            acc["found_count"],
            F.slice(concat(acc["players"], _zeros(LINEUP_SLOTS)), 1, LINEUP_SLOTS),
        ),
    )
    # Higher-order array functions are interpreted (no codegen), so just split fully rated lineups.
    split_ratings = split(concat_ws("-", *lines), "-").cast("array<double>")
    fast_path = when(
        _is_fully_rated(formation, lines),
        _lineup_segment(lit(LINEUP_SLOTS), split_ratings),
    )
    return when(goalkeeper.isNotNull(), fast_path.otherwise(repaired_lineup))
