"""Parse sections of a normalized match page into structs and arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    coalesce,
    concat,
    concat_ws,
    element_at,
    forall,
    get,
    isnotnull,
    lit,
    size,
    struct,
    substring_index,
    transform,
    try_element_at,
    when,
)

from touchline import site
from touchline.functions.expressions import bind, last_where
from touchline.functions.markup import (
    attribute,
    find_element,
    elements,
    has_class,
    has_tag,
    text,
    normalize_html,
)
from touchline.functions.outcomes import match_outcome
from touchline.functions.text import parse_digits, parse_number, split_competition

_HEADER = (
    "struct<country: string, match_date: string, league: string, turn: int, team_1: string,"
    " team_2: string, goals_1: int, goals_2: int, winner: int>"
)
# Appended to a truncated page. It appears in the text of any element left unclosed at that point.
_TRUNCATION_MARKER = "\uffff"


def competition(page: Column) -> Column:
    """Extract the heading with the country, league and round, which is present on every tab."""
    return text(find_element(page, site.COMPETITION))


def header(page: Column) -> Column:
    """Parse competition, kick-off text, teams and score; null if any field but country is missing."""
    header_elements = array(
        find_element(page, site.COMPETITION),
        find_element(page, site.START_TIME, site.START_TIME_TEXT),
        find_element(page, site.HOME_TEAM, site.TEAM_NAME),
        find_element(page, site.AWAY_TEAM, site.TEAM_NAME),
    )
    score_elements = elements(find_element(page, site.SCORE), site.SCORE_PART)

    def parse_fields(texts: Column) -> Column:
        title, match_date, team_1, team_2, home, _, away = (
            get(texts, i) for i in range(7)
        )
        heading = split_competition(title)
        goals_1 = parse_digits(home)
        goals_2 = parse_digits(away)
        round_no = heading["turn"]
        winner = match_outcome(goals_1, goals_2)
        all_texts = concat(title, match_date, team_1, team_2)
        is_truncated = page.endswith(_TRUNCATION_MARKER) & all_texts.contains(
            _TRUNCATION_MARKER
        )
        is_complete = (
            all_texts.isNotNull()
            & round_no.isNotNull()
            & winner.isNotNull()
            & ~is_truncated
        )
        fields = (
            heading["country"],
            match_date,
            heading["league"],
            round_no,
            team_1,
            team_2,
        )
        return when(
            is_complete, struct(*fields, goals_1, goals_2, winner).cast(_HEADER)
        )

    return bind(transform(concat(header_elements, score_elements), text), parse_fields)


def extract_header(html: Column) -> Column:
    """Parse the ``header`` from raw HTML, trying the prefix before the statistics first.

    The prefix nearly always contains the whole header. Tags are matched left to right, so elements
    closed in the prefix parse the same as in the full page, which is only normalized as a fallback.
    """

    def try_parse(acc: Column, use_prefix: Column) -> Column:
        prefix = substring_index(html, site.STAT_ROW.classes[0], 1)
        page = concat_ws(
            "",
            normalize_html(when(use_prefix, prefix).otherwise(html)),
            when(use_prefix, _TRUNCATION_MARKER),
        )
        return coalesce(acc, bind(page, header))

    return aggregate(lit([True, False]), lit(None).cast(_HEADER), try_parse)


def stat_rows(page: Column) -> Column:
    """Extract the statistic rows that have a label and two values, indexed by page position.

    One layout also marks the label as a value, so with three values the first and last are used.
    """
    rows = transform(
        elements(page, site.STAT_ROW),
        lambda row, row_no: struct(
            row_no.alias("row_no"),
            text(find_element(row, site.STAT_LABEL)).alias("label"),
            transform(elements(row, site.STAT_VALUE), text).alias("values"),
        ),
    )
    return transform(
        F.filter(
            rows, lambda row: row["label"].isNotNull() & size(row["values"]).isin(2, 3)
        ),
        lambda row: struct(
            row["row_no"].alias("row_no"),
            row["label"].alias("stat_label"),
            element_at(row["values"], 1).alias("home_value"),
            element_at(row["values"], -1).alias("away_value"),
        ),
    )


def _rating_lines(pitch: Column) -> Column:
    def extract_ratings(line: Column) -> Column:
        players = elements(line, site.PLAYER)
        ratings = transform(
            players, lambda player: text(find_element(player, site.RATING))
        )
        return F.filter(ratings, isnotnull)

    lines = transform(elements(pitch, site.PITCH_LINE), extract_ratings)
    return transform(lines, lambda line: when(size(line) > 0, array_join(line, "-")))


def lineups(page: Column) -> Column:
    """Extract each side's formation and dash-joined rating lines; null if formations are missing."""

    def parse_sides(headings: Column) -> Column:
        home, away = (
            struct(
                lit(side).alias("side"),
                text(get(headings, position)).alias("formation"),
                _rating_lines(find_element(page, pitch)).alias("lines"),
            )
            for side, position, pitch in (
                (1, 0, site.HOME_PITCH),
                (2, 2, site.AWAY_PITCH),
            )
        )
        return when(size(headings) >= 3, array(home, away))

    return bind(elements(page, site.FORMATION), parse_sides)


def odds_table(page: Column, bookmaker: str) -> Column:
    """Parse one bookmaker's ``rows`` (line and cells), with an ``is_sound`` table validity flag.

    A row without a bookmaker indicates that the page was not fully loaded.
    """

    def parse_cell(cell: Column) -> Column:
        return struct(
            has_tag(cell, "a").alias("is_link"),
            has_class(cell, site.OFFER_CLASS).alias("is_offer"),
            bind(text(cell), parse_number).alias("price"),
        )

    def parse_row(row: Column) -> Column:
        return struct(
            text(find_element(row, site.ODDS_LINE)).alias("line_text"),
            transform(elements(row, site.ODDS_CELL), parse_cell).alias("cells"),
        )

    def with_title(row: Column) -> Column:
        title = attribute(find_element(row, site.ODDS_BOOKMAKER), "title")
        return struct(title.alias("title"), row.alias("markup"))

    def parse_table(rows: Column) -> Column:
        bookmaker_rows = F.filter(rows, lambda row: row["title"].contains(bookmaker))
        return struct(
            transform(bookmaker_rows["markup"], parse_row).alias("rows"),
            forall(rows["title"], isnotnull).alias("is_sound"),
        )

    return bind(transform(elements(page, site.ODDS_ROW), with_title), parse_table)


def single_prices(table: Column) -> Column:
    """Return home, draw and away prices from the last ``odds_table`` row with at least three links."""
    offers = transform(
        table["rows"],
        lambda row: F.filter(row["cells"], lambda cell: cell["is_link"])["price"],
    )
    prices = F.slice(last_where(offers, lambda offer: size(offer) >= 3), 1, 3)
    return when(table["is_sound"], prices)


def pair_prices(table: Column) -> Column:
    """Return double-chance prices from the last ``odds_table`` row, with 0 for unavailable ones."""
    cells = try_element_at(table["rows"], lit(-1))["cells"]
    prices = transform(
        cells, lambda cell: when(cell["is_link"], cell["price"]).otherwise(0)
    )
    return when(
        table["is_sound"], F.slice(concat(prices, array_repeat(lit(0.0), 3)), 1, 3)
    )


def line_prices(cells: Column) -> Column:
    """Return the prices offered in a totals or handicap row, in order."""
    return F.filter(cells, lambda cell: cell["is_link"] & cell["is_offer"])["price"]
