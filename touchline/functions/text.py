"""Parse numbers, timestamps and names from scraped text. Unparseable values become null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    substring_index,
    translate,
    when,
)

WHITESPACE = r"[ \t\r\n]*"
DIGITS = r"[0-9]{1,9}"
UNSIGNED_NUMBER = r"[0-9]+(?:\.[0-9]+)?"
NUMBER = rf"[+-]?{UNSIGNED_NUMBER}"

_DAY_FIRST_TIME = r"\A(\d\d)\.(\d\d)\.(\d{4}) (\d\d:\d\d)\z"
_ISO_TIME = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing spaces, tabs and line breaks."""
    return btrim(text, lit(" \t\r\n"))


def first_capture(text: Column | str, pattern: str, group: int = 1) -> Column:
    """Extract a group from the first match. No match returns null, unlike an empty capture."""
    return get(regexp_extract_all(text, lit(pattern), group), 0)


def is_number(text: Column | str) -> Column:
    """Return whether the text is a plain decimal number; ``1e3``, ``NaN`` and ``.5`` are not."""
    return regexp_like(text, lit(rf"\A{WHITESPACE}{NUMBER}{WHITESPACE}\z"))


def parse_number(text: Column) -> Column:
    return when(is_number(text), text.try_cast("double"))


def parse_whole_number(text: Column) -> Column:
    """Parse an integer, accepting ``2`` or ``2.0`` but not ``2.5``."""
    return first_capture(
        text, rf"\A{WHITESPACE}([+-]?[0-9]+)(?:\.0+)?{WHITESPACE}\z"
    ).try_cast("int")


def parse_digits(text: Column) -> Column:
    """Parse an integer from a digits-only string."""
    return first_capture(text, rf"\A({DIGITS})\z").cast("int")


def parse_percent(text: Column | str) -> Column:
    """Parse a number with an optional percent sign, such as ``55%`` or ``55``."""
    return parse_number(replace(text, lit("%")))


def _parse_utc(iso_text: Column) -> Column:
    return concat(iso_text, lit("Z")).try_cast("timestamp")


def parse_kickoff(text: Column | str) -> Column:
    """Strictly parse a UTC timestamp formatted as ``dd.MM.yyyy HH:mm`` or ``yyyy-MM-dd HH:mm:ss``."""
    iso_text = regexp_replace(text, _DAY_FIRST_TIME, "$3-$2-$1 $4:00")
    return _parse_utc(regexp_extract(iso_text, rf"{_ISO_TIME}\z", 0))


def parse_log_time(line: Column | str) -> Column:
    """Strictly parse the ``yyyy-MM-dd HH:mm:ss,SSS`` UTC timestamp at the start of a log line."""
    return _parse_utc(
        translate(regexp_extract(line, rf"{_ISO_TIME},\d{{3}}", 0), ",", ".")
    )


def season_from_name(file_name: Column | str, separator: str) -> Column:
    """Extract the first pair of years in a file name as a season, such as ``2020-2021``."""
    return translate(
        first_capture(file_name, rf"(\d{{4}}{separator}\d{{4}})"), separator, "-"
    )


def split_competition(text: Column) -> dict[str, Column]:
    """Split a heading like ``COUNTRY: League - Kolejka 7`` into ``country``, ``league`` and ``turn``."""
    league_and_round = substring_index(text, ":", -1)
    round_text = substring_index(league_and_round, "-", -1)
    return {
        "country": trimmed(first_capture(text, r"(?s)\A(.*):")),
        "league": trimmed(substring_index(league_and_round, "-", 1)),
        "turn": first_capture(round_text, rf"(?U)(?<!\S)({DIGITS})(?!\S)").cast("int"),
    }


def fold_label(label: Column | str) -> Column:
    """Transliterate a Polish label to ASCII and replace spaces with underscores."""
    return translate(label, " ąćęłńóśźżĄĆĘŁŃÓŚŹŻ", "_acelnoszzACELNOSZZ")
