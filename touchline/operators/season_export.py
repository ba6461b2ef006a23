"""Serialization of matches to wide-format CSV lines, with one column per market cell."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    col,
    collect_set,
    concat,
    explode,
    format_string,
    get,
    lit,
    regexp_replace,
    replace,
    reverse,
    sort_array,
    transform,
    when,
)

from touchline.operators.groups import lookup
from touchline.operators.season_files import COLUMNS, FILE_COLUMNS, MARKET_COLUMN
from touchline.scratch import materialize


def _format_text_field(text: Column) -> Column:
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike('[",\r\n]'), quoted).otherwise(text)


def _format_number_field(number: Column) -> Column:
    """Format a number as its shortest round-trip string, without scientific notation."""
    text = number.cast("string")
    fixed_point = regexp_replace(format_string("%.345f", number), r"\.?0*\z", "")
    return when(text.contains("E"), fixed_point).otherwise(text)


_FIELD_FORMATTERS = {
    "string": _format_text_field,
    "double": _format_number_field,
    "int": lambda value: value.cast("string"),
}


def to_csv_lines(matches: DataFrame) -> DataFrame:
    """Return ``season``, ``is_header`` and ``line``: a header per season and a record per match.

    If a match has duplicate cell names, the last cell is used, even if its price is null.
    """
    cell_names = matches.select(
        "season", explode("market_cells.cell_name").alias("name")
    )
    markets = materialize(
        cell_names.filter(col("name").rlike(MARKET_COLUMN))
        .unionByName(matches.select("season"), allowMissingColumns=True)
        .groupBy("season")
        .agg(sort_array(collect_set("name")).alias("markets"))
    )
    header = concat(lit(list(FILE_COLUMNS)), transform("markets", _format_text_field))

    def get_price(name: Column) -> Column:
        return get("prices", array_position("names", name).cast("int") - 1)

    fixed_fields = array(
        *(_FIELD_FORMATTERS[dtype](col(name)) for name, dtype in COLUMNS.items())
    )
    record = concat(
        fixed_fields, transform(transform("markets", get_price), _format_number_field)
    )
    with_markets = lookup(matches, markets, ["season"]).withColumns(
        {
            "names": reverse("market_cells.cell_name"),
            "prices": reverse("market_cells.odds"),
        }
    )
    headers, records = (
        df.select(
            "season",
            lit(is_header).alias("is_header"),
            array_join(fields, ",", "").alias("line"),
        )
        for df, is_header, fields in (
            (markets, True, header),
            (with_markets, False, record),
        )
    )
    return headers.unionByName(records)
