"""Backfill stored matches that fail completeness rules with values from fetched pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    element_at,
    explode,
    expr,
    get,
    map_from_entries,
    regexp_replace,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from touchline.functions.expressions import collection_literal
from touchline.operators import extraction, match_store, quality
from touchline.operators.screening import split_by_bloom_filter
from touchline.schema import (
    FORMATION,
    DOUBLE_CHANCE_PRICES,
    SIDES,
    SINGLE_PRICES,
    STORED_STATS,
    both_sides,
    line_columns,
)

# The source tab for each completeness rule, in order starting at rule 1.
RULE_TABS = "stats stats lineups lineups result double_chance totals handicap".split()

_HEADER_COLUMNS = (
    "match_date",
    "league",
    "turn",
    *both_sides("team", "goals"),
    "winner",
)
_COLUMN_TO_TAB = {
    **dict.fromkeys([*_HEADER_COLUMNS, *both_sides(*STORED_STATS)], "stats"),
    **dict.fromkeys(
        [*both_sides(FORMATION), *line_columns(1), *line_columns(2)], "lineups"
    ),
    **dict.fromkeys(SINGLE_PRICES, "result"),
    **dict.fromkeys(DOUBLE_CHANCE_PRICES, "double_chance"),
}


def _tab_of_rule() -> Column:
    return element_at(
        collection_literal(RULE_TABS, "array<string>"), col("rule_no")
    ).alias("tab")


def needed_tabs(current: DataFrame) -> DataFrame:
    """Return ``match_id``, ``season`` and ``tab`` for each page that could fix a rule violation."""
    violations = quality.audit_completeness(current)
    return violations.select("match_id", "season", _tab_of_rule()).distinct()


def read_needed_pages(
    fetched_pages: DataFrame, required_tabs: DataFrame, bookmaker: str
) -> DataFrame:
    """Run ``read_latest_pages`` on the pages identified by ``needed_tabs``.

    A Bloom filter discards nearly all other pages before parsing.
    """
    page_key = xxhash64("match_id", "tab")
    keyed_pages, keyed_tabs = (
        df.withColumn("page", page_key) for df in (fetched_pages, required_tabs)
    )
    candidate_pages, _ = split_by_bloom_filter(keyed_pages, keyed_tabs, "page")
    parsed_pages = extraction.read_latest_pages(
        candidate_pages.drop("page"), bookmaker=bookmaker
    )
    return parsed_pages.join(required_tabs, ["match_id", "tab"], "semi")


def _extract_page_values(pages: DataFrame) -> DataFrame:
    """Extract each match's page values in the stored format, along with its ``page_ids`` by tab."""
    lineup_columns = []
    for side in SIDES:
        lineup, indexed_columns = col("lineups")[side - 1], enumerate(
            line_columns(side)
        )
        lineup_columns.append(lineup["formation"].alias(FORMATION.format(side)))
        lineup_columns += [
            get(lineup["lines"], i).alias(name) for i, name in indexed_columns
        ]
    percent_columns = {
        name: regexp_replace(col(name).cast("string"), r"(\d)(?:\.0)?\z", "$1%")
        for name in both_sides("possession")
    }
    page_ids = map_from_entries(collect_list(struct("tab", "page_id")))
    page_values = pages.groupBy("match_id").agg(page_ids.alias("page_ids"))
    for extracted_df in (
        extraction.extract_headers(pages),
        extraction.pivot_stats(pages).withColumns(percent_columns),
        pages.filter("tab = 'lineups'").select("match_id", *lineup_columns),
        extraction.extract_result_odds(pages),
        match_store.as_market_cells(extraction.extract_line_odds(pages)),
    ):
        page_values = page_values.join(extracted_df, "match_id", "left")
    return page_values


def fill_nulls_from_pages(current: DataFrame, pages: DataFrame) -> DataFrame:
    """Fill nulls in stored matches from their parsed pages without overwriting existing values.

    Adds ``broken_before``, ``page_ids`` by tab, and ``filled`` (the tab and name of each filled
    value). New market cells are prepended because the last cell for a bet takes precedence.
    """
    priced_names = (
        "filter(market_cells, cell -> nanvl(cell.odds, NULL) IS NOT NULL).cell_name"
    )
    new_cells = f"filter(found.market_cells, new -> array_contains({priced_names}, new.cell_name) IS NOT TRUE)"
    retained_cells = "filter(market_cells, old -> array_contains(cells.cell_name, old.cell_name) IS NOT TRUE)"
    filled_columns = ", ".join(
        f"if({name} IS NULL AND found.{name} IS NOT NULL, struct('{tab}' tab, '{name}' name), NULL)"
        for name, tab in _COLUMN_TO_TAB.items()
    )
    filled_cells = (
        "transform(cells.cell_name, name -> named_struct("
        "'tab', if(startswith(name, 'bet_handicap'), 'handicap', 'totals'), 'name', name))"
    )
    update_exprs = {name: f"coalesce({name}, found.{name})" for name in _COLUMN_TO_TAB}
    merged_cells = f"cells || nvl({retained_cells}, array())"
    update_exprs["market_cells"] = f"if(size(cells) > 0, {merged_cells}, market_cells)"
    page_values = _extract_page_values(pages).select(
        "match_id", struct("*").alias("found")
    )
    return (
        current.join(page_values, "match_id", "left")
        .withColumns(
            {
                "cells": expr(f"nvl({new_cells}, array())"),
                "broken_before": quality.broken_rules(),
            }
        )
        .selectExpr(
            *(f"{update_exprs.get(name, name)} AS {name}" for name in current.columns),
            "broken_before",
            "found.page_ids",
            f"array_compact(array({filled_columns})) || {filled_cells} AS filled",
        )
    )


def repair_outcomes(repaired_matches: DataFrame) -> DataFrame:
    """Report the repair outcome of each rule a match violated before ``fill_nulls_from_pages``."""
    page_id = try_element_at("page_ids", col("tab"))
    outcome = (
        when(page_id.isNull(), "awaiting_fetch")
        .when(array_contains("broken_after", col("rule_no")), "still_missing")
        .otherwise("repaired")
    )
    return (
        repaired_matches.withColumn("broken_after", quality.broken_rules())
        .withColumn("rule_no", explode("broken_before"))
        .withColumn("tab", _tab_of_rule())
        .select(
            "match_id",
            "rule_no",
            "season",
            "tab",
            page_id.alias("page_id"),
            expr(
                "sort_array(filter(filled, one -> one.tab = tab).name) AS filled_names"
            ),
            outcome.alias("outcome"),
        )
    )
