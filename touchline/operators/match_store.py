"""Conform matches from pages and season files to the raw match table schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    flatten,
    format_string,
    get,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from touchline.operators.ordered import OrderedGroups
from touchline.operators.quality import with_refetch_columns
from touchline.operators.screening import first_per_key
from touchline.operators.selection import union_by_name
from touchline.schema import SIDES, both_sides, line_columns
from touchline.scratch import materialize

# Match sources, from highest to lowest priority.
ORIGINS = ("store", "pages", "season_file")


def as_market_cells(line_odds: DataFrame) -> DataFrame:
    """Aggregate each match's line odds into the stored ``market_cells`` format."""
    cells = (
        struct(
            when(
                col("market") == "totals",
                format_string(f"bet_{direction}_%s", "line_text"),
            )
            .otherwise(format_string(f"bet_handicap%s_{side}", "line_text"))
            .alias("cell_name"),
            col(f"odds_{side}").alias("odds"),
        )
        for side, direction in zip(SIDES, ("above", "below"))
    )
    # A match's lines come from two pages, so the collected list stays small.
    market_cells = sort_array(flatten(collect_list(array(*cells)))).alias(
        "market_cells"
    )
    return line_odds.groupBy("match_id").agg(market_cells)


def as_raw_matches(ingested_matches: DataFrame, line_odds: DataFrame) -> DataFrame:
    """Convert parsed matches, including their rating lines and line odds, to the stored format."""
    stored_columns = {
        name: col(name).cast("string") for name in both_sides("possession")
    }
    for side in SIDES:
        indexed_columns = enumerate(line_columns(side))
        stored_columns |= {
            name: get(f"team_{side}_lines", i) for i, name in indexed_columns
        }
    matches_with_odds = ingested_matches.join(
        as_market_cells(line_odds), "match_id", "left"
    )
    return matches_with_odds.withColumns(stored_columns)


def combine_sources(
    current: DataFrame, from_pages: DataFrame, from_files: DataFrame
) -> DataFrame:
    """Merge the sources and deduplicate to one row per match.

    Rows with a ``match_date`` take precedence over stubs, followed by ``origin`` priority. Among
    season file records, the last one is kept. New rows are assigned a ``row_id`` greater than the
    stored maximum.
    """
    stored_df = with_refetch_columns(current)
    candidates = union_by_name(
        source.withColumns({"origin": lit(origin), "_trust_rank": lit(rank)})
        for rank, (origin, source) in enumerate(
            zip(ORIGINS, (stored_df, from_pages, from_files))
        )
    )
    priority_order = [
        isnull("match_date"),
        "_trust_rank",
        desc("file_name"),
        desc("record_no"),
    ]
    deduplicated_df = first_per_key(candidates, "match_id", priority_order)
    merged_df = materialize(deduplicated_df.select(*stored_df.columns, "origin"))

    max_row_id = current.agg(F.max("row_id")).first()[0] or 0
    new_rows = (
        OrderedGroups.of(merged_df.filter("row_id IS NULL"), [], ["match_id"])
        .numbered("_place")
        .rows
    )
    new_rows_with_ids = new_rows.withColumn("row_id", col("_place") + max_row_id).drop(
        "_place"
    )
    return merged_df.filter("row_id IS NOT NULL").unionByName(new_rows_with_ids)
