"""Extract match rows, odds and errors from fetched match pages.

``read_latest_pages`` parses pages map-side, so only the extracted values are shuffled. The other
operators consume its output.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    exists,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    posexplode,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from touchline import site
from touchline.functions import pages as parts
from touchline.functions.expressions import (
    pushdown_barrier,
    collection_literal,
    last_where,
)
from touchline.functions.markup import normalize_html
from touchline.functions.text import fold_label, parse_percent
from touchline.operators.groups import latest
from touchline.schema import (
    PAGE_STATS,
    DOUBLE_CHANCE_PRICES,
    PITCH_LINES,
    PRICES,
    SIDES,
    SINGLE_PRICES,
    TABS,
    both_sides,
)

RESULT_TABS = ("result", "double_chance")
LINE_TABS = ("totals", "handicap")
NOT_OFFERED = -1.0
PAGE_PARTS = ("header", "stat_rows", "lineups", "odds")


def _on_tab(*tabs: str) -> Column:
    return col("tab").isin(*tabs)


def read_pages(
    pages: DataFrame,
    part_names: Sequence[str] = PAGE_PARTS,
    bookmaker: str = site.BOOKMAKER,
) -> DataFrame:
    """Replace ``html`` with ``has_html`` and one parsed column per requested part.

    Each part is null on tabs it does not apply to.
    """
    has_html = coalesce(col("html") != "", lit(False))
    if list(part_names) == ["header"]:
        header = when(_on_tab("stats"), parts.extract_header(col("html")))
        return pages.withColumns({"has_html": has_html, "header": header}).drop("html")
    parsers = {
        "header": (["stats"], parts.header),
        "stat_rows": (["stats"], parts.stat_rows),
        "lineups": (["lineups"], parts.lineups),
        "odds": (
            RESULT_TABS + LINE_TABS,
            partial(parts.odds_table, bookmaker=bookmaker),
        ),
    }
    parsed_columns = {
        name: when(_on_tab(*tabs), parse(col("html")))
        for name, (tabs, parse) in parsers.items()
        if name in part_names
    }
    normalized = pages.withColumns(
        {"has_html": has_html, "html": normalize_html("html")}
    )
    return normalized.withColumns(parsed_columns).drop("html")


def read_latest_pages(
    pages: DataFrame,
    part_names: Sequence[str] = PAGE_PARTS,
    bookmaker: str = site.BOOKMAKER,
) -> DataFrame:
    """Parse pages and keep the latest fetch per match and tab, even if it is less complete."""
    return latest(
        read_pages(pages, part_names, bookmaker), ["match_id", "tab"], "page_id"
    )


def accepted_pages(pages: DataFrame) -> DataFrame:
    """Return statistics pages with a complete header, which is required to store a match."""
    return pages.filter("tab = 'stats' AND header IS NOT NULL")


def extract_headers(pages: DataFrame) -> DataFrame:
    """Return the competition, kickoff, teams and result of each match with a complete header."""
    return accepted_pages(pages).select("match_id", "header.*")


def header_states(pages: DataFrame) -> DataFrame:
    """Return each match's fetched tab count, latest statistics page header and season.

    Accepts batch or streaming ``read_pages`` output, including repeated fetches.
    """
    stats_page_id = when(_on_tab("stats"), col("page_id"))
    state = (
        when(isnull("page_id"), "waiting")
        .when(isnull("header"), "failed")
        .otherwise("ok")
    )
    return (
        pages.groupBy("match_id")
        .agg(
            size(collect_set("tab")).alias("tabs_seen"),
            F.max(stats_page_id).alias("page_id"),
            max_by("header", stats_page_id).alias("header"),
            F.min("season").alias("season"),
        )
        .withColumn("header_state", state)
        .select(
            "match_id", "tabs_seen", "page_id", "header_state", "header.*", "season"
        )
    )


def extract_stats(pages: DataFrame) -> DataFrame:
    """Return the raw statistic rows with their fetch timestamps."""
    return pages.filter(_on_tab("stats")).select(
        "match_id", inline("stat_rows"), "fetched_at"
    )


def pivot_stats(pages: DataFrame) -> DataFrame:
    """Pivot known statistics into numeric home and away columns, dropping matches with none.

    If a page repeats a statistic, the last occurrence is used.
    """
    label_to_stat = collection_literal(site.STAT_LABELS, "map<string, string>")
    parsed_stats = transform(
        "stat_rows",
        lambda row: struct(
            try_element_at(label_to_stat, fold_label(row["stat_label"])).alias(
                "statistic"
            ),
            parse_percent(row["home_value"]).alias("side_1"),
            parse_percent(row["away_value"]).alias("side_2"),
        ),
    )
    ordered_stats = transform(
        collection_literal(PAGE_STATS, "array<string>"),
        lambda statistic: last_where(
            "named", lambda row: row["statistic"] == statistic
        ),
    )
    return (
        pages.filter(_on_tab("stats"))
        .select("match_id", pushdown_barrier(parsed_stats).alias("named"))
        .filter(exists("named.statistic", isnotnull))
        .select("match_id", pushdown_barrier(ordered_stats).alias("stats"))
        .selectExpr(
            "match_id",
            *(
                f"stats[{position}].side_{side} AS {statistic}_{side}"
                for position, statistic in enumerate(PAGE_STATS)
                for side in SIDES
            ),
        )
    )


def unknown_stat_labels(stats: DataFrame) -> DataFrame:
    """Summarize the labels in ``extract_stats`` output that do not map to a known statistic."""
    return (
        stats.withColumn("folded_label", fold_label("stat_label"))
        .filter(~col("folded_label").isin(*site.STAT_LABELS))
        .groupBy("folded_label")
        .agg(
            count("*").alias("stat_rows"),
            count_distinct("match_id").alias("match_count"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )


def _pitch_lines(lines_col: str) -> list[Column]:
    return [get(lines_col, line).alias(f"line_{line}") for line in range(PITCH_LINES)]


def extract_lineups(pages: DataFrame) -> DataFrame:
    """Return one row per match and side, with the formation and ratings for each pitch line."""
    sides = pages.filter(_on_tab("lineups")).select("match_id", inline("lineups"))
    return sides.select("match_id", "side", "formation", *_pitch_lines("lines"))


def extract_result_odds(pages: DataFrame) -> DataFrame:
    """Return the bookmaker's 1X2 and double chance odds for each match with either page."""
    table = col("odds")
    prices = when(_on_tab("result"), parts.single_prices(table)).otherwise(
        parts.pair_prices(table)
    )
    return (
        pages.filter(_on_tab(*RESULT_TABS))
        .select("match_id", "tab", prices.alias("prices"))
        .groupBy("match_id")
        .agg(
            *(
                F.max(when(_on_tab(tab), get("prices", position))).alias(name)
                for tab, names in zip(
                    RESULT_TABS, (SINGLE_PRICES, DOUBLE_CHANCE_PRICES)
                )
                for position, name in enumerate(names)
            )
        )
    )


def extract_line_odds(pages: DataFrame) -> DataFrame:
    """Return the bookmaker's two odds per totals or handicap line, keeping the last duplicate."""
    prices = parts.line_prices(col("cells"))
    line_odds = (
        pages.filter(_on_tab(*LINE_TABS))
        .select("match_id", "tab", posexplode("odds.rows").alias("row_no", "row"))
        .select("match_id", col("tab").alias("market"), "row_no", "row.*")
        .filter("line_text IS NOT NULL")
        .withColumns(
            {
                f"odds_{side}": coalesce(get(prices, side - 1), lit(NOT_OFFERED))
                for side in SIDES
            }
        )
    )
    keys = ["match_id", "market", "line_text"]
    return latest(line_odds, keys, "row_no").select(*keys, *both_sides("odds"))


def extraction_errors(pages: DataFrame) -> DataFrame:
    """Return one row per match and failed stage, with the page that caused the failure.

    A match without a header is skipped, so its other stages are not reported.
    """
    parse_failed = (
        when(_on_tab("stats"), isnull("header"))
        .when(_on_tab("lineups"), isnull("lineups"))
        .when(_on_tab(*RESULT_TABS), ~col("odds.is_sound"))
    )
    reason = when(~col("has_html"), "no_page").when(parse_failed, "unreadable")
    page_status = when(
        _on_tab(*TABS), struct("tab", reason.alias("reason"), "page_id", "url")
    )

    def build_stage_result(tab: Column, stage: Column) -> Column:
        page = last_where("checked", lambda page: page["tab"] == tab)
        return struct(
            stage.alias("stage"),
            tab.alias("tab"),
            when(page.isNull(), "no_page").otherwise(page["reason"]).alias("reason"),
            page["page_id"].alias("page_id"),
            page["url"].alias("url"),
        )

    return (
        pages.groupBy("match_id")
        .agg(collect_list(page_status).alias("checked"))
        .select(
            "match_id", transform(lit(list(TABS)), build_stage_result).alias("stages")
        )
        .selectExpr(
            "match_id", "stages[0].reason IS NULL AS has_header", "inline_outer(stages)"
        )
        .filter("reason IS NOT NULL AND (has_header OR stage = 0)")
        .drop("has_header")
    )


def assemble_matches(pages: DataFrame) -> DataFrame:
    """Build one row per match that has a header. Columns from failed stages are null."""
    line_counts = (
        extract_line_odds(pages)
        .groupBy("match_id")
        .agg(
            *(count_if(col("market") == tab).alias(f"{tab}_lines") for tab in LINE_TABS)
        )
    )
    failures = (
        extraction_errors(pages)
        .groupBy("match_id")
        .agg(count("*").alias("failed_stages"))
    )
    lineups = pages.filter(_on_tab("lineups")).selectExpr(
        "match_id", *(f"lineups[{side - 1}] AS lineup_{side}" for side in SIDES)
    )
    matches = accepted_pages(pages).select("match_id", "season", "header")
    for stage_df in (
        pivot_stats(pages),
        lineups,
        extract_result_odds(pages),
        line_counts,
        failures,
    ):
        matches = matches.join(stage_df, "match_id", "left")

    lineup_columns = []
    for side in SIDES:
        lineup_columns.append(
            col(f"lineup_{side}.formation").alias(f"team_{side}_formation")
        )
        lineup_columns.append(
            array(*_pitch_lines(f"lineup_{side}.lines")).alias(f"team_{side}_lines")
        )
    count_columns = [*line_counts.columns[1:], "failed_stages"]
    return matches.select(
        "match_id",
        "season",
        "header.*",
        *both_sides(*PAGE_STATS),
        *lineup_columns,
        *PRICES,
        *(coalesce(name, lit(0)).alias(name) for name in count_columns),
    )


def latest_competitions(fetched_pages: DataFrame) -> DataFrame:
    """Extract each match's latest non-null competition heading from raw pages of any tab."""
    heading = pushdown_barrier(parts.competition(normalize_html("html")))
    competitions = fetched_pages.select(
        "match_id", "page_id", heading.alias("competition")
    )
    return latest(
        competitions.filter("competition IS NOT NULL"), ["match_id"], "page_id"
    ).drop("page_id")
