"""Crawl planning: derive result listings from league catalogs, and match URLs from listings."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    every,
    explode,
    explode_outer,
    expr,
    format_string,
    from_json,
    get,
    length,
    lit,
    md5,
    regexp_extract_all,
    struct,
    substring_index,
    to_json,
    translate,
    try_element_at,
    unix_micros,
    when,
    xxhash64,
)

from touchline import site
from touchline.functions.expressions import collection_literal
from touchline.functions.text import first_capture, season_from_name, trimmed

CATALOG_SCHEMA = "football array<struct<links: array<string>>>"

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SEASON_LIST_NAME = r"\Afootball_\d{4}_\d{4}_ids\.csv\z"


def _is_json(body: Column) -> Column:
    """Validate JSON with a trailing sentinel field, as Spark partially parses malformed input."""
    wrapped = concat(lit('{"document": '), body, lit(', "is_complete": true}'))
    return from_json(wrapped, "is_complete boolean", _STRICT_JSON)[
        "is_complete"
    ].isNotNull()


def league_links(catalogs: DataFrame) -> DataFrame:
    """Return the distinct links from the first football entry of each valid JSON catalog."""
    football = from_json("body", CATALOG_SCHEMA, _STRICT_JSON)["football"]
    links = explode(get(football, 0)["links"]).alias("link")
    return (
        catalogs.filter(_is_json(col("body")))
        .select(links)
        .filter("link IS NOT NULL")
        .distinct()
    )


def unreadable_catalogs(catalogs: DataFrame) -> DataFrame:
    """Return the file name and length of each catalog that is not valid JSON."""
    return catalogs.filter(~_is_json(col("body"))).select(
        "file_name", length("body").alias("length")
    )


def build_listing_urls(
    links: DataFrame, seasons: Sequence[str] = site.SEASONS
) -> DataFrame:
    """Build the result listing URL for each league link and season.

    Leagues in different countries can share a ``file_name``; ``country`` disambiguates them.
    """
    league_slug = substring_index("link", "/", -1)
    return links.select("link", explode(lit(list(seasons))).alias("season")).select(
        format_string("%s-%s/wyniki/", "link", "season").alias("url"),
        "season",
        first_capture("link", r"([^/]*)/[^/]*\z").alias("country"),
        league_slug.alias("league_slug"),
        format_string("%s-%s_wyniki.txt", league_slug, "season").alias("file_name"),
    )


def read_listings(listing_pages: DataFrame) -> DataFrame:
    """Parse each listing's season and ``match_ids``, with a ``page_key`` identifying the fetch.

    Pages with null HTML or no season in their file name are dropped.
    """
    fetch_json = to_json(
        struct("file_name", "url", unix_micros("fetched_at"), xxhash64("html"))
    )
    return (
        listing_pages.withColumn("season", season_from_name("file_name", "-"))
        .filter("season IS NOT NULL AND html IS NOT NULL")
        .select(
            md5(fetch_json).alias("page_key"),
            "season",
            regexp_extract_all("html", lit(site.LISTED_MATCH_ID), 1).alias("match_ids"),
        )
    )


def unseen_listings(listings: DataFrame, processed: DataFrame | None) -> DataFrame:
    """Return distinct unprocessed pages, with the count of ``copies`` not yet in ``processed``."""
    pages = listings.groupBy(*listings.columns).agg(count("*").alias("copies"))
    if processed is None:
        return pages
    processed_counts = processed.groupBy("page_key").agg(F.sum("copies").alias("seen"))
    return (
        pages.join(processed_counts, "page_key", "left")
        .withColumn("copies", expr("copies - coalesce(seen, 0)"))
        .filter("copies > 0")
        .drop("seen")
    )


def extract_match_ids(listings: DataFrame) -> DataFrame:
    """Explode ``read_listings`` output into one row per match ID occurrence."""
    ids = listings.select("season", explode_outer("match_ids").alias("match_id"))
    return ids.filter("match_id IS NOT NULL")


def season_list_name(season: Column | str) -> Column:
    return format_string("football_%s_ids.csv", translate(season, "-", "_"))


def _with_match_ids(lines: DataFrame) -> DataFrame:
    return lines.withColumn("match_id", trimmed("line_text")).filter("match_id != ''")


def season_list_lines(id_lists: DataFrame) -> DataFrame:
    """Return ``season`` and ``match_id`` for each non-blank line of the season ID lists."""
    lines = _with_match_ids(id_lists.filter(col("file_name").rlike(_SEASON_LIST_NAME)))
    return lines.select(season_from_name("file_name", "_").alias("season"), "match_id")


def review_list_lines(id_lists: DataFrame) -> DataFrame:
    """Return each non-blank line of the manually curated review lists, with its ``match_id``."""
    return _with_match_ids(id_lists.filter(col("file_name").startswith("review_")))


def listed_matches(lines: DataFrame) -> DataFrame:
    """Deduplicate listed match IDs, keeping the earliest season for each."""
    return lines.groupBy("match_id").agg(F.min("season").alias("season"))


def extend_season_lists(id_lists: DataFrame, discovered: DataFrame) -> DataFrame:
    """Merge listed and discovered IDs as in ``listed_matches``; ``is_new`` flags the additions."""
    new_lines = discovered.select(
        season_list_name("season").alias("file_name"),
        col("match_id").alias("line_text"),
    )
    existing_ids = season_list_lines(id_lists).withColumn("is_new", lit(False))
    new_ids = season_list_lines(new_lines).withColumn("is_new", lit(True))
    return (
        existing_ids.unionByName(new_ids)
        .groupBy("match_id")
        .agg(F.min("season").alias("season"), every("is_new").alias("is_new"))
    )


def stored_ids(matches: DataFrame) -> DataFrame:
    """Return the stored match IDs that need no refetch, ignoring stubs from failed fetches."""
    return matches.filter("match_date IS NOT NULL").select("match_id").distinct()


def pending_matches(listed: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the listed matches that are not stored yet."""
    return listed.join(stored_ids(matches), "match_id", "anti")


def build_match_urls(
    matches: DataFrame,
    url_format: str = site.MATCH_URL,
    tabs: Mapping[str, str] = site.TAB_PATHS,
) -> DataFrame:
    """Build the page URL for each match and tab."""
    tab_paths = explode(collection_literal(dict(tabs), "map<string, string>")).alias(
        "tab", "path"
    )
    return matches.select("match_id", "season", tab_paths).select(
        "match_id",
        "tab",
        "season",
        format_string(url_format, "match_id", "path").alias("url"),
    )


def with_tab_urls(pages: DataFrame) -> DataFrame:
    """Add a ``url`` column derived from ``match_id`` and ``tab``."""
    path = try_element_at(
        collection_literal(site.TAB_PATHS, "map<string, string>"), col("tab")
    )
    return pages.withColumn("url", format_string(site.MATCH_URL, "match_id", path))


def flag_matches(listed: DataFrame, **tables: DataFrame) -> DataFrame:
    """Add a boolean column per named table indicating whether it contains the match."""
    for name, table in tables.items():
        flags = table.select("match_id").distinct().withColumn(name, lit(True))
        listed = listed.join(flags, "match_id", "left")
    return listed.fillna(False, list(tables))


def collection_progress(listed: DataFrame) -> DataFrame:
    """Count each season's listed matches by crawl state. States are mutually exclusive."""
    state = (
        when(col("stored_before"), "stored_before")
        .when(col("stored_now"), "stored_now")
        .when(col("fetched"), "failed")
        .otherwise("awaiting_fetch")
    )
    states = ("stored_before", "stored_now", "failed", "awaiting_fetch")
    return listed.groupBy("season").agg(
        count("*").alias("listed"),
        count_if("is_new").alias("newly_listed"),
        *(count_if(state == name).alias(name) for name in states),
    )
