"""Extract individual datasets from fetched match pages and scraper logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from touchline import site
from touchline.operators import extraction
from touchline.plans.inputs import load_errors, load_latest_pages
from touchline.sources.store import Outputs


def extract_headers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract competition, round, kickoff, teams, score and winner from each match page."""
    return extraction.extract_headers(load_latest_pages(spark, input_dir, "header"))


def extract_stat_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the raw label, home value and away value of every statistic."""
    pages = load_latest_pages(spark, input_dir, "stat_rows")
    return extraction.extract_stats(pages).drop("fetched_at")


def pivot_match_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pivot each page's Polish-labelled statistics into sixteen numeric columns per side."""
    return extraction.pivot_stats(load_latest_pages(spark, input_dir, "stat_rows"))


def unknown_stat_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report statistic labels that extraction silently drops, which may indicate a site change."""
    stats = extraction.extract_stats(load_latest_pages(spark, input_dir, "stat_rows"))
    return extraction.unknown_stat_labels(stats)


def extract_lineups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract both sides' formations and the player ratings for each formation line."""
    return extraction.extract_lineups(load_latest_pages(spark, input_dir, "lineups"))


def extract_result_odds(
    spark: SparkSession, input_dir: str, bookmaker: str = site.BOOKMAKER
) -> DataFrame:
    """Extract one bookmaker's home, draw, away and double-chance odds."""
    return extraction.extract_result_odds(
        load_latest_pages(spark, input_dir, "odds", bookmaker=bookmaker)
    )


def extract_line_odds(
    spark: SparkSession, input_dir: str, bookmaker: str = site.BOOKMAKER
) -> DataFrame:
    """Extract one bookmaker's odds for every totals and handicap line."""
    return extraction.extract_line_odds(
        load_latest_pages(spark, input_dir, "odds", bookmaker=bookmaker)
    )


def extraction_errors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the failed extraction stages for each match so its pages can be refetched."""
    pages = load_latest_pages(spark, input_dir, "header", "lineups", "odds")
    return extraction.extraction_errors(pages)


def parse_error_log(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse scraper logs into error records with timestamp, stage, match ID, URL and traceback.

    Writes the records to ``logged_errors`` and their count to ``logged_error_total``.
    """
    outputs = Outputs(spark, output_dir)
    errors = outputs.save("logged_errors", load_errors(spark, input_dir))
    outputs.table("logged_error_total").replace(
        errors.agg(count("*").alias("error_count"))
    )
    return errors
