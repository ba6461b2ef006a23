"""Parse and aggregate errors from the scraper's log files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring_index,
    window,
)

from touchline.functions.text import DIGITS, first_capture, parse_log_time, trimmed

_ENTRY_START = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3} - "
# Matches an error line, in either spelling the scraper uses, and its traceback up to the next entry.
_ERROR_PATTERN = (
    rf"(?<![^\n]){_ENTRY_START}Exception_{DIGITS} occurr?ed[^\n]*+"
    rf"\nTraceback \(most recent call last\):[^\n]*+(?:\n(?!{_ENTRY_START})[^\n]*+)*+"
)
_ID_AND_URL = r"id: ([^;]*);([^\n]*)"


def parse_error_log(logs: DataFrame) -> DataFrame:
    """Return one row per error that has a traceback, numbered from 1 within each file."""
    body = replace("body", lit("\r\n"), lit("\n"))
    entries = posexplode(regexp_extract_all(body, lit(_ERROR_PATTERN), 0)).alias(
        "position", "entry"
    )
    error_line = substring_index("entry", "\n", 1)
    return logs.select("file_name", entries).select(
        "file_name",
        (col("position") + 1).alias("error_no"),
        parse_log_time(error_line).alias("logged_at"),
        regexp_extract(error_line, rf"Exception_({DIGITS})", 1)
        .cast("int")
        .alias("stage"),
        trimmed(first_capture(error_line, _ID_AND_URL)).alias("match_id"),
        trimmed(
            substring_index(first_capture(error_line, _ID_AND_URL, 2), ". Error:", 1)
        ).alias("url"),
        trimmed(regexp_replace("entry", r"\A[^\n]*", "")).alias("traceback"),
    )


def errors_per_match(errors: DataFrame) -> DataFrame:
    """Return the error count, lowest stage and latest error time for each non-null ``match_id``."""
    return (
        errors.filter("match_id IS NOT NULL")
        .groupBy("match_id")
        .agg(
            count("*").alias("error_count"),
            F.min("stage").alias("lowest_stage"),
            F.max("logged_at").alias("last_logged_at"),
        )
    )


def errors_per_hour(errors: DataFrame) -> DataFrame:
    """Aggregate errors by UTC hour and stage. Supports both batch and streaming DataFrames."""
    return (
        errors.groupBy(window("logged_at", "1 hour"), "stage")
        .agg(
            count("*").alias("error_count"),
            F.min("logged_at").alias("first_logged_at"),
            F.max("logged_at").alias("last_logged_at"),
        )
        .select(col("window.start").alias("hour_start"), "*")
        .drop("window")
    )
