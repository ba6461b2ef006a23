"""Copies of the match store optimized for one access pattern: joins or point lookups by id.

Each copy is built the first time a job needs it in its output directory. Later jobs read only the
copy, which is not refreshed until a job runs with ``rebuild``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, lit

from touchline.functions.expressions import collection_literal
from touchline.operators import cleaning, crawl, imputation, quality, ratings
from touchline.operators.selection import find_by_id, union_by_name
from touchline.plans.inputs import load_current_rows, load_ids_to_remove
from touchline.schema import FORMATION, LINEUP_SLOTS, PRICES, both_sides, line_columns
from touchline.scratch import materialize, temporary_steps
from touchline.sources.literals import create_literal_df
from touchline.sources.store import Outputs, Table
from touchline.sources.tables import read_table

_STORED_COLUMNS = ("row_id", "season", *PRICES)
_DISPLAY_COLUMNS = (
    "kickoff",
    "league",
    *both_sides("team", "goals", FORMATION, ratings.PLAYERS),
)


def _get_bucketed_store(
    spark: SparkSession, input_dir: str, outputs: Outputs, rebuild: bool
) -> Table:
    """Get or build the deduplicated ``raw_matches``, whose rows spread evenly across buckets."""
    store = outputs.table("raw_matches", bucket_by="match_id")
    if rebuild or not store.exists():
        outputs.table("league_aliases").replace(
            read_table(spark, input_dir, "league_aliases")
        )
        # The deduplication shuffle also co-locates each bucket's rows.
        store.replace(load_current_rows(spark, input_dir))
    return store


def merge_with_bucketed_store(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    rebuild: bool = False,
) -> DataFrame:
    """Join each re-fetched row to its match in a bucketed store, without shuffling the store.

    The store is ``raw_matches`` in the output directory, alongside a copy of ``league_aliases``.
    Any job that uses that directory as its input also deduplicates without a shuffle. Writes and
    returns ``merged_matches``, with all columns from both sides of the join.
    """
    outputs = Outputs(spark, output_dir)
    with temporary_steps(spark):
        store = _get_bucketed_store(spark, input_dir, outputs, rebuild).read()
        refetched = read_table(spark, input_dir, "refetched_rows")
        return outputs.save("merged_matches", quality.merge_refetched(store, refetched))


def purge_bucketed_store(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    rebuild: bool = False,
) -> DataFrame:
    """Delete failed or manually listed matches that are approved for removal, bucket by bucket.

    Uses the same store as ``merge_with_bucketed_store``. Returns per-season counts of the matches
    kept and of those removed by this run.
    """
    outputs = Outputs(spark, output_dir)
    with temporary_steps(spark):
        store = _get_bucketed_store(spark, input_dir, outputs, rebuild)
        matches = store.read()
        removal_ids = quality.find_stored_id_variants(
            matches, load_ids_to_remove(spark, input_dir)
        )
        flagged = crawl.flag_matches(matches, removed=materialize(removal_ids))
        report = flagged.groupBy("season").agg(
            count_if(~col("removed")).alias("kept_count"),
            count_if("removed").alias("removed_count"),
        )
        report = outputs.save("purge_report", report)
        if not report.filter("removed_count > 0").isEmpty():
            store.replace(flagged.filter("NOT removed").select(matches.columns))
    return report


def _build_lookup_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build one row per match with its stored prices and, if it is valid, header and line-ups."""
    lineup_columns = [*both_sides(FORMATION), *line_columns(1), *line_columns(2)]
    current = cleaning.null_unavailable_odds(
        load_current_rows(spark, input_dir), keep_zero=True
    )
    columns = [
        "match_id",
        *_STORED_COLUMNS,
        *cleaning.VALIDATED_COLUMNS,
        *lineup_columns,
    ]
    current = materialize(current.select(columns))
    valid = cleaning.valid_matches(
        current, read_table(spark, input_dir, "league_aliases")
    )
    null_ratings = collection_literal([None] * LINEUP_SLOTS, "array<double>")
    with_lineups = ratings.expand_ratings(
        imputation.fill_formations(valid)
    ).withColumns(
        {name: coalesce(name, null_ratings) for name in both_sides(ratings.PLAYERS)}
    )
    return union_by_name(
        df.select(
            "match_id",
            lit(status).alias("lookup_status"),
            *_STORED_COLUMNS,
            *display_columns
        )
        for status, df, display_columns in (
            ("found", with_lineups, _DISPLAY_COLUMNS),
            ("rejected", current.filter(~cleaning.is_valid()), ()),
        )
    )


def lookup_matches(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    match_ids: Sequence[str] | str | None = None,
    rebuild: bool = False,
) -> DataFrame:
    """Look up header, prices and line-ups by match id, marking unmatched ids as ``unknown``.

    ``match_ids`` defaults to the ids in the review lists. All matches are written once to
    ``match_lookup``, sorted by id and with Bloom filters, so each id reads about one row group.
    Prices of 0 are returned as stored.
    """
    lookup_table = Outputs(spark, output_dir).table("match_lookup", sort_by="match_id")
    if rebuild or not lookup_table.exists():
        with temporary_steps(spark):
            lookup_table.replace(_build_lookup_rows(spark, input_dir))
    if match_ids is None:
        ids = crawl.review_list_lines(read_table(spark, input_dir, "id_lists"))
    else:
        requested_ids = [match_ids] if isinstance(match_ids, str) else match_ids
        ids = create_literal_df(spark, zip(requested_ids), "match_id string")
    ids = ids.select("match_id").distinct()
    results = ids.join(find_by_id(lookup_table.read(), ids), "match_id", "left")
    return results.fillna({"lookup_status": "unknown"})
