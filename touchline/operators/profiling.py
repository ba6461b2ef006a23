"""Data profiling for match tables: counts, summary statistics and missing values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from touchline.functions.expressions import collection_literal
from touchline.functions.odds import count_offers
from touchline.operators.ordered import OrderedGroups
from touchline.operators.statistics import quantiles, value_counts
from touchline.operators.teams import own, to_team_matches
from touchline.schema import (
    FORMATION,
    LINEUP_SLOTS,
    DOUBLE_CHANCE_PRICES,
    SINGLE_PRICES,
    STORED_STATS,
    both_sides,
)
from touchline.scratch import materialize

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
PRICE_TRIPLES = {"result": SINGLE_PRICES, "double_chance": DOUBLE_CHANCE_PRICES}
# The header, statistic and formation columns of a stored row.
STORED_VALUES = (
    *("match_date", "league", "turn", "winner"),
    *both_sides("team", "goals", FORMATION, *STORED_STATS),
)


def league_counts(matches: DataFrame) -> DataFrame:
    """Count matches by league and season, with a subtotal per league (null ``season``)."""
    return matches.groupingSets(
        [["league", "season"], ["league"]], "league", "season"
    ).agg(F.count("*").alias("match_count"), count_if("renamed").alias("renamed_count"))


def outcome_counts(matches: DataFrame) -> DataFrame:
    """Return a single row counting all matches, home wins, draws and away wins, based on goals."""
    return matches.selectExpr(
        "count(*) AS total_matches",
        "count_if(goals_1 > goals_2) AS home_wins",
        "count_if(goals_1 = goals_2) AS draws",
        "count_if(goals_1 < goals_2) AS away_wins",
    )


def _unpivot_values(matches: DataFrame, columns: Sequence[str]) -> DataFrame:
    return matches.unpivot([], list(columns), "column_name", "value")


def _include_all_columns(summary: DataFrame, columns: Sequence[str]) -> DataFrame:
    names = explode(collection_literal(list(columns), "array<string>")).alias(
        "column_name"
    )
    return (
        summary.sparkSession.range(0, 1, 1, 1)
        .select(names)
        .join(summary, "column_name", "left")
    )


def describe_columns(matches: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample stddev, min, max and exact quartiles of numeric columns.

    The table is scanned once to build a histogram, from which all statistics are derived.
    """
    values = _unpivot_values(matches, columns).withColumn(
        "value", col("value").cast("double")
    )
    histogram = materialize(value_counts(values, ["column_name"]))
    basic_stats = histogram.groupBy("column_name").agg(
        F.sum("occurrences").alias("value_count"),
        expr("sum(value * occurrences) / sum(occurrences)").alias("mean_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    sum_of_squares = expr("sum(pow(value - mean_value, 2) * occurrences)")
    summary = (
        histogram.join(broadcast(basic_stats), "column_name")
        .groupBy(*basic_stats.columns)
        .agg(sqrt(try_divide(sum_of_squares, col("value_count") - 1)).alias("std_dev"))
        .join(quantiles(histogram, ["column_name"], QUARTILES), "column_name")
    )
    return (
        _include_all_columns(summary, columns)
        .fillna({"value_count": 0})
        .select(
            "column_name",
            "value_count",
            "mean_value",
            "std_dev",
            "min_value",
            *QUARTILES,
            "max_value",
        )
    )


def distinct_values(matches: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count matches for each distinct value of the given string columns, including null."""
    values = _unpivot_values(matches, columns).withColumnRenamed("value", "value_text")
    return values.groupBy("column_name", "value_text").agg(
        F.count("*").alias("match_count")
    )


def cardinalities(matches: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact row, null and distinct counts for the given string columns."""
    summary = (
        distinct_values(matches, columns)
        .groupBy("column_name")
        .agg(
            F.sum("match_count").alias("row_count"),
            expr("sum(match_count) FILTER (WHERE value_text IS NULL)").alias(
                "null_count"
            ),
            F.count("value_text").alias("distinct_count"),
        )
    )
    return _include_all_columns(summary, columns).fillna(0)


def null_counts(matches: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return non-zero null counts by season and column. Columns not in the schema are ignored."""
    existing_columns = [name for name in columns if name in matches.columns]
    null_count_map = expr(
        "map("
        + ", ".join(
            f"'{name}', count(*) - count(`{name}`)" for name in existing_columns
        )
        + ")"
    )
    return (
        matches.groupBy("season")
        .agg(null_count_map.alias("gaps"), F.count("*").alias("match_count"))
        .select(
            "season", explode("gaps").alias("column_name", "null_count"), "match_count"
        )
        .filter("null_count > 0")
    )


def missing_ratings_report(matches: DataFrame) -> DataFrame:
    """Count lineups with a null ``players_team_N`` by season, side, slot and league.

    A side's ratings are either all present or all missing, so every slot has the same counts.
    """
    unrated_lineups = to_team_matches(matches, players=own("players_team_{}")).filter(
        "players IS NULL"
    )
    counts_by_league = unrated_lineups.groupBy("season", "side", "league").agg(
        F.count("*").alias("missing_count")
    )
    with_totals = OrderedGroups.of(
        materialize(counts_by_league), ["season", "side"], ["league"]
    ).running(totals={"slot_missing_count": col("missing_count")})
    slot = explode(sequence(lit(0), lit(LINEUP_SLOTS - 1))).alias("slot")
    return with_totals.rows.select(
        "season", "side", slot, "league", "missing_count", "slot_missing_count"
    )


def price_gaps(stage_name: str) -> Column:
    """Flag the null prices in each triple at this pipeline stage, for ``market_null_profile``."""
    return array(
        *(
            struct(
                lit(stage_name).alias("stage_name"),
                lit(triple).alias("triple"),
                isnull(first).alias("first_null"),
                isnull(second).alias("second_null"),
                isnull(third).alias("third_null"),
            )
            for triple, (first, second, third) in PRICE_TRIPLES.items()
        )
    )


def market_null_profile(
    matches: DataFrame, null_flag_columns: Sequence[str]
) -> DataFrame:
    """Count matches missing each price, and missing all three, by season, stage and triple."""
    flag_fields = ("first_null", "second_null", "third_null")
    return (
        matches.select("season", inline(concat(*null_flag_columns)))
        .groupBy("season", "stage_name", "triple")
        .agg(
            count_if(expr(" AND ".join(flag_fields))).alias("all_null"),
            *(count_if(name).alias(name) for name in flag_fields),
        )
    )


def with_market_counts(matches: DataFrame) -> DataFrame:
    """Add the number of handicap prices and "above" totals prices offered for each match."""
    return matches.withColumns(
        {
            f"{market}_count": count_offers("market_cells", f"bet_{market}")
            for market in ("handicap", "above")
        }
    )


def market_coverage(matches: DataFrame, min_offers: int = 3) -> DataFrame:
    """Count the offered line prices and the matches with fewer than ``min_offers``, by season."""
    return (
        with_market_counts(matches)
        .groupBy("season")
        .agg(
            F.count("*").alias("match_count"),
            F.sum("handicap_count").alias("handicap_cells"),
            F.sum("above_count").alias("above_cells"),
            count_if(col("handicap_count") < min_offers).alias("few_handicap"),
            count_if(col("above_count") < min_offers).alias("few_above"),
        )
    )


def number_matches(matches: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``sort_no``, a global row number sorted by ``order`` (nulls last), then ``match_id``."""
    null_flags = {f"_{name}_is_null": isnull(name) for name in order}
    nulls_last_order = [column for pair in zip(null_flags, order) for column in pair]
    global_group = OrderedGroups.of(
        matches.withColumns(null_flags), [], [*nulls_last_order, "match_id"]
    )
    return global_group.numbered("sort_no").rows.drop(*null_flags)


def first_matches(matches: DataFrame, count: int) -> DataFrame:
    """Return the earliest ``count`` matches with a 1-based row number in ``sort_no``."""
    order = ["kickoff", "match_id"]
    match_struct = struct(*order, *matches.drop(*order).columns)
    earliest_matches = (
        matches.orderBy(*order)
        .limit(count)
        .agg(sort_array(collect_list(match_struct)).alias("all"))
    )
    return earliest_matches.select(posexplode("all")).selectExpr(
        "pos + 1 AS sort_no", "col.*"
    )


def approx_quartiles(
    matches: DataFrame, columns: Sequence[str], accuracy: int = 5000
) -> DataFrame:
    """Estimate quartiles per season using mergeable sketches.

    The relative rank error is at most 1/``accuracy``.
    """
    double_columns = [col(name).cast("double") for name in columns]
    values = matches.select("season", *double_columns).unpivot(
        "season", list(columns), "column_name", "value"
    )
    estimates = percentile_approx("value", list(QUARTILES.values()), accuracy)
    return (
        values.filter("value IS NOT NULL")
        .groupBy("season", "column_name")
        .agg(F.count("*").alias("value_count"), estimates.alias("estimates"))
        .withColumns(
            {name: get("estimates", index) for index, name in enumerate(QUARTILES)}
        )
        .drop("estimates")
    )


def approx_cardinalities(
    matches: DataFrame,
    columns_by_subject: Mapping[str, Sequence[str]],
    sketch_bits: int = 14,
) -> DataFrame:
    """Estimate distinct counts across each subject's columns, per season and overall (null season).

    The overall estimate merges the per-season HyperLogLog sketches. With 14 bits of precision, the
    standard error is below 1%.
    """
    subject_values = (
        struct(lit(subject).alias("subject"), col(name).alias("value"))
        for subject, columns in columns_by_subject.items()
        for name in columns
    )
    # Hash the values first because the sketch ignores empty strings.
    value_hash = when(isnotnull("value"), xxhash64("value"))
    return (
        matches.select("season", inline(array(*subject_values)))
        .groupBy("subject", "season")
        .agg(
            F.count("value").alias("values"),
            hll_sketch_agg(value_hash, sketch_bits).alias("sketch"),
        )
        .groupingSets([["subject", "season"], ["subject"]], "subject", "season")
        .agg(
            F.sum("values").alias("value_count"),
            hll_sketch_estimate(hll_union_agg("sketch", True)).alias(
                "distinct_estimate"
            ),
        )
    )
