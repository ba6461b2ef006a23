"""Audit match completeness, upsert refetched values and remove unrecoverable matches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_min,
    coalesce,
    col,
    count_distinct,
    explode,
    expr,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from touchline.functions.odds import count_filled_cells
from touchline.functions.text import trimmed
from touchline.operators.groups import latest, lookup, skew_join
from touchline.schema import (
    EXTRA_STATS,
    FORMATION,
    DOUBLE_CHANCE_PRICES,
    PRICES,
    SINGLE_PRICES,
    both_sides,
)
from touchline.scratch import materialize

# Completeness rules 1 to 6: every column in the group must be non-null.
REQUIRED_COLUMNS = (
    both_sides("goals"),
    both_sides("possession"),
    both_sides(FORMATION),
    both_sides("team_{}_line_1"),
    SINGLE_PRICES,
    DOUBLE_CHANCE_PRICES,
)
# Rules 7 and 8: a match needs at least MIN_CELLS populated market cells for each prefix.
REQUIRED_CELLS = (("bet_above_", "bet_below_"), ("bet_handicap",))
MIN_CELLS = 2
RULE_NUMBERS = range(1, len(REQUIRED_COLUMNS) + len(REQUIRED_CELLS) + 1)

REFETCHED_COLUMNS = (*both_sides("possession"), *PRICES, *both_sides(*EXTRA_STATS))
# The `answer` value that approves deleting a match.
APPROVAL = "t"


def broken_rules() -> Column:
    """Return an array of the completeness rule numbers that a stored match violates."""
    violations = [
        expr(" OR ".join(f"{name} IS NULL" for name in names))
        for names in REQUIRED_COLUMNS
    ]
    for prefixes in REQUIRED_CELLS:
        counts = array(
            *(count_filled_cells("market_cells", prefix) for prefix in prefixes)
        )
        violations.append(array_min(counts) < MIN_CELLS)
    return array_compact(
        array(
            *(when(violated, rule) for rule, violated in zip(RULE_NUMBERS, violations))
        )
    )


def audit_completeness(current: DataFrame) -> DataFrame:
    """Return one row per match and violated completeness rule."""
    return current.select(
        "match_id", explode(broken_rules()).alias("rule_no"), "season"
    )


def compare_audits(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare rule violations between two store snapshots, by season and rule.

    Every match in ``before`` must also exist in ``after``.
    """
    previous_audit = before.select("match_id", broken_rules().alias("before"))
    transition_counts = (
        after.select("match_id", "season", broken_rules().alias("after"))
        .join(previous_audit, "match_id", "left")
        .groupBy("season", coalesce("before", array()).alias("before"), "after")
        .count()
        .withColumn("rule_no", explode(lit(list(RULE_NUMBERS))))
    )
    was_flagged, is_flagged = (
        array_contains(audit, col("rule_no")) for audit in ("before", "after")
    )
    conditions = {
        "flagged_before": was_flagged,
        "repaired": was_flagged & ~is_flagged,
        "newly_flagged": is_flagged & ~was_flagged,
        "flagged_after": is_flagged,
    }
    return transition_counts.groupBy("season", "rule_no").agg(
        *(
            F.sum(when(condition, col("count")).otherwise(0)).alias(name)
            for name, condition in conditions.items()
        )
    )


def merge_refetched(current: DataFrame, refetched: DataFrame) -> DataFrame:
    """Join each fetch to its stored match. Shared columns end in _x (stored) and _y (fetched)."""
    shared_columns = [
        name
        for name in current.columns
        if name in refetched.columns and name != "match_id"
    ]
    fetches = materialize(latest(refetched, ["fetch_id"], "fetched_at"))
    return skew_join(
        fetches.withColumnsRenamed({name: f"{name}_y" for name in shared_columns}),
        current.withColumnsRenamed({name: f"{name}_x" for name in shared_columns}),
        ["match_id"],
        "inner",
    )


def get_latest_fetched_values(refetched: DataFrame) -> DataFrame:
    """Return the latest valid value of each column per match. Also supports streaming input."""

    def get_latest_value(name: str) -> Column:
        is_valid = f"{name} > 0" if name in PRICES else f"{name} IS NOT NULL"
        return expr(f"max_by({name}, if({is_valid}, fetch_id, NULL)) AS {name}")

    return refetched.groupBy("match_id").agg(
        max_by("season", "fetch_id").alias("season"),
        F.max("fetch_id").alias("last_fetch_id"),
        *map(get_latest_value, REFETCHED_COLUMNS),
    )


def with_refetch_columns(current: DataFrame) -> DataFrame:
    """Add any refetch-only columns missing from the store's schema as typed nulls."""
    column_types = {
        **dict.fromkeys(both_sides(*EXTRA_STATS), "double"),
        "last_fetch_id": "bigint",
    }
    missing = {
        name: dtype
        for name, dtype in column_types.items()
        if name not in current.columns
    }
    return current.withColumns(
        {name: lit(None).cast(dtype) for name, dtype in missing.items()}
    )


def upsert_matches(store: DataFrame, fetched: DataFrame) -> DataFrame:
    """Upsert the output of ``get_latest_fetched_values`` into the store.

    ``change_kind`` marks each row as inserted, updated or unchanged.
    """
    new_values = fetched.select(
        "match_id", struct(*fetched.drop("match_id").columns).alias("_new")
    )
    update_exprs = {
        name: coalesce(f"_new.{name}", name)
        for name in (*REFETCHED_COLUMNS, "last_fetch_id")
    }
    is_unchanged = struct(
        *(update_exprs[name].alias(name) for name in REFETCHED_COLUMNS)
    ).eqNullSafe(struct(*REFETCHED_COLUMNS))
    change_kind = (
        when(isnull("_stored"), "inserted")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )
    # Matches the scraper never stored have no `row_id` and take the season of their latest fetch.
    season = expr("if(row_id IS NULL, coalesce(_new.season, season), season)")
    return (
        store.withColumn("_stored", lit(True))
        .join(new_values, "match_id", "full")
        .withColumns({**update_exprs, "season": season, "change_kind": change_kind})
        .drop("_stored", "_new")
    )


def approved_removals(decisions: DataFrame) -> DataFrame:
    """Return the trimmed IDs approved for deletion at least once, regardless of other answers."""
    approvals = decisions.filter(col("answer") == APPROVAL)
    return approvals.select(trimmed("match_id").alias("match_id")).distinct()


def remove_matches(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Anti-join with the distinct ``ids`` on trimmed ``match_id``, leaving other rows unchanged."""
    keyed_df = df.withColumn("_trimmed_id", trimmed("match_id"))
    remaining_df = lookup(
        keyed_df, ids.selectExpr("match_id AS _trimmed_id"), ["_trimmed_id"], "anti"
    )
    return remaining_df.drop("_trimmed_id")


def find_stored_id_variants(store: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the trimmed ``ids`` plus their untrimmed variants in the store for exact-key joins."""
    untrimmed_ids = store.select("match_id").filter(
        col("match_id") != trimmed("match_id")
    )
    target_ids = ids.selectExpr("match_id AS wanted_id")
    return ids.select("match_id").union(
        untrimmed_ids.join(target_ids, trimmed("match_id") == col("wanted_id"), "semi")
    )


def with_open_errors(raw_matches: DataFrame, failed_matches: DataFrame) -> DataFrame:
    """Return the distinct stored row keys with the error count logged for each trimmed ID."""
    row_keys = raw_matches.select("row_id", "match_id", "season").distinct()
    error_counts = failed_matches.selectExpr(
        "match_id AS _trimmed_id", "error_count AS open_errors"
    )
    keyed_df = row_keys.withColumn("_trimmed_id", trimmed("match_id"))
    return (
        lookup(keyed_df, error_counts, ["_trimmed_id"])
        .drop("_trimmed_id")
        .fillna({"open_errors": 0})
    )


def removal_report(listed_ids: DataFrame, raw_matches: DataFrame) -> DataFrame:
    """Report deleted rows, remaining rows and remaining list lines per ID, ``removed`` or not."""
    grouped_by_id = raw_matches.groupBy(trimmed("match_id").alias("match_id"))
    return (
        listed_ids.join(
            grouped_by_id.agg(count_distinct("row_id").alias("row_count")),
            "match_id",
            "left",
        )
        .fillna({"row_count": 0})
        .selectExpr(
            "match_id",
            "removed",
            "if(removed, row_count, 0) AS rows_deleted",
            "if(removed, 0, row_count) AS rows_left",
            "if(removed, 0, line_count) AS lines_left",
        )
    )


def review_queue(
    failed_matches: DataFrame, review_lines: DataFrame, competitions: DataFrame
) -> DataFrame:
    """Join failed or manually listed matches to their competition, which often shows the cause."""
    listed_ids = (
        review_lines.select("match_id").distinct().withColumn("listed", lit(True))
    )
    return (
        failed_matches.filter("match_id != ''")
        .join(listed_ids, "match_id", "full")
        .join(competitions, "match_id", "left")
        .fillna({"error_count": 0, "listed": False})
    )
