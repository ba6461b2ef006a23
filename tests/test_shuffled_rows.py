"""Tests that wide rows are shuffled only when necessary and that task sizes stay bounded."""

import re

from tests.helpers import (
    capture_executed_plans,
    create_df,
    make_raw_match,
    collect_values,
    write_tables,
)
from touchline.jobs import JOBS
from touchline.operators import (
    bands,
    cleaning,
    features,
    imputation,
    markets,
    match_store,
)


def capture_shuffles(spark, action) -> list[tuple[str, str]]:
    """Run an action and return the input columns and partitioning of each shuffle."""
    plans = "\n".join(capture_executed_plans(spark, action))
    return re.findall(r"\) Exchange\nInput \[\d+\]: (.*)\nArguments: (.*)", plans)


def test_deduplication_shuffles_only_duplicate_matches(spark):
    rows = [(f"m{n}", n) for n in range(100)] + [("m1", 100), ("m1", 100), ("m2", 2)]
    raw_df = create_df(spark, "match_id string, row_id long", rows)
    latest_row_ids = []
    *_, plan = capture_executed_plans(
        spark,
        lambda: latest_row_ids.extend(
            collect_values(cleaning.current_rows(raw_df, wide=True), "row_id")
        ),
    )
    assert latest_row_ids == [0, *range(2, 101)]
    assert plan.index("Union") < plan.index("Window")


def test_team_mean_imputation_does_not_shuffle_intermediate_columns(spark):
    rows = [("s", "A", "B", price) for price in (1.5, 2.5, None)]
    matches_df = create_df(
        spark, "season string, team_1 string, team_2 string, bet_1 double", rows
    )
    imputed_df = imputation.fill_from_team(matches_df, ["bet_1"], balanced=True)
    shuffles = capture_shuffles(spark, imputed_df.collect)
    assert shuffles and all(columns.count("#") <= 4 for columns, _ in shuffles)
    assert collect_values(imputed_df, "bet_1") == [1.5, 2.0, 2.5]


def test_previous_match_lookup_excludes_feature_columns(spark, tmp_path):
    matches = [make_raw_match(1, score=(3, 1)), make_raw_match(2, "B", "C")]
    input_dir = write_tables(tmp_path, raw_matches=matches)
    plans = capture_executed_plans(
        spark, lambda: JOBS["build_model_table"](spark, input_dir, tmp_path / "o")
    )
    played_exprs = re.findall(
        r"CASE WHEN is_played#\d+ THEN (.*) AS played#", "\n".join(plans)
    )
    assert played_exprs and not any("players" in expr for expr in played_exprs)
    model_df = JOBS["build_model_table"](spark, input_dir, tmp_path / "o")
    assert collect_values(model_df, "match_id", "p1_goals", "p3_goals", "p2_stats") == [
        ("m1", None, None, None),
        ("m2", 1, 3, None),
    ]


def test_price_reconciliation_respects_max_task_rows(spark):
    session, findings = spark.newSession(), []
    session.conf.set("spark.touchline.maxTaskRows", "2")
    num_pages = session.sparkContext.defaultParallelism + 3
    schema = "match_id string, market string, line_value double, odds double"
    stored_df = create_df(
        session, schema, [(f"m{n}", "above", 2.5, 1.5) for n in range(num_pages * 9)]
    )
    pages_df = create_df(
        session,
        schema,
        [(f"m{n}", "above", 2.5, 1.5 + (n == 1)) for n in range(num_pages)],
    )
    shuffles = capture_shuffles(
        session,
        lambda: findings.extend(
            markets.reconcile_prices(stored_df, pages_df).collect()
        ),
    )
    assert [(row.match_id, row.finding) for row in findings] == [("m1", "differs")]
    assert any(
        f", {num_pages}), REPARTITION_BY_NUM" in partitioning
        for _, partitioning in shuffles
    )


def test_best_odds_range_respects_max_task_rows(spark):
    session, best_ranges = spark.newSession(), []
    session.conf.set("spark.touchline.maxTaskRows", "2")
    rows = [("1", 100 + n, f"m{n}", 50 if 8 <= n < 12 else -100) for n in range(20)]
    bets_df = create_df(
        session, "market string, cents long, match_id string, profit_cents long", rows
    )
    shuffles = capture_shuffles(
        session, lambda: best_ranges.extend(bands.best_odds_range(bets_df).collect())
    )
    assert [(row.band_low, row.band_high) for row in best_ranges] == [(1.08, 1.11)]
    num_partitions = max(20, session.sparkContext.defaultParallelism)
    assert any(
        "run_start" in partitioning
        and f", {num_partitions}), REPARTITION_BY_NUM" in partitioning
        for _, partitioning in shuffles
    )


def test_season_export_prefilters_store_for_duplicate_matches(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, raw_matches=[make_raw_match(1), make_raw_match(2, "C", match_id="m1")]
    )
    job = JOBS["export_and_load_seasons"]
    loaded_teams = []
    plans = capture_executed_plans(
        spark,
        lambda: loaded_teams.extend(collect_values(job(spark, input_dir), "team_1")),
    )
    (plan,) = [plan for plan in plans if re.search(r"row_id#\d+L DESC", plan)]
    assert loaded_teams == ["C"] and "bit_or" in plan


def test_combine_sources_shuffles_only_conflicting_matches(spark):
    schema = "match_id string, match_date string"
    stored_df = create_df(
        spark, f"{schema}, row_id long", [("a", "day", 1), ("b", None, 2)]
    )
    pages_df = create_df(spark, schema, [("b", "day")])
    files_df = create_df(
        spark, f"{schema}, file_name string, record_no long", [("c", "day", "f", 1)]
    )
    combine, results = match_store.combine_sources, []
    plans = capture_executed_plans(
        spark, lambda: results.append(combine(stored_df, pages_df, files_df))
    )
    assert collect_values(results[0], "match_id", "row_id", "origin") == [
        ("a", 1, "store"),
        ("b", 3, "pages"),
        ("c", 4, "season_file"),
    ]
    (plan,) = [plan for plan in plans if "Window" in plan]
    assert plan.index("Union") < plan.index("Window")


def test_refresh_does_not_shuffle_features_by_match_id(spark):
    session, rebuilt_rows = spark.newSession(), []
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    feature_exprs = (
        f"id AS {name}_team_{side}"
        for name in features.SIDE_FEATURES
        for side in (1, 2)
    )
    transformed_df = session.range(0, 9, 1, 2).selectExpr(
        *("string(id) AS match_id", "string(id div 3) AS season", "'L' AS league"),
        *("timestamp_seconds(id) AS kickoff", "'A' AS team_1", "'B' AS team_2"),
        *("2D AS bet_1", "3D AS bet_x", "4D AS bet_2", *feature_exprs),
    )
    transformed_df = transformed_df.localCheckpoint()
    links_df = (
        features.flag_affected_by_season(transformed_df, "1")
        .filter("is_touched")
        .localCheckpoint()
    )

    def rebuild() -> None:
        rebuilt_rows.extend(
            collect_values(
                features.build_model_rows(transformed_df, links_df),
                "match_id",
                "p1_stats",
            )
        )

    feature_partitionings = [
        partitioning
        for columns, partitioning in capture_shuffles(session, rebuild)
        if "stats" in columns
    ]
    assert not any(
        partitioning.startswith("hashpartitioning(match_id#")
        for partitioning in feature_partitionings
    )
    assert rebuilt_rows == [(str(n), n - 1) for n in range(3, 7)]
