"""Tests for model performance on held-out matches and for model persistence."""

import math
import statistics
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col

from tests.helpers import (
    assert_same_rows,
    make_raw_match,
    collect_values,
    write_tables,
)
from touchline.functions.outcomes import match_outcome
from touchline.plans import modelling
from touchline.plans.evaluation import regression_metrics
from touchline.plans.features import build_model_table
from touchline.schema import SIDES, SINGLE_PRICES
from touchline.sources.store import Outputs

ODDS_SCHEMA = "league string, bet_1 double, bet_x double, bet_2 double"


@pytest.fixture(scope="module")
def out(tmp_path_factory):
    return str(tmp_path_factory.mktemp("models"))


@pytest.fixture(scope="module")
def table(spark, sample, out):
    return build_model_table(spark, sample, out)


@pytest.fixture
def run(spark, sample, out, table):
    """Return a function that runs a job on the sample data, reusing the saved model table."""
    return lambda job, **options: job(spark, sample, out, **options).toPandas()


def assert_useful_goal_forecasts(pdf):
    train = pdf[pdf.split_name == "train"]
    test = pdf[pdf.split_name == "test"]
    assert len(test) > 1000
    for label_col, pred_col in (("goals_1", "pred_1"), ("goals_2", "pred_2")):
        assert (
            pdf[pred_col].between(train[label_col].min(), train[label_col].max()).all()
        )
        assert test[pred_col].corr(test[label_col]) > 0.2
        assert abs(test[pred_col].mean() - test[label_col].mean()) < 0.2


def test_odds_only_forest_predicts_goals_from_odds_alone(spark, sample, table):
    forecasts = modelling.goals_forest_odds_only(spark, sample).toPandas()
    assert_useful_goal_forecasts(forecasts)
    with_odds = forecasts.merge(table.select("match_id", *SINGLE_PRICES).toPandas())
    assert len(with_odds) == table.count()
    assert (with_odds.groupby(list(SINGLE_PRICES)).pred_1.nunique() == 1).all()


def test_model_comparison_matches_full_forest_and_reloaded_models(
    spark, run, out, table
):
    forecasts = run(modelling.goals_forest_full)
    assert_useful_goal_forecasts(forecasts)
    test = forecasts[forecasts.split_name == "test"]

    report = run(modelling.train_and_compare_goal_models).sort_values(
        ["model_name", "threshold_no"]
    )
    assert list(report.model_name) == ["full"] * 7 + ["odds_only"] * 7
    assert (
        set(report.test_rows)
        == set(report.picks[report.threshold_no == 0])
        == {len(test)}
    )
    assert report.accuracy.min() > (test.goals_1 > test.goals_2).mean()
    side_maes = [
        (test[f"pred_{side}"] - test[f"goals_{side}"]).abs().mean() for side in SIDES
    ]
    assert report.mae.iloc[0] == pytest.approx(statistics.fmean(side_maes), abs=0.005)

    recomputed_maes = collect_values(regression_metrics(spark, out), "mae")
    assert recomputed_maes == pytest.approx(sorted(set(report.mae)))

    saved_df = Outputs(spark, out).table("goal_forecasts").read()
    for name in ("full", "odds_only"):
        expected_df = saved_df.where(col("model_name") == name).select(
            "match_id", "pred_1", "pred_2"
        )
        rescored_df = PipelineModel.load(f"{out}/goal_model_{name}").transform(
            table.join(expected_df, "match_id", "semi")
        )
        assert_same_rows(rescored_df.select(*expected_df.columns), expected_df)


def test_feature_sets_are_compared_on_same_split(spark, run, out, table):
    forecasts = run(modelling.compare_feature_sets)
    counts = forecasts.groupby(["feature_set", "input_count"]).size().to_dict()
    expected = [("base", 179), ("form", 245), ("form_formations", 257)]
    assert counts == dict.fromkeys(expected, table.count())
    assert set(forecasts.groupby("match_id").split_name.nunique()) == {1}
    assert forecasts.groupby("feature_set").pred_1.sum().nunique() == 3
    for _, group in forecasts.groupby("feature_set"):
        assert_useful_goal_forecasts(group)

    outputs = Outputs(spark, out)
    assert outputs.table("feature_set_scores").read().count() == 3 * 7
    extended_df = outputs.table("extended_model_table").read()
    last_match_expr = "array(p2_goals, p2_possession) || p2_stats"
    assert extended_df.where(
        f"NOT avg_previous_1_team_2 <=> ({last_match_expr})"
    ).isEmpty()
    rescored_df = PipelineModel.load(f"{out}/goal_model_form").transform(extended_df)
    form = forecasts[forecasts.feature_set == "form"]
    assert collect_values(rescored_df, "match_id", "pred_1") == sorted(
        zip(form.match_id, form.pred_1)
    )


def test_unplayed_match_forecasts_use_only_played_matches(spark, tmp_path):
    def make_match(row_id: int, favourite: int, **overrides) -> dict:
        odds = {f"bet_{favourite}": 1.3, "bet_x": 4.0, f"bet_{3 - favourite}": 8.0}
        return (
            make_raw_match(row_id, score=(3, 0) if favourite == 1 else (0, 3), **odds)
            | overrides
        )

    null_goals = {"goals_1": None, "goals_2": None}
    unplayed = [make_match(100, 1, match_date="01.03.2021 15:00", **null_goals)]
    unplayed.append(
        make_match(101, 2, match_date="02.03.2021 15:00", team_2="New", **null_goals)
    )
    invalid = [
        make_match(102, 1, match_date="soon", **null_goals),
        make_match(103, 1, goals_1=None),
    ]
    played = [make_match(n, 1 + (n % 3 == 0)) for n in range(1, 94)]
    tables = write_tables(tmp_path / "all", raw_matches=played + unplayed + invalid)
    forecasts = modelling.forecast_unplayed_matches(spark, tables)
    columns = (
        "previous_id_1",
        "previous_id_2",
        "previous_points_1",
        "previous_ranking_2",
        "predicted",
    )
    assert collect_values(forecasts, "match_id", *columns) == [
        ("m100", "m93", "m93", 62 * 3, 2, 1),
        ("m101", "m93", None, 62 * 3, None, 2),
    ]

    unplayed_tables = write_tables(tmp_path / "fixtures", raw_matches=unplayed)
    forecasts = modelling.forecast_unplayed_matches(spark, unplayed_tables)
    assert collect_values(forecasts, "pred_1", "predicted") == [(None, None)] * 2


def test_saved_model_scores_latest_season(run, table):
    actuals = table.select("match_id", "season", "goals_team_1").toPandas()
    scored = run(modelling.score_with_saved_model).merge(actuals)
    assert len(scored) == (actuals.season == actuals.season.max()).sum()
    assert scored.pred_1.corr(scored.goals_team_1) > 0.2
    assert (
        scored.predicted
        == (scored.pred_1 > scored.pred_2 + 0.4)
        + 2 * (scored.pred_1 + 0.4 < scored.pred_2)
    ).all()


def test_walk_forward_evaluation_beats_baselines(run, table):
    season_counts = [
        count
        for _, count in collect_values(
            table.groupBy("season").count(), "season", "count"
        )
    ]
    report = run(modelling.walk_forward_evaluation).sort_values("season")
    assert list(report.test_rows) == season_counts[1:]
    assert list(report.train_rows) == list(np.cumsum(season_counts[:-1]))
    assert (report.mae < report.baseline_mae).all()
    assert (report.accuracy > report.home_win_share).all()


def test_single_season_produces_no_forecasts(spark, tmp_path):
    tables = write_tables(tmp_path, raw_matches=[make_raw_match(1), make_raw_match(2)])
    assert modelling.score_with_saved_model(spark, tables, tmp_path / "out").isEmpty()
    assert modelling.walk_forward_evaluation(spark, tables, tmp_path / "out").isEmpty()


def test_boosted_probabilities_are_valid_and_predictive(run):
    forecasts = run(modelling.outcome_boosting)
    probabilities = forecasts[["prob_0", "prob_1", "prob_2"]].to_numpy()
    assert (probabilities >= 0).all() and np.allclose(probabilities.sum(axis=1), 1)
    assert (forecasts.predicted == probabilities.argmax(axis=1)).all()
    test = forecasts[forecasts.split_name == "test"]
    assert (
        test.prob_1[test.winner == 1].mean()
        > test.prob_1[test.winner == 2].mean() + 0.1
    )
    assert (test.predicted == test.winner).mean() > test.winner.value_counts(
        normalize=True
    ).max()
    for outcome in range(3):
        assert test[f"prob_{outcome}"].mean() == pytest.approx(
            (test.winner == outcome).mean(), abs=0.04
        )


def test_evaluation_is_empty_without_training_rows(spark, tmp_path):
    tables = write_tables(tmp_path)
    assert modelling.evaluate_saved_models(spark, tables, tmp_path / "out").isEmpty()
    assert modelling.train_incrementally(spark, tables, tmp_path / "out").isEmpty()
