"""Training, tuning and scoring jobs for the goal and outcome models.

Jobs that need the model table reuse the one in their output directory, unless it is stale.
"""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from itertools import chain

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, isnotnull, lit, when

from touchline.concurrency import run_concurrently
from touchline.functions.outcomes import margin_label, match_outcome
from touchline.models import boosting, goals, outcome_forest, selection, splits
from touchline.models.boosting import BoostingSettings, OutcomeAccuracy, OutcomeBoosting
from touchline.models.incremental import IncrementalModel, match_month
from touchline.models.inputs import FORM_INPUTS, FORMATION_INPUTS, INPUTS
from touchline.models.league_codes import LeagueCoder
from touchline.models.persistence import save_model
from touchline.models.preparation import FeaturePreparer
from touchline.models.splits import IS_TEST, IS_TRAIN
from touchline.models.training import training_rows
from touchline.models.training_set import TrainingSet
from touchline.operators import cleaning, evaluation, features, history, imputation
from touchline.operators.selection import list_seasons, union_by_name
from touchline.plans.features import build_model_table, transform_seasons
from touchline.plans.inputs import (
    load_clean_matches,
    load_current_rows,
    get_output_tables,
)
from touchline.schema import (
    HEADER_COLUMNS,
    OUTCOMES,
    PRICES,
    SIDES,
    SINGLE_PRICES,
    both_sides,
)
from touchline.scratch import materialize, temporary_steps
from touchline.sources.literals import create_literal_df
from touchline.sources.store import Outputs
from touchline.sources.tables import read_table

FEATURE_SETS = {
    "base": (*INPUTS,),
    "form": (*INPUTS, *FORM_INPUTS),
    "form_formations": (*INPUTS, *FORM_INPUTS, *FORMATION_INPUTS),
}
SAVED_MODELS = {
    "goals_forest": goals.fit_goal_forests,
    "outcome_boosting": boosting.fit_outcome_booster,
    "outcome_forest": outcome_forest.fit_outcome_forest,
}

_IS_VALIDATION = "fold = 0"
_IS_FIT_ROW = "fold != 0"
_TUNING_RESULTS_SCHEMA = (
    "candidate_no int, learning_rate double, max_depth int, row_sample double, train_rows bigint,"
    " cv_accuracy double, is_best boolean, test_accuracy double"
)
_PREDICTIONS_SCHEMA = "model_name string, winner int, predicted int"
_SEASON_FORECASTS_SCHEMA = "match_id string, season string, league string, pred_1 double, pred_2 double, predicted int"


def _with_labels(df: DataFrame) -> DataFrame:
    """Return the model table with the label columns ``goals_1``, ``goals_2`` and ``winner``."""
    labelled = df.withColumnsRenamed(
        {f"goals_team_{side}": f"goals_{side}" for side in SIDES}
    )
    return labelled.withColumn("winner", match_outcome(col("goals_1"), col("goals_2")))


def _build_labelled_table(
    spark: SparkSession, input_dir: str, outputs: Outputs
) -> DataFrame:
    return _with_labels(build_model_table(spark, input_dir, outputs.path))


def _build_split_table(
    spark: SparkSession, input_dir: str, outputs: Outputs
) -> DataFrame:
    return splits.split_by_league(_build_labelled_table(spark, input_dir, outputs))


def _build_prepared_table(
    spark: SparkSession, input_dir: str, outputs: Outputs
) -> DataFrame:
    df = _build_split_table(spark, input_dir, outputs)
    return FeaturePreparer().fit(df.filter(IS_TRAIN)).transform(df)


def _assign_train_folds(df: DataFrame) -> DataFrame:
    return materialize(splits.assign_folds(df.filter(IS_TRAIN)))


def split_by_league(spark: SparkSession, input_dir: str) -> DataFrame:
    """Create a reproducible random 70/30 train/test split, stratified by league."""
    matches = load_clean_matches(spark, input_dir, "match_id", "league")
    return splits.split_by_league(materialize(matches))


def prepare_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardise the 179 numeric features and index the leagues, fitting on training rows only."""
    prepared = _build_prepared_table(spark, input_dir, Outputs(spark, output_dir))
    return prepared.select("match_id", "league", "split_name", "league_index", "scaled")


def _predict_goals(model: PipelineModel, df: DataFrame) -> DataFrame:
    return model.transform(df).select(
        "match_id", *both_sides("goals"), "split_name", *both_sides("pred")
    )


def _compare_model_metrics(test_forecasts: DataFrame) -> DataFrame:
    """Join each model's winner accuracy by confidence to its goal regression metrics."""
    metrics = evaluation.regression_metrics(test_forecasts).select(
        "model_name", "mae", "rmse", "r2"
    )
    accuracy = evaluation.accuracy_by_confidence(test_forecasts)
    return accuracy.withColumnRenamed("forecasts", "test_rows").join(
        metrics, "model_name"
    )


def goals_forest_odds_only(spark: SparkSession, input_dir: str) -> DataFrame:
    """Train the baseline, which forecasts both sides' goals from the three single prices alone."""
    df = (
        materialize(load_clean_matches(spark, input_dir, *HEADER_COLUMNS, *PRICES))
        .transform(imputation.derive_missing_odds)
        .transform(imputation.fill_odds_team_mean)
        .transform(materialize)
        .transform(splits.split_by_league)
    )
    return _predict_goals(goals.fit_odds_only_model(df.filter(IS_TRAIN)), df)


def goals_forest_full(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the main goal model on prices, league and both teams' previous matches."""
    df = _build_split_table(spark, input_dir, Outputs(spark, output_dir))
    return _predict_goals(goals.fit_goal_model(df.filter(IS_TRAIN)), df)


def train_and_compare_goal_models(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the odds-only and full goal models, and compare them on the same test set.

    Saves ``goal_model_odds_only`` and ``goal_model_full``, and writes their test forecasts to
    ``goal_forecasts``, so that the evaluation jobs can use the output directory as their input.
    """
    outputs = Outputs(spark, output_dir)
    df = _build_split_table(spark, input_dir, outputs)
    train_df = df.filter(IS_TRAIN)
    preprocessor = FeaturePreparer().fit(train_df)

    def train_and_predict(
        model_name: str, fit: Callable[..., PipelineModel]
    ) -> DataFrame:
        model = fit(train_df, shared=preprocessor)
        save_model(model, outputs.folder(f"goal_model_{model_name}"))
        return model.transform(df.filter(IS_TEST)).select(
            "match_id",
            lit(model_name).alias("model_name"),
            *both_sides("goals", "pred"),
        )

    odds_only_df, full_df = run_concurrently(
        spark,
        [
            partial(train_and_predict, "odds_only", goals.fit_odds_only_model),
            partial(train_and_predict, "full", goals.fit_goal_model),
        ],
    )
    return _compare_model_metrics(
        outputs.save("goal_forecasts", odds_only_df.unionByName(full_df))
    )


def compare_feature_sets(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate on the same test set whether recent form and formations improve the goal model.

    Writes ``extended_model_table``, a ``goal_model_<set>`` for each of the ``FEATURE_SETS``, their
    test scores to ``feature_set_scores``, and the returned ``feature_set_forecasts``.
    """
    outputs = Outputs(spark, output_dir)
    split_df = features.with_formation_groups(
        _build_split_table(spark, input_dir, outputs)
    )
    extended = features.with_recent_averages(
        split_df, outputs.table("transformed_seasons").read()
    )
    df = outputs.save("extended_model_table", extended)
    train_df = df.filter(IS_TRAIN)
    preprocessor = FeaturePreparer(
        list(dict.fromkeys(chain(*FEATURE_SETS.values())))
    ).fit(train_df)

    def train_and_predict(feature_set: str, inputs: Sequence[str]) -> DataFrame:
        training_set = TrainingSet(
            train_df, both_sides("goals"), preprocessor.restricted_to(inputs)
        )
        model = goals.fit_goal_forests(training_set)
        save_model(model, outputs.folder(f"goal_model_{feature_set}"))
        predictions = _predict_goals(model, df)
        name_col = lit(feature_set).alias("feature_set")
        count_col = lit(len(inputs)).alias("input_count")
        return predictions.select(
            name_col, "match_id", count_col, *predictions.columns[1:]
        )

    forecast_dfs = run_concurrently(
        spark, [partial(train_and_predict, *item) for item in FEATURE_SETS.items()]
    )
    forecasts = outputs.save("feature_set_forecasts", union_by_name(forecast_dfs))
    test_forecasts = forecasts.filter(IS_TEST).withColumnRenamed(
        "feature_set", "model_name"
    )
    outputs.table("feature_set_scores").replace(_compare_model_metrics(test_forecasts))
    return forecasts


def forecast_unplayed_matches(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast the stored matches that have no score yet, training on all played matches.

    Rewrites ``transformed_seasons`` and writes ``fixture_forecasts``. The forecasts are null if
    there are no played matches.
    """
    outputs = Outputs(spark, output_dir)
    header = [
        "match_id",
        "season",
        "kickoff",
        "league",
        *both_sides("team"),
        *SINGLE_PRICES,
    ]
    aliases = read_table(spark, input_dir, "league_aliases")
    fixtures = cleaning.fixtures(load_current_rows(spark, input_dir), aliases).select(
        *header
    )
    transformed = transform_seasons(spark, input_dir, outputs.path)
    balanced = imputation.teams_are_balanced(
        read_table(spark, input_dir, "raw_matches")
    )
    df = materialize(
        _with_labels(features.model_table(transformed, balanced, materialize(fixtures)))
    )

    played = df.filter("winner IS NOT NULL")
    unplayed = df.filter("winner IS NULL")
    if played.isEmpty():
        scored = unplayed.withColumns(
            dict.fromkeys(both_sides("pred"), lit(None).cast("double"))
        )
    else:
        scored = goals.fit_goal_model(played).transform(unplayed)
    points_index = history.TOTALS.index("total_points")
    forecasts = scored.selectExpr(
        *header,
        *both_sides("previous_id"),
        *(
            f"p{side}_totals[{points_index}] AS previous_points_{side}"
            for side in SIDES
        ),
        *(f"p{side}_ranking AS previous_ranking_{side}" for side in SIDES),
        *both_sides("pred"),
    )
    predicted = when(isnotnull("pred_1"), margin_label(col("pred_1"), col("pred_2")))
    return outputs.save(
        "fixture_forecasts", forecasts.withColumn("predicted", predicted)
    )


def score_with_saved_model(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the goal model on earlier seasons, save and reload it, and score the latest season.

    Saves ``goal_model`` and writes ``season_forecasts``. Raises ``RuntimeError`` if the reloaded
    model's forecasts differ from the original model's.
    """
    outputs = Outputs(spark, output_dir)
    df = _build_labelled_table(spark, input_dir, outputs)
    seasons = list_seasons(df)
    if len(seasons) < 2:
        return create_literal_df(spark, [], _SEASON_FORECASTS_SCHEMA)
    is_latest_season = col("season") == seasons[-1]
    model = goals.fit_goal_model(df.filter(~is_latest_season))
    model_path = save_model(model, outputs.folder("goal_model"))

    def predict(pipeline_model: PipelineModel) -> DataFrame:
        predicted = margin_label(col("pred_1"), col("pred_2")).alias("predicted")
        return pipeline_model.transform(df.filter(is_latest_season)).select(
            "match_id", "season", "league", *both_sides("pred"), predicted
        )

    reloaded_forecasts = materialize(predict(PipelineModel.load(model_path)))
    if not reloaded_forecasts.exceptAll(predict(model)).isEmpty():
        raise RuntimeError(
            f"the model saved in {model_path} forecasts differently after loading"
        )
    return outputs.season_table("season_forecasts").replace(reloaded_forecasts).read()


def evaluate_saved_models(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the goal model and both outcome models, and compare them on the same test set.

    The ``SAVED_MODELS`` are stored under ``models``. A model is trained and saved first only if it
    is missing or was trained on another model table revision, whose split would differ. Writes
    ``test_predictions``, the goal model's ``goal_errors``, and the returned ``model_report``.
    """
    outputs = Outputs(spark, output_dir)
    df = _build_split_table(spark, input_dir, outputs)
    revision = get_output_tables(outputs)[1].revision()
    if df.filter(IS_TRAIN).isEmpty():
        return evaluation.outcome_report(
            create_literal_df(spark, [], _PREDICTIONS_SCHEMA)
        )

    model_dirs = {name: outputs.folder(f"models/{name}") for name in SAVED_MODELS}
    stale_models = {
        name for name, model_dir in model_dirs.items() if model_dir.source() != revision
    }
    labels = [*both_sides("goals"), "winner"]
    training_set = TrainingSet(df.filter(IS_TRAIN), labels) if stale_models else None

    def predict(model_name: str) -> DataFrame:
        model_dir = model_dirs[model_name]
        if model_name in stale_models:
            save_model(SAVED_MODELS[model_name](training_set), model_dir)
            model_dir.stamp(revision)
        scored = PipelineModel.load(model_dir.path).transform(df.filter(IS_TEST))
        pred_cols = [col(name) for name in both_sides("pred") if name in scored.columns]
        predicted = (
            margin_label(*pred_cols) if pred_cols else col("predicted").cast("int")
        )
        return scored.select(
            lit(model_name).alias("model_name"),
            *(
                "match_id",
                *both_sides("goals"),
                "winner",
                predicted.alias("predicted"),
                *pred_cols,
            ),
        )

    prediction_dfs = run_concurrently(
        spark, [partial(predict, name) for name in SAVED_MODELS]
    )
    predictions = outputs.save("test_predictions", union_by_name(prediction_dfs))
    outputs.table("goal_errors").replace(evaluation.regression_metrics(predictions))
    return outputs.save("model_report", evaluation.outcome_report(predictions))


def train_incrementally(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    until: date | None = None,
) -> DataFrame:
    """Forecast each month's outcomes from earlier months only, then train on that month.

    A run resumes after the last month of the saved ``incremental_model`` and stops before the
    month of ``until``. Pass a date in an incomplete month: late-arriving matches in months already
    trained on are ignored. Appends to the returned ``monthly_forecasts``, and writes
    ``monthly_accuracy``.
    """
    outputs = Outputs(spark, output_dir)
    df = _build_labelled_table(spark, input_dir, outputs)
    if until:
        df = df.filter(
            match_month() < lit(until.replace(day=1).isoformat()).cast("date")
        )
    state_table = outputs.table("incremental_model")
    forecast_table = outputs.table("monthly_forecasts")
    with temporary_steps(spark):
        forecasts, model = IncrementalModel.load(state_table).follow(df)
        # Save the model last: a failed run leaves it unchanged and a retry overwrites the batch.
        batch = state_table.next_batch()
        forecast_table.put(forecasts, batch)
        model.save(state_table, batch)
    accuracy = expr("avg(double(predicted = winner)) AS accuracy")
    by_month = forecast_table.read().groupBy("match_month", "learned_rows")
    outputs.table("monthly_accuracy").replace(
        by_month.agg(count("*").alias("matches"), accuracy)
    )
    return forecast_table.read()


def walk_forward_evaluation(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest the goal model by training on past seasons and forecasting the next."""
    return goals.walk_forward(
        _build_labelled_table(spark, input_dir, Outputs(spark, output_dir))
    )


def outcome_boosting(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Train boosted trees that predict the three outcome probabilities for each match."""
    outputs = Outputs(spark, output_dir)
    prepared = LeagueCoder().transform(_build_prepared_table(spark, input_dir, outputs))
    booster = OutcomeBoosting(settings).fit(prepared.filter(IS_TRAIN))
    probability_cols = (f"prob_{outcome}" for outcome in OUTCOMES)
    return booster.transform(prepared).select(
        "match_id", "winner", "split_name", *probability_cols, "predicted"
    )


def tune_boosting(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    candidates: Sequence[BoostingSettings] = boosting.CANDIDATES,
    max_fit_rows: int | None = None,
) -> DataFrame:
    """Tune the boosting hyperparameters with five-fold cross-validation and test the best model.

    Preprocessing is fitted within each fold. The trees are fitted on all of a fold's training
    rows, or a seeded sample of ``max_fit_rows``, and validated on all held-out rows. The best
    candidate is refitted on the full training set and saved as ``tuned_booster``. Writes the
    results to ``boosting_candidates``, which ``boosting_curve`` reads.
    """
    outputs = Outputs(spark, output_dir)
    df = _build_split_table(spark, input_dir, outputs)
    train_df = _assign_train_folds(df)
    cv_model = boosting.cross_validate(train_df, candidates, max_fit_rows)
    scores = list(map(float, cv_model.avgMetrics))
    best_index = scores.index(max(scores))
    train_count = train_df.count()
    save_model(cv_model.bestModel, outputs.folder("tuned_booster"))
    test_accuracy = OutcomeAccuracy().evaluate(
        cv_model.bestModel.transform(df.filter(IS_TEST))
    )
    results = [
        (
            index,
            settings.learning_rate,
            settings.max_depth,
            settings.row_sample,
            train_count,
            score,
        )
        + ((True, test_accuracy) if index == best_index else (False, None))
        for index, (settings, score) in enumerate(zip(candidates, scores))
    ]
    return outputs.save(
        "boosting_candidates", create_literal_df(spark, results, _TUNING_RESULTS_SCHEMA)
    )


def _load_tuned_settings(outputs: Outputs) -> BoostingSettings:
    tuning_results = outputs.table("boosting_candidates")
    if not tuning_results.exists():
        return BoostingSettings()
    best = tuning_results.read().filter("is_best").first()
    return BoostingSettings(best.learning_rate, best.max_depth, best.row_sample)


def boosting_curve(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings | None = None,
) -> DataFrame:
    """Compute accuracy after each boosting round, until the validation loss stops improving.

    If ``settings`` is omitted, uses the best ones ``tune_boosting`` wrote to the output directory,
    falling back to the defaults. A fifth of the training rows is held out for validation.
    """
    outputs = Outputs(spark, output_dir)
    df = _build_split_table(spark, input_dir, outputs)
    train_df = _assign_train_folds(df)
    preprocessor = PipelineModel([FeaturePreparer().fit(train_df), LeagueCoder()])
    fit_df = preprocessor.transform(train_df.filter(_IS_FIT_ROW))
    booster = OutcomeBoosting(settings or _load_tuned_settings(outputs)).fit(fit_df)
    eval_df = train_df.withColumn(
        "role", expr(f"if({_IS_FIT_ROW}, 'fitted', 'validation')")
    ).drop("fold")
    eval_df = eval_df.unionByName(df.filter(IS_TEST).withColumn("role", lit("test")))
    return boosting.learning_curve(booster, preprocessor.transform(eval_df))


def tune_outcome_forest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    candidates: Sequence[outcome_forest.ForestSettings] = outcome_forest.CANDIDATES,
    max_fit_rows: int | None = None,
) -> DataFrame:
    """Rank outcome forests by accuracy on predicted wins, validating on 20% of the training rows.

    The forests are fitted on the other 80%. A deep forest grows with the row count and must fit in
    one process's memory; set ``max_fit_rows`` to fit on a seeded sample instead. Saves the best
    model, with its preprocessing stages, as ``outcome_forest``.
    """
    outputs = Outputs(spark, output_dir)
    train_df = _assign_train_folds(_build_split_table(spark, input_dir, outputs))
    preprocessor = PipelineModel([FeaturePreparer().fit(train_df), LeagueCoder()])
    sampled_df = splits.draw_at_most(train_df.filter(_IS_FIT_ROW), max_fit_rows)
    fit_df, validation_df = (
        training_rows(preprocessor.transform(df), ["winner"])
        for df in (sampled_df, train_df.filter(_IS_VALIDATION))
    )
    ranking, best_model = outcome_forest.compare_forests(
        fit_df, validation_df, train_df.count(), candidates
    )
    save_model(
        PipelineModel([*preprocessor.stages, best_model]),
        outputs.folder("outcome_forest"),
    )
    return ranking


def select_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify the model table's features as useful, noisy, redundant or constant.

    Returns one row per feature, including the league. Each row also has the validation scores of
    forests trained on all features and on the selected ones; test rows are not used. Writes this
    report to ``feature_verdicts``, and the table with only the selected features to
    ``selected_model_table``.
    """
    outputs = Outputs(spark, output_dir)
    df = _build_split_table(spark, input_dir, outputs)
    train_df = _assign_train_folds(df)
    fit_df = train_df.filter(_IS_FIT_ROW)
    validation_df = train_df.filter(_IS_VALIDATION)
    preprocessor = FeaturePreparer().fit(fit_df)
    assess = partial(selection.assess_inputs, fit_df, preprocessor)
    validate = partial(
        selection.validation_scores, fit_df, validation_df, preparation=preprocessor
    )
    assessments, baseline_scores = run_concurrently(
        spark, [assess, partial(validate, selection.ALL_INPUTS)]
    )
    selected_features = [row.feature for row in assessments if row.verdict == "kept"]
    selected_scores = validate(selected_features)

    base_cols = [
        "match_id",
        "season",
        "league",
        "split_name",
        *both_sides("goals"),
        "winner",
    ]
    outputs.table("selected_model_table").replace(
        df.selectExpr(
            *base_cols,
            *(
                f"{INPUTS[name]} AS {name}"
                for name in selected_features
                if name in INPUTS
            ),
        )
    )
    score_cols = {
        f"{metric}_{feature_set}": lit(row[metric]).cast("double")
        for metric in ("mae", "accuracy")
        for feature_set, row in (("all", baseline_scores), ("kept", selected_scores))
    }
    report = create_literal_df(spark, assessments, selection.VERDICTS).withColumns(
        score_cols
    )
    return outputs.save("feature_verdicts", report)
