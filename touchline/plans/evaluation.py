"""Evaluation reports for the stored goal forecasts of any number of models."""

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import evaluation
from touchline.plans.inputs import load_clean_matches
from touchline.sources.tables import read_table


def _load_forecasts(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "goal_forecasts")


def accuracy_by_confidence(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute winner prediction accuracy at increasing confidence thresholds."""
    return evaluation.accuracy_by_confidence(_load_forecasts(spark, input_dir))


def accuracy_without_draws(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each model's accuracy, excluding predicted draws."""
    return evaluation.accuracy_without_draws(_load_forecasts(spark, input_dir))


def regression_metrics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each model's goal prediction errors and proportion of variance explained."""
    return evaluation.regression_metrics(_load_forecasts(spark, input_dir))


def class_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report precision, recall and F-score per outcome, at the standard and best draw margin."""
    return evaluation.class_report(_load_forecasts(spark, input_dir))


def best_draw_margin(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the goal margin threshold for predicting a draw that maximizes three-way accuracy."""
    return evaluation.best_draw_margin(_load_forecasts(spark, input_dir))


def confusion_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each model's confusion matrix counts by actual and predicted outcome."""
    return evaluation.confusion_counts(_load_forecasts(spark, input_dir))


def goal_distribution(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare actual and predicted home goals as histograms and smoothed densities."""
    return evaluation.goal_distribution(_load_forecasts(spark, input_dir))


def true_vs_predicted(spark: SparkSession, input_dir: str) -> DataFrame:
    """Tabulate actual against predicted home goals, in place of a scatter plot."""
    return evaluation.true_vs_predicted(_load_forecasts(spark, input_dir))


def forecast_bet_profit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the profit of each model's high-confidence picks at the stored odds."""
    return evaluation.forecast_bet_profit(
        _load_forecasts(spark, input_dir), load_clean_matches(spark, input_dir)
    )
