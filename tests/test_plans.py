"""Tests for shuffle behaviour, based on the executed plans of every query a job runs."""

import re

import pytest

from tests.helpers import (
    assert_same_rows,
    capture_executed_plans,
    create_df,
    collect_values,
)
from touchline.jobs import JOBS
from touchline.operators.groups import MAX_BROADCAST_ROWS
from touchline.operators.screening import FILTER_WORDS, split_by_bloom_filter


@pytest.mark.parametrize(
    "job",
    [
        "build_model_table",
        "cardinalities",
        "fill_match_stats",
        "fill_ratings",
        "goals_forest_odds_only",
        "impute_matches",
        "league_rankings",
        "lookup_matches",
        "missing_ratings_report",
        "previous_match_features",
        "rolling_form",
        "unpivot_markets",
    ],
)
def test_latest_row_deduplication_runs_once(spark, small_sample, job):
    plans = capture_executed_plans(
        spark, lambda: JOBS[job](spark, small_sample).collect()
    )
    assert sum(bool(re.search(r"row_id#\d+L DESC", plan)) for plan in plans) == 1


def test_clean_and_rejected_matches_are_written_in_one_pass(spark, small_sample):
    plans = capture_executed_plans(
        spark, lambda: JOBS["clean_matches"](spark, small_sample)
    )
    (write_plan,) = [plan for plan in plans if "row_id#" in plan]
    assert "InMemoryTableScan" not in write_plan


def test_ingestion_does_not_shuffle_html(spark, small_sample):
    session = spark.newSession()
    session.conf.set(MAX_BROADCAST_ROWS, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    session.conf.set(FILTER_WORDS, "1")
    ingest, results = JOBS["ingest_match_pages"], []
    plans = capture_executed_plans(
        session, lambda: results.append(ingest(session, small_sample))
    )
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", "\n".join(plans))
    assert exchange_inputs and not [
        columns for columns in exchange_inputs if re.search(r"\bhtml#", columns)
    ]
    assert_same_rows(results[0], ingest(spark, small_sample))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    session = spark.newSession()
    session.conf.set(FILTER_WORDS, "250")
    probe_df = create_df(
        session, "key string", [(None,), *((str(n),) for n in range(20_000))]
    )
    build_df = create_df(session, "key string", [(str(n),) for n in range(1000)])
    candidates, unmatched = (
        collect_values(df, "key")
        for df in split_by_bloom_filter(probe_df, build_df, "key")
    )
    assert set(candidates) >= set(collect_values(build_df, "key"))
    assert (
        len(candidates) < 1000 + 19_000 * 0.015
        and len(candidates) + len(unmatched) == 20_001
    )
