"""Tests that metrics observed during a write match the reports computed by a separate scan."""

from collections import Counter

from tests import plain_pages
from tests.helpers import (
    assert_same_rows,
    capture_executed_plans,
    create_df,
    run_reference_sql,
    read_table_rows,
    collect_values,
)
from touchline.operators.tallies import MAX_OBSERVED_GROUPS, ConditionCounter
from touchline.plans import collection, imputation
from touchline.scratch import materialize
from touchline.sources.store import Outputs


def is_written_without_a_scan(plans: list[str], table: str) -> bool:
    (write_plan,) = [plan for plan in plans if f"/{table}," in plan]
    return "Scan parquet" not in write_plan


def test_imputation_reports_null_counts_without_extra_scan(
    spark, small_sample, tmp_path
):
    plans = capture_executed_plans(
        spark, lambda: imputation.impute_matches(spark, small_sample, tmp_path)
    )
    for table, job in (
        ("stored_gaps", "null_counts"),
        ("price_gaps", "market_null_profile"),
    ):
        assert is_written_without_a_scan(plans, table)
        report_df = Outputs(spark, tmp_path).table(table).read()
        assert_same_rows(report_df, run_reference_sql(small_sample, job))
    assert is_written_without_a_scan(plans, "imputation_gaps")


def test_ingestion_reports_error_counts_without_extra_scan(
    spark, small_sample, tmp_path
):
    ingest = collection.ingest_match_pages
    plans = capture_executed_plans(spark, lambda: ingest(spark, small_sample, tmp_path))
    assert is_written_without_a_scan(plans, "ingest_error_counts")
    pending_ids = {
        row["match_id"] for row in run_reference_sql(small_sample, "plan_match_fetches")
    }
    pages = plain_pages.build_matches(read_table_rows(small_sample, "match_pages"))
    errors = (
        error
        for match_id in pending_ids & pages.keys()
        for error in pages[match_id].errors()
    )
    error_counts = Counter((error["tab"], error["reason"]) for error in errors)
    counts_df = Outputs(spark, tmp_path).table("ingest_error_counts").read()
    expected = sorted((*key, count) for key, count in error_counts.items())
    assert expected and collect_values(counts_df, *counts_df.columns) == expected


def test_condition_counter_handles_any_number_of_groups(spark):
    for num_groups in (2, MAX_OBSERVED_GROUPS + 1):
        groups = [f"it's {n:02d}" for n in range(num_groups)]
        df = create_df(
            spark, "name string, value int", [(g, n) for g in groups for n in range(3)]
        )
        counter = ConditionCounter(
            df.repartition(3), "name", [*groups, "absent"], {"large": "value > 0"}
        )
        assert materialize(counter.rows).columns == df.columns
        assert collect_values(counter.counts(), "name", "rows", "large") == [
            (group, 3, 2) for group in groups
        ]
