"""Tests for invariants shared by all jobs and for the command-line interface."""

from pathlib import Path

import pytest

from tests.helpers import collect_values, write_tables
from touchline.cli import main
from touchline.jobs import JOBS
from touchline.plans import modelling
from touchline.sources.store import Outputs

# Exclude the modelling jobs because models can't be trained on empty input.
NON_MODEL_JOBS = [
    name for name, job in JOBS.items() if job.__module__ != modelling.__name__
]
# This job reads a directory of CSV files, so it is covered by export_and_load_model_tables.
NON_MODEL_JOBS.remove("load_model_tables")
# These jobs return a fixed number of rows even on empty input.
FIXED_ROW_COUNTS = {"outcome_counts": 1, "describe_stats": 30, "cardinalities": 7}


def explain_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("job", NON_MODEL_JOBS)
def test_job_handles_empty_input_and_avoids_cross_joins_and_python_udfs(
    spark, empty_tables, side_by_side, capsys, job
):
    result_df = side_by_side(lambda name: JOBS[name](spark, empty_tables))
    assert len(result_df.collect()) == FIXED_ROW_COUNTS.get(job, 0)
    plan = explain_plan(result_df, capsys)
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "EvalPython", "InPandas")
        if node in plan
    ]


def test_report_prunes_columns_and_partially_deduplicates_before_shuffle(
    spark, sample, capsys
):
    plan = explain_plan(JOBS["outcome_counts"](spark, sample), capsys)
    assert (
        "ReadSchema: struct<row_id:bigint,match_id:string,goals_1:int,goals_2:int>"
        in plan
    )
    assert "row_number(), 1, Partial" in plan


def test_page_job_pushes_down_tab_filter(spark, sample, capsys):
    assert "EqualTo(tab,lineups)" in explain_plan(
        JOBS["extract_lineups"](spark, sample), capsys
    )


def test_readme_lists_every_job():
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"`{name}`" not in readme] == []


def test_cli_prints_or_writes_result(spark, small_sample, tmp_path, capsys):
    main(["outcome_counts", small_sample])
    assert "total_matches" in capsys.readouterr().out

    main(["audit_completeness", small_sample, str(tmp_path), "--format", "csv"])
    csv_path = next(Path(capsys.readouterr().out.strip()).glob("*.csv"))
    assert csv_path.read_text().startswith("match_id,rule_no,season\n")
    assert (tmp_path / "refetch_ids").is_dir()


def test_cli_forwards_study_settings(spark, small_sample, tmp_path):
    def run_job(job: str, *settings: str):
        main([job, small_sample, str(tmp_path), *settings])
        return Outputs(spark, tmp_path).table(f"results/{job}").read()

    search_args = ("--run-share", "0.5", "--price-bounds", "2:3", "--market-names", "1")
    (best,) = run_job("best_odds_range", *search_args).collect()
    assert (
        best.run_length == best.bets // 2 and 2 <= best.band_low <= best.band_high <= 3
    )
    bins_df = run_job("odds_bin_profit", "--bins", "x=3:4:0.5")
    assert set(collect_values(bins_df, "market", "bin_high")) == {("x", 3.5), ("x", 4)}
    assert set(
        collect_values(
            run_job("league_band_profit", "--price-bands", "2=1:9"), "market"
        )
    ) == {"2"}


def test_cli_rejects_unsupported_job_setting(capsys):
    with pytest.raises(SystemExit):
        main(["outcome_counts", "anywhere", "--bookmaker", "Quillbet"])
    assert "no setting for bookmaker" in capsys.readouterr().err
