"""Tests for source mixing: weighted token targets, epoch caps and sampling to those targets."""

from collections import Counter

import pytest

from tests.helpers import assert_same_rows, create_df, collect_values
from tests.llm.corpus import make_documents, make_edge_case_documents, run_table_sql
from touchline.llm import mixing, queries, statements

WEIGHTS_SCHEMA = "source string, weight double"


def assert_targets_are_met(plan_pdf):
    assert (
        plan_pdf.copies.between(0, 3).all()
        and (plan_pdf.taken == plan_pdf["size"] * plan_pdf.copies).all()
    )
    for _, source_pdf in plan_pdf.groupby("source", dropna=False):
        max_size_per_id = source_pdf.groupby("doc_id", dropna=False)["size"].sum().max()
        assert (
            abs(source_pdf.taken.sum() - source_pdf.target.iloc[0])
            <= max_size_per_id / 2 + 0.5
        )
        assert source_pdf.copies.max() - source_pdf.copies.min() <= 1


def test_redistributed_budget_respects_epoch_caps(spark):
    doc_counts = {"a": 2, "b": 10, "c": 88, "unweighted": 0}
    rows = [
        (n, "one two", "ka", source)
        for source, count in doc_counts.items()
        for n in range(count)
    ]
    docs = make_documents(spark, [*rows, (1, None, "ka", "unweighted")])
    weights = create_df(
        spark,
        WEIGHTS_SCHEMA,
        [("a", 4.0), ("a", 4.0), ("b", 1.0), ("c", 1.0), ("d", 9.0)],
    )
    totals_df = (
        mixing.plan_mixture(docs, weights)
        .groupBy("source", "target")
        .sum("taken", "copies")
    )
    assert collect_values(totals_df, *totals_df.columns) == [
        ("a", 12, 12, 6),
        ("b", 60, 60, 30),
        ("c", 128, 128, 64),
        ("unweighted", 0, 0, 0),
    ]


def test_budget_above_all_caps_repeats_weighted_sources_for_max_epochs(spark):
    docs = make_documents(
        spark, [(1, "a b", "ka", "x"), (2, "c", "ka", None), (3, "d", "ka", "y")]
    )
    weights = create_df(
        spark, WEIGHTS_SCHEMA, [("x", 1.0), (None, 5.0), ("y", float("nan"))]
    )
    mixed_df = mixing.mix_sources(docs, weights, budget_share=9, max_epochs=2)
    assert mixed_df.columns == docs.columns
    assert Counter(collect_values(mixed_df, "doc_id")) == {1: 2, 2: 2}


def test_meets_targets_with_skewed_sources_and_edge_cases(tight_spark, tmp_path):
    rows = [
        (n, "w " * (n * n % 41), "ka", f"S{n % 40}" if n % 3 else "hot")
        for n in range(900)
    ]
    docs = make_documents(tight_spark, rows + make_edge_case_documents())
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    result = queries.source_mixture(tight_spark, tmp_path).toArrow()
    expected = run_table_sql(statements.MIXTURE_TARGETS, tmp_path, "documents")
    assert_same_rows(result.select(list(expected[0])).to_pylist(), expected)
    assert_targets_are_met(result.to_pandas())


def reference_copy_counts(
    rows: list[tuple], weights: dict[str, float]
) -> dict[int, int]:
    """Return the expected copies per document, given (doc_id, source, size, draw) rows."""
    sizes = Counter()
    for _, source, size, _ in rows:
        sizes[source] += size
    targets, uncapped, budget = {}, dict(weights), sum(sizes.values())
    while uncapped:
        shares = {
            source: budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        allocated = {
            name: 3 * sizes[name] for name in uncapped if shares[name] > 3 * sizes[name]
        } or shares
        targets, budget = targets | allocated, budget - sum(allocated.values())
        uncapped = {
            source: weight
            for source, weight in uncapped.items()
            if source not in allocated
        }
    copies = {}
    for source, target in targets.items():
        epochs, remaining = divmod(int(target + 0.5), sizes[source])
        for doc_id, _, size, _ in sorted(
            (r for r in rows if r[1] == source), key=lambda r: r[3]
        ):
            copies[doc_id], remaining = (
                epochs + (2 * remaining >= size),
                remaining - size,
            )
    return copies


def test_copy_counts_match_reference(spark):
    weights = {f"S{n}": 1.0 + n * n % 7 for n in range(12)}
    rows = [
        (n, "w " * (1 + n * n % 41), "ka", f"S{n.bit_length()}") for n in range(2000)
    ]
    plan_df = mixing.plan_mixture(
        make_documents(spark, rows), create_df(spark, WEIGHTS_SCHEMA, weights.items())
    )
    hashed_df = plan_df.selectExpr(
        "*", f"pmod(xxhash64(42, doc_id, text), {2**36}) AS draw"
    )
    expected = reference_copy_counts(
        collect_values(hashed_df, "doc_id", "source", "size", "draw"), weights
    )
    assert set(expected.values()) == {0, 1, 2, 3}
    assert dict(collect_values(plan_df, "doc_id", "copies")) == expected


def test_includes_document_when_target_is_half_its_size(spark):
    docs = make_documents(spark, [(1, "a b c d")])
    weights = create_df(spark, WEIGHTS_SCHEMA, [("web", 1.0)])
    assert collect_values(
        mixing.plan_mixture(docs, weights, budget_share=0.5), "copies"
    ) == [1]


def test_sample_mixture_runs_in_jvm_and_is_deterministic_per_seed(
    spark, sample, capsys
):
    result = queries.source_mixture(spark, sample)
    result.explain()
    physical_plan = capsys.readouterr().out
    assert not any(
        node in physical_plan
        for node in ("Python", "Arrow", "Exchange hashpartitioning")
    )
    expected = run_table_sql(statements.MIXTURE_TARGETS, sample, "documents")
    assert_same_rows(result.select(*expected[0]), expected)
    result_pdf = result.toPandas()
    assert_targets_are_met(result_pdf)
    assert result_pdf.drop_duplicates("source").target.sum() == pytest.approx(
        result_pdf["size"].sum()
    )

    docs = queries.read_corpus_table(spark, sample, "documents").repartition(3)
    weights = mixing.cycled_weights(docs, queries.SOURCE_WEIGHTS)
    same_seed_df, other_seed_df = (
        mixing.plan_mixture(docs, weights, seed=seed) for seed in (42, 1)
    )
    baseline, *reruns = (
        collect_values(df, "doc_id", "taken")
        for df in (result, same_seed_df, other_seed_df)
    )
    assert [rerun == baseline for rerun in reruns] == [True, False]
