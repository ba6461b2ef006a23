"""End-to-end test that each pipeline stage transforms the previous stage's output."""

from collections import Counter

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from tests.helpers import create_df, collect_values
from tests.llm.corpus import LABELS_SCHEMA, make_documents, make_lines, make_prose
from touchline.llm.pieces import load_piece_model
from touchline.sources.store import Outputs


def test_documents_are_filtered_at_expected_stage(spark, tmp_path):
    clean = [
        (n, make_prose(n, 40), "ka", "large" if n % 5 else "few") for n in range(150)
    ]
    # "grubwort" is a made-up toxic term for this test.
    toxic = [
        (n, f"{make_prose(n, 40)} grubwort", "ka", "large") for n in range(200, 240)
    ]
    overlapping = [
        (n, "\n".join(make_lines(n, 9) + make_lines("all", 30)), "ka", "few")
        for n in (300, 301)
    ]
    duplicates = [
        (400, clean[0][1], "ka", "few"),
        (401, clean[1][1].upper(), "ka", "few"),
    ]
    labels = [(row[0], 1, int(row in toxic)) for row in (clean + toxic)[::2]]
    docs = make_documents(spark, clean + toxic + overlapping + duplicates)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    create_df(spark, LABELS_SCHEMA, labels).write.parquet(f"{tmp_path}/labels.parquet")

    encoded_df = corpus_pipeline.run(spark, tmp_path, tmp_path / "out")
    stage_dfs = [
        Outputs(spark, tmp_path / "out").table(name).read()
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == docs.dtypes for df in stage_dfs)
    non_toxic, trimmed, deduplicated, mixed = (
        df.toPandas().set_index("doc_id") for df in stage_dfs
    )

    assert (
        sorted(non_toxic.index)
        == sorted(trimmed.index)
        == [*range(150), 300, 301, 400, 401]
    )
    assert [n for n in non_toxic.index if non_toxic.text[n] != trimmed.text[n]] == [301]
    assert (trimmed.n_chars == trimmed.text.str.len()).all()
    assert sorted(deduplicated.index) == [*range(150), 300, 301]
    assert set(Counter(mixed.index[mixed.source == "few"]).values()) <= {2, 3}
    assert 0 < (mixed.source == "large").sum() < (deduplicated.source == "large").sum()

    processor = SentencePieceProcessor(model_proto=load_piece_model())
    decoded = [
        (n, processor.decode(ids))
        for n, ids in collect_values(encoded_df, "doc_id", "ids")
    ]
    assert decoded == sorted(mixed.text.items())
