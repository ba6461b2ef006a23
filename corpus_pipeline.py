"""Filter, deduplicate, mix and tokenize raw documents.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <input> <output>

Each stage takes the Spark session, the previous stage's output and the input directory. All stages
except the last preserve their input columns, regardless of name. Texts are never truncated, nulls
in other columns pass through, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from touchline.llm import line_chunks, mixing, pieces, simhash, toxicity
from touchline.llm.batches import use_small_batches
from touchline.llm.queries import SOURCE_WEIGHTS, read_corpus_table
from touchline.scratch import temporary_steps
from touchline.session import build_session
from touchline.sources.store import Outputs
from touchline.sources.tables import repartition_small_scan


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the documents it flags.

    Scores depend only on the text, so duplicate rows get the same result and null ids have no
    effect. Null and empty texts are scored with the model's bias alone. A score of exactly 0.5
    counts as toxic. Nothing is dropped if there are no usable labels.
    """
    use_small_batches(spark)
    model = toxicity.fit_toxicity(docs, read_corpus_table(spark, sf_dir, "labels"))
    return toxicity.drop_toxic(docs, model)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate line chunks from each text and update ``n_chars``.

    No rows are dropped, and null and empty texts are unchanged. Each chunk is kept in the document
    with the smallest id (nulls last); rows with the same id and text get the same result. Texts
    that become empty are near duplicates of each other, so the next stage keeps only one of them.
    """
    use_small_batches(spark)
    deduped_df = line_chunks.remove_repeated_chunks(
        docs.select("doc_id", "text", struct("*").alias("row"))
    )
    n_chars = length("text").cast("bigint")
    updated_row = (
        col("row").withField("text", col("text")).withField("n_chars", n_chars)
    )
    row = when(col("removed_chunks") > 0, updated_row).otherwise(col("row"))
    return deduped_df.select(row.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep exactly one row per SimHash cluster, even if its rows are identical.

    The row with the smallest id is kept (nulls last). Null, empty and blank texts form one cluster.
    """
    use_small_batches(spark)
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample (up to 3x) each source's documents to reach its target weight.

    Null is treated as its own source, and null and empty texts have zero weight. Rows with the same
    id and text are sampled equally often, as are documents whose seeded random values tie. Sources
    with no words are excluded.
    """
    return mixing.mix_sources(docs, mixing.cycled_weights(docs, SOURCE_WEIGHTS))


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, model: bytes | None = None
) -> DataFrame:
    """Tokenize each row and return ``doc_id``, ``ids``, ``n_tokens`` and ``round_trip``.

    Duplicate rows are kept. Null and empty texts produce no token ids, and a null ``doc_id`` passes
    through. Ties between encodings are broken the same way as in the SentencePiece library.
    """
    use_small_batches(spark)
    return pieces.encode(docs, model or pieces.load_piece_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Run all stages on ``documents``.

    Each stage writes a Parquet table named after it, which the next stage reads. The tokenizer
    model is loaded first to fail fast on an invalid path.
    """
    stage_kwargs = {encode: {"model": pieces.load_piece_model(model_path)}}
    outputs = Outputs(spark, output_dir)
    docs = repartition_small_scan(read_corpus_table(spark, sf_dir, "documents"))
    for name, stage in STAGES:
        with temporary_steps(spark):
            docs = outputs.save(
                name, stage(spark, docs, sf_dir, **stage_kwargs.get(stage, {}))
            )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "input_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="where to write each stage's table")
    parser.add_argument(
        "--model", help="a SentencePiece model, instead of that in TOKENIZER_DIR"
    )
    given = parser.parse_args()
    run(build_session(), given.input_dir, given.output_dir, given.model)
