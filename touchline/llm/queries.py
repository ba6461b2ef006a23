"""Jobs that apply each corpus operator to a full table in an input directory.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding), each stored as
``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from touchline.llm import (
    embedding_dedup,
    language,
    line_chunks,
    main_text,
    mixing,
    perplexity,
    phrases,
    pieces,
    quality_rules,
    simhash,
    toxicity,
    warc,
)
from touchline.llm.batches import use_small_batches
from touchline.llm.sampling import filter_positive_docs
from touchline.scratch import new_scratch_path
from touchline.sources.tables import repartition_small_scan

# Mixture weights, assigned to the sources round-robin.
SOURCE_WEIGHTS = (5, 2, 1)


def read_corpus_table(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/{table}.parquet")


def _read_repartitioned(
    spark: SparkSession, input_dir: str, table: str = "documents"
) -> DataFrame:
    return repartition_small_scan(read_corpus_table(spark, input_dir, table))


def _fold_id(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def deduplicated_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove from each document the chunks of lines that appear in an earlier document."""
    docs = read_corpus_table(spark, input_dir, "documents").select("doc_id", "text")
    return line_chunks.remove_repeated_chunks(docs)


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every document for toxicity, with 20% of the labels held out for evaluation."""
    docs = _read_repartitioned(spark, input_dir)
    labels = read_corpus_table(spark, input_dir, "labels")
    model = toxicity.fit_toxicity(docs, labels.filter(_fold_id(5) != 0))
    held_out = _fold_id(5).eqNullSafe(0).alias("held_out")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out, "score", "predicted"
    )


def source_mixture(spark: SparkSession, input_dir: str) -> DataFrame:
    """Plan a corpus-sized data mixture that upsamples each source by at most 3x."""
    docs = read_corpus_table(spark, input_dir, "documents")
    mixture = mixing.plan_mixture(docs, mixing.cycled_weights(docs, SOURCE_WEIGHTS))
    return mixture.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def simhash_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicate_groups(_read_repartitioned(spark, input_dir))


def rule_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute quality statistics and flag the non-anomalous documents that pass the base rules."""
    labels = read_corpus_table(spark, input_dir, "labels")
    return quality_rules.apply_quality_rules(
        _read_repartitioned(spark, input_dir), labels
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "anomaly",
        "anomaly_limit",
    )


def perplexity_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Keep each language's lowest-perplexity 90%, using a model fitted on its good documents."""
    docs = _read_repartitioned(spark, input_dir)
    labels = read_corpus_table(spark, input_dir, "labels")
    model = perplexity.fit_kneser_ney(filter_positive_docs(docs, labels, "quality"))
    return perplexity.score_by_perplexity(docs, model)


def language_predictions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Identify every document's language, with 25% of the documents held out for evaluation."""
    docs = _read_repartitioned(spark, input_dir)
    dictionaries = language.fit_dictionaries(docs.filter(_fold_id(4) != 2))
    return language.identify_language(docs, dictionaries).select(
        "doc_id",
        _fold_id(4).eqNullSafe(2).alias("held_out"),
        col("closest").alias("lang_pred"),
        "score",
        "margin",
        "rejected",
    )


def piece_encodings(
    spark: SparkSession, input_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode every document into SentencePiece ids and check that they round-trip."""
    return pieces.encode(
        _read_repartitioned(spark, input_dir), pieces.load_piece_model(model_path)
    )


def page_main_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    extracted = main_text.extract_main_text(
        _read_repartitioned(spark, input_dir, "pages")
    )
    return extracted.select("page_id", "url", "text", "n_chars")


def embedding_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group embeddings connected by a cosine similarity of at least 0.9, keeping one per group."""
    return embedding_dedup.near_duplicate_vectors(
        read_corpus_table(spark, input_dir, "embeddings")
    )


def top_collocations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each language's top 2,000 bigram and trigram collocations (minimum count 10)."""
    use_small_batches(spark)
    return phrases.rank_collocations(
        phrases.frequent_phrases(_read_repartitioned(spark, input_dir))
    )


def archived_pages(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives in a new directory, then read them back and index them."""
    use_small_batches(spark)
    output_dir = output_dir or new_scratch_path(spark, "archives")
    warc.write_archives(read_corpus_table(spark, input_dir, "pages"), output_dir)
    records = warc.read_archives(spark, output_dir, payloads=False, strict=True)
    return warc.index_pages(records).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
