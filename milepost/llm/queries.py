"""Run the corpus operators on a directory of Parquet tables. Each query returns one report row per input row."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from milepost.llm.decontamination import decontaminate
from milepost.llm.language_id import identify_language, train_language_model
from milepost.llm.mixing import round_robin_weights, plan_mix
from milepost.llm.near_duplicates import cluster_near_duplicates
from milepost.llm.pii.detector import redact_personal_data, train_detector
from milepost.llm.repeated_bytes import remove_repeated_bytes
from milepost.llm.repeated_words import remove_repeated_words
from milepost.llm.similar_vectors import cluster_similar_vectors
from milepost.llm.token_counts import count_tokens
from milepost.llm.toxicity import (
    TOXICITY_THRESHOLD,
    score_toxicity,
    train_toxicity_model,
)
from milepost.sources.tables import table_path

TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
SOURCE_WEIGHTS = round_robin_weights(5, 2, 1)


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read all columns of the ``documents``, ``embeddings``, ``labels`` or ``benchmark`` table in ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, table_name))


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings within each label into connected components at a cosine similarity threshold of 0.98."""
    clusters = cluster_similar_vectors(read_corpus_table(spark, data_dir, "embeddings"))
    return clusters.select("vec_id", "n_links", "component_id", "kept")


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the model's context length."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return count_tokens(
        read_corpus_table(spark, data_dir), tokenizer_path, spaces_separate=True
    ).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
        "n_chunks",
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all occurrences of repeated 200-byte substrings and report removal statistics per document."""
    return remove_repeated_bytes(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and a digest of each document's validated PII spans, plus a list of all detected spans."""

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_validated_spans(kind: str) -> Column:
        return (
            size(F.filter(validated_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    validated_spans = F.filter("pii_spans", lambda span: span.is_certain)
    return redact_personal_data(
        read_corpus_table(spark, data_dir), train_detector()
    ).select(
        "doc_id",
        *map(count_validated_spans, ("email", "ip", "card", "phone")),
        sha2(serialize_spans(validated_spans), 256).alias("base_sha256"),
        serialize_spans(col("pii_spans")).alias("spans"),
    )


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents that share at least 75% of their five-word shingles."""
    clusters = cluster_near_duplicates(read_corpus_table(spark, data_dir))
    return clusters.select("doc_id", "n_shingles", "component_id", "kept")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of four folds from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _is_in_fold(2, of=4)
    predictions = identify_language(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark and the items it matches."""
    return decontaminate(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        "longest_match",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only the first occurrence of each 20-word sequence and report removal statistics per document."""
    normalized_text = trim(
        regexp_replace("kept_text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return remove_repeated_words(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of one of five folds from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _is_in_fold(0, of=5)
    model = train_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a corpus-sized mix with round-robin source weights 5, 2, 1."""
    return plan_mix(read_corpus_table(spark, data_dir), SOURCE_WEIGHTS).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("copies") * col("size")).alias("taken"),
        "source",
        "copies",
    )


def _is_in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
