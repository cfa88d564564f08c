"""Build a training mix from raw documents, removing toxic text, near-duplicates, benchmark passages and PII.

Each stage takes the SparkSession, the previous stage's output and the table directory. Its result
is materialized as Parquet before the next stage starts. Null and empty texts pass the filters,
and duplicate rows are reduced to one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from milepost.llm.decontamination import decontaminate
from milepost.llm.frames import materialize_and_release_shuffle
from milepost.llm.mixing import plan_mix, repeat_documents
from milepost.llm.near_duplicates import drop_near_duplicates
from milepost.llm.pii.detector import redact_personal_data, train_detector
from milepost.llm.queries import SOURCE_WEIGHTS, read_corpus_table
from milepost.llm.toxicity import (
    TOXICITY_THRESHOLD,
    score_toxicity,
    train_toxicity_model,
)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``labels`` table."""
    model = train_toxicity_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return (
        score_toxicity(_wrap_documents(docs), model)
        .filter(col("toxicity") < TOXICITY_THRESHOLD)
        .select("document.*")
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near-duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated by the ``benchmark`` table and strip benchmark passages from the rest."""
    matched = decontaminate(
        _wrap_documents(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return _unwrap_with_text(matched.filter("NOT contaminated"), "clean_text")


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders. No documents are dropped."""
    return _unwrap_with_text(
        redact_personal_data(_wrap_documents(docs), train_detector()), "redacted_text"
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight; ``copy_no`` distinguishes repeated documents."""
    copies = repeat_documents(plan_mix(_wrap_documents(docs, "source"), SOURCE_WEIGHTS))
    return copies.select(
        col("document").withField("copy_no", col("copy_no")).alias("copy")
    ).select("copy.*")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", keep_one_of_each),
    ("decontamination", remove_benchmark),
    ("pii", redact),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the training mix."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_and_release_shuffle(stage(spark, docs, sf_dir))
    return docs


def _wrap_documents(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select an operator's inputs and nest the full row in ``document``, so its output cannot overwrite those columns."""
    return docs.select("doc_id", "text", *extra_cols, struct("*").alias("document"))


def _unwrap_with_text(wrapped_docs: DataFrame, text_col: str) -> DataFrame:
    """Flatten ``document`` with its text replaced by ``text_col``, recomputing ``n_chars`` where the text changed."""
    document = col("document").withField("text", col(text_col))
    doc_schema = wrapped_docs.schema["document"].dataType
    if "n_chars" in doc_schema.names:
        n_chars = when(
            col(text_col) != col("text"),
            length(text_col).cast(doc_schema["n_chars"].dataType),
        )
        document = document.withField(
            "n_chars", n_chars.otherwise(col("document.n_chars"))
        )
    return wrapped_docs.select(document.alias("document")).select("document.*")
