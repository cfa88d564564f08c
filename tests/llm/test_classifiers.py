"""Tests for the language and toxicity classifiers, including held-out accuracy. All insults are synthetic."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, lit

from milepost.llm import queries, subword_bags
from milepost.llm.arrays import softmax
from milepost.llm.ftrl import Ftrl, fit_temperature
from milepost.llm.language_id import identify_language, train_language_model
from milepost.llm.sampling import sample_training_data
from milepost.llm.subword_bags import SubwordBags, BagTrainer
from milepost.llm.toxicity import score_toxicity, train_toxicity_model
from milepost.sources.tables import create_local_df
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    check_and_collect,
    documents,
    edge_case_texts,
    generate_text,
    read_stored_rows,
)

ALPHABETS = {"aa": "abcdefgé", "bb": "abcxyzwü", "el": "αβγδεζη"}


def test_training_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    text_expr = "if(id % 3 = 0, 'copy', repeat(string(id), 5))"
    df = spark.range(5000).selectExpr(f"{text_expr} AS text", "id % 10 = 0 AS label")
    row_limited = sample_training_data(df, 100, 10**6)
    byte_limited = sample_training_data(df, 10**6, 2000)
    assert sorted(row_limited["label"].to_pylist()) == [False] * 50 + [True] * 50
    assert 1500 < sum(map(len, byte_limited["text"].to_pylist())) <= 2000
    assert sample_training_data(df.repartition(5), 100, 10**6) == row_limited


def test_temperature_scaling_calibrates_overconfident_logits():
    rng = np.random.default_rng(0)
    logits = rng.standard_normal((5000, 3))
    classes = np.array([rng.choice(3, p=row) for row in softmax(logits)])
    assert fit_temperature(4 * logits, classes) == pytest.approx(4, rel=0.1)


def test_language_id_handles_edge_cases(spark):
    train_rows = [
        (generate_text(30, seed, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for seed in range(40)
    ]
    train_df = create_local_df(
        spark,
        [*train_rows, (None, "aa"), ("", "aa"), ("text", None)],
        "text string, lang string",
    )
    model = train_language_model(train_df)
    sparse_model = train_language_model(train_df, learner=Ftrl(l1=0.3))
    assert np.count_nonzero(sparse_model.weights) < np.count_nonzero(model.weights)

    mostly_greek = generate_text(500, 1) + generate_text(60_000, 2, ALPHABETS["el"])
    cases = [
        (None, "und"),
        ("", "und"),
        ("12 ?! \U0001f6a7", "und"),
        ("XYZ WÜX", "bb"),
        ("XYZ WÜX", "bb"),
    ]
    cases.append((mostly_greek, "el"))
    rows = check_and_collect(
        identify_language(documents(spark, [(None, text) for text, _ in cases]), model)
    )
    assert_same_rows(((row.text, row.lang_pred) for row in rows), cases)
    assert all(
        row.score == 0 if row.lang_pred == "und" else 1 / 3 < row.score <= 1
        for row in rows
    )


def test_language_id_held_out_accuracy_on_sample_data(spark, sample_data):
    true_langs = dict(read_stored_rows(sample_data, "documents", "doc_id", "lang"))
    rows = queries.language_id(spark, sample_data).collect()
    is_correct = [
        row.lang_pred == true_langs[row.doc_id] for row in rows if row.held_out
    ]
    assert (
        len(rows) == len(true_langs)
        and 0.2 < len(is_correct) / len(rows) < 0.3
        and np.mean(is_correct) > 0.97
    )
    assert np.mean([row.score for row in rows if row.held_out]) == pytest.approx(
        np.mean(is_correct), abs=0.03
    )


def test_toxicity_flags_unseen_misspellings_but_not_edge_cases(spark):
    texts = {
        doc_id: generate_text(40, doc_id) + " you snorkwump" * (doc_id % 4 == 0)
        for doc_id in range(400)
    }
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in texts] + [
        (None, 1),
        (1, None),
        (0, 1),
        (999, 1),
    ]
    model = train_toxicity_model(
        documents(spark, texts),
        create_local_df(spark, labels, "doc_id long, toxic int"),
    )
    misspelled = [
        (None, f"{generate_text(20, 900)} {word}")
        for word in ("SNORKWUMPS!", "snorrkwump", "snorkwummp") * 2
    ]
    rows = check_and_collect(
        score_toxicity(
            documents(spark, [*misspelled, *edge_case_texts().items()]), model
        )
    )
    assert len(rows) == 6 + len(edge_case_texts())
    assert all(
        0.5 < row.toxicity <= 1 if row.doc_id is None else 0 <= row.toxicity < 0.5
        for row in rows
    )


def test_fit_peak_memory_is_under_three_times_word_array_size():
    labels = np.arange(4000) % 2
    base_text = generate_text(1000, seed=1)
    bags = SubwordBags.of(
        pa.array([base_text + " you snorkwump" * label for label in labels.tolist()])
    )
    tracemalloc.start()
    try:
        model = BagTrainer(steps=2).fit(bags, labels)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    bucket_overhead_bytes = 32 << 20
    assert (
        len(model.buckets) and peak_bytes < bucket_overhead_bytes + 3 * bags.word.nbytes
    )


def test_toxicity_model_is_independent_of_chunk_size(monkeypatch):
    texts = [
        None,
        "",
        *(
            generate_text(40, seed) + " you snorkwump" * (seed % 2)
            for seed in range(200)
        ),
        None,
        "?!",
    ]
    column = pa.chunked_array([texts[:50], texts[50:]])
    labels = np.arange(len(texts)) % 2
    baseline_model = BagTrainer(steps=5).fit(SubwordBags.of(column), labels)
    monkeypatch.setattr(subword_bags, "_AT_ONCE", 30)
    chunked_model = BagTrainer(steps=5).fit(SubwordBags.of(column), labels)
    assert baseline_model.embeddings.any() and np.array_equal(
        baseline_model.embeddings, chunked_model.embeddings
    )


def test_toxicity_held_out_accuracy_on_large_sample_data(spark, large_sample_data):
    labels_df = queries.read_corpus_table(spark, large_sample_data, "labels")
    predictions_df = (
        queries.toxicity(spark, large_sample_data)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rates = dict(
        predictions_df.groupBy("toxic").agg(avg("predicted")).collect()
    )
    assert positive_rates[1] > 0.8 and positive_rates[0] < 0.02


def test_models_handle_empty_training_data(spark):
    docs_df = documents(spark, {1: "some text"}).withColumn(
        "lang", lit(None).cast("string")
    )
    assert (
        identify_language(docs_df, train_language_model(docs_df)).first().lang_pred
        == "und"
    )
    model = train_toxicity_model(
        docs_df, create_local_df(spark, [], "doc_id long, toxic int")
    )
    assert score_toxicity(docs_df, model).first().toxicity < 0.5
