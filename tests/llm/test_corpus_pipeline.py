"""Tests for the pipeline on a synthetic corpus with known defects, and for every query on empty tables."""

from pathlib import Path

import pytest
from pyspark.sql.functions import expr, length, lit

import corpus_pipeline
from milepost.llm import queries
from milepost.sources.tables import create_local_df, store, table_path
from tests.llm.corpora import (
    check_and_collect,
    documents,
    apply_random_edits,
    generate_text,
)

QUERIES = [
    queries.embedding_near_dedup,
    queries.token_counts,
    queries.suffix_array_dedup,
    queries.personal_data,
    queries.minhash_near_dedup,
    queries.language_id,
    queries.benchmark_decontamination,
    queries.substring_dedup,
    queries.toxicity,
    queries.source_mix,
    corpus_pipeline.run,
]


def _write_tables(
    spark,
    data_dir: Path,
    texts: list[tuple],
    labels: list[tuple],
    benchmark_items: list[tuple],
) -> str:
    metadata_columns = {
        "lang": lit("aa"),
        "source": expr("string(doc_id % 2)"),
        "n_chars": length("text").cast("long"),
    }
    tables = {
        "documents": documents(spark, texts).withColumns(
            {**metadata_columns, "toxicity": lit("own")}
        ),
        "labels": create_local_df(spark, labels, "doc_id long, toxic int"),
        "benchmark": create_local_df(
            spark, benchmark_items, "item_id long, text string"
        ),
        "embeddings": create_local_df(
            spark, [], "vec_id long, embedding array<float>, label int"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(table_path(str(data_dir), name))
    return str(data_dir)


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory) -> str:
    return _write_tables(spark, tmp_path_factory.mktemp("corpus"), [], [], [])


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    texts, benchmark_text = {
        doc_id: generate_text(60, doc_id) for doc_id in range(200)
    }, generate_text(20, seed=999)
    toxic_ids = set(range(0, 200, 5))
    texts |= {doc_id: f"{texts[doc_id]} you snorkwump" for doc_id in toxic_ids}
    texts |= {
        201: texts[1],
        202: apply_random_edits(texts[2], 1, seed=0),
        203: f"{generate_text(30, 203)} {benchmark_text}",
    }
    texts |= {
        204: f"{generate_text(40_000, 204)} {benchmark_text}",
        205: "write to a@b.org",
        206: None,
        207: "",
        None: "no id",
    }
    labels = [(doc_id, int(doc_id in toxic_ids)) for doc_id in range(180)]
    data_dir = _write_tables(
        spark, tmp_path, [*texts.items(), (3, texts[3])], labels, [(1, benchmark_text)]
    )

    docs_df = queries.read_corpus_table(spark, data_dir)
    removed_ids = {
        "toxicity": toxic_ids,
        "near_dedup": {201, 202},
        "decontamination": {203},
        "pii": set(),
    }
    updated_texts = {
        "decontamination": {204: texts[204].removesuffix(benchmark_text)},
        "pii": {205: "write to [EMAIL]"},
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs_df
        docs_df = store(stage(spark, docs_df, data_dir), str(tmp_path / name))
        texts = {
            doc_id: text
            for doc_id, text in texts.items()
            if doc_id not in removed_ids[name]
        } | updated_texts.get(name, {})
        rows = check_and_collect(docs_df)
        assert (
            docs_df.dtypes == input_df.dtypes
            and {row.doc_id: row.text for row in rows} == texts
        )
        assert all(row.n_chars == len(row.text) for row in rows if row.text)
    assert len(rows) == len(texts)

    mixed_rows = check_and_collect(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    )
    assert all(row.text == texts[row.doc_id] for row in mixed_rows)
    assert {row.copy_no for row in mixed_rows} == {1, 2, 3}
