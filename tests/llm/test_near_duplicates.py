"""Tests for near-duplicate clustering of texts and vectors against an all-pairs reference."""

import numpy as np
import pytest
from pyspark.sql.functions import concat, lit

from milepost.llm import queries
from milepost.llm.hnsw import HnswGraph
from milepost.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from milepost.llm.similar_vectors import cluster_similar_vectors
from milepost.sources import workspace
from milepost.sources.tables import create_local_df, store
from tests.helpers import assert_same_rows, executed_plan
from tests.llm import brute_force
from tests.llm.corpora import (
    check_and_collect,
    documents,
    apply_random_edits,
    edge_case_texts,
    generate_text,
    read_stored_rows,
)

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def _with_kept_flag(clusters: dict) -> list[tuple]:
    return [
        (key, n, component_id, key == component_id)
        for key, (n, component_id) in clusters.items()
    ]


def test_clusters_chains_stars_and_pairs_at_similarity_threshold(spark):
    texts = list(edge_case_texts().values())
    base_text = generate_text(200, seed=50)
    texts += [apply_random_edits(base_text, 5, seed) for seed in range(60)] + [
        base_text
    ]
    for seed in range(100, 130):
        texts.append(apply_random_edits(texts[-1], 5, seed))
    for seed in range(200, 240):
        words = generate_text(44, seed).split()
        texts += [" ".join(words), " ".join(words[: 34 - seed % 2])]
    texts = dict(enumerate(texts))
    clusters_df = cluster_near_duplicates(documents(spark, texts)).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )
    assert_same_rows(
        clusters_df, _with_kept_flag(brute_force.find_near_duplicate_clusters(texts))
    )


def test_cluster_larger_than_region_or_arrow_batch_is_not_split(spark, set_conf):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    base_text = generate_text(150, seed=1)
    boilerplate = generate_text(40, seed=2)
    texts = [apply_random_edits(base_text, 2, seed) for seed in range(400)] + [
        base_text
    ] * 300
    texts += [
        f"{boilerplate} {generate_text(30, seed // 2 + 10)} {seed}"
        for seed in range(300)
    ]
    clusters_df = cluster_near_duplicates(
        documents(spark, dict(enumerate(texts))), region_size=32
    )
    expected = [
        (doc_id, 0 if doc_id < 700 else doc_id - doc_id % 2) for doc_id in range(1000)
    ]
    assert_same_rows(clusters_df.select("doc_id", "component_id"), expected)


@pytest.mark.parametrize("region_size", [8, 64])
def test_finds_pairs_that_share_only_boilerplate(spark, region_size):
    """A text with 120 shared and ``n`` unique shingles matches texts with up to ``40 - n`` unique shingles."""
    boilerplate = generate_text(124, seed=1)
    unique_word_counts = [15] + [24 + seed % 4 for seed in range(500)]
    texts = {
        doc_id: f"{boilerplate} {generate_text(n, seed=doc_id + 2)}"
        for doc_id, n in enumerate(unique_word_counts)
    }
    expected = brute_force.find_near_duplicate_clusters(texts)
    assert 200 < len({component_id for _, component_id in expected.values()}) < 300
    clusters_df = cluster_near_duplicates(
        documents(spark, texts), region_size=region_size
    )
    assert_same_rows(
        clusters_df.select("doc_id", "n_shingles", "component_id", "kept"),
        _with_kept_flag(expected),
    )


def test_keeps_one_row_per_cluster_with_duplicate_or_null_ids(spark):
    first, second, third = (generate_text(50, seed) for seed in range(3))
    rows = [
        (4, first),
        (4, first),
        (9, first.replace("a", "A")),
        (None, first),
        (4, second),
        (None, third),
    ]
    deduplicated = check_and_collect(
        drop_near_duplicates(documents(spark, [*rows, (1, None), (2, None), (2, None)]))
    )
    assert_same_rows(
        (row[:2] for row in deduplicated),
        [(4, first), (4, second), (None, third), (1, None), (2, None)],
    )


def test_does_not_broadcast_tables_that_scale_with_corpus(spark, monkeypatch):
    def capture_plan_and_store(df, path):
        plans.append(executed_plan(df))
        return store(df, path)

    plans = []
    boilerplate = generate_text(124, seed=1)
    monkeypatch.setattr(workspace, "store", capture_plan_and_store)
    texts = {
        doc_id: f"{boilerplate} {generate_text(25 if doc_id > 1 else 1, seed=doc_id + 2)}"
        for doc_id in range(40)
    }
    texts |= {
        doc_id: f"{boilerplate} {generate_text(60, seed=doc_id + 2)}"
        for doc_id in range(40, 60)
    }
    deduplicated_df = drop_near_duplicates(
        documents(spark, [*texts.items(), (0, texts[0])]), region_size=8
    )
    assert not any(
        "BroadcastExchange" in plan for plan in [*plans, executed_plan(deduplicated_df)]
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        0,
        *range(40, 60),
    ]


def test_minhash_dedup_matches_brute_force_on_sample_data(spark, sample_data):
    expected = brute_force.find_near_duplicate_clusters(
        dict(read_stored_rows(sample_data, "documents", "doc_id", "text"))
    )
    assert_same_rows(
        queries.minhash_near_dedup(spark, sample_data), _with_kept_flag(expected)
    )


def test_wider_beam_improves_hnsw_recall():
    points = np.random.default_rng(0).standard_normal((3200, 32))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    graph = HnswGraph.build(points[:3000], near=0.98)
    query_vectors = points[3000:]
    nearest = (query_vectors @ points[:3000].T).argmax(axis=1)
    narrow_recall, wide_recall = (
        (graph.search(query_vectors, beam)[0] == nearest[:, None]).any(axis=1).mean()
        for beam in (4, 64)
    )
    assert narrow_recall < wide_recall and wide_recall >= 0.97


@pytest.mark.parametrize(
    ("shard_size", "beam"),
    [(16_384, 32), (700, 4)],
    ids=["one_shard", "narrow_beam_on_three"],
)
def test_vector_clusters_match_brute_force(spark, shard_size, beam):
    rng = np.random.default_rng(1)
    base_vectors = rng.standard_normal((1200, 24))
    noisy_copies = base_vectors[:150] + rng.uniform(
        0.1, 0.3, (150, 1)
    ) * rng.standard_normal((150, 24))
    dense_cluster = base_vectors[200] + 0.12 * rng.standard_normal((400, 24))
    vectors = np.concatenate(
        [
            base_vectors,
            noisy_copies,
            dense_cluster,
            [base_vectors[300]] * 200,
            [1e-30 * base_vectors[301]],
        ]
    ).tolist()
    vectors += [None, [], [0.0] * 24, [0.0] * 24, [1.0, None], [1.0, None]]
    vectors += [[float("nan")], [float("inf")], [1.0], [2.0]]
    rows = [(vec_id, vector, 7) for vec_id, vector in enumerate(vectors)]
    rows += [(-1, vectors[0], None), (-2, vectors[0], None), (-3, vectors[0], 8)]
    clusters_df = cluster_similar_vectors(
        create_local_df(spark, rows, VECTOR_SCHEMA),
        shard_size=shard_size,
        beam=beam,
        min_recall=1,
    )
    assert_same_rows(
        clusters_df.drop("embedding", "label"),
        _with_kept_flag(brute_force.similar_vectors(rows)),
    )


def test_clusters_duplicate_and_null_id_vectors_and_preserves_extra_columns(spark):
    rows = [
        (3, [1.0, 0.0], 1),
        (3, [1.0, 0.0], 1),
        (None, [1e300, 1e298], 1),
        (None, [0.0, 1.0], 1),
    ]
    extra_columns = {name: lit("own") for name in ("node", "digest", "_work", "kept")}
    clusters_df = cluster_similar_vectors(
        create_local_df(spark, rows, VECTOR_SCHEMA).withColumns(extra_columns)
    )
    expected = [
        (3, 2, 3, True),
        (3, 2, 3, True),
        (None, 2, 3, False),
        (None, 0, None, True),
    ]
    actual_df = clusters_df.select(
        "vec_id", "n_links", "component_id", "kept", concat("node", "digest", "_work")
    )
    assert_same_rows(actual_df, [(*row, "own" * 3) for row in expected])
