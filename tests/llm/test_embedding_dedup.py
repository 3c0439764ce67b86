"""Test projection forest deduplication against brute-force pairwise cosine similarity."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermill.llm import queries
from ordermill.llm.embedding_dedup import SearchConfig, cluster_embeddings
from ordermill.llm.projection_forest import l2_normalize
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    find_connected_components,
    load_sample_rows,
)
from tests.support import make_df, sort_rows, collect_sorted_rows, get_sample_dir


def embeddings(spark, rows):
    df = make_df(spark, rows, "vec_id long, embedding array<double>").coalesce(3)
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def brute_force_dedup(rows):
    ids = [vec_id for vec_id, _ in rows]
    vectors = l2_normalize(np.array([vector for _, vector in rows]))
    components = find_connected_components(
        ids, zip(*np.nonzero(np.triu(vectors @ vectors.T >= 0.9, 1)))
    )
    return [
        (vec_id, degree, cluster_id, vec_id == cluster_id)
        for vec_id, (cluster_id, degree) in zip(ids, components)
    ]


def partners(vectors, cosine, rng):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(1)
    base_vectors = l2_normalize(rng.normal(size=(2000, 64)) + 0.5)
    vectors = np.vstack(
        [
            base_vectors,
            partners(base_vectors[:1000], 0.901, rng),
            partners(base_vectors[1000:], 0.899, rng),
        ]
    )
    rows = list(enumerate(vectors.tolist()))
    actual_degrees = np.array(
        collect_sorted_rows(
            cluster_embeddings(embeddings(spark, rows), SearchConfig(leaf_size=64))
        )
    )[:, 1]
    expected_degrees = np.array(brute_force_dedup(rows))[:, 1]
    assert (actual_degrees <= expected_degrees).all()
    assert actual_degrees.sum() >= 0.94 * expected_degrees.sum() >= 1880


def test_dense_cluster_split_across_tasks_counts_each_edge_once(spark):
    rng = np.random.default_rng(2)
    centres = l2_normalize(np.ones((150, 16)))
    dense_cluster = np.vstack(
        [partners(centres, 0.9999, rng), partners(centres[:50], 0.976, rng)]
    )
    rows = list(
        enumerate(
            np.vstack(
                [rng.normal(size=(300, 16)), dense_cluster, dense_cluster[:20]]
            ).tolist()
        )
    )
    result = cluster_embeddings(
        embeddings(spark, rows), SearchConfig(recall=0.9999, leaf_size=64, part_size=40)
    )
    assert collect_sorted_rows(result) == brute_force_dedup(rows)


EDGE_CASE_VECTORS = [
    ((1, None), (1, 0, 1, True)),
    ((2, []), (2, 0, 2, True)),
    ((3, [0.0, -0.0, 0.0]), (3, 0, 3, True)),
    ((4, [0.0, 0.0, 0.0]), (4, 0, 4, True)),
    ((5, [3.0, None, 0.0]), (5, 0, 5, True)),
    ((6, [3.0, float("nan"), 0.0]), (6, 0, 6, True)),
    ((7, [float("inf"), 1.0, 0.0]), (7, 0, 7, True)),
    # The cosine similarity of the next two vectors is exactly 9 / 10.
    ((8, [3.0, 1.0, 0.0]), (8, 2, 8, True)),
    ((9, [3.0, 0.0, 1.0]), (9, 2, 8, False)),
    ((9, [3.0, 0.0, 1.0]), (9, 2, 8, False)),
    ((10, [3.0, 1.0]), (10, 2, 10, True)),
    ((11, [3e200, 1e200]), (11, 2, 10, False)),
    ((None, [3e-200, 1e-200]), (None, 2, 10, False)),
]


@pytest.mark.parametrize("cases", [EDGE_CASE_VECTORS, []], ids=["odd", "empty"])
def test_handles_edge_case_vectors(spark, cases):
    result = cluster_embeddings(embeddings(spark, [row for row, _ in cases]))
    assert collect_sorted_rows(result) == sort_rows(expected for _, expected in cases)


def test_query_matches_brute_force_on_sample_data(spark):
    expected = brute_force_dedup(load_sample_rows("embeddings", "vec_id", "embedding"))
    assert collect_sorted_rows(
        queries.near_duplicate_embeddings(spark, get_sample_dir("sf0.01"))
    ) == sort_rows(expected)
