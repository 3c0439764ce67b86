"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import string
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermill.llm import jaccard_join, queries, queries_sql
from ordermill.llm.arrays import lengths_to_offsets
from ordermill.llm.jaccard_join import (
    SimilarityConfig,
    deduplicate_by_jaccard,
    cluster_similar_documents,
)
from ordermill.llm.shingles import build_shingle_sets, similar_pairs
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    mutate_text,
    find_connected_components,
    prose,
    load_sample_rows,
    split_words,
)
from tests.support import (
    assert_matches_sql,
    sort_rows,
    collect_sorted_rows,
    get_sample_dir,
)

SMALL_TILES = SimilarityConfig(tile_sets=4, tile_shingles=500)


def shingles_of(text):
    words = split_words(
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    )
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, min(len(words), 1)))
    }


def find_similar_pairs(sets, threshold_pct=75):
    return [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if not a.isdisjoint(b) and 100 * len(a & b) >= threshold_pct * len(a | b)
    ]


def brute_force_jaccard_join(rows):
    ids = [doc_id for doc_id, _ in rows]
    sets = [shingles_of(text) for _, text in rows]
    components = find_connected_components(ids, find_similar_pairs(sets))
    return [
        (doc_id, len(shingles), *component)
        for doc_id, shingles, component in zip(ids, sets, components)
    ]


def make_edge_case_rows():
    """Build near-duplicates, transitive matches, shared boilerplate, and pairs at and just below the threshold."""
    cluster_text = prose(20, 150)
    chain_words = prose(21, 400).split()
    boilerplate = prose(22, 60)
    base_words = prose(23, 44).split()
    texts = [mutate_text(cluster_text, seed, seed % 7) for seed in range(60)]
    texts += [
        " ".join(chain_words[start : start + 100 + start // 4])
        for start in range(0, 200, 10)
    ]
    texts += [f"{prose(seed, seed % 25)} {boilerplate}" for seed in range(100, 140)]
    texts += [
        " ".join(base_words),
        " ".join(base_words[:34]),
        " ".join(base_words[11:]),
    ]
    return [
        *EDGE_CASE_ROWS,
        *((1000 - position, text) for position, text in enumerate(texts)),
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.text("aAb \n É", max_size=40), min_size=1, max_size=6))
def test_shingle_hashing_preserves_set_and_intersection_sizes(texts):
    shingles, offsets = build_shingle_sets(pa.array(texts), 5)
    hashed_sets = list(map(set, np.split(shingles, offsets[1:-1])))
    raw_sets = list(map(shingles_of, texts))
    assert np.diff(offsets).tolist() == list(map(len, raw_sets))
    assert [len(a & b) for a, b in combinations(hashed_sets, 2)] == [
        len(a & b) for a, b in combinations(raw_sets, 2)
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.sets(st.integers(-4, 4), min_size=1), min_size=2, max_size=9),
    st.integers(1, 100),
)
def test_bitmap_filter_has_no_false_negatives(sets, threshold_pct):
    ragged = np.concatenate(
        [sorted(shingles) for shingles in sets]
    ), lengths_to_offsets(list(map(len, sets)))
    expected = find_similar_pairs(sets, threshold_pct)
    assert list(zip(*similar_pairs(*ragged, len(sets), threshold_pct))) == expected
    assert list(zip(*similar_pairs(*ragged, 1, threshold_pct))) == [
        pair for pair in expected if pair[0] == 0
    ]


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["tricky", "empty"])
def test_clusters_match_brute_force_with_small_tiles(spark, rows):
    result = cluster_similar_documents(
        documents(spark, rows, clashing=True), SMALL_TILES
    )
    assert collect_sorted_rows(result) == sort_rows(brute_force_jaccard_join(rows))


def test_dedup_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = make_edge_case_rows()
    df = documents(spark, rows, clashing=True)
    deduplicated_df = deduplicate_by_jaccard(df, SMALL_TILES)
    representatives = {
        row
        for row, (doc_id, _, cluster_id, _) in zip(rows, brute_force_jaccard_join(rows))
        if doc_id == cluster_id
    }
    assert deduplicated_df.columns == df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text", "rank") == sort_rows(
        (*row, "rank") for row in representatives
    )


def test_counts_dense_cluster_edges_without_pairwise_comparison(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "similar_pairs", None)
    text = prose(30, 100)
    result = cluster_similar_documents(
        documents(spark, [(n, f"{text} variant{n}") for n in range(3000)])
    )
    assert collect_sorted_rows(result) == [(n, 97, 0, 2999) for n in range(3000)]


def test_prunes_below_threshold_pairs_that_share_a_template(spark, monkeypatch):
    def compare_pivot_only(shingles, offsets, split, threshold_pct):
        assert 1 in (split, len(offsets) - 1 - split)
        return similar_pairs(shingles, offsets, split, threshold_pct)

    monkeypatch.setattr(jaccard_join, "similar_pairs", compare_pivot_only)
    rows = [(n, f"{prose(30, 84)} {prose(1000 + n, 20)}") for n in range(3000)]
    assert collect_sorted_rows(cluster_similar_documents(documents(spark, rows))) == [
        (n, 100, n, 0) for n in range(3000)
    ]


def test_query_matches_brute_force_and_sql_on_sample_data(spark):
    result = queries.near_duplicate_documents(spark, get_sample_dir("sf0.01"))
    assert collect_sorted_rows(result) == sort_rows(
        brute_force_jaccard_join(load_sample_rows("documents", "doc_id", "text"))
    )
    assert_matches_sql(
        result, queries_sql.NEAR_DUPLICATE_DOCUMENTS, get_sample_dir("sf0.01")
    )
