"""Test repeated passage removal against a brute-force sliding-window reference."""

import hashlib
import re
from collections import Counter
from random import Random

import pytest

from ordermill.llm import queries
from ordermill.llm.repeated_passages import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    mutate_text,
    prose,
    load_sample_rows,
)
from tests.support import sort_rows, collect_sorted_rows, get_sample_dir


def brute_force_passage_dedup(rows, min_length):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[start : start + min_length]
        for text in texts
        for start in range(len(text) - min_length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - min_length + 1):
            if counts[text[start : start + min_length]] > 1:
                removal_mask[start : start + min_length] = b"\1" * min_length
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


def make_edge_case_rows(min_length):
    """Build passages near the minimum length, at text boundaries and split across documents, plus periodic text."""
    rng, texts = Random(min_length), []
    for size in (
        min_length - 1,
        min_length,
        min_length + 1,
        min_length + 37,
        2 * min_length,
        5 * min_length,
    ):
        passage = prose(size, 1000)[:size]
        texts += [
            f"{prose(size + 5000, 30)}<{passage}>{prose(size + 6000, 9)}",
            f"{passage}!",
            f"?{passage}",
        ]
    full_passage = prose(1, 1000)[: min_length + 10]
    texts += [
        full_passage,
        full_passage[: min_length // 2],
        full_passage[min_length // 2 :],
    ]
    texts += [
        "z" * min_length,
        "y" * (min_length + 1),
        "ab" * min_length,
        "xyé" * min_length,
        "é" * min_length + "è",
    ]
    texts += [mutate_text(prose(2, 600), seed, 8) for seed in range(12)]
    texts += ["".join(rng.choices("ab", [30, 1], k=3 * min_length)) for _ in range(10)]
    return list(enumerate(texts, 100))


@pytest.mark.parametrize(
    ("rows", "length"),
    [
        (EDGE_CASE_ROWS + make_edge_case_rows(400), 400),
        (make_edge_case_rows(37), 37),
        (make_edge_case_rows(3), 3),
        ([], 400),
    ],
    ids=["odd", "short", "tiny", "empty"],
)
def test_spans_and_retained_bytes_match_brute_force(spark, rows, length):
    result = remove_repeated_passages(
        documents(spark, rows, clashing=True), length
    ).collect()
    actual = [
        (doc_id, size, list(map(tuple, spans)), bytes(retained))
        for doc_id, size, spans, retained in result
    ]
    assert sort_rows(actual) == sort_rows(brute_force_passage_dedup(rows, length))


def test_query_matches_brute_force_on_sample_documents(spark):
    rows = load_sample_rows("documents", "doc_id", "text", scale="sf0.001")
    expected = [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in brute_force_passage_dedup(rows, 400)
    ]
    assert any(removed_bytes for _, _, removed_bytes, _, _ in expected)
    assert collect_sorted_rows(
        queries.repeated_passage_removal(spark, get_sample_dir("sf0.001"))
    ) == sort_rows(expected)
