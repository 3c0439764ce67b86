"""Test PII patterns against naive regexes, and the tagger's gradients, decoding and accuracy.

All addresses, numbers and keys are synthetic test data.
"""

import hashlib
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermill.llm import pii, queries
from ordermill.llm.pii_examples import generate_labelled_examples
from ordermill.llm.pii_patterns import PATTERN_KINDS, Span, sort_spans, pattern_spans
from ordermill.llm.pii_tagger import TaggingScheme, viterbi_decode
from ordermill.llm.pii_training import loss_and_gradients, init_tagger
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, load_sample_rows
from tests.support import make_df, collect_sorted_rows, get_sample_dir

SYMBOLS = TaggingScheme().n_symbols
TAGS = TaggingScheme().n_tags
LABELLED_SCHEMA = "text string, spans array<struct<kind string, start long, end long>>"
KEY = "3fa9c0d17be2485f96a1c3e07d5b28f4a6c9e1d0"


def find_spans_naive(text):
    def extract_digits(match):
        return re.sub("[^0-9]", "", match)

    def is_luhn_valid(number):
        doubled = "".join(
            str(int(digit) * (1 + position % 2))
            for position, digit in enumerate(number[::-1])
        )
        return sum(map(int, doubled)) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 14 <= len(extract_digits(match)) <= 19
            and is_luhn_valid(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 10 <= len(extract_digits(match)) <= 15,
        ),
    }
    return sort_spans(
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    )


@pytest.fixture(scope="module")
def tagger(spark):
    examples = generate_labelled_examples(
        [prose(seed, 40) for seed in range(100)], count=3000
    )
    return pii.fit_tagger(make_df(spark, examples, LABELLED_SCHEMA))


@settings(deadline=None, database=None, max_examples=1000)
@given(
    st.lists(
        st.sampled_from(
            [*"a@@..- +(0é٣", "0000", "1.2", ".255", "256", "a.b", "4111111111111111"]
        )
    )
)
def test_linear_time_patterns_match_naive_regexes(fragments):
    text = "".join(fragments) * 2
    assert pattern_spans(text) == find_spans_naive(text)


def test_patterns_avoid_catastrophic_backtracking():
    for fragment in ("a", "1", "a@", "@a.", "1 ", "+1(", "999."):
        assert not [
            span
            for span in pattern_spans(fragment * 200_000 + "@")
            if span.kind != "email"
        ]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    model = init_tagger(TaggingScheme(), rng, np.float64)
    model.transitions[:] = rng.normal(size=(TAGS, TAGS))
    batch = rng.integers(SYMBOLS, size=(7, 3)), rng.integers(TAGS, size=(7, 3))
    loss, gradients = loss_and_gradients(model, *batch)
    for weights, gradient in zip(model.weights, gradients.weights, strict=True):
        perturbation = 1e-7 * rng.normal(size=weights.shape)
        weights += perturbation
        loss_delta = loss_and_gradients(model, *batch)[0] - loss
        weights -= perturbation
        assert loss_delta == pytest.approx((gradient * perturbation).sum(), rel=1e-3)


def test_viterbi_matches_brute_force_search():
    rng = np.random.default_rng(2)
    offsets = np.array([0, 2, 6, 7, 10])
    scores = rng.normal(size=(10, TAGS))
    transitions = rng.normal(size=(TAGS, TAGS))

    def find_best_path(emissions):
        def score_path(path):
            return (
                emissions[range(len(emissions)), path].sum()
                + transitions[(0, *path), (*path, 0)].sum()
            )

        return max(product(range(TAGS), repeat=len(emissions)), key=score_path)

    expected = [
        tag
        for emissions in np.split(scores, offsets[1:-1])
        for tag in find_best_path(emissions)
    ]
    assert viterbi_decode(scores, offsets, transitions).tolist() == expected


def test_high_precision_and_recall_on_held_out_spans(tagger):
    texts, true_spans = zip(
        *generate_labelled_examples(
            [prose(seed, 40) for seed in range(500, 600)], count=500, seed=9
        )
    )
    predicted_spans = tagger.spans(texts)
    true_positives = sum(
        len(set(predicted) & set(expected))
        for predicted, expected in zip(predicted_spans, true_spans)
    )
    assert true_positives > 0.95 * max(
        sum(map(len, predicted_spans)), sum(map(len, true_spans))
    )


def test_detects_spans_across_window_boundaries(tagger):
    starts = range(250, 700)
    texts = [
        f'{prose(3, 200)[-(start - 10) :]} token = "{KEY}" {prose(4, 30)}'
        for start in starts
    ]
    assert tagger.spans(texts) == [
        [Span("secret", start, start + len(KEY))] for start in starts
    ]


def test_detects_and_masks_pii_with_edge_case_rows(spark, tagger):
    text = f'😀é write to ana.7@mail.example.test or call (202) 555-0143 with key = "{KEY}" by 2024-05-01.'
    df = documents(spark, [*EDGE_CASE_ROWS, (20, text)], clashing=True)
    *clean_rows, (_, regex_spans, spans) = collect_sorted_rows(
        pii.find_personal_data(df, tagger)
    )
    assert [row[1:] for row in clean_rows] == [([], [])] * len(EDGE_CASE_ROWS)
    assert regex_spans == spans[:1] == [{"kind": "email", "start": 12, "end": 35}]

    masked_text = (
        '😀é write to [EMAIL] or call [PHONE] with key = "[SECRET]" by 2024-05-01.'
    )
    assert collect_sorted_rows(
        pii.mask_personal_data(df, tagger)
    ) == collect_sorted_rows(df.replace(text, masked_text, "text"))
    assert (
        collect_sorted_rows(pii.mask_personal_data(documents(spark, []), tagger)) == []
    )


def make_labelled_document(seed, n_mentions):
    """Generate text with capitalised words, labelling only those after "Dr." as names."""
    text, spans = "", []
    for n, word in enumerate(prose(seed, n_mentions).title().split()):
        is_name = (seed + n) % 2
        text += (
            f"{prose(seed * 1000 + n, 1 + n % 5)} {'Dr.' if is_name else 'Mt.'} {word} "
        )
        spans += [Span("name", len(text) - len(word) - 1, len(text) - 1)] * is_name
    return text, spans


def test_learns_custom_entity_type_from_long_annotated_texts(spark):
    invalid_spans = [
        None,
        (None, 0, 2),
        ("name", None, 2),
        ("name", 3, 1),
        ("name", 50, 60),
    ]
    rows = [
        *(make_labelled_document(seed, 100) for seed in range(20)),
        (None, []),
        ("x", None),
        ("", []),
        ("abcd", invalid_spans),
    ]
    tagger = pii.fit_tagger(make_df(spark, rows, LABELLED_SCHEMA))

    texts, true_spans = zip(
        *(make_labelled_document(seed, 40) for seed in range(100, 110))
    )
    predicted_spans = tagger.spans(texts)
    true_positives = sum(
        len(set(predicted) & set(expected))
        for predicted, expected in zip(predicted_spans, true_spans)
    )
    assert true_positives > 0.95 * max(
        sum(map(len, predicted_spans)), sum(map(len, true_spans))
    )
    df = documents(spark, [(1, "ask Dr. Melin about Mt. Melin at a@example.test")])
    assert collect_sorted_rows(pii.mask_personal_data(df, tagger), "text") == [
        ("ask Dr. [NAME] about Mt. Melin at [EMAIL]",)
    ]


def test_empty_training_set_produces_no_spans(spark):
    assert pii.fit_tagger(make_df(spark, [], LABELLED_SCHEMA), steps=50).spans(
        [prose(1, 100), KEY]
    ) == [[], []]


def test_splits_spans_at_chunk_boundaries():
    chunks = pii.split_annotated_text(
        "x" * 1100, [Span("name", -5, 3), Span("secret", 490, 2000)]
    )
    assert [(len(text), spans) for text, spans in chunks] == [
        (500, [("name", 0, 3), ("secret", 490, 500)]),
        (500, [("secret", 0, 500)]),
        (100, [("secret", 0, 100)]),
    ]


def test_overlapping_spans_share_one_placeholder():
    spans = [Span("phone", 1, 5), Span("card", 2, 7), Span("ip", 3, 4)]
    assert pii.mask_spans("0123456789", spans) == "0[PHONE]789"


def test_query_preserves_regex_spans_and_does_not_flag_clean_text(spark):
    texts = dict(load_sample_rows("documents", "doc_id", "text"))
    n_tagger_spans = 0
    for doc_id, *counts, digest, spans in collect_sorted_rows(
        queries.personal_data_spans(spark, get_sample_dir("sf0.01"))
    ):
        expected = find_spans_naive(text := texts.pop(doc_id))
        expected_strings = [f"{kind}:{start}:{end}" for kind, start, end in expected]
        assert counts == [
            sum(span.kind == kind for span in expected) for kind in PATTERN_KINDS
        ]
        assert digest == hashlib.sha256(",".join(expected_strings).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span in expected_strings
        ] == expected_strings
        assert bool(spans) == bool(
            expected or re.search("[0-9a-fA-F]{40}|[0-9]{16}|555-", text)
        )
        n_tagger_spans += len(spans.split(",")) - len(expected_strings) if spans else 0
    assert n_tagger_spans and not texts
