"""Test cross-parsing against a naive substring search, and language ID accuracy on held-out documents."""

import zlib

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ordermill.llm import queries
from ordermill.llm.language_id import (
    LANE_LENGTH,
    LanguageModel,
    SuffixAutomaton,
    fit_language_model,
    identify_languages,
    normalize_to_bytes,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, load_sample_rows
from tests.support import sort_rows, collect_sorted_rows, get_sample_dir

GREEK = prose(1, 300).translate(
    dict(zip(range(ord("a"), ord("z")), range(ord("α"), ord("ω"))))
)


def count_phrases_naive(text: bytes, reference: bytes) -> int:
    count = 0
    while text:
        length = 1
        while length < len(text) and text[: length + 1] in reference:
            length += 1
        count, text = count + 1, text[length:]
    return count


@settings(deadline=None, database=None, max_examples=60)
@given(
    st.text("ab é", max_size=60),
    st.lists(st.text("abcB ,É", max_size=50), min_size=1, max_size=4),
)
def test_automaton_finds_longest_matches(reference, texts):
    texts = [*texts, texts[0] * 40]
    model = LanguageModel({"x": SuffixAutomaton.of(reference.encode())})
    normalized_texts = [
        normalize_to_bytes(pa.array([text]))[0].tobytes() for text in texts
    ]
    counts = model.phrase_counts(pa.array(texts))[0][:, 0]
    assert counts.tolist() == [
        count_phrases_naive(text, reference.encode()) for text in normalized_texts
    ]


def test_phrase_can_span_multiple_lanes():
    reference = f"{prose(5, 600)} aaaaaaa"
    texts = [
        reference[: 4 * LANE_LENGTH],
        "",
        prose(6, 3000),
        "a" * (7 * LANE_LENGTH),
        reference[100:] + prose(7, 200),
    ]
    counts = LanguageModel({"x": SuffixAutomaton.of(reference.encode())}).phrase_counts(
        pa.array(texts)
    )[0]
    assert counts[:, 0].tolist() == [
        count_phrases_naive(text.encode(), reference.encode()) for text in texts
    ]
    assert counts[[0, 1, 3], 0].tolist() == [1, 0, LANE_LENGTH]


def test_handles_edge_case_rows_and_ties(spark):
    labelled_rows = [
        (1, prose(2, 300), "latin"),
        (2, GREEK, "greek"),
        (3, GREEK, "twin"),
        (4, "123", "digits"),
    ]
    model = fit_language_model(
        documents(
            spark, [*labelled_rows, *EDGE_CASE_ROWS, (5, None, "none")], clashing=True
        )
    )
    assert list(model.automata) == ["greek", "latin", "twin"]

    rows = [*EDGE_CASE_ROWS, (20, GREEK[50:200].upper()), (21, "12 + 3 = 15 😀")]
    result = collect_sorted_rows(
        identify_languages(documents(spark, rows, clashing=True), model)
    )
    lang_overrides = {1: "und", 2: "und", 3: "und", 20: "greek", 21: "und"}
    expected = [
        (doc_id, lang_overrides.get(doc_id, "latin") if text else "und")
        for doc_id, text in rows
    ]
    assert [row[:2] for row in result] == sort_rows(expected)
    assert all(
        0 <= score <= 1 and (score == 0) == (lang == "und") for _, lang, score in result
    )


def test_handles_empty_training_set_and_empty_input(spark):
    model = fit_language_model(documents(spark, []))
    assert collect_sorted_rows(
        identify_languages(documents(spark, [(1, "text")]), model)
    ) == [(1, "und", 0.0)]
    assert collect_sorted_rows(identify_languages(documents(spark, []), model)) == []


def test_held_out_predictions_are_accurate_without_label_leakage(spark, tmp_path):
    rows = load_sample_rows("documents", "doc_id", "text", "lang")
    true_labels = {
        doc_id: lang
        for doc_id, _, lang in rows
        if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    result = collect_sorted_rows(
        queries.predicted_languages(spark, get_sample_dir("sf0.01"))
    )
    predicted_labels = {
        doc_id: lang for doc_id, is_held_out, lang, _ in result if is_held_out
    }
    assert predicted_labels.keys() == true_labels.keys()
    assert len(predicted_labels.items() & true_labels.items()) >= 0.98 * len(
        true_labels
    )

    relabelled_rows = [
        (doc_id, text, "xx" if doc_id in true_labels else lang)
        for doc_id, text, lang in rows[::-1]
    ]
    documents(spark, relabelled_rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert (
        collect_sorted_rows(queries.predicted_languages(spark, str(tmp_path))) == result
    )
