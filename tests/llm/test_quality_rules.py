"""Test quality metrics against a Python reference, and policies and ablations against hand-computed results."""

from collections import Counter
from random import Random

import pytest

from ordermill.errors import SettingsError
from ordermill.llm import quality_rules, queries, queries_sql
from ordermill.llm.quality_rules import BASE_POLICY, Policy
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    prose,
    load_sample_rows,
    split_words,
)
from tests.support import (
    assert_matches_sql,
    get_executed_plan,
    sort_rows,
    collect_sorted_rows,
    get_sample_dir,
)

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FIVE_WORDS = "one two three four five"
CASES = [
    (prose(1, 10), ""),
    (prose(1, 9), "too_few_words"),
    (f"{FIVE_WORDS} {prose(2, 40)} {FIVE_WORDS}", ""),
    (f"{FIVE_WORDS} {prose(2, 39)} {FIVE_WORDS}", "repeated_words"),
    (f"{prose(3, 12)}###", ""),
    (f"{prose(3, 12)}####", "symbol_heavy"),
    ("menu\n" * 4 + prose(4, 30), "repeated_lines"),
    (" ".join("abcdefghijkl"), "odd_word_length"),
    (prose(5, 20).upper(), "shouting"),
    (prose(5, 3).upper(), "too_few_words,shouting"),
    ("10 11 12", "too_few_words,few_letters"),
    (None, "too_few_words"),
]


def compute_expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
    )


@pytest.fixture
def cases(spark):
    return documents(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(CASES)], clashing=True
    )


def test_metrics_match_reference_for_edge_case_and_random_texts(spark):
    rng, fragments = Random(1), ["a ", "a ", "b ", "😀", "#", "\n", "\r\n", "\t", " "]
    rows = [
        (100 + size, "".join(rng.choices(fragments, k=size))) for size in range(150)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (20, "x " * 5),
        (21, "x " * 6),
        (22, "x y " * 30_000),
        (23, prose(1, 500_000)),
    ]
    metrics_df = quality_rules.build_quality_metrics(
        documents(spark, rows, clashing=True)
    )
    assert collect_sorted_rows(metrics_df, "doc_id", *METRIC_COLUMNS) == sort_rows(
        (row[0], *compute_expected_metrics(row[1])) for row in rows
    )


def test_policies_and_ablations_require_only_stored_metrics(cases, tmp_path):
    metrics_df = quality_rules.write_quality_metrics(cases, str(tmp_path / "ledger"))
    verdicts = collect_sorted_rows(
        quality_rules.apply_policy(metrics_df), "doc_id", "kept", "failed_rules"
    )
    assert verdicts == [
        (doc_id, not failed_rules, failed_rules)
        for doc_id, (_, failed_rules) in enumerate(CASES)
    ]
    base_rejected_df = quality_rules.apply_policy(metrics_df, BASE_POLICY).filter(
        "NOT kept"
    )
    assert collect_sorted_rows(base_rejected_df, "doc_id", "policy_version") == [
        (doc_id, 1) for doc_id in (1, 3, 9, 10, 11)
    ]
    assert collect_sorted_rows(quality_rules.compute_rule_ablations(metrics_df)) == [
        ("few_letters", 1, 0, 0, "too_few_words"),
        ("odd_word_length", 1, 1, 12, ""),
        ("repeated_lines", 1, 1, 34, ""),
        ("repeated_words", 1, 1, 49, ""),
        ("shouting", 2, 1, 20, ""),
        ("symbol_heavy", 1, 1, 12, ""),
        ("too_few_words", 4, 2, 9, ""),
    ]


def test_filter_preserves_columns_and_computes_metrics_once_without_udf_or_shuffle(
    cases,
):
    filtered_df = quality_rules.filter_by_policy(cases)
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        cases.filter("doc_id IN (0, 2, 4)")
    )
    plan = get_executed_plan(filtered_df)
    assert plan.count("array_distinct") == 1
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))


def test_handles_empty_input_and_rejects_unknown_rules(spark, tmp_path):
    metrics_df = quality_rules.write_quality_metrics(
        documents(spark, []), str(tmp_path / "ledger")
    )
    assert (
        collect_sorted_rows(quality_rules.apply_policy(metrics_df))
        == collect_sorted_rows(quality_rules.compute_rule_ablations(metrics_df))
        == []
    )
    with pytest.raises(SettingsError, match="too_dull"):
        Policy(3, ("too_dull",))


def test_verdicts_query_matches_sql_and_quality_labels(spark):
    verdicts_df = queries.quality_verdicts(spark, get_sample_dir("sf0.01"))
    assert_matches_sql(
        verdicts_df, queries_sql.QUALITY_VERDICTS, get_sample_dir("sf0.01")
    )
    predictions = dict(collect_sorted_rows(verdicts_df, "doc_id", "kept"))
    labels = load_sample_rows("labels", "doc_id", "quality")
    assert sum(
        predictions[doc_id] == quality for doc_id, quality in labels
    ) > 0.95 * len(labels)


def test_ablation_query_matches_sql(spark):
    ablations_df = queries.quality_rule_ablations(spark, get_sample_dir("sf0.001"))
    assert_matches_sql(
        ablations_df, queries_sql.QUALITY_RULE_ABLATIONS, get_sample_dir("sf0.001")
    )


def test_new_rule_applies_to_previously_stored_metrics(spark, tmp_path, monkeypatch):
    documents_df = documents(
        spark, [(1, prose(1, 50)), (2, " ".join(map(str, range(1000, 1050))))]
    )
    with monkeypatch.context() as patch:
        patch.delitem(quality_rules.RULES, "few_letters")
        metrics_df = quality_rules.write_quality_metrics(
            documents_df, str(tmp_path / "ledger")
        )
    assert collect_sorted_rows(metrics_df, "doc_id", "failure_bits") == [(1, 0), (2, 0)]
    verdicts_df = quality_rules.apply_policy(metrics_df)
    assert collect_sorted_rows(verdicts_df, "doc_id", "kept", "failed_rules") == [
        (1, True, ""),
        (2, False, "few_letters"),
    ]
    assert collect_sorted_rows(
        quality_rules.compute_rule_ablations(metrics_df), "rule", "n_regained"
    ) == [("few_letters", 1)]
