"""Test distributed rate fitting against dense gradient descent, and the data mix against its target weights."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ordermill.errors import SettingsError
from ordermill.llm import queries
from ordermill.llm.domain_classifier import fit_domain_classifier
from ordermill.llm.mixing import MixConfig, fit_rates, mix_documents, plan_mix
from ordermill.llm.tokens import Encoder
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, load_sample_rows
from tests.support import make_df, sort_rows, collect_sorted_rows, get_sample_dir


def fit_classifier(spark, rows, domains, vocabulary):
    return fit_domain_classifier(
        make_df(spark, rows, "text string, domain string"), domains, vocabulary
    )


@pytest.mark.parametrize("max_rate", [10.0, 1.2], ids=["reachable", "out of reach"])
def test_fit_rates_matches_projected_gradient_descent_on_posteriors(spark, max_rate):
    rng = np.random.default_rng(1)
    weights = np.array([0.2, 0.3, 0.5])
    token_counts = rng.integers(0, 500, 200)
    posteriors = rng.dirichlet([0.3, 0.1, 0.1], 200)
    scored_df = make_df(
        spark,
        zip(token_counts.tolist(), posteriors.tolist()),
        "n_tokens long, posteriors array<double>",
    )
    fit = fit_rates(scored_df, weights, MixConfig({"any": 1}, max_rate=max_rate))

    matrix = (token_counts[:, None] * posteriors).T
    rates = np.ones(200)
    losses = []
    target_tokens = weights * token_counts.sum()
    available_tokens = matrix.sum(axis=1)
    for _ in fit.steps:
        rates = (
            rates + posteriors @ ((target_tokens - matrix @ rates) / available_tokens)
        ).clip(0, max_rate)
        losses.append(((matrix @ rates - target_tokens) ** 2 / available_tokens).sum())
    assert fit.expected == pytest.approx(matrix @ rates)
    assert losses == sorted(losses, reverse=True)
    assert (fit.expected == pytest.approx(target_tokens, rel=0.01)) == (max_rate == 10)


def test_classifier_is_accurate_on_held_out_documents(spark, vocabulary):
    rows = load_sample_rows("documents", "text", "lang")
    domains = ["de", "en", "fr"]
    classifier, (texts, langs) = fit_classifier(
        spark, rows[:500], domains, vocabulary
    ), zip(*rows[500:])
    posteriors = classifier.posteriors(*Encoder(vocabulary).encode(pa.array(texts)))
    assert posteriors.sum(axis=1) == pytest.approx(1)
    assert (
        np.mean(np.array([*domains, "es"])[posteriors.argmax(axis=1)] == langs) > 0.98
    )


def test_samples_edge_case_rows_as_planned_and_preserves_columns(
    spark, vocabulary, ids_of
):
    numeric_rows = [(100 + n, " ".join(map(str, range(n, n + 900)))) for n in range(20)]
    labelled_rows = [
        (prose(1, 500), "prose"),
        (numeric_rows[0][1], "numbers"),
        (None, "prose"),
        ("x", None),
    ]
    classifier = fit_classifier(
        spark, labelled_rows, ["prose", "numbers", "unseen"], vocabulary
    )
    config = MixConfig({"prose": 3, "numbers": 1, "unseen": 5})
    rows = EDGE_CASE_ROWS + numeric_rows
    df = documents(spark, rows, clashing=True)

    plan = collect_sorted_rows(
        plan_mix(df, classifier, config), "doc_id", "n_tokens", "rate", "copies"
    )
    assert [row[:2] for row in plan] == sort_rows(
        (doc_id, len(ids_of(text))) for doc_id, text in rows
    )
    assert all(0 <= rate <= 4 and abs(copies - rate) < 1 for _, _, rate, copies in plan)
    assert all(
        copies >= 2 for doc_id, _, _, copies in plan if doc_id in dict(numeric_rows)
    )

    mixed_rows = collect_sorted_rows(
        mix_documents(df.repartition(2), classifier, config)
    )
    assert Counter(row[0] for row in mixed_rows) == Counter(
        row[0] for row in plan for _ in range(row[3])
    )
    assert set(mixed_rows) <= set(collect_sorted_rows(df))


@pytest.mark.parametrize("max_rate", [50.0, 1.0], ids=["reachable", "out of reach"])
def test_warns_when_target_is_unreachable(spark, vocabulary, caplog, max_rate):
    labelled_rows = [
        (prose(1, 2000), "prose"),
        (" ".join(map(str, range(400))), "numbers"),
    ]
    classifier = fit_classifier(spark, labelled_rows, ["prose", "numbers"], vocabulary)
    df = documents(spark, [(n, text) for n, (text, _) in enumerate(labelled_rows)])
    plan_mix(df, classifier, MixConfig({"prose": 1, "numbers": 1}, max_rate=max_rate))
    assert ("tokens of numbers" in caplog.text) == (max_rate == 1)


def test_handles_empty_inputs_and_rejects_invalid_weights(spark, vocabulary):
    classifier = fit_classifier(spark, [], ["a", "b"], vocabulary)
    config = MixConfig({"a": 1, "b": 3})
    assert collect_sorted_rows(
        plan_mix(documents(spark, [(1, "x")]), classifier, config), "rate"
    ) == [(1.0,)]
    assert (
        collect_sorted_rows(mix_documents(documents(spark, []), classifier, config))
        == []
    )
    with pytest.raises(SettingsError, match="does not know the domains c"):
        plan_mix(documents(spark, []), classifier, MixConfig({"c": 1}))
    with pytest.raises(SettingsError, match="negative"):
        MixConfig({"a": -1, "b": 2})


def test_query_matches_target_language_weights(spark):
    plan = (
        queries.mixing_rates(spark, get_sample_dir("sf0.01"))
        .toPandas()
        .set_index("doc_id")
    )
    labels = plan.index.map(dict(load_sample_rows("documents", "doc_id", "lang")))
    token_shares = plan.n_tokens / plan.n_tokens.sum()
    for lang, weight in queries.LANGUAGE_WEIGHTS.items():
        assert (plan.rate * token_shares * plan[f"p_{lang}"]).sum() == pytest.approx(
            weight, abs=1e-3
        )
        assert (plan.copies * token_shares)[labels == lang].sum() == pytest.approx(
            weight, abs=0.04
        )
