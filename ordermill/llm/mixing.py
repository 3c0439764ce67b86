"""Mixing a corpus to target weights when a document can belong to several domains at once.

A classifier gives document i, of t_i tokens, a posterior p_id for each domain d. Drawn at rate r_i,
the documents yield sum_i r_i t_i p_id tokens of that domain. The rates are fitted so that these
expected totals meet the targets in least squares, each domain's error weighed by one over its supply.

The fit is projected gradient descent from rate 1: a step adds sum_d p_id * shortfall_d / supply_d to
each rate and clips it to [0, max_rate]. With this scaling the gradient's Lipschitz constant is at
most 1, so no step makes the error worse. A rate follows from a document's posteriors and the short
list of steps, so an iteration is one aggregate over two narrow columns.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from ordermill.errors import SettingsError
from ordermill.llm.arrays import to_list_array, iter_text_batches
from ordermill.llm.domain_classifier import DomainClassifier
from ordermill.llm.frames import Workspace, nest_metadata, uniform_hash, unnest_metadata
from ordermill.llm.tokens import Encoder

log = logging.getLogger(__name__)

# A domain that is off its target by more than this share of the budget is warned about.
_DEVIATION_WARNING_THRESHOLD = 0.01


@dataclass(frozen=True)
class MixConfig:
    """The mix holds `budget` times the corpus's tokens, shared among the domains by their `weights`.

    No document is drawn at more than `max_rate`. The fit ends when a step moves no domain's total by
    more than `tolerance` of the budget. A domain without any supply leaves its share to the others.
    """

    weights: Mapping[str, float]
    budget: float = 1.0
    max_rate: float = 4.0
    tolerance: float = 1e-4
    max_steps: int = 100
    seed: int = 0

    def __post_init__(self):
        if min(self.weights.values(), default=-1) < 0 or not any(self.weights.values()):
            raise SettingsError(
                "Weights must not be negative, and one must be positive"
            )
        if self.budget <= 0 or self.max_rate <= 0:
            raise SettingsError("budget and max_rate must be positive")


@dataclass(frozen=True)
class RateFit:
    """The gradient steps, and by class the tokens supplied, wanted and expected at the fitted rates."""

    steps: list[list[float]]
    supply: np.ndarray
    targets: np.ndarray
    expected: np.ndarray

    def missed(self) -> np.ndarray:
        """The classes whose expected tokens are notably off their target."""
        return np.flatnonzero(
            np.abs(self.expected - self.targets)
            > _DEVIATION_WARNING_THRESHOLD * self.targets.sum()
        )


def _sampling_rate(steps: list[list[float]], recipe: MixConfig) -> Column:
    def advance(rate: Column, step: Column) -> Column:
        moved = rate + sum(
            F.col("posteriors")[d] * step[d] for d in range(len(steps[0]))
        )
        return F.least(F.greatest(moved, F.lit(0.0)), F.lit(float(recipe.max_rate)))

    return F.aggregate(F.lit(steps), F.lit(1.0), advance)


def _compute_expected_tokens(
    scored: DataFrame, rate: Column, classes: int
) -> np.ndarray:
    # Behind a generator, the rate is computed once for all classes.
    drawn = scored.select(
        "posteriors", F.explode(F.array(rate * F.col("n_tokens"))).alias("tokens")
    )
    totals = drawn.agg(
        *(F.sum(F.col("tokens") * F.col("posteriors")[d]) for d in range(classes))
    ).first()
    return np.array([total or 0.0 for total in totals])


def fit_rates(scored: DataFrame, weights: np.ndarray, recipe: MixConfig) -> RateFit:
    """Fit rates for rows of (n_tokens, posteriors), given a weight for each entry of the posteriors."""
    expected = supply = _compute_expected_tokens(scored, F.lit(1.0), len(weights))
    weights = weights * (supply > 0)
    budget = recipe.budget * supply.sum()
    targets = budget * weights / (weights.sum() or 1)
    steps = []
    while True:
        # Rounding keeps the order in which partitions were summed out of the rates.
        steps.append(
            ((targets - expected) / np.where(supply > 0, supply, 1)).round(9).tolist()
        )
        before = expected
        expected = _compute_expected_tokens(
            scored, _sampling_rate(steps, recipe), len(weights)
        )
        if (
            np.abs(expected - before).max() <= recipe.tolerance * budget
            or len(steps) >= recipe.max_steps
        ):
            return RateFit(steps, supply, targets, expected)


def _score_documents(
    rows: DataFrame, classifier: DomainClassifier, keep_text: bool
) -> DataFrame:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(classifier.vocabulary)
        for batch, texts in iter_text_batches(batches):
            ids, bounds = encoder.encode(texts)
            found = classifier.posteriors(ids, bounds)
            posteriors = to_list_array(
                found.ravel(), np.arange(len(bounds)) * found.shape[1]
            )
            batch = batch if keep_text else batch.drop_columns("text")
            yield batch.append_column("n_tokens", np.diff(bounds)).append_column(
                "posteriors", posteriors
            )

    schema = StructType(
        [field for field in rows.schema if keep_text or field.name != "text"]
    )
    schema = schema.add("n_tokens", "long").add("posteriors", ArrayType(DoubleType()))
    return rows.mapInArrow(score, schema)


def _seeded_uniform(recipe: MixConfig) -> Column:
    row = F.col("doc_id").cast("long"), F.col("text").cast("string")
    return uniform_hash(F.lit(recipe.seed), *row).alias("draw")


def _build_sampling_plan(
    rows: DataFrame, classifier: DomainClassifier, recipe: MixConfig, keep_text: bool
) -> DataFrame:
    if unknown := set(recipe.weights) - set(classifier.domains):
        raise SettingsError(
            f"The classifier does not know the domains {', '.join(sorted(unknown))}"
        )
    scored = Workspace(rows.sparkSession, "mixing").keep(
        _score_documents(rows, classifier, keep_text)
    )
    weights = np.array(
        [*(recipe.weights.get(domain, 0.0) for domain in classifier.domains), 0.0]
    )
    fit = fit_rates(scored, weights, recipe)
    names = (*classifier.domains, "other domains")
    for n in fit.missed():
        log.warning(
            "The mix expects %.0f tokens of %s, not %.0f",
            fit.expected[n],
            names[n],
            fit.targets[n],
        )
    rated = scored.withColumn("rate", _sampling_rate(fit.steps, recipe))
    return rated.withColumn("copies", F.floor(F.col("rate") + F.col("draw"))).drop(
        "draw"
    )


def plan_mix(
    documents: DataFrame, classifier: DomainClassifier, recipe: MixConfig
) -> DataFrame:
    """For each row of (doc_id, text): doc_id, `n_tokens`, `posteriors`, `rate`, `copies` and `domain`.

    `copies` is the rate rounded up or down by a seeded hash of the row, without bias. `domain` is the
    likeliest one, or null for text that belongs to none of them, whose target is 0.

    A null or empty text has the prior as posteriors and no effect on the fit. Repeated rows each count
    and are drawn alike, and null ids are carried along. Other columns are ignored, and no rows give
    no rows. Targets that the rates cannot reach are met as closely as possible, with a warning.
    """
    rows = documents.select(
        "doc_id", F.col("text").cast("string"), _seeded_uniform(recipe)
    )
    likeliest = (
        F.array_position("posteriors", F.array_max("posteriors")).cast("int") - 1
    )
    domain = F.get(F.lit(list(classifier.domains)), likeliest)
    return _build_sampling_plan(rows, classifier, recipe, keep_text=False).withColumn(
        "domain", domain
    )


def mix_documents(
    documents: DataFrame, classifier: DomainClassifier, recipe: MixConfig
) -> DataFrame:
    """Each row, with all its columns, as many times as `plan_mix` draws it. No text is shuffled."""
    planned = _build_sampling_plan(
        nest_metadata(documents, _seeded_uniform(recipe)),
        classifier,
        recipe,
        keep_text=True,
    )
    drawn = planned.withColumn(
        "copy", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    )
    return unnest_metadata(drawn, documents.columns)
