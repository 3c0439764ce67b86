"""A multinomial naive Bayes classifier over token ids that predicts domain probabilities for each text."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.arrays import offsets_to_row_indices, iter_text_batches
from ordermill.llm.frames import bounded_sample
from ordermill.llm.tokens import Encoder, Vocabulary

_SMOOTHING = 0.1


@dataclass(frozen=True)
class DomainClassifier:
    """A fitted model with one class per entry in `domains` and a final class for all other labels.

    `log_likelihoods` has one row per token id, plus a final row of zeros for out-of-range ids.
    """

    domains: tuple[str, ...]
    vocabulary: Vocabulary
    priors: np.ndarray
    log_likelihoods: np.ndarray

    def posteriors(self, token_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the class probabilities of each text, or the priors if it has no tokens.

        Tokens are highly correlated, so the log-likelihood is divided by the square root of the token count.
        """
        lengths = np.diff(offsets)
        scores = np.zeros((len(lengths), len(self.priors)))
        token_scores = self.log_likelihoods.take(token_ids, axis=0, mode="clip")
        scores[lengths > 0] = np.add.reduceat(token_scores, offsets[:-1][lengths > 0])
        scores = np.where(
            self.priors > 0, scores / np.sqrt(lengths.clip(min=1))[:, None], -np.inf
        )
        unnormalized = self.priors * np.exp(scores - scores.max(axis=1, keepdims=True))
        return unnormalized / unnormalized.sum(axis=1, keepdims=True)


def fit_domain_classifier(
    labeled_df: DataFrame,
    domains: Sequence[str],
    vocabulary: Vocabulary,
    sample_size: int = 3000,
) -> DomainClassifier:
    """Fit the classifier on a sample of at most `sample_size` distinct labeled (text, domain) rows.

    A domain with no labeled text gets probability 0. If there is no labeled text at all,
    predictions are uniform over `domains`.
    """
    num_classes = len(domains) + 1

    def count_tokens_by_class(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch, texts in iter_text_batches(batches):
            token_ids, offsets = encoder.encode(texts)
            cells = (
                token_ids.astype(np.int64) * num_classes
                + batch["label"].to_numpy()[offsets_to_row_indices(offsets)]
            )
            yield pa.record_batch(
                list(np.unique(cells, return_counts=True)), ["cell", "n"]
            )

    position = F.array_position(F.lit(list(domains)), F.col("domain").cast("string"))
    train_df = labeled_df.filter(F.col("domain").isNotNull())
    train_df = train_df.select(
        F.col("text").cast("string"),
        F.pmod(position - 1, F.lit(num_classes)).alias("label"),
    )
    cells = bounded_sample(train_df, sample_size).mapInArrow(
        count_tokens_by_class, "cell long, n long"
    )
    cells, totals = (
        column.to_numpy() for column in cells.groupBy("cell").sum("n").toArrow().columns
    )

    counts = np.zeros((cells.max(initial=0) // num_classes + 2, num_classes))
    counts.flat[cells] = totals
    is_observed = counts.any(axis=1, keepdims=True)
    likelihoods = (counts + _SMOOTHING) / (
        counts.sum(axis=0) + _SMOOTHING * max(is_observed.sum(), 1)
    )
    class_totals = (
        counts.sum(axis=0) if len(cells) else np.append(np.ones(len(domains)), 0)
    )
    log_likelihoods = (np.log(likelihoods) * is_observed).astype(np.float32)
    return DomainClassifier(
        tuple(domains), vocabulary, class_totals / class_totals.sum(), log_likelihoods
    )
