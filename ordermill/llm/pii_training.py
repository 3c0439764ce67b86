"""Train the PII tagger on labelled spans using backpropagation through time and Adam.

The loss is the CRF negative log-likelihood plus a per-character cross-entropy. With clipped transition
scores, the second term lets emission scores alone decide most characters, which keeps decoding cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from ordermill.llm.pii_patterns import Span
from ordermill.llm.pii_tagger import OUTSIDE, PADDING, TaggingScheme, Tagger

Example = tuple[str, Sequence[Span]]

_EMBEDDING, _HIDDEN = 8, 12
_CROP, _CROPS_PER_STEP, _GAP = 96, 48, 12
_LEARNING_RATE = 0.03
_LONGEST_GRADIENT = 0.5
_LARGEST_TRANSITION = 1.25


def init_tagger(
    scheme: TaggingScheme, rng: np.random.Generator, dtype=np.float32
) -> Tagger:
    gates = rng.normal(0, 0.15, (2, 4, _HIDDEN, _HIDDEN + _EMBEDDING + 1))
    gates[:, 1, :, -1] = 0.5
    weights = (
        rng.normal(0, 1, (scheme.n_symbols, _EMBEDDING)),
        gates.reshape(2, 4 * _HIDDEN, -1),
        rng.normal(0, 0.3, (2, scheme.n_tags, _HIDDEN)),
        np.zeros(scheme.n_tags),
        np.zeros((scheme.n_tags, scheme.n_tags)),
    )
    return Tagger(scheme, *(weight.astype(dtype) for weight in weights))


def _tagging_loss(
    scores: np.ndarray, tags: np.ndarray, transitions: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the loss and its score and transition gradients with the forward-backward algorithm."""
    one_hot = np.eye(len(transitions), dtype=scores.dtype)[tags].transpose(0, 2, 1)
    shifted = scores - scores.max(axis=1, keepdims=True)
    exp_scores = np.exp(shifted)
    exp_transitions = np.exp(transitions)
    alpha = np.empty_like(exp_scores)
    beta = np.ones_like(exp_scores)
    scales = np.empty_like(exp_scores[:, :1])
    for step in range(len(exp_scores)):
        unscaled_alpha = exp_scores[step] * (
            exp_transitions.T @ alpha[step - 1] if step else 1
        )
        scales[step] = unscaled_alpha.sum(axis=0)
        alpha[step] = unscaled_alpha / scales[step]
    weighted_beta = exp_scores / scales
    for step in range(len(exp_scores) - 1, 0, -1):
        weighted_beta[step] *= beta[step]
        beta[step - 1] = exp_transitions @ weighted_beta[step]

    position_axes = ([0, 2], [0, 2])
    gold_counts = np.tensordot(one_hot[:-1], one_hot[1:], position_axes)
    expected_counts = exp_transitions * np.tensordot(
        alpha[:-1], weighted_beta[1:], position_axes
    )
    sum_exp = exp_scores.sum(axis=1, keepdims=True)
    loss = (
        np.log(scales * sum_exp).sum()
        - 2 * (shifted * one_hot).sum()
        - (transitions * gold_counts).sum()
    )
    return (
        loss,
        alpha * beta + exp_scores / sum_exp - 2 * one_hot,
        expected_counts - gold_counts,
    )


def loss_and_gradients(
    tagger: Tagger, symbols: np.ndarray, tags: np.ndarray
) -> tuple[float, Tagger]:
    """Return the loss summed over a (step, window) batch and its gradient with respect to each weight."""
    cache: list = []
    loss, d_scores, d_transitions = _tagging_loss(
        tagger.scores(symbols, cache), tags, tagger.transitions
    )
    inputs, gates, prev_cell, tanh_cell = map(np.array, zip(*cache))
    input_gate, forget_gate, output_gate, cell_input = gates.transpose(2, 0, 1, 3, 4)
    d_outputs = np.stack([d_scores, d_scores[::-1]], axis=1)
    d_lstm_outputs = tagger.readout.mT @ d_outputs

    # Local derivative of each gate; the loop scales it by the cell or hidden state gradient.
    d_gates = 2 * gates * (1 - gates)
    for gate, factor in enumerate((cell_input, prev_cell, tanh_cell)):
        d_gates[:, :, gate] *= factor
    d_gates[:, :, 3] = input_gate * (1 - cell_input**2)
    cell_derivative = output_gate * (1 - tanh_cell**2)
    d_inputs = np.empty_like(inputs)
    d_gates_flat = d_gates.reshape(len(symbols), 2, 4 * _HIDDEN, -1)
    d_hidden_next = d_cell_next = 0
    for step in reversed(range(len(symbols))):
        d_hidden = d_lstm_outputs[step] + d_hidden_next
        d_cell = d_hidden * cell_derivative[step] + d_cell_next
        d_gates[step, :, :2] *= d_cell[:, None]
        d_gates[step, :, 2] *= d_hidden
        d_gates[step, :, 3] *= d_cell
        np.matmul(tagger.gates.mT, d_gates_flat[step], out=d_inputs[step])
        d_hidden_next = d_inputs[step, :, :_HIDDEN]
        d_cell_next = d_cell * forget_gate[step]

    d_embedded = d_inputs[:, 0, _HIDDEN:-1] + d_inputs[::-1, 1, _HIDDEN:-1]
    gradients = Tagger(
        tagger.scheme,
        (d_embedded @ np.eye(tagger.scheme.n_symbols, dtype=inputs.dtype)[symbols])
        .sum(axis=0)
        .T,
        (d_gates_flat @ inputs.mT).sum(axis=0),
        (d_outputs @ (output_gate * tanh_cell).mT).sum(axis=0),
        d_scores.sum(axis=(0, 2)),
        d_transitions,
    )
    return loss, gradients


def _concat_examples(
    examples: Sequence[Example], scheme: TaggingScheme
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the symbols and tags of all examples, with padding between examples."""
    symbols = scheme.symbols_of("".join(text for text, _ in examples))
    tags = np.full(len(symbols), OUTSIDE, np.int8)
    offsets = np.cumsum([0, *(len(text) for text, _ in examples)])
    for offset, (_, spans) in zip(offsets, examples):
        for kind, start, end in spans:
            tags[offset + start : offset + end] = scheme.kinds.index(kind) + 1
    pad_indices = np.append(np.repeat(offsets, _GAP), np.full(_CROP, offsets[-1]))
    return np.insert(symbols, pad_indices, PADDING), np.insert(
        tags, pad_indices, OUTSIDE
    )


def train_tagger(
    examples: Sequence[Example], scheme: TaggingScheme, steps: int, seed: int = 0
) -> Tagger:
    """Train a tagger on random crops of the labelled examples. Deterministic for a given seed."""
    rng = np.random.default_rng(seed)
    (symbols, tags), tagger = _concat_examples(examples, scheme), init_tagger(
        scheme, rng
    )
    weights = tagger.weights
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in weights] for _ in range(2)
    )
    for step in range(1, steps + 1):
        crop_indices = np.arange(_CROP)[:, None] + rng.integers(
            len(symbols) - _CROP, size=_CROPS_PER_STEP
        )
        gradients = loss_and_gradients(
            tagger, symbols[crop_indices], tags[crop_indices]
        )[1].weights
        gradient_norm = np.sqrt(sum((gradient**2).sum() for gradient in gradients))
        scale = 1 / max(crop_indices.size, gradient_norm / _LONGEST_GRADIENT)
        learning_rate = _LEARNING_RATE * min(1, 0.05 + 3 * (1 - step / steps))
        for weight, gradient, m, v in zip(
            weights, gradients, first_moments, second_moments
        ):
            m += 0.1 * (scale * gradient - m)
            v += 0.02 * ((scale * gradient) ** 2 - v)
            weight -= (
                learning_rate
                * m
                / (1 - 0.9**step)
                / (np.sqrt(v / (1 - 0.98**step)) + 1e-8)
            )
        tagger.transitions.clip(
            -_LARGEST_TRANSITION, _LARGEST_TRANSITION, out=tagger.transitions
        )
    return tagger
