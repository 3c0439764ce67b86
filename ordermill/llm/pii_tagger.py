"""A character-level BiLSTM-CRF tagger (Lample et al., 2016), implemented in NumPy.

The LSTM processes every character in batches of overlapping windows. Each position takes its emission
scores from the window in which it has the most context. Viterbi decoding then finds a single path over
the whole text, so a span may cross any number of windows.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from ordermill.llm.arrays import lengths_to_offsets, concat_ranges, flag_run_starts
from ordermill.llm.pii_patterns import KINDS, Span

OUTSIDE = 0
PADDING = 0

_NON_LETTERS = (
    string.digits,
    " \t",
    "\n\v\f\r",
    "\"'`",
    ",;!?",
    "#$%&*<>\\^{|}~",
    *"()+-./:=@[]_",
)
# Character classes, each encoded as a single symbol. Unlisted characters fall into the first class.
# SHAPES encodes only a letter's case and whether it is a hex digit, so the model cannot memorize words.
SHAPES = (
    string.ascii_lowercase[6:],
    string.ascii_lowercase[:6],
    string.ascii_uppercase[6:],
    string.ascii_uppercase[:6],
    *_NON_LETTERS,
)
LETTERS = ("", *string.ascii_letters, *_NON_LETTERS)

_CORE, _MARGIN = 320, 24
_WINDOWS_PER_BATCH = 768


@dataclass(frozen=True)
class TaggingScheme:
    """A tagger's input vocabulary and tag set: one symbol per character class and one tag per kind."""

    kinds: tuple[str, ...] = KINDS
    classes: tuple[str, ...] = SHAPES

    @property
    def n_tags(self) -> int:
        return len(self.kinds) + 1

    @property
    def n_symbols(self) -> int:
        return len(self.classes) + 1

    def symbols_of(self, text: str) -> np.ndarray:
        lookup = np.ones(129, np.uint8)
        for symbol, characters in enumerate(self.classes, 1):
            lookup[list(characters.encode())] = symbol
        return lookup.take(
            np.frombuffer(text.encode("utf-32-le"), np.int32), mode="clip"
        )


def viterbi_decode(
    scores: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Decode the best tags for a ragged array of score segments, each bounded by OUTSIDE tags."""
    longest_first = np.argsort(-np.diff(offsets))
    starts = offsets[longest_first]
    lengths = np.diff(offsets)[longest_first]
    n_active = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    best_scores = np.tile(transitions[OUTSIDE].astype(np.float64), (len(starts), 1))
    backpointers = np.empty(scores.shape, np.int8)
    for step, count in enumerate(n_active):
        indices = starts[:count] + step
        path_scores = (best_scores[:count] + scores[indices])[:, :, None] + transitions
        backpointers[indices], best_scores[:count] = path_scores.argmax(
            axis=1
        ), path_scores.max(axis=1)

    tags = np.empty(len(scores), np.int8)
    next_tags = np.full(len(starts), OUTSIDE)
    for step in reversed(range(len(n_active))):
        indices = starts[: n_active[step]] + step
        tags[indices] = next_tags[: len(indices)] = backpointers[
            indices, next_tags[: len(indices)]
        ]
    return tags


@dataclass(frozen=True)
class Tagger:
    """A tagging scheme and its BiLSTM-CRF weights. `gates` and `readout` have one matrix per direction.

    `gates` maps (hidden state, embedding, 1) to the input, forget and output gates and the cell input.
    `transitions[a, b]` scores tag b after tag a; each text is implicitly bounded by OUTSIDE tags.
    """

    scheme: TaggingScheme
    embedding: np.ndarray
    gates: np.ndarray
    readout: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.embedding, self.gates, self.readout, self.bias, self.transitions]

    def scores(self, windows: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Compute emission scores of shape (step, tag, window) from symbols of shape (step, window).

        If `cache` is given, each step's activations are appended to it for backpropagation.
        """
        (n_steps, batch_size), n_hidden = windows.shape, self.readout.shape[2]
        embedded = self.embedding.take(windows, axis=0)
        inputs = np.ones((2, self.gates.shape[2], batch_size), self.gates.dtype)
        hidden = inputs[:, :n_hidden]
        cell = np.zeros((2, n_hidden, batch_size), self.gates.dtype)
        hidden[:] = 0
        scores = np.tile(self.bias[:, None], (n_steps, 1, batch_size))
        for step in range(n_steps):
            inputs[0, n_hidden:-1], inputs[1, n_hidden:-1] = (
                embedded[step].T,
                embedded[-1 - step].T,
            )
            gates = (self.gates @ inputs).reshape(2, 4, n_hidden, batch_size)
            np.tanh(gates, out=gates)
            # A sigmoid is a scaled and shifted tanh, so one tanh call covers all four gates.
            gates[:, :3] *= 0.5
            gates[:, :3] += 0.5
            prev_cell, cell = cell, gates[:, 1] * cell
            cell += gates[:, 0] * gates[:, 3]
            tanh_cell = np.tanh(cell)
            if cache is not None:
                cache.append((inputs.copy(), gates, prev_cell, tanh_cell))
            np.multiply(gates[:, 2], tanh_cell, out=hidden)
            forward, backward = self.readout @ hidden
            scores[step] += forward
            scores[-1 - step] += backward
        return scores

    def _contested(
        self, padded: np.ndarray, core_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate positions for a non-OUTSIDE tag, in ascending order, and their scores.

        A position is pruned when OUTSIDE outscores every other tag by more than the two adjacent
        transitions could offset, because no optimal path can tag it.
        """
        two_step_scores = self.transitions[:, :, None] + self.transitions[None]
        max_gain = (two_step_scores - two_step_scores[:, :1]).max(axis=(0, 2))[1:, None]
        positions = [np.empty(0, np.int64)]
        candidate_scores = [np.empty((0, self.scheme.n_tags), np.float32)]
        windows = np.lib.stride_tricks.sliding_window_view(padded, _CORE + 2 * _MARGIN)
        for batch_starts in np.array_split(
            core_starts, len(core_starts) // _WINDOWS_PER_BATCH + 1
        ):
            symbols = np.ascontiguousarray(windows[batch_starts - _MARGIN].T)
            scores = self.scores(symbols)[_MARGIN:-_MARGIN]
            is_candidate = (scores[:, 1:] + max_gain).max(axis=1) >= scores[:, OUTSIDE]
            window, step = np.nonzero(
                (is_candidate & (symbols[_MARGIN:-_MARGIN] != PADDING)).T
            )
            positions.append(batch_starts[window] + step)
            candidate_scores.append(scores[step, :, window])
        return np.concatenate(positions), np.concatenate(candidate_scores)

    def spans(self, texts: Sequence[str]) -> list[list[Span]]:
        """Predict the spans in each text, without truncating it."""
        lengths = np.array([len(text) for text in texts], np.int64)
        n_windows = -(-lengths // _CORE)
        offsets = lengths_to_offsets(n_windows * _CORE + _MARGIN) + _MARGIN
        padded = np.full(offsets[-1] + _CORE + _MARGIN, PADDING, np.uint8)
        symbols = self.scheme.symbols_of("".join(texts))
        for offset, text_symbols in zip(offsets, np.split(symbols, np.cumsum(lengths))):
            padded[offset : offset + len(text_symbols)] = text_symbols
        core_starts = (
            np.repeat(offsets[:-1], n_windows)
            + concat_ranges(np.zeros_like(lengths), n_windows) * _CORE
        )

        positions, scores = self._contested(padded, core_starts)
        segment_ids = positions - np.arange(len(positions))
        segment_offsets = np.append(
            np.flatnonzero(flag_run_starts(segment_ids)), len(positions)
        )
        tags = viterbi_decode(scores, segment_offsets, self.transitions)
        is_start = flag_run_starts(segment_ids, tags)
        first_idx, last_idx = (
            np.flatnonzero(mask & (tags != OUTSIDE))
            for mask in (is_start, np.roll(is_start, -1))
        )
        text_ids = np.searchsorted(offsets, positions[first_idx], "right") - 1
        starts = positions[first_idx] - offsets[text_ids]
        ends = positions[last_idx] + 1 - offsets[text_ids]
        spans_by_text: list[list[Span]] = [[] for _ in texts]
        for text_id, tag, start, end in zip(
            text_ids, tags[first_idx], starts.tolist(), ends.tolist()
        ):
            spans_by_text[text_id].append(Span(self.scheme.kinds[tag - 1], start, end))
        return spans_by_text
