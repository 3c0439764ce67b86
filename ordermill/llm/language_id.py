"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily split into the longest phrases that occur in a language's reference text. The phrase
count, multiplied by the bits needed to encode a position in that reference, estimates the text's
cross-entropy under the language. The language with the lowest estimate is predicted. A suffix automaton
for each reference finds the longest matches with one table lookup per byte.

Texts are normalized to lowercase UTF-8 bytes, with each run of ASCII non-letters collapsed to one space.
They are parsed in full, in 512-byte lanes that are vectorized together. Phrases can cross lane
boundaries, so the counts match those of a single sequential pass.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermill.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    flag_run_starts,
    iter_text_batches,
    unpack,
)
from ordermill.llm.frames import let, uniform_hash

UNDETERMINED = "und"
LANE_LENGTH = 512

_PASSAGE_CHARS = 128
_OVERSAMPLING = 4
_SPACE = ord(" ")


def normalize_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalized texts as a ragged byte array (data, offsets) with no zero bytes."""
    data, offsets = unpack(pc.utf8_lower(texts))
    is_letter = (data >= 128) | ((data >= ord("a")) & (data <= ord("z")))
    follows_letter = np.concatenate([[False], is_letter])
    follows_letter[offsets] = False
    drop_indices = np.flatnonzero(~(is_letter | follows_letter[:-1]))
    normalized = np.where(is_letter, data, np.uint8(_SPACE))
    return np.delete(normalized, drop_indices), offsets - np.searchsorted(
        drop_indices, offsets
    )


@dataclass(frozen=True)
class SuffixAutomaton:
    """Minimal automaton accepting every substring of a reference, stored as (state, byte, target) rows."""

    reference_bytes: int
    edges: np.ndarray

    @classmethod
    def of(cls, reference: bytes) -> SuffixAutomaton:
        """Build the automaton using the online construction of Blumer et al. (1985)."""
        transitions: list[dict[int, int]] = [{}]
        suffix_links, depths, last = [-1], [0], 0
        for byte in reference:
            state, last = last, len(transitions)
            transitions.append({})
            suffix_links.append(0)
            depths.append(depths[state] + 1)
            while state >= 0 and byte not in transitions[state]:
                transitions[state][byte] = last
                state = suffix_links[state]
            if state < 0:
                continue
            target = transitions[state][byte]
            if depths[target] == depths[state] + 1:
                suffix_links[last] = target
                continue
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_links.append(suffix_links[target])
            depths.append(depths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state].get(byte) == target:
                transitions[state][byte] = clone
                state = suffix_links[state]
        edges = (
            (state, *transition)
            for state, outgoing in enumerate(transitions)
            for transition in outgoing.items()
        )
        return cls(len(reference), np.fromiter(edges, np.dtype((np.int32, 3))))


class _Matcher:
    """Dense transition table for a suffix automaton.

    Each entry is twice the next state's row offset, plus 1 if the byte starts a new phrase. A byte
    absent from the reference is a phrase by itself. Zero padding never starts a phrase.
    """

    def __init__(self, automaton: SuffixAutomaton):
        states, symbols, targets = automaton.edges.T
        alphabet = np.union1d(symbols, [0])
        width = len(alphabet) + 1
        self._column_of = np.full(256, len(alphabet), np.int32)
        self._column_of[alphabet] = np.arange(len(alphabet))
        # The sentinel row after the last state has no edges, so the next byte starts a new phrase.
        self._between = (int(targets.max(initial=0)) + 1) * width
        cells = states * width + self._column_of[symbols]
        transitions = 2 * targets * width
        restarts = np.full(width, 2 * self._between, np.int32)
        restarts[cells[states == 0]] = transitions[states == 0]
        restarts[1:] += 1
        self._table = np.tile(restarts, self._between // width + 1)
        self._table[cells] = transitions

    def count_phrases(self, lanes: np.ndarray, lane_offsets: np.ndarray) -> np.ndarray:
        """Count the phrases in each text. Consecutive `lane_offsets` delimit a text's columns in `lanes`.

        Each lane is first parsed speculatively, as if it started a new phrase. It is then reparsed from
        the previous lane's end state until both parses converge, which takes a few words in prose. If
        they never converge, as with a single repeated letter, the text falls back to a sequential scan.
        """
        text_indices = offsets_to_row_indices(lane_offsets)
        states = np.full(len(text_indices), self._between, np.int32)
        phrase_counts = np.zeros(len(text_indices), np.int32)
        for symbols in lanes:
            states, phrase_starts = self._advance(states, symbols)
            phrase_counts += phrase_starts

        pending_lanes = np.flatnonzero(~flag_run_starts(text_indices))
        state_pairs = np.stack(
            [states[pending_lanes - 1], np.full(len(pending_lanes), self._between)]
        )
        for symbols in lanes:
            if not len(pending_lanes):
                break
            state_pairs, (corrected_starts, speculative_starts) = self._advance(
                state_pairs, symbols[pending_lanes]
            )
            phrase_counts[pending_lanes] += corrected_starts - speculative_starts
            states_differ = state_pairs[0] != state_pairs[1]
            pending_lanes = pending_lanes[states_differ]
            state_pairs = state_pairs[:, states_differ]

        totals = np.diff(lengths_to_offsets(phrase_counts)[lane_offsets])
        for text_index in np.unique(text_indices[pending_lanes]):
            totals[text_index] = self._walk(
                lanes[
                    :, lane_offsets[text_index] : lane_offsets[text_index + 1]
                ].T.ravel()
            )
        return totals

    def _advance(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        transitions = self._table.take(states + self._column_of.take(symbols))
        return transitions >> 1, transitions & 1

    def _walk(self, text: np.ndarray) -> int:
        table = memoryview(self._table)
        transition = 2 * self._between
        phrase_count = 0
        for column in memoryview(self._column_of.take(text)):
            transition = table[(transition >> 1) + column]
            phrase_count += transition & 1
        return phrase_count


@dataclass(frozen=True)
class LanguageModel:
    automata: dict[str, SuffixAutomaton]

    def phrase_counts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return phrase counts by text (row) and language (column), and each text's normalized byte length."""
        data, offsets = normalize_to_bytes(texts)
        lengths = np.diff(offsets)
        lane_offsets = lengths_to_offsets(-(-lengths // LANE_LENGTH))
        lanes = np.zeros(lane_offsets[-1] * LANE_LENGTH, np.uint8)
        lanes[concat_ranges(lane_offsets[:-1] * LANE_LENGTH, lengths)] = data
        lanes = np.ascontiguousarray(lanes.reshape(-1, LANE_LENGTH).T)
        counts = [
            _Matcher(automaton).count_phrases(lanes, lane_offsets)
            for automaton in self.automata.values()
        ]
        return np.stack(counts, axis=1), lengths

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Predict each text's language, with a confidence score that grows with margin and text length."""
        if not self.automata:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        counts, lengths = self.phrase_counts(texts)
        bits = counts * np.log2(
            [automaton.reference_bytes + 1 for automaton in self.automata.values()]
        )
        margins = (bits - bits.min(axis=1, keepdims=True)) / np.sqrt(
            np.maximum(lengths, 1)
        )[:, None]
        languages = np.array(list(self.automata))[bits.argmin(axis=1)]
        scores = 1 / np.exp2(-margins).sum(axis=1)
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        return np.where(has_letter, languages, UNDETERMINED), np.where(
            has_letter, scores, 0.0
        )


def fit_language_model(
    labelled: DataFrame, passages_per_language: int = 384
) -> LanguageModel:
    """Fit a model on (text, lang) rows, skipping those with a null label or no letters.

    Each language's reference is a sample of at most `passages_per_language` distinct 128-character
    passages. They are sampled by hash from the full length of all its texts, so the model does not
    depend on row order. These samples are the only text collected to the driver.
    """
    text, lang = F.col("text"), F.col("lang")
    rows = labelled.select(text.cast("string"), lang.cast("string"))
    rows = rows.filter(lang.isNotNull() & text.rlike(r"\p{L}"))
    passage_counts = (
        rows.groupBy(lang).agg(F.sum(F.ceil(F.length(text) / _PASSAGE_CHARS))).collect()
    )
    if not passage_counts:
        return LanguageModel({})

    sample_size = _OVERSAMPLING * passages_per_language
    rate = F.create_map(
        *(F.lit(item) for name, n in passage_counts for item in (name, sample_size / n))
    )[lang]
    starts = F.sequence(F.lit(1), F.length(text), F.lit(_PASSAGE_CHARS))
    sampled_starts = let(
        F.xxhash64(text),
        lambda key: F.filter(starts, lambda start: uniform_hash(key, start) < rate),
    )
    passage = F.substring(text, F.col("start"), _PASSAGE_CHARS).alias("passage")
    passages = (
        rows.withColumn("start", F.explode(sampled_starts))
        .select(lang, passage)
        .distinct()
    )
    rank = F.row_number().over(
        Window.partitionBy(lang).orderBy(F.xxhash64("passage"), "passage")
    )
    sampled_passages = passages.withColumn("rank", rank).filter(
        F.col("rank") <= passages_per_language
    )
    references = sampled_passages.groupBy(lang).agg(
        F.array_join(F.sort_array(F.collect_list("passage")), " ")
    )
    return LanguageModel(
        {
            name: SuffixAutomaton.of(
                normalize_to_bytes(pa.array([reference]))[0].tobytes()
            )
            for name, reference in sorted(references.collect())
        }
    )


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    passthrough_cols: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Return `passthrough_cols` plus `lang_pred` and `score` (0 to 1), predicted from each row's `text`.

    The result is `und` with score 0 if the text is null or has no letters, or if the model has no
    languages. Ties go to the first language in sort order. Duplicate rows and null IDs get no special
    handling, other columns are ignored, and empty input produces empty output. No shuffle is required.
    """

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_batches(batches):
            languages, scores = model.predict(texts)
            yield pa.record_batch(
                {"carried": batch["carried"], "lang_pred": languages, "score": scores}
            )

    rows = documents.select(
        F.struct(*passthrough_cols).alias("carried"), F.col("text").cast("string")
    )
    schema = (
        StructType([rows.schema["carried"]])
        .add("lang_pred", "string")
        .add("score", "double")
    )
    return rows.mapInArrow(predict_batches, schema).select(
        "carried.*", "lang_pred", "score"
    )
