"""Detect and mask PII using rule-based patterns and a trained tagger.

Pattern matches are always kept. The tagger adds what the patterns miss: mistyped card numbers, phone
numbers without a country code, IPv6 addresses, obfuscated email addresses and access keys, and any other
kind annotated in its training data. Rows are processed within their partition, so no shuffle is required.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.arrays import iter_text_batches
from ordermill.llm.frames import (
    bounded_sample,
    select_id_and_text,
    nest_metadata,
    uniform_hash,
    unnest_metadata,
)
from ordermill.llm.pii_examples import generate_labelled_examples
from ordermill.llm.pii_patterns import KINDS, Span, sort_spans, pattern_spans
from ordermill.llm.pii_tagger import LETTERS, SHAPES, TaggingScheme, Tagger
from ordermill.llm.pii_training import Example, train_tagger
from ordermill.sources.folders import temporary_scratch

_PASSAGE_CHARS = 200
_ANNOTATED_CHARS = 500
_SPANS_TYPE = "array<struct<kind string, start long, end long>>"
_ARROW_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
# Every value of the built-in KINDS is at least this long and contains at least one of these characters.
_MIN_SPAN_CHARS = 7
_PII_HINT_PATTERN = re.compile(r"[0-9@\[]")


def split_annotated_text(text: str, spans: Sequence[Span]) -> list[Example]:
    """Split a text into passages and clip the spans to each. Parts of spans outside the text are dropped."""
    size = _ANNOTATED_CHARS
    passages = [
        (text[offset : offset + size], []) for offset in range(0, len(text), size)
    ]
    for kind, start, end in spans:
        start, end = max(start, 0), min(end, len(text))
        for offset in range(start - start % size, end, size) if start < end else ():
            passages[offset // size][1].append(
                Span(kind, max(start - offset, 0), min(end - offset, size))
            )
    return passages


def _sample_examples(labelled: DataFrame, sample_size: int) -> list[Example]:
    """Sample passages with spans, plus at most a third as many without, to limit class imbalance."""

    def split_into_passages(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        passage_type = pa.struct({"text": pa.string(), "spans": _ARROW_SPANS_TYPE})
        for batch, texts in iter_text_batches(batches):
            examples = []
            for text, spans in zip(texts.to_pylist(), batch["spans"].to_pylist()):
                examples += split_annotated_text(text, [Span(**span) for span in spans])
            yield pa.RecordBatch.from_struct_array(pa.array(examples, passage_type))

    def is_valid_span(span: Column) -> Column:
        return span["kind"].isNotNull() & (span["start"] < span["end"])

    spans = F.filter(F.col("spans").cast(_SPANS_TYPE), is_valid_span).alias("spans")
    annotated = labelled.select(F.col("text").cast("string"), spans).dropna()
    with temporary_scratch(labelled.sparkSession) as scratch:
        passages = scratch.keep(
            annotated.mapInArrow(split_into_passages, annotated.schema)
        )
        rows = bounded_sample(
            passages.filter(F.size("spans") > 0), sample_size * 3 // 4
        ).collect()
        rows += bounded_sample(
            passages.filter(F.size("spans") == 0), len(rows) // 3
        ).collect()
    return [(text, [Span(*span) for span in spans]) for text, spans in rows]


def fit_tagger(
    labelled: DataFrame, sample_size: int = 4000, steps: int = 350
) -> Tagger:
    """Train a tagger on at most `sample_size` 500-character passages from annotated texts of any length.

    Input rows are (text, spans), with spans in the format of `find_personal_data`. Custom kinds, such
    as names, are also learned; the tagger then uses the actual letters rather than only character shapes.
    Null texts, null span lists, empty spans and spans with a null field are skipped. If there are no
    spans, the tagger learns to tag nothing.
    """
    examples = _sample_examples(labelled, sample_size)
    custom_kinds = sorted(
        {span.kind for _, spans in examples for span in spans} - set(KINDS)
    )
    return train_tagger(
        examples,
        TaggingScheme((*KINDS, *custom_kinds), LETTERS if custom_kinds else SHAPES),
        steps,
    )


def bootstrap_tagger(
    documents: DataFrame, sample_size: int = 2000, steps: int = 350
) -> Tagger:
    """Train without annotations by inserting synthetic PII into `sample_size` 200-character passages."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    start = uniform_hash(text) * F.greatest(F.length(text) - _PASSAGE_CHARS, F.lit(0))
    passages = documents.select(
        F.substring(text, start.cast("int") + 1, _PASSAGE_CHARS).alias("passage")
    )
    passages = [row.passage for row in bounded_sample(passages, sample_size).collect()]
    return train_tagger(
        generate_labelled_examples(passages, count=4000), TaggingScheme(), steps
    )


def _trim_span(text: str, span: Span) -> Span:
    value = text[span.start : span.end].lstrip()
    start = span.end - len(value)
    return Span(span.kind, start, start + len(value.rstrip()))


def _is_plausible_span(text: str, span: Span) -> bool:
    kind, start, end = span
    return kind not in KINDS or (
        end - start >= _MIN_SPAN_CHARS
        and bool(_PII_HINT_PATTERN.search(text, start, end))
    )


def _detect_spans(
    texts: Sequence[str], tagger: Tagger
) -> Iterator[tuple[list[Span], list[Span]]]:
    """Yield (pattern spans, all spans) for each text, dropping tagger spans fully covered by pattern spans."""
    for text, predicted_spans in zip(texts, tagger.spans(texts)):
        pattern_matches = pattern_spans(text)
        coverage_mask = bytearray(len(text) if predicted_spans else 0)
        for _, start, end in pattern_matches if predicted_spans else ():
            coverage_mask[start:end] = b"\1" * (end - start)
        extra_spans = [
            span
            for span in (_trim_span(text, span) for span in predicted_spans)
            if _is_plausible_span(text, span)
            and 0 in coverage_mask[span.start : span.end]
        ]
        yield pattern_matches, sort_spans(pattern_matches + extra_spans)


def mask_spans(text: str, spans: Sequence[Span]) -> str:
    """Replace each span with a placeholder such as `[EMAIL]`. Overlapping spans are merged into the first."""
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def find_personal_data(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """Scan the full text of each (doc_id, text) row and return doc_id, `pattern_spans` and all `spans`.

    Spans are (kind, start, exclusive end) in code points, ordered by start and then kind. Null or
    empty texts have no spans. Duplicate rows and null IDs get no special handling, other columns are
    ignored, and empty input produces empty output.
    """

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_batches(batches):
            span_arrays = [
                pa.array(span_lists, _ARROW_SPANS_TYPE)
                for span_lists in zip(*_detect_spans(texts.to_pylist(), tagger))
            ]
            yield pa.record_batch(
                [batch["doc_id"], *span_arrays], ["doc_id", "pattern_spans", "spans"]
            )

    return select_id_and_text(documents).mapInArrow(
        scan_batches, f"doc_id long, pattern_spans {_SPANS_TYPE}, spans {_SPANS_TYPE}"
    )


def mask_personal_data(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace PII in `text` with placeholders, preserving all rows and columns. Null texts stay null."""

    def mask_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_batches(batches):
            texts = texts.to_pylist()
            texts = [
                mask_spans(text, spans)
                for text, (_, spans) in zip(texts, _detect_spans(texts, tagger))
            ]
            texts = pc.if_else(
                batch["text"].is_valid(), pa.array(texts, pa.string()), None
            )
            yield pa.record_batch({"rest": batch["rest"], "text": texts})

    rows = nest_metadata(documents)
    return unnest_metadata(
        rows.mapInArrow(mask_batches, rows.schema), documents.columns
    )
