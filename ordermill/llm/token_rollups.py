"""Incrementally maintain token totals by source, language and tokenizer version using signed deltas.

The table stores a journal of signed entries per document, along with the totals. An insert appends a
positive entry, a delete retracts the document's existing entries, and a revision does both. Each batch
adds its sums to the stored totals, so no text is ever counted twice. Entries, totals and the batch
number are published in one atomic commit, which makes batch retries idempotent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.arrays import iter_text_batches
from ordermill.llm.tokens import Encoder, Vocabulary
from ordermill.operators.joins import splittable_join
from ordermill.schemas import ID, TEXT, build_schema
from ordermill.sources.commits import Commit, CommitLog, merge_parts

GROUP = ("source", "lang", "tokenizer_version")
MEASURES = ("n_docs", "n_bytes", "n_tokens")

_ENTRY_SCHEMA = build_schema(
    doc_id=ID, **dict.fromkeys(GROUP, TEXT), **dict.fromkeys(MEASURES, ID)
)
_JOURNAL, _TOTALS = "journal", "totals"


def _cast_to_entry_schema(df: DataFrame) -> DataFrame:
    return df.select(
        *(F.col(field.name).cast(field.dataType) for field in _ENTRY_SCHEMA)
    )


def count_tokens(documents_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return one journal entry per (doc_id, source, lang, text) row, with the full text's byte and token counts.

    Null or empty text counts as a document with 0 tokens. Null sources and languages form their own groups.
    Rows are not deduplicated. Other columns are ignored, and empty input gives empty output.
    """

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch, texts in iter_text_batches(batches):
            yield batch.drop_columns("text").append_column(
                "n_tokens", np.diff(encoder.encode(texts)[1])
            )

    source, lang, text = (
        F.col(name).cast("string") for name in ("source", "lang", "text")
    )
    n_bytes = F.coalesce(F.octet_length(text), F.lit(0)).alias("n_bytes")
    input_df = documents_df.select(
        F.col("doc_id").cast("long"), source, lang, n_bytes, text
    )
    counts_df = input_df.mapInArrow(
        count_batch_tokens,
        "doc_id long, source string, lang string, n_bytes int, n_tokens long",
    )
    literal_cols = {"tokenizer_version": F.lit(vocabulary.version), "n_docs": F.lit(1)}
    return _cast_to_entry_schema(counts_df.withColumns(literal_cols))


def _compute_net_totals(entries_df: DataFrame, *keys: str) -> DataFrame:
    """Sum the measures by key, dropping groups whose net document count is zero."""
    totals_df = entries_df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in MEASURES)
    )
    return totals_df.filter(F.col("n_docs") != 0)


class TokenRollup:
    """A token count journal and its totals, stored at `path`. Supports one writer at a time.

    When the journal exceeds `max_parts` directories, the next batch compacts the smaller half of them.
    """

    def __init__(self, spark: SparkSession, path: str, max_parts: int = 32):
        self.log = CommitLog(spark, path)
        self.max_parts = max_parts

    def totals(self) -> DataFrame:
        """Return document, byte and token totals by source, language and tokenizer version.

        The result is empty until the first batch is committed.
        """
        return self._stored(self.log.latest(), _TOTALS).select(*GROUP, *MEASURES)

    def apply(
        self,
        batch_number: int,
        inserts: DataFrame | None = None,
        revisions: DataFrame | None = None,
        deletes: DataFrame | None = None,
        feed: str = "default",
    ) -> bool:
        """Apply a batch, unless its `feed` has already committed this batch number or a later one.

        `inserts` and `revisions` are entries from `count_tokens`. Inserts are appended without checking
        the journal for duplicates. Revisions are upserted by doc_id and tokenizer version, even if the
        source or language has changed. `deletes` (doc_id) retracts documents across all versions.
        Retractions only affect earlier batches; null, unknown and duplicate IDs cause no extra retractions.
        Returns whether the batch was applied.
        """
        base_commit = self.log.latest()
        watermark_key = f"batch:{feed}"
        if (
            watermark_key in base_commit.marks
            and batch_number <= base_commit.marks[watermark_key]
        ):
            return False
        insert_parts, revision_parts = (
            {} if df is None else self.log.write(_cast_to_entry_schema(df), _JOURNAL)
            for df in (inserts, revisions)
        )
        new_parts = merge_parts(insert_parts, revision_parts)
        if revision_parts or deletes is not None:
            retractions_df = self._withdrawals(
                base_commit, self.log.scan_parts(revision_parts, _ENTRY_SCHEMA), deletes
            )
            new_parts = merge_parts(new_parts, self.log.write(retractions_df, _JOURNAL))

        totals = _compute_net_totals(
            self._stored(base_commit, _TOTALS).union(
                self.log.scan_parts(new_parts, _ENTRY_SCHEMA)
            ),
            *GROUP,
        )
        totals = self.log.write(
            _cast_to_entry_schema(totals.withColumn("doc_id", F.lit(None))), _TOTALS
        )
        parts = merge_parts(
            self.log.with_small_parts_merged(base_commit, _JOURNAL, self.max_parts),
            new_parts,
            totals,
        )
        self.log.publish(
            base_commit, _ENTRY_SCHEMA, parts, {watermark_key: batch_number}
        )
        return True

    def compact(self) -> None:
        """Compact the journal to one entry per document, version and group. The totals are unchanged."""
        base_commit = self.log.latest()
        journal_parts = self.log.write(
            _compute_net_totals(self._stored(base_commit, _JOURNAL), "doc_id", *GROUP),
            _JOURNAL,
        )
        self.log.publish(
            base_commit,
            _ENTRY_SCHEMA,
            merge_parts(journal_parts, {_TOTALS: base_commit.parts_of(_TOTALS)}),
        )

    def _stored(self, commit: Commit, role: str) -> DataFrame:
        return self.log.scan_parts({role: commit.parts_of(role)}, _ENTRY_SCHEMA)

    def _withdrawals(
        self, base_commit: Commit, revisions_df: DataFrame, deletes: DataFrame | None
    ) -> DataFrame:
        changes_df = revisions_df.select(
            "doc_id", "tokenizer_version", F.lit(False)
        ).toDF("doc_id", "version", "gone")
        if deletes is not None:
            changes_df = changes_df.union(
                deletes.select(F.col("doc_id").cast("long"), F.lit(None), F.lit(True))
            )
        changes_df = changes_df.groupBy("doc_id").agg(
            F.collect_set("version").alias("versions"), F.bool_or("gone").alias("gone")
        )
        should_retract = F.col("gone") | F.array_contains(
            "versions", F.col("tokenizer_version")
        )
        existing_df = splittable_join(
            self._stored(base_commit, _JOURNAL), changes_df, ["doc_id"]
        ).filter(should_retract)
        existing_df = _compute_net_totals(existing_df, "doc_id", *GROUP)
        return existing_df.withColumns({name: -F.col(name) for name in MEASURES})
