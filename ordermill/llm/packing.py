"""Pack documents into training sequences by concatenating all token IDs and splitting at a fixed length.

The first pass tokenizes each partition and stores every document with its partition-local offset.
A prefix sum over the per-partition token counts makes those offsets global, and the second pass splits
documents at sequence boundaries. Tokens are never shuffled, and only the final sequence can be short.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.errors import SettingsError
from ordermill.llm.arrays import pack, iter_text_batches
from ordermill.llm.frames import Workspace, select_id_and_text
from ordermill.llm.tokens import TOKEN_ID_DTYPE, Encoder, Vocabulary

_ENCODED_SCHEMA = "doc_id long, ids binary, doc_tokens long, part int, local_start long"
# Each partition offset takes 12 bytes, so this limit keeps the broadcast well under 100 MB.
_MAX_BROADCAST_OFFSETS = 2_000_000


def _encode_documents(
    documents: DataFrame, vocabulary: Vocabulary, end_id: int
) -> DataFrame:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        partition_id = TaskContext.get().partitionId()
        token_count = 0
        for batch, texts in iter_text_batches(batches):
            ids, offsets = encoder.encode(texts)
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": pack(ids, offsets),
                    "doc_tokens": np.diff(offsets),
                    "part": np.full(len(batch), partition_id, np.int32),
                    "local_start": token_count + offsets[:-1],
                }
            )
            token_count += len(ids)

    return select_id_and_text(documents).mapInArrow(encode_batches, _ENCODED_SCHEMA)


def _compute_partition_offsets(encoded: DataFrame, workspace: Workspace) -> DataFrame:
    """Compute each partition's starting token offset. The global window has only one row per partition."""
    totals = encoded.groupBy("part").agg(F.sum("doc_tokens").alias("tokens"))
    preceding_tokens = F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")
    offsets, partition_count = workspace.keep_and_count(
        totals.select("part", preceding_tokens.alias("part_start"))
    )
    return (
        F.broadcast(offsets) if partition_count <= _MAX_BROADCAST_OFFSETS else offsets
    )


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    sequence_length: int = 1024,
    end_id: int = 0,
    order_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Split `documents` (doc_id, text) into segments that fill sequences of `sequence_length` tokens.

    `end_id` is appended to each document. Each output row is one document's segment in one sequence:
    doc_id, `start` within the document, `length`, `doc_tokens`, `sequence_id`, `offset` within the
    sequence, and its `ids` as little-endian unsigned 32-bit integers.

    Documents are packed in input order. Setting `order_by` sorts them first, which costs a shuffle
    but makes the result independent of the input partitioning.

    A null or empty text produces only the end token. All rows are packed, including duplicates and
    rows with a null ID. Other columns are ignored, and empty input produces empty output.
    """
    if sequence_length < 1:
        raise SettingsError("sequence_length must be at least 1")
    if order_by:
        documents = documents.repartitionByRange(*order_by).sortWithinPartitions(
            *order_by
        )
    workspace = Workspace(documents.sparkSession, "packing")
    encoded = workspace.keep(_encode_documents(documents, vocabulary, end_id))
    with_offsets = encoded.join(_compute_partition_offsets(encoded, workspace), "part")

    doc_start = F.col("part_start") + F.col("local_start")
    doc_end = doc_start + F.col("doc_tokens")
    sequence_id_range = [
        F.call_function("div", position, F.lit(sequence_length))
        for position in (doc_start, doc_end - 1)
    ]
    sequence_start = F.col("sequence_id") * sequence_length
    segment_start = F.greatest(doc_start, sequence_start)
    start = segment_start - doc_start
    length = F.least(doc_end, sequence_start + sequence_length) - segment_start
    return with_offsets.withColumn(
        "sequence_id", F.explode(F.sequence(*sequence_id_range))
    ).select(
        "doc_id",
        start.alias("start"),
        length.alias("length"),
        "doc_tokens",
        "sequence_id",
        (segment_start - sequence_start).alias("offset"),
        F.substring(
            "ids", start * TOKEN_ID_DTYPE.itemsize + 1, length * TOKEN_ID_DTYPE.itemsize
        ).alias("ids"),
    )


def assemble_sequences(
    segments: DataFrame, sequence_length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its padded `ids`, `n_tokens` and segment `boundaries`.

    The boundaries tell a trainer where to reset attention. Group size is bounded, as a sequence has
    at most one segment per token.
    """
    boundary_fields = ("offset", "length", "doc_id", "start")
    sorted_segments = F.sort_array(F.collect_list(F.struct(*boundary_fields, "ids")))
    sequences = segments.groupBy("sequence_id").agg(
        sorted_segments.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, segment_ids: F.concat(acc, segment_ids)
    )
    padding = F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    return sequences.select(
        "sequence_id",
        F.rpad(ids, sequence_length * TOKEN_ID_DTYPE.itemsize, padding).alias("ids"),
        "n_tokens",
        F.transform("pieces", lambda segment: segment.dropFields("ids")).alias(
            "boundaries"
        ),
    )
