"""Count how many of each text's shingles also occur in another row of the corpus.

This is the only step of the similarity join that shuffles every shingle, so they are packed into
binary arrays. Shingles are deduplicated within each batch before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ordermill.llm.arrays import (
    offsets_to_row_indices,
    pack_by_shard,
    flag_run_starts,
    splitmix64,
    iter_text_batches,
    unpack,
)
from ordermill.llm.frames import group_by_shard, compute_shard_count
from ordermill.llm.shingles import build_shingle_sets

_TEXT_BYTES_PER_SHARD = 12 << 20
_NO_ROW_KEY = 0


def _flag_first_and_repeated(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: one occurrence of each distinct shingle, and all occurrences of repeated shingles."""
    order = np.argsort(shingles)
    is_run_start = flag_run_starts(shingles[order])
    is_first, is_repeated = np.empty((2, len(shingles)), bool)
    is_first[order], is_repeated[order] = is_run_start, ~(
        is_run_start & np.roll(is_run_start, -1)
    )
    return is_first, is_repeated


def _unpack_column(table: pa.Table, name: str) -> np.ndarray:
    return unpack(table[name], np.int64)[0]


def count_shared_shingles(texts_df: DataFrame, shingle_size: int) -> DataFrame:
    """Count shared shingles per (row_key, text) row, returning each `row_key` with `n_shared` > 0.

    Keys must be nonzero. Counts for rows with the same key are summed, so the result never undercounts.
    """
    num_shards = compute_shard_count(texts_df, _TEXT_BYTES_PER_SHARD)

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_batches(batches):
            shingles, offsets = build_shingle_sets(texts, shingle_size)
            row_keys = batch["row_key"].to_numpy()[offsets_to_row_indices(offsets)]
            is_first, is_repeated = _flag_first_and_repeated(shingles)
            matched_keys, counts = np.unique(row_keys[is_repeated], return_counts=True)
            shingles = shingles[is_first]
            row_keys = np.where(is_repeated, _NO_ROW_KEY, row_keys)[is_first]
            requests = pack_by_shard(
                splitmix64(shingles) % num_shards, owners=row_keys, values=shingles
            )
            batch_counts = pack_by_shard(
                splitmix64(matched_keys) % num_shards,
                owners=matched_keys,
                values=counts,
            )
            for packed, is_resolved in ((requests, False), (batch_counts, True)):
                yield pa.record_batch(
                    {**packed, "settled": np.full(len(packed["shard"]), is_resolved)}
                )

    def count_matches(table: pa.Table) -> pa.Table:
        """Count shingles shared across batches. Counts already resolved within a batch pass through."""
        requests = table.filter(pc.invert(table["settled"]))
        row_keys = _unpack_column(requests, "owners")[
            _flag_first_and_repeated(_unpack_column(requests, "values"))[1]
        ]
        row_keys, counts = np.unique(
            row_keys[row_keys != _NO_ROW_KEY], return_counts=True
        )
        shard_counts = pa.table(
            pack_by_shard(
                splitmix64(row_keys) % num_shards, owners=row_keys, values=counts
            )
        )
        batch_counts = table.filter(table["settled"]).drop_columns("settled")
        return pa.concat_tables([shard_counts, batch_counts.cast(shard_counts.schema)])

    def sum_counts(table: pa.Table) -> pa.Table:
        row_keys, key_idx = np.unique(
            _unpack_column(table, "owners"), return_inverse=True
        )
        counts = np.bincount(key_idx, _unpack_column(table, "values")).astype(np.int64)
        return pa.table({"row_key": row_keys, "n_shared": counts})

    packed_schema = "shard long, owners binary, values binary"
    # A batch's output depends on which rows it holds, so sort to keep batches deterministic across task retries.
    sorted_df = texts_df.select("row_key", "text").sortWithinPartitions("row_key")
    packed_df = sorted_df.mapInArrow(
        partition_shingles, f"{packed_schema}, settled boolean"
    )
    partial_counts_df = group_by_shard(packed_df, num_shards).applyInArrow(
        count_matches, packed_schema
    )
    return group_by_shard(partial_counts_df, num_shards).applyInArrow(
        sum_counts, "row_key long, n_shared long"
    )
