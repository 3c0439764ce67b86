"""Exact substring deduplication: remove every byte of a long substring that repeats in the corpus.

Duplicates are found by bucket-pointer refinement (Schürmann and Stoye, 2007) of a sparse suffix array.

1. Sample suffixes at minimizers, about one byte in 25. Minimizers depend only on nearby bytes, so
   all copies of a passage are sampled at the same positions.
2. Sort the suffixes into buckets by their first q bytes, a quarter of the minimum match length.
3. Split each bucket into deeper buckets (longer common prefixes) by sorting on the bucket pointers of
   the suffixes at a later offset. Each pass reuses the pointers from the previous pass. A suffix in a
   singleton bucket is dropped, and every substring that contains its prefix is known to be unique.
4. Once a bucket's depth reaches the minimum match length, its suffixes' prefixes are confirmed
   duplicates. Only start positions near the edges of duplicates remain unresolved. A final sort of
   those, and of all positions whose sampled suffix shared a bucket with theirs, makes the result
   byte-exact.

Substrings are sorted as 128-bit hashes. Texts are stored in blocks of about a megabyte, and a task
processes one block, or one bounded shard of keys, at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.errors import SettingsError
from ordermill.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    pack,
    concat_ranges,
    iter_text_batches,
    unpack,
)
from ordermill.llm.frames import (
    Workspace,
    disable_broadcast,
    select_id_and_text,
    compute_shard_count,
)
from ordermill.llm.suffix_buckets import (
    SINGLETON,
    KEY_DTYPE,
    MIN_OCCURRENCES,
    WeightedKeys,
    pointers,
    iter_rows,
    sort_into_buckets,
)

_BLOCK_BYTES = 1 << 20
_TEXT_BYTES_PER_SHARD = 12 << 20
# Lookahead per pass, in hops between sampled suffixes. Depths reach about 1.7, 3 and 4.4 times q.
_HOPS_BY_PASS = (1, 2, 2)

_BLOCKS_SCHEMA = (
    "doc_ids array<long>, bounds binary, data binary, suffixes binary, decided binary"
)
_STATE_SCHEMA = "block long, suffixes binary, pointers binary, decided binary"
_RESULT_SCHEMA = (
    "doc_id long, n_bytes long, spans array<struct<start long, end long>>, kept binary"
)


def _unpack_matrix(buffer: bytes, num_rows: int) -> np.ndarray:
    return np.frombuffer(buffer, np.int32).reshape(num_rows, -1)


def _pack_matrix(matrix: np.ndarray) -> pa.Array:
    return pack(matrix.astype(np.int32).ravel())


def _merge_intervals(*groups) -> np.ndarray:
    """Merge groups of intervals (starts, exclusive ends) into sorted, disjoint intervals."""
    intervals = np.hstack([np.array(group, np.int64) for group in groups])
    intervals = intervals[:, intervals[0] < intervals[1]]
    starts, ends = intervals[:, np.argsort(intervals[0], kind="stable")]
    max_ends = np.maximum.accumulate(ends)
    is_new_interval = np.ones(len(starts), bool)
    is_new_interval[1:] = starts[1:] > max_ends[:-1]
    return np.array([starts[is_new_interval], max_ends[np.roll(is_new_interval, -1)]])


def _find_gaps(intervals: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    starts, ends = intervals.clip(0, size)
    return np.append(0, ends), np.append(starts, size)


def _hash_substrings(data: bytes, starts: np.ndarray, length: int) -> np.ndarray:
    digest = xxhash.xxh3_128_digest
    return np.frombuffer(
        b"".join([digest(data[start : start + length]) for start in starts.tolist()]),
        KEY_DTYPE,
    )


@dataclass(frozen=True)
class _BlockRefiner:
    """Per-block steps for finding duplicate substrings of `length` bytes.

    A block's `data` holds its texts, each followed by a separator byte. `suffixes` is a matrix with
    four rows: start, window offset (from the last minimizer window that selected the suffix), hop
    (distance to the next suffix to compare) and depth. `decided` holds the intervals of start
    positions that cannot begin a duplicate.
    """

    length: int

    @property
    def q(self) -> int:
        return max(1, self.length // 4)

    def sample(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Sample suffixes at minimizers. Each hop points to the minimizer of the q-gram's last window."""
        window_size = max(1, self.q // 2)
        gram_size = min(8, max(1, self.q // 4))
        padded = np.append(data, np.zeros(window_size + 8, np.uint8))
        hashes = np.ndarray(
            len(data) + window_size, "<u8", padded, strides=(1,)
        ) & np.uint64(256**gram_size - 1)
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes.view(np.uint32)[::2] = np.arange(len(hashes), dtype=np.uint32)
        covered = 1
        while covered < window_size:
            step = min(covered, window_size - covered)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered = covered + step
        minimizers = hashes[: len(data)].astype(np.int32)

        last_windows = np.flatnonzero(
            np.append(minimizers[1:] != minimizers[:-1], True)
        )
        starts = minimizers[last_windows]
        in_bounds = starts + self.q < offsets.take(
            np.searchsorted(offsets, starts, "right"), mode="clip"
        )
        starts = starts[in_bounds]
        last_windows = last_windows[in_bounds]
        hop_lengths = (
            minimizers[starts + self.q - (window_size + gram_size - 1)] - starts
        )
        return np.array(
            [starts, starts - last_windows, hop_lengths, np.full(len(starts), self.q)]
        )

    def blocks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_batches(batches, _BLOCK_BYTES):
            data, offsets = unpack(texts)
            data = np.insert(data, offsets[1:], 0)
            offsets = offsets + np.arange(len(offsets))
            tail_intervals = _merge_intervals(
                (np.maximum(offsets[:-1], offsets[1:] - self.length), offsets[1:])
            )
            yield pa.record_batch(
                {
                    "doc_ids": to_list_array(
                        batch["doc_id"], np.array([0, len(batch)])
                    ),
                    "bounds": _pack_matrix(offsets),
                    "data": pack(data),
                    "suffixes": _pack_matrix(self.sample(data, offsets)),
                    "decided": _pack_matrix(tail_intervals),
                }
            )

    def first_keys(self, row: dict) -> WeightedKeys:
        return (
            _hash_substrings(
                row["data"], _unpack_matrix(row["suffixes"], 4)[0], self.q
            ),
            1,
        )

    @staticmethod
    def partners(suffixes: np.ndarray, hops: int) -> tuple[np.ndarray, np.ndarray]:
        """Return source and target suffix indices after `hops` hops, skipping paths that hit a dropped suffix."""
        starts, _, hop_lengths, _ = suffixes
        source_idx = target_idx = np.arange(len(starts))
        for _ in range(hops):
            target_starts = starts[target_idx] + hop_lengths[target_idx]
            target_idx = np.searchsorted(starts, target_starts)
            target_exists = starts.take(target_idx, mode="clip") == target_starts
            source_idx = source_idx[target_exists]
            target_idx = target_idx[target_exists]
        return source_idx, target_idx

    def later_keys(self, row: dict, hops: int) -> WeightedKeys:
        source_idx, target_idx = self.partners(_unpack_matrix(row["suffixes"], 4), hops)
        bucket_pointers = np.frombuffer(row["pointers"], np.int64)
        return (
            np.column_stack([bucket_pointers[source_idx], bucket_pointers[target_idx]])
            .ravel()
            .view(KEY_DTYPE),
            1,
        )

    def update(
        self, batches: Iterator[pa.RecordBatch], hops: int
    ) -> Iterator[pa.RecordBatch]:
        """Apply the bucket pointers from a sort on the suffixes `hops` ahead, or on q-grams if `hops` is 0."""
        for row in iter_rows(batches):
            prev_suffixes = _unpack_matrix(row["suffixes"], 4)
            source_idx, target_idx = self.partners(prev_suffixes, hops)
            suffixes = prev_suffixes[:, source_idx]
            suffixes[3] = (
                prev_suffixes[0, target_idx]
                + prev_suffixes[3, target_idx]
                - suffixes[0]
            )
            bucket_pointers = pointers(row["replies"], len(source_idx))
            starts, window_offsets, _, depths = suffixes[
                :, bucket_pointers == SINGLETON
            ]
            unique_intervals = (
                starts + depths - self.length,
                starts - window_offsets + 1,
            )
            yield pa.record_batch(
                {
                    "block": [row["block"]],
                    "suffixes": _pack_matrix(suffixes[:, bucket_pointers != SINGLETON]),
                    "pointers": pack(bucket_pointers[bucket_pointers != SINGLETON]),
                    "decided": _pack_matrix(
                        _merge_intervals(
                            _unpack_matrix(row["decided"], 2), unique_intervals
                        )
                    ),
                }
            )

    def proven(self, row: dict) -> np.ndarray:
        """Return the byte intervals confirmed as duplicates by buckets with a depth of at least `length`."""
        starts, _, _, depths = _unpack_matrix(row["suffixes"], 4)
        return _merge_intervals(
            (starts, np.where(depths >= self.length, starts + depths, starts))
        )

    @staticmethod
    def shares(row: dict) -> np.ndarray:
        """For each suffix left after the first pass, return the interval of starts that use it as minimizer.

        At that stage, its prefix is still short enough to fit within the substrings at all those starts.
        """
        starts, window_offsets, _, _ = _unpack_matrix(row["early_suffixes"], 4)
        boundaries = np.append(0, starts - window_offsets + 1)
        return np.array([boundaries[:-1], boundaries[1:]])

    def contested_keys(self, row: dict) -> WeightedKeys:
        """Return first-pass bucket keys, weighted to report buckets with an unresolved start in any block."""
        confirmed, (starts, ends) = self.proven(row), self.shares(row)
        resolved = _merge_intervals(
            _unpack_matrix(row["decided"], 2),
            (confirmed[0], confirmed[1] - self.length + 1),
        )
        resolved_ends = np.append(0, resolved[1])[
            np.searchsorted(resolved[0], starts, "right")
        ]
        keys = np.frombuffer(row["early_pointers"], np.int64).repeat(2).view(KEY_DTYPE)
        return keys, MIN_OCCURRENCES * (resolved_ends < ends)

    def conclude(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each block's confirmed duplicate intervals and its candidate start intervals for the final sort."""
        for row in iter_rows(batches):
            start_intervals = self.shares(row)
            resolved = _unpack_matrix(row["decided"], 2)
            unreported = start_intervals[
                :, pointers(row["replies"], start_intervals.shape[1]) == SINGLETON
            ]
            candidates = np.array(
                _find_gaps(_merge_intervals(resolved, unreported), resolved[1, -1])
            )
            columns = {
                "proven": _pack_matrix(self.proven(row)),
                "contested": _pack_matrix(candidates),
            }
            yield pa.record_batch({"block": [row["block"]], **columns})

    @staticmethod
    def contested_starts(row: dict) -> np.ndarray:
        starts, ends = _unpack_matrix(row["contested"], 2)
        return concat_ranges(starts, ends - starts)

    def last_keys(self, row: dict) -> WeightedKeys:
        return _hash_substrings(row["data"], self.contested_starts(row), self.length), 1

    def cut(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            data, offsets = row["data"], _unpack_matrix(row["bounds"], 1)[0].astype(
                np.int64
            )
            starts = self.contested_starts(row)
            starts = starts[pointers(row["replies"], len(starts)) != SINGLETON]
            spans = _merge_intervals(
                _unpack_matrix(row["proven"], 2), (starts, starts + self.length)
            )

            span_offsets = np.searchsorted(spans[0], offsets)
            relative_spans = spans - np.repeat(offsets[:-1], np.diff(span_offsets))
            n_bytes = np.diff(offsets) - 1
            n_removed = np.diff(lengths_to_offsets(spans[1] - spans[0])[span_offsets])
            retained_spans = zip(
                *_find_gaps(
                    _merge_intervals(spans, (offsets[1:] - 1, offsets[1:])), len(data)
                )
            )
            retained_bytes = np.frombuffer(
                b"".join(data[start:end] for start, end in retained_spans), np.uint8
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "n_bytes": n_bytes,
                    "spans": to_list_array(
                        pa.StructArray.from_arrays(relative_spans, ["start", "end"]),
                        span_offsets,
                    ),
                    "kept": pack(
                        retained_bytes, lengths_to_offsets(n_bytes - n_removed)
                    ),
                }
            )


def remove_repeated_passages(documents_df: DataFrame, length: int = 400) -> DataFrame:
    """Remove every byte covered by a substring of `length` UTF-8 bytes that occurs more than once.

    All occurrences are removed, including overlapping ones within a document. Matches never cross
    document boundaries. For each (doc_id, text) row, returns doc_id, `n_bytes`, the maximal removed
    `spans` (start, exclusive end) and the `kept` bytes. A span can split a multi-byte character, so
    decode `kept` with a lenient error handler.

    Null text is treated as empty. Rows are never matched by ID: duplicate rows count as ordinary
    copies, and null IDs pass through. Other columns are ignored, and empty input gives empty output.
    """
    if length < 1:
        raise SettingsError("length must be at least 1")
    refiner = _BlockRefiner(length)
    texts_df = select_id_and_text(documents_df)
    workspace = Workspace(documents_df.sparkSession, "repeated-passages")
    num_shards = compute_shard_count(texts_df, _TEXT_BYTES_PER_SHARD)
    blocks_df = texts_df.mapInArrow(refiner.blocks, _BLOCKS_SCHEMA)
    blocks_df = workspace.keep(
        blocks_df.withColumn("block", F.monotonically_increasing_id())
    )

    def update_state(
        state_df: DataFrame, replies_df: DataFrame, hops: int
    ) -> DataFrame:
        joined_df = state_df.select("block", "suffixes", "decided").join(
            disable_broadcast(replies_df), "block"
        )
        return workspace.keep(
            joined_df.mapInArrow(partial(refiner.update, hops=hops), _STATE_SCHEMA)
        )

    sampled_df = blocks_df.select("block", "data", "suffixes")
    replies_df = workspace.keep(
        sort_into_buckets(sampled_df, refiner.first_keys, num_shards)
    )
    state_dfs = [update_state(blocks_df, replies_df, 0)]
    workspace.release(replies_df)
    for hops in _HOPS_BY_PASS:
        replies_df = sort_into_buckets(
            state_dfs[-1], partial(refiner.later_keys, hops=hops), num_shards
        )
        state_dfs.append(update_state(state_dfs[-1], replies_df, hops))

    first_pass_df = (
        state_dfs[1].drop("decided").toDF("block", "early_suffixes", "early_pointers")
    )
    refined_df = (
        state_dfs[-1].drop("pointers").join(disable_broadcast(first_pass_df), "block")
    )
    replies_df = sort_into_buckets(
        refined_df, refiner.contested_keys, num_shards, named=False
    )
    refined_df = refined_df.join(disable_broadcast(replies_df), "block")
    intervals_df = refined_df.mapInArrow(
        refiner.conclude, "block long, proven binary, contested binary"
    )
    intervals_df = workspace.keep(intervals_df)
    for state_df in state_dfs:
        workspace.release(state_df)

    final_pass_df = workspace.keep(
        blocks_df.drop("suffixes", "decided").join(
            disable_broadcast(intervals_df), "block"
        )
    )
    workspace.release(blocks_df)
    replies_df = workspace.keep(
        sort_into_buckets(final_pass_df, refiner.last_keys, num_shards, named=False)
    )
    return final_pass_df.join(disable_broadcast(replies_df), "block").mapInArrow(
        refiner.cut, _RESULT_SCHEMA
    )
