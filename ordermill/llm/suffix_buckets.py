"""One distributed sorting step of bucket-pointer refinement.

Every block of text has a 128-bit sort key for each of its suffixes. Keys are hash-partitioned into
shards and sorted within each shard. Each run of equal keys is a bucket, and its position in the sort
order is the bucket pointer returned to the blocks. Keys are deduplicated per block before the
shuffle, so a shard receives one entry per block for each bucket, regardless of the bucket's size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.arrays import (
    offsets_to_row_indices,
    pack,
    pack_by_shard,
    flag_run_starts,
    splitmix64,
    unpack,
)
from ordermill.llm.frames import group_by_shard

KEY_DTYPE = np.dtype([("high", np.uint64), ("low", np.uint64)])
SINGLETON = 0
# Minimum total key weight for a bucket to be reported. Keys normally have a weight of 1.
MIN_OCCURRENCES = 2

_REQUESTS_SCHEMA = "shard long, block long, members binary, values binary, weights binary, settled boolean"

WeightedKeys = tuple[np.ndarray, np.ndarray | int]


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows one at a time to limit memory use, since each holds a whole block."""
    for batch in batches:
        for row_idx in range(len(batch)):
            yield from batch.slice(row_idx, 1).to_pylist()


def _hash_keys(keys: np.ndarray) -> np.ndarray:
    return splitmix64(splitmix64(keys["high"]) + keys["low"])


def _sort_into_runs(
    keys: np.ndarray, weights: np.ndarray | int
) -> tuple[np.ndarray, ...]:
    """Return the sort order, the run ID at each sorted position, and each run's start and capped weight.

    Sorting by one 64-bit hash is much faster than by two words, and is sufficient unless hashes collide.
    """
    hashes = _hash_keys(keys)
    order = np.argsort(hashes)
    is_run_start = flag_run_starts(hashes[order])
    if (flag_run_starts(keys["low"][order]) & ~is_run_start).any():
        order = np.lexsort((keys["low"], hashes))
        is_run_start = flag_run_starts(hashes[order], keys["low"][order])
    run_ids = np.cumsum(is_run_start) - 1
    totals = np.bincount(run_ids, np.broadcast_to(weights, len(keys))[order])
    return (
        order,
        run_ids,
        np.flatnonzero(is_run_start),
        totals.clip(max=MIN_OCCURRENCES).astype(np.uint8),
    )


def _build_requests(
    block_id: int, keys: np.ndarray, weights: np.ndarray | int, num_shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield requests for a block's distinct keys, each represented by one canonical suffix.

    The other suffixes go into a `settled` row that references their canonical suffix instead of a pointer.
    """
    order, run_ids, run_starts, totals = _sort_into_runs(keys, weights)
    canonical_idx = order[run_starts]
    distinct_keys = keys[canonical_idx]
    is_duplicate = canonical_idx[run_ids] != order
    requests = pack_by_shard(
        _hash_keys(distinct_keys) % num_shards,
        members=canonical_idx.astype(np.int32),
        values=distinct_keys,
        weights=totals,
    )
    references = {
        "shard": [block_id % num_shards],
        "members": pack(order[is_duplicate].astype(np.int32)),
        "values": pack(~canonical_idx[run_ids[is_duplicate]]),
        "weights": [b""],
    }
    for packed, is_resolved in ((requests, False), (references, True)):
        num_rows = len(packed["shard"])
        columns = {
            "shard": packed["shard"],
            "block": np.full(num_rows, block_id),
            **packed,
        }
        yield pa.record_batch({**columns, "settled": np.full(num_rows, is_resolved)})


def _assign_pointers(table: pa.Table, named: bool) -> pa.Table:
    requests = table.filter(pc.invert(table["settled"]))
    members, offsets = unpack(requests["members"], np.int32)
    order, run_ids, run_starts, totals = _sort_into_runs(
        unpack(requests["values"], KEY_DTYPE)[0], unpack(requests["weights"])[0]
    )
    run_pointers = (table["shard"][0].as_py() << 32) + run_starts + 1 if named else 1
    bucket_pointers = np.empty(len(members), np.int64)
    bucket_pointers[order] = np.where(
        totals == MIN_OCCURRENCES, run_pointers, SINGLETON
    )[run_ids]
    reported_idx = np.flatnonzero(bucket_pointers != SINGLETON)
    block_ids = requests["block"].to_numpy()[
        offsets_to_row_indices(offsets)[reported_idx]
    ]
    replies = pack_by_shard(
        block_ids, members=members[reported_idx], values=bucket_pointers[reported_idx]
    )
    references = table.filter(table["settled"]).select(["block", "members", "values"])
    return pa.concat_tables(
        [pa.table(list(replies.values()), schema=references.schema), references]
    )


def sort_into_buckets(
    blocks_df: DataFrame,
    key_fn: Callable[[dict], WeightedKeys],
    num_shards: int,
    named: bool = True,
) -> DataFrame:
    """Sort the keys of all blocks into buckets. Return each `block` with its `replies`, decoded by `pointers`.

    Pass `named=False` if the buckets will not be refined. They then share one pointer, which compresses well.
    """

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            yield from _build_requests(row["block"], *key_fn(row), num_shards)

    grouped_requests = group_by_shard(
        blocks_df.mapInArrow(emit_requests, _REQUESTS_SCHEMA), num_shards
    )
    schema = "block long, members binary, values binary"
    replies_df = grouped_requests.applyInArrow(
        lambda table: _assign_pointers(table, named), schema
    )
    return replies_df.groupBy("block").agg(
        F.collect_list(F.struct("members", "values")).alias("replies")
    )


def pointers(replies: list[dict], num_keys: int) -> np.ndarray:
    """Return the bucket pointer for each of a block's `num_keys` keys, or SINGLETON if none was reported."""
    bucket_pointers = np.full(num_keys, SINGLETON, np.int64)
    members, values = (
        b"".join(reply[name] for reply in replies) for name in ("members", "values")
    )
    bucket_pointers[np.frombuffer(members, np.int32)] = np.frombuffer(values, np.int64)
    is_reference = bucket_pointers < 0
    bucket_pointers[is_reference] = bucket_pointers[~bucket_pointers[is_reference]]
    return bucket_pointers
