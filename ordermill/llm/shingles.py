"""Build word shingle sets as sorted arrays of 64-bit hashes and compare them exactly within a block."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ordermill.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    slice_by_weight,
    concat_ranges,
    flag_run_starts,
    splitmix64,
)

_LOOKUPS_PER_BATCH = 1 << 20


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles of `shingle_size` words, ASCII-lowercased, as a ragged array of hashes.

    A text with fewer words produces a single shingle of all its words. A text with no words produces none.
    """
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = word_lists.flatten().cast(pa.binary()).dictionary_encode()
    distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )
    codes = encoded.indices.to_numpy()
    empty_idx = np.flatnonzero(
        (pc.binary_length(encoded.dictionary).to_numpy() == 0)[codes]
    )
    word_hashes = word_hashes[np.delete(codes, empty_idx)]
    word_offsets = word_lists.offsets.to_numpy()
    word_offsets = word_offsets - np.searchsorted(empty_idx, word_offsets)

    # Zero-pad each text so that windows never span two texts and a short text still fills one window.
    padded = np.insert(word_hashes, np.repeat(word_offsets[1:], shingle_size - 1), 0)
    window_hashes = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for shift, multiplier in enumerate(splitmix64(np.arange(1, shingle_size + 1)) | 1):
        window_hashes += padded[shift : shift + len(window_hashes)] * multiplier
    n_words = np.diff(word_offsets)
    counts = np.maximum(n_words - shingle_size + 1, np.minimum(n_words, 1))
    starts = word_offsets[:-1] + (shingle_size - 1) * np.arange(len(texts))
    shingles = window_hashes[concat_ranges(starts, counts)].view(np.int64)
    offsets = lengths_to_offsets(counts)

    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_run_start = np.append(flag_run_starts(shingles), True)
    is_run_start[offsets] = True
    duplicate_idx = np.flatnonzero(~is_run_start)
    return np.delete(shingles, duplicate_idx), offsets - np.searchsorted(
        duplicate_idx, offsets
    )


def build_bitmaps(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one hashed bitmap per set, as 64-bit words, with over two bits per shingle of the largest set."""
    num_bits = 64 * (int(np.diff(offsets).max()) // 32 + 1)
    bits = np.zeros((len(offsets) - 1, num_bits), bool)
    bits[offsets_to_row_indices(offsets), splitmix64(shingles) % num_bits] = True
    return np.packbits(bits, axis=1).view(np.uint64)


def _diff_from_majority(
    shingles: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Encode each set's diff from the block's majority set as sorted codes: set ID * stride + shingle ID.

    Two sets have the same symmetric difference as their diffs, which are very small for near-duplicates.
    """
    _, shingle_ids, doc_freqs = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    set_ids = np.arange(len(offsets))
    stride = len(doc_freqs)
    majority = set_ids[:-1, None] * stride + np.flatnonzero(
        2 * doc_freqs > len(set_ids) - 1
    )
    codes = np.setxor1d(
        offsets_to_row_indices(offsets) * stride + shingle_ids,
        majority.ravel(),
        assume_unique=True,
    )
    return codes, np.searchsorted(codes, set_ids * stride), stride


def _count_symmetric_differences(
    shingles: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the size of each pair's symmetric difference by intersecting sorted arrays."""
    codes, code_offsets, stride = _diff_from_majority(shingles, offsets)
    sizes = np.diff(code_offsets)
    distances = sizes[left] + sizes[right]
    for chunk in slice_by_weight(sizes[left], _LOOKUPS_PER_BATCH):
        lengths = sizes[left[chunk]]
        pair_idx = np.repeat(np.arange(len(lengths)), lengths)
        probes = (
            codes[concat_ranges(code_offsets[left[chunk]], lengths)]
            + ((right[chunk] - left[chunk]) * stride)[pair_idx]
        )
        is_match = codes.take(np.searchsorted(codes, probes), mode="clip") == probes
        distances[chunk] -= 2 * np.bincount(pair_idx[is_match], minlength=len(lengths))
    return distances


def similar_pairs(
    shingles: np.ndarray, offsets: np.ndarray, split_idx: int, threshold_pct: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs of sets with a Jaccard similarity of at least `threshold_pct` percent.

    Sets before `split_idx` are compared with the remaining sets, or with each other if none remain.
    Each bit that differs between two bitmaps implies a shingle found in only one of the sets. This
    gives an upper bound on the overlap, which prunes candidates before the exact comparison.
    """
    sizes = np.diff(offsets)
    signatures = build_bitmaps(shingles, offsets)
    if split_idx == len(sizes):
        left, right = np.triu_indices(split_idx, 1)
    else:
        left, right = np.mgrid[:split_idx, split_idx : len(sizes)].reshape(2, -1)
    max_distances = (
        (100 - threshold_pct) * (sizes[left] + sizes[right]) // (100 + threshold_pct)
    )
    is_candidate = np.abs(sizes[left] - sizes[right]) <= max_distances
    chunk_size = _LOOKUPS_PER_BATCH // signatures.shape[1] + 1
    for chunk in (
        slice(start, start + chunk_size) for start in range(0, len(left), chunk_size)
    ):
        differing_bits = np.bitwise_count(
            signatures[left[chunk]] ^ signatures[right[chunk]]
        )
        is_candidate[chunk] &= (
            differing_bits.sum(axis=1, dtype=np.int64) <= max_distances[chunk]
        )
    left, right, max_distances = (
        left[is_candidate],
        right[is_candidate],
        max_distances[is_candidate],
    )
    if not len(left):
        return left, right
    is_similar = (
        _count_symmetric_differences(shingles, offsets, left, right) <= max_distances
    )
    return left[is_similar], right[is_similar]
