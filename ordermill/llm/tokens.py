"""Encode full texts as token IDs using a pretrained `tokenizers` vocabulary."""

from __future__ import annotations

import hashlib
import json
import os
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from ordermill.errors import SettingsError
from ordermill.llm.arrays import lengths_to_offsets, pack, concat_ranges, unpack

TOKEN_ID_DTYPE = np.dtype("<u4")
DEFAULT_FILE = "byte_bpe_50k.json"

# Pre-tokenization regex that byte-level BPE applies before merging.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that map to their own code point in byte-level BPE files. The rest map to U+0100 and up.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
# tiktoken's merge step is quadratic in word length, so longer words fall back to `tokenizers`.
_MAX_WORD_LENGTH = 512


def _get_ranked_tokens(definition: dict) -> tuple[bytes, ...]:
    """Return token bytes by ID for plain byte-level BPE with merges in ID order, otherwise an empty tuple."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    if (
        definition["normalizer"]
        or (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
        != ("ByteLevel", False)
        or not pre_tokenizer.get("use_regex", True)
        or "merges" not in model
        or any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        or not all(
            "!" <= char <= "~" for token in added_tokens for char in token["content"]
        )
    ):
        return ()
    token_to_id = model["vocab"] | {
        token["content"]: token["id"] for token in added_tokens
    }
    merged_ids = [
        token_to_id["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if merged_ids + [token["id"] for token in added_tokens] != list(
        range(256, len(token_to_id))
    ):
        return ()
    non_printable_bytes = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    byte_decoder = dict(enumerate(non_printable_bytes, 256))
    return tuple(
        token.translate(byte_decoder).encode("latin-1")
        for token in sorted(token_to_id, key=token_to_id.get)
    )


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition. It is serialized with the tasks, so executors do not need the tokenizer file."""

    version: str
    definition: str
    ranked_tokens: tuple[bytes, ...]
    n_added: int

    @classmethod
    def load(cls, path: str | None = None) -> Vocabulary:
        """Load a tokenizer file, defaulting to the byte-level BPE file in TOKENIZER_DIR.

        The version includes a content hash, so counts from a modified file are tracked separately.
        """
        if path is None:
            if "TOKENIZER_DIR" not in os.environ:
                raise SettingsError(
                    "Name a tokenizer file, or set TOKENIZER_DIR to its folder"
                )
            path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        content = Path(path).read_bytes()
        version = f"{Path(path).stem}@{hashlib.sha256(content).hexdigest()[:12]}"
        definition = json.loads(content)
        return cls(
            version,
            content.decode(),
            _get_ranked_tokens(definition),
            len(definition["added_tokens"]),
        )


class Encoder:
    """Encodes batches of texts within one task, matching `tokenizers` with `add_special_tokens=False`.

    Plain byte-level BPE never merges across the space before a word. For such vocabularies, each
    distinct word in a batch is encoded once with tiktoken, which produces the same IDs much faster.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._token_bytes = np.array([len(token) for token in vocabulary.ranked_tokens])
        self._is_visible = np.arange(256) > ord(" ")
        self._is_visible[_SPACE_LEAD_BYTES] = False

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token IDs as a ragged array. `texts` must not contain nulls."""
        data, offsets = unpack(texts)
        if not self._vocabulary.ranked_tokens:
            return self._encode_pieces(data, offsets, np.ones(len(texts), bool))
        is_boundary = self._word_openings(data)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pack(data, word_offsets).dictionary_encode()
        ids, id_offsets = self._encode_words(*unpack(words.dictionary))
        word_idx = words.indices.to_numpy()
        lengths = np.diff(id_offsets)[word_idx]
        return (
            ids[concat_ranges(id_offsets[word_idx], lengths)],
            lengths_to_offsets(lengths)[np.searchsorted(word_offsets, offsets)],
        )

    def _word_openings(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of spaces that precede a visible character, with one extra element for the end offset."""
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[:-2] = (data[:-1] == ord(" ")) & self._is_visible[data[1:]]
        return is_word_start

    def _encode_words(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode consecutive space-prefixed words together, then recover word offsets from token lengths."""
        lengths = np.diff(offsets)
        is_long = lengths > _MAX_WORD_LENGTH
        is_segment_start = (
            ~self._word_openings(data)[offsets[:-1]]
            | (lengths < 2)
            | is_long
            | np.roll(is_long, 1)
        )
        is_segment_start[:1] = True
        ids, _ = self._encode_pieces(
            data,
            np.append(offsets[:-1][is_segment_start], len(data)),
            is_long[is_segment_start],
        )
        return ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)

    def _encode_pieces(
        self, data: np.ndarray, offsets: np.ndarray, fallback_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        raw_bytes, id_arrays = data.tobytes(), []
        for (start, end), use_fallback in zip(
            pairwise(offsets.tolist()), fallback_mask.tolist()
        ):
            text = raw_bytes[start:end].decode()
            if use_fallback:
                id_arrays.append(
                    np.array(
                        self._tokenizer.encode(text, add_special_tokens=False).ids,
                        TOKEN_ID_DTYPE,
                    )
                )
            else:
                id_arrays.append(
                    self._merger.encode_to_numpy(text, allowed_special="all")
                )
        return np.concatenate(
            [np.empty(0, TOKEN_ID_DTYPE), *id_arrays]
        ), lengths_to_offsets(list(map(len, id_arrays)))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._vocabulary.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        tokens = self._vocabulary.ranked_tokens
        num_mergeable = len(tokens) - self._vocabulary.n_added
        return tiktoken.Encoding(
            self._vocabulary.version,
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=dict(zip(tokens, range(num_mergeable))),
            special_tokens={
                token.decode(): rank
                for rank, token in enumerate(tokens[num_mergeable:], num_mergeable)
            },
        )
