"""Test that the encoder matches the `tokenizers` library and that sequence packing is lossless."""

import os
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ordermill.llm import queries
from ordermill.llm.packing import assemble_sequences, pack_documents
from ordermill.llm.tokens import TOKEN_ID_DTYPE, Encoder, Vocabulary
from tests.llm.corpus import EDGE_CASE_ROWS, documents, load_sample_rows
from tests.support import sort_rows, collect_sorted_rows, get_sample_dir

FRAGMENTS = [
    *"    \n\t\r\x1c\x85\xa0 　 'asé1!日😀",
    "'ll",
    " the",
    "<|endoftext|>",
    "z" * 600,
]


@pytest.fixture(scope="module")
def encoder(vocabulary):
    assert vocabulary.ranked_tokens
    return Encoder(vocabulary)


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(encoder, ids_of, texts):
    assert encode_texts(encoder, texts) == list(map(ids_of, texts))


def test_other_tokenizer_type_falls_back_to_full_text_encoding():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["Two  Words", "", "é"]
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert encode_texts(Encoder(Vocabulary.load(path)), texts) == [
        encoding.ids for encoding in expected
    ]


def test_sequences_concatenate_all_documents(spark, vocabulary, ids_of):
    df = documents(spark, EDGE_CASE_ROWS, clashing=True)
    segments_df = pack_documents(
        df, vocabulary, sequence_length=100, end_id=7, order_by=["doc_id", "text"]
    )
    sequences = sorted(assemble_sequences(segments_df, 100, pad_id=9).collect())

    expected_ids = [
        token for _, text in sort_rows(EDGE_CASE_ROWS) for token in [*ids_of(text), 7]
    ]
    packed_ids = np.frombuffer(
        b"".join(row.ids for row in sequences), TOKEN_ID_DTYPE
    ).tolist()
    assert packed_ids == expected_ids + [9] * (-len(expected_ids) % 100)
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    for row in sequences:
        end_offsets = np.cumsum([segment.length for segment in row.boundaries]).tolist()
        assert [*(segment.offset for segment in row.boundaries), row.n_tokens] == [
            0,
            *end_offsets,
        ]


def test_empty_input_produces_no_sequences(spark, vocabulary):
    assert assemble_sequences(
        pack_documents(documents(spark, []), vocabulary)
    ).isEmpty()


def test_query_packs_every_token_once_without_gaps(spark, ids_of):
    rows = load_sample_rows("documents", "doc_id", "text")
    tokens_by_doc = {
        doc_id: np.array([*ids_of(text), 0], TOKEN_ID_DTYPE) for doc_id, text in rows
    }
    segments_df = queries.packed_pieces(spark, get_sample_dir("sf0.01"))
    columns = (
        "sequence_id",
        "offset",
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
    )
    packed_counts = Counter()
    for (
        sequence_id,
        offset,
        doc_id,
        start,
        length,
        checksum,
        doc_tokens,
    ) in collect_sorted_rows(segments_df, *columns):
        assert (sequence_id, offset) == divmod(
            packed_counts.total(), 1024
        ) and 0 < length <= 1024 - offset
        assert (start, doc_tokens) == (
            packed_counts[doc_id],
            len(tokens_by_doc[doc_id]),
        )
        assert checksum == zlib.crc32(tokens_by_doc[doc_id][start : start + length])
        packed_counts[doc_id] += length
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in tokens_by_doc.items()}
