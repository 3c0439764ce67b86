"""Test end to end that each pipeline stage applies its transformation and preserves the schema."""

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from ordermill.llm.tokens import TOKEN_ID_DTYPE
from tests.llm.corpus import EDGE_CASE_ROWS, documents, mutate_text, prose
from tests.support import sort_rows, collect_sorted_rows

# Synthetic address used only for testing.
EMAIL_ADDRESS = "ana.vel@mail.example.test"


def test_each_stage_transforms_previous_stage_output(spark, scratch, vocabulary):
    clean_rows = [
        (100 + n, f"{prose(100 + n, 80)} {EMAIL_ADDRESS} end", "en", "web")
        for n in range(40)
    ]
    duplicate_rows = [
        (200, clean_rows[0][1].upper()),
        (201, mutate_text(clean_rows[1][1], 1, 1)),
        (202, clean_rows[2][1]),
    ]
    df = documents(
        spark, [*EDGE_CASE_ROWS, *clean_rows, *duplicate_rows], clashing=True
    )
    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        df, input_df = scratch.keep(stage(spark, df, "")), df
        assert df.dtypes == input_df.dtypes
        rows_by_stage[name] = collect_sorted_rows(
            df, "doc_id", "text", "n_chars", "rate"
        )

    assert [row[0] for row in rows_by_stage["quality_rules"]] == [
        None,
        -(2**63),
        7,
        9,
        9,
        *range(100, 140),
        201,
        202,
    ]
    assert [row[0] for row in rows_by_stage["near_duplicates"]] == [
        -(2**63),
        7,
        9,
        *range(100, 140),
    ]
    masked_rows = [
        (doc_id, text.replace(EMAIL_ADDRESS, "[EMAIL]"))
        for doc_id, text, *_ in rows_by_stage["near_duplicates"]
    ]
    assert rows_by_stage["personal_data"] == [
        (doc_id, text, len(text), "rate") for doc_id, text in masked_rows
    ]
    assert (
        set(rows_by_stage["mixing"]) < set(rows_by_stage["personal_data"])
        and len(rows_by_stage["mixing"]) > 20
    )

    segments = collect_sorted_rows(
        corpus_pipeline.pack_sequences(spark, df, ""), "doc_id", "start", "ids"
    )
    ids = np.frombuffer(b"".join(segment[2] for segment in segments), TOKEN_ID_DTYPE)
    decoded = Tokenizer.from_str(vocabulary.definition).decode(ids)
    assert decoded == "".join(
        f"{text}!" for _, text, *_ in sort_rows(rows_by_stage["mixing"])
    )


def test_output_is_empty_when_all_documents_are_filtered_out(spark, tmp_path):
    documents(spark, EDGE_CASE_ROWS[:5]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
