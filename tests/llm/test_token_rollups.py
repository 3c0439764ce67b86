"""Test incrementally maintained token totals against a full recount of the current documents."""

from collections import defaultdict
from dataclasses import replace

import numpy as np
import pytest

from ordermill.llm import queries
from ordermill.llm.token_rollups import TokenRollup, count_tokens
from ordermill.sources.commits import CommitLog
from tests.llm.corpus import EDGE_CASE_ROWS, documents, load_sample_rows
from tests.support import make_df, sort_rows, collect_sorted_rows, get_sample_dir


@pytest.fixture
def recount(vocabulary, ids_of):
    def compute_totals(rows, version=vocabulary.version):
        totals = defaultdict(lambda: np.zeros(3, int))
        for _, text, lang, source in rows:
            totals[source, lang, version] += (
                1,
                len((text or "").encode()),
                len(ids_of(text)),
            )
        return sort_rows((*group_key, *counts) for group_key, counts in totals.items())

    return compute_totals


@pytest.fixture
def counted(spark, vocabulary):
    def build_token_counts(rows, version=vocabulary.version):
        return count_tokens(
            documents(spark, rows, clashing=True), replace(vocabulary, version=version)
        )

    return build_token_counts


@pytest.fixture
def rollup(spark, tmp_path):
    return TokenRollup(spark, str(tmp_path / "rollup"))


def ids(spark, *doc_ids):
    return make_df(spark, [(doc_id,) for doc_id in doc_ids], "doc_id long")


def test_totals_match_recount_after_inserts_revisions_and_deletes(
    spark, rollup, counted, recount
):
    initial_rows = [(*row, None, "web") for row in EDGE_CASE_ROWS] + [
        (20, "only one", "en", "books")
    ]
    rollup.apply(1, inserts=counted(initial_rows))
    assert collect_sorted_rows(rollup.totals()) == recount(initial_rows)

    revised_rows = [
        (20, "nur eins, aber länger", "de", None),
        (21, "never seen", "en", "web"),
    ]
    rollup.apply(
        2, revisions=counted(revised_rows), deletes=ids(spark, 9, 9, 7, 404, None)
    )
    current_rows = [
        row for row in initial_rows if row[0] not in (7, 9, 20)
    ] + revised_rows
    assert collect_sorted_rows(rollup.totals()) == recount(current_rows)

    rollup.compact()
    rollup.apply(3, deletes=ids(spark, 7, 20))
    assert collect_sorted_rows(rollup.totals()) == recount(
        [row for row in current_rows if row[0] != 20]
    )


def test_revision_affects_one_tokenizer_version_and_delete_affects_all(
    spark, rollup, counted, recount
):
    original = (1, "short", "en", "web")
    revised = (1, "a longer text", "en", "web")
    deleted = (2, "gone", "en", "web")
    rollup.apply(
        1,
        inserts=counted([original, deleted], "v1").union(
            counted([original, deleted], "v2")
        ),
    )
    rollup.apply(2, revisions=counted([revised], "v2"), deletes=ids(spark, 2))
    assert collect_sorted_rows(rollup.totals()) == recount([original], "v1") + recount(
        [revised], "v2"
    )


def test_batch_is_applied_exactly_once_after_failure_or_replay(
    rollup, counted, recount, monkeypatch
):
    rows = [(1, "some words", "en", "web")]
    assert rollup.apply(0, inserts=counted([]))
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(CommitLog, "publish", None)
        rollup.apply(1, inserts=counted(rows))
    assert collect_sorted_rows(rollup.totals()) == []
    assert [
        rollup.apply(batch_id, inserts=counted(rows)) for batch_id in (1, 1, 0)
    ] == [True, False, False]
    assert rollup.apply(1, inserts=counted(rows), feed="another")
    assert collect_sorted_rows(rollup.totals()) == recount(rows * 2)


def test_journal_part_count_stays_bounded_across_batches(
    spark, tmp_path, counted, recount
):
    rollup = TokenRollup(spark, str(tmp_path / "rollup"), max_parts=2)
    rows = [(n, "word " * n, "en", "web") for n in range(6)]
    for batch_id, row in enumerate(rows):
        rollup.apply(batch_id, inserts=counted([row]))
        assert len(rollup.log.latest().parts_of("journal")) <= 3
    rollup.apply(6, deletes=ids(spark, 0, 1, 2, 5))
    assert collect_sorted_rows(rollup.totals()) == recount(rows[3:5])


def test_query_matches_recount_on_sample_documents(spark, recount):
    rows = load_sample_rows("documents", "doc_id", "text", "lang", "source")
    assert collect_sorted_rows(
        queries.token_totals(spark, get_sample_dir("sf0.01"))
    ) == recount(rows)
