"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from random import Random

import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.sources.tables import table_path
from tests.support import make_df, get_sample_dir

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = (
    "rest document carried n_words kept failure_bits row_key rank digest node block spans ids part "
    "start score rate copies draw n_tokens posteriors domain vector leaf host rule verdict"
).split()


def prose(seed: int, n_words: int) -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices("abdeghiklmnorstu", k=rng.randint(2, 8)))
        for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def mutate_text(text: str, seed: int, n_edits: int) -> str:
    rng, words = Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


# (doc_id, text): nulls, blank text, unusual whitespace and scripts, a very long text, and a duplicate row.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f "),
    (4, "One"),
    (5, "oNE\n"),
    (
        6,
        "Élan vital   naïve\u0085 \x1c 日本語 😀😀 \x00 <|endoftext|>  two  spaces it's",
    ),
    (7, prose(7, 60_000)),
    (8, "a" * 3000),
    (9, prose(9, 120)),
    (9, prose(9, 120)),
    (None, prose(10, 90)),
    (None, None),
    (-(2**63), prose(10, 90)),
]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], clashing: bool = False
) -> DataFrame:
    """Build a DataFrame of up to three partitions from (doc_id, text) rows with optional lang and source."""
    padded_rows = [
        (*(*row, None, None)[:4], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    df = make_df(spark, padded_rows, DOCUMENT_SCHEMA).coalesce(3)
    return (
        df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})
        if clashing
        else df
    )


def load_sample_rows(
    table_name: str, *columns: str, scale: str = "sf0.01"
) -> list[tuple]:
    table = pyarrow.parquet.read_table(
        table_path(get_sample_dir(scale), table_name), columns=list(columns)
    )
    return list(zip(*table.to_pydict().values()))


def find_connected_components(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list[tuple]:
    """Return (minimum ID in its component, degree) for each node. Edges are pairs of indices into `ids`."""
    neighbours: list[set[int]] = [set() for _ in ids]
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    component_ids: dict[int, int | None] = {}
    for start in range(len(ids)):
        if start not in component_ids:
            visited, frontier = {start}, {start}
            while (
                frontier := set().union(*(neighbours[node] for node in frontier))
                - visited
            ):
                visited |= frontier
            min_id = min(
                (ids[node] for node in visited if ids[node] is not None), default=None
            )
            component_ids |= dict.fromkeys(visited, min_id)
    return [(component_ids[node], len(neighbours[node])) for node in range(len(ids))]
