"""CLI entry point: `python -m ordermill.llm QUERY DATA_DIR TARGET_PATH`."""

from __future__ import annotations

import argparse

from ordermill.llm import queries
from ordermill.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.quality_verdicts,
        queries.quality_rule_ablations,
        queries.near_duplicate_documents,
        queries.url_verdicts,
        queries.predicted_languages,
        queries.repeated_passage_removal,
        queries.packed_pieces,
        queries.near_duplicate_embeddings,
        queries.mixing_rates,
        queries.token_totals,
        queries.personal_data_spans,
    )
}


def main() -> None:
    parser = argparse.ArgumentParser(prog="ordermill.llm", description=queries.__doc__)
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument(
        "data_dir", help="the folder with documents, pages and embeddings as Parquet"
    )
    parser.add_argument("target_path", help="a new folder for the result")
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    args = parser.parse_args()
    spark = build_session(args.query, args.master)
    QUERIES[args.query](spark, args.data_dir).write.parquet(args.target_path)


if __name__ == "__main__":
    main()
