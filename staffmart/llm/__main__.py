"""``python -m staffmart.llm QUERY DATA_DIR OUTPUT``: write a corpus query's result to Parquet."""

import argparse
from collections.abc import Sequence

from staffmart.llm import queries
from staffmart.session import build_session

_QUERIES = {
    query.__name__: query
    for query in (
        queries.language_id,
        queries.quality_classifier,
        queries.near_dedup,
        queries.substring_dedup,
        queries.source_mixing,
        queries.sentencepiece_round_trip,
        queries.formatted_conversations,
        queries.ring_sharding,
        queries.exact_top_k,
        queries.approximate_neighbours,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="staffmart.llm", description="Run a corpus query."
    )
    parser.add_argument("query", choices=_QUERIES)
    parser.add_argument("data_dir", help="folder of the corpus tables")
    parser.add_argument("output", help="new folder to store the result in as Parquet")
    args = parser.parse_args(argv)
    spark = build_session(f"staffmart {args.query}")
    _QUERIES[args.query](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
