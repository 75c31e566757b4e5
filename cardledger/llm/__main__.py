"""Run one of the ready-made queries over a folder of tables, and store its result."""

import argparse

from cardledger.llm import queries
from cardledger.session import build_session

QUERIES = (
    queries.ngram_jaccard_join,
    queries.toxicity,
    queries.quality_rules,
    queries.byte_bpe_round_trip,
    queries.lm_scoring,
    queries.language_id,
    queries.benchmark_decontamination,
    queries.suffix_array_dedup,
    queries.substring_dedup,
    queries.quality_classifier,
)


def main() -> None:
    """Parse the command-line arguments and run the selected query."""
    queries_by_name = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(prog="cardledger.llm", description=__doc__)
    parser.add_argument(
        "name", choices=queries_by_name, metavar="NAME", help="%(choices)s"
    )
    parser.add_argument("--data", required=True, help="folder with the input tables")
    parser.add_argument(
        "--out", required=True, help="new Parquet folder for the result"
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    args = parser.parse_args()
    queries_by_name[args.name](build_session(args.master), args.data).write.parquet(
        args.out
    )


if __name__ == "__main__":
    main()
