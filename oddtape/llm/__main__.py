"""Run one of the built-in corpus queries: `python -m oddtape.llm <query> --source <folder>`."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from oddtape.llm import queries
from oddtape.session import build_session

_QUERIES = (
    queries.near_duplicate_documents,
    queries.near_duplicate_embeddings,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.benchmark_contamination,
    queries.personal_data_spans,
    queries.language_model_scores,
    queries.token_round_trip,
    queries.token_budgets,
    queries.archive_round_trip,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="oddtape.llm", description="Examine a text corpus.")
    subcommands = parser.add_subparsers(required=True, metavar="query")
    for query in _QUERIES:
        command = subcommands.add_parser(query.__name__, help=query.__doc__)
        command.set_defaults(query=query)
        command.add_argument(
            "--source", required=True, help="folder of the <name>.parquet tables"
        )
        command.add_argument(
            "--output", help="new folder for the result (default: show some rows)"
        )
    args = parser.parse_args(argv)
    result = args.query(SparkSession.getActiveSession() or build_session(), args.source)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


if __name__ == "__main__":
    main()
