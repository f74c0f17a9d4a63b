"""CLI entry point: ``python -m meterline.llm QUERY DATA_DIR TARGET`` writes one query's result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from meterline.llm import queries
from meterline.session import build_session

COMMANDS = (
    queries.benchmark_contamination,
    queries.document_secrets,
    queries.jaccard_components,
    queries.conversation_texts,
    queries.document_languages,
    queries.document_pieces,
    queries.token_file_index,
    queries.document_scores,
    queries.page_texts,
    queries.fingerprint_classes,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="meterline.llm", description="Preparing training text on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in COMMANDS:
        subparser = subparsers.add_parser(
            query.__name__,
            help=query.__doc__.replace("%", "%%"),
            description=query.__doc__,
        )
        subparser.add_argument(
            "data_dir", help="folder with one TABLE.parquet per input table"
        )
        subparser.add_argument("target", help="new folder for the result")
        if query is queries.token_file_index:
            subparser.add_argument(
                "--output-dir", required=True, help="folder for the token files"
            )
        subparser.set_defaults(query=query)
    options = vars(parser.parse_args(argv))
    query = options.pop("query")
    target = options.pop("target")
    query(build_session(), **options).write.parquet(target)


if __name__ == "__main__":
    main()
