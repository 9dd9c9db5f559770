"""Command-line interface for corpus queries: ``python -m lotline.llm <query> --source ... --result ...``."""

import argparse
import inspect
from collections.abc import Sequence

from lotline.llm import queries
from lotline.session import start_session
from lotline.sources.versions import publish_table

QUERIES = (
    queries.archived_pages,
    queries.document_quality,
    queries.document_near_duplicates,
    queries.embedding_near_duplicates,
    queries.deduplicated_paragraphs,
    queries.deduplicated_strings,
    queries.document_secrets,
    queries.document_licenses,
    queries.document_piece_ids,
    queries.packed_documents,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: ``sys.argv[1:]``) and run the selected query."""
    parser = argparse.ArgumentParser(
        prog="lotline.llm", description="Run a query on a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__,
            help=inspect.getdoc(query).splitlines()[0].replace("%", "%%"),
        )
        subparser.add_argument(
            "--source", required=True, help="folder of Parquet source tables"
        )
        subparser.add_argument(
            "--result", required=True, help="folder to publish the rows in"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    query_name = args.query.__name__
    publish_table(
        args.query(start_session(f"lotline {query_name}"), args.source),
        args.result,
        query_name,
    )


if __name__ == "__main__":
    main()
