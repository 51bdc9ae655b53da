"""Run one corpus job: ``python -m natalink.llm <job> --tables FOLDER --output FOLDER``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from natalink.llm import queries
from natalink.runtime.session import build_session
from natalink.sources.sinks import write_result

JOBS = (
    queries.document_languages,
    queries.token_digests,
    queries.archived_pages,
    queries.document_shards,
    queries.exact_copies,
    queries.documents_without_boilerplate,
    queries.url_verdicts,
    queries.toxicity_scores,
    queries.near_copies,
    queries.contaminated_documents,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m natalink.llm")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.splitlines()[0]
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--tables", required=True, help="folder of Parquet tables"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    write_result(args.job(spark, args.tables), args.output).show()


if __name__ == "__main__":
    main()
