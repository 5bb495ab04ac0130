"""Command-line interface: ``python -m newsvane.llm JOB --data FOLDER --out FOLDER``."""

from __future__ import annotations

import argparse

from newsvane.llm import jobs
from newsvane.session import build_session
from newsvane.storage.tables import write_table

JOBS = (
    jobs.document_languages,
    jobs.page_texts,
    jobs.license_report,
    jobs.benchmark_overlap,
    jobs.document_likelihoods,
    jobs.personal_data_report,
    jobs.repeated_passages,
    jobs.token_round_trip,
    jobs.embedding_groups,
    jobs.document_groups,
)


def main() -> None:
    """Run one corpus job, write its report and print the first rows."""
    parser = argparse.ArgumentParser(
        "newsvane.llm", description="Reports on a training corpus."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--out", required=True, help="folder to keep the report in"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args()
    write_table(
        args.job(build_session(), args.data), f"{args.out}/{args.job.__name__}"
    ).show()


if __name__ == "__main__":
    main()
