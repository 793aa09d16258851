"""Run one corpus job on a folder of tables, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from eventlake.llm import queries
from eventlake.session import start_session

JOBS = (
    queries.page_texts,
    queries.url_verdicts,
    queries.predicted_languages,
    queries.quality_verdicts,
    queries.toxicity_scores,
    queries.license_findings,
    queries.language_model_scores,
    queries.duplicate_groups,
    queries.benchmark_overlaps,
    queries.source_mix,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(
        prog="python -m eventlake.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument("corpus", help="folder with the input tables")
        subparser.add_argument("output", help="new folder for the result")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(start_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
