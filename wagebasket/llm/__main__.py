"""Run a corpus job and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from wagebasket.llm import jobs
from wagebasket.session import build_session

JOBS = (
    jobs.toxicity_scores,
    jobs.near_duplicate_groups,
    jobs.secret_findings,
    jobs.license_labels,
    jobs.language_scores,
    jobs.source_mix,
    jobs.token_counts,
    jobs.token_digests,
    jobs.exact_neighbours,
    jobs.approximate_neighbours,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser("wagebasket.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.replace("%", "%%")
        )
        subparser.add_argument("corpus", help="folder of the corpus tables")
        subparser.add_argument("output", help="new folder for the result")
        subparser.set_defaults(job=job)
    options = parser.parse_args(argv)
    options.job(build_session(), options.corpus).write.parquet(options.output)


if __name__ == "__main__":
    main()
