"""Run a corpus job on a folder of tables and write the result as Parquet.

python -m coverlake.llm near_duplicate_texts /corpus/tables /corpus/near_duplicates
"""

import argparse
from collections.abc import Sequence

from coverlake.llm import queries
from coverlake.session import build_session

JOBS = (
    queries.quality_scores,
    queries.near_duplicate_texts,
    queries.near_duplicate_vectors,
    queries.benchmark_contamination,
    queries.url_verdicts,
    queries.language_model_scores,
    queries.source_mix,
    queries.token_counts,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job. Fail if the output folder already exists."""
    parser = argparse.ArgumentParser(
        "python -m coverlake.llm", description=__doc__.split("\n")[0]
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.add_argument(
            "data_dir", help="folder with the tables, each as <name>.parquet"
        )
        subparser.add_argument("output", help="new folder for the result")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
