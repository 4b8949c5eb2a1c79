"""Command-line entry point: ``python -m forkcast.llm <job> DATA_DIR [--out OUT_DIR]``."""

import argparse
import inspect
from collections.abc import Sequence

from forkcast.llm import jobs
from forkcast.session import build_session

JOBS = (
    jobs.url_verdicts,
    jobs.archive_round_trip,
    jobs.quality_report,
    jobs.toxicity_scores,
    jobs.near_duplicates,
    jobs.repeated_passages,
    jobs.nearest_embeddings,
    jobs.token_round_trip,
    jobs.packed_pieces,
    jobs.document_shards,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="forkcast.llm", description="Prepares a web corpus for training on Spark."
    )
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for job in JOBS:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="folder of the input tables")
        subparser.add_argument(
            "--out",
            help="new folder for the result, as Parquet; without it the first rows are shown",
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    result_df = args.job(build_session(), args.data_dir)
    if args.out:
        result_df.write.parquet(args.out)
    else:
        result_df.show()
