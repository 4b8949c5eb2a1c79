"""Command-line interface: ``python -m forkcast <job> DATA_DIR [--out OUT_DIR]``."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from forkcast import jobs
from forkcast.jobs.feed import download_feed
from forkcast.session import build_session
from forkcast.sources.download import PagedFeed, UrlFetcher
from forkcast.sources.published import Outputs


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public jobs whose only required parameters are ``spark`` and ``data_dir``, keyed by name."""
    jobs_by_name = {}
    for module_info in pkgutil.iter_modules(jobs.__path__, f"{jobs.__name__}."):
        if "._" in module_info.name:
            continue
        for name, job in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            parameters = inspect.signature(job).parameters.values()
            required = [
                parameter.name
                for parameter in parameters
                if parameter.default is parameter.empty
            ]
            if (
                job.__module__ == module_info.name
                and not name.startswith("_")
                and required == ["spark", "data_dir"]
            ):
                jobs_by_name[name] = job
    return jobs_by_name


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="forkcast", description="Restaurant inspection analytics on Spark."
    )
    subparsers = parser.add_subparsers(metavar="job", required=True)

    def add_command(job: Callable[..., DataFrame]) -> argparse.ArgumentParser:
        docstring = inspect.getdoc(job)
        summary = docstring.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(
            job.__name__, help=summary, description=docstring
        )
        command.set_defaults(job=job)
        return command

    download_command = add_command(download_feed)
    download_command.add_argument(
        "url", help="address of a page, with the placeholders {offset} and {limit}"
    )
    download_command.add_argument(
        "--out", required=True, help="new folder for the responses and the raw records"
    )
    download_command.add_argument("--page-size", type=int, default=PagedFeed.page_size)
    download_command.add_argument(
        "--connections", type=int, default=PagedFeed.connections
    )
    for command in map(add_command, discover_jobs().values()):
        command.add_argument("data_dir", help="folder of the input tables")
        command.add_argument(
            "--out", help="folder to publish in; without it the first rows are shown"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("forkcast").setLevel(logging.INFO)
    spark = build_session()
    if args.job is download_feed:
        download_feed(
            spark,
            PagedFeed(UrlFetcher(args.url), args.page_size, args.connections),
            args.out,
        )
        return
    job_kwargs = (
        {"out_dir": args.out}
        if "out_dir" in inspect.signature(args.job).parameters
        else {}
    )
    result_df = args.job(spark, args.data_dir, **job_kwargs)
    if args.out:
        Outputs(spark, args.out).publish(f"results/{args.job.__name__}", result_df)
    else:
        result_df.show()
