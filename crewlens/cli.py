"""The command line: the full run, the ready-made jobs and continuous ingest."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from crewlens import plans
from crewlens.clock import Clock
from crewlens.errors import CrewlensError, InputError
from crewlens.models.retrieval import RetrievalSettings
from crewlens.runtime.session import build_session, create_local_dataframe
from crewlens.schemas import ISSUE_FEED
from crewlens.sources.exports import EXPORT_FORMATS
from crewlens.sources.pages import stream_pages
from crewlens.sources.store import Store
from crewlens.stages import STAGES, Run, run_stages
from crewlens.streaming.ingest import page_ingest, reconciled_ingest
from crewlens.streaming.replay import process_available, make_parquet_landing_zone


def get_available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover the public ``crewlens.plans`` functions that return a DataFrame, keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, job in inspect.getmembers(module, inspect.isfunction):
            is_public_definition = (
                job.__module__ == module_info.name and not name.startswith("_")
            )
            if (
                is_public_definition
                and inspect.signature(job).return_annotation is DataFrame
            ):
                jobs[name] = job
    return jobs


def _list_jobs(_args: argparse.Namespace) -> None:
    jobs = get_available_jobs().items()
    print(
        "\n".join(
            f"{name:33}{inspect.getdoc(job).splitlines()[0]}" for name, job in jobs
        )
    )


def _run_job(args: argparse.Namespace) -> None:
    job = get_available_jobs().get(args.name)
    if job is None:
        raise InputError(
            f"there is no job named {args.name}; 'crewlens jobs' lists them"
        )
    options = {
        "store_dir": args.store,
        "output_dir": args.reports,
        "clock": Clock(args.as_of),
    }
    kwargs = {
        name: options[name]
        for name in inspect.signature(job).parameters
        if name in options
    }
    result = job(build_session(), args.data, **kwargs)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _run_stages(args: argparse.Namespace) -> None:
    spark = build_session()
    config = Run(
        pages_dir=args.pages,
        tracked=create_local_dataframe(spark, project_name=args.projects),
        label_file=args.labels,
        store=Store(spark, args.store, args.seed),
        output_dir=args.reports,
        clock=Clock(args.as_of),
        export_format=args.format,
        retrieval=RetrievalSettings() if args.approximate else None,
        models_dir=args.models,
    )
    run_stages(config, args.first, args.last)


def _watch(args: argparse.Namespace) -> None:
    spark = build_session()
    tracked_projects = create_local_dataframe(spark, project_name=args.projects)
    store = Store(spark, args.store, args.seed)
    pages = stream_pages(spark, args.pages)
    if args.feed is None:
        writer = page_ingest(pages, tracked_projects, store)
    else:
        feed = make_parquet_landing_zone(ISSUE_FEED).stream(spark, args.feed)
        writer = reconciled_ingest(pages, feed, tracked_projects, store)
    if args.every is None:
        process_available(writer, args.progress)
    else:
        writer = writer.option("checkpointLocation", args.progress)
        writer.trigger(processingTime=args.every).start().awaitTermination()


def _parser() -> argparse.ArgumentParser:
    as_of = argparse.ArgumentParser(add_help=False)
    as_of.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="default: now",
    )
    ingest = argparse.ArgumentParser(add_help=False)
    ingest.add_argument("--pages", required=True, help="folder of landed JSON pages")
    ingest.add_argument(
        "--projects", required=True, nargs="+", help="the project keys to load"
    )
    ingest.add_argument("--store", required=True, help="folder of the stored tables")
    ingest.add_argument(
        "--seed", help="folder of exported tables for a new store to start from"
    )

    parser = argparse.ArgumentParser(
        "crewlens", description=__doc__, fromfile_prefix_chars="@"
    )
    commands = parser.add_subparsers(required=True)

    run = commands.add_parser(
        "run", parents=[ingest, as_of], help="from landed pages to reports"
    )
    run.add_argument(
        "--labels", required=True, help="CSV file of task keys and their skills"
    )
    run.add_argument("--reports", required=True, help="folder for the dated exports")
    run.add_argument("--format", choices=EXPORT_FORMATS, default="parquet")
    run.add_argument(
        "--models", help="folder to save the fitted models in, and to reuse them from"
    )
    run.add_argument(
        "--approximate", action="store_true", help="score only the likely candidates"
    )
    run.add_argument(
        "--first", choices=STAGES, default=STAGES[0], help="stage to start from"
    )
    run.add_argument(
        "--last", choices=STAGES, default=STAGES[-1], help="stage to stop after"
    )
    run.set_defaults(command=_run_stages)

    watch = commands.add_parser(
        "watch", parents=[ingest], help="ingest pages as they land"
    )
    watch.add_argument(
        "--progress", required=True, help="folder for the stream's checkpoint"
    )
    watch.add_argument(
        "--feed", help="folder of Parquet deliveries to reconcile with the pages"
    )
    watch.add_argument(
        "--every", help="such as '5 minutes'; default: catch up once and stop"
    )
    watch.set_defaults(command=_watch)

    job = commands.add_parser("job", parents=[as_of], help="run one ready-made job")
    job.add_argument("name")
    job.add_argument("--data", required=True, help="folder of input tables")
    job.add_argument(
        "--output", help="new folder for the result; default: show its first rows"
    )
    job.add_argument(
        "--store", help="for a job that stores tables; default: a trial run"
    )
    job.add_argument(
        "--reports", help="for a job that exports reports; default: a trial run"
    )
    job.set_defaults(command=_run_job)

    commands.add_parser("jobs", help="list the ready-made jobs").set_defaults(
        command=_list_jobs
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("crewlens").setLevel(logging.INFO)
    try:
        args.command(args)
    except CrewlensError as error:
        print(f"crewlens: {error}", file=sys.stderr)
        return 1
    return 0
