"""Run any job from the command line: ``python -m touchline JOB --source FOLDER --target FOLDER``."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
import time
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from touchline import plans
from touchline.runtime import build_session
from touchline.sources.output import Output
from touchline.sources.web import WebService

log = logging.getLogger("touchline")


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``touchline.plans`` that take a ``spark`` parameter, keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            is_local_and_public = (
                function.__module__ == module_info.name and not name.startswith("_")
            )
            if (
                is_local_and_public
                and "spark" in inspect.signature(function).parameters
            ):
                jobs[name] = function
    return jobs


def _setting(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser(jobs: dict[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="touchline", description="Draft league analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in sorted(jobs.items()):
        description = inspect.getdoc(job)
        settings = [
            p
            for p in inspect.signature(job).parameters
            if p not in ("spark", "source", "target")
        ]
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            epilog=f"Settings: {', '.join(settings) or 'none'}.",
        )
        subparser.add_argument("--source", help="the input folder")
        subparser.add_argument("--target", help="the output folder")
        subparser.add_argument(
            "--settings",
            type=Path,
            help="a JSON file; each job takes the settings it knows",
        )
        subparser.add_argument(
            "--set", type=_setting, action="append", default=[], metavar="NAME=JSON"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows of the result to print",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    jobs = discover_jobs()
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    signature = inspect.signature(jobs[args.job])

    config = json.loads(args.settings.read_text("utf-8")) if args.settings else {}
    config |= {
        name: folder for name in ("source", "target") if (folder := getattr(args, name))
    }
    job_kwargs = {
        name: value for name, value in config.items() if name in signature.parameters
    } | dict(args.set)
    try:
        signature.bind(spark=None, **job_kwargs)
        if "service" in job_kwargs:
            service = job_kwargs["service"]
            job_kwargs["service"] = (
                WebService(**service)
                if isinstance(service, dict)
                else WebService(service)
            )
    except (TypeError, ValueError) as exc:
        parser.error(f"{args.job}: {exc}")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session(args.master, config.get("session"))
    start_time = time.monotonic()
    result = jobs[args.job](spark, **job_kwargs)
    if "target" in config and "target" not in signature.parameters:
        result = Output(spark, config["target"]).table(f"reports/{args.job}", result)
    if args.show:
        result.show(args.show)
    log.info("%s finished in %.1f s.", args.job, time.monotonic() - start_time)
