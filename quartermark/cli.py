"""Command-line interface: one subcommand per job or query, with options from its signature."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from importlib import import_module
from typing import Any, Literal, get_args, get_origin

from quartermark import analytics, jobs, models, streaming
from quartermark.functions.dates import to_day
from quartermark.plans.earnings import CORRECTED, STANDARD, EarningsRules
from quartermark.session import build_session
from quartermark.sources.database import Database
from quartermark.sources.market import Source
from quartermark.sources.warehouse import Warehouse
from quartermark.streaming.intake import Intake

RULE_PRESETS = {
    "standard": STANDARD,
    "per-share": replace(STANDARD, per_share_income=True),
    "corrected": CORRECTED,
}


def catalog() -> dict[str, Callable]:
    """Return all jobs and queries by name: public functions whose first parameter is ``spark``."""
    commands = {}
    for package in (jobs, streaming, analytics, models):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, func in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                takes_session = (
                    next(iter(inspect.signature(func).parameters), "") == "spark"
                )
                if takes_session and func.__module__ == module.name and name[0] != "_":
                    commands[name] = func
    return commands


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, then write its result as Parquet or show the first rows."""
    options = vars(_build_parser().parse_args(argv))
    func = options.pop("function")
    output_path = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quartermark").setLevel(logging.INFO)
    spark = build_session(options.pop("local_cores"))

    if options.pop("loaded", False):
        options["source"] = Warehouse(spark, options["source"]).market()
    if "database" in options:
        options["database"] = Database(spark, options["database"])
    if "rules" in options:
        options["rules"] = RULE_PRESETS[options["rules"]]
    if "every" in options:
        options["intake"] = Intake(options.pop("max_files"), options.pop("every"))

    result = func(spark, **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="quartermark", description="Earnings and valuation jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, func in catalog().items():
        doc = inspect.getdoc(func)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(function=func)
        for parameter in inspect.signature(func).parameters.values():
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--output", help="a new folder for the result, as Parquet"
        )
        subparser.add_argument("--local-cores", type=int, help="run on this machine")
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    def add_flag(**kwargs: Any) -> None:
        flag = f"--{parameter.name.replace('_', '-')}"
        required = parameter.default is parameter.empty
        kwargs.setdefault("help", None if required else f"default: {parameter.default}")
        parser.add_argument(
            flag, required=required, default=argparse.SUPPRESS, **kwargs
        )

    annotation = parameter.annotation
    if parameter.name == "source":
        add_flag(help="the folder that holds the feeds")
        if annotation == Source:
            help_text = "the source is a warehouse filled by load_market_tables"
            parser.add_argument("--loaded", action="store_true", help=help_text)
    elif parameter.name == "warehouse":
        add_flag(help="the folder of the stored tables")
    elif annotation is Database:
        add_flag(help="a JDBC URL")
    elif annotation is EarningsRules:
        add_flag(choices=RULE_PRESETS, help="default: standard")
    elif annotation is Intake:
        parser.add_argument(
            "--max-files", type=int, help="the most files of a feed in one batch"
        )
        parser.add_argument(
            "--every", help="keep running at this interval, such as '1 minute'"
        )
    elif date in get_args(annotation):
        add_flag(type=to_day, metavar="DAY")
    elif get_origin(annotation) is Literal:
        add_flag(choices=get_args(annotation))
    elif annotation == Sequence[int]:
        add_flag(type=int, nargs="+")
    elif annotation is bool:
        add_flag(action="store_true")
    elif annotation in (int, float):
        add_flag(type=annotation)
