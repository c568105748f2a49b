"""Run any job from the command line: ``python -m tillcast <job> <source> [options]``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame

from tillcast.models.settings import DEFAULT_SETTINGS, ModelSettings
from tillcast.plans import (
    accuracy,
    end_to_end,
    endpoints,
    evaluation,
    exploration,
    features,
    forecasting,
    ingestion,
    lifecycle,
    preparation,
    scoring,
)
from tillcast.session import build_session
from tillcast.streaming import calls, monitoring, sales

JOB_MODULES = (
    ingestion,
    preparation,
    features,
    exploration,
    forecasting,
    evaluation,
    lifecycle,
    scoring,
    endpoints,
    accuracy,
    end_to_end,
    sales,
    calls,
    monitoring,
)

_OPTION_FORMS = {
    "int": {"type": int},
    "float": {"type": float},
    "Sequence[str]": {"nargs": "*"},
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the job modules, keyed by name in definition order."""
    return {
        name: member
        for module in JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def _add_config_options(
    parser: argparse.ArgumentParser, defaults: ModelSettings
) -> None:
    """One option per model setting, such as ``--interval-width 0.8`` and ``--no-yearly``."""
    group = parser.add_argument_group("model settings")
    for name, default in asdict(defaults).items():
        kwargs = (
            {"action": argparse.BooleanOptionalAction}
            if isinstance(default, bool)
            else {"type": float}
        )
        group.add_argument(
            f"--{name.replace('_', '-')}",
            default=default,
            help="default: %(default)s",
            **kwargs,
        )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing the job's keyword arguments as options."""
    parser = argparse.ArgumentParser(
        prog="tillcast", description="Forecast many daily series at once on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "source", help="a folder of Parquet tables, or a catalog.schema"
        )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the result to this new folder instead of showing it",
        )
        for param in inspect.signature(job).parameters.values():
            if isinstance(param.default, ModelSettings):
                _add_config_options(subparser, param.default)
            elif param.kind is param.KEYWORD_ONLY:
                subparser.add_argument(
                    f"--{param.name.replace('_', '-')}",
                    required=param.default is param.empty,
                    default=param.default,
                    help=(
                        None
                        if param.default in (None, param.empty)
                        else "default: %(default)s"
                    ),
                    **_OPTION_FORMS.get(param.annotation.removesuffix(" | None"), {}),
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected job, and show or save its result."""
    options = vars(build_parser().parse_args(argv))
    job = discover_jobs()[options.pop("job")]
    source = options.pop("source")
    save_path = options.pop("save")
    if "settings" in inspect.signature(job).parameters:
        options["settings"] = ModelSettings(
            **{name: options.pop(name) for name in asdict(DEFAULT_SETTINGS)}
        )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillcast").setLevel(logging.INFO)
    result = job(build_session(), source, **options)
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show()
