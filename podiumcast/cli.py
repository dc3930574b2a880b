"""Command-line interface that exposes each job, report and stream as a subcommand with its own options."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame

from podiumcast.jobs import (
    all_stages,
    evaluate,
    experiments,
    forecast,
    from_scratch,
    ingest,
    lookups,
    maintenance,
    profile,
    train,
)
from podiumcast.model.bundle import BundleError
from podiumcast.model.settings import ModelSettings
from podiumcast.plans import baselines, feeds, folders, model_inputs, quality, rosters
from podiumcast.session import build_session
from podiumcast.settings import CURRENT_SEASON
from podiumcast.streaming import learning, qualifying, results

_MODULES = (
    *(ingest, profile, train, evaluate, forecast, all_stages),
    *(maintenance, lookups, experiments, from_scratch),
    *(feeds, folders, quality, rosters, model_inputs, baselines),
    *(qualifying, results, learning),
)

# argparse overrides for options that are not parsed as a single integer.
_OPTIONS = {
    "output_dir": {"required": True},
    "model_dir": {"required": True},
    "run_dir": {"required": True},
    "store_dir": {},
    "choice": {},
    "as_of": {"type": date.fromisoformat},
    "seasons": {"type": int, "nargs": "+"},
    "depths": {"type": int, "nargs": "+"},
    "rate_percents": {"type": int, "nargs": "+"},
    "recent_weights": {"type": float, "nargs": "+"},
}


def discover_commands(modules: Sequence[ModuleType] = _MODULES) -> dict[str, Callable]:
    """Map command names to public functions whose first parameters are ``spark`` and ``data_dir``."""
    return {
        name.replace("_", "-"): function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def build_parser(modules: Sequence[ModuleType] = _MODULES) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="podiumcast", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, function in discover_commands(modules).items():
        description = inspect.getdoc(function).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        subparser.set_defaults(function=function)
        subparser.add_argument("data_dir", help="the folder that holds the input")
        for parameter in list(inspect.signature(function).parameters.values())[2:]:
            _add_options(subparser, parameter)
        subparser.add_argument(
            "--show", type=int, default=20, help="how many result rows to print"
        )
        subparser.add_argument(
            "--save", help="a new folder for the whole result, as Parquet"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _MODULES
) -> None:
    parser = build_parser(modules)
    args = vars(parser.parse_args(argv))
    function, rows_to_show, save_dir = (
        args.pop(name) for name in ("function", "show", "save")
    )
    if "settings" in inspect.signature(function).parameters:
        settings_kwargs = {
            field.name: args.pop(field.name) for field in fields(ModelSettings)
        }
        args["settings"] = ModelSettings(**settings_kwargs)

    try:
        result = function(build_session(), **args)
    except (BundleError, FileExistsError, FileNotFoundError, ValueError) as error:
        parser.exit(1, f"podiumcast: {error}\n")
    tables = result if isinstance(result, dict) else {function.__name__: result}
    for name, table in tables.items():
        if isinstance(table, DataFrame):
            if save_dir:
                table.write.parquet(f"{save_dir}/{name}")
                table = table.sparkSession.read.parquet(f"{save_dir}/{name}")
            print(name)
            table.show(rows_to_show, truncate=False)


def _add_options(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if parameter.name == "settings":
        defaults = asdict(parameter.default) | {"current_season": date.today().year}
        options = {
            name: _OPTIONS.get(name, {"type": type(value)}) | {"default": value}
            for name, value in defaults.items()
        }
    else:
        default = _resolve_default(parameter)
        required_or_default = (
            {"required": True} if default is parameter.empty else {"default": default}
        )
        options = {
            parameter.name: _OPTIONS.get(parameter.name, {"type": int})
            | required_or_default
        }
    for name, option_kwargs in options.items():
        help_text = (
            None if option_kwargs.get("default") is None else "default: %(default)s"
        )
        subparser.add_argument(
            f"--{name.replace('_', '-')}", help=help_text, **option_kwargs
        )


def _resolve_default(parameter: inspect.Parameter) -> object:
    """Return a parameter's default, adjusting dates and seasons relative to today."""
    year_offset = date.today().year - CURRENT_SEASON
    if parameter.name == "as_of":
        return date.today()
    if parameter.name == "seasons":
        return [season + year_offset for season in parameter.default]
    if parameter.name.endswith("season") and isinstance(parameter.default, int):
        return parameter.default + year_offset
    return parameter.default
