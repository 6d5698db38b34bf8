"""Run any job from the command line. A job's keyword parameters are exposed as CLI options."""

import argparse
import importlib
import inspect
import pkgutil
import types
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dunlin import plans, streaming
from dunlin.errors import DataQualityError, InputError
from dunlin.session import build_session


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions in the job packages whose first two parameters are ``spark`` and ``data_dir``."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                is_public_member = (
                    function.__module__ == module_info.name and not name.startswith("_")
                )
                if is_public_member and list(inspect.signature(function).parameters)[
                    :2
                ] == ["spark", "data_dir"]:
                    jobs[name] = function
    return jobs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named in ``argv``, then show or save its result."""
    parser = argparse.ArgumentParser(prog="dunlin", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        _add_options(
            subparsers.add_parser(
                name, help=job.__doc__.split("\n")[0].replace("%", "%%")
            ),
            job,
        )
    options = vars(parser.parse_args(argv))
    job, num_rows, save_path, save_format = (
        options.pop(name) for name in ("job", "show", "save", "save_format")
    )
    try:
        result = job(SparkSession.getActiveSession() or build_session(), **options)
    except (InputError, DataQualityError) as error:
        parser.exit(1, f"{error}\n")
    if save_path:
        result.write.save(save_path, save_format, header=True, escape='"')
    else:
        result.show(num_rows, truncate=False)


class _Pairs(argparse.Action):
    """Parse ``name=value`` arguments into a dictionary."""

    def __call__(self, parser, namespace, values, option_string=None) -> None:
        setattr(namespace, self.dest, dict(pair.partition("=")[::2] for pair in values))


def _add_options(
    subparser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    subparser.description = inspect.getdoc(job)
    subparser.set_defaults(job=job)
    subparser.add_argument("data_dir", help="where the input tables are")
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        is_required = parameter.default is parameter.empty
        subparser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            required=is_required,
            default=argparse.SUPPRESS,
            help=None if is_required else f"default: {parameter.default}",
            **_get_argparse_kwargs(parameter.annotation),
        )
    subparser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows of the result to print",
    )
    subparser.add_argument(
        "--save",
        metavar="PATH",
        help="write the result to this new folder instead of printing it",
    )
    subparser.add_argument(
        "--save-format", choices=("parquet", "csv", "json"), default="parquet"
    )


def _get_argparse_kwargs(annotation: type) -> dict:
    if isinstance(annotation, types.UnionType):
        annotation = typing.get_args(annotation)[0]
    kwargs_by_type = {
        bool: {"action": argparse.BooleanOptionalAction},
        date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
        Sequence: {"nargs": "+"},
        Mapping: {"nargs": "+", "action": _Pairs, "metavar": "NAME=VALUE"},
    }
    return kwargs_by_type.get(
        typing.get_origin(annotation) or annotation, {"type": annotation}
    )
