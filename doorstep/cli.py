"""Run any job from the command line: ``python -m doorstep JOB DATA_DIR [options]``."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from importlib import import_module
from types import ModuleType
from typing import get_args

from doorstep import plans, streaming
from doorstep.session import build_session


def discover_jobs(*modules: ModuleType) -> dict[str, Callable]:
    """Find public functions taking ``(spark, data_dir)``, by default in all address job modules."""
    modules = modules or (
        import_module(f"{package.__name__}.{module.name}")
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__)
    )
    return {
        name: func
        for module in modules
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and func.__module__ == module.__name__
        and list(inspect.signature(func).parameters)[:2] == ["spark", "data_dir"]
    }


def build_parser(*modules: ModuleType) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing keyword-only parameters as options."""
    parser = argparse.ArgumentParser(prog="doorstep", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in sorted(discover_jobs(*modules).items()):
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.split("\n")[0], description=docstring
        )
        subparser.formatter_class = argparse.RawDescriptionHelpFormatter
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="folder of input tables")
        subparser.add_argument(
            "--result", help="new folder for the result; by default it is shown"
        )
        for param in inspect.signature(job).parameters.values():
            if param.kind is param.KEYWORD_ONLY:
                _add_option(subparser, param)
    return parser


def main(argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = ()) -> None:
    options = vars(build_parser(*modules).parse_args(argv))
    job = options.pop("job")
    result_path = options.pop("result")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("doorstep").setLevel(logging.INFO)
    result_df = job(build_session(job.__name__), **options)
    if result_path:
        result_df.write.parquet(result_path, compression="zstd")
    else:
        result_df.show()


def _add_option(subparser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    param_type = next(iter(get_args(param.annotation)), param.annotation)
    # Always require output_dir: without it, the output is deleted when the command exits.
    required = param.default is param.empty or param.name == "output_dir"
    subparser.add_argument(
        f"--{param.name.replace('_', '-')}",
        default=param.default,
        required=required,
        help=None if required or param.default is None else f"default: {param.default}",
        **(
            {"action": argparse.BooleanOptionalAction}
            if param_type is bool
            else {"type": param_type}
        ),
    )
