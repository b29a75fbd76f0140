"""CLI that exposes each plan as a subcommand and its keyword-only parameters as options."""

import argparse
import datetime as dt
import inspect
import types
import typing
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from screenledger import clock
from screenledger.jobs.catalog_deployment import NotAReportError
from screenledger.plans.registry import PLANS
from screenledger.session import build_session
from screenledger.sources.digests import ChangedInputError
from screenledger.sources.outputs import create_table
from screenledger.sources.schemas import InputSchemaError

MAX_DISPLAY_ROWS = 20

_USER_ERRORS = (
    InputSchemaError,
    ChangedInputError,
    NotAReportError,
    FileNotFoundError,
    FileExistsError,
)

Plans = Mapping[str, Callable[..., DataFrame]]


def build_parser(
    plans: Plans = PLANS, program: str = "screenledger"
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per plan."""
    parser = argparse.ArgumentParser(
        prog=program, description="Run a plan on a folder of tables."
    )
    subparsers = parser.add_subparsers(dest="plan", metavar="PLAN", required=True)
    for name, plan in plans.items():
        description = inspect.getdoc(plan)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "data_dir", help="folder with one <table>.parquet per input"
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result as a new table"
        )
        for parameter in inspect.signature(plan).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter)
    return parser


def main(
    argv: Sequence[str] | None = None,
    plans: Plans = PLANS,
    program: str = "screenledger",
) -> None:
    """Run the selected plan and either save its result or show the first rows."""
    options = vars(build_parser(plans, program).parse_args(argv))
    plan = plans[options.pop("plan")]
    save_path = options.pop("save")
    try:
        result_df = plan(build_session(), **options)
        if save_path:
            create_table(result_df, save_path)
        else:
            result_df.show(MAX_DISPLAY_ROWS, truncate=False)
    except _USER_ERRORS as exc:
        raise SystemExit(f"{program}: {exc}") from exc


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    param_type, kwargs = parameter.annotation, {}
    if isinstance(param_type, types.UnionType):
        param_type, _ = typing.get_args(param_type)
    if typing.get_origin(param_type) is list:
        (param_type,) = typing.get_args(param_type)
        kwargs["nargs"] = "+"
    if param_type is bool:
        kwargs["action"] = argparse.BooleanOptionalAction
    else:
        converters = {dt.date: dt.date.fromisoformat, dt.datetime: clock.parse}
        kwargs["type"] = converters.get(param_type, param_type)
    flag = "--" + parameter.name.replace("_", "-")
    if parameter.default is not None:
        kwargs["help"] = "default: %(default)s"
    parser.add_argument(flag, default=parameter.default, **kwargs)
