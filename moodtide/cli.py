"""Run any plan from the command line. Each of its keyword options is a flag, with the same default."""

import argparse
import inspect
import typing
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from moodtide.options import InvalidOption, Scope
from moodtide.plans import all_plans
from moodtide.plans.inputs import Sources
from moodtide.sources.jdbc import JdbcTable
from moodtide.sources.readers import FILE_FORMATS
from moodtide.sources.time_layout import PostsByDay


def _options(plan: Callable) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(plan).parameters.values()
        if param.kind is param.KEYWORD_ONLY
    ]


def _add_flag(
    parser: argparse.ArgumentParser, name: str, annotation: object, default: object
) -> None:
    flag = f"--{name.replace('_', '-')}"
    type_args = typing.get_args(annotation) or (annotation,)
    convert = date.fromisoformat if type_args[0] is date else type_args[0]

    def parse_value(text: str) -> object:
        return None if text == "none" and type(None) in type_args else convert(text)

    nargs = "*" if typing.get_origin(annotation) is Sequence else None
    if default is inspect.Parameter.empty:
        parser.add_argument(flag, type=parse_value, nargs=nargs, required=True)
    else:
        parser.add_argument(
            flag,
            type=parse_value,
            nargs=nargs,
            default=default,
            help="default: %(default)s",
        )


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected NAME=VALUE")
    return name, value


def _add_source_arguments(parser: argparse.ArgumentParser) -> None:
    key_value_kwargs = {
        "type": _parse_key_value,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    parser.add_argument("data_dir", help="the folder of input tables")
    parser.add_argument(
        "--post-store", help="take posts from this store, and change them there"
    )
    parser.add_argument(
        "--jdbc-table",
        help="take a table from a database, as in terms=watchlist",
        **key_value_kwargs,
    )
    parser.add_argument(
        "--jdbc-option",
        help="an option of Spark's JDBC source, or run_column",
        **key_value_kwargs,
    )


def _sources(spark: SparkSession, args: argparse.Namespace) -> Sources:
    jdbc_options = dict(args.jdbc_option)
    tables = {
        name: JdbcTable(spark, name, dbtable=dbtable, **jdbc_options)
        for name, dbtable in args.jdbc_table
    }
    if args.post_store:
        tables["posts"] = PostsByDay(spark, args.post_store)
        if tables["posts"].is_new():
            raise InvalidOption(f"there is no post store at {args.post_store}")
    return Sources(args.data_dir, tables)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per plan."""
    parser = argparse.ArgumentParser(prog="moodtide", description=__doc__)
    subparsers = parser.add_subparsers(dest="plan", required=True, metavar="PLAN")
    for name, plan in all_plans().items():
        description = inspect.getdoc(plan)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _add_source_arguments(subparser)
        subparser.add_argument(
            "--output",
            help="a new folder for the result; without it the first rows are shown",
        )
        subparser.add_argument(
            "--format",
            choices=FILE_FORMATS,
            default="parquet",
            help="the format of --output",
        )
        for option in _options(plan):
            if option.annotation is Scope:
                for field, annotation in typing.get_type_hints(Scope).items():
                    _add_flag(
                        subparser, field, annotation, getattr(option.default, field)
                    )
            else:
                _add_flag(subparser, option.name, option.annotation, option.default)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the plan selected by the parsed arguments and return its result."""
    plan, arg_values = all_plans()[args.plan], vars(args)

    def resolve_option(option: inspect.Parameter) -> object:
        if option.annotation is Scope:
            return Scope(
                **{field: arg_values[field] for field in typing.get_type_hints(Scope)}
            )
        return arg_values[option.name]

    return plan(
        spark,
        _sources(spark, args),
        **{option.name: resolve_option(option) for option in _options(plan)},
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run a plan and write or show its result. Exit with status 2 if an option is invalid."""
    parser = build_parser()
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"moodtide {args.plan}").getOrCreate()
    try:
        result = run(spark, args)
    except InvalidOption as error:
        parser.error(str(error))
    if args.output:
        result.write.format(args.format).option("header", True).save(args.output)
    else:
        result.show(truncate=60)
