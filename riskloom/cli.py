"""Command-line interface: ``python -m riskloom JOB DATA_DIR [--option VALUE ...]``."""

import argparse
import inspect
import json
import logging
import types
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from riskloom.catalogue import jobs
from riskloom.session import build_session

_ARGUMENT_CONVERTERS = {
    str: str,
    datetime: datetime.fromisoformat,
    date: date.fromisoformat,
}


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Callable] | None = None
) -> None:
    """Run a job and show its first rows, or write the full result to ``--output``."""
    options = vars(_build_parser(offered or jobs()).parse_args(argv))
    job = options.pop("job")
    master = options.pop("master")
    output = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)

    result = job(build_session(master), **options)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=60)


def _build_parser(offered: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="riskloom", description="Run one of the library's jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in offered.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir", help="folder of Parquet tables, or a warehouse"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--output", help="new folder to write the result to, as Parquet"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=_get_argument_converter(parameter.annotation),
                default=parameter.default,
                help="default: %(default)r",
            )
    return parser


def _get_argument_converter(annotation) -> Callable[[str], object]:
    """Return an argparse converter for a type annotation.

    Strings pass through, dates and datetimes are parsed as ISO 8601, and all other types as JSON.
    For optional types, ``null`` maps to ``None``.
    """
    is_optional = isinstance(annotation, types.UnionType)
    parse = _ARGUMENT_CONVERTERS.get(
        typing.get_args(annotation)[0] if is_optional else annotation, json.loads
    )

    def value(text: str) -> object:
        return None if is_optional and text == "null" else parse(text)

    return value
