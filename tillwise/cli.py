"""The command line: ``python -m tillwise JOB DATA_DIR``, and two commands for tables outside a data folder."""

from __future__ import annotations

import argparse
import datetime
import inspect
from collections.abc import Callable, Sequence
from dataclasses import asdict
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators.kmeans.starts import INIT_METHODS
from tillwise.operators.two_gaussians.fit import Limits
from tillwise.operators.two_gaussians.model import DEFAULT_START, Parameters
from tillwise.plans import (
    features,
    ingest,
    kmeans_fits,
    maintenance,
    mixtures,
    segment_reports,
    segmentation,
    waiting_times,
)
from tillwise.session import build_session
from tillwise.sources.tables import read_files, read_lines
from tillwise.streaming import lines, readings, segments, tickets

_JOB_MODULES = (
    *(
        segmentation,
        ingest,
        features,
        maintenance,
        kmeans_fits,
        segment_reports,
        mixtures,
        waiting_times,
    ),
    *(lines, tickets, readings, segments),
)

# The job parameters that can be given as options, and how to read them.
_OPTIONS = {
    **dict.fromkeys(("out_dir", "method", "report_name", "vocabulary_path"), str),
    **dict.fromkeys(
        ("seed", "k", "count", "files_per_batch", "sample_size", "min_rows"), int
    ),
    **dict.fromkeys(("test_share", "share"), float),
    **dict.fromkeys(("first", "last"), datetime.date.fromisoformat),
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every public function of ``(spark, data_dir)``, by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def segment(
    spark: SparkSession, path: str, out_dir: str, file_format: str, **settings: Any
) -> DataFrame:
    """Run the whole segmentation on any table of order lines."""
    order_lines = read_lines(spark, path, file_format)
    return segmentation.run_segmentation(
        order_lines, out_dir, segmentation.Settings(**settings)
    ).all_profiles()


def fit_column(
    spark: SparkSession,
    path: str,
    out_dir: str,
    file_format: str,
    column: str,
    keep: Sequence[str] | None,
    start: Sequence[float],
    max_iterations: int,
    tolerance: float,
) -> DataFrame:
    """Fit two Gaussians to a numeric column of any table."""
    rows = read_files(spark, path, file_format)
    limits = Limits(max_iterations, tolerance)
    return waiting_times.fit_and_save(
        rows, column, keep or [column], out_dir, Parameters(*start), limits
    ).summary()


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command, and store its result or show the first rows of it."""
    options = vars(_build_parser().parse_args(arguments))
    command = options.pop("command")
    result_path = options.pop("result")
    result = command(build_session(), **options)
    if result_path:
        result.write.parquet(result_path)
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillwise", description="Segment restaurant tickets on Apache Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(function: Callable[..., DataFrame]) -> argparse.ArgumentParser:
        description = inspect.getdoc(function)
        command = commands.add_parser(
            function.__name__, help=description.splitlines()[0], description=description
        )
        command.add_argument(
            "--result",
            help="a new folder for the result as Parquet; otherwise it is shown",
        )
        command.set_defaults(command=function)
        return command

    on_lines = add(segment)
    on_column = add(fit_column)
    for command in (on_lines, on_column):
        command.add_argument("path", help="the input file or folder")
        command.add_argument(
            "out_dir", help="the folder for everything that the job writes"
        )
        command.add_argument(
            "--file-format",
            default="parquet",
            choices=("parquet", "orc", "csv", "json"),
        )
    on_lines.add_argument("--k", type=int, help="the number of segments")
    on_lines.add_argument(
        "--method", choices=INIT_METHODS, help="how the starting centres are drawn"
    )
    on_lines.add_argument("--menu", nargs="+", help="the items that have a feature")
    on_lines.add_argument("--stores", nargs="+", help="the locations that have a flag")
    on_lines.add_argument(
        "--learn-stores",
        dest="stores",
        action="store_const",
        help="give every location a flag",
    )
    on_lines.add_argument("--seed", type=int)
    on_lines.set_defaults(**asdict(segmentation.Settings()))
    on_column.add_argument("--column", required=True)
    on_column.add_argument(
        "--keep", nargs="+", help="the columns that identify a row in the gamma trace"
    )
    on_column.add_argument(
        "--start",
        type=float,
        nargs=5,
        default=DEFAULT_START,
        metavar=Parameters._fields,
    )
    on_column.add_argument("--max-iterations", type=int, default=Limits.max_iterations)
    on_column.add_argument("--tolerance", type=float, default=Limits.tolerance)

    for job in discover_jobs().values():
        command = add(job)
        command.add_argument("data_dir", help="the folder that holds the input tables")
        for name, parameter in inspect.signature(job).parameters.items():
            if name in _OPTIONS:
                command.add_argument(
                    f"--{name.replace('_', '-')}",
                    type=_OPTIONS[name],
                    default=parameter.default,
                )
    return parser
