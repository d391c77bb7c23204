"""CLI entry point for the corpus jobs: ``python -m tillwise.llm JOB DATA_DIR RESULT_DIR``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from tillwise.llm import reports
from tillwise.session import build_session

JOBS = (
    reports.secret_scan,
    reports.url_verdicts,
    reports.archive_pages,
    reports.source_mix,
    reports.benchmark_overlaps,
    reports.licence_scan,
    reports.line_dedup,
    reports.near_duplicates,
    reports.document_fingerprints,
    reports.quality_selection,
)
# Job parameters exposed as CLI options.
_OPTIONS = {
    "blocklist_path": {
        "help": "text files with a blocked host, or host and path, on each line"
    },
    "out_dir": {"help": "a new folder in which to keep the archives"},
    "weights": {
        "help": "weights of the sources in order of name, repeated as needed",
        "type": float,
        "nargs": "+",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        prog="tillwise.llm", description="Prepare a text corpus on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument("result", help="a new folder for the result as Parquet")
        for name, parameter in inspect.signature(job).parameters.items():
            if name in _OPTIONS:
                subparser.add_argument(
                    f"--{name.replace('_', '-')}",
                    default=parameter.default,
                    **_OPTIONS[name],
                )
        subparser.set_defaults(job=job)
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    result_path = options.pop("result")
    job(build_session(), **options).write.parquet(result_path)


if __name__ == "__main__":
    main()
