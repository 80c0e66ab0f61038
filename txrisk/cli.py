"""Command-line interface for running a single job on a directory of input tables."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from pathlib import Path

from txrisk.jobs import JOBS
from txrisk.session import build_session
from txrisk.settings import Settings
from txrisk.sources.store import TableStore


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        settings = Settings.from_mapping(
            json.loads(args.settings.read_text()) if args.settings else {}
        )
    except (OSError, TypeError, ValueError) as error:
        parser.error(f"cannot use the settings: {error}")

    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    spark = build_session(f"txrisk {args.job}")
    job = JOBS[args.job]
    job_params = inspect.signature(job).parameters
    optional_kwargs = {"out_dir": args.output, "settings": settings}
    result_df = job(
        spark,
        args.input,
        **{
            name: value for name, value in optional_kwargs.items() if name in job_params
        },
    )

    if args.output:
        store = TableStore(spark, args.output)
        if "out_dir" not in job_params:
            result_df = store.replace(args.job, result_df)
        snapshot = store.snapshot()
        for name in sorted(snapshot.entries):
            print(f"{name}: {' '.join(snapshot.paths(name))}")
    result_df.show(args.show)


def _build_parser() -> argparse.ArgumentParser:
    job_list = "\n".join(
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="txrisk",
        description="Fraud-risk jobs for payment transactions.",
        epilog=f"jobs:\n{job_list}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of the jobs listed below"
    )
    parser.add_argument("--input", required=True, help="the folder of the input tables")
    parser.add_argument(
        "--output", help="the folder to store results in; without one, nothing is kept"
    )
    parser.add_argument(
        "--settings",
        type=Path,
        help="a JSON file with the settings that differ from the defaults",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        help="how many result rows to print (default: 20)",
    )
    return parser
