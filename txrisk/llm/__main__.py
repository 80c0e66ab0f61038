"""Command-line entry point that runs a corpus job on a directory of tables and writes the result as Parquet."""

import argparse
from collections.abc import Sequence

from txrisk.llm.queries import JOBS
from txrisk.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    jobs_help = "\n".join(
        f"  {name}\n      {job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="txrisk.llm",
        description="Jobs that prepare a text corpus for training.",
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of the jobs listed below"
    )
    parser.add_argument("--input", required=True, help="the folder of the input tables")
    parser.add_argument("--output", required=True, help="a new folder for the result")
    args = parser.parse_args(argv)
    JOBS[args.job](build_session(f"txrisk {args.job}"), args.input).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
