"""Run a corpus job on a directory of tables."""

import argparse
import inspect
from collections.abc import Sequence

from rollcall.llm import jobs
from rollcall.session import get_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m rollcall.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in inspect.getmembers(jobs, inspect.isfunction):
        if job.__module__ == jobs.__name__ and not name.startswith("_"):
            subparser = commands.add_parser(
                name, help=job.__doc__.splitlines()[0], description=job.__doc__
            )
            subparser.add_argument(
                "--data-dir",
                required=True,
                metavar="PATH",
                help="the folder of the input tables",
            )
            subparser.add_argument(
                "--output",
                required=True,
                metavar="PATH",
                help="a new folder for the result",
            )
            subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(get_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
