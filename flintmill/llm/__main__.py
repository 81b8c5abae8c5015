"""Run a corpus job: `python -m flintmill.llm JOB DATA [OUTPUT]`."""

import inspect
from argparse import ArgumentParser

from flintmill.llm.jobs import JOBS
from flintmill.session import start_session


def main(argv: list[str] | None = None) -> None:
    """Run a job and write its result as Parquet to a new directory, or show its first rows."""
    parser = ArgumentParser(prog="python -m flintmill.llm")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job).splitlines()[0]
        )
        job_parser.add_argument(
            "data_dir", help="a folder with one NAME.parquet per table"
        )
        job_parser.add_argument("output", nargs="?", help="a new folder for the result")
        job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)
    result = args.job(start_session(), args.data_dir)
    if args.output is None:
        result.show()
    else:
        result.write.parquet(args.output)


if __name__ == "__main__":
    main()
