"""Run any job on a data directory, or run individual jobs on your own files and streams."""

import argparse
import logging
from collections.abc import Sequence

from flintmill.cli import files, jobs, streams
from flintmill.session import start_session
from flintmill.sources.files import write_files

_MAX_DISPLAY_ROWS = 20


def parse(argv: Sequence[str] | None) -> argparse.Namespace:
    """Parse command-line arguments. Print usage and exit if any are missing or invalid."""
    parser = argparse.ArgumentParser(prog="flintmill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND", dest="command")
    subparsers.add_parser("list", help="Name and describe the jobs that `run` accepts.")
    for command_group in (jobs.commands, files.commands, streams.commands):
        command_group.add_to(subparsers)
    options = parser.parse_args(argv)
    if validate := getattr(options, "check", None):
        try:
            validate(options)
        except argparse.ArgumentTypeError as error:
            parser.error(str(error))
    return options


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and write its result to `--output`, or show the first rows if that is unset."""
    options = parse(argv)
    if options.command == "list":
        print(jobs.describe_jobs())
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("flintmill").setLevel(logging.INFO)

    result = options.handler(start_session(f"flintmill {options.command}"), options)
    if result is not None and options.output:
        write_files(result, options.output, options.format, options.mode)
    elif result is not None:
        result.show(_MAX_DISPLAY_ROWS, truncate=60)
