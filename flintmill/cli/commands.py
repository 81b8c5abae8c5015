"""Decorator-based registration of CLI commands and their arguments."""

import argparse
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

Handler = Callable[[SparkSession, argparse.Namespace], DataFrame | None]
Argument = tuple[str, dict]

FILE_FORMATS = ("parquet", "csv", "json", "orc")
SAVE_MODES = ("error", "append", "ignore")

_MODE_HELP = "what to do if the output exists; it is never replaced"


def argument(name: str, description: str, **kwargs: object) -> Argument:
    """Define a command argument. `kwargs` are passed to argparse's `add_argument`."""
    return name, {"help": description, **kwargs}


def at_least_one(text: str) -> int:
    """Parse an argument as a positive integer."""
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError(
            f"{text!r} is not a whole number of at least 1"
        )
    return int(text)


def path(text: str) -> str:
    """Validate that a path or URI argument is not blank."""
    if not text.strip():
        raise argparse.ArgumentTypeError("a path must not be empty")
    return text


@dataclass
class CommandGroup:
    """A group of commands whose names and help text come from their handlers' names and docstrings.

    `check` can reject a combination of arguments by raising `argparse.ArgumentTypeError`.
    """

    check: Callable[[argparse.Namespace], None] | None = None
    declared: list[tuple[Handler, tuple[Argument, ...]]] = field(default_factory=list)

    def command(self, *arguments: Argument) -> Callable[[Handler], Handler]:
        """Register the decorated function as a command with the given arguments."""

        def decorator(handler: Handler) -> Handler:
            self.declared.append((handler, arguments))
            return handler

        return decorator

    def add_to(self, subparsers: argparse.Action) -> None:
        """Add a subparser for each registered command."""
        for handler, arguments in self.declared:
            name = handler.__name__.replace("_", "-")
            parser = subparsers.add_parser(
                name, help=handler.__doc__, description=handler.__doc__
            )
            parser.set_defaults(handler=handler, check=self.check)
            for flag, kwargs in arguments:
                parser.add_argument(flag, **kwargs)
            parser.add_argument(
                "--mode", choices=SAVE_MODES, default=SAVE_MODES[0], help=_MODE_HELP
            )
            if "output" not in dict(arguments):
                parser.add_argument("--output", type=path, help="write the result here")
                parser.add_argument(
                    "--format", choices=FILE_FORMATS, default=FILE_FORMATS[0]
                )
